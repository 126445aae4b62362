"""The preparation job: raw export lines -> virtual-sensor CSV, with a row report.

Counts are gathered with ``DataFrame.observe`` while the CSV is written, so the
report costs no extra pass over the input.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from roadpulse.operators.prepare import Preparation, kept_rows, parsed_lines
from roadpulse.sources.csv import write_csv

log = logging.getLogger("roadpulse.prepare")


@dataclass(frozen=True)
class PreparationReport:
    input_rows: int
    output_rows: int
    rows_per_sensor: dict[int, int]


def prepare_to_csv(raw: DataFrame, prep: Preparation, out_path: str,
                   max_rows: int | None = None) -> PreparationReport:
    """Prepare ``raw`` and replace ``out_path`` with the result as headered CSV files."""
    seen, kept = Observation("read"), Observation("kept")
    lines = parsed_lines(raw, prep).observe(seen, F.count(F.lit(1)).alias("rows"))
    prepared = kept_rows(lines, prep)
    per_sensor = [F.count_if(F.col("sensor_id") == i).alias(str(i)) for i in range(1, prep.months + 1)]
    prepared = prepared.observe(kept, F.count(F.lit(1)).alias("rows"), *per_sensor)
    write_csv(prepared, out_path, max_rows)
    got = kept.get
    report = PreparationReport(
        input_rows=int(seen.get["rows"]),
        output_rows=int(got["rows"]),
        rows_per_sensor={i: int(got[str(i)]) for i in range(1, prep.months + 1) if got[str(i)]},
    )
    if report.output_rows == 0:
        log.warning("preparation kept no rows out of %d", report.input_rows)
    return report
