"""Shared test helpers."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def rows_of(df: DataFrame, drop: tuple[str, ...] = ()) -> list[tuple]:
    """Rows as sorted tuples (NaN made comparable) with ``drop`` columns removed."""
    cols = [c for c in df.columns if c not in drop]

    def norm(v):
        return "NaN" if isinstance(v, float) and v != v else v

    out = [tuple(norm(v) for v in r) for r in df.select(*cols).collect()]
    return sorted(out, key=lambda t: tuple((v is None, str(type(v)), v if v is not None else 0) for v in t))


def split_in_arrival_order(src: str, dst_dir: str, parts: int) -> list[str]:
    """Write the table file ``src`` as ``parts`` files keeping row order; returns their paths."""
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        p = f"{dst_dir}/part-{i:04d}.parquet"
        pq.write_table(table.slice(lo, hi - lo), p)
        paths.append(p)
    return paths
