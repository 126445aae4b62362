"""Reference SQL kept beside the queries it states, for testing them on DuckDB.

A file whose first line is ``-- uses: <name>`` reads the result of another
reference query as a view; :func:`reference_sql` inlines it as a CTE so every
returned text runs on the base tables alone.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files("roadpulse.plans").joinpath(f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """Self-contained DuckDB SQL of ``name`` over views named like the stored tables."""
    text = _text(name)
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        base = first.split(":", 1)[1].strip()
        lines = text.splitlines()
        comments = [ln for ln in lines if ln.startswith("--")]
        body = "\n".join(ln for ln in lines if not ln.startswith("--")).lstrip()
        cte = f"{base} AS (\n{reference_sql(base)}\n)"
        if body[:4].upper() == "WITH":
            return "\n".join(comments) + f"\nWITH {cte},\n{body[4:].lstrip()}"
        return "\n".join(comments) + f"\nWITH {cte}\n{body}"
    return text


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files("roadpulse.plans").iterdir()
                  if p.name.endswith(".sql"))
