"""Jobs: dataflows from raw tables to published datasets and reports."""

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str:
    """The DuckDB statement stating the expected result of job ``name``,
    kept beside the job code as ``<name>.sql``."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()
