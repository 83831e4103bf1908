"""Housing-aid jobs that configure the generic operators with this domain's tables, columns and thresholds.

Each `(spark, data_dir)` function runs a job on a directory of Parquet tables and returns its result. Where SQL
can express that result, a `.sql` file of the same name sits next to it, and the tests check that both agree.
Those queries avoid `isnan` on stored columns: DuckDB evaluates it from Parquet statistics, which exclude NaN.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def get_reference_sql(job: Callable[..., object]) -> str:
    """Return the DuckDB reference query for `job`, which reads from views named after the tables."""
    return (
        Path(inspect.getfile(job))
        .with_name(f"{job.__name__}.sql")
        .read_text(encoding="utf-8")
    )
