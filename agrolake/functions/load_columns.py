"""Columns a database default used to supply: load ids and load times.

A load id is a 64-bit hash of the row's natural key and the run time. It does not
depend on partitioning or row order, so a retried run stamps the same ids, unlike
``monotonically_increasing_id``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall clock used for soil profile load times.
SOIL_LOAD_TIME_ZONE = "Europe/Zagreb"


def load_id(run_ts: datetime, *key: Column) -> Column:
    """Deterministic 64-bit id of (natural key, run time)."""
    return F.xxhash64(*key, F.lit(run_ts.isoformat()))


def wall_clock(value: datetime) -> Column:
    """A zone-less timestamp literal.

    Built from text so that neither the Python process's zone nor the
    session's zone shifts it.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def loaded_at(run_ts: datetime) -> Column:
    """The run time as a zone-less timestamp."""
    return wall_clock(run_ts)


def local_load_time(run_ts_utc: datetime, tz: str = SOIL_LOAD_TIME_ZONE) -> Column:
    """Wall clock of ``tz`` at the UTC run time, following daylight saving."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), wall_clock(run_ts_utc))


def request_window(run_date, days: int = 1) -> tuple[str, str]:
    """ISO start and end dates of the window of ``days`` days ending on ``run_date``."""
    if isinstance(run_date, datetime):
        run_date = run_date.date()
    return (run_date - timedelta(days=days)).isoformat(), run_date.isoformat()
