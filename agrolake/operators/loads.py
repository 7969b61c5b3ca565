"""Table-load operators: insert-if-absent, upsert, flag update, high-water marks.

All are DataFrame -> DataFrame; writing is left to the zone (``agrolake.sources.zones``).
Only a mark, one scalar, ever reaches the driver.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolake.functions.load_columns import wall_clock
from agrolake.sources.zones import stored

# Marks used when a target table holds no load time yet.
DEFAULT_MARK_TS = datetime(1970, 1, 1)
DEFAULT_MARK_DATE = date(2000, 1, 1)


def insert_if_absent(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose key the target lacks (an equi anti join).

    Insert-only semantics: target rows are never updated. Duplicate keys inside
    the source all pass, and a NULL key always passes, since NULL never equals a
    target key.
    """
    return source.join(target.select(*keys), on=keys, how="left_anti")


def new_rows_by_keys(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Same rows as ``insert_if_absent``, comparing key columns rather than whole rows.

    The anti join runs on the key columns alone and its new keys are stored. The full
    source rows are then picked by a semi join, which Spark plans by the stored keys'
    size: few keys are broadcast and the wide rows stay where they are. Rows with a
    NULL key always pass.
    """
    new_keys = stored(source.select(*keys).join(target.select(*keys), on=keys, how="left_anti")
                      .dropna(how="any").distinct(), "new-keys")
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return source.join(new_keys, on=keys, how="left_semi").unionByName(source.filter(null_key))


def _pick_per_key(df: DataFrame, keys: list[str], order: list[Column], pick) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    chosen = pick(F.struct(*others), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(chosen).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def last_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The last row per key under ``order`` (ascending), e.g. the latest write.

    An aggregate (``max_by``) rather than a window: partial results are combined
    before the shuffle, so a key holding a large share of rows is not sorted in
    one task.
    """
    return _pick_per_key(df, keys, order, F.max_by)


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per key under ``order`` (ascending), e.g. the earliest write."""
    return _pick_per_key(df, keys, order, F.min_by)


def upsert_by_key(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """New table state: target rows whose key has no change, plus the changes.

    ``changes`` must hold one row per key (see ``last_per_key``).
    """
    kept = target.join(changes.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(changes.select(*target.columns))


def mark_imported(fields: DataFrame, succeeded: DataFrame | None, key: str = "field_id",
                  flag: str = "soil_grid_imported") -> DataFrame:
    """Set ``flag`` true on pending rows (flag false) whose key succeeded.

    True stays true and NULL stays NULL; applying it twice changes nothing.
    ``succeeded`` is a one-column table of keys and may repeat them. Without it
    every pending row is marked, failed fetches included, which leaves them
    never retried; pass the landed keys to keep failed fields pending.
    """
    if succeeded is None:
        return fields.withColumn(flag, F.when(F.col(flag) == F.lit(False), F.lit(True)).otherwise(F.col(flag)))
    ok = succeeded.select(F.col(key)).distinct().withColumn("_succeeded", F.lit(True))
    joined = fields.join(ok, on=key, how="left")
    updated = F.when(F.col(flag) == F.lit(False), F.coalesce(F.col("_succeeded"), F.lit(False))) \
        .otherwise(F.col(flag))
    return joined.select(*[updated.alias(c) if c == flag else F.col(c) for c in fields.columns])


def high_water_mark(df: DataFrame, column: str = "created_on",
                    default: datetime = DEFAULT_MARK_TS) -> datetime:
    """Greatest ``column`` value, or ``default`` for an empty table."""
    value = df.agg(F.max(column).alias("m")).first()["m"]
    return default if value is None else value


def mark_date(df: DataFrame, column: str = "created_on",
              default: date = DEFAULT_MARK_DATE) -> date:
    """Calendar date of the greatest ``column`` value, or ``default``."""
    value = df.agg(F.max(column).alias("m")).first()["m"]
    return default if value is None else value.date()


def after_date(df: DataFrame, mark: date, column: str = "created_on") -> DataFrame:
    """Rows whose ``column`` date is after ``mark``.

    Written as a timestamp range so the bound reaches the Parquet scan.
    """
    start = datetime.combine(mark + timedelta(days=1), datetime.min.time())
    return df.filter(F.col(column) >= wall_clock(start))


def after_timestamp(df: DataFrame, mark: datetime, column: str = "created_on") -> DataFrame:
    """Rows whose ``column`` is strictly after ``mark``."""
    return df.filter(F.col(column) > wall_clock(mark))
