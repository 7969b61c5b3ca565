"""Hourly weather and soil-weather series from raw service documents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolake.functions.documents import (
    AGRO_WEATHER_MEASURES,
    WEATHER_MEASURES,
    WEATHER_SOURCE,
    parse_hours,
    zone_less_time,
)

MEASURE_TYPE = "decimal(18,6)"
AIR_MEASURES = list(WEATHER_MEASURES.values())
AGRO_MEASURES = list(AGRO_WEATHER_MEASURES.values())
# Calendar that coverage gaps are reported over by default.
COVERAGE_START = date(2024, 1, 1)
COVERAGE_END = date(2025, 12, 31)


def flatten_hours(raw: DataFrame, doc_col: str, measures: dict[str, str],
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of each document's ``hours`` array.

    Columns: meteo_location_id, one decimal per measure (the ``sg`` member, NULL
    when missing or null), meteo_time (wall clock, offset dropped), created_on,
    then any ``keep`` columns of the raw row. A document without ``hours`` or with
    an empty array gives no rows; repeated documents and hours are all kept.
    """
    doc = parse_hours(F.col(doc_col), measures)
    hours = raw.select(
        "meteo_location_id", "created_on", *keep, F.explode(doc.getField("hours")).alias("h")
    )
    values = [
        F.col("h").getField(key).getField(WEATHER_SOURCE).cast(MEASURE_TYPE).alias(name)
        for key, name in measures.items()
    ]
    return hours.select(
        "meteo_location_id",
        *values,
        zone_less_time(F.col("h").getField("time")).alias("meteo_time"),
        "created_on",
        *keep,
    )


def hourly_weather(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed hourly rows of raw weather documents (``meteo_data`` column)."""
    return flatten_hours(raw, "meteo_data", WEATHER_MEASURES, keep)


def hourly_agro_weather(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed hourly rows of raw soil-weather documents (``agro_meteo_data`` column)."""
    return flatten_hours(raw, "agro_meteo_data", AGRO_WEATHER_MEASURES, keep)


def latest_per_hour(hourly: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """One reading per (location, hour) from the latest loaded document holding it.

    ``hourly`` carries meteo_landing_id. Latest means greatest created_on, then
    greatest landing id; remaining ties are copies of one document. Measures are
    taken as that document has them, NULLs included. An aggregate (``max_by``)
    with a map-side partial step, so a hot location never funnels into one task.
    """
    measures = measures or AIR_MEASURES
    order = F.struct("created_on", "meteo_landing_id")
    pick = F.max_by(F.struct(*measures, "created_on"), order).alias("v")
    return (
        hourly.groupBy("meteo_location_id", "meteo_time").agg(pick)
        .select("meteo_location_id", "meteo_time", *[F.col(f"v.{c}").alias(c) for c in measures],
                F.col("v.created_on").alias("created_on"))
    )


def daily_agro_summary(latest: DataFrame) -> DataFrame:
    """Daily means of soil moisture and temperature per location from de-duplicated hours."""
    return latest.groupBy("meteo_location_id", F.to_date("meteo_time").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        *[F.avg(F.col(c).cast("double")).alias(f"{c}_avg") for c in AGRO_MEASURES],
    )


def daily_summary(latest: DataFrame) -> DataFrame:
    """Daily statistics per location from de-duplicated hourly readings."""
    t = F.col("air_temperature").cast("double")
    return (
        latest.groupBy("meteo_location_id", F.to_date("meteo_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.min(t).alias("air_temperature_min"),
            F.max(t).alias("air_temperature_max"),
            F.avg(t).alias("air_temperature_avg"),
            F.avg(F.col("humidity").cast("double")).alias("humidity_avg"),
            F.avg(F.col("pressure").cast("double")).alias("pressure_avg"),
            F.sum(F.col("precipitation").cast("double")).alias("precipitation_sum"),
        )
    )


def duplicate_hours(hourly: DataFrame) -> DataFrame:
    """(location, hour) pairs held more than once, with how they differ.

    ``hourly`` carries meteo_landing_id. Distinct values are gathered per hour, where they
    are few, so that rows are grouped only once.
    """
    distinct = lambda column: F.size(F.collect_set(column)).cast("bigint")
    return (
        hourly.groupBy("meteo_location_id", "meteo_time")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            distinct("meteo_landing_id").alias("document_count"),
            distinct("air_temperature").alias("temperature_variants"),
        )
        .filter("row_count > 1")
    )


def coverage_gaps(locations: DataFrame, latest: DataFrame, start: date = COVERAGE_START,
                  end: date = COVERAGE_END) -> DataFrame:
    """(location, day) pairs of the calendar on which a location has no reading.

    The calendar is generated per location row, so no cross join is planned.
    """
    calendar = locations.select(
        "meteo_location_id",
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("day"),
    )
    seen = latest.select("meteo_location_id", F.to_date("meteo_time").alias("day"))
    return calendar.join(seen, on=["meteo_location_id", "day"], how="left_anti")


def field_daily_weather(fields: DataFrame, daily: DataFrame) -> DataFrame:
    """Daily weather per field through its assigned weather location."""
    f = fields.select("field_id", "meteo_location_id").filter(F.col("meteo_location_id").isNotNull())
    d = daily.select("meteo_location_id", "day", "air_temperature_avg", "precipitation_sum")
    return f.join(d, "meteo_location_id").select(
        "field_id", "meteo_location_id", "day", "air_temperature_avg", "precipitation_sum"
    )


def temperature_quartiles(latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate air-temperature quartiles per location and month.

    ``percentile_approx`` is a mergeable sketch: partial sketches are built before
    the shuffle and every returned quartile is one of the values.
    """
    t = F.col("air_temperature").cast("double")
    q = F.percentile_approx(t, [0.25, 0.5, 0.75], accuracy)
    return (
        latest.filter(F.col("air_temperature").isNotNull())
        .groupBy("meteo_location_id", F.trunc(F.to_date("meteo_time"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("meteo_location_id", "month", "n", F.col("q")[0].alias("q25"),
                F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )


def approx_distinct_hours(hourly: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row count and estimated distinct hours per location (HyperLogLog++)."""
    return (
        hourly.groupBy("meteo_location_id")
        .agg(F.count(F.lit(1)).alias("row_count"),
             F.approx_count_distinct("meteo_time", rsd).alias("d"))
        .select("meteo_location_id", "row_count",
                F.least(F.col("d"), F.col("row_count")).alias("distinct_hours"))
    )


# Base temperature (degrees C) below which crops are taken not to develop.
GDD_BASE_C = 10.0


def growing_degree_days(daily: DataFrame, base: float = GDD_BASE_C) -> DataFrame:
    """Growing degree days per location and month from daily minima and maxima.

    A day contributes max(0, (min + max) / 2 - base); days without both values
    contribute nothing and are counted apart.
    """
    mean = (F.col("air_temperature_min") + F.col("air_temperature_max")) / 2
    known = F.col("air_temperature_min").isNotNull() & F.col("air_temperature_max").isNotNull()
    return daily.groupBy("meteo_location_id", F.trunc("day", "month").alias("month")).agg(
        F.count(F.when(known, 1)).alias("days"),
        F.count(F.when(~known, 1)).alias("days_without_temperature"),
        F.sum(F.when(known, F.greatest(mean - F.lit(base), F.lit(0.0)))).alias("growing_degree_days"),
    )


def daily_temperature_anomalies(daily: DataFrame) -> DataFrame:
    """Each location-day's mean air temperature against the location's mean for that month.

    The month mean is taken over the location's days of that calendar month
    with a known mean (all years); anomaly is the day's mean minus it.
    """
    month = F.month("day")
    monthly = daily.filter(F.col("air_temperature_avg").isNotNull()).groupBy(
        "meteo_location_id", month.alias("_month")).agg(F.avg("air_temperature_avg").alias("month_mean"))
    return (daily.select("meteo_location_id", "day", "air_temperature_avg", month.alias("_month"))
            .join(monthly, ["meteo_location_id", "_month"], "left")
            .select("meteo_location_id", "day", "air_temperature_avg", "month_mean",
                    (F.col("air_temperature_avg") - F.col("month_mean")).alias("anomaly")))


def field_weather_anomalies(fields: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Daily temperature anomalies per field through its weather location."""
    f = fields.select("field_id", "meteo_location_id").filter(F.col("meteo_location_id").isNotNull())
    return f.join(anomalies, "meteo_location_id").select(
        "field_id", "meteo_location_id", "day", "air_temperature_avg", "month_mean", "anomaly")
