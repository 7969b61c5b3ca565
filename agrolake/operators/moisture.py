"""Soil moisture of fields against the needs of their crops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_moisture(latest: DataFrame) -> DataFrame:
    """Per location and month its days with a reading: day, exact sum and number of top-layer values."""
    days = latest.filter("soil_moisture is not null").groupBy(
        "meteo_location_id", F.to_date("meteo_time").alias("day")).agg(
        F.sum("soil_moisture").alias("total"), F.count("*").alias("hours"))
    return days.groupBy("meteo_location_id", F.trunc("day", "month").alias("month")).agg(
        F.collect_list(F.struct("day", "total", "hours")).alias("days"))


def crop_periods(tasks: DataFrame) -> DataFrame:
    """Which crop stands on a field from when (``since``) until the day before the next task (``until``, NULL if open).

    A field's tasks are first reduced to one a day, the one with the largest id, so that what is
    sorted per field is bounded by the calendar.
    """
    days = tasks.filter("due_date is not null and crop_id is not null").groupBy("field_id", "due_date").agg(
        F.max_by("crop_id", "field_task_id").alias("crop_id"))
    following = F.lead("due_date").over(Window.partitionBy("field_id").orderBy("due_date"))
    return days.select("field_id", "crop_id", F.col("due_date").alias("since"), F.date_sub(following, 1).alias("until"))


def field_moisture_deficit(fields: DataFrame, tasks: DataFrame, latest: DataFrame, limits: DataFrame) -> DataFrame:
    """Days per field and month with soil moisture, and those below the limit of the crop then on the field.

    Periods meet the months of the field's weather location, and the days of a month are
    counted inside its row, so fields are never multiplied by days. Months without a judged
    day have no row.
    """
    moisture = monthly_moisture(latest)
    span = moisture.groupBy("meteo_location_id").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    limits = limits.filter("min_soil_moisture is not null").select("crop_id", "min_soil_moisture")
    periods = crop_periods(tasks).join(limits, "crop_id").join(
        fields.select("field_id", "meteo_location_id").distinct(), "field_id").join(span, "meteo_location_id")
    start = F.greatest(F.trunc("since", "month"), "first")
    end = F.least(F.trunc("until", "month"), "last")
    months = periods.filter(start <= end).withColumn("month", F.explode(F.sequence(start, end, F.expr("interval 1 month"))))
    counted = months.join(moisture, ["meteo_location_id", "month"]).withColumn("judged", F.filter(
        "days", lambda d: (d["day"] >= F.col("since")) & (F.col("until").isNull() | (d["day"] <= F.col("until")))))
    dry = F.filter("judged", lambda d: d["total"] < F.col("min_soil_moisture") * d["hours"])
    return counted.groupBy("field_id", "month").agg(
        F.sum(F.size("judged")).alias("judged_days"), F.sum(F.size(dry)).alias("deficit_days")).filter("judged_days > 0")
