"""Reports over farm-management tables: task totals, inputs, areas, reference checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def field_task_totals(tasks: DataFrame) -> DataFrame:
    """Task counts and summed quantities per field, season and operation."""
    return tasks.groupBy("field_id", "season_id", "agrotechnical_operation_id").agg(
        F.count(F.lit(1)).alias("task_count"),
        F.sum("quantity_ha").alias("quantity_ha_sum"),
        F.sum("total_quantity").alias("total_quantity_sum"),
    )


def _variety_checks(tasks: DataFrame, varieties: DataFrame) -> DataFrame:
    """Tasks with flags for an unknown variety and a variety of another crop."""
    v = varieties.select("variety_id", F.col("crop_id").alias("_variety_crop"), F.lit(True).alias("_known"))
    joined = tasks.join(v, ["variety_id"], "left")
    named = F.col("variety_id").isNotNull()
    known = F.coalesce(F.col("_known"), F.lit(False))
    return joined.withColumn("unknown_variety", named & ~known) \
        .withColumn("variety_mismatch", named & known & F.coalesce(F.col("_variety_crop") != F.col("crop_id"), F.lit(False)))


def crop_season_inputs(tasks: DataFrame, crops: DataFrame, varieties: DataFrame) -> DataFrame:
    """Tasks per crop and season, with counts of unknown and mismatched varieties."""
    checked = _variety_checks(
        tasks.select("field_task_id", "crop_id", "season_id", "variety_id", "total_quantity"), varieties)
    totals = checked.groupBy("crop_id", "season_id").agg(
        F.count(F.lit(1)).alias("task_count"),
        F.sum("total_quantity").alias("total_quantity_sum"),
        F.count(F.when(F.col("unknown_variety"), 1)).alias("unknown_variety_count"),
        F.count(F.when(F.col("variety_mismatch"), 1)).alias("variety_mismatch_count"),
    )
    return totals.join(crops.select("crop_id", "crop_name"), ["crop_id"], "left").select(
        "crop_id", "season_id", "crop_name", "task_count", "total_quantity_sum",
        "unknown_variety_count", "variety_mismatch_count")


def organization_field_area(fields: DataFrame) -> DataFrame:
    """Field count and total area per organisation (NULL ids form one group)."""
    return fields.groupBy("agro_organization_id").agg(
        F.count(F.lit(1)).alias("field_count"),
        F.sum("area_ha").alias("area_ha_sum"),
        F.count(F.when(F.col("area_ha").isNull(), 1)).alias("null_area_count"),
    )


def task_reference_check(tasks: DataFrame, fields: DataFrame, operations: DataFrame,
                         varieties: DataFrame) -> DataFrame:
    """Tasks naming a missing field, operation or variety, or a variety of another crop.

    NULL references are not problems. Lookups are broadcast when their checked
    size allows, else salted by task id, since one field holds a large share of tasks.
    """
    t = tasks.select("field_task_id", "field_id", "agrotechnical_operation_id", "variety_id", "crop_id")
    f = fields.select("field_id").distinct().withColumn("_field", F.lit(True))
    o = operations.select("agrotechnical_operation_id").distinct().withColumn("_operation", F.lit(True))
    j = t.join(f, ["field_id"], "left")
    j = j.join(o, ["agrotechnical_operation_id"], "left")
    j = _variety_checks(j, varieties)
    missing_field = F.col("field_id").isNotNull() & F.col("_field").isNull()
    missing_operation = F.col("agrotechnical_operation_id").isNotNull() & F.col("_operation").isNull()
    out = j.select(
        "field_task_id",
        missing_field.alias("missing_field"),
        missing_operation.alias("missing_operation"),
        F.col("unknown_variety").alias("missing_variety"),
        F.col("variety_mismatch").alias("variety_crop_mismatch"),
    )
    return out.filter("missing_field OR missing_operation OR missing_variety OR variety_crop_mismatch")


def weekly_task_workload(tasks: DataFrame, operations: DataFrame) -> DataFrame:
    """Tasks and quantities per week (Monday on or before the due date) and operation group."""
    o = operations.select("agrotechnical_operation_id", "agrotechnical_operation_group_id")
    t = tasks.select("field_task_id", "agrotechnical_operation_id", "due_date", "total_quantity")
    j = t.join(o, ["agrotechnical_operation_id"], "left")
    week = F.date_sub(F.col("due_date"), (F.dayofweek("due_date") + 5) % 7)
    return j.groupBy(week.alias("week_start"), "agrotechnical_operation_group_id").agg(
        F.count(F.lit(1)).alias("task_count"),
        F.sum("total_quantity").alias("total_quantity_sum"),
    )


def task_quantity_per_hectare(tasks: DataFrame, fields: DataFrame) -> DataFrame:
    """Quantity, area of the treated fields and their ratio per crop, season and measurement unit.

    Tasks without a quantity or a field of positive area are only counted. Tasks are summed
    per field before the join, so a field with many tasks brings its area once and no skew.
    """
    keys = ["crop_id", "season_id", "measurement_unit_id"]
    per_field = tasks.groupBy(*keys, "field_id").agg(
        F.sum("total_quantity").alias("quantity"), F.count("total_quantity").alias("counted"), F.count("*").alias("tasks"))
    joined = per_field.join(fields.filter("area_ha > 0").select("field_id", "area_ha"), "field_id", "left")
    counts = F.col("area_ha").isNotNull() & (F.col("counted") > 0)
    total = F.sum(F.when(counts, F.col("quantity"))).cast("decimal(22,3)")
    area = F.sum(F.when(counts, F.col("area_ha")))
    return joined.groupBy(*keys).agg(
        total.alias("total_quantity_sum"), area.alias("area_ha_sum"),
        (total.cast("double") / area.cast("double")).alias("quantity_per_ha"),
        F.sum(F.col("tasks") - F.when(counts, F.col("counted")).otherwise(0)).alias("left_out_count"))


def field_season_mart(fields: DataFrame, seasons: DataFrame, tasks: DataFrame, weather: DataFrame, topsoil: DataFrame,
                      scenes: DataFrame) -> DataFrame:
    """One row per field and season that tasks name, with what is known of them.

    ``weather`` is daily per field, ``topsoil`` one profile per field and ``scenes`` the
    processed scenes. Every part is reduced to one row per field and season or year before
    it is joined; a missing part gives zero counts and NULL values, never a missing row.
    """
    # The crop that most tasks name, ties to the smallest id.
    crops = tasks.groupBy("field_id", "season_id", "crop_id").agg(F.count("*").alias("n"))
    named = F.when(F.col("crop_id").isNotNull(), F.struct(-F.col("n"), "crop_id"))
    work = crops.groupBy("field_id", "season_id").agg(F.sum("n").alias("task_count"), F.min_by("crop_id", named).alias("crop_id"))
    yearly = weather.groupBy("field_id", F.year("day").alias("season")).agg(
        F.count("*").alias("weather_days"), F.sum("precipitation_sum").alias("precipitation_sum"),
        F.avg("air_temperature_avg").alias("air_temperature_avg"))
    mean = F.col("indices_ndvi_mean")
    peak = F.max(F.when(~F.isnan(mean) & (F.abs(mean) < float("inf")), mean))
    seen = scenes.groupBy("field_id", F.year("interval_to").alias("season")).agg(
        F.count("*").alias("scene_count"), peak.alias("ndvi_peak"))
    soil = topsoil.select("field_id", "clay", "phh2o")
    rows = fields.select("field_id", "field_name", "area_ha").join(work, "field_id").join(
        seasons.select("season_id", "season"), "season_id")
    rows = rows.join(yearly, ["field_id", "season"], "left").join(seen, ["field_id", "season"], "left").join(soil, "field_id", "left")
    return rows.fillna(0, ["weather_days", "scene_count"])
