"""Continuous loads on Structured Streaming.

Landed tables are read as file streams; each micro-batch is written by
``foreachBatch`` as one zone entry whose id is the batch id. Spark's checkpoint
records which files each batch took, and a batch replayed after a failure
rewrites its own entry, so a stop and restart neither loses nor repeats a row.
Each ``stream_*`` entry point drains what has landed (``availableNow``) and
returns the table it maintains.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from agrolake.operators import loads, soil, vegetation, weather
from agrolake.sources import tables as T
from agrolake.sources.tables import conform, read_source
from agrolake.sources.zones import Zone, shared_folder, utc_now

KEYS = ["meteo_landing_id", "meteo_location_id"]


def landed_stream(spark: SparkSession, source_dir: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a stream of new files, with its declared schema."""
    reader = spark.readStream.schema(T.SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    if Zone(spark, source_dir).is_directory(path):
        return reader.parquet(path)
    # A table landed as a single file: watch its folder for that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def batch_entry(batch_id: int) -> str:
    return f"{batch_id:012d}"


def drain(stream: DataFrame, handle, checkpoint: str) -> None:
    """Run ``handle(batch_df, batch_id)`` over everything available, then stop."""
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


class Flow:
    """A zone table maintained from a stream, with its checkpoint beside it."""

    def __init__(self, spark: SparkSession, root: str):
        self.zone = Zone(spark, f"{root}/tables")
        self.checkpoint = f"{root}/checkpoints"

    def append_batches(self, stream: DataFrame, name: str, schema: StructType, transform) -> None:
        def handle(batch: DataFrame, batch_id: int) -> None:
            self.zone.append(name, transform(batch), schema, batch_entry(batch_id))
        drain(stream, handle, f"{self.checkpoint}/{name}")


def hourly_flow(stream: DataFrame, flow: Flow, agro: bool) -> None:
    """Append the hourly rows of every document as it arrives (no load-date mark)."""
    if agro:
        flow.append_batches(stream, "hourly_agro_meteo_data", T.HOURLY_AGRO_METEO_DATA,
                            weather.hourly_agro_weather)
    else:
        flow.append_batches(stream, "hourly_meteo_data", T.HOURLY_METEO_DATA, weather.hourly_weather)


def dedup_documents_flow(stream: DataFrame, flow: Flow) -> None:
    """Pass each (landing id, location) pair once; the target table is the seen-key state.

    Each batch drops its own repeats, then anti-joins the table as it was before
    this batch, so no key state grows inside the stream.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        entry = batch_entry(batch_id)
        seen = flow.zone.read("meteo_data", T.RAW_METEO, before=entry)
        fresh = loads.insert_if_absent(batch.dropDuplicates(KEYS), seen, KEYS)
        flow.zone.append("meteo_data", fresh, T.RAW_METEO, entry)
    drain(stream, handle, f"{flow.checkpoint}/meteo_data")


def soil_profile_flow(stream: DataFrame, flow: Flow, run_ts: datetime) -> None:
    """Keep per (field, depth) the largest mean per property over all documents so far.

    The running maxima live in Spark's state store (kept in the checkpoint across
    restarts). Each batch appends its changed groups; as maxima only grow, the largest value
    is the current one, which ``current_profiles`` picks on reading.
    """
    entries = soil.soil_layer_values(stream, keep=())
    aggs = [F.max(F.when(F.col("property_name") == p, F.col("mean_value"))).alias(p)
            for p in soil.PROFILE_COLUMNS]
    wide = entries.groupBy("field_id", "soil_depth").agg(*aggs)

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(
            "field_id", "soil_depth",
            *[soil.scale_soil_unit(F.col(p), p).alias(p) for p in soil.PROFILE_COLUMNS],
            soil.local_load_time(run_ts).alias("created_on"))
        flow.zone.append("soil_data", changed, T.SOIL_DATA, batch_entry(batch_id))

    query = (wide.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", f"{flow.checkpoint}/soil_data")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_profiles(flow: Flow) -> DataFrame:
    """One profile per field and depth out of all that a soil profile flow has written."""
    values = [F.max(c).alias(c) for c in (*soil.PROFILE_COLUMNS, "created_on")]
    return flow.zone.read("soil_data", T.SOIL_DATA).groupBy("field_id", "soil_depth").agg(*values)


def vegetation_flow(stream: DataFrame, tiles: DataFrame, sidecars: DataFrame, flow: Flow) -> None:
    """Index rows and rejects for each batch of catalogue rows, against the files present."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        entry = batch_entry(batch_id)
        wanted = tiles.join(batch.select("image_path").distinct(), "image_path", "left_semi")
        rows, rejects = vegetation.vegetation_indices(batch, wanted, sidecars, utc_now())
        flow.zone.append("vegetation_indices", rows, T.VEGETATION_INDICES, entry)
        flow.zone.append("vegetation_rejects", rejects, T.VEGETATION_REJECTS, entry)
    drain(stream, handle, f"{flow.checkpoint}/vegetation_indices")


def _flow(spark: SparkSession, label: str, root: str | None) -> Flow:
    """The flow kept under ``root``, continued where it stopped, or a new one in the shared folder."""
    return Flow(spark, root or shared_folder(spark, label))


def stream_hourly_weather(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Hourly weather table maintained from the weather document stream."""
    flow = _flow(spark, "stream_hourly_weather", root)
    hourly_flow(landed_stream(spark, source_dir, "meteo_data"), flow, agro=False)
    return flow.zone.read("hourly_meteo_data", T.HOURLY_METEO_DATA)


def stream_hourly_agro_weather(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Hourly soil-weather table maintained from the soil-weather document stream."""
    flow = _flow(spark, "stream_hourly_agro_weather", root)
    hourly_flow(landed_stream(spark, source_dir, "agro_meteo_data"), flow, agro=True)
    return flow.zone.read("hourly_agro_meteo_data", T.HOURLY_AGRO_METEO_DATA)


def stream_dedup_weather_documents(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Weather documents passed once per (landing id, location)."""
    flow = _flow(spark, "stream_dedup_weather_documents", root)
    dedup_documents_flow(landed_stream(spark, source_dir, "meteo_data"), flow)
    return flow.zone.read("meteo_data", T.RAW_METEO)


def stream_soil_profile(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Soil profiles maintained from the soil document stream."""
    flow = _flow(spark, "stream_soil_profile", root)
    soil_profile_flow(landed_stream(spark, source_dir, "soil_responses"), flow, utc_now())
    return current_profiles(flow).select(*T.SOIL_DATA.fieldNames())


def stream_vegetation_indices(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Index rows maintained from the catalogue stream."""
    flow = _flow(spark, "stream_vegetation_indices", root)
    vegetation_flow(landed_stream(spark, source_dir, "satellite_metadata"),
                    read_source(spark, source_dir, "scene_tiles"),
                    read_source(spark, source_dir, "scene_sidecars"), flow)
    return flow.zone.read("vegetation_indices", T.VEGETATION_INDICES)


def stream_field_tasks_staging(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Staging field tasks fed from the task stream, each task once (no mark)."""
    flow = _flow(spark, "stream_field_tasks_staging", root)
    flow.append_batches(landed_stream(spark, source_dir, "field_tasks"), "field_tasks", T.FIELD_TASKS,
                        lambda b: conform(b, T.FIELD_TASKS))
    return flow.zone.read("field_tasks", T.FIELD_TASKS)
