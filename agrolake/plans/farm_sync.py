"""Making farm replicas equal to their sources, with every old row version kept.

The nightly loads only insert. This job also carries updates and deletions over.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from agrolake.functions.load_columns import loaded_at
from agrolake.plans.catalog import Replica
from agrolake.sources.tables import conform, empty
from agrolake.sources.zones import SNAPSHOT, Run, Zone, stored


def replica_changes(source: DataFrame, replica: DataFrame, spec: Replica) -> DataFrame:
    """Rows that differ: key, change, changed_columns (updates only), and the row as it was and as it is.

    Two NULLs are equal. Both tables hold a key once.
    """
    row = F.struct(*spec.schema.fieldNames())
    both = conform(replica, spec.schema).select(spec.key, row.alias("old")).join(
        conform(source, spec.schema).select(spec.key, row.alias("new")), spec.key, "full")
    differing = reduce(lambda a, b: a + b, [
        (~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))).cast("bigint") for c in spec.schema.fieldNames()])
    change = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
              .when(differing > 0, "update"))
    return both.withColumn("change", change).filter("change is not null").select(
        spec.key, "change", F.when(F.col("change") == "update", differing).alias("changed_columns"), "old", "new")


def _history_schema(spec: Replica) -> StructType:
    return StructType([*spec.schema.fields, StructField("change", StringType()),
                       StructField("replaced_on", TimestampNTZType())])


def replica_history(zone: Zone, spec: Replica) -> DataFrame:
    """Old versions of altered and removed rows, with what replaced them and when.

    History is written just before the snapshot it belongs to; only that of committed
    snapshots counts, so a run that broke off between the two leaves no false versions.
    """
    name, schema = f"{spec.name}_history", _history_schema(spec)
    snapshots = {entry[2:] for entry, _ in zone.entries(spec.name) if entry.startswith(SNAPSHOT)}
    paths = [path for entry, path in zone.entries(name) if entry[2:] in snapshots]
    return zone.spark.read.schema(schema).parquet(*paths) if paths else empty(zone.spark, schema)


def sync_replica(source: DataFrame, zone: Zone, spec: Replica, run: Run) -> DataFrame:
    """Make one replica equal to its source; returns its changes. Without any, nothing is written."""
    entry = run.next_entry()
    replica = zone.read(spec.name, spec.schema, before=entry)
    changes = stored(replica_changes(source, replica, spec), "replica-changes")
    if not changes.isEmpty():
        old = changes.filter("old is not null").select("old.*", "change", loaded_at(run.run_ts).alias("replaced_on"))
        zone.append(f"{spec.name}_history", old, _history_schema(spec), entry)
        state = replica.join(changes.select(spec.key), spec.key, "left_anti").unionByName(
            changes.filter("new is not null").select("new.*"))
        zone.replace(spec.name, state, spec.schema, entry)
    return changes


def sync_replicas(sources: dict[str, DataFrame], zone: Zone, run: Run, specs: list[Replica]) -> DataFrame:
    """Make all replicas equal to their sources; one row per row added, altered or removed."""
    return reduce(DataFrame.unionByName, [
        sync_replica(sources[spec.source], zone, spec, run).select(
            F.lit(spec.source).alias("table_name"), F.col(spec.key).alias("id"), "change", "changed_columns")
        for spec in specs])
