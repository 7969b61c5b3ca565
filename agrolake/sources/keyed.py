"""Zone tables whose rows are replaced by key while all other rows stay where they are.

A write adds one batch of rows and then, under the same entry id, the list of the keys
whose earlier rows it replaces. That list is also what commits the batch: rows without one
are never read, so a write that broke off leaves no trace. Readers leave out the replaced
rows by an anti join with the lists, which hold keys only and stay small as long as few
rows are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from agrolake.sources.tables import empty
from agrolake.sources.zones import Run, Zone

BATCH_ID = "batch_id"


class KeyedTable:
    """A table of ``zone`` in which all rows of one ``key`` value belong together."""

    def __init__(self, zone: Zone, name: str, schema: StructType, key: str):
        self.zone, self.name, self.schema, self.key = zone, name, schema, key
        batch = StructField(BATCH_ID, StringType())
        self._stored = StructType([*schema.fields, batch])
        self._lists = f"{name}_replaced"
        self._list_schema = StructType([schema[key], batch])

    def _current(self, before: str | None) -> DataFrame:
        lists = self.zone.live_paths(self._lists, before)
        if not lists:
            return empty(self.zone.spark, self._stored)
        batches = [f"{self.zone.path(self.name)}/{path.rsplit('/', 1)[1]}" for path in lists]
        replaced = self.zone.read(self._lists, self._list_schema, before)
        return self.zone.spark.read.schema(self._stored).parquet(*batches).join(
            replaced, [self.key, BATCH_ID], "left_anti")

    def read(self, before: str | None = None) -> DataFrame:
        """The current rows; ``before`` leaves out what the given entry and later ones changed."""
        return self._current(before).select(*self.schema.fieldNames())

    def put(self, rows: DataFrame, run: Run) -> DataFrame:
        """Write ``rows`` in place of all earlier rows with their keys; returns them as written."""
        entry = run.next_entry()
        written = self.zone.append(self.name, rows.withColumn(BATCH_ID, F.lit(entry)), self._stored, entry)
        replaced = self._current(entry).select(self.key, BATCH_ID).join(
            written.select(self.key).distinct(), self.key, "left_semi").distinct()
        self.zone.append(self._lists, replaced, self._list_schema, entry)
        return written.select(*self.schema.fieldNames())

    def compact(self, run: Run) -> None:
        """Rewrite the current rows as one snapshot, so that reads skip all earlier batches and lists."""
        entry = run.next_entry()
        self.zone.replace(self.name, self._current(entry).withColumn(BATCH_ID, F.lit(entry)), self._stored, entry)
        self.zone.replace(self._lists, empty(self.zone.spark, self._list_schema), self._list_schema, entry)
