"""Farm tables read over JDBC from an in-process embedded database (no server)."""

from __future__ import annotations

import uuid

from agrolake.plans import catalog, zone_jobs
from agrolake.sources import tables as T
from agrolake.sources.database import read_database_query, read_database_table
from agrolake.sources.zones import Run, Zone, shared_folder

DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_partitioned_read_and_replica(spark):
    url = f"jdbc:derby:memory:farm{uuid.uuid4().hex[:8]};create=true"
    # Crop rows made up for the test.
    crops = spark.createDataFrame([(i, f"crop {i} ") for i in range(1, 41)], T.CROPS)
    crops.write.jdbc(url, "CROPS", properties=DRIVER)
    cols = "crop_id bigint, crop_name string"
    read = read_database_table(spark, url, "CROPS", cols, properties=DRIVER, partition_column="CROP_ID",
                               lower_bound=1, upper_bound=40, num_partitions=4)
    assert read.rdd.getNumPartitions() == 4
    assert sorted(tuple(r) for r in read.collect()) == sorted(tuple(r) for r in crops.collect())
    query = read_database_query(spark, url, 'SELECT "crop_id", "crop_name" FROM CROPS WHERE "crop_id" > 30', cols,
                                properties=DRIVER)
    assert query.count() == 10
    zone = Zone(spark, shared_folder(spark, "jdbc-replica"))
    spec = next(r for r in catalog.FARM_REPLICAS if r.name == "crops")
    assert zone_jobs.replicate(read, zone, spec, Run()).count() == 40
    assert zone_jobs.replicate(read, zone, spec, Run()).count() == 0
