"""The farm replicas and warehouse staging tables, as data.

One specification per table drives its read, its anti join or mark filter and
its write, so adding a table is a new entry here rather than a new job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

from agrolake.sources import tables as T


@dataclass(frozen=True)
class Replica:
    """An insert-only replica of a farm-database table, keyed on one id."""

    source: str
    name: str
    key: str
    schema: StructType


@dataclass(frozen=True)
class Snapshot:
    """A warehouse table loaded by full refresh."""

    name: str
    schema: StructType


@dataclass(frozen=True)
class Increment:
    """A warehouse table appended by high-water mark on created_on."""

    name: str
    schema: StructType


FIELDS_REPLICA = StructType([f for f in T.FARM_FIELDS.fields if f.name != "soil_grid_imported"])

# The seven further farm dimensions: table, key and name column.
OTHER_DIMENSIONS = [
    ("agent_types", "agent_type_id", "agent_type_name"),
    ("agents", "agent_id", "agent_name"),
    ("agro_organizations", "agro_organization_id", "agro_organization_name"),
    ("agrotechnical_operation_groups", "agrotechnical_operation_group_id",
     "agrotechnical_operation_group_name"),
    ("measurement_units", "measurement_unit_id", "measurement_unit_label"),
    ("production_types", "production_type_id", "production_type_name"),
    ("seasons", "season_id", "season_label"),
]


# The two dimensions that have a table of their own; the others share the lookup table.
OWN_TABLES = {"agents": T.AGENTS, "seasons": T.SEASONS}

OTHER_REPLICAS = [Replica(name, name, key, OWN_TABLES.get(name) or T.schema(f"{key} bigint, {label} string"))
                  for name, key, label in OTHER_DIMENSIONS]

# Nightly replica load order of the tables the farm database exports.
FARM_REPLICAS = [
    Replica("agrotechnical_operations", "agrotechnical_operations", "agrotechnical_operation_id",
            T.AGROTECHNICAL_OPERATIONS),
    Replica("crops", "crops", "crop_id", T.CROPS),
    Replica("varieties", "varieties", "variety_id", T.VARIETIES),
    Replica("meteo_locations", "meteo_locations", "meteo_location_id", T.METEO_LOCATIONS),
    Replica("farm_fields", "fields", "field_id", FIELDS_REPLICA),
    Replica("field_tasks", "field_tasks", "field_task_id", T.FIELD_TASKS),
]

STAGE_FIELDS = T.schema(
    "field_id bigint, agro_organization_id bigint, field_name string, area_ha decimal(11,2), "
    "field_polygon_wkt string, centroid_coordinates_wkt string, meteo_location_id bigint")
STAGE_METEO_LOCATIONS = T.schema(
    "meteo_location_id bigint, meteo_location_name string, meteo_coordinates_wkt string")

# Warehouse tables replaced on every load; native geometry text is not staged.
SNAPSHOTS = [
    Snapshot("agrotechnical_operations", T.AGROTECHNICAL_OPERATIONS),
    Snapshot("crops", T.CROPS),
    Snapshot("fields", STAGE_FIELDS),
    Snapshot("meteo_locations", STAGE_METEO_LOCATIONS),
    Snapshot("varieties", T.VARIETIES),
    Snapshot("soil_data", T.SOIL_DATA),
] + [Snapshot(r.name, r.schema) for r in OTHER_REPLICAS]

# Warehouse tables appended by their created_on mark; created_on is carried.
INCREMENTS = [
    Increment("field_tasks", T.FIELD_TASKS),
    Increment("hourly_meteo_data", T.HOURLY_METEO_DATA),
    Increment("hourly_agro_meteo_data", T.HOURLY_AGRO_METEO_DATA),
    Increment("vegetation_indices", T.VEGETATION_INDICES),
]
