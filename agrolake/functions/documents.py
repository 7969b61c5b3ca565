"""Typed views of the JSON documents the services return.

Each document is parsed once with ``from_json`` against a schema holding only the
paths the jobs read. Leaves are read as text and cast under ANSI rules, so a
number sent as text (``"89.56"``) is accepted, while a malformed number (``"1,5"``)
fails the job instead of being read as another value. ``FAILFAST`` makes a
document whose shape contradicts the schema (``hours`` not an array) fail too.
Keys are case-sensitive; a missing key reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

FAILFAST = {"mode": "FAILFAST"}

# Weather measures: document key -> column name.
WEATHER_MEASURES = {
    "airTemperature": "air_temperature",
    "humidity": "humidity",
    "precipitation": "precipitation",
    "pressure": "pressure",
}
# Soil-weather measures: document key -> column name.
AGRO_WEATHER_MEASURES = {
    "soilMoisture": "soil_moisture",
    "soilMoisture10cm": "soil_moisture_10cm",
    "soilTemperature": "soil_temperature",
    "soilTemperature10cm": "soil_temperature_10cm",
}
# The weather source whose value is kept.
WEATHER_SOURCE = "sg"

# Soil properties kept from the soil service, in request order.
SOIL_PROPERTIES = ["bdod", "cec", "clay", "nitrogen", "phh2o", "sand", "silt", "soc"]
# Soil depths requested from the soil service, in request order.
SOIL_DEPTHS = ["0-5cm", "0-15cm", "15-30cm"]


def hours_schema(measures: dict[str, str], source: str = WEATHER_SOURCE) -> StructType:
    per_source = StructType([StructField(source, StringType())])
    hour = StructType(
        [StructField("time", StringType())] + [StructField(k, per_source) for k in measures]
    )
    return StructType([StructField("hours", ArrayType(hour))])


def _struct(**members) -> StructType:
    return StructType([StructField(k, v) for k, v in members.items()])


SOIL_SCHEMA = _struct(properties=_struct(layers=ArrayType(_struct(
    name=StringType(),
    depths=ArrayType(_struct(label=StringType(), values=_struct(mean=StringType()))),
))))

SIDECAR_SCHEMA = _struct(request=_struct(payload=_struct(input=_struct(data=ArrayType(_struct(
    dataFilter=_struct(timeRange=StructType([StructField("from", StringType()),
                                              StructField("to", StringType())]))
)))))) 


def json_payload(value: Column) -> Column:
    """A structured value serialised as JSON text for landing (replies are kept as text)."""
    return F.to_json(value)


def parse_hours(doc: Column, measures: dict[str, str]) -> Column:
    return F.from_json(doc, hours_schema(measures), FAILFAST)


def parse_soil(doc: Column) -> Column:
    return F.from_json(doc, SOIL_SCHEMA, FAILFAST)


def zone_less_time(text: Column) -> Column:
    """ISO time text to a wall-clock timestamp: date and clock kept, offset dropped.

    ``2024-03-17T05:00:00+02:00`` gives ``2024-03-17 05:00:00``.
    """
    return text.cast("timestamp_ntz")


def scene_time_range(content: Column) -> Column:
    """``struct<interval_from, interval_to, is_valid>`` of a sidecar's first data element.

    The interval is invalid when the data array is missing or empty, or when the
    first element lacks a readable ``from`` or ``to``. Later elements are ignored.
    """
    first = F.get(F.from_json(content, SIDECAR_SCHEMA).getField("request")
                  .getField("payload").getField("input").getField("data"), 0)
    time_range = first.getField("dataFilter").getField("timeRange")
    start = time_range.getField("from").try_cast("timestamp_ntz")
    end = time_range.getField("to").try_cast("timestamp_ntz")
    valid = start.isNotNull() & end.isNotNull()
    return F.struct(
        F.when(valid, start).alias("interval_from"),
        F.when(valid, end).alias("interval_to"),
        F.coalesce(valid, F.lit(False)).alias("is_valid"),
    )
