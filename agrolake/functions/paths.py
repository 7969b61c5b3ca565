"""Zone paths of scene files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LANDING_SEGMENT = "/landing/"
RAW_SEGMENT = "/raw_zone/"


def rewrite_zone_path(path: Column, source: str = LANDING_SEGMENT, target: str = RAW_SEGMENT) -> Column:
    """Replace every occurrence of ``source`` by ``target``, left to right, case-sensitive."""
    return F.replace(path, F.lit(source), F.lit(target))
