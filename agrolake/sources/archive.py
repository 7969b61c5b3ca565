"""Archived service replies answering in place of the services, for runs without a network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolake.operators import loads


def archived_reply(request: dict) -> str:
    """Transport that answers with the reply archived for the requested point."""
    if request["archived"] is None:
        raise LookupError("no archived reply")
    return request["archived"]


def with_archive(points: DataFrame, archive: DataFrame, key: str, document: str, order: list[str]) -> DataFrame:
    """Requests with the latest archived document of their entity, if any."""
    latest = loads.last_per_key(archive, [key], [F.col(c) for c in order])
    return points.join(latest.select(key, F.col(document).alias("archived")), key, "left")
