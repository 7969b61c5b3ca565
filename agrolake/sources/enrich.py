"""Calling the soil and weather services for each point, as a Spark job.

The request table is spread over ``concurrency`` partitions; each task sends its
requests through a *transport*, a picklable callable ``transport(request: dict)
-> str`` returning the reply text. The service key lives inside the transport,
never in a column. A failed request or bad reply becomes a row with an ``error``
instead of stopping the run, and the result is written once before successes
and rejects are split, so each action does not call the service again.
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLY_SCHEMA = "entity_id bigint, payload string, error string"

Transport = Callable[[dict], str]


@dataclass(frozen=True)
class HttpTransport:
    """GET ``url`` with the parameters a service expects; optional key in a header.

    ``parameters`` names the request column behind each parameter; no other column is sent.
    """

    url: str
    parameters: dict[str, str]
    key: str | None = None
    key_header: str = "Authorization"
    timeout: float = 30.0

    def address(self, request: dict) -> str:
        sent = {name: request[column] for name, column in self.parameters.items() if request[column] is not None}
        return f"{self.url}?{urllib.parse.urlencode(sent, doseq=True)}"

    def __call__(self, request: dict) -> str:
        req = urllib.request.Request(self.address(request))
        if self.key:
            req.add_header(self.key_header, self.key)
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            return resp.read().decode("utf-8")


def _fetcher(transport: Transport, id_col: str):
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, payloads, errors = [], [], []
            for request in batch.to_pylist():
                ids.append(request[id_col])
                try:
                    text = transport({**request, "entity_id": request[id_col]})
                    json.loads(text)
                    payloads.append(text)
                    errors.append(None)
                except Exception as exc:  # a failed point must not stop the others
                    payloads.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pa.RecordBatch.from_pydict(
                {"entity_id": pa.array(ids, pa.int64()), "payload": pa.array(payloads, pa.string()),
                 "error": pa.array(errors, pa.string())})
    return fetch


def enrich_points(requests: DataFrame, transport: Transport, id_col: str,
                  concurrency: int = 8) -> DataFrame:
    """Replies for each request row: (entity_id, payload, error).

    ``concurrency`` bounds the number of tasks calling the service at once.
    Materialise the result (write it) before using it more than once.
    """
    spread = requests.repartition(concurrency, F.col(id_col))
    return spread.mapInArrow(_fetcher(transport, id_col), REPLY_SCHEMA)


def split_replies(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Successful replies and failed ones."""
    return replies.filter(F.col("error").isNull()), replies.filter(F.col("error").isNotNull())
