"""Posting bodies from Spark tasks, with at-least-once delivery.

Each task posts the bodies it built and raises when a post fails, which
fails the task and, after Spark's retries, the batch: no body is dropped
silently.  A retried task rebuilds and reposts the same bodies under the
same keys, so a retry can repeat whole bodies but never splits one.

Two transports are provided: ``HttpTransport`` for a real endpoint, and
``RecordingTransport``, which lets Spark write the requests it would send to a
folder in any file system that Spark reaches.  A batch delivered again
replaces its record.  The recorder is what runs without an endpoint use.
"""

from __future__ import annotations

import time
import urllib.parse
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECEIPT_SCHEMA = "body_key string, items int, bytes bigint"
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


class DeliveryError(RuntimeError):
    """A body could not be delivered."""


@dataclass(frozen=True)
class HttpTransport:
    """POST bodies to an HTTP endpoint.

    A network error or a non-2xx reply is retried up to ``attempts`` times
    with doubling pauses; after that the post raises, failing the task.
    """

    timeout_seconds: float = 30.0
    attempts: int = 3
    backoff_seconds: float = 1.0

    def _once(self, url: str, content_type: str, body: bytes) -> int:
        request = urllib.request.Request(url, data=body, method="POST", headers={"Content-Type": content_type})
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as reply:
            return reply.status

    def post(self, url: str, content_type: str, key: str, body: str) -> None:
        data = body.encode("utf-8")
        problem = ""
        for attempt in range(max(1, self.attempts)):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            try:
                status = self._once(url, content_type, data)
            except Exception as exc:
                problem = f"failed: {exc}"
                continue
            if 200 <= status < 300:
                return
            problem = f"answered {status}"
        raise DeliveryError(f"post of body {key} to {url} {problem}")


@dataclass(frozen=True)
class RecordingTransport:
    """Record the requests of each batch as JSON lines in ``<folder>/batch=<key>``."""

    folder: str

    def record(self, bodies: DataFrame, url: str, content_type: str) -> dict:
        """Write all of ``bodies`` in one job and return totals."""
        batch = F.regexp_extract("body_key", r"^(.*)-p\d+-\d+$", 1)
        requests = bodies.select(
            F.col("body_key").alias("key"), F.lit(url).alias("url"), F.lit(content_type).alias("content_type"), "body", "items", "bytes", batch.alias("batch")
        )
        sent = Observation()
        totals = [F.count("*").alias("bodies"), F.sum("items").alias("items"), F.sum("bytes").alias("bytes")]
        writer = requests.observe(sent, *totals).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch").json(self.folder)
        return {name: value or 0 for name, value in sent.get.items()}


def insert_url(sink_url: str, table: str) -> str:
    """The table store's URL with the insert statement in its ``query`` parameter."""
    statement = f"INSERT INTO {table} FORMAT JSONEachRow"
    sep = "&" if "?" in sink_url else "?"
    return sink_url + sep + urllib.parse.urlencode({"query": statement})


def deliver(bodies: DataFrame, transport, url: str, content_type: str) -> dict:
    """Post every body of ``bodies`` (from ``make_bodies``) and return totals.

    Runs as one Spark job; a failed post fails it.
    """
    if isinstance(transport, RecordingTransport):
        return transport.record(bodies, url, content_type)

    def post_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys = b.column("body_key").to_pylist()
            for key, body in zip(keys, b.column("body").to_pylist()):
                transport.post(url, content_type, key, body)
            yield b.select(["body_key", "items", "bytes"])

    receipts = bodies.mapInArrow(post_partition, RECEIPT_SCHEMA)
    row = receipts.agg(
        F.count("*").alias("bodies"), F.sum("items").alias("items"), F.sum("bytes").alias("bytes")
    ).first()
    return {"bodies": row["bodies"], "items": row["items"] or 0, "bytes": row["bytes"] or 0}


def recorded_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The requests a ``RecordingTransport`` recorded, one row per body."""
    try:
        return spark.read.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").json(folder)
    except AnalysisException:
        return spark.createDataFrame([], RECORD_SCHEMA)
