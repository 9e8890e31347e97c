"""Live alerts for hosts that stop sending requests.

A silence is a stretch of more than some seconds between two packets of a
host, or since its last packet, measured up to the newest packet of any host.
Each host's silences are keyed state, and a timer on the packets' own clock
raises the alert while the silence lasts.  Packets may land in any order: a
late one shortens, splits or withdraws the alerts recorded before.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from reqscope.sources.packets import accepted, decode_packets, read_packets

ALERTS = "hostname string, last_seen timestamp, resumed_at timestamp, withdrawn boolean, version long"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Packets this much older than the newest are dropped; the watermark runs as far behind.
OLDEST_DAYS = 3650
START, END = -(2**63), 2**63 - 1

Gap = tuple[int, int]


def split_gaps(gaps: list[Gap], first: int, last: int, limit: int) -> list[Gap]:
    """Gaps longer than ``limit`` that are left by activity from ``first`` to ``last``, which has no such gap itself."""
    out = []
    for start, end in gaps:
        if last <= start or first >= end:
            out.append((start, end))
            continue
        out += [(a, b) for a, b in ((start, first), (last, end)) if b - a > limit]
    return out


def activity(batches: Iterator[pd.DataFrame], limit: int) -> Iterator[pd.DataFrame]:
    """Stretches of packets (hostname, at) without a gap over ``limit``, so that a busy host is a few rows."""
    for batch in batches:
        rows = batch.sort_values(["hostname", "at"])
        new = (rows["hostname"] != rows["hostname"].shift()) | (rows["at"].diff() > limit)
        spans = rows.groupby(new.cumsum().to_numpy()).agg(hostname=("hostname", "first"), first=("at", "min"), last=("at", "max"))
        yield spans.assign(clock=pd.to_datetime(spans["last"], unit="us", utc=True))


def _time(micros: int) -> dt.datetime | None:
    return None if micros == END else dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=micros)


class SilenceAlerts(StatefulProcessor):
    """Keeps a host's silences and gives out every change of its alerts, numbered by version."""

    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("silences", "starts array<bigint>, ends array<bigint>, raised boolean, version bigint")

    def _load(self) -> tuple[list[Gap], bool, int]:
        if not self.state.exists():
            return [(START, END)], False, 0
        starts, ends, raised, version = self.state.get()
        return list(zip(starts, ends)), raised, version

    def _save(self, gaps: list[Gap], raised: bool, version: int) -> None:
        self.state.update(([a for a, _ in gaps], [b for _, b in gaps], raised, version))

    def _due(self, last: int) -> int:
        """When the watermark shows that the newest packet is more than the limit after ``last``, in milliseconds."""
        return (last + self.limit) // 1000 + 1 - OLDEST_DAYS * 86_400_000

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        gaps, raised, version = self._load()
        before, open_since = _alerts(gaps, raised), gaps[-1][0]
        for row in rows:
            gaps = split_gaps(gaps, row.first, row.last, self.limit)
        if gaps[-1][0] != open_since:
            if open_since != START and not raised:
                self.handle.deleteTimer(self._due(open_since))
            self.handle.registerTimer(self._due(gaps[-1][0]))
            raised = False
        after = _alerts(gaps, raised)
        self._save(gaps, raised, version + 1)
        for last_seen in sorted(before.keys() | after.keys()):
            if before.get(last_seen) != after.get(last_seen):
                gone = last_seen not in after
                yield Row(hostname=key[0], last_seen=_time(last_seen), resumed_at=_time(after.get(last_seen, END)), withdrawn=gone, version=version + 1)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        gaps, raised, version = self._load()
        last = gaps[-1][0]
        if not raised and expiredTimerInfo.getExpiryTimeInMs() == self._due(last):
            self._save(gaps, True, version + 1)
            yield Row(hostname=key[0], last_seen=_time(last), resumed_at=None, withdrawn=False, version=version + 1)

    def close(self) -> None:
        pass


def _alerts(gaps: list[Gap], raised: bool) -> dict[int, int]:
    """Where the host's alerts begin and end; the open silence counts once its alert is raised."""
    return {a: b for a, b in gaps if a != START and (b != END or raised)}


def silent_host_stream(spark: SparkSession, landing: str, output: str, checkpoint: str, seconds: int = 300,
                       trigger_seconds: int = 60, available_now: bool = False,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Record an alert at ``output`` for each host silent for more than ``seconds``, and its end when the host returns.

    Reads the accepted packets of all feeds landed below ``landing``; packets
    without a host name are left out.  A silence is raised once, also over a
    restart.  ``recorded_alerts`` reads the result.
    """
    limit = seconds * 1_000_000
    packets = accepted(decode_packets(read_packets(spark, landing, streaming=True, max_files_per_trigger=max_files_per_trigger)))
    seen = packets.where("hostname != ''").select("hostname", F.unix_micros("received_at").alias("at"))
    spans = seen.mapInPandas(lambda batches: activity(batches, limit), "hostname string, first long, last long, clock timestamp")
    changes = (
        spans.withWatermark("clock", f"{OLDEST_DAYS} days")
        .groupBy("hostname")
        .transformWithState(SilenceAlerts(limit), ALERTS, "append", "eventTime")
    )
    writer = changes.writeStream.outputMode("append").format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    # Timers need this state store. A stream keeps the settings it started with.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def recorded_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Each silence as last recorded: hostname, last_seen, and resumed_at, which is null while it lasts."""
    newest = F.max_by(F.struct("resumed_at", "withdrawn"), "version").alias("newest")
    changes = spark.read.schema(ALERTS).parquet(output).groupBy("hostname", "last_seen").agg(newest)
    return changes.where("not newest.withdrawn").select("hostname", "last_seen", "newest.resumed_at")
