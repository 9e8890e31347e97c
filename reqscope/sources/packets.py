"""Landed packets: reading them and decoding them into messages.

A packet is one datagram as a listener landed it: its feed, its arrival time
and the encoded request message.  Packets are read with a declared schema
from Parquet, as a batch or as a stream of landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reqscope.schemas import MESSAGE_FIELDS, PACKETS
from reqscope.sources import wire


def read_packets(spark: SparkSession, path: str, streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Packets from Parquet at ``path``, as a batch or a stream of landed files."""
    if streaming:
        reader = spark.readStream.schema(PACKETS)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(path)
    return spark.read.schema(PACKETS).parquet(path)


def decode_schema(fields: list[str] | None = None, keep_payload: bool = False) -> T.StructType:
    """Schema of the decoded messages for the chosen fields."""
    chosen = {n for n, _, _ in wire.output_fields(fields)}
    extra = [PACKETS["payload"]] if keep_payload else []
    return T.StructType(
        [PACKETS["feed"], PACKETS["received_at"]]
        + extra
        + [f for f in MESSAGE_FIELDS.fields if f.name in chosen]
        + [T.StructField("error", T.StringType())]
    )


def decode_wire(packets: DataFrame, fields: list[str] | None = None, keep_payload: bool = False) -> DataFrame:
    """Parse each payload; carry feed and arrival time (and the payload) through.

    The result has the message fields (all used fields by default) and
    ``error``: null when the bytes decoded, else ``'undecodable'``.  Filters
    on feed and time should be applied to ``packets`` first, since they do
    not cross the Python step.
    """
    schema = decode_schema(fields, keep_payload)
    source = packets.select("feed", "received_at", "payload")
    return source.mapInArrow(lambda it: wire.decode_batches(it, fields, keep_payload), schema)


def _ids_below(ids: F.Column, bound: F.Column) -> F.Column:
    return F.forall(ids, lambda n: n < bound)


def rejection_reason() -> F.Column:
    """Why a decoded message cannot become a request row, or null.

    'bad id' when a used tag or timer-tag id is outside the dictionary,
    else 'short array' when a parallel array is too short or the timer tag
    counts overrun the id lists.  Surplus items are ignored.
    """
    c = F.col
    words = F.size(c("dictionary"))
    tags = F.size(c("tag_name"))
    timers = F.size(c("timer_hit_count"))
    used_timer_tags = F.aggregate(F.slice(c("timer_tag_count"), 1, timers), F.lit(0).cast("bigint"), lambda a, x: a + x)
    names_used = F.least(used_timer_tags, F.size(c("timer_tag_name")).cast("bigint")).cast("int")
    values_used = F.least(used_timer_tags, F.size(c("timer_tag_value")).cast("bigint")).cast("int")
    bad_id = (
        ~_ids_below(c("tag_name"), words)
        | ~_ids_below(F.slice(c("tag_value"), 1, tags), words)
        | ~_ids_below(F.slice(c("timer_tag_name"), 1, names_used), words)
        | ~_ids_below(F.slice(c("timer_tag_value"), 1, values_used), words)
    )
    short = (
        (F.size(c("tag_value")) < tags)
        | (F.size(c("timer_value")) < timers)
        | (F.size(c("timer_tag_count")) < timers)
        | (used_timer_tags > F.size(c("timer_tag_name")))
        | (used_timer_tags > F.size(c("timer_tag_value")))
    )
    return F.when(bad_id, F.lit("bad id")).when(short, F.lit("short array"))


def decode_packets(packets: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Decode and validate every packet: one row per packet, repeats kept.

    Accepted packets have ``error`` null and every message field set (absent
    fields as '', 0 or empty); rejected ones have a reason in ``error`` and
    all fields null.  With ``keep_payload`` the bytes of rejected packets are
    kept in ``payload`` (null for accepted ones) for the quarantine, and
    every packet's size in ``payload_bytes``.
    """
    decoded = decode_wire(packets, keep_payload=keep_payload)
    error = F.coalesce(F.col("error"), rejection_reason())
    # Produced through a one-element inline so that filters on ``error``
    # stay above it instead of re-running the validation.
    decoded = decoded.select(F.inline(F.array(F.struct(*[F.col(c) for c in decoded.columns if c != "error"], error.alias("error")))))
    fields = [f.name for f in MESSAGE_FIELDS.fields]
    accepted = F.col("error").isNull()
    payload = (
        [F.when(~accepted, F.col("payload")).alias("payload"), F.octet_length("payload").cast("bigint").alias("payload_bytes")]
        if keep_payload
        else []
    )
    return decoded.select(
        "feed",
        "received_at",
        *payload,
        *[F.when(accepted, F.col(n)).alias(n) for n in fields],
        "error",
    )


def accepted(messages: DataFrame) -> DataFrame:
    """Messages that passed decoding and validation."""
    return messages.where(F.col("error").isNull())


def rejects(messages: DataFrame) -> DataFrame:
    """Quarantine rows of messages decoded with ``keep_payload``."""
    return messages.where(F.col("error").isNotNull()).select(
        "feed", "received_at", "payload", F.col("error").alias("reason")
    )


def packet_rejects(packets: DataFrame) -> DataFrame:
    """Packets that cannot become request rows, with the reason: a quarantine."""
    return rejects(decode_packets(packets, keep_payload=True))
