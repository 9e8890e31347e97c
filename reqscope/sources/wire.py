"""Decoding of request packets inside Spark tasks.

The request message is a proto3 message.  Its descriptor is built in code
(no generated module or compiler is needed on the executors), once per
Python worker, and each Arrow batch of payloads is parsed with the installed
protocol-buffer runtime.  Only this step runs in Python; everything that
follows works on the decoded columns in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa

# The request message: (field name, field number, wire type, repeated).
# Field 18 nests the same message; 22 and 23 are per-timer CPU times.  They
# are part of the wire schema, so they are parsed, but no job uses them.
REQUEST_FIELDS = [
    ("hostname", 1, "string", False),
    ("server_name", 2, "string", False),
    ("script_name", 3, "string", False),
    ("request_count", 4, "uint32", False),
    ("document_size", 5, "uint32", False),
    ("memory_peak", 6, "uint32", False),
    ("request_time", 7, "float", False),
    ("ru_utime", 8, "float", False),
    ("ru_stime", 9, "float", False),
    ("timer_hit_count", 10, "uint32", True),
    ("timer_value", 11, "float", True),
    ("timer_tag_count", 12, "uint32", True),
    ("timer_tag_name", 13, "uint32", True),
    ("timer_tag_value", 14, "uint32", True),
    ("dictionary", 15, "string", True),
    ("status", 16, "uint32", False),
    ("memory_footprint", 17, "uint32", False),
    ("requests", 18, "message", True),
    ("schema", 19, "string", False),
    ("tag_name", 20, "uint32", True),
    ("tag_value", 21, "uint32", True),
    ("timer_ru_utime", 22, "float", True),
    ("timer_ru_stime", 23, "float", True),
]

UNUSED_FIELDS = {"requests", "timer_ru_utime", "timer_ru_stime"}

_ARROW_TYPES = {"string": pa.string(), "uint32": pa.int64(), "float": pa.float32()}


@lru_cache(maxsize=1)
def request_class():
    """The message class of the request, built from a descriptor made in code."""
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    field_proto = descriptor_pb2.FieldDescriptorProto
    kinds = {
        "string": field_proto.TYPE_STRING,
        "uint32": field_proto.TYPE_UINT32,
        "float": field_proto.TYPE_FLOAT,
        "message": field_proto.TYPE_MESSAGE,
    }
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="reqscope_request.proto", package="reqscope.wire", syntax="proto3"
    )
    message = file_proto.message_type.add(name="Request")
    for name, number, kind, repeated in REQUEST_FIELDS:
        field = message.field.add(
            name=name,
            number=number,
            type=kinds[kind],
            label=field_proto.LABEL_REPEATED if repeated else field_proto.LABEL_OPTIONAL,
        )
        if kind == "message":
            field.type_name = ".reqscope.wire.Request"
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("reqscope.wire.Request"))


def output_fields(fields: list[str] | None = None) -> list[tuple[str, str, bool]]:
    """The decoded fields to emit, in wire order; all used fields by default."""
    chosen = [(n, k, r) for n, _, k, r in REQUEST_FIELDS if n not in UNUSED_FIELDS]
    if fields is not None:
        wanted = set(fields)
        chosen = [f for f in chosen if f[0] in wanted]
    return chosen


def arrow_schema(fields: list[tuple[str, str, bool]], keep_payload: bool = False) -> pa.Schema:
    """Arrow schema of a decoded batch."""
    cols = [pa.field("feed", pa.string()), pa.field("received_at", pa.timestamp("us", tz="UTC"))]
    if keep_payload:
        cols.append(pa.field("payload", pa.binary()))
    for name, kind, repeated in fields:
        t = _ARROW_TYPES[kind]
        cols.append(pa.field(name, pa.list_(t) if repeated else t))
    cols.append(pa.field("error", pa.string()))
    return pa.schema(cols)


_DEFAULTS = {"string": "", "uint32": 0, "float": 0.0}


def decode_batches(
    batches: Iterator[pa.RecordBatch], fields: list[str] | None = None, keep_payload: bool = False
) -> Iterator[pa.RecordBatch]:
    """Decode the ``payload`` column of each batch into message columns.

    Undecodable payloads (corrupt wire format, invalid UTF-8 in a string)
    give null fields and ``error = 'undecodable'``; absent fields give the
    proto3 defaults.  Only the fields present in a message are read, which
    keeps sparse messages (web-server packets carry few fields) cheap.
    """
    chosen = output_fields(fields)
    schema = arrow_schema(chosen, keep_payload)
    parse = request_class().FromString
    numbers = {name: number for name, number, _, _ in REQUEST_FIELDS}
    for batch in batches:
        payloads = batch.column("payload").to_pylist()
        n = len(payloads)
        columns = {name: ([None] * n if repeated else [_DEFAULTS[kind]] * n) for name, kind, repeated in chosen}
        slots = {numbers[name]: (columns[name], repeated) for name, _, repeated in chosen}
        errors: list[str | None] = [None] * n
        for i, payload in enumerate(payloads):
            try:
                message = parse(payload or b"")
            except Exception:
                errors[i] = "undecodable"
                for values in columns.values():
                    values[i] = None
                continue
            for descriptor, value in message.ListFields():
                slot = slots.get(descriptor.number)
                if slot is not None:
                    slot[0][i] = list(value) if slot[1] else value
        arrays = [batch.column("feed"), batch.column("received_at").cast(pa.timestamp("us", tz="UTC"))]
        if keep_payload:
            arrays.append(batch.column("payload"))
        for name, kind, repeated in chosen:
            t = _ARROW_TYPES[kind]
            values = columns[name]
            if repeated:
                values = [[] if v is None and e is None else v for v, e in zip(values, errors)]
            arrays.append(pa.array(values, type=pa.list_(t) if repeated else t))
        arrays.append(pa.array(errors, type=pa.string()))
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)
