"""What counts as a JSON value, and values in Avro with a schema-registry header; all made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import struct

from pyspark.sql import functions as F

from tidemark.functions.scalar import is_json, is_json_object
from tidemark.sources.registry import Body, decode_framed, reader

TEXTS = [
    '{"a":1}', ' {"a":[1,{"b":null}]}\n', "null", "1", '"x"', "[1]", '{"a":1,"a":2}', '{"a":1e400}', "-0", '{"a":"\\ud83d"}', '{"x":"' + "y" * 50_000 + '"}', "[" * 900 + "]" * 900,
    "{'a':1}", '{"op":"u"} ] x', '{"op":"u"} x', '{"a":1}{"b":2}', '{"a":1}}', "1,2", "1],[2", "", "  ", "[1,2", '{"a":', "[1,]", '{"a":1,}', "{,}", "{a:1}", '{"a":01}', '{"a":"\t"}', '{"a":NaN}', "NaN", '{"a":tru}', '{"a":"\\q"}', "// c\n1", '"',
]


def valid(text):
    def no_constant(name):
        raise ValueError(name)

    try:
        json.loads(text, parse_constant=no_constant)
    except ValueError:
        return False
    return True


def test_json_check_is_strict(spark):
    rows = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(TEXTS)] + [(-1, None), (-2, b'{"a":"\xff"}')], "i int, value binary")
    found = {r["i"]: (r["j"], r["o"]) for r in rows.select("i", is_json(F.col("value")).alias("j"), is_json_object(F.col("value")).alias("o")).collect()}
    assert found == {i: (valid(t), valid(t) and t.strip().startswith("{")) for i, t in enumerate(TEXTS)} | {-1: (False, False), -2: (False, False)}


IMAGE = [{"name": "ID", "type": "int"}, {"name": "NAME", "type": ["null", "string"]}]


def envelope(*extra):
    image = {"type": "record", "name": "Row", "namespace": "db", "fields": [*IMAGE, *extra]}
    fields = {"op": "string", "before": ["null", image], "after": ["null", "db.Row"], "ts_ms": ["null", "long"]}
    return json.dumps({"type": "record", "name": "Envelope", "fields": [{"name": n, "type": t} for n, t in fields.items()]})


SCHEMAS = {7: envelope(), 300: envelope({"name": "EMAIL", "type": ["string", "null"]}, {"name": "NOTES", "type": {"type": "array", "items": "double"}})}
OLD = struct.pack(">bi", 0, 7) + b"\x02u\x02\x05\x00\x02\x05\x02\x04\xc3\xa9\x02\x80\x01"  # {op u, before (-3, null), after (-3, "é"), ts 64}
NEW = struct.pack(">bi", 0, 300) + b"\x02c\x00\x02\x02\x00\x00\x06a@x\x02" + struct.pack("<d", 0.5) + b"\x00\x00"
BAD = [b"", b"\0\0\0", struct.pack(">bi", 0, 8) + OLD[5:], struct.pack(">bi", 1, 7) + OLD[5:], OLD[:-1], OLD + b"\0", b'{"op":"u"}', struct.pack(">bi", 0, 7) + b"\x02u\x08"]


def test_two_schema_versions_become_one_type(spark):
    noon = dt.datetime(2026, 3, 1, 12)
    rows = [(None, v, "t", 0, i, noon, 0) for i, v in enumerate([OLD, NEW, None, *BAD])]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    changes, bad = decode_framed(records, SCHEMAS)
    found = [tuple(r) for r in changes.select("offset", "schema_id", "before", "after", "op", "ts_ms").orderBy("offset").collect()]
    assert found == [(0, 7, (-3, None, None), (-3, "é", None), "u", 64), (1, 300, None, (1, None, "a@x"), "c", None)]
    assert [(r["offset"], bytes(r["value"])) for r in bad.orderBy("offset").collect()] == list(enumerate(BAD, 3))
    assert decode_framed(records.limit(0), SCHEMAS)[0].collect() == []


def test_every_kind_of_avro_type():
    parts = {
        "flag": ("boolean", b"\x01", True),
        "kind": ({"type": "enum", "name": "Kind", "symbols": ["A", "B"]}, b"\x02", "B"),
        "code": ({"type": "fixed", "name": "Code", "size": 2}, b"xy", b"xy"),
        "tags": ({"type": "map", "values": "int"}, b"\x01\x06\x02k\x03\x00", {"k": -2}),
        "part": ("float", struct.pack("<f", 1.5), 1.5),
        "time": ({"type": "long", "logicalType": "timestamp-millis"}, b"\xfe\xff\xff\xff\xff\xff\xff\xff\xff\x01", 2**63 - 1),
        "raw": ("bytes", b"\x04\x00\x01", b"\0\1"),
    }
    read = reader({"type": "record", "name": "R", "fields": [{"name": n, "type": t} for n, (t, _, _) in parts.items()]})
    assert read(Body(b"".join(data for _, data, _ in parts.values()))) == {n: value for n, (_, _, value) in parts.items()}
