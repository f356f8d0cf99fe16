"""Topic values in Avro with a schema-registry header.

Such a value is a zero byte, the number of the schema it was written with
(four bytes, big-endian) and the Avro encoding of one record.  Every value is
read with its own schema, and the result is fitted to one type by field name:
a field that a schema lacks is null, one that the type lacks is passed over.
So a new schema version needs its entry in the registry and nothing else.

Spark's Avro functions know neither the header nor several schemas in one
column, so values are decoded in Arrow batches.
"""

from __future__ import annotations

import json
import struct
import sys
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.spec import ACCOUNT_IMAGE

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no install of this package

#: A zero byte and the schema number.
HEADER = ">bi"


class Body:
    """Encoded data, read from front to back."""

    def __init__(self, data: bytes, at: int = 0):
        self.data, self.at = data, at

    def take(self, size: int) -> bytes:
        if size < 0 or self.at + size > len(self.data):
            raise ValueError("the value ends early")
        self.at += size
        return self.data[self.at - size : self.at]

    def number(self) -> int:
        """A whole number: seven bits a byte, lowest first, the sign in the last bit."""
        bits = shift = 0
        while True:
            byte = self.take(1)[0]
            bits |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return bits >> 1 ^ -(bits & 1)

    def items(self, item: Callable[[Body], Any]) -> list:
        """Blocks of items; a negative count is followed by the block's size in bytes."""
        out = []
        while count := self.number():
            if count < 0:
                count = -count
                self.number()
            out += [item(self) for _ in range(count)]
        return out


PLAIN: dict[str, Callable[[Body], Any]] = {
    "null": lambda body: None,
    "boolean": lambda body: body.take(1) != b"\0",
    "int": Body.number,
    "long": Body.number,
    "float": lambda body: struct.unpack("<f", body.take(4))[0],
    "double": lambda body: struct.unpack("<d", body.take(8))[0],
    "bytes": lambda body: body.take(body.number()),
    "string": lambda body: body.take(body.number()).decode(),
}


def reader(schema: Any, named: dict[str, Callable[[Body], Any]] | None = None) -> Callable[[Body], Any]:
    """A function that reads one value of an Avro schema, records as dictionaries."""
    named = {} if named is None else named
    if isinstance(schema, str):
        return PLAIN.get(schema) or (lambda body: named[schema](body))  # a type may refer to itself
    if isinstance(schema, list):
        branches = [reader(branch, named) for branch in schema]
        return lambda body: branches[body.number()](body)
    kind = schema["type"]
    if kind == "array":
        item = reader(schema["items"], named)
        return lambda body: body.items(item)
    if kind == "map":
        value = reader(schema["values"], named)
        return lambda body: dict(body.items(lambda b: (PLAIN["string"](b), value(b))))
    if kind not in ("record", "enum", "fixed"):
        return reader(kind, named)
    if kind == "record":
        fields: list[tuple[str, Callable[[Body], Any]]] = []
        read = lambda body: {name: value(body) for name, value in fields}
    elif kind == "enum":
        read = lambda body: schema["symbols"][body.number()]
    else:
        read = lambda body: body.take(schema["size"])
    named[schema["name"]] = named[f"{schema.get('namespace', '')}.{schema['name']}"] = read
    if kind == "record":
        fields += [(field["name"], reader(field["type"], named)) for field in schema["fields"]]
    return read


def read_schemas(spark: SparkSession, path: str) -> dict[int, str]:
    """Registered schemas by number, from a Parquet table ``schema_id``, ``schema`` with a row for each version."""
    return {r["schema_id"]: r["schema"] for r in spark.read.parquet(path).select("schema_id", "schema").collect()}


def decode_framed(
    records: DataFrame, schemas: dict[int, str], image: T.StructType = ACCOUNT_IMAGE, topic: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Topic records with framed Avro values -> (envelopes, quarantine); batch or stream.

    Envelopes have ``topic, partition, offset, schema_id, before, after, op,
    ts_ms, record_ts``; null values are skipped.  Values without the header,
    with an unknown schema number or that do not decode to their last byte go
    to the quarantine as they are.
    """
    records = records.where(F.col("value").isNotNull() if topic is None else F.col("value").isNotNull() & (F.col("topic") == topic))
    envelope = T.StructType.fromDDL("op string, ts_ms bigint").add("before", image).add("after", image)
    place = records.select("topic", "partition", "offset", "timestamp", "value").schema
    kind = T.StructType([*place, T.StructField("schema_id", T.IntegerType()), T.StructField("envelope", envelope)])
    form = to_arrow_schema(kind)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {number: reader(json.loads(schema)) for number, schema in schemas.items()}

        def one(value: bytes) -> tuple[int | None, dict | None]:
            try:
                zero, number = struct.unpack_from(HEADER, value)
                body = Body(value, struct.calcsize(HEADER))
                found = readers[number](body)
                return (number, found) if zero == 0 and body.at == len(value) else (None, None)
            except (struct.error, KeyError, IndexError, ValueError):
                return None, None

        for batch in batches:
            numbers, found = zip(*map(one, batch.column("value").to_pylist()), strict=True) if len(batch) else ((), ())
            columns = [*batch.columns, pa.array(numbers, pa.int32()), pa.array(found, form.field("envelope").type)]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, form, strict=True)], schema=form)

    decoded = records.select(*place.names).mapInArrow(decode, kind)
    good = decoded.where("schema_id is not null").select("topic", "partition", "offset", "schema_id", *[f"envelope.{c}" for c in ("before", "after", "op", "ts_ms")], F.col("timestamp").alias("record_ts"))
    return good, decoded.where("schema_id is null").select(*place.names)
