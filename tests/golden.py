"""A hand-made change log that exercises every rule of the apply policies.

The rows are made up for the tests: four snapshot reads, then inserts,
updates, deletes, a re-create, an update to null, a tie on change time, a
row without a key, a row without an operation and one late update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.spec import CHANGE_LOG_SCHEMA

# batch, seq, op, ts_ms, before (id, name), after (id, name)
EVENTS = [
    (0, 1, "r", 1000, None, (411, "Ines Okafor")),
    (0, 2, "r", 1000, None, (412, "Pavel Lindqvist")),
    (0, 3, "r", 1000, None, (413, "Mira Tanaka")),
    (0, 4, "r", 1000, None, (414, "Joao Figueira")),
    (1, 5, "c", 2000, None, (415, "Eve")),
    (1, 6, "u", 2100, (411, "Ines Okafor"), (411, "Sal")),
    (1, 7, "c", 2200, None, (416, "Fay")),
    (1, 8, "c", 2300, None, (417, "Gus")),
    (1, 9, "u", 2400, (417, "Gus"), (417, "Gustav")),
    (1, 10, "d", 2500, (412, "Pavel Lindqvist"), None),
    (2, 11, "d", 3000, (416, "Fay"), None),
    (2, 12, "c", 3100, None, (416, "Faye")),
    (2, 13, "u", 3200, (415, "Eve"), (415, None)),
    (2, 14, "u", 3300, (413, "Mira Tanaka"), (413, "Ed")),
    (2, 15, "u", 3300, (413, "Ed"), (413, "Eddie")),
    (2, 16, "u", 3400, None, None),
    (2, 17, None, 3500, None, (418, "Hal")),
    (3, 18, "u", 2350, (417, "Gus"), (417, "Late")),
]


def golden_log(spark: SparkSession) -> DataFrame:
    """The events as a landed log; batch ``b`` landed in hour ``b`` of 2026-03-01."""
    import datetime as dt

    def img(r):
        return None if r is None else (r[0], r[1], None)

    rows = []
    for batch, seq, op, ts, before, after in EVENTS:
        rows.append((seq, img(before), img(after), op, ts, dt.datetime(2026, 3, 1, batch, tzinfo=dt.timezone.utc), 2026, 3, 1, batch))
    return spark.createDataFrame(rows, CHANGE_LOG_SCHEMA)


EXPECTED_UPSERT = {411: "Sal", 413: "Eddie", 414: "Joao Figueira", 415: None, 416: "Faye", 417: "Gustav"}
EXPECTED_STRICT = {411: ["Sal"], 413: ["Eddie"], 415: ["Eve"], 416: ["Fay"], 417: ["Late"]}
EXPECTED_DELETE_INSERT = {411: ["Sal"], 413: ["Eddie"], 415: ["Eve"], 416: ["Fay", "Faye"], 417: ["Gustav"]}
EXPECTED_AS_OF_2500 = {411: "Sal", 412: "Pavel Lindqvist", 413: "Mira Tanaka", 414: "Joao Figueira", 415: "Eve", 416: "Fay", 417: "Gustav"}
EXPECTED_BY_OFFSET = {
    411: ("Sal", "u", 2100),
    412: ("Pavel Lindqvist", "d", 2500),
    413: ("Eddie", "u", 3300),
    414: ("Joao Figueira", "r", 1000),
    415: ("Eve", "u", 3200),
    416: ("Faye", "c", 3100),
    417: ("Late", "u", 2350),
    418: ("Hal", None, 3500),
}
