"""Table specs: which columns are the key, the payload and the change order.

A change envelope carries two row images, ``before`` and ``after``, whose
fields are named as in the source database (upper case).  A spec maps those
image fields to the flat, lower-case columns the rest of the library uses, so
every operator works for any keyed table, composite keys included.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """Describes one replicated table.

    key:      flat key columns, in order.
    payload:  flat non-key columns carried by the images.
    image_fields: flat column -> field name inside ``before``/``after``.
    order:    columns that order a key's changes, greatest wins.
    """

    key: tuple[str, ...]
    payload: tuple[str, ...]
    image_fields: dict[str, str] = field(default_factory=dict)
    order: tuple[str, ...] = ("ts_ms", "seq")

    @property
    def columns(self) -> tuple[str, ...]:
        return self.key + self.payload

    def image_field(self, column: str) -> str:
        return self.image_fields.get(column, column)


# Image of the ACCOUNTS source table as it appears in change envelopes.
ACCOUNT_IMAGE = T.StructType(
    [
        T.StructField("ID", T.LongType()),
        T.StructField("NAME", T.StringType()),
        T.StructField("EMAIL", T.StringType()),
    ]
)

ACCOUNTS = TableSpec(
    key=("id",),
    payload=("name", "email"),
    image_fields={"id": "ID", "name": "NAME", "email": "EMAIL"},
)

# Landed change log of ACCOUNTS: envelope plus log position and landing hour.
CHANGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("before", ACCOUNT_IMAGE),
        T.StructField("after", ACCOUNT_IMAGE),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
    ]
)

# Fixed schema a stream over the landed log declares (directory columns included).
STREAM_LOG_SCHEMA = T.StructType(
    [CHANGE_LOG_SCHEMA[c] for c in ("seq", "before", "after", "op", "ts_ms", "year", "month", "day", "hour")]
)

# Row of the CONTACTS source table (composite key, array and decimal payload).
CONTACT_ROW = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("contact_no", T.IntegerType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("credit", T.DecimalType(12, 2)),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

CONTACTS = TableSpec(
    key=("account_id", "contact_no"),
    payload=("full_name", "phone", "tags", "credit", "modified_at"),
)

# Operation codes of a change envelope.
OP_CREATE, OP_UPDATE, OP_DELETE, OP_READ = "c", "u", "d", "r"
