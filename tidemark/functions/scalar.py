"""Scalar column helpers: times, landing directories, JSON checks, labels.

All are compositions of Spark built-ins, so they stay inside whole-stage
code generation.  Times are UTC; set ``spark.sql.session.timeZone`` to UTC.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_millis(ts: Column | str) -> Column:
    """Timestamp -> epoch milliseconds (truncating sub-millisecond digits)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(c.cast("timestamp"))


def hour_dirs(ts: Column | str) -> dict[str, Column]:
    """Zero-padded UTC ``year, month, day, hour`` directory values of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return {
        "year": F.date_format(c, "yyyy"),
        "month": F.date_format(c, "MM"),
        "day": F.date_format(c, "dd"),
        "hour": F.date_format(c, "HH"),
    }


def hour_dir_text(ts: Column | str) -> Column:
    """``year=YYYY/month=MM/day=DD/hour=HH`` of a timestamp in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "'year='yyyy'/month='MM'/day='dd'/hour='HH")


def relative_cutoff_ms(now: dt.datetime, hours: float = 0, minutes: float = 0, seconds: float = 0) -> int:
    """``now`` minus an interval, cut down to a whole second, in epoch ms."""
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    t = now - dt.timedelta(hours=hours, minutes=minutes, seconds=seconds)
    return math.floor(t.timestamp()) * 1000


def relative_cutoff_col(interval: str) -> Column:
    """The same cut-off computed on Spark from ``current_timestamp()``."""
    return F.expr(f"unix_timestamp(current_timestamp() - INTERVAL {interval}) * 1000")


#: JSON as the standard has it: no single quotes, no NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(value: Column) -> Column:
    """True when a text or its bytes are one JSON value in valid UTF-8, with nothing after it; false for null.

    The parser stops at the end of a value, whatever follows.  So the value is
    read as the first item of an array whose second and last is its own
    checksum: that is only found there if the value ends where the text does.
    """
    mark = F.xxhash64(value).cast("string")
    items = F.from_json(F.concat(F.lit("["), value.cast("string"), F.lit(',"'), mark, F.lit('"]')), "array<string>", STRICT_JSON)
    return F.coalesce(F.is_valid_utf8(value) & (F.size(items) == 2) & (items[1] == mark), F.lit(False))


def is_json_object(value: Column) -> Column:
    """True when :func:`is_json` holds and the value is an object."""
    return is_json(value) & F.ltrim(value.cast("string")).startswith("{")


def label(value: str, name: str) -> Column:
    """A constant, named column."""
    return F.lit(value).alias(name)


def rewrite_location(location: Column | str, old_prefix: str, new_prefix: str) -> Column:
    """Swap a storage URI prefix, e.g. an object-store scheme for HTTP access."""
    c = F.col(location) if isinstance(location, str) else location
    return F.when(c.startswith(old_prefix), F.concat(F.lit(new_prefix), c.substr(F.lit(len(old_prefix) + 1), F.length(c)))).otherwise(c)
