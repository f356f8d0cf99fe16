"""Web archive that stores each distinct payload once and rebuilds the original records by joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_work_dir
from tidemark.tables import load


#: What a revisit says of itself: its payload is that of another record.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as archive headers write it: 40 bits at a time, in base 32 digits."""
    digest = F.sha1(payload)
    digits = F.concat(*[F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def write_archive(pages: DataFrame, path: str, min_payload: int = 0, captured: Column | None = None) -> None:
    """Archive every row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``.

    ``path/payloads`` holds the bytes of each distinct payload once, under
    their SHA-256 digest; ``path/records`` holds the exact header of every
    record with that digest.  Of records with equal payloads the one with the
    largest ``page_id`` is a response and the others revisit it; payloads of
    fewer than ``min_payload`` bytes are never revisited.  A null page is an
    empty payload, and repeated rows are repeated records.  ``captured`` is the
    time of capture, by default the time of writing.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    time = F.date_format(F.current_timestamp() if captured is None else captured, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = pages.select("page_id", "url", payload.alias("payload"), time.alias("time")).withColumn("digest", F.sha2("payload", 256))
    heads = rows.select("page_id", "url", "digest", "time", F.octet_length("payload").cast("bigint").alias("size"), base32_sha1(F.col("payload")).alias("sha1"))
    keepers = heads.groupBy("digest").agg(F.max("page_id").alias("keeper"))

    revisit = (F.col("size") >= min_payload) & ~F.col("page_id").eqNullSafe(F.col("keeper"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_id(F.col("page_id"))),
        _line("WARC-Date", F.col("time")),
        F.when(F.col("url").isNull(), "").otherwise(_line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", ""))),
        F.when(revisit, F.concat(_line("WARC-Refers-To", _record_id(F.col("keeper"))), _line("WARC-Profile", F.lit(SAME_PAYLOAD)))).otherwise(""),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("size")).cast("string")),
        F.lit("\r\n"),
    )
    heads.join(keepers, "digest").select("page_id", "digest", header.cast("binary").alias("header")).write.parquet(f"{path}/records")

    kept = rows.select("digest", F.coalesce("page_id", F.lit(-1)).alias("page_id"), "payload")
    once = keepers.select("digest", F.coalesce("keeper", F.lit(-1)).alias("page_id"))
    kept = kept.join(once, ["digest", "page_id"], "left_semi").dropDuplicates(["digest", "page_id"])
    kept.select("digest", "payload").write.parquet(f"{path}/payloads")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Stored payloads as ``digest``, ``payload``; a payload that no longer has its digest raises an error."""
    stored = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads")
    sound = F.sha2("payload", 256) == F.col("digest")
    return stored.select("digest", F.when(sound, F.col("payload")).otherwise(F.raise_error(F.lit("payload does not match its digest"))).alias("payload"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Record headers as ``page_id``, ``digest``, ``header``."""
    return spark.read.schema("page_id bigint, digest string, header binary").parquet(f"{path}/records")


def header_field(header: Column, name: str) -> Column:
    """Value of a named header line; null when the header has none."""
    value = F.regexp_extract(header.cast("string"), rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value == "", None).otherwise(value)


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record as first captured: ``page_id``, ``record`` (header, payload if it is a response, closing lines)."""
    whole = read_records(spark, path).join(read_payloads(spark, path), "digest")
    body = F.when(header_field(F.col("header"), "WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return whole.select("page_id", F.concat("header", body, F.lit(b"\r\n\r\n")).alias("record"))


def original_records(spark: SparkSession, path: str) -> DataFrame:
    """Every page as the response it was when captured, revisits too: ``page_id``, ``record`` with the page's own header and its full payload."""
    whole = read_records(spark, path).join(read_payloads(spark, path), "digest")
    header = F.regexp_replace(F.col("header").cast("string"), r"\r\nWARC-(?:Refers-To|Profile): [^\r]*", "")
    header = F.regexp_replace(F.regexp_replace(header, r"^(WARC/1\.1\r\nWARC-Type: )revisit", "$1response"), r"(\r\nContent-Length: )[0-9]+\r\n\r\n$", "$1")
    length = F.octet_length("payload").cast("string")
    return whole.select("page_id", F.concat(F.concat(header, length, F.lit("\r\n\r\n")).cast("binary"), "payload", F.lit(b"\r\n\r\n")).alias("record"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back and report each record with the size and digest of its full payload."""
    path = new_work_dir(spark, "archive")
    write_archive(load(spark, folder, "pages"), path)
    payloads = read_payloads(spark, path).select("digest", F.octet_length("payload").cast("bigint").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    refers_to = F.regexp_extract(header_field(F.col("header"), "WARC-Refers-To"), r"(-?\d+)>", 1)
    return read_records(spark, path).join(payloads, "digest").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        header_field(F.col("header"), "WARC-Type").alias("record_type"),
        refers_to.cast("bigint").alias("refers_to"),
    )
