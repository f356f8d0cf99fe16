"""Judging page addresses by lists of rules and of known URLs, with a blocked Bloom filter before the exact join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored

#: A block is four 64-bit words; every listed key sets one bit in each word of one block.
WORDS, WORD_BITS = 4, 64
BITS_A_KEY = 16
#: Blocks at most, which bounds the broadcast filter to some 20 MB.  A longer list fills it more, so more keys reach the exact join.
MAX_BLOCKS = 1 << 18

RULE, PAGE = 0, 1


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, ASCII letters in lower case; empty without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def canonical(host: Column, path: Column) -> Column:
    """One spelling for the addresses of a page: no scheme, query, fragment or port, and no slashes at the end."""
    return F.concat(F.regexp_replace(host, ":[0-9]*$", ""), F.regexp_replace(path, "/+$", ""))


def slot(key: Column, blocks: int) -> tuple[Column, list[Column]]:
    """Block of a key's hash, and the bit it has in each word of the block."""
    places = [F.shiftrightunsigned(key, 6 * word).bitwiseAND(F.lit(WORD_BITS - 1)).cast("int") for word in range(WORDS)]
    bits = [F.call_function("shiftleft", F.lit(1).cast("bigint"), place) for place in places]
    return F.pmod(F.shiftrightunsigned(key, 6 * WORDS), F.lit(blocks)), bits


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """The filled blocks of a filter over the 64-bit hashes ``h``: ``block`` and its words ``w0``, ``w1`` and so on; at most ``blocks`` rows."""
    block, bits = slot(F.col("h"), blocks)
    return keys.select(block.alias("block"), *[b.alias(f"w{i}") for i, b in enumerate(bits)]).groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)])


def possible_hits(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose hash ``h`` may be among those of ``keys``: all that are, and few others."""
    listed = keys.count()
    blocks = min(MAX_BLOCKS, listed * BITS_A_KEY // (WORDS * WORD_BITS) + 1)
    block, bits = slot(F.col("h"), blocks)
    among = block == F.col("block")
    for i, bit in enumerate(bits):
        among = among & (F.col(f"w{i}").bitwiseAND(bit) != 0)
    return rows.join(F.broadcast(bloom_filter(keys, blocks)), among, "left_semi")


def judge(pages: DataFrame, rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Allow or block every page by its address.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored.
    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``):
    a rule fits its host and all subdomains where the page's path starts with
    the rule's.  The longest rule that fits decides, of equally long ones that
    with the longer host.  ``urls`` has ``url``, addresses of pages to block;
    where no rule fits, a page is blocked if its canonical URL is that of a
    listed one, else allowed.  Rules without a host and listed rows without
    one are ignored, and of two verdicts on one rule ``block`` holds.

    Returns a row for each row of ``pages``, repeats included: ``page_id``,
    ``url``, ``host``, ``path``, ``rule`` (host and path of the rule, or null)
    and ``verdict``.  A null URL, or one without ``://``, has an empty host and
    path, fits no rule and is allowed.

    A page is looked up under its canonical URL and, for every shape that
    rules have (labels in the host, length of the path), under the part of
    its address of that shape.  Keys that pass the Bloom filter are joined
    with the lists, so a false positive changes nothing.
    """
    rules = rules.where("host <> '' and path is not null").select(F.lit(RULE).alias("kind"), F.concat("host", "path").alias("key"), "host", F.length("path").alias("cut"), "verdict")
    shapes = [tuple(r) for r in rules.select(F.size(F.split("host", r"\.")), "cut").distinct().collect()]
    known = urls.select(host(F.col("url")).alias("host"), path(F.col("url")).alias("path")).where("host <> ''")
    known = known.select(F.lit(PAGE).alias("kind"), canonical(F.col("host"), F.col("path")).alias("key"), "host", F.lit(0).alias("cut"), F.lit("block").alias("verdict"))
    listed = rules.union(known).groupBy("kind", "key").agg(F.max("verdict").alias("verdict"), F.length(F.max("host")).alias("host_length"))
    listed = stored(listed.withColumn("h", F.xxhash64("kind", "key")), "listed-urls")

    rows = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "page-urls")
    labels = F.size(F.split("host", r"\."))
    keys = [F.struct(F.lit(PAGE).alias("kind"), canonical(F.col("host"), F.col("path")).alias("key"))]
    for n, cut in sorted(shapes):
        part = F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, cut))
        keys.append(F.when((labels >= n) & (F.length("path") >= cut), F.struct(F.lit(RULE).alias("kind"), part.alias("key"))))
    looked_up = rows.where("host <> ''").select("row", F.explode(F.array_compact(F.array(*keys))).alias("k")).select("row", "k.*", F.xxhash64("k.kind", "k.key").alias("h"))
    hits = possible_hits(looked_up, listed.select("h")).drop("h").join(listed.drop("h"), ["kind", "key"])

    longest = F.max(F.when(F.col("kind") == RULE, F.struct(F.length("key"), "host_length", "key", "verdict")))
    found = hits.groupBy("row").agg(longest.alias("rule"), F.max("kind").alias("kind"))
    verdict = F.coalesce("rule.verdict", F.when(F.col("kind") == PAGE, "block"), F.lit("allow"))
    return rows.join(found, "row", "left").select("page_id", "url", "host", "path", F.col("rule.key").alias("rule"), verdict.alias("verdict"))
