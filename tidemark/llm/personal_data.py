"""Personal data and credentials in texts: exact patterns, and a span classifier taught by voting labelers."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import let, stored
from tidemark.tables import load

#: Patterns of the exact kinds, in the order in which spans that start together are listed.  Quantifiers are possessive and
#: a match starts where its run of characters starts, or at the end of the match before, so very long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A text without this has no match.
NEEDS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+"}
#: Candidates for credentials: runs of at least eight letters, digits and joining marks with a letter and a digit.
CANDIDATE = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{8,}+"
#: E-mail addresses are matched along with them, so that no part of one is a candidate; spans of the other kinds have no letters.
CANDIDATE_OR_EMAIL = f"{PATTERNS['email']}|{CANDIDATE}"
#: Matches whose positions are summed up in one go.
PIECE = 256
#: Words that name a credential just before it.
GAZETTEER = "password passwd pwd passphrase secret token bearer apikey api_key api-key access_key private_key credential auth pin passwort contraseña clave".split()
CONTEXT_CHARS = 24
#: Expected chance of each vote for a credential, and for anything else.
BELIEFS = ({1: 0.45, 0: 0.53, -1: 0.02}, {1: 0.02, 0: 0.68, -1: 0.3})

OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def running_sums(numbers: Column) -> Column:
    """Sum of the numbers before each one of an array.

    Every step of a fold copies what it has gathered.  So the array is cut
    into pieces, and a fold gathers the sums of one piece, or one sum a piece.
    """

    def sums(items: Column, first: Column) -> Column:
        return F.aggregate(items, F.array(first), lambda out, n: F.array_append(out, F.element_at(out, -1) + n))

    def pieces(items: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(items), F.lit(PIECE)), lambda at: F.slice(items, at, PIECE))

    def joined(parts: Column) -> Column:
        totals = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b))
        each = F.zip_with(parts, sums(totals, F.lit(0)), lambda part, first: sums(F.coalesce(part, F.array().cast("array<int>")), first))
        return F.flatten(F.transform(F.slice(each, 1, F.size(parts)), lambda x: F.slice(x, 1, F.size(x) - 1)))

    return let(numbers, lambda items: F.when(F.size(items) == 0, items).otherwise(let(pieces(items), joined)))


def spans(text: Column, pattern: str) -> Column:
    """Matches from left to right as structs: ``start`` and ``end`` (code points, end exclusive), ``value``, ``lead`` (text just before)."""
    between, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(F.arrays_zip(between.alias("before"), hits.alias("value")), lambda x: x["value"].isNotNull())

    def one(x: Column, at: Column) -> Column:
        start = at + F.length(x["before"])
        return F.struct(start.alias("start"), (start + F.length(x["value"])).alias("end"), x["value"].alias("value"), F.right(x["before"], F.lit(CONTEXT_CHARS)).alias("lead"))

    return let(pairs, lambda found: F.zip_with(found, running_sums(F.transform(found, lambda x: F.length(x["before"]) + F.length(x["value"]))), one))


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the check-sum of card numbers."""

    def part(i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), part), F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def votes() -> dict[str, Column]:
    """What each labeler says of a candidate: 1 credential, -1 not, 0 nothing."""
    value, lead = F.col("c.value"), F.lower(F.col("c.lead"))
    shape = value.rlike(r"^(?:AKIA[0-9A-Z]{16}|gh[opsu]_\w{30,}|eyJ[\w-]{10,}|(?=.*[a-f])(?=.*[0-9])[0-9a-f]{16,})$")
    named = lead.rlike(rf"(?:{'|'.join(GAZETTEER)})[^a-z0-9]{{1,5}}$")
    return {
        "shape": F.when(shape, 1).otherwise(0),
        "gazetteer": F.when(named, 1).otherwise(0),
        "context": F.when(lead.rlike("[=:]\\s*[\"']?$"), 1).when(lead.rlike(r"[/@.]$"), -1).otherwise(0),
        "wordlike": F.when(value.rlike(r"^(?:[A-Za-z]+[_/+-]?[0-9]{1,4}|[0-9]{1,4}[_/+-]?[A-Za-z]+|[A-Za-z0-9]{1,6}(?:[_/+-][A-Za-z0-9]{1,6})+)$"), -1).otherwise(0),
    }


def traits() -> dict[str, Column]:
    """Features of the final classifier, each 0 or 1."""
    value, lead = F.col("c.value"), F.lower(F.col("c.lead"))
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return {
        "long": F.length(value) >= 16,
        "digits_many": digits * 5 >= F.length(value),
        "digits_spread": value.rlike("[0-9][A-Za-z]+[0-9]"),
        "one_case": (F.lower(value) == value) | (F.upper(value) == value),
        "joined": value.rlike("[_+/-]"),
        "assigned": lead.rlike("[=:]\\s*[\"']?$"),
        "named": lead.rlike(rf"(?:{'|'.join(GAZETTEER)})[^a-z0-9]{{1,5}}$"),
        "in_address": lead.rlike(r"[/@.]$"),
    }


def reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that candidates with each vote pattern are credentials, by expectation-maximisation.

    Labelers are taken as independent given the truth.  Each has, for either
    truth, its own chance of every vote, estimated in turn with the truth
    from a start at the majority of votes.  ``BELIEFS`` count as a fifth as
    many candidates again; they keep the two truths from trading places, or
    from splitting one kind of credential off when all candidates are some.
    """
    truth = np.clip(0.5 + 0.4 * np.sign(patterns.sum(1)), 0.02, 0.98)
    for _ in range(rounds):
        logs = []
        for weight, belief in zip((counts * truth, counts * (1 - truth)), BELIEFS, strict=True):
            log = np.full(len(patterns), math.log((weight.sum() + 1) / (counts.sum() + 2)))
            for votes_of_one in patterns.T:
                extra = 0.2 * counts.sum()
                chance = {v: (weight[votes_of_one == v].sum() + extra * belief[v]) / (weight.sum() + extra) for v in (-1, 0, 1)}
                log += np.log([chance[v] for v in votes_of_one])
            logs.append(log)
        truth = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -30, 30)))
    return truth


def fit_classifier(features: np.ndarray, truth: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Logistic regression on uncertain labels; the last weight is the offset."""
    x = np.c_[features, np.ones(len(features))]
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        error = counts * (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - truth) / counts.sum()
        weights -= 4.0 * (x.T @ error + 1e-4 * weights)
    return weights


def learn_credentials(candidates: DataFrame) -> Column:
    """Condition on ``c`` (a candidate) that marks it as a credential; learned from counts over all candidates.

    The counts come by vote pattern and traits, so at most some thousand
    rows reach the driver however many candidates there are.
    """
    table = candidates.select(*[v.cast("int").alias(f"v_{k}") for k, v in votes().items()], *[t.cast("int").alias(f"t_{k}") for k, t in traits().items()])
    rows = table.groupBy(*table.columns).count().orderBy(*table.columns).collect()
    if not rows:
        return F.lit(False)
    data = np.array([list(r) for r in rows], float)
    n = len(votes())
    truth = reliabilities(data[:, :n], data[:, -1])
    weights = fit_classifier(data[:, n:-1], truth, data[:, -1])
    return reduce(Column.__add__, [t.cast("int") * float(w) for t, w in zip(traits().values(), weights, strict=False)], F.lit(float(weights[-1]))) > 0


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each text: ``doc_id``, ``base`` and ``added``, arrays of ``start``, ``kind``, ``end``.

    ``base`` has e-mail addresses, IP addresses, card and phone numbers by
    pattern; a match that fails its check is left out.  ``added`` has
    credentials, as ``secret``, that lie inside no base span; one that merely
    holds such a span, like a key with a card number's digits in it, is listed
    whole beside it.  Positions count code points, ends are exclusive, and ``kind`` is its place in ``KINDS``.
    Null and empty texts have none; repeated rows are judged alike.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def base(i: int, kind: str) -> Column:
        valid = F.filter(spans(text, PATTERNS[kind]), lambda x: is_valid(kind, x["value"]))
        found = F.transform(valid, lambda x: F.struct(x["start"].alias("start"), F.lit(i).alias("kind"), x["end"].alias("end")))
        return F.when(text.rlike(NEEDS[kind]), found).otherwise(none)

    in_text = F.filter(spans(text, CANDIDATE_OR_EMAIL), lambda x: ~F.contains(x["value"], F.lit("@")))
    candidates = F.when(text.rlike("[0-9]"), in_text).otherwise(F.array().cast("array<struct<start:int,end:int,value:string,lead:string>>"))
    rows = docs.select("doc_id", F.array_sort(F.concat(*[base(i, kind) for i, kind in enumerate(PATTERNS)])).alias("base"), candidates.alias("candidates"))
    rows = stored(rows, "spans")
    credential = learn_credentials(rows.select(F.explode("candidates").alias("c")))
    found = rows.withColumn("_row", F.struct("doc_id", F.monotonically_increasing_id()))
    marked = found.select("_row", F.explode("candidates").alias("c")).where(credential)
    added = marked.groupBy("_row").agg(F.collect_list(F.struct(F.col("c.start").alias("start"), F.lit(len(PATTERNS)).alias("kind"), F.col("c.end").alias("end"))).alias("added"))
    return found.join(added, "_row", "left").select("doc_id", "base", F.coalesce("added", none).alias("added"))


KINDS = [*PATTERNS, "secret"]


def listed(found: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas, in order of start and kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(found), lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(load(spark, folder, "documents"))

    def count(i: int) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == i)).cast("bigint")

    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", "added")).alias("spans"),
        F.size("added").cast("bigint").alias("n_secret"),
    )
