"""Repairing the turn structure of conversations by the cheapest edits, with an audit trail of them."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added where a turn that breaks off is not deleted.
CUT_OFF = 5

#: Role initials of a sound conversation: nothing, or an optional ``s`` and then one or more of ``ua``.
#: By the initial of the last turn so far (empty at the start), those that can follow.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}

#: Turns held before the edits that are already certain are handed on.
PENDING = 4096
BASE, MODULUS = 1_000_003, (1 << 61) - 1


class Turn(NamedTuple):
    number: int | None
    role: str
    text: str
    seen: bool

    def fault(self) -> str | None:
        """The first that holds: blank, duplicate (said before) or truncated (does not end a sentence)."""
        body = self.text.rstrip(SPACE)
        return "blank" if not body else "duplicate" if self.seen else "truncated" if body[-1] not in ".!?" else None


class Edits:
    """A sequence of edits: the last one, and links to the sequences 1, 2, 4 and so on edits shorter, which others share."""

    __slots__ = ("back", "digest", "last", "length")

    def __init__(self, before: Edits | None = None, last: str = ""):
        self.last, self.back = last, []
        self.length = self.digest = 0
        if before is not None:
            self.length, self.digest = before.length + 1, (before.digest * BASE + ord(last)) % MODULUS
            while before is not None:
                self.back.append(before)
                before = before.back[len(self.back) - 1] if len(before.back) >= len(self.back) else None

    def first(self, length: int) -> Edits:
        """The sequence's first ``length`` edits."""
        edits, step = self, self.length - length
        while step:
            edits, step = edits.back[step.bit_length() - 1], step - (1 << (step.bit_length() - 1))
        return edits

    def letters(self, start: Edits | None = None) -> str:
        """Initials of the edits, or of those after ``start``."""
        out, edits = [], self
        while edits is not start and edits.back:
            out.append(edits.last)
            edits = edits.back[0]
        return "".join(reversed(out))


def split(a: Edits, b: Edits, equal: Callable[[Edits, Edits], bool]) -> tuple[Edits, Edits]:
    """Shortest unequal beginnings of two unequal sequences of one length."""
    for k in reversed(range(len(a.back))):
        if k < len(a.back) and not equal(a.back[k], b.back[k]):
            a, b = a.back[k], b.back[k]
    return a, b


def same(a: Edits, b: Edits) -> bool:
    """Whether two sequences of equal length and digest are equal indeed; they are compared back to where they are shared."""
    while a is not b:
        if a.last != b.last:
            return False
        a, b = a.back[0], b.back[0]
    return True


def precedes(a: Edits, b: Edits) -> bool:
    """ASCII order of two sequences, decided after their longest common prefix.

    The prefix is searched for by digests and then verified; should two
    different sequences share a digest, the letters are compared one by one.
    """
    length = min(a.length, b.length)
    x, y = a.first(length), b.first(length)
    if x.digest == y.digest:
        return a.length < b.length if same(x, y) else a.letters() < b.letters()
    x, y = split(x, y, lambda p, q: p.digest == q.digest)
    return x.last < y.last if same(x.back[0], y.back[0]) else a.letters() < b.letters()


#: Cheapest edits so far by the initial of the last turn they leave, with their cost.
States = dict[str, tuple[int, Edits]]


def offer(states: States, end: str, cost: int, before: Edits, edit: str) -> None:
    """Take one more edit if it reaches ``end`` more cheaply, or as cheaply and earlier in ASCII order."""
    held = states.get(end)
    if held is None or cost <= held[0]:
        edits = Edits(before, edit)
        if held is None or cost < held[0] or precedes(edits, held[1]):
            states[end] = cost, edits


def with_inserts(states: States) -> States:
    """The states that can also be reached by inserting turns; two are enough to reach any."""
    out = dict(states)
    for _ in range(2):
        for end, (cost, edits) in list(out.items()):
            offer(out, "a" if end == "u" else "u", cost + COSTS[INSERT], edits, INSERT)
    return out


def after(states: States, turn: Turn, fault: str | None) -> States:
    """The states after one more turn."""
    out: States = {}
    initial = turn.role[:1]
    for end, (cost, edits) in with_inserts(states).items():
        offer(out, end, cost + COSTS[DELETE], edits, DELETE)
        if fault not in ("blank", "duplicate"):
            cost += CUT_OFF if fault else 0
            if initial and initial in FOLLOWS[end]:
                offer(out, initial, cost + COSTS[KEEP], edits, KEEP)
            offer(out, "a" if end == "u" else "u", cost + COSTS[REROLE], edits, REROLE)
    return out


def settled(states: States) -> tuple[str, States]:
    """The edits that all states share, and the states without them."""
    ends = list(states.items())
    shared = ends[0][1][1]
    for _, (_, edits) in ends[1:]:
        length = min(shared.length, edits.length)
        x, y = shared.first(length), edits.first(length)
        shared = x if x is y else split(x, y, lambda p, q: p is q)[0].back[0]
    anew = {shared: Edits()}  # copies after it, which share what their originals shared
    rest: States = {}
    for end, (cost, edits) in ends:
        chain = []
        while edits not in anew:
            chain.append(edits)
            edits = edits.back[0]
        for copied in reversed(chain):
            anew[copied] = Edits(anew[edits], copied.last)
            edits = copied
        rest[end] = cost, anew[edits]
    return shared.letters(), rest


class Edit(NamedTuple):
    """One edit: its initial, the turn it concerns (none if inserted), the turn's fault, and the role and text it leaves (none if deleted)."""

    kind: str
    turn: Turn | None
    fault: str | None
    role: str | None
    text: str | None


def repair(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The cheapest edits that make a conversation sound, in order; of equally cheap ones those whose initials come first in ASCII order.

    Only turns whose edit is not yet certain are held, so the length of a
    conversation does not matter.
    """
    held: list[tuple[Turn, str | None]] = []
    end = ""

    def edited(letters: str) -> Iterator[Edit]:
        nonlocal end
        taken = 0
        for kind in letters:
            turn, fault = (None, None) if kind == INSERT else held[taken]
            taken += kind != INSERT
            if kind == DELETE:
                yield Edit(kind, turn, fault, None, None)
                continue
            end = turn.role[:1] if kind == KEEP else "a" if end == "u" else "u"
            yield Edit(kind, turn, fault, turn.role if kind == KEEP else ROLES[end], turn.text if turn else "")
        del held[:taken]

    states: States = {"": (0, Edits())}
    limit = PENDING
    for turn in turns:
        fault = turn.fault()
        held.append((turn, fault))
        states = after(states, turn, fault)
        if len(held) >= limit:
            letters, states = settled(states)
            yield from edited(letters)
            limit = max(PENDING, 2 * len(held))
    states = with_inserts(states)
    last = states.get("a")
    if "" in states and (last is None or states[""][0] < last[0] or states[""][0] == last[0] and precedes(states[""][1], last[1])):
        last = states[""]
    yield from edited(last[1].letters())


def audit(edits: Iterable[Edit]) -> tuple:
    """Counts of what was wrong with a conversation, the cost and initials of its edits, and the SHA-256 of what they leave."""
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    lowest = number = before = None
    numbers = illegal = cost = 0
    letters, digest, join = [], hashlib.sha256(), ""
    for edit in edits:
        letters.append(edit.kind)
        cost += COSTS[edit.kind]
        if edit.turn is not None:
            if edit.fault:
                counts[edit.fault] += 1
                cost += CUT_OFF if edit.fault == "truncated" and edit.kind != DELETE else 0
            if edit.turn.number is not None and edit.turn.number != number:
                number, numbers = edit.turn.number, numbers + 1
                lowest = number if lowest is None else lowest
            initial = edit.turn.role[:1]
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
        if edit.kind != DELETE:
            digest.update(f"{join}{edit.role}:{edit.text}".encode())
            join = "\n"
    gaps = number - lowest + 1 - numbers if numbers else 0
    return gaps, *counts.values(), illegal, cost, "".join(letters), digest.hexdigest()


def by_conversation(conversations: DataFrame, result: str, rows: Callable[[Any, Iterator[Edit]], Iterable[tuple]]) -> DataFrame:
    """``rows(conv_id, edits)`` of every conversation, with columns ``result`` after ``conv_id``."""
    turns = conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    said = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    turns = turns.repartition("conv_id").withColumn("seen", F.row_number().over(said) > 1).sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "seen")
    kind = StructType([turns.schema["conv_id"], *StructType.fromDDL(result)])
    form = to_arrow_schema(kind)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        out = ((conv_id, *row) for conv_id, group in groupby(lines, lambda line: line[0]) for row in rows(conv_id, repair(Turn(*line[1:]) for line in group)))
        for part in batched(out, 512):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), form, strict=True)], schema=form)

    return turns.mapInArrow(work, kind)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """Every edit of every conversation, and the turn it leaves.

    Takes what :func:`conversation_audits` takes.  Returns ``conv_id``,
    ``position`` (from 1), ``edit`` (``K`` keep, ``R`` give another role, ``D``
    delete, ``I`` insert an empty turn), ``turn``, ``fault``, ``role`` and
    ``text``; the last two are null for deleted turns, so the repaired
    conversation is the rows that have a role, in order.
    """

    def rows(_: Any, edits: Iterator[Edit]) -> Iterator[tuple]:
        for position, e in enumerate(edits, 1):
            yield position, e.kind, e.turn.number if e.turn else None, e.fault, e.role, e.text

    return by_conversation(conversations, "position bigint, edit string, turn bigint, fault string, role string, text string", rows)


def conversation_audits(conversations: DataFrame) -> DataFrame:
    """What is wrong with every conversation and the cheapest way to mend it.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored, and a null role or text counts as one space.  Turns
    are taken by number, nulls first, then by role and text.  A sound
    conversation may start with a system turn, then user and assistant
    alternate, the assistant last; an empty one is sound too.  Blank turns and
    repeated ones have to go, and a truncated one costs extra to keep.

    Returns one row for each ``conv_id``, null included: ``gaps`` (missing turn
    numbers), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours
    that must not follow each other), ``cost`` and ``audit`` (total cost and
    initials of the edits) and ``repaired_sha256`` (of the repaired
    ``role:text`` lines).  A conversation is one task's work, since its digest
    is taken in order, but passes through it as a stream.
    """
    return by_conversation(
        conversations,
        "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string",
        lambda _, edits: [audit(edits)],
    )
