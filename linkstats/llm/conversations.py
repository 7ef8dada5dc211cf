"""Repairing the structure of conversations with the cheapest edits.

A sound conversation may open with a system turn and then alternates between user
and assistant, ending with the assistant. Turns can be kept, given another
role or deleted, and empty ones inserted, each at a price. The cheapest edits
are found by iterative deepening: a depth-first search tries edits in the order
of their letters, never beyond a bound on the total cost, and the bound rises
until a way through is found. Places from which the rest proved too costly
are remembered, so no dead end is entered twice. The first way found is then
both the cheapest and, of all such, the first by its letters.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import islice
from sys import intern

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from linkstats.llm.corpus import pieces

DELETE, INSERT, KEEP, REROLE = "DIKR"
PRICE = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: What leaving a truncated turn in costs on top.
TRUNCATED_PRICE = 5

#: What has been said so far: nothing, a system turn, last a user's turn, last an assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = {NOTHING: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLES = {"u": "user", "a": "assistant"}
SOUND_ENDS = (NOTHING, ASSISTANT)
SOUND_PAIRS = ("su", "ua", "au")

#: Conversations longer than this are searched in stretches.
STRETCH = 8


def _after(state: int, initial: str) -> int | None:
    """What has been said once a turn with this role follows; None if it must not."""
    if initial == NEXT_ROLE[state]:
        return USER if initial == "u" else ASSISTANT
    if initial == "s" and state == NOTHING:
        return SYSTEM
    return None


@lru_cache(1 << 14)
def cheapest_edits(turns: tuple[str, ...], start: int, goals: tuple[int, ...], last: bool) -> tuple[int, str, int] | None:
    """Cost and letters of the best edits from ``start`` to one of ``goals``, and which; None if no edits lead there.

    A turn is its role's initial and its fault: ``b`` for blank or ``d`` for duplicate (it has to go),
    ``t`` for truncated, ``-`` for none. Turns are inserted before one of these, and after all only if they are
    the ``last`` ones.
    """
    n = len(turns)
    least = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        least[i] = least[i + 1] + (PRICE[DELETE] if turns[i][-1] != "-" else 0)

    def edits(i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        added = USER if NEXT_ROLE[state] == "u" else ASSISTANT
        if i == n:
            if last:
                yield INSERT, PRICE[INSERT], i, added
            return
        initial, fault = turns[i][:-1], turns[i][-1]
        yield DELETE, PRICE[DELETE], i + 1, state
        yield INSERT, PRICE[INSERT], i, added
        if fault not in "bd":
            extra = TRUNCATED_PRICE if fault == "t" else 0
            if (kept := _after(state, initial)) is not None:
                yield KEEP, PRICE[KEEP] + extra, i + 1, kept
            yield REROLE, PRICE[REROLE] + extra, i + 1, added

    def search(i: int, state: int, left: int) -> tuple[str, int] | None:
        if i == n and state in goals:
            return "", state
        if failed.get((i, state), -1) >= left:
            return None
        for letter, price, then, after in edits(i, state):
            if price + least[then] <= left and (found := search(then, after, left - price)):
                return letter + found[0], found[1]
        failed[i, state] = left
        return None

    # What has been said can't be taken back, and a system turn is never inserted.
    opened = start == NOTHING and any(turn[:-1] == "s" and turn[-1] in "-t" for turn in turns)
    if not any(goal in (USER, ASSISTANT, start) or goal == SYSTEM and opened for goal in goals):
        return None

    # Deleting every turn, with one insertion or two before, is possible wherever anything is.
    for bound in range(least[0], PRICE[DELETE] * n + 2 * PRICE[INSERT] + 1):
        failed: dict[tuple[int, int], int] = {}
        if found := search(0, start, bound):
            return bound, *found
    return None


def repair(turns: list[str]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a conversation sound; of equally cheap ones, the first by letters.

    A long conversation is searched in stretches, from everything that may have been said before to
    everything that may have been said after each, and the stretches are chained. As no
    stretch but the last ends with an insertion, its letters never begin those of
    another way through it, and comparing stretch by stretch compares the whole.
    """
    stretches = [tuple(turns[i : i + STRETCH]) for i in range(0, max(len(turns), 1), STRETCH)]
    rest = [cheapest_edits(stretches[-1], state, SOUND_ENDS, True)[0] for state in range(4)]
    rests = [rest]
    for stretch in reversed(stretches[:-1]):
        ways = [[cheapest_edits(stretch, state, (goal,), False) for goal in range(4)] for state in range(4)]
        rest = [min(way[0] + rest[way[2]] for way in found if way) for found in ways]
        rests.append(rest)
    state, letters = NOTHING, []
    for stretch, after in zip(stretches[:-1], reversed(rests[:-1])):
        ways = filter(None, (cheapest_edits(stretch, state, (goal,), False) for goal in range(4)))
        _, best, state = min(ways, key=lambda way: (way[0] + after[way[2]], way[1]))
        letters.append(best)
    return rests[-1][NOTHING], "".join([*letters, cheapest_edits(stretches[-1], state, SOUND_ENDS, True)[1]])


def faults(text: Column, seen: Column) -> Column:
    """A turn's first fault, as a letter: blank, a duplicate if ``seen`` before, truncated, or none."""
    blank = ~text.rlike(r"[^\x20\x09-\x0D]")
    whole = text.rlike(r"[.!?][\x20\x09-\x0D]*\z")
    return F.when(blank, "b").when(seen, "d").when(~whole, "t").otherwise("-")


class _Conversation:
    """One conversation while its rows pass by: first every turn's number, role and fault, then the texts."""

    def __init__(self, conv_id: object):
        self.conv_id, self.turns = conv_id, []
        self.numbers = self.first = self.last = None
        self.letters, self.state, self.cost, self.audit = None, NOTHING, 0, ""

    def note(self, number: int | None, turn: str) -> None:
        self.turns.append(intern(turn))
        if number is not None and number != self.last:
            self.first = number if self.first is None else self.first
            self.numbers, self.last = (self.numbers or 0) + 1, number

    def _inserted(self) -> Iterator[tuple[str, str]]:
        while (letter := next(self.letters, None)) == INSERT:
            self.state = USER if NEXT_ROLE[self.state] == "u" else ASSISTANT
            yield ROLES["u" if self.state == USER else "a"], ""
        self.letter = letter

    def repaired(self, role: str, text: str) -> Iterator[tuple[str, str]]:
        """Role and text of what takes this turn's place."""
        if self.letters is None:
            self.cost, self.audit = repair(self.turns)
            self.letters = iter(self.audit)
        yield from self._inserted()
        if self.letter == REROLE:
            role = ROLES[NEXT_ROLE[self.state]]
        if self.letter != DELETE:
            self.state = _after(self.state, role[:1])
            yield role, text

    def rest(self) -> Iterator[tuple[str, str]]:
        yield from self._inserted()

    def report(self, sha: str) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        illegal = sum(a[:-1] + b[:-1] not in SOUND_PAIRS for a, b in zip(self.turns, islice(self.turns, 1, None)))
        kinds = Counter(turn[-1] for turn in self.turns)
        return self.conv_id, gaps, kinds["b"], kinds["d"], kinds["t"], illegal, self.cost, self.audit, sha


def _in_order(conversations: DataFrame) -> DataFrame:
    """All turns by conversation: first, without their text, what the search needs, then the texts in the same order."""
    texts = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    texts = texts.withColumn("begins", F.substring("text", 1, 64)).withColumn("digest", F.unhex(F.md5("text")))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    fault = texts.select("conv_id", "turn", "role", "begins", "digest", faults(F.col("text"), F.lit(False)).alias("fault"))
    fault = fault.withColumn("copy", F.row_number().over(same))
    fault = fault.withColumn("fault", F.when((F.col("copy") > 1) & (F.col("fault") != "b"), "d").otherwise(F.col("fault")))
    turns = fault.select("*", F.concat(F.substring("role", 1, 1), "fault").alias("code"), F.lit(None).cast("string").alias("text")).drop("fault")
    texts = texts.select("*", F.lit(1).alias("copy"), F.lit(None).cast("string").alias("code"))
    both = turns.unionByName(texts).withColumn("told", F.col("code").isNull())
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", "told", "turn", "role", "begins", "digest", "copy")
    return both.select("conv_id", "turn", "role", "code", "text")


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, str | None, str]]:
    """Every repaired turn with its conversation, and each conversation once more, with None, at its end."""
    current = None
    for batch in batches:
        for piece in pieces(iter([batch]), 4):
            for conv_id, turn, role, code, text in zip(*(column.to_pylist() for column in piece.columns)):
                if current is None or conv_id != current.conv_id:
                    if current:
                        yield from ((current, *turn) for turn in current.rest())
                        yield current, None, ""
                    current = _Conversation(conv_id)
                if code is None:
                    yield from ((current, *turn) for turn in current.repaired(role, text))
                else:
                    current.note(turn, code)
    if current:
        yield from ((current, *turn) for turn in current.rest())
        yield current, None, ""


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_reports(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation and how it is repaired, for rows of ``conv_id, turn, role, text``.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first and the last; how many turns are ``blank``,
    ``duplicate`` (equal in role and text to an earlier one) or ``truncated`` (without a mark at the end), by the first that
    holds; ``illegal`` pairs of roles in a row; the ``cost`` and ``audit`` of the repair, a letter for every edit; and a
    digest of the repaired turns, each as ``role:text``.

    Turns are taken by number, nulls first, then by role and text. A null role or text is empty, and no role at all can't be kept. Further columns are
    ignored, and an empty table gives an empty result.

    One task sees all of a conversation, as a digest can't be divided, but its texts pass by one at a time: of a very
    long one, only two letters a turn are held.
    """
    conv_id = conversations.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {conv_id}, {REPORT}"
    kinds = to_arrow_schema(conversations.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, digest, first = [], sha256(), True
        for conversation, role, text in _walk(batches):
            if role is not None:
                digest.update(("" if first else "\n").encode() + f"{role}:{text}".encode())
                first = False
                continue
            found.append(conversation.report(digest.hexdigest()))
            digest, first = sha256(), True
            if len(found) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind.type) for column, kind in zip(zip(*found), kinds)], schema=kinds)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind.type) for column, kind in zip(zip(*found), kinds)], schema=kinds)

    return _in_order(conversations).mapInArrow(run, schema)


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """The repaired turns themselves: ``conv_id``, ``turn`` counted from 0 without gaps, ``role`` and ``text``."""
    conv_id = conversations.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for conversation, role, text in _walk(batches):
            if role is None:
                turn = 0
                continue
            yield pa.RecordBatch.from_pylist([{"conv_id": conversation.conv_id, "turn": turn, "role": role, "text": text}])
            turn += 1

    return _in_order(conversations).mapInArrow(run, f"conv_id {conv_id}, turn long, role string, text string")
