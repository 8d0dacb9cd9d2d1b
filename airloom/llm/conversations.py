"""Repair of conversations: the cheapest edits that make a conversation's roles alternate.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Each turn is kept (K), given another role (R) or deleted (D), and
empty turns may be inserted (I). The cheapest edits are a shortest path through the turns
and the roles seen last. A path's weight is one integer: its high digits are the cost, and
below them every turn has three octal digits for its letters, filled up with zeros. No
turn's letters begin another turn's, so the smaller integer is also the path whose letters
sort first, and taking the least integer decides everything.

Turns are read in order and never held: a path carries its running digest. Of a conversation
only the letters stay in memory, so one conversation may hold any share of the rows.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPACES = " \t\n\v\f\r"
#: What the repaired text so far ends with, by number: nothing yet, a system, user or assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The only role that can be given or inserted after each of them.
GIVEN = {NOTHING: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
LEGAL = {"su", "ua", "au"}
#: Octal digits of the letters, in their sorting order; 0 fills up.
DIGITS, LETTERS = {"D": 1, "I": 2, "K": 3, "R": 4}, str.maketrans("1234", "DIKR", "0")
#: Letters are taken out of the integers after so many turns, which keeps those short.
SETTLE = 64

REPAIRS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Costs(NamedTuple):
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5  # for a turn that is cut off but stays


class Move(NamedTuple):
    before: int
    after: int
    cost: int
    digits: int
    inserted: tuple[str, ...]
    role: str | None  # the role of the turn that stays: "" for its own; None if it is deleted


@lru_cache(maxsize=256)
def moves(initial: str, fault: str, costs: Costs) -> tuple[Move, ...]:
    """The best edits of one turn, insertions before it included, for each state before and after it.

    Three insertions in a row lead where one leads, so two are enough.
    """
    best: dict[tuple[int, int], Move] = {}
    for before in range(4):
        state, inserted = before, ()
        for count in range(3):
            choices = [("D", state, costs.delete, None)]
            if fault not in ("blank", "duplicate"):
                stays, (role, given) = costs.truncated * (fault == "truncated"), GIVEN[state]
                choices.append(("R", given, costs.rerole + stays, role))
                if (state, initial) in FOLLOWS:
                    choices.append(("K", FOLLOWS[state, initial], stays, ""))
            for letter, after, cost, role in choices:
                digits = int(("2" * count + str(DIGITS[letter])).ljust(3, "0"), 8)
                move = Move(before, after, cost + count * costs.insert, digits, inserted, role)
                best[before, after] = min(best.get((before, after), move), move, key=lambda m: (m.cost, m.digits))
            inserted, state = (*inserted, GIVEN[state][0]), GIVEN[state][1]
    return tuple(best.values())


class Repair:
    """The best paths through the turns read so far, one for each state."""

    def __init__(self, costs: Costs = Costs()):
        self.costs, self.bits, self.turns = costs, 3, 0
        self.paths = {NOTHING: 0}
        self.digests = {NOTHING: hashlib.sha256()}
        self.letters: dict[int, tuple] = {NOTHING: ()}

    def add(self, role: str, text: str, fault: str) -> None:
        self.bits += 9
        best: dict[int, tuple[int, Move]] = {}
        for move in moves(role[:1], fault, self.costs):
            if move.before in self.paths:
                weight = (self.paths[move.before] << 9) + (move.cost << self.bits) + move.digits
                if move.after not in best or weight < best[move.after][0]:
                    best[move.after] = weight, move
        digests = {}
        for after, (_, move) in best.items():
            digest = self.digests[move.before]
            lines = [f"{given}:" for given in move.inserted] + ([f"{move.role or role}:{text}"] if move.role is not None else [])
            if lines:
                digest = digest.copy()
                digest.update((("\n" if move.before else "") + "\n".join(lines)).encode())
            digests[after] = digest
        self.letters = {after: self.letters[move.before] for after, (_, move) in best.items()}
        self.paths, self.digests, self.turns = {after: weight for after, (weight, _) in best.items()}, digests, self.turns + 1
        if self.turns % SETTLE == 0:
            self._settle()

    def _read(self, weight: int) -> str:
        """The letters in a weight, without the digit that ranks what came before them."""
        return format(weight & ((1 << self.bits) - 1), "o").zfill(self.bits // 3)[1:].translate(LETTERS)

    def _settle(self) -> None:
        """Move the letters out of the weights; one digit keeps the order of the paths."""
        low = {state: weight & ((1 << self.bits) - 1) for state, weight in self.paths.items()}
        order = sorted(set(low.values()))
        self.letters = {state: (self.letters[state], self._read(weight)) for state, weight in self.paths.items()}
        self.paths = {state: (weight >> self.bits << 3) + order.index(low[state]) for state, weight in self.paths.items()}
        self.bits = 3

    def result(self) -> tuple[int, str, str]:
        """Cost, letters and digest of the best path that ends well; empty turns may be inserted at the end."""
        self.bits += 9
        ends = []
        for before, weight in self.paths.items():
            state, inserted = before, []
            while state not in (NOTHING, ASSISTANT):
                role, state = GIVEN[state]
                inserted.append(role)
            digits = int(("2" * len(inserted)).ljust(3, "0"), 8)
            ends.append(((weight << 9) + (self.costs.insert * len(inserted) << self.bits) + digits, before, inserted))
        weight, before, inserted = min(ends)
        digest = self.digests[before].copy()
        digest.update("".join(f"\n{role}:" for role in inserted).encode())
        parts, rest = [self._read(weight)], self.letters[before]
        while rest:
            rest, part = rest
            parts.append(part)
        return weight >> self.bits, "".join(reversed(parts)), digest.hexdigest()


def whole_turns(turns: DataFrame) -> DataFrame:
    """The columns used here; null roles and texts count as one space."""
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))


def in_order(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in one task, in order, with their faults."""
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(end == "", "blank").when(again, "duplicate").when(~end.isin(*".!?"), "truncated").otherwise("")
    return whole_turns(turns).repartition("conv_id").withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text")


def rows_of(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns))


def in_batches(rows: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], schema: StructType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send a function's rows on in small batches."""
    types = to_arrow_schema(schema)

    def batches(given: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = rows(given)
        while part := list(islice(found, 1024)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types.types)], schema=types)

    return batches


def with_key(columns: str, turns: DataFrame) -> StructType:
    return StructType([turns.schema["conv_id"], *StructType.fromDDL(columns)])


def repair_conversations(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row for each conversation: its faults, the cheapest edits and the digest of the repaired turns.

    Turns are ordered by turn (nulls first), then role and text. A turn counts under its first fault: blank, duplicate
    (the same role and text came earlier) or truncated (no closing mark). The first two must be deleted. ``gaps`` counts
    missing turn numbers, ``illegal`` neighbours whose roles cannot follow each other. ``audit`` holds the
    edits' letters, of equally cheap ones those that sort first. ``repaired_sha256`` is over the lines ``role:text``.
    A null conv_id is a conversation of its own; an empty table gives an empty result.
    """
    schema = with_key(REPAIRS, turns)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(rows_of(batches, "conv_id", "turn", "role", "text", "fault"), lambda r: r[0]):
            best, faults, illegal, last, numbers, first, previous = Repair(costs), Counter(), 0, None, 0, None, None
            for _, turn, role, text, fault in rows:
                best.add(role, text, fault)
                faults[fault] += 1
                illegal += last is not None and last + role[:1] not in LEGAL
                last = role[:1]
                if turn is not None and turn != previous:
                    first, previous, numbers = turn if first is None else first, turn, numbers + 1
            gaps = previous - first + 1 - numbers if numbers else 0
            yield conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *best.result()

    return in_order(turns).mapInArrow(in_batches(repair, schema), schema)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, turn (from 0), role and text.

    ``repairs`` comes from ``repair_conversations`` on the same turns. Each conversation's letters are read before its turns.
    """
    schema = with_key("turn long, role string, text string", turns)
    edits = repairs.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("part"))
    rows = edits.unionByName(whole_turns(turns).withColumn("part", F.lit(1)))

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows_of(batches, "conv_id", "role", "text"), lambda r: r[0]):
            audit, state, number = next(group)[2], NOTHING, 0
            for letter in audit:
                role, text = ("", "") if letter == "I" else next(group)[1:]
                if letter == "D":
                    continue
                if letter == "K":
                    state = FOLLOWS[state, role[:1]]
                else:
                    role, state = GIVEN[state]
                yield conv_id, number, role, text
                number += 1

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "text").mapInArrow(in_batches(replay, schema), schema)
