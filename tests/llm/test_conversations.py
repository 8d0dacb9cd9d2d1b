"""Conversation repair against all possible edits of short conversations, and its parts against each other."""

import hashlib
import itertools
import random
import re

import pytest

from airloom.llm import conversations
from airloom.llm.conversations import Costs, Repair

SPACES = " \t\n\v\f\r"


def plain_faults(turns):
    seen, out = set(), []
    for role, text in turns:
        end = text.rstrip(SPACES)[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    return out


def plain_repair(turns, costs=Costs()):
    """The least (cost, letters, lines) over every edit of every turn, with up to two insertions anywhere."""
    choices = []
    for (role, text), fault in zip(turns, plain_faults(turns)):
        stays = costs.truncated * (fault == "truncated")
        own = [("D", costs.delete, None)]
        if fault in ("", "truncated"):
            own += [("K", stays, (role, text)), *(("R", costs.rerole + stays, (r, text)) for r in ("user", "assistant"))]
        choices.append(own)
    places, inserts = range(len(turns) + 1), []
    for n in range(3):
        for where in itertools.combinations_with_replacement(places, n):
            for given in itertools.product(("user", "assistant"), repeat=n):
                inserts.append([tuple(r for r, w in zip(given, where) if w == p) for p in places])
    best = None
    for edits in itertools.product(*choices):
        for inserted in inserts:
            letters, lines, cost = "", [], 0
            for gap, edit in itertools.zip_longest(inserted, edits):
                letters += "I" * len(gap) + (edit[0] if edit else "")
                cost += costs.insert * len(gap) + (edit[1] if edit else 0)
                lines += [(r, "") for r in gap] + ([edit[2]] if edit and edit[2] else [])
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in lines)):
                best = min(best or (cost, letters, lines), (cost, letters, lines))
    return best


@pytest.mark.parametrize("costs", [Costs(), Costs(rerole=3, delete=4, insert=1, truncated=2), Costs(1, 1, 1, 1)])
def test_repair_matches_every_possible_edit(costs):
    """Made-up turns of all kinds of roles and faults."""
    r = random.Random(1)
    for _ in range(40):
        turns = [(r.choice(["system", "user", "assistant", "tool", " ", ""]), r.choice(["Hi.", "Yes!", "cut off", " \n", "Why? ", "né"])) for _ in range(r.randrange(5))]
        repair = Repair(costs)
        for (role, text), fault in zip(turns, plain_faults(turns)):
            repair.add(role, text, fault)
        cost, letters, lines = plain_repair(turns, costs)
        assert repair.result() == (cost, letters, hashlib.sha256("\n".join(f"{a}:{b}" for a, b in lines).encode()).hexdigest())


def test_taking_letters_out_changes_nothing(monkeypatch):
    r = random.Random(2)
    turns = [(r.choice(["user", "assistant", "system", "tool"]), str(k), r.choice(["", "", "truncated", "blank"])) for k in range(300)]
    results = set()
    for settle in (1, 7, 64, 1000):
        monkeypatch.setattr(conversations, "SETTLE", settle)
        repair = Repair()
        for turn in turns:
            repair.add(*turn)
        results.add(repair.result())
    assert len(results) == 1


def test_tables_with_nulls_ties_and_repeats(spark):
    """Made-up conversations, among them one without an id, one of nulls and one of 3,000 turns."""
    rows = [(1, 0, "user", "Hi."), (1, 3, "assistant", "Hello."), (1, 3, "assistant", "Hello."), (1, None, "system", "Be kind."), (2, None, None, None),
            (None, 5, "user", "Bye."), (None, 4, "user", "cut"), *((3, k, ("user", "assistant")[k % 2], f"{k}.") for k in range(3000))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("fault", conversations.F.lit("x"))
    repairs = conversations.repair_conversations(turns.repartition(3))
    found = {r.conv_id: r for r in repairs.collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 0, 1, 0, 1, 2, "KKKD")
    assert (found[2].gaps, found[2].blank, found[2].cost, found[2].audit) == (0, 1, 2, "D")
    assert (found[None].cost, found[None].audit) == (4, "DD")
    assert found[3].audit == "K" * 3000
    kept = conversations.repaired_turns(turns, repairs).orderBy("conv_id", "turn").collect()
    for conv_id, row in found.items():
        lines = "\n".join(f"{r.role}:{r.text}" for r in kept if r.conv_id == conv_id)
        assert hashlib.sha256(lines.encode()).hexdigest() == row.repaired_sha256
    assert conversations.repair_conversations(turns.where("false")).count() == 0
