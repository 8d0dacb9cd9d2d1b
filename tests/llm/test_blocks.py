"""Questions that all blocks of texts ask of the whole corpus, where keys travel in two steps."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airloom.llm import blocks, spans


@pytest.fixture
def small_blocks(monkeypatch):
    """Blocks and ranges so small that short texts fill many."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 500)
    monkeypatch.setattr(blocks, "RANGE_BYTES", 2000)


def texts(spark, count: int):
    """Made-up texts of 400 letters; every tenth holds a passage of 250 that others hold too."""
    r = random.Random(count)
    letters = lambda n: "".join(r.choice("abcdefgh ") for _ in range(n))
    passage = letters(250)
    return spark.createDataFrame([(k, letters(150) + (passage if k % 10 == 0 else letters(250))) for k in range(count)], "doc_id long, text string")


def test_both_ways_give_the_same_answers(spark, small_blocks, monkeypatch):
    docs, found = texts(spark, 120), []
    for direct in (10**6, 4):
        monkeypatch.setattr(blocks, "DIRECT_RANGES", direct)
        found.append(sorted(map(tuple, spans.remove_repeats(docs).collect())))
    assert found[0] == found[1]
    assert [r[0] for r in found[0] if r[2] >= 250] == list(range(0, 120, 10)) and not any(r[2] for r in found[0] if r[0] % 10)


def test_messages_do_not_grow_with_the_square_of_the_corpus(spark, small_blocks, monkeypatch):
    """Each block asks for the counts of all its bytes' names, so that it has keys for most ranges."""
    monkeypatch.setattr(blocks, "DIRECT_RANGES", 4)
    rows = {}

    def counted(df, name):
        table = saved(df, name)
        rows[name] = table.count()
        return table

    saved = blocks.saved
    monkeypatch.setattr(blocks, "saved", counted)
    sent = []
    for count in (100, 400):
        stored = blocks.text_blocks(texts(spark, count))
        ranges = blocks.ranges(stored)

        def question(row):
            names = spans.short_names(np.frombuffer(row.data, np.uint8))
            keys = blocks.Distinct(blocks.dealt(names, ranges), names)
            return keys, keys.counts

        asked = blocks.ask(stored, ranges, question, lambda keys, given: keys, "answers")
        same = asked.select(F.sum(F.size("answers"))).first()[0]
        assert same == rows["questions"]
        sent.append(rows["questions"] + rows["range_answers"])
    assert sent[1] < 4**1.5 * 1.2 * sent[0]
