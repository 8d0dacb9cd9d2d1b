"""All pipeline stages on small invented documents with odd texts and columns whose names the operators use too."""

import datetime
import random

import numpy as np
import pytest

import corpus_pipeline
from airloom.llm.tokens import encoder, library_ids, vocabulary_path

GOOD, BAD = "ka lo mi tu ren sol".split(), "ZZ!! $$$ QX## 0x0 %%".split()


def text(words: list[str], seed: int, count: int = 60) -> str:
    """Made-up text for the tests."""
    r = random.Random(seed)
    return " ".join(r.choice(words) + r.choice(words) for _ in range(count))


def test_all_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    time = datetime.datetime(2024, 5, 6, 7, 8, 9, 123457)
    texts = {k: text(GOOD, k) for k in range(40)} | {k: text(BAD, k) for k in range(40, 60)} | {60: text(GOOD, 0), 61: text(GOOD, 7) + " once more"}
    rows = [(k, t, "en", f"s{k % 3}", len(t), 0.5, k, "x", time, k) for k, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double, _rank int, predicted string, seen timestamp, mix_slot long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k < 40)) for k in range(60) if k % 2]
    spark.createDataFrame(labels, "doc_id long, quality long").write.parquet(f"{tmp_path}/labels.parquet")
    docs = corpus_pipeline.read(spark, str(tmp_path), "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, str(tmp_path)), name.replace(" ", "-"))
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == set(range(40))
    for k, r in kept.items():
        assert tuple(r) == rows[k]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == set(kept)


@pytest.mark.parametrize("odd", [" " * 1_200_000, "x" + "\n \t" * 400_000 + "y", " " * 1_100_000 + "<|endoftext|>", "a b　" + " " * 150_000 + " c"])
def test_very_long_blanks_are_encoded_as_by_the_library(odd):
    path = vocabulary_path()
    found = np.concatenate(list(encoder(path).pieces(odd)))
    assert np.array_equal(found, library_ids(path, odd))
