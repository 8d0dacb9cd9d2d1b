"""Labelling of words against sums over all labellings, and accuracy on invented texts that the model has not seen."""

import itertools
import random

import numpy as np
import pytest

from airloom.llm import word_languages
from airloom.llm.word_languages import Model

#: Syllables of three invented languages.
SYLLABLES = {"xa": "ka lo mi tu ren", "xb": "sch üb er zen ott", "xc": "que ñi os ado rra"}


def sentence(lang: str, seed: int, words: int = 12) -> str:
    """Made-up text for the tests."""
    r = random.Random(f"{lang}{seed}")
    return " ".join("".join(r.choices(SYLLABLES[lang].split(), k=r.randrange(1, 4))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def model():
    rows = [(sentence(lang, k, 40), lang) for lang in SYLLABLES for k in range(40)]
    return word_languages.fit(*map(list, zip(*rows)))


@pytest.mark.parametrize("words", [1, 2, 7, 9])
def test_probabilities_match_all_labellings(words):
    random = np.random.default_rng(words)
    size, starts = 3, np.arange(words) % 4 == 0
    scores, moves, start = random.normal(0, 3, (words, size)), random.normal(0, 1, (size, size)), random.normal(0, 1, size)
    model = Model(("a", "b", "c"), np.zeros((1, size)), np.zeros(0, np.uint64), np.zeros((1, size)), moves, start)
    shares, moved, total = np.zeros((words, size)), np.zeros((size, size)), 0.0
    for labels in itertools.product(range(size), repeat=words):
        weight = np.exp(sum(scores[k, y] + (start[y] if starts[k] else moves[labels[k - 1], y]) for k, y in enumerate(labels)))
        total += weight
        for k, y in enumerate(labels):
            shares[k, y] += weight
            if not starts[k]:
                moved[labels[k - 1], y] += weight
    found = word_languages.forward_backward(scores, starts, model)
    assert np.allclose(found[0], shares / total) and np.allclose(found[1], moved / total)


def test_words_keep_their_features_in_any_company():
    together = word_languages.split_words(["Ab, c3d", "", "12 \n", "é  x"])
    assert together.text.tolist() == [0, 0, 0, 3, 3]
    alone = [word_languages.split_words([w]) for w in ("ab", "c", "d", "É", "x")]
    assert together.names.tolist() == [a.names[0] for a in alone]
    ends = [*together.first[1:], together.features.shape[1]]
    for a, first, end in zip(alone, together.first, ends):
        here = together.features[:, first:end]
        assert sorted(here[here > 0]) == sorted(a.features[a.features > 0])


def test_unseen_and_switching_texts(model):
    texts = [(sentence(lang, 1000 + k), lang) for lang in SYLLABLES for k in range(50)]
    shares = word_languages.language_shares([t for t, _ in texts], model)
    assert np.mean([model.languages[k] == lang for k, (_, lang) in zip(shares.argmax(1), texts)]) > 0.97
    mixed = [(w, lang) for k in range(30) for lang in SYLLABLES for w in sentence(lang, 2000 + k, 8).split()]
    found = word_languages.word_languages(" ".join(w for w, _ in mixed), model)
    assert len(found) == len(mixed) and np.mean([f[1] == lang for f, (_, lang) in zip(found, mixed)]) > 0.95


def test_long_texts_count_whole(model, monkeypatch):
    text = sentence("xa", 5, 400) + sentence("xb", 6, 900)
    whole = word_languages.language_shares([text], model)
    monkeypatch.setattr(word_languages, "PART", 500)
    assert "".join(word_languages.parts_of(text)) == text and len(list(word_languages.parts_of(text))) > 5
    assert np.allclose(word_languages.language_shares([text], model), whole, atol=0.02) and whole.argmax() == 1


def test_tables_with_nulls_and_no_letters(spark):
    rows = [(k, sentence(lang, k), lang, 1.0) for k, lang in enumerate(list(SYLLABLES) * 20)]
    odd = [(100, None, "xa", 0.0), (101, "", None, 0.0), (102, "12 + ² = !", "xb", 0.0), (None, sentence("xc", 7), None, 0.0), rows[0]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, weight double")
    fitted = word_languages.fit_languages(docs)
    found = word_languages.label_languages(docs, fitted).collect()
    assert len(found) == len(rows + odd)
    by_id = {r.doc_id: r for r in found}
    assert [(by_id[k].lang_pred, by_id[k].score) for k in (100, 101, 102)] == [("und", 0.0)] * 3
    assert by_id[None].lang_pred == "xc" and all(0 <= r.score <= 1 for r in found)
    nothing = word_languages.fit_languages(docs.where("false"))
    assert {r.lang_pred for r in word_languages.label_languages(docs, nothing).collect()} == {"und"}
