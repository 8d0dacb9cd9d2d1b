"""Corpus operators against brute force, exact round trips and held-out accuracy, on small invented rows."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from airloom.llm import language, mixing, near_vectors, packing, pages, quality, similar, spans, tokens, topk
from airloom.llm.common import saved

SCHEMA = "doc_id long, text string, source string"
WORDS = [a + b for a in "the of an er ion st Mar über".split() for b in "ta re no li".split()]


def prose(seed: int, words: int) -> str:
    """Made-up text for the tests."""
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented documents: copies, near copies, a shared passage, empty, null, short, long and repeated rows."""
    base, passage = prose(1, 80), prose(2, 60)
    near = [" ".join(w if k != 7 * n else "changed" for k, w in enumerate(base.split())) for n in range(4)]
    texts = [base, base, *near, prose(3, 50) + passage, passage + prose(4, 50), "", None, " \n", "two words", "Two  Words", prose(5, 3000), "é" * 150, "a" * 900]
    rows = [(k, t, None if k == 3 else f"s{k % 3}") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, prose(6, 9), "s1")], SCHEMA)


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return "".join(" " if c in "\t\n\v\f\r" else c for c in lower).replace(" ", "\0").strip("\0").split("\0") if lower.strip(" \t\n\v\f\r") else []


def test_repeats_match_brute_force(docs):
    data = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = {}
    for _, b in data:
        for k in range(len(b) - 199):
            seen[b[k : k + 200]] = seen.get(b[k : k + 200], 0) + 1
    expected = []
    for doc_id, b in data:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                gone[k : k + 200] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        runs = sum(bool(g) and not (k and gone[k - 1]) for k, g in enumerate(gone))
        expected.append((doc_id, len(b), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    key = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, spans.remove_repeats(docs).collect()), key=key) == sorted(expected, key=key)
    kept = spans.remove_repeats(docs, keep_text=True)
    assert kept.columns == docs.columns and kept.count() == len(data)


def test_texts_with_one_opening_are_no_repeats(spark):
    """Made-up texts that share 68 bytes only, chosen so that half the bits of their prefixes' names are equal."""
    digits = lambda k: hashlib.sha512(b"%d" % k).hexdigest() + hashlib.sha512(b"x%d" % k).hexdigest()
    texts = ["Invented opening line for a test. ".ljust(68, ".") + digits(k) + "ends her" for k in (851, 265224)]
    names = [int(spans.prefix_names(spans.short_names(np.frombuffer(t.encode(), np.uint8)), np.array([0]), spans.LONG)[0]) for t in texts]
    assert names[0] >> 32 == names[1] >> 32 and names[0] != names[1]
    found = spans.remove_repeats(spark.createDataFrame([(k, t, "s") for k, t in enumerate(texts)], SCHEMA)).collect()
    assert [r.n_removed for r in found] == [0, 0]


def test_cover_holds_every_distance():
    assert {(a - b) % spans.PERIOD for a in spans.COVER for b in spans.COVER} == set(range(spans.PERIOD))


def test_similar_documents_match_brute_force(docs):
    sets = []
    for r in docs.collect():
        w = words(r.text)
        w = [x for x in w if x]
        sets.append((r.doc_id, frozenset(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()))
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((i for (i, _), h in zip(sets, group) if h == g and i is not None), default=None) for g in group}
    key = lambda r: tuple((x is None, x) for x in r)
    expected = sorted([(i, len(s), least[g]) for (i, s), g in zip(sets, group)], key=key)
    assert sorted(map(tuple, similar.similar_documents(docs).collect()), key=key) == expected
    assert similar.one_of_each_group(docs).count() == len(set(group))


def test_scores_are_probabilities(docs):
    from pyspark.sql import functions as F

    rows = language.score_texts(docs, F.coalesce(F.col("doc_id") % 5 == 2, F.lit(False)), tokens.vocabulary_path()).collect()
    assert len(rows) == docs.count() and all(r.score < 0 and np.isfinite(r.score) for r in rows)


def test_scores_do_not_depend_on_blocks(docs):
    from pyspark.sql import functions as F

    held_out = F.coalesce(F.col("doc_id") % 5 == 2, F.lit(False))
    scored = lambda parts: sorted((r.doc_id or -1, r.n_known, round(r.score, 6)) for r in language.score_texts(docs.repartition(parts, "doc_id"), held_out, tokens.vocabulary_path()).collect())
    assert scored(1) == scored(7)


def test_lattice_holds_every_piece():
    pieces, scores = language.vocabulary_scores(tokens.vocabulary_path())
    lattice, piece = language.Lattice(pieces, scores), dict(zip(pieces, scores))
    assert max(map(len, pieces)) > 100

    def paths(word: bytes) -> float:
        """The sum over all segmentations, one by one."""
        return 1.0 if not word else sum(np.exp(piece[word[:k]]) * paths(word[k:]) for k in range(1, len(word) + 1) if word[:k] in piece)

    tried = [b"", b"a", b"thereon", b"zzzz", "über".encode(), b"international", b"xinformationally", b"governments"]
    together, uses = lattice.words(np.frombuffer(b"".join(tried), np.uint8), np.array([len(w) for w in tried]), expected=True)
    for word, found in zip(tried, together):
        got = lattice.words(np.frombuffer(word, np.uint8), np.array([len(word)]))[0][0]
        assert got == pytest.approx(np.log(paths(word)) + scores[-1]) and found == pytest.approx(got)
    assert sum(n * len(p) for n, p in zip(uses, pieces)) == pytest.approx(sum(map(len, tried)))
    for word in (p for p in pieces if len(p) > 12):
        assert lattice.pieces(np.frombuffer(word, np.uint8), np.arange(len(word), 0, -1))[0, len(word) - 1] == pieces.index(word)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from([*"aBé \n\t'!9\u00a0\u3000日", "<|endoftext|>", "  ", "word"]), max_size=400).map("".join))
def test_chunked_encoding_equals_the_library(text):
    path = tokens.vocabulary_path()
    whole = library(path).encode(text, add_special_tokens=False).ids
    for encoder in (tokens.encoder(path), chunked(path)):
        assert np.concatenate([*encoder.pieces(text), []]).astype(int).tolist() == whole


def library(path, kept={}):
    return kept.setdefault(path, Tokenizer.from_file(path))


def chunked(path, kept={}):
    if path not in kept:
        kept[path] = tokens.Encoder(path, chunk=40, overlap=8)
    return kept[path]


def test_every_vocabulary_token_encodes_to_itself():
    """Then merging by rank gives what the file's merge list gives."""
    path = tokens.vocabulary_path()
    model = library(path).model
    assert all(len(model.tokenize(t)) == 1 for t in library(path).get_vocab(with_added_tokens=False) if not t.startswith("<|"))


def test_packed_pieces_hold_every_id_once(docs):
    rows = packing.pack_documents(docs.where("doc_id is not null").distinct(), tokens.vocabulary_path()).collect()
    encode = lambda t: [*library(tokens.vocabulary_path()).encode(t or "", add_special_tokens=False).ids, 1]
    ids = {r.doc_id: encode(r.text) for r in docs.collect() if r.doc_id is not None}
    covered, sequences = {k: [] for k in ids}, {}
    for r in rows:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert (len(part), zlib.crc32(np.array(part, "<u4").tobytes()), len(ids[r.doc_id])) == (r.length, r.ids_crc32, r.doc_tokens)
        covered[r.doc_id] += range(r.start, r.start + r.length)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert all(sorted(c) == list(range(len(ids[k]))) for k, c in covered.items())
    for pieces in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(pieces)])]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048
    assert packing.pack_documents(docs.limit(0), tokens.vocabulary_path()).count() == 0


def test_sequences_follow_the_mix(spark):
    """Made-up sources of unlike lengths alternate over the sequences by their weights, until the small ones end."""
    rows = [(k, prose(k, (60, 150, 500)[k % 3]), "abc"[k % 3]) for k in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = saved(corpus_pipeline.mix_sources(spark, docs, ""), "mixed")
    found = corpus_pipeline.pack_sequences(spark, mixed, "").where("start = 0").collect()
    last = max(r.sequence_id for r in found)
    for source in range(3):
        own = np.array([r.sequence_id for r in found if r.doc_id % 3 == source]) / last
        assert np.abs(np.sort(own) - np.linspace(0, 1, len(own))).max() < 0.1
    slot = {r.doc_id: r.mix_slot for r in mixing.mix(docs, mixing.flattened_weights(docs)).collect()}
    assert np.corrcoef([slot[r.doc_id] for r in found], [r.sequence_id for r in found])[0, 1] > 0.9  # ranks within few pieces of a length scatter


@pytest.mark.parametrize("weights", [
    [5, 3, 1.5, 0.5], [1], [2**0.5, 3**0.5, 0.01], [10, *[20 / 19] * 19], [0.45, 0.45, *[0.025] * 4], [k**0.5 for k in range(1, 1200)]], ids=len)
def test_mix_stays_within_one_block(weights):
    """Of the exact weights, at every slot of many periods."""
    parts = tuple(mixing.whole_weights({f"{k:04d}": w for k, w in enumerate(weights)}).values())
    period, share = mixing.period_length(parts, 200), np.array(weights) / sum(weights)
    turns = [*range(12 if len(weights) < 99 else 1), 10**6, 10**6 + 1]
    for turn in turns:
        own = mixing.period_slots(parts, period, turn)
        assert sorted(np.concatenate(own)) == list(range(turn * period, (turn + 1) * period))
        now = np.arange(turn * period, (turn + 1) * period + 1)
        for k, slots in enumerate(own):
            count = mixing.blocks_before(parts, period, turn)[k] + np.searchsorted(slots, now)
            assert np.abs(count - now * share[k]).max() < 1 + 1e-6
    for k in range(min(len(parts), 5)):
        ends = [mixing.blocks_before(parts, period, t)[k] for t in (0, 2)]
        slots = np.concatenate([mixing.period_slots(parts, period, t)[k] for t in (0, 1)])
        assert (mixing.block_slots(parts, period, k, np.arange(*ends)) == slots).all()


def test_mix_of_many_sources_and_of_weight_zero(spark):
    table = spark.range(3000).selectExpr("id doc_id", "cast(id % 1500 as string) source")
    mixed = mixing.mix(table, {str(k): float(k > 0) for k in range(1500)}).collect()
    assert len({(r.mix_slot, r.mix_index) for r in mixed}) == 3000
    assert {r.source for r in sorted(mixed, key=lambda r: r.mix_slot)[-2:]} == {"0"}


def test_mix_keeps_every_row(docs):
    mixed = mixing.mix(docs, mixing.flattened_weights(docs))
    assert mixed.count() == docs.count()
    assert mixed.select("mix_slot", "mix_index").distinct().count() == docs.count()


def test_top_k_matches_brute_force(spark):
    r = np.random.default_rng(0)
    data = [(k, r.integers(-3, 4, 6).tolist()) for k in range(150)] + [(150, [0] * 6)]
    table = spark.createDataFrame(data, "vec_id long, components array<long>")
    found = topk.top_k(table, table.where("vec_id % 50 = 0"), 5).collect()
    for q in (0, 50, 100, 150):
        scores = sorted((-int(np.dot(data[q][1], v)), k) for k, v in data if k != q)[:5]
        assert [(-x.score, x.vec_id) for x in sorted(found, key=lambda x: x.rank) if x.query_id == q] == scores


def test_top_k_walk_ends_when_every_vector_is_met():
    vectors = np.repeat(np.eye(8, dtype=np.int64) * 100, 8, axis=0) + np.arange(64)[:, None] % 8
    falling = np.argsort(-vectors, axis=0, kind="stable")
    falling[8:] = 1000  # no such row: the first eight of each list hold all 64
    best = topk.block_top_k(np.arange(64), vectors, 7, np.ones(8, np.int64), falling, 5)
    assert best == [(156, 15), (156, 23), (156, 31), (156, 39), (156, 47)]


def test_top_k_is_exact_for_large_components(spark):
    rows = [(i, [2 ** 27 + i % 3, 2 ** 27 - i]) for i in range(1, 40)]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, components array<long>"), spark.createDataFrame(rows[:1], "vec_id long, components array<long>"), 3)
    expected = sorted((-sum(a * b for a, b in zip(rows[0][1], c)), i) for i, c in rows[1:])[:3]
    assert [(-r.score, r.vec_id) for r in found.orderBy("rank").collect()] == expected


def test_top_k_of_repeated_rows(spark):
    r = np.random.default_rng(2)
    data = [(k, r.integers(-9, 10, 6).tolist()) for k in range(60)]
    once, twice = (spark.createDataFrame(rows, "vec_id long, components array<long>") for rows in (data, data + data))
    found, expected = (sorted(map(tuple, topk.top_k(t, t.where("vec_id % 20 = 0"), 5).collect())) for t in (twice, once))
    assert found == expected and len(found) == 15
    other = spark.createDataFrame([(0, [-x for x in data[0][1]])], "vec_id long, components array<long>")
    assert topk.top_k(once, once.where("vec_id = 0").union(other), 5).count() == 10


def test_near_vectors_match_brute_force(spark):
    r = np.random.default_rng(1)
    centres = r.standard_normal((12, 32))
    vectors = [c + r.standard_normal(32) * 0.15 for c in centres for _ in range(8)]
    data = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(200, vectors[0].tolist()), (201, None), (202, [0.0] * 32), (203, [float("nan")] * 32)]
    found = near_vectors.near_vectors(spark.createDataFrame([(0, None), (None, vectors[0].tolist()), *data], "vec_id long, embedding array<double>")).collect()
    assert sorted((x.vec_id is None, x.vec_id or 0) for x in found) == [(False, k) for k in (0, *range(96), 200, 201, 202, 203)] + [(True, 0)]
    got = {x.vec_id: x for x in found if x.n_links or x.vec_id}
    unit = np.array([np.array(v) / np.linalg.norm(v) for _, v in data[:97]])
    near = (unit @ unit.T >= 0.9).sum(1) - 1
    found = np.array([got[k].n_links for k, _ in data[:97]])
    assert (found <= near).all() and found.sum() >= 0.95 * near.sum() and len(got) == 100
    assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k in (201, 202, 203))
    assert got[200].component_id == 0


def test_quality_on_held_out_texts(spark):
    """Good texts are words, bad ones are shouted or full of signs; all invented."""
    bad = lambda k: prose(k, 40).upper() if k % 4 else prose(k, 40).replace(" ", "$$ ")
    rows = [(k, prose(k, 40) if k % 2 else bad(k), int(k % 2)) for k in range(160)]
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows] + [(500, ""), (501, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, q) for k, _, q in rows if k < 100] + [(None, 1), (3, None)], "doc_id long, quality int")
    scored = {r.doc_id: r for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert np.mean([scored[k].predicted == q for k, _, q in rows if k >= 100]) > 0.95
    assert scored[500].score == scored[501].score
    assert quality.score_quality(docs, quality.fit_quality(docs, labels.limit(0))).count() == docs.count()


PAGES = {
    "<p>One<p>two <b>bold</b>": "One\n\ntwo bold",
    "<ul><li>a<li>b</ul><ol><li>c</ol>": "- a\n- b\n\n1. c",
    "<div>x</div><div hidden>no</div><span style='display: none'>no</span>y<script>no</script>": "x\ny",
    "<table><tr><th>name<th>n<tr><td>a<td>10<tr><td>long one<td>2</table>": "name      n\na         10\nlong one  2",
    "<pre>a\n  b</pre>": "a\n  b",
    "a<br>b &amp; c": "a\nb & c",
    "<html><head><title>x</title><body><p>Hello": "Hello",
    "<head><meta charset=utf-8><style>p {}</style>\n<script>no</script><div>a</div>b": "a\nb",
    "<head><title>x</title>\nplain <b>text</b>": "plain text",
    "<head><noscript><p>no</p></noscript><title>x</title></head><p>a": "a",
    "": "",
    "<div>" * 3000 + "deep": "deep",
    "<p>" * 100_000 + "last": "last",
    "<ul><li><p>para</ul>": "- para",
    "<ul><li>a<li></li><li><ul><li>b</ul></ul>": "- a\n-\n-\n  - b",
    "<table><tr><th rowspan=2>name<th colspan=2>size of it<th>n<tr><td>w<td>h<td>1<tr><td>box<td>10<td>20<td>2</table>":
        "name  size of it  n\n      w   h       1\nbox   10  20      2",
    "<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d</table>": "a  b\n   c\n   d",
    f"<table><tr><td>{'w' * 80}<td>a<tr><td>k<td>b</table>": f"{'w' * 80}  a\nk{' ' * 81}b",
    "<table><tr><td style='visibility:hidden'>no<td>a<tr><td>b<td>c</table>": "   a\nb  c",
    "<div style='visibility:hidden'>no <b style='visibility:visible'>yes</b> no</div>": "yes",
    "<div style='display:none'>no <b style='visibility:visible'>no</b></div>": "",
    "<pre>\na\n" + "<b>" * 12 + "b\n  c": "a\nb\n  c",
}


def test_one_long_cell_does_not_multiply_a_long_table():
    rows = 20_000
    text = pages.visible_text(f"<table><tr><td rowspan=0>{'w' * 100_000}<td>a" + "<tr><td>b" * rows + "</table>")
    assert text.count("b") == rows and len(text) < 4_000_000


@pytest.mark.parametrize("html", PAGES, ids=range(len(PAGES)))
def test_pages_show_what_a_reader_sees(html):
    assert pages.visible_text(html) == PAGES[html]


def test_counts_on_odd_tables(spark):
    """Nulls and repeated rows in any column neither fail nor lose rows."""
    folder = os.environ["TEST_DATA_DIR"] + "/odd"
    if not os.path.exists(folder):
        pytest.skip("no table with odd rows")
    for query, table in ((tokens.document_token_counts, "documents"), (quality.document_quality, "documents"), (pages.page_texts, "pages"), (mixing.mixed_documents, "documents")):
        assert query(spark, folder).count() == spark.read.parquet(f"{folder}/{table}.parquet").count()
