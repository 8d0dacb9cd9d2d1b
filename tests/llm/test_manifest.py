"""The manifest against a tree that is built plainly, level by level, on small invented rows."""

import hashlib

from airloom.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The top of a list of digests, and each one's siblings from level to level with its place among them."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k : k + 8] for k in range(0, len(nodes), 8)]
        for way, k in zip(ways, at):
            run = runs[k // 8]
            way.append((run[: k % 8], run[k % 8 + 1 :]))
        nodes, at = [h(*run) for run in runs], [k // 8 for k in at]
    return nodes[0], ways


def plain_manifest(rows):
    """Expected rows from (doc_id, lang, leaf, copy)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([r[2] for r in groups[g]]) for g in langs}
    root, last = plain_tree([trees[g][0] for g in langs])
    for g, end in zip(langs, last):
        for row, way in zip(groups[g], trees[g][1]):
            node = row[3]
            for before, after in way + end:
                node = h(*before, node, *after)
            yield row[0], row[2], trees[g][0], root, h(*(s for b, a in way + end for s in b + a)), node, node == root


SIZES = {"en": 3 * 64 + 9, "de": 64, None: 1, "é": 8, "": 65, "fr": 5}


def check(spark, sizes):
    rows = [(1000 * k + i if i != 3 else None, lang, h("leaf", str(k), str(i)), h("leaf" if i % 3 else "other", str(k), str(i)))
            for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += rows[:1]  # a repeated row
    df = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, copy string").withColumnRenamed("doc_id", "place")
    found = manifest.manifest(df.repartition(5), "place", "lang", "leaf", "copy").collect()
    key = lambda r: (r[1], r[0] or 0)
    assert sorted(map(tuple, found), key=key) == sorted(plain_manifest(rows), key=key)
    assert all(r.verified for r in manifest.manifest(df, "place", "lang", "leaf").collect())


def test_trees_match_plain_ones(spark):
    check(spark, SIZES)


def test_trees_of_many_blocks_match_plain_ones(spark):
    check(spark, {"en": manifest.BLOCK + 9, "de": 8})


def test_one_row_and_no_rows(spark):
    df = spark.createDataFrame([(7, "en", h("x"))], "doc_id long, lang string, leaf string")
    row = manifest.manifest(df, "doc_id", "lang", "leaf").first()
    assert row.root == row.subroot == row.leaf == h("x") and row.proof_sha256 == h("") and row.verified
    assert manifest.manifest(df.where("false"), "doc_id", "lang", "leaf").count() == 0


def test_leaf_digest_tells_null_from_text(spark):
    df = spark.createDataFrame([(1, None, "é:"), (None, "", "-")], "a long, b string, c string")
    found = [r[0] for r in df.select(manifest.leaf_digest("a", "b", "c")).collect()]
    assert found == [h("1:1", "-", "3:é:"), h("-", "0:", "1:-")]
