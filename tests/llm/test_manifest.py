"""Merkle manifests against trees that are built level by level."""
import hashlib

from pyspark.sql import functions as F

from ledgerlake.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, node string"


def plain_digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([plain_digest(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def plain_leaf(row):
    return plain_digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def test_log_positions():
    for leaves in (1, 2, 8, 9, 64, 65, 100, 513):
        height = manifest.height_of(leaves)
        for built in {height, 3 if leaves <= 512 else 4}:
            log = manifest.append_log([str(i) for i in range(leaves)], built)
            level, nodes = 0, [str(i) for i in range(leaves)]
            while level <= built:
                assert [log[manifest.position(level, i, leaves, built)] for i in range(len(nodes))] == nodes
                nodes, level = [plain_digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)], level + 1


def test_manifest_and_copy(spark):
    # Made-up rows: a language of several blocks, small ones, one without a name, and missing values.
    langs = ["en"] * 1100 + ["de"] * 9 + ["é"] + [None] * 3 + [""] * 2
    rows = [(i * 7 % 9973, None if i % 5 == 0 else f"s{i % 3}", lang, i, None if i % 11 == 0 else f"Text ä {i}", "x") for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    own = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in langs}
    order = sorted(own, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: plain_tree([plain_leaf(r) for r in own[lang]]) for lang in order}
    top = plain_tree([trees[lang][-1][0] for lang in order])
    want = {}
    for k, lang in enumerate(order):
        for i, row in enumerate(own[lang]):
            path = []
            for levels, at in ((trees[lang], i), (top, k)):
                for level in levels[:-1]:
                    first = at // 8 * 8
                    path.append(("".join(level[first:at]), "".join(level[at + 1:first + 8])))
                    at //= 8
            want[row[0]] = (lang, trees[lang][0][i], trees[lang][-1][0], top[-1][0], path)
    made = manifest.build_manifest(docs)
    assert {r.doc_id: (*r[1:5], [tuple(b) for b in r.path]) for r in manifest.document_proofs(made).collect()} == want

    changed = docs.where("doc_id != 7").withColumn("text", F.when(F.col("doc_id") == 14, "changed").otherwise(F.col("text")))
    found = {r.doc_id: (r.verified, r.folded_root) for r in manifest.verify_copy(made, changed).collect()}
    assert found.pop(7) == (False, None)
    assert not found[14][0] and found.pop(14)[1] not in (None, top[-1][0])
    assert set(found.values()) == {(True, top[-1][0])} and len(found) == len(rows) - 2


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a", "en", 1, "x", ""), (1, "a", "en", 1, "x", ""), (1, "a", "en", 1, "y", ""), (None, None, None, None, None, ""), (None, None, None, None, None, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = manifest.verify_copy(manifest.build_manifest(docs), docs.repartition(3)).collect()
    assert len(found) == 5 and all(r.verified for r in found)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert manifest.verify_copy(manifest.build_manifest(none), none).count() == 0
