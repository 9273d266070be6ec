"""Each operator against a plain version of what it computes, on rows made up for the test."""
import hashlib
import os
import random
import re

import pytest

import corpus_pipeline
from ledgerlake.llm import fingerprints, language, licenses, mixing, pieces, quality, repeats, shingle_join, vectors

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, place string, count int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(seed=1, n=60):
    """Texts of invented words: near copies, shared passages, an empty, a null and a very long one."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdeéßxyz") for _ in range(draw.randint(1, 7)))
    passage = " ".join(word() for _ in range(60))
    texts = [" ".join(word() for _ in range(draw.randint(1, 120))) for _ in range(n)]
    for i in range(0, n, 6):
        changed = texts[i].split()
        changed[draw.randrange(len(changed))] = "edited"
        texts[i + 1] = " ".join(changed)
        texts[i + 2] += "\n" + passage + " " + texts[i + 3]
    return [*texts, texts[0], "", None, "AB", "a b c d", "aaaa" * 60, "aaaa" * 90, passage * 40]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, ("en", "fr", None)[i % 3], ("b", "a", None, "c")[i % 4], len(t or ""), 1, "x", 2) for i, t in enumerate(made_up())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def smallest(ids, linked):
    """The smallest id that each id can reach."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def linked_groups(texts):
    """Set size and smallest reachable id of each text, with all pairs compared."""
    sets = {}
    for i, t in texts.items():
        w = WORDS.findall(t.lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    groups = smallest(sets, linked)
    assert linked
    return {i: (len(sets[i]), groups[i]) for i in sets}


def test_similar_documents(docs, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.link_documents(docs).collect()}
    assert got == linked_groups(texts)


def test_copies_that_link_only_through_others(spark):
    # Invented copies of three texts with up to four edits each: pairs lie on both sides of the threshold.
    draw = random.Random(4)
    texts = {}
    for i in range(120):
        words = [f"w{i % 3}-{k}" for k in range(100)]
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(100)] = f"edit{draw.randrange(1000)}"
        texts[i] = " ".join(words)
    got = shingle_join.link_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == linked_groups(texts)


def test_near_copies_first_meet_the_one_that_links_with_most(spark, monkeypatch):
    # A made-up text and copies with two other words each: they link with the text, but not with each other.
    draw, tables = random.Random(4), []
    text = [f"w{i}" for i in range(150)]
    rows = [(0, " ".join(text))]
    for i in range(1, 60):
        a, b = draw.randrange(5, 70), draw.randrange(80, 145)
        rows.append((i, " ".join([*text[:a], f"x{i}", *text[a + 1: b], f"y{i}", *text[b + 1:]])))
    write = shingle_join.written
    monkeypatch.setattr(shingle_join, "written", lambda df, name: tables.append((name, write(df, name))) or tables[-1][1])
    got = shingle_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 60 and {r.component_id for r in got} == {0}
    assert next(df for name, df in tables if name == "links").count() == 59


def test_repeats(docs, texts):
    seen, want = set(), {}
    for i in sorted(texts):
        raw = texts[i].encode()
        starts = [raw[k:k + 50] for k in range(len(raw) - 49)]
        gone = {k + j for k, s in enumerate(starts) if s in seen for j in range(50)}
        want[i] = (len(raw), len(gone), sum(k - 1 not in gone for k in gone), bytes(c for k, c in enumerate(raw) if k not in gone))
        seen.update(starts)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    assert got == want and any(w[1] for w in want.values())
    cut = repeats.without_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == len(texts)


def test_different_passages_do_not_share_a_trigger_by_chance():
    # Random bytes: no two places are alike, so every phrase has a trigger of its own.
    *_, trigger, key = repeats.phrases([random.Random(n).randbytes(1 << 20) for n in range(8)])
    assert len(set(trigger.tolist())) == len(set(key.tolist())) == len(key)


def test_null_and_repeated_ids_neither_vanish_nor_multiply(spark):
    # Invented words; the passage stands in three documents.
    draw = random.Random(5)
    text = lambda n: " ".join("".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    copy, passage, two, six = text(50), text(20), text(20) + " two", text(20) + " six"
    rows = [(7, copy), (7, copy), (None, copy), (9, copy), (5, f"one {passage}"), (5, text(40)), (None, f"{two} {passage}"), (None, f"{six} {passage}"), (None, None)]
    given = spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, given, "")
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted((i or 0, t or "") for i, t in [rows[0], *rows[4:]])
    cut = repeats.without_repeats(given)
    assert cut.schema == given.schema
    want = [(7, copy), (7, copy), (None, ""), (9, ""), *rows[4:6], (None, two), (None, six), (None, "")]
    assert sorted((r.doc_id or 0, r.text) for r in cut.collect()) == sorted((i or 0, t) for i, t in want)
    mixed = [(r.doc_id, r.text) for r in mixing.mixed_documents(given).collect()]
    assert sorted(map(str, mixed)) == sorted(map(str, rows[:-1]))


def test_fingerprints(docs, texts):
    order = sorted(texts, reverse=True)
    got = {r.doc_id: r for r in fingerprints.compare_edits(docs, blocks=4).collect()}
    assert set(got) == set(texts)
    for i, following in zip(order, order[1:] + order[:1]):
        part = len(texts[i]) // 3
        edited = texts[i][:len(texts[i]) - part] + texts[following][:part]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].fingerprint == fingerprints.simhash([texts[i]])[0]
        assert got[i].near_edited == fingerprints.likeness(got[i].fingerprint, got[i].edited_fingerprint)
        assert got[i].near_next == fingerprints.likeness(got[i].fingerprint, got[following].fingerprint)
        close = sum(fingerprints.likeness(got[i].fingerprint, g.fingerprint) >= 1 - 9 / 128 for g in got.values())
        assert got[i].n_close == (close if i % 20 == 0 else None)


def test_fingerprints_are_not_joined_through_the_driver(docs, capsys):
    fingerprints.compare_edits(docs, blocks=4).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_close_search_finds_copies_with_one_edited_word(spark):
    # Invented words: 100 texts, each with a copy in which one of 500 words differs.
    draw = random.Random(3)
    rows = []
    for i in range(100):
        words = ["".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(500)]
        rows.append((20 * i, " ".join(words)))
        words[draw.randrange(10, 490)] = "edited"
        rows.append((20 * i + 1, " ".join(words)))
    got = fingerprints.compare_edits(spark.createDataFrame(rows, "doc_id long, text string"), blocks=4)
    assert got.where("n_close = 2").count() >= 85


def test_mix(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    total = sum(len(WORDS.findall(t)) for t in texts.values())
    by = {}
    for r in rows:
        assert r.size == len(WORDS.findall(texts[r.doc_id])) and 0 <= r.taken <= 3 * r.size
        by.setdefault(r.source, []).append(r)
    assert len(rows) == len(texts) and set(by) == {"a", "b", "c", None}
    assert sum(own[0].target for own in by.values()) == pytest.approx(total)
    for own in by.values():
        assert sum(r.size for r in own) == own[0].source_size and own[0].target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    free = {s: own[0].target for s, own in by.items() if own[0].target < 3 * own[0].source_size - 1e-6}
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    assert len({round(t / weights[s], 3) for s, t in free.items()}) <= 1
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(7)).collect()))


def test_notices(spark):
    rows = [(1, "Foo. The Generl Public Licence; cc-BY cc by!"), (2, None), (3, "ALL rights, reserved"), (4, "éa all rights were reserved 9x")]
    got = {r.doc_id: r for r in licenses.scan_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels, got[1].labels) == (9, 2, 5, 7, "cc-by", "cc-by,gpl")
    assert [(n.text, n.word, n.edits) for n in got[1].notices] == [("generl public licence", 2, 2)]
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].labels, got[2].score) == (0, 0, None, "", 0.0)
    assert (got[3].base_labels, got[3].score) == ("reserved", 1.0)
    assert (got[4].n_words, got[4].labels) == (6, "")


def test_vectors(spark):
    draw = random.Random(4)
    vector = lambda: [draw.gauss(0, 1) for _ in range(16)]
    rows = []
    for label in (0, 1):
        for _ in range(15):
            centre = vector()
            rows += [(label, [c + draw.gauss(0, s) for c in centre]) for s in (0, 0.02, 0.08, 0.1)] + [(label, list(centre))] * 2
    odd = [(None, rows[0][1]), (0, None), (0, [0.0] * 16), (0, [float("nan")] * 16), (0, [None] * 16), (0, [1.0, 2.0]), (0, [2.0, 4.0])]
    rows = [(i, x, label, 5) for i, (label, x) in enumerate(rows + odd)]

    def close(a, b):
        if a[2] is None or a[2] != b[2] or not a[1] or not b[1] or len(a[1]) != len(b[1]) or None in a[1] + b[1]:
            return False
        dot = lambda x, y: sum(p * q for p, q in zip(x, y))
        size = (dot(a[1], a[1]) * dot(b[1], b[1])) ** 0.5
        return size > 0 and dot(a[1], b[1]) / size >= 0.98

    linked = [(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and close(a, b)]
    groups = smallest(range(len(rows)), linked)
    got = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, key int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (sum(i in pair for pair in linked), groups[i], groups[i] == i) for i in range(len(rows))
    }


def test_vectors_between_two_lists(spark):
    # Invented groups of vectors, and pairs that lie on the line from one group's centre to another's.
    import numpy as np

    draw = np.random.default_rng(8)
    centres = draw.normal(size=(30, 64))
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    x = [c + draw.normal(size=64) * 0.06 for c in centres for _ in range(40)]
    for a, b in zip(centres[:20], centres[1:]):
        step = (b - a) / np.linalg.norm(b - a)
        x += [(a + b) / 2 - 0.06 * step, (a + b) / 2 + 0.06 * step]
    x = np.array(x)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    close = (unit @ unit.T >= 0.98) & ~np.eye(len(x), dtype=bool)
    got = vectors.link_vectors(spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.n_links for r in got} == dict(enumerate(close.sum(1).tolist())) and close[1200:].any(1).all()


def test_pieces(docs, texts):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    got = {r.doc_id: r for r in pieces.encode_documents(docs).collect()}
    assert all(got[i].pieces == model.encode(t) and got[i].round_trip for i, t in texts.items())
    machine = pieces.PieceMachine.load(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    for text in ("  ", " a", "a     b", " " * 37 + "q", "日本 hello 𝄞\t\x00", "mississippi bananana", "def f(x):\n        return x"):
        assert machine.encode(text) == model.encode(text) and machine.decode(machine.encode(text)) == text


def test_languages_on_held_out_rows(spark, sf_dir):
    got = language.document_languages(spark, sf_dir).join(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id").where("held_out")
    rows = got.collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) and all(0 <= r.score <= 1 for r in rows)


def test_languages_without_letters_or_labels(spark):
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([(1, None, "en"), (2, "12 ²", "en"), (3, "the words", "en")], "doc_id long, text string, lang string")
    model = language.fit_languages(rows, F.lit(True))
    assert [r.lang_pred for r in language.identify_languages(rows, model).orderBy("doc_id").collect()] == ["und", "und", "en"]
    model = language.fit_languages(rows, F.lit(False))
    assert {r.lang_pred for r in language.identify_languages(rows, model).collect()} == {"und"}


def test_language_stage_keeps_columns_named_like_its_results(spark):
    # Invented sentences in two languages; one row lacks its label and one has no letters.
    said = {"en": "the house and the garden are near the river", "de": "das Haus und der Garten sind nahe am Fluss"}
    rows = [(i, f"{said[lang]} {i}", lang, 7.0, "mine") for i, lang in enumerate(["en", "de"] * 40)]
    rows += [(100, said["de"], None, None, "mine"), (101, "12 34", "en", 7.0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    got = {r.doc_id: tuple(r) for r in kept.collect()}
    assert kept.columns == docs.columns and 101 not in got
    assert got[100] == (100, said["de"], "de", None, "mine") and all(got[r[0]] == r for r in rows[:80])


def test_a_language_of_copies_is_learned(spark):
    # Two invented texts in a language of their own, each many times, among many different ones of another.
    from pyspark.sql import functions as F

    draw = random.Random(9)
    other = [" ".join("".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(20)) for _ in range(600)]
    rows = [(i, t, "aa") for i, t in enumerate(other)] + [(1000 + i, ("mno pqr mon", "rqp nom opq")[i % 2], "mm") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    model = language.fit_languages(docs, F.lit(True), 100)
    found = language.identify_languages(docs, model).groupBy((F.col("doc_id") >= 1000).alias("copy"), "lang_pred").count().collect()
    assert {tuple(r) for r in found} == {(False, "aa", 600), (True, "mm", 600)}


def test_the_language_sample_is_kept_small(spark, monkeypatch):
    # Made-up texts; the sample stays in memory for the whole fit.
    from pyspark.sql import functions as F

    fit, seen = language.train_ftrl, []
    monkeypatch.setattr(language, "train_ftrl", lambda rows, classes: seen.extend(rows) or fit(rows, classes))
    docs = spark.createDataFrame([(i, f"made up text {i}", "aa") for i in range(20)], "doc_id long, text string, lang string")
    language.fit_languages(docs, F.lit(True))
    assert len(seen) >= 16 and all(at.itemsize + x.itemsize <= 6 for at, x, _ in seen)


def test_quality_on_held_out_rows(spark, sf_dir):
    rows = quality.document_quality(spark, sf_dir).join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id").where("held_out").collect()
    assert sum(r.quality == r.predicted for r in rows) >= 0.9 * len(rows) and all(0 <= r.score <= 1 for r in rows)
