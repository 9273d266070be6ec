"""Spelling groups against a comparison of all pairs of words."""
import random

import pytest

from ledgerlake.llm import spelling


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def test_groups(spark):
    # Invented words with edits at every place, chains of variants, repeated letters and words that take several levels.
    draw = random.Random(2)
    letters = "abcdeéßxÿ"
    words = {"a" * 5000, "a" * 5001, "aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "abababab", "bababab"}
    for length in (7, 8, 9, 12, 17, 18, 31, 40, 90, 400):
        for _ in range(4):
            word = "".join(draw.choice(letters) for _ in range(length))
            words.add(word)
            for _ in range(6):
                at, kind = draw.randrange(length), draw.randrange(3)
                word = word[:at] + draw.choice(letters) * (kind != 0) + word[at + (kind != 1):]
                words.add(word)
    counts = {w: draw.choice((1, 2, 3, 30, 400, 5000)) for w in words}
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for a, others in near.items():
        best = min(others, key=lambda b: (-counts[b], b), default=None)
        if best and counts[best] >= 10 * counts[a]:
            form[a] = best

    def root(word):
        return root(form[word]) if word in form else word

    want = {a: (form.get(a), root(a), counts[a], len(near[a]), counts.get(form.get(a))) for a in counts}
    given = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long").repartition(3)
    assert {r.word: tuple(r)[1:] for r in spelling.group_spellings(given).collect()} == want
    assert any(form.get(f) for f in form.values())


def test_counts(spark):
    rows = [("Éclairs ÉCLAIRS éclairs, abcdefg1ABCDEFG", 1), ("short Éclairs", 2), (None, 3), ("", 4), ("single_occurrence", 5)]
    got = spelling.word_counts(spark.createDataFrame(rows, "text string, n long"))
    assert sorted(map(tuple, got.collect())) == [("abcdefg", 2), ("Éclairs", 3)]


@pytest.mark.parametrize("rows", [[], [("alone", 5)]])
def test_few_words(spark, rows):
    got = spelling.group_spellings(spark.createDataFrame(rows, "word string, n long")).collect()
    assert [tuple(r) for r in got] == [(w, None, w, n, 0, None) for w, n in rows]
