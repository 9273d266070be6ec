"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

The vocabulary is a trie, kept as a distributed table of edges.  An edge leads from a node (the hash
of a prefix) over its next characters to another node, or to the end of a word.  A search
state is (word, position, node, edits).  Level by level the states are joined with
the edges: the first join spends the edit, all later ones have to match
exactly.  A state with one edit at the end of a word is a neighbour.

Two things keep the frontier small.  Each word searches a trie of the words and one of the
reversed words, and spends its edit in the second half of either, so that it starts from nodes that few
words share.  And an edge spans 8 characters on the first level and twice as many on each further one,
so most words need one level and the longest a few more.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import numbered, written
from .tokens import LOWER, grouped, mix, powers, running_sum

#: Latin letters with and without accents, as one contiguous range after A-Z and a-z.
_RUN = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LENGTH = 7
LEAST_COUNT = 2
#: A word's form must be this many times as frequent.
DOMINANCE = 10
#: Characters that an edge of the first level spans.
STRIDE = 8
#: Characters of the words that a task takes apart at once.
PART_LENGTH = 200_000
#: Different words that a task counts before it passes them on.
HELD_WORDS = 300_000

REPLACED, DROPPED, EDGE = range(3)
_END, _ANY, _REVERSED = (np.uint64(x) for x in (0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3))


def lowered(text: str) -> str:
    """A-Z to a-z; accented capitals stay."""
    return text.encode("utf-8", "surrogatepass").translate(LOWER.tobytes()).decode("utf-8", "surrogatepass")


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` (occurrences in all texts) of the words that are long and frequent enough.

    Words are runs of Latin letters, A-Z lower-cased.  A null or empty text has none.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            own = {w: n for w, n in held.items() if len(w) >= least_length}
            held.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array(own, pa.string()), "n": pa.array(own.values(), pa.int64())})

        for batch in batches:
            for text in batch.column("text"):
                text = text.as_py()
                if text:
                    held.update(_RUN.findall(lowered(text)))
                    if len(held) > HELD_WORDS:
                        yield passed_on()
        yield passed_on()

    found = docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return found.where(F.col("n") >= least_count)


class _Spans:
    """Hashes of any stretch of many words, from running sums over all their characters."""

    def __init__(self, words: list[str]):
        self.data = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.begin = np.cumsum(self.lengths) - self.lengths
        self.total, self.down = running_sum(self.data), powers(len(self.data) + 1)[1]

    def hash(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (self.total[b] - self.total[a]) * self.down[a]

    def nodes(self, word: np.ndarray, depth: np.ndarray, salt: np.uint64) -> np.ndarray:
        """The trie node that each word reaches after ``depth`` characters."""
        return mix(self.hash(self.begin[word], self.begin[word] + depth) + salt)

    def labels(self, word: np.ndarray, start: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the next ``size`` characters, and where they stop; the end of a word is part of the label."""
        end = self.begin[word] + self.lengths[word]
        stop = np.minimum(self.begin[word] + start + size, end)
        label = mix(self.hash(np.minimum(self.begin[word] + start, end), stop))
        return np.where(stop == end, label ^ _END, label), stop - self.begin[word]


def _places(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every position from ``first`` to ``last`` (inclusive) of every word, as word numbers and positions."""
    counts = np.maximum(last - first + 1, 0)
    word = np.repeat(np.arange(len(counts)), counts)
    return word, np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts) + first[word]


_STEPS = "key long, kind byte, word long, node long, at int"


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, _Spans, np.uint64]]:
    """The words of each batch in parts of bounded size, as they are and reversed."""
    for batch in batches:
        ids, words = batch.column("word_id").to_numpy(), batch.column("word").to_pylist()
        for first, last in grouped(words, PART_LENGTH):
            yield ids[first:last], _Spans(words[first:last]), np.uint64(0)
            yield ids[first:last], _Spans([w[::-1] for w in words[first:last]]), _REVERSED


def _rows(ids: np.ndarray, spans: _Spans, salt: np.uint64, kind: int, key: np.ndarray, word: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    """States or edges.  Those that don't end their word have a node to go to and a position there, negative in the reversed trie."""
    ended = stop == spans.lengths[word]
    return pa.RecordBatch.from_pydict({
        "key": pa.array(key.view(np.int64)), "kind": pa.array(np.full(len(word), kind, np.int8)), "word": pa.array(ids[word]),
        "node": pa.array(spans.nodes(word, stop, salt).view(np.int64), mask=ended), "at": pa.array((-stop if salt else stop).astype(np.int32), mask=ended),
    })


def _first_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """States that spend their edit on the next character, and the edges they may meet, with a common key."""
    for ids, spans, salt in _tries(batches):
        half = lambda size: size - size // 2 if salt else size // 2
        word, at = _places(half(spans.lengths), spans.lengths - 1)
        here = spans.nodes(word, at, salt)
        label, stop = spans.labels(word, at + 1, STRIDE - 1)
        yield _rows(ids, spans, salt, REPLACED, mix(here + label + _ANY), word, stop)
        label, stop = spans.labels(word, at + 1, STRIDE)
        yield _rows(ids, spans, salt, DROPPED, mix(here + label), word, stop)
        # A word with one character more starts from the middle of its own length.
        word, at = _places(half(spans.lengths + 1), spans.lengths)
        label, stop = spans.labels(word, at, STRIDE)
        yield _rows(ids, spans, salt, EDGE, mix(spans.nodes(word, at, salt) + label), word, stop)


def _edges(stride: int):
    """The edges of a later level, from all nodes that a state can have reached by then."""
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, spans, salt in _tries(batches):
            word, at = _places(spans.lengths // 2 + stride - STRIDE, spans.lengths - 1)
            label, stop = spans.labels(word, at, stride)
            yield _rows(ids, spans, salt, EDGE, mix(spans.nodes(word, at, salt) + label), word, stop)

    return made


def _moved(stride: int):
    """The states of each word with the key of the edge that each needs next."""
    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word_id, word, states in zip(*(batch.column(c) for c in ("word_id", "word", "states")), strict=True):
                node, at = (states.values.field(c).to_numpy() for c in ("node", "at"))
                for salt, own in ((np.uint64(0), at > 0), (_REVERSED, at < 0)):
                    if own.any():
                        spans = _Spans([word.as_py()[::-1] if salt else word.as_py()])
                        here = np.zeros(own.sum(), np.int64)
                        label, stop = spans.labels(here, np.abs(at[own]).astype(np.int64), stride)
                        key = mix(node[own].view(np.uint64) + label)
                        yield _rows(np.array([word_id.as_py()]), spans, salt, DROPPED, key, here, stop)

    return moved


def _joined(states: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One level: pairs of words whose search ended, and the states that go on."""
    last = edges.where("node is null").select("key", F.col("word").alias("other"))
    pairs = states.where("at is null").join(last, "key").where("word != other").select("word", "other")
    further = edges.where("node is not null").select("key", F.col("node").alias("to")).distinct()
    return pairs, states.where("at is not null").join(further, "key").select("word", F.col("to").alias("node"), "at").distinct()


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (``word_id``, ``other_id``) of words that are one edit apart, in both directions.

    ``words`` has a distinct ``word`` and its number ``word_id`` in each row.
    """
    words = words.select("word_id", "word")
    steps = words.mapInArrow(_first_level, _STEPS)
    # A key that only one word has leads nowhere.
    met = steps.groupBy("key").agg(F.min("word").alias("least"), F.max("word").alias("most")).where("least != most").select("key")
    steps = written(steps.join(met, "key"), "trie-steps")
    pairs, frontier = _joined(steps.where(F.col("kind") != EDGE), steps.where(F.col("kind") != DROPPED))
    found, stride = written(pairs, "near-words"), STRIDE
    frontier = written(frontier, "trie-frontier")
    while not frontier.isEmpty():
        stride *= 2
        edges = words.where(F.char_length("word") >= stride).mapInArrow(_edges(stride), _STEPS)
        states = frontier.groupBy(F.col("word").alias("word_id")).agg(F.collect_list(F.struct("node", "at")).alias("states")).join(words, "word_id")
        pairs, onward = _joined(states.mapInArrow(_moved(stride), _STEPS), edges)
        found = found.union(written(pairs, "near-words"))
        frontier = written(onward, "trie-frontier")
    both = found.union(found.select("other", "word")).distinct()
    return both.select(F.col("word").alias("word_id"), F.col("other").alias("other_id"))


def group_spellings(counts: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word, given distinct words with their counts ``n``.

    ``n_near`` counts the words one edit away.  ``form`` is the most frequent of them (ties: the first in
    code-point order) if it is at least ``dominance`` times as frequent as the word, else null.  ``root`` is where the forms lead in the end, the word
    itself if it has none.  Null words are left out.
    """
    words, number = numbered(counts.where("word is not null").select("word", "n"), "words")
    words = words.withColumnRenamed(number, "word_id")
    side = lambda name: words.select(F.col("word_id").alias(f"{name}_id"), F.col("word").alias(name), F.col("n").alias(f"{name}_n"))
    pairs = near_words(words).join(side("other"), "other_id").join(words, "word_id").where(F.levenshtein("word", "other", 1) == 1)
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("form"), F.col("other_id").alias("id")))
    near = pairs.groupBy("word_id").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    led = -F.col("best.n") >= dominance * F.col("n")
    known = written(
        words.join(near, "word_id", "left").select(
            "word_id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(led, F.col("best.form")).alias("form"),
            F.when(led, F.col("best.id")).alias("form_id"), F.when(led, -F.col("best.n")).alias("form_n")),
        "spellings",
    )
    # Each turn doubles the steps taken: what a form leads to is taken over from that form.
    leads = known.where("form_id is not null").select("word_id", F.col("form_id").alias("root_id"), F.col("form").alias("root"))
    while True:
        on = leads.select(F.col("word_id").alias("root_id"), F.col("root_id").alias("next_id"), F.col("root").alias("next"))
        moved = leads.join(on, "root_id", "left")
        leads = written(
            moved.select("word_id", F.coalesce("next_id", "root_id").alias("root_id"), F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots"
        )
        if leads.where("moved").isEmpty():
            break
        leads = leads.drop("moved")
    return known.join(leads.select("word_id", "root"), "word_id", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
