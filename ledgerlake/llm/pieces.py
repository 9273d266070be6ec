"""SentencePiece encoding and decoding as a shortest path through a transducer.

The machine reads characters and writes pieces.  Its arcs are the vocabulary's pieces; a character outside the
vocabulary has an arc that writes its UTF-8 bytes.  A state remembers the last piece, because in a
byte-pair model not all pieces may stand side by side: an arc costs nothing if
the merge order would leave the two pieces apart, and infinity if it would
merge across them.  In the tropical semiring (least sum of costs) one path of cost 0 remains, and it is
the model's own encoding.

No piece continues across the start of a word, so words are composed with
the machine one by one, and frequent ones only once per worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
#: Words and pairs of pieces that a worker remembers.
REMEMBERED = 400_000

#: Longer words are encoded each time, so that memory stays bounded.
LONGEST_REMEMBERED = 40

_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class _Words(dict):
    """The packed ids of words, worked out when first asked for."""

    def __init__(self, encode_word):
        super().__init__()
        self.encode_word = encode_word

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encode_word(word), np.int32).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


class PieceMachine:
    """Pieces with their scores, and the ids of the 256 byte pieces."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        self.pieces, self.byte_ids = pieces, byte_ids
        self.tree: dict = {}
        for piece in pieces:
            node = self.tree
            for char in piece:
                node = node.setdefault(char, {})
            node[""] = piece
        self.texts = {i: p.encode("utf-8") for p, (i, _) in pieces.items()} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        self.words = _Words(self.encode_word)
        self.table = pa.array([self.texts.get(i, b"") for i in range(max(self.texts, default=-1) + 1)], pa.large_binary())
        self.pairs: dict[tuple[str, str], bool] = {}

    def __reduce__(self):
        return PieceMachine, (self.pieces, self.byte_ids)

    @classmethod
    def load(cls, path: str) -> PieceMachine:
        """From the file of a byte-pair model with byte fallback and an identity normaliser."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        return cls({model.id_to_piece(i): (i, model.get_score(i)) for i in plain}, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces, best score first, never merges across their border."""
        known = self.pairs.get((left, right))
        if known is not None:
            return known
        parts, border = [*left, *right], len(left)
        while True:
            best = None
            for i in range(len(parts) - 1):
                found = self.pieces.get(parts[i] + parts[i + 1])
                if found and (best is None or found[1] > best[0]):
                    best = found[1], i
            if best is None:
                known = True
                break
            i = best[1]
            end = sum(map(len, parts[: i + 1]))
            if end == border:
                known = False
                break
            parts[i: i + 2] = [parts[i] + parts[i + 1]]
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        self.pairs[left, right] = known
        return known

    def arcs(self, word: str, start: int) -> list[str]:
        """The pieces that fit at a position, the longest last."""
        node, found = self.tree, []
        for end in range(start, len(word)):
            node = node.get(word[end])
            if node is None:
                break
            if "" in node:
                found.append(node[""])
        return found

    def encode_word(self, word: str) -> list[int]:
        """The path of cost 0 through one word.

        The machine is composed with the word only as far as the search gets.  It tries long pieces first and steps
        back where every further arc costs infinity; a position once left that way is never entered again,
        because only one path of cost 0 leads to each position.
        """
        at, last, closed = 0, None, set()
        path: list[tuple[int, str | None, list[str]]] = []
        options = self.arcs(word, 0)
        while at < len(word):
            if word[at] not in self.tree:
                # A character outside the vocabulary: it merges with nothing, so anything may follow it.
                piece, end = None, at + 1
            else:
                piece = None
                while options:
                    piece = options.pop()
                    end = at + len(piece)
                    if end not in closed and (last is None or self.apart(last, piece)):
                        break
                    piece = None
                if piece is None:
                    closed.add(at)
                    at, last, options = path.pop()
                    continue
            path.append((at, last, options))
            at, last = end, piece
            options = self.arcs(word, at)
        out: list[int] = []
        for i, (start, _, _) in enumerate(path):
            piece = path[i + 1][1] if i + 1 < len(path) else last
            if piece is None:
                out.extend(self.byte_ids[b] for b in word[start].encode("utf-8", "replace"))
            else:
                out.append(self.pieces[piece][0])
        return out

    def packed(self, text: str | None) -> bytes:
        """The ids of a text as 32-bit numbers."""
        if not text:
            return b""
        return b"".join(map(self.words.__getitem__, _WORDS.findall(SPACE + text.replace(" ", SPACE))))

    def encode(self, text: str | None) -> list[int]:
        return np.frombuffer(self.packed(text), np.int32).tolist()

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; control ids write nothing."""
        return _plain(b"".join(self.texts.get(i, b"") for i in ids))

    def decode_all(self, ids: np.ndarray, bounds: np.ndarray) -> Iterator[str]:
        """The texts of many documents, whose ids (all from ``packed``) stand one after the other."""
        written = self.table.take(pa.array(ids))
        edges = np.frombuffer(written.buffers()[1], np.int64)[written.offset: written.offset + len(written) + 1] if len(written) else np.zeros(1, np.int64)
        data = memoryview(written.buffers()[2] or b"")
        for a, b in zip(edges[bounds[:-1]], edges[bounds[1:]], strict=True):
            yield _plain(bytes(data[a:b]))


def _plain(written: bytes) -> str:
    text = written.decode("utf-8", "replace").replace(SPACE, " ")
    return text[1:] if text.startswith(" ") else text


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, n_pieces, pieces (ids) and round_trip (decoding gives the text back) of every document.

    ``model`` is the path of the model file, by default ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR; it is read once, where the job starts.
    A null or empty text has no pieces.  A text that contains U+2581 itself decodes with spaces in its place.  Repeated rows are encoded alike, other columns are ignored.
    """
    machine = PieceMachine.load(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One machine for each Python worker, so that later tasks find the words of earlier ones.
        own = shared.value
        for batch in (b.slice(at, 500) for b in batches for at in range(0, len(b), 500)):
            texts = batch.column("text").to_pylist()
            parts = [own.packed(t) for t in texts]
            counts = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
            bounds = np.concatenate([[0], np.cumsum(counts)])
            ids = np.frombuffer(b"".join(parts), np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_pieces": pa.array(counts),
                "pieces": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                "round_trip": pa.array([d == (t or "") for d, t in zip(own.decode_all(ids, bounds), texts, strict=True)], pa.bool_()),
            })

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id long, n_pieces long, pieces array<int>, round_trip boolean")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents."""
    return encode_documents(read_table(spark, folder, "documents"))
