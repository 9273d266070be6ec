"""Byte-pair encoding against the tiktoken library with the same ranks."""
import os
import random

import tiktoken

from ledgerlake.llm import byte_pairs


def test_tokens_equal_those_of_the_library(spark):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(6)
    characters = [*"aabcdeeinorst   \n\t'.,019", "é", "ß", "日", "𝄞", " ", " ", "\x00", "\x1c", "▁", "Ġ", "²", "一"]
    texts = ["".join(draw.choice(characters) for _ in range(draw.randrange(400))) for _ in range(200)]
    texts += ["it's we'LL <|endoftext|>", "   ", "a" * 5000, " word" * 300_000, "", None, texts[0]]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in byte_pairs.encode_bytes(spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int")).collect()}
    for i, text, *_ in rows:
        assert got[i].ids == library.encode_ordinary(text or "") and got[i].n_tokens == len(got[i].ids)
        assert bytes(got[i].decoded) == (text or "").encode()


def test_a_token_that_no_merges_lead_to(spark, tmp_path):
    # Invented ranks: "abc" is a token, but neither "ab" nor "bc" is.
    import base64

    tokens = [b"a", b"b", b"c", b"abc", b"ca"]
    (tmp_path / "ranks").write_text("\n".join(f"{base64.b64encode(t).decode()} {i}" for i, t in enumerate(tokens)))
    docs = spark.createDataFrame([(1, "abc"), (2, "cabc")], "doc_id long, text string")
    got = byte_pairs.encode_bytes(docs, str(tmp_path / "ranks"))
    assert {r.doc_id: r.ids for r in got.collect()} == {1: [3], 2: [4, 1, 2]}


def test_empty_table(spark):
    assert byte_pairs.encode_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
