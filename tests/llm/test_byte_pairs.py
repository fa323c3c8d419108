"""Encoding by prefixes against the plain merging of pairs, and exact round trips."""

import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from fxlake.llm import byte_pairs

LETTERS = ["a", "b", "th", "e", " ", "  ", "\n", "\t", "'s", "'", "1", "23", ".", "é", "日本", "x" * 40, "\x00", " ", "İ", "👍"]


@pytest.fixture(scope="module")
def ranks(tokenizer):
    return tokenizer("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def plain(ranks):
    encoding = tiktoken.Encoding(
        "plain", pat_str=byte_pairs.PIECES, mergeable_ranks=byte_pairs.read_ranks(ranks), special_tokens={})
    return encoding.encode_ordinary


def made_up(rng, most=12):
    return "".join(rng.choices(LETTERS, k=rng.randint(0, most)))


def test_texts_encode_as_by_merging(ranks, plain):
    pairs, rng = byte_pairs.byte_pairs(ranks), random.Random(1)
    tokens = list(pairs.ranks)
    for i in range(3000):
        text = made_up(rng) if i % 2 else b"".join(rng.choices(tokens, k=5)).decode(errors="ignore")
        ids = pairs.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == plain(text), text
        assert pairs.decode(ids).decode() == text
    assert pairs.encode(None) == pairs.encode("") == b""


def test_a_small_vocabulary_with_ties():
    """Made-up merges whose pairs overlap, against merging step by step."""
    ranks = {bytes([b]): b for b in range(256)} | {b"aa": 256, b"ab": 257, b"aab": 258, b"ba": 259, b"aaaa": 260}
    pairs, rng = byte_pairs.BytePairs(ranks), random.Random(2)
    for _ in range(2000):
        data = bytes(rng.choices(b"aab", k=rng.randint(1, 12)))
        parts = [data[i:i + 1] for i in range(len(data))]
        while options := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in ranks]:
            _, i = min(options)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        assert pairs.ids_of(pairs.last_tokens(data)) == [ranks[p] for p in parts], data


def test_edited_texts_encode_as_if_new(ranks, plain):
    pairs, rng = byte_pairs.byte_pairs(ranks), random.Random(3)
    for _ in range(150):
        held = byte_pairs.EncodedText(pairs, made_up(rng, 30))
        for _ in range(8):
            start = rng.randint(0, len(held.text))
            end = min(len(held.text), start + rng.randint(0, 5))
            held.replace(start, end, made_up(rng, 4))
            assert held.ids() == plain(held.text), held.text
        held.append("the end")
        assert held.ids() == plain(held.text)


def test_an_edit_leaves_distant_pieces_alone(ranks):
    held = byte_pairs.EncodedText(byte_pairs.byte_pairs(ranks), "one two three " * 500)
    assert held.replace(3000, 3001, "x") < 8


def test_documents_come_back_from_their_ids(spark, ranks, plain):
    rng = random.Random(4)
    texts = [None, "", " ", "ab" * 50_000, "two", "two", *(made_up(rng, 50) for _ in range(30))]
    rows = [(None if i == 4 else i % 20, t, 1) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    encoded = byte_pairs.encode_texts(table, "doc_id", "text", ranks)
    got = encoded.select("doc_id", "ids", byte_pairs.decoded(ranks)(F.col("ids")).alias("back")).collect()
    order = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert sorted(((r["doc_id"], bytes(r["back"]).decode()) for r in got), key=order) == sorted(
        ((k, t or "") for k, t, _ in rows), key=order)
    assert all(np.frombuffer(r["ids"], "<u4").tolist() == plain(bytes(r["back"]).decode()) for r in got)
    assert byte_pairs.encode_texts(table.limit(0), "doc_id", "text", ranks).count() == 0
