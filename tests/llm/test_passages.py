"""Benchmark passages in documents, on made-up texts; every case has words of its own."""

import random

from fxlake.llm.decontamination import benchmark_passages, text_id

EDGES = [(13, {3}), (13, {0}), (13, {12}), (13, {0, 12}), (13, {5, 6}), (20, {5, 11, 14}), (20, {0, 1, 18, 19}), (5, {2}), (10, {2, 7})]


def find(spark, documents, items, kind="long"):
    """Per document and item: start, words and agreeing words."""
    docs = spark.createDataFrame(documents, "doc_id int, text string")
    benchmark = spark.createDataFrame(items, f"item_id {kind}, body string, text_id int")
    found = benchmark_passages(docs, "text", benchmark, "item_id", "body")
    rows = docs.select("doc_id", text_id("text").alias("text_id")).join(found, "text_id").collect()
    out = {(r["doc_id"], r["item_id"]): (r["start"], r["words"], r["agreeing"]) for r in rows}
    assert len(out) == len(rows)
    return out


def test_passages_are_found_despite_changed_words(spark):
    item = [f"w{i}" for i in range(20)]
    changed = " ".join(["a", "b", *("x" if i in (6, 13) else w for i, w in enumerate(item)), "c"])
    documents = [(1, changed), (2, " ".join(item[:12])), (3, None), (4, ""), (None, "a b c d e f"), (5, changed), (6, " ".join(item * 3))]
    items = [("i", " ".join(item), 0), ("i", " ".join(item), 1), ("k", " ".join(item), 0), ("short", "a b", 0), ("empty", "", 0), ("null", None, 0), (None, changed, 0)]
    found = find(spark, documents, items, "string")
    assert found == {(d, i): (0, 20, 20) if d == 6 else (2, 20, 18) for d in (1, 5, 6) for i in "ik"}
    assert find(spark, documents, []) == {} == find(spark, [], items, "string")


def test_changed_words_near_the_edges_and_close_together(spark):
    items = [(k, " ".join(f"w{k}x{i}" for i in range(n)), 0) for k, (n, _) in enumerate(EDGES)]
    documents = [(k, " ".join(["a", "b", *("x" if i in EDGES[k][1] else w for i, w in enumerate(text.split())), "c"])) for k, text, _ in items]
    found = find(spark, documents, items)
    assert set(found) == {(k, k) for k in range(len(EDGES))}
    for (k, _), (start, length, agreeing) in found.items():
        n, changed = EDGES[k]
        assert agreeing == n - len(changed) and min(13, n) <= length <= n and 2 <= start <= n + 2 - length


def test_passages_equal_a_search_of_all_stretches(spark):
    rng = random.Random(8)
    cases = [[rng.random() < 0.8 for _ in range(rng.randint(5, 30))] for _ in range(400)]
    found = find(
        spark, [(k, " ".join(f"w{k}x{i}" if s else "x" for i, s in enumerate(same))) for k, same in enumerate(cases)],
        [(k, " ".join(f"w{k}x{i}" for i in range(len(same))), 0) for k, same in enumerate(cases)])
    for k, same in enumerate(cases):
        n = len(same)
        enough = any(5 * sum(same[i:j]) >= 4 * (j - i) for i in range(n) for j in range(i + min(13, n), n + 1))
        assert ((k, k) in found) == enough, same
    for (k, item), (start, length, agreeing) in found.items():
        assert k == item and length >= min(13, len(cases[k]))
        assert agreeing == sum(cases[k][start:start + length]) and 5 * agreeing >= 4 * length


def test_texts_that_begin_or_end_within_an_item(spark):
    item = [f"w{i}" for i in range(40)]
    documents = [(1, " ".join(item[20:] + ["a"] * 5)), (2, " ".join(["a"] * 5 + item[:20]))]
    assert find(spark, documents, [(1, " ".join(item), 0)]) == {(1, 1): (0, 20, 20), (2, 1): (5, 20, 20)}
