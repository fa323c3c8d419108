"""The operators over small tables with nulls, repeated rows, ties, clashing columns and no rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxlake.llm import (
    graph,
    ngram_join,
    packing,
    personal_data,
    quality,
    sharding,
    token_archive,
    toxicity,
    vector_links,
    web_archive,
)


def text_of(rng, n):
    return " ".join(f"w{rng.randint(0, 500)}" for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents: copies, near copies, odd texts, and columns named like results."""
    rng = random.Random(4)
    base = text_of(rng, 120)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), None, "", "  ", "two words", "two words", "x" * 5000, *(text_of(rng, 40) for _ in range(20))]
    rows = [(i, t, "a", 1, 2) for i, t in enumerate(texts)] + [(5, "  ", "a", 1, 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, length int, shard int").repartition(3)


def test_one_more_shard_takes_rows_only_into_itself(documents):
    rows = sharding.assign_shards(documents, "doc_id", "text", [1, 2, 1]).collect()
    assert len(rows) == documents.count()
    assert all(r["grown_shard"] in (r["shard"], 3) for r in rows)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(documents.limit(0), "doc_id", "text", [1]).count() == 0


def test_alike_documents_share_a_class(documents):
    rows = {r["doc_id"]: r for r in ngram_join.similar_documents(documents, "doc_id", "text").collect()}
    assert [rows[i]["class_id"] for i in (0, 1, 2)] == [0, 0, 0] and [rows[i]["n_links"] for i in (0, 1, 2)] == [2, 2, 2]
    assert rows[7]["class_id"] == 6 and rows[3]["class_id"] == 3 and rows[3]["n_links"] == 0
    assert set(rows) == set(range(29))
    assert ngram_join.similar_documents(documents.limit(0), "doc_id", "text").count() == 0


def test_components_equal_a_plain_search(spark):
    rng = random.Random(9)
    edges = [(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 130)]
    parent = {n: n for e in edges for n in e}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    got = {r["node"]: r["component"] for r in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert got == {n: find(n) for n in linked}


def test_vectors_link_as_in_a_full_comparison(spark):
    rng = random.Random(1)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, i % 2, [x + rng.gauss(0, 0.08) for x in centres[i % 6]]) for i in range(120)]
    rows += [(200, 0, None), (201, 0, [0.0] * 8), (202, None, rows[0][2]), (203, 0, [float("nan")] * 8), (204, 0, rows[0][2]), (205, 0, [])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    usable = [r for r in rows if r[0] < 200 or r[0] == 204]

    def cosine(a, b):
        dot = lambda x, y: sum(p * q for p, q in zip(x, y, strict=True))
        return dot(a, b) / (dot(a, a) * dot(b, b)) ** 0.5

    wanted = {r[0]: 0 for r in rows} | {
        r[0]: sum(r[0] != s[0] and r[1] == s[1] and cosine(r[2], s[2]) >= 0.98 for s in usable) for r in usable}
    got = {r["vec_id"]: r["n_links"] for r in vector_links.similar_vectors(table, "vec_id", "embedding", "label").collect()}
    assert set(got) == set(wanted) and all(got[k] <= wanted[k] for k in got)
    assert sum(got.values()) >= 0.9 * sum(wanted.values()) > 0
    assert vector_links.similar_vectors(table.limit(0), "vec_id", "embedding", "label").count() == 0


def test_vectors_of_one_large_group_link(spark):
    """A third of the vectors are close to one centre and all different."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(4500, 24))
    vectors[:1500] = vectors[0] + rng.normal(size=(1500, 24)) * 0.14 * np.linalg.norm(vectors[0]) / 24**0.5
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    wanted = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    table = spark.createDataFrame([(i, 0, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, label int, embedding array<double>")
    got = {r["vec_id"]: r["n_links"] for r in vector_links.similar_vectors(table, "vec_id", "embedding", "label").collect()}
    assert sum(got.values()) >= 0.99 * wanted.sum() > 100_000 and all(got[i] <= n for i, n in enumerate(wanted))


def test_pages_come_back_from_their_archives(spark, workdir):
    same = "<p>é</p>" * 20
    rows = [(3, "http://a/é b", same), (1, None, same), (2, "http://a", None), (4, "x\ny", ""), (5, "u", "short"), (6, "u", "short"), (7, "u", same)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    packages = web_archive.write_packages(pages, "page_id", "url", "html", workdir, package_bytes=300)
    assert packages.count() > 1
    got = {r["page"]: r for r in web_archive.read_packages(packages).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items() if r["record_type"] == "revisit"} == {3: ("revisit", 1), 7: ("revisit", 1)}
    for page, _, html in rows:
        data = (html or "").encode()
        assert got[page]["payload_bytes"] == len(data)
        assert got[page]["record_type"] == "revisit" or got[page]["payload"] == data
    assert web_archive.read_packages(web_archive.write_packages(pages.limit(0), "page_id", "url", "html", workdir)).count() == 0


def test_token_files_give_back_every_document(documents, workdir, tokenizer):
    path = tokenizer("word_bpe_49k.json")
    manifest = token_archive.write_tokens(documents, "doc_id", "text", workdir, path, end_id=2, file_bytes=400).orderBy("start")
    rows = sorted(token_archive.read_tokens(manifest, "doc_id").collect(), key=lambda r: r["start"])
    ids = token_archive.encoder(path).encode
    texts = sorted((r["doc_id"], ids(r["text"]) + b"\x02\0\0\0") for r in documents.collect())
    assert [(r["doc_id"], bytes(r["ids"])) for r in rows] == texts
    assert [r["start"] for r in rows] == [sum(len(t) // 4 for _, t in texts[:i]) for i in range(len(texts))]
    first = manifest.first()
    assert token_archive.read_document(first["path"], first["dictionary"], 0).astype("<u4").tobytes() == texts[0][1]


def test_every_piece_has_its_own_place(documents, tokenizer):
    rows = packing.pack_documents(documents, "doc_id", "text", tokenizer("byte_bpe_50k.json"), 0, 64).collect()
    places = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in places.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))] and sum(n for _, n in held) <= 64


def test_rules_and_lexicon_separate_made_up_labels(spark, documents):
    rng = random.Random(6)
    rows = [(text_of(rng, 50) + (f" w{i} gramble" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(90)]
    table = spark.createDataFrame(rows, "text string, label int")
    entries = toxicity.learn_lexicon(table, "text", "label")
    assert "gramble" in {e.text for e in entries} or any("gramble".startswith(e.text) for e in entries)
    assert toxicity.learn_lexicon(table.limit(0), "text", "label") == []
    shouted = table.withColumn("text", F.when(F.col("label") == 1, F.upper("text")).otherwise(F.col("text")))
    model = quality.fit_rules(quality.text_statistics(shouted, "text"), "label")
    scored = quality.text_statistics(shouted, "text").withColumn("score", model.score())
    assert scored.where((F.col("score") >= 0.5).cast("int") != F.col("label")).count() == 0
    assert quality.fit_rules(quality.text_statistics(table.limit(0), "text"), "label").weights == {}
    odd = quality.text_statistics(documents, "text").select(model.score().alias("s"))
    assert odd.where("s is null or s < 0 or s > 1").count() == 0


def test_misspelled_words_of_a_family_are_found(spark):
    """Made-up insults that share a beginning."""
    family = ["gramble", "grambles", "grambled", "grambler", "grambling"]
    rows = [(f"w{i} {w}", 1) for i in range(12) for w in family] + [(f"w{i} w{i + 1} plain", 0) for i in range(60)]
    entries = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int"), "text", "label")
    assert any(e.stem and "gramble".startswith(e.text) for e in entries)
    automaton = toxicity.Automaton(entries)
    assert automaton.weight("grxmble") > 0 and automaton.weight("plain") == 0
    assert toxicity.score("you grxmble and gramvler", automaton) >= 0.7


def test_personal_data_column(documents):
    found = documents.select("doc_id", personal_data.personal_data()(F.col("text")).alias("p")).select("p.*")
    assert found.where("size(spans) > 0").count() == 0 and found.where("redacted is null").count() == 1
