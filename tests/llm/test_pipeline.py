"""The stages from raw documents to packed sequences on made-up odd documents."""

import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _text string, _row int, _key int"


def words(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(["river", "stone", "walks", "under", "light", "seven", "green", "house", f"w{rng.randint(0, 99)}"]) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, words(50, 20)), (None, "x"), (3, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def table(spark, rows):
    return spark.createDataFrame([(k, t, "en", "a", len(t or ""), "own", 7, 8) for k, t in rows], SCHEMA)


def held(df):
    assert df.schema.names == SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_ids_on_several_texts_keep_what_is_no_copy(spark, folder):
    a, b, c = words(1), words(2), words(3)
    rows = [(1, a), (2, b), (2, a), (3, b), (None, c), (None, words(4)), (5, c + " more"), (6, None), (7, ""), (8, a), (8, a)]
    kept = held(pipeline.drop_near_duplicates(spark, table(spark, rows), folder))
    assert kept == sorted([(1, a), (2, b), (None, c), (None, words(4)), (6, None), (7, "")], key=str)


def test_only_documents_with_benchmark_passages_go(spark, folder):
    rows = [(1, words(5)), (1, f"{words(6)} {words(50, 20)} {words(7)}"), (2, None), (3, "")]
    assert held(pipeline.drop_benchmark_passages(spark, table(spark, rows), folder)) == sorted([rows[0], *rows[2:]], key=str)


def test_only_personal_data_changes(spark, folder):
    """Made-up addresses, one with a long name."""
    rows = [(1, "write to anna.maria.louise.of.the.long.river.and.the.green.house at example dot org now"), (2, "a b"), (2, None), (None, "jo@example.org")]
    out = pipeline.redact_personal_data(spark, table(spark, rows), folder)
    assert {r["_text"] for r in out.collect()} == {"own"}
    assert held(out) == sorted([(1, "write to [email] now"), (2, "a b"), (2, None), (None, "[email]")], key=str)


def test_quality_and_packing_take_odd_documents(spark, folder, tokenizer):
    rows = [(i, words(i) if i % 2 else "# # #") for i in range(40)] + [(None, None), (3, ""), (5, words(5))]
    kept = held(pipeline.drop_low_quality(spark, table(spark, rows), folder))
    assert {k for k, t in kept if t and k is not None} == {i for i in range(40) if i % 2}
    packed = pipeline.pack_sequences(spark, table(spark, rows), folder).collect()
    assert len(packed) == len(rows) and len({(r["sequence_id"], r["offset"]) for r in packed}) == len(rows)


def test_stages_take_empty_tables(spark, folder):
    for _, stage in pipeline.STAGES:
        assert stage(spark, table(spark, []), folder).count() == 0
