"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before it
kept. ``run`` writes every stage's result below the shared checkpoint folder, so
a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm import decontamination, ngram_join, packing, personal_data, quality
from fxlake.llm.queries import learn_quality, tokenizer_file
from fxlake.llm.tables import materialise, read


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the rule ensemble scores 0.5 or more; null texts are scored as empty ones."""
    model = learn_quality(docs, read(spark, sf_dir, "labels"))
    rows = docs.select(F.struct("*").alias("_row"), F.col("text").alias("_text"))
    # Exploding the decision keeps the optimizer from moving it below the statistics, which
    # would compute them again for every rule.
    decided = quality.text_statistics(rows, "_text").select(
        "_row", F.explode(F.when(model.score() >= 0.5, F.array(F.lit(True)))))
    return decided.select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document, by id and text, of every group of alike ones.

    An id may stand on several texts, or be null: a document is known by both its id
    and its text. Of rows that repeat both, one stays; texts without words are kept.
    """
    rows = docs.select(F.struct("*").alias("_row"), F.struct("doc_id", F.md5("text").alias("text")).alias("_key"), F.col("text").alias("_text"))
    dropped = ngram_join.similar_documents(rows, "_key", "_text").where("class_id < _key").select("_key")
    return rows.join(dropped, "_key", "left_anti").dropDuplicates(["_key"]).select("_row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item; null and empty texts hold none."""
    found = decontamination.benchmark_passages(docs, "text", read(spark, sf_dir, "benchmark"), "item_id", "text")
    rows = docs.select(F.struct("*").alias("_row"), decontamination.text_id("text").alias("text_id"))
    return rows.join(found, "text_id", "left_anti").select("_row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and bring the number of characters up to date; null texts stay null."""
    found = docs.select(F.struct("*").alias("_row"), personal_data.personal_data()(F.col("text"))["redacted"].alias("_text"))
    changed = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return found.select(*[changed.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in sequences of 2,048 tokens, repeated ids and null texts too."""
    return packing.pack_documents(docs, "doc_id", "text", tokenizer_file("byte_bpe_50k.json"), 0, 2048)


STAGES = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
