"""The operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm import (
    byte_pairs,
    decontamination,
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
from fxlake.llm.tables import in_sample, read
from fxlake.session import new_work_dir

#: About how many labelled documents a classifier is fitted on.
TRAINING_ROWS = 20_000


def held_out(key: Column) -> Column:
    """True for the third of the keys that no classifier learns from."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def training_documents(documents: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``rows`` labelled documents outside the held-out third: ``doc_id``, ``text``, ``label``."""
    usable = labels.where(~held_out(F.col("doc_id")) & F.col(label).isin(0, 1))
    chosen = in_sample(F.col("doc_id"), rows, usable.count())
    return documents.where(chosen & ~held_out(F.col("doc_id"))).select("doc_id", "text").join(
        usable.where(chosen).select("doc_id", F.col(label).alias("label")), "doc_id")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents placed in eight equal shards by rendezvous hashing of their key."""
    placed = sharding.assign_shards(read(spark, tables_dir, "documents"), "doc_id", "text", [1.0] * 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def learn_quality(documents: DataFrame, labels: DataFrame) -> quality.RuleEnsemble:
    """A rule ensemble for ``labels.quality``."""
    return quality.fit_rules(
        quality.text_statistics(training_documents(documents, labels, "quality"), "text"), "label")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, with the held-out third marked."""
    documents = read(spark, tables_dir, "documents")
    model = learn_quality(documents, read(spark, tables_dir, "labels"))
    scored = quality.text_statistics(documents.select("doc_id", "text"), "text").withColumn("score", model.score())
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents encoded, written as compressed token files, and read back from them."""
    manifest = token_archive.write_tokens(
        read(spark, tables_dir, "documents"), "doc_id", "text", new_work_dir(spark, "tokens"),
        tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_archive.read_tokens(manifest, "doc_id").select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of 2,048 tokens."""
    return packing.pack_documents(
        read(spark, tables_dir, "documents"), "doc_id", "text", tokenizer_file("byte_bpe_50k.json"), 0, 2048)


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern spans, and all spans."""
    found = read(spark, tables_dir, "documents").select(
        "doc_id", personal_data.personal_data()(F.col("text")).alias("found"))
    listed = lambda spans: F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    count = lambda kind: F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, personal_data.KINDS),
        F.sha2(listed(F.col("found.base")), 256).alias("base_sha256"), listed(F.col("found.spans")).alias("spans"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, with the held-out third marked."""
    documents = read(spark, tables_dir, "documents")
    entries = toxicity.learn_lexicon(
        training_documents(documents, read(spark, tables_dir, "labels"), "toxic"), "text", "label")
    scored = documents.select("doc_id", toxicity.toxicity(entries)(F.col("text")).alias("score"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document and benchmark item that share a passage, with its place and agreement."""
    documents = read(spark, tables_dir, "documents")
    found = decontamination.benchmark_passages(documents, "text", read(spark, tables_dir, "benchmark"), "item_id", "text")
    return documents.select("doc_id", decontamination.text_id("text").alias("text_id")).join(found, "text_id").drop("text_id")


def link_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of alike documents that each document belongs to, and its number of links."""
    return ngram_join.similar_documents(read(spark, tables_dir, "documents"), "doc_id", "text")


def link_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links among near-duplicate embeddings of one label, and the vector that is kept for each group."""
    linked = vector_links.similar_vectors(read(spark, tables_dir, "embeddings"), "vec_id", "embedding", "label")
    return linked.select("vec_id", "n_links", F.col("class_id").alias("component_id"),
                         (F.col("vec_id") == F.col("class_id")).alias("kept"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to packaged web archives and read back from them."""
    packages = web_archive.write_packages(
        read(spark, tables_dir, "pages"), "page_id", "url", "html", new_work_dir(spark, "pages"))
    return web_archive.read_packages(packages).select(
        F.col("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def encode_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as byte-pair ids, and the digest of what they decode to."""
    encoded = byte_pairs.encode_texts(
        read(spark, tables_dir, "documents"), "doc_id", "text", tokenizer_file("byte_bpe_multi_50k.tiktoken"), decode=True)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
