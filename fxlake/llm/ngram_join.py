"""Documents whose sets of word n-grams are alike: MinHash banding and exact verification.

Signatures are cut into bands; documents with an equal band are candidates.
Texts with equal n-gram sets are one node from the start. Candidates that hang
together are brought to one place once, with their full n-gram sets, and all
pairs among them are verified there. Large groups are verified in blocks, which
return counts and ties, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.graph import LINKS, blocks, classes, components
from fxlake.llm.linking import allowed, smallest_linked
from fxlake.llm.tables import materialise
from fxlake.llm.words import codes, mix, run_hashes

#: Size of the chunks in which large groups are verified: n-grams, and so many more for each document.
CHUNK_WEIGHT, ROW_WEIGHT = 400_000, 400
#: N-grams compared at a time.
SLAB = 4096


def choose_bands(similarity: float, recall: float, hashes: int = 300) -> tuple[int, int]:
    """Bands and rows per band: the longest bands that still find ``recall`` of the pairs at ``similarity``."""
    best = (hashes, 1)
    for rows in range(1, hashes + 1):
        bands = hashes // rows
        if 1 - (1 - similarity**rows) ** bands >= recall:
            best = (bands, rows)
    return best


def ngrams(text: str | None, n: int) -> np.ndarray:
    """The distinct n-grams of a text as sorted hashes; a text of fewer words has one, all its words."""
    words = codes(text)
    if not len(words):
        return words
    return np.unique(run_hashes(words, tuple(range(min(n, len(words))))))


def signature(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of the MinHash signature."""
    count = bands * rows
    steps = (mix(np.arange(1, count + 1, dtype="u8")) >> np.uint64(32)).astype("u4") | np.uint32(1)
    shifts = mix(np.arange(count + 1, 2 * count + 1, dtype="u8")).astype("u4")
    short = (grams >> np.uint64(32)).astype("u4")
    least = np.full(count, 0xFFFFFFFF, "u4")
    for at in range(0, len(short), 256):
        values = short[at:at + 256, None] ^ shifts
        values *= steps
        np.minimum(least, values.min(0), out=least)
    out = np.arange(1, bands + 1, dtype="u8")
    for column in least.reshape(bands, rows).T:
        out = mix(out + column)
    return out


def signatures(documents: DataFrame, key: str, text: str, n: int, bands: int, rows: int) -> DataFrame:
    """Per document: key, ``node`` (a hash of its n-gram set; null: no words), ``grams`` (their number), ``bands``."""
    kind = documents.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, nodes, sizes, hashes = [], [], [], []
            for k, t in zip(batch.column(0), batch.column(1), strict=True):
                grams = ngrams(t.as_py(), n)
                keys.append(k.as_py())
                nodes.append(xxhash.xxh3_64_intdigest(grams.tobytes()) - 2**63 if len(grams) else None)
                sizes.append(len(grams))
                hashes.append(signature(grams, bands, rows).view("i8") if len(grams) else None)
            yield pa.record_batch({
                key: pa.array(keys, batch.schema.field(0).type), "node": pa.array(nodes, pa.int64()),
                "grams": pa.array(sizes, pa.int64()), "bands": pa.array(hashes, pa.list_(pa.int64()))})

    return documents.select(key, text).mapInArrow(run, f"`{key}` {kind}, node long, grams long, bands array<long>")


def verify(nodes: np.ndarray, copies: np.ndarray, chunk: np.ndarray, sets: list[np.ndarray], similarity: float) -> tuple:
    """Links between the sets of one block: per row the linked documents and the smallest node reached."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), "f4")
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, SLAB):
        part = slice(*np.searchsorted(column, [at, at + SLAB]))
        held, place = np.unique(owner[part], return_inverse=True)
        table = np.zeros((len(held), SLAB), "f4")
        table[place, column[part] - at] = 1
        common[np.ix_(held, held)] += table @ table.T
    linked = allowed(common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6, chunk)
    return linked @ copies, smallest_linked(nodes, linked)


def similar_documents(
    documents: DataFrame, key: str, text: str, n: int = 5, similarity: float = 0.8, recall: float = 0.99
) -> DataFrame:
    """Per document: key, ``class_id`` (the smallest key its links lead to) and ``n_links`` (documents linked directly).

    Documents link when the Jaccard similarity of their sets of ``n`` lower-case
    words is at least ``similarity``; copies link with all that the text links
    with. Texts of fewer than ``n`` words have one n-gram; null texts and texts
    without words link with nothing and are classes of their own. Repeated rows
    count as copies, rows without a key are left out, and an empty table gives an
    empty result.
    """
    bands, rows = choose_bands(similarity, recall)
    keyed = documents.where(F.col(key).isNotNull())
    marked = materialise(signatures(keyed, key, text, n, bands, rows), "signatures")
    nodes = materialise(marked.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min(key).alias("first"), F.max("grams").alias("grams"),
        F.min("bands").alias("bands")), "nodes")

    entries = nodes.select("node", F.explode("bands").alias("band"))
    leaders = entries.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    candidates = materialise(
        components(entries.join(leaders, "band").select(F.col("node").alias("a"), F.col("leader").alias("b"))), "candidates")

    chosen = candidates.join(nodes.select("node", "copies", "first", (F.col("grams") + ROW_WEIGHT).alias("weight")), "node")
    placed = blocks(chosen, ["component"], "node", "weight", CHUNK_WEIGHT)
    sets = keyed.select(F.col(key).alias("first"), F.col(text).alias("text")).join(placed, "first").select(
        "component", "block", "node", "copies", "chunk", _gram_set(n)(F.col("text")).alias("set"))

    def compare(group: pa.Table) -> pa.Table:
        frame = group.to_pandas()
        # Keys that repeat also bring other texts than the node's.
        own = [xxhash.xxh3_64_intdigest(s) - 2**63 == node for s, node in zip(frame["set"], frame["node"], strict=True)]
        frame = frame[own].drop_duplicates("node")
        ids = frame["node"].to_numpy("int64")
        links, root = verify(ids, frame["copies"].to_numpy("f8"), frame["chunk"].to_numpy(),
                             [np.frombuffer(s, "u8") for s in frame["set"]], similarity)
        return pa.table({"node": ids, "links": links.astype("i8"), "root": root})

    found = materialise(sets.groupBy("component", "block").applyInArrow(compare, LINKS), "links")
    with_words = marked.where("node is not null").select(key, "node").join(classes(nodes, found), "node")
    return with_words.select(key, "class_id", "n_links").union(
        marked.where("node is null").select(key, F.col(key), F.lit(0).cast("long")))


def _gram_set(n: int):
    @F.pandas_udf("binary")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([ngrams(t, n).tobytes() for t in texts], dtype=object)

    return run
