"""Token ids in files whose documents are compressed one by one with a shared dictionary.

A file holds, in this order: ``HEADER`` (magic, width of an id in bytes, SHA-256
of the dictionary), one zstandard frame per document, an index (an Arrow stream
with ``key``, ``offset``, ``size`` and ``tokens`` per document), and ``FOOTER``
(offset and size of the index, magic). Any document is read with its frame alone.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxlake.llm import files
from fxlake.llm.tables import in_sample, materialise
from fxlake.llm.tokens import encoder

MAGIC = b"TOKZDICT"
HEADER, FOOTER = "<8sB32s", "<QQ8s"
BATCH_BYTES = 8 << 20


def serialise(ids: bytes, width: int) -> bytes:
    """32-bit ids as little-endian integers of ``width`` bytes."""
    return ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def train_dictionary(
    documents: DataFrame, text: str, key: str, tokenizer: str, width: int, size: int = 64 << 10, rows: int = 1000
) -> bytes:
    """A zstandard dictionary from the id arrays of about ``rows`` documents; empty where too few to learn from."""
    texts = documents.where(in_sample(F.col(key), rows, documents.count())).where(F.length(text) > 0).select(text)
    encode = encoder(tokenizer).encode
    samples = [serialise(encode(r[0]), width) for r in texts.toLocalIterator()]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_tokens(
    documents: DataFrame, key: str, text: str, folder: str, tokenizer: str, end_id: int,
    width: int = 2, file_bytes: int = 256 << 20,
) -> DataFrame:
    """Encode every text, append ``end_id``, and write all in ascending key order below ``folder``.

    Returns one row per file: ``path``, ``dictionary`` (its path), ``documents``,
    ``tokens`` and ``start``, the number of ids in the files before it. Null texts
    count as empty, null keys come first, repeated rows are all kept, and an empty
    table gives no files. ``width`` 2 fits vocabularies up to 65,536 ids, 4 any.
    """
    dictionary = train_dictionary(documents, text, key, tokenizer, width)
    digest = hashlib.sha256(dictionary).digest()
    dictionary_path = f"{folder}/{digest.hex()[:16]}.dictionary"
    with files.create(dictionary_path) as out:
        out.write(dictionary)
    key_type = documents.schema[key].dataType

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, struct.pack("<I", end_id)
        compressor = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None, write_content_size=True)
        partition, number, out = TaskContext.get().partitionId(), 0, None
        for batch in batches:
            for k, t in zip(batch.column(0), batch.column(1), strict=True):
                if out is None:
                    path = f"{folder}/{partition:06d}-{number:04d}-{uuid.uuid4().hex[:8]}.tokens"
                    out, index = files.create(path), []
                    out.write(struct.pack(HEADER, MAGIC, width, digest))
                    at = struct.calcsize(HEADER)
                ids = encode(t.as_py()) + end
                frame = compressor.compress(serialise(ids, width))
                out.write(frame)
                index.append((k, at, len(frame), len(ids) // 4))
                at += len(frame)
                if at >= file_bytes:
                    yield close(out, index, at, path, partition, number)
                    out, number = None, number + 1
        if out is not None:
            yield close(out, index, at, path, partition, number)

    def close(out, index: list, at: int, path: str, partition: int, number: int) -> pa.RecordBatch:
        keys, offsets, sizes, tokens = zip(*index, strict=True)
        table = pa.table({
            "key": pa.array([k.as_py() for k in keys], keys[0].type), "offset": pa.array(offsets, pa.int64()),
            "size": pa.array(sizes, pa.int64()), "tokens": pa.array(tokens, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        packed = sink.getvalue()
        out.write(packed)
        out.write(struct.pack(FOOTER, at, packed.size, MAGIC))
        out.close()
        return pa.RecordBatch.from_pylist([{
            "partition": partition, "number": number, "path": path, "dictionary": dictionary_path,
            "documents": len(index), "tokens": sum(tokens)}])

    if not isinstance(key_type, (T.LongType, T.IntegerType, T.StringType)):
        raise TypeError(f"keys of type {key_type.simpleString()} are not supported")
    ordered = documents.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    written = materialise(ordered.mapInArrow(
        write, "partition long, number long, path string, dictionary string, documents long, tokens long"), "token-files")
    return written.withColumn("start", F.expr(
        "coalesce(sum(tokens) over (order by partition, number rows between unbounded preceding and 1 preceding), 0)"
    )).drop("partition", "number")


def read_index(source) -> tuple[int, bytes, pa.Table]:
    """The id width, dictionary hash and index of an open file."""
    magic, width, digest = struct.unpack(HEADER, source.read_at(struct.calcsize(HEADER), 0))
    at, size, last = struct.unpack(FOOTER, source.read_at(struct.calcsize(FOOTER), source.size() - struct.calcsize(FOOTER)))
    if magic != MAGIC or last != MAGIC:
        raise ValueError("not a token file, or not written to its end")
    return width, digest, pa.ipc.open_stream(source.read_at(size, at)).read_all()


def decompressor(path: str, digest: bytes) -> zstandard.ZstdDecompressor:
    """Reads frames made with the dictionary at ``path``, whose hash must be ``digest``."""
    with files.open_ranges(path) as source:
        dictionary = source.read()
    if hashlib.sha256(dictionary).digest() != digest:
        raise ValueError("the dictionary is not the one the file was written with")
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def read_document(path: str, dictionary: str, row: int) -> np.ndarray:
    """The ids of the document at position ``row`` of a file, reading its frame only."""
    with files.open_ranges(path) as source:
        width, digest, index = read_index(source)
        frame = source.read_at(index["size"][row].as_py(), index["offset"][row].as_py())
    return np.frombuffer(decompressor(dictionary, digest).decompress(frame), f"<u{width}")


def read_tokens(manifest: DataFrame, key: str, key_type: str = "long") -> DataFrame:
    """Every document of the files of a manifest: key, ``start`` (ids before it) and ``ids`` (binary, 32-bit)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_ranges(row["path"]) as source:
                    width, digest, index = read_index(source)
                    frames = decompressor(row["dictionary"], digest)
                    source.seek(struct.calcsize(HEADER))
                    start, first, held, ids = row["start"], 0, 0, []
                    sizes, tokens = index["size"].to_numpy(), index["tokens"].to_numpy()
                    starts = start + np.concatenate([[0], np.cumsum(tokens)[:-1]])
                    for i, size in enumerate(sizes):
                        data = frames.decompress(source.read(int(size)))
                        ids.append(data if width == 4 else np.frombuffer(data, "<u2").astype("<u4").tobytes())
                        held += len(ids[-1])
                        if held >= BATCH_BYTES or i + 1 == len(sizes):
                            yield pa.record_batch({
                                key: index["key"].slice(first, len(ids)).combine_chunks(),
                                "start": pa.array(starts[first:i + 1], pa.int64()), "ids": pa.array(ids, pa.binary())})
                            first, held, ids = i + 1, 0, []

    spread = manifest.select("path", "dictionary", "start").repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, f"`{key}` {key_type}, start long, ids binary")
