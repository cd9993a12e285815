"""Write and read a tokenized corpus as Huffman-coded binary files.

Token id frequencies across all documents define a single canonical code. The documents are then
range-partitioned and sorted by `doc_id`, and each task writes its partition as shards of bounded
size (see `token_shards`). A manifest, committed by Spark once all tasks finish, lists the shards
and their offsets in the token stream. Unlisted files are orphans from failed tasks and are never
read.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.text import fill_null
from hireloom.llm.huffman import HuffmanCode, compute_code_lengths
from hireloom.llm.token_shards import ShardReader, ShardWriter, token_id_dtype
from hireloom.llm.word_memory import binary_array
from hireloom.operators.sequences import RunningAggregate, with_running_aggregates
from hireloom.session import prepare_session, shuffle_partitions
from hireloom.sources import blobs, files
from hireloom.sources.scratch import materialize, new_scratch_path

MANIFEST = "manifest"
_SHARD_SCHEMA = """
    file string, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint,
    n_bytes bigint
"""
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
_DOCUMENTS_PER_BATCH = 256
# Caps shards of very short documents so that their index fits in a task's memory.
_MAX_DOCUMENTS_PER_SHARD = 1 << 19


@dataclass(frozen=True)
class TokenLayout:
    """Storage settings for a tokenized corpus.

    Attributes:
        vocabulary_size: Exclusive upper bound on token ids.
        max_bits: Maximum code length. Fewer bits give a smaller decoding table but larger files.
        block_ids: Number of token ids between checkpoints. Each block is decoded as a whole.
        shard_ids: Target token count per shard. A shard ends with the document that reaches it.
    """

    vocabulary_size: int
    max_bits: int = 20
    block_ids: int = 1024
    shard_ids: int = 1 << 26


def write_token_files(
    documents: DataFrame, folder: str, layout: TokenLayout
) -> DataFrame:
    """Write the `token_ids` of all documents in ascending `doc_id` order and return the manifest.

    `token_ids` is either an integer array or bytes packed as `token_id_dtype`, which Spark
    transfers much faster. Null is treated as empty, and an out-of-vocabulary id raises an error.
    Every row is written regardless of length. Rows with a null `doc_id` come first, and rows with
    the same `doc_id` are ordered deterministically by a hash of their token ids. Other columns are
    ignored, and empty input produces an empty manifest. A folder that already has a manifest is
    rejected; one left without a manifest by an interrupted run can be reused.
    """
    spark = prepare_session(documents.sparkSession)
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds a corpus")

    staged_df = _materialize_tokens(
        documents.select(F.col("doc_id").cast("bigint"), "token_ids")
    )
    code_lengths = compute_code_lengths(
        count_token_ids(staged_df, layout.vocabulary_size), layout.max_bits
    )
    # The last two sort keys prevent skew by spreading even identical rows across partitions.
    keyed_df = staged_df.withColumns(
        {"digest": F.xxhash64("token_ids"), "row": F.monotonically_increasing_id()}
    )
    sort_keys = ["doc_id", "digest", "row"]
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = sorted_df.select("doc_id", "token_ids").mapInArrow(
        lambda batches: _write_range(batches, folder, code_lengths, layout),
        _SHARD_SCHEMA,
    )

    start_offset = RunningAggregate(
        F.col("n_tokens"), F.sum, lambda a, b: fill_null(a, 0) + fill_null(b, 0)
    )
    shard_stats = materialize(shards).withColumn("corpus", F.lit(0))
    manifest = with_running_aggregates(
        shard_stats, ["corpus"], ["file"], start=start_offset
    ).drop("corpus")
    staging_path = f"{folder}/_{MANIFEST}-{uuid4().hex}"
    manifest.write.parquet(staging_path)
    files.rename(spark, staging_path, f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def count_token_ids(documents: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Count the occurrences of each id in `token_ids`, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            ids = np.concatenate(_unpack_token_ids(batch["token_ids"], vocabulary_size))
            if len(ids) and not 0 <= ids.min() <= ids.max() < vocabulary_size:
                raise ValueError(
                    f"An id is null, negative or not below {vocabulary_size}"
                )
            counts += np.bincount(ids, minlength=vocabulary_size)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "n": counts[seen_ids]})

    partial_counts = documents.select("token_ids").mapInArrow(
        count_partition, "id bigint, n bigint"
    )
    # Safe to collect: at most one row per vocabulary id.
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per `file`, with its document range, sizes and global `start` token offset."""
    reader = prepare_session(spark).read.schema(f"{_SHARD_SCHEMA}, start bigint")
    return reader.parquet(files.literal(f"{folder}/{MANIFEST}"))


def read_token_files(
    spark: SparkSession, folder: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, global `start` token offset, `n_tokens` and `token_ids`.

    Token ids are packed as little-endian uint32. If an inclusive `doc_id_range` is given, only the
    matching files are opened and only the matching blocks are decoded.
    """
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                with blobs.open_file(f"{folder}/{entry['file']}") as file:
                    yield from _read_document_batches(
                        ShardReader(file), entry["start"], doc_id_range
                    )

    shards = read_manifest(spark, folder)
    if doc_id_range is not None:
        min_doc_id, max_doc_id = doc_id_range
        within_upper_bound = fill_null("first_doc_id", max_doc_id) <= max_doc_id
        shards = shards.filter(
            within_upper_bound & (F.col("last_doc_id") >= min_doc_id)
        )
    partitioned_df = shards.select("file", "start").repartitionByRange(
        shuffle_partitions(spark), "file"
    )
    return partitioned_df.mapInArrow(read_partition, _DOCUMENT_SCHEMA)


def _materialize_tokens(documents: DataFrame) -> DataFrame:
    """Stage the documents as zstd-compressed Parquet so that tokenization runs only once.

    Token ids have few repeats but a skewed distribution, which Spark's default codec can't exploit.
    """
    folder = new_scratch_path(documents.sparkSession, "tokens")
    writer = documents.write.option("parquet.compression.codec.zstd.level", 1)
    writer.option("parquet.enable.dictionary", False).parquet(
        folder, compression="zstd"
    )
    return documents.sparkSession.read.schema(documents.schema).parquet(folder)


def _unpack_token_ids(column: pa.Array, vocabulary_size: int) -> list[np.ndarray]:
    dtype = token_id_dtype(vocabulary_size)
    if pa.types.is_list(column.type):
        token_arrays = column.to_numpy(zero_copy_only=False)
        return [np.zeros(0, dtype) if ids is None else ids for ids in token_arrays]
    return [np.frombuffer(ids or b"", dtype) for ids in column.to_pylist()]


def _write_range(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    code_lengths: np.ndarray,
    layout: TokenLayout,
) -> Iterator[pa.RecordBatch]:
    """Write a partition as shards. File names sort in stream order and are unique per attempt."""
    partition_id = TaskContext.get().partitionId()
    for shard_index, shard in enumerate(
        _build_shards(batches, HuffmanCode(code_lengths), layout)
    ):
        file_name = (
            f"tokens-{partition_id:07d}-{shard_index:05d}-{uuid4().hex[:12]}.bin"
        )
        chunks = shard.finish()
        blobs.write(f"{folder}/{file_name}", chunks)
        sizes = len(shard.doc_ids), shard.borders[-1], sum(map(len, chunks))
        stats = (
            pa.array([n], pa.int64())
            for n in (shard.doc_ids[0], shard.doc_ids[-1], *sizes)
        )
        column_names = [
            "file",
            "first_doc_id",
            "last_doc_id",
            "n_documents",
            "n_tokens",
            "n_bytes",
        ]
        yield pa.record_batch([pa.array([file_name]), *stats], column_names)


def _build_shards(
    batches: Iterator[pa.RecordBatch], code: HuffmanCode, layout: TokenLayout
) -> Iterator[ShardWriter]:
    shard = ShardWriter(code, layout.block_ids)
    for batch in batches:
        token_arrays = _unpack_token_ids(batch["token_ids"], layout.vocabulary_size)
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), token_arrays, strict=True):
            shard.add(doc_id, ids)
            if (
                shard.borders[-1] >= layout.shard_ids
                or len(shard.doc_ids) >= _MAX_DOCUMENTS_PER_SHARD
            ):
                yield shard
                shard = ShardWriter(code, layout.block_ids)
    if shard.doc_ids:
        yield shard


def _read_document_batches(
    shard: ShardReader, shard_offset: int, doc_id_range: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    start, stop = 0, len(shard.doc_ids)
    if doc_id_range is not None:
        start = bisect_left(
            shard.doc_ids, doc_id_range[0], lo=shard.doc_ids.count(None)
        )
        stop = bisect_right(shard.doc_ids, doc_id_range[1], lo=start)
    for doc_slice, ids in shard.runs(start, stop):
        offsets = shard.borders[doc_slice.start : doc_slice.stop + 1]
        packed = ids.astype("<u4", copy=False)
        columns = {
            "doc_id": pa.array(shard.doc_ids[doc_slice], pa.int64()),
            "start": shard_offset + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "token_ids": binary_array(packed, (offsets - offsets[0]) * packed.itemsize),
        }
        yield from pa.table(columns).to_batches(_DOCUMENTS_PER_BATCH)
