"""Write pages to sharded WARC 1.1 archives and read them back.

The same pages and arguments produce byte-identical files regardless of input partitioning: shard
bounds, record ids and record order are derived from the data, and the system clock is never read.

All archive I/O uses Spark's built-in text sink and source, so any file system it supports works.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hireloom.functions.text import fill_null
from hireloom.llm.corpus import sanitize_utf8
from hireloom.operators.joins import skew_join
from hireloom.session import prepare_session
from hireloom.sources import files
from hireloom.sources.scratch import materialize
from hireloom.sources.tables import create_local_df

MANIFEST = "manifest.jsonl"
MANIFEST_SCHEMA = (
    "name string, shard int, sequence int, records bigint, bytes bigint, sha256 string, "
    "first_page_id bigint, last_page_id bigint"
)
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary, archive string"
)
# Records sampled per shard to compute shard bounds, and the estimated per-record header overhead.
SAMPLES_PER_SHARD = 20
HEADER_BYTES = 500

_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
# Sentinel shard number for rows that hold the manifest entries of completed files.
_MANIFEST_PARTITION = -1
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ArchiveLayout:
    """Configuration for writing pages as WARC records and files.

    Pages are range-partitioned by id into `min_shards` shards, or more if needed to keep each at
    about `shard_bytes`. A shard rolls over to a new file before the compressed size would exceed
    `file_bytes`; only a single-record file can be larger. Identical payloads of at least
    `revisit_from` bytes are deduplicated.
    """

    captured_at: datetime
    prefix: str = "pages"
    min_shards: int = 24
    shard_bytes: int = 4 << 30
    file_bytes: int = 1 << 30
    revisit_from: int = 0
    compression_level: int = 4

    @cached_property
    def date(self) -> str:
        """The capture time formatted for WARC headers."""
        return self.captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def write_archives(pages: DataFrame, folder: str, layout: ArchiveLayout) -> DataFrame:
    """Write one record per row (`page_id`, `url`, `html`) to a new folder and return its manifest.

    Among pages with identical payloads, the smallest id gets a response record and the rest get
    revisit records. Files are staged and renamed only once all are complete. The manifest is
    written last as the commit marker. A folder that already has one raises `FileExistsError`; an
    interrupted write can be retried.

    Null html becomes an empty payload, a null or empty URL is written as `about:blank`, and a null
    id sorts last and is omitted from the header. Duplicate rows become revisits of their first
    occurrence. Empty input gives an empty manifest. Other columns are ignored.
    """
    spark = prepare_session(pages.sparkSession)
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} holds archives already")
    chunks = _map_partitions(
        _shard_and_sort_pages(pages, layout),
        lambda rows: _iter_file_chunks(rows, layout),
        "shard int, sequence int, position bigint, piece binary",
    )

    with files.TemporaryFolder(spark, folder) as staging:
        sorted_chunks = chunks.sortWithinPartitions("shard", "sequence", "position")
        text_chunks = sorted_chunks.select(
            "shard", "sequence", F.col("piece").cast("string")
        )
        text_chunks.write.partitionBy("shard", "sequence").text(
            f"{staging}/all", "none", lineSep="\0"
        )

        manifest_paths = files.glob(
            spark, f"{staging}/all/shard={_MANIFEST_PARTITION}/*"
        )
        manifest_rows = (
            spark.read.text(manifest_paths, lineSep="\0").collect()
            if manifest_paths
            else []
        )
        entries = sorted(row.value for row in manifest_rows)  # one entry per file
        for entry in map(json.loads, entries):
            partition_dir = (
                f"{staging}/all/shard={entry['shard']}/sequence={entry['sequence']}"
            )
            (part_file,) = files.glob(spark, f"{partition_dir}/part-*")
            if files.size(spark, part_file) != entry["bytes"]:
                raise OSError(f"{part_file} isn't as long as its task reported")
            files.rename_over(spark, part_file, f"{folder}/{entry['name']}")
    files.create(
        spark, f"{folder}/{MANIFEST}", "".join(f"{entry}\n" for entry in entries)
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archive in a committed folder, with its size, digest and page id range."""
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/{MANIFEST}")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all files in a folder's manifest, streaming each file through one task.

    `payload_bytes` and `payload_digest` always describe the full payload. For a revisit record,
    `payload` is null and `refers_to` is the page id of the original response. A truncated record
    or digest mismatch raises an error.
    """
    file_names = read_manifest(prepare_session(spark), folder).select("name").collect()
    if not file_names:
        return create_local_df(spark, [], RECORD_SCHEMA)
    chunks = spark.read.text(
        [f"{folder}/{name}" for (name,) in file_names], lineSep=_BLANK_LINE.decode()
    )
    file_chunks = chunks.select("_metadata.file_name", F.col("value").cast("binary"))
    return _map_partitions(file_chunks, _parse_files, RECORD_SCHEMA)


def _map_partitions(rows: DataFrame, transform, schema_ddl: str) -> DataFrame:
    """Stream each partition's rows through `transform`, which consumes and yields tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_batches = (
            zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
        )
        for output_rows in batched(
            transform(chain.from_iterable(row_batches)), _ROWS_PER_BATCH
        ):
            yield pa.record_batch(
                [list(column) for column in zip(*output_rows)], schema=arrow_schema
            )

    return rows.mapInArrow(process_partition, schema_ddl)


def _shard_and_sort_pages(pages: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Range-partition and sort pages by id, with a marker row before each duplicated payload.

    A marker identifies the `original` page. Markers are unioned and sorted with the pages instead
    of joined to them, so payloads are shuffled only once.
    """
    payload = fill_null("html", "").cast("binary")
    records = pages.select(
        F.col("page_id").cast("bigint"),
        sanitize_utf8("url").alias("url"),
        F.unhex(F.sha2(payload, 256)).alias("fingerprint"),
        payload.alias("payload"),
    )
    key_cols = ["page_id", "url", "fingerprint"]
    page_index = materialize(
        records.select(*key_cols, F.length("payload").alias("size"))
    )

    dedup_candidates = page_index.where(F.col("size") >= layout.revisit_from)
    first_page = F.min(F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url"))
    groups = dedup_candidates.groupBy("fingerprint").agg(
        first_page.alias("original"), F.count("*").alias("n")
    )
    markers = skew_join(dedup_candidates, groups.where(F.col("n") > 1), ["fingerprint"])

    bounds = _compute_shard_bounds(page_index, layout)
    return (
        records.unionByName(
            markers.select(*key_cols, "original"), allowMissingColumns=True
        )
        .select(_shard_index(bounds).alias("shard"), *key_cols, "original", "payload")
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions(
            F.asc_nulls_last("page_id"), *key_cols[1:], F.isnotnull("payload")
        )
    )


def _compute_shard_bounds(page_index: DataFrame, layout: ArchiveLayout) -> list[int]:
    """Compute shard boundary ids from a hash-based sample weighted by record size.

    Spark's built-in range partitioning samples randomly, so its bounds vary between runs.
    """
    record_bytes = F.col("size").cast("bigint") + HEADER_BYTES
    total_bytes = page_index.agg(F.sum(record_bytes)).first()[0] or 0
    n_shards = max(layout.min_shards, -(-total_bytes // layout.shard_bytes))
    bytes_per_sample = max(total_bytes // (n_shards * SAMPLES_PER_SHARD), 1)
    sample = page_index.where(
        F.pmod(F.xxhash64("page_id", "fingerprint"), F.lit(bytes_per_sample))
        < record_bytes
    )
    sample_ids = sorted(
        sample.select("page_id").dropna().distinct().toArrow()["page_id"].to_pylist()
    )
    return (
        sorted(
            {sample_ids[len(sample_ids) * n // n_shards] for n in range(1, n_shards)}
        )
        if sample_ids
        else []
    )


def _shard_index(bounds: list[int]) -> Column:
    """Return the number of bounds at or below `page_id`, using binary search."""
    bounds_array = F.from_json(F.lit(json.dumps(bounds)), "array<bigint>")
    page_id = fill_null("page_id", (1 << 63) - 1)

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) <= page_id, index + step
        ).otherwise(index)

    steps = [2**power for power in reversed(range(len(bounds).bit_length() + 1))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _iter_file_chunks(rows: Iterable[tuple], layout: ArchiveLayout) -> Iterator[tuple]:
    """Split each shard into files, yielding each file's chunks followed by its manifest entry.

    Spark's text sink writes bytes unchanged but appends a separator to each row. The separator is
    set to a zero byte, so each gzip member's trailing zero byte is stripped here.
    """
    for shard, shard_rows in groupby(rows, itemgetter(0)):
        sequenced_members = _assign_file_sequences(
            _iter_gzip_members(shard_rows, layout), layout.file_bytes
        )
        for sequence, members in groupby(sequenced_members, itemgetter(0)):
            name = f"{layout.prefix}-{shard:06}-{sequence:04}.warc.gz"
            entry = {
                "name": name,
                "shard": shard,
                "sequence": sequence,
                "records": 0,
                "bytes": 0,
            }
            digest = hashlib.sha256()
            for _, page_id, member in members:
                yield shard, sequence, entry["records"], member[:-1]
                digest.update(member)
                entry.setdefault("first_page_id", page_id)
                entry["last_page_id"] = page_id
                entry["records"] += 1
                entry["bytes"] += len(member)
            entry["sha256"] = digest.hexdigest()
            yield _MANIFEST_PARTITION, 0, sequence, json.dumps(entry).encode()


def _assign_file_sequences(
    members: Iterable[tuple], max_file_bytes: int
) -> Iterator[tuple[int, int | None, bytes]]:
    sequence = current_bytes = 0
    for page_id, member in members:
        if current_bytes and current_bytes + len(member) > max_file_bytes:
            sequence, current_bytes = sequence + 1, 0
        current_bytes += len(member)
        yield sequence, page_id, member


def _iter_gzip_members(
    rows: Iterable[tuple], layout: ArchiveLayout
) -> Iterator[tuple[int | None, bytes]]:
    """Yield each page's record as a separate gzip member that ends in a zero byte."""
    for (page_id, url, fingerprint), page_rows in groupby(rows, itemgetter(1, 2, 3)):
        original, occurrence = None, 0
        for *_, marker, payload in page_rows:
            if marker is not None:
                original = marker["page_id"], marker["url"]
                continue
            refers_to = original if occurrence or original != (page_id, url) else None
            record = _build_record(
                (page_id, url), occurrence, refers_to, fingerprint, payload, layout
            )
            member = zlib.compress(record, layout.compression_level, wbits=31)
            # The last byte is the high byte of the uncompressed size, which is nonzero from 16 MB.
            # In that case, append an empty member so the output still ends in a zero byte.
            yield page_id, (
                member + zlib.compress(b"", wbits=31) if member[-1] else member
            )
            occurrence += 1


def _build_record(
    page: tuple[int | None, str],
    occurrence: int,
    refers_to: tuple[int | None, str] | None,
    fingerprint: bytes,
    payload: bytes,
    layout: ArchiveLayout,
) -> bytes:
    def build_record_id(page_id: int | None, url: str, occurrence_index: int) -> str:
        name = f"{url} {layout.date} {page_id} {fingerprint.hex()} {occurrence_index}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def format_target_uri(url: str) -> str:
        return (
            _UNSAFE_URL_CHARS.sub(lambda match: quote(match[0]), url) or "about:blank"
        )

    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if refers_to else payload
    )
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": build_record_id(*page, occurrence),
        "WARC-Date": layout.date,
        "WARC-Target-URI": format_target_uri(page[1]),
        "WARC-Payload-Digest": _sha1_digest(payload),
        "WARC-Block-Digest": _sha1_digest(block),
        "Page-ID": page[0],
    }
    if refers_to:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(*refers_to, 0),
            "WARC-Refers-To-Target-URI": format_target_uri(refers_to[1]),
            "WARC-Refers-To-Date": layout.date,
            "Refers-To-Page-ID": refers_to[0],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _format_header(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _parse_files(rows: Iterable[tuple[str, bytes]]) -> Iterator[tuple]:
    for archive, chunks in groupby(rows, itemgetter(0)):
        for fields, block in _split_records(map(itemgetter(1), chunks)):
            http_header, _, payload = block.partition(_BLANK_LINE)
            is_revisit = fields["WARC-Type"] == "revisit"
            payload_digest = fields["WARC-Payload-Digest"]
            is_payload_valid = is_revisit or _sha1_digest(payload) == payload_digest
            if (
                not is_payload_valid
                or _sha1_digest(block) != fields["WARC-Block-Digest"]
            ):
                raise ValueError(
                    f"{fields['WARC-Record-ID']} in {archive} doesn't fit its digest"
                )
            page_id = fields.get("Page-ID")
            refers_to = fields.get("Refers-To-Page-ID")
            yield (
                page_id and int(page_id),
                fields["WARC-Target-URI"],
                fields["WARC-Type"],
                fields["WARC-Record-ID"],
                refers_to and int(refers_to),
                int(_parse_header_fields(http_header)["Content-Length"]),
                payload_digest.removeprefix("sha1:"),
                None if is_revisit else payload,
                archive,
            )


def _split_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and content block from a file split on blank lines.

    A block may itself contain blank lines, so `Content-Length` determines where it ends.
    """
    buffer, fields = bytearray(), None
    for chunk in chunks:
        buffer += chunk + _BLANK_LINE
        if fields is None:
            if buffer.strip():
                fields = _parse_header_fields(buffer.strip())
            buffer.clear()
        elif len(buffer) >= (length := int(fields["Content-Length"])):
            yield fields, bytes(buffer[:length])
            buffer, fields = bytearray(), None
    if fields is not None:
        raise ValueError(f"{fields.get('WARC-Record-ID')} is cut short")


def _parse_header_fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
