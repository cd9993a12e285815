"""Audit feed files of any size and layout directly from storage.

Large files are split at apparent job start tags and the splits are parsed in parallel, each
prefixed with the file header. A probe element is fed to the parser at both ends of a split. It
appears directly under the root only if the boundary falls between two entries, so a file is
well-formed if all its splits pass. If a boundary may fall inside a comment, a CDATA section or
another element, the file is re-read in a single pass. Memory use is constant in both cases.
"""

from __future__ import annotations

from contextlib import suppress
from uuid import uuid4
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hireloom.functions.text import fill_null
from hireloom.operators.feed_audit import MALFORMED, PARSED, UNREACHABLE, with_verdict
from hireloom.session import shuffle_partitions
from hireloom.sources import blobs
from hireloom.sources.feed_files import HEADER_FIELDS, REQUIRED_FIELDS, ROOT
from hireloom.sources.scratch import materialize

PIECE_BYTES = 64 << 20
_READ_BYTES = 1 << 20
_JOB_START = b"<job>"
_FILE = ("document", "path", "file_size")
# Per-split result schema. `is_broken` means the file is malformed if all earlier splits passed.
_TALLY = pa.struct(
    {
        "passed": pa.bool_(),
        "is_broken": pa.bool_(),
        "jobs": pa.int64(),
        "incomplete": pa.int64(),
        "present": pa.list_(pa.string()),
        "lacking": pa.list_(pa.string()),
    }
)


def audit_files(documents: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Return the state, size, counts and validation results for each `document`.

    `path` must be an absolute URI. Runs the same checks as for fetched feeds. `incomplete_jobs`
    counts jobs missing a required field. Missing files are unreachable and empty files malformed.
    """

    @F.arrow_udf("bigint")
    def get_size(paths: pa.Array) -> pa.Array:
        return pa.array(
            [blobs.size(p) if p else None for p in paths.to_pylist()], pa.int64()
        )

    tasks = shuffle_partitions(documents.sparkSession)
    files = documents.repartition(tasks).select(
        "document", "path", get_size("path").alias("size")
    )
    last_byte = F.greatest(F.col("size") - 1, F.lit(0))
    start_offsets = F.explode(F.sequence(F.lit(0), last_byte, F.lit(piece_bytes)))
    splits = files.select("*", start_offsets).toDF(*_FILE, "start")
    results = materialize(
        _audit(splits.withColumn("stop", F.col("start") + piece_bytes), tasks)
    )
    inconclusive = results.where(~F.col("is_certain")).select(
        *_FILE, F.lit(0), "file_size"
    )
    rescan_results = _audit(inconclusive.toDF(*_FILE, "start", "stop"), tasks)

    passed = F.col("passed")
    state = (
        F.when(F.isnull("file_size"), UNREACHABLE)
        .when(passed, PARSED)
        .otherwise(MALFORMED)
    )
    counts = (
        F.when(passed, F.col(name)).otherwise(0).alias(name)
        for name in ("jobs_count", "incomplete_jobs")
    )
    size = fill_null("file_size", 0).alias("file_size")
    audited = results.where("is_certain").union(rescan_results)
    return with_verdict(
        audited.select("document", state.alias("state"), size, *counts, "findings")
    )


def _audit(pieces: DataFrame, tasks: int) -> DataFrame:
    """Parse each split from `start` to `stop` and aggregate the results per file."""

    @F.arrow_udf(from_arrow_type(_TALLY))
    def scan_splits(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(_scan_split, *(column.to_pylist() for column in columns)), _TALLY
        )

    scan_result = scan_splits.asNondeterministic()("path", "file_size", "start", "stop")
    results = (
        pieces.repartition(tasks)
        .withColumn("tally", scan_result)
        .select("*", "tally.*")
    )
    first_failure = F.min(F.when(~F.col("passed"), F.struct("start", "is_broken")))
    findings = F.struct(
        *(
            F.bool_or(F.array_contains("present", n)).alias(n)
            for n in ("root", *HEADER_FIELDS)
        ),
        *(
            F.bool_and(~F.array_contains("lacking", n)).alias(n)
            for n in REQUIRED_FIELDS
        ),
    )
    return results.groupBy(*_FILE).agg(
        F.bool_and("passed").alias("passed"),
        fill_null(first_failure["is_broken"], True).alias("is_certain"),
        F.sum("jobs").alias("jobs_count"),
        F.sum("incomplete").alias("incomplete_jobs"),
        findings.alias("findings"),
    )


def _scan_split(path: str, size: int | None, start: int, stop: int) -> tuple:
    reader = _SplitReader()
    if not size:
        return reader.tally(passed=False, is_broken=True)
    with blobs.open_file(path) as file:
        split_start = _find_next_job_offset(file, start, stop) if start else 0
        if split_start is None:
            return reader.tally(passed=True, is_broken=False)
        split_end = _find_next_job_offset(file, stop, size) or size
        is_finished = False
        with suppress(expat.ExpatError, ValueError, LookupError):
            if split_start:
                reader.feed(file, 0, _find_next_job_offset(file, 0, size))
                reader.probe("begin")
            reader.feed(file, split_start, split_end)
            if split_end < size:
                reader.probe("end")
            is_finished = reader.finish()
    has_valid_start = not split_start or "begin" in reader.probes
    passed = has_valid_start and (
        is_finished if split_end == size else "end" in reader.probes
    )
    return reader.tally(
        passed, is_broken=has_valid_start and split_end == size and not passed
    )


def _find_next_job_offset(file: pa.NativeFile, start: int, stop: int) -> int | None:
    """Return the offset of the first apparent `<job>` tag in the byte range, or None."""
    for offset in range(start, min(stop, file.size()), _READ_BYTES):
        length = min(_READ_BYTES, stop - offset) + len(_JOB_START) - 1
        if (match_index := file.read_at(length, offset).find(_JOB_START)) >= 0:
            return offset + match_index
    return None


class _SplitReader:
    """Streaming XML element counter. External entities raise an error and are never loaded."""

    def __init__(self) -> None:
        self._parser = parser = expat.ParserCreate(namespace_separator="}")
        parser.StartElementHandler, parser.EndElementHandler = self._open, self._close
        parser.ExternalEntityRefHandler = parser.SkippedEntityHandler = self._refuse
        self._probe = f"probe-{uuid4().hex}"
        self._depth = 0
        self._jobs = 0
        self._incomplete = 0
        self._present = set()
        self._lacking = set()
        self._still_needed = set()
        self.probes: set[str] = set()

    def feed(self, file: pa.NativeFile, start: int, stop: int) -> None:
        for offset in range(start, stop, _READ_BYTES):
            self._parser.Parse(file.read_at(min(_READ_BYTES, stop - offset), offset))

    def probe(self, place: str) -> None:
        self._parser.Parse(f'<{self._probe} xmlns="" at="{place}"/>'.encode())

    def finish(self) -> bool:
        return bool(self._parser.Parse(b"", True))

    def tally(self, passed: bool, is_broken: bool) -> tuple:
        return (
            passed,
            is_broken,
            self._jobs,
            self._incomplete,
            [*self._present],
            [*self._lacking],
        )

    def _open(self, name: str, attributes: dict[str, str]) -> None:
        self._depth += 1
        if self._depth == 3:
            self._still_needed.discard(name)
        elif self._depth == 2 and name == "job":
            self._jobs += 1
            self._still_needed = set(REQUIRED_FIELDS)
        elif self._depth == 2 and name in HEADER_FIELDS:
            self._present.add(name)
        elif self._depth == 2 and name == self._probe:
            self.probes.add(attributes["at"])
            if attributes["at"] == "begin":
                self._jobs = self._incomplete = (
                    0  # Jobs in the header belong to the first split.
                )
        elif self._depth == 1 and name == ROOT:
            self._present.add("root")

    def _close(self, name: str) -> None:
        if self._depth == 2 and self._still_needed:
            self._incomplete += 1
            self._lacking |= self._still_needed
            self._still_needed = set()
        self._depth -= 1

    def _refuse(self, *args: object) -> None:
        raise expat.ExpatError("The document uses an external entity")
