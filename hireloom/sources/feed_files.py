"""File storage for the XML job feed.

A feed is a list of paths: a header followed by segments. The header is a small XML document with no
jobs. A segment is an immutable file with only `job` elements, one per line, so it stays valid when
the header or other segments change. The merged document that the board fetches is built by
concatenating their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from threading import Lock
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.markup import element, literal_element
from hireloom.sources import files
from hireloom.sources.tables import create_local_df

ROOT = "source"
HEADER_FIELDS = ("publisher", "publisherurl", "lastBuildDate")
# Child elements of a job element, in output order.
REQUIRED_FIELDS = (
    "title",
    "date",
    "referencenumber",
    "url",
    "company",
    "city",
    "description",
)
ENTRY_FIELDS = (*REQUIRED_FIELDS, "jobtype", "salary", "category", "experience")

# Updating an entry rewrites its whole segment, so this limit bounds write amplification.
SEGMENT_ENTRIES = 2_000

_ENTRY_SCHEMA = ", ".join(f"{name} string" for name in ENTRY_FIELDS)
_CLOSING = f"</{ROOT}>"
_publish_lock = Lock()


@dataclass(frozen=True)
class FeedHeader:
    """A feed's publisher details and last build date."""

    publisher: str
    publisher_url: str
    last_build_date: str

    def opening(self) -> str:
        """Return a document's first line: the XML declaration, root start tag and header fields."""
        fields = "".join(map(literal_element, HEADER_FIELDS, astuple(self)))
        return f'<?xml version="1.0" encoding="UTF-8"?><{ROOT}>{fields}'


def build_job_element(entries: DataFrame) -> Column:
    """Serialize each entry as one line of XML, omitting `ENTRY_FIELDS` that are missing or null."""
    children = [element(name) for name in ENTRY_FIELDS if name in entries.columns]
    return F.concat_ws("", F.lit("<job>"), *children, F.lit("</job>"))


def write_segments(elements: DataFrame, folder: str) -> list[str]:
    """Write a column of job elements to a new directory and return the segment paths."""
    elements.write.option("maxRecordsPerFile", SEGMENT_ENTRIES).text(
        folder, compression="none"
    )
    return files.glob(elements.sparkSession, f"{folder}/part-*", empty=False)


def write_header(spark: SparkSession, header: FeedHeader, folder: str) -> str:
    """Write a header file to a new directory and return its path."""
    path = f"{folder}/header.xml"
    files.create(spark, path, f"{header.opening()}\n{_CLOSING}\n")
    return path


def read_elements(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each job `element` in the given files, with its `segment` path and raw `reference`."""
    if not paths:
        return create_local_df(
            spark, [], "reference string, segment string, element string"
        )
    lines = spark.read.text(list(map(files.literal, paths)))
    reference = F.regexp_extract("value", "<referencenumber>([^<]*)", 1)
    return lines.filter(F.col("value").startswith("<job>")).select(
        reference.alias("reference"),
        F.col("_metadata.file_path").alias("segment"),
        F.col("value").alias("element"),
    )


def read_entries(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Parse the jobs in a feed or merged document. Text is preserved and missing fields are null.

    Reading line by line lets Spark split a large document across tasks.
    """
    options = {"ignoreSurroundingSpaces": "false", "mode": "FAILFAST"}
    entry = F.from_xml("element", _ENTRY_SCHEMA, options)
    return read_elements(spark, paths).select(F.inline(F.array(entry)))


def read_documents(spark: SparkSession, feed: Sequence[str]) -> DataFrame:
    """Read each feed file as standalone XML (`path`, `body`), wrapping segments in the header."""
    header_path, content = feed[0], F.col("value")
    wrapped_segment = F.concat(
        F.lit(files.read_first_line(spark, header_path)), content, F.lit(_CLOSING)
    )
    body = F.when(content.startswith("<?xml"), content).otherwise(wrapped_segment)
    raw_files = spark.read.text(list(map(files.literal, feed)), wholetext=True)
    return raw_files.select(
        F.col("_metadata.file_path").alias("path"), body.alias("body")
    )


def read_header(spark: SparkSession, document: str) -> FeedHeader:
    """Parse the feed metadata from a header file or merged document."""
    root = ElementTree.fromstring(files.read_first_line(spark, document) + _CLOSING)
    return FeedHeader(*(root.findtext(name) for name in HEADER_FIELDS))


def write_document(spark: SparkSession, feed: Sequence[str], path: str) -> None:
    """Concatenate a feed into a single new file.

    The file has a single writer, so this step doesn't scale with more executors. However, it only
    copies bytes: nothing is parsed and no Spark job runs.
    """
    header_path, *segment_paths = feed
    first_line = f"{files.read_first_line(spark, header_path)}{_origin(header_path)}\n"
    files.concatenate(spark, path, first_line, segment_paths, f"{_CLOSING}\n")


def publish_document(spark: SparkSession, feed: Sequence[str], address: str) -> None:
    """Publish the feed's merged document to `address`, unless it is already up to date.

    The new document is staged and replaces the old one only once it is fully written.
    """
    with _publish_lock:
        published_header = files.exists(spark, address) and files.read_first_line(
            spark, address
        )
        if published_header and published_header.endswith(_origin(feed[0])):
            return
        with files.TemporaryFolder(spark, address.rsplit("/", 1)[0]) as staging_dir:
            write_document(spark, feed, f"{staging_dir}/feed.xml")
            files.rename_over(spark, f"{staging_dir}/feed.xml", address)


def _origin(header: str) -> str:
    """Return an XML comment identifying the feed version by a hash of its unique header path."""
    return f"<!-- {hashlib.sha256(header.encode()).hexdigest()[:16]} -->"
