"""WARC archives contain every page, are deterministic, and are written atomically."""

import base64
import gzip
import hashlib
import random
import zlib
from collections import Counter
from dataclasses import replace
from email import message_from_bytes

import pytest
from pyspark.errors import AnalysisException, PythonException

from hireloom.llm import queries
from hireloom.llm.warc import MANIFEST, ArchiveLayout, read_archives, write_archives
from hireloom.sources import files
from hireloom.sources.tables import create_local_df
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import at, collect_by_key, records

LAYOUT = ArchiveLayout(at("2024-01-02 03:04:05"), min_shards=3, file_bytes=6_000)


def pages(spark, page_rows):
    return create_local_df(spark, page_rows, "page_id bigint, url string, html string")


def digest(content):
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_gzip_members(path):
    """Yield each gzip member's WARC headers and block, parsed with the standard library."""
    remaining = path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, body = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and body.endswith(b"\r\n\r\n")
        yield message_from_bytes(header.partition(b"\r\n")[2]), body[:-4]
        remaining = decompressor.unused_data


@pytest.fixture(scope="module")
def given():
    rng = random.Random(1)
    ids = rng.sample(range(-500, 500), 200)
    return [
        (n, f"https://site.example/{n}", random_text(150, rng.randrange(150)))
        for n in ids
    ]


def test_files_are_valid_sorted_size_limited_and_match_manifest(spark, tmp_path, given):
    out_dir = tmp_path / "archives"
    manifest = sorted(
        records(write_archives(pages(spark, given), str(out_dir), LAYOUT)), key=str
    )
    names = [entry["name"] for entry in manifest]
    assert sorted(path.name for path in out_dir.glob("[!.]*")) == [MANIFEST, *names]
    assert {entry["shard"] for entry in manifest} == {0, 1, 2} and len(names) > 12

    ids, responses = [], {}
    for entry in manifest:
        content = (out_dir / entry["name"]).read_bytes()
        assert len(content) == entry["bytes"] <= LAYOUT.file_bytes
        assert hashlib.sha256(content).hexdigest() == entry["sha256"]
        for fields, block in parse_gzip_members(out_dir / entry["name"]):
            ids.append(int(fields["Page-ID"]))
            assert int(fields["Content-Length"]) == len(block)
            assert fields["WARC-Block-Digest"] == f"sha1:{digest(block)}"
            assert fields["WARC-Date"] == "2024-01-02T03:04:05Z"
            first_id = responses.setdefault(
                fields["WARC-Payload-Digest"], fields["WARC-Record-ID"]
            )
            assert (fields["WARC-Refers-To"] or fields["WARC-Record-ID"]) == first_id
        assert (ids[-entry["records"]], ids[-1]) == (
            entry["first_page_id"],
            entry["last_page_id"],
        )
    assert ids == sorted(page_id for page_id, _, _ in given)


def test_output_bytes_are_independent_of_input_order_and_partitioning(
    spark, tmp_path, given
):
    def write_and_read_bytes(name, df):
        write_archives(df, str(tmp_path / name), LAYOUT)
        return {
            path.name: path.read_bytes() for path in (tmp_path / name).glob("[!.]*")
        }

    reordered_df = pages(spark, given[::-1]).repartition(7)
    assert write_and_read_bytes("one", pages(spark, given)) == write_and_read_bytes(
        "other", reordered_df
    )


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_query_reads_back_every_page(spark, example_data, data):
    expected, first_id_by_payload = {}, {}
    for row in sorted(
        records(f"{example_data(data)}/pages.parquet"), key=lambda r: r["page_id"]
    ):
        payload = (row["html"] or "").encode()
        page_id = row["page_id"]
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected[page_id] = (len(payload), digest(payload), *type_and_ref)
    result_df = queries.query_archived_pages(spark, example_data(data))
    assert collect_by_key(result_df, *result_df.columns[:5]) == expected


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic payloads that resemble a record terminator or the start of another record.
    payloads = [
        "\r\n",
        "\r\n\r\n",
        "a\r\n\r",
        "\r\n\r\n\r\nWARC/1.1\r\n\r\n",
        "\0é😀\0",
        "x" * (17 << 20),
    ]
    page_rows = [(n, "u", html) for n, html in enumerate(payloads, 10)]
    page_rows += [
        (1, None, None),
        (2, "a b\r\nX: y", ""),
        (None, "u", "long"),
        *[(3, "u", "long")] * 2,
    ]
    out_dir = str(tmp_path / "archives")
    df = with_conflicting_columns(pages(spark, page_rows)).selectExpr(
        "*", "1 AS payload"
    )
    write_archives(df, out_dir, replace(LAYOUT, revisit_from=1))

    archived = records(read_archives(spark, out_dir))
    assert len({row["record_id"] for row in archived}) == len(page_rows)
    actual = Counter(
        (r["page_id"], r["url"], r["refers_to"], r["payload"]) for r in archived
    )
    assert actual == Counter(
        [
            *((n, "u", None, html.encode()) for n, html in enumerate(payloads, 10)),
            *[(1, "about:blank", None, b""), (2, "a%20b%0D%0AX:%20y", None, b"")],
            *[(3, "u", None, b"long"), (3, "u", 3, None), (None, "u", 3, None)],
        ]
    )


def test_empty_input_writes_empty_manifest_and_blocks_overwrite(spark, tmp_path):
    out_dir = str(tmp_path / "archives")
    assert write_archives(pages(spark, []), out_dir, LAYOUT).isEmpty()
    assert read_archives(spark, out_dir).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, []), out_dir, LAYOUT)


def test_interrupted_write_is_not_readable_and_can_be_retried(
    spark, tmp_path, given, monkeypatch
):
    def interrupt(*args):
        raise InterruptedError

    monkeypatch.setattr(files, "create", interrupt)
    with pytest.raises(InterruptedError):
        write_archives(pages(spark, given), str(tmp_path / "archives"), LAYOUT)
    with pytest.raises(AnalysisException, match=MANIFEST):
        read_archives(spark, str(tmp_path / "archives"))
    monkeypatch.undo()
    write_archives(pages(spark, given), str(tmp_path / "archives"), LAYOUT)
    assert read_archives(spark, str(tmp_path / "archives")).count() == len(given)


@pytest.mark.parametrize(
    ("damage", "error"),
    [
        (lambda data: data.replace(b"page", b"PAGE"), "digest"),
        (lambda data: data[:-12], "cut short"),
    ],
    ids=["changed", "cut"],
)
def test_rejects_corrupt_record(spark, tmp_path, damage, error):
    write_archives(
        pages(spark, [(1, "u", "a whole page")]), str(tmp_path / "good"), LAYOUT
    )
    (archive,) = (tmp_path / "good").glob("*.warc.gz")
    # Write a deliberately corrupted copy of the archive.
    (tmp_path / archive.name).write_bytes(
        gzip.compress(damage(gzip.decompress(archive.read_bytes())))
    )
    (tmp_path / MANIFEST).write_bytes((tmp_path / "good" / MANIFEST).read_bytes())
    with pytest.raises(PythonException, match=error):
        read_archives(spark, str(tmp_path)).collect()
