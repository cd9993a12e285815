"""Chunked feed validation matches whole-file parsing regardless of chunk size."""

import random
from xml.etree import ElementTree

import pytest

from hireloom.operators import file_audit
from hireloom.plans import feed
from hireloom.queries.common import EXAMPLE
from hireloom.sources.feed_files import HEADER_FIELDS, REQUIRED_FIELDS
from hireloom.sources.tables import create_local_df
from tests.support import collect_by_key, job, posting, rows

VALIDATION_COLUMNS = (
    "state",
    "file_size",
    "jobs_count",
    "incomplete_jobs",
    "checks_total",
    "failed_checks",
)
HEADER_XML = "".join(f"<{name}/>" for name in HEADER_FIELDS)
JOB = "<job>" + "".join(f"<{name}>é</{name}>" for name in REQUIRED_FIELDS) + "</job>"


def reference_validation_result(content):
    if content is None:
        return "unreachable", 0, 0, 0, 0, ""
    try:
        root = ElementTree.fromstring(content)
    except (ElementTree.ParseError, LookupError):
        return "malformed", len(content), 0, 0, 0, ""
    jobs = [{child.tag for child in entry} for entry in root.findall("job")]
    checks = {"root": root.tag == "source"}
    checks |= {name: root.find(name) is not None for name in HEADER_FIELDS} | {
        "jobs": bool(jobs)
    }
    checks |= {
        name: all(name in tags for tags in jobs) for name in REQUIRED_FIELDS if jobs
    }
    incomplete_count = sum(not tags.issuperset(REQUIRED_FIELDS) for tags in jobs)
    failed_checks = ",".join(name for name, passed in checks.items() if not passed)
    return (
        "parsed",
        len(content),
        len(jobs),
        incomplete_count,
        len(checks),
        failed_checks,
    )


def make_edge_case_documents():
    """Generate synthetic valid and malformed feeds with many false job boundaries."""
    rng = random.Random(8)
    fragments = [JOB] * 8 + [
        HEADER_XML,
        "\n",
        "<job/>",
        '<job id="1"><title/></job>',
        f"<!--{JOB}-->",
    ]
    fragments += [
        f"<![CDATA[{JOB}</source>]]>",
        f"<group>{JOB}</group>",
        f"<job>{JOB}</job>",
        "&own;",
    ]
    invalid_fragments = [
        "<job>",
        "</job>",
        "&",
        "<!--",
        "</source><source>",
        "<a:b/>",
        "\x01",
    ]
    prefixes = ["<source>"] * 3 + ['<source xmlns="urn:x">', "<!--<job>--><source>"]
    prefixes += [f'<!DOCTYPE source [<!ENTITY own "{JOB}">]><source>']
    prefixes += ['<!DOCTYPE source [<!ENTITY own SYSTEM "other.xml">]><source>']
    documents = ["", " ", "<feed/>", '<?xml version="1.0" encoding="none"?><source/>']
    for _ in range(150):
        body = rng.choices(fragments, k=rng.randint(0, 7)) + rng.sample(
            invalid_fragments, rng.random() < 0.2
        )
        rng.shuffle(body)
        suffix = rng.choice(
            ["</source>"] * 6 + ["", "</source><!--<job>-->", f"</source>{JOB}"]
        )
        documents.append("".join([rng.choice(prefixes), *body, suffix]))
    return [
        None,
        f"<source>{JOB}</source>".encode("utf-16"),
        *(d.encode() for d in documents),
    ]


def write_document_files(spark, folder, contents):
    for index, content in enumerate(contents):
        if content is not None:
            (folder / f"{index} 100%.xml").write_bytes(content)
    document_paths = [
        (str(n), f"file:{folder}/{n} 100%.xml") for n in range(len(contents))
    ]
    return create_local_df(spark, document_paths, "document string, path string")


@pytest.mark.parametrize("piece_bytes", [37, 400, file_audit.PIECE_BYTES])
def test_validation_result_is_independent_of_chunk_size(spark, tmp_path, piece_bytes):
    contents = make_edge_case_documents()
    audit_df = file_audit.audit_files(
        write_document_files(spark, tmp_path, contents), piece_bytes
    )
    expected = {
        str(index): reference_validation_result(content)
        for index, content in enumerate(contents)
    }
    assert collect_by_key(audit_df, "document", *VALIDATION_COLUMNS) == expected


def test_large_file_is_split_into_chunks_and_not_reread(spark, tmp_path, monkeypatch):
    chunk_counts = []
    original_audit = file_audit._audit

    def audit_spy(chunks_df, num_tasks):
        chunk_counts.append(chunks_df.count())
        return original_audit(chunks_df, num_tasks)

    monkeypatch.setattr(file_audit, "_audit", audit_spy)
    truncated_xml = f"<source>{HEADER_XML}{JOB * 20_000}<job><title/></job>".encode()
    contents = [truncated_xml + b"</source>", truncated_xml]
    audit_df = file_audit.audit_files(
        write_document_files(spark, tmp_path, contents), piece_bytes=1_100_000
    )
    assert rows(audit_df, "state", "jobs_count", "incomplete_jobs") == [
        ("malformed", 0, 0),
        ("parsed", 20_001, 1),
    ]
    assert chunk_counts == [6, 0]


def test_audit_validates_served_feed_without_modifying_it(deployment):
    def run_audit():
        audit_df = feed.audit_served_feed(deployment.warehouse)
        return rows(audit_df, "state", "jobs_count", "success")

    feed_path = deployment.with_site()
    assert run_audit() == [("unreachable", 0, False)]
    deployment.deliver(jobs=[job("a")], postings=[posting("P", "a")])
    deployment.run(feed.rebuild_feed, EXAMPLE)
    assert run_audit() == [("parsed", 1, True)]
    assert deployment.rows("served_feed_checks", "passed") == [(True,)] * 12
    for corrupt_content in (
        feed_path.read_bytes()[:-10],
        b"\xff",
    ):  # Simulated corruption
        feed_path.write_bytes(corrupt_content)
        assert (
            run_audit() == [("malformed", 0, False)]
            and feed_path.read_bytes() == corrupt_content
        )
