"""Tests for feed writing, with the output verified by an independent XML parser."""

import random
from dataclasses import replace
from decimal import Decimal
from xml.etree import ElementTree

import pytest

from hireloom.plans import feed
from hireloom.queries.common import EXAMPLE
from hireloom.sources import feed_files, files
from tests.support import (
    at,
    collect_by_key,
    make_df,
    job,
    local_path,
    measured,
    posting,
)


def documents(deployment):
    """Return XML roots for the header alone and for each segment wrapped in the header."""
    header_path, *segment_paths = map(
        local_path, deployment.warehouse.snapshot().paths("feed")
    )
    opening, closing = header_path.read_bytes().splitlines()
    contents = [b"", *(path.read_bytes() for path in segment_paths)]
    return [ElementTree.fromstring(opening + content + closing) for content in contents]


def header(root):
    return root.tag, *((child.tag, child.text) for child in root[:3])


def listed(roots):
    return sorted(
        entry.text for root in roots for entry in root.iterfind("job/referencenumber")
    )


def live(*jobs):
    return {
        "jobs": jobs,
        "postings": [posting(row["job_id"], row["job_id"]) for row in jobs],
    }


def test_rebuild_lists_each_live_job_once_in_job_board_format(deployment):
    salary_range = {"lower_range": Decimal("17.25"), "upper_range": Decimal("50000")}
    deployment.deliver(
        jobs=[
            job("paid", status="Closed", designation="Cook", **salary_range),
            job("bare"),
            job("off"),
        ],
        postings=[
            posting("P1", "paid"),
            posting("P2", "paid", "Active"),
            posting("P3", "bare"),
            posting("P4", "off", "Removed"),
            posting("P5", "deleted"),
        ],
    )
    assert deployment.run(feed.rebuild_feed, EXAMPLE, validate=True) == 2

    roots = documents(deployment)
    assert {header(root) for root in roots} == {
        (
            "source",
            ("publisher", "Company"),
            ("publisherurl", "https://jobs.example.com"),
            ("lastBuildDate", "Wed, 31 Jan 2024 00:00:00 GMT"),
        )
    }
    assert listed(roots) == ["bare", "paid"]
    entry_tags = sorted(
        [child.tag for child in entry] for root in roots for entry in root[3:]
    )
    base_tags = [
        "title",
        "date",
        "referencenumber",
        "url",
        "company",
        "city",
        "description",
        "jobtype",
    ]
    assert entry_tags == [base_tags, [*base_tags, "salary"]]
    inclusion_flags = collect_by_key(
        deployment.warehouse.read("postings"), "posting_id", "xml_feed_included"
    )
    assert inclusion_flags == {
        "P1": True,
        "P2": True,
        "P3": True,
        "P4": False,
        "P5": False,
    }


def test_arbitrary_text_round_trips_in_segmented_and_merged_feeds(
    deployment, monkeypatch
):
    # Build synthetic strings from characters that XML writers often mishandle.
    rng = random.Random(4)
    fragments = [
        "<job>",
        "</job>",
        "]]>",
        "<![CDATA[",
        "&",
        "&amp;",
        "&#10;",
        '"',
        " ",
        "\t",
        "a",
    ]
    fragments += [
        "\n",
        "\r",
        "\r\n",
        "\x85",
        "\u2028",
        "😀",
        "\x7f",
        "\x00",
        "\x0b",
        "\uffff",
        "\\",
    ]
    texts = [
        "",
        *fragments,
        *("".join(rng.choices(fragments, k=5)) for _ in range(500)),
    ]
    texts.append("long " * 50_000)
    invalid_xml_chars = dict.fromkeys(map(ord, "\x00\x0b\uffff"))
    expected = {
        str(i): text.translate(invalid_xml_chars) for i, text in enumerate(texts)
    }
    monkeypatch.setattr(feed_files, "SEGMENT_ENTRIES", 50)

    deployment.deliver(
        **live(*(job(str(i), description=text) for i, text in enumerate(texts)))
    )
    deployment.run(
        feed.rebuild_feed, replace(EXAMPLE, publisher=" R&D\r\n\x00"), validate=True
    )
    snapshot = deployment.warehouse.snapshot()
    assert (
        collect_by_key(feed.feed_entries(snapshot), "referencenumber", "description")
        == expected
    )
    assert feed.read_feed_header(snapshot).publisher == " R&D\r\n"

    merged_root = ElementTree.parse(
        local_path(deployment.run(feed.deliver_as_one_document))
    ).getroot()
    assert len(documents(deployment)) > 5
    assert header(merged_root) == header(documents(deployment)[0])
    for roots in (documents(deployment), [merged_root]):
        entries = [entry for root in roots for entry in root[3:]]
        assert listed(roots) == sorted(expected)
        for entry in entries:
            assert (
                entry.findtext("description")
                == expected[entry.findtext("referencenumber")]
            )


def test_rebuild_without_live_postings_writes_header_only(deployment):
    deployment.deliver(jobs=[job("a")], postings=[posting("P1", "a", "Expired")])
    assert deployment.run(feed.rebuild_feed, EXAMPLE, validate=True) == 0
    assert [len(root) for root in documents(deployment)] == [3]


def test_malformed_feed_does_not_overwrite_existing_feed(deployment, monkeypatch):
    deployment.deliver(**live(job("a"))).run(feed.rebuild_feed, EXAMPLE)
    deployment.deliver(**live(job("b")))
    monkeypatch.setattr(feed_files, "_CLOSING", "</cut")
    with pytest.raises(feed.InvalidFeedError, match="malformed"):
        deployment.run(feed.rebuild_feed, EXAMPLE, validate=True)
    assert listed(documents(deployment)) == ["a"]


def test_append_preserves_publisher_and_existing_entries(deployment, spark):
    def append_jobs(day, *jobs):
        settings = replace(EXAMPLE, as_of=at(day))
        return deployment.run(
            feed.append_to_feed, settings, make_df(spark, "jobs", jobs)
        )

    assert append_jobs("2023-12-01") == 0
    assert not deployment.warehouse.snapshot().has("feed")
    assert (
        append_jobs("2024-01-01", job("c", company="Later"), job("b", company="First"))
        == 2
    )
    changed_job = job("b", job_title="Changed")
    new_job = job("a", company="Other", designation=" Cook")
    assert append_jobs("2024-01-02", changed_job, new_job) == 1
    assert append_jobs("2024-01-03", changed_job, new_job) == 0

    snapshot = deployment.warehouse.snapshot()
    monday = "Mon, 01 Jan 2024 00:00:00 GMT"
    tuesday = "Tue, 02 Jan 2024 00:00:00 GMT"
    assert feed.read_feed_header(snapshot) == feed_files.FeedHeader(
        "First", EXAMPLE.site_url, tuesday
    )
    assert collect_by_key(
        feed.feed_entries(snapshot), "referencenumber", "title", "date", "category"
    ) == {
        "a": ("Title of a", tuesday, " Cook"),
        "b": ("Title of b", monday, None),
        "c": ("Title of c", monday, None),
    }
    merged_root = ElementTree.parse(
        local_path(deployment.run(feed.deliver_as_one_document))
    ).getroot()
    assert listed(documents(deployment)) == listed([merged_root]) == ["a", "b", "c"]
    assert {
        root.findtext("lastBuildDate") for root in [merged_root, *documents(deployment)]
    } == {tuesday}


def test_incremental_update_writes_only_header_and_changed_segments(
    deployment, spark, monkeypatch
):
    def run_and_diff_files(plan, *jobs):
        paths_before = set(deployment.warehouse.snapshot().paths("feed"))
        deployment.run(plan, EXAMPLE, make_df(spark, "jobs", jobs))
        paths_after = set(deployment.warehouse.snapshot().paths("feed"))
        entry_counts = sorted(
            local_path(path).read_text().count("<job>")
            for path in paths_after - paths_before
        )
        return entry_counts, len(paths_before - paths_after)

    monkeypatch.setattr(feed_files, "SEGMENT_ENTRIES", 100)
    job_ids = [f"R&D {i}" for i in range(1_000)]
    deployment.deliver(**live(*map(job, job_ids))).run(feed.rebuild_feed, EXAMPLE)
    assert run_and_diff_files(feed.append_to_feed, job("new"), job(job_ids[0])) == (
        [0, 1],
        1,
    )
    assert run_and_diff_files(feed.refresh_feed, job(job_ids[5])) == ([0, 1, 99], 2)
    assert run_and_diff_files(feed.refresh_feed, job(job_ids[5]), job("new")) == (
        [0, 1],
        3,
    )
    assert run_and_diff_files(feed.refresh_feed, job(job_ids[6])) == ([0, 1, 98], 2)

    with measured(spark) as metrics:
        merged_path = local_path(deployment.run(feed.deliver_as_one_document))
    assert metrics["stages"] == 0
    assert listed([ElementTree.parse(merged_path).getroot()]) == sorted(job_ids)


def test_site_document_syncs_with_published_feeds_only(deployment, spark, monkeypatch):
    site_feed_path = deployment.with_site()

    def get_served_job_ids():
        return listed([ElementTree.parse(site_feed_path).getroot()])

    def interrupt(*args):
        raise InterruptedError

    deployment.deliver(**live(job("a"))).run(feed.rebuild_feed, EXAMPLE)
    deployment.run(feed.append_to_feed, EXAMPLE, make_df(spark, "jobs", [job("b")]))
    assert get_served_job_ids() == ["a", "b"]
    with pytest.raises(InterruptedError), deployment.warehouse.draft("night") as draft:
        draft.run(feed.rebuild_feed, EXAMPLE)
        interrupt()
    assert get_served_job_ids() == ["a", "b"]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "rename_over", interrupt)
        deployment.run(feed.rebuild_feed, EXAMPLE)
    deployment.run(lambda tx: None)
    assert get_served_job_ids() == ["a"]
