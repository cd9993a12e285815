"""Small-file compaction preserves rows and leaves full files untouched. All applicants are synthetic."""

from collections import Counter
from xml.etree import ElementTree

import pytest

from hireloom.operators import key_table
from hireloom.operators.intake import application_key
from hireloom.plans import application_keys, feed
from hireloom.plans.maintenance import merge_small_files
from hireloom.queries.common import EXAMPLE
from hireloom.sources import feed_files, layouts
from hireloom.sources.layouts import TableLayout
from tests.support import applicant, make_df, job, local_path, posting, rows


def get_table_files(deployment, table):
    return set(deployment.warehouse.read(table).inputFiles())


def test_merge_rewrites_only_small_files_and_is_idempotent(
    deployment, spark, monkeypatch
):
    monkeypatch.setitem(layouts.LAYOUTS, "jobs", TableLayout("job_id", file_rows=20))
    empty_files = get_table_files(deployment, "jobs")
    full_files = (
        get_table_files(
            deployment.deliver(jobs=[job(f"J{n}") for n in range(10)]), "jobs"
        )
        - empty_files
    )
    deployment.deliver(jobs=[job("delivered")])
    for batch in ([job("J1"), job("added")], []):
        deployment.run(
            lambda tx, jobs_df: tx.append("jobs", jobs_df),
            make_df(spark, "jobs", batch),
        )
    rows_before = deployment.rows("jobs")
    small_files = get_table_files(deployment, "jobs") - full_files

    assert rows(deployment.run(merge_small_files, "jobs")) == [
        ("jobs", len(small_files))
    ]
    assert full_files < get_table_files(deployment, "jobs")
    assert len(get_table_files(deployment, "jobs")) == 2
    assert deployment.rows("jobs") == rows_before
    assert rows(deployment.run(merge_small_files, "jobs")) == [("jobs", 0)]


def test_keys_are_merged_and_deduplicated_per_bucket(deployment, spark, monkeypatch):
    monkeypatch.setattr(key_table, "MIN_BUCKETS", 4)
    applicants = [
        applicant(str(n), "J1", email=f"{n % 41}@mail.example") for n in range(42)
    ]
    for batch in (applicants[:40], applicants[40:]):
        deployment.deliver(applicants=batch).run(application_keys.catch_up)
    files_before = get_table_files(deployment, application_keys.TABLE)

    deployment.run(merge_small_files, application_keys.TABLE)
    files_after = get_table_files(deployment, application_keys.TABLE)
    assert (
        list(Counter(local_path(path).parent.name for path in files_after).values())
        == [1] * 4
    )
    assert len(files_before & files_after) >= 2
    lookup_keys_df = make_df(spark, "applicants", applicants).select(application_key())
    assert deployment.run(application_keys.stored).among(lookup_keys_df).count() == 41


def test_merged_segments_preserve_entries_and_can_be_updated(
    deployment, spark, monkeypatch
):
    def get_segment_paths():
        return deployment.warehouse.snapshot().paths("feed")

    def read_feed_lines():
        document_path = local_path(deployment.run(feed.deliver_as_one_document))
        return sorted(document_path.read_text().splitlines())

    monkeypatch.setattr(feed_files, "SEGMENT_ENTRIES", 8)
    job_ids = [f"R&D {n}" for n in range(8)]
    deployment.deliver(
        jobs=map(job, job_ids), postings=[posting(job_id, job_id) for job_id in job_ids]
    )
    feed_path = deployment.with_site()
    deployment.run(feed.rebuild_feed, EXAMPLE)
    for job_id in ("a", "b"):
        deployment.run(
            feed.append_to_feed, EXAMPLE, make_df(spark, "jobs", [job(job_id)])
        )
    (header, full_segment, *_), lines_before, mtime_before = (
        get_segment_paths(),
        read_feed_lines(),
        feed_path.stat().st_mtime_ns,
    )

    assert ("feed", 2) in rows(deployment.run(merge_small_files))
    assert get_segment_paths()[:-1] == [header, full_segment]
    assert (read_feed_lines(), feed_path.stat().st_mtime_ns) == (
        lines_before,
        mtime_before,
    )
    assert deployment.run(feed.merge_segments) == 0

    deployment.run(feed.refresh_feed, EXAMPLE, make_df(spark, "jobs", [job("a")]))
    reference_elements = ElementTree.parse(feed_path).iter("referencenumber")
    assert sorted(element.text for element in reference_elements) == [*job_ids, "b"]


def test_merge_rejects_table_without_key(deployment):
    with pytest.raises(ValueError, match="compact it instead"):
        deployment.run(merge_small_files, "lookups")
