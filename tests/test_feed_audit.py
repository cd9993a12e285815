"""Tests for feed audits, checked against pure-Python DOM reference implementations."""

from collections import Counter, defaultdict
from itertools import pairwise
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from hireloom.plans import feed
from hireloom.queries import feeds as queries
from hireloom.queries.common import EXAMPLE
from tests.support import assert_same_rows, at, job, local_path, posting, records, rows

HEADER_TAGS = ["publisher", "publisherurl", "lastBuildDate"]
REQUIRED_JOB_TAGS = [
    "title",
    "date",
    "referencenumber",
    "url",
    "company",
    "city",
    "description",
]
WHITESPACE = " \t\r\n"


def entries(*job_ids):
    return "".join(
        f"<job><referencenumber>{job_id}</referencenumber></job>" for job_id in job_ids
    )


def empty_elements(tags):
    return "".join(f"<{tag}/>" for tag in tags)


# All documents are synthetic, and the malformed ones are intentionally corrupted.
DIRTY_FEED = f"<source>{entries('live', ' live\n', 'expired', '')}<job/></source>"
WELL_FORMED_FEEDS = [
    f"<source>{empty_elements(HEADER_TAGS)}<job>{empty_elements(REQUIRED_JOB_TAGS)}</job></source>",
    f"<source>{empty_elements(HEADER_TAGS)}</source>",
    *(
        f'<?xml version="1.0" encoding="{name}"?><source/>'
        for name in ("UTF-16", "Shift_JIS", "x")
    ),
    '\ufeff<!DOCTYPE source [<!ENTITY us "We">]><source><publisher>&us;</publisher></source>',
    DIRTY_FEED,
    f"<vacancies><!-- <job/> -->{entries('live', 'x')}<more>{entries('deep')}</more></vacancies>",
    '<?xml version="1.0" encoding="ISO-8859-1"?><source><publisher a="1"> é </publisher><Job/>'
    "<job><title>&lt;![CDATA[ wrapped ]]&gt;</title><title>second</title><url> </url>"
    "<city><![CDATA[<b>]]> &amp; co</city><company> &lt;![CDATA[padded]]&gt;</company>"
    "<description>Mixed <b>content</b>.</description></job></source>",
    f"<source>{entries('expired', 'expired', 'stranger', 'live')}</source>",
]
MALFORMED_FEEDS = [
    None,
    "",
    "Service unavailable",
    f"<source>{entries('cut')}<job>",
    "<source/><source/>",
    "<source/> trailing",
    "<source>R&D</source>",
    "<source>&nbsp;</source>",
    "<source>\x0b</source>",
]


def make_feed_fetch(feed_id, body, status_code=200, url="first"):
    required_fields = {
        "feed_id": feed_id,
        "feed_url": url,
        "fetched_at": at("2024-01-10"),
    }
    return required_fields | {"status_code": status_code, "body": body}


@pytest.fixture
def with_feeds(deployment):
    return deployment.deliver(
        feeds=[
            *(
                make_feed_fetch(feed_id, body)
                for feed_id, body in enumerate(WELL_FORMED_FEEDS + MALFORMED_FEEDS)
            ),
            make_feed_fetch(50, WELL_FORMED_FEEDS[0], status_code=503),
            make_feed_fetch(51, WELL_FORMED_FEEDS[0], status_code=None),
            make_feed_fetch(52, DIRTY_FEED, url="second"),
        ],
        postings=[
            posting("P1", "live", "Error"),
            posting("P2", "live", "Active"),
            posting("P3", "expired", "Expired"),
            posting("P4", "unlisted"),
            posting("P5", "gone", "Removed"),
        ],
    )


@pytest.fixture(params=["built", "sf0.01", "odd"])
def data(request, example_data):
    if request.param == "built":
        return request.getfixturevalue("with_feeds").source
    return example_data(request.param)


def parse_fetches(data_dir):
    """Yield (fetch, root element) in time order; the root is None if fetching or parsing failed."""
    fetches = records(f"{data_dir}/feeds.parquet")
    for row in sorted(fetches, key=lambda row: (row["fetched_at"], row["feed_id"])):
        try:
            root = minidom.parseString(row["body"] or "").documentElement
        except ExpatError:
            root = None
        yield row, root if row["status_code"] == 200 else None


def find_children(node, tag):
    return [child for child in node.childNodes if child.nodeName == tag]


def text_of(node):
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(text_of, node.childNodes))


def field(node, tag):
    return "".join(map(text_of, find_children(node, tag)[:1]))


def get_fetch_histories(data_dir):
    """Map each URL to its successful, well-formed fetches as (feed ID, job IDs) in time order."""
    histories = defaultdict(list)
    for row, root in parse_fetches(data_dir):
        if root is not None:
            job_ids = (
                field(entry, "referencenumber").strip(WHITESPACE)
                for entry in find_children(root, "job")
            )
            histories[row["feed_url"]].append(
                (row["feed_id"], list(filter(None, job_ids)))
            )
    return histories


def test_validate_feeds_matches_reference(spark, data):
    expected = []
    for row, root in parse_fetches(data):
        size_bytes = len((row["body"] or "").encode())
        if root is None:
            state = "malformed" if row["status_code"] == 200 else "unreachable"
            expected.append((row["feed_id"], state, size_bytes, 0, 0, 0, "", False))
            continue
        jobs = find_children(root, "job")
        failed_checks = ["root"] * (root.nodeName != "source")
        failed_checks += [
            tag for tag in HEADER_TAGS if not find_children(root, tag)
        ] + ["jobs"] * (not jobs)
        failed_checks += [
            tag
            for tag in REQUIRED_JOB_TAGS
            if not all(find_children(entry, tag) for entry in jobs)
        ]
        total_checks = 12 if jobs else 5
        summary = (
            total_checks - len(failed_checks),
            total_checks,
            ",".join(failed_checks),
            not failed_checks,
        )
        expected.append((row["feed_id"], "parsed", size_bytes, len(jobs), *summary))
    assert_same_rows(rows(queries.validate_feeds(spark, data)), expected)


def test_read_feed_matches_reference(spark, data):
    def normalize_text(text):
        if text.startswith("<![CDATA[") and text.endswith("]]>"):
            text = text[9:-3]
        return text.strip(WHITESPACE) or None

    result_df = queries.read_feed(spark, data)
    expected = [
        (row["feed_id"], position, normalize_text(field(root, "publisher")))
        + tuple(normalize_text(field(entry, tag)) for tag in result_df.columns[3:])
        for row, root in parse_fetches(data)
        if root is not None
        for position, entry in enumerate(find_children(root, "job"), start=1)
    ]
    assert_same_rows(rows(result_df), expected)


def test_reconcile_feeds_matches_reference(spark, data):
    latest_job_ids = [fetches[-1][1] for fetches in get_fetch_histories(data).values()]
    listing_counts = Counter(job_id for job_ids in latest_job_ids for job_id in job_ids)
    feed_counts = Counter(
        job_id for job_ids in latest_job_ids for job_id in set(job_ids)
    )
    postings = records(f"{data}/postings.parquet")
    live_ids = {
        row["job_id"] for row in postings if row["status"] in ("Posted", "Active")
    }
    posted_ids = {row["job_id"] for row in postings}

    def get_verdict(job_id):
        if job_id in live_ids:
            return "ok" if listing_counts[job_id] else "missing"
        return "stale" if job_id in posted_ids else "unknown"

    expected = [
        (key, get_verdict(key), listing_counts[key], feed_counts[key])
        for key in live_ids | set(listing_counts)
    ]
    assert_same_rows(rows(queries.reconcile_feeds(spark, data)), expected)


def test_reconcile_feeds_uses_latest_usable_fetch_per_url(with_feeds):
    assert rows(with_feeds.query(queries.reconcile_feeds)) == [
        ("expired", "stale", 3, 2),
        ("live", "ok", 3, 2),
        ("stranger", "unknown", 1, 1),
        ("unlisted", "missing", 0, 0),
    ]


def test_outdated_feed_entries_detects_content_changes_and_ignores_whitespace(
    deployment,
):
    def make_feed_xml(*titles):
        shared_xml = (
            "<description>&lt;![CDATA[Two\nlines]]&gt;</description><city>Norby</city>"
        )
        job_elements = (
            f"<job><referencenumber>{job_id}</referencenumber><title>{title}</title>{shared_xml}</job>"
            for job_id, title in zip(("same", "edited", "deleted"), titles)
        )
        return f"<source>{''.join(job_elements)}</source>"

    job_fields = {
        "job_title": "Cook",
        "description": "Two\r\n\r\nlines\x0b",
        "country": "Norland",
    }
    deployment.deliver(
        jobs=[
            job("same", city="Norby", **job_fields),
            job("edited", city="Sudby", **job_fields),
        ],
        feeds=[
            make_feed_fetch(1, make_feed_xml("Earlier", "Earlier", "Earlier")),
            make_feed_fetch(2, make_feed_xml(" Cook ", "Chef", "Chef")),
            make_feed_fetch(
                3, make_feed_xml("Later", "Later", "Later"), status_code=503
            ),
        ],
    )
    outdated_df = deployment.query(queries.outdated_feed_entries)
    assert rows(outdated_df) == [("first", 2, 2, "edited", "title,city")]


def test_rebuilt_feed_passes_all_audits(deployment, example_data):
    data_dir = example_data("sf0.01")
    input_tables = {
        name: records(f"{data_dir}/{name}.parquet") for name in ("jobs", "postings")
    }
    entry_count = deployment.deliver(**input_tables).run(feed.rebuild_feed, EXAMPLE)
    body = local_path(deployment.run(feed.deliver_as_one_document)).read_text(
        encoding="utf-8"
    )
    deployment.deliver(feeds=[make_feed_fetch(1, body)])

    validation_df = deployment.query(queries.validate_feeds)
    assert rows(validation_df, "success", "jobs_count") == [(True, entry_count)]
    assert (
        deployment.query(queries.reconcile_feeds).filter("verdict = 'ok'").count()
        == entry_count
    )
    assert deployment.query(queries.outdated_feed_entries).isEmpty()


def test_external_entity_cannot_read_local_file(deployment):
    private_file = deployment.folder / "private.txt"
    private_file.write_text("not for feeds")
    doctype = f'<!DOCTYPE source [<!ENTITY leak SYSTEM "{private_file.as_uri()}">]>'
    deployment.deliver(
        feeds=[make_feed_fetch(1, f"{doctype}<source>{entries('&leak;')}</source>")]
    )
    assert rows(deployment.query(queries.validate_feeds), "state") == [("malformed",)]
    assert deployment.query(queries.read_feed).isEmpty()


def test_feed_changes_matches_reference(spark, data):
    expected = [
        (
            feed_id,
            job_id,
            url,
            previous_feed_id,
            "added" if job_id in current_job_ids else "removed",
        )
        for url, fetches in get_fetch_histories(data).items()
        for (previous_feed_id, previous_job_ids), (
            feed_id,
            current_job_ids,
        ) in pairwise(fetches)
        for job_id in set(previous_job_ids) ^ set(current_job_ids)
    ]
    assert_same_rows(rows(queries.feed_changes(spark, data)), expected)


def test_stores_all_check_results_and_quarantines_malformed_feeds(with_feeds):
    validation_df = with_feeds.run(feed.validate_fetched_feeds)
    checks = with_feeds.rows("feed_checks")
    assert len(checks) == sum(total for (total,) in rows(validation_df, "checks_total"))
    header_only_checks = {
        check: passed for feed_id, check, passed in checks if feed_id == 1
    }
    assert header_only_checks == dict.fromkeys(["root", *HEADER_TAGS], True) | {
        "jobs": False
    }

    with_feeds.run(feed.read_fetched_feeds)
    assert {body for (body,) in with_feeds.rows("feed_quarantine", "body")} == set(
        MALFORMED_FEEDS
    )
