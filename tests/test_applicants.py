"""Tests for applicant storage, deduplication and identity resolution. All data is synthetic."""

import random
import re
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest

from hireloom.operators import candidates
from hireloom.plans import applicants as plans
from hireloom.plans import intake
from hireloom.queries import applicants as queries
from hireloom.queries.common import EXAMPLE
from hireloom.session import configured
from hireloom.sources.tables import Between, SchemaError, scan
from tests.support import (
    applicant,
    make_arrow_table,
    at,
    collect_by_key,
    event,
    job,
    measured,
    local_path,
    records,
    rows,
)


def test_reloading_a_day_overwrites_only_its_partition(deployment):
    times = {"a": "2024-01-01 23:59:59.999999", "b": "2024-01-02", "c": "2024-01-03"}
    input_rows = [
        applicant(name, creation=at(time), notes="") for name, time in times.items()
    ]
    deployment.deliver(applicants=input_rows).run(plans.store_by_day)
    stored_df = deployment.warehouse.read("applicants_by_day")
    assert rows(stored_df.drop("creation_date")) == deployment.rows("applicants")

    reload_path = deployment.folder / "again.parquet"
    pq.write_table(
        make_arrow_table("applicants", [applicant("z", creation=at("2024-01-02"))]),
        reload_path,
    )
    deployment.run(plans.store_by_day, str(reload_path))
    stored_df = deployment.warehouse.read("applicants_by_day")
    assert rows(stored_df, "applicant_id") == [("a",), ("c",), ("z",)]

    # Corrupt the last partition so the read succeeds only if partition pruning skips it.
    partitions = deployment.warehouse.snapshot().paths("applicants_by_day")
    assert [local_path(p).name for p in partitions] == [
        f"creation_date=2024-01-0{n}" for n in "123"
    ]
    for path in local_path(partitions[-1]).glob("*.parquet"):
        path.write_bytes(b"ruined")
    date_filter = {"creation_date": Between(date(2024, 1, 1), date(2024, 1, 2))}
    assert rows(scan(stored_df, ["applicant_id"], date_filter)) == [("a",), ("z",)]


def test_rejects_files_with_a_missing_column(deployment):
    deployment.deliver(
        applicants=make_arrow_table("applicants", [applicant("a")]).drop_columns(
            "notes"
        )
    )
    with pytest.raises(SchemaError):
        deployment.run(plans.store_by_day)
    assert not deployment.warehouse.snapshot().has("applicants_by_day")


def test_duplicates_move_to_the_archive(deployment):
    deployment.deliver(
        applicants=[
            applicant("a", "J1", email="Bo@mail.example"),
            applicant("b", "J1", email=" bo@mail.example", creation=at("2023-01-01")),
            applicant(
                "c",
                "J1",
                email="BO@MAIL.EXAMPLE",
                creation=at("2023-01-01"),
                notes="Hi",
            ),
            applicant("d", "J2", email="bo@mail.example"),
            *(applicant(name, None, email="bo@mail.example") for name in "ef"),
            *(applicant(name, "J1", email=" ") for name in "gh"),
        ]
    )
    result_df = deployment.run(plans.remove_duplicates)
    assert collect_by_key(
        result_df, "applicant_id", "kept_applicant_id", "group_size"
    ) == {
        **dict.fromkeys("abc", ("b", 3)),
        **{name: (name, 1) for name in "defgh"},
    }
    assert deployment.run(plans.remove_duplicates).filter("is_duplicate").isEmpty()
    assert deployment.rows("applicants", "applicant_id") == [
        (name,) for name in "bdefgh"
    ]
    assert deployment.rows(
        "applicant_archive", "applicant_id", "kept_applicant_id", "notes"
    ) == [
        ("a", "b", None),
        ("c", "b", "Hi"),
    ]


def test_store_by_day_reads_the_current_table(deployment):
    deployment.deliver(
        jobs=[job("J1")], application_events=[event(1, {"external_id": "J1"})]
    )
    deployment.run(intake.take_in_applications, EXAMPLE)
    deployment.run(plans.store_by_day)
    assert deployment.rows("applicants_by_day", "job_id", "creation_date") == [
        ("J1", date(2024, 1, 15))
    ]


def brute_force_persons(applicants):
    """Map each applicant ID to (person ID, component size) by traversing shared contact keys."""
    keys_by_id = {}
    paired_keys = defaultdict(set)
    ids_by_key = defaultdict(list)
    for row in applicants:
        email = ("email", (row["email"] or "").strip(" ").lower())
        phone = ("phone", re.sub("[^0-9]", "", row["phone"] or ""))
        keys_by_id[row["applicant_id"]] = row_keys = [email] * bool(email[1]) + [
            phone
        ] * (len(phone[1]) >= 7)
        for key in row_keys:
            ids_by_key[key].append(row["applicant_id"])
            paired_keys[key].update(set(row_keys) - {key})

    persons = {}
    for start_id in keys_by_id:
        if start_id in persons:
            continue
        component, frontier = {start_id}, [start_id]
        while frontier:
            for key in keys_by_id[frontier.pop()]:
                neighbors = (
                    set(ids_by_key.pop(key, [])) - component
                    if len(paired_keys[key]) <= 20
                    else set()
                )
                component |= neighbors
                frontier.extend(neighbors)
        persons |= dict.fromkeys(component, (min(component), len(component)))
    return persons


@pytest.mark.parametrize("data", ["built", "sf0.01", "odd"])
def test_identity_resolution_matches_brute_force(deployment, example_data, data):
    chain = [
        (f"step{n // 2}@mail.example", f"555-01{(n + 1) // 2:03}") for n in range(200)
    ]
    email_over_limit = [("agency@mail.example", f"(555) 02{n:03}") for n in range(21)]
    phone_at_limit = [(f"user{n}@mail.example", "555 030 0000") for n in range(20)]
    phone_over_limit = [(f"guest{n}@mail.example", "555 040 0000") for n in range(21)]
    edge_cases = [(None, None), ("", "123456"), (" ", "12-34-56")]
    edge_cases += [(None, "55502000"), (None, "5550300000")]
    edge_cases += [
        (" STEP0@mail.example", None),
        *[("agency@mail.example", "5550400000")] * 2,
    ]
    contacts = chain + email_over_limit + phone_at_limit + phone_over_limit + edge_cases
    random.Random(6).shuffle(contacts)
    deployment.deliver(
        applicants=[
            applicant(f"A{n}", email=e, phone=p) for n, (e, p) in enumerate(contacts)
        ]
    )
    data_dir = deployment.source if data == "built" else example_data(data)
    result_df = queries.candidate_identities(deployment.spark, data_dir)
    expected = brute_force_persons(records(f"{data_dir}/applicants.parquet"))
    assert (
        collect_by_key(result_df, "applicant_id", "person_id", "applications")
        == expected
    )


def test_attribution_credits_sources_up_to_the_first_acceptance(deployment):
    touchpoints = [
        ("Web", "Rejected"),
        ("Web", None),
        (None, "Open"),
        ("Fair", "Accepted"),
    ]
    touchpoints += [("Radio", "Accepted")]
    deployment.deliver(
        applicants=[
            applicant(f"A{n}", email="bo@mail.example", source=source, status=status)
            for n, (source, status) in enumerate(touchpoints)
        ]
        + [applicant("B", email="cy@mail.example", source="Fair")]
        + [applicant("C", email="", source="Nowhere", status="Accepted")]
    )
    assert rows(deployment.query(queries.source_attribution)) == [
        ("Fair", 1, 0, 1, 0.25),
        ("Radio", 0, 0, 0, 0.0),
        ("Unknown", 0, 0, 0, 0.25),
        ("Web", 1, 1, 0, 0.5),
    ]


@pytest.mark.parametrize("busiest", [0, 1, 10])
def test_attribution_edge_cases_are_unaffected_by_skew_handling(
    deployment, monkeypatch, busiest
):
    monkeypatch.setattr(candidates, "BUSIEST_CANDIDATES", busiest)
    first_touch = applicant("A1", email="bo@mail.example", source="Web")
    accepted = applicant("A2", email=" BO@mail.example", source="", status="Accepted")
    deployment.deliver(
        applicants=[
            first_touch,
            first_touch,
            accepted,
            accepted | {"status": None},
            applicant("A3", email="bo@mail.example", source="Radio", status="Accepted"),
            applicant(None, email="cy@mail.example", creation=None),
            applicant("B", email="cy@mail.example", source="Web", status="Accepted"),
            *[applicant("C", email="di@mail.example", source="Fair")] * 2,
            applicant("D", email=None, source="Nowhere", status="Accepted"),
            applicant("E", email="  ", source="Nowhere", status="Accepted"),
        ]
    )
    assert collect_by_key(
        deployment.query(queries.source_attribution),
        "source",
        *("candidates", "first_touch", "last_touch", "linear_credit"),
    ) == {
        "": (0, 0, 2, 0.5),
        "Fair": (2, 0, 0, 0.0),
        "Radio": (0, 0, 0, 0.0),
        "Unknown": (1, 1, 0, 0.5),
        "Web": (2, 2, 1, 1.0),
    }


def test_attribution_shuffles_each_application_and_candidate_hash_once(
    deployment, spark
):
    num_rows = 20_000
    deployment.deliver(
        applicants=[
            applicant(f"A{n}", email=f"{n}@mail.example") for n in range(num_rows)
        ]
    )
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with configured(spark, no_broadcast_conf), measured(spark) as metrics:
        assert rows(deployment.query(queries.source_attribution)) == [
            ("Unknown", num_rows, 0, 0, 0.0)
        ]
    assert metrics["shuffled"] < 2.5 * num_rows


def test_related_jobs_excludes_shared_inboxes(deployment):
    job_ids = [f"J{n:02}" for n in range(51)]
    jobs_by_candidate = {
        "inbox": job_ids,
        "eager": [*job_ids[:50], "deleted"],
        "pair": ["J00", "J01", "J01"],
        "single": ["J01"],
    }
    deployment.deliver(
        jobs=[job(job_id) for job_id in job_ids],
        applicants=[
            applicant(f"{name}{n}", job_id, email=f"{name}@mail.example")
            for name, applied_job_ids in jobs_by_candidate.items()
            for n, job_id in enumerate(applied_job_ids)
        ],
    )
    assert rows(deployment.query(queries.related_jobs)) == [
        ("J00", 1, "J01", 2, 2 / 3),
        ("J01", 1, "J00", 2, 2 / 3),
    ]
