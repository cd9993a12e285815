"""Small synthetic tables with frequent collisions and edge cases.

Values are sampled from small pools, so timestamp ties, duplicate keys, nulls and rows on date range
boundaries are common. Some bodies and signatures are deliberately corrupted.
"""

import random
from datetime import date
from decimal import Decimal

from hireloom.sources.schemas import SAVED_JOB_FIELDS
from tests.support import at, event, response

TIMES = [
    at(text)
    for text in (
        "2023-11-01",
        "2023-12-01 23:59:59.999999",
        "2023-12-02",
        "2023-12-31 23:59:59.999999",
        "2024-01-01",
        "2024-01-15 12:30",
        "2024-01-24",
        "2024-01-30",
        "2024-01-31",
        "2024-01-31 23:59:59.999999",
        "2024-02-01",
    )
]
DAYS = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 1, 20), date(2024, 2, 5)]
TEXTS = [
    "",
    " ",
    "Unknown",
    "unknown",
    "Zed",
    "é",
    "～",
    "😀",
    ' <a>,"b"\\\r\n]]>\x00&',
]
JOBS = [f"J{i}" for i in range(40)]
CAMPAIGNS = [f"C{i}" for i in range(40)]
JOB_FOREIGN_KEYS = [*JOBS[:25], *JOBS[:3] * 8, "deleted", ""]
BOARD_IDS = [None, "", " ", "B1", "B2", "J1", "7"]
EMAILS = [
    None,
    "",
    " ",
    "É@x",
    " é@x ",
    "\té@x",
    *(f"{name}@x" for name in "abcdefghijklmnopABC"),
]
URLS = ["", "a", "b", "A", "never fetched"]
AMOUNTS = [None, *map(Decimal, ("0", "-1.5", "0.000000001", "100", "50000.10"))]
JOB_STATUSES = [None, "", "Open", "Open", "Closed", "On Hold"]
CAMPAIGN_STATUSES = ["Planning", "Active", "Completed", "active"]
OPERATIONS = [None, "Update Job Status", "Remove from Board", *["Post to Board"] * 3]
POSTING_STATUSES = [
    "Posted",
    "Active",
    "Error",
    "Failed",
    "Draft",
    "Pending",
    "Removed",
    "",
]


def generate_edge_case_tables(seed):
    """Generate records for every input table except the feeds, keyed by table name."""
    rng = random.Random(seed)

    def sample(**pools):
        return {name: rng.choice(pool) for name, pool in pools.items()}

    def sample_texts(*names):
        return sample(**dict.fromkeys(names, [None, *TEXTS]))

    def sample_list(make_item, max_size):
        return rng.choice(
            [None, *[[make_item() for _ in range(rng.randint(0, max_size))]] * 4]
        )

    def add_duplicates(records):
        return records + rng.choices(records, k=len(records) // 3)

    def make_job_fields():
        string_fields = (
            name for name, dtype in SAVED_JOB_FIELDS.items() if dtype == "string"
        )
        return sample_texts(*string_fields) | sample(
            company=[None, "", "Unknown", "Quorvane Freight", "Quorvane Freight"],
            currency=[None, "", "EUR", "CHF", "Website"],
            lower_range=AMOUNTS,
            upper_range=AMOUNTS,
            post_to_board=[True, True, False],
            creation=TIMES,
        )

    def make_answer():
        answer = sample_texts("question") | sample(answer=[None, 3, True, " É", "é"])
        return answer if rng.random() < 0.85 else None

    def make_application(event_id):
        fields = sample_texts("candidate_name", "applicant_name") | sample(
            job_id=[*BOARD_IDS, 7, "never posted"],
            external_id=JOB_FOREIGN_KEYS,
            job_reference=JOB_FOREIGN_KEYS,
            candidate_email=[*EMAILS, f"{event_id}@x"],
            candidate_phone=[None, 5550100, False],
            application_date=[None, "", "2024-02-30", "2024-01-05T10:00", 20240105],
            resume_url=URLS,
            screening_answers=[
                "[]",
                {"question": "?"},
                *[sample_list(make_answer, 3)] * 4,
            ],
        )
        payload = {key: value for key, value in fields.items() if rng.random() < 0.85}
        record = event(
            event_id, rng.choice([None, b"", b"[]", b"{}", b'{"\xc3', *[payload] * 15])
        )
        return record | sample(
            received_at=TIMES,
            endpoint=["webhook", "webhook", "webhook", "import", "Webhook"],
            signature=[None, "", *[record["signature"]] * 12],
        )

    def make_api_response(response_id):
        errors = rng.choice(
            [None, None, "broken", sample_list(lambda: sample_texts("message"), 2)]
        )
        record = response(response_id, rng.choice(JOBS), rng.choice(BOARD_IDS), errors)
        return record | sample(
            received_at=TIMES[:3],
            status_code=[None, 201, 200, 200, 200],
            body=[None, "{", "[]", *[record["body"]] * 9],
        )

    def make_change(change_id):
        if rng.random() < 0.4:
            fields = sample(record_id=CAMPAIGNS[:15], status=[None, *CAMPAIGN_STATUSES])
            fields["record_type"] = "campaign"
        else:
            fields = sample(record_id=[*JOBS, "new"], status=JOB_STATUSES)
            fields |= {
                "record_type": "job",
                "job": rng.choice([None, {}, *[make_job_fields()] * 6]),
            }
        origins = [None, "user", "import", "patch"]
        return (
            {"change_id": change_id} | fields | sample(changed_at=TIMES, origin=origins)
        )

    def make_role():
        return sample(
            role_name=[None, "HR User", "HR Manager", "hr user"],
            parenttype=[None, "User"],
        )

    variant_columns = [
        f"variant_{arm}_{field}" for arm in "ab" for field in ("title", "description")
    ]
    return {
        "jobs": [
            {"job_id": job_id}
            | make_job_fields()
            | sample(
                job_title=TEXTS,
                status=JOB_STATUSES,
                modified=TIMES,
                board_job_id=BOARD_IDS,
            )
            | sample(campaign_id=[None] * 20 + CAMPAIGNS)
            for job_id in JOBS
        ],
        "applicants": [
            {"applicant_id": f"A{i}"}
            | sample_texts("applicant_name", "phone", "notes", "resume_attachment")
            | sample(
                job_id=[None, *JOB_FOREIGN_KEYS],
                email=[*EMAILS, f"{i}@y"],
                creation=TIMES,
            )
            | sample(
                status=[None, "Open", "Rejected", "Accepted"],
                application_date=[None, *DAYS],
            )
            | sample(source=[None, "Website", *["JobBoard"] * 6, *TEXTS])
            for i in range(400)
        ],
        "postings": [
            {"posting_id": f"P{i}"}
            | sample_texts("company")
            | sample(
                job_id=JOB_FOREIGN_KEYS, board_job_id=BOARD_IDS, status=POSTING_STATUSES
            )
            | sample(
                creation=TIMES,
                posted_date=[None, *TIMES],
                last_sync_date=[None, *TIMES],
            )
            | sample(
                integration_method=[None, "Unknown", "API"],
                xml_feed_included=[True, False],
            )
            | sample(
                error_message=[
                    None,
                    "HTTP 500: 12",
                    "HTTP 5000:",
                    "in 30 s",
                    "٣ 4",
                    TEXTS[-1],
                ]
            )
            for i in range(90)
        ],
        "campaigns": [
            {"campaign_id": campaign_id, "test_name": campaign_id}
            | sample(**dict.fromkeys(variant_columns, [None, *TEXTS[:3]]))
            | sample(
                status=CAMPAIGN_STATUSES,
                test_variable=["Job Title", "Job Description", ""],
            )
            | sample(
                start_date=DAYS[:3],
                end_date=DAYS[1:],
                traffic_split=[0, 9, 10, 50, 50, 90],
            )
            | sample(
                base_job_id=JOB_FOREIGN_KEYS,
                variant_a_job=JOB_FOREIGN_KEYS,
                variant_b_job=[None, *JOB_FOREIGN_KEYS],
            )
            | sample(
                variant_a_views=[None, -1, 0, 70], variant_b_views=[None, 0, 30, 900]
            )
            for campaign_id in CAMPAIGNS
        ],
        "application_events": add_duplicates([make_application(i) for i in range(300)]),
        "resumes": [
            {"fetch_id": i}
            | sample(
                resume_url=URLS[:-1], fetched_at=TIMES, status_code=[None, 404, 200]
            )
            | sample(
                content_type=[None, "doc", "DOC", "pdf doc"],
                content=[None, b"", b"\xff\x00"],
            )
            for i in range(30)
        ],
        "api_responses": add_duplicates([make_api_response(i) for i in range(120)]),
        "record_changes": add_duplicates([make_change(i) for i in range(400)]),
        "bulk_requests": [
            {
                "request_id": i,
                "job_ids": sample_list(lambda: rng.choice([None, "new", *JOBS]), 6),
            }
            | sample(
                requested_at=TIMES[:3], operation=OPERATIONS, new_status=JOB_STATUSES
            )
            | sample(
                board_action=[
                    None,
                    "Enable Posting",
                    "Disable Posting",
                    "Remove from Feed",
                ]
            )
            for i in range(100)
        ],
        "staff_users": [
            {
                "user_id": f"U{i}",
                "email": rng.choice(EMAILS),
                "user_roles": sample_list(make_role, 3),
            }
            for i in range(30)
        ],
        "lookups": [
            {"lookup_name": "EUR", "kind": "currency", "symbol": "€"},
            {"lookup_name": "CHF", "kind": "currency"},
            {"lookup_name": "Website", "kind": "source", "symbol": "w"},
        ],
    }
