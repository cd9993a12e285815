"""DuckDB reference SQL for the exact (non-approximate) applicant queries."""

from hireloom.operators.applicant_care import PII_COLUMNS
from hireloom.queries.common import EXAMPLE
from hireloom.queries.common_sql import (
    EMAIL_KEY,
    EVENTS,
    day_of,
    hmac,
    in_report_range,
    week_of,
)

STORE_AND_SCAN_APPLICANTS = f"""
    SELECT applicant_id, job_id, email, source, notes, application_date, creation,
        {day_of("creation")} AS creation_date
    FROM applicants
    WHERE {in_report_range("creation")} AND status = 'Open'
        AND source IN ('JobBoard', 'Website', 'Referral')
"""

DEDUPE_STORED_APPLICANTS = f"""
    SELECT applicant_id, first_value(applicant_id) OVER repeats AS kept_applicant_id,
        row_number() OVER repeats > 1 AS is_duplicate, count(*) OVER repeats AS group_size
    FROM (SELECT *, {EMAIL_KEY} AS email_key FROM applicants)
    WINDOW repeats AS (
        PARTITION BY job_id, email_key, if(job_id IS NULL OR email_key IS NULL, applicant_id, NULL)
        ORDER BY creation, applicant_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

EXPIRE_APPLICANT_DATA = f"""
    SELECT applicant_id, expired,
        {", ".join(f"if(expired, NULL, {name}) AS {name}" for name in PII_COLUMNS)},
        job_id, source, status, creation
    FROM (
        SELECT *, max(creation) OVER (
            PARTITION BY {EMAIL_KEY}, if({EMAIL_KEY} IS NULL, applicant_id, NULL)
        ) < TIMESTAMPTZ '2023-12-02 00:00:00+00' AS expired
        FROM applicants
    )
"""


def _extract_json_strings(*keys: str) -> str:
    """Return SQL that unnests one row per key: its value in `doc`, or null if not a string."""
    values = (
        f"if(json_type(doc, '$.{key}') = 'VARCHAR', doc ->> '$.{key}', NULL)"
        for key in keys
    )
    return f"unnest([{', '.join(values)}])"


LOCATE_CANDIDATE_DATA = f"""
    WITH named AS (
        SELECT *, {_extract_json_strings("candidate_email", "applicant_email", "candidate.email")} AS email
        FROM ({EVENTS})
    ), records AS (
        SELECT email, 'applicants' AS table_name, applicant_id AS record_id, creation AS stored_at
        FROM applicants
        UNION ALL
        SELECT email, 'application_events', CAST(event_id AS VARCHAR), received_at FROM named
        UNION ALL
        SELECT email, 'resumes', CAST(fetch_id AS VARCHAR), fetched_at
        FROM (SELECT email, {_extract_json_strings("resume_url", "candidate.resume_url")} AS url FROM named)
        JOIN resumes ON resume_url = url AND url <> ''
    )
    SELECT DISTINCT {EMAIL_KEY} AS candidate, table_name, record_id, stored_at
    FROM records WHERE candidate IS NOT NULL
"""

PSEUDONYMIZE_APPLICANTS = f"""
    WITH placed AS (
        SELECT applicant_id, {EMAIL_KEY} AS address, company, source, a.status,
            {week_of("a.creation")} AS monday
        FROM applicants a LEFT JOIN jobs USING (job_id)
    ), judged AS (
        SELECT *, count(DISTINCT address) OVER (PARTITION BY company, source, monday) < 5 AS few
        FROM placed
    )
    SELECT {hmac("encode(applicant_id)", EXAMPLE.export_key)} AS application,
        {hmac("encode(address)", EXAMPLE.export_key)} AS candidate,
        if(few, NULL, company) AS company, if(few, NULL, source) AS source,
        if(few, NULL, monday) AS week_start, status, few AS suppressed
    FROM judged
"""

SOURCE_ATTRIBUTION = f"""
    WITH touches AS (
        SELECT {EMAIL_KEY} AS email_key, coalesce(source, 'Unknown') AS source, status,
            row_number() OVER (PARTITION BY {EMAIL_KEY} ORDER BY creation, applicant_id) AS step
        FROM applicants WHERE {EMAIL_KEY} IS NOT NULL
    ), paths AS (
        SELECT *, min(step) FILTER (status = 'Accepted') OVER (PARTITION BY email_key) AS steps
        FROM touches
    )
    SELECT source, count(*) FILTER (step = 1) AS candidates,
        count(steps) FILTER (step = 1) AS first_touch, count(*) FILTER (step = steps) AS last_touch,
        coalesce(sum(1 / steps) FILTER (step <= steps), 0) AS linear_credit
    FROM paths GROUP BY source
"""

RELATED_JOBS = f"""
    WITH choices AS (
        SELECT * FROM (
            SELECT DISTINCT {EMAIL_KEY} AS email_key, job_id
            FROM applicants SEMI JOIN jobs USING (job_id) WHERE {EMAIL_KEY} IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY email_key) <= 50
    ), sized AS (
        SELECT *, count(*) OVER (PARTITION BY job_id) AS audience FROM choices
    ), pairs AS (
        SELECT x.job_id, y.job_id AS related_job_id, count(*) AS shared_candidates,
            count(*) / (any_value(x.audience + y.audience) - count(*)) AS similarity
        FROM sized x JOIN sized y ON x.email_key = y.email_key AND x.job_id <> y.job_id
        GROUP BY 1, 2 HAVING count(*) >= 2
    )
    SELECT job_id, CAST(row_number() OVER (
            PARTITION BY job_id ORDER BY shared_candidates DESC, similarity DESC, related_job_id
        ) AS INTEGER) AS position, related_job_id, shared_candidates, similarity
    FROM pairs QUALIFY position <= 5
"""
