"""DuckDB reference SQL for the application intake queries."""

from hireloom.queries.common import EXAMPLE
from hireloom.queries.common_sql import EVENTS, day_of, hmac, to_utc

WEBHOOK_EVENTS = f"SELECT * FROM ({EVENTS}) WHERE endpoint = 'webhook'"

_APPLICATION_DATE = """
    TRY_CAST(regexp_extract(doc ->> '$.application_date', '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE)
"""


def _classify_events_sql(events: str, applicants: str) -> str:
    """Return SQL that assigns each event an `outcome`, deduplicating against `applicants`."""
    return f"""
    WITH ledger AS (
        SELECT board_job_id, job_id FROM postings WHERE board_job_id <> ''
        QUALIFY row_number() OVER (
            PARTITION BY board_job_id ORDER BY creation DESC, posting_id DESC) = 1
    ), resolved AS (
        SELECT event_id, received_at, signed, doc,
            lower(trim(doc ->> '$.candidate_email', ' ')) AS address,
            CASE WHEN signed THEN coalesce(ledger.job_id, jobs.job_id) END AS job_id,
            CASE WHEN NOT signed THEN NULL
                WHEN ledger.job_id IS NOT NULL THEN 'board_job_id'
                WHEN jobs.job_id IS NOT NULL THEN 'external_id' END AS matched_by
        FROM ({events})
        LEFT JOIN ledger ON ledger.board_job_id = (doc ->> '$.job_id')
        LEFT JOIN jobs ON jobs.job_id = (doc ->> '$.external_id')
    )
    SELECT *, CASE
        WHEN NOT signed THEN 'bad_signature'
        WHEN doc IS NULL THEN 'malformed'
        WHEN job_id IS NULL THEN 'unknown_job'
        WHEN row_number() OVER (PARTITION BY job_id, address ORDER BY received_at, event_id) > 1
            OR EXISTS (
                SELECT 1 FROM {applicants} a WHERE a.job_id = resolved.job_id
                AND lower(trim(a.email, ' ')) IS NOT DISTINCT FROM resolved.address)
            THEN 'duplicate'
        ELSE 'accepted' END AS outcome
    FROM resolved
    """


_CLASSIFIED_EVENTS = _classify_events_sql(WEBHOOK_EVENTS, "applicants")

INTAKE_APPLICATIONS = (
    f"SELECT event_id, outcome, job_id, matched_by FROM ({_CLASSIFIED_EVENTS})"
)

BUILD_APPLICANTS = f"""
    SELECT event_id, 'APP-' || left(sha256(CAST(event_id AS VARCHAR)), 32) AS applicant_id, job_id,
        coalesce(doc ->> '$.candidate_name', 'Unknown') AS applicant_name,
        doc ->> '$.candidate_email' AS email,
        doc ->> '$.candidate_phone' AS phone,
        doc ->> '$.application_id' AS board_application_id,
        'JobBoard' AS source, 'Open' AS status,
        'Applied via JobBoard on ' || coalesce(
            doc ->> '$.application_date', strftime({to_utc("received_at")}, '%Y-%m-%d %H:%M:%S')
        ) AS notes,
        coalesce({_APPLICATION_DATE}, {day_of("received_at")}) AS application_date,
        received_at AS creation
    FROM ({_CLASSIFIED_EVENTS}) WHERE outcome = 'accepted'
"""

_FORMER_SIGNATURE = hmac("coalesce(body, ''::BLOB)", *EXAMPLE.former_secrets)

REPLAY_REJECTED_EVENTS = f"""
    WITH first_pass AS MATERIALIZED ({_CLASSIFIED_EVENTS}), stored AS (
        SELECT job_id, email FROM applicants
        UNION ALL
        SELECT job_id, address FROM first_pass WHERE outcome = 'accepted'
    ), retried AS (
        SELECT event_id, received_at,
            signed OR signature IS NOT DISTINCT FROM 'sha256=' || {_FORMER_SIGNATURE} AS signed,
            CASE WHEN doc IS NOT NULL THEN json_object(
                'external_id', doc ->> '$.external_id',
                'job_id', coalesce(doc ->> '$.job_id', doc ->> '$.job.id'),
                'candidate_name', coalesce(doc ->> '$.candidate_name', doc ->> '$.candidate.name'),
                'candidate_email',
                    coalesce(doc ->> '$.candidate_email', doc ->> '$.candidate.email'),
                'application_date',
                    coalesce(doc ->> '$.application_date', doc ->> '$.application.date')
            ) END AS doc
        FROM ({WEBHOOK_EVENTS}) WHERE event_id IN (
            SELECT event_id FROM first_pass WHERE outcome NOT IN ('accepted', 'duplicate'))
    ), second_pass AS MATERIALIZED ({_classify_events_sql("FROM retried", "stored")}), recovered AS (
        SELECT event_id, coalesce(doc ->> '$.candidate_name', 'Unknown') AS applicant_name,
            doc ->> '$.candidate_email' AS email,
            coalesce({_APPLICATION_DATE}, {day_of("received_at")}) AS application_date,
            received_at AS creation
        FROM second_pass WHERE outcome = 'accepted'
    )
    SELECT event_id, outcome, job_id, recovered.* EXCLUDE (event_id)
    FROM second_pass LEFT JOIN recovered USING (event_id)
"""

IMPORT_BY_REFERENCE = f"""
    WITH imports AS (SELECT * FROM ({EVENTS}) WHERE endpoint = 'import'),
    imported AS (
        SELECT event_id, job_id,
            coalesce(doc ->> '$.applicant_name', 'Unknown Applicant') AS applicant_name,
            doc ->> '$.applicant_email' AS email, 'JobBoard' AS source,
            {_APPLICATION_DATE} AS application_date
        FROM imports JOIN jobs ON job_id = (doc ->> '$.job_reference')
    )
    SELECT event_id,
        CASE WHEN doc IS NULL THEN 'malformed' WHEN job_id IS NULL THEN 'unknown_job'
            ELSE 'imported' END AS outcome,
        job_id, applicant_name, email, source, application_date
    FROM imports LEFT JOIN imported USING (event_id)
"""

PARSE_APPLICATIONS = f"""
    SELECT event_id, doc IS NOT NULL AS parse_ok,
        doc ->> '$.application_id' AS application_id,
        doc ->> '$.job_id' AS board_job_id,
        doc ->> '$.external_id' AS external_id,
        doc ->> '$.candidate_name' AS candidate_name,
        doc ->> '$.candidate_email' AS candidate_email,
        doc ->> '$.candidate_phone' AS candidate_phone,
        doc ->> '$.job_title' AS job_title,
        doc ->> '$.application_date' AS application_date,
        doc ->> '$.resume_url' AS resume_url,
        CASE WHEN doc IS NOT NULL
            THEN CAST(coalesce(json_array_length(doc, '$.screening_answers'), 0) AS INTEGER)
        END AS answer_count
    FROM ({WEBHOOK_EVENTS})
"""

VERIFY_SIGNATURES = f"""
    SELECT event_id, signed AS signature_ok,
        CASE WHEN signed THEN 'ok' WHEN signature <> '' THEN 'mismatch' ELSE 'missing' END AS reason
    FROM ({WEBHOOK_EVENTS})
"""

_SCREENING_ANSWERS = f"""
    SELECT event_id, number, entry ->> '$.question' AS question, entry ->> '$.answer' AS answer
    FROM (
        SELECT event_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS number
        FROM (SELECT *, doc -> '$.screening_answers[*]' AS entries FROM ({WEBHOOK_EVENTS}))
    )
"""

FORMAT_SCREENING_ANSWERS = f"""
    WITH letters AS (
        SELECT event_id, 'Screening Questions & Answers:\n\n' || string_agg(
            'Q' || number || ': ' || coalesce(question, 'Question ' || number) || '\n' ||
            'A' || number || ': ' || coalesce(answer, 'No answer provided') || '\n\n',
            '' ORDER BY number) AS letter
        FROM ({_SCREENING_ANSWERS}) GROUP BY event_id
    )
    SELECT event_id, coalesce(letter, '') AS cover_letter
    FROM ({WEBHOOK_EVENTS}) LEFT JOIN letters USING (event_id) WHERE doc IS NOT NULL
"""

SCREENING_ANSWER_COUNTS = f"""
    SELECT question, answer, count(*) AS responses,
        count(*) / sum(count(*)) OVER (PARTITION BY question) * 100 AS percentage
    FROM (
        SELECT trim(question, ' ') AS question, lower(trim(coalesce(answer, ''), ' ')) AS answer
        FROM ({_SCREENING_ANSWERS})
    )
    WHERE question <> '' GROUP BY question, answer
"""

INTAKE_HEALTH = f"""
    SELECT {day_of("received_at")} AS day, CAST(sum(copies) AS BIGINT) AS log_rows,
        count(*) AS events,
        count(*) FILTER (NOT signed) AS bad_signatures,
        count(*) FILTER (signed AND doc IS NULL) AS malformed,
        count(*) FILTER (octet_length(body) > 0 AND delivery > 1) AS redelivered,
        count(*) FILTER (NOT signed OR doc IS NULL) / count(*) * 100 AS reject_pct
    FROM (
        SELECT *, row_number() OVER (PARTITION BY body ORDER BY received_at, event_id) AS delivery
        FROM ({WEBHOOK_EVENTS})
    )
    GROUP BY 1
"""

CATALOG_RESUMES = rf"""
    WITH first_downloads AS (
        SELECT *, coalesce(octet_length(content), 0) AS file_size,
            CASE WHEN contains(content_type, 'doc') AND NOT contains(content_type, 'pdf')
                THEN 'doc' ELSE 'pdf' END AS extension
        FROM resumes WHERE status_code = 200
        QUALIFY row_number() OVER (PARTITION BY resume_url ORDER BY fetched_at, fetch_id) = 1
    )
    SELECT event_id, fetch_id IS NOT NULL AS found, fetch_id,
        rtrim(regexp_replace(
            coalesce(doc ->> '$.candidate_name', 'candidate'), '[^\pL\pN _-]', '', 'g'), ' '
        ) || '_resume.' || extension AS file_name,
        file_size
    FROM ({WEBHOOK_EVENTS}) LEFT JOIN first_downloads ON resume_url = (doc ->> '$.resume_url')
    WHERE (doc ->> '$.resume_url') <> ''
"""

RESUME_BACKLOG = f"""
    WITH wanted AS (
        SELECT doc ->> '$.resume_url' AS resume_url, count(*) AS applications,
            min(received_at) AS waiting_since
        FROM ({WEBHOOK_EVENTS}) WHERE signed GROUP BY 1
    ), last_attempts AS (
        SELECT *, count(*) OVER (PARTITION BY resume_url) AS attempts FROM resumes
        QUALIFY row_number() OVER (PARTITION BY resume_url ORDER BY fetched_at, fetch_id) = attempts
    )
    SELECT wanted.*, coalesce(attempts, 0) AS attempts, fetched_at AS last_attempt,
        status_code AS last_status_code
    FROM wanted LEFT JOIN last_attempts USING (resume_url)
    WHERE resume_url <> ''
        AND resume_url NOT IN (SELECT resume_url FROM resumes WHERE status_code = 200)
"""

APPLICANT_NOTIFICATIONS = """
    WITH team AS (
        SELECT email FROM (SELECT email, unnest(user_roles) AS held FROM staff_users)
        WHERE email <> '' AND held.role_name IN ('HR Manager', 'HR User')
            AND held.parenttype = 'User'
        UNION SELECT 'hr@staff.example'
    )
    SELECT applicant_id,
        (SELECT string_agg(team.email, ',' ORDER BY team.email) FROM team) AS recipients,
        'New Job Application: ' || coalesce(applicant_name, 'Unknown') AS subject,
        coalesce(nullif(email, ''), 'Not provided') AS email,
        coalesce(nullif(phone, ''), 'Not provided') AS phone,
        job_id, 'https://jobs.example.com/app/job-applicant/' || applicant_id AS review_url
    FROM applicants WHERE source = 'JobBoard'
"""

ENSURE_SOURCES = """
    WITH listed AS (SELECT lookup_name AS source_name FROM lookups WHERE kind = 'source')
    SELECT source_name, source_name NOT IN (SELECT source_name FROM listed) AS added
    FROM (
        SELECT source_name FROM listed
        UNION SELECT 'JobBoard'
        UNION SELECT source FROM applicants WHERE source <> ''
    )
"""
