"""DuckDB reference SQL for the publishing and posting ledger queries."""

from hireloom.queries.common_sql import (
    APPLICATION_URL,
    AS_OF,
    IS_FAILED,
    HAS_SALARY,
    IS_LIVE,
    LOCATION,
    UNPOSTED_JOBS,
    day_of,
    json_object,
    format_amount,
)

NORMALIZE_JOBS = f"""
    SELECT job_id AS external_id, job_title AS title, coalesce(description, '') AS description,
        {LOCATION} AS location, company, 'https://jobs.example.com' AS company_url,
        coalesce(employment_type, 'Full-time') AS employment_type,
        coalesce(experience, '') AS experience_level,
        lower_range AS salary_min, upper_range AS salary_max,
        coalesce(currency, 'USD') AS currency, {APPLICATION_URL} AS application_url,
        CAST({day_of("creation")} AS VARCHAR) AS posting_date,
        coalesce(department, '') AS department, coalesce(designation, '') AS job_category
    FROM jobs
"""

POST_JOBS_BY_FEED = f"""
    SELECT job_id, 'POST-' || left(sha256(job_id), 32) AS posting_id, 'Posted' AS status,
        'XML_FEED' AS integration_method, job_id AS board_job_id,
        'https://jobs.example.com/files/jobs.xml' AS job_url, true AS xml_feed_included,
        {AS_OF} AS posted_date, {AS_OF} AS last_sync_date, job_title, company,
        {APPLICATION_URL} AS application_url
    FROM ({UNPOSTED_JOBS})
"""

CLASSIFIED_RESPONSES = f"""
    WITH decoded AS (
        SELECT DISTINCT *, {json_object("body")} AS doc FROM api_responses
    ), classified AS (
        SELECT *, CASE
            WHEN status_code IS NULL THEN 'no_response'
            WHEN status_code <> 200 THEN 'http_error'
            WHEN doc IS NULL THEN 'malformed'
            WHEN json_array_length(doc, '$.data.createJob.errors') > 0 THEN 'refused'
            WHEN (doc ->> '$.data.createJob.job.sourcedPostingId') <> '' THEN 'ok'
            ELSE 'no_id' END AS outcome
        FROM decoded
    )
    SELECT response_id, job_id, received_at, outcome, outcome = 'ok' AS success,
        CASE WHEN success THEN doc ->> '$.data.createJob.job.sourcedPostingId' END AS board_job_id,
        CASE WHEN success THEN doc ->> '$.data.createJob.job.jobUrl' END AS job_url,
        CASE outcome
            WHEN 'ok' THEN NULL
            WHEN 'http_error' THEN 'HTTP ' || status_code || ': ' || coalesce(body, '')
            WHEN 'refused' THEN array_to_string(
                [coalesce(e ->> '$.message', '')
                    FOR e IN json_extract(doc, '$.data.createJob.errors[*]')], '; ')
            ELSE 'Unknown error' END AS error
    FROM classified
"""

PARSE_API_RESPONSES = f"SELECT * EXCLUDE (received_at) FROM ({CLASSIFIED_RESPONSES})"

# Select each job's first successful response, falling back to its latest failure.
EFFECTIVE_RESPONSES = f"""
    SELECT *, count(*) OVER job AS attempts, max(received_at) OVER job AS last_received
    FROM (
        SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY received_at, response_id) AS turn
        FROM ({CLASSIFIED_RESPONSES})
    )
    WINDOW job AS (PARTITION BY job_id)
    QUALIFY row_number() OVER (
        PARTITION BY job_id ORDER BY success DESC, CASE WHEN success THEN turn ELSE -turn END) = 1
"""

POST_JOBS_BY_API = f"""
    SELECT job_id, 'API' AS integration_method,
        CASE WHEN success THEN 'Posted' WHEN NOT success THEN 'Error' ELSE 'Draft' END AS status,
        answer.board_job_id, job_url, error AS error_message,
        CASE WHEN success THEN {AS_OF} END AS posted_date,
        CASE WHEN success IS NOT NULL THEN {AS_OF} END AS last_sync_date
    FROM ({UNPOSTED_JOBS}) LEFT JOIN ({EFFECTIVE_RESPONSES}) answer USING (job_id)
"""

STAMP_SYNC = f"""
    SELECT posting_id, job_id, status, coalesce(board_job_id <> '', false) AS success,
        CASE WHEN success THEN 'Status sync completed'
            ELSE 'No JobBoard Job ID found for this posting' END AS message,
        CASE WHEN success THEN {AS_OF} ELSE last_sync_date END AS last_sync_date
    FROM postings
"""

ENRICH_POSTINGS = f"""
    SELECT posting_id, job_id, job_title, jobs.company, employment_type, currency,
        {LOCATION} AS location,
        CASE WHEN {HAS_SALARY}
            THEN concat(symbol, {format_amount("lower_range")}, ' - ', symbol, {format_amount("upper_range")})
        END AS salary_range,
        {APPLICATION_URL} AS application_url
    FROM postings JOIN jobs USING (job_id)
    LEFT JOIN lookups ON kind = 'currency' AND lookup_name = currency
"""

_IS_LATEST = "row_number() OVER (PARTITION BY job_id ORDER BY creation DESC, posting_id DESC) = 1"

BACKFILL_BOARD_JOB_IDS = f"""
    SELECT job_id, coalesce(latest.board_job_id, jobs.board_job_id) AS board_job_id,
        latest.board_job_id IS NOT NULL
            AND latest.board_job_id IS DISTINCT FROM jobs.board_job_id AS changed
    FROM jobs
    LEFT JOIN (SELECT * FROM postings WHERE board_job_id <> '' QUALIFY {_IS_LATEST}) latest
        USING (job_id)
"""

POSTING_STATUS = f"""
    SELECT job_id, posting_id IS NOT NULL AS posted,
        posting_id IS NULL AND post_to_board AS awaiting_post,
        posting_id, latest.status, latest.board_job_id, posted_date, job_url, error_message,
        last_sync_date, xml_feed_included
    FROM jobs LEFT JOIN (SELECT * FROM postings QUALIFY {_IS_LATEST}) latest USING (job_id)
"""

AUDIT_LEDGER = f"""
    SELECT posting_id, 'orphan' AS issue, job_id, status FROM postings ANTI JOIN jobs USING (job_id)
    UNION ALL
    SELECT posting_id, 'second_posting', job_id, status FROM postings
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY creation, posting_id) > 1
    UNION ALL
    SELECT posting_id, 'shared_board_id', job_id, status FROM postings WHERE board_job_id <> ''
    QUALIFY count(DISTINCT job_id) OVER (PARTITION BY board_job_id) > 1
    UNION ALL
    SELECT posting_id, 'live_without_board_id', job_id, status FROM postings
    WHERE {IS_LIVE} AND coalesce(board_job_id, '') = ''
    UNION ALL
    SELECT posting_id, 'live_but_closed', job_id, status FROM postings
    WHERE {IS_LIVE} AND job_id IN (SELECT job_id FROM jobs WHERE jobs.status = 'Closed')
"""

POSTING_FAILURE_CAUSES = f"""
    WITH labelled AS (
        SELECT *, coalesce(integration_method, 'Unknown') AS method,
            count(*) OVER (PARTITION BY coalesce(integration_method, 'Unknown')) AS of_method,
            CASE WHEN coalesce(error_message, '') = '' THEN 'Unknown error'
                WHEN regexp_matches(error_message, '^HTTP [0-9][0-9][0-9]:')
                    THEN left(error_message, 8)
                ELSE regexp_replace(error_message, '[0-9]+', '#', 'g') END AS cause
        FROM postings
    )
    SELECT method, cause, count(*) AS failures, count(DISTINCT job_id) AS jobs,
        min(creation) AS first_seen, max(creation) AS last_seen,
        count(*) / any_value(of_method) * 100 AS failure_pct
    FROM labelled WHERE {IS_FAILED} GROUP BY method, cause
"""

DAILY_MONITOR = f"""
    SELECT count(*) AS failed_count, count(*) > 0 AS alert,
        CASE WHEN count(*) > 0 THEN 'Failed jobs in last 24hrs: ' || count(*) END AS message,
        (SELECT count(*) FROM jobs SEMI JOIN (SELECT * FROM postings WHERE {IS_LIVE}) USING (job_id))
            AS feed_jobs
    FROM postings WHERE {IS_FAILED} AND creation >= TIMESTAMPTZ '2024-01-30 00:00:00+00'
"""

EXPIRE_CLOSED_POSTINGS = f"""
    WITH judged AS (
        SELECT postings.*, postings.{IS_LIVE} AS was_live, CASE
            WHEN NOT was_live THEN NULL WHEN jobs.job_id IS NULL THEN 'job_deleted'
            WHEN jobs.status = 'Closed' THEN 'job_closed' END AS reason,
            reason IS NOT NULL AS ends
        FROM postings LEFT JOIN jobs ON jobs.job_id = postings.job_id
    ), live AS (SELECT * FROM judged WHERE was_live AND NOT ends)
    SELECT posting_id, job_id, if(ends, 'Expired', status) AS status, reason,
        if(was_live, NOT ends, xml_feed_included) AS xml_feed_included,
        if(ends, {AS_OF}, last_sync_date) AS last_sync_date,
        coalesce(ends AND integration_method = 'API' AND board_job_id <> '', false)
            AND NOT EXISTS (FROM live WHERE live.board_job_id = judged.board_job_id)
            AS takedown_queued,
        EXISTS (FROM live WHERE live.job_id = judged.job_id) AS in_feed
    FROM judged
"""
