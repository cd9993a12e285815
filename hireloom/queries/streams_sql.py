"""DuckDB SQL for the expected output of each stream after all input has been processed."""

from hireloom.queries.common_sql import (
    IS_FAILED,
    BOARD_APPLICATION_COUNT,
    IS_LIVE,
    IS_WAITING,
    day_of,
)
from hireloom.queries.feeds_sql import feed_entries_sql
from hireloom.queries.intake_sql import (
    BUILD_APPLICANTS,
    CATALOG_RESUMES,
    INTAKE_APPLICATIONS,
    WEBHOOK_EVENTS,
)
from hireloom.queries.postings_sql import EFFECTIVE_RESPONSES
from hireloom.queries.vacancies_sql import MERGED_JOBS

STREAM_APPLICATIONS = f"""
    SELECT job_id, count(*) FILTER (outcome = 'accepted') AS accepted,
        count(*) FILTER (outcome = 'duplicate') AS duplicates
    FROM ({INTAKE_APPLICATIONS}) WHERE outcome IN ('accepted', 'duplicate') GROUP BY job_id
"""

STREAM_APPLICATION_COUNTS = f"""
    SELECT job_id, coalesce(application_date, {day_of("creation")}) AS day,
        count(*) AS applications, {BOARD_APPLICATION_COUNT} AS board_applications,
        max(creation) AS last_application
    FROM applicants WHERE job_id IS NOT NULL GROUP BY 1, 2
"""

STREAM_COMPLETE_APPLICANTS = f"""
    SELECT event_id, job_id, fetch_id, file_name, file_size,
        '/private/resumes/' || event_id || '/' || file_name AS resume_attachment, day,
        count(*) OVER (PARTITION BY job_id, day) + coalesce(applications, 0) AS day_applications
    FROM (SELECT *, application_date AS day FROM ({BUILD_APPLICANTS}))
    LEFT JOIN ({CATALOG_RESUMES}) USING (event_id)
    LEFT JOIN ({STREAM_APPLICATION_COUNTS}) USING (job_id, day)
"""

STREAM_ATTACH_RESUMES = f"""
    SELECT event_id, fetch_id, resume_url, coalesce(octet_length(content), 0) AS file_size,
        (epoch_us(fetched_at) - epoch_us(received_at)) // 1000000 AS wait_seconds
    FROM ({WEBHOOK_EVENTS}) JOIN resumes ON resume_url = (doc ->> '$.resume_url')
    WHERE status_code = 200 AND resume_url <> ''
        AND epoch_us(fetched_at) - epoch_us(received_at) BETWEEN 0 AND 86400000000
"""

STREAM_JOB_POSTINGS = """
    SELECT record_id AS job_id, change_id, job.job_title, job.company, changed_at AS posted_date,
        'Posted' AS status, record_id AS board_job_id
    FROM record_changes
    WHERE record_type = 'job' AND job.post_to_board
        AND coalesce(origin, '') NOT IN ('import', 'patch')
        AND record_id NOT IN (SELECT job_id FROM postings)
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY change_id) = 1
"""

STREAM_SETTLE_POSTINGS = f"""
    SELECT posting_id, job_id,
        CASE WHEN success THEN 'Posted' WHEN NOT success THEN 'Error' ELSE status END AS status,
        coalesce(attempts, 0) AS attempts,
        if(success, answer.board_job_id, p.board_job_id) AS board_job_id,
        if(success, received_at, posted_date) AS posted_date,
        coalesce(last_received, last_sync_date) AS last_sync_date
    FROM (SELECT * FROM postings WHERE integration_method = 'API' AND {IS_WAITING}) p
    LEFT JOIN ({EFFECTIVE_RESPONSES}) answer USING (job_id)
"""

STREAM_FAILURE_ALERTS = f"""
    SELECT to_timestamp(epoch({day_of("creation")})) AS window_start, count(*) AS failed_count,
        'Failed jobs in last 24hrs: ' || count(*) AS message
    FROM postings WHERE {IS_FAILED} GROUP BY 1
"""

STREAM_API_PUBLISHING = f"""
    WITH drafted AS (
        SELECT posting_id, job_id, status, board_job_id, creation,
            coalesce(integration_method = 'API' AND {IS_WAITING}, false) AS watched
        FROM postings
        UNION ALL
        SELECT 'new', job_id, 'Draft', NULL, posted_date, true FROM ({STREAM_JOB_POSTINGS})
    ), ledger AS (
        SELECT posting_id, drafted.job_id, creation, {day_of("creation")} AS day, watched,
            CASE WHEN success THEN 'Posted' WHEN NOT success THEN 'Error' ELSE status END AS status,
            if(success, answer.board_job_id, drafted.board_job_id) AS ledger_id
        FROM drafted LEFT JOIN ({EFFECTIVE_RESPONSES}) answer
            ON watched AND answer.job_id = drafted.job_id
    ), ids AS (
        SELECT job_id, last(ledger_id ORDER BY creation, posting_id) AS latest_id
        FROM ledger WHERE ledger_id <> '' GROUP BY job_id
    ), board_ids AS (
        SELECT job_id, coalesce(latest_id, board_job_id) AS board_job_id
        FROM ({MERGED_JOBS}) LEFT JOIN ids USING (job_id)
    ), alerts AS (
        SELECT day, count(*) FILTER ({IS_FAILED}) AS day_failures FROM ledger GROUP BY day
    )
    SELECT job_id, status, day, board_job_id, day_failures
    FROM ledger LEFT JOIN board_ids USING (job_id) JOIN alerts USING (day)
    WHERE watched
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY creation DESC, posting_id DESC) = 1
"""

_LIVE_AFTER_SAVES = f"""
    ({MERGED_JOBS}) SEMI JOIN (
        SELECT job_id FROM postings WHERE {IS_LIVE} UNION SELECT job_id FROM ({STREAM_JOB_POSTINGS})
    ) USING (job_id)
"""

STREAM_LIVE_FEED = f"""
    SELECT *, 'Company' AS publisher, 'https://jobs.example.com' AS publisherurl,
        'Wed, 31 Jan 2024 00:00:00 GMT' AS last_build_date
    FROM ({feed_entries_sql(_LIVE_AFTER_SAVES)})
"""

STREAM_CAMPAIGN_TRANSITIONS = """
    WITH saves AS (
        SELECT DISTINCT change_id, record_id AS campaign_id, changed_at, status
        FROM record_changes WHERE record_type = 'campaign'
    ), chained AS (
        SELECT *, lag(status) OVER (PARTITION BY campaign_id ORDER BY change_id) AS previous_status
        FROM saves s
        WHERE NOT EXISTS (
            SELECT 1 FROM saves newer WHERE newer.campaign_id = s.campaign_id
            AND newer.change_id < s.change_id AND newer.changed_at > s.changed_at)
    )
    SELECT change_id, campaign_id, changed_at, previous_status,
        if(status = 'Active', 'start', 'evaluate') AS action
    FROM chained
    WHERE status IN ('Active', 'Completed') AND status IS DISTINCT FROM previous_status
"""
