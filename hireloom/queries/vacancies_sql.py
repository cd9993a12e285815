"""DuckDB SQL equivalents of the job change log queries."""

from hireloom.queries.common_sql import BOARD_APPLICATION_COUNT
from hireloom.sources.schemas import SAVED_JOB_FIELDS

# The full jobs table after upserting all changes, with each row's merge `action`.
MERGED_JOBS = """
    WITH latest AS (
        SELECT * FROM record_changes WHERE record_type = 'job' AND job IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY record_id ORDER BY changed_at DESC, change_id DESC) = 1
    ), applied AS (
        SELECT record_id AS job_id, if(jobs.job_id IS NULL, 'inserted', 'updated') AS action,
            unnest(job), latest.status, board_job_id, campaign_id, changed_at AS modified
        FROM latest LEFT JOIN jobs ON jobs.job_id = record_id
        WHERE jobs.job_id IS NULL OR changed_at > jobs.modified
    )
    SELECT * FROM applied
    UNION ALL BY NAME
    SELECT *, 'kept' AS action FROM jobs ANTI JOIN applied USING (job_id)
"""

MERGE_JOB_CHANGES = f"""
    SELECT job_id, action, job_title, company, department, status, upper_range, post_to_board,
        board_job_id, campaign_id, creation, modified
    FROM ({MERGED_JOBS})
"""

_AUDITED_FIELDS = {"status": "status"} | {
    name: f"job.{name}" for name in SAVED_JOB_FIELDS if name != "creation"
}

JOB_AUDIT_TRAIL = f"""
    WITH saved AS (
        SELECT DISTINCT change_id, record_id AS job_id, changed_at, origin,
            unnest({list(_AUDITED_FIELDS)}) AS field,
            unnest([{", ".join(f"{value}::VARCHAR" for value in _AUDITED_FIELDS.values())}]) AS text
        FROM record_changes WHERE record_type = 'job' AND job IS NOT NULL
    )
    SELECT change_id, field, job_id, lag(change_id) OVER saves AS previous_change_id, changed_at,
        origin, lag(text) OVER saves AS old_value, text AS new_value,
        coalesce(published_at <= changed_at, false) AS after_publishing
    FROM saved LEFT JOIN (
        SELECT job_id, min(posted_date) AS published_at FROM postings GROUP BY 1) USING (job_id)
    WINDOW saves AS (PARTITION BY job_id, field ORDER BY changed_at, change_id)
    QUALIFY previous_change_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

_JOB_STATES = """
    SELECT record_id AS job_id, changed_at, status, job.post_to_board
    FROM record_changes WHERE record_type = 'job'
    QUALIFY row_number() OVER (PARTITION BY record_id, changed_at ORDER BY change_id DESC) = 1
"""

JOB_STATUS_HISTORY = f"""
    WITH starts AS (
        SELECT * FROM ({_JOB_STATES})
        WINDOW saves AS (PARTITION BY job_id ORDER BY changed_at)
        QUALIFY row_number() OVER saves = 1 OR status IS DISTINCT FROM lag(status) OVER saves
            OR post_to_board IS DISTINCT FROM lag(post_to_board) OVER saves
    )
    SELECT job_id, CAST(row_number() OVER periods AS INTEGER) AS version, status, post_to_board,
        changed_at AS valid_from, lead(changed_at) OVER periods AS valid_to
    FROM starts WINDOW periods AS (PARTITION BY job_id ORDER BY changed_at)
"""

APPLICATIONS_BY_JOB_STATE = f"""
    SELECT a.job_id, coalesce(s.status, 'Unknown') AS job_status, count(*) AS applications,
        {BOARD_APPLICATION_COUNT} AS board_applications, max(creation) AS last_application
    FROM applicants a
    ASOF LEFT JOIN ({_JOB_STATES}) s ON a.job_id = s.job_id AND a.creation >= s.changed_at
    WHERE a.job_id IS NOT NULL GROUP BY 1, 2
"""
