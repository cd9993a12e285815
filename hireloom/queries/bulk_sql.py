"""DuckDB reference SQL for the bulk operation queries."""

SELECT_JOBS = """
    SELECT job_id, CAST(row_number() OVER (ORDER BY modified DESC, job_id) AS INTEGER) AS position,
        job_title, company, department, status, creation,
        CASE WHEN post_to_board THEN 'Enabled' ELSE 'Disabled' END AS board_status
    FROM jobs
    WHERE company = 'Quorvane Freight' AND status = 'Open'
        AND creation >= TIMESTAMPTZ '2023-11-01 00:00:00+00'
    QUALIFY position <= 100
"""

# One row per selected job in each request; `turn` is the global processing order.
_ENTRIES = """
    SELECT *, row_number() OVER (ORDER BY requested_at, request_id, position) AS turn,
        CASE WHEN operation = 'Update Job Status' THEN nullif(new_status, '') END AS sets_status,
        operation = 'Post to Board' AND board_action = 'Enable Posting' AS enables,
        operation = 'Remove from Board' OR operation = 'Post to Board'
            AND board_action IN ('Disable Posting', 'Remove from Feed') AS removes
    FROM (
        SELECT * EXCLUDE (job_ids), unnest(job_ids) AS job_id,
            CAST(generate_subscripts(job_ids, 1) AS INTEGER) AS position
        FROM bulk_requests
    )
"""

RUN_BULK_REQUESTS = f"""
    WITH told AS (
        SELECT request_id, position, e.job_id, CASE
            WHEN jobs.job_id IS NULL THEN 'Error: job not found'
            WHEN sets_status IS NOT NULL THEN 'Status updated from ' || coalesce(
                last_value(sets_status IGNORE NULLS) OVER earlier, jobs.status, 'None'
            ) || ' to ' || sets_status
            WHEN operation = 'Update Job Status' THEN 'New status required'
            WHEN enables AND (e.job_id IN (SELECT job_id FROM postings)
                OR bool_or(enables) OVER earlier) THEN 'Enabled but posting failed'
            WHEN enables THEN 'Enabled and posted to JobBoard'
            WHEN operation = 'Post to Board' AND board_action = 'Disable Posting'
                THEN 'Disabled JobBoard posting'
            WHEN removes THEN 'Removed from JobBoard feed'
            WHEN operation = 'Post to Board' AND board_action = 'Force Refresh'
                THEN 'XML feed refreshed'
            WHEN operation = 'Export Selected' THEN 'Included in export'
            ELSE 'Unknown operation: ' || coalesce(operation, 'None') END AS message
        FROM ({_ENTRIES}) e LEFT JOIN jobs ON jobs.job_id = e.job_id
        WINDOW earlier AS (
            PARTITION BY e.job_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    SELECT request_id, position, job_id,
        NOT regexp_matches(message, '^(Error|New status|Enabled but|Unknown)') AS success, message
    FROM told
"""

BULK_SUMMARY = f"""
    SELECT request_id, count(*) FILTER (o.success) AS success_count,
        count(*) FILTER (NOT o.success) AS error_count, error_count = 0 AS success,
        'Operation completed: ' || success_count || ' successful, ' || error_count || ' errors'
            AS summary
    FROM bulk_requests LEFT JOIN ({RUN_BULK_REQUESTS}) o USING (request_id) GROUP BY request_id
"""

BULK_UPDATE_JOBS = f"""
    WITH wishes AS (
        SELECT job_id, arg_max(sets_status, turn) AS wished_status,
            arg_max(enables, turn) FILTER (enables OR removes) AS wished_flag
        FROM ({_ENTRIES}) GROUP BY job_id
    )
    SELECT job_id, coalesce(wished_status, status) AS status,
        coalesce(wished_flag, post_to_board) AS post_to_board,
        coalesce(wished_status, jobs.status) IS DISTINCT FROM jobs.status
            OR coalesce(wished_flag <> jobs.post_to_board, false) AS changed
    FROM jobs LEFT JOIN wishes USING (job_id)
"""

BULK_UPDATE_LEDGER = f"""
    WITH turns AS (
        SELECT job_id, min(turn) FILTER (enables) AS enabled, max(turn) FILTER (removes) AS removed,
            min(requested_at) FILTER (enables) AS enabled_at
        FROM ({_ENTRIES}) SEMI JOIN jobs USING (job_id) GROUP BY job_id
    )
    SELECT job_id, posting_id AS old_posting_id,
        CASE WHEN removed IS NULL THEN status ELSE 'Removed' END AS status,
        board_job_id, posted_date
    FROM postings LEFT JOIN turns USING (job_id)
    UNION ALL
    SELECT job_id, NULL, CASE WHEN removed > enabled THEN 'Removed' ELSE 'Posted' END,
        job_id, enabled_at
    FROM turns ANTI JOIN postings USING (job_id) WHERE enabled IS NOT NULL
"""
