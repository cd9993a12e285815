"""DuckDB SQL equivalents of the report queries."""

from hireloom.operators.application_report import RECOMMENDATION_MESSAGES
from hireloom.queries.common_sql import (
    IS_FAILED,
    BOARD_APPLICATION_COUNT,
    IS_LIVE,
    IS_WAITING,
    day_of,
    in_report_range,
    to_utc,
    week_of,
)

_RECENT_APPLICANTS = f"(SELECT * FROM applicants WHERE {in_report_range('creation')})"
# Calendar days from the creation of job `j` to application `a`. The average excludes negatives.
_DAYS_TO_APPLY = f"({day_of('a.creation')} - {day_of('j.creation')})"
_AVG_DAYS_TO_APPLY = (
    f"coalesce(avg({_DAYS_TO_APPLY}) FILTER ({_DAYS_TO_APPLY} >= 0), 0)"
)

FILTER_APPLICATIONS = f"""
    SELECT applicant_id, applicant_name, job_id, source, creation FROM {_RECENT_APPLICANTS}
    WHERE source = 'JobBoard'
        AND job_id IN (SELECT job_id FROM jobs WHERE company = 'Quorvane Freight')
"""

APPLICATION_KPIS = f"""
    SELECT count(*) AS total_applications, {BOARD_APPLICATION_COUNT} AS board_applications,
        coalesce({BOARD_APPLICATION_COUNT} / nullif(count(*), 0) * 100, 0) AS conversion_rate,
        {_AVG_DAYS_TO_APPLY} AS avg_time_to_apply
    FROM {_RECENT_APPLICANTS} a LEFT JOIN jobs j USING (job_id)
"""


def _recommendations_sql(group_expr: str, from_clause: str) -> str:
    """Build SQL for recommendations per `group_expr`, over applicants `a` joined with jobs `j`."""
    message_rows = ", ".join(
        f"('{code}', $${message}$$)"
        for code, message in RECOMMENDATION_MESSAGES.items()
    )
    return f"""
        WITH figures AS (
            SELECT {group_expr} AS company, count(applicant_id) AS n, {_AVG_DAYS_TO_APPLY} AS days,
                coalesce({BOARD_APPLICATION_COUNT} / nullif(count(applicant_id), 0) * 100, 0) AS share,
                count(DISTINCT coalesce(source, 'Unknown')) FILTER (applicant_id IS NOT NULL)
                    AS sources
            FROM {from_clause}
        ), advised AS (
            SELECT company, [code FOR code IN [
                if(share < 20, 'low_board_share', NULL), if(share > 50, 'high_board_share', NULL),
                if(n < 10, 'low_volume', NULL), if(days > 14, 'slow_to_apply', NULL),
                if(days < 2, 'fast_to_apply', NULL), if(sources = 1, 'single_source', NULL)
            ] IF code IS NOT NULL] AS found, if(len(found) = 0, ['keep_monitoring'], found) AS codes
            FROM figures
        ), texts (code, message) AS (VALUES {message_rows})
        SELECT company, code, CAST(list_position(codes, code) AS INTEGER) AS position, message
        FROM (SELECT *, unnest(codes) AS code FROM advised) JOIN texts USING (code)
    """


COMPANY_RECOMMENDATIONS = _recommendations_sql(
    "company",
    f"jobs j LEFT JOIN {_RECENT_APPLICANTS} a USING (job_id) WHERE company IS NOT NULL GROUP BY 1",
)

RECOMMENDATIONS = f"""
    SELECT code, position, message
    FROM ({_recommendations_sql("NULL", f"{_RECENT_APPLICANTS} a LEFT JOIN jobs j USING (job_id)")})
"""

SOURCE_BREAKDOWN = f"""
    SELECT *, applications / sum(applications) OVER () * 100 AS percentage,
        CAST(row_number() OVER (ORDER BY applications DESC, source) AS INTEGER) AS position
    FROM (
        SELECT coalesce(source, 'Unknown') AS source, count(*) AS applications
        FROM {_RECENT_APPLICANTS} GROUP BY 1)
"""

_NEW_JOBS = f"""
    SELECT job_id, job_title, company, j.creation, count(*) AS total_applications,
        {BOARD_APPLICATION_COUNT} AS board_applications
    FROM jobs j JOIN {_RECENT_APPLICANTS} USING (job_id)
    WHERE {in_report_range("j.creation")} GROUP BY ALL
"""

TOP_JOBS = f"""
    SELECT job_id,
        CAST(row_number() OVER (ORDER BY total_applications DESC, job_id) AS INTEGER) AS position,
        job_title, creation AS job_posted_date, total_applications, board_applications,
        board_applications / total_applications * 100 AS board_pct
    FROM ({_NEW_JOBS}) QUALIFY position <= 10
"""

TOP_JOBS_PER_COMPANY = f"""
    SELECT company, CAST(row_number() OVER (
            PARTITION BY company ORDER BY total_applications DESC, job_id) AS INTEGER) AS position,
        job_id, job_title, total_applications, board_applications,
        total_applications / sum(total_applications) OVER (PARTITION BY company) * 100
            AS company_share
    FROM ({_NEW_JOBS}) WHERE company IS NOT NULL QUALIFY position <= 10
"""


def _weekly_trend_sql(applicants: str) -> str:
    return f"""
        SELECT {week_of("creation")} AS week_start, count(*) AS total_apps,
            {BOARD_APPLICATION_COUNT} AS board_apps, {BOARD_APPLICATION_COUNT} / count(*) * 100 AS board_pct
        FROM {applicants} GROUP BY 1
    """


WEEKLY_TREND = _weekly_trend_sql("applicants")

ANALYTICS_REPORT = f"""
    SELECT 'sources' AS section, position,
        printf('%s: %d applications (%.1f%%)', source, applications, percentage) AS line
    FROM ({SOURCE_BREAKDOWN})
    UNION ALL
    SELECT 'top_jobs', position, printf('%s: %d total apps (%d from JobBoard - %.1f%%)',
        job_title, total_applications, board_applications, board_pct)
    FROM ({TOP_JOBS})
    UNION ALL
    SELECT 'trend', CAST(row_number() OVER (ORDER BY week_start) AS INTEGER),
        printf('Week of %s: %d total (%d JobBoard - %.1f%%)',
            CAST(week_start AS VARCHAR), total_apps, board_apps, board_pct)
    FROM ({_weekly_trend_sql(_RECENT_APPLICANTS)})
    UNION ALL
    SELECT 'trend', 1, 'No trend data available for selected period.'
    WHERE NOT EXISTS {_RECENT_APPLICANTS}
"""

APPLICATION_CUBE = f"""
    SELECT CAST(grouping(company, source, week_start) AS INTEGER) AS level,
        company, source, week_start, count(*) AS applications,
        count(*) FILTER (from_board) AS board_applications,
        coalesce(avg(days) FILTER (days >= 0), 0) AS avg_time_to_apply
    FROM (
        SELECT coalesce(company, 'Unknown') AS company, coalesce(source, 'Unknown') AS source,
            {week_of("a.creation")} AS week_start, a.source = 'JobBoard' AS from_board,
            {_DAYS_TO_APPLY} AS days
        FROM applicants a LEFT JOIN jobs j USING (job_id))
    GROUP BY CUBE (company, source, week_start) HAVING count(*) > 0
"""

HIRING_FUNNEL = """
    WITH reached AS (
        SELECT coalesce(company, 'Unknown') AS company, CASE
            WHEN NOT post_to_board THEN 0
            WHEN NOT EXISTS (SELECT 1 FROM postings p WHERE p.job_id = j.job_id) THEN 1
            WHEN NOT EXISTS (
                SELECT 1 FROM postings p WHERE p.job_id = j.job_id AND posted_date IS NOT NULL
            ) THEN 2
            WHEN NOT EXISTS (
                SELECT 1 FROM applicants a WHERE a.job_id = j.job_id AND source = 'JobBoard') THEN 3
            WHEN NOT EXISTS (
                SELECT 1 FROM applicants a
                WHERE a.job_id = j.job_id AND source = 'JobBoard' AND a.status = 'Accepted') THEN 4
            ELSE 5 END AS stage
        FROM jobs j
    )
    SELECT company, count(*) AS jobs, count(*) FILTER (stage >= 1) AS flagged,
        count(*) FILTER (stage >= 2) AS submitted, count(*) FILTER (stage >= 3) AS published,
        count(*) FILTER (stage >= 4) AS applied, count(*) FILTER (stage >= 5) AS hired
    FROM reached GROUP BY company
"""

LOCATION_PERFORMANCE = f"""
    WITH per_job AS (
        SELECT job_id, trim(coalesce(country, ''), ' ') AS country,
            trim(coalesce(state, ''), ' ') AS state, trim(coalesce(city, ''), ' ') AS city,
            count(applicant_id) AS n, {BOARD_APPLICATION_COUNT} AS k
        FROM jobs LEFT JOIN applicants USING (job_id) GROUP BY ALL
    )
    SELECT country, state, city, count(*) AS jobs,
        count(*) FILTER (n = 0) AS jobs_without_applications,
        CAST(sum(n) AS BIGINT) AS applications, CAST(sum(k) AS BIGINT) AS board_applications,
        CAST(median(n) AS DOUBLE) AS median_applications
    FROM per_job GROUP BY ALL
"""

PEAK_APPLICATION_HOURS = f"""
    WITH hours AS (
        SELECT CAST(slot // 24 + 1 AS INTEGER) AS weekday, CAST(slot % 24 AS INTEGER) AS hour,
            count(applicant_id) AS applications, {BOARD_APPLICATION_COUNT} AS board_applications
        FROM range(168) slots (slot) LEFT JOIN applicants
            ON slot = (isodow({to_utc("creation")}) - 1) * 24 + hour({to_utc("creation")})
        GROUP BY slot
    )
    SELECT *, coalesce(applications / nullif(sum(applications) OVER (), 0) * 100, 0) AS percentage,
        CAST(rank() OVER (ORDER BY applications DESC) AS INTEGER) AS peak_rank
    FROM hours
"""

APPLICATION_COHORTS = f"""
    WITH cohorts AS (
        SELECT *, {week_of("creation")} AS cohort_week,
            count(*) OVER (PARTITION BY {week_of("creation")}) AS cohort_jobs
        FROM jobs
    ), cells AS (
        SELECT cohort_week, CAST({_DAYS_TO_APPLY} // 7 AS INTEGER) AS age_week, cohort_jobs,
            count(*) AS applications, count(DISTINCT job_id) AS active_jobs
        FROM applicants a JOIN cohorts j USING (job_id) WHERE {_DAYS_TO_APPLY} >= 0 GROUP BY ALL
    )
    SELECT *, sum(applications) OVER (PARTITION BY cohort_week ORDER BY age_week) / cohort_jobs
        AS cumulative_per_job
    FROM cells
"""

POSTING_DASHBOARD = f"""
    SELECT if(grouping(owner) = 1, 'all', 'company') AS scope, coalesce(owner, '') AS company,
        count(*) AS total_jobs, count(*) FILTER (status = 'Posted') AS successful_posts,
        count(*) FILTER ({IS_FAILED}) AS failed_posts, count(*) FILTER ({IS_WAITING}) AS pending_jobs,
        count(*) FILTER ({IS_LIVE}) AS active_jobs,
        coalesce(successful_posts / nullif(total_jobs, 0) * 100, 0) AS success_rate,
        coalesce(avg(epoch_us(posted_date) - epoch_us(creation)) / 3.6e9, 0) AS avg_posting_hours,
        (SELECT max(creation) FROM postings WHERE status = 'Posted') AS last_sync_time
    FROM (SELECT *, coalesce(company, '') AS owner FROM postings)
    WHERE {in_report_range("creation")} GROUP BY ROLLUP (owner)
"""

FILTER_POSTINGS = f"SELECT * FROM postings WHERE {in_report_range('creation')}"

DAILY_ACTIVITY = f"""
    SELECT {day_of("creation")} AS day, count(*) FILTER (status = 'Posted') AS posted,
        count(*) FILTER ({IS_FAILED}) AS failed, count(*) FILTER ({IS_WAITING}) AS pending
    FROM postings WHERE creation >= TIMESTAMPTZ '2024-01-24 00:00:00+00' GROUP BY 1
"""

INTEGRATION_STATS = f"""
    SELECT count(*) FILTER ({IS_LIVE}) AS posted_jobs, count(*) FILTER ({IS_FAILED}) AS failed_jobs,
        count(*) AS total_jobs, (SELECT {BOARD_APPLICATION_COUNT} FROM applicants) AS board_applicants
    FROM postings
"""

RECENT_ACTIVITY = """
    SELECT 'posting' AS kind,
        CAST(row_number() OVER (ORDER BY creation DESC, posting_id) AS INTEGER) AS position,
        posting_id AS record_id, job_id, creation, status, posted_date, board_job_id,
        NULL AS applicant_name
    FROM postings QUALIFY position <= 5
    UNION ALL
    SELECT 'applicant',
        CAST(row_number() OVER (ORDER BY creation DESC, applicant_id) AS INTEGER) AS position,
        applicant_id, job_id, creation, NULL, NULL, NULL, applicant_name
    FROM applicants WHERE source = 'JobBoard' QUALIFY position <= 5
"""

EXPORT_REPORT_CSV = f"""
    SELECT job_id, nullif(job_title, '') AS job_title, nullif(j.company, '') AS company,
        nullif(department, '') AS department, nullif(j.status, '') AS job_status,
        j.creation AS job_created, nullif(p.status, '') AS board_status,
        p.creation AS board_posted, posted_date, nullif(error_message, '') AS error_message,
        (SELECT count(*) FROM applicants a WHERE a.job_id = j.job_id) AS applications,
        (SELECT {BOARD_APPLICATION_COUNT} FROM applicants a WHERE a.job_id = j.job_id) AS board_applications
    FROM jobs j LEFT JOIN postings p USING (job_id) WHERE {in_report_range("j.creation")}
"""
