"""DuckDB reference SQL for the A/B test queries."""

from hireloom.queries.common_sql import AS_OF
from hireloom.queries.feeds_sql import REBUILD_FEED, feed_entries_sql

_VALIDATED_CAMPAIGNS = """
    WITH based AS (
        SELECT campaigns.*, jobs AS base,
            coalesce(variant_a_title, '') = '' AND jobs.job_id IS NOT NULL AS by_default
        FROM campaigns LEFT JOIN jobs ON jobs.job_id = base_job_id
    ), filled AS (
        SELECT * REPLACE (
            if(by_default, base.job_title, variant_a_title) AS variant_a_title,
            if(by_default, base.description, variant_a_description) AS variant_a_description,
            if(by_default AND coalesce(variant_b_title, '') = '',
                base.job_title || ' (Variant B)', variant_b_title) AS variant_b_title)
        FROM based
    )
    SELECT *, CASE
        WHEN start_date >= end_date THEN 'End date must be after start date'
        WHEN traffic_split < 10 OR traffic_split > 90
            THEN 'Traffic split must be between 10% and 90%'
        WHEN test_variable = 'Job Title' AND variant_a_title IS NOT DISTINCT FROM variant_b_title
            THEN 'Variant A and B titles must be different for testing'
        WHEN test_variable = 'Job Description'
            AND variant_a_description IS NOT DISTINCT FROM variant_b_description
            THEN 'Variant A and B descriptions must be different for testing'
        END AS error
    FROM filled
"""

VALIDATE_CAMPAIGNS = f"""
    SELECT campaign_id, variant_a_title, variant_a_description, variant_b_title,
        error IS NULL AS valid, error
    FROM ({_VALIDATED_CAMPAIGNS})
"""

START_CAMPAIGNS = f"""
    SELECT campaign_id, variant,
        'JOB-' || left(sha256(campaign_id || chr(31) || variant), 32) AS job_id,
        if(variant = 'Variant A', variant_a_title, variant_b_title) AS job_title,
        if(variant = 'Variant A', variant_a_description, variant_b_description) AS description,
        true AS post_to_board, base.company, base.department, base.status,
        base.lower_range, base.upper_range
    FROM (SELECT *, unnest(['Variant A', 'Variant B']) AS variant FROM ({_VALIDATED_CAMPAIGNS})) c
    WHERE c.status = 'Planning' AND base.job_id IS NOT NULL AND error IS NULL
"""

LAUNCH_CAMPAIGNS = f"""
    WITH arms AS (
        SELECT started.*, city, state, country, employment_type, creation
        FROM ({START_CAMPAIGNS}) started JOIN campaigns USING (campaign_id)
        JOIN jobs ON jobs.job_id = base_job_id
    )
    SELECT campaign_id, variant, job_id, job_id AS board_job_id, 'Active' AS campaign_status,
        'Posted' AS posting_status, {AS_OF} AS posted_date, entry.title AS feed_title,
        entry.description AS feed_description, entry.city AS feed_city,
        count(*) OVER () + (SELECT count(*) FROM ({REBUILD_FEED})) AS feed_entries
    FROM arms JOIN ({feed_entries_sql("arms")}) entry ON referencenumber = job_id
"""


def _applications(variant: str, end_date: str) -> str:
    """Return SQL counting a variant's applications from the campaign start through `end_date`."""
    return f"""(
        SELECT count(*) FROM applicants WHERE job_id = nullif(variant_{variant}_job, '')
        AND application_date BETWEEN start_date AND {end_date})"""


# All campaigns, with each variant's application count in columns `a` and `b`.
ARM_COUNTS = f"""
    SELECT *, {_applications("a", "end_date")} AS a, {_applications("b", "end_date")} AS b
    FROM campaigns
"""

EVALUATE_CAMPAIGNS = f"""
    SELECT campaign_id, a AS a_applications, b AS b_applications,
        a / 100 * 100 AS a_rate, b / 100 * 100 AS b_rate,
        CASE WHEN variant_a_job <> '' AND variant_b_job <> ''
            THEN (a - b) * (a - b) / nullif(a + b, 0) END AS chi_square,
        coalesce(chi_square > 3.84, false) AS significant,
        if(significant, 95, coalesce(chi_square / 3.84 * 95, 0)) AS confidence_level,
        CASE WHEN NOT significant THEN 'No Significant Difference'
            WHEN a > b THEN 'Variant A' ELSE 'Variant B' END AS winner
    FROM ({ARM_COUNTS}) WHERE status = 'Completed'
"""

CLONE_WINNERS = f"""
    WITH winners AS (
        SELECT campaign_id, CASE winner WHEN 'Variant A' THEN variant_a_job
            WHEN 'Variant B' THEN variant_b_job END AS winning_job_id
        FROM ({EVALUATE_CAMPAIGNS}) JOIN campaigns USING (campaign_id)
    )
    SELECT winners.campaign_id,
        CASE WHEN winning_job_id IS NULL THEN 'no_winner' WHEN job_id IS NULL THEN 'job_missing'
            ELSE 'cloned' END AS outcome,
        winning_job_id,
        'JOB-' || left(sha256(winners.campaign_id || chr(31) || 'cloned' || chr(31) || job_id), 32)
            AS new_job_id,
        job_title || ' (Optimized)' AS job_title, company, description, post_to_board
    FROM winners LEFT JOIN jobs ON job_id = winning_job_id
"""

_CLONED_WINNERS = f"""
    SELECT campaign_id, if(winning_job_id = variant_a_job, 'Variant A', 'Variant B') AS variant,
        new_job_id AS job_id, job_title, post_to_board AS flagged
    FROM ({CLONE_WINNERS}) JOIN campaigns USING (campaign_id) WHERE outcome = 'cloned'
"""

ROLL_OUT_WINNERS = f"""
    WITH early AS (
        SELECT * FROM applicants WHERE creation < TIMESTAMPTZ '2024-01-04 00:00:00+00'
    ), runs AS (
        SELECT *, 1 AS run FROM (WITH applicants AS (SELECT * FROM early) {_CLONED_WINNERS})
        UNION ALL
        SELECT *, 2 FROM ({_CLONED_WINNERS})
    )
    SELECT campaign_id, variant, job_id, min(run) AS cloned_in_run, job_title,
        flagged AND max(run) = 2 AS post_to_board,
        CASE WHEN flagged THEN if(max(run) = 2, 'Posted', 'Removed') END AS posting_status,
        flagged AND max(run) = 2 AS in_feed
    FROM runs GROUP BY campaign_id, variant, job_id, job_title, flagged
"""

CAMPAIGN_DAILY_SIGNIFICANCE = f"""
    WITH days AS (
        SELECT *, start_date + CAST(
            unnest(range(least(end_date, DATE '2024-01-31') - start_date + 1)) AS INTEGER) AS day
        FROM campaigns
        WHERE status IN ('Active', 'Completed') AND variant_a_job <> '' AND variant_b_job <> ''
    ), tested AS (
        SELECT campaign_id, day, a AS a_total, b AS b_total,
            (a - b) * (a - b) / nullif(a + b, 0) AS chi_square,
            coalesce(chi_square > 3.84, false) AS significant
        FROM (
            SELECT *, {_applications("a", "day")} AS a, {_applications("b", "day")} AS b FROM days)
    )
    SELECT *, min(day) FILTER (significant) OVER (PARTITION BY campaign_id ORDER BY day)
        AS first_significant_day
    FROM tested
"""

CAMPAIGN_TRAFFIC_CHECK = """
    SELECT campaign_id, traffic_split AS planned_a_pct, a / (a + b) * 100 AS actual_a_pct,
        pow(a - due, 2) / due + pow(a - due, 2) / (a + b - due) AS chi_square,
        chi_square > 10.83 AS mismatch
    FROM (
        SELECT *, variant_a_views AS a, variant_b_views AS b, (a + b) * (traffic_split / 100) AS due
        FROM campaigns)
    WHERE status IN ('Active', 'Completed') AND variant_a_job <> '' AND variant_b_job <> ''
        AND a >= 0 AND b >= 0 AND a + b > 0 AND traffic_split BETWEEN 1 AND 99
"""

JOB_LINEAGE = """
    WITH RECURSIVE links AS (
        SELECT child.job_id, parent.job_id AS parent_id
        FROM jobs child JOIN campaigns USING (campaign_id)
        JOIN jobs parent ON parent.job_id = base_job_id
    ), tree AS (
        SELECT job_id, job_id AS root_job_id, 0 AS depth FROM jobs ANTI JOIN links USING (job_id)
        UNION ALL
        SELECT links.job_id, root_job_id, depth + 1 FROM tree JOIN links ON parent_id = tree.job_id
    ), families AS (
        SELECT root_job_id, count(applicant_id) AS family_applications
        FROM tree LEFT JOIN applicants USING (job_id) GROUP BY root_job_id
    )
    SELECT job_id, root_job_id, depth, family_applications, root_job_id IS NULL AS in_cycle
    FROM jobs LEFT JOIN tree USING (job_id) LEFT JOIN families USING (root_job_id)
"""
