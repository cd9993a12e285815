"""DuckDB reference SQL for generated feeds. Fetched feeds are omitted: DuckDB can't parse them."""

from hireloom.queries.common_sql import (
    APPLICATION_URL,
    HAS_SALARY,
    IS_LIVE,
    LOCATION,
    UNPOSTED_JOBS,
    format_amount,
    to_utc,
)

_FEED_DATE_FORMAT = "'%a, %d %b %Y %H:%M:%S GMT'"


def _strip_invalid_xml_chars(text: str) -> str:
    """Return a SQL expression that removes invalid XML characters from `text`."""
    return rf"regexp_replace({text}, '[^\t\n\r -\x{{FFFD}}\x{{10000}}-\x{{10FFFF}}]', '', 'g')"


def feed_entries_sql(jobs: str) -> str:
    """Return SQL that selects one feed entry per row of the `jobs` relation."""
    return f"""
    SELECT job_id AS referencenumber, coalesce({_strip_invalid_xml_chars("job_title")}, '') AS title,
        coalesce(strftime({to_utc("creation")}, {_FEED_DATE_FORMAT}), '') AS date, {APPLICATION_URL} AS url,
        coalesce({_strip_invalid_xml_chars("company")}, '') AS company, {_strip_invalid_xml_chars(LOCATION)} AS city,
        coalesce({_strip_invalid_xml_chars("description")}, '') AS description,
        coalesce({_strip_invalid_xml_chars("employment_type")}, 'Full-time') AS jobtype,
        CASE WHEN {HAS_SALARY}
            THEN {format_amount("lower_range")} || '-' || {format_amount("upper_range")} END AS salary
    FROM {jobs}
    """


REBUILD_FEED = feed_entries_sql(
    f"jobs SEMI JOIN (SELECT * FROM postings WHERE {IS_LIVE}) USING (job_id)"
)

APPEND_FEED = f"""
    WITH added AS (
        SELECT *, CASE WHEN creation < TIMESTAMPTZ '2024-01-01 00:00:00+00'
            THEN TIMESTAMP '2024-01-01' ELSE TIMESTAMP '2024-01-31' END AS run
        FROM ({UNPOSTED_JOBS})
    )
    SELECT job_id AS referencenumber, {_strip_invalid_xml_chars("job_title")} AS title,
        strftime(run, {_FEED_DATE_FORMAT}) AS date,
        {_strip_invalid_xml_chars("nullif(designation, '')")} AS category,
        {_strip_invalid_xml_chars("nullif(experience, '')")} AS experience,
        first_value(coalesce({_strip_invalid_xml_chars("company")}, '')) OVER (ORDER BY run, job_id) AS publisher,
        strftime(max(run) OVER (), {_FEED_DATE_FORMAT}) AS last_build_date
    FROM added
"""
