"""DuckDB SQL fragments shared by the reference queries. All assume the `EXAMPLE` settings."""

from hireloom.queries.common import EXAMPLE

AS_OF = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"
IS_LIVE = "status IN ('Posted', 'Active')"
IS_FAILED = "status IN ('Error', 'Failed')"
IS_WAITING = "status IN ('Draft', 'Pending')"
BOARD_APPLICATION_COUNT = "count(*) FILTER (source = 'JobBoard')"
EMAIL_KEY = "nullif(lower(trim(email, ' ')), '')"
LOCATION = "concat_ws(', ', nullif(city, ''), nullif(state, ''), nullif(country, ''))"
APPLICATION_URL = "'https://jobs.example.com/jobs/' || job_id"
HAS_SALARY = "lower_range <> 0 AND upper_range <> 0"
UNPOSTED_JOBS = (
    "SELECT * FROM jobs ANTI JOIN postings USING (job_id) WHERE post_to_board"
)


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def day_of(timestamp: str) -> str:
    """Return SQL for a timestamp's UTC date."""
    return f"CAST({to_utc(timestamp)} AS DATE)"


def week_of(timestamp: str) -> str:
    """Return SQL for the start date (Monday) of a timestamp's UTC week."""
    return f"CAST(date_trunc('week', {to_utc(timestamp)}) AS DATE)"


def in_report_range(timestamp: str) -> str:
    """Return a SQL predicate that checks whether a timestamp is within the last 30 days."""
    return f"{day_of(timestamp)} BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'"


def format_amount(amount: str) -> str:
    """Return SQL that strips trailing zeros from a decimal, keeping at least one decimal place."""
    return rf"regexp_replace(CAST({amount} AS VARCHAR), '(\.[0-9]+?)0*$', '\1')"


def json_object(text: str) -> str:
    """Return SQL that evaluates to `text` if it is a valid JSON object, otherwise null."""
    is_object = f"json_type(CASE WHEN json_valid({text}) THEN {text} END) = 'OBJECT'"
    return f"CASE WHEN {is_object} THEN {text} END"


def hmac(message: str, secret: str) -> str:
    """Return SQL for the hex HMAC-SHA256 of a binary value. `secret` must be at most 64 bytes."""
    padded_key = secret.encode().ljust(64, b"\0")
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in padded_key).hex() for pad in (0x36, 0x5C)
    )
    return f"sha256(unhex('{outer_key}') || unhex(sha256(unhex('{inner_key}') || {message})))"


# Deduplicated events, with the JSON body in `doc` and signature validity in `signed`.
EVENTS = f"""
    SELECT *, {json_object("try(decode(body))")} AS doc,
        signature IS NOT DISTINCT FROM
            'sha256=' || {hmac("coalesce(body, ''::BLOB)", EXAMPLE.webhook_secret)} AS signed
    FROM (SELECT *, count(*) AS copies FROM application_events GROUP BY ALL)
"""
