"""Explicit schemas for all input tables. Schemas are never inferred from files."""

# Names and types of the job fields in a save event or CSV record.
SAVED_JOB_FIELDS = {
    "job_title": "string",
    "company": "string",
    "department": "string",
    "designation": "string",
    "description": "string",
    "city": "string",
    "state": "string",
    "country": "string",
    "employment_type": "string",
    "experience": "string",
    "lower_range": "decimal(21,9)",
    "upper_range": "decimal(21,9)",
    "currency": "string",
    "post_to_board": "boolean",
    "creation": "timestamp",
}
_SAVED_JOB_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in SAVED_JOB_FIELDS.items()
)

JOB_CSV_SCHEMA = f"change_id bigint, job_id string, status string, {_SAVED_JOB_SCHEMA}"

TABLE_SCHEMAS = {
    # One row per job opening.
    "jobs": """
        job_id string, job_title string, company string, department string, designation string,
        status string, description string, city string, state string, country string,
        employment_type string, experience string, lower_range decimal(21,9),
        upper_range decimal(21,9), currency string, post_to_board boolean, board_job_id string,
        campaign_id string, variant string, creation timestamp, modified timestamp
    """,
    # One row per stored application.
    "applicants": """
        applicant_id string, applicant_name string, email string, phone string, job_id string,
        source string, status string, notes string, cover_letter string, resume_attachment string,
        board_application_id string, board_profile_url string, application_date date,
        creation timestamp
    """,
    # Posting ledger: one row per attempt to publish a job on the job board.
    "postings": """
        posting_id string, job_id string, board_job_id string, status string,
        integration_method string, company string, posted_date timestamp, job_url string,
        xml_feed_included boolean, error_message string, last_sync_date timestamp,
        creation timestamp
    """,
    # One row per A/B test of a job ad.
    "campaigns": """
        campaign_id string, test_name string, status string, base_job_id string,
        test_variable string, start_date date, end_date date, traffic_split int,
        variant_a_title string, variant_a_description string, variant_b_title string,
        variant_b_description string, variant_a_job string, variant_b_job string,
        variant_a_views bigint, variant_b_views bigint
    """,
    # Raw incoming applications. Rows with the same event_id are duplicates.
    "application_events": """
        event_id bigint, received_at timestamp, endpoint string, body binary, signature string
    """,
    # One row per resume download attempt.
    "resumes": """
        fetch_id bigint, resume_url string, fetched_at timestamp, status_code int,
        content_type string, content binary
    """,
    # Job board responses to create-job requests. Rows with the same response_id are duplicates.
    "api_responses": """
        response_id bigint, job_id string, received_at timestamp, status_code int, body string
    """,
    # One row per fetch of a published XML feed.
    "feeds": "feed_id bigint, feed_url string, fetched_at timestamp, status_code int, body string",
    # Save events for jobs and campaigns. Rows with the same change_id are duplicates.
    "record_changes": f"""
        change_id bigint, record_type string, record_id string, changed_at timestamp,
        origin string, status string, job struct<{_SAVED_JOB_SCHEMA}>
    """,
    # One row per queued bulk operation on a set of jobs.
    "bulk_requests": """
        request_id bigint, requested_at timestamp, operation string, new_status string,
        board_action string, job_ids array<string>
    """,
    # One row per HR system user.
    "staff_users": """
        user_id string, email string, user_roles array<struct<role_name string, parenttype string>>
    """,
    # One row per currency or known applicant source.
    "lookups": "lookup_name string, kind string, symbol string",
}
