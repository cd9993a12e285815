"""Build requests and parse responses for the board's create-job API. A client makes the call."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.payloads import json_object
from hireloom.functions.terms import HTTP_OK, UNKNOWN_ERROR, has_salary
from hireloom.functions.text import is_filled, fill_null, text
from hireloom.operators.listings import normalize_jobs
from hireloom.settings import Settings

# Maps internal employment types to the board's values. Unmapped types default to full-time.
EMPLOYMENT_TYPES = {
    "Full-time": "FULL_TIME",
    "Part-time": "PART_TIME",
    "Contract": "CONTRACT",
    "Temporary": "TEMPORARY",
    "Internship": "INTERNSHIP",
}

# Schema for the subset of response fields that we use.
RESPONSE_SCHEMA = """
    data struct<createJob struct<
        job struct<sourcedPostingId string, jobUrl string>,
        errors array<struct<message string>>
    >>
"""


def build_requests(jobs: DataFrame, settings: Settings) -> DataFrame:
    """Build each job's JSON request `body`, with the derived values as separate columns."""
    type_mapping = F.create_map(
        *map(F.lit, chain.from_iterable(EMPLOYMENT_TYPES.items()))
    )
    board_type = F.try_element_at(type_mapping, F.col("employment_type"))
    salary_present = has_salary("salary_min", "salary_max")
    salary_cols = {"min": "salary_min", "max": "salary_max", "currency": "currency"}
    records = normalize_jobs(jobs, settings).withColumn(
        "employment_type", fill_null(board_type, EMPLOYMENT_TYPES["Full-time"])
    )

    payload = F.struct(
        "title",
        "description",
        "location",
        F.col("employment_type").alias("employmentType"),
        F.col("application_url").alias("applicationUrl"),
        F.col("external_id").alias("externalId"),
        F.col("company").alias("companyName"),
    )
    payload_with_salary = payload.withField(
        "salary",
        F.struct(*(F.col(column).alias(key) for key, column in salary_cols.items())),
    )
    # A missing company is sent as null, but a missing salary must be omitted entirely.
    body_with_salary, body_without_salary = (
        F.to_json(F.struct(request.alias("input")), {"ignoreNullFields": "false"})
        for request in (payload_with_salary, payload)
    )
    return records.select(
        F.col("external_id").alias("job_id"),
        F.when(salary_present, body_with_salary)
        .otherwise(body_without_salary)
        .alias("body"),
        "employment_type",
        "location",
        *(
            F.when(salary_present, F.col(column)).alias(column)
            for column in salary_cols.values()
        ),
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return one row per response with its `outcome` and the created posting or `error`."""
    status = F.col("status_code")
    job = F.col("answer.data.createJob.job")
    errors = F.col("answer.data.createJob.errors")
    outcome = (
        F.when(status.isNull(), "no_response")
        .when(status != HTTP_OK, "http_error")
        .when(F.col("answer").isNull(), "malformed")
        .when(F.size(errors) > 0, "refused")
        .when(is_filled(job["sourcedPostingId"]), "ok")
        .otherwise("no_id")
    )
    success = F.col("outcome") == "ok"
    error = (
        F.when(
            F.col("outcome") == "http_error",
            text("HTTP ", status, ": ", fill_null("body", "")),
        )
        .when(F.col("outcome") == "refused", F.array_join(errors["message"], "; ", ""))
        .when(~success, UNKNOWN_ERROR)
    )
    return (
        responses.withColumn("answer", json_object("body", RESPONSE_SCHEMA))
        .withColumn("outcome", outcome)
        .select(
            "response_id",
            "job_id",
            "received_at",
            "outcome",
            success.alias("success"),
            F.when(success, job["sourcedPostingId"]).alias("board_job_id"),
            F.when(success, job["jobUrl"]).alias("job_url"),
            error.alias("error"),
        )
        .distinct()
    )


def aggregate_responses_by_job(responses: DataFrame) -> DataFrame:
    """Aggregate classified responses into `attempts`, `first_success` and `last_answer` per job."""
    order_cols = ("received_at", "response_id")
    successful_response = F.when(
        F.col("success"), F.struct(*order_cols, "board_job_id", "job_url")
    )
    return responses.groupBy("job_id").agg(
        F.count("*").alias("attempts"),
        F.min(successful_response).alias("first_success"),
        F.max(F.struct(*order_cols, "error")).alias("last_answer"),
    )
