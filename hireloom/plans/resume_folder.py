"""Ingest resumes from a download folder and store them as private site files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.operators import resume_copies, resumes
from hireloom.operators.intake import applicant_id_of_event
from hireloom.operators.joins import lacking, matching
from hireloom.plans import intake
from hireloom.settings import Settings
from hireloom.sources import files
from hireloom.sources.scratch import materialize
from hireloom.sources.warehouse import Transaction

# Manifest of download attempts. `file` is the file name relative to the download folder.
LISTING_SCHEMA = """
    fetch_id bigint, resume_url string, fetched_at timestamp, status_code int, content_type string,
    file string
"""
_STORED_COLUMNS = (
    "event_id",
    "fetch_id",
    "file_name",
    "resume_attachment",
    "file_size",
    "sha256",
)


def store_resume_files(
    tx: Transaction, settings: Settings, downloads: str, listing: DataFrame, site: str
) -> DataFrame:
    """Ingest new applications and copy each applicant's resume to the site folder.

    Uses the first successful download of each resume URL in `listing`, however late it arrives.
    The path is set on the applicant only once the file is fully copied; the resume stays pending if
    the file is missing from `downloads`. Returns the rows this run upserts into `site_resumes`.
    """
    intake.take_in_applications(tx, settings, with_resumes=False)
    links = tx.read_or_empty("applicant_resumes", intake.RESUME_LINK_SCHEMA).drop(
        "fetch_id"
    )
    matched = resumes.with_first_download(links, listing).dropna(subset="fetch_id")
    pending = tx.not_in("site_resumes", matched, ["event_id", "fetch_id"])
    pending_files = resumes.with_file_names(pending, F.col("candidate_name"))
    folders = (files.qualify_path(tx.spark, folder) for folder in (downloads, site))
    copied = materialize(resume_copies.copy_downloads(pending_files, listing, *folders))

    if not copied.isEmpty():
        if tx.has("site_resumes"):
            existing = matching(tx.read("site_resumes"), copied, ["event_id"])
            superseded = lacking(existing, copied, ["resume_attachment"])
            path = F.col("resume_attachment").alias("path")
            tx.append(
                "resumes_to_erase", superseded.select(applicant_id_of_event(), path)
            )
        intake.link_resumes(tx, copied)
    tx.upsert("site_resumes", copied.select(*_STORED_COLUMNS), ["event_id"])
    return copied.select(*_STORED_COLUMNS)
