"""Build HR notifications as outbox rows. A separate mailer is responsible for sending them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.terms import UNKNOWN
from hireloom.functions.text import empty_to_null, is_filled, fill_null, text
from hireloom.settings import Settings
from hireloom.sources.tables import create_local_df

HR_ROLES = ("HR Manager", "HR User")


def recipients(staff_users: DataFrame, settings: Settings) -> DataFrame:
    """Return the distinct `email` of the contact and all users with a directly assigned HR role."""

    def is_direct_hr_role(role: Column) -> Column:
        return role["role_name"].isin(*HR_ROLES) & (role["parenttype"] == "User")

    hr_team = staff_users.filter(F.exists("user_roles", is_direct_hr_role)).select(
        "email"
    )
    contact = create_local_df(
        staff_users.sparkSession, [(settings.contact_email,)], "email string"
    )
    return contact.union(hr_team).filter(is_filled("email")).distinct()


def build_applicant_messages(
    applicants: DataFrame, staff_users: DataFrame, settings: Settings
) -> DataFrame:
    """Build one message per applicant to the sorted recipient list, or none if it is empty."""
    email_list = F.array_join(F.sort_array(F.collect_set("email")), ",")
    addresses = recipients(staff_users, settings).agg(email_list).scalar()
    rendered = render_message_texts(applicants, settings)
    messages = rendered.select(
        "applicant_id", addresses.alias("recipients"), *rendered.columns[1:]
    )
    return messages.filter(F.col("recipients") != "")


def render_message_texts(applicants: DataFrame, settings: Settings) -> DataFrame:
    """Render the notification subject and content fields for each applicant."""
    review_url = text(f"{settings.site_url}/app/job-applicant/", F.col("applicant_id"))
    return applicants.select(
        "applicant_id",
        text("New Job Application: ", fill_null("applicant_name", UNKNOWN)).alias(
            "subject"
        ),
        *(
            fill_null(empty_to_null(name), "Not provided").alias(name)
            for name in ("email", "phone")
        ),
        "job_id",
        review_url.alias("review_url"),
    )


def failure_message() -> Column:
    """Return the alert text for `failed_count` postings, or null if there are no failures."""
    failed_count = F.col("failed_count")
    return F.when(failed_count > 0, text("Failed jobs in last 24hrs: ", failed_count))
