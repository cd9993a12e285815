"""Deployment settings and report date ranges."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

XML_FEED = "XML_FEED"
API = "API"
THIRD_PARTY = "THIRD_PARTY"

REPORT_DAYS = 30
# Path of the XML feed that the board fetches, relative to the careers site root.
FEED_PATH = "files/jobs.xml"


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time.min, timezone.utc)


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of UTC dates from `first` to `last`. None leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def holds(self, timestamp_col: str) -> Column:
        """Build a range predicate from plain comparisons, which support Parquet filter pushdown."""
        condition = F.lit(True)
        if self.first is not None:
            condition &= F.col(timestamp_col) >= start_of_day(self.first)
        if self.last is not None:
            condition &= F.col(timestamp_col) < start_of_day(
                self.last + timedelta(days=1)
            )
        return condition

    @property
    def label(self) -> str:
        """The range as a string that is safe to use in a directory name."""
        return f"{self.first or 'open'}_{self.last or 'open'}"


ALL_TIME = DateRange()


@dataclass(frozen=True)
class Settings:
    """Configuration for a single run.

    Attributes:
        as_of: Logical run time. Batch jobs never read the system clock, so reruns are
            deterministic. A naive datetime is treated as UTC.
        site_url: Base URL of the careers site, used for application, review and feed links.
        board: The job board's name, as it appears in `applicants.source`.
        auto_posting: If False, all posting is disabled, including manual posting.
        method: Board integration method: `XML_FEED` or `API`. Others produce `Error` postings.
        publisher: Publisher name in the header of a rebuilt feed.
        company_url: The employer's home page, if different from `site_url`.
        contact_email: Recipient of all notifications and alerts.
        webhook_secret: Secret that the board uses to sign application webhooks.
        former_secrets: Rotated secrets, accepted only when replaying rejected events.
        check_signatures: Must be explicitly disabled to run without a secret.
        retention_days: Days to retain a candidate's data after their last application.
        export_key: Key used to derive pseudonyms in analyst exports.
        smallest_group: Minimum number of candidates for a group to appear in an analyst export.
    """

    as_of: datetime
    site_url: str
    board: str = "JobBoard"
    auto_posting: bool = False
    method: str = XML_FEED
    publisher: str | None = None
    company_url: str | None = None
    contact_email: str | None = None
    webhook_secret: str | None = field(default=None, repr=False)
    check_signatures: bool = True
    retention_days: int = 60
    export_key: str | None = field(default=None, repr=False)
    smallest_group: int = 5
    former_secrets: tuple[str, ...] = field(default=(), repr=False)

    def __post_init__(self) -> None:
        aware_as_of = (
            self.as_of if self.as_of.tzinfo else self.as_of.replace(tzinfo=timezone.utc)
        )
        object.__setattr__(self, "as_of", aware_as_of.astimezone(timezone.utc))
        object.__setattr__(self, "site_url", self.site_url.rstrip("/"))
        if isinstance(self.former_secrets, str) or not all(self.former_secrets):
            raise ValueError(
                "former_secrets must be a list of keys, none of them empty"
            )
        object.__setattr__(self, "former_secrets", tuple(self.former_secrets))
        if self.retention_days < 1:
            raise ValueError("retention_days must be at least 1")

    @property
    def feed_url(self) -> str:
        """The URL from which the board fetches the XML feed."""
        return f"{self.site_url}/{FEED_PATH}"

    @property
    def publisher_url(self) -> str:
        """The employer's home page, falling back to the careers site."""
        return self.company_url or self.site_url

    def days_ago(self, days: int) -> datetime:
        """Return `as_of` minus the given number of days."""
        return self.as_of - timedelta(days=days)

    def report_range(
        self, first: date | None = None, last: date | None = None
    ) -> DateRange:
        """Return the report date range, defaulting missing bounds to those of the last 30 days."""
        return DateRange(
            first or self.days_ago(REPORT_DAYS).date(), last or self.as_of.date()
        )
