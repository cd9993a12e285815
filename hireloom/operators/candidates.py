"""Candidate-level analysis: identity resolution, source attribution and related jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.numbers import total
from hireloom.functions.terms import email_key, source_label
from hireloom.functions.text import fill_null, text
from hireloom.operators.graphs import connected_components
from hireloom.operators.joins import skew_join
from hireloom.operators.ranking import min_max_per_key, top_n_per_key
from hireloom.session import shuffle_partitions
from hireloom.sources.scratch import materialize

MIN_PHONE_DIGITS = 7
# An email linked to more phone numbers than this, or vice versa, is treated as an agency contact.
MAX_OWN_CONTACTS = 20
# An email used to apply to more jobs than this is treated as a shared inbox.
MAX_OWN_JOBS = 50
MIN_SHARED_CANDIDATES = 2
RELATED_JOBS = 5
# Limit on the hot-key candidates whose path endpoints are broadcast. Every other candidate has at
# most 0.1% of the applications.
BUSIEST_CANDIDATES = 1_000

_CONTACT = ("email", "phone")


def resolve_identities(applicants: DataFrame) -> DataFrame:
    """Resolve applicants to persons by transitively matching emails and phone numbers.

    Each applicant gets the person's minimum applicant id as `person_id`, and the person's number
    of `applications`. The graph has one node per email (or phone number without an email) rather
    than per applicant, and includes only nodes linked to another by a phone number.
    """
    digits = F.regexp_replace("phone", "[^0-9]+", "")
    contacts = applicants.select(
        "applicant_id",
        text("email:", email_key()).alias("email"),
        F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits).alias("phone"),
    )
    contact_pairs = materialize(
        contacts.select(*_CONTACT).dropna(subset="phone").distinct()
    )
    agencies = materialize(
        contact_pairs.dropna()
        .select(F.explode(F.array(*_CONTACT)).alias("contact"))
        .groupBy("contact")
        .count()
        .filter(F.col("count") > MAX_OWN_CONTACTS)
    )

    # A non-agency phone number has at most MAX_OWN_CONTACTS + 1 rows in its window partition.
    min_node = F.min("node").over(Window.partitionBy("phone"))
    links = _nullify_agency_contacts(contact_pairs, agencies).dropna(subset="phone")
    components = connected_components(
        links.select("node", min_node).toDF("left", "right")
    )

    nodes = _nullify_agency_contacts(contacts, agencies).select("applicant_id", "node")
    applicant_components = materialize(
        skew_join(nodes, materialize(components), ["node"], "left").select(
            "applicant_id", F.coalesce("component", "node").alias("component")
        )
    )
    persons = min_max_per_key(
        applicant_components,
        ["component"],
        F.min("applicant_id").alias("person_id"),
        F.count("*").alias("applications"),
    )
    return skew_join(applicant_components, persons, ["component"], "left").select(
        "applicant_id",
        F.coalesce("person_id", "applicant_id").alias("person_id"),
        fill_null("applications", 1).alias("applications"),
    )


def _nullify_agency_contacts(rows: DataFrame, agencies: DataFrame) -> DataFrame:
    """Set agency emails and phones to null, and add the first remaining contact as `node`."""
    for column in _CONTACT:
        joined = skew_join(
            rows, agencies.withColumnRenamed("contact", column), [column], "left"
        )
        rows = joined.withColumn(
            column, F.when(F.col("count").isNull(), F.col(column))
        ).drop("count")
    return rows.withColumn("node", F.coalesce(*_CONTACT))


def compute_source_attribution(applicants: DataFrame) -> DataFrame:
    """Attribute accepted candidates to sources using first-touch, last-touch and linear models.

    A candidate's path is their applications up to the first accepted one. `first_touch` and
    `last_touch` count the paths that start and end with the source; `linear_credit` splits each
    path equally among its applications. `candidates` counts all candidates by their first source.

    Applications are shuffled once, for a window partitioned by candidate. The most active
    candidates could cause skew, so their first and accepted applications are precomputed and their
    rows are salted.
    """
    touches = applicants.select(
        email_key(),
        F.struct("creation", "applicant_id", source_label()).alias("touch"),
        (F.col("status") == "Accepted").alias("accepted"),
    ).filter(F.col("email_key").isNotNull())
    touch = F.col("touch")
    first_touch = F.min(touch)
    hire_touch = F.min(F.when(F.col("accepted"), touch))
    endpoints = first_touch.alias("first"), hire_touch.alias("hire")
    hot_keys = min_max_per_key(
        _filter_most_active_candidates(touches), ["email_key"], *endpoints
    )
    enriched = skew_join(touches, F.broadcast(hot_keys), ["email_key"], "left")
    enriched = enriched.withColumn(
        "scatter", F.when(F.col("first").isNotNull(), F.hash(touch))
    )
    # An explicit partition count stops Spark from coalescing partitions into larger sorts.
    enriched = enriched.repartition(
        shuffle_partitions(applicants.sparkSession), "email_key", "scatter"
    )
    candidate_window = Window.partitionBy("email_key", "scatter")
    journeys = enriched.withColumns(
        {
            "first": F.coalesce("first", first_touch.over(candidate_window)),
            "hire": F.coalesce("hire", hire_touch.over(candidate_window)),
        }
    )

    is_first = touch == F.col("first")
    on_path = touch <= F.col("hire")
    # Only rows on a path need the candidate key; all other rows are aggregated by source alone.
    path_key = F.when(on_path, F.col("email_key")).alias("path")
    source_counts = journeys.groupBy(path_key, "touch.source").agg(
        F.count_if(is_first).alias("candidates"),
        F.count_if(is_first & on_path).alias("first_touch"),
        F.count_if(touch == F.col("hire")).alias("last_touch"),
        F.count_if(on_path).alias("on_path"),
    )
    # Each window partition has one row per source, regardless of path length.
    path_length = F.sum("on_path").over(Window.partitionBy("path"))
    return (
        source_counts.withColumn("linear_credit", F.try_divide("on_path", path_length))
        .groupBy("source")
        .agg(*map(total, ("candidates", "first_touch", "last_touch", "linear_credit")))
    )


def _filter_most_active_candidates(rows: DataFrame) -> DataFrame:
    """Keep rows of the top `BUSIEST_CANDIDATES`, counting by hash to avoid shuffling emails."""
    key_hash = F.xxhash64("email_key")
    counts = rows.groupBy(key_hash.alias("busy_hash")).count()
    hot_keys = counts.orderBy(F.desc("count"), "busy_hash").limit(BUSIEST_CANDIDATES)
    return rows.join(F.broadcast(hot_keys), key_hash == F.col("busy_hash"), "left_semi")


def find_related_jobs(
    applicants: DataFrame, jobs: DataFrame, limit: int = RELATED_JOBS
) -> DataFrame:
    """Return the jobs that share the most candidates with each job, with Jaccard similarity.

    Shared inboxes are detected by count and excluded before `collect_list`. This bounds each list
    at `MAX_OWN_JOBS`, so the number of pairs grows linearly with the number of applications.
    """
    applications = applicants.select(email_key(), "job_id").dropna().distinct()
    applications = materialize(
        skew_join(applications, jobs.select("job_id"), ["job_id"], "left_semi")
    )
    shared_inboxes = (
        applications.groupBy("email_key").count().filter(F.col("count") > MAX_OWN_JOBS)
    )
    job_lists = materialize(
        skew_join(applications, shared_inboxes, ["email_key"], "left_anti")
        .groupBy("email_key")
        .agg(F.sort_array(F.collect_list("job_id")).alias("job_ids"))
        .drop("email_key")
    )

    exploded_jobs = job_lists.select(
        "job_ids", F.posexplode("job_ids").alias("index", "one")
    )
    candidate_counts = exploded_jobs.groupBy("one").count()
    remaining_jobs = F.slice("job_ids", F.col("index") + 2, MAX_OWN_JOBS)
    pairs = (
        exploded_jobs.select("one", F.explode(remaining_jobs).alias("other"))
        .groupBy("one", "other")
        .agg(F.count("*").alias("shared_candidates"))
        .filter(F.col("shared_candidates") >= MIN_SHARED_CANDIDATES)
    )
    for side in ("one", "other"):
        pairs = skew_join(
            pairs, candidate_counts.toDF(side, f"{side}_audience"), [side]
        )

    def build_pair(job_col: str, related_col: str) -> Column:
        return F.struct(
            F.col(job_col).alias("job_id"), F.col(related_col).alias("related_job_id")
        )

    overlap = F.col("shared_candidates")
    symmetric_pairs = pairs.select(
        F.inline(F.array(build_pair("one", "other"), build_pair("other", "one"))),
        overlap,
        (overlap / (F.col("one_audience") + F.col("other_audience") - overlap)).alias(
            "similarity"
        ),
    )
    order_by = [overlap.desc(), F.desc("similarity"), "related_job_id"]
    return top_n_per_key(symmetric_pairs, ["job_id"], order_by, limit).select(
        "job_id", "position", "related_job_id", "shared_candidates", "similarity"
    )
