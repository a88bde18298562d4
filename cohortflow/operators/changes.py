"""Change detection for incremental extracts. Mortgages and applicants keep the latest version; events keep the first."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.dates import month_start
from cohortflow.operators.lookup import bloom_prefilter
from cohortflow.operators.reshape import first_per_key, last_per_key
from cohortflow.operators.skew import force_sort_merge_join


def mark_as_initial_extract(df: DataFrame) -> DataFrame:
    """Add a null ``extract_date`` to full extract rows. Null is treated as older than any date."""
    return df.withColumn("extract_date", F.lit(None).cast("date"))


def get_newer_records(existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return the latest update per key, unless ``existing`` has a row from the same or a later extract."""
    existing_versions = existing.select(key, "last_extract_date").filter(
        "last_extract_date IS NOT NULL"
    )
    return (
        last_per_key(updates, [key], "extract_date")
        .join(force_sort_merge_join(existing_versions), key, "left")
        .filter("last_extract_date IS NULL OR extract_date > last_extract_date")
        .withColumn("last_extract_date", F.col("extract_date"))
        .drop("extract_date")
    )


def get_latest_records(full_extract: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the full extract with the latest update per key upserted. The first column is the key."""
    key = full_extract.columns[0]
    latest = last_per_key(updates, [key], "extract_date")
    return full_extract.join(latest, key, "left_anti").unionByName(
        latest, allowMissingColumns=True
    )


def filter_active_applicants(applicants: DataFrame) -> DataFrame:
    """Filter out soft-deleted applicants."""
    return applicants.filter("is_removed IS NOT TRUE")


def get_new_events(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the first version of each event in ``updates`` whose id is not in ``existing``.

    Only the id column of ``existing`` is read, and a Bloom filter limits its shuffle to possible matches.
    """
    candidate_ids = bloom_prefilter(
        existing.select("event_id"), updates, "event_id"
    ).distinct()
    return first_per_key(updates, ["event_id"], "extract_date").join(
        force_sort_merge_join(candidate_ids), "event_id", "left_anti"
    )


def find_backdated_assignments(cohorts: DataFrame, emails: DataFrame) -> DataFrame:
    """Return updated cohort rows where ``first_emails`` of new events gives a first or earlier email date."""
    email_dates = emails.selectExpr("mortgage_id", "first_email_date AS sent")
    return (
        cohorts.join(email_dates, "mortgage_id")
        .filter("first_email_date IS NULL OR sent < first_email_date")
        .withColumns(
            {"first_email_date": F.col("sent"), "cohort_month": month_start("sent")}
        )
        .drop("sent")
    )


def detect_cohort_changes(cohorts: DataFrame, old: str, new: str) -> DataFrame:
    """Classify the cohort change for mortgages whose ``old`` and ``new`` first email date columns differ."""
    month_changed = month_start(old) != month_start(new)
    return cohorts.filter(~F.col(old).eqNullSafe(F.col(new))).select(
        "mortgage_id",
        F.col(old).alias("old_first_email_date"),
        F.col(new).alias("new_first_email_date"),
        month_start(old).alias("old_cohort_month"),
        month_start(new).alias("new_cohort_month"),
        F.when(F.isnull(old), "added")
        .when(month_changed, "moved")
        .otherwise("earlier_in_month")
        .alias("change_kind"),
    )


def build_state_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a new version for each mortgage state change.

    ``snapshots`` must be unique by mortgage and extract date, so each window partition has one row per extract.
    """
    window = Window.partitionBy("mortgage_id").orderBy(
        F.asc_nulls_first("extract_date")
    )
    row_number = F.row_number().over(window)
    state = F.col("mortgage_state")
    valid_to = F.lead("extract_date").over(window)
    return (
        snapshots.withColumn(
            "starts", (row_number == 1) | ~state.eqNullSafe(F.lag(state).over(window))
        )
        .filter("starts")
        .select(
            "mortgage_id",
            row_number.alias("version_number"),
            state,
            F.col("extract_date").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )
