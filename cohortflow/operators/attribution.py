"""Attribution of consumer events to mortgages.

Engagement events have a consumer id but rarely a mortgage id, so each event is attributed to every
mortgage its consumer holds. Reports aggregate events to a few facts per consumer before joining;
only the event-level tables fan out individual events across links.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.dates import relative_month_number, month_start, window_months
from cohortflow.operators.cohorts import get_emailed_mortgages
from cohortflow.operators.skew import salted_many_to_many_join, salted_join
from cohortflow.operators.staging import Book, filter_consumer_actions
from cohortflow.rules import INTENT

_ATTRIBUTED_COLUMNS = (
    "event_id",
    "applicant_id",
    "mortgage_id",
    "consumer_id",
    "event_alias",
    "event_date",
)


def get_complete_links(applicants: DataFrame, *also: str) -> DataFrame:
    """Return links with non-null ``mortgage_id`` and ``consumer_id``. Duplicate and orphaned links are kept."""
    complete_links = applicants.filter(
        "mortgage_id IS NOT NULL AND consumer_id IS NOT NULL"
    )
    return complete_links.select("mortgage_id", "consumer_id", *also)


def join_holders(
    mortgages: DataFrame, links: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join links to mortgages on ``mortgage_id``. A ``left`` join also keeps unmatched links."""
    return salted_join(links, mortgages, "mortgage_id", how)


def fan_out_facts(
    facts: DataFrame,
    links: DataFrame,
    mortgages: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join per-consumer facts to each mortgage the consumer holds.

    ``facts`` must have a bounded number of rows per consumer, such as one per month. If given, ``mortgages``
    (one row per mortgage) first filters the links and adds its columns, as in ``join_holders``.
    """
    target_links = links if mortgages is None else join_holders(mortgages, links, how)
    return salted_join(target_links, facts, "consumer_id", like=links)


def fan_out_events(
    events: DataFrame,
    links: DataFrame,
    mortgages: DataFrame | None = None,
    also: Sequence[str] = (),
) -> DataFrame:
    """Join each event to all of its consumer's links, ignoring the event's own mortgage id.

    ``also`` lists additional join keys that must match between the event and ``mortgages``.
    """
    target_links = links if mortgages is None else join_holders(mortgages, links)
    return salted_many_to_many_join(
        events.drop("mortgage_id"),
        target_links,
        "consumer_id",
        left_like=events.select("consumer_id", "event_id"),
        right_like=links.select("consumer_id", "mortgage_id"),
        also=also,
    )


def attribute_events(events: DataFrame, applicants: DataFrame) -> DataFrame:
    """Return one row per (event, link) pair with the same consumer. Duplicates and orphaned links are kept."""
    return fan_out_events(
        events, get_complete_links(applicants, "applicant_id")
    ).select(*_ATTRIBUTED_COLUMNS)


def get_relative_month_events(book: Book) -> DataFrame:
    """Return attributed events in months 1 to 3 of an emailed mortgage, with the relative month number."""
    first_emails = get_emailed_mortgages(book.mortgages, book.events).select(
        "mortgage_id", "first_email_date"
    )
    mortgage_months = first_emails.withColumn(
        "event_month", F.explode(window_months("first_email_date"))
    )
    events = book.events.withColumn("event_month", month_start("event_date"))
    attributed = fan_out_events(
        events,
        get_complete_links(book.applicants, "applicant_id"),
        mortgage_months,
        also=["event_month"],
    )
    month_number = relative_month_number("first_email_date", "event_date")
    return attributed.select(
        *_ATTRIBUTED_COLUMNS,
        "first_email_date",
        month_number.alias("months_since_start")
    )


def get_first_intent_dates(events: DataFrame, applicants: DataFrame) -> DataFrame:
    """Return ``first_intent_date`` per linked mortgage id: its holders' earliest intent event, with no date filter."""
    by_consumer = (
        filter_consumer_actions(events, INTENT)
        .groupBy("consumer_id")
        .agg(F.min("event_date").alias("day"))
    )
    attributed = fan_out_facts(by_consumer, get_complete_links(applicants))
    return attributed.groupBy("mortgage_id").agg(
        F.min("day").alias("first_intent_date")
    )


def get_primary_consumers(applicants: DataFrame) -> DataFrame:
    """Return the ``consumer_id`` of the first recorded holder (lowest applicant id) per linked mortgage id."""
    links = get_complete_links(applicants, "applicant_id")
    return links.groupBy("mortgage_id").agg(
        F.min_by("consumer_id", "applicant_id").alias("consumer_id")
    )


def get_consumer_holdings(applicants: DataFrame) -> DataFrame:
    """Flag whether each consumer holds multiple mortgages (``several``), including orphans; null if they hold none.

    Comparing the min and max ids avoids the extra shuffle of a distinct count.
    """
    has_multiple = (F.min("mortgage_id") != F.max("mortgage_id")).alias("several")
    return (
        applicants.filter("consumer_id IS NOT NULL")
        .groupBy("consumer_id")
        .agg(has_multiple)
    )
