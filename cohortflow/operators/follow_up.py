"""Adviser follow-up lists and alerts for open mortgages whose holders have declared intent."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.dates import descending_time_key
from cohortflow.operators.attribution import (
    get_complete_links,
    join_holders,
    fan_out_events,
    fan_out_facts,
)
from cohortflow.operators.cohorts import in_state
from cohortflow.operators.ordering import add_row_numbers
from cohortflow.operators.staging import Book, filter_consumer_actions
from cohortflow.rules import AS_OF, INTENT, OPEN


def build_follow_up_list(book: Book, as_of: date = AS_OF) -> DataFrame:
    """Return open mortgages with an intent on or before ``as_of``, ranked per lender by most recent intent."""
    latest_by_consumer = (
        filter_consumer_actions(book.events, INTENT)
        .filter(F.col("event_date") <= as_of)
        .groupBy("consumer_id")
        .agg(F.max(F.struct("event_time", "event_id", "consumer_id")).alias("latest"))
    )
    attributed_intents = fan_out_facts(
        latest_by_consumer, get_complete_links(book.applicants)
    )
    latest_by_mortgage = attributed_intents.groupBy("mortgage_id").agg(
        F.max("latest").alias("latest")
    )
    intent_time = F.col("latest.event_time")
    as_of_date = F.lit(as_of)
    follow_ups = (
        book.mortgages.filter(in_state(OPEN))
        .join(latest_by_mortgage, "mortgage_id")
        .select(
            "mortgage_id",
            "lender",
            "latest.consumer_id",
            intent_time.alias("last_intent_time"),
            F.datediff(as_of_date, intent_time).alias("days_since_intent"),
            F.datediff("expiry_date", as_of_date).alias("days_to_expiry"),
            descending_time_key(intent_time).alias("staleness"),
        )
    )
    return add_row_numbers(
        follow_ups, ["lender"], ["staleness", "mortgage_id"], "queue_position"
    ).drop("staleness")


def get_open_mortgage_links(mortgages: DataFrame, applicants: DataFrame) -> DataFrame:
    """Return distinct mortgage-holder pairs for open mortgages, with the lender and expiry date."""
    open_mortgages = mortgages.filter(in_state(OPEN)).select(
        "mortgage_id", "lender", "expiry_date"
    )
    return join_holders(open_mortgages, get_complete_links(applicants)).distinct()


def build_intent_alerts(intents: DataFrame, links: DataFrame) -> DataFrame:
    """Build one alert per intent event and mortgage in ``get_open_mortgage_links``. Events must be deduplicated."""
    return fan_out_events(intents, links).select(
        "event_id",
        "mortgage_id",
        "consumer_id",
        "lender",
        F.col("event_time").alias("intent_time"),
        F.datediff("expiry_date", "event_time").alias("days_to_expiry"),
    )
