"""Consumer journey analysis: sessionisation, email attribution and stage transitions."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.aliases import is_kind, stage_label, stage_number
from cohortflow.functions.rates import is_true, percent
from cohortflow.operators.attribution import get_complete_links, join_holders
from cohortflow.operators.cohorts import is_switched
from cohortflow.operators.ordering import MAX, as_of_join, aggregate_preceding_rows
from cohortflow.operators.skew import force_sort_merge_join, estimate_sort_partitions
from cohortflow.operators.staging import Book, filter_consumer_actions
from cohortflow.rules import (
    CLICK,
    EMAIL,
    ENGAGEMENT,
    INTENT,
    REVIEW,
    STAGE_CODES,
    STAGES,
)

# Count column names for the five engagement event aliases.
ACTION_COUNT_COLUMNS = ("clicks", "logins", "content_reads", "reviews", "intents")

RESPONSE_WINDOW_HOURS = 4 * 7 * 24


def _action_count_aggs() -> list[Column]:
    stage = F.col("stage")
    stage_counts = (
        F.count_if(stage == stage_num).alias(name)
        for stage_num, name in enumerate(ACTION_COUNT_COLUMNS, start=2)
    )
    return [F.count("*").alias("event_count"), *stage_counts]


def _encode_stages(events: DataFrame, *columns: str) -> DataFrame:
    """Select the IDs, ``columns`` and a numeric ``stage``, which is cheaper to shuffle than the event alias."""
    return events.select(
        "event_id", "consumer_id", stage_number().alias("stage"), *columns
    )


def count_engagement_events(events: DataFrame, *group_cols: str) -> DataFrame:
    """Count distinct engagement events per consumer and ``group_cols``, in total and by alias, including undated ones."""
    engagement_events = events.where(
        F.col("consumer_id").isNotNull() & is_kind(*ENGAGEMENT)
    )
    return (
        _encode_stages(engagement_events, *group_cols)
        .distinct()
        .groupBy("consumer_id", *group_cols)
        .agg(*_action_count_aggs())
    )


def sessionise_events(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group each consumer's engagement events into sessions, split on gaps longer than ``gap_minutes``.

    Events are pre-aggregated into tumbling time buckets of ``gap_minutes``, which can't contain a session
    boundary. The window function then sees at most one row per bucket, however active the consumer is.
    """
    time_buckets = (
        _encode_stages(filter_consumer_actions(events, *ENGAGEMENT), "event_time")
        .distinct()
        .groupBy(
            "consumer_id",
            F.window("event_time", f"{gap_minutes} minutes").start.alias("slot"),
        )
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            *_action_count_aggs(),
        )
    )
    consumer_window = Window.partitionBy("consumer_id").orderBy("first")
    gap = F.col("first") - F.lag("last").over(consumer_window)
    is_same_session = is_true(gap <= F.make_dt_interval(mins=F.lit(gap_minutes)))
    sums = (F.sum(name).alias(name) for name in ("event_count", *ACTION_COUNT_COLUMNS))
    return (
        time_buckets.withColumn("opened", F.when(~is_same_session, F.col("first")))
        .withColumn("session_start", F.max("opened").over(consumer_window))
        .groupBy("consumer_id", "session_start")
        .agg(F.max("last").alias("session_end"), *sums)
    )


def get_sent_emails(events: DataFrame) -> DataFrame:
    """Return the sent emails that have a timestamp and a consumer ID."""
    columns = (
        "event_id AS email_event_id",
        "consumer_id",
        "mortgage_id",
        "event_time AS sent_time",
    )
    return filter_consumer_actions(events, EMAIL).selectExpr(*columns)


def get_click_times(events: DataFrame) -> DataFrame:
    """Return the consumer ID and timestamp of each email click."""
    return filter_consumer_actions(events, CLICK).selectExpr(
        "consumer_id", "event_time AS click_time"
    )


def attribute_to_last_email(events: DataFrame) -> DataFrame:
    """Attribute each engagement event to the mortgage its consumer was last emailed about."""
    is_email = F.col("stage") == 1
    email = F.when(
        is_email & F.col("mortgage_id").isNotNull(),
        F.struct("event_time", "event_id", "mortgage_id"),
    )
    timeline = _encode_stages(
        filter_consumer_actions(events, *STAGES), "event_time", "mortgage_id"
    )
    # Emails are stage 1, so they sort before actions with the same timestamp.
    order_cols = ["event_time", "stage", "event_id"]
    aggregates = {"email": (MAX, email)}
    attributed_events = aggregate_preceding_rows(
        timeline,
        "consumer_id",
        order_cols,
        aggregates,
        distinct=True,
        partitions=estimate_sort_partitions(events),
    )
    return attributed_events.where(~is_email).select(
        "event_id",
        "consumer_id",
        stage_label(F.col("stage"), STAGE_CODES).alias("event_alias"),
        "event_time",
        F.col("email.event_id").alias("email_event_id"),
        "email.mortgage_id",
        F.datediff("event_time", "email.event_time").alias("days_since_email"),
    )


def match_email_responses(emails: DataFrame, clicks: DataFrame) -> DataFrame:
    """Match each distinct email from ``get_sent_emails`` to the recipient's next click, if under four weeks later."""
    time_to_click = F.col("click_time") - F.col("sent_time")
    is_in_window = time_to_click < F.make_dt_interval(
        hours=F.lit(RESPONSE_WINDOW_HOURS)
    )
    return as_of_join(
        emails, clicks, "consumer_id", "sent_time", "click_time", forward=True
    ).select(
        *emails.columns,
        F.when(is_in_window, F.col("click_time")).alias("first_click_time"),
        F.when(is_in_window, time_to_click.cast("long")).alias("seconds_to_click"),
    )


def summarise_review_to_intent(book: Book) -> DataFrame:
    """Segment engaged consumers by their sequence of review and intent events, with each segment's switch rate."""
    event_time = F.col("event_time")
    first_review_time = F.min(F.when(is_kind(REVIEW), event_time))
    last_intent_time = F.max(F.when(is_kind(INTENT), event_time))
    journey = (
        F.when(last_intent_time >= first_review_time, "review_then_intent")
        .when(last_intent_time < first_review_time, "intent_before_review")
        .when(first_review_time.isNotNull(), "review_only")
        .when(last_intent_time.isNotNull(), "intent_only")
        .otherwise("neither")
    )
    journeys = (
        filter_consumer_actions(book.events, *ENGAGEMENT)
        .groupBy("consumer_id")
        .agg(journey.alias("journey"))
    )
    outcomes = (
        join_holders(
            book.mortgages.select("mortgage_id", is_switched().alias("switched")),
            get_complete_links(book.applicants),
        )
        .groupBy("consumer_id")
        .agg(F.max("switched").alias("switched"))
    )
    return (
        journeys.join(force_sort_merge_join(outcomes), "consumer_id", "left")
        .groupBy("journey")
        .agg(
            F.count("*").alias("consumer_count"),
            F.count("switched").alias("linked_consumers"),
            F.count_if(F.col("switched") == 1).alias("switchers"),
        )
        .withColumn("switch_rate", percent("switchers", "linked_consumers"))
    )


def count_stage_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from ``previous`` to ``stage``, up to and including each consumer's first intent.

    Stages are numeric, and ``previous`` is 0 for a consumer's first event.
    """
    aggregates = {
        "previous": (MAX, F.struct("event_time", "event_id", "stage")),
        "furthest": (MAX, F.col("stage")),
    }
    timeline = _encode_stages(filter_consumer_actions(events, *STAGES), "event_time")
    order_cols = ["event_time", "event_id"]
    return (
        aggregate_preceding_rows(
            timeline,
            "consumer_id",
            order_cols,
            aggregates,
            distinct=True,
            partitions=estimate_sort_partitions(events),
        )
        .where(F.zeroifnull("furthest") < len(STAGES))
        .groupBy(F.zeroifnull("previous.stage").alias("previous"), "stage")
        .agg(F.count("*").alias("steps"))
    )


def compute_intent_path_probabilities(events: DataFrame) -> DataFrame:
    """Compute each stage's next-step and eventual intent probability in the Markov chain of ``count_stage_transitions``."""

    def solve_markov_chain(transitions: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((len(STAGES), len(STAGES)), dtype=np.int64)
        counts[transitions["previous"], transitions["stage"] - 1] = transitions["steps"]
        # Every visit to a non-intent stage has exactly one outgoing transition, counting the end of the path.
        outgoing_counts = counts.sum(axis=0)[:-1]
        transition_probs = counts[1:] / np.maximum(outgoing_counts, 1)[:, None]
        transient_probs = transition_probs[:, :-1]
        next_intent_probs = transition_probs[:, -1]
        stage_metrics = {
            "stage": STAGES[:-1],
            "step_count": outgoing_counts,
            "next_intent_probability": next_intent_probs,
            "intent_probability": np.linalg.solve(
                np.eye(len(next_intent_probs)) - transient_probs, next_intent_probs
            ).clip(0, 1),
        }
        return pd.DataFrame(stage_metrics)[outgoing_counts > 0]

    schema = "stage string, step_count long, next_intent_probability double, intent_probability double"
    # A single group is safe because it has at most 36 rows.
    return (
        count_stage_transitions(events)
        .groupBy()
        .applyInPandas(solve_markov_chain, schema)
    )
