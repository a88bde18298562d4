"""Predict intent in weeks 5 to 12 from features available four weeks after the first email."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.dates import calendar_months_between
from cohortflow.functions.rates import flag, is_true, total
from cohortflow.operators.attribution import get_complete_links, fan_out_facts
from cohortflow.operators.cohorts import assign_cohorts, first_emails
from cohortflow.operators.journeys import ACTION_COUNT_COLUMNS, count_engagement_events
from cohortflow.operators.staging import Book
from cohortflow.sources.scratch import materialize

# Inclusive ends of the feature and label windows, in days since the first email.
LAST_OBSERVED_DAY = 27
LAST_LABEL_DAY = 83

# Mortgages first emailed before this date form the training set; the rest are scored.
TRAINING_CUTOFF = date(2025, 10, 1)

_EARLY_COUNT_COLUMNS = ACTION_COUNT_COLUMNS[:-1]
_EXPIRY_BANDS = ((0, 3), (4, 6), (7, 12))


def build_labelled_candidates(book: Book) -> DataFrame:
    """Return emailed mortgages with no intent by day 27, with their activity to that day and the target ``label``."""
    emails = first_emails(book.events)
    daily_counts = count_engagement_events(
        book.events.filter("event_time IS NOT NULL"), "event_date"
    )
    day_offset = F.datediff("event_date", "first_email_date")
    in_feature_window = day_offset.between(0, LAST_OBSERVED_DAY)
    activity = (
        fan_out_facts(
            daily_counts, get_complete_links(book.applicants).distinct(), emails
        )
        .groupBy("mortgage_id")
        .agg(
            *(
                F.sum(F.when(in_feature_window, F.col(name))).alias(name)
                for name in _EARLY_COUNT_COLUMNS
            ),
            F.sum(F.when(day_offset < 0, F.col("event_count"))).alias("earlier_events"),
            F.max(F.when(in_feature_window, day_offset + 1)).alias("active_until"),
            F.min(F.when(F.col("intents") > 0, day_offset)).alias("intent_day"),
        )
    )
    intent_day = F.col("intent_day")
    activity_columns = (*_EARLY_COUNT_COLUMNS, "earlier_events", "active_until")
    return (
        assign_cohorts(book.mortgages, emails, "inner")
        .join(activity, "mortgage_id", "left")
        .filter(~is_true(intent_day <= LAST_OBSERVED_DAY))
        .fillna(0, activity_columns)
        .select(
            "mortgage_id",
            "first_email_date",
            *activity_columns,
            sum(map(F.col, _EARLY_COUNT_COLUMNS)).alias("early_events"),
            calendar_months_between("first_email_date", "expiry_date").alias(
                "months_to_expiry"
            ),
            flag(intent_day <= LAST_LABEL_DAY).alias("label"),
        )
    )


def _build_features() -> dict[str, Column]:
    months_to_expiry = F.col("months_to_expiry")
    return {
        **{
            f"log_{name}": F.log1p(name)
            for name in ("early_events", "earlier_events", *_EARLY_COUNT_COLUMNS)
        },
        "any_early_event": flag(F.col("early_events") > 0),
        "recency": F.col("active_until") / (LAST_OBSERVED_DAY + 1),
        **{
            f"expires_by_month_{upper}": flag(months_to_expiry.between(lower, upper))
            for lower, upper in _EXPIRY_BANDS
        },
    }


def early_intent_scores(book: Book, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """Predict the probability of intent for each candidate first emailed on or after ``cutoff``.

    Trains an MLlib logistic regression on the earlier candidates. If the training set doesn't contain
    both classes, no model is fitted and every candidate gets the smoothed training positive rate.
    """
    features = _build_features()
    candidates = materialize(build_labelled_candidates(book)).withColumns(features)
    is_training = F.col("first_email_date") < cutoff
    training_set = candidates.filter(is_training)
    scoring_set = candidates.filter(~is_training)

    training_count, positive_count = training_set.agg(
        F.count("*"), total("label")
    ).first()
    if 0 < positive_count < training_count:
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        model = LogisticRegression(regParam=0.02, tol=1e-5).fit(
            assembler.transform(training_set)
        )
        scoring_set = model.transform(assembler.transform(scoring_set))
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit((positive_count + 1) / (training_count + 2))
    return scoring_set.select(
        "mortgage_id", "early_events", probability.alias("intent_probability")
    )
