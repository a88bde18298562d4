"""Switching and intent models, with related follow-up lists and outreach experiments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import early_intent, reach, regression, survival
from cohortflow.operators.cohorts import get_emailed_mortgages, mortgage_cohorts
from cohortflow.operators.follow_up import build_follow_up_list
from cohortflow.operators.forecast import forecast_run_off
from cohortflow.operators.households import assign_holdout_arms
from cohortflow.operators.segments import behaviour_segments
from cohortflow.operators.signals import funnel_signals
from cohortflow.plans.inputs import read_book, read_events, read_mortgages
from cohortflow.rules import AS_OF
from cohortflow.sources.scratch import materialize
from cohortflow.sources.tables import Warehouse


def switch_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression to identify the early signals that independently predict switching."""
    return regression.switch_drivers(funnel_signals(read_book(spark, data_dir)))


def switch_drivers_by_lender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one switching model per lender, to compare signal effects across lenders."""
    return regression.switch_drivers_by_lender(
        funnel_signals(read_book(spark, data_dir))
    )


def switch_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the switching model on each quarter's cohorts, training on the earlier cohorts."""
    return regression.backtest_switch_model(funnel_signals(read_book(spark, data_dir)))


def switch_propensity_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = AS_OF,
    refit: bool = True,
) -> DataFrame:
    """Publish each pending mortgage's switch probability, using a model trained on those with known outcomes.

    The fitted model is saved to the ``switch_model`` table and read back for scoring. If
    ``refit`` is false, the existing model in ``output`` is used.
    """
    warehouse = Warehouse(spark, output)
    is_pending = regression.is_pending(as_of).alias("pending")
    cohort = funnel_signals(read_book(spark, data_dir))
    features = cohort.select(
        "mortgage_id", *regression.FEATURES, "is_switched", is_pending
    )
    if refit:
        features = materialize(features)
        warehouse.publish(
            "switch_model", regression.fit_switch_models(features.filter("NOT pending"))
        )
    scores = regression.score_switching(
        features.filter("pending"), warehouse.read("switch_model")
    )
    return warehouse.publish("switch_propensity_scores", scores)


def early_intent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each recent mortgage's probability of later intent, using only its first four weeks."""
    return early_intent.early_intent_scores(read_book(spark, data_dir))


def switch_survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate each lender's share not yet switched by days since the first email, accounting for censoring."""
    emailed = get_emailed_mortgages(
        read_mortgages(spark, data_dir), read_events(spark, data_dir)
    )
    return survival.survival_curve(survival.with_follow_up_days(emailed, as_of))


def time_to_switch_hazards(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate each signal's effect on the switch hazard, with exposure starting the day after it was observed."""
    return survival.switch_hazards(read_book(spark, data_dir), as_of)


def open_book_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast monthly switches and redemptions of each lender's open mortgages over the next two years."""
    return forecast_run_off(read_mortgages(spark, data_dir), as_of)


def reach_raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights that make the emailed mortgages representative of the whole book."""
    return reach.raking_weights(
        mortgage_cohorts(read_mortgages(spark, data_dir), read_events(spark, data_dir))
    )


def adjusted_email_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare switch rates of emailed and never-emailed mortgages, adjusted for the propensity to be emailed."""
    return reach.adjusted_email_effect(
        mortgage_cohorts(read_mortgages(spark, data_dir), read_events(spark, data_dir))
    )


def consumer_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster engaged consumers into five behavioural segments."""
    return behaviour_segments(read_events(spark, data_dir))


def intent_follow_up_list(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List each lender's open mortgages whose holders declared intent, most recent first."""
    return build_follow_up_list(read_book(spark, data_dir), as_of)


def outreach_holdout_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign never-emailed open mortgages to email and holdout arms with a reproducible random split by household."""
    return assign_holdout_arms(read_book(spark, data_dir))
