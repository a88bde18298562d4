"""The switching model: a ridge logistic regression of ``is_switched`` on five binary features.

Five flags have 32 combinations, and the likelihood depends only on the mortgage and switch counts
of each. Spark aggregates these in one pass and every model is then fitted exactly on at most
32 rows, whereas an iterative fit over individual mortgages would scan the data dozens of times.
"""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.rates import count_rows, is_true, apply_weight
from cohortflow.functions.solvers import fit_logistic, sigmoid, summed_log_loss
from cohortflow.operators.cohorts import in_state
from cohortflow.rules import AS_OF, OPEN

# Feature columns of the switching model.
FEATURES = [
    "had_intent",
    "reached_start_review",
    "reached_subtopic_read",
    "reached_logged_in",
    "reached_email_clicked",
]


def _cells(
    cohort: DataFrame, *keys: Column | str, weight: str | None = None
) -> DataFrame:
    switch_count = F.sum(apply_weight("is_switched", weight)).alias("switched")
    return cohort.groupBy(*keys, *FEATURES).agg(
        count_rows(weight).alias("mortgages"), switch_count
    )


def fit_switch_models(
    cohort: DataFrame, *keys: str, weight: str | None = None
) -> DataFrame:
    """Fit one model per ``keys`` group that contains both outcomes, or a single model if no keys are given.

    Returns one row per model, with ``mortgage_count``, ``intercept`` and a coefficient column named after each feature.
    """

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        model = fit_logistic(
            *(cells[cols].to_numpy() for cols in (FEATURES, "mortgages", "switched"))
        )
        if model is None:
            return pd.DataFrame()
        intercept, coefficients = model
        row = (
            cells[list(keys)]
            .head(1)
            .assign(mortgage_count=cells["mortgages"].sum(), intercept=intercept)
        )
        return row.assign(**dict(zip(FEATURES, coefficients)))

    cell_counts = _cells(cohort, *keys, weight=weight)
    schema_fields = [
        *(f"{name} {dtype}" for name, dtype in cell_counts.dtypes[: len(keys)]),
        "mortgage_count long",
        *(f"{name} double" for name in ("intercept", *FEATURES)),
    ]
    return cell_counts.groupBy(*keys).applyInPandas(fit, ", ".join(schema_fields))


def switch_drivers(cohort: DataFrame, weight: str | None = None) -> DataFrame:
    """Return each feature's coefficient and adjusted odds ratio, sorted by coefficient descending."""
    coefficient = F.col("coefficient")
    return (
        fit_switch_models(cohort, weight=weight)
        .unpivot([], FEATURES, "feature", "coefficient")
        .orderBy(coefficient.desc())
        .select(
            "feature",
            F.bround(coefficient, 3).alias("coef"),
            F.bround(F.exp(coefficient), 3).alias("odds_ratio"),
        )
    )


def switch_drivers_by_lender(cohort: DataFrame) -> DataFrame:
    """Fit a separate model per non-null lender and return each feature's odds ratio."""
    return (
        fit_switch_models(cohort.where("lender IS NOT NULL"), "lender")
        .unpivot(["lender", "mortgage_count"], FEATURES, "feature", "coefficient")
        .select(
            "lender",
            "feature",
            "mortgage_count",
            F.exp("coefficient").alias("odds_ratio"),
        )
    )


def is_pending(as_of: date = AS_OF) -> Column:
    """Return whether a mortgage is open and its fixed term has not expired, so its outcome is still unknown."""
    return is_true(in_state(OPEN)) & ~is_true(F.col("expiry_date") <= as_of)


def score_switching(mortgages: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each mortgage's ``switch_probability`` from a single fitted model; null if ``model`` is empty."""
    terms = F.col("terms")
    log_odds = sum((terms[name] * F.col(name) for name in FEATURES), terms["intercept"])
    with_terms = mortgages.withColumn(
        "terms", model.select(F.struct("intercept", *FEATURES)).scalar()
    )
    return with_terms.select(
        "mortgage_id", (1 / (1 + F.exp(-log_odds))).alias("switch_probability")
    )


def backtest_switch_model(cohort: DataFrame) -> DataFrame:
    """Run an expanding-window backtest, scoring each quarter's cohorts with a model fitted on all earlier quarters."""

    def evaluate(cells: pd.DataFrame) -> pd.DataFrame:
        features, mortgage_counts, switch_counts = (
            cells[cols].to_numpy() for cols in (FEATURES, "mortgages", "switched")
        )
        quarters, quarter_indices = np.unique(cells["quarter"], return_inverse=True)
        results = []
        for index, quarter in enumerate(quarters):
            train = quarter_indices < index
            test = quarter_indices == index
            model = fit_logistic(
                features[train], mortgage_counts[train], switch_counts[train]
            )
            if model is None:
                continue
            intercept, coefficients = model
            log_odds = intercept + features[test] @ coefficients
            test_size = mortgage_counts[test].sum()
            results.append(
                {
                    "test_quarter": quarter,
                    "train_mortgages": mortgage_counts[train].sum(),
                    "test_mortgages": test_size,
                    "switched_share": switch_counts[test].sum() / test_size,
                    "mean_probability": mortgage_counts[test]
                    @ sigmoid(log_odds)
                    / test_size,
                    "log_loss": summed_log_loss(
                        log_odds, mortgage_counts[test], switch_counts[test]
                    )
                    / test_size,
                }
            )
        return pd.DataFrame(results)

    schema = (
        "test_quarter date, train_mortgages long, test_mortgages long, "
        "switched_share double, mean_probability double, log_loss double"
    )
    # A single group is safe here: it has at most 32 rows per calendar quarter.
    cell_counts = _cells(
        cohort, F.trunc("first_email_date", "quarter").alias("quarter")
    )
    return cell_counts.groupBy().applyInPandas(evaluate, schema)
