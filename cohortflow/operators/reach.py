"""Email reach across the mortgage book, and corrections for the resulting selection bias.

A cell is a group of mortgages with the same lender, product type and expiry year. These are treated as
interchangeable, so both corrections operate on per-cell counts. The number of cells is unbounded.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.rates import percent, total
from cohortflow.functions.solvers import MAX_ITERATIONS
from cohortflow.operators.attribution import get_complete_links
from cohortflow.operators.cohorts import is_switched, mortgage_cohorts
from cohortflow.operators.skew import salted_join
from cohortflow.operators.staging import Book
from cohortflow.sources.scratch import materialize

PROFILE = ("lender", "mortgage_type", "expiry_year")

# Raking materializes the cells at this iteration interval to keep the query plan small.
_ITERATIONS_PER_STEP = 4

# Propensity scores are clipped to this range, which caps each mortgage's weight at 100.
PROPENSITY_RANGE = (0.01, 0.99)


def _select_profile_features(cohorts: DataFrame) -> DataFrame:
    return cohorts.select(
        "mortgage_id",
        "lender",
        "mortgage_type",
        F.year("expiry_date").alias("expiry_year"),
        F.col("first_email_date").isNotNull().alias("is_emailed"),
        is_switched().alias("is_switched"),
    )


def _cells(mortgages: DataFrame, *extra_aggs: Column) -> DataFrame:
    count_aggs = (
        F.count("*").alias("total_mortgages"),
        F.count_if("is_emailed").alias("emailed"),
    )
    return mortgages.groupBy(*PROFILE).agg(*count_aggs, *extra_aggs)


def unreached_profile(book: Book) -> DataFrame:
    """Count emailed and unreached mortgages per cell, splitting the latter by whether a consumer is linked."""
    reachable = (
        get_complete_links(book.applicants)
        .select("mortgage_id")
        .distinct()
        .withColumn("held", F.lit(True))
    )
    unreached = ~F.col("is_emailed")
    no_consumer = F.isnull("held")
    return _cells(
        _select_profile_features(mortgage_cohorts(book.mortgages, book.events)).join(
            reachable, "mortgage_id", "left"
        ),
        F.count_if(unreached & ~no_consumer).alias("unreached_with_consumer"),
        F.count_if(unreached & no_consumer).alias("unreached_no_consumer"),
    ).withColumn("reach_rate", percent("emailed", "total_mortgages"))


def _rake(cells: DataFrame, num_iterations: int) -> DataFrame:
    """Compute ``book_weight`` for each cell with an emailed mortgage, using iterative proportional fitting."""
    margin_windows = {name: Window.partitionBy(name) for name in PROFILE}
    target_totals = {
        f"wanted_{name}": F.sum("total_mortgages").over(margin_windows[name])
        for name in PROFILE
    }
    weighted = cells.withColumns({**target_totals, "book_weight": F.lit(1.0)}).filter(
        "emailed > 0"
    )
    weight = F.col("book_weight")
    for iteration in range(1, num_iterations + 1):
        for name in PROFILE:
            current_total = F.sum(F.col("emailed") * weight).over(margin_windows[name])
            weighted = weighted.withColumn(
                "book_weight", weight * F.col(f"wanted_{name}") / current_total
            )
        if iteration % _ITERATIONS_PER_STEP == 0:
            weighted = materialize(weighted)
    return weighted


def raking_weights(cohorts: DataFrame, num_iterations: int = 20) -> DataFrame:
    """Weight emailed mortgages to approximate the book's marginal totals by lender, type and expiry year."""
    mortgages = materialize(_select_profile_features(cohorts).drop("is_switched"))
    cell_key = F.struct(*PROFILE).alias("cell")
    weights = _rake(_cells(mortgages), num_iterations).select(cell_key, "book_weight")
    return salted_join(
        mortgages.filter("is_emailed").select("mortgage_id", cell_key), weights, "cell"
    ).drop("cell")


def _with_propensity(
    groups: DataFrame, num_mortgages: int, num_levels: int
) -> DataFrame:
    feature_tokens = F.array(
        *(F.to_json(F.struct(name), {"ignoreNullFields": "false"}) for name in PROFILE)
    )
    labelled = groups.withColumns(
        {"values": feature_tokens, "label": F.col("emailed").cast("double")}
    )
    one_hot = CountVectorizer(
        inputCol="values", outputCol="features", vocabSize=num_levels
    )
    # MLlib averages the loss, so regParam=1/n is equivalent to a penalty of 0.5 * ||w||^2 on the summed loss.
    regression = LogisticRegression(
        weightCol="mortgages",
        regParam=1 / num_mortgages,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-15,
    )
    scored = Pipeline(stages=[one_hot, regression]).fit(labelled).transform(labelled)
    return scored.withColumn("propensity", vector_to_array(F.col("probability"))[1])


def adjusted_email_effect(cohorts: DataFrame) -> DataFrame:
    """Compute unweighted and inverse-propensity-weighted switch rates for emailed and unreached mortgages.

    Propensity scores come from a ridge logistic regression of being emailed on the cell's features.
    Returns an empty DataFrame unless both groups are present.
    """
    groups = materialize(
        _select_profile_features(cohorts)
        .groupBy(*PROFILE, F.col("is_emailed").alias("emailed"))
        .agg(F.count("*").alias("mortgages"), F.sum("is_switched").alias("switched"))
    )
    stats = groups.agg(
        total("mortgages").alias("mortgages"),
        sum(F.count_distinct(F.struct(name)) for name in PROFILE).alias("levels"),
        (F.min("emailed") != F.max("emailed")).alias("comparable"),
    ).first()
    if stats.comparable:
        scored = _with_propensity(groups, stats.mortgages, stats.levels)
    else:
        scored = groups.limit(0).withColumn("propensity", F.lit(None).cast("double"))

    lower_bound, upper_bound = map(F.lit, PROPENSITY_RANGE)
    propensity = F.least(F.greatest("propensity", lower_bound), upper_bound)
    weight = 1 / F.when(F.col("emailed"), propensity).otherwise(1 - propensity)
    return scored.groupBy("emailed").agg(
        F.sum("mortgages").alias("mortgage_count"),
        percent(F.sum("switched"), F.sum("mortgages")).alias("switch_rate"),
        percent(
            F.sum(weight * F.col("switched")), F.sum(weight * F.col("mortgages"))
        ).alias("weighted_switch_rate"),
    )
