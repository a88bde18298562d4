"""Tests for the numerical solvers and for iterative jobs on edge-case inputs."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from cohortflow.functions.solvers import fit_cox, fit_logistic, sigmoid
from cohortflow.operators import regression, segments
from cohortflow.operators.early_intent import build_labelled_candidates
from cohortflow.operators.graph import connected_components
from cohortflow.operators.journeys import ACTION_COUNT_COLUMNS
from cohortflow.operators.signals import funnel_signals
from cohortflow.operators.sketches import find_heavy_hitter_consumers
from cohortflow.plans.inputs import read_book
from tests.support import brute_force
from tests.support.books import parse_timestamp, write_book
from tests.support.compare import DuckDBTables, assert_same_rows, collect_rows

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def reference_component_ids(edges):
    components = brute_force.reference_connected_components(
        [(node, edge_id) for edge_id, edge in enumerate(edges) for node in edge]
    )
    return {node: component[0] for node, component in components.items()}


@deterministic_settings
@given(
    st.lists(
        st.tuples(
            st.integers(0, 31), st.integers(0, 11), st.sampled_from([0, 0.01, 0.5, 1])
        ),
        min_size=1,
    )
)
def test_logistic_fit_reaches_stationary_point_at_any_sample_size(cells):
    patterns, exponents, success_rates = map(np.array, zip(*cells))
    features = (patterns[:, None] >> np.arange(5)) & 1
    trials = 10.0**exponents
    successes = np.floor(trials * success_rates)
    model = fit_logistic(features, trials, successes)
    if model is None:
        assert successes.sum() in (0, trials.sum())
        return
    intercept, coefficients = model
    residuals = trials * sigmoid(intercept + features @ coefficients) - successes
    assert (
        np.abs([residuals.sum(), *(features.T @ residuals + coefficients)]).max()
        < 1e-6 + 1e-12 * trials.sum()
    )


def test_cox_fit_converges_on_extreme_counts():
    rng = np.random.default_rng(0)
    patterns = (np.arange(32)[:, None] >> np.arange(5)) & 1
    for _ in range(100):
        at_risk = 10.0 ** rng.integers(0, 11, (10, 32)) * (rng.random((10, 32)) < 0.3)
        events = np.floor(at_risk * rng.choice([0, 0, 0.01, 0.5, 1], 32))
        has_events = events.any(axis=1)
        assert np.isfinite(
            fit_cox(patterns, at_risk[has_events], events[has_events])
        ).all()


def contraction_finishes_a_long_chain_and_stars(book, tables):
    chain = random.Random(3).sample(range(10_000, 100_000), 5_000)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1990, 2030)),
        (-1, -2),
        (-2, -1),
        (7, 7),
    ]
    edges_df = book.events.sparkSession.createDataFrame(edges, "a long, b long")
    assert dict(
        collect_rows(connected_components(edges_df))
    ) == reference_component_ids(edges)


def assert_kmeans_converges(points_df, initial_centroids):
    """Assert that k-means returns five centroids, each the weighted mean of its assigned points."""
    centroids, cluster_sizes = segments.fit_kmeans(points_df, initial_centroids, 5)
    counts, weights = np.hsplit(np.array(collect_rows(points_df)), [5])
    assignments = (
        ((np.log1p(counts)[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    member_weights = (assignments == np.arange(5)[:, None]) * weights.ravel()
    assert cluster_sizes.tolist() == member_weights.sum(axis=1).tolist()
    assert centroids == pytest.approx(
        member_weights @ np.log1p(counts) / cluster_sizes[:, None], abs=1e-8
    )
    return centroids


def create_point_grid(spark, grid_size):
    """Build a weighted grid of every combination of five action counts below ``grid_size``.

    Click counts are rescaled exponentially, and points with the highest click count get the lowest weight.
    """
    count_exprs = [f"id div {grid_size**dim} % {grid_size}" for dim in range(5)]
    count_exprs[0] = f"bigint(pow(40, {count_exprs[0]})) - 1"
    columns = (
        f"{expr} AS {name}" for expr, name in zip(count_exprs, ACTION_COUNT_COLUMNS)
    )
    weight_expr = f"if(id % {grid_size} = {grid_size - 1}, 1, 2) AS consumers"
    return spark.range(grid_size**5, numPartitions=2).selectExpr(*columns, weight_expr)


def rare_points_beyond_the_commonest_thousands_get_a_centre(book, tables):
    centroids = assert_kmeans_converges(
        create_point_grid(book.events.sparkSession, 6), np.zeros((0, 5))
    )
    assert centroids[:, 0].max() > np.log(40**4)


def a_centre_that_loses_its_points_is_drawn_anew(book, tables):
    assert_kmeans_converges(
        create_point_grid(book.events.sparkSession, 3),
        np.arange(25.0).reshape(5, 5) * 100,
    )


def segments_are_the_same_on_any_partitioning(book, tables):
    first, second = (
        collect_rows(segments.behaviour_segments(book.events.repartition(n)))
        for n in (1, 7)
    )
    assert_same_rows(first, second)


def the_fit_on_cells_equals_mllib_on_mortgages(book, tables):
    cohort_df = funnel_signals(book)
    model = regression.fit_switch_models(cohort_df).first()
    reg_param = 1 / model.mortgage_count
    estimator = LogisticRegression(
        labelCol="is_switched", regParam=reg_param, standardization=False, tol=1e-12
    )
    mllib_model = estimator.fit(
        VectorAssembler(inputCols=regression.FEATURES, outputCol="features").transform(
            cohort_df
        )
    )
    assert [model[name] for name in regression.FEATURES] == pytest.approx(
        mllib_model.coefficients.toArray(), abs=1e-5
    )


@pytest.mark.parametrize(
    "case",
    [
        contraction_finishes_a_long_chain_and_stars,
        rare_points_beyond_the_commonest_thousands_get_a_centre,
        a_centre_that_loses_its_points_is_drawn_anew,
        segments_are_the_same_on_any_partitioning,
        the_fit_on_cells_equals_mllib_on_mortgages,
    ],
)
def test_distributed_algorithms(case, spark, awkward_dir, concurrently):
    concurrently(
        lambda case: case(read_book(spark, awkward_dir), DuckDBTables(awkward_dir))
    )


def test_finds_heavy_hitters_when_sketch_capacity_is_exceeded(spark):
    # Of one million events, consumer -1 has 1,000, consumer -2 has 400, and every other consumer has one.
    consumer_id_expr = "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 2500 = 1 THEN -2 ELSE id END AS consumer_id"
    events_df = spark.range(1_000_000, numPartitions=12).selectExpr(consumer_id_expr)
    links_df = spark.range(6).selectExpr(
        "id div 2 AS mortgage_id", "-1L AS consumer_id"
    )
    [(consumer_id, estimate, mortgage_count)] = collect_rows(
        find_heavy_hitter_consumers(events_df, links_df)
    )
    assert (consumer_id, mortgage_count) == (-1, 3)
    assert abs(estimate - 1000) < 1000 / 6


def test_early_intent_features_do_not_leak_events_after_day_27(spark, tmp_path):
    base_events = [("email_sent", "2025-01-01"), ("logged_in", "2025-01-28")]
    histories = {
        1: base_events,
        2: [*base_events, ("start_review", "2025-01-29"), ("intent", "2025-01-29")],
    }
    events = [
        (key, key, alias, parse_timestamp(day))
        for key, history in histories.items()
        for alias, day in history
    ]
    data_dir = write_book(
        tmp_path,
        mortgages=[
            (1, "north", "fixed", "open", None, None),
            (2, "north", "fixed", "switched", None, None),
        ],
        applicants=[(key, key, key) for key in histories],
        consumer_events=[(event_id, *event) for event_id, event in enumerate(events)],
    )
    negative_row, positive_row = sorted(
        collect_rows(build_labelled_candidates(read_book(spark, data_dir)))
    )
    assert negative_row[1:-1] == positive_row[1:-1]
    assert (negative_row[-1], positive_row[-1]) == (0, 1)
