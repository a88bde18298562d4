"""Verify metric definitions against hand-calculated results, independently of the reference SQL."""

import pytest

from cohortflow import RuleSet, read_sources, stage
from cohortflow.catalog import discover_queries
from cohortflow.operators.engagement import build_engagement_cohort
from cohortflow.plans import attribution, modelling, quality, reports, study
from tests.support.books import parse_date, parse_timestamp, write_book
from tests.support.compare import assert_same_rows, collect_rows

# Maps each query name to (columns to compare, expected rows).
EXPECTED = {
    "mart_mortgage_detail": (
        "mortgage_id engaged_month_1 engaged_month_2 engaged_month_3 had_intent funnel_stage_reached "
        "days_to_intent days_to_close intent_before_close",
        [
            # The pre-email login is in month 1 and the next day's click in month 2; intent is on the closed date.
            (1, 1, 1, 1, 1, 6, 59, 59, 1),
            # The same click is attributed to the consumer's other mortgage, across a year boundary.
            (2, 0, 0, 1, 0, 2, None, None, 0),
            # An unknown alias is not engagement, and an intent in month 4 still populates days_to_intent.
            (3, 0, 0, 0, 0, 1, 81, 203, 1),
            # An emailed mortgage with no applicant stays at stage 0.
            (4, 0, 0, 0, 0, 0, None, 106, 0),
            # Intent occurs in the month before the email, and some funnel stages are skipped.
            (5, 1, 0, 0, 0, 5, -21, None, 0),
        ],
    ),
    "cohort_report": (
        "lender cohort_month total_mortgages engagement_rate_m1 engagement_rate_m2 engagement_rate_m3 "
        "engagement_rate_m1_to_m3 intent_rate switch_rate redemption_rate",
        [
            (
                "north",
                parse_date("2024-12-01"),
                1,
                0.0,
                0.0,
                100.0,
                100.0,
                0.0,
                0.0,
                0.0,
            ),
            # This report counts the unknown alias as engagement.
            (
                "north",
                parse_date("2025-01-01"),
                2,
                100.0,
                50.0,
                50.0,
                100.0,
                50.0,
                50.0,
                50.0,
            ),
            ("south", parse_date("2025-01-01"), 1, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
            # This report also counts the email event with an upper-case alias.
            (
                "south",
                parse_date("2025-02-01"),
                2,
                50.0,
                0.0,
                0.0,
                50.0,
                0.0,
                50.0,
                0.0,
            ),
        ],
    ),
    "mart_cohort_engagement": (
        "lender cohort_month total_mortgages engagement_rate_m1 engagement_rate_m3 engagement_rate_m1_to_m3 "
        "mortgages_clicked mortgages_start_review intent_rate total_open switch_rate redemption_rate",
        [
            (
                "north",
                parse_date("2024-12-01"),
                1,
                0.0,
                100.0,
                100.0,
                1,
                0,
                0.0,
                1,
                0.0,
                0.0,
            ),
            (
                "north",
                parse_date("2025-01-01"),
                2,
                50.0,
                50.0,
                50.0,
                1,
                0,
                50.0,
                0,
                50.0,
                50.0,
            ),
            (
                "south",
                parse_date("2025-01-01"),
                1,
                0.0,
                0.0,
                0.0,
                0,
                0,
                0.0,
                1,
                0.0,
                0.0,
            ),
            (
                "south",
                parse_date("2025-02-01"),
                1,
                100.0,
                0.0,
                100.0,
                0,
                1,
                0.0,
                0,
                100.0,
                0.0,
            ),
        ],
    ),
    "mart_cohort_summary": (
        "cohort_month total_mortgages engagement_rate_m1_to_m3 mortgages_logged_in intent_rate switch_rate",
        [
            (parse_date("2024-12-01"), 1, 100.0, 0, 0.0, 0.0),
            # Rates are pooled (one of three mortgages); averaging the two lenders' rates would give 25.
            (parse_date("2025-01-01"), 3, 33.3, 1, 33.3, 33.3),
            (parse_date("2025-02-01"), 1, 100.0, 0, 0.0, 100.0),
        ],
    ),
    "ordered_funnel": (
        "mortgage_id ordered_stage reached_at",
        [
            # The login precedes the click, so the funnel stops at the click despite the intent event.
            (1, 2, parse_timestamp("2025-02-01")),
            (2, 2, parse_timestamp("2025-02-01")),
            (3, 1, parse_timestamp("2025-01-10")),
            (4, 1, parse_timestamp("2025-01-15")),
            (5, 1, parse_timestamp("2025-02-10")),
        ],
    ),
    "switch_survival_curve": (
        "lender follow_up_days at_risk switched censored survival",
        [
            ("north", 59, 3, 1, 0, 2 / 3),
            ("north", 203, 2, 0, 1, 2 / 3),
            ("north", 539, 1, 0, 1, 2 / 3),
            # The open mortgage stays at risk despite its closed date; the switch with no closed date is excluded.
            ("south", 513, 1, 0, 1, 1.0),
        ],
    ),
    "household_components": (
        "consumer_id household_id household_consumers household_mortgages",
        [
            (10, 10, 2, 2),
            (11, 10, 2, 2),
            *((consumer_id, consumer_id, 1, 1) for consumer_id in range(12, 17)),
        ],
    ),
    "signal_base": (
        "mortgage_id consumer_id funnel_stage_label had_intent reached_intent open_post_expiry open_pre_expiry",
        [
            (1, 10, "Showed intent", 1, 1, 0, 0),
            (2, 10, "Clicked email", 0, 0, 1, 0),
            (3, 12, "Email sent", 1, 0, 0, 0),
            (4, None, "Email sent", 0, 0, 0, 1),
            (5, 13, "Started review", 1, 0, 0, 0),
            (6, 14, "No engagement", 0, 0, 0, 0),
            (7, 16, "No engagement", 0, 0, 0, 0),
        ],
    ),
    "timing_flags": (
        "mortgage_id engaged_m1 engaged_m2 engaged_m3",
        [(1, 1, 1, 0), (2, 0, 0, 1), (3, 0, 0, 0), (4, 0, 0, 0), (5, 1, 0, 0)],
    ),
    "universe_waterfall": (
        "sort_position mortgage_count",
        [(1, 7), (2, 6), (3, 5), (4, 5), (5, 3), (6, 3)],
    ),
    "funnel_conversion": (
        "stage_number mortgage_count stage_to_stage drop_pct",
        [
            (1, 5, None, None),
            (2, 2, -60.0, 60.0),
            (3, 1, -50.0, 50.0),
            (4, 0, -100.0, 100.0),
            (5, 1, None, 0.0),
            (6, 1, 0.0, 0.0),
        ],
    ),
    "switch_rate_by_intent": (
        "had_intent switched mortgage_count odds_ratio",
        [(0, 1, 4, 6.0), (1, 2, 3, 6.0)],
    ),
    "days_to_intent_quantiles": (
        "mortgage_count median_days p90_days",
        [(3, 59.0, 76.6)],
    ),
    "check_no_early_engagement": (
        "mortgage_id event_id days_early",
        [(1, 4, 26), (5, 12, 21)],
    ),
    "dq_orphan_impact": (
        "total_applicants orphan_applicants lost_consumers lost_events",
        [(9, 1, 1, 1)],
    ),
    "source_quality_audit": (
        "issue affected population",
        [
            ("open_with_closed_date", 1, 7),
            ("no_applicant", 1, 7),
            ("closed_before_expiry", 2, 7),
            ("engagement_no_mortgage", 7, 15),
            ("hyphenated_alias", 2, 15),
            ("multi_mortgage_consumer", 1, 7),
        ],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_worked_example(name, spark, example_dir, concurrently):
    def run_query(name):
        return collect_rows(
            discover_queries()[name](spark, example_dir).select(
                EXPECTED[name][0].split()
            )
        )

    assert_same_rows(concurrently(run_query), EXPECTED[name][1])


def test_sessions_split_only_when_gap_exceeds_30_minutes(spark, tmp_path):
    times = [
        parse_timestamp(f"2025-01-01 {time}")
        for time in ("10:00", "10:30", "10:45", "11:00:01")
    ]
    aliases = ("logged_in", "email-clicked", "email_sent", "intent")
    events = [
        (event_id, 1, None, *event)
        for event_id, event in enumerate(zip(aliases, times))
    ]
    sessions_df = attribution.consumer_sessions(
        spark, write_book(tmp_path, consumer_events=events + events[:1])
    )
    assert_same_rows(
        collect_rows(sessions_df),
        [(1, *times[:2], 2, 1, 1, 0, 0, 0), (1, times[3], times[3], 1, 0, 0, 0, 0, 1)],
    )


def test_declared_tests_count_failures_by_value_for_keys_and_states_else_by_row(
    spark, tmp_path
):
    data_dir = write_book(
        tmp_path,
        mortgages=[
            (1, None, "fixed", "pending", None, None),
            (2, "north", "fixed", "pending", None, None),
        ],
        applicants=[(1, 9, 1), (2, 9, None), (3, None, 1)],
        consumer_events=[(1, 1, 1, "email_sent", parse_timestamp("2025-01-01"))]
        + [(2, 1, None, None, None)] * 3,
    )
    failures = {
        row[:3]: row[3]
        for row in collect_rows(quality.declared_tests_report(spark, data_dir))
        if not row[4]
    }
    assert failures == {
        ("stg_mortgages", "mortgage_state", "accepted_values"): 1,
        ("stg_applicants", "mortgage_id", "not_null"): 1,
        ("stg_applicants", "mortgage_id", "relationships"): 2,
        ("stg_applicants", "consumer_id", "not_null"): 1,
        ("stg_events", "event_id", "unique"): 1,
        ("stg_events", "event_alias", "not_null"): 3,
        ("mart_cohort_engagement", "lender", "not_null"): 1,
        ("mart_mortgage_detail", "lender", "not_null"): 1,
        ("mart_mortgage_detail", "mortgage_state", "accepted_values"): 1,
    }


def test_forecast_applies_historical_hazard_rates_by_months_from_expiry(
    spark, tmp_path
):
    # Of four mortgages that expired in January 2026, one switched that month and one was redeemed the next month.
    history = [
        ("switched", None),
        ("redeemed", parse_date("2026-02-10")),
        ("open", parse_date("2026-01-05")),
        ("open", None),
    ]
    mortgages = [
        (n, "old", "fixed", state, parse_date("2026-01-31"), closed_date)
        for n, (state, closed_date) in enumerate(history)
    ]
    data_dir = write_book(
        tmp_path,
        mortgages=[
            *mortgages,
            (9, "new", "fixed", "open", parse_date("2026-08-01"), None),
        ],
    )
    forecast = sorted(
        collect_rows(
            modelling.open_book_forecast(spark, data_dir).filter("lender = 'new'")
        )
    )
    expected = [(0, 0, 1), (0.25, 0, 0.75), (0, 0.25, 0.5)] + [(0, 0, 0.5)] * 21
    assert [row[2:] for row in forecast] == [
        pytest.approx(expected_row) for expected_row in expected
    ]


@pytest.fixture(scope="module")
def eighty_dir(tmp_path_factory):
    """Write one cohort of 80 mortgages: 25 switched, and 23 with an intent event ten days after the email."""
    return write_book(
        tmp_path_factory.mktemp("eighty"),
        mortgages=[
            (n, "north", "fixed", "switched" if n < 25 else "open", None, None)
            for n in range(80)
        ],
        applicants=[(n, n, n) for n in range(80)],
        consumer_events=[
            (n, n, n, "email_sent", parse_timestamp("2025-01-01 23:00"))
            for n in range(80)
        ]
        + [
            (100 + n, n, None, "intent", parse_timestamp("2025-01-11 01:00"))
            for n in range(23)
        ],
    )


def test_report_rates_round_half_up(spark, eighty_dir):
    report = reports.cohort_report(spark, eighty_dir).first()
    assert (report.switch_rate, report.intent_rate) == (31.3, 28.8)


def test_waterfall_percentages_round_half_even(spark, eighty_dir):
    percentages = dict(
        collect_rows(
            study.universe_waterfall(spark, eighty_dir).select(
                "universe", "pct_of_total"
            )
        )
    )
    assert (percentages["Switched"], percentages["Showed intent"]) == (31.2, 28.8)


def test_single_value_histogram_pads_range_by_half_a_day(spark, eighty_dir):
    bins = sorted(collect_rows(study.days_to_intent_histogram(spark, eighty_dir)))
    assert (bins[0][1], bins[-1][2]) == (9.5, 10.5)
    assert [count for *_, count in bins] == [0] * 20 + [23] + [0] * 19


def test_report_sorts_null_lender_last(spark, awkward_dir):
    keys = [row[:2] for row in reports.cohort_report(spark, awkward_dir).collect()]
    assert keys == sorted(keys, key=lambda key: (key[0] is None, key[0] or "", key[1]))


def test_custom_rule_set_defines_engagement_events(spark, example_dir):
    book = stage(
        read_sources(spark, example_dir),
        RuleSet("clicks", engagement=("email_clicked",)),
    )
    assert sorted(
        collect_rows(
            build_engagement_cohort(book)
            .filter("engaged_m1_to_m3 = 1")
            .select("mortgage_id")
        )
    ) == [(1,), (2,)]


def test_rule_set_rejects_unknown_event_type():
    with pytest.raises(ValueError, match="email-clicked"):
        RuleSet("typo", engagement=("email-clicked",))
