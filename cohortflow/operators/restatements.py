"""Breakdown of cohort metric restatements by cause."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators import changes
from cohortflow.operators.cohorts import merge_first_emails, first_emails, in_state
from cohortflow.operators.engagement import (
    aggregate_consumer_months,
    join_window_activity,
    with_engagement,
)
from cohortflow.operators.marts import LENDER_COHORT_KEYS
from cohortflow.operators.reshape import stack, union_all
from cohortflow.operators.staging import (
    stage,
    stage_applicants,
    stage_events,
    stage_mortgages,
)
from cohortflow.rules import INTENT, MODELS, REDEEMED, SWITCHED
from cohortflow.sources.extracts import Sources
from cohortflow.sources.scratch import materialize

_CAUSES = ("from_mortgages", "from_holders", "from_events")


def explain(
    reported: Sources,
    mortgage_updates: DataFrame,
    applicant_updates: DataFrame,
    event_updates: DataFrame,
) -> DataFrame:
    """Return the reported count, the delta from each cause and the restated count per lender, cohort month and measure.

    Updates are applied cumulatively, so the deltas sum to the total change. The full event log is aggregated
    once into first emails and monthly intents, and all four versions of the book are counted from those.
    """
    book = stage(reported)
    emails = materialize(first_emails(book.events))
    intents = materialize(aggregate_consumer_months(book.events, [INTENT]))
    new_events = stage_events(
        materialize(changes.get_new_events(reported.consumer_events, event_updates))
    )
    mortgages = stage_mortgages(
        changes.get_latest_records(reported.mortgages, mortgage_updates)
    )
    applicants = stage_applicants(
        changes.filter_active_applicants(
            changes.get_latest_records(reported.applicants, applicant_updates)
        )
    )
    all_emails = merge_first_emails(emails, first_emails(new_events))
    all_intents = intents.union(aggregate_consumer_months(new_events, [INTENT]))
    versions = [
        (book.mortgages, book.applicants, emails, intents),
        (mortgages, book.applicants, emails, intents),
        (mortgages, applicants, emails, intents),
        (mortgages, applicants, all_emails, all_intents),
    ]
    cohorts = union_all(
        with_engagement(join_window_activity(*tables), MODELS).withColumn(
            "version", F.lit(version)
        )
        for version, tables in enumerate(versions)
    )

    measures = {
        "total": F.lit(True),
        "switched": in_state(SWITCHED),
        "redeemed": in_state(REDEEMED),
        "intent": F.col("had_intent") == 1,
    }
    counts_by_version = (
        F.array(
            *(
                F.count_if(condition & (F.col("version") == version))
                for version in range(len(versions))
            )
        ).alias(name)
        for name, condition in measures.items()
    )

    def build_breakdown_row(measure: str) -> dict[str, object]:
        counts = [F.col(measure)[version] for version in range(len(versions))]
        deltas = {
            cause: after - before
            for cause, (before, after) in zip(_CAUSES, pairwise(counts))
        }
        return {
            "measure": measure,
            "reported": counts[0],
            **deltas,
            "restated": counts[-1],
        }

    return stack(
        cohorts.groupBy(*LENDER_COHORT_KEYS).agg(*counts_by_version),
        map(build_breakdown_row, measures),
        keep=LENDER_COHORT_KEYS,
    )
