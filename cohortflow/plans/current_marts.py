"""Incremental maintenance of the three marts and their source tables from weekly extracts.

An extract is applied in this order, so the next run can recover from an interruption at any step:

1. Identify its new records and mark the affected mortgages as stale.
2. Merge it into the mortgage, applicant bridge and incremental event tables.
3. Rebuild the stale mortgages from stored event aggregates and upsert the changed detail rows.
4. Apply those changes to the cohort totals and publish both cohort marts from the totals.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators import changes, marts
from cohortflow.operators.cohorts import (
    merge_first_emails,
    first_emails,
    get_mortgage_emails,
)
from cohortflow.operators.engagement import (
    aggregate_consumer_months,
    join_activity,
    select_mortgage_detail,
    with_facts,
)
from cohortflow.operators.lookup import bloom_prefilter
from cohortflow.operators.reshape import union_all
from cohortflow.operators.staging import (
    filter_consumer_actions,
    stage,
    stage_applicants,
    stage_events,
    stage_mortgages,
)
from cohortflow.rules import MODELS, STAGES
from cohortflow.sources.extracts import Sources
from cohortflow.sources.schemas import SCHEMAS
from cohortflow.sources.scratch import materialize
from cohortflow.sources.tables import Table, Warehouse
from cohortflow.sources.totals import update_totals

DETAIL = "mart_mortgage_detail"
ENGAGEMENT = "mart_cohort_engagement"
SUMMARY = "mart_cohort_summary"


class IncrementalExtract(NamedTuple):
    """Rows from one or more incremental extracts. A table that wasn't delivered is None."""

    mortgages: DataFrame | None = None
    applicants: DataFrame | None = None
    events: DataFrame | None = None


def open_current_table(
    warehouse: Warehouse, name: str, full_extract: DataFrame
) -> Table:
    """Open a source table that tracks ``last_extract_date``, initialising it from the full extract if missing."""
    table = warehouse.table(name)
    if not table.exists():
        table.replace(
            changes.mark_as_initial_extract(full_extract).withColumnRenamed(
                "extract_date", "last_extract_date"
            )
        )
    return table


def get_rows_to_upsert(table: Table, updates: DataFrame) -> DataFrame:
    """Return the rows to insert or update in a current table. ``updates`` may span several extracts, in any order."""
    key = updates.columns[0]
    return changes.get_newer_records(
        table.lookup(updates, key, having="last_extract_date"), updates, key
    )


def open_incremental_events_table(warehouse: Warehouse) -> Table:
    """Open the table holding the first version of each event found only in incremental extracts.

    Because these events are stored, the data directory only needs the latest incremental extract.
    """
    return warehouse.table("later_events", SCHEMAS["event_updates"].toDDL())


def unseen_since(
    full_extract: DataFrame, incremental_events: Table, updates: DataFrame
) -> DataFrame:
    """Return the first version of each event in ``updates`` not already in the full extract or incremental table."""
    existing_ids = union_all(
        df.select("event_id") for df in (full_extract, incremental_events.read())
    )
    return changes.get_new_events(existing_ids, updates)


def _detail(
    mortgages: DataFrame,
    applicants: DataFrame,
    emails: DataFrame,
    consumer_months: DataFrame,
) -> DataFrame:
    return select_mortgage_detail(
        with_facts(
            join_activity(mortgages, applicants, emails, consumer_months), MODELS
        )
    )


class CurrentMarts:
    """Maintains a warehouse's marts, building them from the full extract if they don't exist yet."""

    def __init__(
        self, warehouse: Warehouse, full_extract: Sources, database: str | None = None
    ) -> None:
        self._warehouse = warehouse
        self._full = full_extract
        self._database = database
        self._mortgages, self._applicants = map(
            warehouse.table, ("current_mortgages", "current_applicants")
        )
        self._emails, self._months = map(
            warehouse.table, ("initial_first_emails", "initial_consumer_months")
        )
        self._events = open_incremental_events_table(warehouse)
        self._detail = warehouse.table(DETAIL)
        self._stale = warehouse.table("stale_mortgages", "mortgage_id long")
        if not self._detail.exists():
            self._start()

    def _start(self) -> None:
        warehouse = self._warehouse
        book = stage(self._full)
        active_applicants = self._full.applicants.withColumn("is_removed", F.lit(False))
        initial_tables = warehouse.side_by_side(
            {
                "emails": lambda: self._emails.replace(first_emails(book.events)),
                "months": lambda: self._months.replace(
                    aggregate_consumer_months(book.events, STAGES)
                ),
                "mortgages": lambda: open_current_table(
                    warehouse, "current_mortgages", self._full.mortgages
                ),
                "applicants": lambda: open_current_table(
                    warehouse, "current_applicants", active_applicants
                ),
            }
        )
        detail = _detail(
            book.mortgages,
            book.applicants,
            initial_tables["emails"],
            initial_tables["months"],
        )
        self._detail.replace(detail)
        self.publish()

    def possibly_resent(self, events: DataFrame) -> DataFrame:
        """Return the full extract's event ids that reappear in ``events``, plus any Bloom filter false positives.

        The result is materialized for reuse across extracts.
        """
        existing_ids = self._full.consumer_events.select("event_id")
        return materialize(
            bloom_prefilter(existing_ids, events, "event_id", events.count()).distinct()
        )

    def apply(
        self, extract: IncrementalExtract, resent_ids: DataFrame | None = None
    ) -> dict[str, DataFrame]:
        """Apply one or more extracts and return the marts as ``publish`` does.

        If given, ``resent_ids`` is used for deduplication instead of the full event log. It must be the
        result of calling ``possibly_resent`` on a superset of the extract's events.
        """
        existing_events = (
            self._full.consumer_events if resent_ids is None else resent_ids
        )
        filter_tasks = {
            "mortgages": lambda: materialize(
                get_rows_to_upsert(self._mortgages, extract.mortgages)
            ),
            "applicants": lambda: materialize(
                get_rows_to_upsert(self._applicants, extract.applicants)
            ),
            "events": lambda: materialize(
                unseen_since(existing_events, self._events, extract.events)
            ),
        }
        delivered_tables = [
            name for name, df in extract._asdict().items() if df is not None
        ]
        new_records = IncrementalExtract(
            **self._warehouse.side_by_side(
                {name: filter_tasks[name] for name in delivered_tables}
            )
        )
        if delivered_tables:
            self._stale.append(self._affected_by(new_records))
        merge_tasks = {
            "mortgages": lambda: self._mortgages.upsert(
                new_records.mortgages, "mortgage_id"
            ),
            "applicants": lambda: self._applicants.upsert(
                new_records.applicants, "applicant_id"
            ),
            "events": lambda: self._events.append(new_records.events),
        }
        self._warehouse.side_by_side(
            {name: merge_tasks[name] for name in delivered_tables}
        )
        if self._stale.folders():
            self._detail.upsert_changed(
                self._rebuilt(self._stale.read()), "mortgage_id"
            )
            self._stale.clear()
        return self.publish()

    def _links(self, lookup_keys: DataFrame, key_col: str) -> DataFrame:
        """Return staged, active bridge rows whose raw ``key_col`` value is in the single-column ``lookup_keys``."""
        return stage_applicants(
            changes.filter_active_applicants(
                self._applicants.lookup(lookup_keys.toDF(key_col), key_col)
            )
        )

    def _affected_by(self, new_records: IncrementalExtract) -> DataFrame:
        """Return the ids of mortgages with updates, added or removed holders, new emails or new holder activity."""
        affected_dfs = [] if new_records.mortgages is None else [new_records.mortgages]
        if new_records.applicants is not None:
            previous_links = self._links(
                new_records.applicants.select("applicant_id"), "applicant_id"
            )
            affected_dfs += [previous_links, stage_applicants(new_records.applicants)]
        if new_records.events is not None:
            events = stage_events(new_records.events)
            active_consumer_ids = (
                filter_consumer_actions(events, *STAGES)
                .select("consumer_id")
                .distinct()
            )
            affected_dfs += [
                get_mortgage_emails(events),
                self._links(active_consumer_ids, "applicant_consumer_id"),
            ]
        return (
            union_all(df.select("mortgage_id") for df in affected_dfs)
            .dropna()
            .distinct()
        )

    def _rebuilt(self, stale_ids: DataFrame) -> DataFrame:
        incremental_events = stage_events(self._events.read())

        def rebuild_first_emails() -> DataFrame:
            initial_emails, mortgage_events = (
                bloom_prefilter(df, stale_ids, "mortgage_id")
                for df in (self._emails.read(), incremental_events)
            )
            return materialize(
                merge_first_emails(initial_emails, first_emails(mortgage_events))
            )

        tasks = {
            "links": lambda: materialize(
                self._links(stale_ids, "applicant_mortgage_id")
            ),
            "emails": rebuild_first_emails,
        }
        links, emails = self._warehouse.side_by_side(tasks).values()
        initial_months, consumer_events = (
            bloom_prefilter(df, links, "consumer_id")
            for df in (self._months.read(), incremental_events)
        )
        consumer_months = initial_months.unionByName(
            aggregate_consumer_months(consumer_events, STAGES)
        )
        mortgages = stage_mortgages(self._mortgages.lookup(stale_ids, "mortgage_id"))
        return materialize(_detail(mortgages, links, emails, consumer_months))

    def publish(self) -> dict[str, DataFrame]:
        """Sync both cohort marts with the detail mart, register all three, and return them keyed by name."""
        totals = self._warehouse.table("cohort_totals")
        detail_version = self._detail.version().number
        update_totals(
            totals, self._detail, marts.cohort_totals, marts.LENDER_COHORT_KEYS
        )
        for name, keys in (
            (ENGAGEMENT, marts.LENDER_COHORT_KEYS),
            (SUMMARY, marts.COHORT_KEYS),
        ):
            mart = self._warehouse.table(name)
            if mart.version().last_batch != detail_version:
                mart.replace(
                    marts.build_mart_from_totals(totals.read(), keys), detail_version
                )
        return {
            name: self._warehouse.register(name, self._database)
            for name in (DETAIL, ENGAGEMENT, SUMMARY)
        }
