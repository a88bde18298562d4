"""Incrementally maintained aggregates over an upserted table, with cost proportional to the changed rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.reshape import last_per_key, union_all
from cohortflow.sources.tables import Table


def update_totals(
    totals: Table,
    source: Table,
    aggregate: Callable[[DataFrame], DataFrame],
    group_by: Sequence[str],
) -> None:
    """Refresh ``totals`` from ``source`` by adding upserted rows and subtracting the rows they replaced.

    ``aggregate`` must return additive metrics grouped by ``group_by``, with the row count first. Empty
    groups are dropped. ``totals`` records the last source version processed, so interruptions and retries
    are safe. A full recompute happens only when the source is new or has been fully rewritten.
    """
    current = source.version()
    last_processed = totals.version().last_batch
    if current.number == last_processed:
        return
    previous = source.version(last_processed)
    if not previous.folders or list(current.folders[: len(previous.folders)]) != list(
        previous.folders
    ):
        totals.replace(aggregate(source.read()), current.number)
        return
    upserts = last_per_key(
        source.writes(current, current.folders[len(previous.folders) :]),
        current.key,
        "_write",
    )
    replaced_totals = aggregate(source.lookup(upserts, *current.key, version=previous))
    metrics = [name for name in replaced_totals.columns if name not in group_by]
    parts = [
        totals.read(),
        aggregate(upserts),
        replaced_totals.withColumns({name: -F.col(name) for name in metrics}),
    ]
    updated = (
        union_all(parts)
        .groupBy(*group_by)
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    totals.replace(updated.filter(F.col(metrics[0]) > 0), current.number)
