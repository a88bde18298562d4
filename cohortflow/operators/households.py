"""Households: groups of consumers and mortgages transitively linked through the bridge table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.attribution import get_complete_links
from cohortflow.operators.cohorts import first_emails, in_state
from cohortflow.operators.graph import connected_components
from cohortflow.operators.skew import salted_join
from cohortflow.operators.staging import Book
from cohortflow.rules import OPEN
from cohortflow.sources.scratch import materialize


def _find_linked_components(links: DataFrame, node_col: str, via: str) -> DataFrame:
    """Return the ``component`` of each node that shares a ``via`` value with another node.

    Nodes with the same ``via`` value are linked to the group's minimum node, so each needs only one edge.
    """
    hubs = (
        links.groupBy(via)
        .agg(F.min(node_col).alias("hub"), F.max(node_col).alias("highest"))
        .filter("hub != highest")
    )
    edges = (
        salted_join(links, hubs, via)
        .filter(F.col(node_col) != F.col("hub"))
        .select("hub", node_col)
        .distinct()
    )
    return connected_components(edges).withColumnRenamed("node", node_col)


def assign_households(applicants: DataFrame) -> DataFrame:
    """Return each linked consumer's household ID (its minimum consumer ID) and household size."""
    links = get_complete_links(applicants)
    # Assign each mortgage to its minimum consumer ID so that it is counted once per household.
    mortgage_min_holders = links.groupBy("mortgage_id").agg(
        F.min("consumer_id").alias("consumer_id")
    )
    members = materialize(
        mortgage_min_holders.unionByName(
            links.select("consumer_id"), allowMissingColumns=True
        )
        .groupBy("consumer_id")
        .agg(F.count("mortgage_id").alias("mortgages"))
        .join(
            _find_linked_components(links, "consumer_id", via="mortgage_id"),
            "consumer_id",
            "left",
        )
        .select(
            "consumer_id",
            "mortgages",
            F.coalesce("component", "consumer_id").alias("household_id"),
        )
    )
    household_sizes = members.groupBy("household_id").agg(
        F.count("*").alias("household_consumers"),
        F.sum("mortgages").alias("household_mortgages"),
    )
    return salted_join(
        members.drop("mortgages"), household_sizes, "household_id"
    ).select("consumer_id", *household_sizes.columns)


def assign_holdout_arms(book: Book, experiment: str = "outreach") -> DataFrame:
    """Split open, never-emailed mortgages that have a linked consumer into ``email`` and ``holdout`` arms.

    Mortgages connected through their holders share an arm to prevent spillover into the holdout.
    Assignment hashes ``experiment`` and the cluster ID, so it is deterministic across runs and
    independent between experiments.
    """
    links = get_complete_links(book.applicants)
    eligible_mortgages = (
        book.mortgages.filter(in_state(OPEN))
        .join(first_emails(book.events), "mortgage_id", "left_anti")
        .join(links.select("mortgage_id").distinct(), "mortgage_id")
    )
    cluster_id = F.coalesce("component", "mortgage_id")
    arm = F.when(F.xxhash64(F.lit(experiment), cluster_id) >= 0, "email").otherwise(
        "holdout"
    )
    clustered_mortgages = eligible_mortgages.join(
        _find_linked_components(links, "mortgage_id", via="consumer_id"),
        "mortgage_id",
        "left",
    )
    return clustered_mortgages.select(
        "mortgage_id", cluster_id.alias("cluster_id"), arm.alias("arm")
    )
