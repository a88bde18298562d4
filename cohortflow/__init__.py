"""Cohort, funnel and behavioural-signal analytics for a mortgage book, on Apache Spark."""

from cohortflow.operators.staging import Book, stage
from cohortflow.rules import MODELS, RAW, REPORT, SIGNALS, RuleSet
from cohortflow.session import build_session
from cohortflow.sources.extracts import Sources, read_sources
from cohortflow.sources.tables import Table, Warehouse

__all__ = [
    "MODELS",
    "RAW",
    "REPORT",
    "SIGNALS",
    "Book",
    "RuleSet",
    "Sources",
    "Table",
    "Warehouse",
    "build_session",
    "read_sources",
    "stage",
]
