"""Business constants and the rule sets that define engagement and intent."""

from dataclasses import dataclass
from datetime import date

# Event aliases of funnel stages 1 to 6, and the display labels of stages 0 to 6.
STAGES = (
    "email_sent",
    "email_clicked",
    "logged_in",
    "subtopic_read",
    "start_review",
    "intent",
)
STAGE_LABELS = (
    "No engagement",
    "Email sent",
    "Clicked email",
    "Logged in",
    "Read content",
    "Started review",
    "Showed intent",
)
STAGE_CODES = ("no_engagement", *STAGES)

EMAIL, CLICK, LOGIN, READ, REVIEW, INTENT = STAGES
ENGAGEMENT = (CLICK, LOGIN, READ, REVIEW, INTENT)
EARLY_SIGNALS = (CLICK, LOGIN, READ, REVIEW)

# Each alias maps to one event type: its funnel stage, or OTHER if it is outside the funnel.
OTHER = "other"
EVENT_TYPES = (*STAGES, OTHER)

# The outcomes a mortgage can have.
STATES = ("open", "switched", "redeemed")
OPEN, SWITCHED, REDEEMED = STATES

# The reporting window. Month 1 is the calendar month of a mortgage's first email.
WINDOW_MONTHS = (1, 2, 3)

# The snapshot date of the full extract. Jobs take it as an argument and never read the system clock.
AS_OF = date(2026, 6, 12)


@dataclass(frozen=True)
class RuleSet:
    """Rules for normalising event aliases and classifying events as engagement or intent.

    Attributes:
        name: The rule set's label in reports.
        unify_hyphens: Replace ``-`` with ``_`` in aliases.
        fold_case: Lower-case aliases before comparing them.
        engagement: The event types that count as engagement.
        intent_any_time: Count intent events at any time, not only in months 1 to 3.
    """

    name: str
    unify_hyphens: bool = True
    fold_case: bool = False
    engagement: tuple[str, ...] = ENGAGEMENT
    intent_any_time: bool = False

    def __post_init__(self) -> None:
        unknown_types = set(self.engagement) - set(EVENT_TYPES)
        if unknown_types:
            raise ValueError(
                f"engagement must be chosen from {EVENT_TYPES}, got {sorted(unknown_types)}"
            )


# Rules for the recurring staging, intermediate and mart layers.
MODELS = RuleSet("models")
# Rules for the standalone cohort report: any event except an email counts as engagement.
REPORT = RuleSet("report", fold_case=True, engagement=(*ENGAGEMENT, OTHER))
# Rules for the behavioural study, in which intent is an outcome rather than engagement.
SIGNALS = RuleSet("signals", engagement=EARLY_SIGNALS, intent_any_time=True)
# Leaves aliases unchanged, as a baseline for measuring the effect of normalisation.
RAW = RuleSet("raw", unify_hyphens=False)

RULE_SETS = (MODELS, REPORT, SIGNALS, RAW)
