"""Brute-force checks for queries with no SQL equivalent. Each check is named after its query."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby

import numpy as np

from cohortflow.rules import ENGAGEMENT, STAGES
from cohortflow.sources.schemas import SOURCE_SCHEMAS
from tests.support.compare import DuckDBTables, assert_same_rows

SIGNALS = [
    "had_intent",
    "reached_start_review",
    "reached_subtopic_read",
    "reached_logged_in",
    "reached_email_clicked",
]
_SIGNALS_SQL = "[ever_intent, 5 IN seen, 4 IN seen, 3 IN seen, 2 IN seen]"


def split_fields(line: str) -> list[str] | None:
    """Split a CSV record character by character. Return None if its quoting is malformed."""
    fields, state = [[]], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields.append([])
            state = "start"
        elif character == '"':
            if state == "plain":
                return None
            if state == "closed":
                fields[-1].append(character)
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1].append(character)
            state = "plain" if state == "start" else state
    return None if state == "quoted" else ["".join(field) for field in fields]


def _parse_value(text: str, kind: str) -> object:
    if text == "" or kind == "string":
        return text or None
    if kind == "bigint" and re.fullmatch("[0-9]{1,18}", text):
        return int(text)
    if kind == "date" and re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
        return date.fromisoformat(text)
    if kind == "timestamp_ntz" and re.fullmatch(
        r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text, re.ASCII
    ):
        return datetime(*map(int, re.split("[- :]", text)))
    raise ValueError(text)


def parse_line(source: str | None, line: str | None) -> tuple[str, dict]:
    if source not in SOURCE_SCHEMAS:
        return "unknown_source", {}
    schema = SOURCE_SCHEMAS[source]
    line = (line or "").removesuffix("\r")
    fields = split_fields(line)
    if not line or fields is None:
        return "bad_quotes" if line else "blank", {}
    if len(fields) != len(schema) or fields == schema.names:
        return "header" if fields == schema.names else "bad_field_count", {}
    values = {}
    errors = [] if fields[0] else ["bad_id"]
    for field, text in zip(schema, fields):
        try:
            values[field.name] = _parse_value(text, field.dataType.simpleString())
        except ValueError:
            errors.append("bad_id" if field.name.endswith("_id") else "bad_date")
    return (errors[0], {}) if errors else ("loaded", values)


def load_csv_extracts(rows: list[tuple], tables: DuckDBTables) -> None:
    columns = [name for schema in SOURCE_SCHEMAS.values() for name in schema.names]
    expected = []
    for line_id, source, line in tables.rows("FROM extract_lines"):
        status, values = parse_line(source, line)
        expected.append((line_id, source, status, *map(values.get, columns)))
    assert_same_rows(rows, expected)


def _deduplicate_records(tables: DuckDBTables) -> tuple[dict[str, dict], Counter]:
    """Return each source's first record per key, and line counts by source and status."""
    records = defaultdict(dict)
    status_counts = Counter()
    for _, source, line in sorted(tables.rows("FROM extract_lines")):
        status, values = parse_line(source, line)
        record = tuple(values.values())
        is_superseded = (
            record and records[source].setdefault(record[0], record) is not record
        )
        status_counts[source, "superseded" if is_superseded else status] += 1
    return records, status_counts


def _email_months(records: dict[str, dict]) -> dict[int, list[date]]:
    email_months = defaultdict(list)
    for _, _, mortgage_id, alias, time in records["consumer_events"].values():
        if alias in ("email_sent", "email-sent") and time:
            email_months[mortgage_id].append(time.date().replace(day=1))
    return email_months


def load_first_records(rows: list[tuple], tables: DuckDBTables) -> None:
    assert_same_rows(
        rows,
        [
            (*key, line_count)
            for key, line_count in _deduplicate_records(tables)[1].items()
        ],
    )


def delivery_to_study(rows: list[tuple], tables: DuckDBTables) -> None:
    records, status_counts = _deduplicate_records(tables)
    book = records["mortgages"]
    links = records["applicants"].values()
    loaded_count = sum(map(len, records.values()))
    events = records["consumer_events"].values()
    intent_consumers = {
        consumer for _, consumer, _, alias, time in events if alias == "intent" and time
    }
    with_intent = {
        mortgage
        for _, mortgage, consumer in links
        if consumer is not None and consumer in intent_consumers
    } & set(book)
    switched = {key for key, record in book.items() if record[3] == "switched"}
    orphan_count = sum(
        mortgage is not None and mortgage not in book for _, mortgage, _ in links
    )
    emailed = set(book) & set(_email_months(records))
    sizes = map(len, (book, switched, with_intent, switched & with_intent))
    assert rows == [
        (
            loaded_count,
            status_counts.total() - loaded_count,
            len(emailed),
            orphan_count,
            *sizes,
        )
    ]


def csv_to_marts(rows: list[tuple], tables: DuckDBTables) -> None:
    records, _ = _deduplicate_records(tables)
    email_months = _email_months(records)
    state_counts = defaultdict(Counter)
    for mortgage_id, lender, _, state, _, _ in records["mortgages"].values():
        if mortgage_id in email_months:
            state_counts[lender, min(email_months[mortgage_id])][state] += 1
    assert_same_rows(
        rows,
        [
            (*key, n.total(), n["switched"], n["redeemed"], n["open"])
            for key, n in state_counts.items()
        ],
    )


def approx_active_consumers(rows: list[tuple], tables: DuckDBTables) -> None:
    active = dict(
        tables.rows(
            "SELECT event_date, list(DISTINCT consumer_id) FROM event_log "
            "WHERE stage_number > 1 AND event_date IS NOT NULL AND consumer_id IS NOT NULL GROUP BY ALL"
        )
    )
    assert sorted(row[0] for row in rows) == sorted(active)
    cumulative = set()
    for day, *estimates in sorted(rows):
        cumulative.update(active[day])
        rolling = {
            consumer
            for offset in range(28)
            for consumer in active.get(day - timedelta(offset), ())
        }
        for estimate, exact in zip(
            estimates, map(len, (active[day], rolling, cumulative)), strict=True
        ):
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def approx_milestone_quantiles(rows: list[tuple], tables: DuckDBTables) -> None:
    groups = defaultdict(list)
    for lender, *days in tables.rows(
        "SELECT lender, days_to_intent, days_to_close FROM cohort"
    ):
        for milestone, value in zip(("intent", "close"), days):
            if value is not None:
                groups[lender, milestone].append(value)
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for lender, milestone, size, median, p90 in rows:
        ranked = list(enumerate(sorted(groups[lender, milestone]), start=1))
        for quantile, estimate in ((0.5, median), (0.9, p90)):
            assert estimate in [
                value
                for rank, value in ranked
                if abs(rank - quantile * size) <= 0.01 * size + 1
            ]
        assert median <= p90


def approx_heavy_consumers(rows: list[tuple], tables: DuckDBTables) -> None:
    event_counts = Counter(
        row[0]
        for row in tables.rows(
            "SELECT consumer_id FROM event_rows WHERE consumer_id IS NOT NULL"
        )
    )
    mortgage_counts = dict(
        tables.rows("SELECT consumer_id, count(*) FROM pairs GROUP BY ALL")
    )
    error_bound = sum(event_counts.values()) * 0.0005
    reported_ids = [row[0] for row in rows]
    assert len(set(reported_ids)) == len(reported_ids)
    assert set(reported_ids) >= {
        consumer for consumer, count in event_counts.items() if count >= 2 * error_bound
    }
    for consumer, estimate, mortgage_count in rows:
        assert (
            event_counts[consumer] >= error_bound
            and abs(estimate - event_counts[consumer]) <= error_bound
        )
        assert mortgage_count == mortgage_counts.get(consumer, 0)


def bootstrap_intent_odds(rows: list[tuple], tables: DuckDBTables) -> None:
    cells = Counter(tables.rows("SELECT ever_intent, did_switch FROM whole_book"))
    a, b, c, d = counts = [
        cells[intent, switched]
        for intent in (True, False)
        for switched in (True, False)
    ]
    [(odds_ratio, ci_lower, ci_upper)] = rows
    assert_same_rows([(odds_ratio,)], [(a * d / (b * c) if b * c else None,)])
    if min(counts) < 20:
        assert ci_lower is None and ci_upper is None
        return
    std_error = math.sqrt(sum(1 / count for count in counts))
    for bound, z_score in ((ci_lower, -1.96), (ci_upper, 1.96)):
        assert abs(math.log(bound / odds_ratio) / std_error - z_score) <= (
            1.2 if min(counts) < 200 else 0.6
        )


def reference_connected_components(
    edges: list[tuple],
) -> dict[int, tuple[int, int, int]]:
    """Map each left node of a bipartite graph to its component's (lowest left node, left size, right size)."""
    left_to_right = defaultdict(set)
    right_to_left = defaultdict(set)
    for left, right in edges:
        left_to_right[left].add(right)
        right_to_left[right].add(left)
    components = {}
    for start in sorted(left_to_right):
        if start in components:
            continue
        visited_left, visited_right, frontier = set(), set(), {start}
        while frontier:
            visited_left |= frontier
            neighbours = {
                right for left in frontier for right in left_to_right[left]
            } - visited_right
            visited_right |= neighbours
            frontier = {
                left for right in neighbours for left in right_to_left[right]
            } - visited_left
        components.update(
            dict.fromkeys(visited_left, (start, len(visited_left), len(visited_right)))
        )
    return components


def household_components(rows: list[tuple], tables: DuckDBTables) -> None:
    components = reference_connected_components(
        tables.rows("SELECT consumer_id, mortgage_id FROM pairs")
    )
    assert_same_rows(
        rows, [(consumer, *component) for consumer, component in components.items()]
    )


def outreach_holdout_assignment(rows: list[tuple], tables: DuckDBTables) -> None:
    components = reference_connected_components(
        tables.rows("SELECT mortgage_id, consumer_id FROM pairs")
    )
    eligible = tables.rows(
        "SELECT mortgage_id FROM whole_book WHERE NOT was_emailed AND mortgage_state = 'open'"
    )
    assert_same_rows(
        [row[:2] for row in rows],
        [(key, components[key][0]) for (key,) in eligible if key in components],
    )
    assignments = {row[1:] for row in rows}
    assert len(assignments) == len({cluster for cluster, _ in assignments})
    arm_sizes = Counter(arm for _, arm in assignments)
    assert arm_sizes["email"] + arm_sizes["holdout"] == len(assignments)
    assert abs(arm_sizes["email"] - len(assignments) / 2) <= 2.5 * math.sqrt(
        len(assignments)
    )


def intent_path_probabilities(rows: list[tuple], tables: DuckDBTables) -> None:
    events = tables.rows(
        "SELECT consumer_id, event_time, event_id, event_alias FROM event_log "
        "WHERE stage_number > 0 AND consumer_id IS NOT NULL AND event_time IS NOT NULL"
    )
    transitions = defaultdict(Counter)
    for _, consumer_events in groupby(sorted(events), key=lambda event: event[0]):
        path = [event[3] for event in consumer_events]
        path = path[: path.index("intent") + 1] if "intent" in path else [*path, "stop"]
        for src, dst in zip(path, path[1:]):
            transitions[src][dst] += 1
    probs = defaultdict(float, intent=1.0)
    for stage in [stage for stage in STAGES if stage in transitions] * 5000:
        probs[stage] = (
            sum(count * probs[dst] for dst, count in transitions[stage].items())
            / transitions[stage].total()
        )
    assert_same_rows(
        rows,
        [
            (key, n.total(), n["intent"] / n.total(), probs[key])
            for key, n in transitions.items()
        ],
    )


def reach_raking_weights(rows: list[tuple], tables: DuckDBTables) -> None:
    book = tables.rows(
        "SELECT lender, mortgage_type, year(expiry_date), mortgage_id, was_emailed FROM whole_book"
    )
    weights = {mortgage: 1.0 for mortgage in book if mortgage[4]}
    for column in [0, 1, 2] * 20:
        targets, marginals = Counter(mortgage[column] for mortgage in book), Counter()
        for mortgage, weight in weights.items():
            marginals[mortgage[column]] += weight
        weights = {
            key: weight * targets[key[column]] / marginals[key[column]]
            for key, weight in weights.items()
        }
    assert_same_rows(
        rows, [(mortgage[3], weight) for mortgage, weight in weights.items()]
    )


def _predict_probabilities(weights: np.ndarray, features: list) -> np.ndarray:
    return 1 / (1 + np.exp(-weights[0] - np.array(features, float) @ weights[1:]))


def fit_ridge_logistic(examples: list[tuple[list, bool]]) -> np.ndarray | None:
    """Fit the intercept and ridge coefficients on unaggregated rows by gradient descent with a fixed Hessian bound."""
    if len({label for _, label in examples}) < 2:
        return None
    design = np.array([[1, *features] for features, _ in examples], float)
    labels = np.array([label for _, label in examples], float)
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    preconditioner = np.linalg.inv(design.T @ design / 4 + penalty)
    weights = np.zeros(design.shape[1])
    while True:
        gradient = (
            design.T @ (1 / (1 + np.exp(-design @ weights)) - labels)
            + penalty @ weights
        )
        if np.abs(gradient).max() < 1e-8:
            return weights
        weights -= preconditioner @ gradient


def switch_drivers(rows: list[tuple], tables: DuckDBTables) -> None:
    weights = fit_ridge_logistic(
        tables.rows(f"SELECT {_SIGNALS_SQL}, did_switch FROM cohort")
    )
    terms = [] if weights is None else zip(SIGNALS, weights[1:].tolist())
    assert_same_rows(
        rows,
        [
            (name, round(weight, 3), round(math.exp(weight), 3))
            for name, weight in terms
        ],
    )
    assert rows == sorted(rows, key=lambda row: -row[2])


def switch_drivers_by_lender(rows: list[tuple], tables: DuckDBTables) -> None:
    examples_by_lender = defaultdict(list)
    for lender, *example in tables.rows(
        f"SELECT lender, {_SIGNALS_SQL}, did_switch FROM cohort"
    ):
        examples_by_lender[lender].append(example)
    expected = [
        (lender, name, len(examples), math.exp(weight))
        for lender, examples in examples_by_lender.items()
        if lender is not None and (weights := fit_ridge_logistic(examples)) is not None
        for name, weight in zip(SIGNALS, weights[1:])
    ]
    assert_same_rows(rows, expected, 1e-7)


def switch_propensity_scores(rows: list[tuple], tables: DuckDBTables) -> None:
    pending = "(mortgage_state = 'open' AND (expiry_date IS NULL OR expiry_date > DATE '2026-06-12'))"
    weights = fit_ridge_logistic(
        tables.rows(
            f"SELECT {_SIGNALS_SQL}, did_switch FROM cohort WHERE {pending} IS NOT TRUE"
        )
    )
    to_score = tables.rows(
        f"SELECT mortgage_id, {_SIGNALS_SQL} FROM cohort WHERE {pending}"
    )
    assert_same_rows(
        rows,
        [
            (
                key,
                None if weights is None else _predict_probabilities(weights, features),
            )
            for key, features in to_score
        ],
        1e-7,
    )


def switch_model_backtest(rows: list[tuple], tables: DuckDBTables) -> None:
    cohort = tables.rows(
        f"SELECT date_trunc('quarter', cohort_month)::DATE, {_SIGNALS_SQL}, did_switch FROM cohort"
    )
    expected = []
    for quarter in {row[0] for row in cohort}:
        train, test = [row[1:] for row in cohort if row[0] < quarter], [
            row for row in cohort if row[0] == quarter
        ]
        if (weights := fit_ridge_logistic(train)) is not None:
            probs = _predict_probabilities(weights, [row[1] for row in test])
            labels = np.array([row[2] for row in test])
            log_loss = -np.log(np.where(labels, probs, 1 - probs)).mean()
            expected.append(
                (quarter, len(train), len(test), labels.mean(), probs.mean(), log_loss)
            )
    assert_same_rows(rows, expected, 1e-7)


def adjusted_email_effect(rows: list[tuple], tables: DuckDBTables) -> None:
    book = tables.rows(
        "SELECT lender, mortgage_type, year(expiry_date), was_emailed, did_switch FROM whole_book"
    )
    categories = list(
        {(column, mortgage[column]) for mortgage in book for column in range(3)}
    )
    features = [
        [mortgage[column] == value for column, value in categories] for mortgage in book
    ]
    emailed, switched = (
        np.array([mortgage[column] for mortgage in book]) for column in (3, 4)
    )
    expected = []
    if (weights := fit_ridge_logistic(list(zip(features, emailed)))) is not None:
        propensities = _predict_probabilities(weights, features).clip(0.01, 0.99)
        for group, inverse_propensities in (
            (True, 1 / propensities),
            (False, 1 / (1 - propensities)),
        ):
            mask = emailed == group
            weighted_rate = np.average(
                switched[mask], weights=inverse_propensities[mask]
            )
            expected.append(
                (
                    group,
                    int(mask.sum()),
                    100 * switched[mask].mean(),
                    100 * weighted_rate,
                )
            )
    assert_same_rows(rows, expected, 1e-7)


def time_to_switch_hazards(rows: list[tuple], tables: DuckDBTables) -> None:
    """Check that the gradient is zero at the hazard ratios, which suffices as the objective is strictly concave."""
    first_days_sql = ", ".join(
        f"coalesce(min(day_number) FILTER (stage_number = {n}), 1e9)"
        for n in range(2, 7)
    )
    survival_rows = tables.rows(
        "SELECT if(mortgage_state = 'open', DATE '2026-06-12', closed_date) - cohort.first_email_date AS days, "
        f"did_switch, {first_days_sql} FROM cohort LEFT JOIN numbered_events USING (mortgage_id) "
        "WHERE days >= 0 GROUP BY mortgage_id, days, did_switch"
    )
    assert sorted(alias for alias, _ in rows) == sorted(ENGAGEMENT)
    weights = np.log([dict(rows)[alias] for alias in ENGAGEMENT])
    observations = np.array(survival_rows, float)
    gradient = -weights
    for days, switched, *first_days in observations:
        if switched:
            at_risk = observations[observations[:, 0] >= days, 2:] < days
            gradient += (np.array(first_days) < days) - np.average(
                at_risk, axis=0, weights=np.exp(at_risk @ weights)
            )
    assert np.abs(gradient).max() < 1e-6


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    negatives = np.sort(scores[~labels])
    negatives_below = (
        sum(
            np.searchsorted(negatives, scores[labels], side)
            for side in ("left", "right")
        )
        / 2
    )
    return negatives_below.mean() / len(negatives)


def early_intent_scores(rows: list[tuple], tables: DuckDBTables) -> None:
    expected = tables.rows(
        "SELECT mortgage_id, count(*) FILTER (stage_number BETWEEN 2 AND 5 AND day_number BETWEEN 0 AND 27), "
        "any_value(cohort.first_email_date <= DATE '2026-03-21'), any_value((days_to_intent <= 83) IS TRUE) "
        "FROM cohort LEFT JOIN numbered_events USING (mortgage_id) "
        "WHERE cohort.first_email_date >= DATE '2025-10-01' AND (days_to_intent <= 27) IS NOT TRUE GROUP BY ALL"
    )
    assert_same_rows([row[:2] for row in rows], [row[:2] for row in expected])
    assert all(0 <= prob <= 1 for _, _, prob in rows)
    outcomes = {
        mortgage_id: label for mortgage_id, _, matured, label in expected if matured
    }
    held_out = [row for row in rows if row[0] in outcomes]
    labels = np.array([outcomes[row[0]] for row in held_out], bool)
    if min(labels.sum(), (~labels).sum()) >= 200:
        baseline_auc, model_auc = (
            area_under_curve(np.array([row[n] for row in held_out]), labels)
            for n in (1, 2)
        )
        assert model_auc >= baseline_auc - 0.03


def consumer_behaviour_segments(rows: list[tuple], tables: DuckDBTables) -> None:
    counts_sql = ", ".join(
        f"count(*) FILTER (stage_number = {stage})" for stage in range(2, 7)
    )
    engaged_sql = "FROM event_log WHERE stage_number > 1 AND consumer_id IS NOT NULL"
    assert_same_rows(
        [row[:6] for row in rows],
        tables.rows(f"SELECT consumer_id, {counts_sql} {engaged_sql} GROUP BY ALL"),
    )
    if not rows:
        return
    behaviours = {row[1:6] for row in rows}
    assert len({row[1:] for row in rows}) == len(behaviours)
    points = np.log1p([row[1:6] for row in rows])
    segments = np.array([row[6] for row in rows]) - 1
    sizes = np.bincount(segments).tolist()
    assert len(sizes) == min(5, len(behaviours)) and sizes == sorted(
        sizes, reverse=True
    )
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(len(sizes))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        distances[np.arange(len(rows)), segments] <= distances.min(axis=1) + 1e-12
    ).mean() >= 0.99
