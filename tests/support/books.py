"""Small mortgage book datasets for tests. All names, IDs and invalid values are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cohortflow.rules import STAGES
from cohortflow.sources.schemas import SCHEMAS, SOURCE_SCHEMAS

RowsByTable = dict[str, list[tuple]]

parse_date = date.fromisoformat
parse_timestamp = datetime.fromisoformat

EXTRACT_DATES = [parse_date("2026-06-19") + timedelta(weeks=week) for week in range(3)]


def append_parquet_file(folder: Path, table_name: str, rows: list[tuple]) -> None:
    """Append rows to a table as a new Parquet part file."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    table_path = folder / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_path / f"part-{len(list(table_path.iterdir()))}.parquet",
    )


def write_book(folder: Path, **tables: list[tuple]) -> str:
    """Write every table to the folder as Parquet and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        append_parquet_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def format_csv_line(row: tuple, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    values = [
        value.replace(microsecond=0) if isinstance(value, datetime) else value
        for value in row
    ]
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()


def worked_example() -> RowsByTable:
    """Return a seven-mortgage dataset whose results can be computed by hand and differ between rule sets."""
    mortgages = [
        (
            1,
            "north",
            "fixed",
            "switched",
            parse_date("2025-06-30"),
            parse_date("2025-03-31"),
        ),
        (2, "north", "fixed", "open", parse_date("2026-06-12"), None),
        (
            3,
            "north",
            "tracker",
            "redeemed",
            parse_date("2025-02-01"),
            parse_date("2025-08-01"),
        ),
        (
            4,
            "south",
            "fixed",
            "open",
            parse_date("2026-06-13"),
            parse_date("2025-05-01"),
        ),
        (5, "south", "fixed", "switched", parse_date("2025-09-30"), None),
        (6, "south", "tracker", "open", None, None),
        (
            7,
            "south",
            "fixed",
            "switched",
            parse_date("2025-12-31"),
            parse_date("2025-12-31"),
        ),
    ]
    links = [
        (1, 10),
        (2, 10),
        (1, 11),
        (3, 12),
        (5, 13),
        (6, 14),
        (99, 15),
        (1, 10),
        (7, 16),
    ]
    events = [
        (10, 1, "email-sent", "2025-01-31"),
        (10, 1, "email_sent", "2025-02-15"),
        (10, None, "email-clicked", "2025-02-01"),
        (11, None, "logged_in", "2025-01-05"),
        (11, None, "intent", "2025-03-31"),
        (10, 2, "email_sent", "2024-12-20"),
        (12, 3, "email_sent", "2025-01-10"),
        (12, None, "page_error", "2025-01-12"),
        (12, None, "intent", "2025-04-01"),
        (17, 4, "email_sent", "2025-01-15"),
        (13, 5, "email_sent", "2025-02-10"),
        (13, None, "intent", "2025-01-20"),
        (13, None, "start_review", "2025-02-11"),
        (14, 6, "EMAIL_SENT", "2025-02-05"),
        (15, None, "subtopic_read", "2025-02-06"),
    ]
    return {
        "mortgages": mortgages,
        "applicants": [
            (applicant_id, *link) for applicant_id, link in enumerate(links, start=1)
        ],
        "consumer_events": [
            (event_id, *event[:3], parse_timestamp(event[3]))
            for event_id, event in enumerate(events, start=1)
        ],
    }


_LENDERS = ["north"] * 8 + [
    "south",
    "south",
    'The "Old", & Co',
    "north ",
    "Total",
    "",
    "café",
    "cafe\u0301",
    None,
]
_TYPES = ["fixed", "fixed", "tracker", "north", "", None]
_STATES = ["open"] * 5 + ["switched"] * 4 + ["redeemed", "redeemed", "Open", "", None]
_EDGE_CASE_ALIASES = [
    "EMAIL_SENT",
    "Email-Sent",
    "INTENT",
    "intent ",
    "email\u2010sent",
    "page-error",
    "other",
    "",
    None,
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    parse_timestamp("1970-01-01"),
    parse_timestamp("1969-12-31 23:59:59.5"),
    # Europe/London DST transitions: a nonexistent local time, then an ambiguous one.
    parse_timestamp("2025-03-30 01:30:00.25"),
    parse_timestamp("2025-10-26 01:30:00"),
    parse_timestamp("2026-06-12 23:59:59.999999"),
    parse_timestamp("2026-08-01"),
]
_EVENT_GAPS = [
    *(timedelta(minutes=30, microseconds=offset) for offset in (0, 1)),
    *(timedelta(hours=672, microseconds=offset) for offset in (0, -1)),
    *(timedelta(days=days) for days in (0, 0, 1, 3, 9, 20, -2)),
]
_MALFORMED_LINES = [
    (None, "1,2,3"),
    ("applicants_old", "1,2,3"),
    *(
        ("applicants", text)
        for text in (
            None,
            "",
            "\r",
            " ",
            "1,2",
            "1,2,3,",
            '1,"2,3',
            '1,2"",3',
            '"1"2,3,4',
        )
    ),
    *(
        ("applicants", text)
        for text in (
            ",2,3",
            '"",2,3',
            "-1,2,3",
            "1, 2,3",
            "1,2,3\r\r",
            "1,2,3\n",
            "1,\u0663,3",
        )
    ),
    *(("applicants", f"{'9' * digits},,") for digits in (18, 19)),
    *(
        ("mortgages", f"7,a,b,c,{year}-02-29,")
        for year in ("2025", "2024", "24", "0000", "1504")
    ),
    ("mortgages", "7,a,b,c,2025-1-01,"),
    ("mortgages", "8,a,b,c,2025-01-01 00:00:00,"),
    ("mortgages", "x,a,b,c,never,"),
    ("mortgages", '9,"' + 'long ""quoted"", ' * 5000 + '",,"""",,'),
    *(
        ("consumer_events", f"5,1,1,a,2025-01-01{time_suffix}")
        for time_suffix in ("", " 24:00:00", " 23:59:60", "T10:00:00", " 10:00")
    ),
]


def generate_edge_case_book(seed: int = 7, size: int = 500) -> RowsByTable:
    """Generate a mortgage book with dirty data, ties at boundaries and hot keys on both sides of the bridge table."""
    rng = random.Random(seed)
    ids = [-(2**63), 2**63 - 1, *range(-3, size - 5)]
    shared_login_id = 1
    landlord_id = 2
    hot_mortgage_id = 3

    def random_date(null_rate: float) -> date | None:
        return (
            None
            if rng.random() < null_rate
            else parse_date("2025-01-01") + timedelta(days=rng.randrange(900))
        )

    def random_timestamp() -> datetime | None:
        if rng.random() < 0.04:
            return rng.choice(_EDGE_CASE_TIMESTAMPS)
        return parse_timestamp("2025-03-01") + timedelta(hours=6 * rng.randrange(1500))

    def make_mortgage(mortgage_id: int) -> tuple:
        return (
            mortgage_id,
            *map(rng.choice, (_LENDERS, _TYPES, _STATES)),
            random_date(0.1),
            random_date(0.3),
        )

    def random_id() -> int | None:
        return (
            None if rng.random() < 0.04 else rng.choice([*ids, *range(size, size + 80)])
        )

    def perturb_alias(alias: str) -> str | None:
        return (
            rng.choice(_EDGE_CASE_ALIASES)
            if rng.random() < 0.08
            else rng.choice([alias, alias.replace("_", "-")])
        )

    def make_random_event(consumer_id: int | None) -> tuple:
        return (
            consumer_id,
            random_id() if rng.random() < 0.3 else None,
            perturb_alias(rng.choice(STAGES)),
            random_timestamp(),
        )

    links = [(random_id(), random_id()) for _ in range(size)]
    event_payloads = []
    for mortgage_id, consumer_id in links[: size * 3 // 4]:
        event_time = random_timestamp()
        event_payloads.append(
            (consumer_id, mortgage_id, perturb_alias(STAGES[0]), event_time)
        )
        for alias in STAGES[1 : rng.randint(1, 7)] if event_time else ():
            event_time += rng.choice(_EVENT_GAPS)
            event_payloads.append((consumer_id, None, perturb_alias(alias), event_time))
    event_payloads += [make_random_event(random_id()) for _ in range(size // 2)]
    event_payloads += [make_random_event(shared_login_id) for _ in range(size)]
    burst_time = parse_timestamp("2025-03-01")
    event_payloads += [
        (shared_login_id, hot_mortgage_id, rng.choice(STAGES[:3]), burst_time)
        for _ in range(size // 3)
    ]
    rng.shuffle(event_payloads)
    event_payloads[0] = (landlord_id, None, "logged_in", _EDGE_CASE_TIMESTAMPS[3])

    links += [(random_id(), landlord_id) for _ in range(size // 5)]
    links += [(hot_mortgage_id, random_id()) for _ in range(size // 5)]
    links += [
        (9000 + step // 2, 9000 + (step + 1) // 2) for step in range(120)
    ] + rng.sample(links, 30)
    rng.shuffle(links)

    events = [(event_id, *payload) for event_id, payload in enumerate(event_payloads)]
    tables = {
        "mortgages": [make_mortgage(mortgage_id) for mortgage_id in ids],
        "applicants": [
            (applicant_id, *link)
            for applicant_id, link in zip(rng.sample(range(10**6), len(links)), links)
        ],
        "consumer_events": events + [events[1]] * 2 + [events[50]] * 100,
        "mortgage_updates": [
            (*make_mortgage(mortgage_id), extract_date)
            for extract_date in EXTRACT_DATES
            for mortgage_id in rng.sample(range(size - 100, size + 30), 60)
        ],
        "event_updates": [
            (
                event_id,
                random_id(),
                random_id(),
                perturb_alias(rng.choice(STAGES[:1] * 5 + STAGES)),
                random_timestamp(),
                extract_date,
            )
            for extract_date in EXTRACT_DATES
            for event_id in rng.sample(range(len(events) - 50, len(events) + 250), 120)
        ],
    }
    for table_name in ("consumer_events", "mortgage_updates", "event_updates"):
        tables[table_name] += rng.sample(
            tables[table_name], len(tables[table_name]) // 15
        )
        rng.shuffle(tables[table_name])

    lines = [
        (table_name, ",".join(schema.names))
        for table_name, schema in SOURCE_SCHEMAS.items()
    ] + _MALFORMED_LINES
    lines += [
        ("mortgages", format_csv_line(row[:-1])) for row in tables["mortgage_updates"]
    ]
    for table_name in SOURCE_SCHEMAS:
        quoting_modes = [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
        lines += [
            (
                table_name,
                format_csv_line(row, rng.choice(quoting_modes))
                + rng.choice(["", "\r"]),
            )
            for row in tables[table_name]
        ]
    rng.shuffle(lines)

    update_candidate_ids = [row[0] for row in tables["applicants"][:80]] + [
        *range(-20, 0)
    ]
    applicant_updates = [
        (
            applicant_id,
            random_id(),
            random_id(),
            rng.choice([True, False, False, None]),
            extract_date,
        )
        for extract_date in EXTRACT_DATES
        for applicant_id in rng.sample(update_candidate_ids, 60)
    ]
    tables["applicant_updates"] = applicant_updates + rng.sample(applicant_updates, 10)
    return {
        **tables,
        "extract_lines": [(line_id, *line) for line_id, line in enumerate(lines)],
    }
