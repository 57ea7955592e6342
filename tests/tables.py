"""Input tables for the tests. All appended rows are synthetic, and some are intentionally invalid."""

from datetime import UTC, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TABLES = (
    "visit_lines",
    "visits",
    "visit_changes",
    "user_links",
    "friend_changes",
    "user_profiles",
    "businesses",
    "orders",
    "lineitem",
)

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_IDS = [
    "42",
    "0042",
    " 42",
    "o'b\"#\\",
    "null",
    "my_user_id",
    "\xe9",
    "é",
    "\uff5e",
    "\U0001f600",
]

_NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
_BOUNDARY_TIMESTAMPS = [
    _NEW_YEAR - timedelta(microseconds=1),
    _NEW_YEAR,
    _NEW_YEAR - timedelta(days=365, hours=1),
]
_FIRST_ID = 10**12


def _make_edge_case_rows() -> dict[str, list[tuple]]:
    # Each user shares at least seven places with the next two, so all become vertices.
    pairs = [
        (user, f"place {n + offset}")
        for n, user in enumerate(EDGE_CASE_IDS)
        for offset in range(9)
    ]
    invalid_pairs = [(None, "place 1"), ("", "place 1"), ("42", None), ("42", "")]
    visits = [
        (
            _FIRST_ID + n,
            user,
            place,
            None if n % 5 else _BOUNDARY_TIMESTAMPS[n % 2],
            _BOUNDARY_TIMESTAMPS[n % 3],
        )
        for n, (user, place) in enumerate(pairs + invalid_pairs)
    ]
    lines = [f"{user},{place}" for user, place in pairs]
    lines += [
        "",
        "user_id,x",
        "user_id",
        "lone",
        ",x",
        "x,",
        ",",
        '42,"b,1"',
        "42,place 0,,",
        "42;x",
    ]
    links = [
        (a, b, "friend", _BOUNDARY_TIMESTAMPS[n % 3])
        for n, (a, b) in enumerate(pairwise(EDGE_CASE_IDS + EDGE_CASE_IDS[4:5]))
    ]
    links += [
        ("42", "42", "friend", None),
        (None, "42", None, None),
        ("", "42", "friend ", None),
    ]
    links += [
        ("0042", "42", "friend", None),
        ("42", "stranger", None, _NEW_YEAR + timedelta(days=350)),
    ]
    visit_changes = [
        (_FIRST_ID + 3, _FIRST_ID + 4, "delete", None, None, None),
        (_FIRST_ID + 1, _FIRST_ID + 4, "upsert", "42", "place 9", _NEW_YEAR),
        (_FIRST_ID + 4, _FIRST_ID + 4, "UPSERT", "42", "place 4", None),
        (_FIRST_ID + 5, None, "upsert", "42", "place 10", None),
        (_FIRST_ID + 6, -1, "delete", None, None, None),
        (_FIRST_ID + 7, -2, "upsert", "null", "place 13", None),
        (_FIRST_ID + 8, _FIRST_ID + 80, "upsert", None, "", None),
        (_FIRST_ID + 9, _FIRST_ID + 81, None, None, None, None),
    ]
    friend_changes = [
        (_FIRST_ID + 2, "remove", "0042", " 42"),
        (_FIRST_ID + 1, "add", " 42", "0042"),
        (_FIRST_ID + 3, "ADD", "0042", " 42"),
        (_FIRST_ID + 4, "remove", "42", "stranger"),
        (_FIRST_ID + 5, "add", "42", "0042"),
        (_FIRST_ID + 6, "add", "42", "newcomer"),
        (_FIRST_ID + 7, "add", "42", "42"),
        (_FIRST_ID + 8, "add", None, ""),
    ]
    return {
        "friend_changes": friend_changes + friend_changes[:2],
        "visits": visits + visits[:5],
        "visit_lines": [("odd export.csv", n, line) for n, line in enumerate(lines, 2)]
        + [("a/b=*.csv", 1, "\ufeff42,place 1")],
        "user_links": links + links[:2],
        "visit_changes": visit_changes + visit_changes[:2],
        "user_profiles": [
            ("", "x", "x", None),
            ("null", "", "", ""),
            ("\uff5e", None, "\U0001f600", None),
        ],
        "businesses": [
            (
                f"place {n}",
                None,
                "" if n == 3 else "Odd",
                [None, "", "tea", "tea", "Tea"] if n % 2 else None,
            )
            for n in range(16)
        ],
    }


def write_tables_with_edge_cases(source: Path, target: Path) -> str:
    """Copy the tables from ``source`` to ``target`` with the edge-case rows appended."""
    edge_case_rows = _make_edge_case_rows()
    for name in TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        rows = edge_case_rows.get(name, [])
        if name in ("user_profiles", "businesses"):
            existing_keys = set(table.column(0).to_pylist())
            rows = [row for row in rows if row[0] not in existing_keys]
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.schema.names, row)) for row in rows], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target / f"{name}.parquet"
        )
    return str(target)


def write_empty_tables(source: Path, target: Path) -> str:
    """Write empty tables to ``target`` with the same schemas as those in ``source``."""
    for name in TABLES:
        pq.write_table(
            pq.read_schema(source / f"{name}.parquet").empty_table(),
            target / f"{name}.parquet",
        )
    return str(target)
