"""Test keyed tables, resumable runs and refreshes, including interruptions and retries."""

from pathlib import Path

import pytest
from coterie.sources import store
from tests.support import assert_rows_equal, make_df, random_edges

EDGES = random_edges(8, [14, 5], 0.3)
ROW_SCHEMA = "key string, value bigint"


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def simulate_partial_write(directory: Path) -> None:
    """Simulate an interrupted write by creating a corrupt part file with no success marker."""
    directory.mkdir()
    (directory / "part-00000.parquet").write_text("cut off")


def fail_if_called():
    pytest.fail("the stored graph should have been used")


def test_keyed_table_merge_and_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "CHANGES_PER_SNAPSHOT", 2)
    table = store.KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"])
    assert_rows_equal(table.read(), [])
    expected = {}
    merges = [
        ({"a": 1, "b": 1}, "z"),
        ({"c": None}, "a"),
        ({"a": 3}, "c"),
        ({"b": 4}, "a"),
        ({}, "b"),
    ]
    for upserts, deletes in merges:
        table.merge(
            make_df(spark, upserts.items(), ROW_SCHEMA),
            make_df(spark, deletes, "key string"),
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deletes
        }
        assert_rows_equal(table.read(), expected.items())
    assert len(list(tmp_path.glob("*-snapshot"))) == 2
    assert_rows_equal(table.read(before=2), [("b", 1), ("c", None)])


def test_small_deltas_are_compacted_without_rewriting_large_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "CHANGES_PER_SNAPSHOT", 2)
    table = store.KeyedTable(
        spark, str(tmp_path), ROW_SCHEMA, ["key"], bucket_rows=30, expire=True
    )
    expected = {str(n): 0 for n in range(100)}
    table.replace(make_df(spark, expected.items(), ROW_SCHEMA))
    for value, (upsert_key, delete_key) in enumerate(["12", "23", "41", "x5", "6x"], 1):
        table.merge(
            make_df(spark, [(upsert_key, value)], ROW_SCHEMA),
            make_df(spark, delete_key, "key string"),
        )
        expected = {
            key: old_value for key, old_value in expected.items() if key != delete_key
        } | {upsert_key: value}
    assert_rows_equal(table.read(), expected.items())
    assert_rows_equal(
        table.lookup(make_df(spark, "1229x", "k string")), [("2", 2), ("9", 0)]
    )
    assert_rows_equal(table.lookup(make_df(spark, "", "k string")), [])
    version_suffixes = [directory.name[9:] for directory in sorted(tmp_path.iterdir())]
    assert version_suffixes == ["0-snapshot", "3-folded", "4-changes", "5-folded"]
