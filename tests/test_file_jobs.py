"""Tests for the CLI and file-based jobs. The malformed CSV lines are synthetic test data."""

import pytest

from coterie import cli
from coterie.jobs.communities import run_betweenness, run_label_propagation
from tests.support import (
    NO_COALESCE_SETTINGS,
    assert_rows_equal,
    parse_edges,
    overridden,
    read_report_lines,
)

# Each edge's users share two businesses unique to that edge, so the similarity graph at threshold 2 equals EDGES.
EDGES = parse_edges("ab ac bc cd de df ef") + [("o'x", "é")]
PAIRS = [(user, f"{a}{b}{n}") for a, b in EDGES for user in (a, b) for n in (1, 2)]


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs the CLI with the test Spark session."""
    monkeypatch.setattr(cli, "session_builder", lambda: spark.builder)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    lines = [",".join(pair) for pair in PAIRS]
    (export_dir / "with header.csv").write_text(
        "\r\n".join(["user_id,business_id", *lines[:9]]), "utf-8"
    )
    (export_dir / "without.csv").write_text(
        "\n".join([*lines[9:], lines[0], "loner,ab1"]) + "\n", "utf-8"
    )
    return export_dir


def test_label_propagation_report(run, exports, tmp_path):
    run("label-propagation", 2, exports, tmp_path / "out")
    assert read_report_lines(tmp_path / "out") == [
        "'o'x'",
        "'é'",
        "'a', 'b', 'c'",
        "'d', 'e', 'f'",
    ]


def test_divisive_reports_are_sorted_and_overwritten(spark, run, exports, tmp_path):
    outputs = (tmp_path / "edges", tmp_path / "communities")
    with overridden(spark, NO_COALESCE_SETTINGS):
        run("divisive", 2, exports, *outputs)
    assert len(list(outputs[0].glob("part-*"))) > 1
    assert read_report_lines(outputs[0]) == [
        "('c', 'd'), 4.5",
        "('a', 'c'), 2.0",
        "('b', 'c'), 2.0",
        "('d', 'e'), 2.0",
        "('d', 'f'), 2.0",
        "('a', 'b'), 0.5",
        "('e', 'f'), 0.5",
        "('o'x', 'é'), 0.5",
    ]
    assert read_report_lines(outputs[1]) == [
        "'o'x', 'é'",
        "'a', 'b', 'c'",
        "'d', 'e', 'f'",
    ]

    run("divisive", 3, exports, *outputs)
    assert [read_report_lines(output) for output in outputs] == [[], []]


def test_betweenness_report_from_glob_input(run, exports, tmp_path):
    run("betweenness", 2, exports / "with *.csv", tmp_path / "out")
    assert read_report_lines(tmp_path / "out") == ["('a', 'b'), 1.0", "('a', 'c'), 1.0"]


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "divisive 7 in out",
        "betweenness 7 in",
        "betweenness 0 in out",
        "label-propagation 1.5 in out",
    ],
)
def test_cli_exits_on_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments.split())


def test_jobs_only_overwrite_previous_outputs(spark, exports, tmp_path):
    with pytest.raises(ValueError, match="overlap"):
        run_label_propagation(spark, 2, str(exports), f"file:{exports.parent}/")
    with pytest.raises(ValueError, match="missing"):
        run_betweenness(spark, 2, str(exports), "")
    with pytest.raises(ValueError, match="not an earlier output"):
        run_betweenness(spark, 2, str(tmp_path / "swapped"), str(exports))
    assert len(list(exports.iterdir())) == 2


def test_ingest_preserves_special_characters_and_quarantines_missing_ids(
    spark, run, tmp_path
):
    valid = {
        "u1,b1": ("u1", "b1"),
        "u2,b2,extra": ("u2", "b2"),
        "u5, b5 ": ("u5", " b5 "),
    }
    valid |= {
        'u1,"b,1"': ("u1", '"b'),
        "#null,\\": ("#null", "\\"),
        "my_user_id,b": ("my_user_id", "b"),
    }
    malformed = {
        "u3": "one_field",
        ",b4": "empty_id",
        "u4,": "empty_id",
        " ": "one_field",
    }
    source = tmp_path / "export.csv"
    source.write_text("\n".join([*valid, "", "user_id,b9", "u1,b1", *malformed]))
    run("ingest", source, tmp_path / "pairs", tmp_path / "quarantine")
    assert_rows_equal(spark.read.parquet(str(tmp_path / "pairs")), valid.values())
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_rows_equal(
        quarantine_df,
        [("export.csv", line, reason) for line, reason in malformed.items()],
    )
