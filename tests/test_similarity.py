"""Test that the overlap join exactly matches a brute-force comparison of all user pairs."""

import random

import pytest

from coterie.operators import similarity, skew
from coterie.operators.memberships import Memberships
from coterie.operators.overlap import find_overlap_pairs, validate_threshold
from tests import brute
from tests.support import assert_rows_equal, make_df

SCHEMA = "user_id string, business_id string"


def make_skewed_pairs() -> list[tuple[str, str]]:
    """Generate skewed user-item pairs, with a single-item user, a user with every item and two identical users."""
    rng = random.Random(3)
    pairs = {
        (f"u{u}", f"b{b}")
        for u in range(40)
        for b in range(90)
        if rng.random() < 3 / (b + 3)
    }
    pairs |= {("crawler", f"b{b}") for b in range(90)} | {("tiny", "b0")}
    return sorted(pairs | {("twin", item) for user, item in pairs if user == "u1"})


PAIRS = make_skewed_pairs()
OVERLAPS = brute.overlap_counts(PAIRS)
ITEMS = brute.item_sets(PAIRS)


@pytest.mark.usefixtures("limits")
class TestOverlapJoin:
    @pytest.fixture(scope="class")
    @classmethod
    def memberships(cls, spark, limits):
        return Memberships.from_table(
            make_df(spark, PAIRS + PAIRS[:50] + [(None, "b0"), ("u1", "")], SCHEMA)
        )

    @pytest.mark.parametrize("threshold", [1, 3, 7])
    def test_overlap_threshold_is_inclusive(self, memberships, threshold):
        result_df = find_overlap_pairs(memberships, threshold)
        overlaps_with_sizes = [
            (a, b, n, len(ITEMS[a]), len(ITEMS[b])) for (a, b), n in OVERLAPS.items()
        ]
        expected = [row for row in overlaps_with_sizes if row[2] >= threshold]
        assert any(row[2] == threshold for row in expected)
        assert_rows_equal(result_df, expected)

    def test_pairs_involving_selected_users(self, spark, memberships):
        selected_users = {"u1", "u20", "twin", "nobody"}
        users_df = make_df(
            spark, [(user,) for user in selected_users], "user_id string"
        )
        result_df = find_overlap_pairs(memberships, 4, involving=users_df).select(
            "a", "b", "shared"
        )
        assert_rows_equal(
            result_df,
            [
                (*pair, n)
                for pair, n in OVERLAPS.items()
                if n >= 4 and selected_users & set(pair)
            ],
        )

    def test_jaccard_threshold_is_inclusive(self, memberships):
        scored_pairs = [
            (a, b, n, n / len(ITEMS[a] | ITEMS[b])) for (a, b), n in OVERLAPS.items()
        ]
        expected = [
            row
            for row in scored_pairs
            if row[3] >= 0.4 and min(len(ITEMS[u]) for u in row[:2]) >= 8
        ]
        assert any(row[3] == 0.4 for row in expected)
        assert_rows_equal(
            similarity.find_jaccard_pairs(memberships, 0.4, min_items=8), expected
        )

    def test_counts_shared_items_for_given_pairs(self, spark, memberships):
        query_pairs = [
            ("crawler", "u3"),
            ("u10", "u11"),
            ("nobody", "u1"),
            ("tiny", "u2"),
        ]
        result_df = similarity.count_shared_items(
            memberships, make_df(spark, query_pairs, "a string, b string")
        )
        assert_rows_equal(
            result_df, [(*pair, OVERLAPS.get(pair, 0)) for pair in query_pairs]
        )


@pytest.mark.parametrize("threshold", [0, -1, 2.5, "7", True, None])
def test_invalid_threshold_is_rejected(threshold):
    with pytest.raises(ValueError, match="at least 1"):
        validate_threshold(threshold)


def test_popular_items_use_tiled_join(spark, monkeypatch):
    monkeypatch.setattr(skew, "STRIPE_ROWS", 50)
    visits_df = spark.range(300).selectExpr(
        "id AS user_id", "explode(array('x', 'y', 'z')) AS business_id"
    )
    result_df = find_overlap_pairs(Memberships.from_table(visits_df), 2)
    assert_rows_equal(result_df.groupBy("shared").count(), [(3, 300 * 299 // 2)])
