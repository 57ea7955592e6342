"""Tests for line deduplication on synthetic rows, including index runs across batches and restarts."""

import pytest

from coterie.llm.lines import LineIndex, drop_lines, compute_line_hashes
from tests.llm.support import make_corpus, physical_plan
from tests.support import assert_rows_equal


@pytest.mark.alone
def test_index_compacts_resumes_and_keeps_line_from_earliest_batch(spark, tmp_path):
    batches = [{1: "old", 2: "old"}, {3: "old\nnew"}, {4: "new\nrare", 5: "new"}]
    hashes = [
        compute_line_hashes(make_corpus(spark, batch), min_chars=1) for batch in batches
    ]
    index_dir = str(tmp_path / "it's here")
    index = LineIndex(spark, index_dir, buckets=2, fanout=2)
    index.add(hashes[0], 0)
    index.add(hashes[1], 1)

    resumed = LineIndex(spark, index_dir, buckets=2, fanout=2)
    resumed.add(hashes[1], 1)
    resumed.add(hashes[2], 2)
    assert [run[:3] for run in resumed.runs.runs] == [(0, 1, 1), (2, 2, 0)]
    assert len(list((tmp_path / "it's here").iterdir())) == 2
    assert not spark.catalog.listTables()

    docs = make_corpus(spark, batches[0] | batches[1] | batches[2])
    cleaned = drop_lines(
        docs,
        resumed.surplus(compute_line_hashes(docs, 1), min_documents=3),
        with_counts=False,
    )
    assert_rows_equal(cleaned, [(1, ""), (2, "old"), (3, "new"), (4, "rare"), (5, "")])

    for join_fn in (resumed.runs.merge_anti_join, resumed.runs.matching):
        plan = physical_plan(join_fn(hashes[2]))
        assert plan.count("SortMergeJoin") == 2 and plan.count("Exchange") == 1
    with pytest.raises(ValueError):
        resumed.add(hashes[0], 7)
    with pytest.raises(ValueError):
        LineIndex(spark, index_dir, buckets=3)
