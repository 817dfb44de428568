import re

import pytest

from tests.llm.corpora import documents, make_edge_case_documents, make_edge_case_rows
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.sessions import get_executed_plan
from tillhouse.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    exact_duplicates,
    text_digest,
)
from tillhouse.llm.sql import EXACT_DUPLICATES


def get_dedup_results(index, docs):
    return index.add(docs).select("doc_id", "keep_id", "group_size", "kept")


def test_query_matches_reference_sql(spark, corpus_dir):
    columns, expected = run_sql(corpus_dir, EXACT_DUPLICATES)
    result = exact_duplicates(spark, corpus_dir)
    assert result.columns == columns
    assert_same_rows(result, expected)


def test_incremental_batch_deduplicates_against_stored_index_and_is_idempotent(
    spark, target
):
    index = DigestIndex(spark, target, buckets=4)
    assert_same_rows(
        get_dedup_results(index, documents(spark, [(1, "a"), (2, "A")])),
        [(1, 2, 2, False), (2, 2, 2, True)],
    )
    index.close()

    reopened_index = DigestIndex(spark, target)
    next_batch = documents(spark, [(7, "a"), (8, "b")])
    for _ in range(2):
        assert_same_rows(
            get_dedup_results(reopened_index, next_batch),
            [(7, 2, 1, False), (8, 8, 1, True)],
        )
    assert (reopened_index.buckets, reopened_index.entries().count()) == (4, 2)
    with pytest.raises(ValueError, match="4 buckets"):
        DigestIndex(spark, target, buckets=5)

    plan = get_executed_plan(
        reopened_index.unseen(next_batch.select(text_digest().alias("digest")))
    )
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1 and not re.search(
        "Python|Arrow", plan
    )


def test_keeps_one_full_row_per_distinct_text(spark):
    docs = make_edge_case_documents(spark)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    dropped_rows = {
        (1, make_edge_case_rows()[0][1]),
        (None, make_edge_case_rows()[0][1]),
        (4, None),
    }
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [row[:2] for row in make_edge_case_rows() if row[:2] not in dropped_rows],
    )


def test_empty_input(spark):
    assert collect_rows(drop_exact_duplicates(documents(spark, []))) == []
