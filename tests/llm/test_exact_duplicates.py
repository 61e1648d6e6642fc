"""Tests for exact deduplication, covering parity with the reference SQL and hash collisions."""

import re

import pytest
from pyspark.sql.functions import length

from kerbwatch.llm.exact_duplicates import (
    ExactDuplicateGroups,
    drop_exact_duplicates,
    fold_ascii_case,
    mark_exact_duplicates,
)
from kerbwatch.llm.jobs import exact_duplicate_groups
from kerbwatch.scale.sizing import BROADCAST_LIMIT_SETTING
from tests.llm.corpora import (
    create_corpus_df,
    make_document,
    create_corpus_from_texts,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    assert_same_table,
    collect_as_map,
    configured,
    get_physical_plan,
    collect_rows,
    collect_sorted_tuples,
)


def test_groups_match_reference_sql(spark, any_corpus):
    expected = run_reference_sql(any_corpus, "exact_duplicate_groups")
    assert_same_table(exact_duplicate_groups(spark, any_corpus), expected)


def test_groups_match_reference_sql_with_broadcast_disabled(spark, awkward_corpus):
    with configured({BROADCAST_LIMIT_SETTING: 0}):
        groups = exact_duplicate_groups(spark, awkward_corpus)
        assert_same_table(
            groups, run_reference_sql(awkward_corpus, "exact_duplicate_groups")
        )


def test_keeps_smallest_id_and_case_folds_only_ascii():
    docs = create_corpus_from_texts("Café", "CAFé", "CAFÉ", None, "", "Café ")
    case_sensitive = collect_as_map(mark_exact_duplicates(docs), "doc_id", "keep_id")
    assert case_sensitive == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 5}
    case_folded = collect_as_map(
        mark_exact_duplicates(docs, fold_ascii_case), "doc_id", "keep_id"
    )
    assert case_folded == case_sensitive | {1: 0}


def test_hash_collisions_do_not_merge_distinct_texts():
    groups = ExactDuplicateGroups(
        create_corpus_from_texts("ab", "cd", "ab", "cd", "xyz"), content_hash=length
    )
    marked = collect_sorted_tuples(groups.marked(), "doc_id", "keep_id", "group_size")
    assert marked == [(0, 0, 2), (1, 1, 2), (2, 0, 2), (3, 1, 2), (4, 4, 1)]
    assert collect_sorted_tuples(groups.survivors(), "doc_id") == [(0,), (1,), (4,)]


@pytest.mark.parametrize("keep, winner", [("smallest", 1), ("largest", 2)])
def test_deduplication_is_deterministic_with_ties_and_nulls(keep, winner):
    same_text = [make_document(doc_id, "copied") for doc_id in (None, 1, 2)]
    identical = [make_document(5, "twice")] * 2
    null_ids = [make_document(None, "no id")] * 2
    tied = [make_document(7, "tied", lang) for lang in ("ka", "ze", None)]
    rows = [*same_text, *identical, *null_ids, *tied]
    forward, backward = (
        collect_rows(drop_exact_duplicates(create_corpus_df(ordered_rows), keep=keep))
        for ordered_rows in (rows, rows[::-1])
    )
    expected = {"copied": winner, "twice": 5, "no id": None, "tied": 7}
    assert collect_as_map(forward, "text", "doc_id") == expected
    assert_same_rows(forward, backward)


def test_other_columns_pass_through():
    docs = with_conflicting_columns(create_corpus_from_texts("a", "a", "b"))
    assert_same_rows(drop_exact_duplicates(docs), docs.where("doc_id <> 1"))
    marked = collect_sorted_tuples(
        mark_exact_duplicates(docs), "kept", "hash", "`odd.name`"
    )
    assert marked == [(is_kept, "theirs", "theirs") for is_kept in (False, True, True)]


def test_plan_has_no_python_operators(spark, small_town, monkeypatch):
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df: df)
    plan = get_physical_plan(exact_duplicate_groups(spark, small_town))
    assert "Scan parquet" in plan and not re.search(
        "Python|Pandas|Arrow|Cartesian|Window", plan
    )
