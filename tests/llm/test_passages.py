"""Tests for passage deduplication against the reference SQL and a brute-force window scan."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from kerbwatch.llm import passages
from kerbwatch.llm.jobs import passage_removals
from kerbwatch.llm.passages import remove_repeated_passages
from kerbwatch.scale.sizing import BROADCAST_LIMIT_SETTING
from tests.llm.corpora import (
    create_corpus_df,
    make_document,
    create_corpus_from_texts,
    generate_text,
    run_reference_sql,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    assert_same_table,
    collect_as_map,
    configured,
    collect_sorted_tuples,
)
from tests.test_recovery import simulate_executor_storage_loss


def brute_force_duplicate_passages(rows: list[dict], width: int) -> list[dict]:
    def get_windows(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    first_doc_by_window, results = {}, []
    for row in sorted(rows, key=lambda row: row["doc_id"]):
        words, removed = split_words(row["text"]), set()
        for i, window in enumerate(get_windows(words)):
            if first_doc_by_window.setdefault(window, row["doc_id"]) < row["doc_id"]:
                removed.update(range(i, i + width))
        kept_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        results.append(
            {"doc_id": row["doc_id"], "n_removed": len(removed), "kept_text": kept_text}
        )
    return results


def test_removals_match_reference_sql(spark, any_corpus):
    assert_same_table(
        passage_removals(spark, any_corpus),
        run_reference_sql(any_corpus, "passage_removals"),
    )


@pytest.mark.parametrize(
    "width, vocabulary, limit", [(9, "a ab", 1 << 20), (4, "a b ba é c d", 0)]
)
def test_overlapping_duplicates_across_shards_match_brute_force(
    width, vocabulary, limit
):
    rng, words = Random(width), vocabulary.split()
    texts = (" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(80))
    rows = [make_document(rng.randrange(50), text) for text in texts]
    with configured({BROADCAST_LIMIT_SETTING: limit}):
        result = remove_repeated_passages(
            create_corpus_df(rows).repartition(3), width, shard_bytes=500
        )
        actual = result.select("doc_id", "n_removed", "kept_text")
        assert_same_rows(actual, brute_force_duplicate_passages(rows, width))


def test_minimum_passage_length_is_fifty_words():
    words = split_words(generate_text(0, 60))
    docs = create_corpus_from_texts(
        *(" ".join(part) for part in (words, words[:49], ["new", *words[5:55], "end"]))
    )
    result = remove_repeated_passages(with_conflicting_columns(docs))
    assert collect_as_map(result, "doc_id", "removed") == {
        0: [],
        1: [],
        2: [{"start": 1, "end": 51}],
    }


def test_keeps_within_document_repeats_and_fully_removes_cross_document_duplicates():
    text = generate_text(0, 1500)
    result = remove_repeated_passages(
        create_corpus_from_texts(f"{text} {text}", f"{text} between {text}")
    )
    assert collect_sorted_tuples(result, "doc_id", "n_words", "n_removed") == [
        (0, 3000, 0),
        (1, 3001, 3000),
    ]


@pytest.mark.parametrize("text", ["all rights reserved {}", "nothing but copies"])
def test_boilerplate_is_emitted_once_per_chunk_with_stable_key(text):
    def get_emitted_keys(first_id: int) -> np.ndarray:
        doc_ids = range(first_id, first_id + 500)
        texts = [text.format(doc_id).encode() for doc_id in doc_ids]
        chunk = pa.record_batch({"doc_id": doc_ids, "version": doc_ids, "text": texts})
        return passages._build_window_records(chunk, 3)["key"]

    assert np.isin(get_emitted_keys(0), get_emitted_keys(500)).sum() == 1


def test_removes_only_candidates_matched_by_automata(monkeypatch):
    monkeypatch.setattr(passages, "_AUTOMATON_BYTES", 1)
    docs = pa.table({"doc_id": [1, 5], "text": [b"a b c d xa b", b"a b c d xa b"]})
    candidates = pa.table(
        {"source_id": [3, 0, 0], "passage": [b" a b ", b" d xa ", b" c x "]}
    )
    assert passages._remove_passages(docs, candidates)["kept_text"] == [
        b"a b c b",
        b"c b",
    ]


def test_result_survives_executor_storage_loss(spark, small_town):
    result = passage_removals(spark, small_town)
    simulate_executor_storage_loss(spark)
    assert_same_table(result, run_reference_sql(small_town, "passage_removals"))
