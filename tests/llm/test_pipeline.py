"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from kerbwatch.llm.jobs import WORD_TOKENIZER_FILE
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    create_corpus_df,
    make_document,
    get_reference_token_ids,
    packed,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.support import collect_as_map, collect_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        make_document(n, generate_text(n, 200, lang), lang)
        for n, lang in enumerate(["ka", "ze"] * 4)
    ]
    # The email address is synthetic.
    pii_text = f"{generate_text(30, 60)} jo@example.org"
    dirty_texts = [
        None,
        "1 2 3",
        clean_rows[0]["text"].upper(),
        clean_rows[2]["text"] + " more",
        pii_text,
    ]
    corpus_dir = write_corpus(
        tmp_path,
        clean_rows + [make_document(n, text) for n, text in enumerate(dirty_texts, 10)],
    )
    chunks_df = corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/out")

    def read_stage_output(stage: str) -> dict[int, dict]:
        df = spark.read.parquet(f"{corpus_dir}/out/{stage}")
        assert df.columns == DOCUMENTS_SCHEMA.names
        return {row["doc_id"]: row for row in collect_rows(df)}

    assert read_stage_output("language_id").keys() == {*range(8), 12, 13, 14}
    assert read_stage_output("exact_dedup").keys() == {*range(8), 13, 14}
    assert read_stage_output("near_dedup").keys() == {*range(8), 14}
    expected_rows = [*clean_rows, make_document(14, f"{generate_text(30, 60)} [EMAIL]")]
    assert read_stage_output("pii") == {row["doc_id"]: row for row in expected_rows}
    token_ids = get_reference_token_ids(WORD_TOKENIZER_FILE, expected_rows)
    expected = {
        row["doc_id"]: packed([*ids, 2]) for row, ids in zip(expected_rows, token_ids)
    }
    assert collect_as_map(chunks_df, "doc_id", "ids") == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, name, stage):
    rows = make_edge_case_documents()
    docs = with_conflicting_columns(create_corpus_df(rows))
    result = stage(spark, docs, "unused")
    if name != "packing":
        assert result.dtypes == docs.dtypes
    texts = [row["text"] or "" for row in rows]
    unknown_language_count = sum(
        text == "one" or text.startswith("école") for text in texts
    )
    dedup_rows = brute_force_near_duplicates(rows)
    expected_counts = {
        "language_id": sum(any(map(str.isalpha, text)) for text in texts)
        - unknown_language_count,
        "exact_dedup": len({text.encode().lower() for text in texts}),
        "near_dedup": len(
            {text for text, dedup_row in zip(texts, dedup_rows) if dedup_row["kept"]}
        ),
        "pii": len(rows),
        "packing": sum(
            len(ids) // 4096 + 1
            for ids in get_reference_token_ids(WORD_TOKENIZER_FILE, rows)
        ),
    }
    assert len(collect_rows(result)) == expected_counts[name]


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
