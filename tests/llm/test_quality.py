"""Test quality metrics against a Python reference, and filtering on corrupted and labelled text."""

from collections import Counter
from math import log2, sqrt

import numpy as np
import pytest

from kerbwatch.llm.jobs import quality_verdicts
from kerbwatch.llm.quality import (
    CHARACTER_CLASSES,
    QualityRules,
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.llm.corpora import (
    LANGUAGES,
    create_corpus_df,
    make_document,
    create_corpus_from_texts,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    collect_as_map,
    collect_rows,
    read_stored_rows,
    collect_sorted_tuples,
)


def counted_by_hand(row: dict) -> dict:
    text = row["text"] or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


@pytest.fixture(scope="module")
def references():
    rows = [
        make_document(n, generate_text(n, 300, lang), lang)
        for n, lang in enumerate(["ka", "ze"] * 10)
    ]
    uppercase_rows = [
        make_document(n, generate_text(n, 900).upper()) for n in range(20, 24)
    ]
    edge_case_rows = [
        make_document(30, "too few words", "xx"),
        make_document(31, generate_text(0, 2000), None),
    ]
    return fit_references(
        with_conflicting_columns(
            create_corpus_df(rows + uppercase_rows + edge_case_rows)
        ),
        common_words=5,
    )


def test_counts_match_python_reference(spark, any_corpus):
    result = quality_verdicts(spark, any_corpus).toArrow()
    expected = list(map(counted_by_hand, read_stored_rows(any_corpus, "documents")))
    assert_same_rows(result.select(range(7)), expected)
    for row in result.to_pylist():
        assert row["kept"] is not None and not (row["kept"] and row["base_failed"])


def test_filter_decisions_match_held_out_labels(spark, town):
    labels = collect_as_map(read_stored_rows(town, "labels"), "doc_id", "quality")
    rows = collect_rows(quality_verdicts(spark, town).filter("NOT base_failed"))
    clean_rows, low_quality_rows = (
        [row for row in rows if labels.get(row["doc_id"]) == label] for label in (1, 0)
    )
    eligible_rows = [
        row
        for row in low_quality_rows
        if row["n_words"] >= QualityRules.least_histogram_words
    ]
    assert len(clean_rows) > 300 and all(row["kept"] for row in clean_rows)
    assert len(eligible_rows) > 20 and not any(row["kept"] for row in eligible_rows)


def test_references_capture_stop_words_per_language_and_ignore_outliers(references):
    common_words_by_lang = {
        reference.lang: sorted(reference.common_words[1:]) for reference in references
    }
    assert common_words_by_lang == {
        lang: sorted(stop_words) for lang, (_, stop_words) in LANGUAGES.items()
    }
    assert references[0].word_shares[-1] == pytest.approx(2 / 3)
    assert references[0].class_shares[CHARACTER_CLASSES.index("upper")] < 0.03


def test_rejects_corrupted_text_and_keeps_clean_text(references):
    words = split_words(generate_text(77, 150))
    # Synthetic texts, each deliberately corrupted in a different way.
    corrupted_texts = [
        " ".join(words).upper(),
        "### ".join(words),
        " | ".join(word for word in words[:60] if len(word) > 4),
        " ".join(f"{word} {n * 7919}" for n, word in enumerate(words)),
        " ".join(word for word in words if len(word) > 4),
        " ".join(words).replace("a", "Ã¤").replace("o", "Ã¶").replace("i", "Ã¯"),
    ]
    docs = with_conflicting_columns(
        create_corpus_from_texts(
            generate_text(78, 150), generate_text(79, 50, "ze"), *corrupted_texts
        )
    )
    rows = collect_rows(evaluate_quality(docs, references))
    assert not any(row["base_failed"] for row in rows)
    retained_doc_langs = {
        row["doc_id"]: row["reference_lang"] for row in rows if row["kept"]
    }
    assert retained_doc_langs == {0: "ka", 1: "ze"}


def test_short_text_skips_histogram_checks(references):
    docs = create_corpus_from_texts(
        generate_text(0, 12).upper(), generate_text(0, 120).upper()
    )
    result = evaluate_quality(docs, references, QualityRules(least_words=1))
    assert collect_as_map(result, "doc_id", "kept") == {0: True, 1: False}


def test_only_base_thresholds_apply_without_references_and_boundary_values_pass():
    def make_text(n_repeated: int, n_unique: int) -> str:
        return " ".join(["a"] * n_repeated + [f"w{n}" for n in range(n_unique)])

    result = evaluate_quality(
        create_corpus_from_texts(
            make_text(0, 49), make_text(0, 50), make_text(25, 25), make_text(26, 25)
        ),
        [],
    )
    assert collect_sorted_tuples(result, "doc_id", "kept", "word_distance") == [
        (0, False, None),
        (1, True, None),
        (2, True, None),
        (3, False, None),
    ]


def test_jensen_shannon_distance_for_equal_disjoint_and_overlapping_distributions():
    counts = np.array([[2, 2, 0], [0, 0, 5], [3, 0, 0]])
    reference = np.array([0.5, 0.5, 0])
    partial_overlap_distance = sqrt(1.5 - 0.75 * log2(3))
    assert jensen_shannon_distance(counts, reference) == pytest.approx(
        [0, 1, partial_overlap_distance]
    )
