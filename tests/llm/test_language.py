"""Tests for language identification: lattice sums against brute force, and held-out accuracy."""

import zlib
from collections.abc import Iterator

import numpy as np
import pytest

from kerbwatch.llm import language
from kerbwatch.llm.jobs import language_pieces, predicted_languages
from kerbwatch.llm.kernels.lattice import PieceFinder
from kerbwatch.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpora import (
    create_corpus_df,
    make_document,
    create_corpus_from_texts,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    assert_same_rows,
    collect_as_map,
    collect_rows,
    read_stored_rows,
    collect_sorted_tuples,
)

PIECES = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aa", b" ab", b"bab"]
WORDS = [b" a", b" abab", b" baaab", b" b", b" aaaaaa"]


def enumerate_segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@pytest.fixture(scope="module")
def model():
    rows = [
        make_document(n, generate_text(n, 100, lang), lang)
        for n, lang in enumerate(["ka", "ze"] * 8)
    ]
    return fit_language_model(
        with_conflicting_columns(create_corpus_df(rows)), language_pieces()
    )


def test_forward_algorithm_sums_over_all_segmentations():
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 3).T
    expected = [
        sum(probs[path].prod(axis=0) for path in enumerate_segmentations(word))
        for word in WORDS
    ]
    actual = PieceFinder(PIECES).lattice(WORDS).log_likelihoods(np.log(probs))
    assert actual == pytest.approx(np.log(expected))


def test_expected_counts_weight_segmentations_by_probability():
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
    word_counts = np.arange(1, 6)
    expected = np.zeros(len(PIECES))
    for word, count in zip(WORDS, word_counts):
        path_probs = {
            tuple(path): probs[path].prod() for path in enumerate_segmentations(word)
        }
        for path, prob in path_probs.items():
            np.add.at(expected, list(path), count * prob / sum(path_probs.values()))
    actual = (
        PieceFinder(PIECES).lattice(WORDS).expected_counts(np.log(probs), word_counts)
    )
    assert actual == pytest.approx(expected)


def test_held_out_accuracy_meets_threshold(spark, town):
    labels = collect_as_map(read_stored_rows(town, "documents"), "doc_id", "lang")
    predicted = collect_as_map(
        predicted_languages(spark, town).filter("held_out"), "doc_id", "lang_pred"
    )
    assert predicted.keys() == {
        n for n in labels if zlib.crc32(str(n).encode()) % 3 == 1
    }
    assert (
        np.mean([labels[doc_id] == lang for doc_id, lang in predicted.items()]) >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def get_label(doc_id: int) -> str:
        return "secret" if zlib.crc32(str(doc_id).encode()) % 3 == 1 else "ka"

    folder = write_corpus(
        tmp_path,
        [make_document(n, generate_text(n, 30), get_label(n)) for n in range(20)],
    )
    assert set(
        collect_sorted_tuples(predicted_languages(spark, folder), "lang_pred")
    ) == {("ka",)}


@pytest.mark.parametrize("tables", ["awkward_corpus", "empty_corpus"])
def test_language_is_undetermined_iff_text_has_no_letters(spark, request, tables):
    folder = request.getfixturevalue(tables)
    predictions = collect_rows(predicted_languages(spark, folder))
    expected = [
        {"doc_id": row["doc_id"], "und": not any(map(str.isalpha, row["text"] or ""))}
        for row in read_stored_rows(folder, "documents")
    ]
    actual = [
        {"doc_id": row["doc_id"], "und": row["lang_pred"] == "und"}
        for row in predictions
    ]
    assert_same_rows(actual, expected)
    assert all(
        0 <= row["score"] <= 1 and row["held_out"] is not None for row in predictions
    )


def test_prediction_uses_full_text_and_ignores_label(model):
    docs = create_corpus_from_texts(
        f"{generate_text(0, 3000)} {generate_text(1, 9000, 'ze')}",
        generate_text(2, 4).upper(),
    )
    predictions = identify_languages(with_conflicting_columns(docs), model)
    assert collect_as_map(predictions, "doc_id", "lang_pred") == {0: "ze", 1: "ka"}


def test_filter_drops_unknown_languages_and_preserves_other_rows(model):
    texts = [
        generate_text(50, 20),
        generate_text(51, 20, "ze"),
        None,
        "",
        "12 34",
        "совсем другой язык",
    ]
    docs = with_conflicting_columns(create_corpus_from_texts(*texts))
    assert_same_rows(filter_by_language_score(docs, model), docs.filter("doc_id < 2"))


def test_ties_resolve_to_first_language_and_are_filtered_out():
    docs = create_corpus_df(
        [make_document(n, "same words", lang) for n, lang in enumerate(["zz", "aa"])]
    )
    tied_model = fit_language_model(docs, language_pieces())
    assert (
        collect_sorted_tuples(
            identify_languages(docs, tied_model), "lang_pred", "score"
        )
        == [("aa", 0.5)] * 2
    )
    assert filter_by_language_score(docs, tied_model).isEmpty()


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters():
    docs = create_corpus_df(
        [make_document(0, "words", None), make_document(1, "123", None)]
    )
    empty_model = fit_language_model(docs, language_pieces())
    assert (
        collect_sorted_tuples(
            identify_languages(docs, empty_model), "lang_pred", "score"
        )
        == [("und", 0)] * 2
    )
    assert collect_sorted_tuples(
        filter_by_language_score(docs, empty_model), "doc_id"
    ) == [(0,)]


def test_sample_is_capped_per_language_despite_duplicates():
    rows = [make_document(n, generate_text(n % 20, 5)) for n in range(200)] + [
        make_document(0, "selten", "ze")
    ]
    sample = (
        language._sample_per_language(create_corpus_df(rows), ("ka", "ze"), 7)
        .groupBy("language")
        .count()
    )
    assert collect_sorted_tuples(sample, "language", "count") == [(0, 7), (1, 1)]
