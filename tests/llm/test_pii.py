"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
import time
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbwatch.llm.jobs import personal_data_spans
from kerbwatch.llm.kernels.boosting import fit_calibration, fit_trees, sigmoid
from kerbwatch.llm.pii.candidates import candidate_spans, find_candidate_lines
from kerbwatch.llm.pii.examples import invented_example, generate_synthetic_examples
from kerbwatch.llm.pii.model import fit_span_model
from kerbwatch.llm.pii.redaction import find_personal_data, redact_personal_data
from kerbwatch.llm.pii.rules import Span, certain_spans
from tests.llm.corpora import (
    create_corpus_df,
    make_document,
    create_corpus_from_texts,
    generate_text,
    compute_sha256,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    collect_as_map,
    collect_rows,
    read_stored_rows,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind: str, matched_text: str) -> bool:
    digits = [int(char) for char in matched_text if char in "0123456789"]
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    if kind == "card":
        luhn_digits = "".join(
            str(digit << i % 2) for i, digit in enumerate(digits[::-1])
        )
        return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_pii_with_regex(text: str) -> list[Span]:
    return [
        Span(kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]


def collect_spans(find_spans, text: str) -> list[Span]:
    return [
        span for line in find_candidate_lines(text) for span in find_spans(text, *line)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_rule_based_spans_match_regex_reference(spark, any_corpus):
    expected = []
    for row in read_stored_rows(any_corpus, "documents"):
        spans = find_pii_with_regex(row["text"] or "")
        counts = {
            f"n_{kind}": sum(span.kind == kind for span in spans) for kind in PATTERNS
        }
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        expected.append(
            {
                "doc_id": row["doc_id"],
                **counts,
                "base_sha256": compute_sha256(serialized),
            }
        )
    assert_same_rows(personal_data_spans(spark, any_corpus).drop("spans"), expected)


PII_FRAGMENTS = st.sampled_from(
    [
        *"a.@-+ ()\n09é٣",
        "x.org",
        "a@b.c",
        "1.2.3",
        ".256",
        ".00255",
        "4" + "1" * 15,
        "+353 1 555",
    ]
)


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(PII_FRAGMENTS, max_size=25).map("".join))
def test_linear_scan_matches_regex_reference(text):
    assert sorted(collect_spans(certain_spans, text)) == sorted(
        find_pii_with_regex(text)
    )


@pytest.mark.parametrize(
    "unit", ["a", "1", "a@", "a.", "+1", "a1-", "a at b dot ", "f:", "key="]
)
def test_repetitive_input_does_not_cause_quadratic_runtime(unit):
    text = unit * (300_000 // len(unit)) + " 1"
    start_time = time.process_time()
    collect_spans(certain_spans, text)
    collect_spans(candidate_spans, text)
    assert time.process_time() - start_time < 15


def test_model_detects_pii_missed_by_rules_without_false_positives(model):
    redactions = {
        "Write to jo.bloggs@example.org today": "Write to [EMAIL] today",
        "🚌 or jo [at] example [dot] org today": "🚌 or [EMAIL] today",
        "Call (202) 555-0143 after six": "Call [PHONE] after six",
        "ring +1 (202) 555-0143 192.0.2.77 now": "ring [PHONE] [IP] now",
        "paid 4111111111111111 5555555555554444 twice": "paid [CARD] [CARD] twice",
        "from 2001:db8:85a3::8a2e:370:7334 again": "from [IP] again",
        "IBAN GB82 WEST 1234 5698 7654 32 please": "IBAN [IBAN] please",
        "SSN: 900-12-3456.": "SSN: [NATIONAL_ID].",
        'token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"': 'token = "[SECRET]"',
    }
    non_pii_texts = [
        "commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b fixed it",
        "order 202-555-0143 has shipped",
        "on 2026-04-01 at 18:30:00 it cost 1 250 000 in all",
        "ISBN 978-3-16-148410-1, printed 1998-2004",
        "meet me at noon. Version 2.0 is out",
        generate_text(0, 500),
    ]
    expected = redactions | dict(zip(non_pii_texts, non_pii_texts))
    assert (
        collect_as_map(
            find_personal_data(create_corpus_from_texts(*expected), model),
            "text",
            "redacted",
        )
        == expected
    )


def test_invalid_luhn_number_is_redacted_only_with_card_context(model):
    rng = Random(0)
    candidates = (str(rng.randrange(10**15, 10**16)) for _ in range(100))
    invalid_numbers = [
        number for number in candidates if not is_valid_match("card", number)
    ]
    expected = {
        f"it was {number} they said": f"it was {number} they said"
        for number in invalid_numbers
    }
    expected |= {
        f"my card {number} was lost": "my card [CARD] was lost"
        for number in invalid_numbers
    }
    assert (
        collect_as_map(
            find_personal_data(create_corpus_from_texts(*expected), model),
            "text",
            "redacted",
        )
        == expected
    )


def test_recall_precision_and_calibration_on_held_out_examples(model):
    examples = [invented_example(seed) for seed in range(100_000, 101_500)]
    rows = collect_rows(
        find_personal_data(
            create_corpus_from_texts(*(text for text, _ in examples)), model
        )
    )
    ground_truth = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(examples) for span in spans
    }
    predictions = [
        (
            span,
            (row["doc_id"], span["kind"], span["start"], span["end"]) in ground_truth,
        )
        for row in rows
        for span in row["spans"]
    ]
    assert sum(is_correct for _, is_correct in predictions) >= 0.95 * len(ground_truth)
    model_predictions = [
        (span["probability"], is_correct)
        for span, is_correct in predictions
        if not span["certain"]
    ]
    confidence, precision = np.mean(model_predictions, axis=0)
    assert precision >= 0.95 and confidence == pytest.approx(precision, abs=0.03)


def test_rule_based_spans_ignore_threshold_and_overlaps_share_one_placeholder(model):
    docs = create_corpus_from_texts("at 4111111111111111@192.0.2.1 or (202) 555-0143")
    (row,) = collect_rows(find_personal_data(docs, model, threshold=1.1))
    assert [span["kind"] for span in row["spans"]] == ["email", "ip", "card"]
    assert row["redacted"] == "at [EMAIL] or (202) 555-0143"


def test_redaction_changes_only_text_column(model):
    def create_docs_df(address: str):
        rows = [
            make_document(1, None),
            make_document(None, ""),
            *[make_document(2, f"to {address}")] * 2,
        ]
        return with_conflicting_columns(create_corpus_df(rows).drop("n_chars"))

    assert_same_rows(
        redact_personal_data(create_docs_df("jo@example.org"), model),
        create_docs_df("[EMAIL]"),
    )


def test_training_without_candidates_raises(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_span_model(generate_synthetic_examples(spark, 0))


def test_trees_learn_feature_interactions():
    samples = np.random.default_rng(0).normal(size=(4000, 3))
    labels = (samples[:, 0] > 0) ^ (samples[:, 1] > 0.5)
    trees = fit_trees(samples[:3000], labels[:3000], trees=20, depth=3)
    assert ((trees.margins(samples[3000:]) > 0) == labels[3000:]).mean() > 0.96


def test_calibration_recovers_slope_and_intercept():
    rng = Random(0)
    margins = np.linspace(-12, 12, 20_000)
    labels = np.array(
        [rng.random() < probability for probability in sigmoid(0.4 * margins - 1)]
    )
    assert fit_calibration(margins, labels) == pytest.approx([0.4, -1], abs=0.06)
    assert fit_calibration(margins[:0], labels[:0]).tolist() == [1, 0]
