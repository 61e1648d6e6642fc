"""Detect and redact PII in a corpus in a single pass, without a shuffle."""

from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from kerbwatch.llm.pii.candidates import candidate_spans, find_candidate_lines
from kerbwatch.llm.pii.model import SpanModel
from kerbwatch.llm.pii.rules import KINDS, Span, certain_spans
from kerbwatch.llm.tasks import Columns, add_computed_columns

_CANDIDATES_PER_BATCH = 4096
_FINDINGS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, certain: boolean,"
    " probability: double>>, redacted string"
)


def find_personal_data(
    docs: DataFrame, model: SpanModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace the ``spans`` column (sorted by kind, then start) and the ``redacted`` text.

    Rule-based spans are flagged ``certain`` and always included. Candidates with a calibrated
    ``probability`` of at least ``threshold`` are selected greedily: most probable first, then
    longest, then leftmost. A candidate is skipped if it overlaps a selected candidate or is already
    fully covered. Lower the threshold when false negatives cost more than false positives.

    Each row is processed independently, using its full text. Null or empty text has no spans and is
    left unchanged. In ``redacted``, overlapping spans become one placeholder, such as ``[EMAIL]``.
    """
    findings_df = add_computed_columns(
        docs,
        lambda texts: _detect_and_redact(texts, model, threshold),
        _FINDINGS_SCHEMA,
    )
    return findings_df.withColumn("redacted", coalesce("redacted", "text"))


def redact_personal_data(
    docs: DataFrame, model: SpanModel, threshold: float = 0.5
) -> DataFrame:
    """Redact PII in the ``text`` column of ``docs``, preserving all rows and other columns."""
    findings_df = find_personal_data(
        docs.select(struct("*").alias("row"), "text"), model, threshold
    )
    redacted_row = col("row").withField("text", col("redacted"))
    return findings_df.select(redacted_row.alias("row")).select("row.*")


def _detect_and_redact(
    encoded_texts: list[bytes], model: SpanModel, threshold: float
) -> Columns:
    texts = [text.decode() for text in encoded_texts]
    lines = [
        (row, line)
        for row, text in enumerate(texts)
        for line in find_candidate_lines(text)
    ]
    rule_spans = [[] for _ in texts]
    span_scores = [{} for _ in texts]
    for row, line in lines:
        rule_spans[row] += certain_spans(texts[row], *line)

    candidates = (
        (row, span)
        for row, line in lines
        for span in candidate_spans(texts[row], *line)
    )
    while batch := list(islice(candidates, _CANDIDATES_PER_BATCH)):
        probabilities = model.probabilities([(texts[row], span) for row, span in batch])
        for (row, span), probability in zip(batch, probabilities.tolist()):
            if probability >= threshold:
                span_scores[row][span] = probability

    spans = list(map(_select_spans, texts, rule_spans, span_scores))
    # Most texts are unchanged; return null for those to avoid serialising them back to the JVM.
    redacted = [
        _redact(text, text_spans) if text_spans else None
        for text, text_spans in zip(texts, spans)
    ]
    return {"spans": spans, "redacted": redacted}


def _select_spans(
    text: str, certain: list[Span], likely: dict[Span, float]
) -> list[tuple]:
    uncovered, rule_covered, model_covered = 0, 1, 2
    selected = [(*span, True, 1.0) for span in certain]
    coverage = bytearray(len(text))
    for _, start, end in certain:
        coverage[start:end] = [rule_covered] * (end - start)
    for span in sorted(
        likely, key=lambda s: (-likely[s], s.start - s.end, s.start, s.kind)
    ):
        span_coverage = coverage[span.start : span.end]
        if uncovered in span_coverage and model_covered not in span_coverage:
            coverage[span.start : span.end] = [model_covered] * len(span_coverage)
            selected.append((*span, False, likely[span]))
    return sorted(selected, key=lambda span: (KINDS.index(span[0]), *span[1:]))


def _redact(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
