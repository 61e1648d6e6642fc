"""Train a classifier that predicts which candidate spans are PII."""

from collections.abc import Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from kerbwatch.llm.corpus import text_bytes
from kerbwatch.llm.kernels.boosting import (
    BoostedTrees,
    fit_calibration,
    fit_trees,
    sigmoid,
)
from kerbwatch.llm.pii.candidates import candidate_spans, features, find_candidate_lines
from kerbwatch.llm.pii.rules import KINDS, Span
from kerbwatch.llm.tasks import Columns, map_chunks

_NUM_FOLDS = 4


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with a per-kind scale and shift to calibrate their margins."""

    trees: BoostedTrees
    calibration: np.ndarray

    def probabilities(self, candidates: Sequence[tuple[str, Span]]) -> np.ndarray:
        """Return the probability that each span exactly matches one PII entity of its kind."""
        feature_matrix = np.array(
            [features(text, span) for text, span in candidates], np.float32
        )
        scale, shift = self.calibration[
            [KINDS.index(span.kind) for _, span in candidates]
        ].T
        return sigmoid(scale * self.trees.margins(feature_matrix) + shift)


def fit_span_model(examples: DataFrame, max_candidates: int = 60_000) -> SpanModel:
    """Fit a model on rows of ``text`` and labelled ``spans`` (``kind``, ``start`` and ``end``).

    Spark generates and featurises the candidates. At most ``max_candidates`` are used, taken from
    the texts with the lowest hashes. A quarter of the texts are held out for calibration.
    Null text yields no candidates, and null spans are treated as empty. Raises ``ValueError`` if
    there are too few candidates.
    """
    hashed_df = examples.select(
        xxhash64("text").alias("hash"), text_bytes().alias("text"), "spans"
    )
    schema = "hash long, number int, kind int, label boolean, features array<float>"
    features_df = map_chunks(hashed_df, _featurise_candidates, schema)
    sample = (
        features_df.orderBy("hash", "number", "label").limit(max_candidates).toArrow()
    )

    hashes, kinds, labels = (
        sample[name].to_numpy() for name in ("hash", "kind", "label")
    )
    holdout_mask = hashes % _NUM_FOLDS == 0
    if holdout_mask.all():
        raise ValueError("the examples hold too few candidate spans to learn from")
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    trees = fit_trees(feature_matrix[~holdout_mask], labels[~holdout_mask])
    kind_masks = (holdout_mask & (kinds == kind) for kind in range(len(KINDS)))
    calibration = [
        fit_calibration(trees.margins(feature_matrix[mask]), labels[mask])
        for mask in kind_masks
    ]
    return SpanModel(trees, np.array(calibration))


def _featurise_candidates(chunk: pa.RecordBatch) -> Columns:
    columns = {"hash": [], "number": [], "kind": [], "label": [], "features": []}
    for row in chunk.to_pylist():
        text = row["text"].decode()
        true_spans = {
            itemgetter(*Span._fields)(span) for span in row["spans"] or () if span
        }
        candidates = (
            span
            for line in find_candidate_lines(text)
            for span in candidate_spans(text, *line)
        )
        for index, span in enumerate(candidates):
            kind = KINDS.index(span.kind)
            values = row["hash"], index, kind, span in true_spans, features(text, span)
            for column, value in zip(columns.values(), values):
                column.append(value)
    return columns
