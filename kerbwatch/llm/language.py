"""Language identification using unigram models over a fixed subword vocabulary.

Each language has its own probabilities for the same subword pieces. A text's likelihood is summed
over all possible segmentations, so no language is penalised by a segmentation that suits another.
The probabilities are fitted by expectation-maximisation (EM), with the E-step running on Spark.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from kerbwatch.llm.corpus import count_top_languages, text_bytes
from kerbwatch.llm.kernels.arrays import lengths_to_offsets, sum_segments
from kerbwatch.llm.kernels.lattice import PieceFinder
from kerbwatch.llm.kernels.memo import SpanCache
from kerbwatch.llm.kernels.words import split_words
from kerbwatch.llm.tasks import (
    Columns,
    add_computed_columns,
    map_chunks,
    map_partitions,
    per_worker,
)
from kerbwatch.session import checkpoint

UNDETERMINED = "und"

# A term is a run of letters and combining marks. Runs over 256 characters become multiple terms.
_TERM_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]{0,255}")
# Lowercases ASCII letters and maps other ASCII to spaces to reduce the number of distinct words.
_ASCII_LETTERS_ONLY = bytes(
    byte if byte > 127 else ord(chr(byte).lower() if chr(byte).isalpha() else " ")
    for byte in range(256)
)
_SMOOTHING = 0.1
_TERMS_PER_LATTICE = 4096
_PREDICTION_SCHEMA = "lang_pred string, score double, gain double"


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of ``pieces`` (rows) by ``languages`` (columns), plus language log priors."""

    languages: tuple[str, ...] = field(compare=False)
    pieces: tuple[bytes, ...] = field(compare=False, repr=False)
    log_probabilities: np.ndarray = field(compare=False, repr=False)
    log_priors: np.ndarray = field(compare=False)
    #: Cache key that lets a worker recognise the same model across tasks.
    identity: str = field(default_factory=lambda: uuid4().hex, init=False)


def read_pieces(sentencepiece_file: str | Path) -> tuple[bytes, ...]:
    """Load the lowercase word pieces and add all single bytes. A leading space marks a word start."""
    vocabulary = SentencePieceProcessor(model_file=str(sentencepiece_file))
    pieces = (
        vocabulary.id_to_piece(i).replace("▁", " ") for i in range(len(vocabulary))
    )
    word_pieces = {
        piece.encode()
        for piece in pieces
        if piece == piece.lower() and regex.fullmatch(r" ?[\p{L}\p{M}]+", piece)
    }
    return tuple(sorted(word_pieces | {bytes([byte]) for byte in range(256)}))


def fit_language_model(
    labelled_df: DataFrame,
    pieces: tuple[bytes, ...],
    texts_per_language: int = 1000,
    max_languages: int = 256,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a language model using only the ``text`` and ``lang`` columns.

    Each of the ``max_languages`` most frequent languages is trained on up to ``texts_per_language``
    distinct, untruncated texts, sampled by hash. Rows with a null in either column are ignored.
    If no rows remain, the model has no languages.
    """
    labelled_df = labelled_df.select("lang", "text").dropna()
    language_counts = count_top_languages(labelled_df, max_languages)
    languages = tuple(sorted(language_counts))
    log_probabilities = np.full((len(pieces), len(languages)), -np.log(len(pieces)))
    if languages:
        terms_df = _count_terms(
            _sample_per_language(labelled_df, languages, texts_per_language)
        )
        for _ in range(iterations):
            counts = (
                _compute_expected_counts(terms_df, pieces, log_probabilities)
                + _SMOOTHING
            )
            log_probabilities = np.log(counts / counts.sum(axis=0))
    priors = np.array(
        [language_counts[lang] / sum(language_counts.values()) for lang in languages]
    )
    return LanguageModel(languages, pieces, log_probabilities, np.log(priors))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, its posterior probability ``score``, and its ``gain``.

    The gain is the fraction of bits saved relative to a uniform distribution over pieces; it is
    negative for languages not seen in training. Each row is scored independently on its full text,
    and ties go to the language that sorts first. The result is ``und``, 0 and null if the text is
    null or contains no letters, or if the model has no languages.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return add_computed_columns(
        docs,
        lambda texts: per_worker(_LanguageScorer, model_bc.value)(texts),
        _PREDICTION_SCHEMA,
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the rows with a score of at least ``min_score`` and a positive gain, unchanged.

    If the model has no languages, every text that contains a letter is kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(docs.select(struct("*").alias("row"), "text"), model)
    is_confident = (col("score") >= min_score) & (col("gain") > 0)
    return scored_df.filter(is_confident).select("row.*")


def _extract_terms(text: bytes) -> list[bytes]:
    return [
        f" {term}".encode() for term in _TERM_PATTERN.findall(text.decode().lower())
    ]


def _sample_per_language(
    labelled_df: DataFrame, languages: tuple[str, ...], size: int
) -> DataFrame:
    """Hash each language's texts into ``size`` buckets and keep the lowest-hash text per bucket."""
    hashed_df = labelled_df.select(
        (array_position(lit(list(languages)), col("lang")) - 1).alias("language"),
        xxhash64("text").alias("hash"),
        text_bytes().alias("text"),
    ).filter(col("language") >= 0)
    sample_keys_df = hashed_df.groupBy("language", pmod("hash", size)).agg(
        F.min("hash").alias("hash")
    )
    return hashed_df.join(
        broadcast(sample_keys_df), ["language", "hash"], "left_semi"
    ).distinct()


def _count_terms(sample_df: DataFrame) -> DataFrame:
    def count_chunk_terms(chunk: pa.RecordBatch) -> Columns:
        counts = Counter(
            (row["language"], term)
            for row in chunk.to_pylist()
            for term in _extract_terms(row["text"])
        )
        return {
            "language": [language for language, _ in counts],
            "term": [term for _, term in counts],
            "repeats": list(counts.values()),
        }

    counts_df = map_chunks(
        sample_df, count_chunk_terms, "language int, term binary, repeats long"
    )
    return checkpoint(
        counts_df.groupBy("language", "term").agg(F.sum("repeats").alias("repeats"))
    )


def _compute_expected_counts(
    terms_df: DataFrame, pieces: tuple[bytes, ...], log_probabilities: np.ndarray
) -> np.ndarray:
    e_step = partial(_run_e_step, pieces=pieces, log_probabilities=log_probabilities)
    totals = (
        map_partitions(terms_df, e_step, "piece int, language int, uses double")
        .groupBy("piece", "language")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros_like(log_probabilities)
    counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    return counts


def _run_e_step(
    batches: Iterator[pa.RecordBatch],
    pieces: tuple[bytes, ...],
    log_probabilities: np.ndarray,
) -> Iterator[Columns]:
    for batch in batches:
        finder = per_worker(PieceFinder, pieces)
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            rows = batch.filter(languages == language)
            lattice = finder.lattice(rows["term"].to_pylist())
            term_counts = rows["repeats"].to_numpy()
            counts = lattice.expected_counts(
                log_probabilities[:, language], term_counts
            )
            piece_ids = np.flatnonzero(counts)
            yield {
                "piece": piece_ids,
                "language": np.full(len(piece_ids), language),
                "uses": counts[piece_ids],
            }


class _LanguageScorer:
    """Scores texts by summing cached per-word log likelihoods."""

    def __init__(self, model: LanguageModel) -> None:
        self._model = model
        self._finder = PieceFinder(model.pieces)
        uniform_log_probs = np.full(len(model.pieces), -np.log(len(model.pieces)))
        self._log_probabilities = np.column_stack(
            [model.log_probabilities, uniform_log_probs]
        )
        self._width = len(model.languages) + 1
        self._memo = SpanCache(self._score_words, np.float32, bits=20)

    def __call__(self, texts: list[bytes]) -> Columns:
        best_idx = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        gains = np.zeros(len(texts))
        if self._model.languages:
            words = split_words([text.translate(_ASCII_LETTERS_ONLY) for text in texts])
            word_scores, _ = self._memo.lookup(words)
            text_scores = sum_segments(
                word_scores.reshape(-1, self._width), words.bounds
            )
            valid_idx = np.flatnonzero(text_scores[:, -1])
            log_joint = text_scores[valid_idx, :-1] + self._model.log_priors
            best_idx[valid_idx] = log_joint.argmax(axis=1)
            scores[valid_idx] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            gains[valid_idx] = (
                1
                - text_scores[valid_idx, best_idx[valid_idx]]
                / text_scores[valid_idx, -1]
            )
        return {
            "lang_pred": np.array([*self._model.languages, UNDETERMINED], object)[
                best_idx
            ],
            "score": scores,
            "gain": pa.array(gains, mask=best_idx < 0),
        }

    def _score_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Compute each word's log likelihood under every language, then the uniform baseline."""
        terms_by_word = list(map(_extract_terms, words))
        terms = [term for word_terms in terms_by_word for term in word_terms]
        term_scores = np.zeros((len(terms), self._width))
        for start in range(0, len(terms), _TERMS_PER_LATTICE):
            batch_slice = slice(start, start + _TERMS_PER_LATTICE)
            lattice = self._finder.lattice(terms[batch_slice])
            term_scores[batch_slice] = lattice.log_likelihoods(self._log_probabilities)
        word_scores = sum_segments(
            term_scores, lengths_to_offsets(list(map(len, terms_by_word)))
        )
        return word_scores.ravel(), np.full(len(words), self._width)
