"""Score document quality by comparing histograms against per-language reference distributions.

Two histograms are compared by Jensen-Shannon distance. The character class histogram detects
markup, all-caps text, number dumps and garbled encodings; the common word histogram detects keyword
lists and other ungrammatical word sequences. Count-based checks apply first and reject texts that
are too short or too repetitive.
"""

import sys
import unicodedata
from collections import defaultdict
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, try_divide

from kerbwatch.llm.corpus import count_top_languages, text_bytes
from kerbwatch.llm.kernels.arrays import (
    intervals_to_mask,
    lengths_to_segment_ids,
    concat_ranges,
    sum_segments,
)
from kerbwatch.llm.kernels.words import split_words
from kerbwatch.llm.tasks import Columns, add_computed_columns, map_chunks
from kerbwatch.session import checkpoint

# Character classes: explicitly listed characters take precedence over Unicode categories.
_CHARACTERS_BY_CLASS = {
    "blank": " \t\n\v\f\r",
    "markup": "#*$%&|<>",
    "sentence_mark": ".,;:!?",
    "plain_lower": "abcdefghijklmnopqrstuvwxyz",
}
_UNICODE_CATEGORIES_BY_CLASS = {
    "other_lower": ("Ll",),
    "upper": ("Lu", "Lt"),
    "other_letter": ("L", "M"),
    "digit": ("N",),
    "other_punctuation": ("P",),
    "other_symbol": ("S",),
    "invisible": ("C", "Z"),
}
CHARACTER_CLASSES = (*_CHARACTERS_BY_CLASS, *_UNICODE_CATEGORIES_BY_CLASS)

# Words without letters are normalised to this token, which every reference lists first.
LETTERLESS_TOKEN = ""

# Stripped from both ends of a word before the common word lookup.
_WORD_STRIP_CHARS = ".,;:!?\"'()"
# A common word needs a frequency of at least 1 in this many, which also caps the vocabulary size.
_RAREST_COMMON_WORD = 2000
_REPEAT_WINDOW = 3
_SHARE_BINS = 500
_COUNTING_CHUNK_BYTES = 4 << 20
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " reference_lang string, class_distance double, word_distance double"
)


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions of character classes and common words for one language.

    The last entry of ``word_shares`` covers all out-of-vocabulary words.
    """

    lang: str
    class_shares: np.ndarray
    common_words: tuple[str, ...]
    word_shares: np.ndarray


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept.

    The class distance check requires at least ``least_class_chars`` characters in words, and the
    word distance check at least ``least_histogram_words`` words. Each distance limit is widened by
    the sampling noise expected for the text's length, so that short texts are not penalised.
    """

    least_words: int = 50
    most_repeat_percent: int = 50
    most_class_distance: float = 0.3
    most_word_distance: float = 0.3
    least_class_chars: int = 200
    least_histogram_words: int = 60


def fit_references(
    docs: DataFrame,
    common_words: int = 24,
    min_words: int = 1000,
    max_languages: int = 256,
) -> list[LanguageReference]:
    """Fit a reference per ``lang`` from all texts in ``docs``: the corpus itself or a trusted one.

    Each character class uses its median share across texts, so it is robust to low-quality text.
    Of the ``max_languages`` most frequent languages, those with at least ``min_words`` words get a
    reference. Rows with a null ``lang`` are ignored, duplicate rows are counted each time, and word
    frequency ties are broken lexicographically.
    """
    languages = list(count_top_languages(docs, max_languages))
    texts_df = docs.where(col("lang").isin(languages)).select(
        "lang", text_bytes().alias("text")
    )
    schema = "lang string, kind string, item string, n long"
    counts_df = checkpoint(
        map_chunks(texts_df, _count_language_stats, schema, _COUNTING_CHUNK_BYTES)
        .groupBy("lang", "kind", "item")
        .agg(F.sum("n").alias("n"))
    )
    totals_df = counts_df.where(col("kind") == "total").select(
        "lang", col("n").alias("total")
    )
    frequency_filter = (col("kind") != "word") | (
        col("n") * _RAREST_COMMON_WORD >= col("total")
    )
    frequent_df = counts_df.join(broadcast(totals_df), "lang").where(frequency_filter)
    counts = {lang: defaultdict(dict) for lang in sorted(languages)}
    for row in sorted(frequent_df.collect(), key=lambda row: (-row.n, row.item)):
        counts[row.lang][row.kind][row.item] = row.n

    references = []
    for lang, lang_counts in counts.items():
        ranked_words = [
            word for word in lang_counts["word"] if word != LETTERLESS_TOKEN
        ]
        total, vocabulary = lang_counts["total"]["words"], (
            LETTERLESS_TOKEN,
            *ranked_words[:common_words],
        )
        if total >= max(min_words, 1):
            class_medians = (
                np.array(
                    [_histogram_median(lang_counts[name]) for name in CHARACTER_CLASSES]
                )
                + 0.5
            )
            word_counts = [lang_counts["word"].get(word, 0) for word in vocabulary]
            word_shares = np.array([*word_counts, total - sum(word_counts)]) / total
            references.append(
                LanguageReference(
                    lang, class_medians / class_medians.sum(), vocabulary, word_shares
                )
            )
    return references


def evaluate_quality(
    docs: DataFrame,
    references: list[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add or replace full-text quality metrics and the ``base_failed`` and ``kept`` flags.

    The counts are ``n_words``, ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in repeated
    trigrams). ``class_distance`` and ``word_distance`` are measured against the nearest reference,
    ``reference_lang``, using the first in case of a tie. Only the text is used, so an incorrect or
    null ``lang`` has no effect.

    Null text is treated as empty: its counts are 0 and it is rejected. If there are no words or no
    references, the distances are null and only the count-based checks apply.
    """
    n_words = col("n_words")
    word_chars = col("word_chars")
    base_failed = (n_words < rules.least_words) | (
        100 * col("n_repeat_words") > rules.most_repeat_percent * n_words
    )
    n_word_bins = max(
        (len(reference.word_shares) for reference in references), default=1
    )
    is_class_outlier = _exceeds_distance_limit(
        "class_distance",
        rules.most_class_distance,
        len(CHARACTER_CLASSES),
        word_chars,
        rules.least_class_chars,
    )
    is_word_outlier = _exceeds_distance_limit(
        "word_distance",
        rules.most_word_distance,
        n_word_bins,
        n_words,
        rules.least_histogram_words,
    )
    return add_computed_columns(
        docs, lambda texts: _compute_metrics(texts, references), _METRICS_SCHEMA
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | is_class_outlier | is_word_outlier),
        }
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the distance (0 to 1) from each row of ``counts`` to the ``reference`` distribution."""
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    divergence = (
        _entropy((shares + reference) / 2)
        - (_entropy(shares) + _entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _exceeds_distance_limit(
    distance_col: str, limit: float, n_bins: int, n_samples: Column, min_samples: int
) -> Column:
    # Twice the expected divergence, in bits, of a sample drawn from the reference itself.
    sampling_noise = try_divide(lit((n_bins - 1) / (4 * np.log(2))), n_samples)
    return (n_samples >= min_samples) & coalesce(
        col(distance_col) ** 2 > limit**2 + sampling_noise, lit(False)
    )


def _entropy(shares: np.ndarray) -> np.ndarray:
    return -(shares * np.log2(np.where(shares > 0, shares, 1))).sum(axis=-1)


@cache
def _build_char_class_table() -> np.ndarray:
    @cache
    def get_class_index(category: str) -> int:
        name = next(
            name
            for name, prefixes in _UNICODE_CATEGORIES_BY_CLASS.items()
            if category.startswith(prefixes)
        )
        return CHARACTER_CLASSES.index(name)

    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    class_table = np.fromiter(map(get_class_index, categories), np.uint8)
    for name, characters in _CHARACTERS_BY_CLASS.items():
        class_table[list(map(ord, characters))] = CHARACTER_CLASSES.index(name)
    return class_table


def _count_char_classes(texts: list[bytes]) -> np.ndarray:
    class_table = _build_char_class_table()
    code_point_arrays = (
        np.frombuffer(text.decode().encode("utf-32-le"), "<u4") for text in texts
    )
    return np.array(
        [
            np.bincount(class_table[code_points], minlength=len(CHARACTER_CLASSES))
            for code_points in code_point_arrays
        ]
    )


def _normalise_words(words: pa.Array) -> pa.Array:
    normalised = pc.utf8_lower(pc.utf8_trim(words.cast(pa.string()), _WORD_STRIP_CHARS))
    return pc.if_else(
        pc.match_substring_regex(normalised, r"\pL"), normalised, LETTERLESS_TOKEN
    )


def _count_language_stats(chunk: pa.RecordBatch) -> Columns:
    """Compute each language's word counts, word total and histograms of per-text class shares."""
    tables = []
    for lang in chunk["lang"].unique():
        texts = chunk["text"].filter(pc.equal(chunk["lang"], lang)).to_pylist()
        words = split_words(texts)
        raw_words, raw_counts = words.to_arrow().value_counts().flatten()
        normalised = pa.table({"item": _normalise_words(raw_words), "n": raw_counts})
        word_counts = normalised.group_by("item", use_threads=False).aggregate(
            [("n", "sum")]
        )
        stats = {
            "word": (word_counts["item"], word_counts["n_sum"]),
            "total": (["words"], [len(words)]),
        }

        class_counts = _count_char_classes(texts)[np.diff(words.bounds) > 0]
        binned_shares = (
            class_counts * _SHARE_BINS // class_counts.sum(axis=1, keepdims=True)
        )
        for name, class_bins in zip(CHARACTER_CLASSES, binned_shares.T):
            stats[name] = (
                pa.array(class_bins).cast(pa.string()).value_counts().flatten()
            )
        for kind, (items, counts) in stats.items():
            labels = {
                "lang": pa.repeat(lang, len(items)),
                "kind": pa.repeat(kind, len(items)),
            }
            tables.append(pa.table(labels | {"item": items, "n": counts}))
    combined = pa.concat_tables(tables)
    return {name: combined[name].combine_chunks() for name in combined.column_names}


def _histogram_median(histogram: dict[str, int]) -> int:
    values, counts = np.array(
        sorted((int(value), n) for value, n in histogram.items())
    ).T
    return values[np.searchsorted(np.cumsum(counts), counts.sum() / 2)]


def _compute_metrics(
    texts: list[bytes], references: list[LanguageReference]
) -> Columns:
    words = split_words(texts)
    class_counts = _count_char_classes(texts)
    encoded = words.to_arrow().dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    n_words = np.diff(words.bounds)
    vocabulary = _normalise_words(encoded.dictionary)
    return {
        "n_words": n_words,
        "word_chars": class_counts.sum(axis=1)
        - class_counts[:, CHARACTER_CLASSES.index("blank")],
        "n_symbols": class_counts[:, CHARACTER_CLASSES.index("markup")],
        "n_dup_lines": list(map(_count_duplicate_lines, texts)),
        "n_repeat_words": _count_repeated_ngram_words(word_ids, words.bounds),
    } | _find_nearest_reference(class_counts, vocabulary, word_ids, n_words, references)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_ngram_words(word_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count each text's words in repeated n-grams. Factorising rather than hashing keeps it exact."""
    n_ngrams = np.maximum(np.diff(bounds) - _REPEAT_WINDOW + 1, 0)
    starts = concat_ranges(bounds[:-1], n_ngrams)
    ngram_ids = lengths_to_segment_ids(n_ngrams)
    for offset in range(_REPEAT_WINDOW):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(word_ids) + word_ids[starts + offset]
        )
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    return sum_segments(
        intervals_to_mask(repeat_starts, repeat_starts + _REPEAT_WINDOW, len(word_ids)),
        bounds,
    )


def _find_nearest_reference(
    class_counts: np.ndarray,
    vocabulary: pa.Array,
    word_ids: np.ndarray,
    n_words: np.ndarray,
    references: list[LanguageReference],
) -> Columns:
    row_ids = lengths_to_segment_ids(n_words)
    nearest_langs = np.full(len(n_words), None)
    nearest_distances = np.full((2, len(n_words)), np.inf)
    for reference in references:
        n_bins = len(reference.word_shares)
        ranks = pc.index_in(vocabulary, pa.array(reference.common_words, pa.string()))
        flat_indices = (
            row_ids * n_bins + ranks.fill_null(n_bins - 1).to_numpy()[word_ids]
        )
        histograms = np.bincount(flat_indices, minlength=len(n_words) * n_bins).reshape(
            -1, n_bins
        )
        distances = np.array(
            [
                jensen_shannon_distance(class_counts, reference.class_shares),
                jensen_shannon_distance(histograms, reference.word_shares),
            ]
        )
        is_closer = (n_words > 0) & (
            distances.sum(axis=0) < nearest_distances.sum(axis=0)
        )
        nearest_langs[is_closer], nearest_distances[:, is_closer] = (
            reference.lang,
            distances[:, is_closer],
        )
    class_distance, word_distance = (
        pa.array(distance, mask=np.isinf(distance)) for distance in nearest_distances
    )
    return {
        "reference_lang": nearest_langs,
        "class_distance": class_distance,
        "word_distance": word_distance,
    }
