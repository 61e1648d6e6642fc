"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from collections import Counter, defaultdict
from itertools import combinations
from math import log
from random import Random

import numpy as np
import pytest

from kerbwatch.llm.jobs import near_duplicate_groups
from kerbwatch.llm.kernels.arrays import mix64
from kerbwatch.llm.kernels.weighted_minhash import WeightedMinHashSampler
from kerbwatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from kerbwatch.llm.shingles import build_shingle_vectors
from kerbwatch.scale.sizing import BROADCAST_LIMIT_SETTING
from tests.llm.corpora import (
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
    configured,
    read_stored_rows,
    collect_sorted_tuples,
)
from tests.test_recovery import simulate_executor_storage_loss


def compute_tf_idf(texts: list[str]) -> dict[str, Counter]:
    counts = {}
    for text in texts:
        words = split_words(text.lower())
        counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
    doc_freqs = Counter(
        shingle for term_freqs in counts.values() for shingle in term_freqs
    )
    n = len(counts)
    idf = {
        key: round(1024 * (1 + log(n / freq) / log(max(n, 2))))
        for key, freq in doc_freqs.items()
    }
    return {
        text: Counter({key: tf * idf[key] for key, tf in term_freqs.items()})
        for text, term_freqs in counts.items()
    }


def brute_force_near_duplicates(rows: list[dict]) -> list[dict]:
    ids_by_text = defaultdict(set)
    for row in rows:
        ids_by_text[row["text"] or ""] |= {row["doc_id"]} - {None}
    vectors = compute_tf_idf([text for text in ids_by_text if ids_by_text[text]])
    clusters = {text: min(ids_by_text[text]) for text in vectors}
    totals = {text: vector.total() for text, vector in vectors.items()}
    for left, right in combinations(vectors, 2):
        shared = vectors[left].keys() & vectors[right].keys()
        overlap = sum(min(vectors[left][key], vectors[right][key]) for key in shared)
        if overlap / (totals[left] + totals[right] - overlap) >= 0.8:
            low, high = sorted((clusters[left], clusters[right]))
            clusters = {
                text: low if label == high else label
                for text, label in clusters.items()
            }
    labelled = ((row["doc_id"], clusters.get(row["text"] or "")) for row in rows)
    return [
        {"doc_id": doc_id, "class_id": label, "kept": doc_id == label}
        for doc_id, label in labelled
    ]


def apply_random_edits(text: str, n_edits: int, rng: Random) -> str:
    words = split_words(text)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_clusters_match_brute_force(spark, any_corpus):
    clusters = near_duplicate_groups(spark, any_corpus)
    simulate_executor_storage_loss(spark)
    assert_same_rows(
        clusters, brute_force_near_duplicates(read_stored_rows(any_corpus, "documents"))
    )


@pytest.mark.parametrize(
    "similarity, limit",
    [
        (SimilarityConfig(), 1 << 20),
        (
            SimilarityConfig(
                bands=12, samples_per_band=1, tile_bytes=60_000, links_per_task=8
            ),
            0,
        ),
    ],
)
def test_clusters_include_all_transitive_near_duplicates(similarity, limit):
    rng, texts = Random(0), [generate_text(0, 100)]
    while len(texts) < 150:
        texts.append(apply_random_edits(rng.choice(texts), rng.randint(0, 3), rng))
    rng.shuffle(texts)
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    expected = brute_force_near_duplicates(rows)
    assert 10 < sum(row["kept"] for row in expected) < 100
    with configured({BROADCAST_LIMIT_SETTING: limit}):
        assert_same_rows(
            cluster_near_duplicates(create_corpus_df(rows), similarity), expected
        )


def test_keeps_one_complete_row_per_cluster():
    text = generate_text(0, 200)
    unrelated_text = generate_text(1, 200)
    texts = {
        4: text,
        2: f"{text} appended",
        9: text.upper(),
        5: unrelated_text,
        None: generate_text(2, 9),
    }
    rows = [make_document(*pair) for pair in texts.items()]
    docs = with_conflicting_columns(create_corpus_df(rows + rows))
    expected = with_conflicting_columns(create_corpus_df([rows[1], rows[3], rows[4]]))
    assert_same_rows(drop_near_duplicates(docs), expected)


def test_shingle_frequencies_are_exact_across_chunks():
    rng, footer = Random(0), generate_text(99, 12)
    texts = [
        f"{apply_random_edits(generate_text(n % 7, 30), 2, rng)} {n} {footer} {footer}"
        for n in range(40)
    ]
    vectors = list(compute_tf_idf(texts).values())
    doc_freqs = Counter(key for vector in vectors for key in vector)
    expected = [
        (
            doc_id,
            vector.total(),
            sum(w for key, w in vector.items() if doc_freqs[key] > 1),
        )
        for doc_id, vector in enumerate(vectors)
    ]
    actual = build_shingle_vectors(
        create_corpus_from_texts(*texts).repartition(3), 5, 0.0, chunk_bytes=1500
    )
    assert collect_sorted_tuples(actual, "doc_id", "total", "shared") == expected


def test_texts_shorter_than_shingle_width_require_identical_words():
    clusters = cluster_near_duplicates(
        create_corpus_from_texts("a b c", "A  b\nc", "a b d", "", " ", None)
    )
    assert collect_as_map(clusters, "doc_id", "class_id") == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
        4: 3,
        5: 3,
    }


@pytest.mark.parametrize("features, spread", [(3, 9), (60, 4), (2500, 2)])
def test_minhash_collision_rate_approximates_weighted_jaccard(features, spread):
    rng = np.random.default_rng(0)
    sampler = WeightedMinHashSampler(4000)
    keys = mix64(np.arange(1, features + 1, dtype=np.uint64))
    left, right = 1000 * rng.integers(1, spread + 1, (2, features))
    collision_rate = (
        sampler.sample(keys, left) == sampler.sample(keys[::-1], right[::-1])
    ).mean()
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert collision_rate == pytest.approx(similarity, abs=0.03)
