"""Tests for the kernels and utilities shared by the corpus operators."""

from operator import itemgetter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbwatch.llm.jobs import WORD_TOKENIZER_FILE, word_tokenizer
from kerbwatch.llm.kernels.arrays import records, sum_segments
from kerbwatch.llm.kernels.memo import SpanCache
from kerbwatch.llm.kernels.words import split_words, window_hashes
from kerbwatch.llm.parcels import PARCEL_SCHEMA, BucketShuffle
from kerbwatch.llm.tasks import add_computed_columns, iter_chunks, map_partitions
from kerbwatch.llm.tokens import DocumentTokenizer
from tests.llm.corpora import load_reference_tokenizer, create_corpus_from_texts
from tests.support import get_physical_plan, create_df, collect_sorted_tuples

HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
BYTE_FRAGMENTS = st.lists(
    st.sampled_from([b"a", b"b" * 11, b"\0", b" ", b"\t", b"\r", b"\x1c", b"\xa0"])
)
TEXTS = st.lists(BYTE_FRAGMENTS.map(b"".join), max_size=5)
REFERENCE_WORD_TOKENIZER = load_reference_tokenizer(WORD_TOKENIZER_FILE)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_words_match_builtin_split_and_share_hash_iff_equal(texts):
    spans = split_words(texts)
    words = [word for text in texts for word in text.split()]
    assert spans.to_arrow().to_pylist() == spans.take(np.arange(len(spans))) == words
    assert np.diff(spans.bounds).tolist() == [len(text.split()) for text in texts]
    hashes = spans.hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@pytest.mark.parametrize("width", [1, 2, 5, 50])
def test_windows_share_hash_iff_equal(width):
    words = np.random.default_rng(0).choice(2, 5000, p=[0.97, 0.03]).astype(np.uint64)
    windows = [words[i : i + width].tobytes() for i in range(len(words) - width + 1)]
    hashes = window_hashes(words, width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert len(window_hashes(words[: width - 1], width)) == 0


def spelt_out(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(words), np.uint8), np.array(
        [len(word) for word in words]
    )


def test_cache_returns_correct_values_after_repeated_overflow():
    rng = Random(0)
    cache = SpanCache(spelt_out, np.uint8, bits=5)
    words = [
        b"w" * rng.choice([0, 6, 21, 300]) + b"%d" % rng.randrange(40)
        for _ in range(3000)
    ]
    values, offsets = cache.lookup(split_words([b" ".join(words), b"", b"last"]))
    assert values.tobytes() == b"".join(words) + b"last"
    assert offsets.tolist() == [0, len(values) - 4, len(values) - 4, len(values)]


def test_cache_computes_each_word_once_and_recovers_from_errors():
    computed_words = []

    def compute(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if b"bad" in words:
            raise KeyError
        computed_words.extend(words)
        return spelt_out(words)

    cache = SpanCache(compute, np.uint8, bits=8)
    with pytest.raises(KeyError):
        cache.lookup(split_words([b"a bad"]))
    for _ in range(2):
        assert cache.lookup(split_words([b"a b a", b"b c"]))[0].tobytes() == b"ababc"
    assert sorted(computed_words) == [b"a", b"b", b"c"]


EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n'sAİΣß1. ́̈́क़가Ωשּׁ", "<|endoftext|>", "'ll"]
    + [*"aé,<=|ǅ漢\u0338\u00ad", "<|ENDOFTEXT|>", "word", "'S"]
)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8")).map("".join),
        min_size=1,
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(texts):
    ids, offsets = word_tokenizer(2).encode([text.encode() for text in texts])
    expected = [
        REFERENCE_WORD_TOKENIZER.encode(text, add_special_tokens=False).ids + [2]
        for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_document_tokenizer_supports_arbitrary_tokenizers():
    reference = load_reference_tokenizer("byte_bpe_50k.json")
    ids, offsets = DocumentTokenizer(reference.to_str(), 7).encode(
        [b"two  spaces", b""]
    )
    assert (
        ids.tolist() == [*reference.encode("two  spaces").ids, 7, 7]
        and offsets[1] == len(ids) - 1
    )


def test_empty_segments_sum_to_zero():
    assert sum_segments(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]
    assert sum_segments(np.array([], int), np.array([0, 0])).tolist() == [0]


def test_chunks_respect_size_limit_except_for_oversized_text():
    batch = pa.record_batch({"text": [b"aaa", b"bbb", b"c" * 50, b"", b"ddd"]})
    assert [len(chunk) for chunk in iter_chunks([batch], 8)] == [2, 1, 2]


@pytest.mark.parametrize("fan_out, hops", [(4096, 1), (3, 3)])
def test_bucket_shuffle_colocates_records_by_key(spark, fan_out, hops):
    dtype = np.dtype([("key", "<u8"), ("value", "<i4")])
    shuffle = BucketShuffle(dtype, itemgetter("key"), buckets=20, fan_out=fan_out)

    def emit_blocks(batches):
        for ids in (batch["id"].to_numpy() for batch in batches):
            yield shuffle.wrap(records(dtype, len(ids), key=ids % 100, value=ids))

    def sum_by_key(bucket):
        keys = np.unique(bucket["key"])
        return {
            "key": keys,
            "total": [bucket["value"][bucket["key"] == key].sum() for key in keys],
        }

    blocks_df = map_partitions(
        spark.range(1000, numPartitions=4), emit_blocks, PARCEL_SCHEMA
    )
    totals_df = shuffle.deliver(blocks_df, sum_by_key, "key long, total long")
    assert get_physical_plan(totals_df).count(") FlatMapGroupsInArrow") == hops
    assert collect_sorted_tuples(totals_df, "key", "total") == [
        (key, 4500 + 10 * key) for key in range(100)
    ]


def test_computed_columns_are_evaluated_once_when_filtered():
    lengths_df = add_computed_columns(
        create_corpus_from_texts("a", "bb"),
        lambda texts: {"n": list(map(len, texts))},
        "n long",
    )
    filtered_df = lengths_df.filter("n > 1")
    assert get_physical_plan(filtered_df).count(") ArrowEvalPython") == 1
    assert collect_sorted_tuples(filtered_df, "text", "n") == [("bb", 2)]


def test_invalid_utf8_is_replaced_before_reaching_udf():
    # Synthetic text containing a deliberately invalid UTF-8 byte.
    invalid_df = create_df("raw binary", [(b"a\xffb",)]).selectExpr(
        "CAST(raw AS STRING) AS text"
    )
    result = add_computed_columns(
        invalid_df, lambda texts: {"seen": texts}, "seen binary"
    )
    assert collect_sorted_tuples(result, "seen") == [("a�b".encode(),)]
