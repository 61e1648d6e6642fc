"""Tests for lossless round trips and corruption detection in the range coder and token store."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, overlay, size, transform

from kerbwatch.llm.jobs import WORD_TOKENIZER_FILE, stored_token_ids, word_tokenizer
from kerbwatch.llm.kernels.range_coder import (
    MAX_ALPHABET_SIZE,
    CorruptBlock,
    decode_block,
    encode_block,
)
from kerbwatch.llm.token_store import read_token_store, write_token_store
from tests.llm.corpora import (
    create_corpus_df,
    compute_crc32,
    make_document,
    get_reference_token_ids,
    create_corpus_from_texts,
    packed,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    configured,
    read_stored_rows,
    collect_sorted_tuples,
)


def measure_bits_per_id(ids: np.ndarray, alphabet_size: int) -> float:
    block = encode_block(ids, alphabet_size)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


def test_documents_are_stored_contiguously_in_doc_id_order(spark, any_corpus):
    rows = read_stored_rows(any_corpus, "documents")
    result = stored_token_ids(spark, any_corpus).toArrow().sort_by("start")
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids) + 1,
            "ids_crc32": compute_crc32([*ids, 1]),
        }
        for row, ids in zip(rows, get_reference_token_ids(WORD_TOKENIZER_FILE, rows))
    ]
    assert_same_rows(result.drop_columns("start"), expected)
    doc_ids, offsets, lengths, _ = result.to_pydict().values()
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is not None, doc_id))
    assert offsets == [0, *accumulate(lengths)][:-1]


def test_round_trip_with_multiple_shards_and_multi_block_documents(spark, tmp_path):
    rows = [
        make_document(seed, generate_text(seed, 400 if seed % 9 == 0 else 8))
        for seed in range(30)
    ]
    docs = with_conflicting_columns(create_corpus_df(rows[::-1]))
    path = str(tmp_path / "store")
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_token_store(docs, path, word_tokenizer(1), block_ids=300)
    frames = spark.read.parquet(path)
    assert (
        len(frames.inputFiles()) == 4 and frames.filter(size("blocks") > 1).count() == 4
    )

    token_ids = [
        [*ids, 1] for ids in get_reference_token_ids(WORD_TOKENIZER_FILE, rows)
    ]
    expected = zip(
        range(30), accumulate(map(len, token_ids), initial=0), map(packed, token_ids)
    )
    assert collect_sorted_tuples(
        read_token_store(spark, path), "doc_id", "start", "ids"
    ) == list(expected)


def test_writing_to_existing_path_raises(tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            create_corpus_from_texts("a"), str(tmp_path), word_tokenizer(1)
        )


def test_reading_corrupt_store_raises(spark, tmp_path):
    valid_path = str(tmp_path / "good")
    corrupt_path = str(tmp_path / "bad")
    write_token_store(
        create_corpus_from_texts(generate_text(0, 50)), valid_path, word_tokenizer(1)
    )
    # The blocks are deliberately corrupted for the test.
    corrupt_blocks = transform("blocks", lambda block: overlay(block, lit(b"????"), 30))
    spark.read.parquet(valid_path).withColumn("blocks", corrupt_blocks).write.parquet(
        corrupt_path
    )
    with pytest.raises(Exception, match="CorruptBlock"):
        read_token_store(spark, corrupt_path).collect()


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.sampled_from([1, 2, 300, 49_408, MAX_ALPHABET_SIZE]),
    st.lists(st.integers(0, 2**20)),
)
def test_round_trip_preserves_arbitrary_ids(alphabet, numbers):
    ids = np.array(numbers, np.int64) % alphabet
    assert decode_block(encode_block(ids, alphabet)).tolist() == ids.tolist()


@pytest.mark.parametrize("last", [0, 49_407])
def test_compresses_long_run_of_min_or_max_id(last):
    assert measure_bits_per_id(np.full(100_001, last), 49_408) < 0.3


def test_order_0_encodes_independent_ids_near_entropy():
    ids = np.random.default_rng(0).integers(0, 256, 300_000)
    assert 8 < measure_bits_per_id(ids, 49_408) < 8.35


def test_order_1_learns_bigram_dependencies():
    first_ids = np.random.default_rng(0).integers(0, 256, 150_000)
    assert (
        measure_bits_per_id(
            np.column_stack([first_ids, first_ids + 256]).ravel(), 49_408
        )
        < 5.2
    )


def test_order_2_learns_trigram_dependencies():
    first_ids, second_ids, independent_ids = np.random.default_rng(0).integers(
        0, 32, (3, 100_000)
    )
    dependent_bits, independent_bits = (
        measure_bits_per_id(
            np.column_stack([first_ids, second_ids + 32, third_ids + 64]).ravel(),
            49_408,
        )
        for third_ids in (first_ids ^ second_ids, independent_ids)
    )
    assert dependent_bits < independent_bits - 1.5


def test_detects_bit_flip_or_truncation_at_every_byte_offset():
    block = encode_block(np.arange(40), 100)
    for offset in range(len(block)):
        flipped = block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for corrupt_block in (flipped, block[:offset]):
            with pytest.raises(CorruptBlock):
                decode_block(corrupt_block)


def test_rejects_id_outside_alphabet():
    with pytest.raises(ValueError, match="alphabet"):
        encode_block(np.array([5]), 5)
