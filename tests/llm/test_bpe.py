"""Tests that the backtracking BPE encoder matches the tokenizers library and round-trips."""

import json
import time
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbwatch.llm import bpe
from kerbwatch.llm.corpus import resolve_vocabulary_path
from kerbwatch.llm.jobs import BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE, bpe_round_trip
from kerbwatch.llm.kernels.backtracking import (
    Decoder,
    Encoder,
    PairCompatibilityCache,
    Vocabulary,
)
from tests.llm.corpora import (
    get_reference_token_ids,
    create_corpus_from_texts,
    packed,
    compute_sha256,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    read_stored_rows,
    create_df,
    collect_sorted_tuples,
)

TOKENIZER_FILE = resolve_vocabulary_path(BYTE_TOKENIZER_FILE)
TOKENIZER_JSON = TOKENIZER_FILE.read_text(encoding="utf-8")
LIBRARY = Tokenizer.from_str(TOKENIZER_JSON)
ENCODER = Encoder(TOKENIZER_JSON)
DECODER = Decoder(TOKENIZER_JSON)


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode([text.encode() for text in texts])
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def test_corpus_round_trip_matches_reference_tokenizer(spark, any_corpus):
    rows = read_stored_rows(any_corpus, "documents")
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": compute_sha256(packed(ids)),
            "decoded_sha256": compute_sha256(
                LIBRARY.decode(ids, skip_special_tokens=False)
            ),
        }
        for row, ids in zip(rows, get_reference_token_ids(BYTE_TOKENIZER_FILE, rows))
    ]
    assert_same_rows(bpe_round_trip(spark, any_corpus), expected)


EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\r\t'sa=0é\x1c\x85  　", "  ", "the", "<|endoftext|>", "<|", "'re", "🚌"]
)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8")).map("".join),
        min_size=1,
    )
)
def test_arbitrary_text_matches_reference_and_round_trips(texts):
    assert encode_texts(ENCODER, texts) == [LIBRARY.encode(text).ids for text in texts]
    assert DECODER.decode(*ENCODER.encode([text.encode() for text in texts])) == texts


@pytest.mark.parametrize("seed", range(25))
def test_random_merges_over_two_letters_match_reference(seed):
    rng = Random(seed)
    config = json.loads(TOKENIZER_JSON)
    tokens, merges = ["a", "b"], []
    while len(merges) < 30:
        left, right = (
            rng.choice(tokens[: rng.randint(2, len(tokens))]) for _ in range(2)
        )
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append([left, right])
    config["model"] |= {
        "vocab": {token: n for n, token in enumerate(tokens)},
        "merges": merges,
    }
    tokenizer_json = json.dumps(config | {"added_tokens": []})
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 40))) for _ in range(300)]
    reference = Tokenizer.from_str(tokenizer_json)
    assert encode_texts(Encoder(tokenizer_json), texts) == [
        reference.encode(text).ids for text in texts
    ]


def test_token_pair_is_compatible_iff_it_reencodes_to_itself():
    rng = Random(0)
    cache = PairCompatibilityCache(Vocabulary(TOKENIZER_JSON))
    for pair in ([rng.randrange(3000), rng.randrange(3000)] for _ in range(5000)):
        merged = LIBRARY.model.tokenize("".join(map(LIBRARY.id_to_token, pair)))
        assert cache.compatible(*pair) == ([token.id for token in merged] == pair)


@pytest.mark.parametrize("unit", ["a", "ab", "-", "antidisestablishment"])
def test_very_long_word_encodes_in_linear_time(unit):
    text = unit * (200_000 // len(unit))
    start_time = time.process_time()
    assert encode_texts(ENCODER, [text]) == [LIBRARY.encode(text).ids]
    assert time.process_time() - start_time < 20


def test_decoding_null_unknown_and_truncated_ids_matches_reference():
    sequences = [[], [64, 999_999, 65], LIBRARY.encode("🚌").ids[:-1]]
    df = create_df("n int, ids binary", [*enumerate(map(packed, sequences)), (3, None)])
    expected = [*enumerate(LIBRARY.decode(ids) for ids in sequences), (3, "")]
    assert (
        collect_sorted_tuples(bpe.decode(df, TOKENIZER_FILE), "n", "decoded")
        == expected
    )


def test_overwrites_output_columns_and_preserves_others():
    result = bpe.decode(
        bpe.encode(
            with_conflicting_columns(create_corpus_from_texts("Hello")), TOKENIZER_FILE
        ),
        TOKENIZER_FILE,
    )
    assert collect_sorted_tuples(result, "n_tokens", "decoded", "`odd.name`") == [
        (1, "Hello", "theirs")
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Encoder(
            resolve_vocabulary_path(WORD_TOKENIZER_FILE).read_text(encoding="utf-8")
        )
