"""Linear-time byte-pair encoding (BPE) using backtracking instead of iterative merging.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is
*compatible*, meaning that the pair's text encodes to the same two tokens. The encoder greedily
picks the longest token compatible with the previous pick, and backtracks if there is none. Each
suffix has a unique encoding, so no position is visited twice and the runtime is linear.
"""

import json
import re
from itertools import pairwise

import ahocorasick
import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from kerbwatch.llm.kernels.arrays import lengths_to_offsets, concat_ranges
from kerbwatch.llm.kernels.byte_level import TO_BYTES
from kerbwatch.llm.kernels.memo import SpanCache
from kerbwatch.llm.kernels.words import Spans, split_words, compute_text_offsets

# UTF-8 encodings of the non-ASCII whitespace characters.
_MULTIBYTE_SPACES = [
    chr(codepoint).encode()
    for codepoint in range(0x80, 0x3001)
    if chr(codepoint).isspace()
]

_NO_MERGE = 1 << 62
_MAX_CACHED_PAIRS = 1 << 18


class Vocabulary:
    """Tokens and merges of a byte-level BPE tokenizer, parsed from its JSON definition."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        _validate_byte_level_bpe(config)
        token_to_id = config["model"]["vocab"]
        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.tokens = [b""] * (
            max([*token_to_id.values(), *self.specials.values()]) + 1
        )
        for token, token_id in token_to_id.items():
            if token not in self.specials:
                self.tokens[token_id] = token.translate(TO_BYTES).encode("latin-1")
        for content, token_id in self.specials.items():
            self.tokens[token_id] = content.encode()
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        self.merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]


class PairCompatibilityCache:
    """Lazily computes and caches whether pairs of tokens are compatible."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._size = len(vocabulary.tokens)
        self._merge_ranks: dict[int, int] = {}
        self._answers: dict[int, bool] = {}
        #: Maps each reachable token to (merge rank, left, right). Single bytes have rank -1.
        self.origins = {
            token_id: (-1, token_id, token_id)
            for token_id, content in enumerate(vocabulary.tokens)
            if len(content) == 1
        }
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            if (
                left in self.origins
                and right in self.origins
                and self._stay_apart(left, right)
            ):
                self.origins[merged] = (rank, left, right)
                self._merge_ranks[left * self._size + right] = rank

    def compatible(self, left: int, right: int) -> bool:
        """Return whether the joined text of ``left`` and ``right`` encodes to those two tokens."""
        pair_key = left * self._size + right
        is_compatible = self._answers.get(pair_key)
        if is_compatible is None:
            if len(self._answers) >= _MAX_CACHED_PAIRS:
                self._answers.clear()
            is_compatible = self._answers[pair_key] = self._stay_apart(left, right)
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo merges in reverse order, checking that no earlier merge spans the token boundary."""
        rank_limit = _NO_MERGE
        while self._merge_ranks.get(left * self._size + right, _NO_MERGE) >= rank_limit:
            left_rank, _, left_suffix = self.origins[left]
            right_rank, right_prefix, _ = self.origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the one on the boundary wins a tie.
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False


class Encoder:
    """BPE encoder whose output matches the ``tokenizers`` library for the same tokenizer JSON."""

    def __init__(self, tokenizer_json: str) -> None:
        vocabulary = Vocabulary(tokenizer_json)
        self._pairs = PairCompatibilityCache(vocabulary)
        self._lengths = [len(token) for token in vocabulary.tokens]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token in self._pairs.origins:
            self._automaton.add_word(vocabulary.tokens[token].decode("latin-1"), token)
        self._automaton.make_automaton()
        self._shorter = {
            token: self._longest_suffix(key) for key, token in self._automaton.items()
        }

        # Delegate pre-tokenization to the library, since letter classes vary by Unicode version.
        self._splitter = ByteLevel(add_prefix_space=False)
        self._specials = vocabulary.specials
        special_patterns = sorted(map(re.escape, self._specials), key=len, reverse=True)
        self._special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._memo = SpanCache(
            self._encode_spans, np.min_scalar_type(len(vocabulary.tokens))
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 ``texts`` and return the concatenated token ids and per-text offsets."""
        return self._memo.lookup(_split_at_whitespace(texts))

    def _longest_suffix(self, key: str) -> int:
        suffix_ids = (
            self._automaton.get(key[start:], -1) for start in range(1, len(key))
        )
        return next((token_id for token_id in suffix_ids if token_id >= 0), -1)

    def _encode_spans(self, spans: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, end_offsets = [], []
        for span in spans:
            for part in self._special.split(span.decode()):
                if part in self._specials:
                    ids.append(self._specials[part])
                else:
                    for _, (start, end) in self._splitter.pre_tokenize_str(part):
                        ids += self._backtrack(
                            part[start:end].encode().decode("latin-1")
                        )
            end_offsets.append(len(ids))
        return np.array(ids), np.diff(end_offsets, prepend=0)

    def _backtrack(self, pre_token: str) -> list[int]:
        """Encode a pre-token right to left, since the automaton reports matches by end position."""
        lengths = self._lengths
        longest_suffix = self._shorter
        compatible = self._pairs.compatible
        longest_match = dict(reversed(list(self._automaton.iter(pre_token))))
        position = len(pre_token) - 1
        stack, token_id = [], longest_match[position]
        while True:
            if token_id < 0:
                token_id = stack.pop()
                position += lengths[token_id]
            elif not stack or compatible(token_id, stack[-1]):
                stack.append(token_id)
                position -= lengths[token_id]
                if position < 0:
                    return stack[::-1]
                token_id = longest_match[position]
                continue
            token_id = longest_suffix[token_id]


class Decoder:
    """Decodes token ids using an offset table into a contiguous buffer of token bytes."""

    def __init__(self, tokenizer_json: str) -> None:
        tokens = [*Vocabulary(tokenizer_json).tokens, b""]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._offsets = lengths_to_offsets([len(token) for token in tokens])
        self._lengths = np.diff(self._offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode the ids between consecutive ``offsets`` into texts, skipping unknown ids."""
        lengths = self._lengths.take(ids, mode="clip")
        content = self._bytes.take(
            concat_ranges(self._offsets.take(ids, mode="clip"), lengths)
        ).tobytes()
        byte_offsets = lengths_to_offsets(lengths)[offsets].tolist()
        return [
            content[start:end].decode(errors="replace")
            for start, end in pairwise(byte_offsets)
        ]


def _split_at_whitespace(texts: list[bytes]) -> Spans:
    """Split texts at the start of whitespace runs. Pre-tokens never cross these boundaries."""
    words = split_words(texts)
    text_offsets = compute_text_offsets(texts)
    data = np.frombuffer(words.buffer, np.uint8)
    is_end = np.zeros(len(data), bool)
    is_end[words.ends] = True
    multibyte_ends = words.ends[data[words.ends - 1] >= 0x80]
    for space in _MULTIBYTE_SPACES:
        matching_ends = multibyte_ends
        for lookback, byte in enumerate(reversed(space), 1):
            matching_ends = matching_ends[data[matching_ends - lookback] == byte]
        is_end[matching_ends] = False

    # Exclude the separator byte that follows each text.
    is_start = is_end.copy()
    is_start[text_offsets[1:] - 1] = False
    is_start[text_offsets[:-1]] = is_end[text_offsets[1:] - 1] = True
    starts = np.flatnonzero(is_start)
    bounds = np.searchsorted(starts, text_offsets)
    return Spans(words.buffer, starts, np.flatnonzero(is_end), bounds)


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError("only plain byte-level BPE tokenizers are supported")
