"""Encode documents as token ids using the ``tokenizers`` library."""

import json
import re
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from kerbwatch.llm.kernels.arrays import lengths_to_offsets
from kerbwatch.llm.kernels.byte_level import FROM_BYTES
from kerbwatch.llm.kernels.memo import SpanCache
from kerbwatch.llm.kernels.words import (
    Spans,
    in_range,
    split_words,
    compute_text_offsets,
)
from kerbwatch.llm.tasks import per_worker

TOKEN_ID_DTYPE = np.dtype("<u4")

# The pipeline of a tokenizer that lowercases, drops whitespace and encodes each word separately.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_SPECIAL_TOKEN_PATTERN = re.compile(r"<\|[a-z]+\|>")


@dataclass(frozen=True)
class DocumentTokenizer:
    """Encodes each text as token ids followed by ``end_id``, adding no other special tokens.

    If the tokenizer is detected to operate on lower-cased words, token ids are cached per distinct
    word, which gives the same ids more than ten times as fast. Other tokenizers encode whole texts.
    """

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str | Path, end_id: int) -> "DocumentTokenizer":
        """Load a tokenizer's JSON file. Executors receive its content and need no access to it."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def alphabet(self) -> int:
        """Return the vocabulary size: the largest token id plus one."""
        config = json.loads(self.definition)
        added_id_limits = (token["id"] + 1 for token in config["added_tokens"])
        return max(len(config["model"]["vocab"]), self.end_id + 1, *added_id_limits)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of UTF-8 ``texts`` and the offsets delimiting each text."""
        ids, offsets = per_worker(_Encoder, self.definition).encode(texts)
        terminated_ids = np.insert(ids.astype(TOKEN_ID_DTYPE), offsets[1:], self.end_id)
        return terminated_ids, offsets + np.arange(len(offsets))


def ids_to_bytes(ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Serialise the ids between consecutive ``offsets`` as little-endian unsigned 32-bit integers."""
    ids = ids.astype(TOKEN_ID_DTYPE, copy=False)
    return [ids[start:end].tobytes() for start, end in pairwise(offsets.tolist())]


class _Encoder:
    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._words = None
        if _supports_per_word_encoding(json.loads(definition)):
            id_dtype = np.min_scalar_type(self._tokenizer.get_vocab_size())
            self._words = SpanCache(
                lambda words: _flatten_id_lists(map(self._word_ids, words)), id_dtype
            )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if self._words:
            return self._words.lookup(_split_normalised_words(texts))
        ids, counts = _flatten_id_lists(map(self._text_ids, texts))
        return ids, lengths_to_offsets(counts)

    def _text_ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(text.decode(), add_special_tokens=False).ids

    def _word_ids(self, word: bytes) -> list[int]:
        """Encode a word, calling the model directly if it needs no normalisation or splitting."""
        text = word.decode()
        if not (
            text.isalpha()
            and text == text.lower()
            and unicodedata.is_normalized("NFC", text)
        ):
            return self._text_ids(word)
        byte_level_text = (
            text if text.isascii() else word.decode("latin-1").translate(FROM_BYTES)
        )
        return [token.id for token in self._merge(byte_level_text)]


def _supports_per_word_encoding(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and all(
            _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
            and not token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _split_normalised_words(texts: list[bytes]) -> Spans:
    """Split into lower-cased words, separating common trailing punctuation to improve cache hits."""
    # Special tokens are case-sensitive, so do not lowercase texts that may contain one.
    words = split_words([text if b"<|" in text else text.lower() for text in texts])
    data = np.frombuffer(words.buffer, np.uint8)
    split_points = (
        np.flatnonzero(in_range(data[:-1], "a", "z") & in_range(data[1:], "!", "@")) + 1
    )
    starts = np.sort(np.append(words.starts, split_points), kind="stable")
    ends = np.sort(np.append(words.ends, split_points), kind="stable")
    return Spans(
        words.buffer, starts, ends, np.searchsorted(starts, compute_text_offsets(texts))
    )


def _flatten_id_lists(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, ends = [], []
    for id_list in id_lists:
        ids += id_list
        ends.append(len(ids))
    return np.array(ids, TOKEN_ID_DTYPE), np.diff(np.array(ends, np.int64), prepend=0)
