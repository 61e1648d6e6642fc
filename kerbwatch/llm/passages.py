"""Remove passages that already appear in an earlier document, using Aho-Corasick automata.

1. Hash sliding windows of words and group them across the corpus. Consecutive windows that match
   the same earlier document form a candidate passage, which is extracted from that document.
2. Hash-partition the corpus into shards. Each shard receives only the passages repeated in it, so
   automata stay small regardless of corpus size, and boilerplate is copied once per shard.
3. Scan each document with its shard's automata. Only exact word-for-word matches are removed, so
   a window hash collision can never cause a removal.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import compress
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, crc32, pmod, struct, xxhash64

from kerbwatch.llm.corpus import (
    get_corpus_size,
    select_id_and_text_bytes,
    count_partitions,
)
from kerbwatch.llm.kernels.arrays import (
    intervals_to_mask,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    records,
    runs,
)
from kerbwatch.llm.kernels.words import split_words, window_hashes
from kerbwatch.llm.parcels import (
    PARCEL_SCHEMA,
    BucketShuffle,
    checkpoint_and_free_shuffle,
)
from kerbwatch.llm.tasks import Columns, map_chunks, map_cogroups
from kerbwatch.scale.sizing import lookup

WINDOW_WORDS = 50
SHARD_BYTES = 3 << 20

# These limit an automaton's depth and size. Longer passages are split into overlapping parts,
# longer words are replaced by digests, and excess passages go into additional automata.
_WINDOWS_PER_PASSAGE = 512
_MAX_WORD_BYTES = 64
_AUTOMATON_BYTES = 1 << 20

# ``version`` is the CRC-32 of the text and distinguishes rows that share an id.
_WINDOW_DTYPE = np.dtype(
    [("key", "<u8"), ("doc_id", "<i8"), ("version", "<u4"), ("place", "<i4")]
)
_MATCH_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("version", "<u4"),
        ("source_id", "<i8"),
        ("source_version", "<u4"),
        ("shift", "<i4"),
        ("place", "<i4"),
    ]
)
_CANDIDATE_SCHEMA = (
    "doc_id long, version long, source_id long, place int, n_windows int"
)
_PASSAGE_SCHEMA = "source_id long, place int, n_windows int, passage binary"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long,"
    " removed array<struct<start: long, end: long>>, kept_text string"
)


def remove_repeated_passages(
    docs: DataFrame, window_size: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every run of ``window_size`` words that also appears in a document with a smaller id.

    Windows are matched against the original input, without word normalisation. For each row,
    returns ``doc_id``, ``n_words``, ``n_removed``, the half-open ranges of ``removed`` words, and
    ``kept_text``, the remaining words joined by spaces.

    Null or empty text has no words, and texts are never truncated. Rows that share an id, including
    duplicate rows, are not deduplicated against each other. Rows with a null id are excluded from
    matching. Other columns are dropped, and empty input produces empty output.
    """
    num_shards = count_partitions(get_corpus_size(docs)[1], shard_bytes)
    texts_df = select_id_and_text_bytes(docs).withColumn("version", crc32("text"))
    candidates_df = checkpoint_and_free_shuffle(
        _find_candidate_passages(texts_df, window_size, num_shards, shard_bytes)
        .select(_shard_id(num_shards), "source_id", "place", "n_windows")
        .distinct()
    )
    extracted_df = _extract_passages(texts_df, candidates_df, window_size).hint("merge")
    passages_df = candidates_df.join(extracted_df, ["source_id", "place", "n_windows"])
    return map_cogroups(
        texts_df.select(_shard_id(num_shards), "doc_id", "text"),
        passages_df.select("shard", "source_id", "passage"),
        "shard",
        _remove_passages,
        _RESULT_SCHEMA,
    )


def _shard_id(num_shards: int) -> Column:
    return pmod(xxhash64("doc_id", "version"), num_shards).alias("shard")


def _find_candidate_passages(
    texts_df: DataFrame, window_size: int, buckets: int, chunk_bytes: int
) -> DataFrame:
    """For each document, locate passages in earlier documents with matching window hashes."""
    window_shuffle = BucketShuffle(_WINDOW_DTYPE, itemgetter("key"), buckets)
    doc_shuffle = BucketShuffle(_MATCH_DTYPE, itemgetter("doc_id"), buckets)
    # Sort so that a retried task produces the same chunks.
    sorted_df = texts_df.filter(col("doc_id").isNotNull()).sortWithinPartitions(
        "doc_id", "version"
    )
    hash_windows = partial(_build_window_records, width=window_size)
    windows_df = map_chunks(
        sorted_df,
        lambda chunk: window_shuffle.wrap(hash_windows(chunk)),
        PARCEL_SCHEMA,
        chunk_bytes,
    )
    matches_df = window_shuffle.deliver(
        windows_df,
        lambda windows: doc_shuffle.wrap(_match_windows(windows)),
        PARCEL_SCHEMA,
    )
    return doc_shuffle.deliver(matches_df, _merge_adjacent_matches, _CANDIDATE_SCHEMA)


def _build_window_records(chunk: pa.RecordBatch, width: int) -> np.ndarray:
    """Build a record for every window in a chunk, which must be sorted by id.

    Any earlier document is a valid source, so windows with a source in the same chunk are matched
    under a salted key. This limits skew: even a window shared by a third of the corpus is emitted
    unsalted only once per chunk.
    """
    words = split_words(chunk["text"].to_pylist())
    counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
    rows = lengths_to_segment_ids(counts)
    offsets = concat_ranges(0, counts)
    keys = window_hashes(words.hashes(), width)[words.bounds[rows] + offsets]
    doc_ids, versions = (chunk[name].to_numpy()[rows] for name in ("doc_id", "version"))
    windows = records(
        _WINDOW_DTYPE,
        len(keys),
        key=keys,
        doc_id=doc_ids,
        version=versions,
        place=offsets,
    )

    _, first_idx, group_ids = np.unique(keys, return_index=True, return_inverse=True)
    duplicate_idx = np.flatnonzero(doc_ids > doc_ids[first_idx][group_ids])
    sources = windows[np.unique(first_idx[group_ids[duplicate_idx]])]
    salt = mix64(doc_ids.view(np.uint64)).sum()
    windows["key"][duplicate_idx] ^= salt
    sources["key"] ^= salt
    return np.concatenate([windows, sources])


def _match_windows(windows: np.ndarray) -> np.ndarray:
    """Match each window to the first occurrence of its key, if that is in an earlier document."""
    keys = windows["key"].copy()
    order = np.argsort(keys)
    _, lengths = runs(keys[order])
    repeated = _sort_records(windows[order[np.repeat(lengths > 1, lengths)]])
    starts, lengths = runs(repeated["key"])
    first_occurrences = np.repeat(repeated[starts], lengths)
    is_duplicate = repeated["doc_id"] > first_occurrences["doc_id"]
    duplicates = repeated[is_duplicate]
    sources = first_occurrences[is_duplicate]
    return records(
        _MATCH_DTYPE,
        len(duplicates),
        doc_id=duplicates["doc_id"],
        version=duplicates["version"],
        source_id=sources["doc_id"],
        source_version=sources["version"],
        shift=duplicates["place"] - sources["place"],
        place=sources["place"],
    )


def _merge_adjacent_matches(echoes: np.ndarray) -> Columns:
    """Merge window matches that are consecutive in both documents."""
    echoes = _sort_records(echoes)
    *alignment, offsets = (echoes[name] for name in _MATCH_DTYPE.names)
    run_keys = offsets - np.arange(len(offsets))
    starts, lengths = runs(*alignment, run_keys, offsets // _WINDOWS_PER_PASSAGE)
    columns = {
        name: echoes[name][starts]
        for name in ("doc_id", "version", "source_id", "place")
    }
    return columns | {"n_windows": lengths}


def _sort_records(table: np.ndarray) -> np.ndarray:
    return table[np.lexsort([table[name] for name in reversed(table.dtype.names)])]


def _extract_passages(
    texts_df: DataFrame, candidates_df: DataFrame, window_size: int
) -> DataFrame:
    """Extract the text of each distinct candidate passage from its source document."""

    def extract_from_chunk(chunk: pa.RecordBatch) -> Columns:
        passages = {"source_id": [], "place": [], "n_windows": [], "passage": []}
        for source in chunk.to_pylist():
            words = source["text"].split()
            for span in source["spans"]:
                span_words = words[
                    span["place"] : span["place"] + span["n_windows"] + window_size - 1
                ]
                # Another row with the same source id may be too short to contain the passage.
                if len(span_words) >= window_size:
                    row = span | {
                        "source_id": source["doc_id"],
                        "passage": _join_words(span_words),
                    }
                    for name, value in row.items():
                        passages[name].append(value)
        return passages

    spans_df = candidates_df.groupBy(col("source_id").alias("doc_id")).agg(
        collect_set(struct("place", "n_windows")).alias("spans")
    )
    return map_chunks(
        texts_df.drop("version").join(lookup(spans_df), "doc_id"),
        extract_from_chunk,
        _PASSAGE_SCHEMA,
    )


def _join_words(words: list[bytes]) -> bytes:
    """Join and surround words with single spaces so that the automata match only whole words."""
    if max(map(len, words), default=0) > _MAX_WORD_BYTES:
        words = [
            word if len(word) <= _MAX_WORD_BYTES else _hash_word(word) for word in words
        ]
    return b" ".join([b"", *words, b""])


def _hash_word(word: bytes) -> bytes:
    return b"\t" + hashlib.sha256(word).hexdigest().encode()


def _build_automata(passages: pa.Table) -> Iterator[ahocorasick.Automaton]:
    """Yield automata that map each passage to its smallest source id and its word count."""
    min_source_ids = {}
    sorted_table = passages.sort_by("source_id")
    for source_id, passage in zip(
        sorted_table["source_id"].to_pylist(), sorted_table["passage"].to_pylist()
    ):
        min_source_ids.setdefault(passage.decode("latin-1"), source_id)
    while min_source_ids:
        automaton, num_bytes = ahocorasick.Automaton(), 0
        while min_source_ids and num_bytes < _AUTOMATON_BYTES:
            passage, source_id = min_source_ids.popitem()
            automaton.add_word(passage, (source_id, passage.count(" ") - 1))
            num_bytes += len(passage)
        automaton.make_automaton()
        yield automaton


def _remove_passages(docs: pa.Table, passages: pa.Table) -> Columns:
    doc_ids = docs["doc_id"].to_pylist()
    words_by_doc = [text.split() for text in docs["text"].to_pylist()]
    lines = list(map(_join_words, words_by_doc))
    removal_masks = [np.zeros(len(words), bool) for words in words_by_doc]
    for automaton in _build_automata(passages):
        for doc_id, line, mask in zip(doc_ids, lines, removal_masks):
            matches = [
                (end_offset, n_words)
                for end_offset, (source_id, n_words) in automaton.iter(
                    line.decode("latin-1")
                )
                if doc_id is not None and source_id < doc_id
            ]
            if matches:
                end_offsets, lengths = np.array(matches).T
                space_offsets = np.flatnonzero(
                    np.frombuffer(line, np.uint8) == ord(" ")
                )
                ends = np.searchsorted(space_offsets, end_offsets)
                mask |= intervals_to_mask(ends - lengths, ends, len(mask))
    return {
        "doc_id": doc_ids,
        "n_words": list(map(len, words_by_doc)),
        "n_removed": list(map(np.count_nonzero, removal_masks)),
        "removed": list(map(_mask_to_ranges, removal_masks)),
        "kept_text": [
            b" ".join(compress(words, (~m).tolist()))
            for words, m in zip(words_by_doc, removal_masks)
        ],
    }


def _mask_to_ranges(marks: np.ndarray) -> list[tuple[int, int]]:
    if not marks.any():
        return []
    boundaries = np.flatnonzero(np.diff(marks, prepend=False, append=False)).tolist()
    return list(zip(boundaries[0::2], boundaries[1::2]))
