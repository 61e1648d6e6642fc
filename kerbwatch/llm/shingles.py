"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

Most shingles are *singletons*: they occur in only one document. They cannot contribute to any
overlap, so a vector lists only shared shingles and counts singletons in its total weight.
"""

from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from kerbwatch.llm.corpus import (
    get_corpus_size,
    select_id_and_text_bytes,
    count_partitions,
)
from kerbwatch.llm.kernels.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    records,
    runs,
    sum_segments,
)
from kerbwatch.llm.kernels.words import split_words, window_hashes
from kerbwatch.llm.parcels import PARCEL_SCHEMA, BucketShuffle
from kerbwatch.llm.tasks import Columns, map_chunks

CHUNK_BYTES = 3 << 20
WEIGHT_UNIT = 1024

_VECTOR_SCHEMA = "doc_id long, total long, shared long, keys binary, weights binary"

# A posting records that shingle ``key`` occurs ``count`` times in row ``row`` of ``chunk``. A
# shingle's first posting in a chunk stores the chunk-level document frequency in ``holders`` and is
# shuffled by key for aggregation. The rest (followers) are shuffled by row number, so that very
# common shingles do not cause skew.
# A header record (``_HEADING``) stores a row's ``doc_id`` in ``key`` and its shingle count in ``count``.
_POSTING_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("chunk", "<u8"),
        ("holders", "<i8"),
        ("row", "<u4"),
        ("count", "<u4"),
    ]
)
_FOLLOWER, _HEADING = 0, -1


def compute_idf(doc_freq: np.ndarray | int, n_texts: int) -> np.ndarray:
    """Return ``1 + log(n_texts / doc_freq) / log(n_texts)`` in integer units of ``1 / WEIGHT_UNIT``.

    The value ranges from 2 for a singleton down to 1 for a shingle in every document. Unscaled IDF
    would miss large near-duplicate clusters, because the shingles their members share would get
    almost no weight.
    """
    scaled_idf = np.log(n_texts / doc_freq) / np.log(max(n_texts, 2))
    return np.rint(WEIGHT_UNIT * (1 + scaled_idf)).astype(np.int64)


def build_shingle_vectors(
    docs: DataFrame, width: int, least_shared: float, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Build vectors for documents with at least ``least_shared`` of their weight in shared shingles.

    A shingle is ``width`` consecutive lower-cased words, or all the words of a shorter document.
    Returns ``doc_id``, which must not be null, the ``total`` and ``shared`` weight, and the shared
    shingles' hashes and weights as 64-bit ``keys`` and ``weights``.
    """
    n_texts, corpus_bytes = get_corpus_size(docs)
    n_chunks = count_partitions(corpus_bytes, chunk_bytes)
    key_shuffle = BucketShuffle(_POSTING_DTYPE, _posting_shuffle_key, n_chunks)
    # Extra buckets reduce collisions that would put several whole chunks in one bucket.
    chunk_shuffle = BucketShuffle(_POSTING_DTYPE, itemgetter("chunk"), 4 * n_chunks)
    # Sort so that a retried task produces the same chunks with the same numbers.
    numbered_docs = (
        select_id_and_text_bytes(docs)
        .sortWithinPartitions("doc_id", "text")
        .withColumn("number", monotonically_increasing_id())
    )
    local_postings = map_chunks(
        numbered_docs,
        lambda chunk: key_shuffle.wrap(_build_postings(chunk, width)),
        PARCEL_SCHEMA,
        chunk_bytes,
    )
    aggregated_postings = key_shuffle.deliver(
        local_postings,
        lambda postings: chunk_shuffle.wrap(_aggregate_document_frequencies(postings)),
        PARCEL_SCHEMA,
    )
    assemble = partial(_assemble_vectors, n_texts=n_texts, least_shared=least_shared)
    return chunk_shuffle.deliver(aggregated_postings, assemble, _VECTOR_SCHEMA)


def _posting_shuffle_key(postings: np.ndarray) -> np.ndarray:
    return np.where(
        postings["holders"] > 0, postings["key"], postings["chunk"] + postings["row"]
    )


def _hash_shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all texts and the shingle count of each text."""
    words = split_words([text.decode().lower().encode() for text in texts])
    n_words = np.diff(words.bounds)
    offsets = lengths_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = words.hashes()
    counts = np.diff(offsets) - width + 1
    return window_hashes(padded, width)[concat_ranges(offsets[:-1], counts)], counts


def _build_postings(chunk: pa.RecordBatch, width: int) -> np.ndarray:
    keys, n_shingles = _hash_shingles(chunk["text"].to_pylist(), width)
    rows = lengths_to_segment_ids(n_shingles)
    order = np.argsort(keys, kind="stable")
    starts, term_freqs = runs(keys[order], rows[order])
    distinct_idx = order[starts]
    key_starts, local_doc_freqs = runs(keys[distinct_idx])
    counts = np.zeros(len(keys), np.uint32)
    doc_freqs = np.full(len(keys), _FOLLOWER)
    counts[distinct_idx], doc_freqs[distinct_idx[key_starts]] = (
        term_freqs,
        local_doc_freqs,
    )

    make_records = partial(records, _POSTING_DTYPE, chunk=chunk["number"][0].as_py())
    postings = make_records(
        len(keys), key=keys, row=rows, count=counts, holders=doc_freqs
    )
    doc_ids = chunk["doc_id"].to_numpy().view(np.uint64)
    headers = make_records(
        len(doc_ids),
        key=doc_ids,
        row=np.arange(len(doc_ids)),
        count=n_shingles,
        holders=_HEADING,
    )
    return np.concatenate([postings.take(np.flatnonzero(counts)), headers])


def _aggregate_document_frequencies(postings: np.ndarray) -> np.ndarray:
    """Replace chunk-level document frequencies with corpus-level ones and drop singletons."""
    keys = postings["key"].copy()
    order = np.argsort(keys)
    starts, lengths = runs(keys[order])
    local_doc_freqs = postings["holders"][order]
    global_doc_freqs = np.repeat(
        np.add.reduceat(np.maximum(local_doc_freqs, 0), starts), lengths
    )
    doc_freqs = np.where(local_doc_freqs > 0, global_doc_freqs, local_doc_freqs)
    shared_postings = postings.take(order[doc_freqs != 1])
    shared_postings["holders"] = doc_freqs[doc_freqs != 1]
    return shared_postings


def _assemble_vectors(
    returned: np.ndarray, n_texts: int, least_shared: float
) -> Columns:
    is_header = returned["holders"] == _HEADING
    row_numbers = returned["chunk"] + returned["row"]
    header_idx = np.flatnonzero(is_header)[np.argsort(row_numbers[is_header])]
    posting_idx = np.flatnonzero(~is_header)[np.argsort(returned["key"][~is_header])]
    starts, lengths = runs(returned["key"][posting_idx])
    doc_freqs = np.repeat(
        np.maximum.reduceat(returned["holders"][posting_idx], starts), lengths
    )

    doc_order = np.argsort(row_numbers[posting_idx], kind="stable")
    posting_idx = posting_idx[doc_order]
    doc_freqs = doc_freqs[doc_order]
    offsets = np.append(
        np.searchsorted(row_numbers[posting_idx], row_numbers[header_idx]),
        len(posting_idx),
    )
    keys = returned["key"][posting_idx]
    counts = returned["count"][posting_idx]
    weights = counts * compute_idf(doc_freqs, n_texts)
    shared_weight = sum_segments(weights, offsets)
    n_singletons = returned["count"][header_idx] - sum_segments(counts, offsets)
    total_weight = shared_weight + n_singletons * compute_idf(1, n_texts)

    selected_idx = np.flatnonzero(shared_weight / total_weight >= least_shared)
    doc_slices = [slice(offsets[i], offsets[i + 1]) for i in selected_idx]
    return {
        "doc_id": returned["key"][header_idx[selected_idx]].view(np.int64),
        "total": total_weight[selected_idx],
        "shared": shared_weight[selected_idx],
        "keys": [keys[doc_slice].tobytes() for doc_slice in doc_slices],
        "weights": [weights[doc_slice].tobytes() for doc_slice in doc_slices],
    }
