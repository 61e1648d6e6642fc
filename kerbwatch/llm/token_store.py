"""A compressed store of a corpus's token ids, sorted by ``doc_id``.

The store is a folder of Parquet files, so Spark commits it as a unit on any file system. Each row
is a *frame*: consecutive documents, their lengths, and their token ids as range-coded ``blocks``
(see :mod:`kerbwatch.llm.kernels.range_coder`). A frame has one block unless a single document
exceeds the block size. Each block can be validated and decoded independently.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64, zeroifnull

from kerbwatch.llm.corpus import select_id_and_text_bytes
from kerbwatch.llm.kernels.arrays import lengths_to_offsets
from kerbwatch.llm.kernels.range_coder import CorruptBlock, decode_block, encode_block
from kerbwatch.llm.tasks import Columns, iter_chunks, map_partitions
from kerbwatch.llm.tokens import DocumentTokenizer, ids_to_bytes
from kerbwatch.scale.sizing import lookup

BLOCK_IDS = 1 << 21

_FRAME_SCHEMA = (
    "shard int, start_in_shard long, n_ids long,"
    " doc_ids array<long>, lengths array<long>, blocks array<binary>"
)
# Frames are megabytes of already compressed data, so a row group holds only a few.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(16 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}

_Document = tuple[int | None, np.ndarray]


def write_token_store(
    docs: DataFrame, path: str, tokenizer: DocumentTokenizer, block_ids: int = BLOCK_IDS
) -> None:
    """Tokenize every document and write the token ids to ``path``, which must not exist yet.

    A null or empty text is stored as just the end-of-document token. Every row is stored: null
    ``doc_id`` values sort first, and duplicates are ordered by a hash of their text. Other columns
    are dropped, and an empty input produces an empty store.
    """
    vocab_size = tokenizer.alphabet()

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[_Document]:
        for chunk in iter_chunks(batches):
            ids, offsets = tokenizer.encode(chunk["text"].to_pylist())
            for doc_id, (start, end) in zip(
                chunk["doc_id"].to_pylist(), pairwise(offsets.tolist())
            ):
                yield doc_id, ids[start:end]

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        start_in_shard = 0
        for frame in _group_into_frames(tokenize_documents(batches), block_ids):
            doc_ids, token_arrays = zip(*frame)
            ids = np.concatenate(token_arrays)
            blocks = np.split(ids, range(block_ids, len(ids), block_ids))
            yield {
                "shard": [TaskContext.get().partitionId()],
                "start_in_shard": [start_in_shard],
                "n_ids": [len(ids)],
                "doc_ids": [doc_ids],
                "lengths": [[len(tokens) for tokens in token_arrays]],
                "blocks": [[encode_block(block, vocab_size) for block in blocks]],
            }
            start_in_shard += len(ids)

    sorted_docs = select_id_and_text_bytes(docs).orderBy("doc_id", xxhash64("text"))
    map_partitions(sorted_docs, encode_frames, _FRAME_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the store as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the store, and ``ids`` are little-endian unsigned
    32-bit integers. A corrupt block raises :class:`CorruptBlock`.
    """
    frames = spark.read.schema(_FRAME_SCHEMA).parquet(path)
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_starts = (
        frames.groupBy("shard")
        .agg(F.sum("n_ids").alias("n_ids"))
        .select(
            "shard",
            zeroifnull(F.sum("n_ids").over(preceding_shards)).alias("shard_start"),
        )
    )
    start = col("shard_start") + col("start_in_shard")
    frames_with_offsets = frames.join(lookup(shard_starts), "shard").select(
        start.alias("start"), "doc_ids", "lengths", "blocks"
    )
    return map_partitions(
        frames_with_offsets,
        _decode_frames,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _group_into_frames(
    documents: Iterable[_Document], block_ids: int
) -> Iterator[list[_Document]]:
    frame, n_tokens = [], 0
    for doc_id, ids in documents:
        if frame and n_tokens + len(ids) > block_ids:
            yield frame
            frame, n_tokens = [], 0
        frame.append((doc_id, ids))
        n_tokens += len(ids)
    if frame:
        yield frame


def _decode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for row_idx in range(len(batch)):
            (frame,) = batch.slice(row_idx, 1).to_pylist()
            ids = np.concatenate([decode_block(block) for block in frame["blocks"]])
            offsets = lengths_to_offsets(frame["lengths"])
            if offsets[-1] != len(ids):
                raise CorruptBlock(
                    "the documents' lengths do not add up to their blocks"
                )
            yield {
                "doc_id": frame["doc_ids"],
                "start": frame["start"] + offsets[:-1],
                "n_tokens": frame["lengths"],
                "ids": ids_to_bytes(ids, offsets),
            }
