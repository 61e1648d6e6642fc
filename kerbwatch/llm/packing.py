"""Pack documents into training sequences by best-fit decreasing (Ding et al., ICML 2024).

A document is split only if it exceeds the sequence length, which preserves context for most
documents while requiring very little padding::

    pieces = tokenize_and_split(docs, tokenizer)
    sequences = build_padded_sequences(pack(pieces, expected_pieces=docs.count()), pad_id=0)
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from kerbwatch.llm.corpus import select_id_and_text_bytes, count_partitions
from kerbwatch.llm.kernels.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from kerbwatch.llm.tasks import Columns, map_chunks, map_partitions
from kerbwatch.llm.tokens import TOKEN_ID_DTYPE, DocumentTokenizer, ids_to_bytes

SEQUENCE_LENGTH = 4096
PIECES_PER_POOL = 8192

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def tokenize_and_split(
    docs: DataFrame, tokenizer: DocumentTokenizer, seq_len: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document and split it into pieces of ``seq_len`` tokens plus a remainder.

    Each piece has ``doc_id``, its ``start`` offset, its ``length``, the document's token count
    ``doc_tokens``, and the token ``ids`` as little-endian unsigned 32-bit integers. Null or empty
    text produces one piece containing the end token. Duplicate rows and rows with a null id are
    also processed. Other columns are dropped, and empty input produces empty output.
    """

    def split_chunk(chunk: pa.RecordBatch) -> Columns:
        ids, bounds = tokenizer.encode(chunk["text"].to_pylist())
        doc_lengths = np.diff(bounds)
        num_pieces = -(-doc_lengths // seq_len)
        rows = lengths_to_segment_ids(num_pieces)
        starts = concat_ranges(0, num_pieces) * seq_len
        lengths = np.minimum(doc_lengths[rows] - starts, seq_len)
        return {
            "doc_id": chunk["doc_id"].take(rows),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[rows],
            "ids": ids_to_bytes(ids, lengths_to_offsets(lengths)),
        }

    return map_chunks(select_id_and_text_bytes(docs), split_chunk, _PIECE_SCHEMA)


def pack(
    pieces: DataFrame,
    expected_pieces: int,
    seq_len: int = SEQUENCE_LENGTH,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, replacing any existing values.

    Pieces are hash-partitioned into pools, which mixes sources and spreads out duplicate texts.
    ``expected_pieces`` sets the number of pools and can be an estimate. Spark sorts each pool by
    descending ``length``, then by hash, so the result is independent of input partitioning and a
    task only tracks the remaining capacity of its open sequences. Sequence ids are unique but not
    consecutive. A length that is null or outside 1 to ``seq_len`` raises an error.
    """
    num_pools = count_partitions(expected_pieces, pieces_per_pool)
    pieces = pieces.drop("sequence_id", "offset")
    sorted_df = (
        pieces.select(struct("*").alias("piece"), zeroifnull("length").alias("length"))
        .withColumn("hash", xxhash64(col("piece").cast("string")))
        .withColumn("pool", pmod("hash", num_pools))
        .repartition("pool")
        .sortWithinPartitions("pool", desc("length"), "hash")
    )

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        current_pool, bins = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for pool, length in zip(
                batch["pool"].to_pylist(), batch["length"].to_pylist()
            ):
                if pool != current_pool:
                    current_pool, bins = pool, BestFitIndex(seq_len)
                bin_id, offset = bins.place(length)
                sequence_ids.append(bin_id * num_pools + pool)
                offsets.append(offset)
            yield {
                "piece": batch["piece"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }

    schema = f"piece struct<{pieces.schema.toDDL()}>, sequence_id long, offset long"
    return map_partitions(sorted_df, assign_sequences, schema).select(
        "piece.*", "sequence_id", "offset"
    )


def build_padded_sequences(
    packed_df: DataFrame, pad_id: int, seq_len: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``piece_lengths`` and ``ids``.

    The ids are padded to ``seq_len`` unless the token count is already a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    num_bytes = (
        when(bit_count("used") == 1, col("used")).otherwise(seq_len)
        * TOKEN_ID_DTYPE.itemsize
    )
    padded_ids = rpad(
        token_ids,
        num_bytes.cast("int"),
        lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")),
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("used"))
        .select(
            "sequence_id",
            col("pieces.length").alias("piece_lengths"),
            padded_ids.alias("ids"),
        )
    )


class BestFitIndex:
    """Segment tree that indexes a pool's open bins (sequences) by remaining capacity.

    A node is set if any bin's remaining capacity is in its range, so finding the best fit takes
    ``O(log seq_len)`` steps regardless of the number of open bins.
    """

    def __init__(self, seq_len: int) -> None:
        self._window = seq_len
        self._leaves = 1 << seq_len.bit_length()
        self._tree = bytearray(2 * self._leaves)
        self._by_room: defaultdict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting bin and return the bin id and the piece's offset."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"a piece of {length} ids does not fit a window of {self._window}"
            )
        capacity = self._tightest(length)
        if capacity is None:
            bin_id, capacity = self._opened, self._window
            self._opened += 1
        else:
            bin_id = self._by_room[capacity].pop()
            self._refresh(capacity)
        if capacity > length:
            self._by_room[capacity - length].append(bin_id)
            self._refresh(capacity - length)
        return bin_id, self._window - capacity

    def _tightest(self, length: int) -> int | None:
        tree, node = self._tree, self._leaves + length
        while not tree[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        tree = self._tree
        node = self._leaves + capacity
        occupied = bool(self._by_room[capacity])
        while node and tree[node] != occupied:
            tree[node] = occupied
            occupied = occupied or tree[node ^ 1]
            node >>= 1
