"""Batched shuffle for datasets with roughly one record per word of a corpus.

As a Spark row, each record would cost ten times its size and about a microsecond. Instead, a task
serializes all its records for a bucket into one compressed row (a parcel), and Spark groups those.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from kerbwatch.llm.kernels.arrays import mix64, runs
from kerbwatch.llm.tasks import Columns, map_groups
from kerbwatch.session import checkpoint

PARCEL_SCHEMA = "bucket long, parcel binary"


@dataclass(frozen=True)
class BucketShuffle:
    """Hash-partitions records of dtype ``kind`` by the 64-bit key that ``address`` returns.

    With more than ``fan_out`` buckets, parcels would shrink to single records. The shuffle then
    runs in multiple stages, each narrowing the target bucket range by a factor of ``fan_out``.
    """

    kind: np.dtype
    address: Callable[[np.ndarray], np.ndarray]
    buckets: int
    fan_out: int = 4096

    def wrap(self, records: np.ndarray) -> Columns:
        """Serialize ``records`` into :data:`PARCEL_SCHEMA` rows for the first shuffle stage."""
        return self._wrap(records, self._strides()[0])

    def deliver(
        self, parcels_df: DataFrame, func: Callable[[np.ndarray], Columns], schema: str
    ) -> DataFrame:
        """Run the shuffle and apply ``func`` to each bucket's records, whose order is undefined."""
        for stride in self._strides()[1:]:
            parcels_df = self._open(
                parcels_df, partial(self._wrap, stride=stride), PARCEL_SCHEMA
            )
        return self._open(parcels_df, func, schema)

    def _strides(self) -> list[int]:
        strides = [1]
        while strides[0] * self.fan_out < self.buckets:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _wrap(self, records: np.ndarray, stride: int) -> Columns:
        """Route each record to the range of ``stride`` buckets that contains its target bucket.

        The offset within the range is chosen once per input batch.
        """
        hashes = mix64(self.address(records).astype(np.uint64))
        range_ids = (hashes % np.uint64(self.buckets)).view(np.int64) // stride
        order = np.argsort((range_ids % self.fan_out).astype(np.uint16), kind="stable")
        range_ids = range_ids[order]
        starts, lengths = runs(range_ids)
        # Transpose into byte planes so that near-constant fields compress to almost nothing.
        rows = records.take(order).view(np.uint8).reshape(-1, self.kind.itemsize)
        planes = (
            rows[start:end].T.tobytes() for start, end in zip(starts, starts + lengths)
        )
        return {
            "bucket": range_ids[starts] * stride + int(hashes.sum()) % stride,
            "parcel": list(map(zstandard.ZstdCompressor(level=1).compress, planes)),
        }

    def _open(
        self, parcels_df: DataFrame, func: Callable[[np.ndarray], Columns], schema: str
    ) -> DataFrame:
        def decode_and_apply(bucket: pa.Table) -> Columns:
            buffers = map(
                zstandard.ZstdDecompressor().decompress, bucket["parcel"].to_pylist()
            )
            rows = (
                np.frombuffer(buf, np.uint8).reshape(self.kind.itemsize, -1).T
                for buf in buffers
            )
            return func(
                np.frombuffer(b"".join(part.tobytes() for part in rows), self.kind)
            )

        return map_groups(parcels_df, "bucket", decode_and_apply, schema)


def checkpoint_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its shuffle files without waiting for garbage collection."""
    checkpointed_df = checkpoint(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df
