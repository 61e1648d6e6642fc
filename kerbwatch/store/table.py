"""A versioned Parquet table with atomic commits.

Overwriting Parquet in place exposes partial writes to readers and loses data if the job fails.
Instead, every write goes to a new directory and is committed by adding a small, numbered manifest
that lists the directories making up the table::

    <table>/data/<write>/part=<number>/*.parquet
    <table>/versions/<thousands>/0000000007.json

Writes are incremental, and readers get snapshot isolation. Concurrency control is optimistic: if
two jobs modify the same version, the second commit fails with a ``FileExistsError``.
"""

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from kerbwatch.sources.folders import HadoopFolder
from kerbwatch.store.janitor import StalePathCleaner

MAX_FOLDERS_PER_PARTITION = 24
QUIET_VERSIONS = 180

_SMALL_PARTITION_COUNT = 4


@dataclass(frozen=True)
class Layout:
    """The storage layout of a table.

    Attributes:
        name: the table's directory name.
        schema: the DDL schema. If omitted, the table is read-only and uses the stored schema.
        partition: builds the integer partition expression.
        spanning: builds a pushdown predicate for the rows in a range of partitions.
        fold: merges rows with the same key on read, so that appends act as upserts.
    """

    name: str
    schema: str | None = None
    partition: Callable[[], Column] | None = None
    spanning: Callable[[int, int], Column] | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None


class Segment(NamedTuple):
    """Part of a partition: a data directory, or its external history rows if ``path`` is None."""

    path: str | None
    version: int
    merges: int | None = None


SegmentsByPartition = dict[int, list[Segment]]


class VersionedTable:
    """A snapshot of a table's latest version when opened, plus this instance's own writes.

    ``marks`` holds job progress metadata, which is committed atomically with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: Layout,
        cleaner: StalePathCleaner | None = None,
    ) -> None:
        self.spark = spark
        self.layout = layout
        self._janitor = cleaner
        self._folder = HadoopFolder(spark, f"{root}/{layout.name}")
        latest_version = self._newest_version()
        manifest = (
            json.loads(self._folder.read_text(_get_version_path(latest_version)))
            if latest_version
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.marks: dict = manifest.get("marks", {})
        self._schema = layout.schema or manifest.get("schema")
        self._segments: SegmentsByPartition = {
            int(part): [Segment(*segment) for segment in segments]
            for part, segments in manifest.get("segments", {}).items()
        }

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self.version > 0

    @property
    def partitions(self) -> set[int]:
        """The non-empty partitions."""
        return set(self._segments)

    def written_since(self, version: int) -> set[int]:
        """Return the partitions containing rows written after ``version``."""
        return {
            part
            for part, segments in self._segments.items()
            if segments[-1].version > version
        }

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values of ``rows``."""
        return {part for (part,) in rows.select(self._partition()).distinct().collect()}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table or only ``partitions``; pruned directories are never listed."""
        selected = (
            self.partitions
            if partitions is None
            else self.partitions.intersection(partitions)
        )
        return self._rows({part: self._segments[part] for part in sorted(selected)})

    def adopt(self, history_path: str) -> None:
        """Initialize from a plain Parquet table, referencing its files without copying them."""
        parts = self.partitions_of(
            self.spark.read.schema(self._schema).parquet(history_path)
        )
        self._commit(
            {part: [Segment(None, 1)] for part in parts}, {"history": history_path}
        )

    def overwrite(self, rows: DataFrame, *, cluster: bool = True, **marks) -> None:
        """Overwrite the whole table with ``rows``.

        Disable ``cluster`` to avoid a shuffle when the rows are already clustered by partition.
        """
        self._commit(self._write(rows, cluster), marks)

    def replace(self, partitions: Collection[int], rows: DataFrame, **marks) -> None:
        """Overwrite ``partitions`` with the matching ``rows``; other partitions are unchanged."""
        filtered_df = rows.filter(self._partition().isin(sorted(partitions)))
        cluster = len(partitions) > _SMALL_PARTITION_COUNT
        written = self._write(filtered_df, cluster) if partitions else {}
        unchanged = {
            part: segments
            for part, segments in self._segments.items()
            if part not in partitions
        }
        self._commit(unchanged | written, marks)

    def append(self, rows: DataFrame, *, cluster: bool = True, **marks) -> DataFrame:
        """Append ``rows`` and return them as written. For ``cluster``, see :meth:`overwrite`.

        Uses tiered compaction: appended segments are compacted once enough accumulate, as are the
        compacted segments in turn. This keeps write amplification low as a partition grows.
        """
        written = self._write(rows, cluster)
        segments_by_part = dict(self._segments)
        for part, (new_segment,) in written.items():
            segments_by_part[part] = [
                *segments_by_part.get(part, []),
                new_segment._replace(merges=0),
            ]
        to_compact = {
            part: eligible
            for part, segments in segments_by_part.items()
            if (eligible := self._due_to_merge(segments))
        }
        for part, (compacted,) in (
            self._write(self._rows(to_compact)) if to_compact else {}
        ).items():
            remaining = [
                segment
                for segment in segments_by_part[part]
                if segment not in to_compact[part]
            ]
            tier = 1 + max(segment.merges or 0 for segment in to_compact[part])
            segments_by_part[part] = [*remaining, compacted._replace(merges=tier)]
        self._commit(segments_by_part, marks)
        return self._scan(written)

    def obsolete_paths(self) -> list[str]:
        """List older manifests and data unused by this version, including in-progress writes."""
        live_paths = self._live_paths()
        versions = map(_parse_version, self._folder.names("versions/*/*.json"))
        obsolete = [
            _get_version_path(version) for version in versions if version < self.version
        ]
        for write_id in self._folder.names("data/*"):
            part_paths = {
                f"data/{write_id}/{part}"
                for part in self._folder.names(f"data/{write_id}/part=*")
            }
            obsolete += (
                sorted(part_paths - live_paths)
                if part_paths & live_paths
                else [f"data/{write_id}"]
            )
        return [f"{self._folder.path}/{path}" for path in obsolete]

    def _newest_version(self) -> int:
        for version_dir in reversed(self._folder.names("versions/*")):
            if name := self._folder.last_name(f"versions/{version_dir}/*.json"):
                return _parse_version(name)
        return 0

    def _partition(self) -> Column:
        return self.layout.partition() if self.layout.partition else lit(0)

    def _live_paths(self) -> set[str]:
        paths = {
            segment.path for segments in self._segments.values() for segment in segments
        } - {None}
        return (
            paths
            | {path.rpartition("/")[0] for path in paths}
            | {_get_version_path(self.version)}
        )

    def _due_to_merge(self, segments: list[Segment]) -> list[Segment]:
        """Select segments to compact: an overfull tier, or a whole idle merge-on-read partition."""
        is_idle = self.version + 1 - segments[-1].version >= QUIET_VERSIONS
        if self.layout.fold and is_idle and len(segments) > 1:
            return segments
        for tier in sorted({segment.merges for segment in segments} - {None}):
            tier_segments = [segment for segment in segments if segment.merges == tier]
            if len(tier_segments) > MAX_FOLDERS_PER_PARTITION:
                return tier_segments
        return []

    def _rows(self, segments_by_part: SegmentsByPartition) -> DataFrame:
        to_merge = {
            part: segments
            for part, segments in segments_by_part.items()
            if self.layout.fold and segments[1:]
        }
        df = self._scan(
            {
                part: segments
                for part, segments in segments_by_part.items()
                if part not in to_merge
            }
        )
        return (
            df.unionByName(self.layout.fold(self._scan(to_merge))) if to_merge else df
        )

    def _scan(self, segments_by_part: SegmentsByPartition) -> DataFrame:
        reader = self.spark.read.schema(self._schema)
        scans = []
        if paths := [
            segment.path
            for segments in segments_by_part.values()
            for segment in segments
            if segment.path
        ]:
            scans.append(
                reader.parquet(*(f"{self._folder.path}/{path}" for path in paths))
            )
        if history_parts := [
            part
            for part, segments in segments_by_part.items()
            if segments[0].path is None
        ]:
            history_df = reader.parquet(self.marks["history"]).filter(
                self._partition().isin(history_parts)
            )
            if self.layout.spanning:
                history_df = history_df.filter(
                    self.layout.spanning(min(history_parts), max(history_parts))
                )
            scans.append(history_df.select(*StructType.fromDDL(self._schema).names))
        if not scans:
            return self.spark.createDataFrame([], self._schema).limit(0)
        return reduce(DataFrame.union, scans)

    def _write(self, rows: DataFrame, cluster: bool = True) -> SegmentsByPartition:
        schema = StructType.fromDDL(self.layout.schema)
        write_dir = f"data/{uuid.uuid4().hex}"
        rows = rows.to(schema).withColumn("part", self._partition())
        if cluster:
            # Rebalancing merges small partitions and splits large ones, for evenly sized files.
            rows = rows.hint("rebalance", *(["part"] if self.layout.partition else []))
        rows.write.partitionBy("part").parquet(f"{self._folder.path}/{write_dir}")
        paths = [
            f"{write_dir}/{name}" for name in self._folder.names(f"{write_dir}/part=*")
        ]
        if self._janitor:
            self._janitor.note(self._folder, *paths, write_dir)
        return {
            int(path.rpartition("=")[2]): [Segment(path, self.version + 1)]
            for path in paths
        }

    def _commit(self, segments_by_part: SegmentsByPartition, marks: dict) -> None:
        marks = self.marks | marks
        if self.exists and (segments_by_part, marks) == (self._segments, self.marks):
            return
        version = self.version + 1
        # Check the latest version: a conflicting manifest may already have been cleaned up.
        if self._newest_version() >= version:
            raise FileExistsError(f"{self._folder.path} was changed by another job")
        manifest = {
            "version": version,
            "schema": self._schema,
            "marks": marks,
            "segments": segments_by_part,
        }
        self._folder.create_text(_get_version_path(version), json.dumps(manifest))
        self.version, self.marks, self._segments = version, marks, segments_by_part
        if self._janitor:
            self._janitor.note(self._folder, _get_version_path(version))
            self._janitor.tidy(self._folder, self._live_paths())


def _get_version_path(version: int) -> str:
    return f"versions/{version // 1000:07d}/{version:010d}.json"


def _parse_version(file_name: str) -> int:
    return int(file_name.removesuffix(".json"))
