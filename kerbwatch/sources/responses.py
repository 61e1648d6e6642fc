"""Read raw feed responses and decode them into entities."""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    format_string,
    lit,
    regexp_extract,
    try_to_timestamp,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbwatch.scale.sizing import lookup
from kerbwatch.sources import gtfs_realtime
from kerbwatch.sources.gtfs_realtime import CORRUPT_ERROR
from kerbwatch.sources.schemas import TRIP_UPDATE_TYPE, VEHICLE_TYPE

cloudpickle.register_pickle_by_value(gtfs_realtime)

TRIP_FEED = "trip_updates"
VEHICLE_FEED = "vehicles"

DECODED_SCHEMA = f"""
    snapshot_id bigint, feed string, collected_at timestamp, landed_at timestamp,
    error string, payload binary, entity_pos int, trip_update {TRIP_UPDATE_TYPE}, vehicle {VEHICLE_TYPE}"""

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_NAME_PATTERN = rf"/(({TRIP_FEED}|{VEHICLE_FEED})-([0-9]{{8}}T[0-9]{{6}}(?:\.[0-9]{{1,6}})?Z)[^/]*)\z"
_OUTCOME_PATTERN = r"(?:\.http([0-9]{3})|\.(timeout))?(?:\.(nobody|empty))?\.pb\z"


def read_snapshots(
    spark: SparkSession,
    folder: str,
    streaming: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read polled responses, stored one per file, into the ``feed_snapshots`` schema.

    Files are named ``<feed>-<poll time><anything>.pb``, for example
    ``vehicles-20260401T180001.25Z-north.pb``, and are found recursively. Other files are ignored.
    ``snapshot_id`` is a hash of the file name, so the same name in two folders is a duplicate.

    The HTTP status is 200 unless the name has a suffix like ``.http503.pb`` or ``.timeout.pb``.
    After any status, ``.nobody.pb`` marks a missing body and ``.empty.pb`` an empty one. Such files
    must contain a placeholder, such as the error message, because Spark skips zero-byte files.
    """
    reader = spark.readStream if streaming else spark.read
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files_df = (
        reader.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(pathGlobFilter="*.pb", recursiveFileLookup=True)
        .load(folder)
    )
    file_name, feed, poll_time = (
        regexp_extract("path", _FILE_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    status, timeout, body_marker = (
        regexp_extract(file_name, _OUTCOME_PATTERN, group) for group in (1, 2, 3)
    )
    content = when(body_marker == "", col("content")).when(
        body_marker == "empty", lit(b"")
    )
    return files_df.select(
        xxhash64(file_name).alias("snapshot_id"),
        feed.alias("feed"),
        try_to_timestamp(poll_time, lit("yyyyMMdd'T'HHmmss[.SSSSSS]X")).alias(
            "collected_at"
        ),
        col("modificationTime").alias("landed_at"),
        when(timeout == "", coalesce(status.try_cast("int"), lit(200))).alias(
            "http_status"
        ),
        when(timeout == "", content).alias("payload"),
    ).where(col("collected_at").isNotNull())


def failure_reason() -> Column:
    """Return the fetch failure reason (``timeout``, ``status``, ``no_body``), or null on success."""
    status = col("http_status")
    return (
        when(status.isNull(), "timeout")
        .when(status.between(400, 599), "status")
        .when(col("payload").isNull(), "no_body")
    )


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate by ``snapshot_id``, shuffling only the payloads of duplicated IDs."""
    counts_df = snapshots.groupBy("snapshot_id").count()
    duplicate_ids_df = lookup(counts_df.where(col("count") > 1).select("snapshot_id"))
    deduplicated_df = snapshots.join(
        duplicate_ids_df, "snapshot_id", "left_semi"
    ).dropDuplicates(["snapshot_id"])
    return snapshots.join(duplicate_ids_df, "snapshot_id", "left_anti").unionByName(
        deduplicated_df
    )


def decode_feed(snapshots: DataFrame, fail_fast: bool = False) -> DataFrame:
    """Decode responses into one row per entity, with its index in the response as ``entity_pos``.

    A response without entities still produces one row, with a null ``entity_pos``. Its ``error``
    is ``fetch`` for a timeout, error status or missing body, ``corrupt`` if the body fails to
    parse, and null if it is valid but empty. Only corrupt rows retain their ``payload``; with
    ``fail_fast`` they fail the job instead. Fields omitted from the feed are null.
    """
    responses_df = snapshots.select(
        "snapshot_id",
        "feed",
        "collected_at",
        "landed_at",
        when(failure_reason().isNull(), col("payload")).alias("payload"),
    )
    schema = StructType.fromDDL(DECODED_SCHEMA)
    decode = partial(gtfs_realtime.decode_batches, schema=to_arrow_schema(schema))
    decoded = responses_df.mapInArrow(decode, schema)
    if not fail_fast:
        return decoded
    is_not_corrupt = ~col("error").eqNullSafe(CORRUPT_ERROR)
    error_message = format_string("response %s is corrupt", "snapshot_id")
    return decoded.where(assert_true(is_not_corrupt, error_message).isNull())


def to_feed_entities(decoded: DataFrame) -> DataFrame:
    """Convert decoded entities to the ``feed_entities`` schema.

    That table has no ``feed`` column, so messages that arrived in the wrong feed are set to null.
    """
    return decoded.where(col("entity_pos").isNotNull()).select(
        "snapshot_id",
        "collected_at",
        "landed_at",
        "entity_pos",
        when(col("feed") == TRIP_FEED, col("trip_update")).alias("trip_update"),
        when(col("feed") == VEHICLE_FEED, col("vehicle")).alias("vehicle"),
    )


def corrupt_responses(decoded: DataFrame) -> DataFrame:
    """Return unparseable responses with their raw payloads, deduplicated by ``snapshot_id``."""
    return (
        decoded.where(col("error") == CORRUPT_ERROR)
        .select("snapshot_id", "feed", "collected_at", "landed_at", "payload")
        .dropDuplicates(["snapshot_id"])
    )
