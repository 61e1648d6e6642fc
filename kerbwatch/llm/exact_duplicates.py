"""Exact deduplication using a 128-bit hash and byte-for-byte verification, without Python UDFs.

Only hashes are shuffled to find candidate groups. The texts of rows that share a hash are then
fetched and compared, so a hash collision never merges different texts. This takes a second scan,
plus a shuffle join if the candidate keys are too large to broadcast. Groups are partially
aggregated before each shuffle, and adaptive query execution (AQE) splits skewed groups in joins.

Null text is treated as an empty string, and texts are compared in full. A null ID is kept only if
its group has no non-null ID. Empty input yields empty output.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    max_by,
    md5,
    min_by,
    octet_length,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from kerbwatch.scale.sizing import lookup
from kerbwatch.session import checkpoint

KeepStrategy = Literal["smallest", "largest"]
TextFunction = Callable[[Column], Column]

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}
_DEDUP_COLUMNS = ("keep_id", "group_size", "kept")


def unchanged(text: Column) -> Column:
    """Return ``text`` without normalisation."""
    return text


def fold_ascii_case(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def md5_bytes(text: Column) -> Column:
    """Return the 16-byte MD5 digest of ``text``."""
    return unhex(md5(text))


def normalised_text(normalise: TextFunction = unchanged) -> Column:
    """Return the ``text`` column normalised for hashing and comparison."""
    return normalise(coalesce(col("text"), lit("")))


class ExactDuplicateGroups:
    """Groups of ``docs`` with identical text after ``normalise``, computed on construction.

    ``keep`` selects whether each group retains the row with the smallest or the largest ID.
    """

    def __init__(
        self,
        docs: DataFrame,
        normalise: TextFunction = unchanged,
        keep: KeepStrategy = "smallest",
        content_hash: TextFunction = md5_bytes,
    ) -> None:
        self._keep = keep
        content = normalise(coalesce(col("row.text"), lit("")))
        # Cheap join key for refetching a row. A collision only means both rows get compared.
        row_key = xxhash64("row.doc_id", "row.text")
        self._rows = docs.select(struct("*").alias("row")).withColumn("handle", row_key)
        self._hashed = checkpoint(
            self._rows.select(
                _drop_text_and_dedup_fields(),
                "handle",
                content_hash(content).alias("hash"),
            )
        )
        dup_hash_df = (
            self._hashed.groupBy("hash").count().filter(col("count") > 1).select("hash")
        )
        self._suspects = lookup(
            self._hashed.join(lookup(dup_hash_df), "hash", "left_semi")
            .select("handle")
            .distinct()
        )
        candidates_df = checkpoint(
            self._rows.join(self._suspects, "handle", "left_semi")
        )
        self._compared = candidates_df.withColumns(
            {"content": content, "hash": content_hash(content)}
        )

    def marked(self) -> DataFrame:
        """Return all rows without ``text``, adding ``keep_id``, ``group_size`` and ``kept``.

        Existing columns with those names are replaced. Identical rows each count towards the group
        size and get the same ``kept`` value.
        """
        unique_df = self._hashed.join(self._suspects, "handle", "left_anti").select(
            "row",
            col("row.doc_id").alias("keep_id"),
            lit(1).cast("long").alias("group_size"),
        )
        groups_df = self._compared.groupBy("hash", "content").agg(
            _KEEP_AGGREGATES[self._keep]("row.doc_id").alias("keep_id"),
            count("*").alias("group_size"),
        )
        # Checkpointing the groups forces a new shuffle, which lets AQE split a skewed join key.
        members_df = self._compared.select(
            _drop_text_and_dedup_fields(), "hash", "content"
        ).join(checkpoint(groups_df).hint("merge"), ["hash", "content"])
        return (
            unique_df.unionByName(members_df.select(*unique_df.columns))
            .select("row.*", "keep_id", "group_size")
            .withColumn("kept", col("doc_id").eqNullSafe(col("keep_id")))
        )

    def survivors(self) -> DataFrame:
        """Return exactly one full row per group, breaking ``doc_id`` ties by row hash."""
        doc_id = col("row.doc_id")
        row_hash = xxhash64(col("row").cast("string"))
        canonical_row = {
            "smallest": min_by("row", struct(doc_id.isNull(), doc_id, row_hash)),
            "largest": max_by("row", struct(doc_id, row_hash)),
        }[self._keep]
        deduplicated_df = self._compared.groupBy("hash", "content").agg(
            canonical_row.alias("row")
        )
        unique_df = self._rows.join(self._suspects, "handle", "left_anti")
        return unique_df.select("row.*").union(deduplicated_df.select("row.*"))


def mark_exact_duplicates(
    docs: DataFrame,
    normalise: TextFunction = unchanged,
    keep: KeepStrategy = "smallest",
) -> DataFrame:
    """Flag exact duplicates. Convenience wrapper for :meth:`ExactDuplicateGroups.marked`."""
    return ExactDuplicateGroups(docs, normalise, keep).marked()


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: TextFunction = unchanged,
    keep: KeepStrategy = "smallest",
) -> DataFrame:
    """Drop exact duplicates. Convenience wrapper for :meth:`ExactDuplicateGroups.survivors`."""
    return ExactDuplicateGroups(docs, normalise, keep).survivors()


def _drop_text_and_dedup_fields() -> Column:
    return col("row").dropFields("text", *_DEDUP_COLUMNS).alias("row")
