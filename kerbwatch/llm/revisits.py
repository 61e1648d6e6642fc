"""Resolve the *not modified* revisit records of a web archive to their original content.

When a server returns 304, a crawler writes a revisit record without a payload. Its content comes
from the latest earlier full response for the same URL, provided the validators match, with the
headers updated (RFC 9111, section 4.3.4). Everything here runs in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    get,
    last,
    lit,
    lower,
    max_by,
    struct,
    trim,
    when,
    xxhash64,
)

from kerbwatch.llm.urls import canonicalise_url
from kerbwatch.scale.ordered import with_balanced_blocks
from kerbwatch.scale.sizing import lookup

# Headers that a 304 response may update. All others describe the stored payload or only the
# connection, and keep their values from the full response.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
_SORT_COLUMNS = ("date", "is_response", "handle")


def resolve_revisits(
    records: DataFrame, updatable_headers: Sequence[str] = UPDATABLE_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, the output of ``read_warc``.

    Each row has the revisit's ``record_id``, ``target_uri`` and ``date``, the canonical ``url``,
    the ``original_id`` and ``original_date`` of the latest strictly earlier full response (status
    200, non-null payload, not truncated), and an ``outcome``:

    - ``resolved``: the only outcome for which ``headers`` and ``payload`` are populated.
    - ``no_original``: there is no such response, or the revisit's URL or date is null.
    - ``validator_mismatch``: the server validated another version. Older responses are not tried.
    - ``no_shared_validator``: validators are present, but the records have no type in common.

    Date ties between responses are broken by a hash of their IDs and headers. Responses are
    deduplicated, but duplicate revisits produce duplicate rows. Null headers are treated as empty,
    and payloads may be empty or of any size. Other columns are dropped; empty input yields no rows.
    """
    events_df = _select_events(records)
    revisits_df = _join_latest_response(events_df)
    # Salt the join key with the block to avoid skew when many revisits point to one response.
    join_keys_df = lookup(revisits_df.select("handle", "block").dropna().distinct())
    content = struct("record_id", "date", "headers", "payload_digest", "payload")
    originals_df = (
        events_df.filter("is_response")
        .join(join_keys_df, "handle")
        .groupBy("handle", "block")
        .agg(max_by(content, xxhash64("payload")).alias("original"))
    )
    # The block also spreads unmatched revisits, whose null keys would all hash to one partition.
    joined_df = revisits_df.join(
        originals_df.hint("merge"), ["handle", "block"], "left"
    )
    revisit = col("revisit")
    original = col("original")
    is_resolved = col("outcome") == "resolved"
    return joined_df.withColumn(
        "outcome", _compare_validators(revisit, original)
    ).select(
        "revisit.record_id",
        "revisit.target_uri",
        "date",
        "url",
        original["record_id"].alias("original_id"),
        original["date"].alias("original_date"),
        "outcome",
        when(is_resolved, _merge_headers(revisit, original, updatable_headers)).alias(
            "headers"
        ),
        when(is_resolved, original["payload"]).alias("payload"),
    )


def _select_events(records: DataFrame) -> DataFrame:
    """Select full responses and not-modified revisits, adding a 128-bit hash key, ``handle``."""
    warc_type = lower("warc_type")
    profile = col("profile")
    status = col("status")
    is_complete = col("payload").isNotNull() & col("truncated").isNull()
    has_uri_and_date = col("target_uri").isNotNull() & col("date").isNotNull()
    is_not_modified = coalesce(profile.endswith(_NOT_MODIFIED_PROFILE), status == 304)
    is_response = (
        (warc_type == "response") & (status == 200) & is_complete & has_uri_and_date
    )
    key_cols = ("record_id", "target_uri", "date", "payload_digest", "headers")
    hash_key = struct(
        xxhash64(*key_cols).alias("high"), xxhash64(*key_cols[::-1]).alias("low")
    )
    return records.filter(
        is_response | ((warc_type == "revisit") & is_not_modified)
    ).select(
        *key_cols,
        "payload",
        canonicalise_url(col("target_uri")).alias("url"),
        (warc_type == "response").alias("is_response"),
        hash_key.alias("handle"),
    )


def _join_latest_response(events_df: DataFrame) -> DataFrame:
    """As-of join each revisit to the ``handle`` of the latest earlier response for its URL.

    Events are sorted, without payloads, into evenly sized blocks, so one URL may span many blocks.
    Each revisit matches within its block first, falling back to the last response in prior blocks.
    """
    is_response = col("is_response")
    revisit_struct = struct("record_id", "target_uri", "headers", "payload_digest")
    metadata_df = events_df.select(
        "url", *_SORT_COLUMNS, when(~is_response, revisit_struct).alias("revisit")
    )
    blocks_df = with_balanced_blocks(metadata_df, ["url"], _SORT_COLUMNS)

    response = when(is_response, struct("url", "date", "handle"))
    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_df = (
        blocks_df.groupBy("block")
        .agg(F.max(response).alias("last"))
        .select("block", F.max("last").over(preceding_blocks).alias("inherited"))
    )
    url_window = Window.partitionBy("block", "url").orderBy(*_SORT_COLUMNS)
    preceding_rows = url_window.rowsBetween(Window.unboundedPreceding, -1)
    latest_response_key = coalesce(
        last(when(is_response, col("handle")), ignorenulls=True).over(preceding_rows),
        when(col("inherited.url") == col("url"), col("inherited.handle")),
    )
    return (
        blocks_df.join(lookup(carryover_df), "block")
        .withColumn("handle", latest_response_key)
        .filter(~is_response)
        .select("block", "url", "date", "revisit", "handle")
    )


def _get_header(record: Column, name: str) -> Column:
    matches = F.filter(record["headers"], lambda header: lower(header["name"]) == name)
    return trim(get(matches, 0)["value"])


def _compare_validators(revisit: Column, original: Column) -> Column:
    """Return the outcome based on the first validator type present in both records."""
    etag = _get_header(revisit, "etag")
    stored_etag = _get_header(original, "etag")
    modified, stored_modified = (
        _get_header(record, "last-modified") for record in (revisit, original)
    )
    # A weak ETag matches a weak or strong stored ETag; a strong ETag requires an exact match.
    etag_matches = (etag == stored_etag) | (etag == concat(lit("W/"), stored_etag))
    no_validators = when(
        coalesce(etag, stored_etag, modified, stored_modified).isNull(), True
    )
    digest_matches = when(revisit["payload_digest"] == original["payload_digest"], True)
    is_match = coalesce(
        etag_matches, modified == stored_modified, digest_matches, no_validators
    )
    return (
        when(original.isNull(), "no_original")
        .when(is_match, "resolved")
        .when(~is_match, "validator_mismatch")
        .otherwise("no_shared_validator")
    )


def _merge_headers(
    revisit: Column, original: Column, updatable_headers: Sequence[str]
) -> Column:
    updatable_names = [name.lower() for name in updatable_headers]
    new_headers, stored_headers = (
        coalesce(record["headers"], array()) for record in (revisit, original)
    )

    def is_updatable(header: Column) -> Column:
        return lower(header["name"]).isin(updatable_names)

    def is_replaced(header: Column) -> Column:
        has_new_value = exists(
            new_headers, lambda new: lower(new["name"]) == lower(header["name"])
        )
        return coalesce(is_updatable(header) & has_new_value, lit(False))

    return concat(
        F.filter(stored_headers, lambda old: ~is_replaced(old)),
        F.filter(new_headers, is_updatable),
    )
