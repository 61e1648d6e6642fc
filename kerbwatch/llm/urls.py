"""Canonicalise URLs so that those identifying the same resource compare equal."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    concat,
    decode,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    substring,
    transform,
    unhex,
    upper,
    when,
)

_ORIGIN_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*"
_PATH_PATTERN = _ORIGIN_PATTERN + r"/?([^?#]*)"
_QUERY_PATTERN = r"^[^?#]*\?([^#]*)"
# Stripped from the origin: credentials, a trailing dot on the host, and an empty or default port.
_ORIGIN_STRIP_PATTERN = r"(?<=//).*@|\.(?=(:[0-9]*)?$)|:$"
_DEFAULT_PORT_PATTERN = r"^(?:(http:.*):80|(https:.*):443)$"
# Tracking parameters identify the traffic source, not the resource.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"
# Unreserved characters are equivalent to their percent-encoded form (RFC 3986, section 2.3).
_UNRESERVED_PATTERN = "[A-Za-z0-9._~-]"


def canonicalise_url(url: Column) -> Column:
    """Return the canonical URL, with a lower-case scheme and host and sorted query parameters.

    Credentials, a default port, tracking parameters and the fragment are dropped, and an empty
    path becomes ``/``. Percent-encoded unreserved characters are decoded, other escapes are
    upper-cased, and ``.`` and ``..`` are resolved. Paths keep their case and trailing slash, since
    servers treat both as significant. Values that are not absolute URLs are only trimmed, and
    nulls are preserved.
    """
    url = btrim(url, lit(" <>"))
    origin = regexp_replace(
        lower(regexp_extract(url, _ORIGIN_PATTERN, 0)), _ORIGIN_STRIP_PATTERN, ""
    )
    path, query = (
        regexp_extract(url, pattern, 1) for pattern in (_PATH_PATTERN, _QUERY_PATTERN)
    )
    # These steps are slow, so apply them only to the few URLs that need them.
    path = when(
        url.rlike(r"%|/\."), _remove_dot_segments(_normalise_percent_encoding(path))
    ).otherwise(path)
    query = when(url.contains("%"), _normalise_percent_encoding(query)).otherwise(query)
    parameters = F.filter(
        split(query, "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = concat(lit("?"), array_join(sort_array(parameters), "&"))
    canonical = concat(
        regexp_replace(origin, _DEFAULT_PORT_PATTERN, "$1$2"),
        lit("/"),
        path,
        regexp_replace(query, r"^\?$", ""),
    )
    return when(url.rlike(_ORIGIN_PATTERN), canonical).otherwise(url)


def _normalise_percent_encoding(text: Column) -> Column:
    def normalise_escape(part: Column) -> Column:
        character = decode(unhex(substring(part, 2, 2)), "ISO-8859-1")
        normalised = when(character.rlike(_UNRESERVED_PATTERN), character).otherwise(
            upper(part)
        )
        return when(part.rlike(_ESCAPE_PATTERN), normalised).otherwise(part)

    return array_join(
        transform(
            split(text, f"(?={_ESCAPE_PATTERN})|(?<={_ESCAPE_PATTERN})"),
            normalise_escape,
        ),
        "",
    )


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        child = array_append(acc, segment)
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    # A path that ends in a dot segment refers to a directory, so add a trailing slash.
    segments = split(regexp_replace(path, r"(^|/)\.\.?$", "$0/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), resolve_segment), "/"
    )
