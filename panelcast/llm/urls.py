"""Canonicalize URLs so that web archive captures of the same resource share a key."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    btrim,
    concat,
    concat_ws,
    greatest,
    left,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    substr,
    substring_index,
    transform,
    upper,
    url_decode,
    when,
)

from panelcast.llm.corpus import let

# Captures the scheme, authority, path and query. Based on RFC 3986, appendix B.
_URL_PARTS_PATTERN = r"(?s)^(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER = r"(?i)^(utm_\w+|gclid|fbclid)(=|$)"
# Percent-encoded unreserved characters (letters, digits and -._~), which are equivalent to their decoded forms.
_UNRESERVED_ESCAPE = "^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def _normalize_percent_encoding(url: Column) -> Column:
    def normalize_escape(part: Column) -> Column:
        escape = upper(left(part, lit(3)))
        normalized = when(
            escape.rlike(_UNRESERVED_ESCAPE), url_decode(escape)
        ).otherwise(escape)
        return when(
            part.rlike(r"^%\p{XDigit}{2}"), concat(normalized, substr(part, lit(4)))
        ).otherwise(part)

    return when(
        url.contains("%"),
        concat_ws("", transform(split(url, "(?=%)"), normalize_escape)),
    ).otherwise(url)


def _resolve_path(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    segments = array_remove(array_remove(split(path, "/"), ""), ".")
    return concat_ws(
        "/", aggregate(segments, array().cast("array<string>"), apply_segment)
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if the URL is null or blank.

    Following web archive conventions, this ignores http vs. https, user info, host case, a leading ``www.``, the
    scheme's default port, empty and dot segments, unnecessary percent-encoding, query parameter order, tracking
    parameters and the fragment. The path and query remain case-sensitive.
    """

    def canonicalize(url: Column) -> Column:
        scheme, authority, path, query = (
            regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3, 4)
        )
        origin = lower(concat(scheme, lit("://"), substring_index(authority, "@", -1)))
        site = regexp_replace(
            origin, r"^(?:http://(.*?)(?::80)?|https://(.*?)(?::443)?)$", "$1$2"
        )
        params = F.filter(
            split(query, "&"),
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
        )
        normalized_query = nullif(concat_ws("&", sort_array(params)), lit(""))
        resource = concat(
            regexp_replace(site, r"^www\.", ""), lit("/"), _resolve_path(path)
        )
        return when(url != "", concat_ws("?", resource, normalized_query))

    return let(_normalize_percent_encoding(btrim(url, lit("<> \t"))), canonicalize)
