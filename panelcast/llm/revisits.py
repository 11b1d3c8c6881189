"""Reconstruct full responses from the "not modified" revisit records in a web archive.

When a server answers a crawler's conditional request with 304, the archive stores a revisit record with no payload.
The payload comes from the latest earlier full response for the same URL, provided that their validators match. The
revisit's headers then update that response's headers, as in an HTTP cache (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    last,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    spark_partition_id,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from panelcast.llm.corpus import let, materialize
from panelcast.llm.urls import canonical_url

# A revisit must not update connection-specific headers or headers that describe the stored payload.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

_CAPTURE_COLUMNS = ("record_id", "target_uri", "date", "payload_digest", "headers")
# Revisits sort before responses with the same timestamp, so those responses do not count as earlier.
_TIMELINE_COLUMNS = ("url", "date", "is_full", "record_id", "tag")


def _header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: lower(header["name"]) == name)["value"]


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Upsert the permitted new headers, replacing all stored headers with the same name (case-insensitive)."""
    connection_options = split(
        lower(concat_ws(",", _header_values(new_headers, "connection"))), r"\s*,\s*"
    )
    excluded_names = concat(
        lit([*HOP_BY_HOP_HEADERS, *PAYLOAD_HEADERS]), connection_options
    )

    def drop_headers(headers: Column, names: Column) -> Column:
        filtered = let(
            names,
            lambda names: F.filter(
                headers, lambda h: ~array_contains(names, lower(h["name"]))
            ),
        )
        return coalesce(filtered, array())

    def apply_updates(updates: Column) -> Column:
        return concat(
            drop_headers(
                stored_headers, transform(updates, lambda h: lower(h["name"]))
            ),
            updates,
        )

    return let(drop_headers(new_headers, excluded_names), apply_updates)


def _validation_outcome(revisit: Column, original: Column) -> Column:
    """Validate a revisit by the strongest validator both records have. A differing payload digest always fails."""

    def get_validators(capture: Column) -> list[Column]:
        etag = regexp_replace(
            get(_header_values(capture.headers, "etag"), 0), "^W/", ""
        )
        return [etag, get(_header_values(capture.headers, "last-modified"), 0)]

    digests = [lower(capture.payload_digest) for capture in (revisit, original)]
    algorithms = [substring_index(digest, ":", 1) for digest in digests]
    same_digest = when(algorithms[0] == algorithms[1], digests[0] == digests[1])
    is_match = coalesce(
        *(a == b for a, b in zip(get_validators(revisit), get_validators(original))),
        same_digest,
    )
    return (
        when(original.isNull(), "no_earlier_response")
        .when(~same_digest | ~is_match, "validator_mismatch")
        .when(is_match | coalesce(*get_validators(revisit)).isNull(), "resolved")
        .otherwise("validator_missing")
    )


def _with_latest_response(captures: DataFrame) -> DataFrame:
    """As-of join each ``revisit`` to the ``tag`` of the latest earlier full response for its ``url``.

    Captures are range-partitioned by URL and time, so a heavily skewed URL spans multiple partitions. Each revisit is
    matched within its own partition first, falling back to the last response in the preceding partitions.
    """
    revisit = when(~col("is_full"), struct(*_CAPTURE_COLUMNS)).alias("revisit")
    partitioned = captures.select(*_TIMELINE_COLUMNS, revisit).repartitionByRange(
        *_TIMELINE_COLUMNS
    )
    timeline = materialize(partitioned.withColumn("part", spark_partition_id()))
    response = when(col("is_full"), struct(*_TIMELINE_COLUMNS))

    # This global window processes only one row per partition, regardless of archive size.
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last_per_partition = timeline.groupBy("part").agg(F.max(response).alias("last"))
    carryover = broadcast(
        last_per_partition.select(
            "part", F.max("last").over(preceding_window).alias("carried")
        )
    )

    running_window = (
        Window.partitionBy("part")
        .orderBy(*_TIMELINE_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest = coalesce("within_part", "carried")
    is_match = (latest.url == col("url")) & (latest.date < col("date"))
    return (
        timeline.withColumn(
            "within_part", last(response, ignorenulls=True).over(running_window)
        )
        .where("NOT is_full")
        .join(carryover, "part")
        .select(
            "url",
            "revisit",
            when(is_match, latest.tag).alias("tag"),
            col("tag").alias("own_tag"),
        )
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, which must have the ``parse_warc`` output schema.

    Each row has the revisit's ``record_id``, ``target_uri``, ``canonical_url`` and ``date``, the ``original_id`` and
    ``original_date`` of the matched response, and an ``outcome``:

    - ``resolved``: the validators match, or the revisit has none. Only these rows have ``headers`` and ``payload``.
    - ``validator_mismatch``: the ETag (weak comparison, falling back to Last-Modified) or the payload digest differs.
    - ``validator_missing``: the revisit has validators, but none in common with the response.
    - ``no_earlier_response``: no earlier full response exists, or the revisit has no URL or no date.

    A revisit must have the profile ``server-not-modified`` or status 304. A full response has status 200, a non-null
    (possibly empty) payload, and is not truncated. It must be strictly earlier than the revisit; timestamp ties are
    broken by the greatest record id. Duplicate revisits each produce a row, other columns are ignored, and input
    without revisits produces empty output. Payloads are shuffled once and never truncated.
    """
    is_full = expr(
        "record_type = 'response' AND status = 200 AND truncated IS NULL AND payload IS NOT NULL"
    )
    is_revisit = expr(
        "record_type = 'revisit' AND (contains(profile, '/server-not-modified') OR status = 304)"
    )
    captures = materialize(
        records.where(is_full | is_revisit).select(
            *_CAPTURE_COLUMNS,
            "payload",
            (col("record_type") == "response").alias("is_full"),
            canonical_url(col("target_uri")).alias("url"),
            monotonically_increasing_id().alias("tag"),
        )
    )
    originals = captures.where("is_full").select(
        "tag", struct(*_CAPTURE_COLUMNS, "payload").alias("original")
    )
    # Unmatched revisits use their own tag as the join key. It matches no response and avoids skew on null keys.
    revisits = _with_latest_response(captures).withColumn(
        "tag", coalesce("tag", "own_tag")
    )
    revisit = col("revisit")
    original = col("original")
    is_resolved = col("outcome") == "resolved"
    return (
        revisits.join(originals, "tag", "left")
        .withColumn("outcome", _validation_outcome(revisit, original))
        .select(
            "revisit.record_id",
            "revisit.target_uri",
            col("url").alias("canonical_url"),
            "revisit.date",
            original.record_id.alias("original_id"),
            original.date.alias("original_date"),
            "outcome",
            when(is_resolved, merge_headers(original.headers, revisit.headers)).alias(
                "headers"
            ),
            when(is_resolved, original.payload).alias("payload"),
        )
    )
