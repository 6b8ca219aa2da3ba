"""Reconstruct responses that a crawler omitted because the server returned "not modified".

Each revisit is matched to the latest earlier full response for the same canonical URL with an as-of
join. The join uses headers only and runs on a timeline that is range-partitioned by URL and time
into equal-sized slices. This handles skew: a URL with a third of all captures is spread over a
third of the tasks. Payloads are shuffled once, at the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    spark_partition_id,
    split,
    when,
)

from pingrid.execution import prepare_lookup_table, get_shuffle_partitions, stage
from pingrid.frames import aggregate_by
from pingrid.llm.batches import coalesce_by_row_count

RESOLVED = "resolved"

_CAPTURES_PER_TASK = 250_000

# Tracking parameters identify the traffic source, never the page itself.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|\z)"

# Hop-by-hop headers and headers that describe the stored payload (RFC 9111, 3.1 and 3.2).
_NON_UPDATABLE_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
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

_IS_FULL_RESPONSE = (
    "lower(record_type) = 'response' AND status IN (200, 203) AND truncated IS NOT TRUE"
)
_IS_NOT_MODIFIED = """lower(record_type) = 'revisit' AND endswith(profile, '/server-not-modified')
    OR lower(record_type) IN ('revisit', 'response') AND status = 304"""

# Together with the capture time, this identifies a response; only duplicates share both values.
_CAPTURE_HASH = "xxhash64(record_id, target_uri, payload_digest, headers)"
_HEADER_BYTES = (
    "aggregate(carried.headers, 0, (n, h) -> n + 48 + coalesce(length(h.value), 0))"
)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it lacks a scheme or host.

    The scheme and host are lowercased. Default ports, fragments and tracking parameters are
    removed, the remaining query parameters are sorted, and an empty path becomes ``/``.
    """
    stripped_url = regexp_replace(url, r"(?s)^[\s<]++|#.*+|[\s>]++\z", "")
    origin, path, query = (
        regexp_extract(
            stripped_url, r"(?s)^([A-Za-z][\w+.-]*+://[^/?]++)([^?]*+)\??(.*+)", group
        )
        for group in (1, 2, 3)
    )
    normalized_origin = regexp_replace(
        lower(origin), r"^(http://.*):80\z|^(https://.*):443\z", "$1$2"
    )
    params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    base_url = concat(normalized_origin, coalesce(nullif(path, lit("")), lit("/")))
    sorted_query = nullif(array_join(sort_array(params), "&"), lit(""))
    return when(origin != "", concat_ws("?", base_url, sorted_query))


def _get_header(headers_col: str, name: str) -> str:
    return f"nullif(trim(get(filter({headers_col}, h -> lower(h.name) = '{name}'), 0).value), '')"


def _validation_outcome() -> str:
    """Return SQL that validates a revisit against its original response (RFC 9111, 4.3.4)."""
    etags_match = "etag = original.etag OR etag = 'W/' || original.etag"
    same_algorithm = (
        "substring_index(digest, ':', 1) = substring_index(original.digest, ':', 1)"
    )
    return f"""CASE
        WHEN url IS NULL OR captured_at IS NULL THEN 'unplaceable'
        WHEN original IS NULL THEN 'no_earlier_response'
        WHEN {same_algorithm} AND digest != original.digest THEN 'digest_mismatch'
        WHEN {etags_match} THEN '{RESOLVED}'
        WHEN NOT ({etags_match}) THEN 'validator_mismatch'
        WHEN modified = original.modified THEN '{RESOLVED}'
        WHEN modified != original.modified THEN 'validator_mismatch'
        WHEN coalesce(etag, modified, original.etag, original.modified) IS NULL THEN '{RESOLVED}'
        ELSE 'no_shared_validator' END"""


def _merge_headers() -> str:
    """Return SQL that upserts the revisit's updatable headers into the original's headers."""
    connection_options = "lower(concat_ws(',', filter(headers, h -> lower(h.name) = 'connection').value))"
    excluded_names = f"array{_NON_UPDATABLE_HEADERS} || split(replace({connection_options}, ' '), ',')"
    is_updatable = f"h -> NOT array_contains({excluded_names}, lower(h.name))"
    updates = f"filter(coalesce(headers, array()), {is_updatable})"
    return f"""transform(array({updates}), updates ->
        filter(coalesce(original.headers, array()),
               old -> NOT exists(updates, new -> lower(new.name) = lower(old.name)))
        || updates)[0]"""


def _build_timeline(records: DataFrame, num_slices: int) -> DataFrame:
    """Range-partition full responses and revisits by URL and time, without their payloads.

    ``slice`` holds the partition ID. Revisits sort first on equal timestamps, so only strictly
    earlier responses precede them.
    """
    captures = records.filter(f"({_IS_FULL_RESPONSE}) OR ({_IS_NOT_MODIFIED})").select(
        canonical_url(col("target_uri")).alias("url"),
        "captured_at",
        expr(f"({_IS_FULL_RESPONSE}) IS TRUE AS is_full"),
        expr(f"{_CAPTURE_HASH} AS capture"),
        monotonically_increasing_id().alias("row"),
        "record_id",
        "target_uri",
        "status",
        "headers",
        expr(f"{_get_header('headers', 'etag')} AS etag"),
        expr(f"{_get_header('headers', 'last-modified')} AS modified"),
        # Ignore the digest of a 304 response, which describes its own empty payload.
        expr(
            "IF(lower(record_type) = 'response' AND status = 304, NULL, lower(payload_digest))"
        ).alias("digest"),
    )
    captures, metrics = stage(captures, count="count(*)")
    usable_df = captures.filter(
        "NOT is_full OR url IS NOT NULL AND captured_at IS NOT NULL"
    )
    partitioned_df = usable_df.repartitionByRange(
        num_slices, "url", "captured_at", "is_full", "capture", "row"
    )
    sliced_df = partitioned_df.withColumn("slice", spark_partition_id())
    return stage(
        coalesce_by_row_count(sliced_df, metrics["count"], _CAPTURES_PER_TASK)
    )[0]


def _attach_originals(timeline: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the revisits with their ``original``, and the response ``carried`` into each slice."""
    response_struct = """IF(is_full, struct(
        url, captured_at, capture, record_id, status, headers, etag, modified, digest), NULL)"""
    last_per_slice = aggregate_by(
        timeline, ["slice"], {"final": f"max({response_struct})"}
    )
    prior_slices_window = (
        "ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    carryover_df = prepare_lookup_table(
        last_per_slice.selectExpr(
            "slice", f"last(final, true) OVER ({prior_slices_window}) AS carried"
        ),
        f"400 + length(carried.url) + coalesce({_HEADER_BYTES}, 0)",
    )
    as_of_window = """PARTITION BY slice, url ORDER BY captured_at, is_full, capture
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"""
    revisits = (
        timeline.selectExpr(
            "*", f"last({response_struct}, true) OVER ({as_of_window}) AS nearby"
        )
        .filter("NOT is_full")
        .join(carryover_df, "slice")
        .selectExpr(
            "*", "coalesce(nearby, IF(carried.url = url, carried, NULL)) AS original"
        )
    )
    return revisits, carryover_df


def resolve_revisits(records: DataFrame, num_slices: int | None = None) -> DataFrame:
    """Return one row per not-modified revisit in ``records`` (``warc.parse_records`` schema).

    A 304 response also counts as a revisit. Each row has the revisit's ``record_id``,
    ``target_uri``, ``canonical_url`` and ``captured_at``, the ``original_record_id`` and
    ``original_captured_at`` of the latest strictly earlier complete response with status 200 or
    203, and an ``outcome``:

    - ``resolved``: the ETags match, or either ETag is missing and the Last-Modified dates match, or
      neither record has a validator. Only these rows have a ``status``, merged ``headers`` and the
      original's ``payload``, regardless of its size.
    - ``validator_mismatch``, ``digest_mismatch`` or ``no_shared_validator``: the revisit fails
      validation against that response. Older responses are superseded, so they are not tried.
    - ``no_earlier_response``, or ``unplaceable`` if the revisit has no usable URL or timestamp.

    Timestamp ties between responses are broken deterministically by hash. Duplicate revisits are
    preserved, duplicate responses are deduplicated, and null headers are treated as empty. Empty
    input returns an empty DataFrame. Other columns are ignored. ``num_slices`` defaults to the
    session's shuffle partition count and does not affect the result.
    """
    timeline = _build_timeline(
        records, num_slices or get_shuffle_partitions(records.sparkSession)
    )
    revisits, carryover_df = _attach_originals(timeline)

    # Salt the join to avoid skew: replicate a response once per later slice it is carried into.
    # Each slice has at most one such response, which bounds the broadcast size.
    join_keys = ["original_captured_at", "capture", "lane"]
    salts_df = carryover_df.groupBy("carried.captured_at", "carried.capture").agg(
        collect_list("slice").alias("lanes")
    )
    payloads_df = (
        records.filter(_IS_FULL_RESPONSE)
        .selectExpr("captured_at", f"{_CAPTURE_HASH} AS capture", "payload")
        .join(broadcast(salts_df), ["captured_at", "capture"], "left")
        .selectExpr(
            "captured_at AS original_captured_at",
            "capture",
            "explode(array(-1) || coalesce(lanes, array())) AS lane",
            "payload",
        )
    )
    outcomes_df = revisits.selectExpr(
        "*", f"{_validation_outcome()} AS outcome"
    ).selectExpr(
        "record_id",
        "target_uri",
        "url AS canonical_url",
        "captured_at",
        "original.record_id AS original_record_id",
        "original.captured_at AS original_captured_at",
        "outcome",
        f"IF(outcome = '{RESOLVED}', original.status, NULL) AS status",
        f"IF(outcome = '{RESOLVED}', {_merge_headers()}, NULL) AS headers",
        # Unresolved revisits get evenly distributed join keys that never match.
        f"IF(outcome = '{RESOLVED}', original.capture, row) AS capture",
        f"IF(outcome = '{RESOLVED}', IF(nearby IS NULL, slice, -1), -2) AS lane",
    )
    joined_df = outcomes_df.join(
        aggregate_by(payloads_df, join_keys, {"payload": "max(payload)"}),
        join_keys,
        "left",
    )
    return joined_df.select(*outcomes_df.drop("capture", "lane").columns, "payload")
