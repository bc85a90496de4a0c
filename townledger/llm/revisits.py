"""Resolve a web archive's 'not modified' revisit records to their page content.

A crawler stores no content for a '304 Not Modified' response. The content is taken from the latest
earlier full response for the same URL, provided their validators match, and merged with the
headers that the 304 may update (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    contains,
    create_map,
    exists,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    upper,
    url_decode,
    when,
    xxhash64,
)

from townledger.llm.corpus import prefilter_by_keys
from townledger.operators.joins import salted_join
from townledger.operators.ordering import with_exclusive_prefix_sum
from townledger.workspace import written

RESOLVED = "resolved"
NO_RESPONSE = "no_earlier_response"
MISMATCH = "validator_mismatch"
UNVERIFIED = "no_validator"

# Headers that a 304 may not update: hop-by-hop headers and those describing the stored payload.
FIXED_HEADERS = (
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
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

# Tracking query parameters, which do not affect the page returned.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid)(=|$)"
_DEFAULT_PORT_PATTERN = r"^(http://.*):(?:80)?$|^(https://.*):(?:443)?$"
_ORIGIN_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*"
_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"
# Percent-encoded unreserved characters: letters, digits and '-._~'.
_UNRESERVED_ESCAPE_PATTERN = "(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, preserving nulls.

    Lowercases the scheme and host, removes user info, the default port, the fragment and tracking
    parameters, normalises percent-encoding and dot segments, and sorts the remaining parameters.
    """
    stripped_url = regexp_replace(_normalise_escapes(url), r"^[\s<]+|#.*|[\s>]+$", "")
    origin = regexp_replace(
        lower(regexp_extract(stripped_url, _ORIGIN_PATTERN, 0)), "//.*@", "//"
    )
    path = regexp_extract(stripped_url, _ORIGIN_PATTERN + "/([^?]*)", 1)
    segments = aggregate(
        split(regexp_replace(path, r"(^|/)\.\.?$", "$0/"), "/"),
        array().cast("array<string>"),
        lambda acc, segment: when(segment == ".", acc)
        .when(segment == "..", F.slice(acc, 1, greatest(size(acc) - 1, lit(0))))
        .otherwise(concat(acc, array(segment))),
    )
    parameters = F.filter(
        split(regexp_extract(stripped_url, r"\?(.*)", 1), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAM_PATTERN),
    )
    base_url = concat(
        regexp_replace(origin, _DEFAULT_PORT_PATTERN, "$1$2"),
        lit("/"),
        array_join(segments, "/"),
    )
    query = regexp_replace(array_join(sort_array(parameters), "&"), "^.", "?$0")
    return when(stripped_url.rlike(_ORIGIN_PATTERN), concat(base_url, query)).otherwise(
        stripped_url
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the records read by ``warc``.

    Each row has the revisit's ``record_id``, ``url``, ``canonical_url`` and ``date``, the
    ``response_id`` and ``response_date`` of the latest full response strictly before it, and an
    ``outcome``. ``RESOLVED`` rows also have the merged ``headers`` and the ``payload``.

    A full response has status 200 and is not truncated; timestamp ties go to the larger id.
    A revisit without a URL or date gets ``NO_RESPONSE``. Null headers and payloads are treated as
    empty, duplicate rows count once, other columns are ignored, and empty input produces empty
    output.

    The records are scanned twice so that only the required payloads are shuffled, and only once.
    """
    is_full_response = expr(
        "record_type = 'response' AND status = 200 AND truncated IS NOT TRUE"
    )
    is_revisit = expr(
        "record_type = 'revisit' AND (status = 304 OR profile LIKE '%/server-not-modified')"
    )
    payload = coalesce("payload", lit(b""))
    payload_key = struct("record_id", xxhash64("url", payload).alias("digest")).alias(
        "body"
    )
    empty_headers = array().cast(records.schema["headers"].dataType)
    captures = records.where(is_full_response | is_revisit).select(
        *("record_id", "url", "date", "refers_to", "payload_digest", payload_key),
        coalesce("headers", empty_headers).alias("headers"),
        (col("record_type") == "response").cast("int").alias("is_response"),
    )
    unique_captures = written(
        captures.distinct().withColumn("canonical_url", canonical_url("url"))
    )
    validated = _with_latest_response(unique_captures).withColumn(
        "outcome", _validation_outcome()
    )
    is_resolved = col("outcome") == RESOLVED
    revisits = written(
        validated.select(
            *("record_id", "url", "canonical_url", "date", "outcome"),
            col("response.record_id").alias("response_id"),
            col("response.date").alias("response_date"),
            when(is_resolved, _merge_headers()).alias("headers"),
            # An unresolved revisit keeps its own join key, which matches no response.
            when(is_resolved, col("response.body"))
            .otherwise(col("body"))
            .alias("body"),
        )
    )
    payloads = records.where(is_full_response).select(
        payload_key, payload.alias("payload")
    )
    filtered_payloads = prefilter_by_keys(payloads, revisits.where(is_resolved), "body")
    joined = salted_join(
        revisits,
        filtered_payloads,
        ["body"],
        ["record_id", "date"],
        "left",
        one_per_key=True,
    )
    return joined.withColumn("payload", when(is_resolved, col("payload"))).drop("body")


def _normalise_escapes(url: Column | str) -> Column:
    """Decode unreserved characters and uppercase other escapes (RFC 3986, section 6.2.2)."""

    def normalise_token(token: Column) -> Column:
        case_normalised = when(token.rlike(_ESCAPE_PATTERN), upper(token)).otherwise(
            token
        )
        return when(
            token.rlike(_UNRESERVED_ESCAPE_PATTERN), url_decode(token)
        ).otherwise(case_normalised)

    tokens = transform(
        split(url, f"(?={_ESCAPE_PATTERN})|(?<={_ESCAPE_PATTERN})"), normalise_token
    )
    return coalesce(when(contains(url, lit("%")), array_join(tokens, "")), url)


def _with_latest_response(captures: DataFrame) -> DataFrame:
    """Join each revisit to the latest earlier ``response`` for its URL.

    This as-of join numbers each URL's responses with a prefix sum and adds that number to the join
    key, so a heavily skewed URL is spread over many tasks.
    """
    order_cols = ["date", "is_response", "body"]
    timeline = with_exclusive_prefix_sum(
        captures, "is_response", "earlier", order_cols, ["canonical_url"]
    )
    response = struct("record_id", "date", "payload_digest", "headers", "body")
    responses = timeline.where("is_response = 1 AND date IS NOT NULL").select(
        "canonical_url",
        (col("earlier") + 1).alias("earlier"),
        response.alias("response"),
    )
    revisits = timeline.where("is_response = 0")
    return salted_join(
        revisits, responses, ["canonical_url", "earlier"], ["body", "date"], "left"
    )


def _header_values(headers_col: str, name: str) -> Column:
    return F.filter(headers_col, lambda header: lower(header["name"]) == name)["value"]


def _validation_outcome() -> Column:
    """Determine the outcome from the revisit's strongest validator, as an HTTP cache would."""
    etag, stored_etag, last_modified, stored_last_modified = (
        get(_header_values(headers_col, name), 0)
        for name in ("etag", "last-modified")
        for headers_col in ("headers", "response.headers")
    )
    weak_stored_etag = regexp_replace(stored_etag, "^(W/)?", "W/")
    etag_matches = etag.eqNullSafe(
        when(etag.startswith("W/"), weak_stored_etag).otherwise(stored_etag)
    )
    # Null if the revisit has neither a record reference nor a digest that can be compared.
    reference_matches = least(
        col("refers_to") == col("response.record_id"),
        lower("payload_digest") == lower("response.payload_digest"),
    )
    is_match = (
        when(~reference_matches, False)
        .when(etag.isNotNull(), etag_matches)
        .when(last_modified.isNotNull(), last_modified.eqNullSafe(stored_last_modified))
        .when(
            reference_matches | (stored_etag.isNull() & stored_last_modified.isNull()),
            True,
        )
    )
    outcome_map = create_map(lit(True), lit(RESOLVED), lit(False), lit(MISMATCH))
    outcome = coalesce(try_element_at(outcome_map, is_match), lit(UNVERIFIED))
    return when(isnull("response"), NO_RESPONSE).otherwise(outcome)


def _merge_headers() -> Column:
    """Return the stored headers that are not replaced, then the revisit's permitted headers."""
    connection_options = split(
        lower(array_join(_header_values("headers", "connection"), ",")), r"[\s,]+"
    )

    def is_permitted(header: Column) -> Column:
        name = lower(header["name"])
        return ~name.isin(*FIXED_HEADERS) & ~array_contains(connection_options, name)

    def merge(updates: Column) -> Column:
        def is_replaced(old: Column) -> Column:
            return exists(updates, lambda new: lower(new["name"]) == lower(old["name"]))

        return concat(
            F.filter("response.headers", lambda old: ~is_replaced(old)), updates
        )

    return transform(array(F.filter("headers", is_permitted)), merge)[0]
