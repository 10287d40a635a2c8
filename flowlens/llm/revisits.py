"""Resolves the "server not modified" revisit records of a web archive (WARC) to full responses.

These records contain only the status line and headers of a 304. Their content comes from the latest
prior full response for the same URL, provided that the validators match.

Captures can be heavily skewed towards one URL, so the as-of join runs over distinct timestamps in
hourly buckets, carrying each hour's last response forward. Payloads are shuffled once, and salting
replicates heavily referenced responses across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.http_headers import (
    parse_header_fields,
    parse_status_code,
    merge_header_fields,
    validators_match,
)
from flowlens.llm.urls import canonical_url
from flowlens.operators.joins import broadcast_if_small
from flowlens.session import checkpoint

RESOLVED = "resolved"
UNVALIDATED = "unvalidated"
VALIDATOR_MISMATCH = "validator_mismatch"
NO_EARLIER_RESPONSE = "no_earlier_response"

_REVISITS_PER_TASK_KEY = 100


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit, joined to the response it refers to.

    ``records`` has the WARC fields ``record_id``, ``warc_type``, ``profile``, ``target_uri``,
    ``warc_date`` (a timestamp), ``truncated`` and ``payload_digest``, the status line and header
    lines as ``http_head``, and the ``payload``. Other columns are ignored. A full response has
    status 200 and a payload, which may be empty or of any size, and is not truncated. It must be
    strictly earlier than the revisit; timestamp ties are broken by the highest ``record_id``.

    The result has the revisit's ``record_id``, ``target_uri``, ``canonical_url`` and ``warc_date``,
    the response's id and date as ``refers_to`` and ``refers_to_date``, and a ``resolution``:

    - ``resolved``: the ETag, Last-Modified date or payload digest confirms the match;
    - ``unvalidated``: there are no comparable validators, so the match relies on the 304 alone;
    - ``validator_mismatch``: the server validated a different version from the latest archived one;
    - ``no_earlier_response``: there is no prior full response, or the URL or date is null.

    The merged ``http_headers`` and the ``payload`` are set for the first two and null otherwise.
    Duplicate revisits are preserved, while responses are deduplicated. The result is empty if there
    are no revisits.
    """
    captures = _prepare_captures(records)
    revisits = captures.filter("is_revisit").drop("is_revisit", "response", "payload")
    prior_responses = broadcast_if_small(
        checkpoint(_find_latest_prior_responses(captures))
    )
    matched = checkpoint(
        revisits.join(prior_responses, ["canonical_url", "warc_date"], "left")
    )
    joined = _join_responses(matched, captures).withColumns(
        {
            "stored": parse_header_fields(F.col("stored_head")),
            "fresh": parse_header_fields(F.col("http_head")),
        }
    )
    is_usable = F.col("resolution").isin(RESOLVED, UNVALIDATED)
    return joined.withColumn("resolution", _resolution_status()).select(
        "record_id",
        "target_uri",
        "canonical_url",
        "warc_date",
        "resolution",
        F.col("response.record_id").alias("refers_to"),
        F.col("response.warc_date").alias("refers_to_date"),
        F.when(is_usable, merge_header_fields(F.col("stored"), F.col("fresh"))).alias(
            "http_headers"
        ),
        F.when(is_usable, F.col("payload")).alias("payload"),
    )


def _prepare_captures(records: DataFrame) -> DataFrame:
    """Add ``canonical_url``, ``is_revisit`` and, for full responses, a time-ordered key."""
    warc_type = F.lower(F.trim("warc_type"))
    status = parse_status_code(F.col("http_head"))
    not_modified = F.coalesce(
        F.col("profile").contains("server-not-modified"), status == 304
    )
    is_complete = F.col("truncated").isNull() & F.col("payload").isNotNull()
    content_hash = F.xxhash64("target_uri", "http_head", "payload_digest").alias(
        "content"
    )
    key = F.struct("warc_date", "record_id", content_hash)
    return records.select(
        *(
            "record_id",
            "target_uri",
            "warc_date",
            "http_head",
            "payload_digest",
            "payload",
        ),
        canonical_url("target_uri").alias("canonical_url"),
        ((warc_type == "revisit") & not_modified).alias("is_revisit"),
        F.when((warc_type == "response") & (status == 200) & is_complete, key).alias(
            "response"
        ),
    )


def _find_latest_prior_responses(captures: DataFrame) -> DataFrame:
    """Find the latest prior ``response`` key for each distinct revisit URL and timestamp."""
    url_timestamps = checkpoint(
        captures.filter(F.col("is_revisit") | F.col("response").isNotNull())
        .groupBy("canonical_url", "warc_date")
        .agg(
            F.max("response").alias("response"),
            F.bool_or("is_revisit").alias("is_revisit"),
        )
        .withColumn("hour", F.floor(F.unix_seconds("warc_date") / 3600))
    ).dropna(subset=["canonical_url", "warc_date"])

    def latest_before(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.max("response").over(window.rowsBetween(Window.unboundedPreceding, -1))

    hour_keys = ["canonical_url", "hour"]
    hourly = url_timestamps.groupBy(*hour_keys).agg(F.max("response").alias("response"))
    carryover = hourly.select(
        *hour_keys, latest_before("hour", "canonical_url").alias("carried")
    )
    return (
        url_timestamps.withColumn("within", latest_before("warc_date", *hour_keys))
        .filter("is_revisit")
        .join(carryover, hour_keys)
        .select(
            "canonical_url",
            "warc_date",
            F.coalesce("within", "carried").alias("response"),
        )
    )


def _join_responses(revisits: DataFrame, captures: DataFrame) -> DataFrame:
    """Add each response's ``stored_head``, ``stored_digest`` and ``payload`` via a salted join."""
    matched = revisits.filter(F.col("response").isNotNull())
    num_salts = F.ceil(F.count("*") / _REVISITS_PER_TASK_KEY).alias("salts")
    salt_counts = broadcast_if_small(
        checkpoint(matched.groupBy("response").agg(num_salts))
    )
    responses = (
        captures.join(salt_counts, "response")
        .select(
            "response",
            F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
            F.col("http_head").alias("stored_head"),
            F.col("payload_digest").alias("stored_digest"),
            "payload",
        )
        .dropDuplicates(["response", "salt"])
    )
    salt = F.pmod(F.xxhash64("record_id", "warc_date"), F.col("salts"))
    salted = matched.join(salt_counts, "response").withColumn("salt", salt)
    joined = salted.join(responses, ["response", "salt"])
    return joined.unionByName(
        revisits.filter(F.col("response").isNull()), allowMissingColumns=True
    )


def _resolution_status() -> Column:
    stored_digest = F.lower("stored_digest")
    revisit_digest = F.lower("payload_digest")
    same_algorithm = F.substring_index(stored_digest, ":", 1) == F.substring_index(
        revisit_digest, ":", 1
    )
    # least() skips nulls, so this is false if any check fails and null if no check applies.
    is_valid = F.least(
        F.when(same_algorithm, stored_digest == revisit_digest),
        validators_match(F.col("stored"), F.col("fresh")),
    )
    return (
        F.when(F.col("response").isNull(), NO_EARLIER_RESPONSE)
        .when(is_valid, RESOLVED)
        .when(~is_valid, VALIDATOR_MISMATCH)
        .otherwise(UNVALIDATED)
    )
