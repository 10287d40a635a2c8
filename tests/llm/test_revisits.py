"""Tests for revisit resolution against a brute-force reference, using synthetic WARC records."""

from datetime import datetime
from random import Random
from typing import NamedTuple

from flowlens.llm.revisits import resolve_revisits
from tests.llm.support import add_conflicting_columns
from tests.support import at, create_df

SCHEMA = """record_id string, warc_type string, profile string, target_uri string,
    warc_date timestamp, truncated string, payload_digest string, http_head string,
    payload binary"""


class Record(NamedTuple):
    record_id: str | None
    warc_type: str | None = None
    profile: str | None = None
    target_uri: str | None = None
    warc_date: datetime | None = None
    truncated: str | None = None
    payload_digest: str | None = None
    http_head: str | None = None
    payload: bytes | None = None


def response(name, minute, *fields, page="a", status=200, **changes):
    http_head = "\r\n".join([f"HTTP/1.1 {status} Text", *fields])
    record = Record(
        name, "response", None, f"http://x.example/{page}", at(minutes=minute)
    )
    return record._replace(
        **{"http_head": http_head, "payload": name.encode(), **changes}
    )


def revisit(name, minute, *fields, page="a", **changes):
    defaults = {
        "warc_type": "revisit",
        "profile": "revisit/server-not-modified",
        "payload": None,
    }
    return response(
        name, minute, *fields, page=page, status=304, **(defaults | changes)
    )


def resolve_records(spark, *records):
    df_with_conflicts = add_conflicting_columns(
        create_df(spark, SCHEMA, records), ["response", "salt", "canonical_url"]
    )
    return sorted(
        resolve_revisits(df_with_conflicts).collect(),
        key=lambda row: row.record_id or "",
    )


def test_revisits_resolve_to_latest_prior_full_response(spark):
    rng = Random(0)
    records = [response("hot", -1, page="hot")]
    for i in range(1_500):
        make_record = rng.choice([response, revisit, revisit])
        minute = rng.randrange(-300, 3_000, 7)
        records.append(make_record(f"{i:04d}", minute, page=str(rng.randrange(12))))
        records.append(revisit(f"hot {i:04d}", minute, page="hot"))

    def resolve_brute_force(revisit_record):
        same_uri_responses = (
            r
            for r in records
            if r.payload and r.target_uri == revisit_record.target_uri
        )
        candidates = [
            (r.warc_date, r.record_id)
            for r in same_uri_responses
            if r.warc_date < revisit_record.warc_date
        ]
        response_id = max(candidates, default=(None, None))[1]
        return (
            revisit_record.record_id,
            response_id,
            response_id and response_id.encode(),
        )

    actual = [
        (row.record_id, row.refers_to, row.payload)
        for row in resolve_records(spark, *records)
    ]
    assert actual == sorted(
        resolve_brute_force(record) for record in records if not record.payload
    )


def test_validators_determine_resolution_status(spark):
    monday = "Last-Modified: Monday"
    tuesday = "Last-Modified: Tuesday"
    cases = [
        (['ETag: "1"', monday], ['etag:"1"', tuesday], "resolved"),
        (['ETag: "1"', monday], ['ETag: "2"', monday], "validator_mismatch"),
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch"),
        ([monday], ['ETag: "1"', monday], "resolved"),
        ([monday], [tuesday], "validator_mismatch"),
        (['ETag: "1"'], [], "unvalidated"),
    ]
    records = []
    for page, (stored_headers, revisit_headers, _) in enumerate(cases):
        records.append(response("full", 0, *stored_headers, page=page))
        records.append(revisit(str(page), 1, *revisit_headers, page=page))
    records += [response("full", 0, payload_digest="sha1:A")]
    records += [
        revisit("8", 1, payload_digest="SHA1:a"),
        revisit("9", 1, payload_digest="sha1:B"),
    ]
    actual = resolve_records(spark, *records)
    expected = [resolution for _, _, resolution in cases] + [
        "resolved",
        "validator_mismatch",
    ]
    assert [row.resolution for row in actual] == expected
    assert [row.payload is None for row in actual] == [
        "mismatch" in resolution for resolution in expected
    ]


def test_only_permitted_headers_are_updated(spark):
    stored_headers = [
        "Content-Length: 4",
        "Vary: a",
        "vary: b",
        "Server: one:\r\n two",
        "X-Hop: kept",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "VARY: c",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Age: 1",
    ]
    (row,) = resolve_records(
        spark,
        response("full", 0, *stored_headers),
        revisit("again", 1, *revisit_headers),
    )
    assert [": ".join(header) for header in row.http_headers] == [
        "Content-Length: 4",
        "Server: one: two",
        "X-Hop: kept",
        "VARY: c",
        "Age: 1",
    ]


def test_handles_edge_case_records(spark):
    large_response = response("large", 0, payload=bytes(3_000_000))
    ineligible_responses = [
        response("error", 1, status=500),
        response("cut", 2, truncated="length"),
    ]
    ineligible_responses += [
        response("no body", 3, payload=None),
        response("no head", 4, http_head=None),
    ]
    noncanonical_revisit = revisit(
        "1", 9, target_uri="<HTTP://X.example:80/a?utm_source=z#top>"
    )
    actual = resolve_records(
        spark,
        *[
            large_response,
            large_response,
            *ineligible_responses,
            response("same time", 9),
            Record(None),
        ],
        *[
            noncanonical_revisit,
            noncanonical_revisit,
            revisit("2", 9, target_uri=None),
            revisit("3", 9, warc_date=None),
        ],
        response("empty", 0, page="b", payload=b""),
        revisit("4", 9, page="b", http_head=None),
        revisit("another profile", 9, profile="revisit/identical-payload-digest"),
    )
    assert [(row.record_id, row.refers_to, row.payload) for row in actual] == [
        *[("1", "large", large_response.payload)] * 2,
        ("2", None, None),
        ("3", None, None),
        ("4", "empty", b""),
    ]
    assert actual[2].resolution == "no_earlier_response"
    assert resolve_records(spark) == []
