"""Column expressions for parsing HTTP response headers and applying 304 updates (RFC 9111)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.llm.columns import let

# Headers that a 304 must not update: hop-by-hop headers and those describing the stored body.
_NON_UPDATABLE_HEADERS = """
    connection keep-alive proxy-authenticate proxy-authentication-info proxy-authorization
    proxy-connection te trailer transfer-encoding upgrade
    content-encoding content-length content-md5 content-range content-type
""".split()


def parse_status_code(response_head: Column) -> Column:
    """Return the status code from the status line, or null if it cannot be parsed."""
    return F.regexp_extract(response_head, r"^\s*HTTP/[\d.]+ +(\d{3})\b", 1).try_cast(
        "int"
    )


def parse_header_fields(response_head: Column) -> Column:
    """Parse headers into an ordered array of ``name``/``value`` structs, joining folded lines."""
    unfolded = F.regexp_replace(
        F.coalesce(response_head, F.lit("")), r"\r?\n[ \t]+", " "
    )
    lines = F.regexp_extract_all(unfolded, F.lit(r"\n([^\s:]+:[^\r\n]*)"))

    def parse_field(line: Column) -> Column:
        value = F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t"))
        return F.struct(
            F.substring_index(line, ":", 1).alias("name"), value.alias("value")
        )

    return F.transform(lines, parse_field)


def get_header_value(fields: Column, name: str) -> Column:
    """Return the header's first non-empty value, or null. ``name`` must be lowercase."""
    matches = F.filter(
        fields, lambda field: (_lowercase_name(field) == name) & (field["value"] != "")
    )
    return F.get(matches, 0)["value"]


def validators_match(stored_fields: Column, new_fields: Column) -> Column:
    """Check whether a 304's validators match those of the stored response.

    Returns null if no validator header is present in both. ETag takes precedence over
    Last-Modified. A strong ETag in the 304 requires the same strong ETag, while a weak one matches
    either form.
    """
    stored_etag = get_header_value(stored_fields, "etag")
    new_etag = get_header_value(new_fields, "etag")
    etag_matches = (new_etag == stored_etag) | (
        new_etag == F.concat(F.lit("W/"), stored_etag)
    )
    date_matches = get_header_value(stored_fields, "last-modified") == get_header_value(
        new_fields, "last-modified"
    )
    return F.coalesce(etag_matches, date_matches)


def merge_header_fields(stored_fields: Column, new_fields: Column) -> Column:
    """Upsert a 304's updatable headers into the stored headers, placing the updates last."""
    connection_values = F.filter(
        new_fields, lambda field: _lowercase_name(field) == "connection"
    )["value"]
    hop_by_hop_names = F.split(
        F.lower(F.array_join(connection_values, ",")), r"\s*,\s*"
    )

    def filter_updates(excluded_names: Column) -> Column:
        return F.filter(
            new_fields,
            lambda field: ~F.array_contains(excluded_names, _lowercase_name(field)),
        )

    def merge(updates: Column) -> Column:
        def has_no_update(field: Column) -> Column:
            return ~F.exists(
                updates,
                lambda update: _lowercase_name(update) == _lowercase_name(field),
            )

        return F.concat(F.filter(stored_fields, has_no_update), updates)

    return let(
        let(F.concat(F.lit(_NON_UPDATABLE_HEADERS), hop_by_hop_names), filter_updates),
        merge,
    )


def _lowercase_name(field: Column) -> Column:
    return F.lower(field["name"])
