"""Column expressions for parsing and normalizing URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)
_SCHEME, _AUTHORITY, _PATH, _QUERY = range(1, 5)
# Query parameters that track the traffic source and do not affect page content.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w+|gclid|fbclid|msclkid)(=|$)"


def extract_host(url_col: str) -> Column:
    """Extract the lowercase host without credentials or port, or null if there is no host."""
    authority = F.regexp_extract(F.trim(url_col), _URL_PATTERN, _AUTHORITY)
    return F.nullif(F.lower(F.regexp_replace(authority, r"\.?(:\d*)?$", "")), F.lit(""))


def canonical_url(url_col: str) -> Column:
    """Normalize equivalent URLs to a canonical form.

    Lowercases the scheme and host, replaces an empty path with "/", and sorts query parameters.
    Removes angle brackets, credentials, default ports, tracking parameters and the fragment. The
    scheme and "www." are preserved because they may identify a different page. Non-URL values are
    only trimmed, and blank values become null.
    """
    trimmed = F.btrim(F.col(url_col), F.lit("<> \t\r\n"))

    def extract_part(group_index: int) -> Column:
        return F.regexp_extract(trimmed, _URL_PATTERN, group_index)

    origin = F.lower(
        F.concat(extract_part(_SCHEME), F.lit("://"), extract_part(_AUTHORITY))
    )
    origin = F.regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    path = F.regexp_replace(extract_part(_PATH), r"^$", "/")
    params = F.filter(
        F.split(extract_part(_QUERY), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.regexp_replace(F.array_join(F.sort_array(params), "&"), r"^(?=.)", "?")
    return F.when(trimmed.rlike(_URL_PATTERN), F.concat(origin, path, query)).when(
        trimmed != "", trimmed
    )
