"""Detects and redacts credentials using three regex patterns and a randomness model.

Everything is a column expression, so a scan runs in the JVM, row by row, without a shuffle. Runtime
is linear in the text length and O(n log n) in the number of matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.columns import let, array_prefix_scan, sanitize_text
from flowlens.llm.markov import ALPHABET, RandomnessModel

# Secret kinds detected by regex, in tie-break order for spans with the same start offset.
PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"
REDACTION = "[REDACTED]"

# Patterns for credential assignments, cloud access key ids and long hexadecimal strings. The
# lookahead is only an optimisation that avoids trying each keyword at every position.
_ASSIGNMENT_PATTERN = (
    r"(?i)(?=[psta])"
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_MIN_ASSIGNED_VALUE_LENGTH = 8
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
_HEX_PATTERN = r"[0-9a-f]{32,}"

_SPANS_TYPE = "array<struct<start:int,order:int,end:int,kind:string,byte_start:int>>"


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    *,
    min_length: int = 16,
    min_log_ratio: float = 10.0,
    min_log_ratio_per_character: float = 0.4,
) -> DataFrame:
    """Add a ``secrets`` column of spans detected in ``text``, ordered by start and then by kind.

    Each span has a ``kind``, zero-based ``start`` and exclusive ``end`` code point offsets, and a
    UTF-8 ``byte_start`` offset. An ``assign`` span runs from the name to the end of the value.
    Spans of the same kind never overlap; spans of different kinds may. A ``random`` span is a run
    of at least ``min_length`` characters from ``ALPHABET`` whose log-likelihood ratio under the
    model meets both thresholds.

    Null or empty text has no spans, and long text is never truncated. All rows and columns are
    preserved, including duplicate rows, but an existing ``secrets`` column is overwritten. Empty
    input produces an empty result.
    """

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_VALUE_LENGTH
        )

    def looks_random(token: Column) -> Column:
        threshold = F.greatest(
            F.lit(min_log_ratio), F.length(token) * min_log_ratio_per_character
        )
        return model.log_likelihood_ratio(token) >= threshold

    def find_all_spans(text: Column) -> Column:
        token_pattern = f"[{ALPHABET}]{{{min_length},}}={{0,2}}"
        return F.concat(
            _find_match_spans(text, "assign", _ASSIGNMENT_PATTERN, has_long_value),
            _find_match_spans(text, "access", _ACCESS_KEY_PATTERN),
            _find_match_spans(text, "hex", _HEX_PATTERN),
            _find_match_spans(text, RANDOM_KIND, token_pattern, looks_random),
        )

    def select_output_fields(span: Column) -> Column:
        return F.struct(
            [span[name].alias(name) for name in ("kind", "start", "end", "byte_start")]
        )

    sorted_spans = F.sort_array(let(sanitize_text(), find_all_spans))
    return docs.withColumn("secrets", F.transform(sorted_spans, select_output_fields))


def redact_secrets(scanned: DataFrame, replacement: str = REDACTION) -> DataFrame:
    """Redact the ``find_secrets`` spans in ``text``, merging adjacent or overlapping spans.

    Texts without spans, including null texts, and all other columns are left unchanged.
    """
    starts = F.col("secrets.byte_start")
    ends = F.transform(
        "secrets", lambda span: span["byte_start"] + span["end"] - span["start"]
    )

    def replace_spans(text_bytes: Column) -> Column:
        """Replace spans by byte offset, since each code point slice would rescan from the start."""
        gaps = F.zip_with(
            F.array_prepend(array_prefix_scan(ends, F.greatest), 0),
            F.array_append(starts, F.length(text_bytes)),
            lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        retained_gaps = F.filter(
            gaps, lambda gap, i: (i == 0) | (i == F.size("secrets")) | (gap != "")
        )
        return F.array_join(retained_gaps, replacement)

    redacted = F.when(
        F.size("secrets") > 0, let(sanitize_text().cast("binary"), replace_spans)
    )
    return scanned.withColumn("text", redacted.otherwise(F.col("text")))


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = F.isnotnull,
) -> Column:
    """Return spans for the leftmost matches that satisfy ``predicate``. Matches must be ASCII.

    Spark returns regex matches without their offsets. Splitting on the same pattern gives the gaps
    between them, and a cumulative sum of gap and match lengths gives each match's end offset.
    """

    def make_offset(num_chars: Column, num_bytes: Column) -> Column:
        return F.struct(num_chars.alias("points"), num_bytes.alias("octets"))

    def get_delta(gap: Column, match: Column) -> Column:
        return make_offset(
            F.length(gap) + F.length(match), F.octet_length(gap) + F.length(match)
        )

    def add(left: Column, right: Column) -> Column:
        return make_offset(
            left["points"] + right["points"], left["octets"] + right["octets"]
        )

    def make_span(match: Column, end: Column) -> Column:
        kind_order = (*PATTERN_KINDS, RANDOM_KIND).index(kind)
        start = end["points"] - F.length(match)
        byte_start = end["octets"] - F.length(match)
        span = F.struct(
            start, F.lit(kind_order), end["points"], F.lit(kind), byte_start
        )
        return F.when(predicate(match), span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        spans = F.zip_with(
            matches,
            array_prefix_scan(F.zip_with(gaps, matches, get_delta), add),
            make_span,
        )
        valid_spans = F.when(
            F.size(matches) > 0, F.array_compact(spans).cast(_SPANS_TYPE)
        )
        return valid_spans.otherwise(F.array().cast(_SPANS_TYPE))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
