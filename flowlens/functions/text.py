"""Report text formatting. Whitespace in the templates is significant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.functions import ColumnOrName, as_column
from flowlens.functions.times import format_local_time

# On-call report templates, in order of appearance.
HEADER_TEMPLATE = "From: %s To: %s\n\nTop Customer Drops(By highest flows): \n\n"
CUSTOMER_STATS_TEMPLATE = "%s : %s : %s"
LINE_BREAK = " \n "
PARAGRAPH_END = " \n\n"
CAUSE_TEMPLATE = " %s \n %s \n\n"


def display_name(account: ColumnOrName, customer_id: ColumnOrName) -> Column:
    """Return the account name unchanged, falling back to the customer id if it is empty or null."""
    return F.coalesce(
        F.nullif(account, F.lit("")), as_column(customer_id).cast("string")
    )


def round_percent(percentage: ColumnOrName) -> Column:
    """Round to two decimals by scaling first, then rounding half to even (3.125 becomes 3.12)."""
    return F.rint(as_column(percentage) * 100) / 100


def format_percent(percentage: ColumnOrName) -> Column:
    """Format a rounded percentage without trailing zeros: ``40%``, ``12.5%``, ``3.12%``."""
    fixed_point = round_percent(percentage).cast("decimal(38,2)").cast("string")
    return F.concat(F.regexp_replace(fixed_point, r"(\.00|0)\z", ""), F.lit("%"))


def format_ratio(failed: ColumnOrName, total: ColumnOrName) -> Column:
    """Format the ratio of failed to total flows: ``400/1000``."""
    return F.concat(
        as_column(failed).cast("string"), F.lit("/"), as_column(total).cast("string")
    )


def format_customer_stats(
    name: ColumnOrName, ratio: ColumnOrName, percentage: ColumnOrName
) -> Column:
    """A customer's line in the report's summary: ``Acme : 400/1000 : 40%``."""
    return F.format_string(
        CUSTOMER_STATS_TEMPLATE, name, ratio, format_percent(percentage)
    )


def format_metric_value(count: ColumnOrName, percentage: ColumnOrName) -> Column:
    """Format a metric's flow count and percentage: ``200:20%``."""
    return F.concat(
        as_column(count).cast("string"), F.lit(":"), format_percent(percentage)
    )


def format_header(start: ColumnOrName, end: ColumnOrName, zone: ColumnOrName) -> Column:
    """Format the report header with the window's start and end in local time."""
    return F.format_string(
        HEADER_TEMPLATE, format_local_time(start, zone), format_local_time(end, zone)
    )


def format_summary(lines: Column) -> Column:
    """Join an ordered array of customer lines into a paragraph; no lines gives an empty string."""
    paragraph = F.concat(F.array_join(lines, LINE_BREAK), F.lit(PARAGRAPH_END))
    return F.when(F.size(lines) > 0, paragraph).otherwise("")


def format_section(name: ColumnOrName, causes: Column) -> Column:
    """Format a customer section from an ordered array of ``(metric, flows_count, percentage)``."""

    def format_cause(cause: Column) -> Column:
        value = format_metric_value(cause["flows_count"], cause["percentage"])
        return F.format_string(CAUSE_TEMPLATE, cause["metric"], value)

    return F.concat(
        name, F.lit(PARAGRAPH_END), F.array_join(F.transform(causes, format_cause), "")
    )


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that a string is neither null nor empty. Whitespace-only strings are non-empty."""
    return as_column(text).isNotNull() & (as_column(text) != "")
