r"""Read and write headerless TSV files in the format exported by database clients.

Fields are not quoted: ``\N`` represents null, and delimiter characters are backslash-escaped.
Spark's CSV reader neither decodes these escapes nor distinguishes empty strings from null, which
the failure metrics depend on, so lines are read as plain text and split here.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from flowlens.functions.parsing import (
    escape,
    to_boolean,
    to_integer,
    to_utc_time,
    unescape,
)
from flowlens.functions.times import format_utc_time
from flowlens.sources.files import safe_overwrite_writer

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"

NULL_FIELD = "\\N"

_SUPPORTED_TYPES = ("string", "bigint", "boolean", "timestamp")


@dataclass(frozen=True)
class Dialect:
    """TSV format options: the escape sequences and whether timestamps allow fractional seconds."""

    escapes: Mapping[str, str]
    fractions: bool


EXPORTS = Dialect({"t": "\t", "n": "\n"}, fractions=False)
LOSSLESS = Dialect({"t": "\t", "n": "\n", "r": "\r"}, fractions=True)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read text files into ``line_id``, ``file_name`` and ``line``, splitting on LF only."""
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return spark.read.text(folder, lineSep="\n").select(
        F.monotonically_increasing_id().alias("line_id"),
        file_name.alias("file_name"),
        F.col("value").alias("line"),
    )


def parse_lines(
    lines: DataFrame,
    schema: StructType,
    required: Collection[str] = (),
    dialect: Dialect = LOSSLESS,
) -> DataFrame:
    """Parse each ``line`` into the schema's columns by position and add a validation ``status``.

    The status is ``bad_shape`` if the field count is wrong, and ``bad_value`` if a field cannot be
    parsed as its type or a required field is null. Parsed columns are null unless it is ``ok``.
    """

    def get_raw_field(position: int) -> Column:
        return F.nullif(F.get("_fields", position), F.lit(NULL_FIELD))

    def parse_field(position: int, field: StructField) -> Column:
        type_name = _supported_type(field)
        if type_name == "string":
            return unescape(get_raw_field(position), dialect.escapes)
        if type_name == "timestamp":
            return to_utc_time(get_raw_field(position), dialect.fractions)
        return (
            to_boolean(get_raw_field(position))
            if type_name == "boolean"
            else to_integer(get_raw_field(position))
        )

    def is_valid_field(position: int, field: StructField) -> Column:
        is_parsed = F.col(field.name).isNotNull()
        return (
            is_parsed
            if field.name in required
            else is_parsed | get_raw_field(position).isNull()
        )

    status = (
        F.when(F.size("_fields") != len(schema), BAD_SHAPE)
        .when(reduce(and_, (is_valid_field(*entry) for entry in enumerate(schema))), OK)
        .otherwise(BAD_VALUE)
    )
    validated = (
        lines.withColumn(
            "_fields", F.split(F.regexp_replace("line", r"\r\z", ""), "\t")
        )
        .withColumns(
            {
                field.name: parse_field(position, field)
                for position, field in enumerate(schema)
            }
        )
        .withColumn("status", status)
    )
    value_columns = [
        F.when(F.col("status") == OK, F.col(name)).alias(name) for name in schema.names
    ]
    return validated.select(*lines.columns, "status", *value_columns)


def read_tsv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a folder of TSV files; see ``parse_lines`` for the output columns."""
    return parse_lines(read_lines(spark, folder), schema)


def write_tsv(rows: DataFrame, folder: str) -> None:
    """Write rows as TSV, overwriting previous output. All values round-trip losslessly."""

    def serialize_field(field: StructField) -> Column:
        type_name = _supported_type(field)
        if type_name == "string":
            return escape(field.name, LOSSLESS.escapes)
        if type_name == "timestamp":
            return format_utc_time(field.name)
        return F.col(field.name).cast("string")

    fields = [
        F.coalesce(serialize_field(field), F.lit(NULL_FIELD)) for field in rows.schema
    ]
    safe_overwrite_writer(rows.select(F.concat_ws("\t", *fields)), folder).text(folder)


def _supported_type(field: StructField) -> str:
    type_name = field.dataType.simpleString()
    if type_name not in _SUPPORTED_TYPES:
        raise TypeError(
            f"column {field.name} has type {type_name}, which has no tab-separated form"
        )
    return type_name
