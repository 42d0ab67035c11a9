"""Strict casts that behave the same whether or not the session is in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, raise_error, when

_INTEGER_TYPES = {
    "TINYINT",
    "BYTE",
    "SMALLINT",
    "SHORT",
    "INT",
    "INTEGER",
    "BIGINT",
    "LONG",
}
_INTEGER_TEXT = r"\A\s*[+-]?[0-9]+\s*\z"


def text_or_null(text: Column, cast_type: str) -> Column:
    """Cast a string to `cast_type`, returning null if it is invalid.

    Integers may be surrounded by whitespace, but not by other control characters.
    """
    result = text.try_cast(cast_type)
    if cast_type.upper() in _INTEGER_TYPES:
        return when(text.rlike(_INTEGER_TEXT), result)
    return result


def cast_or_fail(value: Column, cast_type: str) -> Column:
    """Cast a column to `cast_type`, failing the job if a non-null value cannot be cast."""
    result = value.try_cast(cast_type)
    message = concat(
        lit("bad_cast of '"), value.cast("string"), lit(f"' to {cast_type}")
    )
    return when(value.isNotNull() & result.isNull(), raise_error(message)).otherwise(
        result
    )
