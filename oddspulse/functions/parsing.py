"""Strict parsers for vendor JSON values. Each returns null for invalid input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's casts also accept padding, hexadecimal, "inf" and "1d", none of which is a valid vendor number format.
DECIMAL_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
NUMBER = rf"\A(?:{DECIMAL_NUMBER}|NaN|-?Infinity)\z"

# Epoch milliseconds at the start of years 1 and 10000.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS_EXCLUSIVE = 253_402_300_800_000
# Fast path: nearly all timestamps are integers of this form, which are in range and need no decimal arithmetic.
INTEGER_MILLIS = r"\A[0-9]{1,14}+\z"


def with_parsed_json(rows: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse `text` into a variant column, which is null unless the text is exactly one JSON value.

    Spark stops parsing after the first value and would accept `[1] oops`. To reject trailing content,
    wrap the text in an array followed by its hash as a sentinel, which must parse as the second element.
    """
    sentinel = F.xxhash64(text)
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    is_valid = F.try_variant_get(output_col, "$[1]", "bigint") == sentinel
    # Use two projections: in a single expression, the condition and its branch would each parse the text.
    return rows.withColumn(output_col, parsed_array).withColumn(
        output_col, F.when(is_valid, F.try_variant_get(output_col, "$[0]", "variant"))
    )


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def number(text: Column) -> Column:
    """Parse a decimal number with an optional exponent, 'NaN', 'Infinity' or '-Infinity' as a double."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def parse_epoch_millis(text: Column) -> Column:
    """Parse epoch milliseconds in years 1 to 9999 as a timestamp rounded to microseconds.

    A double loses microsecond precision for far-future dates, so it is only used to screen out
    extreme exponents. The value itself is parsed as a decimal.
    """
    magnitude = F.abs(number(text))
    epoch_micros = F.when(magnitude < 1e-4, 0).when(
        magnitude < 1e15, (text.try_cast("decimal(18,3)") * 1000).cast("long")
    )
    fast_path = F.when(
        text.rlike(INTEGER_MILLIS), F.timestamp_millis(text.try_cast("long"))
    )
    return fast_path.when(
        epoch_micros.between(
            MIN_EPOCH_MILLIS * 1000, MAX_EPOCH_MILLIS_EXCLUSIVE * 1000 - 1
        ),
        F.timestamp_micros(epoch_micros),
    )
