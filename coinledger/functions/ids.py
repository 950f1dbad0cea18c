"""Transaction ids as bytes, for rows on their way through a shuffle.

An id is text of hexadecimal digits, and bytes take half the room. Any other text keeps its own bytes; a last byte
tells which it is, so that packed ids are equal exactly when the ids are. Their order differs from that of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_AS_TEXT, _FROM_DIGITS = bytearray([0]), bytearray([1])


def packed(text: Column) -> Column:
    digits = F.unhex(text)
    is_plain = F.lower(F.hex(digits)) == text  # not so for capital letters or an odd number of digits
    return F.when(is_plain, F.concat(digits, F.lit(_FROM_DIGITS))).otherwise(F.concat(text.cast("binary"), F.lit(_AS_TEXT)))


def unpacked(data: Column) -> Column:
    size = F.octet_length(data) - 1
    rest = F.substr(data, F.lit(1), size)
    from_digits = F.substr(data, size + 1, F.lit(1)) == F.lit(_FROM_DIGITS)
    return F.when(from_digits, F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def pack(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with the ids in ``columns`` packed."""
    return rows.withColumns({c: packed(F.col(c)) for c in columns})


def unpack(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with the ids in ``columns`` as text again."""
    return rows.withColumns({c: unpacked(F.col(c)) for c in columns})


def as_text(rows: DataFrame, column: str) -> Column:
    """A column of ``rows`` as text, packed or not."""
    value = F.col(column)
    return unpacked(value) if isinstance(rows.schema[column].dataType, T.BinaryType) else value.cast("string")
