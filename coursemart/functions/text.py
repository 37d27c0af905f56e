"""String matching and parsing expressions.

The parsers are stricter than Spark casts, which accept surrounding spaces, exponents and `NaN`.
They return null for malformed or out-of-range input and never raise errors in ANSI mode.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from coursemart.functions import ColumnOrName, as_column
from coursemart.schema import FLAG, ID, INT, SCORE

ID_PATTERN = "[1-9][0-9]{0,17}"
INTEGER_PATTERN = "-?[0-9]+"
DECIMAL_PATTERN = "-?[0-9]+([.][0-9]+)?"
LEVEL_PATTERN = " *[+-]?[0-9]{1,9} *"


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether `text` fully matches `pattern`. Unlike `$`, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Check whether `text` contains the literal `substring`, ignoring case."""
    return as_column(text).rlike(f"(?iu){re.escape(substring)}")


def _parse(text: ColumnOrName, pattern: str, data_type: DataType) -> Column:
    return F.when(full_match(text, pattern), as_column(text).try_cast(data_type))


def parse_id(text: ColumnOrName) -> Column:
    """Parse a positive id of up to 18 digits, with no sign, spaces or leading zeros."""
    return _parse(text, ID_PATTERN, ID)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a signed 32-bit integer."""
    return _parse(text, INTEGER_PATTERN, INT)


def parse_level(text: ColumnOrName) -> Column:
    """Parse a manually entered difficulty level, allowing a sign and surrounding spaces."""
    return _parse(text, LEVEL_PATTERN, INT)


def parse_score(text: ColumnOrName) -> Column:
    """Parse a decimal in [-999.99, 999.99], rounded to two places with ties away from zero."""
    return _parse(text, DECIMAL_PATTERN, SCORE)


def parse_flag(text: ColumnOrName) -> Column:
    """Parse a boolean, accepting only the exact strings `true` and `false`."""
    return _parse(text, "true|false", FLAG)
