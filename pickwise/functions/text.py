"""Column expressions for parsing delimited text fields.

All rules are built from native Spark SQL functions so that parsing stays
inside whole-stage code generation and runs where the data lives.

The text formats follow Java conventions, which the rating sources were
written with:

* splitting drops trailing empty fields (``"a b  ".split(" ")`` gives two
  fields), while leading and inner empty fields are kept;
* trimming removes every character at or below U+0020 (space, tab and
  control characters) from both ends.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# A decimal integer: optional sign, digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Characters removed by a Java-style trim: U+0000 to U+0020.
_TRIM_CHARS = "".join(chr(code) for code in range(0x21))


def java_trim(c: Column) -> Column:
    """Strip characters at or below U+0020 from both ends of ``c``."""
    return F.btrim(c, F.lit(_TRIM_CHARS))


def split_fields(c: Column, separator: str) -> Column:
    """Split ``c`` on a literal one-character ``separator``, dropping trailing empty fields."""
    quoted = re.escape(separator)
    return F.split(F.regexp_replace(c, quoted + r"+\z", ""), quoted)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split array, null when the array is shorter."""
    return F.get(fields, index)


def int32_or_null(c: Column) -> Column:
    """``c`` as an int when it is a spaceless decimal integer in signed 32-bit range, else null."""
    as_long = F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))
    return F.when(as_long.between(INT32_MIN, INT32_MAX), as_long.cast("int"))


def decimal_or_null(c: Column) -> Column:
    """``c`` as a double when it is a decimal number, else null."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def where_computed(df: DataFrame, flag: str) -> DataFrame:
    """Rows of ``df`` whose boolean column ``flag`` is true, without ``flag``.

    A plain ``where`` on a computed column is pushed below the projection
    that computes it, with the column's expression copied into the filter;
    for parsed text that repeats the split and every regex once per field
    reference. Filtering inside a generator keeps the test above the
    projection, where code generation evaluates each subexpression once.
    """
    cols = [c for c in df.columns if c != flag]
    packed = F.array(F.struct(*[F.col(c) for c in df.columns]))
    kept = df.select(F.inline(F.filter(packed, lambda row: row[flag])))
    return kept.select(*cols)
