"""Parsers for the three delimited text sources: catalog, ratings and accounts.

Each source arrives as ``(file_name, line_no, line)`` rows, one per text line.
A parser returns the typed rows of the valid lines; ``rejected_lines``
returns the rest unchanged, so every line lands on exactly one side.
Nothing is deduplicated: repeated lines and repeated ids all load.

Catalog lines are ``^``-separated: 0 productId, 1 name, 2 stock code,
3 categories, 4 tags, 5 brand, 6 description, 7 image URL. Rating lines are
``userId productId score timestamp`` and account lines
``userId username password``, both separated by single spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.functions.text import decimal_or_null, field, int32_or_null, java_trim, split_fields, where_computed

CATALOG_SEPARATOR = "^"
RATING_SEPARATOR = " "
ACCOUNT_SEPARATOR = " "

# Field positions of a catalog line.
CATALOG_ID, CATALOG_NAME, CATALOG_CATEGORIES, CATALOG_IMAGE_URL = 0, 1, 3, 7
CATALOG_MIN_FIELDS = 8
RATING_MIN_FIELDS = 4
ACCOUNT_MIN_FIELDS = 3


def _valid_rows(parsed: DataFrame, valid: Column) -> DataFrame:
    return where_computed(parsed.select("*", F.coalesce(valid, F.lit(False)).alias("_ok")), "_ok")


def _catalog_fields(lines: DataFrame) -> DataFrame:
    f = split_fields(F.col("line"), CATALOG_SEPARATOR)
    return lines.select(
        "file_name",
        "line_no",
        "line",
        F.size(f).alias("_n"),
        int32_or_null(field(f, CATALOG_ID)).alias("productId"),
        java_trim(field(f, CATALOG_NAME)).alias("name"),
        java_trim(field(f, CATALOG_IMAGE_URL)).alias("imageUrl"),
        java_trim(field(f, CATALOG_CATEGORIES)).alias("categories"),
    )


def _catalog_valid() -> Column:
    return (F.col("_n") >= CATALOG_MIN_FIELDS) & F.col("productId").isNotNull()


def load_products(lines: DataFrame) -> DataFrame:
    """Product rows of the valid catalog lines, keyed by file_name and line_no.

    A ``^`` inside a description shifts the later fields; fields are taken
    as split. Strings are trimmed; empty strings stay empty.
    """
    parsed = _catalog_fields(lines)
    return _valid_rows(parsed, _catalog_valid()).select(
        "file_name", "line_no", "productId", "name", "imageUrl", "categories"
    )


def _rating_fields(lines: DataFrame) -> DataFrame:
    f = split_fields(F.col("line"), RATING_SEPARATOR)
    return lines.select(
        "file_name",
        "line_no",
        "line",
        F.size(f).alias("_n"),
        int32_or_null(field(f, 0)).alias("userId"),
        int32_or_null(field(f, 1)).alias("productId"),
        decimal_or_null(field(f, 2)).alias("score"),
        int32_or_null(field(f, 3)).cast("bigint").alias("timestamp"),
    )


def _rating_valid() -> Column:
    return (
        (F.col("_n") >= RATING_MIN_FIELDS)
        & F.col("userId").isNotNull()
        & F.col("productId").isNotNull()
        & F.col("score").isNotNull()
        & F.col("timestamp").isNotNull()
    )


def load_rating_lines(lines: DataFrame) -> DataFrame:
    """Rating rows of the valid rating lines, keyed by file_name and line_no.

    Extra trailing fields are ignored; scores are not range-checked.
    """
    parsed = _rating_fields(lines)
    return _valid_rows(parsed, _rating_valid()).select(
        "file_name", "line_no", "userId", "productId", "score", "timestamp"
    )


def _account_fields(lines: DataFrame) -> DataFrame:
    f = split_fields(F.col("line"), ACCOUNT_SEPARATOR)
    return lines.select(
        "file_name",
        "line_no",
        "line",
        F.size(f).alias("_n"),
        int32_or_null(field(f, 0)).alias("userId"),
        java_trim(field(f, 1)).alias("username"),
        java_trim(field(f, 2)).alias("password"),
    )


def _account_valid() -> Column:
    return (F.col("_n") >= ACCOUNT_MIN_FIELDS) & F.col("userId").isNotNull()


def load_accounts(lines: DataFrame) -> DataFrame:
    """User rows of the valid account lines, password included, for the User table only."""
    parsed = _account_fields(lines)
    return _valid_rows(parsed, _account_valid()).select("file_name", "line_no", "userId", "username", "password")


def load_users(lines: DataFrame) -> DataFrame:
    """User rows of the valid account lines, without the password."""
    return load_accounts(lines).drop("password")


def checked_catalog(lines: DataFrame) -> DataFrame:
    """Every catalog line with its parsed product fields and a boolean ``valid``, in one pass."""
    return _catalog_fields(lines).select("*", F.coalesce(_catalog_valid(), F.lit(False)).alias("valid"))


def checked_ratings(lines: DataFrame) -> DataFrame:
    """Every rating line with its parsed rating fields and a boolean ``valid``, in one pass."""
    return _rating_fields(lines).select("*", F.coalesce(_rating_valid(), F.lit(False)).alias("valid"))


def checked_accounts(lines: DataFrame) -> DataFrame:
    """Every account line with its parsed user fields and a boolean ``valid``, in one pass."""
    return _account_fields(lines).select("*", F.coalesce(_account_valid(), F.lit(False)).alias("valid"))


def rating_line_validity(lines: DataFrame) -> DataFrame:
    """The rating lines with a boolean ``valid`` column, in one pass."""
    return _rating_fields(lines).select("file_name", "line_no", "line", _rating_valid().alias("valid"))


def rejected_catalog_lines(lines: DataFrame) -> DataFrame:
    """Catalog lines that fail parsing, unchanged."""
    return _valid_rows(_catalog_fields(lines), ~_catalog_valid()).select("file_name", "line_no", "line")


def rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """Rating lines that fail parsing, unchanged."""
    return _valid_rows(_rating_fields(lines), ~_rating_valid()).select("file_name", "line_no", "line")


def rejected_account_lines(lines: DataFrame) -> DataFrame:
    """Account lines that fail parsing, unchanged."""
    return _valid_rows(_account_fields(lines), ~_account_valid()).select("file_name", "line_no", "line")


def rejected_lines(catalog: DataFrame, ratings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every invalid line of the three sources, tagged with its source name."""
    parts = [
        rejected_catalog_lines(catalog).select(F.lit("catalog").alias("source"), "*"),
        rejected_rating_lines(ratings).select(F.lit("ratings").alias("source"), "*"),
        rejected_account_lines(accounts).select(F.lit("accounts").alias("source"), "*"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
