"""DuckDB statements that state what the text and message parsers return.

They restate the parsing rules in SQL, independently of the Spark
expressions, and run over views named after the stored tables.
"""

from __future__ import annotations

# Characters at or below U+0020, removed by trimming.
_CTL = r"[\x00-\x20]"


def sql_trim(x: str) -> str:
    """SQL trimming characters at or below U+0020 from both ends of ``x``."""
    return f"regexp_replace({x}, '^{_CTL}+|{_CTL}+$', '', 'g')"


def sql_int32(x: str) -> str:
    """SQL for ``x`` as INTEGER when it is a spaceless signed 32-bit decimal integer, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') "
        f"AND TRY_CAST({x} AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST({x} AS INTEGER) END)"
    )


def sql_decimal(x: str) -> str:
    """SQL for ``x`` as DOUBLE when it is a decimal number, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') "
        f"THEN CAST({x} AS DOUBLE) END)"
    )


def sql_split(x: str, sep: str) -> str:
    """SQL splitting ``x`` on the one-character ``sep``, trailing empty fields dropped."""
    pattern = "\\^" if sep == "^" else f"[{sep}]"
    return f"string_split(regexp_replace({x}, '{pattern}+$', ''), '{sep}')"


_CATALOG = f"""
SELECT file_name, line_no, line, len(f) AS n, {sql_int32('f[1]')} AS productId,
       {sql_trim('f[2]')} AS name, {sql_trim('f[8]')} AS imageUrl, {sql_trim('f[4]')} AS categories
FROM (SELECT *, {sql_split('line', '^')} AS f FROM catalog_lines)
"""

_RATINGS = f"""
SELECT file_name, line_no, line, len(f) AS n, {sql_int32('f[1]')} AS userId, {sql_int32('f[2]')} AS productId,
       {sql_decimal('f[3]')} AS score, CAST({sql_int32('f[4]')} AS BIGINT) AS timestamp
FROM (SELECT *, {sql_split('line', ' ')} AS f FROM rating_drops)
"""

_ACCOUNTS = f"""
SELECT file_name, line_no, line, len(f) AS n, {sql_int32('f[1]')} AS userId, {sql_trim('f[2]')} AS username
FROM (SELECT *, {sql_split('line', ' ')} AS f FROM account_lines)
"""

_CATALOG_OK = "n >= 8 AND productId IS NOT NULL"
_RATINGS_OK = "n >= 4 AND userId IS NOT NULL AND productId IS NOT NULL AND score IS NOT NULL AND timestamp IS NOT NULL"
_ACCOUNTS_OK = "n >= 3 AND userId IS NOT NULL"

# Typed rows of the valid catalog lines.
LOAD_PRODUCTS_SQL = f"""
SELECT file_name, line_no, productId, name, imageUrl, categories FROM ({_CATALOG}) WHERE {_CATALOG_OK}
"""

# Typed rows of the valid rating lines.
LOAD_RATING_LINES_SQL = f"""
SELECT file_name, line_no, userId, productId, score, timestamp FROM ({_RATINGS}) WHERE {_RATINGS_OK}
"""

# User rows of the valid account lines, without passwords.
LOAD_USERS_SQL = f"""
SELECT file_name, line_no, userId, username FROM ({_ACCOUNTS}) WHERE {_ACCOUNTS_OK}
"""

# Every invalid line of the three sources.
REJECTED_SOURCE_LINES_SQL = f"""
SELECT 'catalog' AS source, file_name, line_no, line FROM ({_CATALOG}) WHERE NOT coalesce({_CATALOG_OK}, false)
UNION ALL
SELECT 'ratings', file_name, line_no, line FROM ({_RATINGS}) WHERE NOT coalesce({_RATINGS_OK}, false)
UNION ALL
SELECT 'accounts', file_name, line_no, line FROM ({_ACCOUNTS}) WHERE NOT coalesce({_ACCOUNTS_OK}, false)
"""

# Per-table counts of the load job.
INITIAL_LOAD_SQL = f"""
SELECT 'Product' AS table_name, count(*) FILTER (WHERE coalesce({_CATALOG_OK}, false)) AS rows_written,
       count(*) FILTER (WHERE NOT coalesce({_CATALOG_OK}, false)) AS lines_rejected FROM ({_CATALOG})
UNION ALL
SELECT 'Rating', count(*) FILTER (WHERE coalesce({_RATINGS_OK}, false)),
       count(*) FILTER (WHERE NOT coalesce({_RATINGS_OK}, false)) FROM ({_RATINGS})
UNION ALL
SELECT 'User', count(*) FILTER (WHERE coalesce({_ACCOUNTS_OK}, false)),
       count(*) FILTER (WHERE NOT coalesce({_ACCOUNTS_OK}, false)) FROM ({_ACCOUNTS})
"""

# Per-file report of a first incremental ingest.
INCREMENTAL_RATING_INGEST_SQL = f"""
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE coalesce({_RATINGS_OK}, false)) AS loaded,
       count(*) FILTER (WHERE NOT coalesce({_RATINGS_OK}, false)) AS rejected
FROM ({_RATINGS}) GROUP BY file_name
"""

_MESSAGES = f"""
SELECT msg_offset, msg_partition, arrived_at, value, coalesce(len(f), 0) AS n,
       {sql_int32('f[1]')} AS userId, {sql_int32('f[2]')} AS productId,
       {sql_decimal(sql_trim('f[3]'))} AS score, CAST({sql_int32('f[4]')} AS BIGINT) AS timestamp
FROM (SELECT *, {sql_split('value', '|')} AS f FROM rating_messages)
"""

_MESSAGE_OK = "n >= 4 AND userId IS NOT NULL AND productId IS NOT NULL AND score IS NOT NULL AND timestamp IS NOT NULL"

# Typed events of the valid messages.
PARSE_RATING_MESSAGES_SQL = f"""
SELECT msg_offset, userId, productId, score, timestamp, arrived_at FROM ({_MESSAGES}) WHERE {_MESSAGE_OK}
"""

# Messages that cannot be parsed.
BAD_RATING_MESSAGES_SQL = f"""
SELECT msg_offset, msg_partition, arrived_at, value FROM ({_MESSAGES}) WHERE NOT coalesce({_MESSAGE_OK}, false)
"""

# Valid events with bigint ids, as the online queries use them.
VALID_EVENTS_SQL = f"""
SELECT msg_offset, CAST(userId AS BIGINT) AS userId, CAST(productId AS BIGINT) AS productId, score, timestamp
FROM ({_MESSAGES}) WHERE {_MESSAGE_OK}
"""

_HISTORY_ENTRIES = f"""
SELECT history_key, userId, i - 1 AS position, {sql_int32(sql_trim('p[1]'))} AS productId,
       {sql_decimal(sql_trim('p[2]'))} AS score, len(p) AS n
FROM (
  SELECT history_key, {sql_int32("regexp_extract(history_key, '^userId:([+-]?[0-9]+)$', 1)")} AS userId, i,
         {sql_split('entries[i]', ':')} AS p
  FROM (SELECT history_key, entries, unnest(generate_series(1, len(entries))) AS i FROM history_lists)
)
WHERE userId IS NOT NULL
"""

# One typed row per valid cache entry, at its stored position.
PARSE_RECENT_HISTORY_SQL = f"""
SELECT userId, CAST(position AS INTEGER) AS position, productId, score
FROM ({_HISTORY_ENTRIES}) WHERE n >= 2 AND productId IS NOT NULL AND score IS NOT NULL
"""

# The valid entries under the key that a lookup by user id finds.
LOOKED_UP_HISTORY_SQL = f"""
SELECT userId, position, productId, score FROM ({_HISTORY_ENTRIES})
WHERE n >= 2 AND productId IS NOT NULL AND score IS NOT NULL AND history_key = 'userId:' || userId
"""
