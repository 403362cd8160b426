"""DuckDB statements that state what the statistics queries return.

Each runs over views named after the stored tables and is used by the
tests as an independent check of the Spark jobs.
"""

from pickwise.sources.parsing_sql import LOAD_PRODUCTS_SQL

# Ratings per product and UTC month.
MONTHLY_HOT_PRODUCTS_SQL = """
SELECT productId, count(*) AS count,
       CAST(strftime(make_timestamp(timestamp * 1000000), '%Y%m') AS INTEGER) AS time
FROM ratings
GROUP BY ALL
"""

# Ratings per product and month of UTC+8.
MONTHLY_HOT_PRODUCTS_UTC8_SQL = """
SELECT productId, count(*) AS count,
       CAST(strftime(make_timestamp((timestamp + 28800) * 1000000), '%Y%m') AS INTEGER) AS time
FROM ratings
GROUP BY ALL
"""

# Mean of the non-null scores per product.
AVERAGE_RATINGS_SQL = """
SELECT productId, avg(score) AS avg FROM ratings GROUP BY productId
"""

# Every rating with its UTC month.
RATINGS_WITH_MONTH_SQL = """
SELECT productId, score,
       CAST(strftime(make_timestamp(timestamp * 1000000), '%Y%m') AS INTEGER) AS time
FROM ratings
"""

# Both statistics tables in long form.
STATIC_STATISTICS_SQL = f"""
SELECT 'RecentlyHotProducts' AS table_name, productId, time, count, CAST(NULL AS DOUBLE) AS avg
FROM ({MONTHLY_HOT_PRODUCTS_SQL})
UNION ALL
SELECT 'AverageRateProducts', productId, CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), avg
FROM ({AVERAGE_RATINGS_SQL})
"""

# Ratings and mean score per category and UTC month.
CATEGORY_STATISTICS_SQL = f"""
WITH labels AS (
    SELECT DISTINCT productId, category FROM (
        SELECT productId, regexp_replace(unnest(string_split(categories, '|')), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS category
        FROM ({LOAD_PRODUCTS_SQL})
    ) WHERE category != ''
)
SELECT category, CAST(strftime(make_timestamp(timestamp * 1000000), '%Y%m') AS INTEGER) AS time,
       count(*) AS count, avg(score) AS avg
FROM ratings LEFT JOIN labels USING (productId)
GROUP BY ALL
"""
