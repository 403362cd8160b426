"""DuckDB statements that state what the factor-based queries return."""

from __future__ import annotations

from pickwise.plans.online_sql import online_base
from pickwise.sources.parsing_sql import VALID_EVENTS_SQL

_DOT = "list_dot_product(CAST({a} AS DOUBLE[]), CAST({b} AS DOUBLE[]))"


def _dot(a: str, b: str) -> str:
    return _DOT.format(a=a, b=b)


# Top 20 positive predictions per user over all products.
USER_RECOMMENDATIONS_FROM_FACTORS_SQL = f"""
SELECT userId, CAST(rank AS INTEGER) AS rank, productId, score FROM (
  SELECT u.userId, p.productId, {_dot('u.features', 'p.features')} AS score,
         row_number() OVER (PARTITION BY u.userId
                            ORDER BY {_dot('u.features', 'p.features')} DESC, p.productId) AS rank
  FROM user_factors u CROSS JOIN product_factors p
  WHERE {_dot('u.features', 'p.features')} > 0)
WHERE rank <= 20
"""

_COSINE = f"""
SELECT a.productId, b.productId AS similarId,
       {_dot('a.features', 'b.features')}
         / (sqrt({_dot('a.features', 'a.features')}) * sqrt({_dot('b.features', 'b.features')})) AS similarity
FROM product_factors a JOIN product_factors b ON a.productId <> b.productId
"""

# Factor cosine similarities above 0.4, ranked per product.
SIMILAR_PRODUCTS_FROM_FACTORS_SQL = f"""
SELECT productId, similarId, similarity,
       CAST(row_number() OVER (PARTITION BY productId ORDER BY similarity DESC, similarId) AS INTEGER) AS rank
FROM ({_COSINE}) WHERE similarity > 0.4 AND NOT isnan(similarity)
"""

# Predictions for the distinct rated pairs with both vectors.
PREDICT_RATED_PAIRS_SQL = f"""
SELECT r.userId, r.productId, {_dot('u.features', 'p.features')} AS prediction
FROM (SELECT DISTINCT userId, productId FROM ratings) r
JOIN user_factors u USING (userId) JOIN product_factors p USING (productId)
"""

# RMSE of the factor predictions over every scored rating with both vectors.
FACTOR_RMSE_SQL = f"""
SELECT count(*) AS rows_used, sqrt(avg(power(r.score - {_dot('u.features', 'p.features')}, 2))) AS rmse
FROM ratings r JOIN user_factors u USING (userId) JOIN product_factors p USING (productId)
WHERE r.score IS NOT NULL
"""

# The stored ratings, unchanged.
ALL_RATINGS_SQL = "SELECT userId, productId, score, timestamp FROM ratings"

_FACTOR_EDGES = f"""
SELECT productId, similarId, similarity,
       row_number() OVER (PARTITION BY productId ORDER BY similarity DESC, similarId) AS erank
FROM ({_COSINE}) WHERE similarity > 0.4 AND NOT isnan(similarity)
"""

# Online lists of every event user with similarities from the product factors.
ONLINE_LISTS_FROM_FACTORS_SQL = f"""
WITH {online_base(_FACTOR_EDGES)}
SELECT u.userId,
       coalesce(list(struct_pack(productId := d.productId, score := d.priority)
                     ORDER BY d.priority DESC, d.productId) FILTER (WHERE d.productId IS NOT NULL), []) AS recommends
FROM (SELECT DISTINCT userId FROM ev) u LEFT JOIN detail d USING (userId)
GROUP BY u.userId
"""

# OfflineUserRecommends: each user's ranked predictions as one ordered list.
OFFLINE_USER_RECOMMENDS_FROM_FACTORS_SQL = f"""
SELECT userId, list(struct_pack(productId := productId, score := score) ORDER BY rank) AS recommends
FROM ({USER_RECOMMENDATIONS_FROM_FACTORS_SQL}) GROUP BY userId
"""

# ProductRecommends: each product's similar products as one ordered list.
PRODUCT_RECOMMENDS_FROM_FACTORS_SQL = f"""
SELECT productId, list(struct_pack(productId := similarId, score := similarity) ORDER BY rank) AS recommends
FROM ({SIMILAR_PRODUCTS_FROM_FACTORS_SQL}) GROUP BY productId
"""

# Precision and recall of the lists from the saved factors against products liked in later events.
RECOMMENDATION_BACKTEST_SQL = f"""
WITH liked AS (SELECT DISTINCT userId, productId FROM ({VALID_EVENTS_SQL}) WHERE score > 3),
lists AS ({USER_RECOMMENDATIONS_FROM_FACTORS_SQL}),
listed AS (SELECT userId, count(*) AS listed FROM lists GROUP BY userId),
hits AS (SELECT l.userId, count(*) AS liked, count(r.rank) AS hits
         FROM liked l LEFT JOIN lists r ON l.userId = r.userId AND l.productId = r.productId GROUP BY l.userId)
SELECT h.userId, CAST(coalesce(listed, 0) AS INTEGER) AS listed, CAST(liked AS INTEGER) AS liked,
       CAST(hits AS INTEGER) AS hits, hits / listed AS precision, hits / liked AS recall
FROM hits h LEFT JOIN listed USING (userId)
"""
