"""DuckDB statements that state what the online queries return.

The online score is restated with window functions and correlated
subqueries over views named after the stored tables.
"""

from __future__ import annotations

from pickwise.sources.parsing_sql import LOOKED_UP_HISTORY_SQL, PARSE_RECENT_HISTORY_SQL, VALID_EVENTS_SQL

# Similarity edges from the stored lists, ranked by similarity then similarId.
STORED_EDGES_SQL = """
SELECT productId, r.productId AS similarId, r.score AS similarity,
       row_number() OVER (PARTITION BY productId ORDER BY r.score DESC, r.productId) AS erank
FROM (SELECT productId, unnest(recommends) AS r FROM product_similars)
WHERE r.productId IS NOT NULL AND r.score IS NOT NULL
"""


def online_base(edges_sql: str, history_sql: str = LOOKED_UP_HISTORY_SQL) -> str:
    """Common table expressions of the online score over the given ranked edges and cached entries."""
    return f"""
ev AS ({VALID_EVENTS_SQL}),
cache AS (
  SELECT CAST(userId AS BIGINT) AS userId, CAST(productId AS BIGINT) AS productId, score,
         row_number() OVER (PARTITION BY userId ORDER BY position) - 1 AS idx
  FROM ({history_sql})
),
edges AS ({edges_sql}),
trig AS (
  SELECT userId, productId AS trigger FROM (
    SELECT *, row_number() OVER (PARTITION BY userId ORDER BY timestamp DESC, msg_offset DESC) AS k FROM ev)
  WHERE k = 1
),
rated AS (
  SELECT DISTINCT userId, productId FROM ratings WHERE userId IN (SELECT userId FROM ev)
  UNION SELECT userId, productId FROM ev
),
ev_recent AS (
  SELECT userId, productId, score,
         row_number() OVER (PARTITION BY userId ORDER BY timestamp DESC, msg_offset DESC) - 1 AS position
  FROM ev
),
recent AS (
  SELECT userId, position, productId, score FROM ev_recent WHERE position < 21
  UNION ALL
  SELECT c.userId, coalesce(n.k, 0) + c.idx, c.productId, c.score
  FROM cache c LEFT JOIN (SELECT userId, least(count(*), 21) AS k FROM ev GROUP BY userId) n USING (userId)
  WHERE coalesce(n.k, 0) + c.idx < 21
),
cands AS (
  SELECT * FROM (
    SELECT t.userId, t.trigger, e.similarId AS productId, e.similarity,
           row_number() OVER (PARTITION BY t.userId ORDER BY e.erank) AS rank
    FROM trig t JOIN edges e ON e.productId = t.trigger
    WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.userId = t.userId AND r.productId = e.similarId))
  WHERE rank <= 20
),
detail AS (
  SELECT c.userId, c.productId, CAST(count(*) AS INTEGER) AS matched,
         CAST(count(*) FILTER (WHERE h.score > 3) AS INTEGER) AS incount,
         CAST(count(*) FILTER (WHERE h.score <= 3) AS INTEGER) AS recount,
         avg(e.similarity * h.score)
           + log10(greatest(count(*) FILTER (WHERE h.score > 3), 1))
           - log10(greatest(count(*) FILTER (WHERE h.score <= 3), 1)) AS priority
  FROM cands c
  JOIN recent h ON h.userId = c.userId
  JOIN edges e ON e.productId = c.productId AND e.similarId = h.productId
  WHERE e.similarity > 0.4
  GROUP BY c.userId, c.productId
)
"""


_BASE = online_base(STORED_EDGES_SQL)

# Stored ratings of the users with a valid event.
EVENT_USER_RATINGS_SQL = f"""
WITH {_BASE}
SELECT * FROM ratings WHERE userId IN (SELECT userId FROM ev)
"""

# Stored lists flattened into edges at their stored positions.
SIMILARITY_EDGES_SQL = """
SELECT productId, CAST(i - 1 AS INTEGER) AS position, recommends[i].productId AS similarId,
       recommends[i].score AS similarity
FROM (SELECT productId, recommends, unnest(generate_series(1, len(recommends))) AS i FROM product_similars)
WHERE recommends[i].productId IS NOT NULL AND recommends[i].score IS NOT NULL
"""

# Twenty most similar unrated products of each user's trigger.
ONLINE_CANDIDATES_SQL = f"""
WITH {_BASE}
SELECT userId, trigger, CAST(rank AS INTEGER) AS rank, productId, similarity FROM cands
"""

# The 21-entry recent window of every user with an event or a cache key.
RECENT_RATING_WINDOW_SQL = f"""
WITH {_BASE}
SELECT userId, CAST(position AS INTEGER) AS position, productId, score FROM recent
"""

# Matched entries, counts and priority per user and candidate.
CANDIDATE_PRIORITY_DETAIL_SQL = f"""
WITH {_BASE}
SELECT userId, productId, matched, incount, recount, priority FROM detail
"""

# Every event user's online list, possibly empty.
ONLINE_RECOMMENDATIONS_REPLAY_SQL = f"""
WITH {_BASE}
SELECT u.userId,
       coalesce(list(struct_pack(productId := d.productId, score := d.priority)
                     ORDER BY d.priority DESC, d.productId) FILTER (WHERE d.productId IS NOT NULL), []) AS recommends
FROM (SELECT DISTINCT userId FROM ev) u LEFT JOIN detail d USING (userId)
GROUP BY u.userId
"""

# The uncut refreshed cache: all events newest first, then the old valid entries.
REFRESH_RECENT_HISTORY_SQL = f"""
WITH {online_base(STORED_EDGES_SQL, PARSE_RECENT_HISTORY_SQL)}
SELECT userId, CAST(position AS INTEGER) AS position, productId, score FROM ev_recent
UNION ALL
SELECT c.userId, CAST(coalesce(n.k, 0) + c.idx AS INTEGER), c.productId, c.score
FROM cache c LEFT JOIN (SELECT userId, count(*) AS k FROM ev GROUP BY userId) n USING (userId)
"""

# The stored ratings plus one row per valid event.
MERGE_EVENTS_INTO_RATINGS_SQL = f"""
WITH {_BASE}
SELECT userId, productId, score, timestamp FROM ratings
UNION ALL
SELECT userId, productId, score, timestamp FROM ev
"""
