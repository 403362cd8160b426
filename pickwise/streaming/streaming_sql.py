"""DuckDB statements that state the final results of the streaming jobs.

After a stream has consumed the whole message log, each job must equal
the batch computation over the stored ratings plus every valid event.
"""

from __future__ import annotations

from pickwise.plans.online_sql import ONLINE_RECOMMENDATIONS_REPLAY_SQL
from pickwise.sources.parsing_sql import VALID_EVENTS_SQL

_ALL_RATINGS = f"""
SELECT productId, score, timestamp FROM ratings
UNION ALL
SELECT productId, score, timestamp FROM ({VALID_EVENTS_SQL})
"""

# The logged events: one row per valid message.
RATING_EVENT_LOG_SQL = VALID_EVENTS_SQL

# Counts per UTC month and product over stored ratings and events.
STREAMING_MONTHLY_HOT_PRODUCTS_SQL = f"""
SELECT productId, CAST(strftime(make_timestamp(timestamp * 1000000), '%Y%m') AS INTEGER) AS time,
       count(*) AS count
FROM ({_ALL_RATINGS}) GROUP BY ALL
"""

# Mean score per product over stored ratings and events.
STREAMING_AVERAGE_RATINGS_SQL = f"""
SELECT productId, avg(score) AS avg FROM ({_ALL_RATINGS}) GROUP BY productId
"""

# The online lists after the whole log, the same as one batch replay.
ONLINE_RECOMMENDATION_STREAM_SQL = ONLINE_RECOMMENDATIONS_REPLAY_SQL

# Each user's newest list over the snapshot and the updates; at equal batches the snapshot's.
ONLINE_UPSERT_COMPACTION_SQL = """
SELECT userId, batch_id, recommends FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY batch_id DESC, kept DESC) AS place FROM (
    SELECT userId, batch_id, recommends, 1 AS kept FROM online_lists
    UNION ALL SELECT userId, batch_id, recommends, 0 FROM online_updates))
WHERE place = 1
"""
