"""DuckDB SQL reference implementations of the closed-form models, used to verify them in tests."""

from bannercast.sources.sql import ACCOUNTS, CATEGORIES, CHANNEL_SAMPLES

LINKED_CREATOR_ACCOUNTS = f"""
WITH RECURSIVE accounts AS (FROM ({ACCOUNTS}) WHERE streamer_id <> ''),
reach(creator_id, other) AS (
    SELECT creator_id, creator_id FROM creator_info
    UNION
    SELECT reach.creator_id, b.creator_id
    FROM reach JOIN accounts a ON a.creator_id = reach.other
    JOIN accounts b USING (platform, streamer_id)
)
SELECT reach.creator_id, min(other) AS group_id, count(DISTINCT other) AS group_creators,
       count(DISTINCT platform || '/' || streamer_id) AS group_channels
FROM reach LEFT JOIN accounts ON accounts.creator_id = other
GROUP BY reach.creator_id
"""

CATEGORY_BUNDLES = f"""
WITH shown AS (
    SELECT *, count(DISTINCT streamer_id) OVER (PARTITION BY platform) AS total
    FROM (SELECT platform, streamer_id, game_id
          FROM ({CHANNEL_SAMPLES}) SEMI JOIN ({CATEGORIES}) USING (platform, game_id)
          GROUP BY ALL HAVING count(*) >= 18)
), pairs AS (
    SELECT platform, streamer_id, a.total, [a.game_id, b.game_id] AS ids
    FROM shown a JOIN shown b USING (platform, streamer_id) WHERE b.game_id > a.game_id
    QUALIFY count(*) OVER (PARTITION BY platform, a.game_id, b.game_id) >= 3
), triples AS (
    SELECT platform, streamer_id, a.total, list_append(a.ids, game_id) AS ids
    FROM pairs a JOIN shown USING (platform, streamer_id) WHERE game_id > a.ids[-1]
    QUALIFY count(*) OVER (PARTITION BY platform, a.ids, game_id) >= 3
), quadruples AS (
    SELECT platform, streamer_id, a.total, list_append(a.ids, game_id) AS ids
    FROM triples a JOIN shown USING (platform, streamer_id) WHERE game_id > a.ids[-1]
)
SELECT platform, array_to_string(ids, ',') AS game_ids, len(ids)::INT AS set_size,
       count(*) AS channels, count(*) / total AS support
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY platform, ids, total HAVING count(*) >= 3 AND 200 * count(*) >= total
"""

AUDIENCE_TREND = f"""
SELECT platform, streamer_id, count(*) AS broadcasts,
       exp(regr_slope(y, epoch(started_at) / 604800)) AS weekly_factor, exp(avg(y)) AS typical_level
FROM (SELECT platform, streamer_id, stream_id, started_at, ln(1 + avg(viewer)) AS y
      FROM ({CHANNEL_SAMPLES}) WHERE viewer >= 0 AND started_at IS NOT NULL GROUP BY ALL)
GROUP BY platform, streamer_id
HAVING count(*) >= 5 AND max(started_at) >= min(started_at) + INTERVAL 7 DAY
"""
