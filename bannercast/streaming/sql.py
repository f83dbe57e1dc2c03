"""Reference DuckDB queries that compute each streaming table's final result from the full logs."""

from bannercast.plans.sql import CREATOR_PROFILES, CUTOFF
from bannercast.reports.sql import READINGS, TIMED_SAMPLES
from bannercast.sources.sql import (
    ACCOUNTS,
    BROADCASTS,
    CATEGORIES,
    CLICKS,
    RESPONSES,
    SAMPLES,
    TICKS,
)

STREAMING_CREATOR_PROFILES = CREATOR_PROFILES

_LAST_TICK = f"(SELECT max(logged_at) FROM ({TICKS}))"
STREAMING_ROLLING_PROFILES = f"""
SELECT platform, {_LAST_TICK} AS as_of, * EXCLUDE (platform)
FROM ({CREATOR_PROFILES.replace(CUTOFF, f"{_LAST_TICK} - INTERVAL 1 MONTH")})
"""

STREAMING_AD_TARGETS = f"""
SELECT platform, creator_id, streamer_id, count(*) AS ticks, as_of
FROM (SELECT *, max(logged_at) OVER () AS as_of FROM ({TICKS}))
JOIN ({ACCOUNTS}) USING (creator_id)
WHERE logged_at > as_of - INTERVAL 1 MONTH GROUP BY ALL HAVING count(*) > 6
"""

STREAMING_AD_SESSIONS = f"""
SELECT creator_id, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS ticks,
       count(*) / 6 AS ad_hours
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY creator_id ORDER BY logged_at) AS run
      FROM (SELECT *, logged_at - INTERVAL 900 SECOND
                      >= lag(logged_at) OVER (PARTITION BY creator_id ORDER BY logged_at) AS opens
            FROM ({TICKS})))
GROUP BY creator_id, run
"""

STREAMING_DAILY_CLICKS = f"""
SELECT creator_id, clicked_at::DATE AS click_date, count(*) AS clicks,
       min(clicked_at) AS first_at, max(clicked_at) AS last_at
FROM ({CLICKS}) GROUP BY ALL
"""

STREAMING_LATEST_FOLLOWERS = f"""
SELECT platform, streamer_id,
       coalesce(first(r.followers ORDER BY fetched_at DESC, r.followers DESC)
                    FILTER (r.followers IS NOT NULL), 0) AS followers,
       max(fetched_at) FILTER (r.followers IS NOT NULL) AS succeeded_at,
       max(fetched_at) AS attempted_at
FROM ({RESPONSES}) r GROUP BY platform, streamer_id
"""

STREAMING_UNBACKED_CLICKS = f"""
SELECT creator_id, clicked_at, count(*) AS clicks
FROM ({CLICKS}) c
WHERE NOT EXISTS (
    FROM ({TICKS}) t
    WHERE t.creator_id = c.creator_id
      AND logged_at BETWEEN clicked_at - INTERVAL 600 SECOND AND clicked_at + INTERVAL 600 SECOND)
GROUP BY ALL
"""

STREAMING_SAMPLE_INGEST = f"""
SELECT DISTINCT platform, stream_id, sampled_at, viewer, game_id, streamer_id, label
FROM ({TIMED_SAMPLES})
LEFT JOIN ({BROADCASTS}) USING (platform, stream_id)
LEFT JOIN ({CATEGORIES}) USING (platform, game_id)
"""

STREAMING_BROADCAST_BOARD = f"""
SELECT platform, stream_id, count(*) OVER w AS samples, avg(viewer) OVER w AS mean_viewer,
       max(viewer) OVER w AS peakview, sampled_at AS last_at, viewer AS last_viewer,
       game_id AS last_game_id,
       sampled_at >= max(sampled_at) OVER (PARTITION BY platform) - INTERVAL 600 SECOND AS is_live
FROM ({TIMED_SAMPLES})
WINDOW w AS (PARTITION BY platform, stream_id)
QUALIFY row_number() OVER (
    w ORDER BY sampled_at DESC, viewer DESC NULLS LAST, game_id NULLS LAST) = 1
"""

STREAMING_CATEGORY_AUDIENCE = f"""
SELECT platform, game_id, period_start, count(*) AS samples, sum(viewer) / 18 AS viewer_hours,
       max(viewer) AS peakview
FROM (SELECT *, time_bucket(INTERVAL 30 MINUTE, sampled_at)
                - unnest([INTERVAL 0 MINUTE, INTERVAL 30 MINUTE]) AS period_start
      FROM ({SAMPLES}) JOIN ({CATEGORIES}) USING (platform, game_id)
      WHERE viewer >= 0 AND sampled_at IS NOT NULL)
GROUP BY ALL
"""

STREAMING_SURGE_ALERTS = f"""
SELECT *, lag(sampled_at) OVER w AS previous_at, lag(viewer) OVER w AS previous_viewer
FROM ({READINGS})
WINDOW w AS (PARTITION BY platform, stream_id ORDER BY sampled_at)
QUALIFY previous_at >= sampled_at - INTERVAL 600 SECOND
    AND viewer >= 3 * previous_viewer::BIGINT AND viewer - previous_viewer >= 100
"""
