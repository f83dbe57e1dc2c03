"""DuckDB SQL reference implementation of the profile plan, with the default rules and as-of time.

These queries run directly on raw rows, without optimizations. Tests compare the Spark plans
against them.
"""

from bannercast.sources.sql import (
    ACCOUNTS,
    CATEGORIES,
    CHANNEL_SAMPLES,
    CLICKS,
    RESPONSES,
    TICKS,
)

CUTOFF = "TIMESTAMP '2024-01-01 12:00:00'"

DAYPART = "['새벽', '오전', '오후', '저녁'][sample_hour // 6 + 1]"

PLATFORM_ACCOUNTS = ACCOUNTS

AD_TICK_COUNTS = f"""
SELECT creator_id, count(*) AS ticks FROM ({TICKS}) WHERE logged_at > {CUTOFF}
GROUP BY ALL HAVING ticks > 6
"""

AD_TARGETS = f"""
SELECT platform, creator_id, streamer_id, ticks, round_even(ticks / 6 * 100, 0) / 100 AS ad_hours
FROM ({AD_TICK_COUNTS}) JOIN ({ACCOUNTS}) USING (creator_id)
"""

SAMPLE_FACTS = f"""
SELECT s.platform, game_name_kr, game_name, streamer_id, stream_id, viewer, s.game_id,
       started_at AS start_date, hour(sampled_at)::INT AS sample_hour
FROM ({CHANNEL_SAMPLES}) s
SEMI JOIN ({AD_TARGETS}) t USING (platform, streamer_id)
LEFT JOIN ({CATEGORIES}) c ON c.platform = s.platform AND c.game_id = s.game_id
WHERE started_at > {CUTOFF} AND s.game_id IS NOT NULL
  AND (c.game_id IS NOT NULL OR s.platform = 'afreeca')
"""

# Queries ending in _STEP read from the "targets" and "facts" relations.
WITH_FACTS = f"WITH targets AS ({AD_TARGETS}), facts AS ({SAMPLE_FACTS})"

BROADCAST_HOURS_STEP = """
SELECT platform, streamer_id, round_even(count(*) / 18 * 100, 0) / 100 AS broadcast_hours
FROM facts GROUP BY ALL
"""

EXPOSURE_GATE = "ratio > 0.3::DOUBLE"

EXPOSURE_STEP = f"""
SELECT platform, creator_id, streamer_id, ad_hours, broadcast_hours, least(ratio, 1) AS rip
FROM (SELECT *, round_even(ad_hours / broadcast_hours * 100, 0) / 100 AS ratio
      FROM targets JOIN ({BROADCAST_HOURS_STEP}) USING (platform, streamer_id))
WHERE {EXPOSURE_GATE}
"""

AUDIENCE_STEP = """
SELECT platform, streamer_id, round_even(round(avg(mean), 9), 0)::INT AS viewer,
       max(peak) AS peakview, round_even(avg(n) / 18, 0)::INT AS airtime
FROM (SELECT platform, streamer_id, stream_id, avg(viewer) AS mean, max(viewer) AS peak,
             count(*) AS n
      FROM facts GROUP BY ALL)
GROUP BY platform, streamer_id HAVING avg(n) >= 18
"""

CATEGORY_SHARES_STEP = """
SELECT *, share >= 10 AND running_share - share <= 80 AS charted
FROM (SELECT *, (row_number() OVER ranked)::INT AS place,
             (sum(share) OVER ranked)::BIGINT AS running_share
      FROM (SELECT *, round_even(samples / sum(samples) OVER channel * 100, 0)::BIGINT AS share
            FROM (SELECT platform, streamer_id, game_id, count(*) AS samples,
                         coalesce(nullif(min(game_name_kr), ''), min(game_name)) AS label
                  FROM facts GROUP BY ALL HAVING count(*) >= 18)
            WINDOW channel AS (PARTITION BY platform, streamer_id))
      WINDOW ranked AS (PARTITION BY platform, streamer_id ORDER BY samples DESC, game_id))
"""

CONTENT_STEP = f"""
SELECT platform, streamer_id, entries[1].gameName AS content,
       to_json(struct_pack(data := entries))::VARCHAR AS contents_graph_data
FROM (SELECT platform, streamer_id,
             list_append(
                 list(struct_pack(gameName := label, percent := share / 100) ORDER BY place)
                     FILTER (charted),
                 struct_pack(gameName := '기타',
                             percent := (100 - coalesce(sum(share) FILTER (charted), 0)) / 100)
             ) AS entries
      FROM ({CATEGORY_SHARES_STEP}) GROUP BY platform, streamer_id)
"""

HOUR_INTENSITY_STEP = """
SELECT platform, streamer_id, sample_hour, count(*) AS samples,
       round_even(count(*) / max(count(*)) OVER (PARTITION BY platform, streamer_id) * 100, 0) / 100
           AS intensity
FROM facts WHERE sample_hour IS NOT NULL GROUP BY platform, streamer_id, sample_hour
"""

HOURS_STEP = f"""
SELECT platform, streamer_id,
       to_json(struct_pack(data := list(struct_pack(hours := sample_hour, sumtime := intensity)
                                        ORDER BY sample_hour < 6, sample_hour)))::VARCHAR
           AS time_graph_data
FROM ({HOUR_INTENSITY_STEP}) GROUP BY platform, streamer_id
"""

DAYPARTS_STEP = f"""
SELECT platform, streamer_id,
       array_to_string(list(daypart ORDER BY n DESC, earliest)[1:2], ', ') AS open_hour
FROM (SELECT platform, streamer_id, {DAYPART} AS daypart, count(*) AS n,
             min(sample_hour) AS earliest
      FROM facts WHERE sample_hour IS NOT NULL GROUP BY ALL)
GROUP BY platform, streamer_id
"""

BROADCAST_HOURS = WITH_FACTS + BROADCAST_HOURS_STEP
AD_EXPOSURE = WITH_FACTS + EXPOSURE_STEP
AUDIENCE_SUMMARY = WITH_FACTS + AUDIENCE_STEP
CATEGORY_SHARE = WITH_FACTS + CATEGORY_SHARES_STEP
CONTENT_MIX = WITH_FACTS + CONTENT_STEP
HOUR_INTENSITY = WITH_FACTS + HOUR_INTENSITY_STEP
HOURLY_PROFILE = WITH_FACTS + HOURS_STEP
OPEN_HOURS = WITH_FACTS + DAYPARTS_STEP

BROADCAST_STATS = f"""
SELECT platform, stream_id, streamer_id, start_date, count(*) AS samples,
       avg(viewer) AS mean_viewer, max(viewer) AS peakview
FROM ({SAMPLE_FACTS}) GROUP BY ALL
"""

DAILY_CLICKS = f"""
SELECT creator_id, clicked_at::DATE AS click_date, count(*) AS clicks
FROM ({CLICKS}) WHERE clicked_at > {CUTOFF} GROUP BY ALL
"""

CLICK_ACTIVITY = f"""
SELECT creator_id, count(*) AS clicks, count(DISTINCT clicked_at::DATE) AS active_days,
       ceil(clicks / active_days)::BIGINT AS ctr
FROM ({CLICKS}) WHERE clicked_at > {CUTOFF} GROUP BY creator_id
"""

LATEST_FOLLOWERS = f"""
SELECT platform, streamer_id, coalesce(r.followers, 0) AS followers, fetched_at
FROM ({RESPONSES}) r
QUALIFY row_number() OVER (PARTITION BY platform, streamer_id
                           ORDER BY fetched_at DESC, coalesce(r.followers, 0) DESC) = 1
"""

FOLLOWER_PAYLOAD_SCAN = LATEST_FOLLOWERS

FOLLOWER_COUNTS = f"""
SELECT DISTINCT platform, streamer_id, coalesce(followers, 0) AS followers, fetched_at
FROM ({ACCOUNTS}) LEFT JOIN ({LATEST_FOLLOWERS}) USING (platform, streamer_id)
"""

PROFILES_STEP = f"""
SELECT platform, streamer_id, coalesce(followers, 0) AS followers, ctr, airtime, viewer,
       round_even(airtime::BIGINT * viewer * 6 * rip, 0)::BIGINT AS impression,
       round_even(viewer::BIGINT * 6 * 2 * rip, 0)::BIGINT AS cost,
       content, open_hour, time_graph_data, contents_graph_data, peakview, rip, creator_id
FROM ({EXPOSURE_STEP})
JOIN ({AUDIENCE_STEP}) USING (platform, streamer_id)
JOIN ({CONTENT_STEP}) USING (platform, streamer_id)
JOIN ({HOURS_STEP}) USING (platform, streamer_id)
JOIN ({DAYPARTS_STEP}) USING (platform, streamer_id)
JOIN ({CLICK_ACTIVITY}) USING (creator_id)
LEFT JOIN ({LATEST_FOLLOWERS}) USING (platform, streamer_id)
WHERE viewer IS NOT NULL AND content IS NOT NULL
"""

CREATOR_PROFILES = f"{WITH_FACTS} SELECT * EXCLUDE (streamer_id) FROM ({PROFILES_STEP})"
