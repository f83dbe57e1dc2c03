"""DuckDB reference queries for the exact reports, used in tests to validate the Spark results."""

from bannercast.plans.sql import (
    AUDIENCE_STEP,
    CLICK_ACTIVITY,
    CONTENT_STEP,
    CREATOR_PROFILES,
    CUTOFF,
    DAYPART,
    EXPOSURE_GATE,
    EXPOSURE_STEP,
    HOURS_STEP,
    PROFILES_STEP,
    SAMPLE_FACTS,
    WITH_FACTS,
)
from bannercast.sources.sql import (
    ACCOUNTS,
    BROADCASTS,
    CATEGORIES,
    CHANNEL_SAMPLES,
    CLICKS,
    RESPONSES,
    SAMPLES,
    TICKS,
)

TIMED_SAMPLES = (
    f"FROM ({SAMPLES}) WHERE stream_id IS NOT NULL AND sampled_at IS NOT NULL"
)

READINGS = f"""
SELECT platform, stream_id, sampled_at, max(viewer) AS viewer
FROM ({TIMED_SAMPLES}) WHERE viewer >= 0 GROUP BY ALL
"""

UNLISTED_CATEGORIES = f"""
SELECT platform, game_id, count(*) AS samples, count(DISTINCT stream_id) AS broadcasts,
       count(DISTINCT streamer_id) AS channels,
       min(sampled_at) AS first_seen, max(sampled_at) AS last_seen
FROM ({SAMPLES})
LEFT JOIN ({BROADCASTS}) USING (platform, stream_id)
ANTI JOIN ({CATEGORIES}) USING (platform, game_id)
WHERE game_id IS NOT NULL GROUP BY ALL
"""

SAMPLING_OUTAGES = f"""
SELECT platform, gap_start, gap_end, epoch(gap_end - gap_start) AS gap_seconds,
       count(*) AS broadcasts
FROM (SELECT platform, sampled_at AS gap_start,
             lead(sampled_at) OVER (PARTITION BY platform ORDER BY sampled_at) AS gap_end
      FROM ({TIMED_SAMPLES}) QUALIFY gap_end > gap_start + INTERVAL 600 SECOND)
JOIN (SELECT platform, stream_id, min(sampled_at) AS first_at, max(sampled_at) AS last_at
      FROM ({TIMED_SAMPLES}) GROUP BY ALL) USING (platform)
WHERE first_at <= gap_start AND last_at >= gap_end GROUP BY ALL
"""

AIRTIME_AUDIT = f"""
SELECT platform, stream_id, count(*) AS samples, count(DISTINCT sampled_at) AS distinct_times,
       count(*) / 18 AS counted_hours,
       (epoch(max(sampled_at) - min(sampled_at)) + 200) / 3600 AS clock_hours,
       nullif(max(gap), 0) AS longest_gap, count(*) FILTER (gap > 300) AS long_gaps
FROM (SELECT *, epoch(sampled_at - lag(sampled_at) OVER (
                    PARTITION BY platform, stream_id ORDER BY sampled_at)) AS gap
      FROM ({SAMPLES}) WHERE stream_id IS NOT NULL)
GROUP BY ALL
"""

FOLLOWER_FETCH_HEALTH = f"""
SELECT *, responses / sum(responses) OVER (PARTITION BY platform, fetch_date) AS share
FROM (SELECT platform, fetched_at::DATE AS fetch_date,
             CASE WHEN coalesce(body, '') = '' THEN 'no_body'
                  WHEN NOT json_valid(body) THEN 'not_json'
                  WHEN followers IS NOT NULL THEN 'ok' ELSE 'no_count' END AS outcome,
             count(*) AS responses, count(DISTINCT streamer_id) AS channels
      FROM ({RESPONSES}) GROUP BY ALL)
"""

FOLLOWER_REFETCH_LIST = f"""
{WITH_FACTS}
SELECT platform, streamer_id,
       CASE WHEN fetched_at IS NULL THEN 'never_asked' WHEN followers IS NULL THEN 'failed'
            WHEN fetched_at < TIMESTAMP '2024-01-25 12:00:00' THEN 'stale' END AS reason,
       fetched_at, impression
FROM (SELECT platform, streamer_id, sum(impression)::BIGINT AS impression
      FROM ({PROFILES_STEP}) GROUP BY ALL)
LEFT JOIN (FROM ({RESPONSES})
           QUALIFY row_number() OVER (PARTITION BY platform, streamer_id
                                      ORDER BY fetched_at DESC, followers NULLS LAST) = 1)
    USING (platform, streamer_id)
WHERE reason IS NOT NULL
"""

PROFILE_EXCLUSION_REASONS = f"""
{WITH_FACTS}
SELECT platform, creator_id, streamer_id,
       CASE WHEN t.ticks IS NULL THEN 'few_ticks' WHEN n IS NULL THEN 'no_samples'
            WHEN rip IS NULL THEN 'low_exposure' WHEN ctr IS NULL THEN 'no_clicks'
            WHEN airtime IS NULL THEN 'short_broadcasts' WHEN viewer IS NULL THEN 'no_viewers'
            WHEN contents_graph_data IS NULL THEN 'no_category'
            WHEN content IS NULL THEN 'unnamed_category'
            WHEN time_graph_data IS NULL THEN 'no_hours' ELSE 'published' END AS reason
FROM ({ACCOUNTS})
LEFT JOIN targets t USING (platform, creator_id, streamer_id)
LEFT JOIN (SELECT platform, streamer_id, count(*) AS n FROM facts GROUP BY ALL)
    USING (platform, streamer_id)
LEFT JOIN ({EXPOSURE_STEP}) USING (platform, creator_id, streamer_id)
LEFT JOIN ({CLICK_ACTIVITY}) USING (creator_id)
LEFT JOIN ({AUDIENCE_STEP}) USING (platform, streamer_id)
LEFT JOIN ({CONTENT_STEP}) USING (platform, streamer_id)
LEFT JOIN ({HOURS_STEP}) USING (platform, streamer_id)
"""

REPEATED_ROWS_IMPACT = f"""
SELECT platform, creator_id, a.ctr, a.rip, a.impression, a.cost, b.ctr AS clean_ctr,
       b.rip AS clean_rip, b.impression AS clean_impression, b.cost AS clean_cost
FROM ({CREATOR_PROFILES}) a
FULL JOIN (WITH campaign_log AS (SELECT DISTINCT * FROM main.campaign_log),
                click_tracking AS (SELECT DISTINCT * FROM main.click_tracking),
                twitch_stream_detail AS (SELECT DISTINCT * FROM main.twitch_stream_detail),
                afreeca_broad_detail AS (SELECT DISTINCT * FROM main.afreeca_broad_detail)
           FROM ({CREATOR_PROFILES})) b USING (platform, creator_id)
WHERE (a.ctr, a.rip, a.impression, a.cost) IS DISTINCT FROM (b.ctr, b.rip, b.impression, b.cost)
"""

EXPOSURE_THRESHOLD_SWEEP = f"""
SELECT g.platform, min_percent::INT AS min_percent, count(creator_id) AS profiles,
       coalesce(sum(impression), 0)::BIGINT AS impression_sum,
       coalesce(sum(cost), 0)::BIGINT AS cost_sum
FROM (SELECT platform, unnest(range(0, 100, 10)) AS min_percent
      FROM (VALUES ('twitch'), ('afreeca')) platforms(platform)) g
LEFT JOIN ({CREATOR_PROFILES.replace(EXPOSURE_GATE, "true")}) p
    ON p.platform = g.platform AND round(rip * 100) > min_percent
GROUP BY ALL
"""

DELIVERED_IMPRESSIONS = f"""
SELECT platform, creator_id, logged_at::DATE AS tick_date, count(*) AS ticks,
       count(*) - count(audience) AS off_air_ticks,
       coalesce(sum(audience), 0)::BIGINT AS impressions, 2 * impressions AS spend
FROM (SELECT t.platform, creator_id, tick, logged_at,
             first(viewer ORDER BY sampled_at DESC, viewer DESC) AS audience
      FROM (SELECT *, row_number() OVER () AS tick
            FROM ({TICKS}) JOIN ({ACCOUNTS}) USING (creator_id) WHERE logged_at > {CUTOFF}) t
      LEFT JOIN (FROM ({CHANNEL_SAMPLES}) WHERE viewer >= 0) s
          ON s.platform = t.platform AND s.streamer_id = t.streamer_id
         AND sampled_at BETWEEN logged_at - INTERVAL 600 SECOND AND logged_at
      GROUP BY t.platform, creator_id, tick, logged_at)
GROUP BY platform, creator_id, tick_date
"""

IMPRESSION_ESTIMATE_ERROR = f"""
SELECT platform, creator_id, impression AS expected, broadcasts, total / broadcasts AS delivered,
       CASE WHEN expected > 0 THEN delivered / expected END AS ratio
FROM ({CREATOR_PROFILES})
JOIN ({ACCOUNTS}) USING (platform, creator_id)
JOIN (SELECT platform, streamer_id, count(DISTINCT stream_id) AS broadcasts
      FROM ({SAMPLE_FACTS}) GROUP BY ALL) USING (platform, streamer_id)
JOIN (SELECT platform, creator_id, sum(impressions) AS total
      FROM ({DELIVERED_IMPRESSIONS}) GROUP BY ALL) USING (platform, creator_id)
"""

CREATOR_SPANS = f"""
SELECT platform, stream_id, creator_id, min(sampled_at) AS first_at, max(sampled_at) AS last_at,
       count(*) AS samples
FROM ({CHANNEL_SAMPLES}) JOIN ({ACCOUNTS}) USING (platform, streamer_id)
WHERE started_at > {CUTOFF} AND sampled_at IS NOT NULL GROUP BY ALL
"""

BROADCAST_AD_COVERAGE = f"""
SELECT *, least(3 * ticks / samples, 1) AS coverage
FROM (SELECT *,
             (SELECT count(*) FROM ({TICKS}) t
              WHERE t.creator_id = b.creator_id AND logged_at BETWEEN first_at AND last_at)
                 AS ticks,
             (SELECT count(*) FROM ({CLICKS}) c
              WHERE c.creator_id = b.creator_id AND clicked_at BETWEEN first_at AND last_at)
                 AS clicks
      FROM ({CREATOR_SPANS}) b)
"""

AD_INVENTORY_HEATMAP = f"""
SELECT isodow(slot)::INT AS weekday, hour(slot)::INT AS hour_of_day, count(*) AS live_slots,
       count(filled) AS filled_slots,
       coalesce(sum(audience) FILTER (filled IS NULL), 0)::BIGINT AS unfilled_audience
FROM (SELECT creator_id, slot, sum(peak) AS audience
      FROM (SELECT creator_id, platform, stream_id, max(viewer) AS peak,
                   time_bucket(INTERVAL 10 MINUTE, sampled_at) AS slot
            FROM ({CHANNEL_SAMPLES}) JOIN ({ACCOUNTS}) USING (platform, streamer_id)
            WHERE viewer >= 0 AND sampled_at > {CUTOFF} GROUP BY ALL)
      GROUP BY ALL)
LEFT JOIN (SELECT DISTINCT creator_id, time_bucket(INTERVAL 10 MINUTE, logged_at) AS slot,
                  true AS filled
           FROM ({TICKS}) WHERE logged_at > {CUTOFF}) USING (creator_id, slot)
GROUP BY ALL
"""

SIMULCAST_HOURS = f"""
WITH changes AS (
    SELECT creator_id, platform, unnest([first_at, last_at + INTERVAL 200 SECOND]) AS moment,
           unnest([1, -1]) AS change
    FROM ({CREATOR_SPANS})
), stretches AS (
    SELECT creator_id, epoch(lead(moment) OVER w - moment) / 3600 AS length,
           sum(change) FILTER (platform = 'twitch') OVER w > 0 AS twitch,
           sum(change) FILTER (platform = 'afreeca') OVER w > 0 AS afreeca
    FROM changes WINDOW w AS (PARTITION BY creator_id ORDER BY moment)
)
SELECT creator_id, coalesce(sum(length) FILTER (twitch), 0) AS twitch_hours,
       coalesce(sum(length) FILTER (afreeca), 0) AS afreeca_hours,
       coalesce(sum(length) FILTER (twitch AND afreeca), 0) AS both_hours
FROM creator_info LEFT JOIN stretches USING (creator_id)
WHERE twitch_id IS NOT NULL AND afreeca_id IS NOT NULL GROUP BY ALL
"""

CLICK_ATTRIBUTION = f"""
SELECT coalesce(platform, 'none') AS platform, coalesce(game_id, '') AS game_id,
       count(*) AS clicks, count(DISTINCT creator_id) AS creators
FROM (SELECT c.creator_id, platform, game_id
      FROM (SELECT *, row_number() OVER () AS click FROM ({CLICKS}) WHERE clicked_at > {CUTOFF}) c
      LEFT JOIN (FROM ({CHANNEL_SAMPLES}) JOIN ({ACCOUNTS}) USING (platform, streamer_id)
                 WHERE game_id IS NOT NULL) s
          ON s.creator_id = c.creator_id
         AND sampled_at BETWEEN clicked_at - INTERVAL 600 SECOND AND clicked_at
      QUALIFY row_number() OVER (
          PARTITION BY click ORDER BY sampled_at DESC, viewer DESC NULLS LAST, platform, game_id
      ) = 1)
GROUP BY ALL
"""

CLICK_BURSTS = f"""
SELECT creator_id, min(clicked_at) AS started_at, max(clicked_at) AS ended_at, count(*) AS clicks,
       count(*) / total AS share
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY creator_id ORDER BY clicked_at) AS run,
             count(*) OVER (PARTITION BY creator_id) AS total
      FROM (SELECT *, clicked_at - INTERVAL 10 SECOND
                      > lag(clicked_at) OVER (PARTITION BY creator_id ORDER BY clicked_at) AS opens
            FROM ({CLICKS})))
GROUP BY creator_id, run, total HAVING count(*) >= 10
"""

ROLLING_CLICK_ACTIVITY = f"""
SELECT as_of, creator_id, count(*) AS clicks, count(DISTINCT clicked_at::DATE) AS active_days,
       ceil(clicks / active_days)::BIGINT AS ctr
FROM generate_series({CUTOFF}, TIMESTAMP '2024-02-01 12:00:00', INTERVAL 1 DAY) days(as_of)
JOIN ({CLICKS}) ON clicked_at > as_of - INTERVAL 1 MONTH AND clicked_at <= as_of
GROUP BY as_of, creator_id
"""

BUDGET_SHORTLIST = f"""
SELECT platform, creator_id, row_number() OVER w AS place, cost, ctr, cost / ctr AS cost_per_click,
       (sum(cost) OVER w)::BIGINT AS running_cost
FROM ({CREATOR_PROFILES}) WHERE cost > 0
WINDOW w AS (PARTITION BY platform ORDER BY cost / ctr, creator_id)
QUALIFY 5 * running_cost <= sum(cost) OVER (PARTITION BY platform)
"""

BUDGET_ALLOCATION = f"""
WITH inventory AS (
    SELECT platform, creator_id, ctr, 2 * impression AS capacity, sum(impression) OVER () AS budget
    FROM ({CREATOR_PROFILES}) WHERE impression > 0
), marked AS (
    SELECT *, (SELECT sum(least(b.capacity, a.capacity / a.ctr * b.ctr)) FROM inventory b) < budget
                  AS is_full
    FROM inventory a
)
SELECT platform, creator_id, ctr, capacity,
       least(capacity, ctr * (budget - sum(if(is_full, capacity, 0)) OVER ())
                       / sum(if(is_full, 0, ctr)) OVER ()) AS spend
FROM marked
"""

PROFILE_PERCENTILES = f"""
SELECT platform, creator_id,
       cume_dist() OVER (PARTITION BY platform ORDER BY viewer) AS viewer_pct,
       cume_dist() OVER (PARTITION BY platform ORDER BY followers) AS followers_pct,
       cume_dist() OVER (PARTITION BY platform ORDER BY ctr) AS ctr_pct,
       cume_dist() OVER (PARTITION BY platform ORDER BY cost) AS cost_pct,
       count(*) OVER (PARTITION BY platform, content) AS peers,
       median(cost) OVER (PARTITION BY platform, content) AS peer_median_cost
FROM ({CREATOR_PROFILES})
"""

CROSS_PLATFORM_PROFILES = f"""
SELECT creator_id, max(viewer) FILTER (platform = 'twitch') AS twitch_viewer,
       max(viewer) FILTER (platform = 'afreeca') AS afreeca_viewer,
       sum(followers)::BIGINT AS followers, sum(impression)::BIGINT AS impression,
       sum(cost)::BIGINT AS cost, min(ctr) AS ctr,
       first(platform ORDER BY viewer DESC, platform DESC) AS main_platform,
       first(content ORDER BY viewer DESC, platform DESC) AS content,
       first(open_hour ORDER BY viewer DESC, platform DESC) AS open_hour
FROM ({CREATOR_PROFILES}) GROUP BY creator_id
"""

CATEGORY_RATE_CARD = f"""
SELECT platform, label, count(DISTINCT creator_id) AS creators,
       count(DISTINCT creator_id) FILTER (content = label) AS main_creators,
       sum(part * impression) AS impressions, sum(part * cost) AS hourly_cost
FROM (SELECT *, entry ->> 'gameName' AS label, (entry ->> 'percent')::DOUBLE AS part
      FROM (SELECT *, unnest(json_extract(contents_graph_data, '$.data[*]')[:-2]) AS entry
            FROM ({CREATOR_PROFILES})))
WHERE label IS NOT NULL GROUP BY platform, label
"""

AUDIENCE_CUBE = f"""
SELECT coalesce(nullif(concat_ws('_', if(grouping(p) = 0, 'platform', NULL),
                                 if(grouping(g) = 0, 'category', NULL),
                                 if(grouping(d) = 0, 'daypart', NULL)), ''), 'total') AS grain,
       coalesce(p, '*') AS platform, coalesce(g, '*') AS game_id, coalesce(d, '*') AS daypart,
       count(*) AS samples, count(DISTINCT channel) AS channels, sum(viewer) / 18 AS viewer_hours,
       max(viewer) AS peakview
FROM (SELECT platform AS p, game_id AS g, {DAYPART} AS d, [platform, streamer_id] AS channel, viewer
      FROM ({SAMPLE_FACTS}) WHERE viewer >= 0 AND sample_hour IS NOT NULL)
GROUP BY GROUPING SETS ((p, g, d), (p, g), (p, d), (p), (d), ()) HAVING count(*) > 0
"""

DAILY_PEAK_CONCURRENCY = f"""
SELECT platform, peak_at::DATE AS sample_date, peak_at, sum(viewer)::BIGINT AS peak_audience,
       count(*) AS broadcasts
FROM (SELECT platform, stream_id, time_bucket(INTERVAL 200 SECOND, sampled_at) AS peak_at,
             max(viewer) AS viewer
      FROM ({READINGS}) GROUP BY ALL)
GROUP BY platform, peak_at
QUALIFY row_number() OVER (PARTITION BY platform, sample_date
                           ORDER BY peak_audience DESC, peak_at) = 1
"""

AUDIENCE_MONTH_OVER_MONTH = f"""
SELECT platform, streamer_id, avg(mean) FILTER (NOT recent) AS previous_viewer,
       avg(mean) FILTER (recent) AS current_viewer,
       coalesce(sum(n) FILTER (NOT recent), 0) / 18 AS previous_hours,
       coalesce(sum(n) FILTER (recent), 0) / 18 AS current_hours,
       current_viewer / nullif(previous_viewer, 0) AS growth
FROM (SELECT platform, streamer_id, stream_id, started_at > {CUTOFF} AS recent,
             avg(viewer) AS mean, count(*) AS n
      FROM ({CHANNEL_SAMPLES})
      WHERE viewer >= 0 AND started_at > TIMESTAMP '2023-12-01 12:00:00' GROUP BY ALL)
GROUP BY platform, streamer_id
"""

AUDIENCE_RAMP_CURVE = f"""
SELECT platform, elapsed_minutes, count(*) AS broadcasts, avg(part) AS mean_level
FROM (SELECT platform, stream_id, avg(viewer) / max(peak) AS part,
             (epoch_us(sampled_at) - epoch_us(started_at)) // 600000000 * 10 AS elapsed_minutes
      FROM (SELECT *, max(viewer) OVER w AS peak
            FROM ({SAMPLES}) JOIN ({BROADCASTS}) USING (platform, stream_id)
            WHERE viewer >= 0 AND sampled_at >= started_at
            WINDOW w AS (PARTITION BY platform, stream_id)
            QUALIFY count(*) OVER w >= 18 AND peak > 0)
      GROUP BY ALL)
GROUP BY ALL
"""

VIEWER_SPIKES = f"""
SELECT *, median(abs(viewer - median_viewer)) OVER (PARTITION BY platform, stream_id)
              AS median_deviation
FROM (SELECT *, median(viewer) OVER w AS median_viewer FROM ({READINGS})
      WINDOW w AS (PARTITION BY platform, stream_id) QUALIFY count(*) OVER w >= 18)
QUALIFY viewer - median_viewer > greatest(50, median_viewer, 6 * median_deviation)
"""

CATEGORY_LEADERBOARD = f"""
SELECT platform, game_id,
       (row_number() OVER (w ORDER BY watched DESC, streamer_id))::INT AS place, streamer_id, label,
       watched / 18 AS viewer_hours, watched / nullif(sum(watched) OVER w, 0) AS share,
       EXISTS (FROM ({ACCOUNTS}) a WHERE a.platform = c.platform AND a.streamer_id = c.streamer_id)
           AS signed_up
FROM (SELECT platform, game_id, streamer_id, label, sum(viewer) AS watched
      FROM ({CHANNEL_SAMPLES}) JOIN ({CATEGORIES}) USING (platform, game_id)
      WHERE viewer >= 0 AND started_at > {CUTOFF} GROUP BY ALL) c
WINDOW w AS (PARTITION BY platform, game_id) QUALIFY place <= 10
"""

CATEGORY_STEPS = f"""
SELECT *, lag(game_id) OVER w AS from_game_id, lag(viewer) OVER w AS viewer_before
FROM (FROM ({TIMED_SAMPLES}) WHERE viewer >= 0 AND game_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY platform, stream_id, sampled_at
                                 ORDER BY viewer DESC, game_id) = 1)
WINDOW w AS (PARTITION BY platform, stream_id ORDER BY sampled_at)
"""

CATEGORY_SEGMENTS = f"""
SELECT platform, stream_id, segment_no::INT AS segment_no, game_id, min(sampled_at) AS first_at,
       max(sampled_at) AS last_at, count(*) AS samples, avg(viewer) AS mean_viewer
FROM (SELECT *, count(*) FILTER (from_game_id IS DISTINCT FROM game_id)
                    OVER (PARTITION BY platform, stream_id ORDER BY sampled_at) AS segment_no
      FROM ({CATEGORY_STEPS}))
GROUP BY ALL
"""

CATEGORY_TRANSITIONS = f"""
SELECT platform, from_game_id, game_id AS to_game_id, count(*) AS switches,
       count(*) / sum(count(*)) OVER (PARTITION BY platform, from_game_id) AS probability,
       sum(viewer) / nullif(sum(viewer_before), 0) AS viewer_ratio
FROM ({CATEGORY_STEPS}) WHERE from_game_id <> game_id GROUP BY platform, from_game_id, game_id
"""

CREATOR_COHORT_RETENTION = f"""
WITH weeks AS (
    SELECT creator_id, date_trunc('week', logged_at)::DATE AS monday,
           min(monday) OVER (PARTITION BY creator_id) AS cohort_week
    FROM ({TICKS})
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(DISTINCT creator_id) AS active_creators, count(*) AS ticks,
       active_creators / cohort_size AS retention
FROM weeks
JOIN (SELECT cohort_week, count(DISTINCT creator_id) AS cohort_size FROM weeks GROUP BY ALL)
    USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size
"""

FOLLOWER_GROWTH = f"""
WITH daily AS (
    SELECT platform, streamer_id, d::DATE AS report_date, followers,
           (d::DATE - fetched_at::DATE)::INT AS age_days
    FROM generate_series(DATE '2023-12-25', DATE '2024-02-01', INTERVAL 1 DAY) days(d)
    JOIN ({RESPONSES}) ON fetched_at::DATE <= d::DATE WHERE followers IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY platform, streamer_id, d
                               ORDER BY fetched_at DESC, followers DESC) = 1
)
SELECT a.*, a.followers - b.followers AS weekly_gain
FROM daily a LEFT JOIN daily b ON b.platform = a.platform AND b.streamer_id = a.streamer_id
                              AND b.report_date = a.report_date - 7
WHERE a.report_date >= DATE '2024-01-01'
"""
