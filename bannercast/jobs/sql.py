"""Reference queries in plain DuckDB SQL, used by the tests to verify each job's output."""

from bannercast.plans.sql import (
    AD_TARGETS,
    CREATOR_PROFILES,
    CUTOFF,
    PROFILES_STEP,
    SAMPLE_FACTS,
)
from bannercast.sources.schemas import SCHEMAS, time_column
from bannercast.sources.sql import BROADCASTS, SAMPLES

CREATOR_PROFILES_ALL = CREATOR_PROFILES
PROFILE_DATABASE_REFRESH = CREATOR_PROFILES
PROFILES_FROM_ROLLUP = CREATOR_PROFILES
PROFILES_FROM_WAREHOUSE = CREATOR_PROFILES
SAMPLE_FACTS_FROM_WAREHOUSE = SAMPLE_FACTS

CREATOR_PROFILES_TWITCH = f"""
SELECT * EXCLUDE (platform) FROM ({CREATOR_PROFILES}) WHERE platform = 'twitch'
"""

CREATOR_PROFILES_AFREECA = f"""
SELECT * EXCLUDE (platform) FROM ({CREATOR_PROFILES}) WHERE platform = 'afreeca'
"""

PROFILE_REFRESH_RESTART = f"""
SELECT platform, if(platform = 'twitch', 1, 2) AS attempt, * EXCLUDE (platform)
FROM ({CREATOR_PROFILES})
"""


def profiles_at(as_of: str) -> str:
    """Build a point-in-time profile query that excludes source rows after ``as_of``."""
    as_of_sql = f"TIMESTAMP '{as_of}'"
    snapshot_ctes = ", ".join(
        f"{table} AS (FROM main.{table} WHERE {time_column(table)} <= {as_of_sql})"
        for table in SCHEMAS
        if time_column(table)
    )
    profiles_sql = CREATOR_PROFILES.replace(CUTOFF, f"{as_of_sql} - INTERVAL 1 MONTH")
    return (
        f"(WITH {snapshot_ctes} SELECT {as_of_sql} AS as_of, * FROM ({profiles_sql}))"
    )


PROFILE_BACKFILL = " UNION ALL ".join(
    profiles_at(f"2024-01-{day:02d} 12:00:00") for day in (1, 8, 15, 22, 29)
)

PROFILE_LABEL_HISTORY = f"""
SELECT platform, creator_id, min(as_of) AS valid_from,
       nullif(max(as_of), TIMESTAMP '2024-01-29 12:00:00') + INTERVAL 7 DAY AS valid_to,
       content, open_hour, count(*)::INT AS runs
FROM (SELECT *, day(as_of) // 7 - row_number() OVER (
                    PARTITION BY platform, creator_id, content, open_hour ORDER BY as_of) AS stretch
      FROM ({PROFILE_BACKFILL}))
GROUP BY platform, creator_id, content, open_hour, stretch
"""

PROFILE_UPSERT = f"""
WITH stored AS (SELECT * EXCLUDE (as_of) FROM {profiles_at("2024-01-31 12:00:00")}),
     incoming AS (SELECT * EXCLUDE (as_of) FROM {profiles_at("2024-02-01 12:00:00")}),
     differing AS (FROM incoming EXCEPT FROM stored)
SELECT platform, change_type, * EXCLUDE (platform, change_type)
FROM (SELECT 'same' AS change_type, * FROM (FROM incoming INTERSECT FROM stored)
      UNION ALL
      SELECT 'update', * FROM differing SEMI JOIN stored USING (platform, creator_id)
      UNION ALL
      SELECT 'insert', * FROM differing ANTI JOIN stored USING (platform, creator_id)
      UNION ALL
      SELECT if(platform IN (SELECT platform FROM incoming), 'delete', 'same'), *
      FROM stored ANTI JOIN incoming USING (platform, creator_id))
"""

CSV_SNAPSHOT_WRITE = f"""
SELECT * REPLACE (nullif(game_name_kr, '') AS game_name_kr, nullif(game_name, '') AS game_name,
                  nullif(streamer_id, '') AS streamer_id, nullif(stream_id, '') AS stream_id,
                  nullif(game_id, '') AS game_id, date_trunc('second', start_date) AS start_date)
FROM ({SAMPLE_FACTS})
"""

DATABASE_SNAPSHOT_EXTRACT = f"""
SELECT platform, 'fact' AS kind, * EXCLUDE (platform) FROM ({CSV_SNAPSHOT_WRITE})
UNION ALL BY NAME
SELECT platform, 'ad_hours' AS kind, nullif(streamer_id, '') AS streamer_id,
       nullif(creator_id, '') AS creator_id, ad_hours
FROM ({AD_TARGETS})
"""

SOURCE_RETENTION_SWEEP = f"""
WITH marked(table_name, time, expired) AS (
    SELECT 'campaign_log', logged_at, logged_at <= {CUTOFF} FROM campaign_log
    UNION ALL SELECT 'click_tracking', clicked_at, clicked_at <= {CUTOFF} FROM click_tracking
    UNION ALL SELECT 'follower_response', fetched_at, fetched_at <= {CUTOFF}
                     AND fetched_at < max(fetched_at) OVER (PARTITION BY platform, streamer_id)
              FROM follower_response
    UNION ALL SELECT if(platform = 'twitch', 'twitch_stream', 'afreeca_broad'), started_at,
                     started_at <= {CUTOFF}
              FROM ({BROADCASTS})
    UNION ALL SELECT if(platform = 'twitch', 'twitch_stream_detail', 'afreeca_broad_detail'),
                     sampled_at, coalesce(started_at, sampled_at) <= {CUTOFF}
              FROM ({SAMPLES}) LEFT JOIN ({BROADCASTS}) USING (platform, stream_id))
SELECT table_name, coalesce(time::DATE::VARCHAR, 'none') AS row_day,
       count(*) FILTER (expired IS NOT TRUE) AS kept_rows, count(*) FILTER (expired) AS expired_rows
FROM marked GROUP BY ALL
"""

SAMPLE_GAP_REPAIR = f"""
WITH kept AS (
        FROM ({SAMPLES}) WHERE stream_id IS NOT NULL AND sampled_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY platform, stream_id, sampled_at
                                   ORDER BY viewer DESC NULLS LAST, game_id NULLS LAST) = 1),
     gaps AS (
        SELECT *, epoch_us(lead(sampled_at) OVER (PARTITION BY platform, stream_id
                                                  ORDER BY sampled_at))
                  - epoch_us(sampled_at) AS gap
        FROM kept),
     series AS (
        SELECT platform, stream_id, sampled_at + to_seconds(200 * step) AS time, game_id, viewer,
               CASE WHEN step > 0 THEN 'inserted' WHEN viewer >= 0 THEN 'read' ELSE 'unread' END
                   AS origin
        FROM gaps, range(54) steps(step)
        WHERE step = 0 OR gap <= 10800000000 AND gap > (200 * step + 100) * 1000000),
     readings AS (FROM series WHERE origin = 'read')
SELECT s.platform, s.stream_id, s.time AS sampled_at, s.game_id,
       coalesce(a.viewer + (b.viewer - a.viewer)::DOUBLE * (epoch_us(s.time) - epoch_us(a.time))
                           / (epoch_us(b.time) - epoch_us(a.time)), a.viewer, b.viewer) AS viewer,
       s.origin
FROM series s
ASOF LEFT JOIN readings a ON s.platform = a.platform AND s.stream_id = a.stream_id
                          AND s.time >= a.time
ASOF LEFT JOIN readings b ON s.platform = b.platform AND s.stream_id = b.stream_id
                          AND s.time < b.time
"""

CSV_SNAPSHOT_READ = r"""
WITH pieces AS (
    SELECT *, regexp_extract(file_name, '([a-z]+)\.csv', 1) AS platform,
           starts_with(file_name, 'meta_data') AS is_meta,
           regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",\r\n]*)', 1) AS raw
    FROM snapshot_line
    WHERE regexp_full_match(file_name, '(meta_data|impress)_(twitch|afreeca)\.csv')
), fields AS (
    SELECT *, CASE WHEN array_to_string(raw, ',') = line_text
                   THEN [nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '') FOR x IN raw]
              END AS f
    FROM pieces
), typed AS (
    SELECT *, if(regexp_full_match(f[6], '-?\d+(\.0)?'), TRY_CAST(f[6] AS INT), NULL) AS v,
           if(regexp_full_match(f[9], '-?\d+(\.0)?'), TRY_CAST(f[9] AS INT), NULL) AS h,
           try_strptime(f[8], '%Y-%m-%d %H:%M:%S') AS t
    FROM fields
), classified AS (
    SELECT *, is_meta AND len(f) = 9 AND f[4] || f[5] || f[7] IS NOT NULL
              AND (f[6] IS NULL OR v IS NOT NULL) AND (f[9] IS NULL OR h BETWEEN 0 AND 23)
              AND (f[8] IS NULL OR t::VARCHAR = f[8]) AS fact,
           NOT is_meta AND len(f) = 3 AND f[1] || f[3] IS NOT NULL
              AND regexp_full_match(f[2], '\d+(\.\d+)?') AS ad
    FROM typed
)
SELECT line_id, platform,
       CASE WHEN line_text = if(is_meta,
                     ',gameNameKr,gameName,streamerId,streamId,viewer,gameId,startDate,hour',
                     'streamerId,impression_time,creatorId') THEN 'header'
            WHEN fact THEN 'fact' WHEN ad THEN 'ad_hours' ELSE 'bad' END AS status,
       if(fact, f[2], NULL) AS game_name_kr, if(fact, f[3], NULL) AS game_name,
       CASE WHEN fact THEN f[4] WHEN ad THEN f[1] END AS streamer_id,
       if(fact, f[5], NULL) AS stream_id, if(fact, v, NULL) AS viewer,
       if(fact, f[7], NULL) AS game_id, if(fact, t, NULL) AS start_date,
       if(fact, h, NULL) AS sample_hour, if(ad, f[2], NULL)::DOUBLE AS impression_time,
       if(ad, f[3], NULL) AS creator_id
FROM classified
"""

CSV_SNAPSHOT_REPLAY = f"""
WITH parsed AS ({CSV_SNAPSHOT_READ}),
     targets AS (SELECT platform, creator_id, streamer_id, max(impression_time) AS ad_hours
                 FROM parsed WHERE status = 'ad_hours' GROUP BY ALL),
     facts AS (SELECT * REPLACE (first_value(game_name_kr IGNORE NULLS) OVER w AS game_name_kr,
                                 first_value(game_name IGNORE NULLS) OVER w AS game_name)
               FROM parsed WHERE status = 'fact'
               WINDOW w AS (PARTITION BY platform, streamer_id, game_id ORDER BY line_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT platform, streamer_id, rip, creator_id, ctr, viewer, peakview, airtime, contents_graph_data,
       content, time_graph_data, open_hour, followers, impression, cost
FROM ({PROFILES_STEP})
"""


def _build_checks_sql(
    table: str, key: str, parent_table: str, time_col: str, **extra_checks: str
) -> str:
    conditions = {
        "null_key": f"{key} IS NULL",
        "orphan": f"{key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {parent_table})",
        "null_time": f"{time_col} IS NULL",
        "future": f"{time_col} > TIMESTAMP '2024-02-01 12:00:00'",
        **extra_checks,
    }
    failure_queries = {
        name: f"FROM {table} WHERE {condition}"
        for name, condition in conditions.items()
    }
    failure_queries["repeat"] = (
        f"FROM {table} EXCEPT ALL SELECT DISTINCT * FROM {table}"
    )
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{name}' AS check_name,
                   (SELECT count(*) FROM {table}) AS total_rows, count(*) AS bad_rows
            FROM ({query})""" for name, query in failure_queries.items()
    )


SOURCE_VALIDATION = " UNION ALL ".join(
    [
        _build_checks_sql("click_tracking", "creator_id", "creator_info", "clicked_at"),
        _build_checks_sql(
            "campaign_log",
            "creator_id",
            "creator_info",
            "logged_at",
            bad_type="(ad_type IN ('CPM', 'CPC', 'CPS')) IS NOT TRUE",
        ),
        _build_checks_sql(
            "twitch_stream_detail",
            "stream_id",
            "twitch_stream",
            "sampled_at",
            bad_viewer="(viewer >= 0) IS NOT TRUE",
            bad_category="(game_id IN (SELECT game_id FROM twitch_game)) IS NOT TRUE",
        ),
        _build_checks_sql(
            "afreeca_broad_detail",
            "broad_id",
            "afreeca_broad",
            "created_at",
            bad_viewer="(view_count >= 0) IS NOT TRUE",
            bad_category="""(broad_category IN (SELECT category_id FROM afreeca_category))
                IS NOT TRUE""",
        ),
    ]
)

SAMPLE_ARCHIVE_LOAD = f"""
SELECT platform, sampled_at::DATE AS sample_date, count(*) AS samples,
       count(DISTINCT stream_id) AS broadcasts, count(DISTINCT streamer_id) AS channels,
       coalesce(sum(viewer), 0)::BIGINT AS viewer_sum
FROM ({SAMPLES}) LEFT JOIN ({BROADCASTS}) USING (platform, stream_id)
WHERE sampled_at IS NOT NULL GROUP BY ALL
"""
