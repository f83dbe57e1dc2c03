"""DuckDB SQL versions of the cross-platform views, for queries that validate the Spark plans."""

ACCOUNTS = """
SELECT 'twitch' AS platform, creator_id, twitch_id AS streamer_id
FROM creator_info WHERE twitch_id IS NOT NULL
UNION ALL
SELECT 'afreeca', creator_id, afreeca_id FROM creator_info WHERE afreeca_id IS NOT NULL
"""

BROADCASTS = """
SELECT 'twitch' AS platform, stream_id, streamer_id, started_at FROM twitch_stream
UNION ALL
SELECT 'afreeca', broad_id, user_id, created_at FROM afreeca_broad
"""

SAMPLES = """
SELECT 'twitch' AS platform, stream_id, viewer, game_id, sampled_at FROM twitch_stream_detail
UNION ALL
SELECT 'afreeca', broad_id, view_count, broad_category, created_at FROM afreeca_broad_detail
"""

CATEGORIES = """
SELECT *, CASE WHEN game_name_kr <> '' THEN game_name_kr ELSE game_name END AS label
FROM (SELECT 'twitch' AS platform, game_id, game_name, game_name_kr FROM twitch_game
      UNION ALL
      SELECT 'afreeca', category_id, category_name_kr, category_name_kr FROM afreeca_category)
"""

CHANNEL_SAMPLES = f"""
SELECT * FROM ({SAMPLES}) JOIN ({BROADCASTS}) USING (platform, stream_id)
WHERE streamer_id IS NOT NULL
"""

TICKS = """
SELECT creator_id, logged_at FROM campaign_log
WHERE ad_type = 'CPM' AND creator_id IS NOT NULL AND logged_at IS NOT NULL
"""

CLICKS = """
SELECT creator_id, clicked_at FROM click_tracking
WHERE creator_id IS NOT NULL AND clicked_at IS NOT NULL
"""

RESPONSES = """
SELECT platform, streamer_id, fetched_at, body,
       CASE WHEN regexp_full_match(answer, '-?[0-9]+') THEN TRY_CAST(answer AS BIGINT) END
           AS followers
FROM (SELECT *, json_extract_string(
                    CASE WHEN json_valid(body) THEN body END,
                    CASE platform WHEN 'twitch' THEN '$.total' ELSE '$.station.upd.fan_cnt' END
                ) AS answer
      FROM follower_response WHERE platform IN ('twitch', 'afreeca'))
"""
