"""Registry of the queries and streaming jobs that can be run by name from the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from bannercast.jobs import (
    archive,
    history,
    repair,
    replay,
    retention,
    rollup,
    validation,
    warehouse,
)
from bannercast.models import (
    accounts,
    bundles,
    category_graph,
    churn,
    expected_clicks,
    forecasts,
    fraud,
    lift,
    lookalikes,
    recommendations,
    schedules,
)
from bannercast.plans import queries
from bannercast.reports import (
    audience,
    categories,
    census,
    clicks,
    delivery,
    eligibility,
    feed_health,
    growth,
    marketplace,
    sketches,
)
from bannercast.streaming.ads import AdSessions, AdTargets
from bannercast.streaming.engagement import (
    DailyClicks,
    LatestFollowers,
    UnmatchedClicks,
)
from bannercast.streaming.job import StreamingJob
from bannercast.streaming.profiles import LiveProfiles
from bannercast.streaming.rolling import RollingProfiles
from bannercast.streaming.samples import (
    BroadcastBoard,
    CategoryAudience,
    SampleIngest,
    SurgeAlerts,
)

# Each query takes ``(spark, data_dir)`` and optional settings. Its function name is the subcommand.
QUERIES: tuple[Callable[..., DataFrame], ...] = (
    queries.platform_accounts,
    queries.ad_tick_counts,
    queries.ad_targets,
    queries.sample_facts,
    queries.broadcast_hours,
    queries.ad_exposure,
    queries.broadcast_stats,
    queries.audience_summary,
    queries.category_share,
    queries.content_mix,
    queries.hour_intensity,
    queries.hourly_profile,
    queries.open_hours,
    queries.daily_clicks,
    queries.click_activity,
    queries.follower_payload_scan,
    queries.follower_counts,
    validation.source_validation,
    archive.sample_archive_load,
    repair.sample_gap_repair,
    retention.source_retention_sweep,
    rollup.profiles_from_rollup,
    warehouse.profiles_from_warehouse,
    warehouse.sample_facts_from_warehouse,
    replay.csv_snapshot_write,
    replay.csv_snapshot_read,
    history.profile_upsert,
    history.profile_backfill,
    history.profile_label_history,
    eligibility.profile_exclusion_reasons,
    eligibility.repeated_rows_impact,
    eligibility.exposure_threshold_sweep,
    feed_health.unlisted_categories,
    feed_health.sampling_outages,
    feed_health.airtime_audit,
    feed_health.follower_fetch_health,
    feed_health.follower_refetch_list,
    census.follower_schema_census,
    delivery.delivered_impressions,
    delivery.impression_estimate_error,
    delivery.broadcast_ad_coverage,
    delivery.ad_inventory_heatmap,
    delivery.simulcast_hours,
    clicks.click_attribution,
    clicks.click_bursts,
    clicks.rolling_click_activity,
    marketplace.budget_shortlist,
    marketplace.budget_allocation,
    marketplace.profile_percentiles,
    marketplace.cross_platform_profiles,
    marketplace.category_rate_card,
    audience.audience_cube,
    audience.daily_peak_concurrency,
    audience.audience_month_over_month,
    audience.audience_ramp_curve,
    audience.viewer_spikes,
    categories.category_leaderboard,
    categories.category_segments,
    categories.category_transitions,
    growth.creator_cohort_retention,
    growth.follower_growth,
    sketches.approx_viewer_quantiles,
    sketches.approx_active_channels,
    sketches.approx_heavy_click_creators,
    sketches.approx_category_overlap,
    accounts.linked_creator_accounts,
    lookalikes.approx_lookalike_channels,
    schedules.schedule_clusters,
    category_graph.category_flow_rank,
    category_graph.category_communities,
    lift.category_audience_lift,
    bundles.category_bundles,
    recommendations.category_recommendations,
    forecasts.audience_trend,
    forecasts.broadcast_viewer_forecast,
    forecasts.hourly_audience_forecast,
    expected_clicks.daily_click_model,
    churn.creator_churn_scores,
    fraud.ad_fraud_scores,
)

STREAMING_JOBS: dict[str, type[StreamingJob]] = {
    "ad_sessions": AdSessions,
    "ad_targets": AdTargets,
    "broadcast_board": BroadcastBoard,
    "category_audience": CategoryAudience,
    "creator_profiles": LiveProfiles,
    "daily_clicks": DailyClicks,
    "latest_followers": LatestFollowers,
    "rolling_profiles": RollingProfiles,
    "sample_ingest": SampleIngest,
    "surge_alerts": SurgeAlerts,
    "unbacked_clicks": UnmatchedClicks,
}
