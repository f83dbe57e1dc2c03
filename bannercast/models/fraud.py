"""Ad fraud detection, to flag creators for review before payout.

There are no labelled fraud cases, so scoring is unsupervised: it measures how far each signal lies
above the median across all creators. Scores prioritise manual review and are not probabilities.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bannercast.operators.combine import combine, union_all
from bannercast.plans.engagement import get_latest_valid_followers
from bannercast.plans.run import ProfileRun, open_run
from bannercast.plans.samples import filter_valid_viewer_counts, filter_timestamped
from bannercast.reports.audience import find_spike_levels
from bannercast.reports.clicks import find_bursts
from bannercast.reports.delivery import join_ticks_to_audience
from bannercast.rules import BROADCAST_KEY, CHANNEL_KEY, DEFAULT_AS_OF, SAMPLES_PER_HOUR
from bannercast.storage.scratch import materialize


@dataclass(frozen=True)
class FraudSignal:
    """A smoothed ratio of two counts that indicates a type of fraud.

    Attributes:
        sign: Fraud type that the signal indicates.
        part: Numerator column.
        whole: Denominator column.
        benefit: Pseudocount added to the denominator, so that small samples are not flagged.
        floor: Offset added before taking the log, so that ratios well below it score alike.
    """

    sign: str
    part: str
    whole: str
    benefit: float
    floor: float

    def ratio(self) -> Column:
        return F.col(self.part) / (F.col(self.whole) + self.benefit)

    def level(self) -> Column:
        return F.log(self.ratio() + self.floor)


SIGNALS = {
    "viewers_per_follower": FraudSignal(
        "bought_viewers", "followed_viewers", "followers", 100, 0.01
    ),
    # A single spike is usually a raid from another channel, so only spike frequency is scored.
    "spiked_share": FraudSignal(
        "bought_viewers", "spiked_broadcasts", "broadcasts", 5, 0.1
    ),
    "flat_share": FraudSignal(
        "bought_viewers", "flat_broadcasts", "broadcasts", 5, 0.05
    ),
    "burst_share": FraudSignal("machine_clicks", "burst_clicks", "clicks", 20, 0.02),
    "clicks_per_impression": FraudSignal(
        "machine_clicks", "gauged_clicks", "impressions", 2000, 0.001
    ),
    "off_air_share": FraudSignal("off_air_billing", "off_air_ticks", "ticks", 12, 0.05),
}
FRAUD_TYPES = tuple(dict.fromkeys(signal.sign for signal in SIGNALS.values()))

# Real audiences fluctuate. A broadcast is flat if its mean audience is at least this size and its
# coefficient of variation is below this threshold.
_FLAT_AUDIENCE, _FLAT_VARIATION = 20, 0.03
# Robust z-scores at which a score starts to rise above 0 and reaches 0.5, respectively.
_NOTABLE, _ALARMING = 2.0, 4.0
# Lower bound on a log signal's standard deviation, for signals that are zero for most creators.
_MIN_SPREAD = 0.4
_NORMAL_IQR = 1.349


def aggregate_signal_counts(run: ProfileRun) -> DataFrame:
    """Aggregate the counts used by ``SIGNALS`` per known creator with recent ticks or clicks."""
    sources, ticks = run.sources, F.col("ticks")
    # A tick is on air if either of the creator's channels has a sample, even with no viewer count.
    samples = sources.samples().withColumn(
        "viewer", F.expr("if(viewer >= 0, viewer, NULL)")
    )
    on_air_ticks = (
        join_ticks_to_audience(run, samples)
        .filter("on_air")
        .groupBy("creator_id", "logged_at")
        .agg(
            F.max(ticks).alias("on_air_ticks"),
            F.expr("sum(ticks * audience) AS impressions"),
        )
        .withColumn(
            "unmeasured_ticks", F.expr("if(impressions IS NULL, on_air_ticks, 0)")
        )
    )
    # Prorate clicks by the measured share of airtime before comparing them with impressions.
    unmeasured_share = F.zeroifnull(F.try_divide("unmeasured_ticks", "on_air_ticks"))
    clicks = run.recent(sources.clicks(), "clicked_at")
    bursts = find_bursts(clicks).selectExpr("creator_id", "clicks AS burst_clicks")
    channel_counts = _aggregate_channel_signal_counts(run).join(
        sources.accounts(), list(CHANNEL_KEY)
    )
    counts = union_all(
        [
            run.tick_counts,
            on_air_ticks.drop("logged_at"),
            clicks.selectExpr("creator_id", "1 AS clicks"),
            bursts,
            channel_counts.drop(*CHANNEL_KEY),
        ]
    )
    return (
        combine(counts, ["creator_id"], dict.fromkeys(counts.columns[1:], F.sum))
        .fillna(0)
        .filter("ticks > 0 OR clicks > 0")
        .withColumn("off_air_ticks", ticks - F.col("on_air_ticks"))
        .withColumn("gauged_clicks", F.col("clicks") * (1 - unmeasured_share))
        .join(sources.table("creator_info"), "creator_id", "left_semi")
    )


def _aggregate_channel_signal_counts(run: ProfileRun) -> DataFrame:
    """Aggregate broadcast counts, mean audience and followers per channel.

    Channels with an unknown follower count are excluded from the viewers-per-follower ratio.
    """
    histogram = materialize(
        filter_valid_viewer_counts(filter_timestamped(run.samples))
        .groupBy(*BROADCAST_KEY, "viewer")
        .count()
    )
    sample_count = F.sum("count")
    viewer = F.col("viewer").cast("double")
    mean_viewers, mean_square = (
        F.sum(viewer**power * F.col("count")) / sample_count for power in (1, 2)
    )
    is_flat = (
        (sample_count >= SAMPLES_PER_HOUR)
        & (mean_viewers >= _FLAT_AUDIENCE)
        & (mean_square - mean_viewers**2 < (mean_viewers * _FLAT_VARIATION) ** 2)
    )
    spiked_broadcasts = (
        find_spike_levels(histogram)
        .groupBy(*BROADCAST_KEY)
        .agg(F.lit(True).alias("spiked"))
    )
    followers = get_latest_valid_followers(run.sources.responses()).filter(
        "followers >= 0"
    )
    return (
        histogram.groupBy(*BROADCAST_KEY)
        .agg(mean_viewers.alias("audience"), is_flat.alias("flat"))
        .join(run.broadcasts, list(BROADCAST_KEY))
        .join(spiked_broadcasts, list(BROADCAST_KEY), "left")
        .groupBy(*CHANNEL_KEY)
        .agg(
            F.count("*").alias("broadcasts"),
            F.count("spiked").alias("spiked_broadcasts"),
            F.count_if("flat").alias("flat_broadcasts"),
            F.avg("audience").alias("audience"),
        )
        .join(followers, list(CHANNEL_KEY), "left")
        .withColumn(
            "followed_viewers", F.when(F.isnotnull("followers"), F.col("audience"))
        )
    )


def score_fraud(signal_counts: DataFrame) -> DataFrame:
    """Compute each creator's signal ratios and a score from 0 to 1 per fraud type and overall.

    ``main_sign`` is the highest-scoring fraud type, or "none" if all scores are 0.
    """
    signal_counts = materialize(signal_counts)
    signal_quartiles = signal_counts.agg(
        *(
            F.percentile_approx(signal.level(), [0.25, 0.5, 0.75])
            for signal in SIGNALS.values()
        )
    ).first()

    scores_by_type = {fraud_type: [F.lit(0.0)] for fraud_type in FRAUD_TYPES}
    for signal, quartiles in zip(SIGNALS.values(), signal_quartiles):
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        robust_std = max((q3 - q1) / _NORMAL_IQR, _MIN_SPREAD)
        excess = ((signal.level() - median) / robust_std - _NOTABLE) / (
            _ALARMING - _NOTABLE
        )
        scores_by_type[signal.sign].append(1 - F.pow(F.lit(0.5), excess))

    max_score = F.greatest(*FRAUD_TYPES)
    no_fraud_score = F.lit(1.0)
    for fraud_type in FRAUD_TYPES:
        no_fraud_score *= 1 - F.col(fraud_type)
    return signal_counts.select(
        "creator_id",
        "ticks",
        "clicks",
        *(signal.ratio().alias(name) for name, signal in SIGNALS.items()),
        *(
            F.greatest(*scores).alias(fraud_type)
            for fraud_type, scores in scores_by_type.items()
        ),
    ).withColumns(
        {
            "fraud_score": 1 - no_fraud_score,
            "main_sign": F.coalesce(
                F.when(max_score == 0, "none"),
                *(
                    F.when(F.col(fraud_type) == max_score, fraud_type)
                    for fraud_type in FRAUD_TYPES
                ),
            ),
        }
    )


def ad_fraud_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Score creators for bought viewers, bot clicks and banners billed while off air.

    ``fraud_score`` ranges from 0 to 1, and scores above 0.5 should be reviewed. ``main_sign`` is
    the fraud type to investigate first.
    """
    return score_fraud(aggregate_signal_counts(open_run(spark, data_dir, as_of)))
