"""Business rules for creator profiles, and the join keys shared across tables."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column

from bannercast.functions.clock import subtract_months

# Default as-of timestamp for the named queries.
DEFAULT_AS_OF = datetime(2024, 2, 1, 12)

# Feed intervals: a viewer sample every 200 seconds, a banner tick every 10 minutes.
SAMPLE_SECONDS = 200
TICK_SECONDS = 600
SAMPLES_PER_HOUR = 3600 // SAMPLE_SECONDS
TICKS_PER_HOUR = 3600 // TICK_SECONDS

# Record types in the ad log. Only TICK_TYPE indicates that a banner was displayed.
TICK_TYPE = "CPM"
AD_TYPES = (TICK_TYPE, "CPC", "CPS")

# Ids are unique only within their platform.
CHANNEL_KEY = ("platform", "streamer_id")
BROADCAST_KEY = ("platform", "stream_id")
CATEGORY_KEY = ("platform", "game_id")
PROFILE_KEY = ("platform", "creator_id")


@dataclass(frozen=True)
class Rules:
    """Thresholds and prices that determine profile eligibility and metrics.

    Attributes:
        lookback_months: Length of the lookback window in calendar months.
        ticks_per_hour: Number of ticks in one hour of ad time.
        samples_per_hour: Number of samples in one hour of airtime.
        min_ticks: Exclusive lower bound on a creator's tick count.
        min_exposure: Exclusive lower bound on ad hours per broadcast hour.
        max_exposure: Cap on the published exposure.
        min_mean_samples: Minimum mean number of samples per broadcast for a channel.
        min_category_samples: Minimum samples for a category to be included in the content mix.
        min_share: The content chart is truncated before a category below this percentage.
        coverage: The content chart is truncated once its cumulative share exceeds this percentage.
        other_label: Label of the chart's remainder bucket; Korean for "other".
        day_start_hour: First hour of the hourly chart, chosen to keep overnight hours contiguous.
        top_dayparts: Number of dayparts listed in a profile.
        unit_price: Price per impression.
    """

    lookback_months: int = 1
    ticks_per_hour: int = TICKS_PER_HOUR
    samples_per_hour: int = SAMPLES_PER_HOUR
    min_ticks: int = 6
    min_exposure: float = 0.3
    max_exposure: float = 1.0
    min_mean_samples: int = 18
    min_category_samples: int = 18
    min_share: int = 10
    coverage: int = 80
    other_label: str = "기타"
    day_start_hour: int = 6
    top_dayparts: int = 2
    unit_price: int = 2

    @property
    def longest_lookback(self) -> timedelta:
        """Upper bound on the lookback duration, regardless of month lengths."""
        return timedelta(days=31 * self.lookback_months)

    def cutoff(self, as_of: datetime | Column) -> Column:
        """Return the exclusive start of the lookback window."""
        return subtract_months(as_of, self.lookback_months)


DEFAULT_RULES = Rules()
