"""Tests for the drift audit that a refresh must pass before it is published."""

from bannercast.jobs.drift import measure_drift
from bannercast.plans.profiles import PROFILE_SCHEMA
from bannercast.sources.platforms import PLATFORMS
from tests.support import assert_same_rows, at, make_df


def profiles(spark, **followers_by_platform):
    """Build profiles with the given follower counts per platform and otherwise identical metrics."""
    rows = [
        (platform, count, 1, 1, 1, 1, 1, "c", "o", "{}", "{}", 1, 0.5, str(index))
        for platform, counts in followers_by_platform.items()
        for index, count in enumerate(counts)
    ]
    return make_df(spark, rows, f"platform string, {PROFILE_SCHEMA}")


def test_distance_equal_to_threshold_passes(spark):
    """Guard against precision loss: as doubles, 0.8 - 0.6 > 0.2 and the large counts are equal."""
    old_df = profiles(spark, twitch=[1, 1, 1, 1, 9], afreeca=[2**62] * 3)
    new_df = profiles(
        spark, twitch=[1, 1, 1, 9, 9], afreeca=[2**62] * 2 + [2**62 + 1] * 2
    )
    audit_df = measure_drift(old_df, new_df, PLATFORMS)
    assert audit_df.count() == 18
    assert_same_rows(
        audit_df.filter("distance > 0"),
        [
            ("twitch", "followers", 5, 5, 0.2, True),
            ("afreeca", "followers", 3, 4, 0.5, False),
            ("afreeca", "profiles", 3, 4, 0.25, False),
        ],
    )
