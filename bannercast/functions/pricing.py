"""Expected impressions and cost of a banner on a channel.

Both formulas multiply by exposure last, so only one inexact operation precedes the rounding.
"""

from pyspark.sql import Column

from bannercast.functions.numeric import round_whole
from bannercast.rules import Rules


def expected_impressions(
    airtime: Column, viewers: Column, exposure: Column, rules: Rules
) -> Column:
    """Estimate impressions for a typical broadcast, assuming every viewer sees every ad tick."""
    return round_whole(
        airtime.cast("double") * viewers * rules.ticks_per_hour * exposure
    )


def expected_cost(viewers: Column, exposure: Column, rules: Rules) -> Column:
    """Estimate the cost per broadcast hour."""
    return round_whole(
        viewers.cast("double") * (rules.ticks_per_hour * rules.unit_price) * exposure
    )
