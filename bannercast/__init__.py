"""Advertising analytics for live broadcasts, built on Spark DataFrames."""

from bannercast.plans.run import ProfileRun
from bannercast.rules import Rules
from bannercast.sources.tables import Sources

__all__ = ["ProfileRun", "Rules", "Sources"]
