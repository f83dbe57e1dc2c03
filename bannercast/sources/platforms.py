"""Platform-specific configuration, so that all broadcast platforms can share one query plan."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class TableMapping:
    """A platform's source table and its mapping from canonical to source column names."""

    table: str
    columns: Mapping[str, str]


@dataclass(frozen=True)
class Platform:
    """Source configuration for a broadcast platform.

    Attributes:
        account_column: The ``creator_info`` column holding a creator's channel id on this platform.
        keeps_unlisted: Whether to keep samples whose category is missing from the category table.
        follower_path: JSON key path to the follower count in a follower response.
    """

    name: str
    account_column: str
    broadcasts: TableMapping
    samples: TableMapping
    categories: TableMapping
    keeps_unlisted: bool
    follower_path: tuple[str, ...]


def _table_mapping(table: str, **columns: str) -> TableMapping:
    return TableMapping(table, columns)


TWITCH = Platform(
    name="twitch",
    account_column="twitch_id",
    broadcasts=_table_mapping(
        "twitch_stream",
        stream_id="stream_id",
        streamer_id="streamer_id",
        started_at="started_at",
    ),
    samples=_table_mapping(
        "twitch_stream_detail",
        stream_id="stream_id",
        viewer="viewer",
        game_id="game_id",
        sampled_at="sampled_at",
    ),
    categories=_table_mapping(
        "twitch_game",
        game_id="game_id",
        game_name="game_name",
        game_name_kr="game_name_kr",
    ),
    keeps_unlisted=False,
    follower_path=("total",),
)

AFREECA = Platform(
    name="afreeca",
    account_column="afreeca_id",
    broadcasts=_table_mapping(
        "afreeca_broad",
        stream_id="broad_id",
        streamer_id="user_id",
        started_at="created_at",
    ),
    samples=_table_mapping(
        "afreeca_broad_detail",
        stream_id="broad_id",
        viewer="view_count",
        game_id="broad_category",
        sampled_at="created_at",
    ),
    categories=_table_mapping(
        "afreeca_category",
        game_id="category_id",
        game_name="category_name_kr",
        game_name_kr="category_name_kr",
    ),
    keeps_unlisted=True,
    follower_path=("station", "upd", "fan_cnt"),
)

PLATFORMS = (TWITCH, AFREECA)
SAMPLE_TABLES = tuple(platform.samples.table for platform in PLATFORMS)
