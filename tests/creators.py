"""Input tables described creator by creator. All of them are made up for the tests."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from bannercast.sources.platforms import PLATFORMS, TWITCH, Platform
from tests.support import at, write_tables

# Id, default name and Korean name.
CATEGORIES = [
    ("g1", "Chess", "체스"),
    ("g2", "Music", ""),
    ("g3", "Art", None),
    *((letter, None, letter) for letter in "ABCDEFGHIJK"),
]


@dataclass(frozen=True)
class Broadcast:
    """A broadcast of ``(sample count, category, viewers)`` segments, sampled every ``step`` seconds."""

    stretches: Sequence[tuple[int, str | None, int | None]] = ((18, "g1", 100),)
    start: str = "2024-01-10 20:00:00"
    step: int = 200


@dataclass(frozen=True)
class Creator:
    """A creator whose default values qualify for a profile.

    ``clicks`` holds daily click counts, and ``body`` is the follower response body.
    """

    broadcasts: Sequence[Broadcast] = (Broadcast(),)
    ticks: int = 120
    ticked_at: str = "2024-01-10 20:00:00"
    clicks: Sequence[int] = (1,)
    platforms: Sequence[Platform] = (TWITCH,)
    body: str | None = None


def build_creator_tables(**creators: Creator) -> dict[str, list[tuple]]:
    """Return rows keyed by table name. Each creator's name is also used as their channel id."""
    tables = defaultdict(list, twitch_game=CATEGORIES)
    tables["afreeca_category"] = [
        (game_id, korean_name or name) for game_id, name, korean_name in CATEGORIES
    ]
    for name, creator in creators.items():
        channel_ids = (
            name if platform in creator.platforms else None for platform in PLATFORMS
        )
        tables["creator_info"].append((name, *channel_ids))
        tables["campaign_log"] += [(name, at(creator.ticked_at), "CPM")] * creator.ticks
        for day, clicks in enumerate(creator.clicks):
            tables["click_tracking"] += [
                (name, at("2024-01-10 21:00", 86400 * day))
            ] * clicks
        for platform in creator.platforms:
            if creator.body is not None:
                response = (platform.name, name, at("2024-01-20"), creator.body)
                tables["follower_response"].append(response)
            for index, broadcast in enumerate(creator.broadcasts):
                stream_id = f"{name}/{index}"
                tables[platform.broadcasts.table].append(
                    (stream_id, name, at(broadcast.start))
                )
                tables[platform.samples.table] += _build_samples(stream_id, broadcast)
    return tables


def write_creators(output_dir: Path, **creators: Creator) -> str:
    return write_tables(output_dir, **build_creator_tables(**creators))


def _build_samples(stream_id: str, broadcast: Broadcast) -> list[tuple]:
    samples = [
        (viewers, game_id)
        for count, game_id, viewers in broadcast.stretches
        for _ in range(count)
    ]
    return [
        (stream_id, viewers, game_id, at(broadcast.start, broadcast.step * index))
        for index, (viewers, game_id) in enumerate(samples)
    ]
