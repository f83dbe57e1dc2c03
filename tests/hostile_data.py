"""Small tables, all made up for the tests, that are as awkward as the schemas allow.

Times lie on a coarse grid, give or take a microsecond, so that ties and rows exactly on a threshold
are common. One creator, one channel and one broadcast hold a large part of the rows.
"""

import json
import random
from datetime import timedelta

from tests.support import at

CUTOFF = at("2024-01-01 12:00:00")
NAMES = [
    "체스",
    "기타",
    "",
    None,
    " padded ",
    'a "quoted", name',
    "back\\slash",
    "two\r\nlines",
    "🎮",
    "Twin",
    "Twin",
    "*",
]
LISTED_GAME_IDS = ["1", "01", "10", "2", "a", "B", "é", "5", "6", "7", "8", "9"]
GAMES = [*LISTED_GAME_IDS, "unlisted", ""]
CHANNELS = [f"ch{index}" for index in range(14)] + ["", "CH1", "ch1 "]
CREATORS = [f"{index:03d}" for index in range(24)] + ["1", "1 "]
FOLLOWER_COUNTS = [
    0,
    7,
    1500,
    -3,
    "42",
    "007",
    12.0,
    "many",
    None,
    True,
    [1],
    2**63,
    2**61 + 1,
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>",
    "[]",
    "{}",
    "null",
    '{"total": 5',
    '{"total": 5} junk',
]


def generate_adversarial_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def add_jitter(ts):
        return ts + timedelta(microseconds=rng.choice([0] * 8 + [1, -1]))

    def corrupt_rows(rows):
        """Inject nulls and duplicate rows, then shuffle."""
        rows = [
            tuple(None if rng.random() < 0.015 else value for value in row)
            for row in rows
        ]
        rows += rng.choices(rows, k=len(rows) // 12)
        rng.shuffle(rows)
        return rows

    def generate_samples(stream_id, start, count, step=200):
        game_id = rng.choice(GAMES)
        baseline = rng.choice([0, 3, 40, 50, 900])
        rows = []
        for position in range(-1, count):
            if rng.random() < (0.03 if step == 200 else 0.4):
                game_id = rng.choice(GAMES)
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2])):
                viewers = rng.choice(
                    [baseline] * 12
                    + [baseline + 1] * 8
                    + [-1, 3 * baseline, baseline + 100]
                )
                ts = add_jitter(start + timedelta(seconds=step * position))
                rows.append(
                    (stream_id, viewers, rng.choice([game_id] * 30 + GAMES[:2]), ts)
                )
        return rows

    day_offsets = [*range(-33, 32, 4), 0, 0, 14, 22, 25, 30, 31]

    def generate_platform_tables():
        broadcasts = [("hot", "ch0", at("2024-01-14 20:00:00"))]
        samples = generate_samples("hot", broadcasts[0][2], 2500, step=50)
        for index in range(130):
            start = add_jitter(
                CUTOFF
                + timedelta(days=rng.choice(day_offsets), hours=rng.choice([0, 1, 11]))
            )
            if index % 25:
                channel = rng.choice([*CHANNELS, "ch0", "ch0", None])
                broadcasts.append(
                    (f"s{index}", channel, rng.choice([start] * 30 + [None]))
                )
            samples += generate_samples(
                f"s{index}", start, rng.choice([0, 3, 17, 18, 40, 60, 90])
            )
        return broadcasts, corrupt_rows(samples)

    twitch_broadcasts, twitch_samples = generate_platform_tables()
    afreeca_broadcasts, afreeca_samples = generate_platform_tables()
    creators = [("000", "ch0", "ch0")] + [
        (
            creator,
            rng.choice([*CHANNELS, None, None]),
            rng.choice([*CHANNELS, *[None] * 9]),
        )
        for creator in CREATORS[1:]
    ]

    ads, clicks = [], []
    for creator, twitch_id, afreeca_id in [*creators, ("unknown", "ch2", None)]:
        start_times = [
            start for _, channel, start in twitch_broadcasts if channel == twitch_id
        ]
        start_times += [
            start for _, channel, start in afreeca_broadcasts if channel == afreeca_id
        ]
        for start in filter(None, start_times):
            for position in range(
                200 if start.hour == 20 else rng.choice([0, 2, 7, 12, 25])
            ):
                ts = add_jitter(
                    start
                    + timedelta(seconds=600 * position + rng.choice([0, 0, 0, 300]))
                )
                ads.append(
                    (creator, ts, rng.choice(["CPM"] * 16 + ["CPC", "cpm", "CPM "]))
                )
            ts = start + timedelta(seconds=rng.choice([-1200, -600, 0, 3550, 9000]))
            for _ in range(
                rng.choice([0, 1, 4, 10, 30]) * (8 if creator == "000" else 1)
            ):
                clicks.append((creator, rng.choice([ts] * 4 + [add_jitter(ts)])))
                ts += timedelta(seconds=rng.choice([0, 5, 10, 10, 10] * 4 + [600]))

    responses = []
    for _ in range(400):
        platform, count = rng.choice(
            ["twitch", "afreeca"] * 9 + ["Twitch"]
        ), rng.choice(FOLLOWER_COUNTS)
        payloads = [
            {"page": {"total": 1}, "total": count},
            {"station": {"upd": {"fan_cnt": count}}},
        ]
        body = json.dumps(payloads[platform == "afreeca"], indent=rng.choice([None, 1]))
        body = rng.choice(
            [body] * 30
            + [json.dumps(payloads[platform == "twitch"]), *MALFORMED_BODIES]
        )
        fetched_at = CUTOFF + timedelta(
            days=rng.choice(day_offsets), hours=rng.choice([0, 0, 12])
        )
        responses.append((platform, rng.choice(CHANNELS[:-3]), fetched_at, body))

    return {
        "creator_info": creators,
        "campaign_log": corrupt_rows(ads),
        "click_tracking": corrupt_rows(clicks),
        "twitch_stream": twitch_broadcasts,
        "twitch_stream_detail": twitch_samples,
        "twitch_game": [
            (game_id, rng.choice(NAMES), name)
            for game_id, name in zip(LISTED_GAME_IDS, NAMES)
        ],
        "afreeca_broad": afreeca_broadcasts,
        "afreeca_broad_detail": afreeca_samples,
        "afreeca_category": list(zip(LISTED_GAME_IDS, reversed(NAMES))),
        "follower_response": responses + responses[:20],
        "snapshot_line": _generate_snapshot_lines(rng),
    }


def _generate_snapshot_lines(rng: random.Random) -> list[tuple]:
    """Generate snapshot file lines, about a quarter of which are deliberately malformed."""

    def maybe_corrupt(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.06 else value

    lines = [("notes.csv", "1,2,3"), ("impress_other.csv", "ch1,1,001")]
    for platform in ("twitch", "afreeca"):
        fact_lines = [
            ",gameNameKr,gameName,streamerId,streamId,viewer,gameId,startDate,hour"
        ] * 2
        for index in range(900):
            fields = [
                maybe_corrupt(str(index), "", "x"),
                rng.choice(["", "", '""', "체스", '"쉼표, ""인용"""', " 공백 "]),
                rng.choice(["", "Chess", "back\\slash", '"x\\"']),
                maybe_corrupt(f"ch{index % 5}", "", '"ch1"', 'c"h', '"ch1" '),
                maybe_corrupt(f"00{index % 2}", "", '""'),
                maybe_corrupt(
                    str(rng.randrange(50)),
                    "",
                    "12.0",
                    "-4",
                    "n/a",
                    "1.5",
                    "2147483648",
                    "+1",
                ),
                maybe_corrupt(rng.choice(["01", "01", "1"]), "", " "),
                maybe_corrupt(
                    "2023-10-05 21:00:00",
                    "",
                    "2023-02-30 00:00:00",
                    "2023-10-05 24:00:00",
                ),
                maybe_corrupt(
                    str(rng.randrange(24)), "", "24", "-1", "7.0", " 7", "007"
                ),
            ]
            line = ",".join(fields)
            fact_lines.append(
                maybe_corrupt(
                    line, "", line + ",extra", line[: rng.randrange(len(line))]
                )
            )
        impression_lines = [
            "streamerId,impression_time,creatorId",
            "ch1,2,",
            "ch1,2,001,x",
            '"ch1,2,001',
        ]
        for _ in range(40):
            hours = rng.choice(
                ["3.5", "12", "0.17", "6.00", "1.", ".5", "-2", "1e2", ""]
            )
            impression_lines.append(
                f"ch{rng.randrange(6)},{hours},{rng.choice(CREATORS[:4])}"
            )
        lines += [(f"meta_data_{platform}.csv", line) for line in fact_lines]
        lines += [(f"impress_{platform}.csv", line) for line in impression_lines]
    numbered_lines = [(line_id, *line) for line_id, line in enumerate(lines)]
    rng.shuffle(numbered_lines)
    return numbered_lines
