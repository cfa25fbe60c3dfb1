"""Small source tables for tests. All names, files and numbers are synthetic."""

import inspect
import random
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from terracetalk.schemas import SOURCE_SCHEMAS
from terracetalk.windows import TimeWindow

Rows = list[tuple]


def jan_utc(day_and_time: str) -> datetime:
    """Parse a day and time, such as ``"29 12:00"``, as a UTC timestamp in January 2024."""
    return datetime.fromisoformat(f"2024-01-{day_and_time}").replace(tzinfo=UTC)


# Dates and timestamps assumed by the SQL definitions.
RUN_TIME = jan_utc("29 12:00")
CUMULATIVE_WINDOW = TimeWindow(jan_utc("19 19:30"), jan_utc("29 09:00"))
TRAILING_WINDOW = TimeWindow(jan_utc("28 09:00"), jan_utc("29 09:00"))
FORECAST_DAYS = (date(2024, 1, 24), date(2024, 1, 30))
TRAINING_END = jan_utc("22 00:00")
SYNC_WATERMARKS = [jan_utc("27 09:00"), jan_utc("28 09:00"), jan_utc("29 09:00")]


def sample_time_kwargs(query: Callable) -> dict[str, object]:
    """Return the time keyword arguments that align ``query`` with its SQL definition."""
    trailing_queries = {
        "single_pattern_metrics",
        "half_window_comparison",
        "silent_entities",
    }
    kwargs = {
        "as_of": RUN_TIME,
        "window": (
            TRAILING_WINDOW if query.__name__ in trailing_queries else CUMULATIVE_WINDOW
        ),
        "train_before": TRAINING_END,
        **dict(zip(("first_day", "last_day"), FORECAST_DAYS)),
    }
    return {
        name: kwargs[name]
        for name in kwargs.keys() & inspect.signature(query).parameters
    }


def write_rows(path: Path, table: str, rows: Rows) -> None:
    schema = to_arrow_schema(SOURCE_SCHEMAS[table])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, tables: dict[str, Rows]) -> str:
    for table in SOURCE_SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def entity(
    entity_id, name=None, kind="player", tags=None, active=True, place=(None,) * 3
) -> tuple:
    return entity_id, name, kind, tags, active, "football", *place, None


def links_of(tweets: list[list[int | None]]) -> Rows:
    """Build tweet-entity link rows from one list of mentioned entity IDs per tweet."""
    pairs = [
        (tweet_id, entity_id)
        for tweet_id, entity_ids in enumerate(tweets)
        for entity_id in entity_ids
    ]
    return [(link_id, *pair, jan_utc("10 12:00")) for link_id, pair in enumerate(pairs)]


def golden_tables() -> dict[str, Rows]:
    """Return one day of Bundesliga data, small enough to compute expected results by hand."""
    arrived_at = jan_utc("29 10:00")
    tweets = [
        (10, jan_utc("28 09:00"), 1, 10, None),
        (11, jan_utc("28 21:00"), 2, None, 2),
        (12, jan_utc("29 08:59:59"), 3, 8, 1),
        (13, jan_utc("29 09:00"), 100, 100, 100),
    ]
    tweets_by_entity = {1: [10, 11, 12, 13], 2: [10, 11, 12], 3: [12], 4: [12], 5: [12]}
    links = [
        (tweet_id, entity_id)
        for entity_id, tweet_ids in tweets_by_entity.items()
        for tweet_id in tweet_ids
    ]
    sentiments = [
        (100, "positive", 1.0),
        (100, "negative", 0.5),
        (101, "positive", None),
        (102, "mixed", 0.75),
        (103, "positive", 1.0),
        (104, "positive", 0.5),
        (105, "neutral", 0.25),
        (107, "neutral", 0.5),
        (108, "neutral", 0.5),
        (109, "neutral", 0.5),
    ]
    lineup = [
        ("Alpha FC", "Ana One"),
        ("Alpha FC", "Cy Three"),
        ("Beta FC", " ANA ONE "),
    ]
    return {
        "entities": [
            entity(1, "Alpha FC", "team", '["Bundesliga"]'),
            entity(2, "Ana One", "player", '["Old Club", "Bundesliga"]'),
            entity(3, "Bo Two", "player", '["Alpha FC", "2. Bundesliga"]'),
            entity(4, "Beta FC", "team"),
            entity(5, "Cy Three", "player", '["Alpha FC", "Bundesliga"]', active=False),
        ],
        "vw_tweets": [(*tweet, arrived_at) for tweet in tweets],
        "tweet_about_entities": [
            (n, *link, arrived_at) for n, link in enumerate(links, 100)
        ],
        "twitter_sentiments": [
            (n, *row, arrived_at) for n, row in enumerate(sentiments, 1)
        ],
        "lineups": [
            (n, "bundesliga", *row)
            for n, row in enumerate([*lineup, ("Gamma FC", None)])
        ],
        "lineup_files": [(1, "bundesliga", GOLDEN_LINEUP_CSV, arrived_at)],
    }


GOLDEN_LINEUP_CSV = """\
Team,Player
Alpha FC,Ana One
Alpha FC,Cy Three
Beta FC," ANA ONE "
Gamma FC,
"""

_CLUBS = ["Alpha FC", "Bärenau, Old Boys", "Čerta 07", "Delta United", "zeta town"]
_LEAGUES = ["bundesliga", "champions_league"]
_BOUNDARY_TIMES = [
    "19 19:30",
    "24 14:15",
    "26 09:00",
    "26 19:30",
    "28 09:00",
    "28 21:00",
    "29 09:00",
]


def edge_case_tables(seed: int = 7) -> dict[str, Rows]:
    """Generate tables with many nulls, duplicates, ties, boundary values and orphaned keys."""
    rng = random.Random(seed)
    entities = _edge_case_entities(rng)
    tweets = _edge_case_tweets(rng)
    links = _edge_case_links(rng, entities, tweets)
    entity_ids = [row[0] for row in entities]
    kickoffs = [
        jan_utc("27 14:30"),
        jan_utc("28 09:00"),
        jan_utc("28 19:00"),
        jan_utc("25 14:15"),
        None,
    ]
    return {
        "entities": entities,
        "vw_tweets": tweets,
        "tweet_about_entities": links,
        "twitter_sentiments": _edge_case_sentiments(rng, links),
        "lineups": [
            (
                line,
                rng.choice(_LEAGUES),
                _random_name_variant(rng, rng.choice(_CLUBS)),
                _random_name_variant(rng, row[1]),
            )
            for line, row in enumerate(rng.choices(entities, k=120))
        ],
        "watchlists": [
            (
                rng.randrange(4),
                rng.choice([*entity_ids[:8], None, -1]),
                rng.choice(kickoffs),
            )
            for _ in range(60)
        ],
        "metric_sheets": _edge_case_sheets(rng, entities),
        "report_requests": _edge_case_requests(),
    }


def _random_name_variant(rng: random.Random, name: str | None) -> str | None:
    """Simulate manual entry of a name: varied case, stray whitespace or a missing value."""
    if name is None or rng.random() < 0.1:
        return rng.choice([None, "", "NA", " NA", "null", " "])
    return rng.choice([name, name, name.upper(), f"\t{name}\N{NO-BREAK SPACE}"])


def _edge_case_entities(rng: random.Random) -> Rows:
    competitions = [
        '"Bundesliga"',
        '"2. Bundesliga"',
        '"UEFA Champions League"',
        '"bundesliga"',
    ]
    edge_case_tags = [
        None,
        "[]",
        '[null, "Bundesliga"]',
        '[1904, "Champions League"]',
        '["Bundesliga"',
    ]
    edge_case_tags += [
        '{"in": "Bundesliga"}',
        '["Alph\\u0061 FC", "Bundesliga", "Bundesliga"]',
    ]
    edge_case_tags += [
        '["Alpha FC", ["Bundesliga"]]',
        '["Alpha FC", "Bundesliga"] and more',
    ]

    def random_location() -> tuple:
        return tuple(rng.choice(["North", "north", "", None]) for _ in range(3))

    rows = [
        entity(
            entity_id,
            club,
            "team",
            '["Bundesliga", "Champions League"]',
            place=random_location(),
        )
        for entity_id, club in enumerate(_CLUBS, 1)
    ]
    for entity_id in [762, 825, 841, 3191, 2**40, *range(10, 55)]:
        name = rng.choice([f"Person {entity_id % 35}"] * 8 + [rng.choice(_CLUBS), None])
        kind = rng.choice(["player"] * 5 + ["coach", "Team", "team ", None])
        tags = f'["{rng.choice(_CLUBS)}", {", ".join(rng.sample(competitions, 2))}]'
        if entity_id > 20 and edge_case_tags:
            tags = edge_case_tags.pop()
        active = rng.choice([True] * 10 + [False, None])
        rows.append(
            entity(
                entity_id,
                _random_name_variant(rng, name),
                kind,
                tags,
                active,
                random_location(),
            )
        )
    return rows


def _random_delay(rng: random.Random) -> timedelta:
    hours = rng.choice([0, 0, 0, 0, 0.25, 0.5, 0.5, 1, 1, 24, 60, -1, -24])
    return timedelta(hours=hours, microseconds=rng.choice([0, 0, 0, 1, -1]))


def _edge_case_tweets(rng: random.Random) -> Rows:
    def random_post_time() -> datetime:
        if rng.random() < 0.3:
            return jan_utc(rng.choice(_BOUNDARY_TIMES)) - timedelta(
                microseconds=rng.randrange(2)
            )
        return jan_utc("30 00:00") - timedelta(
            minutes=15 * int(rng.expovariate(1 / 400))
        )

    rows = []
    for tweet_id in range(2**60, 2**60 + 400):
        posted_at = random_post_time()
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            counters = (
                rng.choice([None, -1, 0, 0, 3, rng.randrange(900)]) for _ in range(3)
            )
            reported_time = rng.choice(
                [posted_at] * 8 + [random_post_time(), random_post_time(), None]
            )
            rows += [
                (tweet_id, reported_time, *counters, posted_at + _random_delay(rng))
            ] * rng.choice([1, 1, 1, 2])
    return rng.sample(rows, len(rows))


def _edge_case_links(rng: random.Random, entities: Rows, tweets: Rows) -> Rows:
    entity_ids = [1] * 25 + [row[0] for row in entities[:-3]] + [None, None, -1]
    rows = []
    for link_id in range(1000):
        tweet_id, *_, fetched_at = rng.choice(tweets)
        tweet_fk = rng.choice([tweet_id] * 30 + [None, 5])
        rows.append(
            (link_id, tweet_fk, rng.choice(entity_ids), fetched_at + _random_delay(rng))
        )
    return rows


def _edge_case_sentiments(rng: random.Random, links: Rows) -> Rows:
    labels = (
        ["negative"] * 12
        + ["positive"] * 4
        + ["neutral", "neutral", "Positive", "", None]
    )
    rows = []
    for sentiment_id in rng.sample(range(5000), 1200):
        link_id, *_, linked_at = rng.choice(links)
        confidence = rng.choice([None, 0.0, 1.0, 75.0, rng.random(), rng.random()])
        link_fk = rng.choice([link_id] * 30 + [None, -1])
        row = (
            sentiment_id,
            link_fk,
            rng.choice(labels),
            confidence,
            linked_at + _random_delay(rng),
        )
        rows += [row] * rng.choice([1, 1, 1, 1, 3])
    return rng.sample(rows, len(rows))


def _edge_case_sheets(rng: random.Random, entities: Rows) -> Rows:
    numeric_cells = [
        "7",
        " 12 ",
        "12.5",
        "+3",
        "12e1",
        "-1",
        "2500",
        "0.5",
        "-2.5",
        "1e999",
        ".5",
        "5.",
    ]
    zero_or_invalid = ["0", None, "", "12d", "12,000", "NaN", "Infinity"]
    rows = []
    for row_id in range(200):
        entity_id, name, *_ = rng.choice([*entities, (None, "Nobody")])
        counts = rng.choices(
            rng.choice([zero_or_invalid, numeric_cells + zero_or_invalid]), k=8
        )
        if rng.random() < 0.2:
            counts[:2] = "1", "-1"
        sheet = rng.choice(["big"] * 5 + [f"desk {row_id % 12}"])
        team = _random_name_variant(rng, rng.choice(_CLUBS))
        league = rng.choice([*_LEAGUES, None])
        rows.append((row_id, sheet, league, team, entity_id, name, *counts))
    return rng.sample(rows, len(rows))


def _edge_case_requests() -> Rows:
    requests = [
        (
            "bundesliga",
            ["%Bundesliga%", "%liga%"],
            "cumulative",
            jan_utc("26 09:00"),
            9,
        ),
        (
            "bundesliga",
            ["%Bundesliga%", "%liga%"],
            "cumulative",
            jan_utc("26 09:00"),
            9,
        ),
        ("bundesliga", ["%_undesliga%", None], None, jan_utc("26 08:59:59"), None),
        (
            "champions_league",
            ["%\\Champions%", "%\\"],
            "trailing_24h",
            jan_utc("29 12:00"),
            0,
        ),
        (
            "champions_league",
            ["%\\\\u%", "%100\\%%"],
            "Trailing_24h",
            jan_utc("28 23:00"),
            23,
        ),
        (
            "champions_league",
            [],
            "trailing_24h",
            jan_utc("30 00:00") + timedelta(days=60),
            9,
        ),
        ("Bundesliga", ["%"], "trailing_24h", jan_utc("29 12:00"), 9),
        (None, None, "cumulative", jan_utc("29 12:00"), 24),
        ("bundesliga", ["%"], "cumulative", jan_utc("29 12:00"), -1),
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests, 1)]
