"""Test transfer history, as-of squad mentions and the hype backtest against reference results."""

from collections import defaultdict
from datetime import timedelta

from terracetalk import open_tables
from terracetalk.insights.backtest import hype_result_backtest
from terracetalk.insights.squads import squad_mentions_as_of
from terracetalk.jobs.transfers import lineup_as_of, player_transfer_history
from terracetalk.plans.reports import build_league_roster
from terracetalk.windows import DAY, daily_cutoff
from tests.samples import jan_utc, golden_tables
from tests.support import (
    assert_matches_definition,
    collect_rows,
    run_sql,
    read_source_rows,
)
from tests.test_lineup_files import reference_listings


def lineup_file(file_id, received_at, *teams):
    content = "team,player\n" + "".join(f"{team},Ana One\n" for team in teams)
    return file_id, "bundesliga", content, jan_utc(received_at)


def reference_spells(source):
    received_at = {row[0]: row[3] for row in read_source_rows(source, "lineup_files")}
    listings = defaultdict(list)
    spells = defaultdict(list)
    for file_id, row_no, league, team, _, team_key, player_key in reference_listings(
        source
    ):
        listings[league, player_key].append((file_id, row_no, team_key, team))
    for player, rows in listings.items():
        for as_of in sorted({received_at[listing[0]] for listing in rows}):
            file_id, _, team_key, team = max(
                row for row in rows if received_at[row[0]] <= as_of
            )
            if not spells[player] or spells[player][-1][0] != team_key:
                spells[player].append((team_key, team, as_of, file_id))
    return spells


def test_transfer_history_and_as_of_squads_match_expected_rows(spark, make_source):
    files = [
        lineup_file(2, "02 00:00", "Beta FC", "Alpha FC"),
        lineup_file(1, "03 00:00", "Older and late"),
        lineup_file(3, "04 00:00", " ALPHA FC"),
        lineup_file(4, "28 12:00", "Overruled at once"),
        lineup_file(5, "28 12:00", "Beta FC "),
        lineup_file(6, "29 06:00"),
        lineup_file(7, "29 12:00", "Alpha FC"),
    ]
    source = make_source(**golden_tables() | {"lineup_files": files})
    history_df = player_transfer_history(spark, source)
    assert sorted(collect_rows(history_df.drop("league", "player_key"))) == [
        (1, "alpha fc", "Alpha FC", None, jan_utc("02 00:00"), jan_utc("28 12:00"), 2),
        (
            2,
            "beta fc",
            "Beta FC ",
            "alpha fc",
            jan_utc("28 12:00"),
            jan_utc("29 12:00"),
            5,
        ),
        (3, "alpha fc", "Alpha FC", "beta fc", jan_utc("29 12:00"), None, 7),
    ]
    roster_df = build_league_roster(
        open_tables(spark, source), lineup=lineup_as_of(history_df, jan_utc("28 12:00"))
    )
    assert collect_rows(roster_df.select("entity_id", "team_name")) == [(2, "Beta FC ")]
    assert sorted(collect_rows(squad_mentions_as_of(spark, source))) == [
        ("bundesliga", "alpha fc", jan_utc("29 09:00"), 1, 1, 1, 0, 0, 1, 11),
        ("bundesliga", "beta fc", jan_utc("29 09:00"), 1, 1, 0, 0, 1, 1, 4),
    ]


def test_transfer_history_matches_brute_force(spark, medium_source):
    expected = []
    for player, spells in reference_spells(medium_source).items():
        prev_team_keys = [None, *(s[0] for s in spells)]
        end_times = [*(s[2] for s in spells[1:]), None]
        for i, (team_key, team, start, file_id) in enumerate(spells):
            expected.append(
                (
                    *player,
                    i + 1,
                    team_key,
                    team,
                    prev_team_keys[i],
                    start,
                    end_times[i],
                    file_id,
                )
            )
    assert sorted(
        collect_rows(player_transfer_history(spark, medium_source))
    ) == sorted(expected)


def test_squad_mentions_match_brute_force(spark, medium_source):
    player_mentions_sql = """
        SELECT league, entity_name, tweet_date, sentiment_id, positive_id, negative_id, tweet_id,
            coalesce(retweet_count, 0) + coalesce(like_count, 0) + coalesce(reply_count, 0)
        FROM {{mention_rows}} JOIN {{league_entities}} USING (entity_id)
        WHERE lower(entity_type) IS DISTINCT FROM 'team'
            AND entity_name IS NOT NULL AND tweet_date IS NOT NULL
    """
    spells = reference_spells(medium_source)
    mentions_by_team_day = defaultdict(list)
    for (
        league,
        name,
        tweet_date,
        sentiment_id,
        positive_id,
        negative_id,
        *tweet_fields,
    ) in collect_rows(run_sql(medium_source, player_mentions_sql)):
        player = name.strip().lower()
        if team_keys := [
            key for key, _, start, _ in spells[league, player] if start <= tweet_date
        ]:
            transferred_id = (
                sentiment_id if team_keys[-1] != spells[league, player][-1][0] else None
            )
            group_key = league, team_keys[-1], daily_cutoff(tweet_date) + DAY
            mentions_by_team_day[group_key].append(
                (
                    player,
                    sentiment_id,
                    positive_id,
                    negative_id,
                    transferred_id,
                    *tweet_fields,
                )
            )
    expected = []
    for group_key, rows in mentions_by_team_day.items():
        *id_columns, engagement = zip(*rows)
        expected.append(
            (
                *group_key,
                *(len(set(ids) - {None}) for ids in id_columns),
                sum(engagement),
            )
        )
    assert sorted(collect_rows(squad_mentions_as_of(spark, medium_source))) == sorted(
        expected
    )


def test_backtest_excludes_late_arriving_data(spark, make_source):
    tables = golden_tables()
    cutoff = jan_utc("29 09:00")
    for table in ("vw_tweets", "tweet_about_entities", "twitter_sentiments"):
        tables[table] = [
            (*row[:-1], cutoff - timedelta(seconds=0.5)) for row in tables[table]
        ]
    tables["twitter_sentiments"].append((99, 106, "positive", 1.0, cutoff))
    tables["games"] = [
        *[(1, cutoff, 1, 99, 1, 0), (2, jan_utc("29 15:00"), 2, 1, 0, 3)],
        (3, jan_utc("30 08:00"), 1, 2, 1, 1),
        *[(4, cutoff, 1, 1, 1, 0), (5, None, 1, 2, 1, 0), (6, cutoff, 1, 2, None, 0)],
    ]
    result_df = hype_result_backtest(spark, make_source(**tables)).drop("kickoff_at")
    assert sorted(collect_rows(result_df)) == [
        (1, cutoff, 4, 0, 47.66, None, None, "home", None, None),
        (2, cutoff, 2, 4, 25.08, 47.66, "away", "away", True, 1.0),
        (3, cutoff, 4, 2, 47.66, 25.08, "home", "draw", False, 0.5),
    ]


def test_backtest_matches_definition(spark, medium_source):
    result_df = hype_result_backtest(spark, medium_source)
    assert_matches_definition(result_df, medium_source, "hype_result_backtest")
