"""Test fuzzy name matching against brute-force reference implementations."""

from collections import defaultdict
from itertools import combinations

import pytest

from terracetalk.quality.duplicates import duplicate_entity_clusters
from terracetalk.quality.matching import lineup_fuzzy_matches
from tests.support import (
    reference_connected_components,
    edit_distance,
    collect_rows,
    run_sql,
)

pytestmark = pytest.mark.parametrize("fixture", ["awkward_source", "medium_source"])


def key(name):
    return (name or "").strip().lower()


def test_fuzzy_matches_unmatched_players_to_nearest_entity(spark, request, fixture):
    source = request.getfixturevalue(fixture)
    names = dict(collect_rows(run_sql(source, "SELECT id, name FROM entities")))
    lineup_rows = collect_rows(
        run_sql(source, "SELECT player_key FROM {{clean_lineups}}")
    )
    keys = [(entity_id, key(name)) for entity_id, name in names.items() if key(name)]
    expected = []
    for player in {player for (player,) in lineup_rows} - {
        "",
        *map(key, names.values()),
    }:
        distance, best_id = min(
            (edit_distance(player, name), entity_id) for entity_id, name in keys
        )
        match = (
            (best_id, names[best_id], distance) if distance <= 2 else (None, None, None)
        )
        expected.append((player, *match))
    assert sorted(collect_rows(lineup_fuzzy_matches(spark, source))) == sorted(expected)


def test_duplicates_are_clustered_within_teams(spark, request, fixture):
    source = request.getfixturevalue(fixture)
    entities = collect_rows(
        run_sql(source, "SELECT id, name, team_name FROM {{described_entities}}")
    )
    entities_by_team = defaultdict(list)
    for entity_id, name, team in entities:
        if key(name) and key(team):
            entities_by_team[key(team)].append((entity_id, key(name)))
    matches = [
        (a, b)
        for team_entities in entities_by_team.values()
        for (a, name_a), (b, name_b) in combinations(team_entities, 2)
        if edit_distance(name_a, name_b) <= 2
    ]
    expected = reference_connected_components(
        (entity_id for entity_id, *_ in entities), matches
    )
    assert sorted(collect_rows(duplicate_entity_clusters(spark, source))) == sorted(
        expected
    )
