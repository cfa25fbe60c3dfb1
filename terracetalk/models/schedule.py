"""Game days for each entity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terracetalk.functions.calendar import utc_date
from terracetalk.functions.tags import TEAM
from terracetalk.operators.entities import with_team_name
from terracetalk.sources.tables import Tables


def get_game_days(tables: Tables) -> DataFrame:
    """Return each ``entity_id`` and ``day`` where the entity or its team is on a game's watchlist.

    ``has_game`` is always true, so it can serve as a match flag after an outer join.
    """
    watchlist_days = tables.watchlists.select(
        "entity_id", utc_date("kickoff_at").alias("day")
    ).dropna()
    entities = with_team_name(tables.entities)
    teams = entities.filter(F.col("entity_type") == TEAM)
    team_days = (
        watchlist_days.join(teams, "entity_id").select("team_name", "day").distinct()
    )
    member_days = entities.join(team_days, "team_name").select("entity_id", "day")
    return (
        watchlist_days.union(member_days).distinct().withColumn("has_game", F.lit(True))
    )
