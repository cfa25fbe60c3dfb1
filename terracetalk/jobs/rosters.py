"""Load lineups for report jobs from a source table or from one CSV file per league."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from terracetalk.leagues import League
from terracetalk.plans.reports import build_league_roster
from terracetalk.schemas import LINEUPS, MENTION_TABLES
from terracetalk.sources.lineup_files import LineupFileError, scan_lineup_csv
from terracetalk.sources.tables import Tables

LineupPaths = Mapping[str, str] | None


def report_tables(paths: LineupPaths, lineup_table: str = LINEUPS) -> tuple[str, ...]:
    """Return the tables required for reports, omitting the lineup table if ``paths`` is given."""
    return MENTION_TABLES if paths else (*MENTION_TABLES, lineup_table)


class Rosters:
    """Rosters for a set of leagues. ``faults`` holds the errors for missing or invalid files."""

    def __init__(
        self, tables: Tables, leagues: Iterable[League], paths: LineupPaths
    ) -> None:
        self._tables = tables
        self._lineups: dict[League, DataFrame] = {}
        self.faults: dict[League, LineupFileError] = {}
        for league in leagues if paths else ():
            try:
                if league.name not in paths:
                    raise LineupFileError(f"no lineup file was given for {league.name}")
                path = paths[league.name]
                self._lineups[league] = scan_lineup_csv(tables.spark, path, league.name)
            except LineupFileError as error:
                self.faults[league] = error

    def of(self, leagues: Iterable[League]) -> DataFrame:
        """Run :func:`build_league_roster` for ``leagues``, raising if any lineup failed to load."""
        leagues = list(leagues)
        for league in leagues:
            if league in self.faults:
                raise self.faults[league]
        lineups = [
            self._lineups[league] for league in leagues if league in self._lineups
        ]
        lineup = reduce(DataFrame.unionByName, lineups) if lineups else None
        return build_league_roster(self._tables, leagues, lineup)
