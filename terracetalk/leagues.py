"""Definitions of the leagues that reports support."""

from dataclasses import dataclass


@dataclass(frozen=True)
class League:
    """A competition, with its entity tag patterns and lineup file delimiter."""

    name: str
    title: str
    tag_patterns: tuple[str, ...]
    lineup_separator: str


# Tag patterns are SQL LIKE patterns that select a league's entities by their tags.
BUNDESLIGA = League(
    name="bundesliga",
    title="Bundesliga",
    tag_patterns=("%Bundesliga%",),
    lineup_separator=",",
)
CHAMPIONS_LEAGUE = League(
    name="champions_league",
    title="Champions League",
    tag_patterns=("%UEFA Champions League%", "%Champions League%"),
    lineup_separator=";",
)

LEAGUES = {league.name: league for league in (BUNDESLIGA, CHAMPIONS_LEAGUE)}


def get_league(name: str) -> League:
    """Look up a league by its exact name, raising ``ValueError`` if it is unknown."""
    if name not in LEAGUES:
        raise ValueError(
            f"unknown league {name!r}; expected one of: {', '.join(LEAGUES)}"
        )
    return LEAGUES[name]
