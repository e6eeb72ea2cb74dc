"""DuckDB SQL stating what each named query returns, one file per query.

The files read the source tables as views named games, batter_stats, pitcher_stats, nfl_games and game_results. They
state each result directly in SQL, independently of the Spark operators, and serve as a check on them.
Three placeholders stand for the fixed lookup tables, which are rendered from the same alias tables the
library uses:

* ``__MLB_ALIASES__``: a relation (raw, team) with the 102 baseball spellings;
* ``__NFL_CODES__``: a relation (raw, team) with the 33 football codes;
* ``__WS__``: a string of the whitespace characters stripped from names.

Three more stand for shared steps kept in files of their own: ``__MLB_CTES__`` and ``__NFL_CTES__``
expand to the common table expressions of each league's pipeline, ``__BOTH_LEAGUES__`` to one table of all games.
"""

from __future__ import annotations

from importlib import resources

from matchup_features.functions.names import MLB_ALIASES, NFL_ALIASES, WHITESPACE


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _relation(mapping: dict[str, str]) -> str:
    rows = ", ".join(f"({_quote(k)}, {_quote(v)})" for k, v in mapping.items())
    return f"(SELECT * FROM (VALUES {rows}) AS t(raw, team))"


def _whitespace() -> str:
    return "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def _fragment(name: str) -> str:
    return resources.files(__name__).joinpath(f"_{name}.sql").read_text()


# Queries whose result is, by definition, another query's result.
SAME_AS = {
    "write_features": "nfl_features",
    "mlb_features_stream": "mlb_features",
    "nfl_features_stream": "nfl_features",
    "merge_home_away": "mlb_features",
}


def render(text: str) -> str:
    text = (text.replace("__MLB_CTES__", _fragment("mlb_ctes").rstrip())
            .replace("__NFL_CTES__", _fragment("nfl_ctes").rstrip())
            .replace("__BOTH_LEAGUES__", _fragment("both_leagues").rstrip()))
    return (text.replace("__MLB_ALIASES__", _relation(MLB_ALIASES))
            .replace("__NFL_CODES__", _relation(NFL_ALIASES))
            .replace("__WS__", _whitespace()))


def load(name: str) -> str:
    """The rendered SQL of one query."""
    source = SAME_AS.get(name, name)
    return render(resources.files(__name__).joinpath(f"{source}.sql").read_text())


def names() -> list[str]:
    files = [p.name[:-4] for p in resources.files(__name__).iterdir()
             if p.name.endswith(".sql") and not p.name.startswith("_")]
    return sorted(files + list(SAME_AS))


def all_queries() -> dict[str, str]:
    return {name: load(name) for name in names()}
