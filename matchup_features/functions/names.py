"""Team-name cleaning as Spark column expressions.

Raw team names arrive in many spellings: club codes, full names, nicknames, and any of those wrapped
in whitespace of several kinds. Every name is first stripped of that whitespace and then looked up,
exactly and case-sensitively, in a fixed alias table for its league. The lookups are literal maps, so
they run inside whole-stage code generation with no join and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchup_features.functions._columns import as_column

# Characters stripped from either end of a team name: the Unicode whitespace set of Python's
# str.strip(), given as inclusive code-point ranges.
WHITESPACE_RANGES = [
    (0x0009, 0x000D),
    (0x001C, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
]
WHITESPACE = "".join(chr(c) for lo, hi in WHITESPACE_RANGES for c in range(lo, hi + 1))

# Baseball: every spelling that resolves to each club code. Each code resolves to itself except WSH,
# which is only ever a result: a raw "WSH" resolves to no club. Tigers, Astros and Royals have no
# nickname entry.
MLB_CLUB_SPELLINGS = {
    "ARI": ["ARI", "Arizona Diamondbacks", "ARZ", "AZ", "D-backs", "Diamondbacks"],
    "ATL": ["ATL", "Atlanta Braves", "Braves"],
    "BAL": ["BAL", "Baltimore Orioles", "Orioles"],
    "BOS": ["BOS", "Boston Red Sox", "Red Sox"],
    "CHC": ["CHC", "Chicago Cubs", "Cubs"],
    "CHW": ["CHW", "Chicago White Sox", "CWS", "White Sox"],
    "CIN": ["CIN", "Cincinnati Reds", "Reds"],
    "CLE": ["CLE", "Cleveland Guardians", "Guardians", "Indians"],
    "COL": ["COL", "Colorado Rockies", "Rockies"],
    "DET": ["DET", "Detroit Tigers"],
    "HOU": ["HOU", "Houston Astros"],
    "KC": ["KC", "Kansas City Royals", "KCR"],
    "LAA": ["LAA", "Los Angeles Angels", "Angels"],
    "LAD": ["LAD", "Los Angeles Dodgers", "Dodgers"],
    "MIA": ["MIA", "Miami Marlins", "Marlins"],
    "MIL": ["MIL", "Milwaukee Brewers", "Brewers"],
    "MIN": ["MIN", "Minnesota Twins", "Twins"],
    "NYM": ["NYM", "New York Mets", "METS", "Mets", "NY Mets"],
    "NYY": ["NYY", "New York Yankees", "YANKEES", "Yankees"],
    "OAK": ["OAK", "Oakland Athletics", "ATH", "Athletics"],
    "PHI": ["PHI", "Philadelphia Phillies", "Phillies"],
    "PIT": ["PIT", "Pittsburgh Pirates", "Pirates"],
    "SD": ["SD", "San Diego Padres", "SDP", "Padres"],
    "SEA": ["SEA", "Seattle Mariners", "Mariners"],
    "SF": ["SF", "San Francisco Giants", "SFG", "Giants"],
    "STL": ["STL", "St. Louis Cardinals", "Cardinals"],
    "TB": ["TB", "Tampa Bay Rays", "TBR", "Rays"],
    "TEX": ["TEX", "Texas Rangers", "Rangers"],
    "TOR": ["TOR", "Toronto Blue Jays", "Blue Jays"],
    "WSH": ["Washington Nationals", "WAS", "WSN", "Nationals", "WSH Nationals"],
}

# Football: the team codes that resolve to each full team name. Full names themselves are not keys;
# they survive because a name without an entry is kept as it came in. LV and OAK are both the Raiders,
# and LA alone is the Rams.
NFL_TEAM_CODES = {
    "Arizona Cardinals": ["ARI"],
    "Atlanta Falcons": ["ATL"],
    "Baltimore Ravens": ["BAL"],
    "Buffalo Bills": ["BUF"],
    "Carolina Panthers": ["CAR"],
    "Chicago Bears": ["CHI"],
    "Cincinnati Bengals": ["CIN"],
    "Cleveland Browns": ["CLE"],
    "Dallas Cowboys": ["DAL"],
    "Denver Broncos": ["DEN"],
    "Detroit Lions": ["DET"],
    "Green Bay Packers": ["GB"],
    "Houston Texans": ["HOU"],
    "Indianapolis Colts": ["IND"],
    "Jacksonville Jaguars": ["JAX"],
    "Kansas City Chiefs": ["KC"],
    "Las Vegas Raiders": ["LV", "OAK"],
    "Los Angeles Chargers": ["LAC"],
    "Los Angeles Rams": ["LA"],
    "Miami Dolphins": ["MIA"],
    "Minnesota Vikings": ["MIN"],
    "New England Patriots": ["NE"],
    "New Orleans Saints": ["NO"],
    "New York Giants": ["NYG"],
    "New York Jets": ["NYJ"],
    "Philadelphia Eagles": ["PHI"],
    "Pittsburgh Steelers": ["PIT"],
    "San Francisco 49ers": ["SF"],
    "Seattle Seahawks": ["SEA"],
    "Tampa Bay Buccaneers": ["TB"],
    "Tennessee Titans": ["TEN"],
    "Washington Commanders": ["WAS"],
}

# Sentinel team for baseball lines whose club resolves to nothing.
UNKNOWN_CLUB = "0"


def _invert(spellings: dict[str, list[str]]) -> dict[str, str]:
    out: dict[str, str] = {}
    for target, keys in spellings.items():
        for key in keys:
            if key in out:
                raise ValueError(f"alias {key!r} is listed twice")
            out[key] = target
    return out


MLB_ALIASES = _invert(MLB_CLUB_SPELLINGS)
NFL_ALIASES = _invert(NFL_TEAM_CODES)
NFL_FULL_NAMES = frozenset(NFL_TEAM_CODES)


def _literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])


def strip_name(name: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind; inner characters and case stay."""
    return F.btrim(as_column(name), F.lit(WHITESPACE))


def mlb_team(name: Column | str) -> Column:
    """The club code for a raw baseball name, or NULL when the alias table has no entry."""
    return F.try_element_at(_literal_map(MLB_ALIASES), strip_name(name))


def mlb_team_or_unknown(name: Column | str) -> Column:
    """The club code for a raw baseball name, with unresolved or missing names as the sentinel '0'."""
    return F.coalesce(mlb_team(name), F.lit(UNKNOWN_CLUB))


def nfl_team(name: Column | str) -> Column:
    """The full team name for a raw football name; a name without a code entry is kept unstripped."""
    raw = as_column(name)
    return F.coalesce(F.try_element_at(_literal_map(NFL_ALIASES), strip_name(raw)), raw)


def nfl_name_known(name: Column | str) -> Column:
    """Whether a raw football name, once stripped, is one of the codes or one of the full names."""
    stripped = strip_name(name)
    return stripped.isin(list(NFL_ALIASES)) | stripped.isin(sorted(NFL_FULL_NAMES))
