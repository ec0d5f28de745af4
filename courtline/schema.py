"""Column layouts, feature order and site constants shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Default site the landed pages come from; every job takes it as an argument.
BASE_URL = "https://hoopsarchive.example"
LEAGUE_INDEX_URL = BASE_URL + "/leagues/"

# Months that have schedule pages, in season order (October to June).
SEASON_MONTHS = [
    "october", "november", "december", "january", "february",
    "march", "april", "may", "june",
]

# Oldest season (by the year it ends) that link discovery keeps.
FIRST_SEASON_YEAR = 1977

IDENTITY_COLUMNS = ["game_url", "game_date", "season", "home_team", "away_team", "team"]

BASIC_STATS = [
    "fg", "fga", "fg_pct", "fg3", "fg3a", "fg3_pct", "ft", "fta", "ft_pct",
    "orb", "drb", "trb", "ast", "stl", "blk", "tov", "pf", "pts",
]
ADVANCED_STATS = [
    "ts_pct", "efg_pct", "fg3a_per_fga_pct", "fta_per_fga_pct", "orb_pct", "drb_pct",
    "trb_pct", "ast_pct", "stl_pct", "blk_pct", "tov_pct", "usg_pct", "off_rtg", "def_rtg",
]
# Four-factor output column -> data-stat of the commented four_factors table.
FOUR_FACTOR_STATS = {
    "ff_pace": "pace",
    "ff_efg_pct": "efg_pct",
    "ff_tov_pct": "tov_pct",
    "ff_orb_pct": "orb_pct",
    "ff_ft_rate": "ft_rate",
    "ff_off_rtg": "off_rtg",
}
LINE_SCORE_COLUMNS = ["q1_points", "q2_points", "q3_points", "q4_points", "total_points"]

GAME_COLUMNS = (
    IDENTITY_COLUMNS + BASIC_STATS + ADVANCED_STATS + list(FOUR_FACTOR_STATS) + LINE_SCORE_COLUMNS
)

# Header labels of per-game files, in the order of GAME_COLUMNS.
GAME_LABELS = [
    "Game URL", "Game Date", "NBA Season", "Home Team", "Away Team", "Team",
    "FG", "FGA", "FG%", "3P", "3PA", "3P%", "FT", "FTA", "FT%",
    "ORB", "DRB", "TRB", "AST", "STL", "BLK", "TOV", "PF", "PTS",
    "TS%", "eFG%", "3PAr", "FTr", "ORB%", "DRB%", "TRB%", "AST%", "STL%", "BLK%", "TOV%", "USG%", "ORtg", "DRtg",
    "Pace", "eFG% (FF)", "TOV% (FF)", "ORB% (FF)", "FT/FGA", "ORtg (FF)",
    "Q1 Points", "Q2 Points", "Q3 Points", "Q4 Points", "Total Points",
]

INT_COLUMNS = frozenset(
    ["fg", "fga", "fg3", "fg3a", "ft", "fta", "orb", "drb", "trb", "ast", "stl", "blk",
     "tov", "pf", "pts"] + LINE_SCORE_COLUMNS
)
STRING_COLUMNS = frozenset(["game_url", "season", "home_team", "away_team", "team"])


def game_column_type(name: str) -> T.DataType:
    if name == "game_date":
        return T.DateType()
    if name in STRING_COLUMNS:
        return T.StringType()
    if name in INT_COLUMNS:
        return T.IntegerType()
    return T.DoubleType()


GAME_SCHEMA = T.StructType([T.StructField(c, game_column_type(c)) for c in GAME_COLUMNS])
GAME_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in GAME_COLUMNS])

LABEL = "pts"
# Model input, in the order every stored model expects.
FEATURES = [
    "fga", "fg_pct", "fg3", "fg3a", "fg3_pct", "ft", "fta", "ft_pct", "orb", "drb", "trb",
    "ast", "stl", "blk", "tov", "pf", "efg_pct", "fg3a_per_fga_pct", "fta_per_fga_pct",
    "orb_pct", "tov_pct", "def_rtg", "ff_pace", "ff_efg_pct", "ff_tov_pct", "ff_orb_pct",
    "ff_ft_rate",
]
# Display labels of the features, as stored with each model.
FEATURE_LABELS = [
    "FGA", "FG%", "3P", "3PA", "3P%", "FT", "FTA", "FT%", "ORB", "DRB", "TRB", "AST", "STL",
    "BLK", "TOV", "PF", "eFG%", "3PAr", "FTr", "ORB%", "TOV%", "DRtg", "Pace", "eFG% (FF)",
    "TOV% (FF)", "ORB% (FF)", "FT/FGA",
]

# Model keys in training order; the scaler is stored beside them.
SCALER_KEY = "feature_scaler"
MODEL_KEYS = [
    "linear_regression", "ridge_regression", "lasso_regression", "sgdregressor",
    "support_vector_regression", "multi-layer_perceptron",
]

MODEL_STORE_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("feature_names", T.ArrayType(T.StringType())),
    T.StructField("center", T.ArrayType(T.DoubleType())),
    T.StructField("scale", T.ArrayType(T.DoubleType())),
    T.StructField("coef", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("hidden_coef", T.ArrayType(T.DoubleType())),
    T.StructField("hidden_bias", T.ArrayType(T.DoubleType())),
    T.StructField("output_coef", T.ArrayType(T.DoubleType())),
    T.StructField("trained_at", T.TimestampType()),
])
