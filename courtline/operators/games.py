"""Per-game file rows: typing, de-duplication with conflict quarantine, validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline import schema as S
from courtline.functions.text import typed
from courtline.sources.tables import read_table, spread

KEY = ["game_url", "team"]


def type_game_rows(raw: DataFrame, *keep: str) -> DataFrame:
    """Type every text column of raw team-game rows, with the columns ``keep`` after them; row count is unchanged."""
    return raw.select(*[typed(F.col(c), S.game_column_type(c)).alias(c) for c in S.GAME_COLUMNS], *keep)


def game_text_typing(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw per-game file row with numbers, dates and nulls typed; repeats kept."""
    return type_game_rows(spread(read_table(spark, folder, "team_games")))


def _versions(typed_rows: DataFrame) -> DataFrame:
    """Per key: the least and greatest full row. Equal means every copy agrees.

    min/max over the row struct aggregate partially in each map task, so a key with
    a huge number of copies still ships one pair per task.
    """
    row = F.struct(*S.GAME_COLUMNS)
    return typed_rows.groupBy(*KEY).agg(
        F.min(row).alias("lo"), F.max(row).alias("hi"), F.count(F.lit(1)).alias("n_rows")
    )


def load_games_of(typed_rows: DataFrame) -> DataFrame:
    """One row per (game_url, team) whose copies all agree; disagreeing keys drop out."""
    v = _versions(typed_rows)
    return v.where(F.col("lo").eqNullSafe(F.col("hi"))).select("lo.*")


def conflicting_keys_of(typed_rows: DataFrame) -> DataFrame:
    v = _versions(typed_rows)
    return v.where(~F.col("lo").eqNullSafe(F.col("hi"))).select(*KEY)


def game_file_load_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed game table rows: exact repeats once, keys with conflicting copies left out."""
    return load_games_of(type_game_rows(spread(read_table(spark, folder, "team_games"))))


def fact_conflicts_of(raw: DataFrame) -> DataFrame:
    """Repeated (game_url, team) keys in raw text rows, with the columns that differ.

    Identical rows are first collapsed with their multiplicity (map-side combined), then
    per key a column differs when its non-null values are not all equal or when nulls
    and non-nulls mix.
    """
    cols = S.GAME_COLUMNS
    distinct_rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    aggs = [F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")]
    for c in cols:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"), F.count(c).alias(f"nn_{c}")]
    per_key = distinct_rows.groupBy(*KEY).agg(*aggs).where(F.col("n_rows") > 1)
    diffs = [
        F.when(
            (F.col(f"lo_{c}") != F.col(f"hi_{c}"))
            | ((F.col(f"nn_{c}") > 0) & (F.col(f"nn_{c}") < F.col("n_versions"))),
            F.lit(c),
        )
        for c in cols
    ]
    return per_key.select(
        *KEY,
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_versions").cast("bigint").alias("n_versions"),
        F.array_sort(F.filter(F.array(*diffs), lambda x: x.isNotNull())).alias("differing_columns"),
    )


def fact_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated and conflicting copies of team-game rows in the raw per-game files."""
    return fact_conflicts_of(spread(read_table(spark, folder, "team_games")))


def _present(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def consistency_checks() -> dict[str, Column]:
    """Box-score identities; each holds only when all of its inputs are present."""
    return {
        "points": _present("pts", "fg", "fg3", "ft") & (F.col("pts") != 2 * F.col("fg") + F.col("fg3") + F.col("ft")),
        "rebounds": _present("trb", "orb", "drb") & (F.col("trb") != F.col("orb") + F.col("drb")),
        "made_le_attempted": (
            (_present("fg", "fga") & (F.col("fg") > F.col("fga")))
            | (_present("fg3", "fg3a") & (F.col("fg3") > F.col("fg3a")))
            | (_present("ft", "fta") & (F.col("ft") > F.col("fta")))
        ),
        "threes_in_fg": _present("fg3", "fg") & (F.col("fg3") > F.col("fg")),
        "quarters": _present("q1_points", "q2_points", "q3_points", "q4_points", "pts")
        & (F.col("q1_points") + F.col("q2_points") + F.col("q3_points") + F.col("q4_points") > F.col("pts")),
        "total": _present("total_points", "pts") & (F.col("total_points") != F.col("pts")),
        "pct": _present("fg_pct", "fg", "fga")
        & (F.col("fga") > 0)
        & (F.abs(F.col("fg_pct") - F.col("fg") / F.col("fga")) > 0.0005),
    }


def consistency_failures_of(games: DataFrame) -> DataFrame:
    """One (game_url, team, check_name) per broken box-score identity; narrow, no shuffle."""
    failing = F.array(*[F.when(cond, F.lit(name)) for name, cond in consistency_checks().items()])
    return games.select(*KEY, F.explode(F.filter(failing, lambda x: x.isNotNull())).alias("check_name"))


def box_score_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded team-game rows that break box-score identities, one row per failed check."""
    return consistency_failures_of(game_file_load_rows(spark, folder))


# Typing and loading of the raw per-game file rows stated in SQL (DuckDB dialect), for tests.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(160)"


def _typed_sql(column: str) -> str:
    text = f"NULLIF(NULLIF(trim({column}, {_WS}), ''), 'N/A')"
    dtype = S.game_column_type(column).simpleString()
    if dtype == "string":
        return f"{text} AS {column}"
    target = {"int": "INTEGER", "double": "DOUBLE", "date": "DATE"}[dtype]
    return f"TRY_CAST({text} AS {target}) AS {column}"


GAME_TEXT_TYPING_SQL = "SELECT " + ", ".join(_typed_sql(c) for c in S.GAME_COLUMNS) + " FROM team_games"

GAME_FILE_LOAD_SQL = f"""
WITH t AS ({GAME_TEXT_TYPING_SQL}),
d AS (SELECT DISTINCT * FROM t),
k AS (SELECT game_url, team FROM d GROUP BY game_url, team HAVING count(*) = 1)
SELECT d.* FROM d JOIN k
  ON d.game_url IS NOT DISTINCT FROM k.game_url AND d.team IS NOT DISTINCT FROM k.team
"""
