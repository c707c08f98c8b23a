"""Football box-score reports over ``game_scores`` (one row per game;
rows equal in ``game_id`` are copies of one game)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import natural_key
from ..operators import sinks
from ..operators import summaries as st
from ..session import scratch_path
from ..sources.tables import read_table


def games(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """``columns`` (all when none are named) of the distinct games; copies share a ``game_id``."""
    table = read_table(spark, root, "game_scores")
    return st.distinct_rows(table.select("game_id", *columns) if columns else table)


GAMES_SQL = "(SELECT DISTINCT * FROM game_scores)"


def season_partition_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store every row under one folder per season; report rows per season.

    The returned counts come from reading the written folder back.
    """
    out = path or scratch_path(spark, "game-scores-by-season")
    sinks.write_partitioned(read_table(spark, root, "game_scores"), out, ["season"])
    return sinks.rows_per_partition(spark, out, ["season"]).select(
        F.col("season").cast("int").alias("season"), "rows")


SEASON_PARTITION_EXPORT_SQL = """
SELECT season, COUNT(*) AS rows FROM game_scores GROUP BY season
"""


def week_moment_partials(spark: SparkSession, root: str, target: str = "aq1") -> DataFrame:
    """Per season and week: count, sum and sum of squares of ``target``."""
    return st.moments_partial(games(spark, root, "season", "week", target), ["season", "week"], target)


WEEK_MOMENT_PARTIALS_SQL = f"""
SELECT season, week, COUNT(aq1) AS n, CAST(SUM(aq1) AS BIGINT) AS total,
       CAST(SUM(aq1 * aq1) AS BIGINT) AS total_sq
FROM {GAMES_SQL} GROUP BY season, week
"""


def week_moments(spark: SparkSession, root: str, target: str = "aq1") -> DataFrame:
    """Merge the per-season partials and finish mean and sample std per week."""
    partials = week_moment_partials(spark, root, target)
    return st.moments_finalize(st.moments_merge(partials, ["week"]), ["week"])


WEEK_MOMENTS_SQL = f"""
SELECT week, COUNT(aq1) AS n, AVG(aq1) AS mean, STDDEV_SAMP(aq1) AS std
FROM {GAMES_SQL} GROUP BY week
"""


def home_team_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per home team: games, mean and exact median points, mean yards, worst
    points allowed."""
    return games(spark, root, "home_team", "h_final", "a_final", "h_total_yds").groupBy("home_team").agg(
        F.count(F.lit(1)).alias("games"), F.avg("h_final").alias("mean_points"),
        F.median(F.col("h_final").cast("double")).alias("median_points"),
        F.avg("h_total_yds").alias("mean_yards"), F.max("a_final").alias("max_allowed"))


HOME_TEAM_SUMMARY_SQL = f"""
SELECT home_team, COUNT(*) AS games, AVG(h_final) AS mean_points,
       quantile_cont(h_final, 0.5) AS median_points, AVG(h_total_yds) AS mean_yards,
       MAX(a_final) AS max_allowed
FROM {GAMES_SQL} GROUP BY home_team
"""

PERIODS = [("q1", "q1"), ("q2", "q2"), ("q3", "q3"), ("q4", "q4"), ("ot", "ot")]


def quarter_points_long(spark: SparkSession, root: str) -> DataFrame:
    """Wide quarter columns to one row per game, side and period."""
    cells = []
    for side, prefix in (("home", "h"), ("away", "a")):
        for period, suffix in PERIODS:
            cells.append(F.struct(F.lit(side).alias("side"), F.lit(period).alias("period"),
                                  F.col(prefix + suffix).alias("points")))
    return games(spark, root, *[side + p for side in "ha" for _, p in PERIODS]).select("game_id", F.inline(F.array(*cells)))


QUARTER_POINTS_LONG_SQL = f"""
SELECT game_id, side, period, points FROM (
""" + "\nUNION ALL\n".join(
    f"  SELECT game_id, '{side}' AS side, '{period}' AS period, {p}{s} AS points FROM {GAMES_SQL}"
    for side, p in (("home", "h"), ("away", "a")) for period, s in PERIODS) + "\n)"


def total_yards_histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of home total yards."""
    return st.histogram(games(spark, root, "h_total_yds"), "h_total_yds", bins)


TOTAL_YARDS_HISTOGRAM_SQL = f"""
WITH v AS (SELECT CAST(h_total_yds AS DOUBLE) AS x FROM {GAMES_SQL} WHERE h_total_yds IS NOT NULL),
lim AS (SELECT MIN(x) AS lo, MAX(x) AS hi FROM v),
b AS (SELECT CASE WHEN hi = lo THEN 1
                  ELSE LEAST(CAST(floor((x - lo) * 10 / (hi - lo)) AS INTEGER) + 1, 10) END AS bin
      FROM v, lim),
c AS (SELECT bin, COUNT(*) AS cnt FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * (hi - lo) / 10 AS lower,
       lo + g.bin * (hi - lo) / 10 AS upper, COALESCE(c.cnt, 0) AS count
FROM lim, (SELECT range AS bin FROM range(1, 11)) g LEFT JOIN c ON c.bin = g.bin
"""


def total_yards_density(spark: SparkSession, root: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density of home total yards on an even grid."""
    return st.kernel_density(games(spark, root, "h_total_yds"), "h_total_yds", points)


TOTAL_YARDS_DENSITY_SQL = f"""
WITH v AS (SELECT CAST(h_total_yds AS DOUBLE) AS x FROM {GAMES_SQL} WHERE h_total_yds IS NOT NULL),
s AS (SELECT COUNT(x) AS n, STDDEV_SAMP(x) AS sd, MIN(x) AS lo, MAX(x) AS hi FROM v),
p AS (SELECT n, sd * pow(n, -0.2) AS h, lo, hi FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(range AS INTEGER) AS j, n, h, lo + range * (hi - lo) / 49 AS point
      FROM p, range(0, 50))
SELECT j, point, SUM(exp(-((point - x) / h) * ((point - x) / h) / 2) / sqrt(2 * pi())) / (n * h)
       AS density
FROM g, v GROUP BY j, point, n, h
"""


def total_yards_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per season, box-plot statistics of home total yards."""
    return st.box_stats(games(spark, root, "season", "h_total_yds"), ["season"], "h_total_yds")


TOTAL_YARDS_BOX_STATS_SQL = f"""
WITH v AS (SELECT season, CAST(h_total_yds AS DOUBLE) AS x FROM {GAMES_SQL}
           WHERE h_total_yds IS NOT NULL),
q AS (SELECT season, COUNT(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY season)
SELECT q.season, n, q1, median, q3, q3 - q1 AS iqr,
       MIN(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       MAX(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       COUNT(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN v ON v.season = q.season
GROUP BY q.season, n, q1, median, q3
"""


def yards_points_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per season, least-squares line of home points on home total yards."""
    rows = games(spark, root, "season", "h_total_yds", "h_final").filter(F.col("h_total_yds").isNotNull())
    return st.trend_line(rows, ["season"], "h_total_yds", "h_final")


YARDS_POINTS_TREND_SQL = f"""
SELECT season, COUNT(*) AS n,
  CASE WHEN COUNT(*) >= 2 AND regr_sxx(h_final, h_total_yds) > 0
       THEN regr_sxy(h_final, h_total_yds) / regr_sxx(h_final, h_total_yds) END AS slope,
  CASE WHEN COUNT(*) >= 2 AND regr_sxx(h_final, h_total_yds) > 0
       THEN AVG(h_final) - regr_sxy(h_final, h_total_yds) / regr_sxx(h_final, h_total_yds)
            * AVG(h_total_yds) END AS intercept,
  CASE WHEN COUNT(*) >= 2 AND regr_sxx(h_final, h_total_yds) > 0 AND regr_syy(h_final, h_total_yds) > 0
       THEN regr_sxy(h_final, h_total_yds) * regr_sxy(h_final, h_total_yds)
            / (regr_sxx(h_final, h_total_yds) * regr_syy(h_final, h_total_yds)) END AS r2
FROM {GAMES_SQL} WHERE h_total_yds IS NOT NULL GROUP BY season
"""

MEASURES = ["h_final", "a_final", "h_total_yds", "a_total_yds", "h_turnovers", "a_turnovers"]


def game_corr_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r for every ordered pair of box-score measures."""
    return st.corr_matrix(games(spark, root, *MEASURES), MEASURES)


def _corr_sql(a: str, b: str) -> str:
    n = f"CAST(regr_count({b}, {a}) AS BIGINT)"
    sxx, syy, sxy = f"regr_sxx({b}, {a})", f"regr_syy({b}, {a})", f"regr_sxy({b}, {a})"
    r = f"CASE WHEN {n} >= 2 AND {sxx} > 0 AND {syy} > 0 THEN {sxy} / sqrt({sxx} * {syy}) END"
    if a == b:
        r = f"CASE WHEN {n} >= 2 AND {sxx} > 0 THEN 1.0 END"
    return f"SELECT '{a}' AS x, '{b}' AS y, {n} AS n, {r} AS r FROM {GAMES_SQL}"


GAME_CORR_MATRIX_SQL = "\nUNION ALL\n".join(_corr_sql(a, b) for a in MEASURES for b in MEASURES)


def team_season_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every team crossed with every season: home and away games, 0 if none."""
    g = games(spark, root, "season", "home_team", "away_team")
    home = g.groupBy(F.col("home_team").alias("team"), "season").agg(
        F.count(F.lit(1)).alias("home_games"))
    away = g.groupBy(F.col("away_team").alias("team"), "season").agg(
        F.count(F.lit(1)).alias("away_games"))
    pairs = home.select("team", "season").unionByName(away.select("team", "season"))
    grid = st.level_grid(pairs, ["team", "season"])
    return (grid.join(home, ["team", "season"], "left").join(away, ["team", "season"], "left")
            .select("team", F.col("season").cast("int").alias("season"),
                    F.coalesce("home_games", F.lit(0).cast("long")).alias("home_games"),
                    F.coalesce("away_games", F.lit(0).cast("long")).alias("away_games")))


TEAM_SEASON_GRID_SQL = f"""
WITH g AS {GAMES_SQL},
teams AS (SELECT home_team AS team FROM g UNION SELECT away_team FROM g),
seasons AS (SELECT DISTINCT season FROM g),
h AS (SELECT home_team AS team, season, COUNT(*) AS c FROM g GROUP BY 1, 2),
a AS (SELECT away_team AS team, season, COUNT(*) AS c FROM g GROUP BY 1, 2)
SELECT t.team, s.season, COALESCE(h.c, 0) AS home_games, COALESCE(a.c, 0) AS away_games
FROM teams t CROSS JOIN seasons s
LEFT JOIN h ON h.team = t.team AND h.season = s.season
LEFT JOIN a ON a.team = t.team AND a.season = s.season
"""


def team_season_home_wins(spark: SparkSession, root: str) -> DataFrame:
    """Home games, home wins and win share per team and season."""
    return games(spark, root, "home_team", "season", "h_final", "a_final").groupBy("home_team", "season").agg(
        F.count(F.lit(1)).alias("home_games"),
        F.count_if(F.col("h_final") > F.col("a_final")).alias("home_wins")).withColumn(
        "win_share", F.col("home_wins") / F.col("home_games"))


TEAM_SEASON_HOME_WINS_SQL = f"""
SELECT home_team, season, COUNT(*) AS home_games,
       CAST(COUNT(*) FILTER (WHERE h_final > a_final) AS BIGINT) AS home_wins,
       CAST(COUNT(*) FILTER (WHERE h_final > a_final) AS DOUBLE) / COUNT(*) AS win_share
FROM {GAMES_SQL} GROUP BY home_team, season
"""


def weekday_stacked_counts(spark: SparkSession, root: str) -> DataFrame:
    """Games per season and weekday with cumulative offsets within the season."""
    return st.stacked_offsets(games(spark, root, "season", "day"), "season", "day")


WEEKDAY_STACKED_COUNTS_SQL = f"""
SELECT season, day, COUNT(*) AS games,
       CAST(SUM(COUNT(*)) OVER (PARTITION BY season ORDER BY day) - COUNT(*) AS BIGINT) AS offset
FROM {GAMES_SQL} GROUP BY season, day
"""


def week_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Games and mean points of each week in the order of the season: numbered
    weeks by number, then the rounds with a name."""
    games = st.distinct_rows(read_table(spark, root, "game_scores")).where(F.col("week").isNotNull())
    points = F.avg(F.col("h_final") + F.col("a_final")).alias("mean_points")
    return games.groupBy("week").agg(F.count(F.lit(1)).alias("games"), points).orderBy(natural_key(F.col("week")), "week")


WEEK_SCHEDULE_SQL = """
SELECT week, COUNT(*) AS games, AVG(h_final + a_final) AS mean_points
FROM (SELECT DISTINCT * FROM game_scores) WHERE week IS NOT NULL
GROUP BY week ORDER BY TRY_CAST(week AS INTEGER) NULLS LAST, week
"""
