"""Hall-of-fame and season reports over the four baseball tables.

Tables: hall_votes (one row per candidate and ballot), manager_seasons,
pitching_seasons and batting_seasons, all keyed by ``player_id``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ..operators import relational as rel
from ..operators import tables as tbl
from ..session import scratch_path
from ..sources.tables import read_table


def _inductees(spark: SparkSession, root: str) -> DataFrame:
    """Everyone with at least one ballot row marked inducted (may repeat)."""
    return read_table(spark, root, "hall_votes").filter(F.col("inducted") == "Y").select("player_id")


def hof_manager_win_pct(spark: SparkSession, root: str) -> DataFrame:
    """Hall-of-fame player-managers: games, wins, losses and W/(W+L), best first."""
    managed = read_table(spark, root, "manager_seasons").filter(F.col("plyr_mgr") == "Y")
    return rel.cohort_ratio_report(managed, _inductees(spark, root), "player_id",
                                   ["g", "w", "l"], wins="w", losses="l")


HOF_MANAGER_WIN_PCT_SQL = """
SELECT player_id, CAST(SUM(g) AS BIGINT) AS g, CAST(SUM(w) AS BIGINT) AS w,
       CAST(SUM(l) AS BIGINT) AS l,
       CASE WHEN SUM(w) + SUM(l) = 0 THEN NULL
            ELSE CAST(SUM(w) AS DOUBLE) / (SUM(w) + SUM(l)) END AS win_pct
FROM manager_seasons
WHERE plyr_mgr = 'Y'
  AND player_id IN (SELECT player_id FROM hall_votes WHERE inducted = 'Y')
GROUP BY player_id
ORDER BY win_pct DESC NULLS LAST, player_id
"""


def hof_inductees(spark: SparkSession, root: str) -> DataFrame:
    """Inductees with the ballot year and category they were voted in under."""
    return (read_table(spark, root, "hall_votes").filter(F.col("inducted") == "Y")
            .select("player_id", "year_id", "category").distinct())


HOF_INDUCTEES_SQL = """
SELECT DISTINCT player_id, year_id, category FROM hall_votes WHERE inducted = 'Y'
"""


def team_managers_distinct(spark: SparkSession, root: str, team: str = "HRB") -> DataFrame:
    """People who managed ``team``: seasons managed and first and last year."""
    return (read_table(spark, root, "manager_seasons").filter(F.col("team_id") == team)
            .groupBy("player_id")
            .agg(F.count(F.lit(1)).alias("seasons"),
                 F.min("year_id").alias("first_year"), F.max("year_id").alias("last_year")))


TEAM_MANAGERS_DISTINCT_SQL = """
SELECT player_id, COUNT(*) AS seasons, MIN(year_id) AS first_year, MAX(year_id) AS last_year
FROM manager_seasons WHERE team_id = 'HRB' GROUP BY player_id
"""


def hof_player_manager_count(spark: SparkSession, root: str) -> DataFrame:
    """How many distinct inductees were player-managers in some season."""
    managers = (read_table(spark, root, "manager_seasons")
                .filter(F.col("plyr_mgr") == "Y").select("player_id"))
    both = rel.in_cohort(managers, _inductees(spark, root), "player_id")
    return both.agg(F.count_distinct("player_id").alias("people"))


HOF_PLAYER_MANAGER_COUNT_SQL = """
SELECT COUNT(DISTINCT player_id) AS people FROM manager_seasons
WHERE plyr_mgr = 'Y' AND player_id IN (SELECT player_id FROM hall_votes WHERE inducted = 'Y')
"""

PITCHING_TOTALS = ["gs", "g", "w", "l", "ip_outs", "cg", "sho", "sv"]
BATTING_TOTALS = ["ab", "r", "h", "hr", "rbi", "bb", "so"]


def hof_pitcher_totals(spark: SparkSession, root: str) -> DataFrame:
    """Career pitching totals of every inductee with pitching rows."""
    pitching = read_table(spark, root, "pitching_seasons")
    return rel.keyed_totals(rel.in_cohort(pitching, _inductees(spark, root), "player_id"),
                            "player_id", PITCHING_TOTALS)


HOF_PITCHER_TOTALS_SQL = """
SELECT player_id,
""" + ",\n".join(f"  CAST(COALESCE(SUM({c}), 0) AS BIGINT) AS {c}" for c in PITCHING_TOTALS) + """
FROM pitching_seasons
WHERE player_id IN (SELECT player_id FROM hall_votes WHERE inducted = 'Y')
GROUP BY player_id
"""


def hof_pitcher_batting_totals(spark: SparkSession, root: str) -> DataFrame:
    """Career batting totals of inducted pitchers; zeros when they never batted."""
    pitchers = rel.in_cohort(read_table(spark, root, "pitching_seasons").select("player_id"),
                             _inductees(spark, root), "player_id").distinct()
    batting = rel.in_cohort(read_table(spark, root, "batting_seasons"), pitchers, "player_id")
    totals = rel.keyed_totals(batting, "player_id", BATTING_TOTALS)
    joined = pitchers.join(totals, "player_id", "left")
    return joined.select("player_id", *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
                                        for c in BATTING_TOTALS])


HOF_PITCHER_BATTING_TOTALS_SQL = """
WITH cohort AS (
  SELECT DISTINCT player_id FROM pitching_seasons
  WHERE player_id IN (SELECT player_id FROM hall_votes WHERE inducted = 'Y')
)
SELECT c.player_id,
""" + ",\n".join(f"  CAST(COALESCE(SUM(b.{x}), 0) AS BIGINT) AS {x}" for x in BATTING_TOTALS) + """
FROM cohort c LEFT JOIN batting_seasons b ON b.player_id = c.player_id
GROUP BY c.player_id
"""


def hof_vote_share_top(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` highest writers'-ballot vote shares, ties by player then year."""
    votes = (read_table(spark, root, "hall_votes")
             .filter(F.col("votes").isNotNull() & (F.col("ballots") > 0))
             .distinct()
             .withColumn("share", F.col("votes") / F.col("ballots")))
    order = [F.col("share").desc(), F.col("player_id").asc(), F.col("year_id").asc()]
    return rel.top_k(votes, order, k).select("rank", "player_id", "year_id", "votes",
                                              "ballots", "share")


HOF_VOTE_SHARE_TOP_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY share DESC, player_id, year_id) AS INTEGER) AS rank,
       player_id, year_id, votes, ballots, share
FROM (SELECT DISTINCT *, CAST(votes AS DOUBLE) / ballots AS share FROM hall_votes
      WHERE votes IS NOT NULL AND ballots > 0)
ORDER BY share DESC, player_id, year_id
LIMIT 10
"""

INDUCTEE_SCHEMA = StructType([
    StructField("player_id", StringType()), StructField("year_id", IntegerType()),
    StructField("category", StringType()), StructField("note", StringType()),
])


def inductee_table_maintenance(spark: SparkSession, root: str, database: str | None = None,
                               table_root: str | None = None) -> DataFrame:
    """Create, fill, update and prune a catalog table of inductees.

    Steps: create ``inductees`` if absent; insert the distinct inductee rows
    naming three of four columns; mark pre-1960 rows 'early' with a lower-case
    category; delete early umpires. Returns the table's final rows. Without a
    ``database`` a new one is made, so each run starts from an empty catalog.
    """
    location = table_root or scratch_path(spark, "inductees")
    if database is None:
        database = "inductees_" + os.path.basename(location).replace("-", "_")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}/db'")
    name = f"{database}.inductees"
    tbl.create_table(spark, name, INDUCTEE_SCHEMA, location)
    tbl.insert_rows(spark, name, hof_inductees(spark, root), ["player_id", "year_id", "category"], location)
    tbl.update_rows(spark, name, {"note": F.lit("early"), "category": F.lower("category")},
                    F.col("year_id") < 1960, location)
    tbl.delete_rows(spark, name, (F.col("note") == "early") & (F.col("category") == "umpire"),
                    location)
    return spark.table(name)


INDUCTEE_TABLE_MAINTENANCE_SQL = """
WITH ins AS (SELECT DISTINCT player_id, year_id, category FROM hall_votes WHERE inducted = 'Y'),
upd AS (
  SELECT player_id, year_id,
         CASE WHEN year_id < 1960 THEN lower(category) ELSE category END AS category,
         CASE WHEN year_id < 1960 THEN 'early' ELSE NULL END AS note
  FROM ins)
SELECT * FROM upd WHERE NOT COALESCE(note = 'early' AND category = 'umpire', FALSE)
"""

BASEBALL_TABLES = ["hall_votes", "manager_seasons", "pitching_seasons", "batting_seasons"]


def baseball_catalog_listing(spark: SparkSession, root: str) -> DataFrame:
    """Register the baseball tables under their names and list their columns."""
    tbl.register_tables(spark, {n: read_table(spark, root, n) for n in BASEBALL_TABLES})
    return tbl.catalog_columns(spark, BASEBALL_TABLES)


BASEBALL_CATALOG_LISTING_SQL = """
SELECT lower(table_name) AS table_name, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
            WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS data_type,
       CAST(ordinal_position AS INTEGER) AS position
FROM information_schema.columns
WHERE table_name IN ('hall_votes', 'manager_seasons', 'pitching_seasons', 'batting_seasons')
"""


def player_career_profile(spark: SparkSession, root: str) -> DataFrame:
    """Managing and pitching win-loss totals side by side per person."""
    managed = (read_table(spark, root, "manager_seasons").groupBy("player_id")
               .agg(F.sum(F.col("w").cast("long")).alias("managed_w"),
                    F.sum(F.col("l").cast("long")).alias("managed_l")))
    pitched = (read_table(spark, root, "pitching_seasons").groupBy("player_id")
               .agg(F.sum(F.col("w").cast("long")).alias("pitched_w"),
                    F.sum(F.col("l").cast("long")).alias("pitched_l")))
    return rel.full_outer_profile(managed, pitched, "player_id")


PLAYER_CAREER_PROFILE_SQL = """
WITH m AS (SELECT player_id, CAST(SUM(w) AS BIGINT) AS managed_w, CAST(SUM(l) AS BIGINT) AS managed_l
           FROM manager_seasons GROUP BY player_id),
     p AS (SELECT player_id, CAST(SUM(w) AS BIGINT) AS pitched_w, CAST(SUM(l) AS BIGINT) AS pitched_l
           FROM pitching_seasons GROUP BY player_id)
SELECT COALESCE(m.player_id, p.player_id) AS player_id, managed_w, managed_l, pitched_w, pitched_l
FROM m FULL OUTER JOIN p ON m.player_id = p.player_id
"""


def player_roster_union(spark: SparkSession, root: str) -> DataFrame:
    """Every person in any baseball table with the roles they appear in."""
    roles = {"batted": "batting_seasons", "pitched": "pitching_seasons",
             "managed": "manager_seasons", "on_ballot": "hall_votes"}
    tagged = None
    for flag, table in roles.items():
        part = read_table(spark, root, table).select("player_id", F.lit(flag).alias("role"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return (tagged.groupBy("player_id")
            .agg(*[F.max(F.col("role") == flag).alias(flag) for flag in roles]))


PLAYER_ROSTER_UNION_SQL = """
WITH ids AS (
  SELECT player_id FROM batting_seasons UNION SELECT player_id FROM pitching_seasons
  UNION SELECT player_id FROM manager_seasons UNION SELECT player_id FROM hall_votes)
SELECT player_id,
  player_id IN (SELECT player_id FROM batting_seasons) AS batted,
  player_id IN (SELECT player_id FROM pitching_seasons) AS pitched,
  player_id IN (SELECT player_id FROM manager_seasons) AS managed,
  player_id IN (SELECT player_id FROM hall_votes) AS on_ballot
FROM ids
"""


def batting_team_decade_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Hits and home runs per team and decade: a sum and a mean of each."""
    bat = read_table(spark, root, "batting_seasons")
    decade = (F.floor(F.col("year_id") / 10) * 10).cast("int").alias("decade")
    return (bat.groupBy("team_id", decade)
            .agg(F.sum(F.col("h").cast("long")).alias("sum_h"), F.avg("h").alias("mean_h"),
                 F.sum(F.col("hr").cast("long")).alias("sum_hr"), F.avg("hr").alias("mean_hr")))


BATTING_TEAM_DECADE_PIVOT_SQL = """
SELECT team_id, CAST(floor(year_id / 10) * 10 AS INTEGER) AS decade,
       CAST(SUM(h) AS BIGINT) AS sum_h, AVG(h) AS mean_h,
       CAST(SUM(hr) AS BIGINT) AS sum_hr, AVG(hr) AS mean_hr
FROM batting_seasons GROUP BY 1, 2
"""


LEDGER = [("batting_seasons", "batted", ("h", "hr")), ("pitching_seasons", "pitched", ("w", "l")),
          ("manager_seasons", "managed", ("w", "l"))]


def player_season_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Batting, pitching and managing totals of each player and season side by
    side, with the year of induction.

    The tables are stacked and added up in one pass, so no table's rows can
    multiply another's and the season key is shuffled once.
    """
    stacked = None
    for table, role, totals in LEDGER:
        part = read_table(spark, root, table).select(
            "player_id", "year_id", *[F.col(c).cast("long").alias(f"{role}_{c}") for c in totals])
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
    seasons = stacked.groupBy("player_id", "year_id").agg(
        *[F.sum(f"{role}_{c}").alias(f"{role}_{c}") for _, role, totals in LEDGER for c in totals])
    inducted = read_table(spark, root, "hall_votes").filter(F.col("inducted") == "Y").groupBy("player_id").agg(
        F.min("year_id").alias("inducted_year"))
    return seasons.join(inducted, "player_id", "left")


PLAYER_SEASON_LEDGER_SQL = """
WITH b AS (SELECT player_id, year_id, SUM(h) AS h, SUM(hr) AS hr FROM batting_seasons GROUP BY 1, 2),
p AS (SELECT player_id, year_id, SUM(w) AS w, SUM(l) AS l FROM pitching_seasons GROUP BY 1, 2),
m AS (SELECT player_id, year_id, SUM(w) AS w, SUM(l) AS l FROM manager_seasons GROUP BY 1, 2),
k AS (SELECT player_id, year_id FROM b UNION SELECT player_id, year_id FROM p
      UNION SELECT player_id, year_id FROM m),
v AS (SELECT player_id, MIN(year_id) AS y FROM hall_votes WHERE inducted = 'Y' GROUP BY 1)
SELECT k.player_id, k.year_id, CAST(b.h AS BIGINT) AS batted_h, CAST(b.hr AS BIGINT) AS batted_hr,
       CAST(p.w AS BIGINT) AS pitched_w, CAST(p.l AS BIGINT) AS pitched_l,
       CAST(m.w AS BIGINT) AS managed_w, CAST(m.l AS BIGINT) AS managed_l, v.y AS inducted_year
FROM k LEFT JOIN b ON b.player_id IS NOT DISTINCT FROM k.player_id AND b.year_id IS NOT DISTINCT FROM k.year_id
LEFT JOIN p ON p.player_id IS NOT DISTINCT FROM k.player_id AND p.year_id IS NOT DISTINCT FROM k.year_id
LEFT JOIN m ON m.player_id IS NOT DISTINCT FROM k.player_id AND m.year_id IS NOT DISTINCT FROM k.year_id
LEFT JOIN v ON v.player_id = k.player_id
"""
