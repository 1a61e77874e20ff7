"""The player roster: ``player_id,main,alt1,alt2,...`` text lines.

One row per listed name. Lines are trimmed and split on commas; a line with fewer
than two fields is skipped; names are trimmed of white space and empty ones dropped.
A name is matched by its lower-cased form, the alias key. When a key is listed more
than once the line with the largest line number wins, and a player's main is the
first name on the last line of that player id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_EDGE_SPACE = r"^\s+|\s+$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def roster_entries(roster_lines: DataFrame) -> DataFrame:
    """Every (line, name) pair: ``line_no, player_id, main, name_pos, alias, alias_key``.

    ``main`` is the first non-empty name of the line. A name repeated within a line
    appears once per occurrence.
    """
    fields = F.split(_strip(F.col("line")), ",", -1)
    lines = (
        roster_lines.select("line_no", fields.alias("fields"))
        .where(F.size("fields") >= 2)
        .select(
            "line_no",
            _strip(F.col("fields")[0]).alias("player_id"),
            F.filter(
                F.transform(F.slice("fields", 2, 1 << 30), _strip),
                lambda n: n != F.lit(""),
            ).alias("names"),
        )
    )
    return lines.select(
        "line_no",
        "player_id",
        F.col("names")[0].alias("main"),
        F.posexplode("names").alias("name_pos", "alias"),
    ).withColumn("alias_key", F.lower("alias"))


def read_roster(roster_lines: DataFrame) -> DataFrame:
    """One row per alias key: ``alias_key, player_id, player_name, alias``.

    The roster is a small hand-kept file, but the rollup is still a plain
    aggregation so it has no size limit: the winning line per key and the last line
    per player are both ``max_by`` over the line number.
    """
    entries = roster_entries(roster_lines)
    winners = entries.groupBy("alias_key").agg(
        F.max_by(F.struct("player_id", "alias"), F.struct("line_no", "name_pos")).alias("w")
    )
    mains = (
        entries.where(F.col("main").isNotNull())
        .groupBy("player_id")
        .agg(F.max_by("main", "line_no").alias("player_name"))
    )
    return (
        winners.select("alias_key", "w.player_id", "w.alias")
        .join(mains, "player_id", "left")
        .select("alias_key", "player_id", "player_name", "alias")
    )


def roster_aliases(roster_lines: DataFrame) -> DataFrame:
    """Distinct alias keys of the roster, for anti-joins."""
    return roster_entries(roster_lines).select("alias_key").distinct()


def roster_conflicts(roster_lines: DataFrame) -> DataFrame:
    """Alias keys listed on two or more distinct lines, with the player that wins."""
    per_line = roster_entries(roster_lines).select("alias_key", "line_no", "player_id").distinct()
    return (
        per_line.groupBy("alias_key")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("player_id").alias("players"),
            F.max_by("player_id", "line_no").alias("winning_player_id"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
        .where(F.col("lines") >= 2)
    )



def read_roster_text(spark: SparkSession, path: str) -> DataFrame:
    """A roster text file to the ``roster_lines`` shape: ``line_no, line``.

    Line numbers only need to follow file order, which
    ``monotonically_increasing_id`` does for one file (it grows with the
    split's position in the file and the row's position within the split).
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )
