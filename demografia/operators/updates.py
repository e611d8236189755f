"""Merging visit updates (closes, reopens, voids) into the episode table.

Per episode the winning update has the highest visit round, then the latest
arrival, then the highest update id, so a late-arriving update of an earlier
round never overrides a later round, and replaying the same updates in any
order or batching gives the same table. Re-delivered copies (same
``update_id``) are identical and change nothing.

An update is usable when its episode exists among the cleaned episodes and,
for a close, its new end date parses and is not before the start; unusable
updates are set aside with a reason and the next-ranked usable update wins.
The winner is chosen with a ``max`` over a struct ordered by the ranking
keys: a partial aggregate, so an episode with very many updates is merged
map-side instead of being gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demografia.functions.parsing import parse_iso_date, trimmed
from demografia.operators.cleaning import over_clean_episodes, sql_parse_date

CURRENT_COLUMNS = [
    "episode_id",
    "perm_id",
    "household",
    "bairro",
    "start_date",
    "start_type",
    "end_date",
    "end_type",
    "last_update_id",
]

CHANGES = ["close", "reopen", "void"]


def checked_updates(updates: DataFrame, episodes: DataFrame) -> DataFrame:
    """Distinct updates with the trimmed change, the parsed new end date and
    a ``reject_reason`` (null when usable)."""
    distinct = updates.dropDuplicates(["update_id"])
    starts = episodes.select("episode_id", F.col("start_date").alias("episode_start"))
    change = trimmed("change")
    new_end = parse_iso_date("end_date")
    reason = (
        F.when(F.col("episode_start").isNull(), F.lit("unknown_episode"))
        .when(~change.isin(*CHANGES), F.lit("unknown_change"))
        .when((change == "close") & new_end.isNull(), F.lit("close_date_invalid"))
        .when((change == "close") & (new_end < F.col("episode_start")), F.lit("close_before_start"))
    )
    return distinct.join(starts, "episode_id", "left").select(
        "update_id",
        "episode_id",
        "round_no",
        "received_at",
        change.alias("change"),
        F.when(change == "close", new_end).alias("new_end_date"),
        F.when(change == "close", F.upper(F.col("end_type"))).alias("new_end_type"),
        F.col("end_date").alias("raw_end_date"),
        reason.alias("reject_reason"),
    )


def winning_updates(checked: DataFrame) -> DataFrame:
    """The winning usable update per episode.
    Columns: episode_id, update_id, change, new_end_date, new_end_type."""
    ranked = F.struct(
        "round_no", "received_at", "update_id", "change", "new_end_date", "new_end_type"
    )
    return (
        checked.filter(F.col("reject_reason").isNull())
        .groupBy("episode_id")
        .agg(F.max(ranked).alias("w"))
        .select(
            "episode_id",
            F.col("w.update_id").alias("update_id"),
            F.col("w.change").alias("change"),
            F.col("w.new_end_date").alias("new_end_date"),
            F.col("w.new_end_type").alias("new_end_type"),
        )
    )


def rejected_updates(checked: DataFrame) -> DataFrame:
    """Updates set aside, with the reason. Columns: update_id, episode_id,
    round_no, change, raw_end_date, reason."""
    return checked.filter(F.col("reject_reason").isNotNull()).select(
        "update_id", "episode_id", "round_no", "change", "raw_end_date", F.col("reject_reason").alias("reason")
    )


def apply_winners(episodes: DataFrame, winners: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Overlay winning updates on the episodes: voids remove the episode,
    reopens clear the end, closes set it.

    Keeps ``columns`` of the episodes (default: those of ``CURRENT_COLUMNS``)
    with ``end_date`` and ``end_type`` replaced, plus ``last_update_id``.
    """
    keep = columns or [c for c in CURRENT_COLUMNS if c != "last_update_id"]
    joined = episodes.select(*keep).join(winners, "episode_id", "left").filter(
        F.col("change").isNull() | (F.col("change") != "void")
    )
    change = F.col("change")
    replaced = {
        "end_date": F.when(change == "close", F.col("new_end_date"))
        .when(change == "reopen", F.lit(None).cast("date"))
        .otherwise(F.col("end_date")),
        "end_type": F.when(change == "close", F.col("new_end_type"))
        .when(change == "reopen", F.lit(None).cast("string"))
        .otherwise(F.col("end_type")),
    }
    return joined.select(
        *[replaced[c].alias(c) if c in replaced else F.col(c) for c in keep],
        F.col("update_id").alias("last_update_id"),
    )


def apply_episode_updates(episodes: DataFrame, updates: DataFrame) -> DataFrame:
    """The current episode table: cleaned episodes with updates merged."""
    return apply_winners(episodes, winning_updates(checked_updates(updates, episodes)))


# ---------------------------------------------------------------------------
# DuckDB statement.

APPLY_EPISODE_UPDATES_SQL = over_clean_episodes(
    f"""
    WITH u AS (
      SELECT update_id, episode_id, round_no, received_at, regexp_replace(change, '^\\s+|\\s+$', '', 'g') AS change,
             {sql_parse_date('end_date')} AS new_end, upper(end_type) AS new_type
      FROM episode_updates QUALIFY row_number() OVER (PARTITION BY update_id) = 1
    ),
    ok AS (
      SELECT u.* FROM u JOIN clean_episodes e USING (episode_id)
      WHERE u.change IN ('reopen', 'void')
         OR (u.change = 'close' AND u.new_end IS NOT NULL AND u.new_end >= e.start_date)
    ),
    w AS (
      SELECT * FROM ok
      QUALIFY row_number() OVER (PARTITION BY episode_id
                                 ORDER BY round_no DESC, received_at DESC, update_id DESC) = 1
    )
    SELECT e.episode_id, e.perm_id, e.household, e.bairro, e.start_date, e.start_type,
           CASE WHEN w.change = 'close' THEN w.new_end WHEN w.change = 'reopen' THEN NULL ELSE e.end_date END AS end_date,
           CASE WHEN w.change = 'close' THEN w.new_type WHEN w.change = 'reopen' THEN NULL ELSE e.end_type END AS end_type,
           w.update_id AS last_update_id
    FROM clean_episodes e LEFT JOIN w USING (episode_id)
    WHERE w.change IS NULL OR w.change <> 'void'
    """
)
