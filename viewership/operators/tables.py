"""Pure transforms of the stored tables: history merges and appends,
snapshot replacement and stored-table rule checks.

They take and return DataFrames; writing them is the job of
``viewership.sources.store``. History keys are ``(ts, source, stream,
method)``, snapshot keys ``(source, stream, method)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewership import config

HISTORY_KEY = ["ts", "source", "stream", "method"]
HISTORY_COLS = ["ts", "source", "stream", "method", "viewers"]
LATEST_KEY = ["source", "stream", "method"]
LATEST_COLS = ["source", "stream", "method", "ts", "viewers"]


def upsert_history(history: DataFrame, updates: DataFrame, how: str = "replace") -> DataFrame:
    """Merges ``updates`` into ``history`` by key.

    ``replace``: an updated key holds the new count. ``max``: it holds the
    largest of the new count and every non-null stored count. Stored rows
    of keys without an update pass through unchanged, repeats and NULLs
    included. Applying the result again with the same updates is a no-op.
    """
    new = updates.select(*HISTORY_COLS)
    kept = history.select(*HISTORY_COLS).join(new.select(*HISTORY_KEY), HISTORY_KEY, "left_anti")
    if how == "replace":
        merged = new
    elif how == "max":
        stored = history.join(new.select(*HISTORY_KEY), HISTORY_KEY, "left_semi").groupBy(
            *HISTORY_KEY).agg(F.max("viewers").alias("stored"))
        merged = new.join(stored, HISTORY_KEY, "left").select(
            *HISTORY_KEY, F.greatest("viewers", "stored").alias("viewers"))
    else:
        raise ValueError(f"unknown merge {how!r}")
    return kept.unionByName(merged.select(*HISTORY_COLS))


def countable() -> Column:
    """History rows with a count and known labels."""
    return F.col("viewers").isNotNull() & F.coalesce(
        F.col("source").isin(*config.SOURCES) & F.col("method").isin(*config.METHODS), F.lit(False))


def compact_history(history: DataFrame) -> DataFrame:
    """One row per key with the largest stored count, over countable rows."""
    return history.where(countable()).groupBy(*HISTORY_KEY).agg(F.max("viewers").alias("viewers"))


def key_conflicts(history: DataFrame, updates: DataFrame) -> DataFrame:
    """New counts whose key is already stored, with what is stored there.

    Output: ``ts, source, stream, method, new_viewers, stored_rows,
    stored_max``.
    """
    stored = history.join(updates.select(*HISTORY_KEY), HISTORY_KEY, "left_semi").groupBy(
        *HISTORY_KEY).agg(F.count("*").alias("stored_rows"), F.max("viewers").alias("stored_max"))
    return updates.join(stored, HISTORY_KEY).select(
        *HISTORY_KEY, F.col("viewers").alias("new_viewers"), "stored_rows", "stored_max")


def append_history(history: DataFrame, rows: DataFrame) -> DataFrame:
    """Appends ``rows`` whose key is not stored yet; nothing is updated or
    deleted, so a retry adds nothing."""
    new = rows.select(*HISTORY_COLS).join(history.select(*HISTORY_KEY), HISTORY_KEY, "left_anti")
    return history.select(*HISTORY_COLS).unionByName(new)


def polled_rows(counts: DataFrame) -> DataFrame:
    """Per-tick counts ``(tick, source, stream, viewers)`` as history rows
    with method ``live``, stamped with the tick."""
    return counts.select(F.col("tick").alias("ts"), "source", "stream",
                         F.lit("live").alias("method"), "viewers")


def snapshot_rows(counts: DataFrame, stamp_col: str = "tick") -> DataFrame:
    """Counts ``(tick, source, stream, viewers)`` as snapshot rows."""
    return counts.select("source", "stream", F.lit("live").alias("method"),
                         F.col(stamp_col).alias("ts"), "viewers")


def replace_sources(latest: DataFrame, fresh: DataFrame, replaced: DataFrame) -> DataFrame:
    """The snapshot with every source listed in ``replaced`` (column
    ``source``) swapped for its ``fresh`` rows; a replaced source without
    fresh rows is cleared, other sources pass through unchanged.

    The sources to replace come from poll health, never from the fresh rows,
    so "no viewers" clears a source while a failed poll keeps it.
    """
    kept = latest.select(*LATEST_COLS).join(replaced.select("source").distinct(), "source", "left_anti")
    new = fresh.select(*LATEST_COLS).join(replaced.select("source").distinct(), "source", "left_semi")
    return kept.unionByName(new)


def _enum_ok(col: str, allowed) -> F.Column:
    return F.col(col).isin(*allowed)


def violations(loads: DataFrame, history: DataFrame, latest: DataFrame) -> DataFrame:
    """Counts the rows of each stored table that break each rule.

    A NULL value breaks only the ``null`` rule. ``duplicate_key`` counts
    every row whose fully non-null key occurs more than once.
    Output: ``table, rule, rows``, zero counts included.
    """
    parts = []
    lnull = F.col("ts").isNull() | F.col("ip").isNull() | F.col("uid").isNull() | F.col("stream").isNull()
    l_rules = {
        "null": lnull,
        "ip_length": F.coalesce(F.char_length("ip") > config.LOAD_IP_MAX, F.lit(False)),
        "stream_length": F.coalesce(F.char_length("stream") > config.LOAD_STREAM_MAX, F.lit(False)),
    }
    parts.append(_rule_counts("playlist_loads", loads, l_rules, ["ts", "ip", "uid", "stream"]))
    for name, df, key in (("count_history", history, HISTORY_KEY), ("latest_values", latest, LATEST_KEY)):
        null = F.lit(False)
        for c in HISTORY_COLS:
            null = null | F.col(c).isNull()
        rules = {
            "null": null,
            "source": F.coalesce(~_enum_ok("source", config.SOURCES), F.lit(False)),
            "method": F.coalesce(~_enum_ok("method", config.METHODS), F.lit(False)),
            "stream_length": F.coalesce(F.char_length("stream") > config.STORED_STREAM_MAX, F.lit(False)),
            "count_range": F.coalesce(~F.col("viewers").between(config.COUNT_MIN, config.COUNT_MAX),
                                      F.lit(False)),
        }
        parts.append(_rule_counts(name, df, rules, key))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _rule_counts(table: str, df: DataFrame, rules: dict, key: list[str]) -> DataFrame:
    """One aggregation pass for the row rules, one for repeated keys."""
    sums = df.agg(*[F.sum(F.when(c, 1).otherwise(0)).alias(r) for r, c in rules.items()])
    full = F.lit(True)
    for k in key:
        full = full & F.col(k).isNotNull()
    dups = (df.where(full).groupBy(*key).agg(F.count("*").alias("n"))
            .agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("duplicate_key")))
    rows = [F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("rows"))
            for r in rules]
    per_rule = sums.select(F.explode(F.array(*rows)).alias("x")).select(
        F.lit(table).alias("table"), "x.rule", "x.rows")
    dup_row = dups.select(F.lit(table).alias("table"), F.lit("duplicate_key").alias("rule"),
                          F.coalesce("duplicate_key", F.lit(0)).cast("bigint").alias("rows"))
    return per_rule.unionByName(dup_row)
