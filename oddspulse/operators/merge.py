"""Upserts implemented as DataFrame transformations.

Each row has an `arrival`, and a merge keeps the earliest or latest one per key. The result is therefore
independent of row order, batch boundaries and duplicates, and partial aggregation reduces the versions
of each key within a task before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspulse.schemas import MEASURES, PRICE_TICK, TREND_SCORE

MUTABLE_MARKET_COLUMNS = ("question", "category", "close_time", "url", "status")
IMMUTABLE_SCORE_COLUMNS = ("category", "vendor")

# Change types for a newer version: new key, changed values, or unchanged values.
INSERT = "insert"
UPDATE = "update"
CONFIRM = "confirm"


@dataclass(frozen=True)
class MergeRule:
    """Columns merged as a unit, including nulls, by taking the maximum struct (or the minimum if `first`)."""

    columns: tuple[str, ...]
    first: bool = False

    def aggregate(self) -> Column:
        return (F.min if self.first else F.max)(F.struct(*self.columns))


# Vendor and creation time come from a market's earliest version, and all other columns from its latest.
MARKET_MERGE_RULES = (
    MergeRule(("first_arrival", "vendor", "created_at"), first=True),
    MergeRule(("arrival", *MUTABLE_MARKET_COLUMNS)),
)
TICK_MERGE_RULE = MergeRule(("arrival", *MEASURES))


def with_response_arrival(rows: DataFrame) -> DataFrame:
    """Add the `arrival` ordering column to rows parsed from vendor responses."""
    arrival = F.struct(
        F.col("fetched_at").alias("time"), F.col("response_id").alias("id"), "pos"
    )
    return rows.withColumn("arrival", arrival)


def with_update_arrival(rows: DataFrame) -> DataFrame:
    """Add the `arrival` ordering column to rows delivered by another loader."""
    arrival = F.struct(
        F.col("received_at").alias("time"),
        F.col("update_id").alias("id"),
        F.lit(0).alias("pos"),
    )
    return rows.withColumn("arrival", arrival)


def detect_market_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the merged row and `change_type` for each inserted, updated or confirmed market.

    `supersedes` indicates whether a version arrived after the stored row. Extra stored columns are preserved.
    """
    rules = dict(zip(("first", "last"), MARKET_MERGE_RULES))
    versions = incoming.withColumn("first_arrival", F.col("arrival")).groupBy(
        "market_uid"
    )
    source = versions.agg(
        *(rule.aggregate().alias(name) for name, rule in rules.items())
    )
    target = stored.withColumns(
        {f"old_{name}": F.struct(*rule.columns) for name, rule in rules.items()}
    )
    target = target.drop(
        *(column for rule in MARKET_MERGE_RULES for column in rule.columns)
    )
    merged = source.join(target, "market_uid", "left").withColumns(
        {"first": F.least("first", "old_first"), "last": F.greatest("last", "old_last")}
    )
    supersedes = F.col("last") != F.col("old_last")
    values_changed = F.col("last").dropFields("arrival") != F.col(
        "old_last"
    ).dropFields("arrival")
    change_type = (
        F.when(F.col("old_last").isNull(), INSERT)
        .when(values_changed | (F.col("first") != F.col("old_first")), UPDATE)
        .when(supersedes, CONFIRM)
    )
    changes = merged.withColumns(
        {"change_type": change_type, "supersedes": supersedes}
    ).dropna(subset="change_type")
    return changes.select("*", "first.*", "last.*").drop(
        "first", "last", "old_first", "old_last"
    )


def merge_ticks(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ticks by market and timestamp, taking all measures from the latest arrival, including nulls.

    Only the incoming side can have duplicate keys, so the much larger stored side is not aggregated.
    """
    keys = list(PRICE_TICK.key)
    version = F.struct(*TICK_MERGE_RULE.columns)
    latest = incoming.groupBy(*keys).agg(F.max(version).alias("incoming"))
    joined = stored.select(*keys, version.alias("stored")).join(latest, keys, "full")
    return joined.select(*keys, F.greatest("stored", "incoming").alias("last")).select(
        *keys, "last.*"
    )


def select_newer_versions(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return the latest incoming version per key with its `change_type`, if it supersedes any stored row.

    Stored non-key columns are appended with the prefix `old_`. Null equals null, NaN equals NaN, and 0 equals -0.
    """
    version_columns = ["arrival", *values]
    latest = (
        incoming.groupBy(*keys)
        .agg(F.max(F.struct(*version_columns)).alias("last"))
        .select(*keys, "last.*")
    )
    old_columns = (
        F.col(name).alias(f"old_{name}") for name in stored.columns if name not in keys
    )
    joined = latest.join(
        stored.select(*keys, *old_columns, F.lit(True).alias("is_stored")),
        list(keys),
        "left",
    )

    def build_old_struct(columns: Sequence[str]) -> Column:
        return F.struct(*(F.col(f"old_{name}").alias(name) for name in columns))

    change_type = F.when(F.col("is_stored").isNull(), INSERT).when(
        F.struct(*values) == build_old_struct(values), CONFIRM
    )
    newer = joined.filter(
        F.struct(*version_columns) > build_old_struct(version_columns)
    )
    return newer.withColumn("change_type", change_type.otherwise(UPDATE)).drop(
        "is_stored", "old_arrival"
    )


def drop_superseded_versions(
    versions: DataFrame, confirmations: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep only the versions that arrived after every confirmation of their key."""
    confirmed = confirmations.select(
        *(F.col(name).alias(f"confirmed_{name}") for name in (*keys, "arrival"))
    )
    key_conditions = [F.col(name) == F.col(f"confirmed_{name}") for name in keys]
    return versions.join(
        confirmed,
        [*key_conditions, F.col("arrival") <= F.col("confirmed_arrival")],
        "anti",
    )


def merge_scores(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert scores, preserving the stored category and vendor. The result is unranked."""
    excluded_columns = (*TREND_SCORE.key, *IMMUTABLE_SCORE_COLUMNS, "rank")
    update_columns = [
        column for column in TREND_SCORE.columns if column not in excluded_columns
    ]
    return (
        stored.withColumn("incoming", F.lit(False))
        .unionByName(
            incoming.withColumn("incoming", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*TREND_SCORE.key)
        .agg(
            F.min_by(F.struct(*IMMUTABLE_SCORE_COLUMNS), "incoming").alias("first"),
            F.max_by(F.struct(*update_columns), "incoming").alias("last"),
        )
        .select(*TREND_SCORE.key, "first.*", "last.*")
    )


def filter_new_keys(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not yet stored, using a null-safe anti join."""
    stored_keys = stored.select(
        *(F.col(column).alias(f"stored_{column}") for column in keys)
    )
    return incoming.join(
        stored_keys,
        [F.col(column).eqNullSafe(F.col(f"stored_{column}")) for column in keys],
        "anti",
    )
