"""Idempotent inserts, upserts and deletes for keyed tables. Cost scales with the change, and reruns write nothing."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspulse.operators.merge import MergeRule, filter_new_keys
from oddspulse.sources.layout import Buckets
from oddspulse.sources.scratch import materialize_observed, scratch_scope
from oddspulse.sources.table import FILE_COLUMN, Revision, Table


def insert_absent(
    table: Table,
    rows: DataFrame,
    dates: Collection[date] | None = None,
    buckets: Buckets = None,
) -> None:
    """Append rows with new keys, leaving existing rows unchanged. Only the rows' `dates` are scanned, if given."""

    def insert(revision: Revision) -> None:
        existing = revision.read(dates)
        revision.add(
            (
                filter_new_keys(existing, rows, table.spec.key)
                if revision.paths()
                else rows
            ),
            buckets=buckets,
        )

    if dates is None or dates:
        table.revise(insert)


def upsert(table: Table, incoming: DataFrame, *merge_rules: MergeRule) -> None:
    """Merge row versions into the table, taking each column from the version that its merge rule selects.

    Only existing rows that match an incoming key are merged. New keys are appended, and only files that
    contain a changed row are rewritten.
    """
    key = list(table.spec.key)
    columns = table.spec.columns
    row_struct = F.struct(*columns)

    def merge(revision: Revision) -> None:
        matched = revision.read(with_files=True).join(
            incoming.select(*key), key, "semi"
        )
        versions = matched.withColumn("before", row_struct).unionByName(
            incoming.select(*columns), True
        )
        merged = versions.groupBy(*key).agg(
            *(
                rule.aggregate().alias(f"winner_{index}")
                for index, rule in enumerate(merge_rules)
            ),
            *(
                F.first(name, ignorenulls=True).alias(name)
                for name in ("before", FILE_COLUMN)
            ),
        )
        merged = merged.select(
            *key,
            *(f"winner_{index}.*" for index in range(len(merge_rules))),
            "before",
            FILE_COLUMN,
        )
        changed = merged.filter(~row_struct.eqNullSafe(F.col("before"))).drop("before")
        changes, metrics = materialize_observed(
            changed, changes=F.count("*"), files=F.collect_set(FILE_COLUMN)
        )
        if metrics.changes:
            unchanged = revision.read_paths(metrics.files).join(
                changes.select(*key), key, "anti"
            )
            revision.replace_files(
                metrics.files, unchanged.unionByName(changes.select(*columns))
            )

    with scratch_scope():
        table.revise(merge)


def delete_rows_of(
    table: Table, markets: DataFrame, slots: Collection[int] | None = None
) -> None:
    """Delete all rows for `markets` in a new table revision. See `remove_markets`."""
    table.revise(partial(remove_markets, markets=markets, slots=slots))


def remove_markets(
    revision: Revision, markets: DataFrame, slots: Collection[int] | None = None
) -> None:
    """Delete all rows for `markets`, scanning only their `slots` and rewriting only files with matching rows."""
    if revision.paths():
        rows_to_delete = revision.read(slots=slots, with_files=True).join(
            markets, "market_uid", "semi"
        )
        if files := [
            row[0] for row in rows_to_delete.select(FILE_COLUMN).distinct().collect()
        ]:
            revision.replace_files(
                files, revision.read_paths(files).join(markets, "market_uid", "anti")
            )
