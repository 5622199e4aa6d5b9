"""Window functions that stay parallel on skewed data.

A Spark window sorts each group in a single task, which does not scale to the busiest market's ticks or
the ranking of one large run. `with_running_columns` first estimates group sizes from a sample. If all
groups are small, it uses a regular window. Otherwise:

1. sampled rows from each large group become boundaries that split it into slices of similar size;
2. the window is evaluated within each slice;
3. one summary per slice, aggregated before its shuffle, propagates state from earlier slices to later ones.

Sampling affects only the partitioning, never the result. The input is shuffled once but read up to
four times, so pass a scan or a materialised result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddspulse.functions.evaluation import prevent_inlining
from oddspulse.sources.scratch import materialize, shared_folder

SLICE_ROWS_SETTING = "spark.oddspulse.sliceRows"
DEFAULT_SLICE_ROWS = 100_000
SAMPLES_PER_SLICE = 32
# Cap the number of boundaries to limit sample and broadcast sizes. Beyond the cap, slices grow instead.
MAX_CUTS = 200_000
DIGIT_BITS = 6

_FRAME_THROUGH_CURRENT = (Window.unboundedPreceding, Window.currentRow)
_FRAME_BEFORE_CURRENT = (Window.unboundedPreceding, -1)
_FRAME_UNBOUNDED = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Running:
    """A window aggregate that computes either the sum or the nearest non-null value over a frame."""

    value: Column
    summed: bool
    frame: tuple[int, int]
    backward: bool = False

    def over(self, keys: Sequence[str], order_by: Sequence[Column]) -> Column:
        order_by = [column.desc() for column in order_by] if self.backward else order_by
        window = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(*self.frame)
        return (
            F.sum(self.value) if self.summed else F.last(self.value, ignorenulls=True)
        ).over(window)

    def summary(self, position: Column) -> Column:
        """Return the partial aggregate for one slice."""
        if self.summed:
            return F.sum(self.value)
        nearest = F.min_by if self.backward else F.max_by
        return nearest(self.value, F.when(self.value.isNotNull(), position))

    def across_slices(self, summary: Column) -> "Running":
        """Return the aggregate that computes each slice's carry-over value from the slice summaries."""
        frame = (
            _FRAME_UNBOUNDED
            if self.frame == _FRAME_UNBOUNDED
            else _FRAME_BEFORE_CURRENT
        )
        return Running(summary, self.summed, frame, self.backward)

    def combine(self, local: Column, carry: Column) -> Column:
        if self.frame == _FRAME_UNBOUNDED:
            return F.coalesce(carry, local)
        return (
            F.coalesce(local + carry, local, carry)
            if self.summed
            else F.coalesce(local, carry)
        )


def running_sum(value: Column) -> Running:
    """Sum the current and preceding rows; null if there are no non-null values."""
    return Running(value, True, _FRAME_THROUGH_CURRENT)


def remaining_sum(value: Column) -> Running:
    """Sum the following rows; null if there are no non-null values."""
    return Running(value, True, _FRAME_BEFORE_CURRENT, backward=True)


def group_sum(value: Column) -> Running:
    """Sum all rows in the group."""
    return Running(value, True, _FRAME_UNBOUNDED)


def row_number() -> Running:
    """Compute the 1-based row number within the group, as a bigint."""
    return running_sum(F.lit(1))


def previous(value: Column) -> Running:
    """Select the last non-null value before the current row."""
    return Running(value, False, _FRAME_BEFORE_CURRENT)


def following(value: Column) -> Running:
    """Select the first non-null value after the current row."""
    return Running(value, False, _FRAME_BEFORE_CURRENT, backward=True)


def with_running_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *steps: dict[str, Running],
) -> DataFrame:
    """Add window columns, partitioned by `keys` and sorted ascending by `order_by`.

    `order_by` should be unique within a group, because tied rows cannot be split across slices. Each step
    maps new column names to window aggregates and may reference columns from earlier steps.
    """
    # Only large groups need the shared folder, but check it up front so jobs don't start failing as data grows.
    shared_folder(rows.sparkSession)
    order_by = [
        F.col(column) if isinstance(column, str) else column for column in order_by
    ]
    position = F.struct(
        *(column.alias(f"by{index}") for index, column in enumerate(order_by))
    )
    sliced = _slice_large_groups(rows, keys, position)
    if sliced is None:
        for step in steps:
            rows = rows.withColumns(
                {name: agg.over(keys, order_by) for name, agg in step.items()}
            )
        return rows
    # Repartition explicitly, as the window's own shuffle would also include every derived sort key.
    repartitioned = sliced.repartition(*keys, "_slice")
    # Ids share long prefixes, so sorting by a hash first short-circuits most comparisons.
    repartitioned = repartitioned.withColumn("_hash", F.xxhash64(*keys, "_slice"))
    for step in steps:
        sliced = repartitioned = _apply_step_across_slices(
            sliced, repartitioned, keys, order_by, position, step
        )
    return sliced.drop("_split", "_slice", "_hash")


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    *,
    probe_time: Column,
    fact_time: str,
    forward: bool = False,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Join each probe to the latest fact with the same key at or before its time, as a `match` struct.

    With `forward`, match the earliest fact at or after its time. Both sides are unioned and sorted, which
    avoids a range join. `tiebreak` names columns that distinguish probes with the same key and time.
    """
    timeline = probes.withColumns(
        {"_time": probe_time, "_probe": F.lit(True)}
    ).unionByName(
        facts.select(
            *keys,
            F.col(fact_time).alias("_time"),
            F.lit(False).alias("_probe"),
            F.struct(*(column for column in facts.columns if column not in keys)).alias(
                "_fact"
            ),
        ),
        allowMissingColumns=True,
    )
    side_order, nearest = (
        (~F.col("_probe"), following) if forward else (F.col("_probe"), previous)
    )
    matched = with_running_columns(
        timeline,
        keys,
        ["_time", side_order, *tiebreak],
        {"match": nearest(F.col("_fact"))},
    )
    return matched.filter("_probe").select(*probes.columns, "match")


def with_count_up_to(
    rows: DataFrame, name: str, array_column: str, value: str, max_size: int
) -> DataFrame:
    """Add the count of elements in the short, ascending `array_column` that are at most the column `value`.

    Uses a binary search, unrolled into one projection per bit of `max_size` to enable code generation.
    """
    rows = rows.withColumn(name, F.lit(0))
    for bit in reversed(range(max_size.bit_length())):
        next_index = F.col(name) + (1 << bit)
        can_advance = F.try_element_at(array_column, next_index) <= F.col(value)
        rows = rows.withColumn(
            name, F.when(can_advance, next_index).otherwise(F.col(name))
        )
    return rows.withColumn(name, prevent_inlining(F.col(name)))


def _slice_large_groups(
    rows: DataFrame, keys: Sequence[str], position: Column
) -> DataFrame | None:
    """Add a `_slice` index and a per-group `_split` flag, or return None if no group needs splitting."""
    slice_rows = int(
        rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    stride = min(SAMPLES_PER_SLICE, slice_rows)
    sample_rate = stride / slice_rows
    # Groups whose hashes collide share slice boundaries, which is harmless.
    keyed = rows.withColumns(
        {"_group": F.xxhash64(F.lit(0), *keys), "_position": position}
    )

    sample_counts = (
        keyed.select("_group").sample(sample_rate, seed=1).groupBy("_group").count()
    )
    max_count, total_count = (
        sample_counts.filter(F.col("count") > stride)
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    if max_count is None:
        return None

    downsample_ratio = min(1.0, MAX_CUTS * stride / (2 * total_count))
    # The second sample may be slightly larger than the first. Dropping excess boundaries only enlarges a slice.
    max_group_cuts = int(1.25 * max_count * downsample_ratio / stride) + 1
    cuts = (
        keyed.select("_group", "_position")
        .sample(sample_rate * downsample_ratio, seed=1)
        .withColumn(
            "_number",
            F.row_number().over(Window.partitionBy("_group").orderBy("_position")),
        )
        .filter(
            (F.col("_number") % stride == 0)
            & (F.col("_number") <= max_group_cuts * stride)
        )
        .withColumn("_number", F.floor(F.col("_number") / stride))
        .limit(MAX_CUTS)
    )
    return _assign_slices(keyed, materialize(cuts), max_group_cuts).drop(
        "_group", "_position"
    )


def _assign_slices(rows: DataFrame, cuts: DataFrame, max_group_cuts: int) -> DataFrame:
    """Assign each row a slice index by counting its group's boundaries at or before the row.

    The index is computed with one broadcast join per base-64 digit, narrowing from every 4096th boundary
    down to individual ones, so at most 63 boundaries are attached to a row at a time.
    """
    # With a plain literal and no keys, constant folding would turn the first join into a nested loop join.
    rows = rows.withColumns(
        {"_slice": prevent_inlining(F.lit(0)), "_split": F.lit(False)}
    )
    for shift in reversed(range(0, max_group_cuts.bit_length(), DIGIT_BITS)):
        spacing, cut_number = 1 << shift, F.col("_number")
        digit_cuts = (
            cuts.filter(
                (cut_number % spacing == 0)
                & (cut_number % (spacing << DIGIT_BITS) != 0)
            )
            .groupBy(
                "_group", F.shiftright(cut_number, shift + DIGIT_BITS).alias("_slice")
            )
            .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
        )
        with_cuts = rows.join(F.broadcast(digit_cuts), ["_group", "_slice"], "left")
        max_digit = min(max_group_cuts >> shift, (1 << DIGIT_BITS) - 1)
        rows = (
            with_count_up_to(with_cuts, "_digit", "_cuts", "_position", max_digit)
            .withColumn("_slice", F.shiftleft("_slice", DIGIT_BITS) + F.col("_digit"))
            .withColumn("_split", F.col("_split") | F.col("_cuts").isNotNull())
            .drop("_cuts", "_digit")
        )
    return rows


def _apply_step_across_slices(
    sliced: DataFrame,
    repartitioned: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    position: Column,
    step: dict[str, Running],
) -> DataFrame:
    """Combine slice summaries from `sliced` with per-slice windows over the same rows in `repartitioned`."""
    slice_keys = [*keys, "_split", "_slice"]
    slice_id = F.struct(*slice_keys).alias("_slice_id")
    summaries = (
        sliced.filter("_split")
        .groupBy(*slice_keys)
        .agg(*(agg.summary(position).alias(name) for name, agg in step.items()))
    )
    carry_columns = [
        agg.across_slices(F.col(name)).over(keys, [F.col("_slice")]).alias(name)
        for name, agg in step.items()
    ]
    carry_by_slice = summaries.select(
        slice_id, F.struct(*carry_columns).alias("_carried")
    )
    local_columns = [
        agg.over(["_hash", *slice_keys], order_by).alias(name)
        for name, agg in step.items()
    ]
    combined_columns = {
        name: agg.combine(F.col(name), F.col("_carried")[name])
        for name, agg in step.items()
    }
    return (
        repartitioned.select("*", slice_id, *local_columns)
        .join(F.broadcast(carry_by_slice), "_slice_id", "left")
        .withColumns(combined_columns)
        .drop("_slice_id", "_carried")
    )
