"""Sliced windows match a Python reference implementation and distribute skewed groups across tasks."""

import random

import pytest
from pyspark.sql import functions as F

from oddspulse.operators import ordered
from oddspulse.operators.ranking import with_rank
from oddspulse.schemas import TREND_SCORE, TableSpec
from tests.support import INF, NAN, assert_same, frame, rows, score

SERIES_SPEC = TableSpec("series", {"key": "string", "time": "int", "value": "bigint"})


def random_series(seed: int, size: int = 150) -> list[dict]:
    rng = random.Random(seed)
    keys = ["hot"] * 6 + [None, None, "b", "c"]
    return [
        {
            "key": rng.choice(keys) if time else "alone",
            "time": time,
            "value": rng.choice([None] * 4 + [1, -2, 7]),
        }
        for time in rng.sample(range(size), size)
    ]


def compute_expected_rows(records: list[dict], keys: list[str]) -> list[tuple]:
    expected = []
    for row in records:
        group = sorted(
            (r["time"], r["value"])
            for r in records
            if all(r[key] == row[key] for key in keys)
        )
        index = group.index((row["time"], row["value"]))
        preceding, through_current, following, all_values = (
            [value for _, value in window if value is not None]
            for window in (group[:index], group[: index + 1], group[index + 1 :], group)
        )
        sums = [
            sum(window) if window else None
            for window in (through_current, following, all_values)
        ]
        nearest = [
            preceding[-1] if preceding else None,
            following[0] if following else None,
        ]
        expected.append(
            (row["time"], index + 1, *sums, *nearest, (index + 1) * (index + 2) // 2)
        )
    return expected


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_columns_match_python_reference(spark, either_plan, keys):
    records, value = random_series(1), F.col("value")
    base_cols = {
        "place": ordered.row_number(),
        "so_far": ordered.running_sum(value),
        "to_come": ordered.remaining_sum(value),
        "total": ordered.group_sum(value),
        "before": ordered.previous(value),
        "after": ordered.following(value),
    }
    derived_cols = {"places": ordered.running_sum(F.col("place"))}
    result = ordered.with_running_columns(
        frame(spark, SERIES_SPEC, records), keys, ["time"], base_cols, derived_cols
    )
    assert result.columns == [*SERIES_SPEC.columns, *base_cols, *derived_cols]
    assert_same(
        rows(result, "time", *base_cols, *derived_cols),
        compute_expected_rows(records, keys),
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_includes_equal_times_and_keeps_null_values(
    spark, either_plan, forward
):
    probes = random_series(2, 60)
    facts = random_series(3, 60)[:25]

    def find_match(probe: dict) -> tuple:
        sign = 1 if forward else -1
        candidates = [
            f
            for f in facts
            if f["key"] == probe["key"] and sign * (f["time"] - probe["time"]) >= 0
        ]
        fact = min(candidates, key=lambda f: sign * f["time"], default={})
        return probe["time"], fact.get("time"), fact.get("value")

    join_inputs = frame(spark, SERIES_SPEC, probes), frame(spark, SERIES_SPEC, facts)
    joined = ordered.as_of_join(
        *join_inputs,
        ["key"],
        probe_time=F.col("time"),
        fact_time="time",
        forward=forward,
    )
    assert_same(
        rows(joined.select("time", "match.*").toDF("a", "b", "c")),
        [find_match(probe) for probe in probes],
    )


def test_rank_puts_nan_first_and_breaks_ties_by_code_point(spark, either_plan):
    rank_order = [
        ("x", NAN),
        ("y", NAN),
        ("w", INF),
        ("B", 100.0),
        ("a", 100.0),
        ("￮", 100.0),
        ("📈", 100.0),
    ]
    rank_order += [("c", -0.0), ("d", 0.0), ("e", -0.0), ("f", -INF)]
    records = [score(uid, 0, value) for uid, value in reversed(rank_order)] + [
        score("f", -1, 1.0)
    ]
    ranked = with_rank(frame(spark, TREND_SCORE, records))
    expected = [(uid, rank) for rank, (uid, _) in enumerate(rank_order, 1)] + [("f", 1)]
    assert_same(rows(ranked, "market_uid", "rank"), expected)


@pytest.mark.parametrize(
    ("slice_rows", "max_cuts"),
    [("1000", ordered.MAX_CUTS), ("1000", 100), ("2", ordered.MAX_CUTS)],
    ids=["a hundred slices", "slices that have to grow", "fifty thousand slices"],
)
def test_ranking_tied_scores_in_one_run_is_distributed(
    spark, settings, monkeypatch, slice_rows, max_cuts
):
    settings(
        {
            ordered.SLICE_ROWS_SETTING: slice_rows,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(ordered, "MAX_CUTS", max_cuts)
    size = 100_000
    scores = spark.range(size).selectExpr(
        "id", "lpad(id, 6, '0') AS market_uid", "1 AS run_at", "100d AS trend_score"
    )
    per_partition = (
        with_rank(scores)
        .groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("rank") == F.col("id") + 1))
    )
    correct_rank_counts = [count for _, count in rows(per_partition)]
    assert sum(correct_rank_counts) == size
    assert max(correct_rank_counts) < size / 3
