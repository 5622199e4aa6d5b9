"""The models beat naive baselines on held-out rows, avoid look-ahead leakage, and handle degenerate input."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from oddspulse.functions.time import timestamp_literal, midnight
from oddspulse.models import categories, patterns, topics, trending, volume
from oddspulse.models.regression import fit_least_squares
from oddspulse.queries import learning
from oddspulse.schemas import MARKET, PRICE_TICK, TREND_SCORE
from oddspulse.sources.files import read_table
from tests.awkward import write_tables
from tests.support import (
    NAN,
    NOW,
    assert_same,
    at,
    frame,
    market,
    rows,
    run_sql,
    score,
    tick,
)

WEIGHT_EXAMPLES_SQL = """
SELECT s.dvol_24h, s.dprice_24h, s.dliq_24h, s.freshness, abs(first(n.dprice_24h ORDER BY n.run_at)) AS move
FROM trend_signal s JOIN trend_signal n USING (market_uid)
WHERE n.run_at BETWEEN s.run_at + INTERVAL 23 HOUR AND s.run_at + INTERVAL 25 HOUR AND s.freshness BETWEEN 0 AND 1
GROUP BY market_uid, s.run_at, 1, 2, 3, 4 HAVING move <= 1"""

HOURLY_VOLUMES_SQL = """
SELECT market_uid, list(volume ORDER BY hour)
FROM (SELECT market_uid, hour(ts) AS hour, avg(volume_24h) AS volume FROM price_tick
      WHERE isfinite(volume_24h) AND volume_24h > 0 GROUP BY 1, 2)
GROUP BY 1 HAVING count(*) = 24 ORDER BY 1"""


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


@pytest.mark.parametrize("tables", ["large_tables", "awkward_tables"])
def test_score_weights_match_numpy_least_squares(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    examples = np.nan_to_num(
        np.array(rows(run_sql(WEIGHT_EXAMPLES_SQL, data_dir)), dtype=float),
        nan=0,
        posinf=0,
        neginf=0,
    )
    features = np.clip(examples[:, :4], [-0.95, -0.25, -0.95, 0], [5, 0.25, 5, 1])
    design = np.column_stack([np.ones(len(examples)), features])
    target = examples[:, 4]
    weights = np.linalg.lstsq(design, target)[0]
    terms = ["intercept", "dvol_24h", "dprice_24h", "dliq_24h", "freshness"]
    expected = [
        (term, weight, len(target), rmse(design @ weights - target))
        for term, weight in zip(terms, weights)
    ]
    assert_same(rows(learning.fit_score_weights(spark, data_dir)), expected)


def test_least_squares_handles_constant_and_collinear_features(spark):
    columns = (
        "id * 0.1d AS x",
        "id * 0.3d AS triple",
        "0.7d AS constant",
        "1 + id * 0.2d AS y",
    )
    examples = spark.range(50).selectExpr(*columns)
    model = fit_least_squares(examples, ["x", "triple", "constant"], "y")
    assert examples.agg(F.max(F.abs(model.predict() - F.col("y")))).first()[0] < 1e-9


def test_category_predictions_beat_majority_class_baseline(spark, large_tables):
    predictions = rows(learning.predict_missing_category(spark, large_tables))
    held_out = [
        (actual, predicted)
        for _, actual, predicted, _ in predictions
        if actual is not None
    ]
    baseline_accuracy = Counter(actual for actual, _ in held_out).most_common(1)[0][
        1
    ] / len(held_out)
    assert (
        np.mean([actual == predicted for actual, predicted in held_out])
        > baseline_accuracy + 0.2
    )
    assert all(0 < confidence <= 1 for *_, confidence in predictions)


def test_category_predictions_ignore_case_and_held_out_labels(spark):
    labelled = [("Win the cup?", "sports")] * 3 + [
        ("Win the election?", "politics")
    ] * 2
    training = [
        market(f"old{i}", question=q, category=label)
        for i, (q, label) in enumerate(labelled)
    ]
    questions = {"a": "ELECTION!", "b": "election", "empty": "", "unseen": "予測"}
    held_out = [
        market(uid, question=question, category="leak", created_at=NOW)
        for uid, question in questions.items()
    ]
    predictions = categories.predict_categories(
        frame(spark, MARKET, training + held_out), NOW
    ).orderBy("market_uid")
    assert rows(predictions, "predicted_category") == [
        ("politics",),
        ("politics",),
        ("sports",),
        ("sports",),
    ]
    uppercase, lowercase, empty, unseen = (
        confidence for (confidence,) in rows(predictions, "confidence")
    )
    assert uppercase == lowercase and empty == unseen == pytest.approx(0.6)
    untrained = categories.predict_categories(frame(spark, MARKET, held_out), NOW)
    assert rows(untrained, "predicted_category", "confidence") == [(None, None)] * 4


def test_trending_model_exceeds_auc_threshold(spark, large_tables):
    labelled = learning.predict_next_trending(spark, large_tables).dropna().toPandas()
    ranks = labelled["probability"].rank()
    is_positive = labelled["trending_next"]
    auc = (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()
    assert len(labelled) > 1000 and auc > 0.8


def test_trending_labels_use_only_the_next_run(spark):
    history = [
        score("a", 0, 10.0),
        score("a", 1, 70.0),
        score("a", 2, 69.9),
        score("a", 3, NAN),
    ]
    history += [score("skips", 0, 90.0), score("skips", 2, 90.0)]
    result = trending.predict_trending(frame(spark, TREND_SCORE, history), NOW).orderBy(
        "market_uid", "run_at"
    )
    assert rows(result, "trending_next", "probability") == [
        (label, 0.5) for label in (True, False, *[None] * 4)
    ]


def test_future_runs_do_not_leak_into_trending_probabilities(spark, awkward_tables):
    scores = read_table(spark, awkward_tables, TREND_SCORE)
    is_past = F.col("run_at") < timestamp_literal(at(-10))
    results = [
        trending.predict_trending(df, at(-40)).where(is_past)
        for df in (scores, scores.where(is_past))
    ]
    with_future, without_future = (
        rows(result, "market_uid", "run_at", "probability") for result in results
    )
    assert_same(with_future, without_future)
    assert without_future and all(
        0 < probability < 1 for *_, probability in without_future
    )


def test_clusters_exceed_explained_variance_threshold(spark, large_tables):
    uids, volumes = zip(*rows(run_sql(HOURLY_VOLUMES_SQL, large_tables)))
    profiles = np.array(volumes) / np.sum(volumes, axis=1, keepdims=True)
    result = (
        learning.cluster_trading_patterns(spark, large_tables)
        .orderBy("market_uid")
        .toPandas()
    )
    centroids = np.array(
        [
            profiles[result["cluster_id"] == cluster].mean(axis=0)
            for cluster in result["cluster_id"]
        ]
    )
    assert tuple(result["market_uid"]) == uids and set(result["cluster_id"]) == {
        0,
        1,
        2,
        3,
    }
    assert result["distance"].to_numpy() == pytest.approx(
        np.square(profiles - centroids).sum(axis=1)
    )
    assert (
        result["distance"].sum()
        < 0.6 * np.square(profiles - profiles.mean(axis=0)).sum()
    )


def test_equal_profiles_share_a_cluster(spark):
    levels = {"a": 1.0, "b": 4.0, "idle": 0.0}
    ticks = [
        tick(uid, hour, volume=level)
        for uid, level in levels.items()
        for hour in range(24)
    ]
    clusters = patterns.cluster_trading_patterns(
        frame(spark, PRICE_TICK, [*ticks, tick("a", 24, volume=NAN)])
    )
    assert_same(rows(clusters), [("a", 24, 0, 0.0), ("b", 24, 0, 0.0)])


def test_volume_forecast_beats_previous_day_baseline(spark, large_tables):
    labelled = learning.forecast_market_volume(spark, large_tables).dropna().toPandas()
    errors = {
        col: rmse(labelled[col] - labelled["actual_level"])
        for col in ("forecast_level", "previous_level")
    }
    assert (
        len(labelled) > 1000
        and errors["forecast_level"] < 0.95 * errors["previous_level"]
    )


def test_target_day_does_not_leak_into_volume_forecast(spark, awkward_tables):
    ticks = read_table(spark, awkward_tables, PRICE_TICK)
    day = date(2024, 1, 30)
    results = [
        volume.forecast_volume(df, day)
        for df in (ticks, ticks.where(F.col("ts") < timestamp_literal(midnight(day))))
    ]
    with_day, without_day = (
        rows(result, "market_uid", "previous_level", "forecast_level")
        for result in results
    )
    assert_same(with_day, without_day)
    assert without_day and all(0 <= forecast < 20 for *_, forecast in without_day)


def test_topic_momentum_separates_themes_and_includes_all_scores(spark):
    themes = {
        "cup": "Will team {} win the cup final?",
        "rain": "Will rain in town {} exceed the record?",
    }
    markets = [
        market(f"{theme}{n}", question=text.format(n))
        for theme, text in themes.items()
        for n in "pqrvwx"
    ]
    markets += [market("blank", question=""), market("foreign", question="予測")]
    scores = [
        score(row["market_uid"], 0, 80.0 if "cup" in row["question"] else 20.0)
        for row in markets
    ]
    report = topics.compute_topic_momentum(
        frame(spark, MARKET, markets), frame(spark, TREND_SCORE, scores), topics=2
    )
    actual = {
        frozenset(terms.split()): stats
        for terms, *stats in rows(report, "terms", "market_count", "momentum_7d")
    }
    assert actual == {
        frozenset({"team", "win", "cup", "final"}): [6, 80.0],
        frozenset({"rain", "town", "exceed", "record"}): [6, 20.0],
        frozenset(): [2, 20.0],
    }


def test_assigns_topic_to_every_question_with_large_vocabulary(spark):
    markets = [
        market(f"m{i}", question=f"term{i // 3} own{i}") for i in range(3 * 5_100)
    ]
    assigned = topics.assign_topics(frame(spark, MARKET, markets), topics=3)
    assert rows(assigned.groupBy(assigned["topic_id"] == topics.NO_TOPIC).count()) == [
        (False, len(markets))
    ]


def test_unsupervised_topics_align_with_categories(spark, large_tables):
    markets = read_table(spark, large_tables, MARKET)
    counts = (
        topics.assign_topics(markets)
        .join(markets, "market_uid")
        .groupBy("topic_id", "category")
        .count()
        .dropna()
    )
    crosstab = counts.toPandas().pivot(
        index="topic_id", columns="category", values="count"
    )
    assert crosstab.max(axis=1).sum() > 1.5 * crosstab.sum(axis=0).max()


@pytest.mark.parametrize(
    "query",
    [
        learning.fit_score_weights,
        learning.predict_missing_category,
        learning.predict_next_trending,
        learning.cluster_trading_patterns,
        learning.forecast_market_volume,
        learning.question_topics,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    write_tables(str(tmp_path), {})
    assert rows(query(spark, str(tmp_path))) == []
