"""Test exact moments against Python integer arithmetic, and whitening against a NumPy eigendecomposition."""

from math import floor

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oddspulse.llm.bit_slices import compute_moments
from oddspulse.llm.corpus import TABLES
from oddspulse.llm.queries import whitened_embeddings
from oddspulse.llm.whitening import BLOCK_ENTRIES, WhiteningModel, fit_whitening, whiten
from tests.support import INF, NAN, assert_same, rows


def embeddings(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors)), TABLES["embeddings"]
    ).coalesce(3)


@pytest.mark.parametrize(
    ("count", "reach"), [(1, 5), (63, 1), (64, 300), (200, 2**40), (65, 2**63 - 1)]
)
def test_bit_sliced_moments_are_exact(count, reach):
    vectors = np.random.default_rng(count).integers(
        -reach - 1, reach, (count, 5), endpoint=True
    )
    augmented = np.column_stack([np.ones(count, np.int64), vectors]).astype(object)
    assert (compute_moments(vectors) == augmented.T @ augmented).all()


@pytest.mark.parametrize("bits", range(24, 33))
def test_moments_do_not_overflow(bits):
    vectors = np.array([[2**bits - 1, -(2**bits)]] * 63 + [[-(2**bits), 2**bits - 1]])
    augmented = np.column_stack([np.ones(64, np.int64), vectors]).astype(object)
    assert compute_moments(vectors).tolist() == (augmented.T @ augmented).tolist()


def test_multi_block_task_counts_each_vector_once(spark):
    count = BLOCK_ENTRIES // 40
    vector = F.transform(
        F.sequence(F.lit(1), F.lit(64)), lambda dim: F.col("id") * dim / 256
    )
    model = fit_whitening(
        spark.range(count, numPartitions=1).select(vector.alias("embedding")),
        components=1,
    )
    assert (model.n, model.sums) == (
        count,
        tuple(sum(range(count)) * dim for dim in range(1, 65)),
    )
    assert model.identity_error < 1e-9


@pytest.mark.parametrize(
    ("n", "reach"),
    [(3, 100), (10**8, 100), (10**12, 300), (10**12, 10**6), (7, 10**15)],
)
def test_deviations_are_exact_for_any_number_of_vectors(n, reach):
    vectors = np.random.default_rng(1).integers(-reach, reach, (20, 16))
    sums = tuple(n * entry // 3 + 1 for entry in vectors[0].tolist())
    expected = [
        sum((n * entry - total) ** 2 for entry, total in zip(row, sums))
        for row in vectors.tolist()
    ]
    assert (
        WhiteningModel(256, n, sums, np.eye(16), np.ones(16), 16.0)
        .deviations(vectors)
        .to_pylist()
        == expected
    )


def test_query_matches_numpy_eigendecomposition(spark, sample_tables):
    vectors_by_id = dict(
        rows(
            pq.read_table(f"{sample_tables}/embeddings.parquet"), "vec_id", "embedding"
        )
    )
    quantized = np.array(
        [
            [floor(256 * entry) for entry in vectors_by_id[vec_id]]
            for vec_id in sorted(vectors_by_id)
        ]
    )
    distinct = np.unique(quantized, axis=0)
    variances, axes = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    expected = (
        (quantized - distinct.mean(axis=0)) @ axes[:, :4] / np.sqrt(variances[:4])
    )

    result = (
        whitened_embeddings(spark, sample_tables)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(-1, 4) for name in result.column_names
    }
    assert (actual["component"] == [1, 2, 3, 4]).all() and (
        actual["n"] == len(distinct)
    ).all()
    assert (
        actual["deviation"].T
        == np.square(len(distinct) * quantized - distinct.sum(axis=0)).sum(axis=1)
    ).all()
    assert actual["whitened"] * np.sign(
        actual["whitened"][0] * expected[0]
    ) == pytest.approx(expected, abs=1e-9)
    assert np.allclose(actual["explained"], variances[:4] / variances.sum(), rtol=1e-12)
    assert 0 < actual["identity_error"].max() < 1e-12


def test_fit_is_invariant_to_duplicates_row_order_and_large_offset(spark):
    vectors = (
        np.random.default_rng(1).integers(-50, 50, (200, 6)) * [1, 2, 3, 4, 5, 6] / 256
    )
    baseline = fit_whitening(embeddings(spark, vectors.tolist()))
    shifted_df = embeddings(
        spark,
        (np.r_[vectors[::-1], vectors[:1].repeat(100, axis=0)] + 2.0**40).tolist(),
    )
    model = fit_whitening(shifted_df)
    assert (
        model.n == 200
        and (model.axes == baseline.axes).all()
        and (model.variances == baseline.variances).all()
    )
    whitened = np.array(
        [
            vector
            for (vector,) in rows(
                whiten(shifted_df.filter("vec_id < 200"), model), "whitened"
            )
        ]
    )
    assert (
        np.cov(whitened.T, bias=True) == pytest.approx(np.eye(6), abs=1e-12)
        and model.identity_error < 1e-12
    )


def test_drops_invalid_vectors_pads_short_vectors_and_nulls_zero_variance_components(
    spark,
):
    vectors = [
        None,
        [1.0, None],
        [NAN, 1.0],
        [INF, 1.0],
        [-INF],
        [],
        [-0.0, 0.001],
        [2.0],
        [2.0, 0.0],
    ]
    conflicting_df = embeddings(spark, vectors).withColumns(
        dict.fromkeys(("x", "whitened", "deviation"), F.lit("own"))
    )
    model = fit_whitening(conflicting_df, components=4)
    assert (model.n, model.sums, model.explained.tolist()) == (2, (512, 0), [1.0, 0.0])
    actual = [
        (vec_id, *vector, deviation)
        for vec_id, vector, deviation in rows(whiten(conflicting_df, model))
    ]
    assert_same(
        actual,
        [
            (vec_id, sign, None, 512**2)
            for vec_id, sign in ((5, -1.0), (6, -1.0), (7, 1.0), (8, 1.0))
        ],
    )


def test_query_returns_deviation_as_string_on_int64_overflow(spark, tmp_path):
    embeddings(spark, [[-(2.0**30)], [2.0**30]]).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert (
        rows(whitened_embeddings(spark, str(tmp_path)), "deviation", "deviation_digits")
        == [(None, str(2**78))] * 2
    )


def test_deviation_exceeding_38_digits_is_null(spark):
    extremes = embeddings(spark, [[-1e300], [1e300]])
    assert_same(
        rows(whiten(extremes, fit_whitening(extremes))),
        [(0, [-1.0], None), (1, [1.0], None)],
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None], []),
        ([[0.5]] * 2, [(n, 1, 1, 0, None, 0.0, 0.0, "0") for n in range(2)]),
    ],
)
def test_query_handles_empty_null_and_zero_variance_input(
    spark, tmp_path, vectors, expected
):
    embeddings(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_same(rows(whitened_embeddings(spark, str(tmp_path))), expected)
