"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Entries are quantised to integers, and tasks sum their cross-products exactly (see `bit_slices`). The mean is also
subtracted in integer arithmetic, which avoids catastrophic cancellation for vectors far from the origin. Rounding
starts only at the eigendecomposition. The amount of data collected to the driver depends only on the dimension.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspulse.functions.numeric import is_finite
from oddspulse.llm.arrays import list_array
from oddspulse.llm.bit_slices import select_integer_dtype, compute_moments
from oddspulse.llm.broadcasts import share
from oddspulse.llm.expressions import let
from oddspulse.sources.scratch import materialize_observed, scratch_scope

QUANTISATION_SCALE = 256
# Arbitrary-precision sums are shuffled as digits of this many bits, so two billion tasks' digits sum without overflow.
DIGIT_BITS = 32
# Per-block overhead is quadratic in the dimension, so batches of wide vectors are combined to reach this many entries.
BLOCK_ENTRIES = 3_000_000
DEVIATION_DIGITS = 38
WHITENED_SCHEMA = (
    f"vec_id bigint, whitened array<double>, deviation decimal({DEVIATION_DIGITS}, 0)"
)


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform. `n` and `sums` are the count and sums of the distinct quantised training vectors.

    The columns of `axes` are unit eigenvectors in descending order of variance. Constant components cannot be
    scaled and have variance 0. `identity_error` is the maximum absolute difference between the identity matrix and
    the covariance of the remaining components, measured on the whitened vectors.
    """

    scale: int
    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1.0)

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the fitted mean from the vectors, using integer arithmetic for its integer part."""
        mean_floor, remainders = self._mean()
        abs_diff = (
            np.maximum(vectors, mean_floor) - np.minimum(vectors, mean_floor)
        ).view(np.uint64)
        return np.where(vectors < mean_floor, -1.0, 1.0) * abs_diff - remainders / max(
            self.n, 1
        )

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten the vectors, keeping only the components with non-zero variance."""
        has_variance = self.variances > 0
        return (
            self.centred(vectors)
            @ self.axes[:, has_variance]
            / np.sqrt(self.variances[has_variance])
        )

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Return each vector's exact sum of (n * x - sums)^2, or null if it exceeds `DEVIATION_DIGITS` digits."""
        # Expand the square so that only a few values per row overflow a machine word as n grows.
        mean_floor, remainders = self._mean()
        offset_bound = int(np.abs(self.centred(vectors)).max(initial=0)) + 2
        dtype = select_integer_dtype(
            len(remainders) * offset_bound * max(offset_bound, self.n)
        )
        offsets = vectors.astype(dtype) - mean_floor.astype(dtype)
        squares, cross_terms = (
            (offsets * factor).sum(axis=1).astype(object)
            for factor in (offsets, remainders)
        )
        totals = (
            self.n**2 * squares
            - 2 * self.n * cross_terms
            + sum(remainder**2 for remainder in remainders.tolist())
        )
        return pa.array(
            np.where(totals < 10**DEVIATION_DIGITS, totals, None),
            pa.decimal128(DEVIATION_DIGITS),
        )

    def _mean(self) -> np.ndarray:
        """Return the mean as the integer quotients and remainders of `sums` divided by `n`."""
        return (
            np.array([divmod(total, max(self.n, 1)) for total in self.sums], np.int64)
            .reshape(-1, 2)
            .T
        )


def fit_whitening(
    embeddings: DataFrame,
    components: int | None = None,
    scale: int = QUANTISATION_SCALE,
) -> WhiteningModel:
    """Fit the top `components` (default: all) on the distinct `embedding` vectors, quantised as floor(scale * entry).

    Null vectors and those with a null, NaN or infinite entry are excluded, and duplicates count once. Shorter vectors
    are zero-padded to the longest. Quantised entries are clamped to the 64-bit range. Each axis is oriented so that
    its largest-magnitude entry is positive, and axes with equal variances form an arbitrary orthogonal basis. Without
    valid vectors, the model has no components. Other columns are ignored.
    """
    with scratch_scope():
        distinct_df = (
            _filter_valid_embeddings(embeddings)
            .groupBy(_quantise(scale))
            .agg(F.max(F.size("embedding")).alias("width"))
        )
        vectors, metrics = materialize_observed(distinct_df, width=F.max("width"))
        moments = _compute_moments(vectors, metrics.width or 0)
        n, sums = moments[0, 0], moments[0, 1:]
        scatter = n * moments[1:, 1:] - np.outer(sums, sums)
        variances, axes = _principal_axes((scatter / max(n, 1) ** 2).astype(np.float64))
        total_variance = np.trace(scatter) / max(n, 1) ** 2
        model = WhiteningModel(
            scale,
            n,
            tuple(sums),
            axes[:, :components],
            variances[:components],
            total_variance,
        )
        return replace(model, identity_error=_identity_error(vectors, model))


def whiten(embeddings: DataFrame, whitening_model: WhiteningModel) -> DataFrame:
    """Return vec_id, the `whitened` vector and its `deviation` for each row with a valid vector (see `fit_whitening`).

    Zero-variance components are null. `deviation` is n^2 times the squared distance from the mean, as an exact
    integer, or null if it exceeds 38 digits. Dimensions not seen during fitting are ignored. Null ids, duplicate ids
    and duplicate rows are preserved. Empty input gives empty output. No shuffle is required.
    """
    broadcast_model = share(embeddings.sparkSession, whitening_model)

    def whiten_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast_model.value
        for batch in batches:
            vectors = _to_matrix(batch["x"], len(model.sums))
            values = np.full((len(batch), len(model.variances)), np.nan)
            values[:, model.variances > 0] = model.whitened(vectors)
            whitened = list_array(
                pa.array(values.ravel(), from_pandas=True),
                np.arange(len(batch) + 1) * values.shape[1],
            )
            columns = [batch["vec_id"], whitened, model.deviations(vectors)]
            yield pa.record_batch(columns, ["vec_id", "whitened", "deviation"])

    quantised_df = _filter_valid_embeddings(embeddings).select(
        F.col("vec_id").cast("bigint"), _quantise(whitening_model.scale)
    )
    return quantised_df.mapInArrow(whiten_partition, WHITENED_SCHEMA)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    return embeddings.where(F.forall("embedding", lambda entry: is_finite(entry)))


def _quantise(scale: int) -> Column:
    """Quantise `embedding` to integers as `x`. Trim trailing zeros so that zero-padding does not affect equality."""

    def trim_trailing_zeros(entries: Column) -> Column:
        last_nonzero = F.array_max(
            F.transform(entries, lambda entry, index: F.when(entry != 0, index + 1))
        )
        return F.slice(entries, 1, F.coalesce(last_nonzero, F.lit(0)))

    return let(
        F.transform("embedding", lambda entry: F.floor(entry.cast("double") * scale)),
        trim_trailing_zeros,
    ).alias("x")


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _iter_blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        buffer.append(_to_matrix(batch["x"], width))
        if sum(map(len, buffer)) * (width + 1) >= BLOCK_ENTRIES:
            block, buffer = np.concatenate(buffer), []
            yield block
    if buffer:
        yield np.concatenate(buffer)


def _compute_moments(vectors: DataFrame, width: int) -> np.ndarray:
    """Aggregate `compute_moments` over all vectors into one exact moment matrix."""
    upper_indices = np.triu_indices(width + 1)

    def sum_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (
                compute_moments(block)[upper_indices]
                for block in _iter_blocks(batches, width)
            ),
            np.zeros(len(upper_indices[0]), object),
        )
        signs = np.where(sums < 0, -1, 1)
        magnitudes = np.abs(sums)
        shift = 0
        while len(cells := np.flatnonzero(magnitudes)):
            digits = signs[cells] * (magnitudes[cells] % 2**DIGIT_BITS).astype(np.int64)
            yield pa.record_batch(
                [cells, np.full(len(cells), shift), digits], ["cell", "shift", "digit"]
            )
            magnitudes = magnitudes >> DIGIT_BITS
            shift = shift + DIGIT_BITS

    partial_sums = vectors.mapInArrow(
        sum_partition_moments, "cell bigint, shift bigint, digit bigint"
    )
    cells, shifts, digits = (
        column.to_numpy()
        for column in partial_sums.groupBy("cell", "shift").sum("digit").toArrow()
    )
    moments = np.zeros((width + 1, width + 1), object)
    np.add.at(
        moments,
        (upper_indices[0][cells], upper_indices[1][cells]),
        digits.astype(object) << shifts.astype(object),
    )
    return moments + np.triu(moments, 1).T


def _principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return eigenvalues in descending order and their eigenvectors. Eigenvalues within rounding error of 0 become 0."""
    if not len(covariance):
        return np.zeros(0), covariance
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1], axes[:, ::-1]
    tolerance = variances[0] * len(variances) * np.finfo(np.float64).eps
    dominant_entries = axes[np.abs(axes).argmax(axis=0), np.arange(len(axes))]
    return np.where(variances > tolerance, variances, 0.0), axes * np.sign(
        dominant_entries
    )


def _identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    rank = int((model.variances > 0).sum())
    if not rank:
        return 0.0
    sum_products = partial(
        _sum_whitened_outer_products, shared=share(vectors.sparkSession, model)
    )
    sums = (
        vectors.mapInArrow(sum_products, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    means = (
        sums.sort_by("cell").column(1).to_numpy().reshape(rank + 1, rank + 1) / model.n
    )
    return float(
        np.abs(
            means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]) - np.eye(rank)
        ).max()
    )


def _sum_whitened_outer_products(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of (1, w) over the whitened vectors w, which are already centred up to rounding error."""
    model = shared.value
    products = np.zeros((np.count_nonzero(model.variances) + 1) ** 2)
    for batch in batches:
        augmented = np.column_stack(
            [
                np.ones(len(batch)),
                model.whitened(_to_matrix(batch["x"], len(model.sums))),
            ]
        )
        products += (augmented.T @ augmented).ravel()
    yield pa.record_batch([np.arange(len(products)), products], ["cell", "product"])
