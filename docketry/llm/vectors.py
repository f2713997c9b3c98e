"""Quantize embeddings to integer values so that dot products are exact and reproducible across machines.

Components are stored as doubles, which can represent the floor of any finite value. Scores are 64-bit integers that
saturate at plus or minus ``SCORE_LIMIT``, so a vector with a very large norm is ranked like any other, and overflow
only matters if its score is returned.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docketry.llm.batches import flatten_lists

SCORE_LIMIT = 2**63 - 1

# Integer addition and multiplication are exact in double precision below this limit, with one bit of headroom.
EXACT_DOUBLE_LIMIT = 2.0**52


def quantize(embedding: str, scale: int) -> str:
    """Build SQL that applies ``floor(scale * x)`` to every component. Null and non-finite values are unchanged."""
    scaled = f"{scale} * CAST(x AS DOUBLE)"
    return f"transform({embedding}, x -> if(abs({scaled}) < {EXACT_DOUBLE_LIMIT}D, CAST(floor({scaled}) AS DOUBLE), {scaled}))"


def is_finite(embedding: str) -> str:
    """Build a SQL predicate that is true only if the vector has no null, NaN or infinite components."""
    return f"forall({embedding}, x -> abs(x) < double('infinity'))"


def check_overflow(score: str, limit: int | str = SCORE_LIMIT) -> str:
    """Build SQL that returns the score, or fails the job if it overflows 64 bits."""
    return f"if(abs({score}) < {limit}, {score}, raise_error('A score to be returned does not fit 64 bits'))"


def bigint_dot_product(left: np.ndarray, right: np.ndarray) -> int:
    """Compute a saturating dot product with arbitrary-precision integers, for norms too large for exact doubles."""
    return max(
        -SCORE_LIMIT,
        min(
            SCORE_LIMIT,
            sum(int(x) * int(y) for x, y in zip(left.tolist(), right.tolist())),
        ),
    )


def exact_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the dot product of every row of ``left`` with every row of ``right``."""
    scores = left @ right.T
    norms = [np.linalg.norm(matrix, axis=1) for matrix in (left, right)]
    if norms[0].max() * norms[1].max() < EXACT_DOUBLE_LIMIT:
        return scores.astype(np.int64)
    is_exact = np.outer(*norms) < EXACT_DOUBLE_LIMIT
    scores = np.where(is_exact, scores, 0).astype(np.int64)
    for row, column in np.argwhere(~is_exact):
        scores[row, column] = bigint_dot_product(left[row], right[column])
    return scores


def bucket_by_dimension(vectors: pa.Table) -> Iterator[tuple[pa.Table, int]]:
    """Yield buckets of rows with similar dimensions, each with its maximum, so padding at most doubles their size."""
    dims = np.maximum(pc.list_value_length(vectors["embedding"]).to_numpy(), 1)
    buckets = np.ceil(np.log2(dims))
    return (
        (vectors.filter(buckets == bucket), int(dims[buckets == bucket].max()))
        for bucket in np.unique(buckets)
    )


def to_padded_matrix(vectors: pa.Table, dim: int) -> np.ndarray:
    """Return a matrix with one embedding per row, truncated or zero-padded to ``dim`` columns."""
    offsets, values = flatten_lists(vectors["embedding"].combine_chunks())
    columns = np.arange(dim)
    padded = np.append(values.to_numpy(), 0)
    return padded[
        np.where(columns < np.diff(offsets)[:, None], offsets[:-1, None] + columns, -1)
    ]
