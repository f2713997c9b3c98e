"""Top-k inner product search within a single task, pruning on partial sums to minimize multiplications.

An SVD rotation preserves inner products and concentrates most of their magnitude in the leading components. Each inner
product is then accumulated in stages. By the Cauchy-Schwarz inequality, the remaining stages add at most the product
of the two residual norms, so a pair is pruned as soon as its upper bound falls below the query's k-th best score.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docketry.llm.vectors import (
    EXACT_DOUBLE_LIMIT,
    bucket_by_dimension,
    to_padded_matrix,
    bigint_dot_product,
)

# Dimensions beyond this limit are left unrotated, which caps the rotation matrix at 8 MB.
MAX_ROTATED_DIMS = 1024
# Bounds are relaxed by this fraction of the product of the two norms, which far exceeds any rounding error.
EPSILON = 1e-9
# Added to squared norms to guard against underflow.
MIN_ENERGY = 1e-300

_NUM_STAGES = 8
# Stages use dense matrix products while more than this fraction of pairs survives, then score only the survivors.
_DENSE_FRACTION = 1 / 4
_QUERY_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 1024
_VALUES_PER_BATCH = 2**18


def fit_rotation(sample: pa.Table) -> np.ndarray:
    """Return the singular vectors of the sample embeddings at their median dimension, each scaled to count equally."""
    if not len(sample):
        return np.eye(1)
    embeddings = to_padded_matrix(
        sample, max(int(np.median(pc.list_value_length(sample["embedding"]))), 1)
    ).astype(np.float64)
    embeddings /= np.maximum(np.abs(embeddings).max(axis=1, keepdims=True), MIN_ENERGY)
    return np.linalg.svd(embeddings.T @ embeddings, hermitian=True).U


class TopKScanner:
    """Finds the top ``k`` candidates per query. Set ``are_whole`` to score integer vectors exactly.

    Attributes:
        multiplications: the number of multiplications performed on pairs so far, including those for bounds.
    """

    def __init__(self, rotation: np.ndarray, k: int, are_whole: bool):
        self.multiplications = 0
        self._rotation = rotation
        self._k = k
        self._are_whole = are_whole
        self._first_bound = 1
        self._nothing = [
            np.zeros(0, dtype)
            for dtype in (np.int64, np.int64, np.int64 if are_whole else np.float64)
        ]

    def best(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return ``row_no``, ``query_id``, ``vec_id`` and ``score`` for the top pairs at or above the query's ``floor``."""
        results = [self._nothing]
        # Squaring very large components overflows. The resulting bounds are infinite or NaN, and neither prunes a pair.
        with np.errstate(over="ignore", invalid="ignore"):
            for query_group, query_dim in bucket_by_dimension(
                queries.append_column("number", [np.arange(len(queries))])
            ):
                thresholds = query_group["floor"].to_numpy().copy()
                for candidate_group, candidate_dim in bucket_by_dimension(candidates):
                    rotated = (
                        _Rotated(group, min(query_dim, candidate_dim), self._rotation)
                        for group in (query_group, candidate_group)
                    )
                    query_idx, ids, scores = self._scan(*rotated, thresholds)
                    results.append(
                        [query_group["number"].to_numpy()[query_idx], ids, scores]
                    )
        query_idx, ids, scores = map(np.concatenate, zip(*results))
        query_keys = queries.select(["row_no", "vec_id"]).take(query_idx)
        return pa.table(
            [*query_keys.columns, ids, scores],
            ["row_no", "query_id", "vec_id", "score"],
        )

    def _scan(
        self, queries: "_Rotated", candidates: "_Rotated", thresholds: np.ndarray
    ) -> list[np.ndarray]:
        """Return the query indices, candidate ids and scores of the top pairs.

        Updates ``thresholds`` in place to the k-th best scores.
        """
        by_norm_desc = np.argsort(-candidates.rests[0], kind="stable")
        results = []
        for query_start in range(0, len(thresholds), _QUERY_BATCH_SIZE):
            active = np.arange(len(thresholds))[
                query_start : query_start + _QUERY_BATCH_SIZE
            ]
            top_k = self._nothing
            start = 0
            # Start with small batches to establish a pruning threshold before most candidates are scanned.
            while len(
                batch := by_norm_desc[
                    start : start + min(start + 2 * self._k, _CANDIDATE_BATCH_SIZE)
                ]
            ):
                active = active[
                    ~(
                        queries.rests[0, active] * candidates.rests[0, batch[0]]
                        < thresholds[active]
                    )
                ]
                if not len(active):
                    break
                query_idx, candidate_idx, sums = self._survivors(
                    queries, active, candidates, batch, thresholds
                )
                scores = self._scores(
                    queries, query_idx, candidates, candidate_idx, sums
                )
                ids = candidates.ids[candidate_idx]
                is_eligible = (scores >= thresholds[query_idx]) & (
                    ids != queries.ids[query_idx]
                )
                top_k = self._keep_best(
                    top_k,
                    [query_idx[is_eligible], ids[is_eligible], scores[is_eligible]],
                    thresholds,
                )
                start += len(batch)
            results.append(top_k)
        return list(map(np.concatenate, zip(*results)))

    def _survivors(
        self,
        queries: "_Rotated",
        active: np.ndarray,
        candidates: "_Rotated",
        batch: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pairs that survive every pruning stage, with their rotated inner products.

        Bound checks start near the stage where pruning was last effective.
        """
        sums = np.zeros((len(active), len(batch)))
        stages_done = 0
        for stage in range(self._first_bound, _NUM_STAGES + 1):
            left = queries.columns(stages_done, stage)[active]
            right = candidates.columns(stages_done, stage)[batch]
            sums += left @ right.T
            self.multiplications += sums.size * (left.shape[1] + 1)
            bounds = np.outer(
                queries.rests[stage, active], candidates.rests[stage, batch]
            )
            survives = ~(np.add(sums, bounds, out=bounds) < thresholds[active, None])
            stages_done = stage
            if np.count_nonzero(survives) <= _DENSE_FRACTION * sums.size:
                break
        self._first_bound = max(min(stages_done - 1, self._first_bound + 1), 1)

        pairs = np.flatnonzero(survives)
        query_idx = active[pairs // len(batch)]
        candidate_idx = batch[pairs % len(batch)]
        sums = sums.take(pairs)
        for stage in range(stages_done + 1, _NUM_STAGES + 1):
            sums += self._products(
                queries.columns(stage - 1, stage),
                query_idx,
                candidates.columns(stage - 1, stage),
                candidate_idx,
            )
            self.multiplications += len(sums)
            survives = ~(
                sums
                + queries.rests[stage, query_idx]
                * candidates.rests[stage, candidate_idx]
                < thresholds[query_idx]
            )
            query_idx = query_idx[survives]
            candidate_idx = candidate_idx[survives]
            sums = sums[survives]
        return query_idx, candidate_idx, sums

    def _scores(
        self,
        queries: "_Rotated",
        query_idx: np.ndarray,
        candidates: "_Rotated",
        candidate_idx: np.ndarray,
        sums: np.ndarray,
    ) -> np.ndarray:
        """Compute final scores. Integer scores are the rounded rotated sums, unless large norms require recomputing."""
        if not self._are_whole:
            scores = self._products(
                queries.plain, query_idx, candidates.plain, candidate_idx
            )
            return np.where(np.isnan(scores), np.inf, scores)
        norm_products = queries.rests[0, query_idx] * candidates.rests[0, candidate_idx]
        can_round = EPSILON * norm_products < 0.5
        needs_bigint = norm_products >= EXACT_DOUBLE_LIMIT
        scores = np.rint(np.where(can_round, sums, 0)).astype(np.int64)
        needs_recompute = ~can_round & ~needs_bigint
        scores[needs_recompute] = self._products(
            queries.plain,
            query_idx[needs_recompute],
            candidates.plain,
            candidate_idx[needs_recompute],
        )
        for pair in np.flatnonzero(needs_bigint):
            scores[pair] = bigint_dot_product(
                queries.plain[query_idx[pair]], candidates.plain[candidate_idx[pair]]
            )
        return scores

    def _products(
        self,
        left: np.ndarray,
        left_idx: np.ndarray,
        right: np.ndarray,
        right_idx: np.ndarray,
    ) -> np.ndarray:
        self.multiplications += len(left_idx) * left.shape[1]
        products = np.zeros(len(left_idx), left.dtype)
        chunk_size = _VALUES_PER_BATCH // (left.shape[1] + 1) + 1
        for start in range(0, len(left_idx), chunk_size):
            chunk = slice(start, start + chunk_size)
            products[chunk] = np.einsum(
                "ij,ij->i", left[left_idx[chunk]], right[right_idx[chunk]]
            )
        return products

    def _keep_best(
        self,
        top_k: list[np.ndarray],
        new_pairs: list[np.ndarray],
        thresholds: np.ndarray,
    ) -> list[np.ndarray]:
        query_idx, ids, scores = map(np.concatenate, zip(top_k, new_pairs))
        order = np.lexsort((ids, -scores, query_idx))
        ranks = np.arange(1, len(order) + 1) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        thresholds[query_idx[order[ranks == self._k]]] = scores[order[ranks == self._k]]
        return [field[order[ranks <= self._k]] for field in (query_idx, ids, scores)]


class _Rotated:
    """Vectors truncated or padded to a common width, in both original (``plain``) and rotated form.

    ``rests[s]`` holds each vector's residual norm after s stages.
    """

    def __init__(self, vectors: pa.Table, width: int, rotation: np.ndarray):
        self.ids = vectors["vec_id"].to_numpy()
        self.plain = to_padded_matrix(vectors, width)
        leading, tail = np.hsplit(self.plain.astype(np.float64), [len(rotation)])
        self._turned = np.hstack([leading @ rotation[:width], tail])
        self._cuts = -(
            -np.arange(_NUM_STAGES + 1) * self._turned.shape[1] // _NUM_STAGES
        )
        squared_norms = [
            np.square(self.columns(stage, stage + 1)).sum(axis=1)
            for stage in range(_NUM_STAGES)
        ]
        self.rests = np.sqrt(
            np.cumsum(
                [EPSILON * sum(squared_norms) + MIN_ENERGY, *reversed(squared_norms)],
                axis=0,
            )
        )[::-1]

    def columns(self, start_stage: int, end_stage: int) -> np.ndarray:
        """Return the rotated components for the stages after ``start_stage``, up to and including ``end_stage``."""
        return self._turned[:, self._cuts[start_stage] : self._cuts[end_stage]]
