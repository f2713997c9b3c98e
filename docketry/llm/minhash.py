"""MinHash LSH bands, odd sketches (Mitzenmacher, Pagh and Pham, 2014), and pairwise comparison of texts in a tile."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from docketry.llm.batches import (
    binaries,
    flatten_bytes,
    hash_words,
    lists,
    mix64,
    run_offsets,
    iter_slices,
    hash_windows,
)

SIGNATURE_SCHEMA = "STRUCT<n_shingles: BIGINT, bands: ARRAY<BIGINT>, sketch: BINARY>"

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    Attributes:
        shingle_words: words per shingle.
        min_percent: the minimum Jaccard similarity, in percent, for two shingle sets to be linked.
        bands, band_rows: two texts are candidates if all samples in any one band match. With the defaults, the false
            negative rate is 5e-6 at 75% similarity and 5e-8 at 80%.
        samples, sketch_bits: each MinHash sample flips one bit of the sketch. Samples that two texts share cancel in
            the XOR of their sketches, so the estimate is most accurate at high similarity.
        margin: how far below the threshold a candidate's estimate may be and still get an exact check. The default is
            five standard deviations.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_rows: int = 4
    samples: int = 256
    sketch_bits: int = 1024
    margin: float = 0.15
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes. A text shorter than a shingle is hashed as one shingle."""
        sets = []
        for batch_slice in iter_slices(texts):
            offsets, word_hashes = hash_words(pc.ascii_lower(texts[batch_slice]))
            shingles = hash_windows(word_hashes, self.shingle_words)
            for start, end in pairwise(offsets.tolist()):
                if end - start < self.shingle_words:
                    sets.append(
                        hash_windows(word_hashes[start:end], end - start)
                        + np.uint64(end - start)
                    )
                else:
                    sorted_shingles = np.sort(
                        shingles[start : end - self.shingle_words + 1]
                    )
                    sets.append(sorted_shingles[run_offsets(sorted_shingles)[:-1]])
        return sets

    def shingle_lists(self, texts: pa.Array) -> pa.ListArray:
        """Return :meth:`shingle_sets` as a Spark-compatible Arrow array of int64 lists."""
        return pa.array(
            [shingles.view(np.int64) for shingles in self.shingle_sets(texts)],
            pa.list_(pa.int64()),
        )

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's signature as a struct matching ``SIGNATURE_SCHEMA``."""
        multipliers, increments = np.random.RandomState(self.seed).randint(
            2**32, size=(2, self.samples, 1), dtype=np.uint32
        )
        multipliers |= 1
        sets = self.shingle_sets(texts)
        min_hashes = np.full((len(sets), self.samples), 2**32 - 1, np.uint32)
        for text_min_hashes, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * shingles[
                    start : start + _SHINGLE_BATCH_SIZE
                ].astype(np.uint32)
                permuted += increments
                np.minimum(text_min_hashes, permuted.min(axis=1), out=text_min_hashes)

        samples = mix64(
            mix64(
                np.arange(self.samples, dtype=np.uint64) << np.uint64(32) | min_hashes
            )
        )
        bands = (
            samples[:, : self.bands * self.band_rows]
            .reshape(-1, self.band_rows)
            .sum(axis=1)
            .view(np.int64)
        )
        parities = np.zeros((len(sets), self.sketch_bits), bool)
        row_indices = np.arange(len(sets) + 1)
        for bit_indices in (samples % np.uint64(self.sketch_bits)).T:
            parities[row_indices[:-1], bit_indices] ^= True
        sketches = binaries(row_indices * self.sketch_bits // 8, np.packbits(parities))
        fields = [
            list(map(len, sets)),
            lists(row_indices * self.bands, bands),
            sketches,
        ]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "bands", "sketch"])

    def estimate(self, hamming_distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        unsaturated_fraction = np.maximum(
            1 - 2 * hamming_distances / self.sketch_bits, 1e-300
        )
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(unsaturated_fraction), 0
        )

    def screen(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Keep the rows whose sketch suggests a near duplicate in another connected component within their tile."""
        pair_filter = _CandidatePairFilter(self, tiles)
        is_candidate = np.zeros(len(tiles), bool)
        for start, end in pairwise(run_offsets(tiles["tile"].to_numpy()).tolist()):
            for row_idx in range(start, end - 1):
                if len(candidates := pair_filter.plausible(row_idx, end)):
                    is_candidate[row_idx] = is_candidate[candidates] = True
                    if is_candidate[row_idx:end].all():
                        break
        return tiles.filter(is_candidate)

    def confirm(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Return edges ``a``, ``b`` between the components of rows whose exact Jaccard similarity meets the threshold.

        A pair is skipped if its rows are already connected, or if either has too many shingles that no other row in
        the tile has. Only a spanning forest is returned.
        """
        pair_filter = _CandidatePairFilter(self, tiles)
        initial_components = tiles["component"].to_numpy()
        components = pair_filter.components
        for start, end in pairwise(run_offsets(tiles["tile"].to_numpy()).tolist()):
            sets = dict(enumerate(self.shingle_sets(tiles["text"][start:end]), start))
            pair_filter.discount_unshared(
                slice(start, end), np.concatenate(list(sets.values()))
            )
            for row_idx in range(start, end - 1):
                if not len(candidates := pair_filter.plausible(row_idx, end)):
                    continue
                shingles = sets[row_idx]
                candidate_shingles = np.concatenate([sets[i] for i in candidates])
                sizes = pair_filter.sizes[candidates]
                is_shared = (
                    shingles.take(
                        shingles.searchsorted(candidate_shingles), mode="clip"
                    )
                    == candidate_shingles
                )
                overlaps = np.add.reduceat(
                    is_shared, sizes.cumsum() - sizes, dtype=np.int64
                )
                matches = candidates[
                    100 * overlaps
                    >= self.min_percent * (len(shingles) + sizes - overlaps)
                ]
                merged_ids = components[np.append(matches, row_idx)]
                components[start:end][
                    np.isin(components[start:end], merged_ids)
                ] = merged_ids.min()
        return pa.record_batch({"a": initial_components, "b": components}).filter(
            initial_components != components
        )


class _CandidatePairFilter:
    """Selects the pairs of rows in a tile that need an exact similarity check."""

    def __init__(self, minhash: MinHash, tiles: pa.RecordBatch):
        self.components = tiles["component"].to_numpy().copy()
        self.sizes = tiles["n_shingles"].to_numpy()
        self._shareable = self.sizes.copy()
        self._sides = tiles["side"].to_numpy()
        self._met_under = tiles["met_under"].to_numpy()
        self._sketches = (
            flatten_bytes(tiles["sketch"])[1].view(np.uint64).reshape(len(tiles), -1)
        )
        self._percent = minhash.min_percent
        self._is_close = (
            minhash.estimate(np.arange(minhash.sketch_bits + 1))
            >= minhash.min_percent / 100 - minhash.margin
        )

    def discount_unshared(self, tile: slice, shingles: np.ndarray) -> None:
        """Tighten each row's overlap bound by excluding shingles unique to it, which cannot be in any intersection.

        ``shingles`` is the concatenation of the shingle sets of the tile's rows.
        """
        is_shared = pd.Index(shingles).duplicated(keep=False)
        sizes = self.sizes[tile]
        self._shareable[tile] = np.add.reduceat(
            is_shared, sizes.cumsum() - sizes, dtype=np.int64
        )

    def plausible(self, row_idx: int, end: int) -> np.ndarray:
        """Return later rows before ``end`` not yet compared with this one that pass the overlap and sketch filters."""
        later_rows = slice(row_idx + 1, end)
        is_eligible = (self.components[later_rows] != self.components[row_idx]) & (
            self._sides[later_rows] & self._sides[row_idx] == 0
        )
        is_eligible &= self._met_under[later_rows] != self._met_under[row_idx]
        max_overlap = np.minimum(self._shareable[later_rows], self._shareable[row_idx])
        is_eligible &= (100 + self._percent) * max_overlap >= self._percent * (
            self.sizes[later_rows] + self.sizes[row_idx]
        )
        candidates = later_rows.start + np.flatnonzero(is_eligible)
        return candidates[
            self._is_close[
                np.bitwise_count(
                    self._sketches[candidates] ^ self._sketches[row_idx]
                ).sum(axis=1)
            ]
        ]
