"""Order MinHash sketches (Marçais et al., 2019) for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aerolag.llm.arrays import (
    GOLDEN,
    WordSequence,
    ngram_hashes,
    counts_to_offsets,
    repeat_indices,
    concat_ranges,
    find_runs,
    mix_hash64,
)


class Shingles:
    """Ordered, lowercased word shingles for each text. A text shorter than ``width`` is padded to a single shingle."""

    def __init__(self, texts: pa.Array, width: int):
        words = WordSequence(pc.utf8_lower(texts))
        word_counts = np.diff(words.offsets)
        padded_offsets = counts_to_offsets(np.maximum(word_counts, width))
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.grams(1)
        self.counts = np.diff(padded_offsets) - width + 1
        self.offsets = counts_to_offsets(self.counts)
        self.hashes = ngram_hashes(padded_hashes, width)[
            concat_ranges(padded_offsets[:-1], self.counts)
        ]
        self.labelled = self._with_occurrences()

    def per_text(self, values: np.ndarray) -> list[np.ndarray]:
        return np.split(values, self.offsets[1:-1])

    def _with_occurrences(self) -> np.ndarray:
        """Hash each shingle with its occurrence index within its text, so repeated shingles stay distinct."""
        keys = self.hashes + repeat_indices(self.counts).astype(np.uint64) * GOLDEN
        order = np.argsort(keys)
        _, counts = find_runs(keys[order])
        duplicate_idx = np.sort(order[np.repeat(counts > 1, counts)])
        duplicate_idx = duplicate_idx[np.argsort(keys[duplicate_idx], kind="stable")]
        occurrence = np.zeros(len(keys), np.uint64)
        occurrence[duplicate_idx] = concat_ranges(0, counts[counts > 1])
        return mix_hash64(self.hashes + occurrence * GOLDEN)

    def sketches(self, num_sketches: int, sketch_length: int) -> np.ndarray:
        """Compute ``num_sketches`` sketches per text, one for each hash permutation.

        Each sketch hashes the ``sketch_length`` smallest labelled shingles under its permutation, in text order.
        Two texts share a sketch only if they have the same minima in the same order.
        """
        starts = self.offsets[:-1]
        last_idx = self.offsets[1:] - 1
        # Pack the hash into the high 32 bits and the position into the low 32, so one reduction gives min and argmin.
        packed = np.arange(len(self.hashes), dtype="<i8")
        high_bits = packed.view("<u4")[1::2]
        hashes32 = self.labelled.astype(np.uint32)
        sketches = np.empty((len(starts), num_sketches), np.int64)
        for sketch_idx, seed in enumerate(mix_hash64(np.arange(1, num_sketches + 1))):
            np.multiply(
                hashes32 ^ np.uint32(seed >> np.uint64(32)),
                seed.astype(np.uint32) | np.uint32(1),
                out=high_bits,
            )
            remaining, min_positions = packed.copy(), []
            for _ in range(sketch_length):
                min_positions.append(
                    np.minimum(
                        np.minimum.reduceat(remaining, starts) & 0xFFFFFFFF, last_idx
                    )
                )
                remaining[min_positions[-1]] = np.iinfo(np.int64).max
            sketch = np.full(len(starts), seed)
            for positions in np.sort(min_positions, axis=0):
                sketch = mix_hash64(sketch + self.labelled[positions])
            sketches[:, sketch_idx] = sketch.view(np.int64)
        return sketches
