"""Vectorized NumPy helpers that tasks apply to batches of texts: tokenization, hashing and ragged indexing."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_NOT_WHITE_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Bound memory use by yielding slices whose rows start within ``block_bytes`` of each other in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + 1
        starts, counts = find_runs(counts_to_offsets(sizes)[:-1] // block_bytes)
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def byte_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return to_binary_array(
        data[concat_ranges(starts, ends - starts)], counts_to_offsets(ends - starts)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def repeat_indices(counts: np.ndarray) -> np.ndarray:
    """Repeat each index i ``counts[i]`` times."""
    return np.repeat(np.arange(len(counts)), counts)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def ngram_hashes(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Hash every n-gram of ``width`` symbols, given input hashes that each span ``covered`` symbols."""
    while covered < width:
        step = min(covered, width - covered)
        combined = hashes[:-step] * _FIRST
        combined ^= combined >> np.uint64(32)
        combined += hashes[step:]
        combined *= _SECOND
        hashes, covered = combined, covered + step
    return hashes


class ByteSequence:
    """A batch of texts flattened into one byte sequence. Text i spans ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = flatten_to_bytes(texts)

    def grams(self, width: int, start: int, end: int) -> np.ndarray:
        """Hash every n-gram of ``width`` bytes between ``start`` and ``end``."""
        prefix_hashes = (
            sliding_uint64(self.data[start:end]) & _LOW_BYTE_MASKS[min(width, 8)]
        ) * GOLDEN
        return ngram_hashes(prefix_hashes, width, covered=8)[: end - start - width + 1]

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return byte_slices(self.data, starts, ends)


class WordSequence:
    """A batch of texts tokenized into one word sequence. Words are runs of bytes that ``word_byte_table`` maps to 1."""

    def __init__(self, texts: pa.Array, word_byte_table: bytes = _NOT_WHITE_SPACE):
        self.data, text_offsets = flatten_to_bytes(texts)
        in_word = np.frombuffer(
            b"\0" + self.data.tobytes().translate(word_byte_table) + b"\0", bool
        )
        same_word = in_word[:-1] & in_word[1:]
        same_word[text_offsets] = False
        self.starts = np.flatnonzero(in_word[1:] & ~same_word)
        self.ends = np.flatnonzero(in_word[:-1] & ~same_word)
        self.offsets = np.searchsorted(self.starts, text_offsets)

    def grams(self, width: int, start: int = 0, end: int | None = None) -> np.ndarray:
        """Hash every n-gram of ``width`` words between ``start`` and ``end``."""
        starts = self.starts[start:end]
        ends = self.ends[start:end]
        if not len(starts):
            return np.zeros(0, np.uint64)
        chunks = sliding_uint64(self.data[starts[0] : ends[-1]])
        starts, lengths = starts - starts[0], ends - starts
        hashes = (
            chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64) * GOLDEN

        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunk_counts)
        byte_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        tail = (
            chunks[starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        np.add.at(
            hashes, word_idx, mix_hash64(tail + byte_offsets.astype(np.uint64) * GOLDEN)
        )
        return ngram_hashes(mix_hash64(hashes), width)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return byte_slices(self.data, self.starts[starts], self.ends[ends - 1])
