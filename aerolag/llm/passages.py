"""A lossless prefilter for exact substring search that finds passages that may contain duplicates.

A window's anchor is its minimizer: the smallest hash of the shorter n-grams it contains. Equal windows have equal
anchors, and adjacent windows usually share one, so counting anchors is much cheaper than counting windows.
A window whose anchor occurs only once in the corpus must be unique. Every other window lies in a candidate passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerolag.llm.arrays import (
    ByteSequence,
    WordSequence,
    split_batches,
    repeat_indices,
    concat_ranges,
)
from aerolag.llm.corpus import KEY, KEY_SCHEMA, hint_shuffle_join
from aerolag.llm.packed import (
    PACKED_SCHEMA,
    SPAN,
    Batches,
    reduce_by_bucket,
    take_document_keys,
    pack,
    make_records,
    spans_by_document,
    unpack,
)
from aerolag.llm.scratch import materialize

_SEGMENT_DTYPE = np.dtype([("anchor", "u8"), ("shared", "?"), *SPAN.descr])
_BLOCK_BYTES = 4 * 1024**2
_WINDOWS_IN_CACHE = 2**15


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``width`` bytes or words, anchored on n-grams of length ``anchor_width``."""

    symbols: type[ByteSequence] | type[WordSequence]
    width: int
    anchor_width: int

    def stretches(
        self, symbols: ByteSequence | WordSequence
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, text index, start and end of each segment of up to ``width`` windows sharing an anchor."""
        anchors, starts = (
            np.concatenate(chunks) for chunks in zip(*self._anchor_changes(symbols))
        )
        text_idx = np.searchsorted(symbols.offsets, starts, "right") - 1
        stops = np.minimum(
            np.append(starts, symbols.offsets[-1])[1:],
            symbols.offsets[text_idx + 1] - self.width + 1,
        )
        segment_counts = -(np.minimum(starts - stops, 0) // self.width)
        run_idx = repeat_indices(segment_counts)
        starts = starts[run_idx] + self.width * concat_ranges(0, segment_counts)
        return (
            anchors[run_idx],
            text_idx[run_idx],
            starts,
            np.minimum(stops[run_idx], starts + self.width) + self.width - 1,
        )

    def _anchor_changes(
        self, symbols: ByteSequence | WordSequence
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the anchors and positions of the windows where the anchor changes or a text begins."""
        yield np.zeros(0, np.uint64), np.zeros(0, np.int64)
        num_windows = symbols.offsets[-1] - self.width + 1
        is_boundary = np.zeros(symbols.offsets[-1] + 1, bool)
        is_boundary[symbols.offsets] = True
        for start in range(0, num_windows, _WINDOWS_IN_CACHE):
            stop = min(start + _WINDOWS_IN_CACHE + 1, num_windows)
            anchors = self._minima(
                symbols.grams(self.anchor_width, start, stop + self.width - 1)
            )
            is_boundary[start + 1 : stop] |= anchors[1:] != anchors[:-1]
            boundary_idx = np.flatnonzero(
                is_boundary[start : min(start + _WINDOWS_IN_CACHE, num_windows)]
            )
            yield anchors[boundary_idx], start + boundary_idx

    def _minima(self, hashes: np.ndarray) -> np.ndarray:
        covered = 1
        ngrams_per_window = self.width - self.anchor_width + 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes


def find_candidate_passages(
    texts: DataFrame, windows: Windows, num_buckets: int
) -> DataFrame:
    """Return passages covering all duplicate windows, with document key, ``start`` (in symbols) and ``passage`` bytes."""

    def emit_segments(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _BLOCK_BYTES):
            symbols = windows.symbols(batch["text"])
            anchor, text_idx, start, end = windows.stretches(symbols)
            base = symbols.offsets[text_idx]
            segments = make_records(
                _SEGMENT_DTYPE,
                anchor=anchor,
                start=start - base,
                end=end - base,
                **take_document_keys(batch, text_idx),
            )
            # Send each anchor to its bucket only once per batch to avoid skew from frequent anchors.
            representatives, duplicates = _split_repeats(segments)
            yield pack(representatives, representatives["anchor"], num_buckets)
            yield pack(duplicates, duplicates["doc_id"], num_buckets)

    def filter_shared_segments(batches: Batches) -> Batches:
        representatives = np.zeros(0, _SEGMENT_DTYPE)
        for batch in batches:
            representatives, duplicates = _split_repeats(
                unpack([batch], _SEGMENT_DTYPE, representatives)
            )
            yield _pack_spans(duplicates, num_buckets)
        yield _pack_spans(
            representatives.compress(representatives["shared"]), num_buckets
        )

    def extract_passages(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _BLOCK_BYTES // 4):
            symbols = windows.symbols(batch["text"])
            text_idx = repeat_indices(batch["starts"].value_lengths().to_numpy())
            start, end = (
                batch[name].flatten().to_numpy() for name in ("starts", "ends")
            )
            passage = symbols.cut(
                symbols.offsets[text_idx] + start, symbols.offsets[text_idx] + end
            )
            yield pa.record_batch(
                take_document_keys(batch, text_idx)
                | {"start": start, "passage": passage}
            )

    # Sort so that a retried task picks the same representative segment for each anchor.
    segments = texts.sortWithinPartitions(*KEY).mapInArrow(emit_segments, PACKED_SCHEMA)
    spans = materialize(
        spans_by_document(
            reduce_by_bucket(segments, filter_shared_segments, PACKED_SCHEMA)
        ),
        "suspect-spans",
    )
    passages = texts.join(hint_shuffle_join(spans), KEY).mapInArrow(
        extract_passages, f"{KEY_SCHEMA}, start int, passage binary"
    )
    return materialize(passages, "passages")


def _split_repeats(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split segments into one representative per anchor and the rest, flagging duplicated anchors as ``shared``."""
    segments = segments.take(np.argsort(segments["anchor"].copy()))
    is_duplicate = np.zeros(len(segments), bool)
    is_duplicate[1:] = segments["anchor"][1:] == segments["anchor"][:-1]
    segments["shared"] |= is_duplicate | np.roll(is_duplicate, -1)
    return segments.compress(~is_duplicate), segments.compress(is_duplicate)


def _pack_spans(segments: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    return pack(
        make_records(SPAN, **{name: segments[name] for name in SPAN.names}),
        segments["doc_id"],
        num_buckets,
    )
