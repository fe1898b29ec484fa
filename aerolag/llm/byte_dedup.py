"""Exact byte-level substring deduplication with suffix arrays.

Candidate passages are split into pieces, one per group of consecutive windows that share an anchor, and Spark sorts
the pieces by anchor. The sorted data is sliced into small shards, and duplicates within each shard are found with a
suffix array and its LCP array. Only a shard's first and last anchors can extend into other shards, and a hot anchor
may span many. For these boundary anchors, each shard emits a sorted run of the substrings with no earlier local
match, and the runs are merged by binary search. Hashes only route data; every removal is verified by byte comparison.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.llm.arrays import (
    ByteSequence,
    split_batches,
    flatten_to_bytes,
    concat_ranges,
    find_runs,
    mix_hash64,
)
from aerolag.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    hint_shuffle_join,
    drop_null_ids,
    select_keyed_texts,
)
from aerolag.llm.packed import (
    PACKED_SCHEMA,
    SPAN,
    Batches,
    map_span_gaps,
    bucket_count,
    reduce_by_bucket,
    take_document_keys,
    merge_spans,
    pack,
    make_records,
    spans_by_document,
)
from aerolag.llm.passages import Windows, find_candidate_passages
from aerolag.llm.scratch import materialize
from aerolag.llm.suffix_array import MAX_TEXT_BYTES, build_lcp_array, build_suffix_array


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = 2**18
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller ID.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (0-based, end exclusive)
    and the ``kept`` bytes, which may split a multibyte character. Substrings are matched against the original input
    and never cross document boundaries. Repeats within a document or between rows with the same ID do not count as
    duplicates. Null text is treated as empty, and rows with a null ID are excluded from matching. Empty input
    produces an empty result.
    """
    if min_bytes < 1 or not 0 < shard_bytes <= MAX_TEXT_BYTES - 2 * min_bytes:
        raise ValueError(
            f"Strings need at least a byte, and a shard with two of them at most {MAX_TEXT_BYTES}"
        )
    texts = select_keyed_texts(docs)
    removed = _find_repeated_spans(
        drop_null_ids(texts), ShardSearch(min_bytes, shard_bytes, bucket_count(texts))
    )
    joined = texts.select(*KEY, F.col("text").cast("binary").alias("bytes")).join(
        hint_shuffle_join(removed), KEY, "left"
    )
    kept = map_span_gaps(
        F.length("bytes"),
        lambda start, length: F.substr("bytes", start, length).cast("string"),
    )
    spans = F.zip_with(
        "starts",
        "ends",
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return joined.select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        F.coalesce(spans, F.array()).alias("removed"),
        F.array_join(kept, "").cast("binary").alias("kept"),
    )


def _find_repeated_spans(texts: DataFrame, search: "ShardSearch") -> DataFrame:
    # Long anchors prefilter with few false positives. Shorter ones then produce longer pieces with less overlap.
    passages = find_candidate_passages(
        texts,
        Windows(ByteSequence, search.width, -(-search.width * 5 // 9)),
        search.buckets,
    )
    pieces = passages.mapInArrow(
        search.cut_pieces, f"{KEY_SCHEMA}, start int, anchor int, piece binary"
    )
    sorted_pieces = pieces.repartitionByRange(
        search.buckets, "anchor", "doc_id"
    ).sortWithinPartitions("anchor")
    results = materialize(
        sorted_pieces.mapInArrow(
            search.search_shards, f"{PACKED_SCHEMA}, is_run boolean"
        ),
        "shard-findings",
    )
    local_spans, runs = (
        results.filter(F.col("is_run") == is_run).drop("is_run")
        for is_run in (False, True)
    )
    cross_shard_spans = reduce_by_bucket(runs, search.merge_runs, PACKED_SCHEMA)
    return materialize(
        spans_by_document(local_spans.union(cross_shard_spans)), "repeated-bytes"
    )


@dataclass(frozen=True)
class ShardSearch:
    """Executor-side steps for finding duplicate substrings of ``width`` bytes."""

    width: int
    shard_bytes: int
    buckets: int

    @property
    def _suffix_layout(self) -> np.dtype:
        return np.dtype(
            [
                ("string", f"S{self.width}"),
                ("doc_id", "i8"),
                ("variant", "i4"),
                ("start", "i4"),
            ]
        )

    def cut_pieces(self, batches: Batches) -> Batches:
        windows = Windows(ByteSequence, self.width, -(-self.width * 3 // 10))
        for block in split_batches(batches, "passage", 2**19):
            symbols = ByteSequence(block["passage"])
            anchor, passage_idx, start, end = windows.stretches(symbols)
            doc_offsets = (
                block["start"].to_numpy()[passage_idx]
                + start
                - symbols.offsets[passage_idx]
            )
            metadata = {
                "start": doc_offsets.astype(np.int32),
                "anchor": mix_hash64(anchor).astype(np.int32),
            }
            yield pa.record_batch(
                take_document_keys(block, passage_idx)
                | metadata
                | {"piece": symbols.cut(start, end)}
            )

    def search_shards(self, batches: Batches) -> Batches:
        for batch in batches:
            spans = [np.zeros(0, SPAN)]
            for shard in split_batches([batch], "piece", self.shard_bytes):
                duplicate_spans, run = self._search_shard(shard)
                spans.append(duplicate_spans)
                yield _with_run_flag(
                    pack(run, self._string_keys(run), self.buckets), is_run=True
                )
            yield _with_run_flag(self._pack_spans(np.concatenate(spans)), is_run=False)

    def _search_shard(self, shard: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard's duplicate spans and a sorted run of candidates for cross-shard matching."""
        doc_id, start, anchor = (
            shard[name].to_numpy() for name in ("doc_id", "start", "anchor")
        )
        # Deduplicate identical pieces and attribute each to the smallest document ID that contains it.
        encoded = shard["piece"].dictionary_encode()
        piece_id = encoded.indices.to_numpy()
        text, offsets = flatten_to_bytes(encoded.dictionary)
        lengths = np.diff(offsets)
        min_doc_id = np.full(len(lengths), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_id, piece_id, doc_id)
        is_repeated, rank = self._repeated_starts(text, offsets, min_doc_id)

        duplicates = np.flatnonzero(doc_id > min_doc_id[piece_id])
        originals = np.flatnonzero(doc_id == min_doc_id[piece_id])
        counts = lengths[piece_id[originals]] - self.width + 1
        row_idx = np.repeat(originals, counts)
        window_offsets = concat_ranges(0, counts)
        text_offsets = offsets[piece_id[row_idx]] + window_offsets
        doc_offsets = start[row_idx] + window_offsets
        is_dup = is_repeated[text_offsets]
        starts = np.concatenate([start[duplicates], doc_offsets[is_dup]])
        ends = np.concatenate(
            [
                start[duplicates] + lengths[piece_id[duplicates]],
                doc_offsets[is_dup] + self.width,
            ]
        )
        spans = make_records(
            SPAN,
            start=starts,
            end=ends,
            **take_document_keys(shard, np.concatenate([duplicates, row_idx[is_dup]])),
        )

        candidates = np.flatnonzero(
            ~is_dup & ((anchor == anchor[0]) | (anchor == anchor[-1]))[row_idx]
        )
        candidates = candidates[np.argsort(rank[text_offsets[candidates]])]
        substrings = np.lib.stride_tricks.sliding_window_view(text, self.width)[
            text_offsets[candidates]
        ]
        run = make_records(
            self._suffix_layout,
            start=doc_offsets[candidates],
            **take_document_keys(shard, row_idx[candidates]),
        )
        run["string"] = substrings.reshape(-1).view(f"S{self.width}")
        return spans, run

    def _repeated_starts(
        self, text: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return, per position, whether its substring occurs in an earlier document's piece, and its sort rank."""
        suffix_array = build_suffix_array(text)
        rank = np.empty(len(text), np.int64)
        rank[suffix_array] = np.cumsum(
            build_lcp_array(text, suffix_array, self.width) < self.width
        )
        counts = np.diff(offsets) - self.width + 1
        starts = concat_ranges(offsets[:-1], counts)
        window_doc_ids = np.repeat(doc_ids, counts)
        min_doc_id = np.full(len(text) + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_doc_id, rank[starts], window_doc_ids)
        is_repeated = np.zeros(len(text), bool)
        is_repeated[starts] = min_doc_id[rank[starts]] < window_doc_ids
        return is_repeated, rank

    def merge_runs(self, batches: Batches) -> Batches:
        """Merge the shards' sorted runs pairwise, dropping duplicates from later documents and yielding their spans."""
        merged = np.zeros(0, self._suffix_layout)
        for batch in batches:
            runs = [
                np.frombuffer(run, merged.dtype) for run in batch["records"].to_pylist()
            ] + [merged]
            dup_chunks = [merged[:0]]
            while len(runs) > 1:
                pairs = [
                    _merge_sorted_runs(left, right)
                    for left, right in zip(runs[::2], runs[1::2])
                ]
                runs = [deduplicated for deduplicated, _ in pairs] + runs[
                    2 * len(pairs) :
                ]
                dup_chunks += [chunk for _, chunk in pairs if len(chunk)]
            merged, dups = runs[0], np.concatenate(dup_chunks)
            keys = take_document_keys(dups, slice(None))
            yield self._pack_spans(
                make_records(
                    SPAN, start=dups["start"], end=dups["start"] + self.width, **keys
                )
            )

    def _string_keys(self, run: np.ndarray) -> np.ndarray:
        substrings = run["string"].copy().view(np.uint8).reshape(-1, self.width)
        return np.einsum(
            "ij,j->i", substrings, mix_hash64(np.arange(1, self.width + 1))
        )

    def _pack_spans(self, spans: np.ndarray) -> pa.RecordBatch:
        spans = merge_spans(spans)
        return pack(spans, spans["doc_id"], self.buckets)


def _merge_sorted_runs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sorted runs and return each substring's occurrences in its earliest document, and the duplicates."""
    merged = np.insert(left, np.searchsorted(left["string"], right["string"]), right)
    starts, counts = find_runs(merged["string"])
    is_dup = merged["doc_id"] > np.repeat(
        np.minimum.reduceat(merged["doc_id"], starts), counts
    )
    return merged.compress(~is_dup), merged.compress(is_dup)


def _with_run_flag(packed: pa.RecordBatch, is_run: bool) -> pa.RecordBatch:
    return packed.append_column("is_run", pa.array(np.full(len(packed), is_run)))
