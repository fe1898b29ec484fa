"""Helpers for shuffling many small records by packing them into one Spark row per input batch and bucket.

When a 20-byte record is stored as its own row, per-row overhead multiplies its size and dominates processing time.
Spark still partitions, shuffles and retries packed rows like any others.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    repeat_indices,
    find_runs,
    mix_hash64,
)
from aerolag.llm.corpus import KEY_SCHEMA

PACKED_SCHEMA = "bucket long, records binary"
SPAN = np.dtype([("doc_id", "i8"), ("variant", "i4"), ("start", "i4"), ("end", "i4")])

_TEXT_BYTES_PER_BUCKET = 8 * 1024**2

Batches = Iterator[pa.RecordBatch]


def bucket_count(texts: DataFrame) -> int:
    """Return a bucket count that scales with corpus size to keep each bucket small."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        text_bytes // _TEXT_BYTES_PER_BUCKET,
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from ``fields``, which must include ``doc_id``. Omitted fields are zero-filled."""
    records = np.zeros(len(fields["doc_id"]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def take_document_keys(
    rows: pa.RecordBatch | np.ndarray, indices: np.ndarray | slice
) -> dict[str, np.ndarray]:
    """Return the document key columns for the rows or records at ``indices``."""
    return {name: np.asarray(rows[name])[indices] for name in ("doc_id", "variant")}


def pack(records: np.ndarray, keys: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Hash-partition ``records`` by ``keys`` into one row per non-empty bucket, preserving order within each bucket."""
    bucket_ids = (mix_hash64(keys) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    run_starts, _ = find_runs(bucket_ids[order])
    payloads = to_binary_array(
        records.take(order).view(np.uint8),
        np.append(run_starts, len(order)) * records.itemsize,
    )
    return pa.record_batch(
        {"bucket": bucket_ids[order[run_starts]].astype(np.int64), "records": payloads}
    )


def unpack(
    batches: Iterable[pa.RecordBatch],
    dtype: np.dtype,
    existing: np.ndarray | None = None,
) -> np.ndarray:
    """Deserialize packed rows into a structured array, prepending any ``existing`` records."""
    initial = np.zeros(0, dtype) if existing is None else existing
    return np.concatenate(
        [
            initial.view(np.uint8),
            *(flatten_to_bytes(batch["records"])[0] for batch in batches),
        ]
    ).view(dtype)


def reduce_by_bucket(
    packed_df: DataFrame, reducer: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Stream the rows of each bucket through ``reducer``."""

    def reduce_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from reducer(batches)

    return packed_df.groupBy("bucket").applyInArrow(reduce_group, schema)


def spans_by_document(packed_df: DataFrame) -> DataFrame:
    """Merge each document's spans into ``starts`` and ``ends`` arrays. The input must be packed by document id."""
    return reduce_by_bucket(
        packed_df, _list_spans, f"{KEY_SCHEMA}, starts array<int>, ends array<int>"
    )


def map_span_gaps(
    length: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``slice_fn(1-based position, gap length)`` to each range not covered by the sorted ``starts`` and ``ends``."""
    starts, ends = (
        F.coalesce(name, F.array().cast("array<int>")) for name in ("starts", "ends")
    )
    return F.zip_with(
        F.array_prepend(ends, 0),
        F.array_append(starts, length),
        lambda start, end: slice_fn(start + 1, end - start),
    )


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort spans and merge overlapping or adjacent ones within each document."""
    spans = spans.take(np.lexsort((spans["start"], spans["variant"], spans["doc_id"])))
    # Offset each document past the previous one so that a single running maximum works across all documents.
    doc_offsets = repeat_indices(find_runs(spans["doc_id"], spans["variant"])[1]) << 32
    running_max_end = np.maximum.accumulate(doc_offsets + spans["end"])
    run_starts = np.flatnonzero(
        doc_offsets + spans["start"] > np.append(-1, running_max_end)[:-1]
    )
    merged = spans.take(run_starts)
    merged["end"] = np.maximum.reduceat(spans["end"], run_starts)
    return merged


def _list_spans(batches: Batches) -> Batches:
    spans = np.zeros(0, SPAN)
    for batch in batches:
        spans = merge_spans(unpack([batch], SPAN, spans))
    run_starts, _ = find_runs(spans["doc_id"], spans["variant"])
    offsets = pa.array(np.append(run_starts, len(spans)), pa.int32())
    span_columns = {
        f"{bound}s": pa.ListArray.from_arrays(offsets, spans[bound].copy())
        for bound in ("start", "end")
    }
    yield pa.record_batch(take_document_keys(spans, run_starts) | span_columns)
