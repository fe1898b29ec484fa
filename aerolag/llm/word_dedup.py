"""Exact deduplication of word spans using a compacted De Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1. A Spark join links consecutive edges
shared by multiple documents wherever no document branches, merges or ends between them. The linked edges form
nonbranching paths, which a document contains either in full or not at all. A path's edges are contiguous in the
first document that contains it, so these source coordinates allow compaction without iteration. They also locate
the words that each later occurrence is verified against before it is removed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolag.llm.arrays import (
    WordSequence,
    split_batches,
    repeat_indices,
    concat_ranges,
    find_runs,
)
from aerolag.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    WORD,
    hint_shuffle_join,
    drop_null_ids,
    select_keyed_texts,
)
from aerolag.llm.packed import (
    PACKED_SCHEMA,
    Batches,
    map_span_gaps,
    bucket_count,
    reduce_by_bucket,
    take_document_keys,
    pack,
    make_records,
    unpack,
)
from aerolag.llm.passages import Windows, find_candidate_passages
from aerolag.llm.scratch import materialize

# ``entry`` and ``exit`` identify an edge's junctions with the previous and next edge by hashing their k + 1 words.
_EDGE_DTYPE = np.dtype(
    [
        ("edge", "i8"),
        ("entry", "i8"),
        ("exit", "i8"),
        ("position", "i4"),
        ("repeated", "?"),
        ("doc_id", "i8"),
        ("variant", "i4"),
    ]
)
_EDGE_COLUMNS = {
    "doc_id": "long",
    "variant": "int",
    "position": "int",
    "edge": "long",
    "entry": "long",
    "exit": "long",
}
_BRANCH_SENTINEL = 0
_BLOCK_BYTES = 2 * 1024**2
_SOURCE_KEY = [*KEY, "position"]


def remove_repeated_words(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove each word covered by a window of ``window_words`` that also occurs in a document with a smaller id.

    Returns, for every row, ``doc_id``, ``n_words``, the maximal ``removed`` spans (zero-based word offsets, end
    exclusive) and the ``kept`` words joined by single spaces. Words are compared exactly, windows are matched against
    the original input, and repeats within one document are kept. Null text is treated as empty. Rows sharing an id
    are not deduplicated against each other, and null ids are excluded from matching. Empty input gives empty output.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    texts_df = select_keyed_texts(docs)
    num_buckets = bucket_count(texts_df)
    passages_df = find_candidate_passages(
        drop_null_ids(texts_df),
        Windows(WordSequence, window_words, -(-window_words * 3 // 7)),
        num_buckets,
    )
    paths_df = _compact_paths(
        _find_repeated_edges(passages_df, window_words, num_buckets), window_words
    )
    removed_spans_df = _merge_occurrence_spans(
        _verify_occurrences(
            _find_path_occurrences(passages_df, paths_df, window_words), passages_df
        )
    )

    joined_df = texts_df.join(hint_shuffle_join(removed_spans_df), KEY, "left")
    joined_df = joined_df.withColumn(
        "words", F.regexp_extract_all("text", F.lit(WORD), 0)
    )
    kept_segments = map_span_gaps(
        F.size("words"), lambda start, length: F.slice("words", start, length)
    )
    spans = F.zip_with(
        "starts",
        "ends",
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return joined_df.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.coalesce(spans, F.array()).alias("removed"),
        F.array_join(F.flatten(kept_segments), " ").alias("kept"),
    )


def _extract_edges(
    block: pa.RecordBatch, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return every edge occurrence in a block of passages, along with the index of its passage."""
    words = WordSequence(block["passage"])
    counts = np.diff(words.offsets) - window_words + 1
    passage_indices = repeat_indices(counts)
    window_offsets = concat_ranges(0, counts)
    edge = words.grams(window_words)[
        words.offsets[passage_indices] + window_offsets
    ].view(np.int64)
    entry = np.where(
        window_offsets > 0, np.roll(edge, 1) * 3 + edge | 1, _BRANCH_SENTINEL
    )
    position = block["start"].to_numpy()[passage_indices] + window_offsets
    keys = take_document_keys(block, passage_indices)
    return (
        make_records(
            _EDGE_DTYPE,
            edge=edge,
            entry=entry,
            exit=np.roll(entry, -1),
            position=position,
            **keys,
        ),
        passage_indices,
    )


def _deduplicate_edges(records: np.ndarray) -> np.ndarray:
    """Keep each edge's first occurrence, flag cross-document repeats and mark conflicting junctions as branches."""
    records = records.take(np.argsort(records["edge"].copy()))
    run_starts, counts = find_runs(records["edge"])
    edges = records.take(run_starts)
    edges["doc_id"] = np.minimum.reduceat(records["doc_id"], run_starts)
    is_later_doc = records["doc_id"] > np.repeat(edges["doc_id"], counts)
    edges["repeated"] = np.logical_or.reduceat(
        records["repeated"] | is_later_doc, run_starts
    )
    locations = records["variant"].astype(np.int64) << 32 | records["position"]
    edges["variant"], edges["position"] = divmod(
        np.minimum.reduceat(np.where(is_later_doc, 2**63 - 1, locations), run_starts),
        2**32,
    )
    for side in ("entry", "exit"):
        edges[side][
            np.logical_or.reduceat(
                records[side] != np.repeat(edges[side], counts), run_starts
            )
        ] = _BRANCH_SENTINEL
    return edges


def _find_repeated_edges(
    passages_df: DataFrame, window_words: int, num_buckets: int
) -> DataFrame:
    """Find edges shared by different document ids. Blocks are deduplicated before the shuffle to limit hot-key skew."""

    def emit_packed_edges(batches: Batches) -> Batches:
        for block in split_batches(batches, "passage", _BLOCK_BYTES):
            edges = _deduplicate_edges(_extract_edges(block, window_words)[0])
            yield pack(edges, edges["edge"], num_buckets)

    def filter_repeated_edges(batches: Batches) -> Batches:
        edges = np.zeros(0, _EDGE_DTYPE)
        for batch in batches:
            edges = _deduplicate_edges(unpack([batch], _EDGE_DTYPE, edges))
        yield pa.record_batch(
            {name: edges[name][edges["repeated"]] for name in _EDGE_COLUMNS}
        )

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _EDGE_COLUMNS.items()
    )
    return materialize(
        reduce_by_bucket(
            passages_df.mapInArrow(emit_packed_edges, PACKED_SCHEMA),
            filter_repeated_edges,
            schema,
        ),
        "repeated-edges",
    )


def _compact_paths(edges_df: DataFrame, window_words: int) -> DataFrame:
    """Return one row per nonbranching path with its first ``edge``, ``length`` in words and ``source`` coordinates."""
    incoming_df = edges_df.select(
        *KEY, (F.col("position") + 1).alias("position"), "exit"
    )
    outgoing_df = edges_df.select(*_SOURCE_KEY, "entry", "edge")
    is_linked = (F.col("exit") == F.col("entry")) & (F.col("exit") != _BRANCH_SENTINEL)
    boundaries_df = incoming_df.join(outgoing_df, _SOURCE_KEY, "full").filter(
        ~F.coalesce(is_linked, F.lit(False))
    )
    next_boundary = F.lead("position").over(
        Window.partitionBy(*KEY).orderBy("position")
    )
    length = (next_boundary - F.col("position") + window_words - 1).alias("length")
    paths_df = boundaries_df.select(
        "edge", length, F.struct(*_SOURCE_KEY).alias("source")
    ).filter(F.col("edge").isNotNull())
    return materialize(paths_df, "repeated-paths")


def _find_path_occurrences(
    passages_df: DataFrame, paths_df: DataFrame, window_words: int
) -> DataFrame:
    """Find each path's source occurrence and its occurrences in later documents, grouped by passage."""

    def emit_edge_occurrences(batches: Batches) -> Batches:
        for block in split_batches(batches, "passage", _BLOCK_BYTES):
            records, passage_indices = _extract_edges(block, window_words)
            columns = {
                name: records[name].copy() for name in (*KEY, "position", "edge")
            }
            yield pa.record_batch(
                columns | {"start": block["start"].take(passage_indices)}
            )

    edges_df = passages_df.mapInArrow(
        emit_edge_occurrences, f"{KEY_SCHEMA}, position int, edge long, start int"
    )
    occurrences_df = edges_df.join(paths_df, "edge").withColumn(
        "is_source", F.struct(*_SOURCE_KEY) == F.col("source")
    )
    occurrences_df = occurrences_df.filter(
        F.col("is_source") | (F.col("doc_id") > F.col("source.doc_id"))
    )
    occurrence_list = F.collect_list(
        F.struct("edge", "position", "length", "is_source")
    ).alias("walks")
    return materialize(
        occurrences_df.groupBy(*KEY, "start").agg(occurrence_list), "path-walks"
    )


def _verify_occurrences(occurrences_df: DataFrame, passages_df: DataFrame) -> DataFrame:
    """Keep later occurrences whose words exactly match the path's source, to guard against hash collisions."""
    words = F.regexp_extract_all(F.col("passage").cast("string"), F.lit(WORD), 0)
    exploded_df = (
        passages_df.join(occurrences_df, [*KEY, "start"])
        .withColumn("words", words)
        .select("*", F.inline("walks"))
    )
    phrase = F.array_join(
        F.slice("words", F.col("position") - F.col("start") + 1, F.col("length")), " "
    )
    phrases_df = materialize(
        exploded_df.select(
            *_SOURCE_KEY, "length", "edge", "is_source", phrase.alias("phrase")
        ),
        "walked-phrases",
    )
    sources_df = phrases_df.filter("is_source").select("edge", "phrase")
    return phrases_df.filter(~F.col("is_source")).join(
        sources_df, ["edge", "phrase"], "left_semi"
    )


def _merge_occurrence_spans(occurrences_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent occurrences into word spans, as ``starts`` and ``ends`` arrays per document."""
    end = F.col("position") + F.col("length")
    doc_window = Window.partitionBy(*KEY).orderBy("position")
    running_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    bounds_df = occurrences_df.withColumn("reach", running_max_end).withColumns(
        {
            "reached": F.lag("reach", default=-1).over(doc_window),
            "resumes": F.lead("position").over(doc_window),
        }
    )
    span_start = F.when(F.col("position") > F.col("reached"), F.col("position"))
    span_end = F.when(
        F.col("resumes").isNull() | (F.col("resumes") > F.col("reach")), F.col("reach")
    )
    agg_exprs = F.sort_array(F.collect_list(span_start)).alias("starts"), F.sort_array(
        F.collect_list(span_end)
    ).alias("ends")
    return materialize(bounds_df.groupBy(*KEY).agg(*agg_exprs), "repeated-words")
