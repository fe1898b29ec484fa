"""Deduplicate runs of lines with a suffix array over line ids, using only built-in DataFrame functions.

A unique line cannot be part of a duplicate run, so the corpus is split into segments of lines that occur more than once.
Their suffixes are ranked by prefix doubling: a prefix of 2h lines is ranked by the ranks of its two halves.
Suffixes with the same leading lines form an interval of the suffix array, and the longest common prefix (LCP) of its
first and last suffix is the run they all share. Only the first occurrence of that run is kept.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolag.llm.corpus import KEY, hint_shuffle_join, drop_null_ids, select_keyed_texts
from aerolag.llm.scratch import materialize

_LINE_HASH = ["line_hash", "second_hash"]
_LINE_KEY = [*KEY, "index"]
_END_SENTINEL = -1


def remove_repeated_lines(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Remove duplicate runs of at least ``min_lines`` lines, keeping the first occurrence by id and line number.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and
    ``longest_run``, the maximum number of lines that one of its removed runs shares with all other occurrences.

    Lines are split on line feeds and trimmed for comparison. Blank lines are kept, and neither count towards nor
    break a run. Duplicates within a document are also removed, and runs are detected on the original input. Null
    text is treated as one blank line. Duplicate rows count as one document, different texts with the same id are
    ordered by hash, and rows with a null id are excluded from matching. Empty input produces empty output.
    """
    if min_lines < 1:
        raise ValueError("A run needs at least one line")
    texts = select_keyed_texts(docs)
    levels = _rank_suffixes(_build_segment_suffixes(drop_null_ids(texts), min_lines))
    deletions = _find_lines_to_delete(levels[0], _find_maximal_runs(levels))

    joined = texts.join(hint_shuffle_join(deletions), KEY, "left").withColumn(
        "lines", F.split("text", "\n")
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "deleted"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return joined.select(
        "doc_id",
        F.coalesce(deduplicated_text, "text").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("deleted"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("longest_run", F.lit(0)).cast("long").alias("longest_run"),
    )


def _build_segment_suffixes(texts: DataFrame, min_lines: int) -> DataFrame:
    """Return one suffix per line for each segment of at least ``min_lines`` lines.

    ``index`` numbers a document's non-blank lines, ``remaining`` counts the lines to the end of the segment, ``ranks``
    is initialized with the line id, and ``head`` holds the ids of the suffix's first ``min_lines`` lines.
    """
    lines = texts.select(
        *KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(" \t\v\f\r"))).filter(
        F.col("line") != ""
    )
    hashes = F.xxhash64("line").alias("line_hash"), F.hash("line").alias("second_hash")
    lines = lines.select(*KEY, "line_no", *hashes).distinct()
    doc_window = Window.partitionBy(*KEY).orderBy("line_no")
    lines = materialize(
        lines.withColumn("index", F.row_number().over(doc_window)), "lines"
    )
    line_ids = _with_rank(
        lines.groupBy(*_LINE_HASH).count().filter(F.col("count") > 1).drop("count")
    )

    duplicates = lines.join(line_ids, _LINE_HASH).withColumn(
        "segment", F.col("index") - F.row_number().over(doc_window)
    )
    segment_window = Window.partitionBy(*KEY, "segment")
    suffixes = duplicates.select(
        *_LINE_KEY,
        "line_no",
        F.count("*").over(segment_window).alias("segment_lines"),
        (F.max("index").over(segment_window) - F.col("index") + 1).alias("remaining"),
        F.array("rank").alias("ranks"),
        F.collect_list("rank")
        .over(segment_window.orderBy("line_no").rowsBetween(0, min_lines - 1))
        .alias("head"),
    )
    suffixes = suffixes.withColumn(
        "head", F.when(F.col("remaining") >= min_lines, F.col("head"))
    )
    return materialize(
        suffixes.filter(F.col("segment_lines") >= min_lines), "line-suffixes"
    )


def _with_rank(distinct_rows: DataFrame) -> DataFrame:
    """Add a ``rank`` that increases in sort order. The result is materialized so that retries cannot change it."""
    ranked = distinct_rows.orderBy(*distinct_rows.columns).withColumn(
        "rank", F.monotonically_increasing_id()
    )
    return hint_shuffle_join(materialize(ranked, "line-ranks"))


def _rank_suffixes(suffixes: DataFrame) -> list[DataFrame]:
    """Rank suffixes by prefix doubling. Level k of the result has the ``ranks`` of their first 1, 2, ... 2**k lines.

    Fully ranked segments are dropped from later levels, so long segments do not force extra passes over the corpus.
    """
    max_segment_lines = suffixes.agg(F.max("segment_lines")).first()[0] or 1
    levels = [suffixes]
    for level in range((max_segment_lines - 1).bit_length()):
        width, rank = 2**level, F.col("ranks")[level]
        next_rank = F.lead(rank, width).over(Window.partitionBy(*KEY).orderBy("index"))
        half_ranks = {
            "first": rank,
            "second": F.when(F.col("remaining") > width, next_rank).otherwise(
                _END_SENTINEL
            ),
        }
        paired = (
            levels[-1].filter(F.col("segment_lines") > width).withColumns(half_ranks)
        )
        next_level = paired.join(
            _with_rank(paired.select(*half_ranks).distinct()), list(half_ranks)
        )
        next_level = next_level.withColumn(
            "ranks", F.array_append("ranks", F.col("rank"))
        )
        levels.append(
            materialize(next_level.select(*suffixes.columns), "line-suffixes")
        )
    return levels


def _find_maximal_runs(levels: list[DataFrame]) -> DataFrame:
    """Return the ``earliest`` position and LCP length (``run_lines``) of each suffix interval sharing a ``head``."""
    fully_ranked = (
        suffixes.filter(F.col("segment_lines") <= 2**level)
        for level, suffixes in enumerate(levels)
    )
    suffix = F.struct("ranks", *_LINE_KEY, "remaining")
    intervals = (
        reduce(DataFrame.union, fully_ranked)
        .filter(F.col("head").isNotNull())
        .groupBy("head")
    )
    intervals = intervals.agg(
        F.min(suffix).alias("low"),
        F.max(suffix).alias("high"),
        F.min(F.struct(*_LINE_KEY)).alias("earliest"),
    )
    intervals = intervals.filter(F.col("low") != F.col("high")).withColumn(
        "run_lines", F.lit(0)
    )

    # Compute the LCP by binary lifting: extend it by each power of two, largest first, for which the ranks match.
    max_lcp = F.least("low.remaining", "high.remaining")
    is_identical = F.col("low.ranks") == F.col("high.ranks")
    intervals = materialize(intervals, "line-intervals")
    partial_runs = intervals.filter(~is_identical)
    for level, suffixes in reversed(list(enumerate(levels))):
        for bound in ("low", "high"):
            ranks = suffixes.select(
                F.struct(*_LINE_KEY).alias("place"),
                F.col("ranks")[level].alias(f"{bound}_rank"),
            )
            index = (F.col(f"{bound}.index") + F.col("run_lines")).alias("index")
            partial_runs = partial_runs.withColumn(
                "place", F.struct(f"{bound}.doc_id", f"{bound}.variant", index)
            )
            partial_runs = partial_runs.join(hint_shuffle_join(ranks), "place", "left")
        step = F.when(F.col("low_rank") == F.col("high_rank"), 2**level).otherwise(0)
        partial_runs = partial_runs.withColumn(
            "run_lines", F.least(F.col("run_lines") + step, max_lcp)
        ).select(intervals.columns)
    full_runs = intervals.filter(is_identical).withColumn("run_lines", max_lcp)
    return materialize(
        full_runs.union(partial_runs).select("head", "earliest", "run_lines"),
        "line-runs",
    )


def _find_lines_to_delete(suffixes: DataFrame, runs: DataFrame) -> DataFrame:
    """Return, per document, the line numbers covered by any occurrence of a run after the first."""
    run_length = F.when(F.struct(*_LINE_KEY) > F.col("earliest"), F.col("run_lines"))
    starts = (
        suffixes.join(hint_shuffle_join(runs), "head")
        .select(*_LINE_KEY, run_length.alias("copied"))
        .dropna(subset="copied")
    )
    lines = suffixes.select(*_LINE_KEY, "line_no").unionByName(
        starts, allowMissingColumns=True
    )
    max_run_end = F.max(F.col("index") + F.col("copied")).over(
        Window.partitionBy(*KEY).orderBy("index")
    )
    duplicates_by_doc = (
        lines.withColumn("reach", max_run_end)
        .filter(F.col("index") < F.col("reach"))
        .groupBy(*KEY)
    )
    deletions = duplicates_by_doc.agg(
        F.collect_list("line_no").alias("deleted"), F.max("copied").alias("longest_run")
    )
    return materialize(deletions, "deleted-lines")
