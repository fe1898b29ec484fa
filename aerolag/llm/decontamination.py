"""Benchmark decontamination by size-partitioned MinHash containment search, using only built-in DataFrame functions.

Jaccard similarity is uninformative when a short item appears in a long document, so containment is used instead: the
fraction of an item's smallest shingle hashes found in a document estimates the fraction of all its shingles found there.
Items are partitioned by size, and each partition's sketches are one hash longer than the number of shingles that its
largest item may miss. The search therefore has no false negatives, and an exact check then removes false positives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolag.llm.corpus import hint_shuffle_join, key_columns, text_or_empty
from aerolag.llm.scratch import materialize
from aerolag.operators.joins import broadcast_if_small

_LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]+"
_BYTES_PER_ROW = 80


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Find document-item pairs where the document contains at least ``threshold`` of the item's shingles.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Returns ``doc_id``, ``item_id``, ``item_shingles``,
    ``shared_shingles`` and ``containment``. Shingles are distinct word n-grams, ignoring case and punctuation.
    Documents and items whose text is null, empty or shorter than a shingle never match. Duplicate rows are reported
    once, and null ids are preserved.
    """
    items = _prepare_benchmark_items(benchmark, threshold, shingle_words)
    matches = _find_contaminated_pairs(docs, items, shingle_words).join(
        items.select("item", "item_id").distinct(), "item"
    )
    containment = (F.col("shared_shingles") / F.col("item_shingles")).alias(
        "containment"
    )
    return matches.select(
        "document.doc_id", "item_id", "item_shingles", "shared_shingles", containment
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination`` and return the remaining rows unchanged."""
    matches = _find_contaminated_pairs(
        docs,
        _prepare_benchmark_items(benchmark, threshold, shingle_words),
        shingle_words,
    )
    keyed_docs = docs.select(_document_key(), F.struct("*").alias("row"))
    return keyed_docs.join(
        _select_document_keys(materialize(matches, "leaks")), "document", "left_anti"
    ).select("row.*")


def _document_key() -> Column:
    return F.struct(*key_columns()).alias("document")


def _select_document_keys(pairs: DataFrame) -> DataFrame:
    """Select document keys for a semi or anti join, broadcasting a small key set to avoid shuffling the texts."""
    return broadcast_if_small(pairs.select("document"), _BYTES_PER_ROW * pairs.count())


def _tokenize() -> Column:
    return F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(_LETTERS_AND_DIGITS), 0
    ).alias("words")


def _shingle_starts(width: int) -> Column:
    last_start = F.size("words") - width
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array().cast("array<int>")
    )


def _shingle(start: Column, width: int) -> Column:
    return F.concat_ws(
        " ", *(F.col("words")[start + offset] for offset in range(width))
    )


def _shingles(width: int) -> Column:
    return F.transform(_shingle_starts(width), lambda start: _shingle(start, width))


def _prepare_benchmark_items(
    benchmark: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Compute each item's shingles and the number ``needed`` for a match.

    Items with identical tokens share an ``item`` key, so they are searched for only once.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    items = benchmark.select("item_id", _tokenize()).select(
        "item_id",
        F.unhex(F.md5(F.array_join("words", " "))).alias("item"),
        F.array_distinct(_shingles(width)).alias("shingles"),
    )
    min_overlap = F.greatest(F.ceil(F.size("shingles") * threshold - 1e-9), F.lit(1))
    items = materialize(
        items.withColumns({"item_shingles": F.size("shingles"), "needed": min_overlap}),
        "benchmark-items",
    )
    return items.filter(F.col("item_shingles") > 0)


def _find_contaminated_pairs(
    docs: DataFrame, items: DataFrame, width: int
) -> DataFrame:
    texts = docs.select(_document_key(), "text")
    items = items.drop("item_id").dropDuplicates(["item"])
    candidates = materialize(
        _find_candidates(texts, _build_sketches(items), width), "leak-candidates"
    )

    # Group candidate items by document so that each document is shingled only once.
    items_by_doc = candidates.join(items, "item").groupBy("document")
    items_by_doc = items_by_doc.agg(
        F.collect_list(F.struct(*items.columns)).alias("items")
    )
    candidate_texts = texts.join(
        _select_document_keys(candidates), "document", "left_semi"
    )
    tokenized = candidate_texts.join(
        hint_shuffle_join(items_by_doc), "document"
    ).select("document", "items", _tokenize())
    pairs = tokenized.select(
        "document", "items", _shingles(width).alias("held")
    ).select("*", F.inline("items"))
    overlap = F.size(F.array_intersect("held", "shingles")).alias("shared_shingles")
    scored_pairs = pairs.select("document", "item", "item_shingles", "needed", overlap)
    return scored_pairs.filter(F.col("shared_shingles") >= F.col("needed")).distinct()


def _build_sketches(items: DataFrame) -> DataFrame:
    """Build each item's sketch, with the minimum number of its hashes that any matching document must contain."""
    items = items.withColumns(
        {
            "partition": F.floor(F.log2("item_shingles") * 2),
            "may_miss": F.col("item_shingles") - F.col("needed"),
        }
    )
    # Safe to broadcast: item size doubles every two partitions, so there are at most 62 partitions.
    sketch_lengths = items.groupBy("partition").agg(
        (F.max("may_miss") + 1).alias("sketch_length")
    )
    hashes = items.join(F.broadcast(sketch_lengths), "partition")
    hashes = hashes.withColumn(
        "hash", F.explode(F.transform("shingles", lambda shingle: F.xxhash64(shingle)))
    )
    hashes = hashes.drop("shingles")
    # Rank frequent shingles last, or a document with a common phrase would be a candidate for every item sharing it.
    hash_counts = hashes.groupBy("hash").agg(F.count("*").alias("uses"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy("uses", "hash"))
    sketches = (
        hashes.join(hash_counts, "hash")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= F.col("sketch_length"))
    )
    min_hits = (F.least("sketch_length", "item_shingles") - F.col("may_miss")).alias(
        "sure_hits"
    )
    return materialize(
        sketches.select("hash", "item", min_hits, "partition", "needed"),
        "item-sketches",
    )


def _find_candidates(texts: DataFrame, sketches: DataFrame, width: int) -> DataFrame:
    """Find candidate document-item pairs by probing the sketches with each document's shingle hashes.

    A document only probes with hashes up to the maximum of the partitions whose items it is long enough to match.
    """
    partition_stats = sketches.groupBy("partition").agg(
        F.min("needed").alias("shortest"),
        F.max("hash").alias("ceiling"),
        F.count("*").alias("hashes"),
    )
    partition_stats = sorted(
        partition_stats.collect(), key=lambda partition: -partition.ceiling
    )
    shingle_count = F.size("words") - width + 1
    max_hash = F.when(shingle_count < 1, F.lit(None).cast("long"))
    for partition in partition_stats:
        max_hash = max_hash.when(shingle_count >= partition.shortest, partition.ceiling)

    tokenized = texts.select("document", _tokenize()).withColumn("ceiling", max_hash)
    probes = tokenized.withColumn("start", F.explode(_shingle_starts(width)))
    probes = probes.select(
        "document", "ceiling", F.xxhash64(_shingle(F.col("start"), width)).alias("hash")
    )
    index_bytes = _BYTES_PER_ROW * sum(
        partition.hashes for partition in partition_stats
    )
    index = broadcast_if_small(
        sketches.select("hash", "item", "sure_hits"), index_bytes
    )
    hits = probes.filter(F.col("hash") <= F.col("ceiling")).join(index, "hash")
    hit_counts = hits.groupBy("document", "item", "sure_hits").agg(
        F.count_distinct("hash").alias("hits")
    )
    return hit_counts.filter(F.col("hits") >= F.col("sure_hits")).select(
        "document", "item"
    )
