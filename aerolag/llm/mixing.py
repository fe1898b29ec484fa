"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), using only built-in DataFrame functions.

A source whose target is 2.4 times its size contributes two guaranteed copies of every document, plus a sample for the
remaining 0.4. Documents are ranked by their random odds divided by their inclusion odds, and the lowest ranks are
sampled. The sample size is a word budget, so a source misses its target by at most half a document.

A rank depends only on the document and per-source totals, so each sample is fully described by its cutoff. Only
document sizes are shuffled to find the cutoff, which is then applied to the texts as they are scanned.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.llm.corpus import WORD, key_columns, text_or_empty
from aerolag.llm.repeats import with_occurrence_numbers
from aerolag.llm.scratch import materialize
from aerolag.operators.joins import (
    left_join_lookup,
    broadcast_if_small,
    estimate_table_bytes,
)
from aerolag.operators.ranking import sum_preceding, with_global_row_numbers

# A null-safe join key that sorts sources by code point, with the null source last.
_SOURCE_KEY = ["unnamed", "source_name"]
_MIN_PROBABILITY = 1e-12


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    ``weights`` is either a mapping from source to weight, where unlisted sources get zero, or a sequence assigned
    round-robin to the sorted sources. ``volume`` is the target word count as a multiple of the corpus word count.
    ``max_copies`` caps the copies of each document; a source's shortfall is redistributed to the others by weight.
    Sampling probability scales with document size to the power of ``length_bias``: 0 is uniform, and 1 is
    proportional to size.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    volume: float = 1.0
    max_copies: int = 3
    length_bias: float = 0.5
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.volume, self.max_copies, self.length_bias) < 0
        ):
            raise ValueError(
                "A recipe needs at least one weight, and none of its numbers may be negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each document's ``size`` in words, source size and ``target``, ``copies`` and total words ``taken``.

    Null sources and ids are treated as ordinary values. Duplicate rows are all counted and are adjacent in the
    sampling order, so the cutoff may fall between them. They are collapsed into one row, with their count in
    ``repeats`` and their combined ``copies``. A document with no words gets only its source's guaranteed copies.
    Empty input produces an empty plan.
    """
    sizes = _compute_document_sizes(docs)
    ranked = _with_pareto_rank(sizes, _compute_quotas(sizes, config), config)
    copies = F.col("certain_copies") * F.col("repeats") + _sampled_amount(
        ahead=F.col("repeats"), at_cut=F.col("cut.rows")
    )
    return ranked.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "document.source",
        copies.alias("copies"),
        "repeats",
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Resample ``docs`` to the copy counts given by ``plan_mix``, leaving row contents unchanged."""
    quotas = _compute_quotas(_compute_document_sizes(docs), config)
    ranked = _with_pareto_rank(
        docs.select(*_size_columns(), F.struct("*").alias("row")), quotas, config
    )
    # Duplicate rows only get different copy counts when the cutoff falls between them.
    splits_duplicates = F.col("cut.rows").between(1, F.col("cut.repeats") - 1)
    if quotas.filter(splits_duplicates).isEmpty():
        ranked = ranked.withColumn("repeat", F.lit(1))
    else:
        ranked = with_occurrence_numbers(
            ranked,
            _SOURCE_KEY,
            F.col("place").eqNullSafe(F.col("cut.place")) & splits_duplicates,
        )
    at_cut = (F.col("repeat") <= F.col("cut.rows")).cast("int")
    copies = F.col("certain_copies") + _sampled_amount(ahead=F.lit(1), at_cut=at_cut)
    return ranked.select(F.inline(F.array_repeat("row", copies.cast("int"))))


def _size_columns() -> list[Column]:
    source = F.col("source").cast("string")
    return [
        source.isNull().alias("unnamed"),
        F.coalesce(source, F.lit("")).alias("source_name"),
        F.struct(*key_columns(), source.alias("source")).alias("document"),
        F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"),
    ]


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    sizes = docs.select(*_size_columns())
    sizes = materialize(
        sizes.groupBy(*sizes.columns).agg(F.count("*").alias("repeats")),
        "document-sizes",
    )
    return sizes.withColumn("words", F.col("size") * F.col("repeats"))


def _sampled_amount(ahead: Column, at_cut: Column) -> Column:
    """Return ``ahead`` before the source's cutoff, ``at_cut`` at it, and 0 after it or for documents with no words."""
    sort_key = F.col("place")
    cutoff = F.col("cut.place")
    return (
        F.when(F.col("size") == 0, 0)
        .when(sort_key < cutoff, ahead)
        .when(sort_key == cutoff, at_cut)
        .otherwise(0)
    )


def _compute_quotas(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's targets and cutoff (``cut``): the boundary document and how many of its rows to sample.

    Word counts are aggregated into narrow rank buckets, so only the bucket containing the cutoff needs sorting.
    """
    targets = _compute_source_targets(sizes, config)
    ranked = _with_pareto_rank(sizes.filter(F.col("size") > 0), targets, config).filter(
        F.col("sample_words") > 0
    )
    ranked = ranked.withColumn(
        "band", F.floor(F.col("place.log_rank") * F.sqrt("source_documents"))
    )
    buckets = ranked.groupBy(*_SOURCE_KEY, "sample_words", "band").agg(
        F.sum("words").alias("words")
    )
    buckets = buckets.withColumn(
        "room", F.col("sample_words") - sum_preceding("words", _SOURCE_KEY, ["band"])
    )
    cutoff_buckets = (
        buckets.filter(F.col("room") > 0)
        .groupBy(*_SOURCE_KEY)
        .agg(F.max(F.struct("band", "room")).alias("last"))
    )

    bucket_key = [*_SOURCE_KEY, "band"]
    candidates = ranked.join(
        broadcast_if_small(cutoff_buckets.select(*_SOURCE_KEY, "last.*")), bucket_key
    )
    candidates = candidates.withColumn(
        "room", F.col("room") - sum_preceding("words", bucket_key, ["place"])
    )
    # A row is sampled if more than half of its words fit in the remaining budget.
    row_count = F.least(F.ceil(F.col("room") / F.col("size") - 0.5), "repeats").alias(
        "rows"
    )
    cutoffs = (
        candidates.filter(F.col("room") > 0)
        .groupBy(*_SOURCE_KEY)
        .agg(F.max(F.struct("place", row_count, "repeats")).alias("cut"))
    )
    return materialize(targets.join(cutoffs, _SOURCE_KEY, "left"), "source-quotas")


def _with_pareto_rank(
    sizes: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Join each document to its source and add ``place``, its sort key in the Pareto order."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "document"), 12) + 0.5
    ) / 2.0**52
    probability = F.try_divide(
        F.col("sample_words") * _sampling_weight(config), F.col("priority_words")
    )
    probability = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    sort_key = F.struct(
        F.log(_odds(uniform) / _odds(probability)).alias("log_rank"), "document", "size"
    )
    return left_join_lookup(
        sizes, sources, _SOURCE_KEY, estimate_table_bytes(sources)
    ).withColumn("place", sort_key)


def _sampling_weight(config: MixConfig) -> Column:
    """Return a document's sampling weight, as an integer so that sums are order-independent and reproducible."""
    return F.ceil(F.pow("size", config.length_bias) * 16)


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)


def _compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target word count, split into full copies (``certain_copies``) and ``sample_words``."""
    sources = sizes.groupBy(*_SOURCE_KEY).agg(
        F.sum("words").alias("source_size"),
        F.count("*").alias("source_documents"),
        F.sum(_sampling_weight(config).cast("decimal(19,0)") * F.col("words"))
        .cast("double")
        .alias("priority_words"),
    )
    max_words = (F.col("source_size") * config.max_copies).cast("double")
    sources = materialize(
        _with_weight(sources, config.weights).withColumn("ceiling", max_words),
        "sources",
    )
    target = F.least(
        "ceiling", F.col("weight") * _solve_words_per_weight(sources, config.volume)
    )
    full_copies = F.coalesce(
        F.floor(F.try_divide(target, F.col("source_size"))), F.lit(0)
    )
    return sources.withColumns(
        {
            "target": target,
            "certain_copies": full_copies,
            "sample_words": target - full_copies * F.col("source_size"),
        }
    )


def _with_weight(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight = F.when(F.col("unnamed"), float(weights.get(None, 0)))
        for name, value in weights.items():
            weight = weight.when(F.col("source_name") == F.lit(name), float(value))
        return sources.withColumn("weight", weight.otherwise(0.0))
    weight_array = F.lit([float(weight) for weight in weights])
    index = ((F.col("position") - 1) % len(weights)).cast("int")
    return (
        with_global_row_numbers(sources, _SOURCE_KEY)
        .withColumn("weight", weight_array[index])
        .drop("position")
    )


def _solve_words_per_weight(sources: DataFrame, volume: float) -> float:
    """Solve for words per unit of weight by water-filling, so uncapped sources absorb the shortfall of capped ones."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > F.col("ceiling")
        remaining_words = F.sum("source_size") * volume - F.sum(
            F.when(is_capped, F.col("ceiling")).otherwise(0)
        )
        next_estimate = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate
