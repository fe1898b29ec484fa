from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from aerolag.llm import queries, queries_sql
from aerolag.llm.mixing import MixConfig, mix_sources, plan_mix
from aerolag.sources.inputs import read_input
from tests.llm.corpora import make_edge_case_corpus, table
from tests.support import physical_plan

SCHEMA = "doc_id long, text string, source string"


def assert_near_targets(plan):
    source_stats = plan.groupBy("source", "target").agg(F.sum("taken"), F.max("size"))
    for _, target, sampled_size, max_doc_size in source_stats.collect():
        assert abs(sampled_size - target) <= max_doc_size / 2


def test_source_targets_match_reference_sql(spark, data_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = sorted(conn.sql(queries_sql.SOURCE_TARGETS).fetchall())
    plan = queries.source_mix(spark, data_dir)
    assert [tuple(row[:4]) for row in sorted(plan.collect())] == [
        pytest.approx(row) for row in expected
    ]
    assert_near_targets(plan)


def test_excess_quota_of_capped_sources_is_redistributed_iteratively(spark):
    sizes = {"B": 10, "a": 100, "é": 500, None: 900}
    rows = [
        (hash((size, i)), "word " * 10, source)
        for source, size in sizes.items()
        for i in range(size // 10)
    ]
    plan = plan_mix(table(spark, rows, SCHEMA))
    targets = dict(plan.select("source", "target").collect())
    assert targets == pytest.approx(
        {"B": 30, "a": 300, "é": 1180 / 6, None: 1180 * 5 / 6}
    )
    assert plan.agg(F.max("copies")).first()[0] == 3
    assert_near_targets(plan)


@pytest.mark.parametrize(
    ("length_bias", "short", "long"), [(0, 0.34, 0.34), (1, 0.1, 0.4)]
)
def test_sampling_rates_match_inclusion_probabilities(spark, length_bias, short, long):
    docs = table(
        spark,
        [(doc_id, "word " * (1 + 3 * (doc_id % 2)), "web") for doc_id in range(8000)],
        SCHEMA,
    )
    plan = plan_mix(docs, MixConfig({"web": 1}, volume=1.34, length_bias=length_bias))
    sampling_rates = dict(plan.groupBy("size").agg(F.avg("copies") - 1).collect())
    assert sampling_rates == pytest.approx({1: short, 4: long}, abs=0.03)


def test_edge_case_mix_matches_plan_regardless_of_partitioning(spark, as_if_huge):
    rows = [
        (doc_id, text, [None, "", "web", "web"][len(text or "") % 4])
        for doc_id, text in make_edge_case_corpus()
    ]
    docs = table(
        spark, [*rows, (900, None, "silent"), (901, "word", "unlisted")], SCHEMA
    )
    config = MixConfig({None: 1, "": 2, "web": 3, "silent": 9})
    plan = plan_mix(docs, config)
    mixed = mix_sources(docs.repartition(5), config).collect()
    assert_near_targets(plan)
    assert set(mixed) <= set(
        docs.filter("source IS NULL OR source IN ('', 'web')").collect()
    )
    planned_copies = Counter(
        row.doc_id for row in plan.collect() for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed) == planned_copies


def test_sample_cutoff_can_split_duplicate_rows_of_one_document(spark):
    docs = table(
        spark,
        [(7, "one two", "web", crawl) for crawl in range(300)],
        f"{SCHEMA}, crawl int",
    )
    copies = Counter(
        row.crawl
        for row in mix_sources(docs, MixConfig({"web": 1}, volume=1.4)).collect()
    )
    assert Counter(copies.values()) == {1: 180, 2: 120}


def test_texts_are_mixed_without_a_shuffle(spark, data_dir):
    docs = read_input(spark, data_dir, "documents")
    mixed = mix_sources(docs)
    planned_copies = {
        row.doc_id: row.copies for row in plan_mix(docs).collect() if row.copies
    }
    assert Counter(row.doc_id for row in mixed.collect()) == planned_copies
    assert "partitioning" not in physical_plan(mixed)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(table(spark, [], SCHEMA)).count() == 0
