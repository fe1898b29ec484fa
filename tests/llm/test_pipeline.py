from pyspark.sql import functions as F

import corpus_pipeline
from aerolag.llm.mixing import plan_mix
from aerolag.llm.scratch import materialize
from aerolag.sources.inputs import read_input
from tests.llm.corpora import apply_random_edits, random_text


def test_each_stage_removes_injected_bad_documents_and_keeps_clean_ones(
    spark, data_dir
):
    source_df = read_input(spark, data_dir, "documents")
    benchmark_text = read_input(spark, data_dir, "benchmark").first().text
    # Synthetic documents: clean, toxic, exact duplicate, near duplicate, benchmark-contaminated, null and empty.
    texts = [
        random_text(1, 200),
        f"stupid idiot {random_text(2, 30)} pathetic loser",
        random_text(1, 200),
        apply_random_edits(random_text(1, 200), 2, 0),
    ]
    texts += [f"{random_text(3, 300)} {benchmark_text} {random_text(4, 300)}", None, ""]
    injected_rows = [
        (-100 + index, text, None, None, None) for index, text in enumerate(texts)
    ]
    results = [source_df.union(spark.createDataFrame(injected_rows, source_df.schema))]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))

    *filtered_dfs, mixed_df, sharded_df = results[1:]
    remaining_indices = [
        sorted(row.doc_id + 100 for row in df.filter("doc_id < 0").collect())
        for df in filtered_dfs
    ]
    assert remaining_indices == [[0, 2, 3, 4, 5, 6], [0, 4, 5], [0, 5]]
    assert all(df.dtypes == source_df.dtypes for df in (*filtered_dfs, mixed_df))
    assert filtered_dfs[-1].count() > 0.7 * source_df.count()
    assert (
        sharded_df.count()
        == mixed_df.count()
        == plan_mix(filtered_dfs[-1]).agg(F.sum("copies")).first()[0]
    )
    assert sharded_df.select("shard").distinct().count() == 16


def test_cli_writes_sixteen_shards_with_contiguous_positions(
    spark, small_dir, tmp_path
):
    corpus_pipeline.main([small_dir, str(tmp_path / "shards")])
    shards = (
        spark.read.parquet(str(tmp_path / "shards"))
        .groupBy("shard")
        .agg(F.collect_list("position"))
        .collect()
    )
    assert sorted(shard for shard, _ in shards) == list(range(16))
    assert all(
        sorted(positions) == list(range(len(positions))) for _, positions in shards
    )
