import re
from collections import Counter

import duckdb
import pytest

from aerolag.llm import queries, queries_sql
from aerolag.llm.decontamination import decontaminate, find_contamination
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_corpus,
    random_text,
    table,
)

BENCHMARK = "item_id long, text string"
ITEMS = [(i, random_text(1000 + i, 5 + 3 * i)) for i in range(30)]
EDGE_CASE_ITEMS = [
    (50, None),
    (51, ""),
    (52, "short"),
    (None, random_text(2, 30)),
    ITEMS[9],
    (53, ITEMS[9][1]),
    (54, "ha " * 40),
]
EDGE_CASE_ITEMS += [
    (60 + i, f"{random_text(2, 30)} {random_text(2000 + i, i)}")
    for i in range(1, 40, 3)
]


def get_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def brute_force_contamination(rows, items, threshold):
    for doc_id, text in set(rows):
        doc_shingles = get_shingles(text)
        for item_id, item_shingles in (
            (item_id, get_shingles(item_text)) for item_id, item_text in set(items)
        ):
            if (
                item_shingles
                and len(doc_shingles & item_shingles) / len(item_shingles) >= threshold
            ):
                yield doc_id, item_id, len(item_shingles), len(
                    doc_shingles & item_shingles
                ), len(doc_shingles & item_shingles) / len(item_shingles)


@pytest.fixture(scope="module")
def rows():
    leaks = [apply_random_edits(ITEMS[i % 30][1], i // 30, i) for i in range(180)]
    contaminated = [
        (1000 + i, f"{random_text(i, i % 7)} {leak}, {random_text(-i, 3)}")
        for i, leak in enumerate(leaks)
    ]
    reformatted_item = ITEMS[5][1].replace(" a", "!\nA")
    long_doc = f"{random_text(9, 40_000)} {ITEMS[0][1]}"
    return [
        *make_edge_case_corpus(),
        *contaminated,
        (None, ITEMS[4][1]),
        (9, reformatted_item),
        (20, long_doc),
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_finds_all_pairs_meeting_containment_threshold(
    spark, rows, threshold, as_if_huge
):
    result = find_contamination(
        table(spark, rows), table(spark, ITEMS + EDGE_CASE_ITEMS, BENCHMARK), threshold
    )
    assert Counter(result.collect()) == Counter(
        brute_force_contamination(rows, ITEMS + EDGE_CASE_ITEMS, threshold)
    )


def test_clean_rows_stay_unchanged(spark, rows):
    docs = table(spark, rows)
    clean_rows = [
        row
        for row in docs.collect()
        if not any(brute_force_contamination([row[:2]], ITEMS, 0.8))
    ]
    assert Counter(
        decontaminate(docs, table(spark, ITEMS, BENCHMARK)).collect()
    ) == Counter(clean_rows)


def test_empty_tables(spark):
    assert (
        find_contamination(table(spark, []), table(spark, ITEMS, BENCHMARK)).count()
        == 0
    )
    assert decontaminate(
        table(spark, ITEMS), table(spark, [], BENCHMARK)
    ).count() == len(ITEMS)


def test_documents_table_matches_reference_sql(spark, data_dir):
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    expected = conn.sql(queries_sql.CONTAMINATED_PAIRS).fetchall()
    assert expected and sorted(
        queries.benchmark_contamination(spark, data_dir).collect()
    ) == sorted(expected)
