import random
from collections import Counter, defaultdict
from os.path import commonprefix

import pytest

from aerolag.llm import queries
from aerolag.llm.line_dedup import remove_repeated_lines
from aerolag.sources.inputs import read_input
from tests.llm.corpora import table


def brute_force_line_dedup(rows, min_lines):
    occurrences = defaultdict(list)
    for doc_id, text in sorted(
        {(doc_id, text or "") for doc_id, text in rows if doc_id is not None}
    ):
        lines = {i: line.strip(" \t\v\f\r") for i, line in enumerate(text.split("\n"))}
        line_numbers = [i for i in lines if lines[i]]
        for start in range(len(line_numbers) - min_lines + 1):
            suffix = [lines[i] for i in line_numbers[start:]]
            occurrences[tuple(suffix[:min_lines])].append(
                ((doc_id, text), line_numbers[start:], suffix)
            )
    removed_lines = defaultdict(set)
    longest_run = Counter()
    for group in occurrences.values():
        run_length = len(commonprefix([suffix for *_, suffix in group]))
        for doc_key, line_numbers, _ in group[1:]:
            removed_lines[doc_key].update(line_numbers[:min_lines])
            longest_run[doc_key] = max(longest_run[doc_key], run_length)
    for doc_id, text in rows:
        doc_key, lines = (doc_id, text or ""), (text or "").split("\n")
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in removed_lines[doc_key]
        ]
        yield doc_id, "\n".join(remaining_lines), len(lines), len(
            removed_lines[doc_key]
        ), longest_run[doc_key]


@pytest.mark.parametrize("min_lines", [1, 7])
def test_overlapping_runs_match_brute_force(spark, min_lines):
    rng = random.Random(3)
    rows = [
        (doc_id, "\n".join(rng.choices(["a", "b", " a\r", ""], k=rng.randrange(20))))
        for doc_id in range(40)
    ]
    result = remove_repeated_lines(table(spark, rows), min_lines)
    assert Counter(result.collect()) == Counter(brute_force_line_dedup(rows, min_lines))


def test_removes_single_duplicate_line(spark):
    # The texts are synthetic.
    rows = [
        (1, "first\nfooter\nlast"),
        (2, "second\n footer\r\n\nend"),
        (3, "echo\nthird\necho"),
    ]
    assert sorted(remove_repeated_lines(table(spark, rows)).collect()) == [
        (1, "first\nfooter\nlast", 3, 0, 0),
        (2, "second\n\nend", 4, 1, 1),
        (3, "echo\nthird", 3, 1, 1),
    ]


def test_duplicate_single_line_document_becomes_empty(spark):
    rows = [(1, "only line"), (2, "only line"), (3, "other line")]
    assert sorted(remove_repeated_lines(table(spark, rows)).collect()) == [
        (1, "only line", 1, 0, 0),
        (2, "", 1, 1, 1),
        (3, "other line", 1, 0, 0),
    ]


@pytest.mark.parametrize("min_lines", [1, 2])
def test_edge_case_rows_match_brute_force(spark, as_if_huge, min_lines):
    long_text = "\n".join(f"line {i}" for i in range(100))
    rows = [
        *[
            (1, long_text),
            (1, long_text),
            (2, f"intro\n{long_text}\nend"),
            (3, long_text.replace("line 77", "other")),
        ],
        *[
            (4, None),
            (5, ""),
            (6, "\n\n"),
            (None, long_text),
            (7, "one\ntwo"),
            (7, "three\nfour"),
            (8, "same\n" * 9),
        ],
        *[
            (9, "x" * 300_000 + "\ny"),
            (10, "x" * 300_000 + "\n\ny\nz"),
            (11, "one\nalone\ntwo"),
        ],
        *((100 + i, f"body {i}\nfooter\ncontact") for i in range(50)),
    ]
    result = remove_repeated_lines(table(spark, rows), min_lines)
    assert Counter(result.collect()) == Counter(brute_force_line_dedup(rows, min_lines))


def test_documents_table_matches_brute_force(spark, small_dir):
    rows = read_input(spark, small_dir, "documents").select("doc_id", "text").collect()
    assert Counter(
        queries.repeated_lines_removed(spark, small_dir).collect()
    ) == Counter(brute_force_line_dedup(rows, 1))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(table(spark, [])).count() == 0
