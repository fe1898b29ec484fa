"""Build a deliberately corrupted copy of the input tables, with nulls, duplicates, hot keys and malformed JSON.

All injected values are synthetic test data. Each corrupted table is a directory of part files instead of a single file.
"""

import json
import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_NON_NULL_COLUMNS = {
    "flights": ["flight_id"],
    "airplanes": [],
    "airlines": [],
    "distance_lines": ["line_no", "line_text"],
    "feature_lines": ["line_no", "line_text"],
    "training_features": ["feature_id"],
    "request_forms": ["form_id", "submitted_at"],
    "prediction_tasks": ["task_id", "requested_at"],
    "request_messages": ["msg_id", "broker_ts"],
    "response_messages": ["msg_id", "broker_ts"],
    "flight_searches": ["search_id"],
}
_TABLES_ALLOWING_DUPLICATES = ("flights", "airplanes", "airlines")
_HOT_VALUES = {"carrier": "Q7", "origin": "QAV", "dest": "ZEK", "tail_num": "QHOT"}
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "2024-02-30",
    "2460",
    "0",
    "é",
    "～",
    "\U0001f6eb",
    "12\n",
]
_EDGE_CASE_NUMBERS = [float("nan"), float("inf"), -0.0]
_EDGE_CASE_JSON_VALUES = [
    None,
    "",
    "n/a",
    "12",
    7,
    7.5,
    True,
    [],
    {"nested": 1},
    2**40,
    "2024-02-30",
    "2024-12-20T23:30:00-05:00",
]


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    for model_table in ("model_stages", "model_nodes"):
        shutil.copy(f"{source_dir}/{model_table}.parquet", target_dir)
    rng = random.Random(7)
    for table_name, non_null_columns in _NON_NULL_COLUMNS.items():
        source = pq.read_table(f"{source_dir}/{table_name}.parquet")
        rows = [
            _corrupt_row(table_name, row, non_null_columns, rng)
            for row in source.to_pylist()
        ]
        if table_name == "flights":
            rows = list({row["flight_id"]: row for row in rows}.values())
        if table_name in _TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 10)
        rng.shuffle(rows)
        table_dir = target_dir / f"{table_name}.parquet"
        table_dir.mkdir()
        for part in range(2):
            pq.write_table(
                pa.Table.from_pylist(rows[part::2], source.schema),
                table_dir / f"part-{part}.parquet",
            )


def _corrupt_row(
    table_name: str, row: dict, non_null_columns: list[str], rng: random.Random
) -> dict:
    if rng.random() < 1 / 3:
        row |= {column: value for column, value in _HOT_VALUES.items() if column in row}
    for column, value in row.items():
        if column == "line_text":
            row[column] = _corrupt_json(value, rng)
        elif column == "payload" and value:
            row[column] = _corrupt_json(value.decode(), rng).encode()
        elif column not in non_null_columns and rng.random() < 0.04:
            edge_cases = _EDGE_CASE_STRINGS if isinstance(value, str) else []
            edge_cases = (
                _EDGE_CASE_NUMBERS
                if isinstance(value, float) and table_name != "flights"
                else edge_cases
            )
            row[column] = rng.choice([None, None, *edge_cases])
    return row


def _corrupt_json(text: str, rng: random.Random) -> str:
    if rng.random() < 0.05:
        return rng.choice(
            [
                text[: len(text) // 2],
                text + " x",
                text + text,
                f"[{text}]",
                f" {text} ",
                "null",
            ]
        )
    try:
        record = json.loads(text)
    except ValueError:
        return text
    if "UUID" in record and rng.random() < 1 / 3:
        record["UUID"] = "hot"
    return json.dumps(
        {
            name: rng.choice(_EDGE_CASE_JSON_VALUES) if rng.random() < 0.04 else v
            for name, v in record.items()
        }
    )
