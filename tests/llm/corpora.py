"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = [
    "variant",
    "row",
    "key",
    "document",
    "words",
    "size",
    "start",
    "starts",
    "position",
    "score",
    "length",
]

_LETTERS = "abcdefghijklmnopqrstuvwxyzéß"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds are very unlikely to share a word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_LETTERS, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    rng = random.Random(seed)
    words = text.split(" ")
    for edit in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"edit{seed}x{edit}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_edge_case_corpus() -> list[tuple[int | None, str | None]]:
    """Build ``(doc_id, text)`` rows that cover edge cases.

    These include exact and near duplicates, a high-frequency passage, periodic and very long texts, nulls,
    duplicate rows and a reused id.
    """
    base = random_text(1, 120)
    passage = random_text(2, 30)
    return [
        (-(2**62), random_text(3, 40)),
        (2**62, f"{random_text(3, 40)} {random_text(4, 5)}"),
        (1, base),
        (1, base),
        (2, base),
        (2, base),
        (3, base.replace(" ", " \t\n")),
        (4, None),
        (5, ""),
        (6, " \n "),
        (7, "short"),
        (8, "short"),
        (9, random_text(5, 60)),
        (9, f"{random_text(6, 7)} {random_text(5, 60)} {base[:200]}"),
        (None, base),
        (None, random_text(7, 40)),
        (10, random_text(7, 40)),
        (11, "a" * 700 + " ha" * 300),
        (12, "a" * 90 + "\0" * 80 + " ha" * 20),
        (13, "\0" * 120 + "🛫" * 40),
        (14, f"{random_text(8, 30)} {random_text(8, 30)} é" + "🛫" * 13),
        (15, random_text(9, 40_000)),
        (16, apply_random_edits(random_text(9, 40_000), 200, 1)),
        *((100 + i, apply_random_edits(base, i % 9, i)) for i in range(40)),
        *(
            (
                200 + i,
                f"{random_text(200 + i, 25)} {passage} {random_text(400 + i, 25)}",
            )
            for i in range(60)
        ),
    ]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' intermediate columns."""
    df = spark.createDataFrame(rows, schema)
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )
