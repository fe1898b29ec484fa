"""Document keys and output helpers shared by the corpus operators.

A document is identified by its ``doc_id`` and text. Rows that match on both are duplicates and get the same result.
Rows with the same id but different text are separate documents, and neither precedes the other. Null text is treated
as empty. Operators work on copies of the columns they need, so additional input columns cannot cause name collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["doc_id", "variant"]
KEY_SCHEMA = "doc_id long, variant int"

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def key_columns() -> list[Column]:
    """Return ``doc_id`` and ``variant``, a hash that distinguishes different texts with the same id."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_or_empty()).alias("variant"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and text of every row."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def drop_null_ids(texts: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, which have no position in the document order."""
    return texts.filter(F.col("doc_id").isNotNull())


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so a corpus-scale table is not broadcast just because its compressed files are small."""
    return df.hint("merge")


def flatten_row_struct(df: DataFrame, *added_columns: str) -> DataFrame:
    """Select the fields of the ``row`` struct plus ``added_columns``, which replace fields of the same name."""
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in fields), *added_columns
    )
