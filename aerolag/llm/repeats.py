"""Occurrence numbering for duplicate document rows that need to be handled individually."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.operators.ranking import with_row_numbers


def with_occurrence_numbers(
    df: DataFrame, key_columns: Sequence[str], condition: Column
) -> DataFrame:
    """Add a ``repeat`` column: a 1-based row number per key for rows matching ``condition``, and 1 for the others.

    Rows within a key are ordered by a hash of the ``row`` struct, so numbering is independent of input partitioning.
    Skewed keys are numbered across multiple tasks.
    """
    numbered = with_row_numbers(
        df.filter(condition), key_columns, [F.xxhash64(F.to_json("row"))]
    )
    return (
        df.filter(~condition)
        .withColumn("repeat", F.lit(1))
        .union(numbered.select(*df.columns, "position"))
    )
