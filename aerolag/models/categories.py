"""Indexing of categorical columns by descending frequency."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.functions.values import stack_columns
from aerolag.operators.joins import left_join_lookup, estimate_row_bytes
from aerolag.operators.ranking import with_row_numbers
from aerolag.session import materialize
from aerolag.sources import files
from aerolag.sources.tables import create_empty_df

_SCHEMA = "column_name string, category string, row_count bigint, category_index double"


class VocabularyStats(NamedTuple):
    """A column's cardinality, non-null row count and estimated vocabulary size in bytes."""

    categories: int = 0
    rows: int = 0
    size_bytes: int = 0


@dataclass(frozen=True)
class CategoryIndexes:
    """Category-to-index mapping, stored as a DataFrame to support high-cardinality columns.

    Indexes match those of MLlib's ``StringIndexer``, which would hold all values on the driver.
    """

    table: DataFrame
    vocabularies: Mapping[str, VocabularyStats]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Index each column's values from 0 by descending frequency in one scan, breaking ties by code point."""
        if not columns:
            return cls(create_empty_df(df.sparkSession, _SCHEMA), {})
        values_df = df.select(
            stack_columns({name: F.col(name) for name in columns}).alias(
                "column_name", "category"
            )
        )
        counts_df = materialize(
            values_df.dropna()
            .groupBy(values_df.columns)
            .agg(F.count("*").alias("row_count"))
        )
        ranked_df = with_row_numbers(
            counts_df, ["column_name"], [F.desc("row_count"), "category"]
        )
        table = ranked_df.select(
            *counts_df.columns,
            (F.col("position") - 1).cast("double").alias("category_index"),
        )
        return cls.of(materialize(table), columns)

    @classmethod
    def of(cls, table: DataFrame, columns: Sequence[str]) -> Self:
        """Build an instance from an existing index table, computing its vocabulary statistics."""
        stats_df = table.groupBy("column_name").agg(
            F.count("*"), F.sum("row_count"), F.sum(estimate_row_bytes(table))
        )
        stats_by_column = {
            name: VocabularyStats(*stats) for name, *stats in stats_df.collect()
        }
        return cls(
            table,
            {name: stats_by_column.get(name, VocabularyStats()) for name in columns},
        )

    def apply(self, df: DataFrame, strict: bool = False) -> DataFrame:
        """Add ``<column>_index``. Unseen values get the next unused index, or fail the job if ``strict`` is set."""
        for name, vocabulary in self.vocabularies.items():
            index_col = f"{name}_index"
            lookup_df = self.table.filter(F.col("column_name") == name)
            lookup_df = lookup_df.select(
                F.col("category").alias(name), F.col("category_index").alias(index_col)
            )
            if strict:
                fallback = F.raise_error(F.format_string(f"Unseen {name}: %s", name))
            else:
                fallback = F.lit(float(vocabulary.categories))
            df = left_join_lookup(
                df, lookup_df, [name], vocabulary.size_bytes
            ).withColumn(index_col, F.coalesce(index_col, fallback))
        return df

    def labels(self, column: str, max_bytes: int) -> list[str]:
        """Collect a column's categories to the driver in index order. Raise if they would exceed ``max_bytes``."""
        if self.vocabularies[column].size_bytes > max_bytes:
            raise ValueError(
                f"{column} has too many values to list: {self.vocabularies[column].categories}"
            )
        lookup_df = self.table.filter(F.col("column_name") == column).select(
            "category_index", "category"
        )
        return [category for _, category in sorted(lookup_df.collect())]

    def save(self, path: str) -> None:
        self.table.write.parquet(f"{path}/indexes", mode="overwrite")
        stats_by_column = {
            name: vocabulary._asdict() for name, vocabulary in self.vocabularies.items()
        }
        files.write_text(
            self.table.sparkSession,
            f"{path}/vocabularies.json",
            json.dumps(stats_by_column, indent=2),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        stats_by_column = json.loads(
            files.read_text(spark, f"{path}/vocabularies.json")
        )
        table = spark.read.schema(_SCHEMA).parquet(f"{path}/indexes")
        return cls(
            table,
            {name: VocabularyStats(**stats) for name, stats in stats_by_column.items()},
        )
