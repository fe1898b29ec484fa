"""An externally trained classifier stored as two tables: one row per pipeline stage and one per tree node."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from aerolag import layouts
from aerolag.functions.flights import CLASS_BOUNDARIES, CLASSES
from aerolag.models.categories import CategoryIndexes
from aerolag.models.inputs import INPUTS, derived_request_columns, slot_column
from aerolag.sources.inputs import read_input

STAGES_TABLE = "model_stages"
NODES_TABLE = "model_nodes"

_FIELD_TO_COLUMN = {
    field.name: field.column for field in layouts.RESPONSE_MESSAGE.only(*INPUTS).fields
}
# Summed probabilities within this tolerance are treated as tied, to allow for floating-point error.
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class TabularModel:
    """Category indexes and a random forest compiled to one expression that sums class probabilities across trees."""

    indexes: CategoryIndexes
    shares: Column
    strict: bool

    @classmethod
    def load(cls, spark: SparkSession, folder: str, strict: bool = False) -> Self:
        """Load the stages without refitting. In strict mode, an unseen category fails the scoring job."""
        stages_df = read_input(spark, folder, STAGES_TABLE)
        stages = stages_df.drop("category_labels").collect()
        if _get_single_stage(stages, "bucketizer").class_edges != list(
            CLASS_BOUNDARIES
        ):
            raise ValueError(
                f"The classes of the model at {folder} do not begin at {CLASS_BOUNDARIES}"
            )
        indexer_cols = {
            stage.output_col: _FIELD_TO_COLUMN[stage.input_cols[0]]
            for stage in stages
            if stage.stage_kind == "indexer"
        }
        feature_cols = [
            slot_column((_FIELD_TO_COLUMN | indexer_cols)[name])
            for name in _get_single_stage(stages, "assembler").input_cols
        ]

        column_map = F.create_map(
            *(F.lit(name) for pair in _FIELD_TO_COLUMN.items() for name in pair)
        )
        labels_df = stages_df.filter(F.col("stage_kind") == "indexer").select(
            column_map[F.col("input_cols")[0]].alias("column_name"),
            F.posexplode("category_labels").alias("category_index", "category"),
            F.lit(0).alias("row_count"),
        )
        class_scores = _sum_tree_probabilities(
            read_input(spark, folder, NODES_TABLE).collect(), feature_cols
        )
        return cls(
            CategoryIndexes.of(labels_df, list(indexer_cols.values())),
            class_scores,
            strict,
        )

    def score_requests(self, requests_df: DataFrame) -> DataFrame:
        """Add ``route`` and ``prediction`` (the most probable class, or the lowest on ties) to complete requests."""
        request_struct = F.struct(*requests_df.drop("route").columns)
        inputs_df = (
            requests_df.withColumn("_request", request_struct)
            .withColumns(derived_request_columns())
            .select("_request", *INPUTS)
        )
        encoded_df = self.indexes.apply(inputs_df, self.strict)
        if self.strict:
            # Force evaluation of every index column so unseen categories fail even in columns no tree uses.
            encoded_df = encoded_df.filter(
                sum(F.col(slot_column(name)) for name in self.indexes.vocabularies) >= 0
            )
        scored_df = encoded_df.withColumn("_shares", self.shares)
        is_max_score = F.transform(
            "_shares", lambda score: score >= F.array_max("_shares") - _TIE_TOLERANCE
        )
        prediction = (
            (F.array_position(is_max_score, True) - 1)
            .cast("double")
            .alias("prediction")
        )
        return scored_df.select("_request.*", "route", prediction)


def _get_single_stage(stages: Sequence[Row], stage_kind: str) -> Row:
    matches = [stage for stage in stages if stage.stage_kind == stage_kind]
    if len(matches) != 1:
        raise ValueError(
            f"Expected one {stage_kind} among the stages, found {len(matches)}"
        )
    return matches[0]


def _sum_tree_probabilities(
    nodes: Sequence[Row], feature_cols: Sequence[str]
) -> Column:
    trees: dict[int, dict[int, Row]] = {}
    for node in nodes:
        trees.setdefault(node.tree_no, {})[node.node_no] = node
    tree_probs = F.array(
        *(
            F.expr(_leaf_probabilities_sql(trees[tree_id], 0, feature_cols))
            for tree_id in sorted(trees)
        )
    )
    zeros = F.lit([0.0] * len(CLASSES))
    return F.aggregate(
        tree_probs, zeros, lambda acc, probs: F.zip_with(acc, probs, lambda x, y: x + y)
    )


def _leaf_probabilities_sql(
    tree: Mapping[int, Row], node_id: int, feature_cols: Sequence[str]
) -> str:
    """Build a SQL expression for the class probabilities of the leaf a row reaches from ``node_id``."""
    node = tree[node_id]
    if node.slot < 0:
        return f"array({', '.join(f'{count / sum(node.class_counts)!r}D' for count in node.class_counts)})"
    split_col = feature_cols[node.slot]
    if split_col in INPUTS:
        left_condition = f"{split_col} <= double('{node.threshold!r}')"
    else:
        # A mask with one byte per category needs a single literal and lookup, however many categories split left.
        left_categories = set(node.left_categories)
        mask = bytes(
            index in left_categories
            for index in range(max(left_categories, default=0) + 1)
        )
        left_condition = f"substring(X'{mask.hex()}', int({split_col}) + 1, 1) = X'01'"
    left, right = (
        _leaf_probabilities_sql(tree, child, feature_cols)
        for child in (node.left_child, node.right_child)
    )
    return f"IF({left_condition}, {left}, {right})"
