"""Main text extraction from web pages by classifying flat text blocks (based on Kohlschütter et al., 2010).

A decision tree classifies each block using the word count and link density of the block and its two neighbours, plus
its heading level and page zone. The tree is trained with MLlib on a small labelled table and then applied as a Spark
expression. Python is only used to parse the HTML into blocks, and pages are never shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wellpanel.llm.html_blocks import BLOCK_TYPE, page_blocks
from wellpanel.llm.kernels import make_text_udf
from wellpanel.llm.labelled_pages import generate_labelled_pages
from wellpanel.operators.columns import unique_column_name
from wellpanel.sources.workspace import materialize

BLOCK_SEPARATOR = "\n\n"

_MARKUP_FEATURES = ("zone", "heading_level")
_NEIGHBOUR_OFFSETS = {"own": 0, "previous": -1, "next": 1}


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Leaves are bools indicating whether the block is main text."""

    feature: str
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def extract_main_text(pages: DataFrame, tree: Split | bool | None = None) -> DataFrame:
    """Add a ``text`` column with the main text blocks of the full ``html``, in page order and joined by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to a single space. By default the
    tree is trained on the output of ``generate_labelled_pages``. Pages that are null, empty or have no main text yield
    an empty string. Each row is processed independently. An existing ``text`` column is overwritten, and all other
    columns pass through.
    """
    if tree is None:
        tree = train_block_tree(generate_labelled_pages(pages.sparkSession))
    blocks_col = unique_column_name(pages, "blocks")
    main_blocks = F.filter(
        blocks_col,
        lambda _, index: _evaluate_tree(
            tree, _build_block_features(F.col(blocks_col), index)
        ),
    )
    parsed_df = pages.withColumn(blocks_col, _parse_blocks())
    return parsed_df.withColumn(
        "text", F.array_join(main_blocks["text"], BLOCK_SEPARATOR)
    ).drop(blocks_col)


def train_block_tree(labelled_df: DataFrame, max_depth: int = 8) -> Split | bool:
    """Train a decision tree on ``(html, text)`` rows. A block is labelled main text if it equals a ``text`` block."""
    target_blocks = F.split(F.coalesce("text", F.lit("")), BLOCK_SEPARATOR)
    feature_names = list(_build_block_features(F.col("blocks"), F.lit(0)))

    def build_example(block: Column, index: Column) -> Column:
        label = F.array_contains("wanted", block["text"]).cast("double")
        return F.struct(
            label.alias("label"),
            F.array(*_build_block_features(F.col("blocks"), index).values()).alias(
                "features"
            ),
        )

    parsed_df = labelled_df.select(
        _parse_blocks().alias("blocks"), target_blocks.alias("wanted")
    )
    training_df = materialize(
        parsed_df.select(F.inline(F.transform("blocks", build_example)))
    )
    if training_df.isEmpty():
        raise ValueError("The labelled pages hold no text to learn from")
    estimator = DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=8, impurity="entropy", seed=0
    )
    model = estimator.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )
    return _convert_spark_tree(model._java_obj.rootNode(), feature_names)


def _parse_blocks() -> Column:
    return_type = f"array<{BLOCK_TYPE}>"
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return make_text_udf(
        lambda pages: pa.array(map(page_blocks, pages.to_pylist()), arrow_type),
        return_type,
    )("html")


def _build_block_features(blocks: Column, index: Column) -> dict[str, Column]:
    """Return the feature columns for the block at ``index``. Out-of-range neighbours are treated as empty blocks."""
    features = {name: blocks[index][name] for name in _MARKUP_FEATURES}
    for neighbour, offset in _NEIGHBOUR_OFFSETS.items():
        for name in ("words", "link_density"):
            features[f"{neighbour}_{name}"] = F.coalesce(
                F.get(blocks, index + offset)[name], F.lit(0)
            )
    return {name: value.cast("double") for name, value in features.items()}


def _convert_spark_tree(node: JavaObject, feature_names: list[str]) -> Split | bool:
    if node.numDescendants() == 0:
        return bool(node.prediction())
    children = _convert_spark_tree(
        node.leftChild(), feature_names
    ), _convert_spark_tree(node.rightChild(), feature_names)
    return Split(
        feature_names[node.split().featureIndex()], node.split().threshold(), *children
    )


def _evaluate_tree(tree: Split | bool, features: Mapping[str, Column]) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    goes_left = features[tree.feature] <= tree.threshold
    return F.when(goes_left, _evaluate_tree(tree.at_most, features)).otherwise(
        _evaluate_tree(tree.above, features)
    )
