"""Extract the main text of web pages by classifying blocks (Kohlschütter, Fankhauser and Nejdl, WSDM 2010).

A decision tree uses the word count, link density and markup features of each block and its two neighbours.
It is trained with Spark ML on a small labelled table, then applied as a single SQL expression over each
page's array of blocks, so extraction needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import get_type_hints

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from raillake.llm.batches import iter_chunks, iter_utf8_bytes
from raillake.llm.html_blocks import Block, extract_text_blocks
from raillake.runtime import materialize, new_scratch_folder, run_concurrently

_ARROW_TYPES = {str: pa.string(), int: pa.int32(), float: pa.float32()}
_BLOCKS_TYPE = pa.list_(
    pa.struct(
        [
            (name, _ARROW_TYPES[field_type])
            for name, field_type in get_type_hints(Block).items()
        ]
    )
)
_NEIGHBOUR_FEATURES = ("words", "link_density", "kind", "furniture")
# SQL expressions over a page's ``blocks``, the current ``block`` and its index ``at``. Missing neighbours default to -1.
FEATURES = (
    *(f"double(block.{name})" for name in Block._fields[1:]),
    *(
        f"double(coalesce(get(blocks, at {offset}).{name}, -1))"
        for offset in ("- 1", "+ 1")
        for name in _NEIGHBOUR_FEATURES
    ),
)
# The tree always splits on these first, so rules learned from unmarked pages never override explicit markup.
_IS_FURNITURE = "block.furniture = 1"
_IS_CLAIMED = "block.mark > 0 and block.rivals < 0.5"


def extract_page_blocks(html: Column | str) -> Column:
    """Parse a whole page into an array of :class:`Block` structs. Null input gives an empty array."""

    @F.arrow_udf(from_arrow_type(_BLOCKS_TYPE))
    def parse_blocks(pages: pa.Array) -> pa.Array:
        batches = (
            [
                extract_text_blocks(page.decode(errors="replace"))
                for page in iter_utf8_bytes(chunk)
            ]
            for chunk in iter_chunks(pages)
        )
        return pa.concat_arrays([pa.array(batch, _BLOCKS_TYPE) for batch in batches])

    return parse_blocks(html)


def fit_block_tree(
    labelled_pages: DataFrame,
    max_depth: int = 7,
    min_leaf_blocks: int = 5,
    seed: int = 0,
) -> str:
    """Train a decision tree to select content blocks, and return it as a SQL predicate over ``FEATURES``.

    ``labelled_pages`` has columns ``html`` and ``main_text`` (one block per line); nulls are treated as empty.
    Blocks marked as boilerplate, blocks marked as content and all others each get a subtree of up to ``max_depth``
    levels. A subtree with no training examples keeps its blocks, unless they are boilerplate.
    """
    lines = F.split(F.coalesce("main_text", F.lit("")), "\n")
    example_sql = f"""struct(
        array({', '.join(FEATURES)}) as features,
        double(array_contains(lines, block.text)) as label,
        {_branch_on_markup(0, 1, 2)} as branch
    )"""
    pages = labelled_pages.select(
        extract_page_blocks("html").alias("blocks"), lines.alias("lines")
    )
    examples = pages.selectExpr(
        f"inline(transform(blocks, (block, at) -> {example_sql}))"
    )
    examples = materialize(
        examples.withColumn("features", array_to_vector(F.col("features")))
    )
    learner = DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=min_leaf_blocks, seed=seed
    )
    fit_tasks = [
        partial(
            _fit_branch,
            learner.copy(),
            examples.where(F.col("branch") == branch),
            default,
        )
        for branch, default in enumerate(("false", "true", "true"))
    ]
    return _branch_on_markup(*run_concurrently(labelled_pages.sparkSession, fit_tasks))


def extract_main_text(pages: DataFrame, tree_sql: str) -> DataFrame:
    """Add the main ``text`` extracted from ``html`` and its length ``n_chars``, replacing columns of those names.

    Blocks selected by the tree are joined with newlines in document order. Null, empty and
    boilerplate-only pages produce an empty string.
    """
    row = F.struct(*(pages[index] for index in range(len(pages.columns))))
    parsed = pages.select(row.alias("row"), extract_page_blocks("html").alias("blocks"))
    text = F.expr(f"array_join(filter(blocks, (block, at) -> {tree_sql}).text, '\\n')")
    extracted = parsed.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def _branch_on_markup(
    if_boilerplate: object, if_content: object, otherwise: object
) -> str:
    return f"if({_IS_FURNITURE}, {if_boilerplate}, if({_IS_CLAIMED}, {if_content}, {otherwise}))"


def _fit_branch(
    learner: DecisionTreeClassifier, examples: DataFrame, default: str
) -> str:
    if examples.isEmpty():
        return default
    spark = examples.sparkSession
    model_path = new_scratch_folder(spark, "block-tree")
    learner.fit(examples).save(model_path)
    return _tree_to_sql(
        {node.id: node for node in spark.read.parquet(f"{model_path}/data").collect()},
        0,
    )


def _tree_to_sql(nodes: Mapping[int, Row], node_id: int) -> str:
    node = nodes[node_id]
    if node.leftChild < 0:
        return "true" if node.prediction else "false"
    condition = f"{FEATURES[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]!r}D"
    return f"if({condition}, {_tree_to_sql(nodes, node.leftChild)}, {_tree_to_sql(nodes, node.rightChild)})"
