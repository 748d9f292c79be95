"""Block nested-loop join of two DataFrames on ``cell``, run in Python on blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, lit

from perpupil.scratch import materialize


def meet_in_blocks(
    index_df: DataFrame,
    query_df: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    max_block_weight: int,
    weight: Column | None = None,
) -> DataFrame:
    """Call ``compare(index_block, query_block)`` so that each pair of rows sharing a ``cell`` is compared once.

    If the total weight of one side of a cell exceeds ``max_block_weight``, its rows are hash-partitioned into
    blocks and the other side is replicated to each block. This splits a skewed cell into many normal-sized
    tasks. ``compare`` never receives an empty table. Both inputs are read twice.
    """
    sides = {"member": index_df, "visitor": query_df}
    weight = lit(1) if weight is None else weight
    weight_dfs = [df.select("cell", weight.alias(side)) for side, df in sides.items()]
    block_counts = (
        weight_dfs[0]
        .unionByName(weight_dfs[1], allowMissingColumns=True)
        .groupBy("cell")
    )
    block_counts = block_counts.agg(
        *(
            ceil(F.sum(side) / max_block_weight).cast("int").alias(f"{side}_blocks")
            for side in sides
        )
    )
    block_counts = materialize(block_counts.dropna(), "blocks")

    def group_by_block(side: str, other_side: str):
        df = sides[side]
        blocks = df.join(block_counts, "cell").selectExpr(
            *(f"{column} AS {column}" for column in df.columns),
            f"pmod(hash({', '.join(df.columns)}), {side}_blocks) AS {side}_block",
            f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
        )
        return blocks.groupBy("cell", "member_block", "visitor_block")

    def compare_blocks(index_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return (
            compare(index_block, query_block)
            if len(index_block) and len(query_block)
            else pa.table({})
        )

    return (
        group_by_block("member", "visitor")
        .cogroup(group_by_block("visitor", "member"))
        .applyInArrow(compare_blocks, schema)
    )
