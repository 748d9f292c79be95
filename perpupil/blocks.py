"""Partition seats into blocks once so that later joins do not reshuffle them.

Seats are enriched with class, student, teacher and school attributes. Joining each on its own key would shuffle
all seats once per join. Instead, seats are stored in *blocks* of bounded size, each within a single district,
and ``lookup_join`` replicates the much smaller lookup tables to the blocks that reference them. Results do not
depend on the partitioning; colocating a school's seats only reduces the number of replicated lookup rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from perpupil.buckets import get_bucket_count, scan_buckets, write_buckets
from perpupil.operators.groups import (
    BLOCK,
    aggregate,
    derive_columns,
    lookup_join,
    union_by_name,
)
from perpupil.scratch import materialize, new_scratch_path

BLOCK_ROWS = 25_000
# Maximum number of blocks a group can span and still have all its lookup rows replicated to each of them.
MAX_SMALL_GROUP_BLOCKS = 4

_SCHOOL_KEY = ["district_id", "school_year", "school_number"]
_SORT_COLUMNS = ["row_id", BLOCK]
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


class BlockPartitioner:
    """Assigns seats to blocks, splitting large districts by school and large schools by ``row_id`` range."""

    def __init__(self, seats: DataFrame, block_rows: int = BLOCK_ROWS) -> None:
        split_counts = seats.groupingSets(
            [_SCHOOL_KEY, ["district_id"]], *_SCHOOL_KEY
        ).agg(
            expr(f"ceil(count(*) / {block_rows}) AS parts"),
            expr("grouping(school_year) = 1 AS whole_district"),
        )
        self._large = materialize(split_counts.filter("parts > 1"), "large-places")
        self._stretch = max(block_rows // 8, 1)

    def assign(self, seats: DataFrame) -> DataFrame:
        """Add the ``BLOCK`` column, derived deterministically from each seat's row ID, school and year."""
        large_schools = self._large.filter("NOT whole_district").selectExpr(
            *_SCHOOL_KEY, "parts AS _pieces"
        )
        large_districts = self._large.filter("whole_district").selectExpr(
            "district_id", "parts AS _parts"
        )
        with_split_counts = lookup_join(
            lookup_join(seats, large_schools, _SCHOOL_KEY),
            large_districts,
            ["district_id"],
        )
        school_salt = (
            f"pmod(xxhash64(row_id DIV {self._stretch}), coalesce(_pieces, 1))"
        )
        district_salt = f"pmod(xxhash64(school_year, school_number, {school_salt}), coalesce(_parts, 1))"
        return derive_columns(
            with_split_counts, **{BLOCK: f"xxhash64(district_id, {district_salt})"}
        ).drop("_pieces", "_parts")


def materialize_blocks(seats: DataFrame, label: str) -> DataFrame:
    """Materialize seats bucketed by ``BLOCK`` and sorted by ``row_id``. Already bucketed input is not reshuffled."""
    return store_blocks(seats, new_scratch_path(seats.sparkSession, label))


def store_blocks(seats: DataFrame, path: str) -> DataFrame:
    """Like ``materialize_blocks``, but write to a path from ``new_scratch_path``, which an outer scope may own."""
    spark = seats.sparkSession
    num_buckets = get_bucket_count(spark)
    write_buckets(seats, BLOCK, num_buckets, path, _SORT_COLUMNS)
    return scan_buckets(
        _create_colocated_join_session(spark),
        seats.schema,
        BLOCK,
        num_buckets,
        path,
        _SORT_COLUMNS,
    )


def join_colocated(seats: DataFrame, further: DataFrame) -> DataFrame:
    """Left join additional columns from ``further``, which holds the same seats in the same blocks."""
    # Force a sort-merge join: one row per seat is too large to broadcast, however well it compresses.
    return seats.join(further.hint("merge"), _SORT_COLUMNS, "left")


def split_by_block_span(
    seats: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split materialized seats into those in single-block groups and those in multi-block groups."""
    block_counts = aggregate(
        seats.select(BLOCK, *keys).distinct(), keys, _blocks="count(*)"
    )
    flagged = lookup_join(
        seats, materialize(block_counts.filter("_blocks > 1"), "divided"), keys
    )
    return flagged.filter("_blocks IS NULL").drop("_blocks"), flagged.filter(
        "_blocks > 1"
    ).drop("_blocks")


def replicate_to_blocks(
    lookup_df: DataFrame, seats: DataFrame, keys: Sequence[str], group: Sequence[str]
) -> DataFrame:
    """Replicate lookup rows to at least the blocks containing their ``keys``, which are nearly unique per seat.

    Joining on the full key would shuffle one row per seat, so each block instead receives all lookup rows for each
    ``group`` (a subset of the keys) it contains. Only groups that span many blocks are joined on the full key,
    which bounds the replication factor.
    """
    block_groups = seats.select(BLOCK, *group).distinct()
    block_counts = aggregate(block_groups, group, _blocks="count(*)")
    large_groups = materialize(
        block_counts.filter(f"_blocks > {MAX_SMALL_GROUP_BLOCKS}"), "scattered"
    )
    if large_groups.isEmpty():
        replicated = lookup_join(block_groups, lookup_df, group, "inner")
    else:
        small_group_blocks = lookup_join(block_groups, large_groups, group, "left_anti")
        large_group_keys = lookup_join(
            seats.select(BLOCK, *keys).distinct(), large_groups, group, "left_semi"
        )
        large_group_lookup = lookup_join(lookup_df, large_groups, group, "left_semi")
        replicated = union_by_name(
            lookup_join(small_group_blocks, lookup_df, group, "inner"),
            lookup_join(large_group_keys, large_group_lookup, keys, "inner"),
        )
    return replicated.repartition(get_bucket_count(seats.sparkSession), BLOCK)


def _create_colocated_join_session(spark: SparkSession) -> SparkSession:
    """Return a session that skips the shuffle when join inputs are co-partitioned on a subset of the join keys.

    This is only suitable for keys with bounded group sizes, so the caller's session is not modified.
    """
    if spark.conf.get(_REQUIRE_ALL_CLUSTER_KEYS_CONF) == "false":
        return spark
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        _REQUIRE_ALL_CLUSTER_KEYS_CONF: "false",
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
