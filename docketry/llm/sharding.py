"""Shard a corpus by proportional stratified interleaving, so that every shard preserves the source distribution.

Only keys are ranked, using range partitioning, so no source has to fit in one task. Each shard is then split into
*blocks* of consecutive slots, one per task. The rows a source contributes to a block form a contiguous range of its
seeded hashes (``draw``), so each row can recompute its hash locally, look up its range and be routed directly to its
block. As a result, the texts are shuffled only once.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.sql import to_columns
from docketry.llm.rows import (
    pack_rows,
    join_decisions,
    build_row_key,
    deterministic_uniform,
    unpack_rows,
)
from docketry.llm.staging import compact_write_settings, stage_table
from docketry.operators.joins import lookup
from docketry.operators.ordering import add_running_totals

BLOCK_BYTES = 2**27

# Each hash range has a fixed size of about 100 bytes.
MAX_BROADCAST_RANGES = 2_000_000

# Per-row overhead added to the text size, which also bounds the number of rows in a block.
_ROW_BYTES = 128


def assign_shards(
    docs: DataFrame,
    shard_count: int,
    seed: int = 0,
    block_bytes: int = BLOCK_BYTES,
    max_broadcast_ranges: int = MAX_BROADCAST_RANGES,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard), both zero-based and contiguous, and sort by them.

    The rows of each ``source`` are ranked in a seeded random order. Sorting all rows by rank divided by source size
    spreads every source evenly over one sequence, which is split into shards whose row counts differ by at most one.
    Every shard, and every long range of slots, therefore preserves the overall source proportions.

    A null source is its own stratum, and null ids and texts are supported. Texts are never split and count as one row
    regardless of length. Duplicate rows each get a slot, and duplicate texts are not co-located. With fewer rows than
    shards, some shards are empty; empty input produces empty output. The result depends only on the rows and the seed.

    Routing falls back to a join, at the cost of a second shuffle, for duplicate rows that span several blocks, or for
    all rows if the number of hash ranges exceeds ``max_broadcast_ranges``.
    """
    if shard_count < 1:
        raise ValueError("There must be at least one shard")
    keyed = pack_rows(
        docs, key=build_row_key(docs), stratum="xxhash64(source, source IS NULL)"
    )
    hashed = keyed.selectExpr("*", f"xxhash64({seed}, key.id, key.text) AS draw")
    weight = f"coalesce(octet_length(row.text), 0) + {_ROW_BYTES}L AS weight"
    keys = stage_table(
        hashed.selectExpr(
            "* EXCEPT (row)", weight, "monotonically_increasing_id() AS copy"
        ),
        "shard-keys",
    )
    block_count = shard_count * math.ceil(
        (keys.agg(F.sum("weight")).first()[0] or 1) / shard_count / block_bytes
    )
    assignments = stage_table(
        _places(keys, shard_count, block_count, seed), "shard-places"
    )

    routed = _route_to_blocks(hashed, assignments, block_count, max_broadcast_ranges)
    # The window matches rows to assignments, so a block may receive more or fewer duplicates than it has slots for.
    assigned = (
        routed.unionByName(
            assignments.drop("stratum", "draw"), allowMissingColumns=True
        )
        .repartitionById(block_count, "block")
        .selectExpr(
            "any_value(row, true) OVER (PARTITION BY block, key) AS row",
            "shard",
            "slot",
        )
    )
    return unpack_rows(
        assigned.filter("slot IS NOT NULL"), "shard", "slot"
    ).sortWithinPartitions("shard", "slot")


def write_shards(
    docs: DataFrame,
    output_dir: str,
    shard_count: int,
    seed: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Write the output of :func:`assign_shards` to the new directory ``output_dir`` and return it, read back from disk.

    Each shard is a ``shard=<n>`` partition directory whose Parquet files, sorted by name, hold its rows in slot order.
    Each file holds up to about ``block_bytes`` of text, so a large shard is written by many tasks in parallel.
    """
    sharded = assign_shards(docs, shard_count, seed, block_bytes)
    with compact_write_settings(docs.sparkSession):
        sharded.write.parquet(output_dir, partitionBy="shard")
    return docs.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def _places(
    keys: DataFrame, shard_count: int, block_count: int, seed: int
) -> DataFrame:
    ranked = add_running_totals(
        keys.drop("weight"), ["stratum"], ["draw", "key", "copy"], {"rank": "1"}
    )
    # Give each source its own random offset; otherwise all very small sources would land in the middle shard.
    fraction = f"(rank - {deterministic_uniform(str(seed), 'stratum')}) / rank_total AS fraction"
    fractional_ranks = ranked.selectExpr("key", "stratum", "draw", fraction)
    return add_running_totals(
        fractional_ranks, [], ["fraction", "stratum"], {"place": "1"}
    ).selectExpr(
        *("key", "stratum", "draw"),
        f"CAST((place - 1) * {block_count} DIV place_total AS INT) AS block",
        f"CAST((place - 1) * {shard_count} DIV place_total AS INT) AS shard",
        f"place - 1 - (shard * place_total + {shard_count - 1}) DIV {shard_count} AS slot",
    )


def _route_to_blocks(
    hashed: DataFrame,
    assignments: DataFrame,
    block_count: int,
    max_broadcast_ranges: int,
) -> DataFrame:
    """Return every ``row`` with its ``key``, at least once for each ``block`` it is assigned to."""

    def route_by_join(df: DataFrame, key_blocks: DataFrame) -> DataFrame:
        return join_decisions(df, key_blocks.select("key", "block").distinct()).select(
            "row", "key", "block"
        )

    hash_blocks = assignments.groupBy("stratum", "draw").agg(
        *to_columns("min(block) AS block", "min(block) < max(block) AS is_split")
    )
    # Bucket by the leading bits of the hash so the range join compares each row with only a few ranges.
    bucket_expr = f"shiftright({{}}, {64 - block_count.bit_length()})".format
    ranges = (
        hash_blocks.groupBy("stratum", "block", "is_split")
        .agg(*to_columns("min(draw) AS low", "max(draw) AS high"))
        .selectExpr(
            "*",
            f"explode(sequence({bucket_expr('low')}, {bucket_expr('high')})) AS cell",
        )
    )
    ranges = stage_table(
        ranges.withColumnRenamed("stratum", "owner"), "shard-stretches"
    )
    range_count, split_count = ranges.selectExpr(
        "count(*)", "count_if(is_split)"
    ).first()
    if range_count > max_broadcast_ranges:
        return route_by_join(hashed, assignments)

    unsplit_ranges = F.broadcast(ranges.filter("NOT is_split"))
    in_range = F.expr(
        f"stratum = owner AND {bucket_expr('draw')} = cell AND draw BETWEEN low AND high"
    )
    routed = hashed.join(unsplit_ranges, in_range).select("row", "key", "block")
    if not split_count:
        return routed
    split_assignments = lookup(
        assignments,
        hash_blocks.filter("is_split").drop("block"),
        ["stratum", "draw"],
        "left_semi",
    )
    return routed.union(
        route_by_join(
            hashed.join(unsplit_ranges, in_range, "left_anti"), split_assignments
        )
    )
