"""Link similar members within neighbourhoods of any size, using bounded tasks and without materializing pairs.

Each neighbourhood is split into *blocks*. A task compares the members of a *tile* (one or two blocks) and returns a
spanning forest. Each pass processes only what the previous pass left unresolved, and no link is lost:

1. Compare each block with itself and with the pivot. This resolves nearly all neighbourhoods, since most fit in a
   single block, and collapses a large group of near-duplicates into one component.
2. If the remaining *outer* members (see :func:`_find_unresolved_members`) fit in one block, compare it with every other
   block. Otherwise, as with templated texts, the LSH bands were not selective enough, so regroup the members by their
   rarest shingles. Most then have no candidate match; the new neighbourhoods of the rest are processed as in pass 1.
3. Compare any remaining outer members with all other members, block by block.
"""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.sql import to_columns
from docketry.llm.batches import map_groups, sliced_udf
from docketry.llm.minhash import MinHash
from docketry.llm.staging import stage_table
from docketry.operators.graphs import connected_components
from docketry.operators.joins import lookup
from docketry.operators.ordering import add_running_totals
from docketry.session import get_parallelism

# With many outer members, blocks grow by up to this factor, because each member is shuffled once per partner block.
_PAIRED_BLOCK_FACTOR = 8
# About 0.1 seconds of comparisons; smaller batches are not worth the task overhead.
_PAIRS_PER_BATCH = 2**15
_MAX_POSTING_LIST_SIZE = 4096

_NODE_COLUMNS = ("node", "component", "weight", "n_shingles", "sketch")
_TILE_COLUMNS = (
    "tile",
    "side",
    "met_under",
    "node",
    "component",
    "n_shingles",
    "sketch",
)

# Members whose ``side`` bitmasks overlap are not compared. Bit values 1 and 2 identify a tile's two blocks.
_FOLLOWER_BIT = "if(leads, 0, 4)"

# Two members that share any of these classes do not need to be compared.
_CLASSES = """array(struct(0 AS kind, component AS name), struct(1 AS kind, met_under AS name),
    struct(2 AS kind, if(leads, ~node, 0) AS name))"""


class NearDuplicateLinker:
    """Links near-duplicate members, looking up the ``text`` of each ``node`` in ``texts``."""

    def __init__(self, texts: DataFrame, minhash: MinHash, block_bytes: int):
        self._texts = texts.hint("merge")
        self._method = minhash
        self._block_bytes = block_bytes

    def mergers(self, members: DataFrame) -> Iterator[DataFrame]:
        """Yield one component mapping per pass, to apply with :func:`renamed`. Each node starts as its own component.

        ``members`` must have ``pivot``, ``node``, ``weight`` (in bytes), ``n_shingles`` and ``sketch`` columns.
        """
        members = self._with_blocks(
            members.selectExpr("*", "node AS component", "true AS leads")
        )
        yield (merged := self._link(_build_single_block_tiles(members)))

        unresolved = _find_unresolved_members(members, merged)
        (max_outer_weight,) = unresolved.agg(F.max("outer_weight")).first()
        if max_outer_weight is None:
            return
        if max_outer_weight > self._block_bytes:
            small, oversized = (
                unresolved.filter(f"outer_weight {op} {self._block_bytes}")
                for op in ("<=", ">")
            )
            members = self._with_blocks(
                self._by_rare_shingles(oversized.select(*_NODE_COLUMNS).distinct())
            )
            yield (
                merged := self._link_evenly(
                    self._two_block_tiles(small).union(
                        _build_single_block_tiles(members)
                    )
                )
            )
            unresolved = _find_unresolved_members(members, merged)
        if not unresolved.isEmpty():
            yield self._link_evenly(self._two_block_tiles(unresolved))

    def _link(
        self, tiles: DataFrame, deal: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        map_tiles = partial(map_groups, key="tile", order=["node"], deal=deal)
        candidates = map_tiles(
            tiles, step=self._method.screen, returns=tiles.schema.simpleString()
        )
        with_texts = lookup(candidates, self._texts, ["node"], "left")
        return connected_components(
            map_tiles(
                with_texts, step=self._method.confirm, returns="a BIGINT, b BIGINT"
            )
        )

    def _link_evenly(self, tiles: DataFrame) -> DataFrame:
        """Link tiles in round-robin batches of equal pair count; later passes have too few to hash-partition evenly."""
        pair_counts = tiles.groupBy("tile").agg(
            F.expr("count(*) * (count(*) - 1) DIV 2 AS pairs")
        )
        batches = add_running_totals(
            pair_counts, [], ["tile"], {"so_far": "pairs"}, block="shiftright(tile, 52)"
        )
        batches = stage_table(
            batches.selectExpr(
                "tile", f"(so_far - pairs) DIV {_PAIRS_PER_BATCH} AS lot"
            ),
            "lots",
        )
        num_partitions = min(
            (batches.agg(F.max("lot")).first()[0] or 0) + 1,
            get_parallelism(tiles.sparkSession),
        )
        partition_id = F.expr(f"CAST(lot % {num_partitions} AS INT)")
        return self._link(
            lookup(tiles, batches, ["tile"], "left"),
            lambda rows: rows.repartitionById(num_partitions, partition_id),
        )

    def _with_blocks(self, members: DataFrame) -> DataFrame:
        block_counts = members.groupBy("pivot").agg(
            F.expr(f"ceil(sum(weight) / {self._block_bytes}) AS blocks")
        )
        multi_block_pivots = stage_table(
            block_counts.filter("blocks > 1"), "crowded-pivots"
        )
        return lookup(members, multi_block_pivots, ["pivot"], "left").fillna(
            {"blocks": 1}
        )

    def _by_rare_shingles(self, nodes: DataFrame) -> DataFrame:
        """Build neighbourhoods that cover every similar pair of ``nodes`` by bucketing on :meth:`_prefixes`.

        The smaller node of a similar pair has ``reach >= size`` and is flagged with ``leads``. A bucket's pivot is the
        member with the largest ``reach - size``, which is the most likely to be similar to all the others.
        """
        prefixes = self._prefixes(nodes)
        buckets = prefixes.groupBy("shingle").agg(
            *to_columns(
                "max(struct(reach - size, node)).node AS pivot",
                "min(size) AS least_size",
                "max(reach) AS most_reach",
                "bool_or(reach >= size) AND min(component) < max(component) AS is_open",
            )
        )
        members = (
            lookup(prefixes, buckets.filter("is_open").hint("merge"), ["shingle"])
            .filter("reach >= least_size AND size <= most_reach")
            .groupBy("pivot", "node")
            .agg(F.expr("bool_or(reach >= size) AS leads"))
        )
        return stage_table(lookup(members, nodes, ["node"], "left"), "neighbourhoods")

    def _prefixes(self, nodes: DataFrame) -> DataFrame:
        """Return each ``shingle`` that could be the rarest a node shares with a similar node (Xiao et al., 2008).

        In this prefix filter, a pair's overlap is at most either node's ``rest``: its shingle count from that shingle
        on, excluding shingles found in no other component. ``reach`` is the largest partner ``size`` for which that
        overlap meets the threshold. Shingles with identical posting lists, such as those of a shared passage, are
        collapsed into the smallest one, which represents them all.
        """
        min_percent = self._method.min_percent
        shingles = sliced_udf(self._method.shingle_lists, "ARRAY<BIGINT>")("text")
        node_shingles = lookup(nodes, self._texts, ["node"], "left").select(
            "node",
            "component",
            F.col("n_shingles").alias("size"),
            F.explode(shingles).alias("shingle"),
        )
        # Template shingles occur in most nodes, so build salted posting lists before any join to avoid skew.
        salt = F.expr(
            f"pmod(xxhash64(node), {nodes.count() // _MAX_POSTING_LIST_SIZE + 1}) AS salt"
        )
        agg_exprs = (
            "count(*) holders",
            "bit_xor(xxhash64(node)) who",
            "min(component) low",
            "max(component) high",
        )
        postings = node_shingles.groupBy("shingle", salt).agg(
            *to_columns("collect_list(struct(node, component, size)) nodes", *agg_exprs)
        )
        postings = stage_table(postings, "shingle-holders")
        shingle_groups = (
            postings.groupBy("shingle")
            .agg(
                *to_columns(
                    "sum(holders) AS holders",
                    "bit_xor(who) AS who",
                    "min(low) < max(high) AS is_shared",
                )
            )
            .filter("is_shared")
            .groupBy("holders", "who")
            .agg(*to_columns("min(shingle) AS shingle", "count(*) AS stands_for"))
        )
        prefixes = (
            lookup(
                postings.select("shingle", "nodes"),
                shingle_groups.hint("merge"),
                ["shingle"],
            )
            .selectExpr("shingle", "holders", "stands_for", "inline(nodes)")
            .selectExpr(
                "*",
                "sum(stands_for) OVER (PARTITION BY node ORDER BY holders DESC, shingle) AS rest",
            )
            .filter(f"100 * rest >= {min_percent} * size")
        )
        return stage_table(
            prefixes.selectExpr(
                "*", f"{100 + min_percent} * rest DIV {min_percent} - size AS reach"
            ),
            "prefixes",
        )

    def _two_block_tiles(self, unresolved: DataFrame) -> DataFrame:
        """Build tiles that pair each outer block with itself and every later block. Inner blocks are numbered last."""
        block_bytes = f"least(greatest(outer_weight, {self._block_bytes}), {_PAIRED_BLOCK_FACTOR * self._block_bytes})"
        with_blocks = unresolved.selectExpr(
            "*",
            f"ceil(outer_weight / {block_bytes}) AS outer_blocks",
            f"ceil(inner_weight / {block_bytes}) AS inner_blocks",
            """if(is_inside,
                outer_blocks + pmod(xxhash64(node), inner_blocks), pmod(xxhash64(node), outer_blocks)) AS block""",
        )
        partners_expr = "sequence(0, outer_blocks + if(is_inside, 0, inner_blocks) - 1)"
        return (
            with_blocks.withColumn("partner", F.explode(F.expr(partners_expr)))
            .selectExpr(
                "*",
                "xxhash64(pivot, least(block, partner), greatest(block, partner)) AS tile",
                f"CASE WHEN block < partner THEN 1 WHEN block > partner THEN 2 ELSE 0 END + {_FOLLOWER_BIT} AS side",
            )
            .select(*_TILE_COLUMNS)
        )


def renamed(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """Replace each ``component`` in ``rows`` with the component it was merged into, if any."""
    component_mapping = merged.selectExpr(
        "node AS component", "component AS merged_into"
    )
    return lookup(rows, component_mapping, ["component"], "left").selectExpr(
        "* EXCEPT (component, merged_into)",
        "coalesce(merged_into, component) AS component",
    )


def _build_single_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per neighbourhood block, replicating the pivot into each."""
    block_ids_expr = (
        "if(node = pivot, sequence(0, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    )
    with_blocks = members.selectExpr("*", f"explode({block_ids_expr}) AS block")
    tiles = with_blocks.selectExpr(
        "*",
        "xxhash64(pivot, block) AS tile",
        f"{_FOLLOWER_BIT} AS side",
        "~node AS met_under",
    )
    return tiles.select(*_TILE_COLUMNS)


def _find_unresolved_members(members: DataFrame, merged: DataFrame) -> DataFrame:
    """Return members of neighbourhoods that still have pairs to compare after :func:`_build_single_block_tiles`.

    Members with the same first such neighbourhood are compared only there; in the others, ``met_under`` is set to its
    pivot. A neighbourhood's inner members are its largest class in ``_CLASSES`` by weight; the rest are outer members.
    """
    classified = (
        renamed(members.filter("blocks > 1 AND node <> pivot"), merged)
        .selectExpr("*", "min(struct(pivot, leads)) OVER (PARTITION BY node) AS first")
        .selectExpr(
            "*",
            "if(first.pivot < pivot AND (first.leads OR NOT leads), first.pivot, ~node) AS met_under",
        )
    )
    largest_classes = (
        classified.selectExpr("pivot", "weight", f"explode({_CLASSES}) AS class")
        .groupBy("pivot", "class")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("pivot")
        .agg(
            *to_columns(
                "max(struct(weight, class)) AS main",
                "sum(weight) FILTER (WHERE class.kind = 0) AS total",
            )
        )
        .selectExpr(
            "pivot",
            "main.class",
            "main.weight AS inner_weight",
            "total - main.weight AS outer_weight",
        )
    )
    unresolved = lookup(
        classified, largest_classes.filter("outer_weight > 0"), ["pivot"]
    )
    return stage_table(
        unresolved.selectExpr("*", f"array_contains({_CLASSES}, class) AS is_inside"),
        "unsettled",
    )
