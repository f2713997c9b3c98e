"""Entity resolution for creditors, and debt chains between firms that are themselves in reorganisation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions import identifiers
from docketry.functions.sql import with_columns_once, to_columns
from docketry.operators.graphs import connected_components, shortest_paths
from docketry.operators.joins import lookup
from docketry.operators.similarity import find_similar_words
from docketry.plans.creditors.lists import CREDITOR_KEY
from docketry.workspace import checkpoint

# Shorter names produce too many false positives at an edit distance of two.
MIN_NAME_LENGTH = 10
MAX_EDITS = 2


def creditor_identity_clusters(creditors: DataFrame) -> DataFrame:
    """Cluster creditor rows transitively linked by tax id or name. Each cluster is identified by its first row's key.

    The graph has one node per tax id and per name rather than per row, so even a very frequent creditor, such as a
    large bank, adds only two nodes.
    """
    creditor_nodes = checkpoint(
        creditors.selectExpr(
            *CREDITOR_KEY,
            f"concat('#', {identifiers.parse_tax_id('cpf_cnpj')}) AS tax_node",
            f"nullif({identifiers.normalize_name('nome')}, '') AS name_node",
        )
    )
    edges = creditor_nodes.filter(
        "tax_node IS NOT NULL AND name_node IS NOT NULL"
    ).selectExpr("tax_node AS a", "name_node AS b")
    keyed_rows = creditor_nodes.selectExpr(
        "*", "coalesce(tax_node, name_node, concat(process_id, '/', row_no)) AS node"
    )
    members = checkpoint(
        lookup(keyed_rows, connected_components(edges), ["node"], "left").selectExpr(
            *CREDITOR_KEY, "tax_node", "coalesce(component, node) AS component"
        )
    )
    clusters = members.groupBy("component").agg(
        *to_columns(
            "min(struct(process_id AS cluster_process_id, row_no AS cluster_row_no)) AS first_row",
            "count(*) AS cluster_rows",
            "count(DISTINCT tax_node) AS cluster_tax_ids",
        )
    )
    return lookup(members, clusters, ["component"], "left").selectExpr(
        *CREDITOR_KEY, "first_row.*", "cluster_rows", "cluster_tax_ids"
    )


def debt_chain_reach(creditors: DataFrame, processes: DataFrame) -> DataFrame:
    """Find every pair of processes where the first owes the second, directly or via other firms in reorganisation.

    Paths are computed between normalized names and only then joined back to processes, so processes that share a name
    do not inflate the graph search.
    """
    process_names = processes.selectExpr(
        "process_id", f"{identifiers.normalize_name('title')} AS name"
    )
    firms = process_names.filter("name <> ''").distinct()
    creditor_names = creditors.selectExpr(
        "process_id", f"{identifiers.normalize_name('nome')} AS name"
    ).distinct()
    direct_debts = checkpoint(
        lookup(creditor_names, firms.select("name").distinct(), ["name"])
    )
    paths = shortest_paths(
        direct_debts.withColumnRenamed("name", "target").join(
            firms.withColumnRenamed("name", "source"), "process_id"
        )
    )
    # Force a sort-merge join: the paths repeat a few names, so they are far larger in memory than on disk and must not
    # be broadcast.
    indirect_debts = lookup(
        direct_debts, paths.withColumnRenamed("source", "name").hint("merge"), ["name"]
    )
    reachable = (
        direct_debts.selectExpr("process_id AS from_process_id", "name", "1 AS hops")
        .union(indirect_debts.selectExpr("process_id", "target", "hops + 1"))
        .groupBy("from_process_id", "name")
        .agg(F.expr("min(hops) AS hops"))
    )
    return (
        lookup(reachable, firms, ["name"])
        .filter("from_process_id <> process_id")
        .selectExpr("from_process_id", "process_id AS to_process_id", "hops")
    )


def similar_creditor_names(
    creditors: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Fuzzy-match creditor names by edit distance to find likely misspellings, for linking rows without a tax id."""
    names = (
        with_columns_once(creditors, word=identifiers.normalize_name("nome"))
        .filter(f"length(word) >= {MIN_NAME_LENGTH}")
        .select("word")
        .distinct()
    )
    return find_similar_words(checkpoint(names), max_edits).toDF(
        "name_a", "name_b", "edit_distance"
    )
