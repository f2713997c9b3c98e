"""Entry points for the process and creditor reports over a folder of landed tables."""

from pyspark.sql import DataFrame, SparkSession

from docketry.courts import tjmg
from docketry.plans.creditors import holdings, identity, processes
from docketry.plans.creditors.lists import creditor_rows
from docketry.sources.landing import Landing


def process_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the process pages to crawl, in list order."""
    return processes.process_links(Landing(spark, data_dir).table("processes"))


def creditor_class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each reorganisation's debt by creditor class."""
    return holdings.creditor_class_totals(creditor_rows(Landing(spark, data_dir)))


def creditor_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amount owed to each creditor across all reorganisations."""
    return holdings.creditor_exposure(creditor_rows(Landing(spark, data_dir)))


def creditor_majorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest set of creditors holding more than half of each class's debt."""
    return holdings.creditor_majorities(creditor_rows(Landing(spark, data_dir)))


def creditor_claim_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reorganisation creditors who also hold claims in Minas Gerais's debt queues."""
    landing = Landing(spark, data_dir)
    return holdings.creditor_claim_matches(
        creditor_rows(landing), tjmg.LAYOUT.listing(landing), landing.runs("tjmg")
    )


def creditor_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster creditor rows that are transitively linked by tax id or name."""
    return identity.creditor_identity_clusters(creditor_rows(Landing(spark, data_dir)))


def debt_chain_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the firms in reorganisation that each firm's default would affect, and the number of hops to each."""
    landing = Landing(spark, data_dir)
    return identity.debt_chain_reach(creditor_rows(landing), landing.table("processes"))


def similar_creditor_names(
    spark: SparkSession, data_dir: str, max_edits: int = identity.MAX_EDITS
) -> DataFrame:
    """Find pairs of creditor names that are likely misspellings of each other."""
    return identity.similar_creditor_names(
        creditor_rows(Landing(spark, data_dir)), max_edits
    )
