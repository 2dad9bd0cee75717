"""Graph queries on the flight network: centrality, connectivity and shortest paths."""

from pyspark.sql import DataFrame, SparkSession

from skylull.analyses import network
from skylull.sources.inputs import Inputs


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank per pandemic phase."""
    return network.compute_airport_pagerank(Inputs.in_folder(spark, data_dir).tracked())


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected airports."""
    return network.detect_communities(Inputs.in_folder(spark, data_dir).tracked())


def lockdown_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the flight network during each lockdown."""
    inputs = Inputs.in_folder(spark, data_dir)
    return network.find_lockdown_components(inputs.tracked(), inputs.lockdowns())


def fastest_paths_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path by typical flight time from the hub to each airport, per phase."""
    return network.find_fastest_paths(Inputs.in_folder(spark, data_dir).tracked())


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest arrival at each airport when leaving the hub at the start of a lockdown."""
    inputs = Inputs.in_folder(spark, data_dir)
    return network.find_earliest_arrivals(inputs.tracked(), inputs.lockdowns())


def hub_connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the available onward connections per airport and month."""
    return network.count_onward_connections(
        Inputs.in_folder(spark, data_dir).current_filed()
    )
