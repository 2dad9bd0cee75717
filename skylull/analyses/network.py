"""Graph analyses of the airport network: centrality, components, communities and paths."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_seconds, unix_seconds, when

from skylull.functions.codes import ROUTE, is_route, extract_region
from skylull.functions.times import midnight, year_and_month
from skylull.operators import graphs
from skylull.operators.calendar import Calendar
from skylull.operators.communities import optimise_modularity
from skylull.operators.quantiles import lower_median, build_ranked_histogram
from skylull.operators.reshaping import explode_variants
from skylull.operators.selection import (
    select_dated_legs,
    select_legs_with_duration,
    filter_without_pushdown,
)
from skylull.operators.timelines import replicate_to_time_buckets, rolling_sum
from skylull.sources.scratch import materialize
from skylull.study import DEFAULT_STUDY, Study

MIN_TRANSFER_SECONDS = 2_700
MAX_TRANSFER_SECONDS = 10_800

_EDGE_COLUMN_MAPPING = {"origin": "source", "destination": "target"}
_EDGE_KEYS = ("graph", "source", "target")


def compute_airport_pagerank(
    tracked: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each airport's PageRank per phase, weighting routes by flight count."""
    edges = (
        select_dated_legs(tracked)
        .withColumn("graph", study.covid.phase("firstseen"))
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
        .groupBy(*_EDGE_KEYS)
        .agg(count("*").alias("weight"))
    )
    return graphs.pagerank(edges).toDF("phase", "airport", "score")


def find_lockdown_components(tracked: DataFrame, lockdowns: Calendar) -> DataFrame:
    """Find the connected components of the airport network during each lockdown."""
    edges = (
        lockdowns.join(select_dated_legs(tracked), "firstseen", how="inner")
        .select(col("period.name").alias("graph"), *ROUTE)
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
    )
    components = graphs.connected_components(graphs.add_reverse_edges(edges))
    component_sizes = components.groupBy("graph", "component").agg(
        count("*").alias("component_size")
    )
    return components.join(component_sizes, ["graph", "component"]).selectExpr(
        "graph AS lockdown_name", "node AS airport", "component", "component_size"
    )


def find_fastest_paths(tracked: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Find shortest paths from the hub to each airport per phase, weighted by median duration."""
    legs = (
        select_legs_with_duration(
            tracked, col("duration").between(1, study.duration_cap - 1)
        )
        .withColumn("graph", study.covid.phase("firstseen"))
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
    )
    edges = (
        build_ranked_histogram(legs, _EDGE_KEYS, "duration")
        .groupBy(*_EDGE_KEYS)
        .agg(lower_median("duration").alias("cost"))
    )
    paths = graphs.shortest_paths(edges, study.hub).where(col("node") != study.hub)
    return paths.toDF("phase", "airport", "total_seconds", "legs")


def find_earliest_arrivals(
    tracked: DataFrame,
    lockdowns: Calendar,
    study: Study = DEFAULT_STUDY,
    min_transfer_seconds: int = MIN_TRANSFER_SECONDS,
) -> DataFrame:
    """Find each airport's earliest arrival from the hub, using flights fully within a lockdown."""
    firstseen = col("firstseen")
    lastseen = col("lastseen")
    legs = filter_without_pushdown(
        tracked.where(is_route() & (col("destination") != study.hub)).select(
            *ROUTE, firstseen, lastseen
        ),
        lastseen > firstseen,
    )
    departures = (
        lockdowns.join(legs, "firstseen", how="inner")
        .where(lastseen <= col("period.end"))
        .withColumn("graph", col("period.name"))
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
        .groupBy(*_EDGE_KEYS, unix_seconds(firstseen).alias("departs"))
        .agg(F.min(lastseen).alias("arrives"))
    )
    is_hub = col("node") == study.hub
    is_valid_connection = col("departs") - unix_seconds("value") >= min_transfer_seconds
    arrivals = graphs.propagate_minimum(
        departures,
        seed=when(is_hub, midnight(date.min)),
        offer=when(is_valid_connection, col("arrives")),
        best_offer=col("arrives"),
    )
    return arrivals.where(~is_hub).toDF("lockdown_name", "airport", "earliest_arrival")


def detect_communities(tracked: DataFrame, min_gain: float = 0.001) -> DataFrame:
    """Detect communities of densely connected airports by optimising modularity.

    The initial communities are the regions, split by connected component.
    """
    route_counts = (
        tracked.where(is_route())
        .groupBy(*ROUTE)
        .count()
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
    )
    edges = materialize(
        graphs.add_reverse_edges(route_counts)
        .groupBy("source", "target")
        .agg(F.sum("count").alias("weight"))
    )
    components = graphs.connected_components(
        edges.selectExpr("0 AS graph", "source", "target")
    )
    community_id = F.min("node").over(
        Window.partitionBy("component", extract_region("node"))
    )
    initial_communities = components.select("node", community_id.alias("community"))
    return optimise_modularity(edges, initial_communities, min_gain).withColumnRenamed(
        "node", "airport"
    )


def count_onward_connections(
    current_flights: DataFrame,
    min_transfer_seconds: int = MIN_TRANSFER_SECONDS,
    max_transfer_seconds: int = MAX_TRANSFER_SECONDS,
) -> DataFrame:
    """Count filed arrivals and their possible onward connections per airport and month.

    An arrival's connections are all departures in its transfer window, minus those returning to
    its origin. Both counts come from rolling sums, which avoids joining arrivals to departures.
    """
    origin = col("origin")
    destination = col("destination")
    movement_cols = ("airport", "other_end", "second", "arrivals", "departures")
    movement_events = explode_variants(
        dict(zip(movement_cols, (destination, origin, col("arrives"), lit(1), lit(0)))),
        dict(zip(movement_cols, (origin, destination, col("departs"), lit(0), lit(1)))),
    )
    movements = (
        current_flights.where(is_route())
        .select(
            *ROUTE,
            unix_seconds("filed_departure").alias("departs"),
            unix_seconds("filed_arrival").alias("arrives"),
        )
        .dropna()
        .select(movement_events)
        .groupBy("airport", "other_end", "second")
        .agg(
            F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures")
        )
    )
    all_departures, return_departures = (
        rolling_sum(
            "departures",
            Window.partitionBy("airport", "slice", *extra_keys).orderBy("second"),
            min_transfer_seconds,
            max_transfer_seconds,
        )
        for extra_keys in ([], ["other_end"])
    )
    arrivals = col("arrivals")
    onward_departures = col("anywhere") - col("back")
    return (
        replicate_to_time_buckets(movements, before=max_transfer_seconds, after=0)
        .withColumn("anywhere", all_departures)
        .withColumn("back", return_departures)
        .where(col("at_home") & (arrivals > 0))
        .groupBy("airport", *year_and_month(timestamp_seconds("second")))
        .agg(
            F.sum(arrivals).alias("arrivals"),
            F.sum(arrivals * onward_departures).alias("connections"),
            F.sum(when(onward_departures > 0, arrivals).otherwise(0)).alias(
                "connected_arrivals"
            ),
        )
    )
