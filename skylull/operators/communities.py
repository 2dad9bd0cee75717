"""Community detection on a weighted graph by modularity optimisation.

As in the Louvain method (Blondel et al., 2008), nodes move to a neighbouring community, and whole
communities move as the nodes of a contracted graph. Moves are applied in parallel. A move is
accepted only if its gain stays positive under worst-case interference from all higher-ranked
moves, so every step increases modularity and the search terminates.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from skylull.sources.scratch import Workspace, broadcast_if_few_rows, materialize

_COMMUNITY_VOLUME_EXPR = "sum(degree) OVER (PARTITION BY community) AS volume"


def optimise_modularity(
    edges_df: DataFrame, start: DataFrame, min_gain: float
) -> DataFrame:
    """Refine community assignments until no move or merge increases modularity by ``min_gain``.

    ``edges_df`` has ``source, target, weight`` rows in both directions, and ``start`` has the
    initial ``node, community`` assignments. Returns ``node, community, modularity``, with each
    community labelled by its smallest node ID.
    """
    with Workspace(edges_df.sparkSession) as workspace:
        search = _CommunitySearch(edges_df, start, min_gain, workspace)
        steps = (search.move_nodes, search.merge_communities)
        steps_without_gain = 0
        for step in cycle(steps):
            steps_without_gain = 0 if step() else steps_without_gain + 1
            if steps_without_gain == len(steps):
                return materialize(search.result())


class _CommunitySearch:
    """Search state: ``node, degree, community`` and the community's ``volume`` (total degree)."""

    def __init__(
        self,
        edges_df: DataFrame,
        start: DataFrame,
        min_gain: float,
        workspace: Workspace,
    ) -> None:
        degrees_df = edges_df.groupBy(col("source").alias("node")).agg(
            F.sum("weight").alias("degree")
        )
        self._members, self._node_count, total_degree = workspace.store_measuring(
            degrees_df.join(start, "node").selectExpr(
                "node", "degree", "community", _COMMUNITY_VOLUME_EXPR
            ),
            count("*"),
            F.sum("degree"),
        )
        self._work = workspace
        self._links = edges_df
        self._total = total_degree or 1
        # Gains are in edge-weight units: modularity gain = 2 * gain / total degree.
        self._min_gain = min_gain * self._total / 2

    def move_nodes(self) -> bool:
        """Move individual nodes. Return False if no move reaches the minimum gain."""
        edges_df = self._ties().withColumn("home_volume", expr("home_volume - degree"))
        return self._make_moves(edges_df, "node")

    def merge_communities(self) -> bool:
        """Merge whole communities. Return False if no merge reaches the minimum gain."""
        edges_df = (
            self._ties()
            .where("home <> other")
            .selectExpr(
                "home AS source",
                "other AS target",
                "weight",
                "home_volume AS degree",
                "home",
                "0 AS home_volume",
                "other",
                "other_volume",
            )
        )
        return self._make_moves(edges_df, "community")

    def result(self) -> DataFrame:
        excess_weight = f"weight * (int(home = other) - home_volume / {self._total})"
        (modularity,) = (
            self._ties().selectExpr(f"sum({excess_weight}) / {self._total}").first()
        )
        return self._members.selectExpr(
            "node", "min(node) OVER (PARTITION BY community) AS community"
        ).withColumn("modularity", lit(modularity).cast("double"))

    def _ties(self) -> DataFrame:
        """Join each edge to its source community (``home``) and target community (``other``)."""
        members_df = self._per_node(self._members.selectExpr("node", "struct(*)"))
        return (
            self._links.join(members_df.toDF("source", "own"), "source")
            .join(members_df.toDF("target", "neighbour"), "target")
            .selectExpr(
                "source",
                "target",
                "weight",
                "own.degree",
                "own.community AS home",
                "own.volume AS home_volume",
                "neighbour.community AS other",
                "neighbour.volume AS other_volume",
            )
        )

    def _make_moves(self, edges_df: DataFrame, join_key: str) -> bool:
        moves_df, best_gain = self._work.store_measuring(
            self._best_moves(edges_df), F.max("gain")
        )
        if best_gain is None or best_gain < self._min_gain:
            return False
        updates_df = self._safe_moves(moves_df, edges_df).selectExpr(
            f"source AS {join_key}", "goal"
        )
        previous_df = self._members
        self._members = self._work.store(
            previous_df.join(self._per_node(updates_df), join_key, "left")
            .selectExpr("node", "degree", "coalesce(goal, community) AS community")
            .selectExpr("*", _COMMUNITY_VOLUME_EXPR)
        )
        self._work.discard(previous_df, moves_df)
        return True

    def _best_moves(self, edges_df: DataFrame) -> DataFrame:
        """Return each source's best positive-gain move as ``source, degree, home, goal, gain``."""
        group_cols = ("source", "degree", "home", "home_volume")
        degree_share = f"degree / {self._total}"
        return (
            edges_df.groupBy(*group_cols, "other", "other_volume")
            .agg(F.sum("weight").alias("weight"))
            .selectExpr("*", f"weight - {degree_share} * other_volume AS pull")
            .groupBy(*group_cols)
            .agg(
                expr("max(struct(pull, other)) FILTER (WHERE other <> home) AS best"),
                expr(
                    f"sum(if(other = home, weight, 0)) - {degree_share} * home_volume AS hold"
                ),
            )
            .selectExpr(
                "source",
                "degree",
                "home",
                "best.other AS goal",
                "best.pull - hold AS gain",
            )
            .where("gain > 0")
        )

    def _safe_moves(self, moves_df: DataFrame, edges_df: DataFrame) -> DataFrame:
        """Keep moves whose gain stays positive regardless of which higher-ranked moves apply."""
        moves_df = moves_df.selectExpr("*", "struct(gain, source) AS rank")
        move_lookup_df = self._per_node(
            moves_df.selectExpr("source", "struct(rank, home, goal)")
        )
        # A neighbour that leaves the target community or joins the current one reduces the gain by
        # its edge weight.
        conflicts = "int(neighbour.home = own.goal) + int(neighbour.goal = own.home)"
        lost_weight_df = (
            edges_df.select("source", "target", "weight")
            .join(move_lookup_df.toDF("source", "own"), "source")
            .join(move_lookup_df.toDF("target", "neighbour"), "target")
            .where("neighbour.rank > own.rank")
            .groupBy("source")
            .agg(expr(f"sum(weight * ({conflicts})) AS lost_links"))
        )
        # Moves that share a target or current community change the null model's expected weight.
        preceding_degree = """sum(degree) OVER (PARTITION BY goal ORDER BY rank DESC)
            + sum(degree) OVER (PARTITION BY home ORDER BY rank DESC) - 2 * degree"""
        return (
            moves_df.join(self._per_node(lost_weight_df), "source", "left")
            .selectExpr("*", f"{preceding_degree} AS degree_ahead")
            .where(
                f"gain > coalesce(lost_links, 0) + degree / {self._total} * degree_ahead"
            )
        )

    def _per_node(self, df: DataFrame) -> DataFrame:
        return broadcast_if_few_rows(df, self._node_count)
