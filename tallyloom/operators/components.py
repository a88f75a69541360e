"""Connected components of teams linked by shared players."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, explode, when

from tallyloom.session import register_module_by_value
from tallyloom.storage import materialize_lookup_table, materialize

register_module_by_value(__name__)


def find_local_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an (n, 2) edge array and the minimum node reachable from each."""
    codes, nodes = pd.factorize(edges.ravel(), sort=True)
    parents = np.arange(len(nodes))
    endpoints = codes.reshape(-1, 2).T
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, np.maximum(*endpoints), np.minimum(*endpoints))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    return nodes, nodes[parents]


def _compress_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link each node directly to the minimum node reachable within its batch of edges."""
    for edges in batches:
        nodes, roots = find_local_components(edges.to_numpy())
        yield pd.DataFrame({"high": nodes, "low": roots})[nodes != roots]


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.distinct().mapInPandas(_compress_paths, edges.schema), "edges"
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize_lookup_table(
        edges.groupBy("high").agg(F.min("low").alias("least")), "least"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges.join(
        _find_min_neighbours(edges).toDF("low", "least"), "low", "left"
    )
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        edges.join(_find_min_neighbours(edges), "high")
        .select(source_node, "least")
        .toDF("high", "low")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. each node's edges share one `low` endpoint."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    conflict_flags = endpoints.groupBy("node").agg(
        (F.min("low") != F.max("low")).alias("is_torn")
    )
    return conflict_flags.where("is_torn").isEmpty()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Link each node to the minimum node of its component, given (`high`, `low`) edges.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and a long chain converges in a
    logarithmic number of iterations.
    """
    edges = _materialize_edges(edges)
    while not _has_converged(edges):
        edges = _materialize_edges(_small_star(_large_star(edges)))
    return edges.distinct()


def find_team_components(events: DataFrame) -> DataFrame:
    """Return each team with its component's minimum team name, team count and user count.

    To avoid pairwise edges, a player's teams are linked only to their home team (first by name).
    """
    valid_events = events.where((col("user_name") != "") & (col("team") != ""))
    memberships = materialize(
        valid_events.select("user_name", "team").distinct(), "memberships"
    )
    home_teams = materialize_lookup_table(
        memberships.groupBy("user_name").agg(F.min("team").alias("home")), "homes"
    )
    edges = (
        memberships.join(home_teams, "user_name")
        .where("team != home")
        .select("team", "home")
    )
    roots = find_connected_components(edges.toDF("high", "low")).toDF("team", "root")
    # Count each player only in their home team to avoid double counting in the component total.
    teams = (
        memberships.join(home_teams, "user_name")
        .groupBy("team")
        .agg(count_if(col("team") == col("home")).alias("users"))
        .join(roots, "team", "left")
        .select("team", coalesce("root", "team").alias("group_name"), "users")
        .transform(materialize, "teams")
    )
    components = teams.groupBy("group_name").agg(
        count("*").alias("group_teams"), F.sum("users").alias("group_users")
    )
    return teams.join(
        materialize_lookup_table(components, "groups"), "group_name"
    ).select("team", *components.columns)
