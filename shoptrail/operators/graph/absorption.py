"""Absorption probabilities of a Markov chain, computed by repeatedly squaring the transition matrix.

Advancing one transition at a time takes as many iterations as the longest walk, which a bot's loop can
push into the millions. Squaring doubles the walk length in each iteration, so any cycle traversed a
million times costs twenty extra iterations. There is no subtraction, so zero probabilities stay
exactly 0 and very small ones keep their precision.

The matrix is a table of square tiles with the empty ones omitted, and each iteration is a join and a
sum over them. For a strongly connected graph, the cost per iteration is cubic in the node count. This
suits graphs that do not grow with traffic, such as a site's page graph.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import with_global_row_number
from shoptrail.sources.scratch import materialize, materialize_with_metrics, release

# The two absorbing states are nodes with self-loops. The graph's own nodes are indexed after them.
_SUCCESS, _FAILURE, _ENDS = 0, 1, 2
# Split the matrix into this many tiles per side, or more if a tile would exceed the maximum size (2 MB).
_MIN_TILES_PER_SIDE = 4
_MAX_TILE_SIZE = 512
# `open` is the largest unabsorbed mass in any row; `reached` and `least` are the count and minimum of positive `chances`.
_TILE_SCHEMA = "row bigint, col bigint, cells binary, chances array<double>, open double, reached bigint, least double"


def success_chances(transitions: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Return each `node` with its outgoing `weight` and success probability `chance`, within a relative `tolerance`.

    `transitions` has `source`, `target` and `weight`. A null target ends the walk, with `success` as the outcome.
    Every walk must be able to terminate. The probability is exactly 0 where success is unreachable.
    """
    transitions = materialize(transitions)
    out_weights = transitions.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("weight")
    )
    nodes, graph_metrics = materialize_with_metrics(
        with_global_row_number(out_weights, ["node"], "place").withColumn(
            "place", F.col("place") + (_ENDS - 1)
        ),
        nodes=F.count("*"),
    )
    tile_size = min(
        max(math.ceil((graph_metrics["nodes"] + _ENDS) / _MIN_TILES_PER_SIDE), _ENDS),
        _MAX_TILE_SIZE,
    )
    build_tile, multiply_tiles = _make_tile_builders(tile_size)
    tiles = materialize(
        _compute_transition_probabilities(transitions, nodes, tile_size)
        .groupBy("row", "col")
        .applyInPandas(build_tile, _TILE_SCHEMA)
    )
    previous_reached = None

    # Probabilities converge monotonically from below, and a row's unabsorbed mass bounds its error.
    tiles_per_row = math.ceil((graph_metrics["nodes"] + _ENDS) / tile_size)
    while True:
        left = tiles.selectExpr("row", "col as via", "cells as left")
        right = tiles.selectExpr("row as via", "col", "cells as right").hint("merge")
        squared, metrics = materialize_with_metrics(
            left.join(right, "via")
            .groupBy("row", "col")
            .applyInPandas(multiply_tiles, _TILE_SCHEMA),
            open=F.max("open"),
            reached=F.sum("reached"),
            least=F.min("least"),
        )
        release(tiles)
        if (
            metrics["reached"] == previous_reached
            and metrics["open"] * tiles_per_row <= tolerance * metrics["least"]
        ):
            break
        tiles = squared
        previous_reached = metrics["reached"]

    tile_rows = squared.selectExpr("row", "posexplode(chances) as (line, chance)")
    probabilities = tile_rows.selectExpr(
        f"row * {tile_size} + line as place", "least(chance, 1D) as chance"
    )
    return (
        nodes.join(probabilities, "place", "left")
        .fillna(0.0, "chance")
        .select("node", "weight", "chance")
    )


def _compute_transition_probabilities(
    transitions: DataFrame, nodes: DataFrame, tile_size: int
) -> DataFrame:
    """Return each transition's probability as `share`, with its tile's `row` and `col` and its `cell` index."""
    entries = lookup_join(
        transitions,
        nodes.selectExpr("node as source", "weight as total", "place as start"),
        "source",
    )
    entries = lookup_join(
        entries, nodes.selectExpr("node as target", "place as goal"), "target", "left"
    )
    target_index = f"coalesce(goal, if(success, {_SUCCESS}, {_FAILURE})) as goal"
    absorbing_states = transitions.sparkSession.range(
        _ENDS, numPartitions=1
    ).selectExpr("id", "id", "1D")
    tile_coordinates = [
        f"start div {tile_size} as row",
        f"goal div {tile_size} as col",
        f"start % {tile_size} * {tile_size} + goal % {tile_size} as cell",
    ]
    return (
        entries.selectExpr("start", target_index, "weight / total as share")
        .union(absorbing_states)
        .selectExpr(*tile_coordinates, "share")
    )


def _make_tile_builders(tile_size: int) -> tuple[Callable, Callable]:
    """Return functions that build a tile from transition probabilities and from tile products.

    They are nested so that they are pickled by value and executors do not need this package installed.
    """

    def deserialize_tile(cells: bytes) -> np.ndarray:
        return np.frombuffer(cells).reshape(tile_size, tile_size)

    def to_tile_frame(key: tuple, cells: np.ndarray) -> pd.DataFrame:
        success_probs, transient_probs = (
            (cells[:, _SUCCESS], cells[:, _ENDS:])
            if key[1] == 0
            else (np.empty(0), cells)
        )
        positive_probs = success_probs[success_probs > 0]
        max_unabsorbed = transient_probs.sum(axis=1).max()
        tile = (
            *key,
            cells.tobytes(),
            success_probs.tolist(),
            max_unabsorbed,
            len(positive_probs),
            positive_probs.min(initial=1),
        )
        return pd.DataFrame([tile] if cells.any() else [])

    def build_tile(key: tuple, entries: pd.DataFrame) -> pd.DataFrame:
        return to_tile_frame(
            key,
            np.bincount(
                entries["cell"], entries["share"], tile_size * tile_size
            ).reshape(tile_size, tile_size),
        )

    def multiply_tiles(key: tuple, factors: pd.DataFrame) -> pd.DataFrame:
        pairs = factors.sort_values("via")[["left", "right"]].itertuples(index=False)
        return to_tile_frame(
            key,
            sum(
                deserialize_tile(left) @ deserialize_tile(right)
                for left, right in pairs
            ),
        )

    return build_tile, multiply_tiles
