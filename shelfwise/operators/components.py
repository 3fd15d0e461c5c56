"""Connected components of a graph with numeric node IDs.

Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020). Each node is labelled with the lowest-ranked node among itself and its neighbours, and edges are
contracted by label until none remain. Ranking by a reseeded hash shrinks any graph, even a chain, by a constant
factor. Alternate iterations rank by node ID, which contracts a star centred on its smallest node in one step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from shelfwise.operators.joins import lookup_join, within_broadcast_limit
from shelfwise.sources.workspace import ScratchTable

# Used to coalesce partitions, reducing task and file counts as the graph shrinks.
MIN_ROWS_PER_TASK = 20_000


def compute_component_labels(links: DataFrame) -> ScratchTable:
    """Assign a component ``label`` to every ``node`` that is the ``source`` or ``target`` of an edge.

    Edges are treated as undirected. Each component is labelled with the ID of one of its nodes.
    """
    edges = ScratchTable(links.select("source", "target"))
    contractions = []
    while edges.row_count or not contractions:
        labels = _leaders(edges.rows, step=len(contractions))
        contractions.append(ScratchTable(_coalesce_by_row_count(labels, edges)))
        contracted_edges = _contract_edges(edges.rows, contractions[-1])
        edges = ScratchTable(
            _coalesce_by_row_count(contracted_edges, edges), replacing=edges
        )
    edges.discard()

    # Resolve in reverse order so each shuffle moves only that iteration's groups. Broadcast joins share one pass.
    pending: list[ScratchTable] = []
    for contraction in reversed(contractions[1:]):
        pending = (
            [contraction, *pending]
            if within_broadcast_limit(contraction)
            else [_resolve_labels(contraction, pending)]
        )
    return _resolve_labels(contractions[0], pending)


def _resolve_labels(
    contraction: ScratchTable, later_contractions: list[ScratchTable]
) -> ScratchTable:
    """Map a contraction's labels through the later contractions. The result replaces all input tables."""
    if not later_contractions:
        return contraction
    labels_df = contraction.rows
    for step in later_contractions:
        joined = lookup_join(labels_df, step.named("label", "later"), "label")
        labels_df = joined.select("node", coalesce("later", "label").alias("label"))
    resolved = ScratchTable(
        _coalesce_by_row_count(labels_df, contraction), replacing=contraction
    )
    for step in later_contractions:
        step.discard()
    return resolved


def _leaders(links: DataFrame, step: int) -> DataFrame:
    def rank(node_col: str) -> Column:
        return xxhash64(lit(step), node_col) if step % 2 else col(node_col)

    candidate_labels = links.select(
        explode(array("source", "target")).alias("node"),
        when(rank("source") < rank("target"), col("source"))
        .otherwise(col("target"))
        .alias("label"),
        least(rank("source"), rank("target")).alias("rank"),
    )
    return candidate_labels.groupBy("node").agg(min_by("label", "rank").alias("label"))


def _contract_edges(links: DataFrame, labels: ScratchTable) -> DataFrame:
    joined = links
    for endpoint in ("source", "target"):
        joined = lookup_join(
            joined,
            labels.named(endpoint, f"{endpoint}_group"),
            endpoint,
            "inner",
            skewed_like=links,
        )
    group_cols = "source_group", "target_group"
    contracted_edges = joined.select(
        least(*group_cols).alias("source"), greatest(*group_cols).alias("target")
    )
    return contracted_edges.where(col("source") != col("target")).distinct()


def _coalesce_by_row_count(df: DataFrame, table: ScratchTable) -> DataFrame:
    return df.coalesce(1 + table.row_count // MIN_ROWS_PER_TASK)
