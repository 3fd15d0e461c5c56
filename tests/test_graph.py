"""Tests for graph jobs, compared against in-memory Python reference implementations."""

import math
import random
import statistics
from collections import defaultdict

import pytest

from shelfwise.operators import components
from shelfwise.operators.graph import (
    ProductGraph,
    connected_components,
    pagerank,
    propagated_prices,
)
from shelfwise.plans.related import (
    also_viewed_components,
    also_viewed_pagerank,
    propagate_prices,
)
from shelfwise.sources.inputs import PRODUCTS
from shelfwise.sources.workspace import ScratchTable
from tests.made_up import write_tables
from tests.support import assert_same_rows, read_table_rows


def reference_graph(data_dir):
    rows = [
        row for row in read_table_rows(data_dir, "products") if row["asin"] is not None
    ]
    adjacency = {row["asin"]: set() for row in rows}
    prices = defaultdict(list)
    for row in rows:
        also_viewed = dict(row["related"] or []).get("also_viewed") or []
        adjacency[row["asin"]] |= {
            asin for asin in also_viewed if asin in adjacency and asin != row["asin"]
        }
        if row["price"] is not None and math.isfinite(row["price"]):
            prices[row["asin"]].append(row["price"])
    return adjacency, prices


def plain_components(data_dir):
    adjacency, _ = reference_graph(data_dir)
    component_by_asin = {asin: {asin} for asin in adjacency}
    for source, targets in adjacency.items():
        for target in targets:
            if component_by_asin[source] is not component_by_asin[target]:
                smaller, larger = sorted(
                    (component_by_asin[source], component_by_asin[target]), key=len
                )
                larger |= smaller
                component_by_asin.update(dict.fromkeys(smaller, larger))
    return [
        (asin, min(component), len(component))
        for asin, component in component_by_asin.items()
    ]


def plain_pagerank(data_dir, iterations=20):
    adjacency, _ = reference_graph(data_dir)
    scores = {asin: 1 / len(adjacency) for asin in adjacency}
    for _ in range(iterations):
        dangling_mass = sum(scores[asin] for asin in adjacency if not adjacency[asin])
        contribs = defaultdict(float)
        for source, targets in adjacency.items():
            for target in targets:
                contribs[target] += scores[source] / len(targets)
        scores = {
            a: 0.15 / len(adjacency)
            + 0.85 * (contribs[a] + dangling_mass / len(adjacency))
            for a in adjacency
        }
    return [(asin, len(adjacency[asin]), scores[asin]) for asin in adjacency]


def plain_prices(data_dir):
    adjacency, prices = reference_graph(data_dir)
    filled, frontier, step = {}, prices, 0
    while frontier:
        filled |= {
            asin: (statistics.fmean(candidates), step)
            for asin, candidates in frontier.items()
        }
        frontier = {
            a: [filled[t][0] for t in adjacency[a] if t in filled]
            for a in adjacency
            if a not in filled
        }
        frontier, step = {
            asin: candidates for asin, candidates in frontier.items() if candidates
        }, step + 1
    return [(asin, *filled.get(asin, (None, None))) for asin in adjacency]


def make_product_chain(length, prefix):
    """Build a chain of products with shuffled IDs, each linking to the next two. Only the last has a price."""
    ids = [f"{prefix}{n}" for n in random.Random(3).sample(range(length), length)]
    rows = [
        {"asin": asin, "related": [("also_viewed", ids[n + 1 : n + 3])]}
        for n, asin in enumerate(ids)
    ]
    return [*rows[:-1], rows[-1] | {"price": float(length)}]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "plain"),
    [
        (also_viewed_components, plain_components),
        (also_viewed_pagerank, plain_pagerank),
        (propagate_prices, plain_prices),
    ],
)
def test_jobs_match_python_reference(spark, request, tables, job, plain):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, data_dir).collect(), plain(data_dir))


def test_long_chain_forms_single_connected_component(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, products=make_product_chain(1500, "A") + make_product_chain(40, "B")
    )
    assert_same_rows(
        also_viewed_components(spark, data_dir).collect(), plain_components(data_dir)
    )


def test_chain_of_ascending_ids_converges_in_logarithmic_steps(spark, monkeypatch):
    steps, leaders_fn = [], components._leaders
    monkeypatch.setattr(
        components,
        "_leaders",
        lambda links, step: steps.append(step) or leaders_fn(links, step),
    )
    labels = components.compute_component_labels(
        spark.range(200).selectExpr("id AS source", "id + 1 AS target")
    )
    assert (
        labels.row_count == 201
        and len({row.label for row in labels.rows.collect()}) == 1
        and len(steps) < 15
    )


def test_price_propagation_covers_chain_and_writes_only_newly_priced_nodes(
    spark, tmp_path, monkeypatch
):
    class ScratchTableSpy(ScratchTable):
        def __init__(self, df, *args, **kwargs):
            schemas.append(df.columns)
            super().__init__(df, *args, **kwargs)

    schemas = []
    data_dir = write_tables(
        tmp_path, products=make_product_chain(70, "A") + make_product_chain(40, "B")
    )
    monkeypatch.setattr("shelfwise.operators.graph.ScratchTable", ScratchTableSpy)
    assert_same_rows(
        propagate_prices(spark, data_dir).collect(), plain_prices(data_dir)
    )
    assert schemas.count(["source", "target"]) == 2 and len(schemas) > 35


def test_salting_hub_node_does_not_change_results(spark, tmp_path, without_broadcast):
    spoke_ids = [f"S{n}" for n in range(1500)]
    hub = {"asin": "HUB", "related": [("also_viewed", [*spoke_ids, "A0"])]}
    spokes = [
        {"asin": asin, "related": [("also_viewed", ["HUB"])]} for asin in spoke_ids
    ]
    data_dir = write_tables(
        tmp_path,
        files=3,
        products=[
            hub,
            *spokes,
            *make_product_chain(6, "A"),
            *make_product_chain(5, "B"),
        ],
    )
    graph = ProductGraph.of(PRODUCTS.read(spark, data_dir))
    assert_same_rows(connected_components(graph).collect(), plain_components(data_dir))
    assert_same_rows(
        pagerank(graph, iterations=3).collect(), plain_pagerank(data_dir, iterations=3)
    )
    assert_same_rows(propagated_prices(graph).collect(), plain_prices(data_dir))
