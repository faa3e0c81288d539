"""Compare the iterative algorithms with single-machine reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lanemart import tables
from lanemart.operators.graph import connected_components, page_rank
from lanemart.operators.networks import estimate_masked_flows
from lanemart.queries import commerce
from lanemart.session import default_settings
from tests.support.compare import query_duckdb, collect_query_results
from tests.support.rows import make_df


def approx_relative(expected: dict):
    return pytest.approx(expected, rel=1e-3)


def reference_page_rank(nodes: set, edges: dict[tuple, int]) -> dict:
    index = {node: i for i, node in enumerate(nodes)}
    if not index:
        return {}
    weights = np.zeros((len(index), len(index)))
    for (source, target), weight in edges.items():
        weights[index[target], index[source]] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    system = np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(system, np.full(len(index), 0.15 / len(index)))
    return dict(zip(index, scores, strict=True))


def reference_flow_estimates(orders: dict[tuple, int]) -> dict:
    observed = {
        pair: count for pair, count in orders.items() if None not in pair and count > 0
    }
    estimates, max_change = dict(observed), 1.0
    while max_change > 1e-12:
        origin_totals = Counter()
        destination_totals = Counter()
        for (origin, destination), estimate in estimates.items():
            origin_totals[origin] += estimate
            destination_totals[destination] += estimate
        max_change = 0.0
        for (origin, destination), estimate in estimates.items():
            outbound = orders.get((origin, None), 0) / origin_totals[origin]
            inbound = (
                orders.get((None, destination), 0) / destination_totals[destination]
            )
            updated = observed[origin, destination] + estimate * (outbound + inbound)
            estimates[origin, destination], max_change = updated, max(
                max_change, abs(updated / estimate - 1)
            )
    return estimates


def reference_connected_components(
    nodes: list[str], node_tokens: set[tuple]
) -> set[tuple]:
    components = {node: {node} for node in nodes}
    nodes_by_token = defaultdict(list)
    for node, token in node_tokens:
        nodes_by_token[token].append(node)
    for members in nodes_by_token.values():
        merged = set().union(*(components[node] for node in members))
        components |= dict.fromkeys(merged, merged)
    return {
        (node, min(component), len(component)) for node, component in components.items()
    }


def test_supply_rank_matches_reference_page_rank(spark, data_dirs):
    lanes_sql = """
        SELECT delivery_state_code, delivery_district, seller_state_code, seller_district,
            sum(total_orders_delivered)
        FROM district_daily
        WHERE COLUMNS('_(district|state_code)$') IS NOT NULL AND total_orders_delivered > 0
        GROUP BY ALL"""
    for data_dir, rows in collect_query_results(
        spark, commerce.district_supply_rank, data_dirs
    ):
        lanes = {
            (row[:2], row[2:4]): row[4]
            for row in query_duckdb(data_dir, lanes_sql, "district_daily")
        }
        edges = {lane: orders for lane, orders in lanes.items() if lane[0] != lane[1]}
        scores = reference_page_rank({node for lane in lanes for node in lane}, edges)
        assert {row[:2]: row.score for row in rows} == approx_relative(scores)
        assert sum(row.score for row in rows) == pytest.approx(bool(rows) * 1.0)
        for row in rows:
            order_counts = [
                orders for (_, seller), orders in edges.items() if seller == row[:2]
            ]
            assert (row.supplied_orders, row.buyer_districts) == (
                sum(order_counts),
                len(order_counts),
            )


@pytest.mark.parametrize(
    "links",
    [
        {},
        {("a", "b"): 1},
        {
            ("a", "b"): 1,
            ("b", "a"): 1,
            ("c", "a"): 9,
            ("c", "d"): 1,
            ("d", "e"): 1,
            ("e", "d"): 1,
        },
    ],
    ids=["no links", "mostly dead ends", "two closed loops"],
)
def test_page_rank_converges_on_degenerate_graphs(spark, links):
    nodes = make_df(spark, "node string", [(node,) for node in "abcdefg"])
    edges = [(*endpoints, weight) for endpoints, weight in links.items()]
    scores = page_rank(
        nodes, make_df(spark, "source string, target string, weight long", edges)
    )
    assert dict(scores.collect()) == approx_relative(
        reference_page_rank(set("abcdefg"), links)
    )


def test_flow_estimates_match_reference_fixed_point(spark, data_dirs):
    flows_sql = """
        SELECT seller_state_code, delivery_state_code, sum(total_orders_delivered)
        FROM district_daily GROUP BY ALL"""
    for data_dir, rows in collect_query_results(
        spark, commerce.masked_flow_estimate, data_dirs
    ):
        orders = {
            row[:2]: row[2]
            for row in query_duckdb(data_dir, flows_sql, "district_daily")
        }
        assert {row[:2]: row.estimated_orders for row in rows} == approx_relative(
            reference_flow_estimates(orders)
        )
        assert all(
            orders[row[:2]] == row.observed_orders <= row.estimated_orders
            for row in rows
        )


def test_flow_estimates_converge_when_most_orders_are_masked(spark):
    orders = {("A", "A"): 3, ("A", "B"): 1, ("B", "A"): 1, ("B", "B"): 2}
    orders |= {("A", None): 30, (None, "B"): 20, ("C", None): 5, (None, None): 9}
    columns = ("seller_state_code", "delivery_state_code", "total_orders_delivered")
    rows = (
        dict(zip(columns, (*pair, count), strict=True))
        for pair, count in orders.items()
    )
    actual = estimate_masked_flows(
        make_df(spark, tables.DISTRICT_DAILY.schema, rows)
    ).collect()
    assert {row[:2]: row.estimated_orders for row in actual} == approx_relative(
        reference_flow_estimates(orders)
    )
    assert sum(row.estimated_orders for row in actual) == pytest.approx(57)


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_connected_components_handles_long_chains_stars_and_cliques(
    spark, broadcast_limit
):
    rng = random.Random(5)
    nodes = [f"n{i:04}" for i in range(1500)]
    node_tokens = {
        (nodes[i + offset], f"chain{i}") for i in range(300) for offset in (0, 1)
    }
    node_tokens |= {(node, "crowd") for node in nodes[400:900]}
    node_tokens |= {
        (endpoint, f"spoke{node}")
        for node in nodes[900:1100]
        for endpoint in (node, nodes[1100])
    }
    node_tokens |= {
        (rng.choice(nodes[1200:]), f"any{rng.randrange(200)}") for _ in range(300)
    }
    with default_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        components = connected_components(
            make_df(spark, "node string", zip(nodes)),
            make_df(spark, "node string, token string", node_tokens),
        ).collect()
    assert len(components) == len(nodes)
    assert set(components) == reference_connected_components(nodes, node_tokens)
