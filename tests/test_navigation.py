"""Compare the iterative graph jobs with direct solutions of their linear systems."""

from collections import Counter

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    run_reference_sql,
    create_df,
    collect_records,
    collect_tuples,
)
from tillstream.operators import graph
from tillstream.operators.graph import accumulate_flow, breadth_first_search
from tillstream.plans.navigation.links import compute_click_depths, page_rank
from tillstream.plans.navigation.paths import (
    compute_checkout_probability,
    checkout_reach_probability,
    count_page_transitions,
)
from tillstream.sources.dataset import read_table

TRANSITION_COLUMNS = {
    "page": "string",
    "next_page": "string",
    "buys": "boolean",
    "count": "bigint",
}
EDGE_COLUMNS = {"source": "string", "target": "string", "weight": "double"}


def solve_linear_system(edges, seeds):
    """Solve ``total = seed + sum(weight * total[source])`` over (source, target, weight) edges."""
    node_index = {node: i for i, node in enumerate(seeds)}
    matrix = np.eye(len(node_index))
    for source, target, weight in edges:
        matrix[node_index[target], node_index[source]] -= weight
    return dict(zip(seeds, np.linalg.solve(matrix, list(seeds.values()))))


def reference_probabilities(transitions):
    outgoing = Counter()
    for page, _, _, count in transitions:
        outgoing[page] += count
    seeds = dict.fromkeys(outgoing, 0.0)
    seeds |= {
        page: count / outgoing[page]
        for page, _, is_checkout, count in transitions
        if is_checkout
    }
    edges = [
        (next_page, page, n / outgoing[page])
        for page, next_page, _, n in transitions
        if next_page is not None
    ]
    return outgoing, solve_linear_system(edges, seeds)


def assert_probabilities(result_df, transitions):
    outgoing, probabilities = reference_probabilities(transitions)
    rows = collect_records(result_df)
    assert {row["page"]: row["moves"] for row in rows} == outgoing
    assert {row["page"]: row["probability"] for row in rows} == pytest.approx(
        probabilities, rel=1e-3
    )
    assert all(
        row["probability"] == 0
        for row in rows
        if abs(probabilities[row["page"]]) < 1e-14
    )


def create_df_from_tuples(spark, columns, rows):
    return create_df(spark, columns, [dict(zip(columns, row)) for row in rows])


def test_page_rank_matches_stationary_distribution(spark, any_data):
    links = collect_tuples(run_reference_sql(any_data, "page_links"))
    pages = sorted({page for link in links for page in link[:2]})
    counts = np.zeros((len(pages), len(pages)))
    for source, target, count in links:
        counts[pages.index(source), pages.index(target)] = count
    link_weights = np.where(counts.any(axis=1, keepdims=True), counts, 1)
    transition_matrix = 0.85 * link_weights / link_weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(pages)

    rows = sorted(
        collect_records(page_rank(spark, any_data)), key=lambda row: row["page"]
    )

    assert [row["page"] for row in rows] == pages
    assert [row["links_in"] for row in rows] == list(counts.sum(axis=0))
    scores = [row["score"] for row in rows]
    assert scores == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 512)[0], rel=1e-3
    )
    assert sum(scores) == pytest.approx(1)


def test_checkout_probability_matches_markov_chain_solution(spark, any_data):
    transitions = run_reference_sql(any_data, "path_moves")

    assert_same_rows(
        count_page_transitions(read_table(spark, any_data, "raw_events")), transitions
    )
    assert_probabilities(
        checkout_reach_probability(spark, any_data), collect_tuples(transitions)
    )


def test_checkout_probability_with_crawler_cycle_long_chain_and_dead_end(spark):
    cycle = [
        ("a", "b", False, 100_000),
        ("b", "a", False, 99_997),
        ("b", None, True, 1),
    ]
    exits = [
        ("b", None, False, 2),
        ("dead", "dead", False, 9),
        ("dead", None, False, 1),
    ]
    chain = [(f"c{n}", f"c{n - 1}" if n else "a", False, 1) for n in range(9)]
    transitions = cycle + exits + chain + [(page, None, False, 3) for page, *_ in chain]

    assert_probabilities(
        compute_checkout_probability(
            create_df_from_tuples(spark, TRANSITION_COLUMNS, transitions)
        ),
        transitions,
    )


def test_checkout_probability_with_connected_high_weight_cycles(spark):
    transitions = []
    cycles = [("a", 3, 100_000, None), ("b", 7, 100_000, "a1"), ("c", 3, 3000, "b4")]
    for name, num_pages, count, exit_page in cycles:
        transitions += [
            (f"{name}{n}", f"{name}{(n + 1) % num_pages}", False, count)
            for n in range(num_pages)
        ]
        transitions += [
            (f"{name}0", exit_page, exit_page is None, 1),
            (f"{name}2", None, False, 2),
        ]

    assert_probabilities(
        compute_checkout_probability(
            create_df_from_tuples(spark, TRANSITION_COLUMNS, transitions)
        ),
        transitions,
    )


def test_checkout_probability_with_crawler_chain_and_twenty_cycles(spark, monkeypatch):
    monkeypatch.setattr(graph, "SWEEPS_BEFORE_SHORT_CUTS", 1)
    transitions = [("/", None, True, 5), ("/", None, False, 50)]
    transitions += [(f"p{n}", f"p{n - 1}" if n else "/", False, 1) for n in range(500)]
    for cycle_id in range(20):
        pages = [f"{cycle_id}/{n}" for n in range(3 + cycle_id % 9)]
        transitions += [
            (*edge, False, 1000 * (cycle_id + 1))
            for edge in zip(pages, pages[1:] + pages)
        ]
        transitions += [
            (pages[0], None, True, 1),
            (pages[1], "/", False, 1),
            ("/", pages[0], False, 2),
        ]

    assert_probabilities(
        compute_checkout_probability(
            create_df_from_tuples(spark, TRANSITION_COLUMNS, transitions)
        ),
        transitions,
    )


def test_bfs_follows_hub_edges_in_all_salt_buckets(spark):
    links = [("hub", f"leaf{i}") for i in range(9)] + [
        ("leaf3", "hub"),
        ("leaf5", "far"),
    ]

    result_df = breadth_first_search(
        create_df_from_tuples(spark, EDGE_COLUMNS, links), "hub", edges_per_lane=2
    )

    leaves = [(leaf, 1, "hub") for _, leaf in links[:9]]
    assert collect_tuples(result_df) == [("far", 2, "leaf5"), ("hub", 0, None), *leaves]


def test_flow_through_salted_hub_matches_direct_solution(spark):
    leaves = [f"leaf{i}" for i in range(20)]
    edges = [("hub", leaf, 0.04) for leaf in leaves] + [
        (leaf, "hub", 0.5) for leaf in leaves[:9]
    ]
    seeds = dict.fromkeys(["hub", *leaves], 1.0)

    totals_df = accumulate_flow(
        create_df_from_tuples(spark, EDGE_COLUMNS, edges),
        create_df_from_tuples(
            spark, {"node": "string", "seed": "double"}, seeds.items()
        ),
        tolerance=1e-6,
        horizon=10,
        edges_per_lane=3,
    )

    assert dict(collect_tuples(totals_df)) == pytest.approx(
        solve_linear_system(edges, seeds), rel=1e-6
    )


def test_click_depth_is_unbounded_and_respects_link_direction(spark):
    chain = ["/", *(f"/{i}" for i in range(1, 12))]
    links = [*zip(chain, chain[1:]), ("/11", "/"), ("/island", "/1")]

    actual = collect_tuples(
        compute_click_depths(create_df_from_tuples(spark, EDGE_COLUMNS, links))
    )

    expected = {*zip(chain, range(12), [None, *chain]), ("/island", None, None)}
    assert set(actual) == expected and len(actual) == len(expected)
