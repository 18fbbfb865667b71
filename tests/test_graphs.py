"""Test connected components, co-occurrence and random walks against brute-force references."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from cartflow.operators.components import connected_components
from cartflow.operators.fixed_point import solve_fixed_point
from cartflow.operators.groups import create_small_dataframe
from cartflow.plans import paths
from cartflow.plans.products import product_pairs
from cartflow.rules import EVENT_TYPES
from tests.compare import assert_rows, to_records, get_stage_task_counts, run_statement
from tests.shop import click, clicks, events


def test_connected_components_of_chain_star_and_cycle(cramped_spark):
    chain = Random(1).sample(range(100), 100)
    edges = [*pairwise(chain), *[(500, leaf) for leaf in range(400, 460)]]
    edges += [(901, 902), (902, 903), (903, 901), (903, 901), (999, 999)]
    expected = [(node, 0) for node in range(1, 100)] + [(902, 901), (903, 901)]
    expected += [(node, 400) for node in (*range(401, 460), 500)]
    assert_rows(
        connected_components(
            create_small_dataframe(cramped_spark, edges, "a int, b int")
        ),
        expected,
    )


def test_product_pairs_are_exact_for_all_basket_sizes(spark):
    rng = Random(2)
    products = [str(i) for i in range(900)]
    baskets = [set(rng.sample(products, size)) for size in (700, 300, 270, 30)]
    baskets += [set(rng.sample(products[:15], rng.randint(1, 4))) for _ in range(60)]
    rows = [
        click("cart", session=str(i), product=product)
        for i, basket in enumerate(baskets)
        for product in basket
    ]
    rows += [click("purchase", session=str(i)) for i in range(0, len(baskets), 2)]
    basket_ids_by_pair = defaultdict(list)
    for i, basket in enumerate(baskets):
        for pair in combinations(sorted(basket), 2):
            basket_ids_by_pair[pair].append(i)
    counts = Counter(product for basket in baskets for product in basket)
    expected = [
        (
            a,
            b,
            len(ids),
            sum(n % 2 for n in ids),
            len(ids) * len(baskets) / (counts[a] * counts[b]),
        )
        for (a, b), ids in basket_ids_by_pair.items()
        if len(ids) >= 2
    ]
    assert_rows(product_pairs(clicks(spark, rows)), expected)


def solve_linear_system(terms: list[tuple]) -> dict:
    """Solve x = b + Ax by Gaussian elimination."""
    nodes = sorted({node for term in terms for node in term[:2]} - {None})
    node_index = {node: position for position, node in enumerate(nodes)}
    matrix = np.eye(len(nodes))
    constants = np.zeros(len(nodes))
    for node, source, weight in terms:
        if source is None:
            constants[node_index[node]] += weight
        else:
            matrix[node_index[node], node_index[source]] -= weight
    return dict(zip(nodes, np.linalg.solve(matrix, constants).tolist()))


EDGE_CASE_SYSTEMS = {
    "a long chain": [(0, None, 1.0), *[(n + 1, n, 1.0) for n in range(1500)]],
    "a walk back and forth": [
        (0, None, 0.5),
        *[(*edge, 0.5) for n in range(600) for edge in ((n, n + 1), (n + 1, n))],
    ],
    "a cycle that is rarely left": [
        (0, None, 1e-5),
        (0, 1, 1 - 2e-5),
        (1, 2, 1.0),
        (2, 0, 1.0),
    ],
    "a crowd that is rarely left": [
        (0, None, 1 / 400),
        *[(i, j, 1 / 200) for i in range(200) for j in range(200) if i or j],
    ],
}


@pytest.mark.parametrize("name", EDGE_CASE_SYSTEMS)
def test_fixed_point_solves_slowly_converging_systems(spark, name):
    int_terms = create_small_dataframe(
        spark, EDGE_CASE_SYSTEMS[name], "node int, source int, weight double"
    )
    terms = int_terms.selectExpr(
        "string(node) AS node", "string(source) AS source", "weight"
    )
    node_positions = int_terms.selectExpr(
        "string(node) AS node", "node AS place"
    ).distinct()
    expected = [
        (str(node), value)
        for node, value in solve_linear_system(EDGE_CASE_SYSTEMS[name]).items()
    ]
    assert_rows(solve_fixed_point(terms, node_positions), expected, tolerance=1e-8)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_fixed_point_task_count_does_not_grow_with_iterations(spark):
    rows = [
        (str(n), source, 0.25)
        for n in range(50)
        for source in (None, str((n + 1) % 50))
    ]
    terms = create_small_dataframe(
        spark, rows, "node string, source string, weight double"
    ).coalesce(1)
    expected = [(str(n), 1 / 3) for n in range(50)]
    task_counts = get_stage_task_counts(
        spark, lambda: assert_rows(solve_fixed_point(terms), expected)
    )
    assert max(task_counts) <= 2


def test_purchase_probability_is_one_for_long_session_ending_in_purchase(spark):
    event_type_expr = "if(id = 12000, 'purchase', 'view') AS event_type"
    product_expr = "string(id div 12 + pmod(xxhash64(id), 8)) AS product_id"
    session_df = spark.range(12_001).selectExpr(
        "'long' AS user_session",
        "timestamp_seconds(id) AS event_ts",
        event_type_expr,
        product_expr,
    )
    summary_df = paths.compute_purchase_probabilities(session_df).selectExpr(
        "sum(moves)", "min(purchase_probability)"
    )
    assert_rows(summary_df, [(12_000, 1.0)])


def load_session_paths(data_dir: str) -> list[list[tuple[str, str]]]:
    """Return each session's deduplicated events as ordered (product, event type) pairs."""
    sessions = defaultdict(set)
    for event in to_records(run_statement(data_dir, "history_events")):
        if (
            event["user_session"]
            and event["product_id"]
            and event["event_type"] in EVENT_TYPES
        ):
            type_index = EVENT_TYPES.index(event["event_type"])
            sessions[event["user_session"]].add(
                (event["event_ts"], type_index, event["product_id"])
            )
    return [
        [
            (product, EVENT_TYPES[type_index])
            for _, type_index, product in sorted(session_events)
        ]
        for session_events in sessions.values()
    ]


def compute_expected_pagerank(data_dir: str) -> list[tuple]:
    walks = [
        [p for p, event_type in path if event_type == "view"]
        for path in load_session_paths(data_dir)
    ]
    edges = [(src, dst) for walk in walks for src, dst in pairwise(walk) if src != dst]
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    products = {product for walk in walks for product in walk}
    ranks = dict.fromkeys(products, 1 / len(products))
    for _ in range(200):
        contributions = Counter()
        for src, dst in edges:
            contributions[dst] += 0.85 * ranks[src] / out_degree[src]
        teleport = (1 - contributions.total()) / len(products)
        ranks = {product: contributions[product] + teleport for product in products}
    return [(product, in_degree[product], rank) for product, rank in ranks.items()]


def compute_expected_absorption_probabilities(data_dir: str) -> list[tuple]:
    transitions = []
    for path in load_session_paths(data_dir):
        event_types = [event_type for _, event_type in path]
        has_purchase = "purchase" in event_types
        walk = (
            [*path[: event_types.index("purchase")], None]
            if has_purchase
            else [*path, "failure"]
        )
        transitions += pairwise(walk)
    out_degree = Counter(state for state, _ in transitions)
    probabilities = solve_linear_system(
        [
            (state, dst, 1 / out_degree[state])
            for state, dst in transitions
            if dst != "failure"
        ]
    )
    return [
        (*state, count, probabilities.get(state, 0.0))
        for state, count in out_degree.items()
    ]


def test_browse_ranks_match_reference_pagerank(cramped_spark, odd_dir):
    assert_rows(
        paths.product_browse_rank(cramped_spark, odd_dir),
        compute_expected_pagerank(odd_dir),
    )


def test_purchase_probabilities_match_absorbing_markov_chain(cramped_spark, odd_dir):
    actual = paths.purchase_path_probability(cramped_spark, odd_dir)
    assert_rows(
        actual, compute_expected_absorption_probabilities(odd_dir), tolerance=1e-8
    )


def test_browse_ranks_include_isolated_products(spark):
    rows = [click("view", "00:01", product="a"), click("view", "00:02", product="b")]
    ranks = paths.browse_ranks(
        events(spark, [*rows, click("view", session="s2", product="c")])
    )
    assert_rows(ranks, [("a", 0, 1 / 3.85), ("b", 1, 1.85 / 3.85), ("c", 0, 1 / 3.85)])


def test_purchase_probabilities_are_zero_without_purchases(spark):
    probabilities = paths.compute_purchase_probabilities(
        events(spark, [click("view"), click("cart")])
    )
    assert_rows(probabilities, [("1", "view", 1, 0.0), ("1", "cart", 1, 0.0)])
