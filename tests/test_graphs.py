"""Compare the iterative jobs with plain Python reference implementations."""

from collections import defaultdict

import pytest
from shopsignals.plans.predictions import position_bias_model
from shopsignals.plans.traffic import visitor_components
from tests.builders import EdgeCaseShop, make_log_rows, detail, search, write_shop
from tests.checking import assert_rows_equal, sql_rows


@pytest.fixture(scope="module")
def browsed_shop(tmp_path_factory):
    """Edge-case log lines, plus two dangling nodes, a chain, and a pair with oscillating labels."""
    paths = [
        ["1", "end"],
        ["2", "stop"],
        list("abcdefghijklmn"),
        ["x", "y"],
        ["y", "x"],
    ]
    lines = [row[3] for row in EdgeCaseShop(seed=2).tables(lines=120)["detail_log"]]
    lines += [detail(0, f"walker{i}", path) for i, path in enumerate(paths)]
    return write_shop(
        tmp_path_factory.mktemp("browsed"), detail_log=make_log_rows(lines)
    )


def test_connected_components_handle_long_chains_and_shared_ips(spark, tmp_path):
    chain = [(f"c{i}", f"ip{i + step}") for i in range(150) for step in (0, 1)]
    star = [(f"g{i}", "gateway") for i in range(40)]
    edge_cases = [
        ("ip3", "home"),
        ("ip3", "office"),
        ("", "cafe"),
        (None, "ip5"),
        ("nowhere", ""),
    ]
    lines = [
        search(None, user, ip=address)
        for user, address in chain + star + edge_cases + star
    ]
    expected = [(f"c{i}", "c0", 150, 151) for i in range(150)]
    expected += [(user, "g0", 40, 1) for user, _ in star] + [
        ("ip3", "ip3", 1, 2),
        ("", "", 1, 1),
    ]
    shop = write_shop(
        tmp_path,
        search_log=make_log_rows(lines[::2]),
        cart_log=make_log_rows(lines[1::2]),
    )
    assert_rows_equal(visitor_components(spark, shop), expected)


def test_position_bias(spark, awkward_shop):
    query = "SELECT position::VARCHAR, product_id, clicked FROM clicked_impressions"
    impressions = sql_rows(awkward_shop, query)
    probs = defaultdict(lambda: 0.5)
    for _ in range(10):
        posteriors = defaultdict(list)
        for position, product, clicked in impressions:
            e = probs["position", position]
            a = probs["product", product]
            posteriors["position", position].append(
                1 if clicked else e * (1 - a) / (1 - e * a)
            )
            posteriors["product", product].append(
                1 if clicked else a * (1 - e) / (1 - e * a)
            )
        probs = {key: sum(values) / len(values) for key, values in posteriors.items()}
    expected = [(*key, len(posteriors[key]), prob) for key, prob in probs.items()]
    assert_rows_equal(position_bias_model(spark, awkward_shop), expected)


def test_position_bias_when_all_impressions_are_clicked(spark, tmp_path):
    shop = write_shop(
        tmp_path,
        search_log=make_log_rows([search(0, "7", [None, "1"])]),
        detail_log=make_log_rows([detail(1, "7", ["1"])]),
    )
    estimates = position_bias_model(spark, shop, iterations=3)
    assert_rows_equal(estimates, [("position", "2", 1, 1.0), ("product", "1", 1, 1.0)])
