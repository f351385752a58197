"""Tests for connected components of nodes linked through shared hubs."""

import random

from shopsignals.llm.components import with_min_connected_hub
from tests.builders import make_df
from tests.checking import assert_rows_equal


def test_long_chains_converge_to_min_hub_in_any_order(spark):
    shuffled = random.Random(9).sample(range(-2000, 0), 2000)
    zigzag = [hub for step in range(1000) for hub in (step, 1999 - step)]
    chains = [shuffled, zigzag, list(range(3999, 1999, -1)), [5000]]
    rows = [
        (min(chain), chain[start : start + 2])
        for chain in chains
        for start in range(len(chain))
    ]
    result_df = with_min_connected_hub(
        make_df(spark, "least bigint, hubs array<bigint>", rows), "found"
    )
    assert_rows_equal(result_df, [(min_hub, min_hub) for min_hub, _ in rows])
