"""Test reports against hand-computed results, with a case on each side of every boundary."""

import pytest

from shopsignals.functions.lines import DETAIL_PATH, REMOVE_PATH, UPDATE_PATH
from shopsignals.plans.carts import abandoned_cart_products, cart_current_state
from shopsignals.plans.products import product_funnel
from shopsignals.plans.traffic import endpoint_health
from tests.builders import (
    SECONDS_PER_DAY,
    at,
    cart,
    check,
    make_log_rows,
    detail,
    log_line,
    search,
    write_shop,
)
from tests.checking import assert_rows_equal


@pytest.fixture
def shop(tmp_path):
    """Return a factory that writes each log as a single batch received at second 0."""
    return lambda **logs: write_shop(
        tmp_path, **{name: make_log_rows(logs[name]) for name in logs}
    )


def test_cart_current_state(spark, shop):
    lines = [
        *(
            cart(1, "7", "updated", quantity="2"),
            cart(2, "7", "updated", UPDATE_PATH, "0"),
        ),
        *(cart(1, "7", "removed"), cart(1, "7", "removed", REMOVE_PATH)),
        *(
            cart(1, "7", "back", REMOVE_PATH),
            cart(1, "7", "back", quantity="999999999"),
        ),
        *(
            cart(1, "7", "stays", quantity="1" * 10),
            cart(2, "7", "stays", REMOVE_PATH, level="ERROR"),
        ),
        *(
            cart(3, "7", "ticked", quantity=" 1"),
            check(3, "7", ["ticked", "never added"]),
        ),
        *(check(3, "7", ["ticked before"]), cart(3, "7", "ticked before")),
        *(
            cart(1, "7", "unticked"),
            check(2, "7", ["unticked"]),
            check(3, "7", ["unticked"], "TRUE"),
        ),
        *(
            cart(None, "7", "untimed"),
            cart(1, None, "anonymous"),
            check(9, "8", ["back"]),
        ),
    ]
    expected = [
        ("7", "updated", 0, False, at(2)),
        ("7", "back", 999_999_999, False, at(1)),
        ("7", "stays", None, False, at(1)),
        ("7", "ticked", None, True, at(3)),
        ("7", "ticked before", 1, False, at(3)),
        ("7", "unticked", 1, False, at(1)),
    ]
    assert_rows_equal(cart_current_state(spark, shop(cart_log=lines)), expected)


def test_abandoned_cart_products(spark, shop):
    added_at = -3 * SECONDS_PER_DAY
    check_delays = {
        "at once": 0,
        "a day later": SECONDS_PER_DAY,
        "too late": SECONDS_PER_DAY + 0.001,
        "before": -0.001,
    }
    lines = [
        cart(added_at, "7", product)
        for product in [*check_delays, "unticked", "added again"]
    ]
    lines += [
        check(added_at + delay, "7", [product])
        for product, delay in check_delays.items()
    ]
    lines += [
        check(added_at, "7", ["unticked"], "false"),
        check(added_at, "7", ["added again"]),
    ]
    lines += [
        cart(added_at + 1, "7", "added again", level="ERROR"),
        check(added_at, "8", ["before"]),
    ]
    lines += [
        cart(-SECONDS_PER_DAY, "7", "still open"),
        cart(-SECONDS_PER_DAY - 0.001, "7", "just closed"),
    ]
    expected = [
        *(
            ("7", product, at(added_at), 1)
            for product in ("too late", "before", "unticked")
        ),
        ("7", "added again", at(added_at + 1), 2),
        ("7", "just closed", at(-SECONDS_PER_DAY - 0.001), 1),
    ]
    assert_rows_equal(abandoned_cart_products(spark, shop(cart_log=lines)), expected)


def test_product_funnel(spark, shop):
    users = ["at once", "viewed early", "viewed again", "skipped the add", None]
    searches = [search(10, user, ["1", "1"]) for user in users] + [
        search(None, "untimed", ["2"])
    ]
    view_events = [
        (10, "at once"),
        (9.999, "viewed early"),
        (5, "viewed again"),
        (20, "viewed again"),
    ]
    views = [
        detail(second, user, ["1", "3"])
        for second, user in [*view_events, (11, "skipped the add")]
    ]
    carts = [
        cart(10, "at once", "1"),
        cart(30, "viewed early", "1"),
        cart(9 * SECONDS_PER_DAY, "viewed again", "1"),
    ]
    carts += [
        check(10, "at once", ["1"]),
        *(check(40, user, ["1"]) for user in users[1:]),
    ]
    funnel = product_funnel(
        spark, shop(search_log=searches, detail_log=views, cart_log=carts)
    )
    assert_rows_equal(funnel, [("1", 4, 3, 2, 1)])


def test_endpoint_health(spark, tmp_path):
    lines = [
        log_line(3599.999, f"{DETAIL_PATH}?id={n}", {}, duration=str(n))
        for n in range(1, 22)
    ]
    edge_cases = [
        ("500", "1" * 10, "OK"),
        ("5000", "-1", "FAIL"),
        ("599", "1.5", "ok"),
        ("404", "", "OK"),
    ]
    lines += [
        log_line(3600, DETAIL_PATH, {}, status=s, duration=d, message=m)
        for s, d, m in edge_cases
    ]
    lines += [
        log_line(None, DETAIL_PATH, {}),
        log_line(0, "/UP", {}, duration="007"),
        "junk",
    ]
    log_rows = [("web.log", line_no, line) for line_no, line in enumerate(lines, 1)]
    expected = [
        (at(0), DETAIL_PATH, 21, 0, 0, 11, 20, 21),
        (at(3600), DETAIL_PATH, 4, 2, 2, None, None, None),
        (at(0), "/UP", 1, 0, 0, 7, 7, 7),
    ]
    assert_rows_equal(
        endpoint_health(spark, write_shop(tmp_path, stored_log=log_rows * 2)), expected
    )
