"""Registry of jobs by name, used by the CLI and by schedulers."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from shopsignals.streaming.archive import LineArchive
from shopsignals.streaming.browsing import LongestBrowsing
from shopsignals.streaming.consumers import MessageConsumer, RecentProducts
from shopsignals.streaming.first_seen import CleanedLog, NewCartPairs
from shopsignals.streaming.interest import InterestTable
from shopsignals.streaming.journeys import ViewSessions, ViewToCart
from shopsignals.streaming.popularity import ProductWindows, RollingViewers, TypeDemand
from shopsignals.streaming.recommender import OnlineRecommender, ProductPairs

JOB_PACKAGES = ("shopsignals.plans", "shopsignals.streaming")

# Maps each streaming table to its job class and input streams.
STREAMING_TABLES = {
    "archive": (LineArchive, ["bare lines"]),
    "cleaned-log": (CleanedLog, ["log"]),
    "longest-browsing": (LongestBrowsing, ["search"]),
    "new-cart-pairs": (NewCartPairs, ["cart"]),
    "product-windows": (ProductWindows, ["detail"]),
    "rolling-viewers": (RollingViewers, ["detail"]),
    "type-demand": (TypeDemand, ["detail"]),
    "view-sessions": (ViewSessions, ["detail"]),
    "view-to-cart": (ViewToCart, ["detail", "cart"]),
    "interest": (InterestTable, ["detail", "cart"]),
    "messages": (MessageConsumer, ["messages"]),
    "recent-products": (RecentProducts, ["messages"]),
    "product-pairs": (ProductPairs, ["messages"]),
    "recommendations": (OnlineRecommender, ["messages"]),
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in ``JOB_PACKAGES`` whose first parameters are ``spark, data_dir``."""
    jobs = {}
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            jobs |= {
                name: value for name, value in members.items() if _is_job(name, value)
            }
    return jobs


def _is_job(name: str, value: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(value):
        return False
    return list(inspect.signature(value).parameters)[:2] == ["spark", "data_dir"]
