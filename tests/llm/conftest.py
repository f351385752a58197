import os

import pytest


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch, configure):
    """Run a test twice: with side tables broadcast, and with shuffle joins forced."""
    if request.param == "shuffled":
        monkeypatch.setattr("shopsignals.llm.joins.BROADCAST_BYTES", -1)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
