"""Test the CLI commands end to end on small datasets."""

import pytest

from shopsignals.catalog import discover_jobs
from shopsignals.cli import main
from shopsignals.sinks.tables import FileLoadStore
from shopsignals.sinks.topics import Broker, TopicFolder
from shopsignals.streaming.consumers import (
    MessageConsumer,
    RecentProducts,
    TopicSubscriber,
)
from tests.builders import at, cart, detail, messages, search, write_shop
from tests.checking import assert_rows_equal, collect_rows, sql_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def logs(tmp_path):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    lines = [search(0, "7"), detail(1, "7", ["1"]), cart(2, "7", "2"), "junk"]
    (log_dir / "web.log").write_text("\n".join(lines))
    return log_dir


def test_list_describes_every_job(capsys):
    main(["list"])
    job_names = [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert job_names == sorted(discover_jobs())


def test_run_passes_options_and_saves_output(spark, awkward_shop, tmp_path):
    main(
        f"run trending_products --data {awkward_shop} --option k=1 --save {tmp_path}/out".split()
    )
    expected = sql_rows(awkward_shop, "SELECT * FROM trending_products WHERE place = 1")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), expected)


def test_signals_resumes_from_checkpoint(spark, logs, tmp_path):
    command = f"signals --cart text:{logs} --topic carts --trigger available-now"
    for _ in range(2):
        main(
            f"{command} --checkpoint {tmp_path}/progress --folder {tmp_path}/topic".split()
        )
    assert_rows_equal(
        TopicFolder(spark, f"{tmp_path}/topic").read(), [("cart", 0, "carts", "7", "2")]
    )


def test_signals_runs_custom_job_and_consumer(spark, logs, tmp_path):
    job_args = f"--cart text:{logs} --job shopsignals.streaming.keywords:KEYWORD_JOB=text:{logs}"
    path_args = f"--checkpoint {tmp_path}/progress --folder {tmp_path}/topic"
    main(
        f"signals {job_args} {path_args} --decode-to {tmp_path}/out --trigger available-now".split()
    )
    published_df = TopicFolder(spark, f"{tmp_path}/topic").read()
    assert_rows_equal(
        published_df.select("job", "msg_value"), [("cart", "2"), ("keywords", "bolt")]
    )
    assert_rows_equal(
        TopicSubscriber(spark, f"{tmp_path}/out").result(),
        [("product", "7", "2", None, None)],
    )


def test_consumer_starts_from_latest_offsets_only_on_first_run(spark, tmp_path):
    backlog_msg, later_msg = messages(("7", "backlog"), ("7", "later"))
    new_partition_msg = ("signals", 1, 0, at(0), "7", "new partition")
    command = (
        f"maintain messages parquet:{tmp_path}/*/signal_* --folder {tmp_path}/consumer"
    )
    for batch_id, batch in enumerate(
        [[backlog_msg], [later_msg, backlog_msg, new_partition_msg]]
    ):
        write_shop(tmp_path / str(batch_id), signal_messages=batch)
        main(f"{command} --start latest --trigger available-now".split())
    consumed_df = MessageConsumer(spark, f"{tmp_path}/consumer").result()
    assert_rows_equal(
        consumed_df.select("product_id"), [("later",), ("new partition",)]
    )


def test_maintain_updates_table(spark, tmp_path):
    shop = write_shop(
        tmp_path / "shop", signal_messages=messages(("7", "1"), ("7", "2"))
    )
    source = f"parquet:{shop}/signal_*"
    output_dir = f"{tmp_path}/recent"
    main(
        f"maintain recent-products {source} --folder {output_dir} --trigger available-now".split()
    )
    assert_rows_equal(
        RecentProducts(spark, output_dir).result(), [("7", ["2", "1"], at(1))]
    )


@pytest.mark.parametrize(
    "sources, complaint",
    [
        ("parquet:a", "detail, cart"),
        ("parquet:a socket:b:1", "cart source must start with"),
    ],
)
def test_maintain_reports_missing_or_invalid_sources(tmp_path, sources, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(f"maintain interest {sources} --folder {tmp_path}".split())


@pytest.mark.parametrize("command, extra", [("backfill", []), ("load", ["short_line"])])
def test_backfill_and_load_report_row_counts(logs, tmp_path, capsys, command, extra):
    main([command, str(logs), "--folder", str(tmp_path / "out")])
    report = capsys.readouterr().out.replace(" ", "")
    assert all(f"|{name}|1|" in report for name in ["search", "detail", "cart", *extra])


@pytest.fixture
def servers(tmp_path):
    """Return the log root directory and a helper that appends views to a server's ``access.log``."""

    def append_views(server, *products):
        (tmp_path / "servers" / server).mkdir(parents=True, exist_ok=True)
        with open(tmp_path / "servers" / server / "access.log", "a") as log:
            log.writelines(f"{detail(0, '7', [product])}\n" for product in products)

    return tmp_path / "servers", append_views


@pytest.mark.parametrize("runs", [["."], ["web1", "web2"]])
def test_load_distinguishes_same_named_logs_by_directory(
    spark, servers, tmp_path, runs
):
    root, append_views = servers
    for server in ("web1", "web2"):
        append_views(server, "1", "2", "3")
    for subdir in runs:
        main(f"load {root / subdir} --root {root} --folder {tmp_path}/out".split())
    loaded_df = FileLoadStore(spark, f"{tmp_path}/out").read(
        "detail", "file_name string, line_no bigint"
    )
    expected = [
        (f"web{server}/access.log", line_no)
        for server in (1, 2)
        for line_no in (1, 2, 3)
    ]
    assert_rows_equal(loaded_df.select("file_name", "line_no"), expected)


def test_backfill_publishes_only_new_messages(servers, tmp_path, monkeypatch):
    root, append_views = servers
    published_batches = []
    monkeypatch.setattr(
        Broker,
        "publish",
        lambda _, df, *args, **kwargs: published_batches.append(collect_rows(df)),
    )
    (tmp_path / "broker.json").write_text("{}")
    path_args = f"--folder {tmp_path}/out --broker {tmp_path}/broker.json"
    for server, products in [
        ("web1", "1"),
        ("web2", "1"),
        ("web1", "12"),
        ("web2", ""),
    ]:
        append_views(server, *products)
        main(f"backfill {root / server} {path_args}".split())
        assert sorted(message[-1] for message in published_batches[-1]) == list(
            products
        )
