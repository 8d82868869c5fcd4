"""Tests for the CLI and the Spark session helpers."""

import inspect
import json
from types import SimpleNamespace

import pytest

from tests import builders as b
from tests.support import write_landing_table, rows_of, get_sample_folder
from tidemark import cli, session
from tidemark.sinks.database import Database


def run(job, landing, warehouse, *options):
    cli.main(
        ["run", job, "--landing", landing, "--warehouse", warehouse.root, *options]
    )


def test_list_shows_every_job_and_query(capsys):
    cli.main(["list"])
    output = capsys.readouterr().out
    assert all(f"  {name}(" in output for name in [*cli.JOBS, *cli.QUERIES])


@pytest.mark.parametrize("name", cli.JOBS)
def test_every_dataframe_parameter_maps_to_an_input_table(name):
    parameters = inspect.signature(cli.JOBS[name]).parameters.values()
    assert {p.name for p in parameters if p.annotation == "DataFrame"} <= set(
        cli._INPUT_TABLES
    )


def test_fetched_events_are_loaded_by_downstream_job(landing, warehouse, tmp_path):
    write_landing_table(
        landing,
        "listings",
        [(symbol, "hose_stock", "base_stock") for symbol in ("AAA", "BBB")],
    )
    config_path = tmp_path / "fetch.json"
    service = {
        "url": 'data:,[{{"time":{to_epoch},"text":"{symbol}"}}]',
        "connections": 1,
    }
    config_path.write_text(
        json.dumps({"service": service, "feed": "events", "run_date": "2020-01-01"})
    )
    run(
        "fetch_market_feed",
        landing,
        warehouse,
        "--config",
        str(config_path),
        "--set",
        "run_date=2026-06-22",
    )
    run(
        "update_events",
        landing,
        warehouse,
        "--set",
        'symbols=["BBB"]',
        "--set",
        "mode=backfill",
    )
    assert rows_of(warehouse.events().read(), "event_time", "event_text") == [
        ("2026-06-22 23:59:59", "BBB")
    ]


def test_fetched_pages_are_loaded_by_downstream_job(landing, warehouse):
    body = '{{"status":"success","data":{{"data":[{{"conversion_id":{account_id}{page_no}}}]}}}}'
    service = json.dumps({"url": f"data:,{body}", "connections": 1})
    options = (
        f"service={service}",
        "run_date=2026-06-23",
        "feed=conversions",
        "accounts=[7, 8]",
    )
    run(
        "fetch_report_pages",
        landing,
        warehouse,
        *(f"--set={option}" for option in options),
    )
    run("extract_page_records", landing, warehouse)
    assert rows_of(warehouse.table("conversions_records").read(), "conversion_id") == [
        (71,),
        (81,),
    ]


def test_exports_table_to_jdbc_rest_and_csv_sinks(
    spark, landing, warehouse, tmp_path, capsys
):
    write_landing_table(
        landing,
        "payout_ledger",
        [{"id": 1, "order_time": "2026-03-08 02:30:00"}, {"id": 2}],
    )
    run("import_ledger", landing, warehouse)
    common_options = (
        "--set=table=payout_ledger",
        '--set=mapping={"no": "id", "at": "order_time"}',
    )
    database = Database.of_session(spark)
    jdbc_options = (
        f"--set=url={database.url}",
        "--set=target=exported",
        '--set=keys=["no"]',
    )
    run("export_to_database", landing, warehouse, *common_options, *jdbc_options)
    run(
        "export_to_rest",
        landing,
        warehouse,
        *common_options,
        "--set=url=data:,taken",
        "--set=connections=1",
    )
    run(
        "export_to_csv",
        landing,
        warehouse,
        *common_options,
        f"--set=path={tmp_path}/export",
    )

    *_, delivery_summary, csv_folder = capsys.readouterr().out.splitlines()
    assert rows_of(database.read("exported")) == [(1, "2026-03-08 02:30:00"), (2, None)]
    assert delivery_summary == "Delivery(batches=1, records=2)"
    assert rows_of(spark.read.csv(csv_folder, header=True)) == [
        ("1", "2026-03-08 02:30:00"),
        ("2", None),
    ]


def test_streaming_job_processes_available_landing_data(landing, warehouse):
    write_landing_table(landing, "ad_rows", [b.make_ad_row("7 promo", 1)] * 2)
    run("stream_ad_spend", landing, warehouse)
    assert rows_of(
        warehouse.table("campaign_totals").read(), "campaign_id", "money"
    ) == [("7", 2)]


def test_query_writes_result_to_output_path(spark, tmp_path):
    output_path = str(tmp_path / "page")
    cli.main(
        [
            "query",
            "top_spend_page",
            "--landing",
            get_sample_folder("sf0.001"),
            "--set",
            "limit=1",
            "--output",
            output_path,
        ]
    )
    assert rows_of(spark.read.parquet(output_path).select("spend_rank").distinct()) == [
        (1,)
    ]


@pytest.mark.parametrize(
    "options", [[], ["--set", "run_date=2026-06-23", "--set", "keywrod=promo"]]
)
def test_rejects_missing_and_unknown_options(landing, warehouse, options, capsys):
    with pytest.raises(SystemExit):
        run("sync_ad_spend", landing, warehouse, *options)
    assert "sync_ad_spend: " in capsys.readouterr().err


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_on_cluster_requires_checkpoint_dir():
    configured_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert session.new_scratch_path(configured_session).startswith(
        "hdfs:///shared/tidemark-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_path(make_fake_cluster_session({}))
