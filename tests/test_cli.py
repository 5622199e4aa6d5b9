"""Test loading, updating and querying a store through the CLI."""

import json
import os
import shutil

import pytest

from oddspulse.cli import main
from oddspulse.streaming.scores import LIVE_CATEGORY_DAILY
from oddspulse.streaming.ticks import CURRENT_QUOTE
from tests.support import at, data_files, rows

NOW_ARGS = ("--now", "2024-01-31T00:00")


@pytest.fixture
def run(store, capsys):
    def run_command(name: str, *args: str) -> list[str]:
        main([name, store.path, *args])
        return capsys.readouterr().out.splitlines()

    return run_command


def test_ingest_and_query_end_to_end(spark, run, store, sample_tables):
    run("init")
    run("cycle", f"{sample_tables}/api_response.parquet", *NOW_ARGS)
    run("maintain", "--now", "2024-02-01T01:00")
    run("follow")
    streamed_total = rows(
        store.table(LIVE_CATEGORY_DAILY).read().groupBy().sum("score_count")
    )
    assert streamed_total == [(store.scores.read().count(),)]

    top_markets = [json.loads(line) for line in run("top", "-n", "3")]
    assert [record["rank"] for record in top_markets] == [1, 2, 3]
    (point,) = map(json.loads, run("timeline", top_markets[0]["market_uid"]))
    assert (point["timestamp"], point["trend_score"]) == (
        "2024-01-31T00:00:00.000000Z",
        top_markets[0]["trend_score"],
    )
    assert {json.loads(line)["date"] for line in run("momentum", *NOW_ARGS)} == {
        "2024-01-31"
    }
    matches = [json.loads(line)["market"] for line in run("search", "WILL")]
    assert matches and all("will" in question.lower() for question in matches)
    assert top_markets[0] in [
        json.loads(line) for (line,) in rows(spark.read.text(run("export")))
    ]


def test_store_is_readable_after_deleting_obsolete_paths(
    spark, run, store, sample_tables
):
    run("load-markets", f"{sample_tables}/market.parquet")
    run("init", "--load", sample_tables)
    initial_count = store.ticks.read().count()
    run("update-markets", f"{sample_tables}/market_update.parquet")
    (counts,) = map(
        json.loads, run("update-ticks", f"{sample_tables}/tick_update.parquet")
    )
    assert (
        sum(counts.values())
        == spark.read.parquet(f"{sample_tables}/tick_update.parquet").count()
    )
    count_after_update = store.ticks.read().count()
    assert (
        spark.read.json(run("changes")).filter("change_type = 'insert'").count()
        == count_after_update - initial_count
    )
    assert (
        spark.read.parquet(*run("quotes")).count()
        == store.ticks.read().select("market_uid").distinct().count()
    )
    run("delete", f"{sample_tables}/market_removal.parquet")
    count_after_delete = store.ticks.read().count()
    assert initial_count < count_after_update > count_after_delete

    for location in run("obsolete"):
        (shutil.rmtree if os.path.isdir(location) else os.remove)(location)
    assert store.ticks.read().count() == count_after_delete
    assert len(data_files(store.ticks.path)) == len(store.ticks.read().inputFiles())


def test_individual_pipeline_commands_and_history(
    spark, run, store, sample_tables, tmp_path
):
    responses_path = f"{sample_tables}/api_response.parquet"
    run("replay", responses_path, "--max-cycles", "1")
    run("ingest", responses_path)
    run("score", "--now", "2024-01-31T01:00+01:00", "--min-liq", "1")
    run("backfill", *NOW_ARGS)
    assert {(at(-48),), (at(-24),), (at(0),)} < set(rows(store.scores.read(), "run_at"))
    assert (
        spark.read.parquet(*run("candle-requests", responses_path)).count()
        == store.markets.read().count()
    )

    run(
        "history",
        str(tmp_path / "history"),
        "--start",
        "2024-01-30T23:00",
        "--end",
        "2024-01-31",
    )
    assert set(rows(spark.read.parquet(str(tmp_path / "history")), "run_at")) == {
        (at(-1),),
        (at(-0.5),),
        (at(0),),
    }


def test_stream_processes_available_landing_files(
    run, store, sample_tables, tmp_path_factory
):
    landing_dir = tmp_path_factory.mktemp("landing")
    shutil.copyfile(
        f"{sample_tables}/tick_update.parquet", landing_dir / "updates.parquet"
    )
    run("stream", str(landing_dir), "--job", "quotes", "--max-files", "1")
    assert not store.table(CURRENT_QUOTE).read().isEmpty()


def test_stream_uses_custom_vendor_name_and_id_prefix(
    run, store, sample_tables, tmp_path_factory
):
    landing_dir = tmp_path_factory.mktemp("landing")
    shutil.copyfile(
        f"{sample_tables}/api_response.parquet", landing_dir / "responses.parquet"
    )
    run(
        "stream",
        str(landing_dir),
        "--job",
        "markets",
        "--vendor-name",
        "ostrel",
        "--vendor-id-prefix",
        "ost_",
    )
    markets = rows(store.markets.read(), "vendor", "market_uid")
    assert markets and all(
        vendor == "ostrel" and uid.startswith("ost_") for vendor, uid in markets
    )


def test_report_is_published_for_given_timestamp(spark, run, sample_tables):
    output_paths = run(
        "report", sample_tables, "trend_signals", "--now", "2024-01-30T12:00"
    )
    run_times = {
        json.loads(line)["run_at"] for (line,) in rows(spark.read.text(output_paths))
    }
    assert run_times == {"2024-01-30T12:00:00.000000Z"}
    with pytest.raises(SystemExit):
        run("report", sample_tables, "daily_candles", *NOW_ARGS)


def test_out_of_range_argument_raises_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        run("top", "-n", "101")
    assert "between 1 and 100" in capsys.readouterr().err
