"""End-to-end tests that invoke the CLI as a scheduler would."""

import json

import pytest

from tallylake.cli import main
from tallylake.jobs.silver import SilverNotReady


@pytest.fixture
def run(spark, capsys, tmp_path, small_dir):
    """Run a CLI command and return its JSON report. `@` expands to a temp directory and `DATA` to the sample data."""

    def run_command(command):
        main(
            [
                arg.replace("@", f"{tmp_path}/").replace("DATA", small_dir)
                for arg in command.split()
            ]
        )
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_command


def test_builds_and_repairs_gold_from_mock_feeds(run):
    purchase_count = sum(run("mock --data DATA --bronze @bronze").values())
    counts = run(
        "run --bronze @bronze --silver @silver --gold @gold --now 2026-02-01T12:00"
    )
    assert counts["purchase_clean"] == purchase_count
    overdue_dates = run(
        "overdue --gold @gold --start 2026-02-01 --now 2026-03-01T16:00"
    )["overdue"]
    february_dates = run(
        "gold --silver @silver --gold @gold --end 2026-02-28 --table gold_from_cli"
    )["dates"]
    assert (
        len(overdue_dates) == 28
        and february_dates
        and set(february_dates) <= set(overdue_dates)
    )

    with pytest.raises(SilverNotReady, match="since 2099"):
        run("gold --silver @silver --gold @gold --start 2099-01-01 --end 2099-01-01")
    assert (
        run(
            "gold --silver @silver --gold @gold --start 2099-01-01 --end 2099-01-01 --allow-stale"
        )["dates"]
        == []
    )

    assert run("repair --silver @silver --gold @gold --end 2026-02-28") == {
        "rewritten": [],
        "withdrawn": [],
    }
    run("silver --bronze @bronze --silver @silver --by-lifecycle --single-line")
    assert run("repair --silver @silver --gold @gold --end 2026-02-28")["rewritten"]
    assert (
        run(f"backfill --silver @silver --gold @gold --dates {february_dates[0]}")[
            "rewritten"
        ]
        == february_dates[:1]
    )

    report = run(
        "run-validated --bronze @bronze --silver @valid --quarantine @held --gold @checked --end 2026-01-31"
    )
    assert report["purchase_clean"] + report["quarantine"] == purchase_count


def test_ingests_landed_files_into_tables_and_silver_store(spark, run, tmp_path):
    landing_dir = tmp_path / "landing" / "purchase"
    landing_dir.mkdir(parents=True)
    # Synthetic data; the last line is intentionally malformed.
    (landing_dir / "a.csv").write_text(
        "purchase_id,release_date,purchase_status\n"
        + "1,2026-05-06,APROVADA\n" * 2
        + "x\n"
    )

    assert list(run("load --landing @landing --data @tables").values()) == [2, 0, 0, 1]
    assert run("compact --data @tables --target @compact")["purchase"] == 1
    assert run(
        "query daily_gmv --data @compact --period 2026-05-01 2026-05-31 --output @result"
    ) == {"rows": 1}
    assert run(
        "catch-up --data @compact --gold @caught-up --runs 2026-05-01 2026-05-09"
    )["dates"] == ["2026-05-06"]

    assert run("upsert --data DATA --silver @store") == {"run": 1}
    assert [
        run("hourly --landing @landing --silver @store")["files"] for _ in range(2)
    ] == [1, 0]
    assert run("gold --silver @store --gold @gold --start 2026-05-01 --end 2026-05-31")[
        "dates"
    ] == ["2026-05-06"]
    assert run(
        "scheduled-gold --silver @store --gold @daily --start 2026-05-01 --at 2026-05-07T09:00"
    )["dates"]
    assert run("book --data @compact --target @journal --runs 2026-05-01 2026-05-09")[
        "dates"
    ] == ["2026-05-06"]
    assert run(
        "repair-landed --landing @landing --target @state --gold @gold --feeds @compact"
    )["rewritten"]
    assert run("set-aside --source @landing --feed purchase --target @unusable") == {
        "lines": 3
    }

    assert run("stream bronze --source @landing --target @streamed") == {
        "last_batch": 0
    }
    assert spark.read.parquet(str(tmp_path / "streamed" / "purchase")).count() == 2


def test_unknown_query_error_lists_available_queries(run):
    with pytest.raises(SystemExit, match="daily_gmv"):
        run("query weekly_gmv --data DATA")
