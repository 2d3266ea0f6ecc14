"""The command line, from files on disk to published tables."""

import inspect

import pytest

from closeout import cli
from tests.support import (
    NOW,
    collect_multiset,
    make_group_rows,
    master,
    values,
    write_tables,
)


@pytest.fixture
def folders(tmp_path, warehouse):
    tables = write_tables(
        tmp_path / "tables",
        accounts=make_group_rows(a="M+ S+", b="M+", c="M+ X+"),
        close_requests=[("b", 1, None, 1), ("c", 1, None, 1)],
    )
    return ["--input", str(tables), "--warehouse", warehouse.root]


def test_the_nightly_job_previews_commits_and_hands_its_master_on(
    tmp_path, warehouse, folders, capsys
):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "monday.csv").write_text('acct_number,acct_type\na,1\n"b,1\n')
    nightly = ["run", "close_from_files", *folders, "--lines", str(tmp_path / "inbox")]
    nightly += ["--run-id", "1", "--run-time", "2024-01-31"]

    assert cli.main(nightly) == 0
    assert "Preview of run 1: SUCCESS" in capsys.readouterr().out
    assert not warehouse.has("accounts")

    assert cli.main([*nightly, "--commit"]) == cli.main([*nightly, "--commit"]) == 0
    assert collect_multiset(
        warehouse.read("account_changes"), "acct_id", "new_closed_dt"
    ) == {(1, NOW): 1, (2, NOW): 1}
    rejected = collect_multiset(
        warehouse.read("rejected_lines"), "file_name", "line_no", "line_text", "verdict"
    )
    assert rejected == {("monday.csv", 3, '"b,1', "MALFORMED"): 1}

    set_based = ["run", "close_set_based", *folders, "--commit"]
    assert cli.main([*set_based, "--run-id", "2"]) == cli.EXIT_CANCELLED
    assert cli.main([*set_based, "--run-id", "3", "--only", "b"]) == 0
    assert values(
        warehouse.read("accounts").filter("status = 'CLOSED'"), "acct_id"
    ) == [1, 2, 3]

    assert (
        cli.main(
            ["report", "run_status", *folders, "--output", str(tmp_path / "status")]
        )
        == 0
    )
    status = warehouse.spark.read.parquet(str(tmp_path / "status"))
    assert values(status, "status", "run_id") == ["SUCCESS", "FAILED", "SUCCESS"]


def test_the_id_of_a_run_in_the_input_history_is_refused(tmp_path, warehouse):
    tables = write_tables(tmp_path / "tables", run_events=[(104, NOW, "STARTED")])
    folders = ["--input", str(tables), "--warehouse", warehouse.root]
    with pytest.raises(ValueError, match="already has a run 104"):
        cli.main(["run", "close_matrix", *folders, "--run-id", "104", "--commit"])


def test_a_stream_catches_up_and_stops(tmp_path, warehouse, folders):
    (tmp_path / "holds.csv").write_text("acct_number,fail_on\nc,MAIN\n")
    assert (
        cli.main(
            [
                "stream",
                "close_on_arrival",
                *folders,
                "--holds",
                str(tmp_path / "holds.csv"),
            ]
        )
        == 0
    )
    assert values(warehouse.read("account_changes"), "acct_number") == ["b"]


def test_an_input_can_be_a_catalog_table(spark, capsys):
    master(spark, lonely="S+", paired="M+ S+").createOrReplaceTempView("ledger")
    assert cli.main(["report", "find_orphans", "--accounts", "table:ledger"]) == 0
    shown = capsys.readouterr().out
    assert "lonely" in shown and "paired" not in shown


def test_a_missing_table_is_named(warehouse):
    with pytest.raises(SystemExit, match="No table accounts"):
        cli.main(
            ["run", "close_matrix", "--warehouse", warehouse.root, "--run-id", "1"]
        )


@pytest.mark.parametrize("report", cli.REPORTS)
def test_every_report_runs_from_the_command_line(spark, folders, report, capsys):
    assert cli.main(["report", report.__name__, *folders]) == 0
    assert "+--" in capsys.readouterr().out


def test_every_job_finds_all_of_its_arguments(folders, monkeypatch):
    def bind(spark, options):
        inspect.signature(options.function).bind(
            None, **cli._build_arguments(spark, options)
        )
        return 0

    monkeypatch.setattr(cli, "_run", bind)
    required = {
        "score_failure_risk": ["--score-from", "2024-01-01"],
        "export_rehearsal_tables": ["--secret", "x"],
    }
    required |= dict.fromkeys(["generate_ids", "generate_accounts"], ["--rows", "5"])
    for job in cli.JOBS:
        assert (
            cli.main(
                [
                    "run",
                    job.__name__,
                    *folders,
                    "--run-id",
                    "1",
                    *required.get(job.__name__, []),
                ]
            )
            == 0
        )
