"""Tests for the command-line interface."""

import pytest

from linewise.cli import main
from linewise.sources.tables import table_path


def test_jobs_are_listed_with_descriptions(capsys):
    main(["jobs"])
    assert (
        "top_segments                 Report each log's largest"
        in capsys.readouterr().out
    )


def test_run_writes_result(spark, odd_dir, tmp_path, capsys):
    main(["run", "interval_pair_counts", odd_dir, "--output", str(tmp_path)])
    assert "n_overlapping" in capsys.readouterr().out
    assert (
        spark.read.parquet(str(tmp_path / "results" / "interval_pair_counts")).count()
        == 12
    )

    with pytest.raises(SystemExit, match="no strict mode"):
        main(["run", "top_k", odd_dir, "--output", str(tmp_path), "--strict"])


@pytest.mark.parametrize("command", [["analyse"], ["watch", "--once"]])
def test_computes_answers_from_text_files(spark, odd_dir, tmp_path, capsys, command):
    (tmp_path / "in" / "amount").mkdir(parents=True)
    (tmp_path / "in" / "amount" / "ledger").write_text("400\n21\n\n7\n")
    output_args = ["--output", str(tmp_path / "out")]
    main(
        [
            *command,
            str(tmp_path / "in"),
            "--rules",
            table_path(odd_dir, "score_rules"),
            *output_args,
        ]
    )
    capsys.readouterr()

    main(["answers", "--compact", *output_args])
    assert "|ledger|day1part1|   421|" in capsys.readouterr().out


def test_run_passes_parameters_to_job(spark, odd_dir, tmp_path):
    output_args = ["--output", str(tmp_path)]
    main(
        ["run", "first_distinct_run", odd_dir, "--run-lengths", "2", "3", *output_args]
    )
    runs_df = spark.read.parquet(str(tmp_path / "results" / "first_distinct_run"))
    assert {row.n for row in runs_df.collect()} == {2, 3}

    with pytest.raises(SystemExit, match="no parameters"):
        main(["run", "rule_scores", odd_dir, "--disk-size", "5", *output_args])


def test_follow_once_exits_after_processing_available_data(
    spark, odd_dir, tmp_path, capsys
):
    main(
        [
            "follow",
            odd_dir,
            "--once",
            "--tops-interval",
            "0.5",
            "--output",
            str(tmp_path),
        ]
    )
    assert "part1" in capsys.readouterr().out
