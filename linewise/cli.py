"""The command line: ``python -m linewise``, or ``spark-submit linewise/__main__.py``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from linewise.logs.analysis import analyse_folder, ingest_folder
from linewise.logs.parameters import DEFAULTS, Parameters
from linewise.plans.catalog import JOBS
from linewise.plans.feeds import follow_line_tables
from linewise.session import build_session
from linewise.sinks.outputs import Outputs
from linewise.sources.tables import SCHEMAS
from linewise.streaming import pacing
from linewise.streaming.files import watch_folder
from linewise.streaming.job import StreamJob


def _read_rules(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(SCHEMAS["score_rules"]).parquet(args.rules)


def _parameters(args: argparse.Namespace) -> Parameters:
    return Parameters(
        tuple(args.top_counts),
        tuple(args.run_lengths),
        args.small_limit,
        args.disk_size,
        args.space_needed,
    )


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made job over a folder of tables, and store its result."""
    job = JOBS[args.job]
    parameters = _parameters(args)
    accepted = inspect.signature(job).parameters
    options = {"output": args.output} if "output" in accepted else {}
    for name, meaning, value in [
        ("strict", "strict mode", args.strict),
        ("interval", "interval", args.interval),
        ("parameters", "parameters", parameters if parameters != DEFAULTS else None),
    ]:
        if value and name not in accepted:
            raise SystemExit(f"{args.job} has no {meaning}")
        if value:
            options[name] = value
    result = job(spark, args.data_dir, **options)
    return Outputs(spark, args.output).publish(f"results/{args.job}", result)


def _follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep the answers of the seven growing line tables current, until stopped."""
    intervals = pacing.build_answer_intervals(
        args.tops_interval, args.delete_interval, args.interval
    )
    return follow_line_tables(
        spark,
        args.data_dir,
        args.output,
        _parameters(args),
        intervals,
        live=not args.once,
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add a folder's text files to the stored log of numbered lines."""
    return ingest_folder(args.folder, Outputs(spark, args.output)).read_last()


def _analyse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run all seven analyses over a folder of text files."""
    outputs = Outputs(spark, args.output)
    return analyse_folder(
        args.folder, _read_rules(spark, args), outputs, _parameters(args)
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Analyse text files as they appear in a folder, until stopped."""
    with StreamJob(spark, args.output) as job:
        answers = watch_folder(
            job, args.folder, _read_rules(spark, args), _parameters(args)
        )
        if args.once:
            job.catch_up()
        else:
            job.await_termination()
    return answers.read()


def _answers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the current labelled answers."""
    answers = Outputs(spark, args.output).answers
    if args.compact:
        answers.compact()
    return answers.read().orderBy("log_id", "label")


def _add_parameter_options(command: argparse.ArgumentParser) -> None:
    group = command.add_argument_group("parameters of the analyses")
    for name, meaning in {
        "top_counts": "largest segments to add up for each answer",
        "run_lengths": "different symbols in a row for each answer",
        "small_limit": "total below which a directory is small",
        "disk_size": "size of each disk",
        "space_needed": "free space that a deletion must leave",
    }.items():
        default = getattr(DEFAULTS, name)
        group.add_argument(
            f"--{name.replace('_', '-')}",
            type=int,
            nargs=len(default) if isinstance(default, tuple) else None,
            default=default,
            metavar="N",
            help=f"{meaning}; default {default}",
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "linewise", description="Analytics on ordered event logs."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the ready-made jobs.")

    def add(action) -> argparse.ArgumentParser:
        command = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        command.set_defaults(action=action)
        command.add_argument(
            "--output", required=True, help="folder of the stored tables"
        )
        command.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        return command

    actions = (_run, _follow, _ingest, _analyse, _watch, _answers)
    run, follow, ingest, analyse, watch, answers = map(add, actions)
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from the list of jobs"
    )
    run.add_argument("--strict", action="store_true", help="fail on a rejected line")
    for command, flag, default, what in [
        (run, "--interval", None, "results, for a job that has an interval"),
        (follow, "--tops-interval", pacing.TOPS_INTERVAL, "the yards' tops"),
        (
            follow,
            "--delete-interval",
            pacing.DELETE_SIZE_INTERVAL,
            "the size to delete",
        ),
        (follow, "--interval", pacing.OTHER_INTERVAL, "the other answers"),
    ]:
        meaning = f"how often to publish {what}"
        command.add_argument(
            flag, type=_seconds, default=default, metavar="SECONDS", help=meaning
        )
    for command in (run, follow):
        command.add_argument("data_dir", help="folder of <table>.parquet")
    for command in (ingest, analyse, watch):
        command.add_argument("folder", help="folder of <kind>/<log_id> text files")
    for command in (analyse, watch):
        command.add_argument(
            "--rules", required=True, help="Parquet table of score rules"
        )
    for command in (follow, watch):
        command.add_argument(
            "--once", action="store_true", help="stop when no new file is left"
        )
    for command in (run, follow, analyse, watch):
        _add_parameter_options(command)
    answers.add_argument(
        "--compact", action="store_true", help="first merge the table's commits"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("linewise").setLevel(logging.INFO)
    args.action(build_session(args.local), args).show(args.show, truncate=60)
