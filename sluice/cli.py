"""Command-line interface. See ``python -m sluice --help``."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from sluice.jobs import Job, discover_jobs
from sluice.plans.feed.delivery_files import transform_files, validate_files
from sluice.plans.feed.extraction import STEM
from sluice.plans.feed.loading import load_feed
from sluice.plans.landing import FEED, PAPERS, RawStore
from sluice.plans.papers.loading import load_papers
from sluice.session import build_session
from sluice.storage.stages import Stages
from sluice.storage.targets import Catalog, Folder, Jdbc
from sluice.streaming.feed import FeedStream
from sluice.streaming.runner import watch_archives

# Parsers for job parameter overrides, keyed by the type of the parameter's default value.
_PARSERS = {int: int, float: float, date: date.fromisoformat, type(None): str}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] | None = None,
) -> None:
    """Run a CLI command, defaulting to a new Spark session and the library's built-in jobs."""
    arguments = _build_parser(jobs or discover_jobs()).parse_args(argv)
    if arguments.command == "jobs":
        for name, job in arguments.jobs.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sluice").setLevel(logging.INFO)
    arguments.action(spark or build_session(arguments.master), arguments)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = arguments.jobs[arguments.job]
    kwargs = {
        name: value
        for name in ("out_dir", "strict")
        if (value := getattr(arguments, name))
    }
    overrides = dict(setting.partition("=")[::2] for setting in arguments.set)
    parameters = inspect.signature(job).parameters
    if unsupported := (kwargs | overrides).keys() - parameters.keys():
        raise SystemExit(
            f"{arguments.job} does not take {', '.join(sorted(unsupported))}"
        )
    for name, raw_value in overrides.items():
        try:
            kwargs[name] = _PARSERS[type(parameters[name].default)](raw_value)
        except (KeyError, ValueError):
            raise SystemExit(f"Cannot set {name} to {raw_value!r}") from None
    result_df = job(spark, arguments.data_dir, **kwargs)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(truncate=60)


def _run_load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = {"strict": arguments.strict, "stage_format": arguments.stage_format}
    if bool(arguments.paths) == bool(arguments.raw_store):
        raise SystemExit("Give either paths or --raw-store")
    source = arguments.paths or RawStore(spark, arguments.raw_store).archives(
        arguments.route
    )
    print(
        arguments.loader(spark, source, arguments.target, arguments.work_dir, **options)
    )


def _run_sweep(spark: SparkSession, arguments: argparse.Namespace) -> None:
    RawStore(spark, arguments.raw_store).sweep(arguments.landing)


def _run_file_stage(spark: SparkSession, arguments: argparse.Namespace) -> None:
    arguments.step(spark, arguments.paths, arguments.out_dir)


def _run_watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = FeedStream(Stages.under(spark, arguments.out_dir, STEM))
    watch_archives(job, arguments.inbox, arguments.every)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sluice")
    parser.set_defaults(jobs=jobs)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs")

    run = commands.add_parser("run", help="run a job on a folder of input tables")
    run.add_argument("job", choices=jobs, metavar="job")
    run.add_argument("data_dir")
    run.add_argument("--out-dir", help="where the job keeps its stages and tables")
    run.add_argument(
        "--save", help="a new folder for the result; otherwise it is shown"
    )
    run.add_argument(
        "--strict", action="store_true", help="fail on input that is refused"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run.set_defaults(action=_run)

    sweep = commands.add_parser(
        "sweep", help="keep, verify and route a landing folder's files"
    )
    sweep.add_argument("landing")
    sweep.add_argument("raw_store")
    sweep.set_defaults(action=_run_sweep)

    for name, step in {
        "transform": transform_files,
        "validate": validate_files,
    }.items():
        files = commands.add_parser(
            f"{name}-files", help=f"{name} each delivery's CSV file alone"
        )
        files.add_argument("paths", nargs="+", help="stage files, or folders of them")
        files.add_argument(
            "--out-dir", help="where the new files go; otherwise beside these"
        )
        files.set_defaults(action=_run_file_stage, step=step)

    for route, loader in {FEED: load_feed, PAPERS: load_papers}.items():
        load = commands.add_parser(
            f"load-{route}", help=inspect.getdoc(loader).splitlines()[0]
        )
        load.add_argument("paths", nargs="*", help="ZIP files, or folders of them")
        load.add_argument("--raw-store", help="load what sweeps have put there instead")
        target = load.add_mutually_exclusive_group(required=True)
        target.add_argument(
            "--folder", dest="target", type=Folder, help="load as Parquet"
        )
        target.add_argument(
            "--database", dest="target", type=Catalog, help="load into the catalog"
        )
        target.add_argument(
            "--jdbc-url", dest="target", type=Jdbc, help="load over JDBC"
        )
        load.add_argument(
            "--work-dir", help="where the stages go; give it again to resume"
        )
        load.add_argument(
            "--stage-format", choices=("parquet", "csv"), default="parquet"
        )
        load.add_argument(
            "--strict", action="store_true", help="fail on input that is refused"
        )
        load.set_defaults(action=_run_load, loader=loader, route=route)

    watch = commands.add_parser(
        "watch-feed", help="load deliveries as they appear in a folder"
    )
    watch.add_argument("inbox")
    watch.add_argument("out_dir")
    watch.add_argument(
        "--every", help='an interval like "1 minute"; otherwise stop when drained'
    )
    watch.set_defaults(action=_run_watch)
    return parser
