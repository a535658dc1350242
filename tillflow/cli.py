"""Run a single pipeline layer, the full pipeline, or a built-in job."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillflow.functions.dates import DATE_PARSERS
from tillflow.jobs.inputs import JOB_LAKE_SETTING
from tillflow.jobs.registry import JOBS
from tillflow.plans.loading import STAR_TABLES
from tillflow.sources.exports import stream_export_lines
from tillflow.sources.lake import Lake
from tillflow.sources.plain import configure_bucket
from tillflow.sources.topics import SALES_TOPIC, FolderTopic, KafkaTopic
from tillflow.sources.warehouse import open_warehouse
from tillflow.streaming import layers
from tillflow.streaming.monitor import Monitor
from tillflow.streaming.publishing import publish_export
from tillflow.streaming.runner import drain


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_stage(name: str, help_text: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        command.add_argument("--lake", required=True, help="root folder of the lake")
        command.add_argument(
            "--format", default="parquet", help="any installed table format"
        )
        command.add_argument(
            "--work", help="folder for the ledger and logs; default: the lake"
        )
        command.add_argument(
            "--kafka", help="bootstrap servers; default: a folder in the lake"
        )
        command.add_argument("--topic", default=SALES_TOPIC)
        command.add_argument(
            "--monitor", action="store_true", help="log each stream's health"
        )
        return command

    add_stage("publish", "publish CSV exports to the topic").add_argument("exports")
    add_stage("bronze", "append the topic's new messages to bronze")
    for layer, tables in (
        ("silver", layers.SILVER_TABLES),
        ("gold", layers.GOLD_TABLES),
    ):
        command = add_stage(layer, f"update the named {layer} tables, or all of them")
        command.add_argument("tables", nargs="*", choices=list(tables))
    reprocess = add_stage(
        "reprocess", "replace silver and gold by replaying bronze with other date forms"
    )
    reprocess.add_argument("date_forms", nargs="+", choices=list(DATE_PARSERS))
    add_stage("warehouse", "load what the warehouse lacks of the gold tables")
    add_stage("all", "run bronze, silver and gold, then load the warehouse")

    subparsers.add_parser("jobs", help="list the ready-made jobs")
    job = subparsers.add_parser("job", help="run a ready-made job over a data folder")
    job.add_argument("name", choices=JOBS, metavar="name")
    job.add_argument("data_dir")
    job.add_argument(
        "--lake", help="folder under which jobs keep their tables from run to run"
    )
    job.add_argument(
        "--output", help="new folder for the result; default: print its first rows"
    )
    return parser


def _run_stage(spark: SparkSession, args: argparse.Namespace) -> None:
    configure_bucket(spark)
    lake = Lake(spark, args.lake, args.format)
    work_lake = Lake(spark, args.work) if args.work else lake
    if args.kafka:
        topic = KafkaTopic(spark, args.kafka, args.topic)
    else:
        topic = FolderTopic(lake, args.topic)
    run = Monitor(work_lake).drain if args.monitor else drain
    reports = []
    match args.command:
        case "publish":
            publish_export(stream_export_lines(spark, args.exports), topic, lake)
        case "bronze":
            reports = layers.run_bronze(lake, topic, run=run)
        case "silver":
            reports = layers.run_silver(lake, *args.tables, run=run)
        case "gold":
            reports = layers.run_gold(lake, *args.tables, run=run)
        case "reprocess":
            layers.reprocess(lake, args.date_forms, run)
        case "warehouse":
            layers.load_warehouse(
                lake, open_warehouse(work_lake, STAR_TABLES), work_lake
            )
        case "all":
            reports = layers.run_all(
                lake, topic, open_warehouse(work_lake, STAR_TABLES), run, work_lake
            )
    for report in reports:
        print(
            f"{report.table.layer}/{report.table.name}: up to date after {report.seconds:.1f} s"
        )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.lake:
        spark.conf.set(JOB_LAKE_SETTING, f"{args.lake}/jobs/{args.name}")
    result_df = JOBS[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Master, memory and warehouse settings come from the Spark config."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:30} {job.__doc__.splitlines()[0]}")
        return
    spark = SparkSession.builder.appName(f"tillflow {args.command}").getOrCreate()
    if args.command == "job":
        _run_job(spark, args)
    else:
        _run_stage(spark, args)
