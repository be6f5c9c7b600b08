"""Command-line interface. See `python -m stowline --help`."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from stowline.jobs.loading import (
    BACKFILLED_ITEM,
    backfill_items,
    backfill_pairs,
    date_partitioned_folder,
)
from stowline.jobs.maintenance import ROWS_PER_FILE, compact_closed_dates
from stowline.queries.registry import get_all_queries
from stowline.schemas import PAIR_LOAD, REJECTED_MESSAGE, TOPIC_RECORD, VOLUME_VERSION
from stowline.session import build_session
from stowline.sources.datasets import read_validated_parquet
from stowline.sources.folders import Folder
from stowline.streaming.service import compact_outputs, run_jobs
from stowline.streaming.settings import read_jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stowline").setLevel(logging.INFO)
    args = vars(_build_parser().parse_args(argv))
    args.pop("command")(**args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stowline", description="Load, enrich and audit warehouse item events."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable[..., None]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_queries)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    query_parser.add_argument("data_dir", help="the folder that holds the input tables")
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, a few rows are shown",
    )
    query_parser.add_argument(
        "--options",
        type=json.loads,
        default={},
        help="the query's further arguments as a JSON object",
    )

    run_parser = add_command("run", _run)
    run_parser.add_argument("settings", help="the JSON settings file")
    run_parser.add_argument(
        "--catch-up",
        action="store_true",
        help="stop once the messages that have arrived are loaded",
    )

    add_command("compact", _compact).add_argument(
        "settings", help="the JSON settings file"
    )

    compact_dates_parser = add_command("compact-dates", _compact_dates)
    compact_dates_parser.add_argument(
        "folder", help="a folder of loaded items that is divided by event_date"
    )
    compact_dates_parser.add_argument(
        "--before",
        required=True,
        type=date.fromisoformat,
        help="the first date to leave alone",
    )
    compact_dates_parser.add_argument(
        "--rows-per-file", type=int, default=ROWS_PER_FILE
    )

    items_parser = add_command("backfill-items", _backfill_items)
    pairs_parser = add_command("backfill-pairs", _backfill_pairs)
    items_parser.add_argument(
        "--volumes", required=True, help="the Parquet files of the volume versions"
    )
    for backfill_parser in (items_parser, pairs_parser):
        backfill_parser.add_argument(
            "--topic", required=True, help="the Parquet files of the stored topic"
        )
        backfill_parser.add_argument(
            "--destination", required=True, help="the folder for the loaded rows"
        )
        backfill_parser.add_argument(
            "--rejects", required=True, help="the folder for the rejected messages"
        )
    return parser


def _list_queries() -> None:
    """List the queries."""
    for name, query in get_all_queries().items():
        print(f"{name:33}{query.__doc__.splitlines()[0]}")


def _run_query(name: str, data_dir: str, output: str | None, options: dict) -> None:
    """Run a query over a data folder."""
    result_df = get_all_queries()[name](build_session(), data_dir, **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def _run(settings: str, catch_up: bool) -> None:
    """Run the ingestion jobs of a settings file."""
    spark = build_session()
    run_jobs(spark, read_jobs(spark, settings), catch_up)


def _compact(settings: str) -> None:
    """Compact small files in the Parquet tables of stopped jobs."""
    compact_outputs(read_jobs(build_session(), settings))


def _compact_dates(folder: str, before: date, rows_per_file: int) -> None:
    """Compact small files in a destination's closed event date partitions."""
    spark = build_session()
    data_schema = spark.read.parquet(folder).drop("event_date").schema
    print(
        *compact_closed_dates(
            date_partitioned_folder(spark, folder, data_schema), before, rows_per_file
        ),
        sep="\n",
    )


def _backfill_items(topic: str, volumes: str, destination: str, rejects: str) -> None:
    """Clean and enrich a stored item topic, overwriting the destination and rejects tables."""
    spark = build_session()
    backfill_items(
        read_validated_parquet(spark, topic, TOPIC_RECORD),
        read_validated_parquet(spark, volumes, VOLUME_VERSION),
        date_partitioned_folder(spark, destination, BACKFILLED_ITEM),
        Folder(spark, rejects, REJECTED_MESSAGE),
    )


def _backfill_pairs(topic: str, destination: str, rejects: str) -> None:
    """Self-match a stored two-field topic as one batch, overwriting the destination and rejects tables."""
    spark = build_session()
    records_df = read_validated_parquet(spark, topic, TOPIC_RECORD)
    backfill_pairs(
        records_df,
        Folder(spark, destination, PAIR_LOAD),
        Folder(spark, rejects, REJECTED_MESSAGE),
    )
