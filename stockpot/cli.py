"""The command line: one subcommand for each job that a scheduler or an operator starts."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockpot.audit.catalog import document_count, sample_documents
from stockpot.audit.topic import listing_totals, message_listing
from stockpot.catalog import lake_files
from stockpot.chat.replies import reply_to_chat
from stockpot.ingest.job import SCHEDULED_BATCH_ID, Bounded, Continuous, run_ingest
from stockpot.ingest.publish import publish_recipes
from stockpot.ingest.refresh import refresh_report, run_refresh
from stockpot.plans.registry import named_queries
from stockpot.scratch import new_scratch_path
from stockpot.search.ranking import answer_requests
from stockpot.search.stored_index import StoredIndex
from stockpot.session import build_session
from stockpot.sources.catalog import Catalog
from stockpot.sources.lake import Lake
from stockpot.sources.tables import SCHEMAS
from stockpot.sources.topic import RECIPES_TOPIC, FileTopic, KafkaTopic, Topic
from stockpot.streaming.late_dialogs import reply_continuously, reply_table

log = logging.getLogger(__name__)

_PATHS = {
    "catalog": "folder of the catalog",
    "chat": "Parquet table of chat messages",
    "checkpoint": "run continuously and keep the progress in this folder",
    "data": "folder of the input tables",
    "defaults": "Parquet table of the recipes that stand in for a failed fetch",
    "files": "a lake, or a folder with one JSON lines file per batch",
    "index": "folder of the search index",
    "lake": "folder of the lake",
    "output": "new folder for the result, as Parquet",
    "requests": "Parquet table of search requests",
    "responses": "Parquet table of landed API responses",
}


def setup_catalog(spark: SparkSession, args: Namespace) -> None:
    """Create the catalog unless it exists."""
    catalog = Catalog(spark, args.catalog)
    print("created" if catalog.ensure() else "already exists")
    if args.table:
        catalog.register(args.table)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Write the topic's valid recipes to the lake, the catalog and perhaps the search index."""
    stores = _topic(spark, args), Lake(spark, args.lake), Catalog(spark, args.catalog)
    index = _stored_index(spark, args)
    if args.checkpoint:
        mode = Continuous(args.checkpoint, args.until_drained)
        run_ingest(*stores, mode, index).awaitTermination()
    else:
        print(run_ingest(*stores, Bounded(args.batch_id), index), "valid recipes")


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Publish landed API responses, ingest them, and report on each week."""
    stores = _topic(spark, args), Lake(spark, args.lake), Catalog(spark, args.catalog)
    responses = _read(spark, "api_responses", args.responses)
    defaults = _read(spark, "default_recipes", args.defaults)
    run_refresh(responses, defaults, *stores, _stored_index(spark, args))
    _emit(
        refresh_report(responses, *stores).orderBy("week_start", ascending=False),
        args.output,
    )


def republish(spark: SparkSession, args: Namespace) -> None:
    """Send every recipe of the catalog to a topic."""
    publish_recipes(_documents(spark, args), _topic(spark, args))


def restore(spark: SparkSession, args: Namespace) -> None:
    """Fill a catalog from a lake, or from a folder with one file per batch."""
    lake_files.restore(
        lake_files.read_objects(spark, args.files), Catalog(spark, args.catalog)
    )


def build_index(spark: SparkSession, args: Namespace) -> None:
    """Create a search index of the catalog, or add the documents that it lacks."""
    StoredIndex(spark, args.index).catch_up(_documents(spark, args))


def search(spark: SparkSession, args: Namespace) -> None:
    """Answer a table of requests with their best matches."""
    requests = _read(spark, "search_requests", args.requests)
    _emit(
        answer_requests(requests, _documents(spark, args), _index(spark, args)),
        args.output,
    )


def reply(spark: SparkSession, args: Namespace) -> None:
    """Reply to every completed dialog of a chat log."""
    index = _index(spark, args)
    if args.checkpoint:
        reader = spark.readStream.option("maxBytesPerTrigger", args.batch_bytes)
        chat = reader.schema(SCHEMAS["chat_messages"]).parquet(args.chat)
        replies = reply_table(spark, args.output)
        catalog = Catalog(spark, args.catalog)
        reply_continuously(
            chat, catalog.read, index, replies, args.checkpoint
        ).awaitTermination()
    else:
        chat = _read(spark, "chat_messages", args.chat)
        _emit(reply_to_chat(chat, _documents(spark, args), index), args.output)


def audit_topic(spark: SparkSession, args: Namespace) -> None:
    """List and count the topic's messages without consuming them."""
    listing = message_listing(_topic(spark, args).read())
    _emit(listing, args.output)
    _emit(listing_totals(listing).orderBy("scope", ascending=False), None)


def audit_catalog(spark: SparkSession, args: Namespace) -> None:
    """Count the searchable documents and show a few."""
    _emit(document_count(_documents(spark, args)), None)
    _emit(sample_documents(_documents(spark, args)), None)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of input tables."""
    _emit(named_queries()[args.name](spark, args.data), args.output)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the job that they name."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stockpot").setLevel(logging.INFO)
    args.job(spark or build_session(f"stockpot {args.job.__name__}"), args)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="stockpot", description="Recipe ingest and search on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def add(
        job, required: str, optional: str = "", topic: bool = False
    ) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for path in (*required.split(), *optional.split()):
            command.add_argument(
                f"--{path}", required=path in required.split(), help=_PATHS[path]
            )
        if topic:
            place = command.add_mutually_exclusive_group(required=True)
            place.add_argument("--brokers", help="Kafka bootstrap servers")
            place.add_argument(
                "--log", help="Parquet message log to use in place of Kafka"
            )
            command.add_argument(
                "--topic", default=RECIPES_TOPIC, help="default: %(default)s"
            )
        return command

    add(setup_catalog, "catalog").add_argument(
        "--table", help="also register it under this name"
    )
    add(refresh, "responses defaults lake catalog", "index output", topic=True)
    command = add(ingest, "lake catalog", "index checkpoint", topic=True)
    command.add_argument(
        "--batch-id", default=SCHEDULED_BATCH_ID, help="for a bounded run"
    )
    command.add_argument(
        "--until-drained", action="store_true", help="stop after catching up"
    )
    add(republish, "catalog", topic=True)
    add(restore, "files catalog")
    add(build_index, "catalog index")
    add(search, "requests catalog", "index output")
    command = add(reply, "chat catalog output", "index checkpoint")
    command.add_argument(
        "--batch-bytes", type=int, default=1 << 27, help="most per micro-batch"
    )
    add(audit_topic, "", "output", topic=True)
    add(audit_catalog, "catalog")
    command = add(query, "data", "output")
    command.add_argument("name", choices=sorted(named_queries()), metavar="NAME")
    return parser


def _topic(spark: SparkSession, args: Namespace) -> Topic:
    if args.brokers:
        return KafkaTopic(spark, args.brokers, args.topic)
    return FileTopic(spark, args.log, args.topic)


def _read(spark: SparkSession, table: str, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _documents(spark: SparkSession, args: Namespace) -> DataFrame:
    catalog = Catalog(spark, args.catalog)
    if not catalog.exists():
        raise SystemExit(f"there is no catalog at {args.catalog}")
    return catalog.read()


def _stored_index(spark: SparkSession, args: Namespace) -> StoredIndex | None:
    return StoredIndex(spark, args.index) if args.index else None


def _index(spark: SparkSession, args: Namespace) -> StoredIndex:
    """The named index, with a warning if it trails the catalog, or else one for this job."""
    if not (index := _stored_index(spark, args)):
        index = StoredIndex(spark, new_scratch_path(spark, "index"))
        index.catch_up(_documents(spark, args))
    elif (lacking := _documents(spark, args).count() - index.members.count()) > 0:
        log.warning(
            "the index lacks %s documents; run build-index to add them", lacking
        )
    return index


def _emit(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=60)
