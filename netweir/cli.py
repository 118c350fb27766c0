"""Ingest network-flow records from a topic, put load on it, and look after the tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from netweir.functions.draws import DEFAULT_SEED
from netweir.functions.times import TIME_PARTITIONS, with_time_partitions
from netweir.jobs import JOBS, JOBS_BY_SUBJECT
from netweir.maintenance.compaction import TARGET_FILE_BYTES, compact_table
from netweir.maintenance.iceberg import compact_in_place
from netweir.maintenance.landing import LandingTable
from netweir.maintenance.retention import drop_expired_days
from netweir.maintenance.upkeep import Upkeep
from netweir.monitoring.capture import (
    read_checkpoint_history,
    start_archive,
    list_table_files,
)
from netweir.monitoring.consumers import get_committed_offsets
from netweir.operators.address_plan import AddressPool, read_blocks
from netweir.operators.generate import (
    DEFAULT_CYCLES,
    DEFAULT_RECORD_COUNT,
    generate_records,
    build_load_request,
)
from netweir.operators.payload import decode_messages, decode_with_avro_module
from netweir.operators.publish import (
    build_encoded_batches,
    publish_load,
    replay_records,
)
from netweir.schema import FLOW_FIELDS, POSITION_COLUMNS
from netweir.session import build_session, iceberg_catalog
from netweir.sources.kafka import KafkaCluster
from netweir.sources.message_log import MessageLog
from netweir.sources.tables import DISTRIBUTIONS, FILE_FORMATS, TABLE_FORMATS, Table
from netweir.sources.topics import EARLIEST, LATEST, MAX_BATCH_MESSAGES, TopicStore
from netweir.streaming.ingest import Ingest
from netweir.streaming.relay import SoakTest
from netweir.streaming.runner import StreamRun
from netweir.workspace import Workspace

Command = Callable[[SparkSession, argparse.Namespace], None]


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream a topic's Avro flow messages into a compressed table, which is created if it is absent."""
    Ingest(
        _build_topic_store(args),
        args.topic,
        _build_new_table(args),
        _build_stream_run(args),
        start=args.start,
        max_messages=args.max_messages,
        keep=POSITION_COLUMNS if args.keep_offsets else (),
        take_over=(
            _load_saved_offsets(spark, *args.take_over) if args.take_over else None
        ),
        decode=decode_with_avro_module if args.avro_module else decode_messages,
    ).launch(spark).awaitTermination()


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Let each producer draw a batch of random flow records and send it to a topic again and again."""
    request = build_load_request(
        spark, args.topic, args.started_at, args.producers, args.count, args.cycles
    )
    blocks = read_blocks(spark, args.blocks)
    publisher = _build_topic_store(args).publisher(spark)
    if args.cycles:
        publish_load(request, blocks, publisher, args.seed)
        print(
            f"sent {args.producers * args.count * args.cycles} messages to {args.topic}"
        )
    else:
        messages = build_encoded_batches(request, blocks, args.seed).select(
            "topic", "msg_value", "client_id"
        )
        SoakTest(
            messages, publisher, Workspace(spark, "soak_test").path("checkpoint")
        ).query.awaitTermination()


def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append random flow records straight to a table, for load tests that need no topic."""
    request = build_load_request(
        spark, args.table, args.started_at, record_count=args.count
    )
    records = generate_records(
        request, AddressPool(read_blocks(spark, args.blocks)), args.seed
    )
    _build_new_table(args).append(
        with_time_partitions(records.select(*FLOW_FIELDS), args.partition_by)
    )


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the records of a table to a topic, to load a consumer with real traffic."""
    records = _table(args).as_stored(spark).read(spark)
    held_back = replay_records(
        records, _build_topic_store(args).publisher(spark), args.topic, args.cycles
    )
    print(f"{held_back} rows with a null field were not sent")


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a table's small files as large ones, beside its running stream or else into the table --into."""
    source = (
        _table(args).as_stored(spark) if args.into else _load_catalog_table(spark, args)
    )
    target_bytes = args.target_mib << 20
    if source.is_iceberg:
        compact_in_place(spark, source, target_bytes)
    elif args.into:
        compact_table(
            spark,
            source,
            replace(source, name=args.into, file_format="parquet"),
            target_bytes,
        )
    else:
        _run_maintenance(spark, Upkeep(source, target_bytes))


def maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the retention and compact what is left, while the table's stream goes on."""
    table = _load_catalog_table(spark, args)
    target_bytes = args.target_mib << 20
    if table.is_iceberg:
        drop_expired_days(spark, table, args.as_of, args.keep_days)
        compact_in_place(spark, table, target_bytes)
    else:
        _run_maintenance(spark, Upkeep(table, target_bytes), args.keep_days, args.as_of)


def finish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the finished days of a landing table as Parquet, and keep a view that reads each day once."""
    landing = LandingTable(
        _table(args).as_stored(spark), args.view, args.target_mib << 20
    )
    print(
        f"{landing.rewrite_days_before(spark, args.open_day)} days were rewritten for {landing.identifier}"
    )


def expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take the days beyond the retention period out of an external or Iceberg table. Their files are not deleted."""
    for day, rows in drop_expired_days(
        spark, _table(args).as_stored(spark), args.as_of, args.keep_days
    ).items():
        print(f"{day}: {rows} rows")
    if (
        args.table_format == "files"
        and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    ):
        print(
            "This catalog ends with the session, so later runs will see these days until their folders are removed."
        )


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream a topic's undecoded messages into a folder, such as the topic_messages of a data folder."""
    messages = _build_topic_store(args).stream(
        spark, args.topic, args.start, args.max_messages, args.checkpoint
    )
    start_archive(
        messages, MessageLog(args.output), _build_stream_run(args)
    ).awaitTermination()


def history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn the checkpoint of a Kafka consumer into the stream_offsets of a data folder."""
    read_checkpoint_history(spark, args.checkpoint, args.stream).write.parquet(
        args.output
    )


def files(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a table of plain files as the data_files of a data folder."""
    list_table_files(spark, _table(args).as_stored(spark)).write.parquet(args.output)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the named jobs over a data folder."""
    result = JOBS[args.job](spark, args.data)
    if args.output:
        result.write.parquet(args.output, compression="zstd")
    else:
        result.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("netweir").setLevel(logging.INFO)
    catalog = (
        iceberg_catalog(args.catalog, dict(args.iceberg))
        if getattr(args, "iceberg", None)
        else {}
    )
    args.command(
        build_session(f"netweir {args.command.__name__}", catalog | dict(args.conf)),
        args,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="netweir", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *groups: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        own.set_defaults(command=command)
        _add_key_value_option(own, "--conf", "a Spark setting")
        for add_group in groups:
            add_group(own)
        return own

    own = add(ingest, _topic_options, _table_options, _layout_options, _stream_options)
    own.add_argument(
        "--take-over",
        nargs=2,
        metavar=("HISTORY", "STREAM"),
        help="instead of --start, begin where a stream last committed, going by the output of the history command",
    )
    own.add_argument(
        "--keep-offsets",
        action="store_true",
        help="store each message's partition and offset",
    )
    own.add_argument(
        "--avro-module",
        action="store_true",
        help="decode with Spark's optional Avro module",
    )

    own = add(publish, _topic_options, _draw_options)
    own.add_argument(
        "--producers",
        type=_int_at_least(1),
        default=1,
        help="how many draw a batch of their own",
    )
    own.add_argument(
        "--cycles",
        type=_int_at_least(0),
        default=DEFAULT_CYCLES,
        help="how often; 0 sends until stopped",
    )

    add(generate, _table_options, _layout_options, _draw_options)

    own = add(replay, _table_options, _topic_options)
    own.add_argument(
        "--cycles",
        type=_int_at_least(1),
        default=DEFAULT_CYCLES,
        help="how often the table is sent",
    )

    own = add(compact, _table_options, _size_options)
    own.add_argument("--into", help="a new table of the same database")

    add(maintain, _table_options, _size_options, _retention_options)

    own = add(finish, _table_options, _size_options)
    own.add_argument(
        "--view", required=True, help="the name for readers, in the same database"
    )
    own.add_argument(
        "--open-day",
        type=date.fromisoformat,
        default=date.today(),
        help="the first unfinished day",
    )

    add(expire, _table_options, _retention_options)

    own = add(archive, _topic_options, _stream_options)
    own.add_argument("--output", required=True, help="the folder of the archive")

    own = add(history)
    own.add_argument(
        "--checkpoint",
        required=True,
        help="the consumer's checkpoint, which is only read",
    )
    own.add_argument("--stream", required=True, help="a name for the consumer")
    own.add_argument("--output", required=True, help="a new folder")

    own = add(files, _table_options)
    own.add_argument("--output", required=True, help="a new folder")

    own = add(run)
    own.formatter_class, own.epilog = (
        argparse.RawDescriptionHelpFormatter,
        _format_job_list(),
    )
    own.add_argument("job", choices=JOBS, metavar="job", help="one of the jobs below")
    own.add_argument("--data", required=True, help="the folder of the input tables")
    own.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    return parser


def _topic_options(parser: argparse.ArgumentParser) -> None:
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument("--brokers", help="the bootstrap servers of a Kafka cluster")
    place.add_argument("--log", help="a folder that keeps topics as Parquet files")
    parser.add_argument("--topic", required=True)
    parser.add_argument(
        "--partitions",
        type=_int_at_least(1),
        default=MessageLog.partitions,
        help="of the topic",
    )
    _add_key_value_option(
        parser,
        "--kafka",
        "an option of the Kafka connector, such as kafka.security.protocol",
    )


def _stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="a shared folder for the stream's progress"
    )
    parser.add_argument(
        "--start",
        choices=(LATEST, EARLIEST),
        default=LATEST,
        help="where a new checkpoint begins",
    )
    parser.add_argument(
        "--max-messages",
        type=_int_at_least(1),
        default=MAX_BATCH_MESSAGES,
        help="the most in one batch",
    )
    parser.add_argument(
        "--interval",
        type=float,
        default=StreamRun.interval_seconds,
        help="seconds between batches",
    )
    parser.add_argument(
        "--until-caught-up",
        action="store_true",
        help="end when there is nothing more to read",
    )


def _table_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--catalog", default=Table.catalog)
    parser.add_argument("--database", required=True)
    parser.add_argument("--table", required=True)
    parser.add_argument(
        "--table-format", choices=TABLE_FORMATS, default=Table.table_format
    )
    parser.add_argument(
        "--warehouse", help="the folder of the databases, for tables of plain files"
    )
    _add_key_value_option(
        parser,
        "--iceberg",
        "a property with which to register --catalog as an Iceberg catalog",
    )


def _layout_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--file-format", choices=FILE_FORMATS, default=Table.file_format
    )
    parser.add_argument(
        "--partition-by", choices=TIME_PARTITIONS, nargs="+", default=[]
    )
    parser.add_argument(
        "--distribution",
        choices=DISTRIBUTIONS,
        default=Table.distribution,
        help="hash shuffles to get fewer files",
    )
    parser.add_argument(
        "--open-files",
        type=_int_at_least(1),
        help="let a stream's task sort once so many files are open",
    )
    parser.add_argument(
        "--maintained",
        action="store_true",
        help="a layout that compact and maintain accept",
    )


def _size_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--target-mib",
        type=_int_at_least(1),
        default=TARGET_FILE_BYTES >> 20,
        help="the size of a file",
    )


def _retention_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--keep-days", type=_int_at_least(0), required=True, help="the retention period"
    )
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the day to count back from",
    )


def _draw_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--count",
        type=_int_at_least(1),
        default=DEFAULT_RECORD_COUNT,
        help="records in a batch",
    )
    parser.add_argument(
        "--blocks",
        help="a Parquet table of address blocks, instead of the built-in plan",
    )
    parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    parser.add_argument(
        "--started-at",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="of the first flow",
    )


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, meaning: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag, type=pair, action="append", default=[], metavar="KEY=VALUE", help=meaning
    )


def _int_at_least(lowest: int) -> Callable[[str], int]:
    def number(text: str) -> int:
        if int(text) < lowest:
            raise argparse.ArgumentTypeError(f"must be at least {lowest}")
        return int(text)

    return number


def _format_job_list() -> str:
    lines = []
    for subject, jobs in JOBS_BY_SUBJECT.items():
        lines += [
            f"{subject}:",
            *(
                f"  {job.__name__:<28}{inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ),
            "",
        ]
    return "\n".join(lines)


def _build_topic_store(args: argparse.Namespace) -> TopicStore:
    if args.brokers:
        return KafkaCluster(args.brokers, dict(args.kafka), args.partitions)
    return MessageLog(args.log, args.partitions)


def _build_stream_run(args: argparse.Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, args.until_caught_up, args.interval)


def _load_saved_offsets(
    spark: SparkSession, history: str, stream_name: str
) -> DataFrame:
    return get_committed_offsets(
        spark.read.parquet(history).filter(col("stream_name") == stream_name)
    )


def _table(args: argparse.Namespace) -> Table:
    return Table(
        args.database, args.table, args.catalog, args.warehouse, args.table_format
    )


def _load_catalog_table(spark: SparkSession, args: argparse.Namespace) -> Table:
    if not spark.catalog.tableExists((table := _table(args)).identifier):
        raise SystemExit(
            f"upkeep in place needs the lasting catalog in which the ingest created {table.identifier}"
        )
    return table.as_stored(spark)


def _build_new_table(args: argparse.Namespace) -> Table:
    layout = {
        name: getattr(args, name)
        for name in ("file_format", "distribution", "open_files", "maintained")
    }
    return replace(_table(args), partition_by=tuple(args.partition_by), **layout)


def _run_maintenance(
    spark: SparkSession,
    upkeep: Upkeep,
    keep_days: int | None = None,
    as_of: date | None = None,
) -> None:
    for name, (rows, files, rows_after, files_after) in upkeep.run(
        spark, keep_days, as_of
    ).items():
        print(
            f"{name}: {rows} rows in {files} files, now {rows_after} in {files_after}"
        )
    for folder in upkeep.retired:
        print(f"no longer used: {folder}")
