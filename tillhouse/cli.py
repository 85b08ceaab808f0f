"""The command line: one command per job, for a scheduler or a person. A failed job exits with an error."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.history import HistoryLayout
from tillhouse.plans.clean_zone import load_clean_table
from tillhouse.plans.curation import (
    load_dimension,
    load_fact,
    load_history,
    open_history_table,
)
from tillhouse.plans.erasure import erase_accounts
from tillhouse.plans.exports import export_records
from tillhouse.plans.intake import admit_uploads, unpack_uploads
from tillhouse.plans.repair import recover_late_facts, repair_warehouse
from tillhouse.plans.serving import (
    create_star_views,
    register_star_tables,
    show_star_tables,
    list_star_partitions,
    sync_star_partitions,
)
from tillhouse.plans.star import DIM_CUSTOMERS, DIMENSIONS, FACTS, STAR_TABLES
from tillhouse.plans.warehouse import STAGES, Warehouse
from tillhouse.queries import discover_queries, supports_warehouse, run_query
from tillhouse.session import build_session
from tillhouse.sources.batches import FORMAT_OPTIONS, RECORDS_PER_FILE
from tillhouse.sources.catalog import list_partitions
from tillhouse.sources.entities import CUSTOMERS, ENTITIES, ORDERS, PAYMENTS, Entity
from tillhouse.sources.raw import Landed, RawZone
from tillhouse.sources.storage import require_distinct_paths
from tillhouse.sources.table import read_table
from tillhouse.streaming.gateways import failure_rate_stream, settlement_stream
from tillhouse.streaming.order_watch import alert_stream, match_stream
from tillhouse.streaming.replay import read_raw_stream
from tillhouse.streaming.warehouse import (
    build_clean_stream,
    dimension_stream,
    build_payment_fact_stream,
)

ENTITY_NAMED, DIMENSION_NAMED, FACT_NAMED = (
    {each.name: each for each in group} for group in (ENTITIES, DIMENSIONS, FACTS)
)

# Each streaming job, built from a function that opens an entity's stream and the command's options.
STREAM_BUILDERS: dict[
    str, Callable[[Callable[[Entity], DataFrame], Namespace], DataStreamWriter]
] = {
    "clean-orders": lambda raw, options: build_clean_stream(
        raw(ORDERS), ORDERS, options.target, options.today
    ),
    "customers": lambda raw, options: dimension_stream(
        raw(CUSTOMERS), DIM_CUSTOMERS, options.target, options.today
    ),
    "payments": lambda raw, options: _build_payment_fact_stream(raw(PAYMENTS), options),
    "settlement": lambda raw, options: settlement_stream(raw(PAYMENTS), options.target),
    "failure-rate": lambda raw, options: failure_rate_stream(
        raw(PAYMENTS), options.target
    ),
    "order-payments": lambda raw, options: match_stream(
        raw(ORDERS), raw(PAYMENTS), options.target
    ),
    "alerts": lambda raw, options: alert_stream(raw(PAYMENTS), options.target),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = _build_parser().parse_args(arguments)
    if options.command is None:
        _list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    options.command(build_session(), options)


def intake(spark: SparkSession, options: Namespace) -> None:
    """Turn uploaded batch files into a raw zone, and quarantine those that do not pass."""
    job = unpack_uploads if options.unchecked else admit_uploads
    job(spark, options.uploads, options.raw, Landed(since=options.since))


def run(spark: SparkSession, options: Namespace) -> None:
    """Load the warehouse from the raw zone. After a failure, simply run it again."""
    raw = RawZone(spark, options.raw, Landed(since=options.since))
    Warehouse(spark, options.warehouse).run(raw, options.today, options.stages)


def clean(spark: SparkSession, options: Namespace) -> None:
    """Merge one entity's raw records into its clean table."""
    load_clean_table(
        spark, ENTITY_NAMED[options.name], options.source, options.target, options.today
    )


def dimension(spark: SparkSession, options: Namespace) -> None:
    """Bring one dimension up to date with its clean table."""
    load_dimension(spark, DIMENSION_NAMED[options.name], options.source, options.target)


def history(spark: SparkSession, options: Namespace) -> None:
    """Keep a type 2 history of any table, by an id, a time and a column that is unique per record."""
    layout = HistoryLayout(options.id_column, options.time_column, options.record_key)
    require_distinct_paths(spark, source=options.source, target=options.target)
    table = open_history_table(spark, options.target, options.partition_by, layout)
    load_history(read_table(spark, options.source), table, layout)


def fact(spark: SparkSession, options: Namespace) -> None:
    """Append a clean table's new records to one fact."""
    paths = options.source, options.dimension, options.target
    load_fact(
        spark, FACT_NAMED[options.name], *paths, keep_unmatched=options.keep_unmatched
    )


def repair(spark: SparkSession, options: Namespace) -> None:
    """Add the versions and facts that landed too late for the nightly run, and correct the facts' keys."""
    repair_warehouse(
        Warehouse(spark, options.warehouse), RawZone(spark, options.raw), options.today
    )


def recover(spark: SparkSession, options: Namespace) -> None:
    """Append the facts that landed too late for the nightly run, without changing a stored row."""
    recover_late_facts(Warehouse(spark, options.warehouse))


def erase(spark: SparkSession, options: Namespace) -> None:
    """Erase the personal details of closed, dormant accounts from the clean zone and the star schema."""
    erase_accounts(Warehouse(spark, options.warehouse), options.today)


def register(spark: SparkSession, options: Namespace) -> None:
    """Register the star schema as external tables in the session's catalog."""
    register_star_tables(Warehouse(spark, options.warehouse), options.schema)
    for name in (f"{options.schema}.{table.name}" for table in STAR_TABLES):
        print(f"{name}: {list_partitions(spark, name).count()} partitions")


def partitions(spark: SparkSession, options: Namespace) -> None:
    """Bring the catalog's partitions of a registered star schema in line with its folders, and list them."""
    sync_star_partitions(spark, options.schema)
    _write_or_show(list_star_partitions(spark, options.schema), options.output)


def show(spark: SparkSession, options: Namespace) -> None:
    """Print the schema and first rows of each table of the star schema."""
    show_star_tables(Warehouse(spark, options.warehouse))


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a statement over customers, products, orders, order_items, payments and the facts' current_ views."""
    create_star_views(Warehouse(spark, options.warehouse))
    _write_or_show(spark.sql(options.statement), options.output)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query over a raw zone or, for audits, reports and models, over a warehouse."""
    _write_or_show(
        run_query(spark, options.name, options.location, options.today), options.output
    )


def export(spark: SparkSession, options: Namespace) -> None:
    """Write one entity's raw records as batch files."""
    entity = ENTITY_NAMED[options.name]
    raw = RawZone(spark, options.raw).read(entity)
    export_records(
        raw, entity, options.target, options.formats, options.records_per_file
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job over the raw zone that intake fills."""

    def raw(entity: Entity) -> DataFrame:
        return read_raw_stream(spark, entity, f"{options.raw}/{entity.name}")

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    STREAM_BUILDERS[options.name](raw, options).trigger(
        **trigger
    ).start().awaitTermination()


def _list_queries() -> None:
    for name, function in discover_queries().items():
        scope = "" if supports_warehouse(function) else " (raw zone only)"
        print(f"{name}{scope}: {function.__doc__.splitlines()[0]}")


def _build_payment_fact_stream(
    payments: DataFrame, options: Namespace
) -> DataStreamWriter:
    if not options.customers:
        raise ValueError(
            "The payments stream needs --customers, the folder of the customer dimension."
        )
    return build_payment_fact_stream(
        payments, read_table(payments.sparkSession, options.customers), options.target
    )


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    optional = {
        "--today": {
            **day,
            "default": datetime.now(timezone.utc).date(),
            "help": "the day that ages are counted up to",
        },
        "--since": {**day, "help": "skip the uploads that landed before this day"},
        "--stages": {"nargs": "+", "choices": STAGES, "default": STAGES},
        "--partition-by": {"nargs": "+", "default": (), "metavar": "COLUMN"},
        "--unchecked": {
            "action": "store_true",
            "help": "let every readable file pass, whatever its records hold",
        },
        "--keep-unmatched": {
            "action": "store_true",
            "help": "load rows without a dimension version, with a null key",
        },
        "--output": {
            "help": "write the result to this new Parquet folder instead of showing its first rows"
        },
        "--formats": {
            "nargs": "+",
            "choices": list(FORMAT_OPTIONS),
            "default": ["json"],
        },
        "--records-per-file": {"type": int, "default": RECORDS_PER_FILE},
        "--every": {
            "help": "keep running with this interval, such as '5 minutes', instead of stopping when done"
        },
        "--customers": {"help": "the customer dimension, for the payments stream"},
    }

    def add(command: Callable, *arguments: str, names: dict | None = None) -> None:
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if names:
            subparser.add_argument(
                "name", choices=list(names), metavar="name", help=", ".join(names)
            )
        for argument in arguments:
            subparser.add_argument(argument, **optional.get(argument, {}))

    add(intake, "uploads", "raw", "--since", "--unchecked")
    add(run, "raw", "warehouse", "--today", "--since", "--stages")
    add(clean, "source", "target", "--today", names=ENTITY_NAMED)
    add(dimension, "source", "target", names=DIMENSION_NAMED)
    add(
        history,
        "source",
        "target",
        "id_column",
        "time_column",
        "record_key",
        "--partition-by",
    )
    add(fact, "source", "dimension", "target", "--keep-unmatched", names=FACT_NAMED)
    add(repair, "raw", "warehouse", "--today")
    add(recover, "warehouse")
    add(erase, "warehouse", "--today")
    add(register, "warehouse", "schema")
    add(partitions, "schema", "--output")
    add(show, "warehouse")
    add(sql, "warehouse", "statement", "--output")
    add(query, "location", "--today", "--output", names=discover_queries())
    add(export, "raw", "target", "--formats", "--records-per-file", names=ENTITY_NAMED)
    add(
        stream,
        "raw",
        "target",
        "--today",
        "--every",
        "--customers",
        names=STREAM_BUILDERS,
    )
    return parser
