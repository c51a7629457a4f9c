"""Mask, load, classify and report on payment statements."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow import schemas
from billflow.operators.classify import Classifier, live_model, recorded_model
from billflow.operators.integrity import check_integrity
from billflow.operators.versions import statement_versions
from billflow.plans import (
    category_trail,
    dictionary,
    exports,
    maintenance,
    training,
    withdrawal,
)
from billflow.plans.archive import archive_export
from billflow.plans.load import LoadOptions, RejectedInputError, ingest_bills
from billflow.plans.quarantine import (
    REPAIRABLE_FIELDS,
    DEFAULT_REPAIRS,
    replay_quarantine,
)
from billflow.plans.report import publish_report
from billflow.queries import get_named_queries
from billflow.session import build_session
from billflow.sources.chat import get_session_endpoint
from billflow.sources.editions import get_current_document_path
from billflow.sources.rule_files import scan_rules
from billflow.sources.saved_replies import with_reply_cache
from billflow.sources.store import Store, attach_star_schema, open_existing_store
from billflow.sources.tables import empty_table, read_parquet
from billflow.streaming.sink import SinkConfig
from billflow.streaming.watch import (
    POLL_INTERVAL_SECONDS,
    SETTLE_SECONDS,
    watch_exports,
)
from billflow.taxonomy import DEFAULT_TAXONOMY, Taxonomy
from billflow.workspace import materialize

log = logging.getLogger("billflow")

# A handler runs one command and returns True on failure.
Handler = Callable[[SparkSession, Namespace], bool | None]

_STORE_TRUE = {"action": "store_true"}


def _parse_repair(given: str) -> tuple[str, Callable[[Column], Column]]:
    field, _, expression = given.partition("=")
    if field not in REPAIRABLE_FIELDS:
        raise argparse.ArgumentTypeError(
            f"FIELD must be one of {', '.join(REPAIRABLE_FIELDS)}"
        )
    return field, lambda _: F.expr(expression)


_ARGUMENTS = {
    "inbox": {"help": "tree of drop folders, or a .parquet archive of exported files"},
    "copies": {"help": "folder of masked copies, as written by `mask` or `archive`"},
    "export": {"help": "one CSV file of any length"},
    "commit": {"help": "number of the commit that `correct` printed", "type": int},
    "file_id": {
        "help": "id of a statement, as in the load log",
        "type": int,
        "nargs": "+",
    },
    "store": {"help": "location of the store"},
    "report": {"help": "folder that holds the editions of the report"},
    "dictionary": {"help": "folder that holds the editions of the keyword dictionary"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "output": {"help": "new folder for the result"},
    "tables": {"help": "folder of <name>.parquet tables"},
    "table": {"help": "Parquet table to read"},
    "name": {
        "help": "name of the query",
        "choices": sorted(get_named_queries()),
        "metavar": "name",
    },
    "--rules": {
        "help": "keyword dictionary: a JSON file, its folder, or a .parquet table"
    },
    "--taxonomy": {"help": "Parquet table of labels (default: the ten standard ones)"},
    "--replies": {
        "help": "where no rule matches, use this Parquet table of recorded replies"
    },
    "--local-model": {"help": "where no rule matches, use this model saved by `train`"},
    "--ask-model": {
        **_STORE_TRUE,
        "help": "where no rule matches, ask the configured language model",
    },
    "--carry-direction": {
        **_STORE_TRUE,
        "help": "let a record without a direction inherit one",
    },
    "--keep-notes": {**_STORE_TRUE, "help": "also load product descriptions and notes"},
    "--strict": {**_STORE_TRUE, "help": "fail instead of setting bad input aside"},
    "--keep-history": {
        **_STORE_TRUE,
        "help": "keep what `withdraw` and `versions` need",
    },
    "--log-as": {
        "metavar": "NAME",
        "help": "list the restated months in the change log",
    },
    "--retry-failed": {
        **_STORE_TRUE,
        "help": "try the files again that could not be opened before",
    },
    "--repair": {
        "action": "append",
        "type": _parse_repair,
        "metavar": "FIELD=SQL",
        "help": "give a text field this value (repeatable; default: mend amounts and times)",
    },
    "--as-of": {
        "type": int,
        "metavar": "COMMIT",
        "help": "use the store as of this commit",
    },
    "--until-idle": {**_STORE_TRUE, "help": "stop once all waiting files are loaded"},
    "--pause": {
        "type": int,
        "default": POLL_INTERVAL_SECONDS,
        "help": "seconds between looks",
    },
    "--settle": {
        "type": float,
        "default": SETTLE_SECONDS,
        "help": "seconds a file must rest",
    },
    "--month": {
        "action": "append",
        "help": "cover only this month, yyyy-MM (repeatable)",
    },
    "--proposals": {
        "help": "use this Parquet table of recorded replies instead of asking a model"
    },
    "--pins": {"help": "Parquet table of keywords to force into categories"},
    "--guideline": {
        "action": "append",
        "help": "extra guideline for the review (repeatable)",
    },
    "--resume": {
        **_STORE_TRUE,
        "help": "ask only about batches without a usable review in the last run",
    },
    "--save": {
        "help": "write the result to this new Parquet table instead of showing it"
    },
}
_MODEL_ARGS = ("--replies", "--local-model", "--ask-model")
_LOAD_OPTION_ARGS = (
    "--carry-direction",
    "--keep-notes",
    "--strict",
    "--keep-history",
    "--log-as",
)
_REVIEW_ARGS = ("--guideline", "--resume")
_LOAD_ARGS = ("--rules", "--taxonomy", *_MODEL_ARGS, *_LOAD_OPTION_ARGS)

_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


@_command("attach", "tables", "store")
def _attach(spark: SparkSession, args: Namespace) -> None:
    """Create a store from existing fact, merchant and category tables, without copying them."""
    attach_star_schema(spark, args.tables, args.store)


@_command("convert", "inbox", "output")
def _convert(spark: SparkSession, args: Namespace) -> None:
    """Write the active sheet of each workbook as a CSV file."""
    _show_problem_counts(exports.convert_workbooks(spark, args.inbox, args.output))


@_command("mask", "inbox", "output")
def _mask(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of each CSV statement with its transaction numbers masked."""
    _show_problem_counts(exports.mask_exports(spark, args.inbox, args.output))


@_command("archive", "export", "output")
def _archive(spark: SparkSession, args: Namespace) -> None:
    """Split one large CSV export into masked monthly statements."""
    archive_export(spark, args.export, args.output)


@_command("load", "inbox", "store", "--retry-failed", *_LOAD_ARGS)
def _load(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new CSV statements. This also resumes an interrupted load."""
    if args.retry_failed:
        exports.clear_failed_files(open_existing_store(spark, args.store))
    exports.load_exports(
        spark, args.inbox, args.store, *_build_load_config(spark, args)
    )


@_command("load-records", "table", "store", *_LOAD_ARGS)
def _load_records(spark: SparkSession, args: Namespace) -> None:
    """Load a table of raw statement records."""
    records_df = read_parquet(spark, args.table, schemas.BILL_ROWS)
    ingest_bills(records_df, Store(spark, args.store), *_build_load_config(spark, args))


@_command(
    "watch",
    "inbox",
    "store",
    "checkpoint",
    "--until-idle",
    "--pause",
    "--settle",
    *_LOAD_ARGS,
)
def _watch(spark: SparkSession, args: Namespace) -> None:
    """Load CSV statements as they arrive or are modified."""
    sink_config = SinkConfig(args.store, args.checkpoint, args.until_idle)
    watch_args = (spark, args.inbox, sink_config, *_build_load_config(spark, args))
    watch_exports(*watch_args, args.pause, args.settle).awaitTermination()


@_command("replay", "store", "--repair", *_LOAD_ARGS)
def _replay(spark: SparkSession, args: Namespace) -> None:
    """Repair quarantined records and load those that then pass validation."""
    classifier, options = _build_load_config(spark, args)
    repairs = dict(args.repair or DEFAULT_REPAIRS)
    _, replayed_df = replay_quarantine(spark, args.store, classifier, repairs, options)
    replayed_df.groupBy("old_verdict", "verdict", "outcome").count().show()


@_command("versions", "store", "--save")
def _versions(spark: SparkSession, args: Namespace) -> None:
    """Show what each version of a statement added, removed or changed."""
    store = withdrawal.open_store_with_history(spark, args.store)
    history_dfs = store.read(schemas.LOAD_LOG), store.read(schemas.LOADED_RECORDS)
    _write_or_show(statement_versions(*history_dfs), args.save)


@_command("withdraw", "store", "file_id")
def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Roll back statements, leaving the store as if they had never been loaded."""
    file_ids_df = spark.createDataFrame(zip(args.file_id), "file_id BIGINT")
    withdrawal.withdraw_statements(spark, args.store, file_ids_df)


@_command("rebuild", "copies", "store", *_LOAD_ARGS)
def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Build a new store from masked copies, without the raw statements."""
    exports.rebuild_store(
        spark, args.copies, args.store, *_build_load_config(spark, args)
    )


@_command("run", "inbox", "store", "report", *_LOAD_ARGS)
def _run(spark: SparkSession, args: Namespace) -> None:
    """Load each folder's latest workbook, then publish the spending report."""
    exports.workbook_to_report(
        spark, args.inbox, args.store, args.report, *_build_load_config(spark, args)
    )
    print(get_current_document_path(spark, args.report))


@_command("report", "store", "report", "--month", "--as-of")
def _report(spark: SparkSession, args: Namespace) -> None:
    """Publish the spending report."""
    publish_report(spark, args.store, args.report, args.month, args.as_of)
    print(get_current_document_path(spark, args.report))


@_command("enter", "table", "store")
def _enter(spark: SparkSession, args: Namespace) -> None:
    """Append a table of manually entered facts."""
    entries_df = read_parquet(spark, args.table, schemas.CURATED)
    maintenance.load_curated(entries_df, Store(spark, args.store))


@_command("correct", "table", "store")
def _correct(spark: SparkSession, args: Namespace) -> None:
    """Apply a table of manual category corrections and print the commit number."""
    corrections_df = read_parquet(spark, args.table, schemas.FIXES)
    print(
        maintenance.apply_fixes(
            corrections_df, open_existing_store(spark, args.store)
        ).version
    )


@_command("keep-trail", "store")
def _enable_audit_trail(spark: SparkSession, args: Namespace) -> None:
    """Enable the audit trail, which records every later change to a fact's category."""
    category_trail.enable_category_trail(spark, args.store)


@_command("history", "store", "--save")
def _history(spark: SparkSession, args: Namespace) -> None:
    """Show each fact's label history by commit, with the source of each label."""
    _write_or_show(category_trail.category_history(spark, args.store), args.save)


@_command("restore", "table", "store", "commit")
def _restore(spark: SparkSession, args: Namespace) -> None:
    """Restore the corrections of one commit wherever later loads have overwritten them."""
    corrections_df = read_parquet(spark, args.table, schemas.FIXES)
    category_trail.restore_corrections(spark, args.store, corrections_df, args.commit)


@_command(
    "rules", "store", "dictionary", "--proposals", "--pins", "--taxonomy", *_REVIEW_ARGS
)
def _rebuild_rules(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild the keyword dictionary from the stored merchants; fails if it is not published."""
    base_args = (spark, args.store, args.dictionary)
    rule_args = (
        _read_optional_table(spark, args.pins, schemas.PINS),
        _read_taxonomy(spark, args),
    )
    if args.proposals:
        proposals_df = read_parquet(spark, args.proposals, schemas.PROPOSALS)
        return not dictionary.regenerate_rules(
            *base_args, proposals_df, *rule_args
        ).published
    model = get_session_endpoint(spark)
    review_args = (args.guideline or (), args.resume)
    return not dictionary.generate_rules(
        *base_args, model, *rule_args, *review_args
    ).published


@_command("reclassify", "store", "dictionary")
def _reclassify(spark: SparkSession, args: Namespace) -> None:
    """Apply a keyword dictionary to all stored facts."""
    store = open_existing_store(spark, args.store)
    maintenance.reclassify_history(store, _read_rules(spark, args.dictionary))


@_command("train", "store", "output")
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a classifier on the categorised merchants, for use as --local-model."""
    _, merchants_df, categories_df = open_existing_store(spark, args.store).star()
    training.learn_merchant_categories(merchants_df, categories_df, args.output)


@_command("check", "store", "--save")
def _check(spark: SparkSession, args: Namespace) -> bool:
    """List the rows that violate the star schema's constraints; fails if there are any."""
    violations_df = materialize(
        check_integrity(*open_existing_store(spark, args.store).star())
    )
    _write_or_show(violations_df, args.save)
    return not violations_df.isEmpty()


@_command("merge-merchants", "store")
def _merge_merchants(spark: SparkSession, args: Namespace) -> None:
    """Merge duplicate merchants that share a name."""
    maintenance.merge_duplicate_merchants(open_existing_store(spark, args.store))


@_command("compact", "store")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each table into a single directory, merging in its updates."""
    open_existing_store(spark, args.store).compact()


@_command("query", "name", "tables", "--save")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of tables."""
    _write_or_show(get_named_queries()[args.name](spark, args.tables), args.save)


def _build_load_config(
    spark: SparkSession, args: Namespace
) -> tuple[Classifier, LoadOptions]:
    taxonomy = _read_taxonomy(spark, args)
    model = None
    if args.replies:
        model = recorded_model(read_parquet(spark, args.replies, schemas.MODEL_REPLIES))
    elif args.local_model:
        model = training.load_saved_model(args.local_model)
    elif args.ask_model:
        model = with_reply_cache(
            live_model(get_session_endpoint(spark), taxonomy), f"{args.store}/replies"
        )
    options = LoadOptions(
        args.carry_direction,
        args.keep_notes,
        args.strict,
        args.keep_history,
        args.log_as,
    )
    return Classifier(_read_rules(spark, args.rules), taxonomy, model), options


def _read_rules(spark: SparkSession, path: str | None) -> DataFrame:
    if path and not path.rstrip("/").endswith(".parquet"):
        return materialize(scan_rules(spark, path))
    return _read_optional_table(spark, path, schemas.RULES)


def _read_taxonomy(spark: SparkSession, args: Namespace) -> Taxonomy:
    if args.taxonomy is None:
        return DEFAULT_TAXONOMY
    return Taxonomy.from_table(read_parquet(spark, args.taxonomy, schemas.TAXONOMY))


def _read_optional_table(
    spark: SparkSession, path: str | None, table: schemas.Table
) -> DataFrame:
    return read_parquet(spark, path, table) if path else empty_table(spark, table)


def _show_problem_counts(index_df: DataFrame) -> None:
    index_df.fillna("none", ["problem"]).groupBy("problem").count().show()


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="billflow", description=__doc__)
    parser.add_argument(
        "--conf", action="append", metavar="KEY=VALUE", help="a Spark setting"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        model_group = (
            subparser.add_mutually_exclusive_group()
            if _MODEL_ARGS[0] in arguments
            else None
        )
        for argument in arguments:
            group = model_group if argument in _MODEL_ARGS else subparser
            group.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(
        dict(setting.partition("=")[::2] for setting in args.conf or ())
    )
    try:
        return 1 if args.handler(spark, args) else 0
    except (FileExistsError, FileNotFoundError, RejectedInputError) as error:
        log.error("%s", error)
        return 1
