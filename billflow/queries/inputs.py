"""Input tables for the queries."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from billflow import schemas
from billflow.operators.classify import Classifier, indexed_model, recorded_model
from billflow.operators.records import mask_transaction_numbers, extract_valid_records
from billflow.sources.store import Store, attach_star_schema
from billflow.sources.tables import read_table, table_path
from billflow.taxonomy import Taxonomy
from billflow.workspace import new_folder, run_concurrently, repartition_if_small


def _lazy_table(table: schemas.Table) -> cached_property[DataFrame]:
    return cached_property(
        lambda inputs: read_table(inputs.spark, inputs.data_dir, table)
    )


class QueryInputs:
    """The tables in a data directory, each loaded lazily on first access."""

    bill = _lazy_table(schemas.BILL_ROWS)
    files = _lazy_table(schemas.EXPORT_FILES)
    facts = _lazy_table(schemas.FACTS)
    merchants = _lazy_table(schemas.MERCHANTS)
    categories = _lazy_table(schemas.CATEGORIES)
    curated = _lazy_table(schemas.CURATED)
    fixes = _lazy_table(schemas.FIXES)
    rules = _lazy_table(schemas.RULES)
    replies = _lazy_table(schemas.MODEL_REPLIES)
    proposals = _lazy_table(schemas.PROPOSALS)
    pins = _lazy_table(schemas.PINS)

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    @property
    def inbox(self) -> str:
        """The path to the exported files."""
        return table_path(self.data_dir, schemas.EXPORT_FILES)

    @cached_property
    def valid(self) -> DataFrame:
        return extract_valid_records(
            repartition_if_small(mask_transaction_numbers(self.bill)), masked=True
        )

    @cached_property
    def taxonomy(self) -> Taxonomy:
        return Taxonomy.from_table(
            read_table(self.spark, self.data_dir, schemas.TAXONOMY)
        )

    @cached_property
    def classifier(self) -> Classifier:
        """A classifier that uses the active rules and recorded responses instead of a live model."""
        return Classifier(self.rules, self.taxonomy, recorded_model(self.replies))

    def indexed_classifier(self) -> Classifier:
        """Return `classifier` with its rules and responses pre-indexed for reuse across loads."""
        classifier, model = run_concurrently(
            self.spark, self.classifier.with_index, lambda: indexed_model(self.replies)
        )
        return replace(classifier, model=model)

    def new_store(self, trail: bool = False) -> Store:
        """Create a store initialised from the star schema in the data directory."""
        return attach_star_schema(
            self.spark, self.data_dir, new_folder(self.spark, "store"), trail
        )

    def empty_store(self) -> Store:
        return Store(self.spark, new_folder(self.spark, "store"))
