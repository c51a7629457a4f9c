"""Read Parquet tables using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billflow.schemas import Table


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a folder of files."""
    return read_parquet(spark, table_path(data_dir, table), table)


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read `path` with the table's schema. Columns missing from the files are null."""
    return spark.read.schema(table.ddl).parquet(path)


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    null_columns = (
        f"CAST(NULL AS {sql_type}) AS {name}"
        for name, sql_type in table.columns.items()
    )
    return spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")
