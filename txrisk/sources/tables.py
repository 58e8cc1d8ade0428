"""Read and write plain Parquet tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.schemas import TABLE_SCHEMAS

_MAX_ROWS_PER_FILE = 10_000_000


def scan_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table from any Hadoop URI. The explicit schema avoids reading footers during planning."""
    return spark.read.schema(schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the standard tables from a data directory."""
    return scan_table(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def overwrite_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table with ``rows`` and read it back."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return scan_table(rows.sparkSession, path, rows.schema)


def write_partitions(
    rows: DataFrame, path: str, column: str, keep_others: bool = False
) -> DataFrame:
    """Write rows partitioned by ``column`` and read the entire table back.

    With ``keep_others``, dynamic partition overwrite replaces only the partitions present in ``rows``.
    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    (
        rows.hint("rebalance", col(column))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .option("maxRecordsPerFile", _MAX_ROWS_PER_FILE)
        .partitionBy(column)
        .parquet(path)
    )
    return scan_table(rows.sparkSession, path, rows.schema)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of settings or model data via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
