"""Schemas and reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.sources.tables import scan_table, table_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return scan_table(spark, table_path(data_dir, name), TABLES[name])
