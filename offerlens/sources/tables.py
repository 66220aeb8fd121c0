"""Schemas and readers for input tables, and writers for Parquet output tables."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.sources.folders import is_file

_RESPONSE_FIELDS = (
    "http_status int, body string, fetch_error string, fetched_at timestamp"
)

SCHEMAS = {
    "product_catalog": "catalog_id bigint, product string, catalog_url string, our_price double, category string",
    "watch_urls": "request_id bigint, channel string, url string",
    "search_responses": f"search_id bigint, search_text string, {_RESPONSE_FIELDS}",
    "page_responses": f"response_id bigint, channel string, url string, {_RESPONSE_FIELDS}",
    "relaunch_responses": f"response_id bigint, channel string, url string, {_RESPONSE_FIELDS}",
    "raw_offers": (
        "raw_id bigint, channel string, product string, date_raw string, seller string, price_raw string, "
        "landed_at timestamp"
    ),
    "offer_history": (
        "offer_id bigint, channel string, product string, offer_date date, seller string, price double, "
        "landed_at timestamp"
    ),
    "title_labels": "label_id bigint, title string, product string, is_match boolean",
    "alert_settings": "setting_id bigint, our_seller string, sender string, recipients string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, ``<name>.parquet``, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``offer_history``, the input to most jobs."""
    return read_table(spark, data_dir, "offer_history")


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    path = table_path(data_dir, name)
    # The file source requires a folder or a glob, so pass a single-file table as a glob matching only that file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path)


def replace_table(
    rows: DataFrame, path: str, catalog_name: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return the stored data.

    If ``catalog_name`` is given, also register the table in the session catalog for use from SQL.
    """
    writer = rows.write.mode("overwrite").format("parquet")
    if catalog_name:
        writer.saveAsTable(catalog_name, path=path)
    else:
        writer.save(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_partitions(
    rows: DataFrame, path: str, column: str, id_column: str | None = None
) -> None:
    """Overwrite only the table partitions present in ``rows`` (dynamic partition overwrite).

    Range partitioning writes one file for a small partition and spreads a large one across many tasks, but Spark
    scans all rows an extra time to sample the range bounds. Without an ``id_column``, rows are scanned once and AQE
    rebalances large partitions, splitting them no finer than one map task's output.
    """
    repartitioned = (
        rows.repartitionByRange(column, id_column)
        if id_column
        else rows.hint("rebalance", column)
    )
    writer = repartitioned.write.option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite").partitionBy(column).parquet(path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
