"""Jobs that import manually maintained files and exchange offers with other tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from offerlens.operators.catalog import (
    VERDICT_OK,
    catalog_verdict,
    validate_catalog,
    filter_complete_catalog,
)
from offerlens.scratch import resolve_output_folder
from offerlens.sources import exchange
from offerlens.sources.tables import read_table, replace_table


def catalog_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    file_format: str = "parquet",
) -> DataFrame:
    """Import the catalog's complete rows and return a validation report that flags dropped and duplicate rows.

    Reads ``product_catalog.<file_format>``, which may be Parquet, CSV or JSON. Writes ``catalog`` and
    ``dropped_catalog_rows``.

    Each row's ``verdict`` is no_product, no_url, no_price or ok.
    """
    out_dir = resolve_output_folder(spark, out_dir, "catalog_import")
    catalog = exchange.read_catalog(
        spark, f"{data_dir}/product_catalog.{file_format}", file_format
    )
    is_complete = col("verdict") == VERDICT_OK
    replace_table(filter_complete_catalog(catalog), f"{out_dir}/catalog")
    dropped_rows = catalog.withColumn("verdict", catalog_verdict()).filter(~is_complete)
    replace_table(dropped_rows, f"{out_dir}/dropped_catalog_rows")
    price = when(is_complete, col("our_price")).alias("our_price")
    return validate_catalog(catalog).select(
        "catalog_id", "product", "verdict", price, "n_same_name", "price_conflict"
    )


def url_list_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the lists ``amazon_urls.csv`` and ``ebay_urls.csv`` into the one table ``requests``."""
    paths_by_channel = {
        channel: f"{data_dir}/{channel}_urls.csv" for channel in exchange.URL_HEADERS
    }
    out_dir = resolve_output_folder(spark, out_dir, "url_list_import")
    return replace_table(
        exchange.read_url_lists(spark, paths_by_channel), f"{out_dir}/requests"
    )


def offers_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the raw offers to ``offers_csv`` for other tools, then read the export back and return it."""
    export_path = (
        f"{resolve_output_folder(spark, out_dir, 'offers_csv_round_trip')}/offers_csv"
    )
    exchange.write_offers_csv(read_table(spark, data_dir, "raw_offers"), export_path)
    return exchange.read_offers_csv(spark, export_path)
