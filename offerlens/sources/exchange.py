"""Readers and writers for externally maintained files: the catalog sheet, URL lists and CSV exports of offers."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from offerlens.sources.tables import SCHEMAS

# Column headers of the catalog sheet, the two URL lists and the offers export.
CATALOG_HEADERS = {
    "product": "Product name",
    "catalog_url": "Idealo URL",
    "our_price": "our company Price",
}
URL_HEADERS = {"amazon": "urls", "ebay": "Ebay URL"}
OFFER_HEADERS = {
    "product": "Product",
    "date_raw": "Date",
    "seller": "Seller",
    "price_raw": "Price",
}

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_READ_OPTIONS = _CSV_OPTIONS | {"multiLine": True}
# Values may contain line breaks, so files are not splittable. Cap the records per file to keep reads parallel.
_CSV_WRITE_OPTIONS = _CSV_OPTIONS | {
    "emptyValue": "",
    "lineSep": "\n",
    "maxRecordsPerFile": 1_000_000,
}
# Match a line that is a complete CSV record and not whitespace-only.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_RECORD_PATTERN = (
    rf"\A(?![\x00-\x20]++\z){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
)


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def read_catalog(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Load the catalog from Parquet, CSV or JSON Lines into the declared schema of ``product_catalog``.

    Columns are resolved by schema name or sheet header. ``catalog_id`` and ``category`` are optional, extra
    columns are ignored, and non-numeric prices become null.
    """
    sheet = _ensure_id_column(_read_sheet(spark, path, file_format), "catalog_id")
    if "category" not in sheet.columns:
        sheet = sheet.withColumn("category", lit(None))
    columns = []
    for field in StructType.fromDDL(SCHEMAS["product_catalog"]):
        header = _resolve_header(
            sheet, path, [field.name, CATALOG_HEADERS.get(field.name, field.name)]
        )
        columns.append(sheet[header].try_cast(field.dataType).alias(field.name))
    return sheet.select(*columns)


def read_url_list(
    spark: SparkSession, path: str, channel: str, header: str | None = None
) -> DataFrame:
    """Read a CSV list of shop URLs as ``request_id``, ``channel`` and ``url``, resolving columns by header."""
    sheet = _read_sheet(spark, path, "csv")
    url_column = _resolve_header(sheet, path, [header or URL_HEADERS[channel]])
    return _ensure_id_column(sheet, "request_id").select(
        col("request_id").cast("long"),
        lit(channel).alias("channel"),
        col(url_column).alias("url"),
    )


def read_url_lists(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each channel's URL list and union them into one DataFrame of requests."""
    return reduce(
        DataFrame.unionByName,
        (read_url_list(spark, path, channel) for channel, path in paths.items()),
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with UTF-8 CSV files that have a header row and RFC 4180 quoting."""
    df.write.mode("overwrite").options(**_CSV_WRITE_OPTIONS).csv(path)


def write_offers_csv(raw_offers: DataFrame, path: str) -> None:
    """Overwrite the export at ``path`` with the raw offers, using the header Product,Date,Seller,Price."""
    write_csv(
        raw_offers.select(
            *(col(name).alias(header) for name, header in OFFER_HEADERS.items())
        ),
        path,
    )


def read_offers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an offers export with all columns as strings. Empty values become null."""
    schema = ", ".join(f"{header} string" for header in OFFER_HEADERS.values())
    return (
        spark.read.schema(schema)
        .options(**_CSV_READ_OPTIONS)
        .csv(path)
        .toDF(*OFFER_HEADERS)
    )


def _read_sheet(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read a manually maintained table with its original headers. CSV and JSON values are read as strings."""
    options = {
        "parquet": {},
        "csv": _CSV_READ_OPTIONS,
        "json": {"primitivesAsString": True},
    }
    if file_format not in options:
        raise ValueError(
            f"The format must be one of {', '.join(options)}, not {file_format!r}."
        )
    reader = spark.read.format(file_format).options(**options[file_format])
    if (
        file_format == "csv"
        and spark.read.text(path)
        .filter(~col("value").rlike(_CSV_RECORD_PATTERN))
        .isEmpty()
    ):
        # No value contains a line break, so a large file can be split across tasks.
        reader = reader.option("multiLine", False)
    sheet = reader.load(path)
    # With multiple CSV files, validate headers so that a different column order fails instead of being misread.
    return reader.schema(sheet.schema).load(
        path, enforceSchema=len(sheet.inputFiles()) == 1
    )


def _ensure_id_column(sheet: DataFrame, id_column: str) -> DataFrame:
    """Add a monotonically increasing ``id_column`` if it is missing."""
    return (
        sheet
        if id_column in sheet.columns
        else sheet.withColumn(id_column, monotonically_increasing_id() + 1)
    )


def _resolve_header(sheet: DataFrame, path: str, headers: Sequence[str]) -> str:
    for header in headers:
        if header in sheet.columns:
            return header
    expected = " or ".join(repr(header) for header in dict.fromkeys(headers))
    raise MissingColumnError(
        f"{path} has no column {expected}; its columns are {sheet.columns}."
    )
