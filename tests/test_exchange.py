"""Tests for catalog imports, URL list imports and CSV exports."""

import csv
import json
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id

from offerlens.plans import imports
from offerlens.sources.exchange import MissingColumnError, read_catalog, read_url_list
from tests.support import assert_same_rows, at, read_csv, write_tables

SPREADSHEET_ROWS = [
    {
        "note": "x",
        "our company Price": 20.5,
        "Product name": "NA",
        "Idealo URL": "u",
        "catalog_id": 1,
    },
    {
        "note": "x",
        "our company Price": 21,
        "Product name": "NA",
        "Idealo URL": "u",
        "catalog_id": 2,
    },
    {
        "note": "x",
        "our company Price": "ask",
        "Product name": "Lamp",
        "Idealo URL": "u",
        "catalog_id": 3,
    },
    {
        "note": "x",
        "our company Price": 5,
        "Product name": "Fan",
        "Idealo URL": None,
        "catalog_id": 4,
    },
]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_catalog_import_resolves_columns_by_header(spark, tmp_path, file_format):
    csv_lines = [
        ",".join(SPREADSHEET_ROWS[0]),
        *(
            ",".join(str(value or "") for value in row.values())
            for row in SPREADSHEET_ROWS
        ),
    ]
    lines = csv_lines if file_format == "csv" else map(json.dumps, SPREADSHEET_ROWS)
    (tmp_path / f"product_catalog.{file_format}").write_text(
        "\n".join(lines), encoding="utf-8"
    )

    validation_df = imports.catalog_import(
        spark, str(tmp_path), str(tmp_path / "out"), file_format=file_format
    )

    rejected_rows = [(3, "Lamp", "no_price"), (4, "Fan", "no_url")]
    valid_rows = [(1, "NA", "ok", 20.5, 2, True), (2, "NA", "ok", 21.0, 2, True)]
    assert_same_rows(
        validation_df, valid_rows + [(*row, None, None, None) for row in rejected_rows]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "catalog")).select("catalog_id"),
        [(1,), (2,)],
    )
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "dropped_catalog_rows"))
    assert_same_rows(
        rejected_df.select("catalog_id", "product", "verdict"), rejected_rows
    )


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "product_catalog.csv").write_text(
        "catalog_id,Product name,our company Price\n1,Fan,5"
    )
    with pytest.raises(MissingColumnError, match="'catalog_url' or 'Idealo URL'"):
        imports.catalog_import(spark, str(tmp_path), file_format="csv")
    (tmp_path / "amazon_urls.csv").write_text(
        "request_id,link\n1,https://shop.example/1"
    )
    with pytest.raises(MissingColumnError, match="'urls'"):
        imports.url_list_import(spark, str(tmp_path))


def test_url_list_import_preserves_raw_values(spark, tmp_path):
    csv_with_bom = 'request_id,urls\r\n1, https://A.example \r\n2,\r\n3,""\r\n'.encode(
        "utf-8-sig"
    )
    (tmp_path / "amazon_urls.csv").write_bytes(csv_with_bom)
    (tmp_path / "ebay_urls.csv").write_text(
        'Ebay URL,note,request_id\n"a,""b""\nc",x,4\nd,,5\nd,,6\n'
    )
    expected = [
        (1, "amazon", " https://A.example "),
        (2, "amazon", None),
        (3, "amazon", None),
    ]
    expected += [(4, "ebay", 'a,"b"\nc'), (5, "ebay", "d"), (6, "ebay", "d")]
    assert_same_rows(imports.url_list_import(spark, str(tmp_path)), expected)


def test_missing_id_column_defaults_to_row_numbers(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    path.write_text(
        ",Product name,Idealo URL,our company Price,urls,x,x\n0,Pot,u,5,b,,\n1,Fan,v,6,a,,\n"
    )
    assert_same_rows(
        read_catalog(spark, str(path), "csv"),
        [(1, "Pot", "u", 5.0, None), (2, "Fan", "v", 6.0, None)],
    )
    assert_same_rows(
        read_url_list(spark, str(path), "amazon"),
        [(1, "amazon", "b"), (2, "amazon", "a")],
    )


@pytest.mark.parametrize(("last_url", "is_split"), [('a,"b"', True), ("a\nb", False)])
def test_large_url_list_is_split_into_partitions_unless_multiline(
    spark, tmp_path, configure, last_url, is_split
):
    configure({"spark.sql.files.maxPartitionBytes": "20k"})
    rows = list(
        enumerate([*(f"https://shop.example/{i}" for i in range(3000)), last_url])
    )
    with (tmp_path / "urls.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("request_id", "urls"), *rows])
    requests_df = read_url_list(spark, str(tmp_path / "urls.csv"), "amazon")
    assert_same_rows(requests_df.drop("channel"), rows)
    assert (requests_df.select(spark_partition_id()).distinct().count() > 1) == is_split


def test_url_list_files_with_mismatched_headers_raise(spark, tmp_path):
    (tmp_path / "a.csv").write_text("request_id,urls\n1,2\n")
    (tmp_path / "b.csv").write_text("urls,request_id\n3,4\n")
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        read_url_list(spark, str(tmp_path), "amazon").collect()


def test_csv_round_trip_preserves_arbitrary_text(spark, awkward_dir, tmp_path):
    # Fuzz the export with synthetic strings containing delimiters, quotes and other special characters.
    fragments = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "a",
        "NA",
        "nan",
        "ü",
        "🔥",
        "\ufeff",
        "'",
        "\0",
    ]
    rng = random.Random(3)
    rows = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(4))
        for _ in range(3000)
    ]
    rows += [
        (None,) * 4,
        ("",) * 4,
        ("Product", "Date", "Seller", "Price"),
        ("x" * 100_000, None, None, None),
    ]
    data_dir = write_tables(
        tmp_path / "in", raw_offers=[(1, "ebay", *row, at(1)) for row in rows]
    )
    imports.offers_csv_round_trip(spark, awkward_dir, str(tmp_path))

    round_trip_df = imports.offers_csv_round_trip(spark, data_dir, str(tmp_path))

    assert_same_rows(round_trip_df, [[value or None for value in row] for row in rows])
    assert_same_rows(
        read_csv(tmp_path / "offers_csv")[1],
        [[value or "" for value in row] for row in rows],
    )
