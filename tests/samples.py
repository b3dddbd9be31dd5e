"""Builders for hand-written test rows. Date and timestamp arguments omit the year, which is always 2026."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.feeds import APPROVED, EXTRA_INFO, ITEM, PURCHASE, Bronze
from tallylake.sources.tables import LANDED_FILE_SCHEMA


def day(text: str | None) -> date | None:
    return text and date.fromisoformat(f"2026-{text}")


def at(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(f"2026-{text}")


def purchase(
    number,
    status=APPROVED,
    released="01-06",
    total=100.0,
    arrived="01-05 10:00",
    **others,
) -> dict:
    return {
        "purchase_id": number,
        "buyer_id": 1,
        "prod_item_id": number,
        "order_date": day("01-05"),
        "release_date": day(released),
        "producer_id": 1,
        "purchase_partition": 202601,
        "prod_item_partition": 202601,
        "purchase_total_value": total,
        "purchase_status": status,
        **_make_arrival_fields(arrived),
        **others,
    }


def item(number, quantity=2, price=50.0, arrived="01-05 10:00", **others) -> dict:
    row = {"prod_item_id": number, "prod_item_partition": 202601, "product_id": 1}
    return (
        row
        | {"item_quantity": quantity, "purchase_value": price}
        | _make_arrival_fields(arrived)
        | others
    )


def extra(number, subsidiary="nacional", arrived="01-05 10:00", **others) -> dict:
    return (
        {"purchase_id": number, "purchase_partition": 202601, "subsidiary": subsidiary}
        | _make_arrival_fields(arrived)
        | others
    )


def create_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def feeds(spark: SparkSession, purchases=(), items=(), extra_info=()) -> Bronze:
    return Bronze(
        create_df(spark, PURCHASE.schema, purchases),
        create_df(spark, ITEM.schema, items),
        create_df(spark, EXTRA_INFO.schema, extra_info),
    )


def landed_files(
    spark: SparkSession, files: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a landed-files DataFrame from (feed, landed_at, csv_text) tuples, with file IDs starting at 0."""
    return create_df(
        spark,
        LANDED_FILE_SCHEMA,
        [
            (file_id, feed, at(landed_at), csv_text)
            for file_id, (feed, landed_at, csv_text) in enumerate(files)
        ],
    )


def _make_arrival_fields(arrived: str | None) -> dict:
    return {
        "transaction_datetime": at(arrived),
        "transaction_date": arrived and at(arrived).date(),
    }
