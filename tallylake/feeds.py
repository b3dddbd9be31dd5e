"""Schemas, keys and enumerated values of the change feeds.

Each feed row is a full record image, timestamped with its arrival in the lake. A key can have many
versions, all columns are nullable and there are no delete markers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

ARRIVAL_TIME = "transaction_datetime"
ARRIVAL_DATE = "transaction_date"

# Source system values for purchase statuses (in lifecycle order) and subsidiaries.
STARTED = "INICIADA"
APPROVED = "APROVADA"
CANCELLED = "CANCELADA"
REFUNDED = "REEMBOLSADA"
STATUSES = (STARTED, APPROVED, CANCELLED, REFUNDED)
SUBSIDIARIES = ("nacional", "internacional")

# A payment is released at most this many days after the order.
MAX_RELEASE_DAYS = 5


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Feed:
    """A change feed definition, keyed by record ID and lake partition (yyyymm)."""

    name: str
    key: tuple[str, str]
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def partition(self) -> str:
        return self.key[1]

    def record_key(self) -> list[Column]:
        """Return the key columns with generic aliases, for reports that span several feeds."""
        return [
            F.col(self.key[0]).alias("record_id"),
            F.col(self.partition).alias("record_partition"),
        ]


PURCHASE = Feed(
    "purchase",
    ("purchase_id", "purchase_partition"),
    build_schema(
        purchase_id=LONG,
        buyer_id=LONG,
        prod_item_id=LONG,
        order_date=DATE,
        release_date=DATE,
        producer_id=LONG,
        purchase_partition=LONG,
        prod_item_partition=LONG,
        purchase_total_value=DOUBLE,
        purchase_status=STRING,
        transaction_datetime=TIMESTAMP_NTZ,
        transaction_date=DATE,
    ),
)

ITEM = Feed(
    "product_item",
    ("prod_item_id", "prod_item_partition"),
    build_schema(
        prod_item_id=LONG,
        prod_item_partition=LONG,
        product_id=LONG,
        item_quantity=LONG,
        purchase_value=DOUBLE,
        transaction_datetime=TIMESTAMP_NTZ,
        transaction_date=DATE,
    ),
)

EXTRA_INFO = Feed(
    "purchase_extra_info",
    PURCHASE.key,
    build_schema(
        purchase_id=LONG,
        purchase_partition=LONG,
        subsidiary=STRING,
        transaction_datetime=TIMESTAMP_NTZ,
        transaction_date=DATE,
    ),
)

COST = Feed(
    "order_transaction_cost_hist",
    PURCHASE.key,
    build_schema(
        purchase_id=LONG,
        purchase_partition=LONG,
        order_transaction_cost_vat_value=DOUBLE,
        order_transaction_cost_installment_value=DOUBLE,
        order_transaction_cost_date=DATE,
        transaction_datetime=TIMESTAMP_NTZ,
        transaction_date=DATE,
    ),
)

BRONZE_FEEDS = (PURCHASE, ITEM, EXTRA_INFO)


class Bronze(NamedTuple):
    """DataFrames for the three feeds that silver is built from."""

    purchases: DataFrame
    items: DataFrame
    extra_info: DataFrame

    @classmethod
    def load(cls, reader: Callable[[Feed], DataFrame]) -> Bronze:
        """Load each feed using `reader`."""
        return cls(*map(reader, BRONZE_FEEDS))

    def by_feed(self) -> Iterator[tuple[Feed, DataFrame]]:
        """Pair each feed definition with its DataFrame."""
        return zip(BRONZE_FEEDS, self, strict=True)

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Bronze:
        """Apply the same transformation to each feed."""
        return Bronze(*map(transform, self))

    def stacked(self, *columns: str) -> DataFrame:
        """Union the given shared columns across all feeds, adding a `feed` column with the feed name."""
        labelled_dfs = (
            df.select(F.lit(feed.name).alias("feed"), *columns)
            for feed, df in self.by_feed()
        )
        return reduce(DataFrame.unionByName, labelled_dfs)
