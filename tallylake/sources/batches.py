"""An append-only table with idempotent batch writes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallylake.feeds import LONG
from tallylake.sources.tables import read_or_empty


@dataclass(frozen=True)
class BatchTable:
    """A table with one `batch_id=n` partition per batch. Rewriting a batch overwrites its partition."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch. The signature is compatible with `foreachBatch`."""
        df.select(*self.schema.names).write.mode("overwrite").parquet(
            self._folder(batch_id)
        )

    def read(self, through: int | None = None) -> DataFrame:
        """Read all batches, or only those with a batch ID up to and including `through`."""
        df = self._numbered()
        return (df if through is None else df.where(F.col("batch_id") <= through)).drop(
            "batch_id"
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return read_or_empty(self.spark, self._folder(batch_id), self.schema)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def _numbered(self) -> DataFrame:
        return read_or_empty(
            self.spark,
            self.path,
            StructType([*self.schema, StructField("batch_id", LONG)]),
        )
