"""Helpers for building small test corpora of synthetic text."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "id key row row_key rank group kept spans score words size start end piece length offset number ids host path "
    "rule verdict blocks boilerplate removed matches count copies carried _route"
).split()


def generate_words(seed: object, num_words: int) -> list[str]:
    """Generate deterministic random words. Different seeds share no phrases in practice."""
    rng = Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def generate_sentence(seed: object, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def table(
    spark: SparkSession, schema: dict[str, pa.DataType], rows: Iterable[tuple]
) -> DataFrame:
    """Create a two-partition DataFrame with a dummy column for each conflicting name not in `schema`."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema, row, strict=False)) for row in rows], pa.schema(schema)
    )
    extra_columns = {
        name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES if name not in schema
    }
    return spark.createDataFrame(arrow_table).repartition(2).withColumns(extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples of doc_id and text, optionally followed by lang, source and n_chars."""
    schema = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    return table(spark, schema | {"n_chars": pa.int64()}, rows)


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(
        spark, {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}, rows
    )


def benchmark(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, {"item_id": pa.int64(), "text": pa.string()}, rows)


def sample(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without using Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=[*columns])
            .to_pydict()
            .values(),
            strict=True,
        )
    )
