"""Pack documents into training sequences using an island-model grouping genetic algorithm.

Documents are split only if they exceed the sequence capacity. Chunks shorter than a full sequence are
randomly assigned to shards of a fixed target size, so each shard follows the corpus's length distribution
and wastes less than one sequence by being packed independently. Each shard is evolved by several islands,
stored as rows that Spark distributes across tasks. Between epochs, each island's best packing migrates
to the next island in its shard. The search uses only chunk lengths; token ids are shuffled once, and
only if sequences are requested.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm.grouping import Island
from tallylake.llm.tokens import Vocabulary, tokenize_into_chunks
from tallylake.sources.scratch import materialize

_ISLANDS_SCHEMA = "shard long, island int, packings array<array<int>>, bins int, spread double, optimal boolean"


@dataclass(frozen=True)
class GeneticSearchConfig:
    """Parameters for the genetic search. The cost per chunk is independent of corpus size."""

    shard_pieces: int = 4000
    islands: int = 3
    population: int = 6
    epochs: int = 3
    generations: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shard_pieces, self.islands, self.population, self.epochs) < 1:
            raise ValueError("shards, islands, populations and epochs cannot be empty")


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    search: GeneticSearchConfig = GeneticSearchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens, returning one row per chunk.

    Each row has the document id, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length`, `ids_crc32` (checksum of the token ids as little-endian 32-bit integers), `sequence_id` and
    `offset` (position in the sequence, contiguous from 0). `with_ids` adds the token `ids` for `build_sequences`.

    Each document ends with the end-of-text token, so a null or empty text is one token long. Texts longer
    than `capacity` are split into full chunks and a shorter final chunk. Every row is packed, including
    duplicates and rows with a null id. Equal-length chunks are placed in read order, so the same files
    and settings produce the same layout. Other columns are ignored.
    """
    chunks = tokenize_into_chunks(
        docs, vocabulary, capacity, id_column, text_column, with_ids
    )
    chunks = materialize(chunks.withColumn("number", F.monotonically_increasing_id()))
    full_chunks = chunks.where(F.col("length") == capacity).withColumns(
        {"sequence_id": F.col("number"), "offset": F.lit(0)}
    )
    short_chunks = chunks.where(F.col("length") < capacity)
    packed = short_chunks.join(
        _place(short_chunks.select("number", "length"), capacity, search), "number"
    ).unionByName(full_chunks)
    columns = [
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        *(["ids"] if with_ids else []),
    ]
    return packed.select(F.col("id").alias(id_column), *columns)


def build_sequences(chunks: DataFrame) -> DataFrame:
    """Assemble chunks packed `with_ids` into one row per sequence: `sequence_id`, token `ids` and chunk `offsets`."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.flatten("parts.ids").alias("ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _place(chunks: DataFrame, capacity: int, search: GeneticSearchConfig) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each chunk. A sequence's id is the `number` of its first chunk."""
    n_shards = max(1, math.ceil(chunks.count() / search.shard_pieces))
    shards = chunks.groupBy(
        F.pmod(F.xxhash64("number", F.lit(search.seed)), F.lit(n_shards)).alias("shard")
    )
    shards = materialize(
        shards.agg(
            F.sort_array(F.collect_list(F.struct("number", "length"))).alias("pieces")
        )
    )

    best_packings = _find_best_packings(
        shards.select("shard", F.col("pieces.length").alias("lengths")),
        capacity,
        search,
    )
    binned = shards.join(best_packings, "shard").select(
        "shard", F.inline(F.arrays_zip("pieces", "packing"))
    )
    sequence_window = Window.partitionBy("shard", "packing").orderBy("number")
    return binned.select("shard", "packing", "pieces.*").select(
        "number",
        F.first("number").over(sequence_window).alias("sequence_id"),
        (F.sum("length").over(sequence_window) - F.col("length")).alias("offset"),
    )


def _find_best_packings(
    shards: DataFrame, capacity: int, search: GeneticSearchConfig
) -> DataFrame:
    """Return each shard's best `packing` across its islands. A shard stops early once it has an optimal packing."""
    n_partitions = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    islands = shards.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(search.islands - 1))).alias("island"),
        F.array().cast("array<array<int>>").alias("packings"),
    )
    elites = None
    for epoch in range(search.epochs):
        island_inputs = islands.join(shards, "shard").repartition(
            n_partitions, "shard", "island"
        )
        evolve = partial(_evolve, capacity=capacity, search=search, epoch=epoch)
        evolved = materialize(island_inputs.mapInPandas(evolve, _ISLANDS_SCHEMA))
        elites = evolved if elites is None else elites.unionByName(evolved)
        unsolved = evolved.join(
            evolved.where("optimal").select("shard"), "shard", "left_anti"
        )
        if epoch + 1 == search.epochs or unsolved.isEmpty():
            break
        islands = _migrate(unsolved, search.islands)
    fittest = F.min(F.struct("bins", "spread", F.col("packings")[0].alias("packing")))
    return elites.groupBy("shard").agg(fittest["packing"].alias("packing"))


def _migrate(islands: DataFrame, n_islands: int) -> DataFrame:
    """Add each island's best packing to the population of the next island in the ring."""
    migrants = islands.select(
        "shard",
        ((F.col("island") + 1) % n_islands).alias("island"),
        F.slice("packings", 1, 1),
    )
    joined = islands.join(
        migrants.toDF("shard", "island", "migrant"), ["shard", "island"]
    )
    return joined.select(
        "shard", "island", F.concat("packings", "migrant").alias("packings")
    )


def _evolve(
    batches: Iterator[pd.DataFrame],
    capacity: int,
    search: GeneticSearchConfig,
    epoch: int,
) -> Iterator[pd.DataFrame]:
    """Run one epoch on each island. The RNG is seeded per shard, island and epoch, so retries are deterministic."""
    for batch in batches:
        for row in batch.itertuples():
            island = Island(
                row.lengths,
                capacity,
                np.random.default_rng([search.seed, row.shard, row.island, epoch]),
            )
            packings = island.evolve(
                row.packings, search.population, search.generations
            )
            best = packings[0]
            yield pd.DataFrame(
                [
                    (
                        row.shard,
                        row.island,
                        packings,
                        *island.cost(best),
                        island.is_optimal(best),
                    )
                ]
            )
