"""Near-duplicate clustering using fast similarity sketches, LSH banding and exact verification.

Texts whose sketches share a band are assigned to the same bucket. Buckets are never expanded into all
pairs. Instead:

1. Each member is compared with one pivot, and verified pairs are grouped into connected components.
   This resolves a bucket of duplicates of any size in linear time.
2. If a bucket still spans several groups, its texts go through an exact prefix-filter join (Xiao,
   Wang, Lin and Yu, 2008) that only pairs texts from different groups. Texts that only share a passage
   have no rare shingle in common and produce no candidate pair.

The resulting clusters are the same as if every pair in every bucket had been verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm.batches import map_texts
from tallylake.llm.frames import (
    bloom_join,
    content_key,
    wrap_in_struct,
    sieve,
    text_or_empty,
)
from tallylake.llm.sketches import SimilarityConfig, band_keys, shingle_hashes
from tallylake.operators.components import connected_components
from tallylake.operators.joins import concat, lookup
from tallylake.sources.scratch import materialize


def find_duplicate_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the row's connected component of similar texts, and `kept` is
    true if that is the row's own id. The similarity threshold is inclusive. Null texts and texts with no
    words match nothing. Texts are never truncated. Clustering depends only on the text, so duplicate
    rows get the same result. A null id never represents a cluster that contains a non-null id. Other
    columns are ignored.
    """
    clusters = _assign_clusters(docs, similarity, id_column, text_column)
    return clusters.select(
        F.col("id").alias(id_column), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one full row, the one with the smallest id, per cluster from `find_duplicate_clusters`.

    Ties between rows with the same id are broken by a content hash.
    """
    clusters = materialize(
        _assign_clusters(docs, similarity, id_column, text_column)
    ).where(F.col("class_rows") > 1)
    canonical = (
        clusters.where("kept").groupBy("group", "id").agg(F.min("key").alias("key"))
    )
    canonical = canonical.select(
        _row_key(F.col("id")).alias("row_key"), F.lit(True).alias("wins")
    )
    keep_flags = (
        clusters.select(_row_key(F.col("id")).alias("row_key"))
        .distinct()
        .join(canonical, "row_key", "left")
    )

    rows = wrap_in_struct(
        docs, id=F.col(id_column), key=content_key(text_or_empty(text_column))
    )
    candidates, unique = sieve(rows, clusters, ["key"])
    tie_breaker = F.xxhash64(F.col("row").dropFields(f"`{text_column}`").cast("string"))
    candidates = candidates.withColumn("row_key", _row_key(F.col("id")))
    candidates = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("row_key").orderBy(tie_breaker))
    )
    flagged = candidates.where(F.col("rank") == 1).join(
        keep_flags.fillna({"wins": False}), "row_key", "left"
    )
    return concat([flagged.where(F.coalesce("wins", F.lit(True))), unique]).select(
        "row.*"
    )


def _row_key(row_id: Column) -> Column:
    return F.concat("key", F.coalesce(row_id.cast("string"), F.lit("")).cast("binary"))


def _assign_clusters(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    text = text_or_empty(text_column)
    texts = docs.select(
        F.col(id_column).alias("id"), content_key(text).alias("key"), text.alias("text")
    )
    sketches = map_texts(
        texts,
        partial(band_keys, similarity=similarity),
        "n_shingles long, buckets array<long>",
    )
    sketches = materialize(sketches)
    members = _find_shared_buckets(sketches)
    candidate_texts = materialize(sieve(texts.drop("id"), members, ["key"])[0])

    pivot_merges = _compute_group_merges(
        _verify_candidate_pairs(
            _build_pivot_pairs(members), candidate_texts, similarity
        )
    )
    unresolved = materialize(
        _find_unresolved_texts(
            _apply_group_merges(members.withColumn("group", F.col("key")), pivot_merges)
        )
    )
    rows = _apply_group_merges(
        sketches.select("id", "key", "n_shingles", F.col("key").alias("group")),
        pivot_merges,
    )
    if not unresolved.isEmpty():
        pairs = _build_prefix_filter_pairs(
            unresolved.join(_lookup_texts(unresolved, "key", candidate_texts), "key"),
            similarity,
        )
        rows = _apply_group_merges(
            rows,
            _compute_group_merges(
                _verify_candidate_pairs(pairs, candidate_texts, similarity).select(
                    "group", "other_group"
                )
            ),
        )

    clusters = rows.groupBy("group").agg(
        F.min("id").alias("first_id"), F.count("*").alias("class_rows")
    )
    rows = lookup(rows, clusters, ["group"])
    component_id = F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(
        F.col("id")
    )
    return rows.withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(F.col("id"))}
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return `bucket`, `key` and `bucket_size` for each distinct text in a bucket that holds more than one."""
    bucket = F.explode("buckets").alias("bucket")
    by_bucket = (
        sketches.select("key", "buckets").distinct().select(bucket).groupBy("bucket")
    )
    shared_buckets = by_bucket.agg(F.count("*").alias("bucket_size")).where(
        F.col("bucket_size") > 1
    )
    return materialize(
        bloom_join(
            sketches.select("key", bucket), shared_buckets, ["bucket"], "inner"
        ).distinct()
    )


def _build_pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each bucket member with the bucket's pivot.

    The pivot is the text with the largest total size across all its buckets. That text is central among
    its near-duplicates, so most of them match it and most of their buckets select it as the pivot.
    """
    scored = members.withColumn(
        "company", F.sum("bucket_size").over(Window.partitionBy("key"))
    )
    pivots = scored.groupBy("bucket").agg(
        F.max(F.struct("company", "key"))["key"].alias("other")
    )
    return (
        lookup(members, pivots, ["bucket"], "inner")
        .where("key != other")
        .select("key", "other")
        .distinct()
    )


def _find_unresolved_texts(members: DataFrame) -> DataFrame:
    """Find texts in buckets that span several groups. Buckets of two are skipped, as their pair was already compared."""
    members = members.where(F.col("bucket_size") > 2)
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("group") != F.max("group")).alias("mixed"))
        .where("mixed")
    )
    return (
        lookup(members, mixed_buckets, ["bucket"], "left_semi")
        .select("key", "group")
        .distinct()
    )


def _build_prefix_filter_pairs(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate cross-group candidate pairs, including every such pair that meets the similarity threshold.

    With each shingle set sorted rarest first, a pair's overlap is bounded by the number of shingles either
    set has remaining at their first common shingle. Only a short prefix of each set can reach the threshold.
    """
    numerator, denominator = similarity.ratio

    def can_reach_threshold(remaining: str, size: str, other_size: str) -> Column:
        return F.col(remaining) * (numerator + denominator) >= numerator * (
            F.col(size) + F.col(other_size)
        )

    shingle_sets = map_texts(
        texts,
        lambda batch: [shingle_hashes(batch, similarity.shingle_words)],
        "shingles array<long>",
    )
    shingle_sets = materialize(
        shingle_sets.withColumn("size", F.size("shingles").cast("long"))
    )
    shingles = shingle_sets.select(
        "key", "group", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = bloom_join(
        shingles,
        shingles.groupBy("shingle").count().where(F.col("count") > 1),
        ["shingle"],
        "inner",
    )
    n_remaining = (
        F.row_number()
        .over(Window.partitionBy("key").orderBy(F.desc("count"), "shingle"))
        .cast("long")
    )
    prefixes = shared_shingles.withColumn("left", n_remaining).where(
        F.col("left") * denominator >= numerator * F.col("size")
    )
    prefixes = materialize(prefixes.drop("count"))

    index_prefixes = prefixes.where(
        can_reach_threshold("left", "size", "size")
    ).withColumnsRenamed(
        {
            "key": "other",
            "group": "other_group",
            "size": "other_size",
            "left": "other_left",
        }
    )
    # Join at the group level first to avoid generating pairs within a large group.
    groups = index_prefixes.groupBy("shingle", "other_group").agg(
        F.min("other_size").alias("least_size")
    )
    probes = lookup(prefixes, groups, ["shingle"], "inner").where(
        "group != other_group AND least_size <= size"
    )
    pairs = lookup(
        probes.where(can_reach_threshold("left", "size", "least_size")),
        index_prefixes,
        ["shingle", "other_group"],
        "inner",
    )
    pairs = pairs.where(
        can_reach_threshold("left", "size", "other_size")
        & can_reach_threshold("other_left", "size", "other_size")
    )
    return (
        pairs.where("(other_size, other) < (size, key)")
        .select("key", "other", "group", "other_group")
        .distinct()
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the (`key`, `other`) pairs whose full shingle sets meet the threshold, comparing words rather than hashes."""
    pairs = materialize(pairs)
    pair_columns = pairs.columns

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=2)(similarity.shingles)
        for batch in batches:
            text_pairs = zip(batch["key_text"], batch["other_text"], strict=True)
            is_similar = [
                similarity.alike(
                    get_shingles(left.as_py()), get_shingles(right.as_py())
                )
                for left, right in text_pairs
            ]
            yield batch.select(pair_columns).filter(pa.array(is_similar, pa.bool_()))

    pairs_with_text = pairs
    for side in ("key", "other"):
        encoded = _lookup_texts(pairs, side, texts).select(
            side, F.col("text").cast("binary").alias(f"{side}_text")
        )
        pairs_with_text = lookup(pairs_with_text, encoded, [side], "inner")
    return pairs_with_text.mapInArrow(verify_batches, pairs.schema.toNullable())


def _lookup_texts(df: DataFrame, key_column: str, texts: DataFrame) -> DataFrame:
    """Return one copy of each text whose key appears in `df[key_column]`. May include a few false positives."""
    return sieve(texts.withColumnRenamed("key", key_column), df, [key_column])[
        0
    ].dropDuplicates([key_column])


def _compute_group_merges(edges: DataFrame) -> DataFrame:
    return materialize(connected_components(edges).toDF("group", "merged"))


def _apply_group_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    return (
        lookup(df, merges, ["group"])
        .withColumn("group", F.coalesce("merged", "group"))
        .drop("merged")
    )
