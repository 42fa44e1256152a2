"""Near-duplicate clustering with Order MinHash, verified by banded alignment.

A cluster is a connected component of similar pairs, as defined in ``riverstage.llm.order_minhash``.
Exact duplicates are collapsed first. The pairs in each bucket are then resolved in two passes:

1. Buckets are split into blocks, and each block emits only a spanning forest of candidate pairs.
   This is linear work on small bitmaps, and it connects a near-duplicate cluster of any size.
2. Texts in a bucket that are still in different clusters go through an exact prefix filter, and
   the clusters it cannot rule out are compared block by block. This recovers edges missed because
   of blocking or a rejected candidate, and shared boilerplate generates no extra pairs.

Neither pass materializes a row for every pair: the second shuffles each text once per block pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from riverstage.llm.components import EDGE_SCHEMA, linked_components
from riverstage.llm.frames import (
    salted_join_by_count,
    join_narrow,
    join_wide,
    null_safe_key,
    text_digest,
    unnest_row,
    text_or_empty,
    nest_row,
)
from riverstage.llm.order_minhash import (
    SKETCH_SCHEMA,
    ParityBitmaps,
    OrderedParityBitmaps,
    OrderMinHash,
)
from riverstage.llm.rivals import find_duplicate_edges, find_candidate_buckets
from riverstage.llm.workers import frugal
from riverstage.operators.joins import salted_join
from riverstage.operators.ranking import top_per_group
from riverstage.scratch import materialize_as_parquet, temporary_table

USUAL_METHOD = OrderMinHash()
BLOCK_SIZE = 1024
# A bitmap or text larger than this counts as multiple members of a block.
MEMBER_BYTES = 4096
# Number of signatures per text used to assign it to multi-block buckets.
LARGE_BUCKET_SIGNATURES = 3


def cluster_near_duplicates(
    documents: DataFrame,
    minhash: OrderMinHash = USUAL_METHOD,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per document: ``doc_id``, ``class_id``, ``class_size``, ``kept`` and ``digest``.
    ``class_id`` is the lowest id in the cluster, with nulls ordered last. Exactly one row with that
    id is marked ``kept``, even if rows are duplicated. ``digest`` identifies the text.

    Case and whitespace are ignored, so null, empty and blank texts form one cluster. Long texts are
    sketched and aligned without truncation. Empty input returns no rows, and other columns are
    ignored. ``block_size`` limits how much a task compares at once and does not affect recall.
    """

    @arrow_udf(SKETCH_SCHEMA)
    @frugal
    def sketch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(minhash.sketch, batches)

    corpus = documents.select(
        "doc_id",
        text_digest().alias("digest"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    row_no = monotonically_increasing_id().alias("row_no")
    sketched = corpus.select(
        "doc_id", "digest", sketch_udf("text").alias("sketch"), row_no
    )
    sort_key = struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", "digest", "row_no"
    )
    with temporary_table(sketched) as materialized:
        rows = materialize_as_parquet(materialized.drop("sketch"))
        distinct_texts = materialize_as_parquet(
            materialized.groupBy("digest").agg(
                F.min("row_no").alias("node"),
                F.min(sort_key).alias("keeper"),
                count("*").alias("copies"),
                first("sketch").alias("sketch"),
            )
        )
    components = _cluster_distinct_texts(distinct_texts, corpus, minhash, block_size)

    labelled = materialize_as_parquet(
        _with_component(distinct_texts.drop("sketch"), components)
    )
    canonical_row = F.min("keeper")
    clusters = materialize_as_parquet(
        labelled.groupBy("component").agg(
            canonical_row["doc_id"].alias("class_id"),
            canonical_row["row_no"].alias("kept_row"),
            F.sum("copies").alias("class_size"),
        )
    )
    members = salted_join_by_count(rows, labelled, "digest", "copies", "row_no")
    is_canonical = (col("row_no") == col("kept_row")).alias("kept")
    return salted_join_by_count(
        members, clusters, "component", "class_size", "row_no"
    ).select("doc_id", "class_id", "class_size", is_canonical, "digest")


def drop_near_duplicates(
    documents: DataFrame, minhash: OrderMinHash = USUAL_METHOD
) -> DataFrame:
    """Return each cluster's canonical row unchanged, as chosen by ``cluster_near_duplicates``."""
    join_keys = ["id", "digest"]
    duplicate_keys = materialize_as_parquet(
        cluster_near_duplicates(documents, minhash)
        .filter(col("class_size") > 1)
        .groupBy(null_safe_key(col("doc_id")).alias("id"), "digest")
        .agg(bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay"))
        .filter(~col("all_stay"))
    )
    rows = nest_row(documents, id=null_safe_key(col("doc_id")), digest=text_digest())
    deduplicated = join_wide(rows, duplicate_keys, join_keys, "left_anti")
    repeated_canonical_keys = duplicate_keys.filter("one_stays")
    if not repeated_canonical_keys.isEmpty():
        repeated_rows = join_wide(rows, repeated_canonical_keys, join_keys, "left_semi")
        deduplicated = deduplicated.unionByName(repeated_rows.dropDuplicates(join_keys))
    return unnest_row(deduplicated)


def _cluster_distinct_texts(
    distinct_texts: DataFrame, corpus: DataFrame, minhash: OrderMinHash, block_size: int
) -> DataFrame:
    """Return ``node`` and ``component`` for each distinct text that has a near-duplicate."""
    sketches = distinct_texts.select("node", "sketch.*")
    nodes = distinct_texts.select("node", "digest")
    members = _get_shared_bucket_members(sketches, minhash, block_size)
    bitmaps = sketches.select("node", "words", "bitmap", "front")

    blocks = members.withColumn("tile", _assign_block(col("blocks")))
    candidate_pairs = materialize_as_parquet(
        _generate_candidate_pairs(blocks.join(bitmaps, "node"), minhash)
    )
    # In a single-block bucket, the spanning forest already covers every text with a possible match.
    candidate_nodes = (
        _explode_endpoints(candidate_pairs)
        .union(members.filter(col("blocks") > 1).select("node"))
        .distinct()
    )
    candidate_nodes = materialize_as_parquet(
        nodes.join(candidate_nodes, "node", "left_semi")
    )
    texts = materialize_as_parquet(
        join_wide(corpus, candidate_nodes, ["digest"])
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    components = linked_components(_verified(candidate_pairs, texts, minhash))

    unresolved = _get_cross_component_members(
        _with_component(members.join(candidate_nodes, "node", "left_semi"), components)
    )
    if unresolved.isEmpty():
        return components
    unresolved = materialize_as_parquet(
        join_wide(texts, unresolved, ["node"]).select("*", _size_weight("text"))
    )
    candidate_buckets = find_candidate_buckets(unresolved, minhash)
    if candidate_buckets.isEmpty():
        return components
    candidate_members = materialize_as_parquet(
        join_narrow(unresolved, candidate_buckets, ["component"])
    )
    tiles = _tiles_across_components(candidate_members, block_size).groupBy(
        "bucket", "tile"
    )
    edges = tiles.applyInArrow(
        lambda tile: find_duplicate_edges(tile, minhash), EDGE_SCHEMA
    )
    return _merge_components(components, materialize_as_parquet(edges))


def _size_weight(column_name: str) -> Column:
    return (floor(octet_length(column_name) / (MEMBER_BYTES + 1)) + 1).alias("load")


def _get_shared_bucket_members(
    sketches: DataFrame, minhash: OrderMinHash, block_size: int
) -> DataFrame:
    """Return ``bucket``, ``node`` and the ``blocks`` count for buckets with at least two members.

    Near-duplicates share many buckets, so buckets with identical members are deduplicated. A large
    cluster fills dozens of multi-block buckets, but a few are enough to connect it. Each text is
    therefore assigned to only a few. The second pass sees all such texts and finds any missed edges.
    """
    entries = _explode_buckets(sketches)
    shared_buckets = materialize_as_parquet(
        entries.groupBy("bucket")
        .agg(
            count("*").alias("texts"),
            ceil(F.sum("load") / block_size).alias("blocks"),
            bit_xor(xxhash64("node")).alias("members"),
        )
        .filter(col("texts") > 1)
        .groupBy("members", "texts", "blocks")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "blocks")
    )
    member_columns = ["bucket", "node", "blocks"]
    # A single-block bucket has at most ``block_size`` entries, so it is never a hot key.
    small_bucket_members = entries.join(
        shared_buckets.filter(col("blocks") == 1), "bucket"
    ).select(member_columns)
    large_buckets = materialize_as_parquet(shared_buckets.filter(col("blocks") > 1))
    if large_buckets.isEmpty():
        return materialize_as_parquet(small_bucket_members)

    def join_large_buckets(bucket_entries: DataFrame) -> DataFrame:
        return join_narrow(bucket_entries, large_buckets, ["bucket"]).select(
            member_columns
        )

    is_primary_signature = col("place") % minhash.signatures < LARGE_BUCKET_SIGNATURES
    primary_members = materialize_as_parquet(
        join_large_buckets(entries.filter(is_primary_signature))
    )
    assigned_nodes = materialize_as_parquet(primary_members.select("node").distinct())
    fallback_members = join_large_buckets(
        _explode_buckets(join_narrow(sketches, assigned_nodes, ["node"], "left_anti"))
    )
    largest_first = [col("blocks").desc(), "bucket"]
    fallback_members = top_per_group(
        fallback_members, "turn", largest_first, ["node"], LARGE_BUCKET_SIGNATURES
    )
    return materialize_as_parquet(
        small_bucket_members.union(primary_members).union(fallback_members.drop("turn"))
    )


def _explode_buckets(sketches: DataFrame) -> DataFrame:
    buckets = posexplode("buckets").alias("place", "bucket")
    return sketches.select("node", _size_weight("bitmap"), buckets)


def _get_cross_component_members(members: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for members that may share a bucket with another component."""
    members = materialize_as_parquet(members)
    is_mixed = (F.min("component") != F.max("component")) | (F.max("blocks") > 1)
    buckets = members.groupBy("bucket").agg(is_mixed.alias("is_mixed"))
    mixed_buckets = materialize_as_parquet(buckets.filter("is_mixed").select("bucket"))
    mixed_members = join_narrow(members, mixed_buckets, ["bucket"], "left_semi")
    return materialize_as_parquet(mixed_members.select("node", "component").distinct())


def _assign_block(num_blocks: Column) -> Column:
    """Hash nodes to blocks differently per bucket, so a large cluster's spanning forests overlap."""
    return pmod(xxhash64("bucket", "node"), num_blocks)


def _tiles_across_components(members: DataFrame, block_size: int) -> DataFrame:
    """Replicate each member to the tiles (block pairs) where it may match another component.

    A bucket's largest component gets the last blocks, which are never paired with each other.
    """
    block_layout = materialize_as_parquet(
        members.groupBy("bucket", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.sum("load").alias("total"),
            max_by("component", "load").alias("largest"),
            ceil(F.max("load") / block_size).alias("inner"),
            ceil((F.sum("load") - F.max("load")) / block_size).alias("outer"),
        )
        .filter(col("outer") > 0)
    )
    inner_blocks = col("inner")
    outer_blocks = col("outer")
    in_largest = col("component") == col("largest")
    block = when(in_largest, outer_blocks + _assign_block(inner_blocks)).otherwise(
        _assign_block(outer_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1,
    )
    min_block = least("block", "partner")
    max_block = greatest("block", "partner")
    return (
        salted_join_by_count(members, block_layout, "bucket", "total", "node")
        .withColumns({"block": block, "partner": explode(paired_blocks)})
        .select(
            "bucket",
            "node",
            "component",
            "text",
            (min_block * (outer_blocks + inner_blocks) + max_block).alias("tile"),
            (col("block") - col("partner")).alias("side"),
        )
    )


def _generate_candidate_pairs(tiles: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return the distinct edges of all tiles' spanning forests, with ``origin`` > ``target``."""

    @frugal
    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"]
            offsets, fields = members.offsets.to_pylist(), members.values.flatten()
            nodes, word_counts, full_bitmaps, front_bitmaps = (
                field.to_numpy(zero_copy_only=False) for field in fields
            )
            pair_indices = []
            for start, end in zip(offsets, offsets[1:], strict=False):
                bitmaps = OrderedParityBitmaps(
                    full_bitmaps[start:end],
                    front_bitmaps[start:end],
                    word_counts[start:end],
                )
                edges = _minimum_spanning_forest(
                    bitmaps, nodes[start:end], minhash.max_difference()
                )
                pair_indices.extend(start + index for edge in edges for index in edge)
                if len(pair_indices) > BLOCK_SIZE**2 or end == offsets[-1]:
                    endpoints = nodes[pair_indices].reshape(-1, 2)
                    yield pa.record_batch(
                        {
                            "origin": endpoints.max(axis=1),
                            "target": endpoints.min(axis=1),
                        }
                    )
                    pair_indices = []

    return (
        tiles.groupBy("bucket", "tile")
        .agg(collect_list(struct("node", "words", "bitmap", "front")).alias("members"))
        .select("members")
        .mapInArrow(generate_edges, EDGE_SCHEMA)
        .distinct()
    )


def _minimum_spanning_forest(
    bitmaps: ParityBitmaps, nodes: np.ndarray, max_difference: float
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of a minimum spanning forest within ``max_difference`` (Prim's algorithm)."""
    num_nodes = len(nodes)
    distance = np.full(num_nodes, np.inf)
    nearest = np.zeros(num_nodes, np.int64)
    unvisited = np.ones(num_nodes, bool)
    current = nodes.argmin()
    for _ in range(num_nodes - 1):
        unvisited[current], distance[current] = False, np.inf
        difference = bitmaps.least_difference(current)
        is_closer = unvisited & (difference < distance)
        distance[is_closer], nearest[is_closer] = difference[is_closer], current
        current = distance.argmin()
        if distance[current] <= max_difference:
            yield nearest[current], current


def _verified(pairs: DataFrame, texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return the candidate pairs whose full-text alignment meets the similarity threshold."""

    @arrow_udf("boolean")
    @frugal
    def is_similar_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for origins, targets in batches:
            yield pa.array(
                map(minhash.are_similar, minhash.split(origins), minhash.split(targets))
            )

    node_degrees = materialize_as_parquet(
        _explode_endpoints(pairs).groupBy("node").count()
    )
    texts = join_narrow(texts, node_degrees, ["node"], "left_semi")
    for endpoint, other_endpoint in (("origin", "target"), ("target", "origin")):
        endpoint_texts = texts.toDF(endpoint, f"{endpoint}_text")
        counts = node_degrees.toDF(endpoint, "count")
        pairs = salted_join(
            pairs, endpoint_texts, [endpoint], [other_endpoint], counts=counts
        )
    similar_pairs = pairs.filter(is_similar_udf("origin_text", "target_text"))
    return materialize_as_parquet(similar_pairs.select("origin", "target"))


def _explode_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("origin", "target")).alias("node"))


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = nodes.join(components, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """Recompute the connected components after adding the edges in ``links``."""
    if links.isEmpty():
        return components
    star_edges = components.select(
        col("node").alias("origin"), col("component").alias("target")
    )
    return linked_components(star_edges.unionByName(links))
