"""Exact top-k search by integer inner product.

Queries and vectors are partitioned into blocks of bounded size, and every query block is paired
with every vector block once. Each such tile is searched by no-random-access aggregation over its
sorted lists and returns at most ``k`` rows per query, which Spark reduces to the global top ``k``.

Vector blocks are searched in waves of increasing size. Each query's current k-th score is the
threshold for the next wave, where it prunes nearly all vectors up front, so most tiles return no
rows for that query.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from riverstage.llm.frames import (
    with_stable_row_no,
    num_partitions_for,
    get_shuffle_partitions,
)
from riverstage.llm.sorted_lists import top_k_in_block
from riverstage.operators.ranking import top_per_group
from riverstage.scratch import materialize_as_parquet

COMPONENTS_PER_BLOCK = 1 << 19
WAVE_GROWTH = 8
MATCH_COLUMNS = ("query_no", "query_id", "vec_id", "score")


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, which is ``embedding`` multiplied by ``scale`` and floored.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """

    def is_finite(component: Column) -> Column:
        return coalesce(F.abs(component) < float("inf"), lit(False))

    vector = transform(
        "embedding", lambda component: floor(component.cast("double") * scale)
    )
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & forall("embedding", is_finite)
    )
    return valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    components_per_block: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id``, one-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` vectors.

    Both inputs use the output schema of ``quantise``; other columns are ignored. Ties go to the
    smaller id, and a query never matches its own id. With fewer than ``k`` vectors a query matches
    all of them, and with none it produces no rows. Shorter vectors are zero-padded. Duplicate rows
    count separately, both as queries and as matches. Very long vectors are not truncated and are
    placed in separate blocks from short ones.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, vectors = (
        with_stable_row_no(side.select("vec_id", "vector"))
        for side in (queries, vectors)
    )
    queries, num_query_blocks = _assign_blocks(queries, k, components_per_block)
    vectors, num_vector_blocks = _assign_blocks(vectors, 1, components_per_block)

    def select_top_k(matches: DataFrame) -> DataFrame:
        return top_per_group(
            matches, "rank", [col("score").desc(), "vec_id"], ["query_no"], k
        )

    num_searched = min(
        num_partitions_for(get_shuffle_partitions(queries), num_query_blocks),
        num_vector_blocks,
    )
    unbounded_queries = queries.withColumn("floor", lit(None).cast("long"))
    top_matches = select_top_k(
        _search(
            unbounded_queries, range(num_query_blocks), vectors, range(num_searched), k
        )
    )
    while num_searched < num_vector_blocks:
        wave = range(num_searched, min(num_searched * WAVE_GROWTH, num_vector_blocks))
        top_matches = materialize_as_parquet(top_matches)
        num_searched = wave.stop
        min_scores = (
            top_matches.filter(col("rank") == k)
            .select("query_no", "score")
            .toDF("row_no", "floor")
        )
        bounded_queries = queries.join(min_scores, "row_no", "left")
        new_matches = _search(
            bounded_queries, range(num_query_blocks), vectors, wave, k
        )
        top_matches = select_top_k(new_matches.unionByName(top_matches.drop("rank")))
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _assign_blocks(
    side: DataFrame, min_width: int, components_per_block: int
) -> tuple[DataFrame, int]:
    """Add ``block`` and also return the block count. Lengths within a block differ at most twofold."""
    length = greatest(F.size("vector"), lit(min_width))
    length_bucket = F.length(F.bin(length))
    block, num_blocks = lit(0).cast("long"), 0
    bucket_sizes = side.groupBy(length_bucket).agg(count("*") * F.max(length))
    for bucket, size in sorted(bucket_sizes.collect()):
        blocks_in_bucket = num_partitions_for(size, components_per_block)
        block_id = num_blocks + pmod(xxhash64("row_no"), blocks_in_bucket)
        block = when(length_bucket == bucket, block_id).otherwise(block)
        num_blocks += blocks_in_bucket
    return side.withColumn("block", block), max(num_blocks, 1)


def _search(
    queries: DataFrame,
    query_blocks: range,
    vectors: DataFrame,
    vector_blocks: range,
    k: int,
) -> DataFrame:
    """Return each query's top ``k`` matches per vector block that score at least its ``floor``."""

    def search_tile(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        matches = [np.empty((len(MATCH_COLUMNS), 0), np.int64)]
        if query_block.num_rows and vector_block.num_rows:
            width = max(
                1,
                min(_max_vector_length(query_block), _max_vector_length(vector_block)),
            )
            row_numbers = query_block["row_no"].to_numpy()
            min_scores = query_block["floor"].to_pylist()
            query_matrix, query_ids = _block_to_matrix(query_block, width)
            vector_matrix, vector_ids = _block_to_matrix(
                vector_block.sort_by("vec_id"), width
            )
            for query_idx, indices, scores in top_k_in_block(
                query_matrix, query_ids, vector_matrix, vector_ids, k, min_scores
            ):
                columns = (
                    row_numbers[query_idx],
                    query_ids[query_idx],
                    vector_ids[indices],
                    scores,
                )
                matches.append(np.broadcast_arrays(*columns))
        return pa.table(list(np.concatenate(matches, axis=1)), MATCH_COLUMNS)

    def group_by_tile(
        side: DataFrame, query_block: Column, vector_block: Column
    ) -> GroupedData:
        return (
            side.withColumns({"query_block": query_block, "vector_block": vector_block})
            .withColumn(
                "tile", col("query_block") * vector_blocks.stop + col("vector_block")
            )
            .repartition(get_shuffle_partitions(side), "tile")
            .groupBy("tile")
        )

    block_id = col("block")
    vectors = vectors.filter(block_id.between(vector_blocks[0], vector_blocks[-1]))
    query_tiles = group_by_tile(queries, block_id, _explode_block_range(vector_blocks))
    vector_tiles = group_by_tile(vectors, _explode_block_range(query_blocks), block_id)
    schema = ", ".join(f"{name} long" for name in MATCH_COLUMNS)
    return query_tiles.cogroup(vector_tiles).applyInArrow(search_tile, schema)


def _explode_block_range(blocks: range) -> Column:
    return explode(sequence(lit(blocks[0]), lit(blocks[-1]).cast("long")))


def _max_vector_length(block: pa.Table) -> int:
    return pc.max(pc.list_value_length(block["vector"])).as_py()


def _block_to_matrix(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's vectors as a matrix, zero-padded or truncated to ``width``, and their ids."""
    padded = pc.list_slice(block["vector"], 0, width, return_fixed_size_list=True)
    components = pc.list_flatten(padded).fill_null(0).to_numpy()
    return components.reshape(-1, width), block["vec_id"].to_numpy()
