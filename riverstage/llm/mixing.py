"""Mix sources to target weights using whole documents and subset-sum budget fitting.

Each source first contributes as many full passes as fit in its target. For the remainder, its
documents are counted by exact length, a knapsack over those counts decides how many of each length
to take, and seeded sampling decides which. A task only ever holds a source's length histogram.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    md5,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from riverstage.llm.budget_fitting import fit_budget
from riverstage.llm.frames import (
    is_broadcastable,
    join_narrow,
    join_wide,
    with_stable_row_no,
    unnest_row,
    nest_row,
)
from riverstage.operators.ranking import with_row_number
from riverstage.scratch import materialize_as_parquet


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle``, in code point order, nulls last."""
    sources = documents.select("source").distinct()
    ranked_sources = with_row_number(sources, "place", [col("source").asc_nulls_last()])
    weights = array(*[lit(float(weight)) for weight in weight_cycle])
    return ranked_sources.select(
        "source", weights[(col("place") - 1) % len(weight_cycle)].alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    size: Column,
    weights: DataFrame,
    total_share: float,
    max_repeats: int,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and the row's number of ``copies``.

    ``size`` is a document's token count, and ``weights`` has a ``weight`` for each ``source``. The
    budget, ``total_share`` times the total token count, is split across sources by weight. Targets
    are capped at ``max_repeats`` times the source size, and the excess is redistributed to the
    other sources. Each source then gets as close to its target as whole documents allow, and the
    copy counts of its documents differ by at most one.

    A null source is treated like any other. A source without a positive weight is allocated
    nothing, and duplicate weight entries are summed. A null size counts as 0; such documents are
    included in full passes only. Duplicate rows are separate documents. Sampling among documents
    of equal length depends only on ``seed`` and ``doc_id``, and if two sums are equally close to
    the target, the lower is used. A very long document is never truncated: it is included if that
    brings the total closer to the target. Empty input produces empty output.
    """
    nested_df = with_stable_row_no(
        nest_row(
            documents,
            source=_source_key(),
            size=greatest(size.cast("long"), lit(0)),
            draw=xxhash64(lit(seed), "doc_id"),
        )
    )
    group_keys = ["source", "size"]
    length_counts = materialize_as_parquet(nested_df.groupBy(*group_keys).count())
    targets = materialize_as_parquet(
        _compute_source_targets(length_counts, weights, total_share, max_repeats)
    )
    length_counts = join_narrow(length_counts, targets, ["source"])
    quotas = materialize_as_parquet(_compute_remainder_quotas(length_counts, seed))

    # Reduce each (source, size) sample to a cutoff sort key, so the wide rows need only one lookup.
    sort_key = struct("draw", "row_no")
    ranked_df = with_row_number(
        join_narrow(nested_df.drop("row"), quotas, group_keys),
        "place",
        [sort_key],
        group_keys,
    )
    cutoffs = ranked_df.filter(col("place") == col("quota")).select(
        *group_keys, sort_key.alias("last_lot")
    )
    if is_broadcastable(targets):
        # Rows in a group with no cutoff only need their source's target.
        with_cutoffs = join_wide(
            nested_df, materialize_as_parquet(cutoffs), group_keys, "left"
        )
        joined_df = with_cutoffs.join(broadcast(targets), "source")
    else:
        joined_df = join_narrow(
            nested_df,
            materialize_as_parquet(length_counts.join(cutoffs, group_keys, "left")),
            group_keys,
        )
    copies = col("passes") + when(sort_key <= col("last_lot"), 1).otherwise(0)
    return unnest_row(joined_df, "size", "source_size", "target", copies=copies)


def mix_sources(
    documents: DataFrame,
    size: Column,
    weights: DataFrame,
    total_share: float,
    max_repeats: int,
    seed: int = 0,
) -> DataFrame:
    """Return each row, unchanged, repeated by the number of ``copies`` that ``plan_mix`` assigns."""
    nested_df = nest_row(
        documents, doc_id=col("doc_id"), source=col("source"), size=size
    )
    plan = plan_mix(nested_df, col("size"), weights, total_share, max_repeats, seed)
    return unnest_row(plan.select("row", explode(array_repeat(lit(0), "copies"))))


def _source_key() -> Column:
    """Return a null-safe digest of ``source``, used as a join key to keep lookup rows narrow."""
    return unhex(md5(to_json(struct("source"))))


def _compute_source_targets(
    length_counts: DataFrame, weights: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's ``source_size``, ``target``, full ``passes`` and tokens ``left`` over."""
    weights = weights.groupBy(_source_key().alias("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize_as_parquet(
        length_counts.groupBy("source")
        .agg(F.sum(col("size") * col("count")).alias("source_size"))
        .join(weights, "source", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    source_size = col("source_size")
    weight = col("weight")
    token_cap = source_size * max_repeats
    tokens_per_weight = _solve_water_filling(sources, total_share, token_cap)
    target = when(weight > 0, least(weight * tokens_per_weight, token_cap)).otherwise(
        0.0
    )
    passes = zeroifnull(floor(try_divide(target, source_size)))
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        passes.cast("int").alias("passes"),
        F.round(target - passes * source_size).cast("long").alias("left"),
    )


def _solve_water_filling(
    sources: DataFrame, total_share: float, token_cap: Column
) -> float:
    """Find the tokens per unit of weight at which the sources below their cap exhaust the budget."""
    weight, level = col("weight"), 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= token_cap)
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, token_cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (total_tokens * total_share - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _compute_remainder_quotas(length_counts: DataFrame, seed: int) -> DataFrame:
    """Compute the ``quota`` of documents that get one extra copy, per source and length."""

    def fit_quotas(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        sizes = group["size"].to_numpy()
        counts = group["count"].to_numpy()
        quotas = fit_budget(sizes, counts, group["left"][0].as_py(), seed % (1 << 32))
        return group.select(["source", "size"]).append_column("quota", pa.array(quotas))

    return (
        length_counts.filter((col("size") > 0) & (col("left") > 0))
        .select("source", "size", "count", "left")
        .groupBy("source")
        .applyInArrow(fit_quotas, "source binary, size long, quota long")
        .filter(col("quota") > 0)
    )
