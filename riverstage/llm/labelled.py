"""Bounded sampling of labelled texts for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, xxhash64

MAX_TRAINING_ROWS = 200_000


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Return ``text`` and the boolean ``label_col`` for at most ``max_ids`` ids, sampled by hash.

    The limit bounds the broadcast side of the join, so the corpus is never shuffled. Label rows
    containing a null are ignored, and an id with conflicting labels counts as true.
    """
    sampled_labels = (
        labels.select("doc_id", label_col)
        .dropna()
        .groupBy("doc_id")
        .agg(bool_or(col(label_col).cast("boolean")).alias(label_col))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_ids)
    )
    labelled_df = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    # Rebalance to avoid small files: each of the many scan tasks yields only a few labelled rows.
    return labelled_df.select("text", label_col).hint("rebalance")
