"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` schema. ``sf_dir`` is the data directory.

Every stage processes texts without truncation and returns empty output for empty input. Extra
columns of any name pass through the first four stages unchanged and are ignored by packing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from riverstage.llm import queries
from riverstage.llm.line_dedup import remove_boilerplate
from riverstage.llm.mixing import assign_cyclic_weights, mix_sources
from riverstage.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from riverstage.llm.packing import tokenize_and_chunk, pack_pieces, estimate_pool_count
from riverstage.llm.stages import fingerprint_input_files, run_stages
from riverstage.llm.toxicity import drop_toxic, train_toxicity_model
from riverstage.llm.words import word_count
from riverstage.scratch import new_scratch_path


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``.

    Nothing is dropped if there are no labels. Null and empty texts get the model's base score, and
    duplicate rows are either all kept or all dropped.
    """
    training_dfs = (
        queries.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, train_toxicity_model(*training_dfs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove per-source boilerplate and recompute ``n_chars``, preserving all rows and null texts.

    Exact and near duplicates count as one page, so a duplicated article is not mistaken for
    boilerplate and reaches the next stage intact.
    """
    clusters = cluster_near_duplicates(docs)
    cleaned_df = remove_boilerplate(
        docs, site=col("source"), classes=clusters, count_as=None
    )
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Empty texts form one cluster."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target source weights, emitting each row 0 to 2 times with its original id.

    A null text counts as zero words, a null source is treated as its own source, and duplicate
    rows are sampled independently.
    """
    weights = assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    num_words = word_count(col("text"))
    return mix_sources(docs, num_words, weights, queries.MIX_RATIO, queries.MAX_REPEATS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicate and empty ones, and pack the tokens into sequences."""
    return pack_pieces(
        tokenize_and_chunk(docs, queries.resolve_tokenizer_path()),
        estimate_pool_count(docs),
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging results as Parquet in the shared scratch directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    return run_stages(STAGES, docs, sf_dir, new_scratch_path(spark, "pipeline"))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Like ``run``, but resume after the last completed stage in ``checkpoint_dir``.

    Changes to the document or label files automatically restart the pipeline from the first stage.
    After changing a stage or the tokenizer, use a new directory.
    """
    docs, labels = (
        queries.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return run_stages(
        STAGES,
        docs,
        sf_dir,
        f"{checkpoint_dir}/{fingerprint_input_files(docs, labels)}",
    )
