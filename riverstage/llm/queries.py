"""Queries that run each corpus operator, with standard settings, on a table in a data directory."""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from riverstage.llm.collocations import mine_collocations
from riverstage.llm.exact_dedup import find_exact_duplicates
from riverstage.llm.frames import text_or_empty
from riverstage.llm.language_model import score_texts, train_language_model
from riverstage.llm.line_dedup import MAX_PAGE_RATIO, remove_boilerplate
from riverstage.llm.mixing import assign_cyclic_weights, plan_mix
from riverstage.llm.near_dedup import cluster_near_duplicates
from riverstage.llm.packing import tokenize_and_chunk, pack_pieces, estimate_pool_count
from riverstage.llm.quality import score_quality, train_quality_model
from riverstage.llm.resampling import fit_importance, resample
from riverstage.llm.sharding import assign_shards, add_document_metrics
from riverstage.llm.top_k import quantise, top_k_inner_products
from riverstage.llm.toxicity import score_toxicity, train_toxicity_model
from riverstage.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from riverstage.llm.words import word_count
from riverstage.sources.files import escape_glob

URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]
TOKENIZER_NAME = "byte_bpe_50k.json"
SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
MIX_RATIO = 1.5
MAX_REPEATS = 2
QUERY_SAMPLE_INTERVAL = 100
NUM_NEIGHBOURS = 10

_LOWERED_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def _crc32_sql(text_expr: str) -> str:
    """Build DuckDB SQL that computes a string's CRC-32 bit by bit with the standard polynomial."""
    bit_expr = f"get_bit(encode({text_expr})::BIT, xor(place, 7)::INTEGER)"
    return f"""xor({0xFFFFFFFF}, list_reduce(
        range(8 * strlen({text_expr})),
        lambda crc, place: xor(crc >> 1, (xor(crc, {bit_expr}) & 1) * {0xEDB88320}), {0xFFFFFFFF}))"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        escape_glob(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    )


def resolve_tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


URL_VERDICTS_SQL = f"""
WITH urls AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, '{ALLOW}') AS verdict
FROM urls u
LEFT JOIN (VALUES {", ".join(map(repr, URL_RULES))}) r(host, path, verdict)
    ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, spark.createDataFrame(URL_RULES, RULE_SCHEMA)).drop(
        "url"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_holdout(folds=3)
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "digest"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model, holding out a fifth of them from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _is_holdout(folds=5)
    model = train_language_model(documents.filter(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in it as kept."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    documents = read_table(spark, data_dir, "documents")
    chunks = tokenize_and_chunk(documents, resolve_tokenizer_path()).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pack_pieces(chunks.drop("ids"), estimate_pool_count(documents))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shard sizes and colocating identical texts."""
    document_metrics = add_document_metrics(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id", "size", "tokens", "group", crc32(text_or_empty()).alias("text_crc32")
    )
    return assign_shards(document_metrics, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a weighted mix of the sources."""
    documents = read_table(spark, data_dir, "documents")
    document_sizes = documents.select(
        "doc_id", "source", word_count(col("text")).alias("size")
    )
    weights = assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_mix(
        document_sizes, col("size"), weights, MIX_RATIO, MAX_REPEATS
    ).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


NEAREST_VECTORS_SQL = f"""
WITH vectors AS (
    SELECT row_number() OVER () AS row_no, vec_id,
           [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.row_no, q.vec_id AS query_id, v.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, v.vector)]), 0) AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % {QUERY_SAMPLE_INTERVAL} = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score::BIGINT AS score
FROM scored
QUALIFY rank <= {NUM_NEIGHBOURS}
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours by inner product of every 100th embedding, excluding itself."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return top_k_inner_products(queries, vectors, NUM_NEIGHBOURS)


TEXTS_WITHOUT_BOILERPLATE_SQL = f"""
WITH site_pages AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no,
           count(DISTINCT coalesce(text, '')) OVER (PARTITION BY source) AS total,
           doc_id, source, text, string_split(text, chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT row_no, source, total, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no,
           trim(line, ' ' || chr(9) || chr(13)) AS content, md5(text) AS page
    FROM site_pages
), counted AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, content) AS pages,
           content <> '' AND pages > 1 AND pages / total > {MAX_PAGE_RATIO} AS dropped
    FROM lines
)
SELECT doc_id, p.source,
       CASE WHEN p.text IS NOT NULL THEN
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')
       END AS text,
       count(*) FILTER (dropped)::INTEGER AS removed_lines
FROM site_pages p LEFT JOIN counted USING (row_no)
GROUP BY row_no, doc_id, p.source, p.text
"""


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the boilerplate lines that repeat across its source."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return remove_boilerplate(documents, site=col("source"))


IMPORTANCE_SAMPLE_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, in_target, regexp_extract_all(
        {_LOWERED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, false AS in_target FROM documents
          UNION ALL SELECT NULL, text, true FROM benchmark)
), features AS (
    SELECT row_no, in_target, unnest(words) AS feature FROM texts
    UNION ALL SELECT row_no, in_target, unnest(words[:-2]) || ' ' || unnest(words[2:]) FROM texts
), hashed AS MATERIALIZED (
    FROM features JOIN (
        SELECT feature, {_crc32_sql("feature")} % 10000 AS bucket
        FROM (SELECT DISTINCT feature FROM features)) USING (feature)
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1)::DOUBLE * (sum(s) OVER () + 10000)
                                   / ((s + 1)::DOUBLE * (sum(t) OVER () + 10000)))) AS gain
    FROM (SELECT bucket, count_if(in_target) AS t, count_if(NOT in_target) AS s
          FROM hashed GROUP BY bucket)
), scored AS (
    SELECT doc_id, coalesce(features, 0) AS n_features, coalesce(mean_gain, 0)::BIGINT AS weight,
           ('0x' || sha256(concat('7:', doc_id))[:8])::BIGINT::DOUBLE AS lot,
           weight + floor(-1000 * ln(-ln((lot + 0.5) / 4294967296)))::BIGINT AS score,
           len(words) >= 20 AS takes_part
    FROM texts LEFT JOIN (
        SELECT row_no, count(*) AS features, floor(sum(gain) / count(*)) AS mean_gain
        FROM hashed JOIN gains USING (bucket) GROUP BY row_no) USING (row_no)
    WHERE NOT in_target
)
SELECT doc_id, n_features, weight, score, if(takes_part AND place <= drawn, place, NULL) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY takes_part ORDER BY score DESC, doc_id) AS place,
             25 * count(*) OVER (PARTITION BY takes_part) // 100 AS drawn
      FROM scored)
"""


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by similarity to the benchmark texts and rank a 25% importance sample."""
    documents = read_table(spark, data_dir, "documents")
    return resample(
        documents, fit_importance(documents, read_table(spark, data_dir, "benchmark"))
    )


TOP_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, unnest([1, 2, 3, 4]) AS size
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(string_split_regex({_LOWERED_TEXT}, '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), counts AS MATERIALIZED (
    SELECT lang, size, array_to_string(run[:size], ' ') AS phrase, count(*) AS a
    FROM (SELECT lang, size,
                 [unnest(words), unnest(words[2:]), unnest(words[3:]), unnest(words[4:])] AS run
          FROM pieces)
    WHERE run[size] IS NOT NULL GROUP BY ALL
), cuts AS MATERIALIZED (
    SELECT *, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k
    FROM counts WHERE a >= 30
), weakest AS (
    SELECT c.lang, c.phrase, c.a, head.a AS l, rest.a AS r,
           (2000000::HUGEINT * c.a // (l + r))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON (head.lang, head.phrase) = (c.lang, array_to_string(words[:k], ' '))
    JOIN counts rest ON (rest.lang, rest.phrase) = (c.lang, array_to_string(words[k + 1:], ' '))
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
), contained AS (
    SELECT lang, array_to_string(words[k:k + part - 1], ' ') AS phrase, max(a) AS longer
    FROM (SELECT *, unnest(range(2, size)) AS part FROM cuts) GROUP BY 1, 2
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest
JOIN (SELECT lang, sum(a)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang) USING (lang)
LEFT JOIN contained USING (lang, phrase)
WHERE 100 * coalesce(longer, 0) < 80 * a
QUALIFY rank <= 2000
"""


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2000 collocations of two to four words, by association score."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_holdout(folds=4, fold=2)
    model = train_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _is_holdout(folds: int, fold: int = 1) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``folds``. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
