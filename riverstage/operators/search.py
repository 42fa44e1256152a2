"""Literal substring search for a table of terms."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat,
    contains,
    count,
    explode,
    greatest,
    lit,
    lower,
    sequence,
    substring,
    transform,
)

from riverstage.functions.columns import case_when, null_to_empty
from riverstage.operators.dedup import first_per_key
from riverstage.operators.joins import join_lookup
from riverstage.scratch import materialize_as_parquet

MAX_INLINE_TERMS = 256
# Each term is indexed by n-grams of the largest of these lengths that fits in the term.
NGRAM_LENGTHS = (8, 4, 3, 2, 1, 0)


def match_terms(
    df: DataFrame,
    terms: DataFrame,
    fields: Sequence[str],
    max_inline_terms: int = MAX_INLINE_TERMS,
) -> DataFrame:
    """Return each row once per distinct ``term`` found in any of its lower-cased fields.

    A short term list is inlined as a literal and checked during the scan. A longer one goes through
    ``find_ngram_candidates``, so that the cost does not scale with rows times terms. Both paths
    verify every candidate with a full substring match and return the same result.
    """
    text_cols = {f"_lower_{name}": lower(null_to_empty(name)) for name in fields}
    searchable = df.withColumns(text_cols)
    terms = terms.select("term").dropna().distinct()
    inline_terms = [row.term for row in terms.limit(max_inline_terms + 1).collect()]
    if len(inline_terms) <= max_inline_terms:
        candidates = searchable.withColumn(
            "term", explode(lit(inline_terms).cast("array<string>"))
        )
    else:
        candidates = find_ngram_candidates(searchable, terms, list(text_cols))
    is_match = reduce(or_, [contains(text_col, "term") for text_col in text_cols])
    return candidates.filter(is_match).select(*df.columns, "term")


def find_ngram_candidates(
    df: DataFrame, terms: DataFrame, text_cols: Sequence[str]
) -> DataFrame:
    """Join each term to the rows whose ``text_cols`` contain its rarest n-gram.

    ``terms`` must be distinct. A row that contains a term contains all its n-grams, so there are no
    false negatives. N-gram frequencies are counted in ``df`` itself, so a substring common to many
    terms and rows, such as a prefix, is avoided as a join key, and a term with an n-gram that
    occurs in no row gets no candidates.
    """
    ngram_length = case_when((F.length("term") >= size, size) for size in NGRAM_LENGTHS)
    ngrams = explode(array_distinct(_ngrams("term", ngram_length))).alias("_gram")
    term_ngrams = materialize_as_parquet(terms.select("term", ngrams))
    lengths = term_ngrams.agg(collect_set(F.length("_gram"))).first()[0]
    row_ngrams = concat(
        *[_ngrams(text_col, lit(size)) for text_col in text_cols for size in lengths]
    )
    postings = df.withColumn("_gram", explode(array_distinct(row_ngrams)))

    query_ngrams = materialize_as_parquet(term_ngrams.select("_gram").distinct())
    matched_postings = join_lookup(
        postings.select("_gram", *text_cols),
        query_ngrams,
        ["_gram"],
        text_cols,
        "left_semi",
    )
    frequencies = materialize_as_parquet(
        matched_postings.groupBy("_gram").agg(count("*").alias("_rows"))
    )
    ngram_counts = join_lookup(
        term_ngrams, frequencies, ["_gram"], ["term"], "left"
    ).fillna({"_rows": 0})
    rarest = first_per_key(ngram_counts, ["term"], ["_rows", "_gram"]).filter(
        col("_rows") > 0
    )
    term_index = materialize_as_parquet(rarest.select("term", "_gram"))
    return join_lookup(postings, term_index, ["_gram"], text_cols).drop("_gram")


def _ngrams(text_col: str, length: Column) -> Column:
    """Return all substrings of the given length, or the text itself if it is shorter."""
    starts = sequence(lit(1), greatest(F.length(text_col) - length + 1, lit(1)))
    return transform(starts, lambda start: substring(text_col, start, length))
