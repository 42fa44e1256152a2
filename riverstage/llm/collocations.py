"""Mine the top collocations per language using best-first branch and bound.

Splitting a phrase with count ``a`` into parts with counts ``l`` and ``r`` gives the Dice
coefficient 2a / (l + r), stored as integer millionths. A phrase's score is the minimum over its
splits. The search tree is rooted at the frequent bigrams, and each child appends one word.

An extension is never more frequent than the original phrase, or than its own suffix after the
first word. The split after that word therefore gives an upper ``bound`` on the score of a node and
all its descendants: 2a / (f + a), where f is the count of the first word.

Open nodes are prioritised by bound and closed nodes by score. Each iteration expands the
highest-priority open nodes in one pass over the corpus. The search stops when no open node
outranks or ties with the last of a language's top-k phrases.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from riverstage.llm.frames import join_narrow, text_bytes
from riverstage.llm.phrase_counts import (
    build_bloom_filter,
    count_extensions,
    count_pairs,
    count_words,
)
from riverstage.operators.joins import join_lookup
from riverstage.operators.ranking import top_per_group, with_running_total
from riverstage.scratch import materialize_as_parquet

logger = logging.getLogger(__name__)

UNKNOWN_LANGUAGE = "und"
PERFECT_SCORE = 1_000_000
# Beam width: nodes expanded per iteration for each unfilled top-k slot. Affects runtime only.
FIRST_WIDTH, WIDENING, LAST_WIDTH = 8, 64, 1 << 27


@dataclass(frozen=True)
class PhraseRules:
    """Criteria for candidate phrases, and the number of phrases to return per language.

    A candidate has 2 to ``max_words`` words and at least ``min_count`` occurrences. It is absorbed
    if a longer candidate that contains it has at least ``absorbing_percent`` of its occurrences.
    """

    top: int = 2000
    min_count: int = 30
    max_words: int = 4
    absorbing_percent: int = 80

    def __post_init__(self) -> None:
        if self.top < 1 or self.max_words < 2:
            raise ValueError("at least one phrase of at least two words must be wanted")


USUAL_RULES = PhraseRules()


def mine_collocations(
    documents: DataFrame, rules: PhraseRules = USUAL_RULES
) -> DataFrame:
    """Return the top-scoring candidate phrases per ``lang``, excluding absorbed phrases.

    The output columns are ``lang``, ``rank`` (1-based), ``phrase``, ``a``, ``l``, ``r``, ``n`` (the
    language's total word count) and ``score``. Score ties are broken by descending frequency, then
    by UTF-8 byte order. If several splits share the minimum score, the first is used. Overlapping
    occurrences and duplicate rows are all counted.

    A null language is treated as ``und`` and a null text as empty. Very long texts are processed
    in chunks without truncation. Languages without candidates produce no rows, and empty input
    produces empty output. Other input columns are ignored.
    """
    lang = coalesce(col("lang"), lit(UNKNOWN_LANGUAGE)).alias("lang")
    lang_hash = xxhash64(lang).alias("language")
    texts = documents.select(lang_hash, text_bytes().alias("text"))
    vocabulary = materialize_as_parquet(count_words(texts))
    frequent_vocab = vocabulary.filter(col("count") >= rules.min_count)
    words = frequent_vocab.select(array("word").alias("words"), "language", "count")

    order = [col("score").desc(), col("a").desc(), "phrase"]
    top_phrases = _with_phrase_text(
        _search(texts, words, rules), frequent_vocab
    ).withColumnRenamed("count", "a")
    ranked = top_per_group(
        materialize_as_parquet(top_phrases), "rank", order, ["language"], rules.top
    )
    word_totals = vocabulary.groupBy("language").agg(F.sum("count").alias("n"))
    lang_lookup = materialize_as_parquet(
        word_totals.join(documents.select(lang_hash, lang).distinct(), "language")
    )
    return join_lookup(ranked, lang_lookup, ["language"], spread_by=["rank"]).select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def dice_score(count: Column, left_count: Column, right_count: Column) -> Column:
    """Return the Dice score of one split, using decimal arithmetic to avoid 64-bit overflow."""
    return call_function(
        "div",
        _to_decimal(count) * 2 * PERFECT_SCORE,
        _to_decimal(left_count) + right_count,
    )


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(19,0)")


def _search(texts: DataFrame, words: DataFrame, rules: PhraseRules) -> DataFrame:
    """Return the top phrases per language, including ties on score and count at the cutoff."""
    bigrams = materialize_as_parquet(count_pairs(texts, rules.min_count))
    bigram_filter = build_bloom_filter(bigrams)
    nodes = materialize_as_parquet(_build_search_nodes(bigrams, words, rules))
    for width in _iter_beam_widths(rules):
        top_nodes = _select_frontier(nodes, rules.top, width)
        if top_nodes.filter("open").isEmpty():
            break
        frontier = materialize_as_parquet(
            _with_open_suffixes(top_nodes.filter("open"), nodes)
        )
        logger.info("expanding %d of %d phrases", frontier.count(), nodes.count())
        frontier_filter = build_bloom_filter(frontier)
        extensions = count_extensions(
            texts, frontier_filter, bigram_filter, rules.max_words, rules.min_count
        )
        nodes = materialize_as_parquet(
            _expand_frontier(
                nodes, frontier, materialize_as_parquet(extensions), words, rules
            )
        )
    rank_key = struct("language", "score", "count").alias("merit")
    closed_nodes = nodes.filter(~col("open") & ~col("absorbed")).select("*", rank_key)
    top_phrases = join_narrow(
        closed_nodes, top_nodes.select(rank_key).distinct(), ["merit"], "left_semi"
    )
    return materialize_as_parquet(top_phrases.drop("merit"))


def _iter_beam_widths(rules: PhraseRules) -> Iterator[int]:
    """Yield the beam width for each search iteration.

    Early iterations use a narrow beam to extend the best nodes to full length, which provides
    scores for pruning. The beam then widens quickly because every iteration scans the full corpus.
    """
    width = FIRST_WIDTH
    yield from [width] * (rules.max_words - 2)
    while True:
        width = min(width * WIDENING, LAST_WIDTH)
        yield width


def _build_search_nodes(
    phrases: DataFrame, ngram_counts: DataFrame, rules: PhraseRules
) -> DataFrame:
    """Add ``language``, the lowest-scoring split and the upper ``bound`` to each phrase.

    ``ngram_counts`` must contain every proper prefix and suffix of the phrases.
    """
    words = col("words")
    count = col("count")
    splits = range(1, rules.max_words)
    sides = sequence(1 - size(words), size(words) - 1)
    # Side k is the prefix of k words, and side -k is the remaining suffix.
    part = when(col("side") > 0, F.slice(words, 1, col("side"))).otherwise(
        F.slice(words, 1 - col("side"), rules.max_words)
    )
    parts = phrases.withColumn("side", explode(array_remove(sides, 0))).withColumn(
        "part", part
    )
    part_counts = ngram_counts.select(
        words.alias("part"), "language", count.alias("part_count")
    )

    def get_part_count(side: int) -> Column:
        return F.max(when(col("side") == side, col("part_count")))

    def score_split(split: int) -> Column:
        left_count = get_part_count(split)
        right_count = get_part_count(-split)
        score = dice_score(count, left_count, right_count)
        fields = {"score": score, "cut": lit(split), "l": left_count, "r": right_count}
        aliased_fields = [value.alias(name) for name, value in fields.items()]
        return when(size(words) > split, struct(*aliased_fields))

    return (
        join_narrow(parts, part_counts, ["part"])
        .groupBy("words", "language", "count")
        .agg(
            array_min(array(*map(score_split, splits))).alias("weakest"),
            dice_score(count, get_part_count(1), count).alias("bound"),
        )
        .select(
            "words",
            "language",
            "count",
            "bound",
            "weakest.score",
            "weakest.l",
            "weakest.r",
        )
        .withColumns({"open": size(words) < rules.max_words, "absorbed": lit(False)})
    )


def _select_frontier(nodes: DataFrame, top: int, width: int) -> DataFrame:
    """Return the first ``top`` queue entries per language, counting ``width`` open nodes as one."""
    is_open = col("open")
    priority = when(is_open, col("bound")).otherwise(col("score"))
    queue = nodes.filter(~col("absorbed")).select(
        "words", "language", "count", "open", priority.alias("score")
    )
    order = [col("score").desc(), col("count").desc(), is_open.desc()]
    ranked = with_running_total(
        queue, ["language"], order, when(is_open, 1).otherwise(width)
    )
    return materialize_as_parquet(ranked.filter(col("running_total") <= top * width))


def _with_open_suffixes(selected_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the selected nodes plus any open nodes that are suffixes of them.

    Scoring a node's children requires the counts of its suffixes' children.
    """
    length = size("words")
    suffixes = transform(
        sequence(lit(1), length - 1), lambda start: F.slice("words", start, length)
    )
    suffix_keys = selected_nodes.select(explode(suffixes).alias("words")).distinct()
    return (
        nodes.filter("open")
        .join(suffix_keys, "words", "left_semi")
        .select("words", "language")
    )


def _expand_frontier(
    nodes: DataFrame,
    frontier: DataFrame,
    extensions: DataFrame,
    words: DataFrame,
    rules: PhraseRules,
) -> DataFrame:
    """Close the frontier nodes, flag those that are absorbed and add their children to ``nodes``.

    Checking one-word extensions is sufficient: any phrase that absorbs another contains a one-word
    extension of it that is at least as frequent.
    """
    length = size("words")
    prefix = F.slice("words", 1, length - 1)
    suffix = F.slice("words", 2, length)
    max_extension_counts = (
        extensions.select(explode(array(prefix, suffix)).alias("words"), "count")
        .groupBy("words")
        .agg(F.max("count").alias("longer"))
    )
    frontier_counts = (
        frontier.select("words")
        .join(max_extension_counts, "words", "left")
        .fillna({"longer": 0})
    )
    extension_count = col("longer")
    is_absorbed = 100 * _to_decimal(
        extension_count
    ) >= rules.absorbing_percent * _to_decimal(col("count"))
    updated = nodes.join(frontier_counts, "words", "left").withColumns(
        {
            "open": col("open") & extension_count.isNull(),
            "absorbed": coalesce((extension_count > 0) & is_absorbed, "absorbed"),
        }
    )

    parents = frontier.withColumnRenamed("words", "parent")
    children = join_narrow(extensions.withColumn("parent", prefix), parents, ["parent"])
    children = materialize_as_parquet(children.select(*words.columns))
    ngram_counts = words.union(nodes.select(*words.columns)).union(children)
    return updated.drop("longer").unionByName(
        _build_search_nodes(children.drop("language"), ngram_counts, rules)
    )


def _with_phrase_text(phrases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add a ``phrase`` column containing the words' spellings joined by single spaces."""
    words = phrases.select("*", posexplode("words").alias("place", "word"))
    used_vocab = vocabulary.join(words.select("word").distinct(), "word", "left_semi")
    ordered_spellings = sort_array(collect_list(struct("place", "spelling")))[
        "spelling"
    ]
    return (
        join_lookup(
            words,
            materialize_as_parquet(used_vocab.select("word", "spelling")),
            ["word"],
            ["words"],
        )
        .groupBy(*phrases.columns)
        .agg(array_join(ordered_spellings.cast("array<string>"), " ").alias("phrase"))
    )
