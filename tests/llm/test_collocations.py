import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from riverstage.llm import collocations, phrase_counts
from riverstage.llm.collocations import PhraseRules, dice_score, mine_collocations
from tests.building import collect_rows, table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_random_text,
    make_partitioned_df,
    add_conflicting_columns,
)

TEXTS_SCHEMA = "text string, lang string"


def extract_ngrams(words, size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def brute_force_collocations(corpus, rules: PhraseRules) -> list[tuple]:
    counts_by_lang, result = defaultdict(Counter), []
    for text, lang in corpus:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^ \t]+", segment)
            for size in range(1, rules.max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    extract_ngrams(words, size)
                )
    for lang, counts in sorted(counts_by_lang.items()):
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= rules.min_count
        }
        subsumed = {
            subphrase
            for phrase in candidates
            for size in range(2, len(phrase))
            for subphrase in extract_ngrams(phrase, size)
            if 100 * counts[phrase] >= rules.absorbing_percent * counts[subphrase]
        }
        scored = []
        for phrase in candidates - subsumed:
            count, splits = counts[phrase], [
                (counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))
            ]
            weakest_split = min(
                splits, key=lambda split, count=count: 2_000_000 * count // sum(split)
            )
            scored.append(
                (
                    b" ".join(phrase).decode(),
                    count,
                    *weakest_split,
                    total_words,
                    2_000_000 * count // sum(weakest_split),
                )
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        result += [
            (lang, rank, *row) for rank, row in enumerate(scored[: rules.top], 1)
        ]
    return result


def make_texts_with_collocations(seed: int, count: int) -> list[tuple]:
    """Generate texts from a small vocabulary of overlapping, often truncated, fixed phrases."""
    rng, corpus = random.Random(seed), []
    phrases = [
        make_random_text(seed + n, 2 + n % 5, vocabulary=60).split() for n in range(40)
    ]
    for _ in range(count):
        sampled_phrases = rng.choices(phrases, k=30)
        fragments = [
            words[rng.choice([0, 0, 0, 1]) :][: rng.randint(1, 9)]
            for words in sampled_phrases
        ]
        text = "".join(
            " ".join(fragment) + rng.choice("   \t.,\n") for fragment in fragments
        )
        corpus.append(
            (rng.choice([text, text.upper()]), rng.choice(["a", "a", "und", None]))
        )
    return corpus


@pytest.fixture
def waves(caplog):
    """Return a function that lists the logged (expanded, total) node counts per search round."""
    caplog.set_level("INFO", collocations.logger.name)
    return lambda: [
        record.args for record in caplog.records if "expanding" in record.msg
    ]


@pytest.mark.parametrize(
    "rules",
    [
        PhraseRules(12, 8),
        PhraseRules(5000, 3, 5, absorbing_percent=50),
        PhraseRules(30, 2, 2),
    ],
    ids=["the best", "all", "pairs only"],
)
def test_mined_collocations_match_brute_force(rules):
    corpus = make_texts_with_collocations(seed=1, count=150)
    assert collect_rows(
        mine_collocations(make_partitioned_df(TEXTS_SCHEMA, corpus), rules)
    ) == brute_force_collocations(corpus, rules)


def test_small_search_width_and_saturated_filters_do_not_change_results(
    monkeypatch, waves, as_if_large
):
    monkeypatch.setattr(collocations, "FIRST_WIDTH", 1)
    monkeypatch.setattr(collocations, "WIDENING", 6)
    monkeypatch.setattr(phrase_counts, "MAX_SIEVE_CELLS", 2)
    corpus = make_texts_with_collocations(seed=2, count=100)
    rules = PhraseRules(top=6, min_count=4)
    assert collect_rows(
        mine_collocations(make_partitioned_df(TEXTS_SCHEMA, corpus), rules)
    ) == brute_force_collocations(corpus, rules)
    assert len(waves()) >= 3


def test_bounds_prune_most_nodes_and_cutoff_ties_break_by_byte_order(waves):
    first_words = ["\U0001f30a", "￮", "z", "é", "a\x01", "a"]
    max_score_text = "".join(
        f"{word} b{n} c{n} d{n}. " for n, word in enumerate(first_words)
    )
    corpus = [
        (max_score_text + make_random_text(n, 2000, vocabulary=25), "a")
        for n in range(30)
    ]
    rules = PhraseRules(top=5)
    actual = collect_rows(
        mine_collocations(make_partitioned_df(TEXTS_SCHEMA, corpus), rules)
    )
    assert actual == brute_force_collocations(corpus, rules)
    assert [phrase.split(" ")[0] for _, _, phrase, *_ in actual] == [
        "a\x01",
        "a",
        "z",
        "é",
        "￮",
    ]
    assert sum(expanded for expanded, _ in waves()) < waves()[-1][1] / 5


def test_handles_edge_case_rows_overlapping_phrases_and_conflicting_columns():
    corpus = [(text, lang) for _, text, lang in EDGE_CASE_ROWS]
    corpus += [("la " * 800_000, ""), ("É é\vÉ é\fÉ é", "odd")]
    edge_case_df = add_conflicting_columns(
        make_partitioned_df(TEXTS_SCHEMA, corpus),
        "words",
        "language",
        "phrase",
        "a",
        "score",
    )
    rules = PhraseRules(min_count=2)
    assert collect_rows(
        mine_collocations(edge_case_df, rules)
    ) == brute_force_collocations(corpus, rules)


def test_dice_score_is_exact_beyond_64_bits():
    counts = [(2**62 + 1, 2**63 - 1, 2**63 - 1), (2**62 - 1, 2**62, 2**62), (1, 2, 1)]
    scores_df = table("a long, l long, r long", counts).select(
        dice_score(*map(col, "alr"))
    )
    assert collect_rows(scores_df) == [(500_000,), (666_666,), (999_999,)]
