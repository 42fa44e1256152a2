"""Tests for the built-in corpus queries and the pipeline on sample, edge-case and empty tables."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from riverstage.llm import queries
from riverstage.llm.__main__ import main
from riverstage.plans.listing import get_reference_sql
from riverstage.scratch import materialize_as_parquet
from tests.building import make_arrow_table
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_contiguous_sequences,
    add_toxic_words,
    make_random_text,
    records,
    add_conflicting_columns,
    split_words,
)

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, source string, lang string, n_chars long",
    "labels": "doc_id long, toxic int, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
QUERIES_WITH_SPEC = [
    queries.url_verdicts,
    queries.exact_copies,
    queries.nearest_vectors,
    queries.texts_without_boilerplate,
    queries.importance_sample,
    queries.top_collocations,
]
QUERIES_WITHOUT_SPEC = [
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.language_model_scores,
    queries.packed_pieces,
    queries.balanced_shards,
    queries.source_mix,
    queries.quality_scores,
    corpus_pipeline.run,
]


def write_tables(data_dir, **tables) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_data(tmp_path_factory):
    # The URLs are fictitious.
    urls = [
        None,
        "",
        "x://NET/",
        "x://a.example.net/en/#",
        "x://a.example.net/en/#",
        "x://org/fr",
    ]
    vectors = [
        [1.0, 2.0],
        [1.0, 2.0],
        [0.5],
        [],
        None,
        [None],
        [float("nan")],
        [-3.0, 1.0, 2.0],
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        documents=[
            *EDGE_CASE_ROWS,
            *[(n, f" menu\r\n\n{n % 4}\nmenu", None) for n in range(18)],
            *[
                (
                    n // 2 or None,
                    make_random_text(n // 2, 60, vocabulary=3),
                    "few words",
                )
                for n in range(18)
            ],
        ],
        benchmark=[(1, None), (None, "W1 w2, Ünï 漢字"), (2, "")],
        pages=[(n // 2 or None, url) for n, url in enumerate(urls)],
        embeddings=[(n // 2 * 50, vector) for n, vector in enumerate(vectors)]
        + [(None, [1.0])],
    )


@pytest.fixture(scope="module")
def sample_texts(small_data) -> dict:
    table = pq.read_table(small_data / "documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))


@pytest.mark.parametrize("query", QUERIES_WITH_SPEC)
def test_matches_reference_sql_on_sample_corpus(spark, query, medium_data):
    assert_matches_sql(
        query(spark, str(medium_data)), get_reference_sql(query), medium_data
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SPEC)
def test_matches_reference_sql_on_edge_case_rows_without_broadcast(
    spark, query, odd_data, as_if_large
):
    assert_matches_sql(query(spark, odd_data), get_reference_sql(query), odd_data)


@pytest.mark.parametrize("query", QUERIES_WITH_SPEC + QUERIES_WITHOUT_SPEC)
def test_returns_no_rows_for_empty_tables(spark, query, tmp_path):
    assert query(spark, write_tables(tmp_path)).collect() == []


def test_cli_saves_query_result(spark, small_data, tmp_path):
    main(["url_verdicts", "--data", str(small_data), "--save", str(tmp_path / "saved")])
    saved_df = spark.read.parquet(str(tmp_path / "saved"))
    assert_matches_sql(saved_df, queries.URL_VERDICTS_SQL, small_data)


def test_packing_index_has_correct_checksums(
    spark, small_data, sample_texts, tokenizer_file
):
    encode = Tokenizer.from_file(tokenizer_file).encode
    ids_by_doc = {
        n: encode(text, add_special_tokens=False).ids + [0]
        for n, text in sample_texts.items()
    }
    pieces = records(queries.packed_pieces(spark, str(small_data)))
    for piece in pieces:
        piece_ids = ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(
            b"".join(n.to_bytes(4, "little") for n in piece_ids)
        )
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(piece["length"] for piece in pieces) == total_tokens
    assert assert_contiguous_sequences(pieces, 2048) <= total_tokens / 2048 + 2


def test_shards_are_balanced_by_byte_size(spark, medium_data):
    sharded = queries.balanced_shards(spark, str(medium_data)).toPandas()
    sizes = sharded.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(24))
    assert sizes.max() / sizes.min() < 1.02
    assert (sharded.groupby("text_crc32").shard.nunique() == 1).all()


def test_source_mix_is_within_tolerance_of_targets(spark, small_data, sample_texts):
    mix = queries.source_mix(spark, str(small_data)).toPandas()
    assert dict(zip(mix.doc_id, mix["size"], strict=True)) == {
        doc_id: len(split_words(text)) for doc_id, text in sample_texts.items()
    }
    assert (mix.taken <= 2 * mix["size"]).all()
    sources = mix.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2 + 1).all()


def test_each_pipeline_stage_processes_previous_stage_output(spark, tmp_path):
    base_texts = {n: make_random_text(n, 100 + n) for n in range(150)}
    corpus = [
        (n, add_toxic_words(text, n) if n % 5 == 0 else text)
        for n, text in base_texts.items()
    ]
    corpus += [(201, base_texts[1]), (202, f"{base_texts[2]} and a little more")]
    corpus = [
        (n, f"menu\n{text}", f"site {n % 3}") for n, text in corpus
    ] + EDGE_CASE_ROWS
    labels = [(n, int(n % 5 == 0)) for n in range(100)]
    data_dir = write_tables(tmp_path, documents=corpus, labels=labels)

    docs = add_conflicting_columns(
        queries.read_table(spark, data_dir, "documents"), "score", "size", "kept"
    )
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_as_parquet(stage(spark, docs, data_dir))
        results.append(records(docs))
    non_toxic_ids, trimmed_ids, deduped_ids, mixed_ids, _ = (
        Counter(row["doc_id"] for row in rows) for rows in results
    )

    assert non_toxic_ids == Counter(n for n, *_ in corpus if n not in range(0, 150, 5))
    assert trimmed_ids == non_toxic_ids
    for row in results[1]:
        assert row["text"] == base_texts.get(row["doc_id"], row["text"])
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))
    assert trimmed_ids - deduped_ids == Counter([201, 202, 902, 903, 904, None])
    assert mixed_ids.keys() <= deduped_ids.keys() and mixed_ids != deduped_ids
    assert mixed_ids <= deduped_ids + deduped_ids
    assert (
        Counter(row["doc_id"] for row in results[-1] if row["piece"] == 0) == mixed_ids
    )
    assert_contiguous_sequences(results[-1], 2048)


def test_pipeline_resumes_from_checkpoint_only_when_inputs_are_unchanged(
    spark, tmp_path, monkeypatch
):
    calls = []

    def record_call(_spark, docs, data_dir):
        calls.append(data_dir)
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("only", record_call)])
    for version, text in enumerate(["first", "and second"], 1):
        input_dir = write_tables(tmp_path, documents=[(1, text)])
        for _ in range(2):
            result = corpus_pipeline.run_with_checkpoints(
                spark, input_dir, f"{input_dir}/work"
            )
            assert ([row["text"] for row in records(result)], len(calls)) == (
                [text],
                version,
            )


def test_pipeline_keeps_one_intact_copy_per_article_and_removes_footer(spark, tmp_path):
    def make_copies(seed: int, num_copies: int, num_edits: int) -> list[str]:
        lines = [make_random_text(100 * seed + n, 12) for n in range(10)]
        return [
            "\n".join(lines).replace(" ", f" copy{n} ", num_edits)
            for n in range(num_copies)
        ]

    clusters = [
        make_copies(11, 5, 0),
        make_copies(12, 500, 0),
        make_copies(13, 5, 1),
        make_copies(14, 500, 1),
    ]
    clusters += [[make_random_text(n, 60)] for n in range(40)]
    pages = [f"{text}\nall rights reserved" for cluster in clusters for text in cluster]
    data_dir = write_tables(
        tmp_path, documents=[(*page, "site") for page in enumerate(pages)]
    )
    docs = queries.read_table(spark, data_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = materialize_as_parquet(stage(spark, docs, data_dir))
    assert sorted(row["text"] for row in records(docs)) == sorted(
        cluster[0] for cluster in clusters
    )
