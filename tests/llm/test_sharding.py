import random

import numpy as np
import pyarrow.parquet as pq

from riverstage.llm.sharding import (
    assign_shards,
    add_document_metrics,
    assign_vectors_to_shards,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    records,
    make_partitioned_df,
    add_conflicting_columns,
    split_words,
)

SHARD_INPUT_SCHEMA = "size long, tokens long, group long"


def assert_well_formed(sharded_pdf) -> None:
    assert (sharded_pdf.groupby("group", dropna=False).shard.nunique() == 1).all()
    assert all(
        sorted(rows.slot) == list(range(len(rows)))
        for _, rows in sharded_pdf.groupby("shard")
    )


def make_random_rows(count: int) -> list[tuple]:
    rng = random.Random(0)
    sizes = [int(rng.lognormvariate(6, 1)) for _ in range(count)]
    return [(size, size // rng.choice([2, 9]), rng.randrange(count)) for size in sizes]


def test_assignment_maximises_dot_product_with_residual_capacity():
    vectors = np.array(
        [[0.1, 0.3, 0.0], [0.9, 0.1, 0.0], [0.1, 0.8, 0.0], [0.3, 0.1, 0.0]]
    )
    assert assign_vectors_to_shards(vectors, np.ones((2, 3)), np.ones(3)).tolist() == [
        0,
        0,
        1,
        1,
    ]


def test_balances_bytes_tokens_and_rows_with_multiple_lanes():
    sharded_pdf = assign_shards(
        make_partitioned_df(SHARD_INPUT_SCHEMA, make_random_rows(12_000)),
        6,
        lane_size=1000,
    ).toPandas()
    assert_well_formed(sharded_pdf)
    loads = sharded_pdf.groupby("shard").agg(
        {"size": "sum", "tokens": "sum", "slot": "count"}
    )
    assert list(loads.index) == list(range(6))
    assert (loads.max() / loads.min() < [1.005, 1.02, 1.02]).all()


def test_groups_larger_than_a_lane_do_not_skew_shard_sizes():
    rows = [(300, 300, n) if n < 100 else (10, 10, n) for n in range(6100)]
    sharded_pdf = assign_shards(
        make_partitioned_df(SHARD_INPUT_SCHEMA, rows), 4, lane_size=20
    ).toPandas()
    sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() / sizes.min() < 1.02


def test_fills_all_shards_when_lanes_have_fewer_groups_than_shards():
    metrics_df = make_partitioned_df(
        SHARD_INPUT_SCHEMA, [(10, 2, n) for n in range(5000)]
    )
    counts = assign_shards(metrics_df, 50, lane_size=20).toPandas().shard.value_counts()
    assert len(counts) == 50 and counts.between(85, 115).all()


def test_skewed_group_gets_a_dedicated_shard(as_if_large):
    metrics_df = make_partitioned_df(
        SHARD_INPUT_SCHEMA, make_random_rows(4000) + [(600, 200, -1)] * 2000
    )
    sharded_pdf = assign_shards(metrics_df, 6, lane_size=1000).toPandas()
    assert_well_formed(sharded_pdf)
    *other_sizes, largest_size = sorted(sharded_pdf.groupby("shard")["size"].sum())
    assert largest_size == 600 * 2000
    assert other_sizes[-1] / other_sizes[0] < 1.01


def test_edge_case_rows_get_metrics_and_shard_assignments(tmp_path):
    edge_case_df = add_conflicting_columns(documents(EDGE_CASE_ROWS), "size", "shard")
    sharded_df = assign_shards(add_document_metrics(edge_case_df), 3)
    sharded_rows = records(sharded_df)
    assert_conflicting_columns_preserved(sharded_rows)
    assert_well_formed(sharded_df.select("group", "shard", "slot").toPandas())
    assert len({row["shard"] for row in sharded_rows if not row["text"]}) == 1
    assert sorted((row["size"], row["tokens"]) for row in sharded_rows) == sorted(
        (len((text or "").encode()) + 8, len(split_words(text)))
        for _, text, _ in EDGE_CASE_ROWS
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    slots_by_shard = [
        [
            slot
            for file in sorted(folder.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"]
        ]
        for folder in tmp_path.glob("shards/shard=*")
    ]
    assert sum(map(len, slots_by_shard)) == len(EDGE_CASE_ROWS)
    assert all(
        [slot.as_py() for slot in slots] == list(range(len(slots)))
        for slots in slots_by_shard
    )


def test_handles_null_metrics_and_more_shards_than_groups():
    metrics_df = make_partitioned_df(
        SHARD_INPUT_SCHEMA, [(None, None, None), (None, None, None), (0, None, 1)]
    )
    sharded_pdf = assign_shards(metrics_df, 24).toPandas()
    assert_well_formed(sharded_pdf)
    assert sorted(sharded_pdf.shard) == [0, 0, 1]


def test_assignment_matches_brute_force():
    rng, weights = random.Random(0), (4, 2, 1)

    def weighted_dot(left, right) -> int:
        return sum(w * x * y for w, x, y in zip(weights, left, right, strict=True))

    for num_shards in (1, 2, 7):
        vectors = [[rng.randrange(9) for _ in weights] for _ in range(200)]
        residual, expected = [[800 // num_shards] * 3 for _ in range(num_shards)], {}
        actual = assign_vectors_to_shards(
            np.array(vectors), np.array(residual), np.array(weights)
        )
        for group, vector in sorted(
            enumerate(vectors), key=lambda item: -weighted_dot(item[1], item[1])
        ):
            products = [weighted_dot(vector, capacity) for capacity in residual]
            expected[group] = best = products.index(max(products))
            residual[best] = [
                capacity - used
                for capacity, used in zip(residual[best], vector, strict=True)
            ]
        assert dict(enumerate(actual)) == expected
