import random

import numpy as np
import pandas as pd
import pytest

from priceband.llm.sharding import assign_shards, bin_pack_vectors, write_shards
from tests.llm.corpus import (
    LARGE_TABLE_CONF,
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    documents,
    generate_text,
    words,
)
from tests.support import session_settings


@pytest.fixture(scope="module")
def rows():
    """Return a mix of long-word and short-word texts, so balancing bytes does not automatically balance tokens."""
    rng = random.Random(0)
    texts = [
        f"{i} " + rng.choice(["a ", "abcdefghijkl "]) * int(rng.lognormvariate(3, 1))
        for i in range(3000)
    ]
    return [*EDGE_CASE_DOCUMENTS, *enumerate(texts + texts[:300])]


def compute_relative_shard_loads(sharded_pdf: pd.DataFrame) -> pd.DataFrame:
    texts = sharded_pdf["text"].fillna("")
    metrics = {
        "bytes": texts.str.encode("utf-8").str.len() + 1,
        "tokens": texts.map(words).str.len(),
        "rows": 1,
    }
    totals = pd.DataFrame(metrics).groupby(sharded_pdf["shard"]).sum()
    return totals / totals.mean()


def assert_groups_intact_and_slots_contiguous(
    sharded_pdf: pd.DataFrame, group_col: str = "text"
):
    assert (sharded_pdf.groupby(group_col, dropna=False)["shard"].nunique() == 1).all()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard")["slot"]
    )


def test_bin_packing_selects_feasible_bin_with_highest_dot_product():
    capacity = np.array([[10.0, 2, 9], [10, 9, 2], [1, 20, 20]])
    assert bin_pack_vectors(
        np.array([[3.0, 6, 1], [3, 1, 5], [1, 1, 1], [8, 0, 0]]), capacity
    ).tolist() == [1, 0, 2, 0]


def test_balances_bytes_tokens_and_rows_regardless_of_partitioning(spark, rows):
    with session_settings(spark, LARGE_TABLE_CONF):
        sharded_df = assign_shards(documents(spark, rows), lane_groups=800)
        sharded_pdf = sharded_df.toPandas()
    assert len(sharded_pdf) == len(rows) and set(sharded_pdf["shard"]) == set(range(8))
    assert_groups_intact_and_slots_contiguous(sharded_pdf)
    assert (
        (compute_relative_shard_loads(sharded_pdf) - 1).abs().max()
        < [0.005, 0.04, 0.04]
    ).all()
    assert collect_row_counts(
        assign_shards(documents(spark, rows[::-1]).repartition(3), lane_groups=800)
    ) == collect_row_counts(sharded_df)


def test_balances_bytes_with_skewed_group_and_long_text(spark, rows):
    skewed_rows = [(10_000 + i, "ok") for i in range(len(rows) // 2)] + [
        (-1, generate_text(0, 12_000))
    ]
    sharded_pdf = assign_shards(documents(spark, rows + skewed_rows)).toPandas()
    assert_groups_intact_and_slots_contiguous(sharded_pdf)
    assert (compute_relative_shard_loads(sharded_pdf)["bytes"] - 1).abs().max() < 0.01


def test_writes_sorted_shards_with_custom_group_and_token_columns(spark, tmp_path):
    docs = documents(
        spark,
        [
            (i, "x" * 9, None, "large" if i < 30 else [None, "a", "b"][i % 3])
            for i in range(36)
        ],
    )
    write_shards(
        assign_shards(docs.selectExpr("*", "nullif(doc_id, 3) AS n"), 3, "source", "n"),
        f"{tmp_path}/shards",
    )
    sharded_pdf = pd.read_parquet(tmp_path / "shards").astype({"shard": int})
    assert_groups_intact_and_slots_contiguous(sharded_pdf, "source")
    assert sorted(sharded_pdf.groupby("shard").size()) == [2, 4, 30]
    assert sharded_pdf.groupby("shard")["slot"].is_monotonic_increasing.all()
