import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from priceband.llm.simhash_dedup import (
    _shifted_grid_masks,
    drop_near_duplicates,
    group_fingerprints,
    simhash_groups,
)
from priceband.sources.tables import create_literal_table
from tests.llm.corpus import (
    LARGE_TABLE_CONF,
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    components,
    documents,
    generate_text,
    min_non_null,
    words,
)
from tests.support import session_settings


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def fingerprint(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_simhash_dedup(rows, max_distance=3) -> Counter:
    """Group (id, unsigned fingerprint) rows into connected components by pairwise Hamming distance."""
    edges = [
        (a, b)
        for a, b in combinations({value for _, value in rows}, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    groups = components((value for _, value in rows), edges)
    return Counter(
        (
            i,
            to_signed_int64(value),
            min_non_null(j for j, other in rows if other in groups[value]),
        )
        for i, value in rows
    )


@pytest.fixture(scope="module")
def rows():
    base_words = generate_text(0, 900).split()
    near_duplicates = [
        (
            10 + i,
            " ".join([*base_words[: 30 * i], "changed", *base_words[30 * i + 1 :]]),
        )
        for i in range(20)
    ]
    other_rows = [(50 + i, generate_text(50 + i, i)) for i in range(1, 12)]
    other_rows += [
        (3, "\n".join(base_words).title()),
        (None, generate_text(55, 5)),
        (99, generate_text(9, 120_000)),
    ]
    return [*EDGE_CASE_DOCUMENTS, *near_duplicates, *other_rows]


def test_fingerprints_and_groups_match_brute_force(spark, rows):
    expected = brute_force_simhash_dedup(
        [(doc_id, fingerprint(text)) for doc_id, text in rows]
    )
    assert collect_row_counts(simhash_groups(documents(spark, rows))) == expected
    assert len({value for _, value, component in expected if component == 3}) > 3


def test_keeps_exactly_one_row_per_group(spark, rows):
    groups = brute_force_simhash_dedup(
        [(doc_id, fingerprint(text)) for doc_id, text in rows]
    )
    expected = Counter(
        (doc_id,) for doc_id, _, component in groups if doc_id == component
    )
    assert (
        collect_row_counts(drop_near_duplicates(documents(spark, rows)), "doc_id")
        == expected
    )
    assert expected[9005,] == 2 and expected[9006,] == expected[None,] == 1


def test_deduplicates_skewed_input_and_preserves_all_columns(spark):
    distinct_rows = [(i, generate_text(i, 30)) for i in range(200)]
    docs = (
        documents(spark, distinct_rows + [distinct_rows[7]] * 100)
        .selectExpr("*", "map(1, doc_id) AS key")
        .repartition(5)
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        deduplicated_df = drop_near_duplicates(docs)
        assert deduplicated_df.columns == docs.columns
        assert (
            sorted((row.key[1], row.text) for row in deduplicated_df.collect())
            == distinct_rows
        )


@pytest.mark.parametrize(
    "max_distance, segment_bits, cell_size", [(3, 2, 12), (5, 8, 40)]
)
def test_groups_match_brute_force_with_oversized_cells_and_chains(
    spark, max_distance, segment_bits, cell_size
):
    rng, values = random.Random(0), []
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 8)):
            value ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.randint(max_distance - 1, max_distance + 1)
                )
            )
            values.append(value)
    values += [values[0] ^ rng.getrandbits(7) for _ in range(100)] + [values[9]] * 150
    rows = list(zip(rng.sample(range(10_000), len(values)), values))
    fingerprints_df = create_literal_table(
        spark,
        [(i, to_signed_int64(value)) for i, value in rows],
        "id long, fingerprint long",
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        assert collect_row_counts(
            group_fingerprints(fingerprints_df, max_distance, segment_bits, cell_size)
        ) == brute_force_simhash_dedup(rows, max_distance)


@given(
    st.integers(0, 2**64 - 1),
    st.sets(st.integers(0, 63), max_size=3),
    st.sampled_from([1, 2, 4, 8]),
)
def test_close_fingerprints_in_same_cell_share_a_subcell(
    cell_mask, flipped_bits, segment_bits
):
    diff_mask = sum(1 << bit for bit in flipped_bits) & ~cell_mask
    assert any(
        not diff_mask & subcell_mask
        for subcell_mask in _shifted_grid_masks(cell_mask, 4, segment_bits)
    )
