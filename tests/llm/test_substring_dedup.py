import random
from collections import Counter

import pytest

from priceband.llm import substring_dedup
from priceband.llm.substring_dedup import add_longest_repeat, remove_repeated_passages
from tests.llm.corpus import (
    LARGE_TABLE_CONF,
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    documents,
    generate_text,
    words,
)
from tests.support import session_settings

OUTPUT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def brute_force_substring_dedup(rows, window) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        tokens, removed_positions = words(text), set()
        for start in range(len(tokens) - window + 1):
            if (passage := tuple(tokens[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        kept_text = " ".join(
            word
            for position, word in enumerate(tokens)
            if position not in removed_positions
        )
        results[doc_id, text] = (doc_id, len(tokens), len(removed_positions), kept_text)
    return Counter(results[row] for row in rows)


def test_keeps_only_first_occurrence_of_passage(spark):
    passage = generate_text(1, 20)
    short_passage = generate_text(2, 19)
    rows = [
        (5, f"x {passage} y {short_passage}"),
        (-3, passage.replace(" ", "\n\t")),
        (7, f"{short_passage} z {passage.upper()}"),
        (8, "la " * 30),
        (None, f"{passage} tail"),
        (9, generate_text(3, 50)),
        (9, generate_text(3, 50)),
    ]
    actual = collect_row_counts(
        remove_repeated_passages(documents(spark, rows)), *OUTPUT_COLUMNS
    )
    assert actual == brute_force_substring_dedup(rows, 20)
    assert {row[0]: row[2] for row in actual} == {
        5: 20,
        -3: 0,
        7: 0,
        8: 29,
        None: 20,
        9: 0,
    }


@pytest.mark.parametrize("window, seed_window", [(20, 5), (7, 2)])
def test_spliced_small_vocabulary_texts_match_brute_force_across_chunks(
    spark, monkeypatch, window, seed_window
):
    rng = random.Random(window)
    word_pool = rng.choices("abcd", k=600)
    rows = list(EDGE_CASE_DOCUMENTS)
    for doc_id in rng.sample(range(1000), 120):
        spans = [(rng.randrange(560), rng.randrange(45)) for _ in range(4)]
        rows.append(
            (
                doc_id,
                " ".join(
                    word
                    for start, size in spans
                    for word in word_pool[start : start + size]
                ),
            )
        )
    rows += [(2000 + i, " ".join(word_pool[:90])) for i in range(60)]
    monkeypatch.setattr(substring_dedup, "_CHUNK_BYTES", 1500)
    with session_settings(spark, LARGE_TABLE_CONF):
        actual = collect_row_counts(
            remove_repeated_passages(documents(spark, rows), window, seed_window),
            *OUTPUT_COLUMNS,
        )
    assert actual == brute_force_substring_dedup(rows, window)


def test_removes_repeated_passage_at_end_of_long_text(spark):
    rows = [
        (1, generate_text(1, 40)),
        (2, f"{generate_text(2, 200_000)} {generate_text(1, 40)}"),
    ]
    deduplicated_df = remove_repeated_passages(documents(spark, rows), seed_window=10)
    assert collect_row_counts(
        deduplicated_df, "doc_id", "n_words", "n_removed"
    ) == Counter([(1, 40, 0), (2, 200_040, 40)])


def test_longest_repeat_doubles_window_until_no_repeats_remain(spark):
    long_passage = generate_text(1, 45)
    short_passage = generate_text(2, 25)
    rows = [
        (1, f"{long_passage} a"),
        (2, f"b {long_passage} c {short_passage}"),
        (3, f"{short_passage} d"),
        *[(4, generate_text(3, 60))] * 2,
        (5, None),
    ]
    actual = collect_row_counts(
        add_longest_repeat(documents(spark, rows), seed_window=10),
        "doc_id",
        "longest_repeat",
    )
    assert actual == Counter([(1, 40), (2, 40), (3, 20), (4, 0), (4, 0), (5, 0)])
