import random
import re
from collections import Counter

import numpy as np
import pytest

from priceband.llm import decontamination
from priceband.llm.decontamination import (
    MatchRule,
    find_benchmark_matches,
    decontaminate,
    flag_contamination,
)
from priceband.sources.tables import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    documents,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"


def min_substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, using the full DP table."""
    code_points = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for character in pattern:
        costs = np.append(
            costs[0] + 1,
            np.minimum(costs[1:] + 1, costs[:-1] + (code_points != ord(character))),
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


def brute_force_contamination(rows, items, rule: MatchRule) -> Counter:
    def normalize(text):
        return re.sub(r"[\W_]+", " ", (text or "").lower()).strip()

    matches = Counter()
    for item_id, item in ((item_id, normalize(text)) for item_id, text in set(items)):
        last_start = max(len(item) - rule.window, 0)
        windows = [
            item[start : start + rule.window]
            for start in {*range(0, last_start, rule.stride), last_start}
        ]
        for doc_id, text in set(rows) if len(item) >= rule.min_chars else ():
            distances = [
                min_substring_edit_distance(window, normalize(text))
                for window in windows
            ]
            if match_distances := [
                distance
                for distance in distances
                if distance <= int(len(windows[0]) * rule.error_rate)
            ]:
                matches[
                    doc_id, item_id, len(match_distances), min(match_distances)
                ] += 1
    return matches


def add_typos(text: str, rate: float, rng: random.Random) -> str:
    return "".join(
        rng.choice(["", "q", f"{c}q"]) if rng.random() < rate else c for c in text
    )


@pytest.mark.parametrize(
    "rule",
    [
        MatchRule(),
        MatchRule(window=40, stride=7, min_chars=20, error_rate=0.2, part_chars=250),
    ],
)
def test_benchmark_matches_equal_brute_force_alignment(spark, monkeypatch, rule):
    rng = random.Random(0)
    items = [(i, generate_text(i, size)) for i, size in enumerate([30, 18, 9, 6, 3])]
    items += [(5, "ha " * 30), (6, None), (7, "?" * 50)]
    items += [items[0], (None, generate_text(8, 14))]
    rows = list(EDGE_CASE_DOCUMENTS)
    for doc_id in range(70):
        quote = add_typos(
            rng.choice(items)[1] or "", rng.choice([0, 0.05, 0.1, 0.2]), rng
        )[rng.randrange(20) :]
        prefix = generate_text(100 + doc_id, rng.randrange(3) * 9)
        suffix = generate_text(200 + doc_id, rng.randrange(2) * 9)
        rows.append((doc_id, f"{prefix} {quote} {suffix}"))
    expected = brute_force_contamination(rows, items, rule)
    assert 10 < len(expected) < 60

    monkeypatch.setattr(decontamination, "_SLICE_HITS", 3000)
    assert (
        collect_row_counts(
            find_benchmark_matches(
                documents(spark, rows),
                create_literal_table(spark, items, ITEM_SCHEMA),
                rule,
            )
        )
        == expected
    )


def test_flags_reformatted_quotes_at_any_offset_and_keeps_clean_documents(spark):
    item = generate_text(1, 25)
    half = len(item[:60]) // 2
    contaminated_rows = [
        (1, item.upper().replace(" ", "*** |\n")),
        (2, f"{generate_text(2, 150_000)} {item}"),
        (None, item[20:110]),
    ]
    clean_rows = [
        *EDGE_CASE_DOCUMENTS,
        (3, generate_text(3, 500)),
        (4, item[:half]),
        (5, item[half : 2 * half + 10]),
    ]
    docs = documents(spark, contaminated_rows + clean_rows).coalesce(1)
    benchmark = create_literal_table(spark, [(0, item)], ITEM_SCHEMA)
    flags = collect_row_counts(
        flag_contamination(docs, benchmark), "doc_id", "contaminated", "n_items"
    )
    assert flags == Counter(
        [(row[0], True, 1) for row in contaminated_rows]
        + [(row[0], False, 0) for row in clean_rows]
    )
    assert collect_row_counts(
        decontaminate(docs, benchmark), "doc_id", "text"
    ) == Counter(clean_rows)
    assert decontaminate(docs, benchmark.limit(0)).count() == len(
        contaminated_rows + clean_rows
    )
