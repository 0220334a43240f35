"""Benchmark decontamination by q-gram lemma filtering (Rasmussen, Stoye and Myers, 2006).

Benchmark items are split into overlapping character windows. If a window of n characters occurs in a document
with at most k edits, the two share at least n + 1 - q (k + 1) q-grams, on at most k + 1 adjacent diagonals. Shared
q-grams are therefore counted in overlapping diagonal bands, and a window is aligned only within the bands that
reach this threshold. The filter has no false negatives.

The benchmark is sent to the tasks in size-bounded partitions, so the corpus is scanned without a shuffle.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceband.llm.batches import bounded_slices, ranges, text_slices, unpack_binary
from priceband.llm.rows import content_hash, unique_column_name, join_results
from priceband.llm.tables import materialize
from priceband.operators.ranks import add_exclusive_cumsum

# Limits on the text bytes, q-gram hits and alignments that a task holds in memory at once.
_SLICE_BYTES = 1 << 19
_SLICE_HITS = 1 << 19
_SLICE_REGIONS = 1 << 15

_SPACE, _GAP = ord(" "), 0
_MIX = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MatchRule:
    """Settings for fuzzy matching of document passages against benchmark items.

    Both texts are lowercased, and each run of characters other than letters, marks and digits becomes one space.
    Items are split into windows of ``window`` characters, one every ``stride`` characters and one at the end. A
    shorter item is a single window; items under ``min_chars`` are skipped as too short to indicate contamination.
    A window matches with up to ``error_rate`` edits per character.

    ``gram`` is the maximum q-gram length, and ``part_chars`` is the number of benchmark characters per corpus scan.
    These two affect only performance, not results.
    """

    window: int = 64
    stride: int = 16
    min_chars: int = 30
    error_rate: float = 0.08
    gram: int = 9
    part_chars: int = 1_000_000

    def __post_init__(self):
        if not (
            0 <= self.error_rate <= 0.25
            and 0 < self.stride <= self.window
            and 0 < self.min_chars <= self.window
        ):
            raise ValueError(
                "The error rate must be from 0 to 0.25, and stride and min_chars from 1 to the window."
            )

    @property
    def max_edits(self) -> int:
        return int(self.window * self.error_rate)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (``item_id``, ``text``).

    The output has the document id, ``item_id``, ``n_windows`` (number of matched windows) and ``min_edits``
    (edit distance of the best match). Null and empty texts on either side never match. Duplicate rows count once.
    """
    return (
        _find_matches(docs, benchmark, rule, id_col, text_col)
        .drop("key")
        .withColumnRenamed("id", id_col)
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and the ``n_items`` and ``n_windows`` totals of ``find_benchmark_matches``."""
    totals = _find_matches(docs, benchmark, rule, id_col, text_col).groupBy("key")
    totals = totals.agg(F.lit(True), F.count("*"), F.sum("n_windows"))
    totals = totals.toDF("key", "contaminated", "n_items", "n_windows")
    flagged = join_results(docs, content_hash(id_col, text_col), totals)
    return flagged.fillna({"contaminated": False, "n_items": 0, "n_windows": 0})


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that match any benchmark item. Rows with null or empty text are kept."""
    join_key = unique_column_name(docs, "key")
    matched_keys = _find_matches(docs, benchmark, rule, id_col, text_col).select(
        F.col("key").alias(join_key)
    )
    return (
        docs.withColumn(join_key, content_hash(id_col, text_col))
        .join(matched_keys, join_key, "anti")
        .drop(join_key)
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule, id_col: str, text_col: str
) -> DataFrame:
    texts = docs.select(content_hash(id_col, text_col), id_col, text_col).toDF(
        "key", "id", "text"
    )
    items = (
        benchmark.select("item_id", "text")
        .filter(F.length("text") >= rule.min_chars)
        .distinct()
    )
    items = add_exclusive_cumsum(items, "before", F.length("text"), ["item_id", "text"])
    items = materialize(
        items.withColumn("part", F.expr(f"before div {rule.part_chars}")), "benchmark"
    )
    max_partition_id = items.agg(F.zeroifnull(F.max("part"))).first()[0]
    partitions = (
        items.filter(F.col("part") == partition_id)
        for partition_id in range(max_partition_id + 1)
    )
    return reduce(
        DataFrame.union,
        (
            materialize(
                _scan_benchmark_partition(texts, partition, rule).distinct(), "matches"
            )
            for partition in partitions
        ),
    )


def _scan_benchmark_partition(
    texts: DataFrame, partition: DataFrame, rule: MatchRule
) -> DataFrame:
    items = partition.toArrow()
    index = _QGramIndex(items["text"].combine_chunks(), rule)
    item_ids = items["item_id"].combine_chunks()

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"], _SLICE_BYTES):
                matches = index.search(batch["text"][rows]).group_by(
                    ["row", "item"], use_threads=False
                )
                matches = matches.aggregate(
                    [("window", "count_distinct"), ("edits", "min")]
                )
                columns = {
                    name: batch[name][rows].take(matches["row"])
                    for name in ("key", "id")
                }
                columns["item_id"] = item_ids.take(matches["item"])
                columns |= {
                    "n_windows": matches["window_count_distinct"],
                    "min_edits": matches["edits_min"],
                }
                yield from pa.table(columns).to_batches()

    id_type = texts.schema["id"].dataType.simpleString()
    item_type = partition.schema["item_id"].dataType.simpleString()
    texts_to_scan = texts if len(index.starts) else texts.limit(0)
    return texts_to_scan.mapInArrow(
        search_batches,
        f"key binary, id {id_type}, item_id {item_type}, n_windows long, min_edits long",
    )


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table that lowercases letters, marks and digits and maps all other code points to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else _SPACE
        for c in characters
    )
    return np.fromiter(folded, np.uint32)


def _normalize(
    texts: pa.Array, fold_table: np.ndarray, padding: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated normalized texts, their starts and their lengths.

    Each text is surrounded by ``padding`` sentinel symbols that never match a character.
    """
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    code_points = np.frombuffer(
        str(unpack_binary(terminated, np.uint8)[0], "utf-8", "replace").encode(
            "utf-32-le"
        ),
        "<u4",
    )
    symbols = fold_table.take(code_points)
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    ends = np.minimum(
        np.cumsum(pc.utf8_length(terminated).to_numpy()), len(code_points)
    )
    ends -= np.searchsorted(np.flatnonzero(~keep_mask), ends)
    counts = np.diff(ends, prepend=0)
    symbols = symbols[keep_mask]
    # Each non-empty text now ends with exactly one space, which becomes part of the padding.
    symbols[ends[counts > 0] - 1] = _GAP
    symbols = np.insert(symbols, np.repeat(np.append(0, ends), padding), _GAP)
    return (
        symbols,
        ends - counts + padding * np.arange(1, len(ends) + 1),
        np.maximum(counts - 1, 0),
    )


class _QGramIndex:
    """Index of the q-grams and windows in a benchmark partition. Windows are sorted by both start and end offset."""

    def __init__(self, texts: pa.Array, rule: MatchRule):
        self.rule = rule
        self.folding = _build_case_fold_table()
        # Bands start every ``step`` diagonals and are ``2 * step`` wide, so every alignment fits within one band.
        self.step = rule.max_edits + 1
        self.symbols, item_starts, item_lengths = _normalize(
            texts, self.folding, rule.window
        )
        item_lengths[item_lengths < rule.min_chars] = 0
        last_starts = np.maximum(item_lengths - rule.window, 0)
        n_windows = np.where(item_lengths > 0, -(-last_starts // rule.stride) + 1, 0)
        self.items = np.repeat(np.arange(len(texts)), n_windows)
        offsets = np.minimum(
            ranges(np.zeros_like(n_windows), n_windows) * rule.stride,
            last_starts[self.items],
        )
        self.starts = item_starts[self.items] + offsets
        self.lengths = np.minimum(item_lengths, rule.window)[self.items]
        self.budgets = (self.lengths * rule.error_rate).astype(np.int64)
        self.gram = int((self.lengths // (self.budgets + 1)).min(initial=rule.gram))
        self.thresholds = self.lengths + 1 - self.gram * (self.budgets + 1)

        positions = ranges(item_starts, np.maximum(item_lengths - self.gram + 1, 0))
        self.slot_bits = min(len(positions).bit_length() + 5, 23)
        slots = self._slots(self.symbols)[positions]
        self.positions = positions[np.argsort(slots)].astype(np.int32)
        slot_sizes = np.bincount(slots, minlength=1 << self.slot_bits)
        self.occupied = slot_sizes > 0
        self.slot_starts = np.append(0, np.cumsum(slot_sizes)).astype(np.int32)

    def search(self, texts: pa.Array) -> pa.Table:
        """Return each match as its text ``row``, benchmark ``item``, ``window`` and edit distance (``edits``)."""
        symbols, text_starts, _ = _normalize(
            texts, self.folding, self.rule.window + 2 * self.step
        )
        slots = self._slots(symbols)
        text_positions = np.flatnonzero(self.occupied.take(slots))
        posting_starts = self.slot_starts[slots[text_positions]]
        counts = self.slot_starts[slots[text_positions] + 1] - posting_starts

        results = [np.empty((3, 0), np.int64)]
        for chunk in bounded_slices(counts, _SLICE_HITS):
            chunk = slice(
                chunk.start,
                np.searchsorted(
                    text_positions,
                    text_positions[chunk.stop - 1] + self.rule.window + self.step,
                ),
            )
            hits = (
                np.repeat(text_positions[chunk], counts[chunk]),
                self.positions[ranges(posting_starts[chunk], counts[chunk])],
            )
            regions = self._regions(*hits)
            for start in range(0, regions.shape[1], _SLICE_REGIONS):
                windows, diagonals = regions[:, start : start + _SLICE_REGIONS]
                edits = self._align(symbols, windows, diagonals)
                # Padding is wider than a region, so a region overlaps only the last text that starts before its end.
                ends = (
                    diagonals
                    + self.starts[windows]
                    + self.lengths[windows]
                    + 2 * self.step
                )
                matches = np.stack(
                    [np.searchsorted(text_starts, ends) - 1, windows, edits]
                )
                results.append(
                    np.unique(matches[:, edits <= self.budgets[windows]], axis=1)
                )
        rows, windows, edits = np.hstack(results)
        return pa.table(
            {
                "row": rows,
                "item": self.items[windows],
                "window": windows,
                "edits": edits,
            }
        )

    def _slots(self, symbols: np.ndarray) -> np.ndarray:
        """Return the hash slot of the q-gram at each position. Collisions only add candidate regions to verify."""
        hashes = np.zeros(max(len(symbols) - self.gram + 1, 0), np.uint32)
        for offset in range(self.gram):
            hashes += symbols[offset : offset + len(hashes)]
            hashes *= _MIX
        return hashes >> np.uint32(32 - self.slot_bits)

    def _regions(self, text_positions: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the window and lowest diagonal of each band that reaches the hit threshold.

        ``text_positions`` and ``positions`` are the offsets of the hits in the text and the benchmark, respectively.
        """
        n_symbols = len(self.symbols)
        bands = (text_positions - positions) // self.step
        hits = np.concatenate(
            [bands * n_symbols + positions, (bands - 1) * n_symbols + positions]
        )
        hits.sort()
        # Most hits are isolated. A hit can start a region only if enough other hits follow within one window.
        end_hits = hits[self.thresholds.min() - 1 :]
        start_hits = hits[: len(end_hits)]
        bands, positions = np.divmod(
            np.unique(
                start_hits[end_hits - start_hits <= self.rule.window - self.gram]
            ),
            n_symbols,
        )

        last_gram_starts = self.starts + self.lengths - self.gram
        first_windows = np.searchsorted(last_gram_starts, positions)
        counts = np.searchsorted(self.starts, positions, side="right") - first_windows
        pairs = np.unique(
            np.repeat(bands, counts) * len(self.starts) + ranges(first_windows, counts)
        )
        bands, windows = np.divmod(pairs, len(self.starts))
        hit_counts = np.searchsorted(
            hits, bands * n_symbols + last_gram_starts[windows], side="right"
        )
        hit_counts -= np.searchsorted(hits, bands * n_symbols + self.starts[windows])
        return np.stack([windows, bands * self.step])[
            :, hit_counts >= self.thresholds[windows]
        ]

    def _align(
        self, symbols: np.ndarray, windows: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return the minimum edit distance from each window to any substring of the text, using banded alignment."""
        width = 2 * self.step
        starts = self.starts[windows]
        lengths = self.lengths[windows]
        offsets = np.arange(lengths.max() + width)[:, None]
        window_symbols = self.symbols.take(starts + offsets, mode="clip")
        text_symbols = symbols.take(starts + diagonals + offsets, mode="clip")
        band_offsets = np.arange(width, dtype=np.int16)[:, None]
        costs = np.zeros((width, len(windows)), np.int16)
        edits = np.zeros(len(windows), np.int64)
        last_rows = set((np.unique(lengths) - 1).tolist())
        for row in range(lengths.max()):
            deletion_costs = costs[1:] + 1
            costs += text_symbols[row : row + width] != window_symbols[row]
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            costs = np.minimum.accumulate(costs - band_offsets) + band_offsets
            if row in last_rows:
                edits = np.where(lengths == row + 1, costs.min(axis=0), edits)
        return edits
