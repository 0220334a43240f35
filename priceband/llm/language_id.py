"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Teahan, 2000).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was observed. Each
longer context adds an escape, whose count is the number of distinct bytes observed in that context (method C).
Bytes ruled out by an escape are excluded from shorter contexts. Counts are not updated during encoding, so a text's
code length is a sum over its n-grams. The predicted language is the one with the shortest code length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceband.llm.batches import (
    run_start_indices,
    segment_sums,
    text_slices,
    unpack_binary,
)
from priceband.llm.rows import content_hash, expand_struct
from priceband.llm.tables import scratch_tables
from priceband.operators.ranks import add_exclusive_cumsum

UNDETERMINED = "und"

# More distinct labels than this are treated as an input error, which bounds the model size.
MAX_LANGUAGES = 2_000

# Pads the context before the start of a text. This byte never occurs in valid UTF-8.
_PAD = 0xFF

_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class _ContextLevel:
    """Statistics for one context length. Each n-gram is a context plus the next byte, as a big-endian integer."""

    mask: int
    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    # For each context, the total count of its observed bytes in the next shorter context.
    exclusions: np.ndarray


class ContextTree:
    """Static PPM model for one language, built from counts of its n-grams of ``order + 1`` bytes."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[_ContextLevel] = []
        for length in range(order + 1):
            mask = (1 << 8 * (length + 1)) - 1
            suffixes, inverse = np.unique(ngrams & mask, return_inverse=True)
            suffix_counts = backoff_counts = np.bincount(inverse, counts)
            if self.levels:
                backoff = self.levels[-1]
                backoff_counts = backoff.counts[
                    np.searchsorted(backoff.grams, suffixes & backoff.mask)
                ]
            starts = run_start_indices(suffixes >> 8)
            totals = np.add.reduceat(suffix_counts, starts)
            exclusions = np.add.reduceat(backoff_counts, starts)
            escapes = np.diff(starts, append=len(suffixes))
            self.levels.append(
                _ContextLevel(
                    mask,
                    suffixes,
                    suffix_counts,
                    suffixes[starts] >> 8,
                    totals,
                    escapes,
                    exclusions,
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded = np.zeros(len(ngrams))
        for level in reversed(self.levels):
            suffixes = ngrams[pending] & level.mask
            ctx_idx, has_ctx = _search_sorted(level.contexts, suffixes >> 8)
            ngram_idx, has_ngram = _search_sorted(level.grams, suffixes)
            weight = np.where(
                has_ngram, level.counts[ngram_idx], level.escapes[ctx_idx]
            )
            bits[pending] += has_ctx * np.log2(
                (level.totals[ctx_idx] - excluded + level.escapes[ctx_idx]) / weight
            )
            pending = pending[~has_ngram]
            excluded = (has_ctx * level.exclusions[ctx_idx])[~has_ngram]
        bits[pending] += np.log2(256 - len(self.levels[0].grams))
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one context tree per language, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 3,
        sample_bytes: int = 16 << 20,
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> "LanguageModel":
        """Fit contexts of up to ``order`` bytes on the labeled rows that contain at least one letter.

        ``sample_bytes`` is split equally across languages. Whole, distinct texts are sampled in hash order until
        each language's budget is reached, so the model is bounded in size and independent of ids and partitioning.
        """
        if not 0 <= order <= 6:
            raise ValueError("Contexts can have from 0 to 6 bytes.")
        labeled = docs.select(
            F.col(lang_col).cast("string"), text_col, content_hash(text_col)
        )
        labeled = labeled.toDF("lang", "text", "key").where(
            F.col("lang").isNotNull() & _has_letter("text")
        )
        sample = _balanced_sample(labeled, sample_bytes)
        counts = sample.mapInArrow(
            lambda batches: _count_ngrams(batches, order),
            "lang string, gram long, n long",
        )
        counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
        by_lang = counts.to_pandas(strings_to_categorical=True).groupby(
            "lang", observed=True
        )
        trees = {
            lang: ContextTree(group["gram"].to_numpy(), group["n"].to_numpy(), order)
            for lang, group in by_lang
        }
        return cls(order, dict(sorted(trees.items())))

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred``, its posterior ``score`` under a uniform prior, and ``bits_per_byte`` under its model.

        Only the text column is used, without truncation. Texts that are null or have no letters get ``und``, a score
        of 0 and null ``bits_per_byte``, as do all texts if the model has no languages. Ties are broken alphabetically.
        """
        return expand_struct(docs, self._prediction(text_col))

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Keep rows that score at least ``min_score``, or all rows with a letter if the model has no languages."""
        return docs.where(
            self._prediction(text_col)["score"] >= min_score
            if self.trees
            else _has_letter(text_col)
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of code lengths in bits, with one row per text and one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, counts in _extract_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            for lang_idx, tree in enumerate(self.trees.values()):
                ngram_bits = np.where(
                    unique_ngrams & 0xFF == _PAD, 0, tree.code_lengths(unique_ngrams)
                )
                bits[:, lang_idx] += segment_sums(ngram_bits.take(indices), counts)
        return bits

    def _prediction(self, text_col: str) -> Column:
        schema = "struct<lang_pred: string, score: double, bits_per_byte: double>"
        undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(
            schema
        )
        if not self.trees:
            return undetermined

        @F.arrow_udf(schema)
        def predict_language(texts: pa.Array) -> pa.Array:
            bits = np.concatenate(
                [
                    self.code_lengths(texts[chunk])
                    for chunk in text_slices(texts, _SLICE_BYTES)
                ]
            )
            min_bits = bits.min(axis=1)
            n_bytes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 1)
            labels = pa.array(list(self.trees)).take(bits.argmin(axis=1))
            fields = [
                labels,
                1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
                min_bits / n_bytes,
            ]
            return pa.StructArray.from_arrays(
                fields, ["lang_pred", "score", "bits_per_byte"]
            )

        return F.when(_has_letter(text_col), predict_language(text_col)).otherwise(
            undetermined
        )


def _has_letter(text_col: str) -> Column:
    return F.col(text_col).rlike(r"\p{L}")


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == queries


def _extract_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte and the number of n-grams per text, in chunks of bounded size.

    Each text is followed by ``order`` n-grams that end in padding.
    """
    padded = pc.binary_join_element_wise(
        bytes([_PAD] * order), texts.cast(pa.binary()).fill_null(b""), b""
    )
    data, lengths = unpack_binary(padded, np.uint8)
    offsets = np.append(0, np.cumsum(lengths))
    windows = np.ndarray(
        len(data), ">u8", np.append(data, np.full(8, _PAD, np.uint8)), strides=1
    )
    for start in range(0, len(data), 2 * _SLICE_BYTES):
        ngrams = windows[start : start + 2 * _SLICE_BYTES] >> np.uint64(8 * (7 - order))
        yield ngrams.view(np.int64), np.diff(offsets.clip(start, start + len(ngrams)))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for ngrams, _ in _extract_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang)), order
            ):
                ngrams, counts = np.unique(
                    ngrams[ngrams & 0xFF != _PAD], return_counts=True
                )
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
                )


def _balanced_sample(labeled: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample an equal byte budget per language. Selection uses hashes and sizes, so only sampled texts are shuffled."""
    with scratch_tables(labeled.sparkSession, "languages") as store:
        sizes = store(
            labeled.select(
                "lang", "key", F.octet_length("text").alias("size")
            ).distinct()
        )
        n_languages = sizes.select("lang").distinct().count()
        if n_languages > MAX_LANGUAGES:
            raise ValueError(
                f"{n_languages} different labels are too many to be languages."
            )
        cumulative_sizes = add_exclusive_cumsum(
            sizes, "before", "size", ["key"], within="lang"
        )
    within_budget = cumulative_sizes.where(F.col("before") * n_languages < sample_bytes)
    cutoff_keys = F.broadcast(
        within_budget.groupBy("lang").agg(F.max("key").alias("last_key"))
    )
    sample = labeled.join(cutoff_keys, "lang").where("key <= last_key")
    return sample.dropDuplicates(["lang", "key"]).select("lang", "text")
