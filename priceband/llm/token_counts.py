"""Token counting with a persistent cache keyed by text digest, so each tokenizer encodes a distinct text only once.

The cache is an append-only Parquet table of ``digest`` and ``n_tokens``, partitioned by ``tokenizer``, a digest of the
vocabulary and the library that loads it. Concurrent runs may append duplicate rows, which are identical and harmless.
"""

import base64
import hashlib
import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceband.llm.batches import segment_sums, split_words, text_slices
from priceband.llm.rows import byte_count
from priceband.llm.tables import scratch_tables, materialize
from priceband.operators.joins import Lookup
from priceband.sources.tables import create_literal_table
from priceband.storage import exists, releasing_shuffles

_LIBRARY_BY_EXTENSION = {
    ".json": "tokenizers",
    ".model": "sentencepiece",
    ".tiktoken": "tiktoken",
}
_CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"

# Pre-tokenization regex applied before the BPE merges of a tiktoken rank file.
RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Steps of a .json tokenizer: normalizers that act on each word independently, and pre-tokenizers that drop all whitespace.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORDWISE_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]

_SLICE_BYTES = 2 << 20

# Size limit of each task's word cache, in total characters of the cached words.
_WORD_CACHE_MAX_CHARS = 6_000_000


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with each task so that executors do not need the file."""

    library: str
    content: bytes

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Read a ``.json`` (tokenizers), ``.model`` (sentencepiece) or ``.tiktoken`` file."""
        file = Path(path)
        if file.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"{path} has none of the endings {', '.join(_LIBRARY_BY_EXTENSION)}."
            )
        return cls(_LIBRARY_BY_EXTENSION[file.suffix], file.read_bytes())

    def digest(self) -> str:
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def is_wordwise(self) -> bool:
        """Return whether the config guarantees that words are tokenized independently, regardless of whitespace."""
        if self.library != "tokenizers":
            return False
        config = json.loads(self.content)
        pre_tokenizers = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
        return (
            all(
                step in _WORDWISE_NORMALIZERS
                for step in _get_stage_steps(config["normalizer"], "normalizers")
            )
            and any(step in _WORDWISE_PRE_TOKENIZERS for step in pre_tokenizers[:1])
            and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
            and all(
                token["content"].split() == [token["content"]]
                for token in config["added_tokens"]
            )
        )

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts a text's tokens without adding special tokens, truncating or padding."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda text: len(processor.encode(text))
        if self.library == "tiktoken":
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, self.content.splitlines())
            }
            encoding = tiktoken.Encoding(
                "ranks",
                pat_str=RANK_FILE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            return lambda text: len(encoding.encode_ordinary(text))
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_bytes`` and ``n_tokens``, appending any uncached counts to ``cache_dir``.

    Normalization never changes a count: nulls become empty strings, and whitespace is collapsed only for tokenizers
    that drop it. Texts are never truncated. Null ids and duplicate rows are preserved.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.load(tokenizer_path)
    texts = docs.select(
        id_col, byte_count(text_col), _normalize_text(text_col, vocabulary)
    ).toDF("id", "n_bytes", "text")
    texts = texts.withColumn(
        "digest", F.coalesce(F.unhex(F.sha2("text", 256)), F.lit(b""))
    )
    doc_digests = materialize(texts.drop("text"), "token-digests")

    def read_cache() -> DataFrame:
        if not exists(spark, cache_dir):
            return create_literal_table(spark, [], _CACHE_SCHEMA)
        return (
            spark.read.schema(_CACHE_SCHEMA)
            .parquet(cache_dir)
            .filter(F.col("tokenizer") == vocabulary.digest())
        )

    with scratch_tables(spark, "token-misses") as store:
        digests = store(doc_digests.select("digest").distinct())
        uncached_digests = store(digests.join(read_cache(), "digest", "anti"))
        if not uncached_digests.isEmpty():
            uncached_texts = (
                texts.select("digest", "text")
                .dropDuplicates(["digest"])
                .join(uncached_digests, "digest", "semi")
            )
            new_counts = uncached_texts.select(
                "digest", _token_count("text", vocabulary), F.lit(vocabulary.digest())
            )
            with releasing_shuffles(spark):
                new_counts.toDF("digest", "n_tokens", "tokenizer").write.parquet(
                    cache_dir, "append", "tokenizer"
                )
        cached_counts = (
            read_cache()
            .join(digests, "digest", "semi")
            .groupBy("digest")
            .agg(F.min("n_tokens").alias("n_tokens"))
        )
        cached_counts = Lookup.of(cached_counts, ["digest"])
    return cached_counts.attach(doc_digests, "id").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens"
    )


def _get_stage_steps(stage: dict | None, steps_key: str) -> Sequence[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _normalize_text(text_col: str, vocabulary: Vocabulary) -> Column:
    text = F.coalesce(text_col, F.lit(""))
    return (
        F.trim(F.regexp_replace(text, r"[\t-\r ]{2,}|[\t-\r]", " "))
        if vocabulary.is_wordwise()
        else text
    )


def _token_count(text_col: str, vocabulary: Vocabulary) -> Column:
    is_wordwise = vocabulary.is_wordwise()

    @F.arrow_udf("long")
    def token_count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = None
        for texts in batches:
            counter = counter or _BatchTokenCounter(vocabulary.counter())
            count_fn = counter.by_words if is_wordwise else counter.by_texts
            yield pa.array(
                np.concatenate(
                    [count_fn(texts[rows]) for rows in text_slices(texts, _SLICE_BYTES)]
                )
            )

    return token_count_udf(text_col)


class _BatchTokenCounter(dict):
    """Token counter for batches of texts, with a bounded cache of per-word counts."""

    def __init__(self, count_fn: Callable[[str], int]):
        self.count, self.n_chars = count_fn, 0

    def by_texts(self, texts: pa.Array) -> np.ndarray:
        return np.fromiter(map(self.count, texts.to_pylist()), np.int64)

    def by_words(self, texts: pa.Array) -> np.ndarray:
        words, word_counts = split_words(texts)
        encoded = words.dictionary_encode()
        token_counts = np.fromiter(
            map(self.__getitem__, encoded.dictionary.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        return segment_sums(token_counts[encoded.indices.to_numpy()], word_counts)

    def __missing__(self, word: str) -> int:
        if self.n_chars > _WORD_CACHE_MAX_CHARS:
            self.clear()
            self.n_chars = 0
        self.n_chars += len(word)
        self[word] = self.count(word)
        return self[word]
