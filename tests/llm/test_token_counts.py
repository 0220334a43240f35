import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from priceband.llm.token_counts import Vocabulary, count_tokens
from tests.llm.corpus import (
    LARGE_TABLE_CONF,
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    documents,
    generate_text,
)
from tests.support import session_settings

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
RANKS = "byte_bpe_50k.tiktoken"

# Fragments whose tokenization may depend on the surrounding characters.
EDGE_CASE_FRAGMENTS = [
    *" \n\x0b\x1c\x85\xa0\N{EN QUAD}e\N{COMBINING ACUTE ACCENT}Σİ'字",
    "  ",
    "'s",
    "12",
    "<|endoftext|>",
    "<s>",
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_reference_token_counter(name: str):
    if name == PIECES:
        processor = sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        )
        return lambda text: len(processor.encode(text))
    # The tiktoken rank file holds the byte-level BPE vocabulary, without its special token.
    tokenizer = Tokenizer.from_file(
        get_tokenizer_path(BYTE_BPE if name == RANKS else name)
    )
    tokenizer.encode_special_tokens = name == RANKS
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE, PIECES, RANKS])
def test_counts_match_reference_tokenizer_on_full_texts(spark, tmp_path, name):
    rng = random.Random(0)
    reference_counter = make_reference_token_counter(name)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (-1, generate_text(0, 30_000)),
        *((i, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=12))) for i in range(600)),
    ]
    expected = Counter(
        (doc_id, len((text or "").encode()), reference_counter(text or ""))
        for doc_id, text in rows
    )
    assert (
        collect_row_counts(
            count_tokens(
                documents(spark, rows), get_tokenizer_path(name), f"{tmp_path}/cache"
            )
        )
        == expected
    )
    assert Vocabulary.load(get_tokenizer_path(name)).is_wordwise() == (name == WORD_BPE)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def run_and_get_cache_size(texts, name=WORD_BPE):
        counts = count_tokens(
            documents(spark, enumerate(texts)),
            get_tokenizer_path(name),
            f"{tmp_path}/cache",
        )
        assert [row.n_tokens for row in counts.orderBy("doc_id").collect()] == list(
            map(make_reference_token_counter(name), texts)
        )
        return spark.read.parquet(f"{tmp_path}/cache").count()

    with session_settings(spark, LARGE_TABLE_CONF):
        assert (
            run_and_get_cache_size(
                ["one two", " one\n\ttwo ", "three"] + ["three"] * 50
            )
            == 2
        )
    assert run_and_get_cache_size(["three", "four"]) == 3
    assert run_and_get_cache_size(["one two", " one\n\ttwo "], BYTE_BPE) == 5


def test_reuses_cached_counts_even_with_duplicate_cache_entries(spark, tmp_path):
    docs = documents(spark, [(1, "some text")])
    count_tokens(docs, get_tokenizer_path(PIECES), f"{tmp_path}/cache")
    sentinel_cache_df = spark.read.parquet(f"{tmp_path}/cache").selectExpr(
        "digest", "777L AS n_tokens", "tokenizer"
    )
    sentinel_cache_df.union(sentinel_cache_df).write.parquet(
        f"{tmp_path}/marked", partitionBy="tokenizer"
    )
    assert count_tokens(
        docs, get_tokenizer_path(PIECES), f"{tmp_path}/marked"
    ).collect() == [(1, 9, 777)]
