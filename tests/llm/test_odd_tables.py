"""Test that every operator handles empty input and column names that collide with its own."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from priceband.llm.decontamination import decontaminate, flag_contamination
from priceband.llm.embedding_dedup import group_similar_embeddings
from priceband.llm.language_id import LanguageModel
from priceband.llm.mixing import MixConfig, mix_sources, plan_mix
from priceband.llm.secret_scan import find_secrets
from priceband.llm.sharding import assign_shards
from priceband.llm.simhash_dedup import drop_near_duplicates, simhash_groups
from priceband.llm.substring_dedup import remove_repeated_passages
from priceband.llm.token_counts import count_tokens
from priceband.llm.warc import build_capture_index, read_warc, write_warc
from priceband.storage import make_unique_path
from tests.llm.corpus import documents, generate_text
from tests.llm.test_token_counts import PIECES, get_tokenizer_path

CONFLICTING_COLUMN_NAMES = """id KEY key_ values fields marks copy copies rank rate offset size count group node point vector page
    payload digest fingerprint component_id shard slot score secrets n_words n_items hex _range _salt a.b""".split()


def make_non_matching_items(docs):
    return docs.selectExpr("doc_id AS item_id", "repeat('nowhere ', 9) AS text")


def archived(docs):
    archive_dir = make_unique_path(docs.sparkSession, "archives")
    write_warc(docs, archive_dir, id_col="doc_id", url_col="source", payload_col="text")
    return build_capture_index(read_warc(docs.sparkSession, archive_dir))


# Each operator is paired with the columns it adds to its input, or None if its output has a separate schema.
OPERATORS = {
    "substrings": (remove_repeated_passages, ["n_words", "n_removed", "kept_text"]),
    "embeddings": (lambda docs: group_similar_embeddings(docs, id_col="doc_id"), None),
    "flags": (
        lambda docs: flag_contamination(docs, make_non_matching_items(docs)),
        ["contaminated", "n_items", "n_windows"],
    ),
    "decontaminate": (
        lambda docs: decontaminate(docs, make_non_matching_items(docs)),
        [],
    ),
    "simhash": (simhash_groups, None),
    "drop_near_duplicates": (drop_near_duplicates, []),
    "shards": (assign_shards, ["shard", "slot"]),
    "archives": (archived, None),
    "languages": (
        lambda docs: LanguageModel.fit(docs).predict(docs),
        ["lang_pred", "score", "bits_per_byte"],
    ),
    "keep_identified": (lambda docs: LanguageModel.fit(docs).keep_identified(docs), []),
    "tokens": (
        lambda docs: count_tokens(
            docs,
            get_tokenizer_path(PIECES),
            make_unique_path(docs.sparkSession, "cache"),
        ),
        None,
    ),
    "secrets": (find_secrets, ["secrets"]),
    "plan_mix": (
        lambda docs: plan_mix(docs, MixConfig((1,))),
        ["size", "source_size", "target", "copies"],
    ),
    "mix_sources": (lambda docs: mix_sources(docs, MixConfig((1,))), []),
}


def check(docs, name):
    operator, added_columns = OPERATORS[name]
    result = operator(docs)
    rows = result.collect()
    assert len(rows) == docs.count()
    if added_columns is not None:
        assert result.columns == docs.columns + [
            column for column in added_columns if column not in docs.columns
        ]
        assert all(
            row[column] == {"kept": column}
            for row in rows
            for column in CONFLICTING_COLUMN_NAMES
            if column not in added_columns
        )


@pytest.fixture(scope="module", params=[0, 3], ids=["empty", "filled"])
def outcomes(request, spark):
    """Run the operator checks concurrently, since a single operator leaves most cores idle."""
    docs = documents(
        spark, [(i, generate_text(i, 30), "aa", "web") for i in range(request.param)]
    )
    docs = docs.withColumns(
        {
            column: F.create_map(F.lit("kept"), F.lit(column))
            for column in CONFLICTING_COLUMN_NAMES
        }
    )
    docs = docs.withColumn("embedding", F.array(F.lit(1.0), "doc_id"))
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check, docs, name) for name in OPERATORS}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_row_count_and_passthrough_columns(outcomes, name):
    outcomes[name].result()
