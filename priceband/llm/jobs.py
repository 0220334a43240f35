"""Job entry points that run each corpus operator on a directory of tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from priceband.llm.decontamination import flag_contamination
from priceband.llm.embedding_dedup import group_similar_embeddings
from priceband.llm.language_id import LanguageModel
from priceband.llm.mixing import MixConfig, plan_mix
from priceband.llm.secret_scan import find_secrets
from priceband.llm.sharding import assign_shards, document_size
from priceband.llm.simhash_dedup import simhash_groups
from priceband.llm.substring_dedup import remove_repeated_passages
from priceband.llm.token_counts import count_tokens
from priceband.llm.warc import build_capture_index, read_warc, write_warc
from priceband.sources.tables import read_table
from priceband.storage import make_unique_path

__all__ = [
    "substring_dedup",
    "embedding_near_dedup",
    "benchmark_contamination",
    "simhash_near_dedup",
    "shard_manifest",
    "archive_pages",
    "language_predictions",
    "token_counts",
    "secret_report",
    "source_mix",
]

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
N_SHARDS = 8
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
TRAINING_MIX = MixConfig(weights=(5, 2, 1), total=1.5, max_epochs=2)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word passages and return each document's word counts and a hash of the remaining text."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbor count and connected component at a cosine similarity of at least 0.95."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain exact or near matches of benchmark text, and report the amount of overlap."""
    flagged = flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select("doc_id", "contaminated", "n_items", "n_windows")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and its near-duplicate group."""
    groups = simhash_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and CRC32 checksum (0 for null text).

    ``law`` names the metric the shards are balanced on. ``grown_shard`` is null because only key-based sharding
    can predict where a row moves when a shard is added.
    """
    integrity_cols = {
        "size": document_size("text"),
        "text_crc32": F.zeroifnull(F.crc32("text")),
    }
    sharded = assign_shards(
        read_table(spark, data_dir, "documents").withColumns(integrity_cols), N_SHARDS
    )
    layout_exprs = ["'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"]
    return sharded.selectExpr("doc_id", *integrity_cols, *layout_exprs)


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to the new directory ``out_dir``, then read them back and index the records."""
    pages = read_table(spark, data_dir, "pages")
    out_dir = out_dir or make_unique_path(spark, "archives")
    write_warc(pages, out_dir)
    index = build_capture_index(read_warc(spark, out_dir))
    id_type = pages.schema["page_id"].dataType
    index = index.withColumns(
        {name: F.col(name).cast(id_type) for name in ("page_id", "refers_to")}
    )
    return index.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "status",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third of the documents marked ``held_out`` from training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    predictions = LanguageModel.fit(docs.filter("NOT held_out")).predict(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``. Reuse the same ``cache_dir`` across runs
    to tokenize only new texts; by default each run starts with an empty cache.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs, tokenizer_path, cache_dir or make_unique_path(spark, "token-cache")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's standalone findings, plus the spans of all its findings."""

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        F.sha2(format_spans(F.filter("secrets", lambda s: ~s["linked"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, along with its source's target."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )
