"""Corpus pipeline: language filtering, deduplication, decontamination, source mixing and sharding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. Every stage except the last preserves the schema of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession

from priceband.llm.decontamination import decontaminate
from priceband.llm.jobs import MAX_BIT_DISTANCE, N_SHARDS, SHINGLE_WORDS, TRAINING_MIX
from priceband.llm.language_id import LanguageModel
from priceband.llm.mixing import mix_sources
from priceband.llm.sharding import assign_shards
from priceband.llm.simhash_dedup import drop_near_duplicates
from priceband.llm.tables import scratch_tables, materialize
from priceband.sources.tables import read_table
from priceband.storage import releasing_shuffles


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and drop texts with no letters or no likely language."""
    return LanguageModel.fit(docs).keep_identified(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id in each group."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with the ``benchmark`` table. An empty benchmark drops nothing."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source, including null, has its target share of words."""
    return mix_sources(docs, TRAINING_MIX)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Copies of a document get the same shard but distinct slots."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_tables(spark, "corpus-stages") as store, releasing_shuffles(spark):
        for _, stage in upstream_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "corpus")
