"""Mix sources to target weights using systematic sampling (Madow, 1949).

All documents in a source share one sampling rate (expected number of copies): the source's target divided by its
size. The cumulative sum of these rates is shifted by one random offset per source, and a document is emitted once
for each integer in its interval of that sum. Its copy count is therefore always the floor or ceiling of the rate.

Documents are sorted by size, which keeps each source within one document of its target.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceband.functions.draws import uniform
from priceband.llm.rows import (
    content_hash,
    unique_column_name,
    join_results_with_row_number,
    word_count,
)
from priceband.llm.tables import scratch_tables, materialize
from priceband.operators.joins import Lookup
from priceband.operators.ranks import add_exclusive_cumsum
from priceband.sources.tables import create_literal_table


@dataclass(frozen=True)
class MixConfig:
    """Settings that determine how many words to sample from each source.

    ``weights`` is either a mapping from source to weight (omitted sources get 0) or a sequence cycled over the sources
    in code point order, nulls last. The overall budget is ``total`` times the corpus word count. Each source is capped
    at ``max_epochs`` times its own word count, and any excess is redistributed by weight among the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total, self.max_epochs) < 0:
            raise ValueError(
                "A mix needs weights, and none of its numbers may be negative."
            )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add ``size`` (in words), the source's ``source_size`` and ``target``, and the number of ``copies`` to sample.

    Null text has size 0, and a source with no words gets no copies. Null is treated as a separate source. Duplicate
    rows are sampled individually. Ties in size are broken by hash, so the result is deterministic regardless of
    input partitioning.
    """
    return _sample_documents(
        docs,
        config,
        id_col,
        text_col,
        source_col,
        "copies",
        ["size", "source_size", "target"],
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the mixed corpus, with each row unchanged and repeated the number of times given by ``plan_mix``."""
    copies_col = unique_column_name(docs, "copies")
    sampled = _sample_documents(
        docs, config, id_col, text_col, source_col, copies_col, []
    )
    return sampled.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(0), F.col(copies_col).cast("int")))
    ).drop(copies_col)


def _sample_documents(
    docs: DataFrame,
    config: MixConfig,
    id_col: str,
    text_col: str,
    source_col: str,
    copies_col: str,
    stat_cols: Sequence[str],
) -> DataFrame:
    key = content_hash(id_col, text_col, source_col)
    row_num_col = unique_column_name(docs, "copy")
    params_col = unique_column_name(docs, "draw")
    doc_sizes = docs.select(
        key, F.col(source_col).cast("string"), word_count(text_col)
    ).toDF("key", "source", "size")
    with scratch_tables(docs.sparkSession, "mix") as store:
        key_counts = store(doc_sizes.groupBy("key", "source", "size").count())
        sources = key_counts.groupBy("source").agg(
            F.sum(F.col("size") * F.col("count")).alias("source_size")
        )
        targets = Lookup.of(
            _add_word_targets(store(_add_source_weights(sources, config)), config),
            ["source"],
            match_nulls=True,
        )
        ranked = add_exclusive_cumsum(
            targets.attach(key_counts, "key"),
            "rank",
            "count",
            ["size", "key"],
            within="source",
        )
        rate = F.zeroifnull(
            F.least(
                F.try_divide("target", "source_size"),
                F.sign("target") * config.max_epochs,
            )
        )
        sampling_params = F.struct(
            rate.alias("rate"),
            uniform(config.seed, "mix", "source").alias("offset"),
            "rank",
        )
        plan = materialize(
            ranked.select(
                "key", "count", *stat_cols, sampling_params.alias(params_col)
            ),
            "mix",
        )
    sampled = join_results_with_row_number(docs, key, plan, row_num_col)
    rate, offset, first_rank = (
        F.col(params_col)[field] for field in ("rate", "offset", "rank")
    )
    return sampled.withColumn(
        copies_col,
        _systematic_sample_count(rate, offset, first_rank + F.col(row_num_col)),
    ).drop(row_num_col, params_col)


def _systematic_sample_count(rate: Column, offset: Column, rank: Column) -> Column:
    """Count the integers in the interval ``(offset + rank * rate, offset + (rank + 1) * rate]``.

    The integer part of the rate is handled separately so that floating-point error cannot add an extra copy.
    """
    fraction = rate - F.floor(rate)
    crosses_integer = F.floor(offset + fraction * (rank + 1)) > F.floor(
        offset + fraction * rank
    )
    return F.floor(rate) + crosses_integer.cast("long")


def _add_source_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        weights_df = create_literal_table(
            sources.sparkSession,
            list(config.weights.items()),
            "name string, weight double",
        )
        return (
            sources.join(F.broadcast(weights_df), F.expr("source <=> name"), "left")
            .drop("name")
            .fillna(0, ["weight"])
        )
    numbered = add_exclusive_cumsum(
        sources, "number", F.lit(1), [F.asc_nulls_last("source")]
    )
    weight_cycle = F.lit([float(weight) for weight in config.weights])
    return numbered.withColumn(
        "weight", weight_cycle[(F.col("number") % len(config.weights)).cast("int")]
    ).drop("number")


def _add_word_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's word target by water-filling.

    Increases the words per unit of weight until no more sources hit their cap. Only sums are collected to the driver.
    """
    word_cap = F.col("source_size") * float(config.max_epochs)
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= word_cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.zeroifnull(F.sum(F.when(is_capped, word_cap))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_level = (
            (config.total * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.select(
                "source",
                "source_size",
                F.least(word_cap, F.col("weight") * level).alias("target"),
            )
        level = next_level
