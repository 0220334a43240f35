"""Many-to-one left joins that handle key skew and lookup tables too large to broadcast."""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceband.operators.skew import (
    HOT_KEY_THRESHOLD,
    MAX_SLICES,
    find_hot_keys,
    key_hash,
)
from priceband.sources.tables import create_literal_table
from priceband.storage import materialize


@dataclass(frozen=True)
class Lookup:
    """A lookup table with a known row count, fixed-width values and one row per join key.

    The table is broadcast if it has at most ``broadcast_rows`` rows or is within the session's
    ``spark.sql.autoBroadcastJoinThreshold``. Otherwise a sort-merge join is used, with hot keys
    salted.
    """

    table: DataFrame
    keys: Sequence[str]
    n_rows: int
    match_nulls: bool = False
    broadcast_rows: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], match_nulls: bool = False
    ) -> "Lookup":
        """Materialize and count ``df`` once so that repeated joins do not recompute it."""
        materialized_df = materialize(df)
        return cls(materialized_df, keys, materialized_df.count(), match_nulls)

    def select(self, *columns: str) -> "Lookup":
        return replace(self, table=self.table.select(*self.keys, *columns))

    def attach(
        self,
        df: DataFrame,
        row_key: str = "row_id",
        hot_key_threshold: int = HOT_KEY_THRESHOLD,
        hot_keys: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Left join the lookup table to ``df``. Unmatched rows get null values.

        ``row_key`` distinguishes rows that share a join key, so that salting is deterministic. Pass
        a precomputed ``find_hot_keys`` result as ``hot_keys`` to avoid an extra scan of ``df``.
        """
        if self._fits_broadcast():
            return self._join(df, F.broadcast(self.table), self.keys)
        hot_keys = (
            find_hot_keys(df, self.keys, hot_key_threshold)
            if hot_keys is None
            else hot_keys
        )
        if not hot_keys:
            return self._join(df, self.table.hint("merge"), self.keys)

        rows_per_salt = max(hot_key_threshold, sum(hot_keys.values()) / MAX_SLICES)
        salt_counts = [
            (key, math.ceil(row_count / rows_per_salt))
            for key, row_count in hot_keys.items()
        ]
        salt_counts_df = F.broadcast(
            create_literal_table(
                df.sparkSession, salt_counts, "_hot bigint, _ways bigint"
            )
        )

        def add_salt_count(input_df: DataFrame) -> DataFrame:
            joined_df = input_df.join(
                salt_counts_df, key_hash(self.keys) == F.col("_hot"), "left"
            )
            return joined_df.drop("_hot").fillna(1, ["_ways"])

        # Align the join key types: equal keys only hash identically if both sides use the same type.
        lookup_df = self.table.withColumns(
            {k: F.col(k).cast(df.schema[k].dataType) for k in self.keys}
        )
        salted_df = add_salt_count(df).withColumn(
            "_salt", F.pmod(F.xxhash64(row_key), "_ways")
        )
        replicated_df = add_salt_count(lookup_df).withColumn(
            "_salt", F.expr("explode(sequence(0, _ways - 1))")
        )
        joined_df = self._join(
            salted_df, replicated_df.drop("_ways").hint("merge"), [*self.keys, "_salt"]
        )
        return joined_df.drop("_ways", "_salt")

    def matching(self, df: DataFrame, row_key: str = "row_id") -> DataFrame:
        """Return the rows whose key is in the lookup table (left semi join)."""
        return self._marked(df, row_key).filter("_found <=> true").drop("_found")

    def lacking(self, df: DataFrame, row_key: str = "row_id") -> DataFrame:
        """Return the rows whose key is not in the lookup table (left anti join)."""
        return self._marked(df, row_key).filter("_found IS NULL").drop("_found")

    def _marked(self, df: DataFrame, row_key: str) -> DataFrame:
        match_flags_df = self.table.select(*self.keys, F.lit(True).alias("_found"))
        return replace(self, table=match_flags_df).attach(df, row_key)

    def _fits_broadcast(self) -> bool:
        row_bytes = 8 * (len(self.table.columns) + 1)
        return self.n_rows <= max(
            self.broadcast_rows,
            _get_broadcast_threshold(self.table.sparkSession) // row_bytes,
        )

    def _join(
        self, df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        key_aliases = {key: f"_lookup_{key}" for key in keys}
        equality_op = "<=>" if self.match_nulls else "="
        condition = " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
        )
        joined_df = df.join(
            lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), "left"
        )
        return joined_df.drop(*key_aliases.values())


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, which is negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
