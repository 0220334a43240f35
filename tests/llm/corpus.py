"""Small test corpora. All texts, names and credentials in these tests are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from priceband.sources.tables import create_literal_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Null, empty and blank texts, unusual whitespace, a null id, one id with two texts, and a duplicate row.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "  no\N{NO-BREAK SPACE}break\x1fhere \x00 \N{GRINNING FACE}\tÉTÉ\n"),
    (None, "a text without an id"),
    (9005, "one id"),
    (9005, "with two texts"),
    (9006, "a row that is there twice"),
    (9006, "a row that is there twice"),
]

# Disable automatic broadcast joins and partition coalescing so small tables get large-table query plans.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, lang, source)`` rows; omitted trailing values are null."""
    return create_literal_table(spark, list(rows), DOCUMENT_SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int,
    n_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ne", "su", "ra", "tè", "zu"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def min_non_null(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
