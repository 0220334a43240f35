"""The jobs and the pipeline on the given tables, against plain Python."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from priceband.llm import jobs
from tests.llm import test_simhash_dedup, test_substring_dedup
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    generate_text,
    words,
)
from tests.llm.test_secret_scan import reference_standalone_findings
from tests.llm.test_sharding import (
    assert_groups_intact_and_slots_contiguous,
    compute_relative_shard_loads,
)
from tests.llm.test_token_counts import make_reference_token_counter
from tests.llm.test_warc import digest
from tests.support import read_arrow


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def results(spark, small_dir):
    def collected(name: str) -> list:
        return getattr(jobs, name)(spark, small_dir).collect()

    with ThreadPoolExecutor(5) as pool:
        running = {name: pool.submit(collected, name) for name in jobs.__all__}
    return lambda job: sorted(running[job.__name__].result())


@pytest.fixture(scope="module")
def docs(small_dir) -> pd.DataFrame:
    return (
        read_arrow(small_dir, "documents").to_pandas().set_index("doc_id").sort_index()
    )


def test_repeated_passages(results, docs):
    expected = test_substring_dedup.brute_force_substring_dedup(
        list(docs["text"].items()), 20
    )
    assert results(jobs.substring_dedup) == sorted(
        (*counts, sha256(kept)) for *counts, kept in expected
    )


def test_embedding_near_dedup(results, small_dir):
    vectors = np.stack(
        read_arrow(small_dir, "embeddings").sort_by("vec_id")["embedding"].to_numpy()
    ).astype(float)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    n_links = (units @ units.T >= 0.95).sum(axis=1) - 1
    assert [row.n_links for row in results(jobs.embedding_near_dedup)] == list(n_links)


def test_benchmark_contamination(results, docs, small_dir):
    items = read_arrow(small_dir, "benchmark")["text"].to_pylist()
    literal = {
        doc_id
        for doc_id, text in docs["text"].items()
        if any(item in text for item in items)
    }
    flagged = {
        row.doc_id for row in results(jobs.benchmark_contamination) if row.contaminated
    }
    assert literal and literal <= flagged and len(flagged) <= len(literal) + 2


def test_simhash_near_dedup(results, docs):
    fingerprints = [
        (i, test_simhash_dedup.fingerprint(text)) for i, text in docs["text"].items()
    ]
    groups = test_simhash_dedup.brute_force_simhash_dedup(fingerprints)
    assert results(jobs.simhash_near_dedup) == sorted(
        (i, f"{bits % 2**64:016x}", group) for i, bits, group in groups
    )


def test_shard_manifest(results, docs):
    manifest = results(jobs.shard_manifest)
    encoded = docs["text"].str.encode("utf-8")
    expected = [
        (i, len(data) + 1, zlib.crc32(data), "bytes") for i, data in encoded.items()
    ]
    assert [row[:4] for row in manifest] == expected
    places = {name: [row[name] for row in manifest] for name in ("shard", "slot")}
    assert_groups_intact_and_slots_contiguous(docs.assign(**places))


def test_archive_pages(results, small_dir):
    pages = read_arrow(small_dir, "pages").sort_by("page_id").to_pylist()
    expected = [
        (page["page_id"], len(page["html"].encode()), digest(page["html"]))
        for page in pages
    ]
    assert [row[:3] for row in results(jobs.archive_pages)] == expected


def test_language_predictions(results, docs):
    predictions = results(jobs.language_predictions)
    assert [row.held_out for row in predictions] == [
        zlib.crc32(str(i).encode()) % 3 == 1 for i in docs.index
    ]
    assert (
        np.mean(
            [
                row.lang_pred == docs["lang"][row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.95
    )


def test_token_counts(results, docs):
    counts = docs["text"].map(make_reference_token_counter(jobs.TOKENIZER_FILE))
    assert [
        (row.n_tokens, row.over_limit) for row in results(jobs.token_counts)
    ] == list(zip(counts, counts > 2048))


def test_secret_report(results, docs):
    for row, text in zip(results(jobs.secret_report), docs["text"], strict=True):
        found = reference_standalone_findings(text, group=0)
        kinds = Counter(kind for kind, *_ in found)
        spans = [":".join(map(str, finding)) for finding in found]
        assert row[1:5] == (
            kinds["assign"],
            kinds["access"],
            kinds["hex"],
            sha256(",".join(spans)),
        )
        assert set(spans) <= set(row.spans.split(","))


def test_the_secret_report_spans_an_assignment_from_its_keyword(spark, tmp_path):
    # These credentials are made up for the test.
    rows = [
        (1, f"\N{GRINNING FACE} Token = '{'0f' * 12}' secret=12345", "aa", "web"),
        (2, None, "aa", "web"),
    ]
    spans = "assign:2:35,hex:11:35"
    report = jobs.secret_report(spark, write_corpus(tmp_path, rows, "unused"))
    assert sorted(report.collect()) == [
        (1, 1, 0, 1, sha256(spans), spans),
        (2, 0, 0, 0, sha256(""), ""),
    ]


def test_source_mix(results, docs):
    mix = pd.DataFrame([row.asDict() for row in results(jobs.source_mix)]).set_index(
        "doc_id"
    )
    assert mix["size"].tolist() == docs["text"].map(words).str.len().tolist()
    assert (mix["taken"] <= 2 * mix["size"]).all()
    sources = mix.groupby(docs["source"]).agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert sources["target"].sum() == pytest.approx(1.5 * mix["size"].sum())
    assert ((sources["taken"] - sources["target"]).abs() <= sources["size"]).all()


def write_corpus(folder, rows, item: str) -> str:
    fields = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "key": pa.string(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    pq.write_table(table, folder / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [item]}), folder / "benchmark.parquet"
    )
    return str(folder)


def test_each_stage_of_the_pipeline_takes_effect(spark, tmp_path):
    clean = [
        (
            i,
            generate_text(i, 2000 if i == 0 else 60),
            "aa",
            "small" if i % 10 == 1 else "wide",
        )
        for i in range(60)
    ]
    copies = [(101, generate_text(5, 60)), (102, generate_text(0, 2001)), clean[1]]
    unwanted = [
        (100, "1 + 2", "aa", "wide"),
        *copies,
        (103, f"so {generate_text(200, 40)}"),
    ]
    sharded = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path, clean + unwanted + EDGE_CASE_DOCUMENTS, generate_text(200, 40)
        ),
    )
    assert sharded.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "key",
        "shard",
        "slot",
    ]
    copies = collect_row_counts(sharded, "doc_id", "text")
    assert set(copies) == {row[:2] for row in clean + EDGE_CASE_DOCUMENTS[3:]} and set(
        copies.values()
    ) == {1, 2}
    assert all(copies[row[:2]] == 2 for row in clean if row[3] == "small")
    assert_groups_intact_and_slots_contiguous(sharded.toPandas())
    assert len(compute_relative_shard_loads(sharded.toPandas())) == 8


def test_an_empty_corpus_passes_through_the_pipeline(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, [], generate_text(0, 40))
        ).collect()
        == []
    )
