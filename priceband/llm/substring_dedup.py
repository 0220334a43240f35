"""Substring deduplication by prefix doubling (after Karp, Miller and Rosenberg, 1972).

Every word in the corpus gets an address, and each window of words is labeled with the lowest address at which the
same words occur. Only short seed windows are hashed and shuffled. A window of twice the length can be repeated
only if both halves are, so each later level processes only the previous level's candidates, using just their labels.

Candidates are run-length encoded: a run is ``size`` consecutive windows starting at ``address``, with consecutive
labels starting at ``name``. A copied passage therefore takes one row, regardless of its length. Each run also
identifies its document by ``id``, ``key`` and ``base``, the address of the document's first word.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from priceband.llm.batches import (
    run_start_indices,
    pack_binary,
    ranges,
    segment_sums,
    split_words,
    text_slices,
    unpack_binary,
)
from priceband.llm.rows import (
    content_hash,
    unique_column_name,
    expand_struct,
    join_results,
)
from priceband.llm.tables import (
    Store,
    scratch_tables,
    get_shuffle_partitions,
    materialize,
)
from priceband.operators.joins import Lookup
from priceband.storage import releasing_shuffles

# Bytes of text per chunk (the unit of hashing) and per bucket (the unit of seed window comparison).
_CHUNK_BYTES = 6 << 20
_BUCKET_BYTES = 2 << 20

# Documents that start in the same address range of this size are grouped together when extending windows.
_REGION_WORDS = 1 << 18

# An address holds the input partition id in its high bits and the word offset in this many low bits.
_PARTITION_BITS = 38

# Odd multipliers for the two window hashes: one selects the bucket, the other identifies the window within it.
_BUCKET_MIX = np.uint64(0x9E3779B97F4A7C15)
_DIGEST_MIX = np.uint64(0xD6E8FEB86659FD93)

# Seed windows are shuffled as 48-bit digests.
_DIGEST = np.dtype([("low", "<u4"), ("high", "<u2")])

_DOCUMENT = ("id", "key", "base")


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    seed_window: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Adds ``n_words``, ``n_removed`` and ``kept_text``, the remaining words joined by single spaces. Occurrences are
    ordered by document id and then by position in the document, so the first occurrence of a passage is kept.
    Doubling never goes past ``window``, because any longer repeat is covered by windows of that length.

    A null or empty text has no words and an empty ``kept_text``. Null ids sort last, and a content hash orders texts
    with the same id. Rows with the same id and text count as one document and all get the same result.
    """
    if window < 1 or seed_window < 1:
        raise ValueError("Windows must have at least one word.")
    marks_col = unique_column_name(docs, "marks")
    with scratch_tables(docs.sparkSession, "windows") as store:
        *_, (_, runs) = _iter_doubling_levels(
            _select_keyed_texts(docs, id_col, text_col),
            min(seed_window, window),
            window,
            store,
        )
        occurrences = materialize(
            _mark_occurrences(runs).toDF("key", marks_col), "repeats"
        )

    @F.arrow_udf("n_words long, n_removed long, kept_text string")
    def remove_spans_udf(texts: pa.Array, marks: pa.Array) -> pa.Array:
        slices = text_slices(texts, _BUCKET_BYTES)
        return pa.concat_arrays(
            [
                _remove_duplicate_spans(texts[rows], marks[rows], window)
                for rows in slices
            ]
        )

    joined = join_results(docs, content_hash(id_col, text_col), occurrences)
    return expand_struct(joined, remove_spans_udf(text_col, marks_col)).drop(marks_col)


def add_longest_repeat(
    docs: DataFrame,
    seed_window: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``longest_repeat``, an estimate of repeated passage length that helps when choosing a window size.

    Doubling continues until no repeated windows remain. The value is the largest length tested at which the document
    has a window that occurs more than once in the corpus, or 0. Nulls and duplicate rows are handled as in
    ``remove_repeated_passages``.
    """
    with scratch_tables(docs.sparkSession, "windows") as store:
        levels = _iter_doubling_levels(
            _select_keyed_texts(docs, id_col, text_col).dropDuplicates(["key"]),
            seed_window,
            math.inf,
            store,
        )
        repeats_by_level = [
            _find_documents_with_repeats(runs).withColumn("length", F.lit(length))
            for length, runs in levels
        ]
        longest = (
            reduce(DataFrame.union, repeats_by_level)
            .groupBy("key")
            .agg(F.max("length").alias("longest_repeat"))
        )
        longest = materialize(longest, "repeats")
    return join_results(docs, content_hash(id_col, text_col), longest).fillna(
        0, ["longest_repeat"]
    )


def _select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(id_col, content_hash(id_col, text_col), text_col).toDF(
        "id", "key", "text"
    )


def _iter_doubling_levels(
    texts: DataFrame, length: int, max_length: float, store: Store
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the window length and runs of each level. The final step to ``max_length`` may use overlapping halves."""
    with releasing_shuffles(texts.sparkSession):
        runs = store(_find_seed_runs(texts, length))
    while not runs.filter("name != address").isEmpty():
        yield length, runs
        if length == max_length:
            return
        step = min(length, max_length - length)
        length += step
        with releasing_shuffles(texts.sparkSession):
            runs = store(_extend_runs(runs, step, store))
    yield length, runs.limit(0)


def _find_seed_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return the runs of all repeated windows of the seed length.

    Each chunk of documents deduplicates its windows before sending them to buckets, so common phrases do not cause
    skew. Buckets reply only for windows sent by multiple chunks. The bucket count scales with the corpus, which keeps
    digest collisions at about one per billion seed windows. Even a collision removes nothing unless all the other
    words of a full window around the two seeds also match.
    """
    n_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    n_buckets = max(
        math.ceil(n_bytes / _BUCKET_BYTES), get_shuffle_partitions(texts.sparkSession)
    )
    id_type = texts.schema["id"].dataType.simpleString()
    document_schema = f"id {id_type}, key binary, base long"
    message_schema = f"chunk long, offsets binary, values binary, documents array<struct<{document_schema}>>"

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << _PARTITION_BITS
        for batch in batches:
            for rows in text_slices(batch["text"], _CHUNK_BYTES):
                messages, chunk = _build_chunk_messages(
                    batch[rows], chunk, length, n_buckets
                )
                yield from messages

    # Sort so that address assignment is deterministic across task retries.
    requests = texts.sortWithinPartitions("key").mapInArrow(
        emit_messages, f"{message_schema}, bucket long"
    )
    replies = requests.groupBy("bucket").applyInArrow(
        _label_shared_windows, message_schema
    )
    return replies.groupBy("chunk").applyInArrow(
        _build_chunk_runs, f"{document_schema}, address long, size long, name long"
    )


def _build_chunk_messages(
    batch: pa.RecordBatch, chunk: int, length: int, n_buckets: int
) -> tuple[list[pa.RecordBatch], int]:
    """Return the outgoing messages for the chunk at address ``chunk``, and the address of the next chunk.

    Each bucket receives the offsets and digests of its windows. An extra metadata message, passed through with the
    replies, holds the chunk's documents and the distance from each repeated window to its first occurrence in the chunk.
    """
    words, word_counts = split_words(batch["text"])
    encoded = words.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    hashes = hashes[encoded.indices.to_numpy()]
    bases = np.cumsum(word_counts) - word_counts
    offsets = ranges(bases, np.maximum(word_counts - length + 1, 0)).astype(np.int32)
    digests = _window_hashes(hashes, length, _DIGEST_MIX)[offsets] >> np.uint64(16)
    distances = (offsets - _find_first_occurrences(digests, offsets)[0]).astype(
        np.int64
    )

    documents = pa.StructArray.from_arrays(
        [batch["id"], batch["key"], pa.array(chunk + bases)], _DOCUMENT
    )
    documents = pa.ListArray.from_arrays([0, len(documents)], documents)
    metadata = _build_message_batch(
        [chunk],
        pack_binary(offsets[distances > 0]),
        pack_binary(distances[distances > 0]),
        documents,
    )

    offsets = offsets[distances == 0]
    digests = digests[distances == 0]
    buckets = _window_hashes(hashes, length, _BUCKET_MIX)[offsets] % np.uint64(
        n_buckets
    )
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    starts = run_start_indices(buckets[order])
    payload = pack_binary(offsets[order], starts), pack_binary(
        _pack_digests(digests[order]), starts
    )
    requests = _build_message_batch(
        np.full(len(starts), chunk), *payload, pa.nulls(len(starts), documents.type)
    )
    messages = [
        metadata.append_column("bucket", pa.array([-1 - chunk])),
        requests.append_column("bucket", pa.array(buckets[order[starts]], pa.int64())),
    ]
    return messages, chunk + len(words) + 1


def _build_message_batch(
    chunks, offsets: pa.Array, values: pa.Array, documents: pa.Array
) -> pa.RecordBatch:
    columns = {
        "chunk": pa.array(chunks, pa.int64()),
        "offsets": offsets,
        "values": values,
        "documents": documents,
    }
    return pa.record_batch(columns)


def _window_hashes(
    word_hashes: np.ndarray, length: int, multiplier: np.uint64
) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes ^= word_hashes[offset : offset + len(hashes)]
        hashes *= multiplier
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _pack_digests(digests: np.ndarray) -> np.ndarray:
    return np.rec.fromarrays([digests, digests >> np.uint64(32)], _DIGEST)


def _unpack_digests(digests: np.ndarray) -> np.ndarray:
    return digests["high"].astype(np.int64) << 32 | digests["low"]


def _find_first_occurrences(
    digests: np.ndarray, addresses: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each window, return the lowest address with the same digest and whether the digest occurs more than once."""
    order = np.argsort(digests)
    starts = run_start_indices(digests[order])
    sizes = np.diff(starts, append=len(order))
    min_addresses = np.empty_like(addresses)
    is_repeated = np.empty(len(order), bool)
    min_addresses[order] = np.repeat(
        np.minimum.reduceat(addresses[order], starts), sizes
    )
    is_repeated[order] = np.repeat(sizes > 1, sizes)
    return min_addresses, is_repeated


def _label_shared_windows(bucket: pa.Table) -> pa.Table:
    """Return one reply per chunk with the offsets and labels of its windows that also occur in another chunk."""
    if bucket["documents"].null_count == 0:
        return bucket.drop_columns("bucket")
    offsets, counts = unpack_binary(bucket["offsets"], np.int32)
    chunks = np.repeat(bucket["chunk"].to_numpy(), counts)
    labels, is_shared = _find_first_occurrences(
        _unpack_digests(unpack_binary(bucket["values"], _DIGEST)[0]), chunks + offsets
    )
    starts = run_start_indices(chunks[is_shared])
    payload = pack_binary(offsets[is_shared], starts), pack_binary(
        labels[is_shared], starts
    )
    return pa.table(
        _build_message_batch(
            chunks[is_shared][starts],
            *payload,
            pa.nulls(len(starts), bucket["documents"].type),
        )
    )


def _build_chunk_runs(messages: pa.Table) -> pa.Table:
    """Combine a chunk's local repeats and its bucket replies into runs."""
    chunk = messages["chunk"][0].as_py()
    metadata = messages.filter(messages["documents"].is_valid())
    replies = messages.filter(messages["documents"].is_null())
    duplicate_offsets = unpack_binary(metadata["offsets"], np.int32)[0]
    shared_offsets = unpack_binary(replies["offsets"], np.int32)[0]
    first_offsets = duplicate_offsets - unpack_binary(metadata["values"], np.int64)[0]
    labels = np.full(
        max(duplicate_offsets.max(initial=0), shared_offsets.max(initial=0)) + 1, -1
    )
    labels[first_offsets] = chunk + first_offsets
    labels[shared_offsets] = unpack_binary(replies["values"], np.int64)[0]
    labels[duplicate_offsets] = labels[first_offsets]
    documents = pa.Table.from_struct_array(metadata["documents"][0].values)
    return _merge_windows_into_runs(
        documents, chunk + np.flatnonzero(labels >= 0), name=labels[labels >= 0]
    )


def _merge_windows_into_runs(
    documents: pa.Table, addresses: np.ndarray, **labels: np.ndarray
) -> pa.Table:
    """Merge address-sorted windows into runs that share a document and have consecutive addresses and ``labels``."""
    doc_indices = (
        np.searchsorted(documents["base"].to_numpy(), addresses, side="right") - 1
    )
    continues_run = np.diff(doc_indices, prepend=-1) == 0
    for values in (addresses, *labels.values()):
        continues_run &= np.diff(values, prepend=0) == 1
    starts = np.flatnonzero(~continues_run)
    runs = {column: documents[column].take(doc_indices[starts]) for column in _DOCUMENT}
    runs |= {
        "address": addresses[starts],
        "size": np.diff(starts, append=len(addresses)),
    }
    return pa.table(
        runs | {column: values[starts] for column, values in labels.items()}
    )


def _extend_runs(runs: DataFrame, step: int, store: Store) -> DataFrame:
    """Return the runs for windows ``step`` words longer, formed by pairing candidate windows ``step`` words apart.

    If a pair's labels are also ``step`` apart, the pair inherits the label of its first window. This always holds
    within a run, so only pairs that cross a run boundary need an aggregation to find their label.
    """

    def pair_windows(region_runs: pa.Table) -> pa.Table:
        region_runs = region_runs.sort_by("address")
        bases, starts, sizes, labels = (
            region_runs[column].to_numpy()
            for column in ("base", "address", "size", "name")
        )
        bases = np.repeat(bases, sizes)
        addresses = ranges(starts, sizes)
        labels = ranges(labels, sizes)
        second_indices = np.minimum(
            np.searchsorted(addresses, addresses + step), len(addresses) - 1
        )
        has_pair = (addresses[second_indices] == addresses + step) & (
            bases[second_indices] == bases
        )
        return _merge_windows_into_runs(
            region_runs,
            addresses[has_pair],
            name=labels[has_pair],
            second=labels[second_indices[has_pair]],
        )

    regions = runs.withColumn("region", F.expr(f"base div {_REGION_WORDS}")).groupBy(
        "region"
    )
    pairs = store(
        regions.applyInArrow(pair_windows, f"{runs.schema.toDDL()}, second long")
    )
    is_aligned = F.col("second") == F.col("name") + step
    boundary_pairs = pairs.filter(~is_aligned).withColumn(
        "at", F.expr("explode(sequence(0, size - 1))")
    )
    boundary_pairs = boundary_pairs.withColumns(
        {
            column: F.col(column) + F.col("at")
            for column in ("address", "name", "second")
        }
    )

    pair_labels = boundary_pairs.groupBy("name", "second").agg(
        F.min("address").alias("lowest"), F.count("*").alias("n")
    )
    labeled = Lookup.of(
        pair_labels.filter("n > 1").drop("n"), ["name", "second"]
    ).attach(boundary_pairs, "address")
    repeated = labeled.dropna(subset="lowest").select(
        *_DOCUMENT, "address", F.lit(1), "lowest"
    )
    return pairs.filter(is_aligned).drop("second").union(repeated)


def _split_runs_into_pages(runs: DataFrame) -> DataFrame:
    """Split runs into pages of 64 labels. Bit i of ``mask`` represents label ``64 * page + i`` at word ``word + i``."""
    pages = runs.withColumn(
        "page", F.expr("explode(sequence(name div 64, (name + size - 1) div 64))")
    )
    start_mask = "shiftleft(-1L, int(greatest(name - 64 * page, 0)))"
    end_mask = "shiftrightunsigned(-1L, int(greatest(64 * page + 64 - name - size, 0)))"
    word_expr = "address - base + 64 * page - name AS word"
    return pages.selectExpr(
        "id", "key", "page", word_expr, f"{start_mask} & {end_mask} AS mask"
    )


def _mark_occurrences(runs: DataFrame) -> DataFrame:
    """For each document, collect bitmasks of its candidate windows and of those that are first occurrences.

    A page has at most 2,080 distinct masks, no matter how many documents share its passage.
    """
    pages = _split_runs_into_pages(runs)
    position = F.struct(F.isnull("id").alias("last"), "id", "key", "word")
    earliest_per_mask = pages.groupBy("page", "mask").agg(
        F.min(position).alias("position")
    )
    preceding_rows = (
        Window.partitionBy("page")
        .orderBy("position", "mask")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unseen_bits = F.col("mask").bitwiseAND(
        F.bitwise_not(F.zeroifnull(F.bit_or("mask").over(preceding_rows)))
    )
    first_occurrences = earliest_per_mask.select(
        "position.key",
        "position.word",
        unseen_bits.alias("mask"),
        F.lit(True).alias("first"),
    )
    marks = first_occurrences.filter("mask != 0").union(
        pages.select("key", "word", "mask", F.lit(False))
    )
    return marks.groupBy("key").agg(F.collect_set(F.struct("word", "mask", "first")))


def _find_documents_with_repeats(runs: DataFrame) -> DataFrame:
    """Return the keys of documents containing a window whose label occurs more than once."""
    duplicates = _split_runs_into_pages(runs.filter("name != address"))
    duplicate_masks = duplicates.groupBy("page").agg(F.bit_or("mask").alias("copied"))
    originals = (
        _split_runs_into_pages(runs.filter("name = address"))
        .join(duplicate_masks, "page")
        .filter("mask & copied != 0")
    )
    return duplicates.select("key").union(originals.select("key"))


def _remove_duplicate_spans(texts: pa.Array, marks: pa.Array, window: int) -> pa.Array:
    words, word_counts = split_words(texts)
    word_offsets, masks, is_first = (
        field.to_numpy(zero_copy_only=False) for field in marks.flatten().flatten()
    )
    word_offsets = word_offsets + np.repeat(
        np.cumsum(word_counts) - word_counts,
        marks.value_lengths().fill_null(0).to_numpy(),
    )
    mark_indices, bit_indices = np.nonzero(
        np.unpackbits(masks.astype("<i8").view(np.uint8), bitorder="little").reshape(
            -1, 64
        )
    )
    is_repeat_start = np.zeros(len(words), np.int8)
    is_repeat_start[word_offsets[mark_indices] + bit_indices] = 1
    is_repeat_start[
        (word_offsets[mark_indices] + bit_indices)[is_first[mark_indices]]
    ] = 0

    coverage = np.cumsum(is_repeat_start)
    coverage[window:] -= coverage[:-window].copy()
    n_kept = segment_sums(coverage == 0, word_counts)
    kept_words = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(n_kept)), words.filter(coverage == 0)
    )
    fields = {
        "n_words": word_counts,
        "n_removed": word_counts - n_kept,
        "kept_text": pc.binary_join(kept_words, " "),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
