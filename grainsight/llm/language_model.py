"""Score documents with an n-gram model and stupid backoff (Brants et al., 2007), using joins on count tables.

1. Documents are hash-partitioned into blocks, and each block is exploded into pre-aggregated n-gram counts.
2. The n-grams are partitioned by hash into shards. Aggregating a shard produces its part of the count table.
3. Each shard of the table is joined to that shard's n-grams, and the counts are shuffled back to their blocks.
4. Within a block, each word backs off to its longest known n-gram, and the scores are summed per document.

A block emits each n-gram only once, so frequent n-grams don't become hot keys. A block's n-grams for one shard are
packed into a single row, at about six bytes each; one row per n-gram would shuffle many times the corpus size.
Within a shard, an n-gram is identified by 40 bits of its hash, so the collision rate is about one in a million
regardless of corpus size.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from grainsight.llm.documents import deduplicate_documents
from grainsight.llm.packing import (
    pack_counts,
    pack_low_bytes,
    unpack_counts,
    unpack_low_bytes,
)
from grainsight.llm.text import ALPHANUMERIC_TOKEN_PATTERN, text_or_empty
from grainsight.llm.word_hashes import (
    HashedWords,
    counts_to_offsets,
    combine_hashes,
    hash_words,
    positions_within_groups,
    split_batches,
)

BLOCK_BYTES = 8 << 20

_COUNTS_SCHEMA = "n int, shard long, grams binary, counts binary"
_NGRAM_HASH_BYTES = 5
_SHARD_BITS = 64 - 8 * _NGRAM_HASH_BYTES
_ROW_BYTES = 64


class NgramCounts(NamedTuple):
    """An n-gram model. ``table`` has one row per n-gram length ``n`` and ``shard``, and can be stored as Parquet."""

    table: DataFrame
    order: int
    shards: int


def count_ngrams(
    docs: DataFrame, *, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> NgramCounts:
    """Count all n-grams of up to ``order`` words in a corpus and return a model for scoring other documents."""
    blocks, num_shards = _partition_into_blocks(docs, block_bytes)
    return NgramCounts(
        _count(_explode_to_shards(blocks, order, num_shards), min_count=1),
        order,
        num_shards,
    )


def score_documents(
    docs: DataFrame,
    model: NgramCounts | None = None,
    *,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_unknown``, ``log10_score`` and ``perplexity`` for each document.

    Without a ``model``, scoring is leave-one-out over n-grams of up to ``order`` words; including a document's own
    counts would make every n-gram known. Tokenization ignores ASCII punctuation and case. A word's score is the
    count of its longest known n-gram divided by the count of that n-gram's context, multiplied by ``backoff`` for
    each context word dropped. An out-of-vocabulary word backs off once more, to 1 / (total word count + 1).

    Null texts and texts without words score 0 and have a null perplexity. Texts are never truncated. Rows are
    deduplicated by id and text before counting and scoring. Every remaining row gets a result, even if its id is
    null or not unique. Other columns are ignored, and empty input produces empty output.
    """
    blocks, num_blocks = _partition_into_blocks(docs, block_bytes)
    order, num_shards = (model.order, model.shards) if model else (order, num_blocks)
    ngrams = _explode_to_shards(blocks, order, num_shards)
    # An n-gram that occurs only once appears in no other document, so pruning it doesn't affect any score.
    counts_df = model.table if model else _count(ngrams, min_count=2)
    joined_df = ngrams.cogroup(
        _repartition_and_group(counts_df, "n", "shard")
    ).applyInArrow(_join_shard, "block long, n int, shard long, counts binary")
    return (
        blocks.cogroup(_repartition_and_group(joined_df, "block"))
        .applyInArrow(
            partial(_score_block, order, backoff, model is None),
            f"doc_id {docs.select('doc_id').dtypes[0][1]}, n_words long, n_unknown long, log10_score double",
        )
        .withColumn("perplexity", expr("pow(10, -try_divide(log10_score, n_words))"))
    )


def _partition_into_blocks(
    docs: DataFrame, block_bytes: int
) -> tuple[GroupedData, int]:
    """Hash-partition documents into blocks of about ``block_bytes`` of text. Return the blocks and their count."""
    deduped_df = deduplicate_documents(
        docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    )
    num_blocks = (
        1
        + (deduped_df.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0)
        // block_bytes
    )
    bucketed_df = deduped_df.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(num_blocks))
    )
    schema = bucketed_df.selectExpr(
        "block", "doc_id", "bigint(0) AS bytes", "binary(text) AS zipped"
    ).schema
    return (
        _repartition_and_group(
            bucketed_df.mapInArrow(_compress_texts, schema), "block"
        ),
        num_blocks,
    )


def _explode_to_shards(blocks: GroupedData, order: int, num_shards: int) -> GroupedData:
    def explode_block(block: pa.Table) -> pa.Table:
        return _explode_block(order, num_shards, block)

    return _repartition_and_group(
        blocks.applyInArrow(explode_block, f"block long, {_COUNTS_SCHEMA}"),
        "n",
        "shard",
    )


def _count(ngrams: GroupedData, min_count: int) -> DataFrame:
    def sum_shard(rows: pa.Table) -> pa.Table:
        return _sum_shard_counts(min_count, rows)

    return ngrams.applyInArrow(sum_shard, _COUNTS_SCHEMA)


def _repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` after an explicit repartition, so that all consumers reuse the same shuffle."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    ).groupBy(*keys)


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts with Zstandard, whose output is a third smaller than that of the default shuffle codec."""
    for batch in split_batches(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        compressed = [pa.compress(text, "zstd", asbytes=True) for text in texts]
        yield pa.record_batch(
            {
                "block": batch["block"],
                "doc_id": batch["doc_id"],
                "bytes": list(map(len, texts)),
                "zipped": compressed,
            }
        )


def _tokenize_block(block: pa.Table) -> HashedWords:
    compressed_texts = zip(block["zipped"].to_pylist(), block["bytes"].to_pylist())
    texts = pa.array(
        [
            pa.decompress(data, size, "zstd", asbytes=True)
            for data, size in compressed_texts
        ],
        pa.large_string(),
    )
    hashed_batches = [
        hash_words(batch["text"], ALPHANUMERIC_TOKEN_PATTERN)
        for batch in split_batches([pa.record_batch({"text": texts})])
    ]
    hashes, first_bytes, batch_offsets = zip(*hashed_batches)
    doc_lengths = np.concatenate([np.diff(offsets) for offsets in batch_offsets])
    return HashedWords(
        np.concatenate(hashes),
        np.concatenate(first_bytes),
        counts_to_offsets(doc_lengths),
    )


def _iter_ngram_hashes(
    words: HashedWords, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each ``n`` from 0 to ``order``, yield ``n``, a mask of the words that end an n-gram, and the n-gram hashes.

    The empty n-gram is the context for unigrams. It ends at every word, so its count is the total word count.
    """
    positions = positions_within_groups(np.diff(words.bounds))
    hashes = np.ones_like(words.hashes)
    for n in range(order + 1):
        end_mask = positions >= n - 1
        yield n, end_mask, hashes[end_mask]
        hashes = combine_hashes(np.roll(hashes, 1), words.hashes)


def _explode_block(order: int, num_shards: int, block: pa.Table) -> pa.Table:
    tables = []
    for n, _, hashes in _iter_ngram_hashes(_tokenize_block(block), order):
        ngrams, counts = np.unique(hashes, return_counts=True)
        # Range-partition by hash, so that lookup results concatenated in shard order align with the sorted n-grams.
        shard_ids = (
            (ngrams >> 8 * _NGRAM_HASH_BYTES).astype(np.int64) * num_shards
        ) >> _SHARD_BITS
        shard_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
        offsets = np.append(shard_starts, len(ngrams))
        columns = {
            "block": pa.repeat(block["block"][0], len(shard_starts)),
            "n": np.full(len(shard_starts), n, np.int32),
            "shard": shard_ids[shard_starts],
            "grams": pack_low_bytes(ngrams, _NGRAM_HASH_BYTES, offsets),
            "counts": pack_counts(counts, offsets),
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def _sum_shard_counts(min_count: int, rows: pa.Table) -> pa.Table:
    ngrams, inverse = np.unique(
        unpack_low_bytes(rows["grams"], _NGRAM_HASH_BYTES), return_inverse=True
    )
    counts = np.zeros(len(ngrams), np.int64)
    np.add.at(counts, inverse, unpack_counts(rows["counts"]))
    is_frequent = counts >= min_count
    offsets = np.array([0, is_frequent.sum()])
    packed = {
        "grams": pack_low_bytes(ngrams[is_frequent], _NGRAM_HASH_BYTES, offsets),
        "counts": pack_counts(counts[is_frequent], offsets),
    }
    return pa.table({"n": rows["n"][:1], "shard": rows["shard"][:1], **packed})


def _join_shard(rows: pa.Table, table: pa.Table) -> pa.Table:
    """Left join each row's n-grams to their corpus counts, using 0 for n-grams missing from ``table``."""
    query_ngrams, known_ngrams = (
        pa.array(unpack_low_bytes(side["grams"], _NGRAM_HASH_BYTES))
        for side in (rows, table)
    )
    counts = np.append(unpack_counts(table["counts"]), 0)[
        pc.index_in(query_ngrams, known_ngrams).fill_null(-1).to_numpy()
    ]
    offsets = counts_to_offsets(
        pc.binary_length(rows["grams"]).to_numpy() // _NGRAM_HASH_BYTES
    )
    return rows.select(["block", "n", "shard"]).append_column(
        "counts", pack_counts(counts, offsets)
    )


def _score_block(
    order: int, backoff: float, leave_own_out: bool, block: pa.Table, joined: pa.Table
) -> pa.Table:
    words = _tokenize_block(block)
    doc_lengths = np.diff(words.bounds)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), doc_lengths)
    max_orders = np.minimum(positions_within_groups(doc_lengths) + 1, order)
    matched_orders = np.zeros(len(doc_indices), np.int8)
    ratios = None
    context_counts = None
    for n, end_mask, hashes in _iter_ngram_hashes(words, order):
        inverse = np.unique(hashes, return_inverse=True)[1]
        counts = np.zeros(len(doc_indices), np.int64)
        counts[end_mask] = unpack_counts(
            joined.filter(pc.equal(joined["n"], n)).sort_by("shard")["counts"]
        )[inverse]
        if leave_own_out:
            counts[end_mask] -= _count_occurrences(
                doc_indices[end_mask] * len(doc_indices) + inverse
            )
        if n == 0:
            ratios, context_counts = 1 / (counts + 1), counts
        else:
            is_known = (counts > 0) & (context_counts > 0)
            matched_orders[is_known], ratios[is_known] = (
                n,
                counts[is_known] / context_counts[is_known],
            )
            context_counts = np.roll(counts, 1)
    scores = np.log10(ratios) + (max_orders - matched_orders) * np.log10(backoff)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": doc_lengths,
            "n_unknown": np.bincount(
                doc_indices[matched_orders == 0], minlength=len(doc_lengths)
            ),
            "log10_score": np.bincount(doc_indices, scores, len(doc_lengths)).astype(
                np.float64
            ),
        }
    )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in ``values``."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
