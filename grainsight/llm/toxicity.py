"""Toxicity scoring with a convolutional classifier, and filtering with thresholds calibrated per language."""

import ctypes
import platform
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, octet_length, pmod, xxhash64

from grainsight.llm import text_cnn
from grainsight.llm.documents import document_key, exclude_documents
from grainsight.llm.text import text_or_empty
from grainsight.llm.word_hashes import split_batches
from grainsight.operators.joins import lookup, salted_join
from grainsight.runtime import materialize

# One fold of the labelled documents is held out from training, so that thresholds are calibrated on unseen texts.
_CALIBRATION_FOLDS = 5
_SCORE_BINS = 100
# Regularization: a threshold moves away from 0.5 only if it avoids more errors than this factor times the shift.
_ERRORS_PER_SHIFT = 10
# Task results over 1 MB are fetched through network buffers that Spark never releases.
_SAMPLE_PART_BYTES = 1 << 19


def classify_toxicity(docs: DataFrame, labels: DataFrame, **sample_limits) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, the language's ``threshold``, ``rejected`` and the key ``doc`` per row.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for a subset of the documents. Four fifths of the labels are
    passed to :func:`train_classifier`, along with ``sample_limits``, and the rest to :func:`calibrate_thresholds`.
    A score depends only on the model and the full, untruncated text; the language only selects the threshold.

    Null text is scored as an empty string. Duplicate rows and null ids are scored like any other row. Null labels
    are ignored, and an id with multiple labels is toxic if any of them is. A null language is treated as a separate
    language. Other columns are ignored. Without labels nothing is rejected, and empty input gives empty output.
    """
    labels = materialize(
        labels.select("doc_id", col("toxic").cast("boolean").cast("int").alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    is_holdout = pmod(xxhash64("doc_id"), lit(_CALIBRATION_FOLDS)) == 0
    model = train_classifier(docs, labels.filter(~is_holdout), **sample_limits)
    scored = materialize(
        score_texts(docs.select(document_key(), "doc_id", "lang", "text"), model)
    )
    thresholds = calibrate_thresholds(
        salted_join(scored, labels.filter(is_holdout), ["doc_id"], "inner")
    )
    return (
        lookup(scored, thresholds, ["lang"], null_safe=True)
        .fillna(0.5, "threshold")
        .selectExpr(
            "doc_id",
            "lang",
            "score",
            "threshold",
            "score >= threshold AS rejected",
            "doc",
        )
    )


def remove_toxic(docs: DataFrame, labels: DataFrame, **sample_limits) -> DataFrame:
    """Filter out the rows of ``docs`` that :func:`classify_toxicity` rejects, leaving the rest unchanged."""
    return exclude_documents(
        docs, classify_toxicity(docs, labels, **sample_limits).filter("rejected")
    )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    max_bytes: int = 24 << 20,
) -> text_cnn.TextCnn:
    """Train the classifier on a sample of at most ``max_rows`` untruncated texts and ``max_bytes`` in total.

    ``labels`` must have one row per ``doc_id``. Sampling uses a hash of the id, so it is deterministic.
    All memory used for training is released afterwards, except for the model itself.
    """
    model = text_cnn.train(*_collect_training_sample(docs, labels, max_rows, max_bytes))
    _release_freed_memory()
    return model


def score_texts(df: DataFrame, model: text_cnn.TextCnn) -> DataFrame:
    """Replace ``text`` with a ``score`` column, overwriting any existing score. Does not shuffle."""
    # Safe to broadcast: the model has at most ``text_cnn.MAX_EMBEDDINGS`` vectors, under 20 MB.
    weights = df.sparkSession.sparkContext.broadcast(tuple(model))
    df = df.withColumn("text", text_or_empty()).drop("score")
    return df.mapInArrow(
        partial(_score_batches, weights),
        df.drop("text").withColumn("score", lit(0.0)).schema,
    )


def calibrate_thresholds(labelled: DataFrame) -> DataFrame:
    """Return the ``threshold`` on ``score`` that minimizes misclassifications of ``toxic`` for each ``lang``.

    Thresholds are regularized towards 0.5, so that a language with few labels doesn't get an extreme one by chance.
    """
    middle_bin = _SCORE_BINS // 2
    return (
        labelled.groupBy(
            "lang", "toxic", floor(col("score") * _SCORE_BINS).alias("bin")
        )
        .count()
        .withColumn("cut", expr(f"explode(sequence(1, {_SCORE_BINS - 1}))"))
        .groupBy("lang", "cut")
        .agg(expr("sum(if(int(bin >= cut) != toxic, count, 0)) AS errors"))
        .withColumn(
            "cost",
            expr(
                f"errors * {_SCORE_BINS} + abs(cut - {middle_bin}) * {_ERRORS_PER_SHIFT}"
            ),
        )
        .groupBy("lang")
        .agg(
            expr(
                f"min(struct(cost, abs(cut - {middle_bin}), cut)).cut / {_SCORE_BINS} AS threshold"
            )
        )
    )


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Collect the sampled texts and labels. Sorts in Spark, since sorting on the driver would copy them twice."""
    labelled = labels.join(docs.select("doc_id").distinct().hint("merge"), "doc_id")
    sampled_labels = (
        labelled.withColumn("draw", xxhash64("doc_id", lit("sample")))
        .orderBy("draw")
        .limit(max_rows)
    )
    texts = materialize(
        lookup(
            docs.select("doc_id", text_or_empty().alias("text")),
            sampled_labels,
            ["doc_id"],
            "inner",
        )
        .filter(octet_length("text") <= max_bytes)
        .groupBy("draw", "toxic")
        .agg(F.min("text").alias("text"))
    )
    sizes = (
        texts.select("draw", octet_length("text").cast("long").alias("bytes"))
        .toArrow()
        .sort_by("draw")
    )
    lengths = sizes["bytes"].to_numpy()
    over_limit = sizes["draw"].to_numpy()[lengths.cumsum() > max_bytes]
    within_limit = (
        texts.filter(col("draw") < int(over_limit[0])) if len(over_limit) else texts
    )
    num_partitions = 1 + int(min(lengths.sum(), max_bytes)) // _SAMPLE_PART_BYTES
    sample = (
        within_limit.repartitionByRange(num_partitions, "draw")
        .sortWithinPartitions("draw")
        .toArrow()
    )
    return sample["text"], sample["toxic"].to_numpy()


def _release_freed_memory() -> None:
    """Release freed pages to the OS. The Arrow and glibc allocators would otherwise hold them until the job ends."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _score_batches(
    weights: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = text_cnn.TextCnn(*weights.value)
    for batch in split_batches(batches):
        yield batch.drop_columns("text").append_column(
            "score", pa.array(text_cnn.predict(model, batch["text"]))
        )
