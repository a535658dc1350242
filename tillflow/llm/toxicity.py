"""Toxicity scores from a convolutional classifier, with a threshold calibrated per language.

The classifier is trained on a bounded sample of the labelled documents, with text as its only
input. It then scores the full text of every document. Thresholds are calibrated on all labelled
documents outside the training sample.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    struct,
)

from tillflow.llm import convnet
from tillflow.llm.arrays import Batches, blocks, numbers
from tillflow.llm.frames import (
    most_frequent,
    spread,
    stored,
    select_texts,
    uniform,
    exclude_docs,
)
from tillflow.operators.joins import lookup_join

# Maximum documents and text bytes in the training sample, split evenly between the two classes.
SAMPLE_DOCS, SAMPLE_BYTES = 16_000, 48 << 20

# Maximum vocabulary size. The hashes with the highest document frequency in the sample are kept.
MAX_HASHES = 1 << 18

# Fraction of labelled texts held out for calibration, even if the sample is below its limits.
CALIBRATION_SHARE = 0.1

# Candidate thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 50

# Penalty, in misclassifications, for moving a threshold all the way from 0.5 to 0 or 1.
_THRESHOLD_REGULARIZATION = 4


def _language() -> Column:
    return coalesce(col("lang").cast("string"), lit("")).alias("lang")


def _valid_labels(labels: DataFrame) -> DataFrame:
    int_labels = labels.select("doc_id", col("toxic").cast("int").alias("toxic"))
    return (
        int_labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )


def _sample_ids(labelled: DataFrame, max_docs: int, max_bytes: int) -> DataFrame:
    """Draw a random sample within the size limits, stratified by class and deduplicated by text."""
    eligible = labelled.filter(
        (col("lot") > CALIBRATION_SHARE) & (col("bytes") <= max_bytes / 2)
    )
    deduplicated = eligible.groupBy("toxic", "lot", "bytes").agg(
        F.min("doc_id").alias("doc_id")
    )
    non_toxic, toxic = (
        deduplicated.filter(col("toxic") == label)
        .orderBy("lot", "doc_id")
        .limit(max_docs // 2)
        for label in (0, 1)
    )
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("toxic").orderBy("lot", "doc_id")
    )
    sampled = non_toxic.union(toxic).withColumn("so_far", cumulative_bytes)
    return sampled.filter(col("so_far") <= max_bytes / 2).select("doc_id", "toxic")


def _count_hashes(batches: Batches) -> Batches:
    for block in blocks(batches, "text"):
        yield convnet.count_hashes(block["text"], numbers(block["toxic"]))


def _build_vocabulary(sample: DataFrame) -> pa.Table:
    partial_counts = sample.mapInArrow(
        _count_hashes, "hash long, channel long, negative long, positive long"
    )
    totals = partial_counts.groupBy("hash", "channel").agg(
        F.sum("negative").alias("negative"), F.sum("positive").alias("positive")
    )
    doc_frequency = col("negative") + col("positive")
    frequent = most_frequent(
        stored(totals.filter(doc_frequency > 1)), doc_frequency, MAX_HASHES
    )
    return frequent.toArrow().sort_by("hash")


def _encode(batches: Batches, hashes: np.ndarray) -> Batches:
    for block in blocks(batches, "text"):
        yield block.drop_columns("text").append_column(
            "rows", convnet.encode(block["text"], hashes)
        )


def _train(
    batches: Batches, vocabulary: pa.Table, totals: dict[int, int], seed: int
) -> Batches:
    """Train the classifier and yield its parameters as a single row.

    ``totals`` holds the per-class counts of all labelled documents.
    """
    texts, labels = [], []
    for batch in batches:
        texts += [encoded.as_buffer() for encoded in batch["rows"]]
        labels += batch["toxic"].to_pylist()
    # The sample is balanced, so reweight it to restore the original class distribution.
    sampling_weights = np.array(
        [(totals.get(y, 0) + 1) / (labels.count(y) + 1) for y in (0, 1)]
    )
    class_weights = sampling_weights / sampling_weights.mean()
    model = convnet.train(vocabulary, texts, np.array(labels, int), class_weights, seed)
    yield pa.record_batch(
        {"table": [model.table.tobytes()], "weights": [model.weights.tobytes()]}
    )


def _fit(sample: DataFrame, labelled: DataFrame, seed: int) -> convnet.ConvNet:
    """Encode the bounded sample in parallel and train in one task, which returns only the model."""
    vocabulary = _build_vocabulary(sample)
    hashes = vocabulary["hash"].to_numpy()
    totals = dict(labelled.groupBy("toxic").count().collect())
    train_fn = partial(_train, vocabulary=vocabulary, totals=totals, seed=seed)
    params = (
        sample.mapInArrow(
            partial(_encode, hashes=hashes), "doc_id long, toxic int, rows binary"
        )
        .repartition(1)
        .sortWithinPartitions("doc_id")
        .mapInArrow(train_fn, "table binary, weights binary")
        .toArrow()
    )
    if not len(params):
        # Spark launches no task for an empty sample, so build the model locally.
        params = next(train_fn([]))
    table, weights = (
        np.frombuffer(column[0].as_buffer(), np.float32) for column in params.columns
    )
    return convnet.ConvNet(hashes, table.reshape(-1, convnet.CHANNELS), weights)


def _score(batches: Batches, model: convnet.ConvNet) -> Batches:
    for block in blocks(batches, "text"):
        score = pa.array(model.probabilities(block["text"]))
        yield block.drop_columns("text").append_column("score", score)


def calibrate_thresholds(labelled_scores: DataFrame) -> DataFrame:
    """Select the ``threshold`` on ``score`` that minimizes errors against ``toxic``, per ``lang``.

    Thresholds are regularized toward 0.5 and move only if the error reduction covers the penalty.
    """
    score_bucket = floor(col("score") * THRESHOLD_STEPS).alias("step")
    histogram = labelled_scores.groupBy("lang", "toxic", score_bucket).count()
    grid = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
    )
    is_error = (col("step") >= col("cut")) != (col("toxic") == 1)
    errors = grid.groupBy(
        "lang", (col("cut") / THRESHOLD_STEPS).alias("threshold")
    ).agg(F.sum(is_error.cast("long") * col("count")).alias("errors"))
    cost = col("errors") + _THRESHOLD_REGULARIZATION * F.abs(2 * col("threshold") - 1)
    return errors.groupBy("lang").agg(
        F.min(struct(cost, "threshold")).threshold.alias("threshold")
    )


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    sample_bytes: int = SAMPLE_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``toxic``) and score ``docs``, which must include ``lang``.

    Returns ``doc_id``, ``score`` (0 to 1), the per-language ``threshold`` and ``rejected``
    (``score >= threshold``). Null and empty texts are scored as texts with no words. Null languages
    form one group, and languages without labels default to a threshold of 0.5. Labels other than 0
    and 1 are ignored, conflicting labels resolve to toxic, and with no labels nothing is rejected.
    Duplicate rows are scored individually, and rows with a null id are dropped.
    """
    texts = select_texts(docs, _language()).withColumn("text", make_valid_utf8("text"))
    sampling_keys = texts.select(
        "doc_id",
        uniform(seed, "text").alias("lot"),
        octet_length("text").alias("bytes"),
    )
    labelled = stored(sampling_keys.join(_valid_labels(labels), "doc_id").distinct())
    sample_ids = stored(_sample_ids(labelled, sample_docs, sample_bytes))
    sampled = texts.drop("lang").join(broadcast(sample_ids), "doc_id")
    score_fn = partial(
        _score, model=_fit(stored(sampled.dropDuplicates(["doc_id"])), labelled, seed)
    )
    scores = stored(
        spread(texts).mapInArrow(score_fn, "doc_id long, lang string, score double")
    )

    held_out = labelled.join(broadcast(sample_ids), "doc_id", "left_anti")
    thresholds = stored(calibrate_thresholds(scores.join(held_out, "doc_id")))
    threshold = coalesce("threshold", lit(0.5))
    is_rejected = col("score") >= threshold
    return lookup_join(scores, thresholds, "lang", "left").select(
        "doc_id", "score", threshold.alias("threshold"), is_rejected.alias("rejected")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter out documents rejected by ``score_toxicity``, preserving the input schema."""
    return exclude_docs(docs, score_toxicity(docs, labels).filter("rejected"))
