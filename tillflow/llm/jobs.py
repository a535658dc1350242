"""Predefined corpus jobs. Each applies one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tillflow.jobs.inputs import read
from tillflow.llm import (
    decontamination,
    language_model,
    mixing,
    near_duplicates,
    neighbours,
    pii,
    repeats,
    sharding,
    toxicity,
    unigrams,
    urls,
)
from tillflow.llm.frames import text_or_empty
from tillflow.llm.pii_labelers import KINDS

URL_RULES = (
    urls.UrlRule("allow", "org", "/"),
    urls.UrlRule("block", "example.org", "/es/"),
    urls.UrlRule("block", "example.org", "/en/1"),
    urls.UrlRule("allow", "com", "/fr/"),
    urls.UrlRule("block", "com", "/de/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 8


def _in_fold(fold: int) -> Column:
    """Return whether a document's id hashes to the given fold, out of five."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == fold


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _count_spans(kind: str, spans: Column) -> Column:
    return (
        size(F.filter(spans, lambda span: span.kind == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of the base spans."""
    pii_df = pii.find_personal_data(read(spark, data_dir, "documents"))
    base_spans = F.filter("spans", lambda span: span.base)
    return pii_df.select(
        "doc_id",
        *(_count_spans(kind.name, base_spans) for kind in KINDS if kind.base),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 200 bytes or more and return per-document removal statistics."""
    deduped_df = repeats.remove_repeats(
        read(spark, data_dir, "documents"), min_length=200
    )
    n_removed = aggregate(
        "removed", lit(0).cast("long"), lambda acc, x: acc + x.end - x.start
    )
    return deduped_df.select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an attention model and a unigram baseline."""
    docs = read(spark, data_dir, "documents")
    unigram_df = unigrams.unigram_scores(docs, held_out=_in_fold(1))
    attention_df = language_model.attention_scores(docs, held_out=_in_fold(1))
    return attention_df.join(unigram_df, "doc_id").select(
        "doc_id", "held_out", *unigram_df.columns[1:], "score", "n_subwords"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles and a Jaccard threshold of 0.8."""
    similarity = near_duplicates.SimilarityConfig(shingle_words=2, threshold=0.8)
    return near_duplicates.duplicate_classes(
        read(spark, data_dir, "documents"), similarity
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, directly by a rule or via one of its aliases."""
    return urls.classify_urls(read(spark, data_dir, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on labels from four of five folds."""
    train_labels = read(spark, data_dir, "labels").filter(~_in_fold(0))
    return toxicity.score_toxicity(
        read(spark, data_dir, "documents"), train_labels
    ).select(
        "doc_id",
        _in_fold(0).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        *("threshold", "rejected"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to sample from each document for a mix the same size as the corpus."""
    docs = read(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or edited copy of a benchmark item."""
    docs, benchmark = (
        read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth embedding, with the measured recall."""
    is_query = col("vec_id") % 100 == 0
    result = neighbours.nearest_neighbours(
        read(spark, data_dir, "embeddings"), is_query, k=10
    )
    return result.neighbours.withColumn("probe_recall", lit(result.recall))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of roughly equal byte size."""
    checksum = crc32(text_or_empty().cast("binary"))
    docs = read(spark, data_dir, "documents").withColumn("text_crc32", checksum)
    return sharding.assign_shards(docs, SHARDS).select(
        *("doc_id", "size", "text_crc32"),
        lit("bytes").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )
