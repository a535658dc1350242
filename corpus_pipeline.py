"""Pipeline that turns raw documents into training shards.

Each stage reads the previous stage's full output from Parquet in the shared folder, so losing an
executor recomputes at most one stage. Edge cases follow ``tillflow.llm``: the first stage drops
rows with a null id, extra columns pass through, and empty input produces no shards.
"""

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs.inputs import read
from tillflow.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from tillflow.llm.frames import stored
from tillflow.llm.jobs import SHARDS, SOURCE_WEIGHTS


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that score as toxic for their language. Empty texts are scored too."""
    return toxicity.drop_toxic(docs, read(spark, data_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Blank texts are all kept."""
    similarity = near_duplicates.SimilarityConfig(shingle_words=5, threshold=0.8)
    return near_duplicates.drop_near_duplicates(docs, similarity)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents containing an exact or edited benchmark item. Empty texts are kept."""
    return decontamination.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document up to three times, keeping its id, to match the source weights.

    A null source is treated as its own source, and empty texts have size zero.
    """
    plan = mixing.plan_mix(docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS))
    return mixing.apply_mix(docs, plan)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every row, including empty and duplicate ones."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
