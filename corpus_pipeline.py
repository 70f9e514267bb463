"""From raw documents to a training mix.

Junk goes first, then passages that stand elsewhere, near-duplicate documents
and documents with benchmark passages; what is left is mixed to target weights.
Every stage takes all the documents that the one before it kept, and its result
is stored as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.decontamination import drop_contaminated
from starforge.llm.line_dedup import drop_repeated_lines
from starforge.llm.mixing import mix_documents
from starforge.llm.near_duplicates import keep_one_per_group
from starforge.llm.quality import drop_low_quality
from starforge.llm.words import use_small_batches
from starforge.session import scratch_dir
from starforge.sources.raw import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    use_small_batches(spark)
    return drop_low_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document already has; wholly repeated ones go."""
    use_small_batches(spark)
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    use_small_batches(spark)
    return keep_one_per_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    use_small_batches(spark)
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the final mix, once per epoch that takes them."""
    use_small_batches(spark)
    return mix_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_repeated_passages),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
