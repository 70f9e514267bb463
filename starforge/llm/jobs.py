"""The corpus operators as jobs over a folder of Parquet tables.

Every job takes the session and the folder that holds ``documents``, ``labels``,
``benchmark``, ``pages``, ``embeddings`` and ``conversations``, and works on all
rows of the tables it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.raw import table_path
from . import (
    collocations,
    decontamination,
    domain_scores,
    licenses,
    line_dedup,
    mixing,
    near_duplicates,
    quality,
    substring_dedup,
    toxicity,
    url_filter,
    vector_search,
    words,
)


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    words.use_small_batches(spark)
    return spark.read.parquet(table_path(root, name))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Documents chosen to meet the weights of domains and languages, once per epoch that takes them."""
    return mixing.mix_documents(_read(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, winning rule and verdict of every page address."""
    return url_filter.page_verdicts(_read(spark, root, "pages"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    return quality.quality_scores(_read(spark, root, "documents"), _read(spark, root, "labels"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that already stand elsewhere."""
    return line_dedup.documents_without_repeats(_read(spark, root, "documents"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document and where the settling phrases stand."""
    return licenses.license_report(_read(spark, root, "documents"))


def dialogue_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much every document reads like the assistant's side of the conversations."""
    return domain_scores.dialogue_likeness(_read(spark, root, "documents"), _read(spark, root, "conversations"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    return decontamination.contamination_report(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document and whether it counts as toxic."""
    return toxicity.toxicity_scores(_read(spark, root, "documents"), _read(spark, root, "labels"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest id."""
    return near_duplicates.near_duplicate_groups(_read(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return vector_search.nearest_embeddings(_read(spark, root, "embeddings"))


def copied_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document an earlier one has word for word, and a digest of the rest."""
    return substring_dedup.documents_without_copied_passages(_read(spark, root, "documents"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words hold together best."""
    return collocations.collocations(_read(spark, root, "documents"))
