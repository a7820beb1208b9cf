"""Clean and tokenize the ``documents`` table of a source directory for training.

Each stage takes the session, the previous stage's output, and the source directory. All but the last
preserve the ``documents`` schema. Every stage follows the operators' conventions for null texts,
duplicate rows and extra columns, and returns an empty result for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brokerlake.llm.corpus import (
    limit_arrow_batches,
    read_benchmark,
    read_documents,
    read_labels,
)
from brokerlake.llm.decontamination import drop_contaminated
from brokerlake.llm.frames import materialize_step
from brokerlake.llm.lines import strip_common_lines
from brokerlake.llm.quality import drop_low_quality, fit_quality_rules
from brokerlake.llm.queries import encode_with_digests
from brokerlake.llm.simhash import drop_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the base rule or the rules learned from ``labels`` reject as junk or toxic."""
    return drop_low_quality(docs, fit_quality_rules(docs, read_labels(spark, sf_dir)))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents from ``text``, and update ``n_chars``."""
    return strip_common_lines(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the smallest id in each group."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with ``benchmark`` passages."""
    limit_arrow_batches(spark)
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def sentencepiece_encoding(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return each document's ``packed_ids``, token count, and digests of the ids and the decoded text."""
    limit_arrow_batches(spark)
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet in the shared directory.

    Stage outputs and intermediate tables are deleted once consumed, so at most two copies of the corpus exist.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_step(docs, partial(stage, spark, sf_dir=sf_dir))
    return docs
