"""Read the corpus tables and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from brokerlake.llm.batches import BATCH_BYTES
from brokerlake.sources import files

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_CORPUS_BYTES = 64 * 1024**2


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, str(4 * BATCH_BYTES))


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is small and has fewer files than there are cores."""
    limit_arrow_batches(spark)
    path = f"{source}/documents.parquet"
    docs = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        files.size(spark, path) <= _SMALL_CORPUS_BYTES
        and len(docs.inputFiles()) < parallelism
    ):
        return docs.repartition(parallelism)
    return docs


def read_benchmark(spark: SparkSession, source: str) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``) that must be excluded from training data."""
    return spark.read.parquet(f"{source}/benchmark.parquet")


def read_labels(spark: SparkSession, source: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id``, ``quality`` (0 for junk) and optional ``toxic`` (0 or 1)."""
    return spark.read.parquet(f"{source}/labels.parquet")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)
