"""Report queries, one per operator, over the full ``documents`` table in a source directory.

Each report has one row per document. Large outputs are reported as SHA-256 digests so that runs are
easy to compare; the operators themselves return the full texts, ids and spans.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from brokerlake.llm.corpus import (
    read_benchmark,
    read_documents,
    read_labels,
    tokenizer_path,
)
from brokerlake.llm.decontamination import find_contamination
from brokerlake.llm.language_model import fit_language_model, score_texts
from brokerlake.llm.licenses import scan_licenses
from brokerlake.llm.lines import drop_common_lines
from brokerlake.llm.personal_data import find_personal_data, fit_span_classifiers
from brokerlake.llm.pieces import encode_and_decode
from brokerlake.llm.quality import fit_quality_rules, evaluate_quality
from brokerlake.llm.repeats import remove_repeats
from brokerlake.llm.simhash import group_near_duplicates
from brokerlake.llm.token_counts import count_tokens

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
PASSAGE_WORDS = 50


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Report the licence phrases in each document and the licences whose notices appear in any of its blocks."""
    scanned_df = scan_licenses(read_documents(spark, source))
    return scanned_df.withColumns(
        {name: array_join(name, ",") for name in ("base_labels", "labels")}
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words in each document are covered by a benchmark 13-gram, and which items match."""
    return find_contamination(
        read_documents(spark, source), read_benchmark(spark, source)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def sentencepiece_encoding(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return encode_with_digests(read_documents(spark, source), tokenizers).drop(
        "packed_ids"
    )


def encode_with_digests(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Encode ``docs`` and return ``doc_id``, ``n_tokens``, digests of the ids and decoded text, and ``packed_ids``."""
    return encode_and_decode(docs, tokenizer_path(PIECE_MODEL, tokenizers)).select(
        "doc_id",
        (length("packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Counts and a digest of each document's checked personal data, and all spans that were found."""
    docs = read_documents(spark, source)
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return find_personal_data(docs, fit_span_classifiers(docs)).select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def suffix_array_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each document after removing 400-byte substrings that occur more than once in the corpus.

    ``n_repeated_words`` counts words in repeated passages of at least 50 words, including those too short to remove.
    """
    return remove_repeats(
        read_documents(spark, source), passage_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "n_repeated_words",
    )


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each document after removing lines that appear in ten or more documents."""
    return drop_common_lines(read_documents(spark, source)).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's log10 probability under unigram and neural models trained on 90% of the corpus.

    The 10% holdout set is selected by the CRC-32 of the id. Documents with a null id are held out.
    """
    docs = read_documents(spark, source)
    is_held_out = crc32(concat_ws("", "doc_id").cast("binary")) % 10 == 0
    model = fit_language_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's statistics and whether it passes the base rule and the rules learned from ``labels``.

    ``rejected_by`` identifies the rule that rejected the document as low quality or toxic.
    """
    docs = read_documents(spark, source)
    evaluated_df = evaluate_quality(
        docs, fit_quality_rules(docs, read_labels(spark, source))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def token_counts(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Report each document's byte count, byte-level BPE token count and whether it exceeds a 512-token context."""
    return count_tokens(
        read_documents(spark, source), tokenizer_path(BYTE_TOKENIZER, tokenizers)
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def simhash_near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's SimHash of 3-word shingles and the smallest id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of 3.
    """
    return group_near_duplicates(read_documents(spark, source)).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


REPORTS = (
    license_scan,
    benchmark_contamination,
    sentencepiece_encoding,
    personal_data,
    suffix_array_dedup,
    line_dedup,
    language_model_scores,
    quality_rules,
    token_counts,
    simhash_near_dedup,
)
