"""Score documents with a neural language model that is trained on a whole corpus.

Tokens are words between ASCII white space, with A-Z lower-cased, and one end token per text. The
network predicts a token's *class*: the commonest tokens are classes of their own, and all others are
classed by their ending. Within a class, tokens share its probability by their smoothed corpus counts.
So the network has a fixed size, while every token of the corpus keeps its own exact count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from brokerlake.llm.batches import (
    BATCH_BYTES,
    SPACED_WORD_BYTES,
    balanced_ranges,
    batch_udf,
    dictionary_encode,
    flat_view,
    list_array,
    tokenize_lowercase,
    struct_array,
    segment_sums,
)
from brokerlake.llm.expressions import SPACED_WORD_PATTERN, lower_ascii, regex_find_all
from brokerlake.llm.frames import stored, with_struct_fields, to_working_rows
from brokerlake.llm.log_bilinear import CONTEXT_SIZE, LogBilinear

SMOOTHING = 0.1
SUFFIX_CLASSES = 509
END_TOKEN = ""

_SUFFIX_BYTES = 3
_MAX_COMMON_TOKEN_LENGTH = 48
_SCORE_SCHEMA = "struct<n_tokens: long, n_known: long, log_counts: double, log_lift: double, rare: array<binary>>"


@dataclass(frozen=True)
class CommonTokens:
    """The most frequent training tokens and their counts, descending. The first ``own`` have singleton classes."""

    tokens: pa.Array
    counts: np.ndarray
    own: int

    def look_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the class IDs and counts for an array of distinct tokens. Uncommon tokens get a count of 0."""
        data, offsets = flat_view(vocabulary)
        suffixes = np.zeros(len(vocabulary), np.int64)
        for suffix_length in range(1, _SUFFIX_BYTES + 1):
            in_bounds = np.diff(offsets) >= suffix_length
            suffixes[in_bounds] = (
                suffixes[in_bounds] << 8 | data[offsets[1:][in_bounds] - suffix_length]
            )
        classes = self.own + suffixes % SUFFIX_CLASSES
        counts = np.zeros(len(vocabulary), np.int64)
        indices = (
            pc.index_in(self.tokens, vocabulary.cast(self.tokens.type))
            .fill_null(-1)
            .to_numpy()
        )
        ranks = np.flatnonzero(indices >= 0)
        counts[indices[ranks]] = self.counts[ranks]
        classes[indices[ranks[ranks < self.own]]] = ranks[ranks < self.own]
        return classes, counts


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model. ``counts`` is a materialized table of each training ``token`` and its ``count``."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    common: CommonTokens
    network: LogBilinear


def fit_language_model(
    docs: DataFrame,
    own_classes: int = 1536,
    dimensions: int = 16,
    portions: int = 4,
    common_tokens: int = 400_000,
) -> LanguageModel:
    """Count the tokens in ``docs`` and train the network for one epoch. Rows are not deduplicated.

    Documents are split into ``portions`` shards. For each shard, every task trains a network replica on
    its partition, and the replicas are averaged before the next shard. Weights therefore vary slightly
    with partitioning, but counts do not. At most ``common_tokens`` counts are broadcast; the rest are
    joined. Empty input produces a model with an empty vocabulary.
    """
    working_df = to_working_rows(docs)
    tokens = array_append(
        regex_find_all(lower_ascii(col("text")), SPACED_WORD_PATTERN), END_TOKEN
    )
    counts = stored(
        working_df.select(explode(tokens).alias("token")).groupBy("token").count()
    )
    common = _collect_common_tokens(counts, common_tokens, own_classes)
    class_counts, class_sizes = _compute_class_totals(counts, common)
    has_unknown = np.arange(len(class_sizes)) >= common.own
    smoothed_counts = class_counts + SMOOTHING * (class_sizes + has_unknown)
    network = LogBilinear.untrained(smoothed_counts / smoothed_counts.sum(), dimensions)
    common_broadcast = docs.sparkSession.sparkContext.broadcast(vars(common))
    for shard in range(portions):
        texts = working_df.filter(pmod(xxhash64("key"), lit(portions)) == shard).select(
            "text"
        )
        network = _train_and_average(texts, common_broadcast, network, shard)
    common_broadcast.destroy()
    return LanguageModel(
        counts, int(class_counts.sum()), int(class_sizes.sum()), common, network
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

    ``n_known`` counts the tokens seen in training. ``score`` is the text's log10 probability, normalized
    at each position over the training vocabulary plus one unknown token per suffix class. ``base_score``
    is the log10 probability under a unigram model with the same smoothing. A null or empty text contains
    only the end token. Other input columns are ignored.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (vars(model.common), vars(model.network), model.network.log_normalisers())
    )
    score_udf = batch_udf(lambda: partial(_score_batch, model_broadcast), _SCORE_SCHEMA)
    doc_stats = with_struct_fields(
        to_working_rows(docs).select("doc_id", "text"), score_udf(col("text"))
    ).drop("text")
    scored = stored(doc_stats.withColumn("row", monotonically_increasing_id()))
    rare_token_stats = (
        scored.select("row", explode(col("rare").cast("array<string>")).alias("token"))
        .join(model.counts, "token")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") / SMOOTHING + 1)).alias("rare_gain"),
        )
    )
    log_counts = col("log_counts") + coalesce("rare_gain", lit(0.0))

    def log_normalizer(n_unknown: int):
        return col("n_tokens") * math.log10(
            model.n_tokens + SMOOTHING * (model.n_distinct + n_unknown)
        )

    return scored.join(rare_token_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
        (log_counts - log_normalizer(1)).alias("base_score"),
        (log_counts - log_normalizer(SUFFIX_CLASSES) + col("log_lift")).alias("score"),
    )


def _collect_common_tokens(
    counts: DataFrame, limit: int, own_classes: int
) -> CommonTokens:
    """Collect up to ``limit`` of the most frequent short tokens, dropping all ties that straddle the limit.

    A corpus of N tokens has at most sqrt(2N) distinct counts, so the histogram is small enough to collect.
    """
    short_tokens = counts.filter(octet_length("token") <= _MAX_COMMON_TOKEN_LENGTH)
    histogram = (
        short_tokens.groupBy("count")
        .agg(count("*").alias("tokens"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    count_cutoff = (
        histogram["count"]
        .to_numpy()[np.cumsum(histogram["tokens"].to_numpy()) > limit]
        .max(initial=0)
    )
    table = short_tokens.filter(col("count") > int(count_cutoff)).toArrow()
    table = table.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = table["token"].combine_chunks().cast(pa.large_binary())
    return CommonTokens(
        tokens, table["count"].to_numpy(), min(own_classes, len(tokens))
    )


def _compute_class_totals(counts: DataFrame, common: CommonTokens) -> np.ndarray:
    """Return the total and distinct token counts for each class."""
    top_tokens = CommonTokens(
        common.tokens.take(np.arange(common.own)),
        common.counts[: common.own],
        common.own,
    )
    classify_udf = batch_udf(
        lambda: lambda tokens: pa.array(top_tokens.look_up(tokens)[0]), "long"
    )
    per_class = counts.groupBy(classify_udf(col("token"))).agg(
        F.sum("count"), count("*")
    )
    totals = np.zeros((2, common.own + SUFFIX_CLASSES), np.int64)
    for class_id, *sums in per_class.collect():
        totals[:, class_id] = sums
    return totals


def _train_and_average(
    texts: DataFrame, common_broadcast: Broadcast, network: LogBilinear, seed: int
) -> LogBilinear:
    replicas = texts.mapInArrow(
        partial(_train_partition, common_broadcast, network, seed),
        "row long, tokens long, state array<float>",
    )
    weighted_means = [
        F.sum(col("state")[i].cast("double") * col("tokens")) / F.sum("tokens")
        for i in range(network.state.shape[1])
    ]
    rows = sorted(replicas.groupBy("row").agg(array(*weighted_means)).collect())
    return (
        LogBilinear(network.noise, np.array([mean for _, mean in rows], np.float32))
        if rows
        else network
    )


def _train_partition(
    shared: Broadcast, start: LogBilinear, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    common = CommonTokens(**shared.value)
    network = LogBilinear(start.noise, start.state.copy())
    rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
    n_seen = 0
    for batch in batches:
        for begin, end in balanced_ranges(flat_view(batch["text"])[1], BATCH_BYTES):
            vocabulary, token_ids, offsets = _tokenise(batch["text"][begin:end])
            classes = common.look_up(vocabulary)[0][token_ids]
            network.train(_build_contexts(classes, offsets), classes, n_seen, rng)
            n_seen += len(classes)
    if n_seen:
        n_rows, n_cols = network.state.shape
        state = list_array(network.state.ravel(), np.arange(n_rows + 1) * n_cols)
        yield pa.record_batch(
            {
                "row": np.arange(n_rows),
                "tokens": np.full(n_rows, n_seen),
                "state": state,
            }
        )


def _score_batch(shared: Broadcast, texts: pa.Array) -> pa.Array:
    """Compute per-text score components, treating uncommon tokens as unseen and returning them in ``rare``."""
    common, network, log_normalisers = shared.value
    vocabulary, token_ids, offsets = _tokenise(texts)
    classes, counts = CommonTokens(**common).look_up(vocabulary)
    classes = classes[token_ids]
    is_common = (counts > 0)[token_ids]
    log_lifts = LogBilinear(**network).log_lifts(
        _build_contexts(classes, offsets), classes, log_normalisers
    )
    rare_indices = np.flatnonzero(~is_common)
    return struct_array(
        n_tokens=np.diff(offsets),
        n_known=segment_sums(is_common, offsets),
        log_counts=segment_sums(np.log10(counts + SMOOTHING)[token_ids], offsets),
        log_lift=segment_sums(log_lifts, offsets) / math.log(10),
        rare=list_array(
            vocabulary.take(token_ids[rare_indices]).cast(pa.binary()),
            np.searchsorted(rare_indices, offsets),
        ),
    )


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize a batch and return its vocabulary, token IDs and per-text offsets."""
    words, offsets = tokenize_lowercase(texts, SPACED_WORD_BYTES)
    distinct_words, word_ids = dictionary_encode(words)
    vocabulary = pa.concat_arrays(
        [distinct_words, pa.array([END_TOKEN], distinct_words.type)]
    )
    return (
        vocabulary,
        np.insert(word_ids.astype(np.intp), offsets[1:], len(distinct_words)),
        offsets + np.arange(len(offsets)),
    )


def _build_contexts(classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the classes preceding each token, oldest first, left-padding each text with end tokens."""
    padding_indices = np.repeat(offsets[:-1] - 1, np.diff(offsets))
    indices = np.arange(len(classes))
    return np.column_stack(
        [
            classes[np.maximum(indices - lag, padding_indices)]
            for lag in range(CONTEXT_SIZE, 0, -1)
        ]
    )
