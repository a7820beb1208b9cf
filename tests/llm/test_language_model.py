"""Test token counts, probability normalization, and the network's gain over a unigram model on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from brokerlake.llm import queries
from brokerlake.llm.language_model import fit_language_model, score_texts
from brokerlake.llm.log_bilinear import LogBilinear
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    rows_by_id,
    column_values,
    lower_ascii,
    random_text,
    spaced_words,
)


def tokens(text: str | None) -> list:
    return [*spaced_words(lower_ascii(text)), None]


def assert_unigram_scores(result: dict, train_texts, texts: dict) -> None:
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in texts.items():
        doc_tokens, row = tokens(text), result[doc_id]
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.1) / total) for token in doc_tokens)
        )
        assert -math.inf < row.score < 0


def test_report_has_exact_counts_and_beats_unigram_on_held_out_text(
    spark, sample, sample_texts
):
    result = rows_by_id(queries.language_model_scores(spark, sample))
    held_out = {i for i in sample_texts if zlib.crc32(str(i).encode()) % 10 == 0}
    train_texts = [text for i, text in sample_texts.items() if i not in held_out]
    assert {i for i, row in result.items() if row.held_out} == held_out
    assert {row.train_tokens for row in result.values()} == {
        sum(len(tokens(text)) for text in train_texts)
    }
    assert_unigram_scores(result, train_texts, sample_texts)
    gain = sum(result[i].score - result[i].base_score for i in held_out) / sum(
        result[i].n_tokens for i in held_out
    )
    assert gain > 0.1


@pytest.mark.parametrize("common_tokens", [0, 40])
def test_non_broadcast_tokens_are_counted_via_join(documents, common_tokens):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n, 200, vocabulary=20 * n + 5) for n in range(20)),
    ]
    texts = [*EDGE_CASE_TEXTS, "never seen", random_text(99, 500_000, vocabulary=500)]
    model = fit_language_model(
        documents(train_texts), portions=1, common_tokens=common_tokens
    )
    assert len(model.common.tokens) <= common_tokens
    assert_unigram_scores(
        rows_by_id(score_texts(documents(texts), model)),
        train_texts,
        dict(enumerate(texts)),
    )


def test_empty_training_set_leaves_all_tokens_unknown(documents):
    result = rows_by_id(
        score_texts(
            documents(["a b", None]), fit_language_model(documents([]), portions=1)
        )
    )
    assert_unigram_scores(result, [], {0: "a b", 1: None})


def test_word_order_is_learned(documents):
    rng = random.Random(7)

    def make_cyclic_sequence(length):
        start = rng.randrange(30)
        return [f"w{(start + step) % 30}" for step in range(length)]

    model = fit_language_model(
        documents([" ".join(make_cyclic_sequence(200)) for _ in range(400)])
    )
    words = make_cyclic_sequence(200)
    docs = documents([" ".join(words), " ".join(rng.sample(words, 200))])
    ordered_score, shuffled_score = column_values(score_texts(docs, model), "score")
    assert (
        shuffled_score
        < 200 * math.log10(1 / 30)
        < 200 * math.log10(1 / 2)
        < ordered_score
    )


def test_probabilities_sum_to_one_for_every_context():
    rng = np.random.default_rng(0)
    noise_probs = rng.dirichlet(np.full(12, 5))
    network = LogBilinear.untrained(noise_probs, 8)
    contexts = rng.integers(12, size=(20_000, 2))
    network.train(contexts, contexts.max(axis=1), 0, rng)
    trigrams = np.indices((12, 12, 12)).reshape(3, -1).T
    log_lifts = network.log_lifts(
        trigrams[:, :2], trigrams[:, 2], network.log_normalisers()
    ).reshape(-1, 12)
    assert np.exp(log_lifts) @ noise_probs == pytest.approx(1, abs=1e-4)
    assert log_lifts.std() > 1
