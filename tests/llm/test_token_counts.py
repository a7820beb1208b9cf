"""Token counts match those from encoding each full text with the tokenizer library."""

import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from brokerlake.llm import queries
from brokerlake.llm.corpus import tokenizer_path
from brokerlake.llm.token_counts import count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, rows_by_id, column_values, random_text


def reference_token_counts(name: str, texts) -> list[int]:
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return list(
            map(
                len,
                sentencepiece.SentencePieceProcessor(
                    model_file=tokenizer_path(name)
                ).encode(texts),
            )
        )
    return list(
        map(
            len,
            Tokenizer.from_file(tokenizer_path(name)).encode_batch(
                texts, add_special_tokens=False
            ),
        )
    )


def test_token_counts_query_matches_reference_tokenizer(spark, sample, sample_texts):
    counts = reference_token_counts(queries.BYTE_TOKENIZER, sample_texts.values())
    expected = {
        i: (i, len(text.encode()), n, n > 512)
        for (i, text), n in zip(sample_texts.items(), counts)
    }
    assert rows_by_id(queries.token_counts(spark, sample)) == expected


@pytest.mark.parametrize(
    "name", [queries.BYTE_TOKENIZER, queries.PIECE_MODEL, "word_bpe_49k.json"]
)
def test_splitting_text_preserves_token_counts(documents, name):
    rng = random.Random(1)
    parts = [*"  \n\n\t\r  　\u0085\x1c▁'é漢1.", "'s", "word", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=40)) for _ in range(1500)),
    ]
    counts_df = count_tokens(documents(texts), tokenizer_path(name))
    assert column_values(counts_df, "n_tokens") == reference_token_counts(name, texts)


def test_counts_all_tokens_when_text_exceeds_batch_size(documents):
    texts = ["short", random_text(1, 600_000), "x" * 100_000]
    counts_df = count_tokens(documents(texts), tokenizer_path(queries.BYTE_TOKENIZER))
    assert column_values(counts_df, "n_tokens") == reference_token_counts(
        queries.BYTE_TOKENIZER, texts
    )
