"""Test that encoding and decoding match the SentencePiece library exactly."""

import base64
import random
import struct

import pytest
import sentencepiece

from brokerlake.llm import queries
from brokerlake.llm.corpus import tokenizer_path
from brokerlake.llm.piece_model import read_model, read_tables
from brokerlake.llm.pieces import decode_ids, encode_and_decode, encode_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    rows_by_id,
    column_values,
    random_text,
    sha256,
)


@pytest.fixture(scope="module")
def model() -> str:
    return tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=model, add_bos=True, add_eos=True
    )


def test_report_matches_sentencepiece(spark, sample, sample_texts, library):
    expected = {
        i: (
            i,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(library.decode(ids)),
        )
        for i, ids in zip(sample_texts, library.encode(list(sample_texts.values())))
    }
    assert rows_by_id(queries.sentencepiece_encoding(spark, sample)) == expected


def test_edge_case_and_random_texts_match_sentencepiece(documents, model, library):
    rng = random.Random(2)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, len(library))
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" " * n + "a" + " " * n for n in range(70)),
        *("".join(rng.choices(pieces, k=20)) for _ in range(2000)),
        *("".join(rng.choices("ab= \n\r🙂", k=60)) for _ in range(500)),
    ]
    result = rows_by_id(decode_ids(encode_texts(documents(texts), model), model))
    single_pass = rows_by_id(encode_and_decode(documents(texts), model))
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "")
        assert (result[doc_id].ids, result[doc_id].decoded) == (
            ids,
            library.decode(ids),
        )
        assert single_pass[doc_id][2:] == (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids),
        )


def test_long_texts_and_long_words_round_trip(documents, model, library):
    texts = [
        random_text(3, 500_000),
        random_text(4, 20_000).replace(" ", ""),
        " " * 30_001,
        "ab" * 20_000,
    ]
    texts += [
        base64.b64encode(random.Random(5).randbytes(50_000)).decode(),
        "漢字とかな、空白なし。" * 5000,
    ]
    result = rows_by_id(
        decode_ids(encode_texts(documents(texts), model, add_begin_end=False), model)
    )
    for doc_id, text in enumerate(texts):
        assert result[doc_id].ids == library.encode(text)[1:-1]
        assert result[doc_id].decoded == text


def test_decoding_random_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(3)
    id_lists = [
        [rng.randrange(rng.choice([400, len(library)])) for _ in range(n % 9)]
        for n in range(2000)
    ]
    encoded = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<int>"
    )
    assert column_values(decode_ids(encoded, model), "decoded") == [
        library.decode(ids) for ids in id_lists
    ]


def test_decodes_null_and_out_of_range_ids(spark, model, library):
    encoded = spark.createDataFrame(
        [(0, None), (1, [-5, 10**6, None])], "doc_id long, ids array<int>"
    )
    assert column_values(decode_ids(encoded, model), "decoded") == [
        "",
        library.decode([0, 0, 0]),
    ]


def test_rejects_model_with_normalization(model, tmp_path):
    modified_model = read_model(model)
    modified_model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "changed.model").write_bytes(modified_model.SerializeToString())
    with pytest.raises(ValueError, match="without normalisation"):
        read_tables(str(tmp_path / "changed.model"))
