"""Read a SentencePiece BPE model into lookup arrays."""

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from brokerlake.llm.batches import lengths_to_offsets

SPACE_MARK = "▁"
NO_PIECE = -1

_PieceType = ModelProto.SentencePiece


@dataclass(frozen=True)
class PieceTables:
    """Lookup tables for encoding and decoding. Arrays indexed with ``NO_PIECE`` end with a sentinel entry."""

    character_ids: np.ndarray
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ids: np.ndarray
    ranks: np.ndarray
    neighbour_keys: np.ndarray
    surfaces: np.ndarray
    surface_offsets: np.ndarray
    opens_word: np.ndarray
    begin_id: int
    end_id: int
    unknown_id: int
    adds_space: bool

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or ``NO_PIECE`` if the pair cannot be merged."""
        keys = np.int64(left) << 32 | right
        indices = self.pair_keys.searchsorted(keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ids[indices], NO_PIECE
        )

    def can_touch(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of characters is adjacent in any vocabulary piece."""
        return np.isin(np.int64(left) << 32 | right, self.neighbour_keys)


def read_model(path: str) -> ModelProto:
    """Parse a SentencePiece ``.model`` file."""
    return ModelProto.FromString(Path(path).read_bytes())


def encodes_word_by_word(model: ModelProto) -> bool:
    """Return whether this is a lossless BPE model in which no piece crosses a word boundary."""
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    return (
        trainer.model_type == TrainerSpec.BPE
        and trainer.byte_fallback
        and not trainer.treat_whitespace_as_suffix
        and normalizer.escape_whitespaces
        and not normalizer.precompiled_charsmap
        and not normalizer.remove_extra_whitespaces
        and not any(
            piece.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
            or SPACE_MARK in piece.piece.lstrip(SPACE_MARK)
            for piece in model.pieces
        )
    )


def read_tables(path: str) -> PieceTables:
    """Build a model's lookup tables. Raise ``ValueError`` if it normalises text or lacks byte fallback."""
    model = read_model(path)
    pieces = list(model.pieces)
    vocab = {
        piece.piece.replace(SPACE_MARK, " "): piece_id
        for piece_id, piece in enumerate(pieces)
        if piece.type == _PieceType.NORMAL
    }
    if (
        not encodes_word_by_word(model)
        or not set("".join(vocab)) | {" "} <= vocab.keys()
    ):
        raise ValueError(
            f"{path} is not a BPE model with byte fallback and without normalisation."
        )

    code_point_to_id = {
        ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
    }
    character_ids = np.full(max(code_point_to_id) + 2, NO_PIECE, np.int32)
    character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
    merges = sorted(
        (vocab[text[:split]] << 32 | vocab[text[split:]], piece_id)
        for text, piece_id in vocab.items()
        for split in range(1, len(text))
        if text[:split] in vocab and text[split:] in vocab
    )
    pair_keys, pair_ids = zip(*merges, (np.iinfo(np.int64).max, NO_PIECE))
    surfaces = [
        _piece_to_bytes(piece, model.trainer_spec.unk_surface) for piece in pieces
    ]
    byte_pieces = sorted(
        (surfaces[i], i)
        for i, piece in enumerate(pieces)
        if piece.type == _PieceType.BYTE
    )
    return PieceTables(
        character_ids=character_ids,
        byte_ids=np.array([piece_id for _, piece_id in byte_pieces], np.int32),
        pair_keys=np.array(pair_keys, np.int64),
        pair_ids=np.array(pair_ids, np.int32),
        ranks=np.unique(
            [-piece.score for piece in pieces] + [np.inf], return_inverse=True
        )[1],
        neighbour_keys=np.unique(
            [
                vocab[left] << 32 | vocab[right]
                for text in vocab
                for left, right in pairwise(text)
            ]
        ),
        surfaces=np.frombuffer(b"".join(surfaces), np.uint8),
        surface_offsets=lengths_to_offsets(
            np.array([len(surface) for surface in surfaces])
        ),
        opens_word=np.array([piece.piece.startswith(SPACE_MARK) for piece in pieces]),
        begin_id=model.trainer_spec.bos_id,
        end_id=model.trainer_spec.eos_id,
        unknown_id=model.trainer_spec.unk_id,
        adds_space=model.normalizer_spec.add_dummy_prefix,
    )


def _piece_to_bytes(piece: ModelProto.SentencePiece, unk_surface: str) -> bytes:
    """Return the bytes that a piece decodes to."""
    if piece.type == _PieceType.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    if piece.type == _PieceType.CONTROL:
        return b""
    return (
        unk_surface
        if piece.type == _PieceType.UNKNOWN
        else piece.piece.replace(SPACE_MARK, " ")
    ).encode()
