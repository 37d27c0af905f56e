"""Encode and decode text with a SentencePiece model.

The `sentencepiece` package reads the model file and applies its normalisation rules. Segmentation
uses the batched Viterbi search in `pieces`, run once per distinct word in a batch.
"""

from __future__ import annotations

import os
import re
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from coursemart.llm.arrays import lengths_to_offsets, from_binary, to_binary
from coursemart.llm.frames import expand_struct
from coursemart.llm.pieces import NO_CHARACTER, NONE, PieceTable, to_code_points
from coursemart.llm.tasks import (
    Columns,
    as_bytes,
    as_strings,
    make_struct_udf,
    utf8_bytes,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Cap the size because the model is broadcast. Published vocabularies have up to about 260,000 ids.
MAX_VOCABULARY = 1_000_000

_PieceType = ModelProto.SentencePiece
_UTF8_MAX_CODE_POINTS = [0x7F, 0x7FF, 0xFFFF]
# Segmentation represents a user-defined piece as one synthetic code point: this base plus its id.
_FIRST_SYMBOL = NO_CHARACTER + 1


class SubwordModel:
    """A unigram or BPE tokenizer built from a serialized SentencePiece model.

    User-defined pieces are never split. Overlaps are resolved by leftmost-longest matching.
    """

    def __init__(self, serialized: bytes):
        model = ModelProto.FromString(serialized)
        spec = model.trainer_spec
        piece_types = [piece.type for piece in model.pieces]
        if spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise ValueError("Only unigram and BPE models are supported.")
        if len(piece_types) > MAX_VOCABULARY:
            raise ValueError(f"A model may have {MAX_VOCABULARY} pieces at most.")
        self.serialized = serialized
        self.byte_fallback = spec.byte_fallback
        self.byte_ids = np.zeros(256, np.int32)
        self.symbols = {}
        normal_pieces, surfaces = {}, []
        for piece_id, entry in enumerate(model.pieces):
            surface = entry.piece.replace(SPACE_MARK, " ").encode()
            if entry.type == _PieceType.NORMAL:
                normal_pieces[entry.piece] = piece_id, entry.score
            elif entry.type == _PieceType.USER_DEFINED:
                self.symbols[entry.piece] = np.array(
                    [_FIRST_SYMBOL + piece_id], np.uint32
                )
            elif entry.type == _PieceType.BYTE:
                surface = bytes.fromhex(entry.piece[3:5])
                self.byte_ids[surface[0]] = piece_id
            elif entry.type == _PieceType.UNKNOWN:
                surface = spec.unk_surface.encode()
            elif entry.type == _PieceType.CONTROL:
                surface = b""
            surfaces.append(surface)
        self.surfaces = pa.array(surfaces, pa.large_binary())
        longest_first = sorted(self.symbols, key=len, reverse=True)
        self.any_symbol = re.compile(f"({'|'.join(map(re.escape, longest_first))})")
        has_space_prefix = [
            entry.piece.startswith(SPACE_MARK) for entry in model.pieces
        ]
        self.has_added_space = (
            np.array(has_space_prefix) & model.normalizer_spec.add_dummy_prefix
        )
        is_bpe = spec.model_type == TrainerSpec.BPE
        self.table = PieceTable(
            normal_pieces,
            len(piece_types),
            piece_types.index(_PieceType.UNKNOWN),
            is_bpe,
        )

    def _characters(self, text: str) -> np.ndarray:
        if not self.symbols:
            return to_code_points(text)
        parts = enumerate(self.any_symbol.split(text))
        code_points = [
            self.symbols[part] if i % 2 else to_code_points(part) for i, part in parts
        ]
        return np.concatenate(code_points)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, using UTF-8 byte fallback for unknown characters if the model enables it."""
        code_points, offsets = from_binary(words, np.uint32)
        end_piece_ids = self.table.segment(code_points, offsets)
        is_symbol = code_points >= _FIRST_SYMBOL
        end_piece_ids[is_symbol] = code_points[is_symbol] - _FIRST_SYMBOL
        counts = (end_piece_ids != NONE).astype(np.int64)
        is_unknown = end_piece_ids == self.table.unknown
        if self.byte_fallback:
            counts[is_unknown] += np.searchsorted(
                _UTF8_MAX_CODE_POINTS, code_points[is_unknown]
            )
        ids = np.repeat(end_piece_ids, counts)
        if self.byte_fallback:
            fallback_bytes = (
                code_points[is_unknown].tobytes().decode("utf-32-le").encode()
            )
            ids[ids == self.table.unknown] = self.byte_ids[
                np.frombuffer(fallback_bytes, np.uint8)
            ]
        return pa.ListArray.from_arrays(lengths_to_offsets(counts)[offsets], ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text in a binary column as a list of token ids."""
        normalised = map(_load_processor(self.serialized).normalize, as_strings(texts))
        code_points_per_text = list(map(self._characters, normalised))
        code_points = np.frombuffer(b"".join(code_points_per_text), np.uint32)
        text_offsets = lengths_to_offsets([len(text) for text in code_points_per_text])
        word_offsets = self.table.word_bounds(code_points, text_offsets)
        words = to_binary(code_points, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        if not self.byte_fallback:
            is_unknown = ids == self.table.unknown
            repeated_unknowns = np.setdiff1d(
                np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
            )
            ids = np.delete(ids, repeated_unknowns)
            offsets = offsets - np.searchsorted(repeated_unknowns, offsets)
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, sequences: pa.Array) -> list[str]:
        """Decode each list of token ids to text."""
        ids = pc.fill_null(sequences.flatten(), NONE).to_numpy()
        ids = np.where((ids < 0) | (ids >= len(self.surfaces)), self.table.unknown, ids)
        text_bytes, token_offsets = from_binary(self.surfaces.take(ids), np.uint8)
        text_offsets = token_offsets[
            lengths_to_offsets(pc.fill_null(sequences.value_lengths(), 0).to_numpy())
        ]
        starts = text_offsets[:-1].copy()
        is_nonempty = np.diff(text_offsets) > 0
        first_nonempty_tokens = (
            np.searchsorted(token_offsets, starts[is_nonempty], side="right") - 1
        )
        starts[is_nonempty] += self.has_added_space[ids[first_nonempty_tokens]]
        return [
            str(text_bytes[start:end], errors="replace")
            for start, end in zip(starts, text_offsets[1:])
        ]


@cache
def _load_processor(serialized: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=serialized)


_parse_model_cached = cache(SubwordModel)


def load_model(path: str | None = None) -> SubwordModel:
    """Load a model from a driver-local file, defaulting to `DEFAULT_MODEL` in `$TOKENIZER_DIR`."""
    return _parse_model_cached(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )


def encode_subwords(
    docs: DataFrame, model: SubwordModel, verify: bool = False
) -> DataFrame:
    """Tokenize `text`, adding `token_ids` and `n_tokens`, without BOS or EOS tokens.

    With `verify`, the same task decodes the ids and `round_trip` reports whether the text matches.

    Null text gives null ids and empty text gives an empty list; long texts are not truncated.
    Control piece names such as `<s>` are treated as plain text. Ties between paths are broken by
    the longest final piece. Rows are encoded independently with no shuffle, so document ids and
    duplicate rows have no effect. Other columns pass through unless they collide with an output
    column. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode(texts: pa.Array) -> Columns:
        ids = broadcast_model.value.encode(texts)
        if not verify:
            return ids, ids.value_lengths()
        pairs = zip(broadcast_model.value.decode(ids), as_bytes(texts))
        return (
            ids,
            ids.value_lengths(),
            [decoded.encode() == text for decoded, text in pairs],
        )

    schema = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    encoded = expand_struct(
        docs, make_struct_udf(docs.sparkSession, encode, schema)(utf8_bytes("text"))
    )
    return encoded.withColumn(
        "token_ids", F.when(F.col("text").isNotNull(), F.col("token_ids"))
    )


def decode_subwords(df: DataFrame, model: SubwordModel) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column.

    The result is the original text after model normalisation; the whitespace marker U+2581 always
    decodes to a space. Null input gives null. Control ids produce no text, null and out-of-range
    ids are treated as unknown, and byte ids that form invalid UTF-8 decode to U+FFFD. Otherwise
    behaves like `encode_subwords`.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def decode(sequences: pa.Array) -> Columns:
        return [broadcast_model.value.decode(sequences)]

    decoded = make_struct_udf(df.sparkSession, decode, "decoded string")(
        F.col("token_ids")
    )
    return expand_struct(df, F.when(F.col("token_ids").isNotNull(), decoded))
