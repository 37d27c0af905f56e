"""Tests that subword token IDs match SentencePiece and decode back to the original text."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from coursemart.llm.frames import materialize_and_cleanup
from coursemart.llm.pieces import STRETCH, PieceTable
from coursemart.llm.subwords import (
    SubwordModel,
    decode_subwords,
    encode_subwords,
    load_model,
)
from tests.llm.support import (
    documents,
    collect_and_check_passthrough,
    random_text,
    with_edge_case_rows,
)

EDGE_CASE_TEXTS = [
    *(" " * length + suffix for length in range(40) for suffix in ("", "the", "\n")),
    *(
        "<s> </s> <unk> <0x41>",
        "aaaaaaaaaaaaaaaaaaaaa",
        "-" * 300,
        "if (x) {\r\n\treturn;\r\n}",
    ),
    "Съешь ещё этих булок. 天気がいいから散歩しましょう。𝔘𝔫𝔦 🏳️‍🌈",
]


def make_unsplittable_texts(seed: int, length: int) -> list[str]:
    """Generate periodic, random and character-run texts in which a piece could span any position."""
    rng = random.Random(seed)
    periodic = [
        (unit * length)[:length] for unit in ("x", " ", "=", "ha", "the", "ation")
    ]
    runs = "".join(rng.choice("aeinst") * rng.randint(1, 200) for _ in range(20))
    return [*periodic, "".join(rng.choices("aeinst", k=length)), runs[:length]]


def encode(model: SubwordModel, texts: list[str]) -> list[list[int]]:
    return model.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.fixture(scope="module")
def package(model):
    return SentencePieceProcessor(model_proto=model.serialized)


@pytest.fixture(scope="module")
def corpus(small):
    lengths = [STRETCH - 1, STRETCH, STRETCH + 1, 2 * STRETCH, 2_001]
    long_words = [
        text for length in lengths for text in make_unsplittable_texts(length, length)
    ]
    return (
        pq.read_table(f"{small}/documents.parquet")["text"].to_pylist()
        + EDGE_CASE_TEXTS
        + long_words
    )


def test_bpe_ids_match_sentencepiece(model, package, corpus):
    ids = encode(model, corpus)
    assert ids == package.encode(corpus)
    assert model.decode(pa.array(ids, pa.list_(pa.int32()))) == corpus


def test_adjacent_piece_merges_match_sentencepiece(model, package):
    rng = random.Random(1)
    texts = [package.decode(rng.choices(range(259, 32_000), k=3)) for _ in range(5_000)]
    assert encode(model, texts) == package.encode(texts)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text() | st.text(" ▁aet.\n=é"), min_size=1, max_size=5))
def test_encode_and_decode_match_sentencepiece_on_arbitrary_text(model, package, texts):
    ids = encode(model, texts)
    assert ids == package.encode(texts)
    assert model.decode(pa.array(ids, pa.list_(pa.int32()))) == [
        package.decode(x) for x in ids
    ]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_ids_match_sentencepiece(model, corpus, byte_fallback):
    # Reuse the vocabulary with random integer scores so that sums are exact and ties are common.
    unigram_proto = ModelProto.FromString(model.serialized)
    rng = random.Random(2)
    unigram_proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    unigram_proto.trainer_spec.byte_fallback = byte_fallback
    if not byte_fallback:
        del unigram_proto.pieces[3:259]
    for piece in unigram_proto.pieces:
        piece.score = -rng.randint(3, 9)
    serialized = unigram_proto.SerializeToString()
    expected = SentencePieceProcessor(model_proto=serialized).encode(corpus)
    assert encode(SubwordModel(serialized), corpus) == expected


def test_long_words_take_far_fewer_forward_steps_than_characters(
    model, package, monkeypatch
):
    step_counts = []
    original_forward = PieceTable._forward

    def spy_forward(table, characters, state=None):
        step_counts.append(len(characters))
        return original_forward(table, characters, state)

    monkeypatch.setattr(PieceTable, "_forward", spy_forward)
    texts = make_unsplittable_texts(3, 200_000)
    assert encode(model, texts) == package.encode(texts)
    assert sum(step_counts) < sum(map(len, texts)) / 100


@pytest.mark.parametrize("kind", [TrainerSpec.BPE, TrainerSpec.UNIGRAM])
def test_user_defined_pieces_are_not_split(model, kind):
    # Extend the existing vocabulary with synthetic user-defined symbols.
    symbols = ["<turn>", "<turn>>", "[a.*]", "☃☃"]
    extended_proto = ModelProto.FromString(model.serialized)
    rng = random.Random(4)
    extended_proto.trainer_spec.model_type = kind
    for piece in extended_proto.pieces if kind == TrainerSpec.UNIGRAM else []:
        piece.score = -rng.randint(3, 9)
    for symbol in symbols:
        extended_proto.pieces.add(
            piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED
        )
    fragments = [*symbols, "<turn", " ", "the", "x" * 300, "😀"]
    texts = ["".join(rng.choices(fragments, k=length % 8)) for length in range(200)]
    extended_model = SubwordModel(extended_proto.SerializeToString())
    ids = encode(extended_model, texts)
    first_symbol_id = len(extended_proto.pieces) - len(symbols)
    expected = SentencePieceProcessor(model_proto=extended_model.serialized).encode(
        texts
    )
    assert ids == expected and max(map(max, filter(None, ids))) > first_symbol_id
    assert extended_model.decode(pa.array(ids, pa.list_(pa.int32()))) == texts


def test_decode_handles_special_and_invalid_ids(model, package):
    hello_ids = package.encode("Hello")
    sequences = pa.array(
        [[1, *hello_ids, 2], [], [None], [-5], [10**6], [3 + 0xFF]],
        pa.list_(pa.int32()),
    )
    assert model.decode(sequences) == ["Hello", "", " ⁇ ", " ⁇ ", " ⁇ ", "\ufffd"]


def test_rejects_unsupported_model_type(model):
    word_proto = ModelProto.FromString(model.serialized)
    word_proto.trainer_spec.model_type = TrainerSpec.WORD
    with pytest.raises(ValueError, match="unigram and BPE"):
        SubwordModel(word_proto.SerializeToString())


def test_edge_case_rows_round_trip(spark, at_scale, model, package):
    rows = with_edge_case_rows(
        [(1, random_text(1, 30)), (2, random_text(2, 150_000)), (3, "x" * 3_000)]
    )
    docs_df = documents(spark, rows).withColumn("Token_Ids", F.lit("replaced"))
    encoded_df = materialize_and_cleanup(encode_subwords(docs_df, model, verify=True))
    actual = collect_and_check_passthrough(decode_subwords(encoded_df, model))
    assert len(actual) == len(rows)
    for row in actual:
        assert row["decoded"] == row["text"] and row["round_trip"]
        assert row["n_tokens"] == len(row["token_ids"] or [])
        assert row["token_ids"] == (
            None if row["text"] is None else package.encode(row["text"])
        )


def test_literal_whitespace_marker_fails_round_trip_check(spark, model):
    docs_df = documents(spark, [(1, "a▁b")])
    assert not encode_subwords(docs_df, model, verify=True).first().round_trip


def test_empty_input_returns_no_rows(spark, model):
    assert not decode_subwords(
        encode_subwords(documents(spark, []), model), model
    ).collect()
