"""Test the batched Viterbi tokenizer against the sentencepiece library."""

import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from plumbline.llm.queries import sentence_piece_ids, tokenizer_file
from plumbline.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from tests.helpers import multiset, frame, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_fuzz_texts,
    collect_ordered,
    make_prose,
    sample_rows,
    with_conflicting_columns,
)

BPE_MODEL_FILE = "piece_bpe_32k.model"


def write_unigram_model(
    path, scores: dict[str, float], piece_types: dict[str, int]
) -> str:
    """Write a synthetic unigram model with the given pieces and whitespace-only normalization."""
    model_proto = b""
    for text, score in scores.items():
        text_bytes = text.encode()
        piece = (
            b"\n"
            + bytes([len(text_bytes)])
            + text_bytes
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_types.get(text, 1))
        )
        model_proto += b"\n" + bytes([len(piece)]) + piece
    path.write_bytes(model_proto + b"\x1a\x0a\n\x08identity")
    return str(path)


@pytest.fixture(scope="module", params=["byte pairs", "unigram"])
def model_path(request, tmp_path_factory) -> str:
    if request.param == "byte pairs":
        return tokenizer_file(BPE_MODEL_FILE)
    rng = random.Random(3)
    pieces = [
        *"▁theronaigds,",
        *"th er on an re he ing ed st ou ▁the ▁th ther here one aa aaa ▁a ed,".split(),
    ]
    scores = {"<unk>": 0.0, "<s>": 0.0} | {
        piece: -rng.uniform(2, 9) for piece in pieces
    }
    return write_unigram_model(
        tmp_path_factory.mktemp("unigram") / "made_up.model",
        scores,
        {"<unk>": 2, "<s>": 3},
    )


def test_encode_and_decode_match_sentencepiece(model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    model = PieceModel(model_path)
    long_words = [
        make_prose(400).replace(" ", ""),
        "-" * 1_500,
        " " * 1_100 + "x",
        "中文。" * 400,
    ]
    for texts in (
        make_fuzz_texts(1_000),
        [make_prose(30, seed) for seed in range(50)],
        long_words,
        [""],
        [],
    ):
        encoded = model.encode(pa.array(texts, pa.string()))
        for actual, expected in zip(
            encoded.to_pylist(), map(reference.encode, texts), strict=True
        ):
            # Unigram paths that permute the same pieces tie, and rounding decides which one sentencepiece returns.
            assert actual == expected or (
                BPE_MODEL_FILE not in model_path and sorted(actual) == sorted(expected)
            )
        assert model.decode(encoded).to_pylist() == [
            reference.decode(ids) if ids else "" for ids in encoded.to_pylist()
        ]


def test_unigram_tie_break_prefers_longer_last_piece(tmp_path):
    scores = {"<unk>": 0.0, "▁": -1.0, "a": -2.0, "aa": -4.0}
    path = write_unigram_model(tmp_path / "tied.model", scores, {"<unk>": 2})
    [ids] = PieceModel(path).encode(pa.array(["aaaaa"])).to_pylist()
    assert [list(scores)[piece_id] for piece_id in ids] == ["▁", "a", "aa", "aa"]
    assert ids == SentencePieceProcessor(model_file=path).encode("aaaaa")


def test_decoding_random_ids_matches_sentencepiece(model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    rng = random.Random(5)
    id_pool = [
        *range(min(reference.get_piece_size(), 400)),
        *[0, 1, reference.piece_to_id("▁")] * 20,
    ]
    id_sequences = [rng.choices(id_pool, k=rng.randint(1, 6)) for _ in range(3_000)]
    decoded = PieceModel(model_path).decode(
        pa.array(id_sequences, pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == reference.decode(id_sequences)


def test_query_matches_sentencepiece_and_round_trips(spark, samples):
    reference = SentencePieceProcessor(model_file=tokenizer_file(BPE_MODEL_FILE))
    expected = reference.encode([row["text"] for row in sample_rows(samples)])
    result = sentence_piece_ids(spark, str(samples / "sf0.01"))
    assert collect_ordered(result, "ids", "n_tokens", "round_trip") == [
        (ids, len(ids), True) for ids in expected
    ]


def test_edge_case_rows_round_trip(spark):
    path = tokenizer_file(BPE_MODEL_FILE)
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, "same row"),
        (None, make_prose(200_000)),
    ]
    docs = with_conflicting_columns(
        frame(spark, "doc_id long, text string", input_rows), "ids"
    )
    decoded = decode_pieces(
        with_conflicting_columns(encode_pieces(docs, path), "text"), path
    )
    assert collect_rows(decoded) == multiset(
        *((doc_id, text or "") for doc_id, text in input_rows)
    )
    assert decode_pieces(encode_pieces(documents(spark, []), path), path).count() == 0
    assert collect_ordered(
        encode_pieces(documents(spark, ["a▁b", None]), path, verify=True), "round_trip"
    ) == [False, True]


def test_null_and_out_of_range_ids_decode_as_unknown(spark):
    encoded = frame(
        spark,
        "doc_id long, ids array<long>",
        [(1, None), (2, [None]), (3, [-1, 2**40]), (4, [1, 2])],
    )
    assert collect_ordered(
        decode_pieces(encoded, tokenizer_file(BPE_MODEL_FILE)), "text"
    ) == ["", " ⁇ ", " ⁇  ⁇ ", ""]


def test_rejects_models_with_user_defined_pieces(tmp_path):
    path = write_unigram_model(
        tmp_path / "custom.model",
        {"<unk>": 0, "a": -1, "<sep>": 0},
        {"<unk>": 2, "<sep>": 4},
    )
    with pytest.raises(ValueError, match="plain pieces"):
        PieceModel(path)
