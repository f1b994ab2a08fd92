"""Test BPE encoding and decoding against a naive merge implementation and the tokenizers library."""

import hashlib
import json
import random
import tracemalloc
from itertools import pairwise
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from plumbline.llm.byte_pairs import MergeTable, decode_ids, encode_texts
from plumbline.llm.queries import byte_pair_round_trip, tokenizer_file
from tests.helpers import frame, plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_fuzz_texts,
    collect_ordered,
    make_prose,
    sample_rows,
    with_conflicting_columns,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


def merge_by_rescanning(symbols: list[str], merges: list[tuple[str, str]]) -> list[str]:
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(pairwise(symbols))
        if pair in merges
    ]:
        pos = min(candidates)[1]
        symbols = [*symbols[:pos], symbols[pos] + symbols[pos + 1], *symbols[pos + 2 :]]
    return symbols


@pytest.mark.parametrize("window", [1, 5, 1024])
@pytest.mark.parametrize("seed", range(20))
def test_priority_queue_merge_matches_naive_rescan(seed, window):
    rng, vocab, merges = random.Random(seed), ["a", "b"], []
    while len(merges) < 14:
        pair = tuple(rng.choices(vocab[:7], k=2))
        if pair not in merges:
            merges.append(pair)
            vocab = list(dict.fromkeys([*vocab, "".join(pair)]))
    rng.shuffle(merges)
    table = MergeTable(
        {token: token_id for token_id, token in enumerate(vocab)}, merges, window
    )
    for length in range(40):
        word = rng.choices("ab", k=length)
        merged = table.apply([vocab.index(letter) for letter in word])
        assert [vocab[token_id] for token_id in merged] == merge_by_rescanning(
            word, merges
        )


def test_last_symbol_can_change_merges_in_all_earlier_windows():
    letters = list("abcdefghijklmnopqrstuvwxy")
    merges = list(pairwise(letters))[::-1]
    vocab = [*letters, *map("".join, merges)]
    table = MergeTable(
        {token: token_id for token_id, token in enumerate(vocab)}, merges, window=4
    )
    assert [
        vocab[token_id] for token_id in table.apply(range(len(letters)))
    ] == merge_by_rescanning(letters, merges)


def test_peak_memory_per_token_is_bounded_for_long_spans():
    table = MergeTable({"a": 0, "aa": 1}, [("a", "a")])
    ids = [0] * 50_001
    tracemalloc.start()
    merged = table.apply(ids)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert merged == [1] * 25_000 + [0]
    assert peak_bytes < 24 * len(ids)


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    # Cover random Unicode strings, one very long text, and single words thousands of bytes long.
    rng = random.Random(1)
    unicode_texts = [
        "".join(map(chr, rng.choices([*range(0x3100), *[32] * 2_000], k=30)))
        for _ in range(500)
    ]
    long_texts = [make_prose(40_000), "a" * 50_001, make_prose(9_000).replace(" ", "")]
    texts = [
        *EDGE_CASE_TEXTS,
        *make_fuzz_texts(2_000),
        *unicode_texts,
        "ΟΔΟΣ ΟΔΟΣ.",
        "<|ENDOFTEXT|> x<|endoftext|>y",
        *long_texts,
    ]
    reference = Tokenizer.from_file(tokenizer_file(name))
    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "ids", "decoded", "_source"
    )
    actual = collect_ordered(
        encode_texts(docs_df, tokenizer_file(name), decode=True), "ids", "decoded"
    )
    assert actual == [
        (ids, reference.decode(ids, skip_special_tokens=False)) for ids in expected_ids
    ]


def test_byte_level_round_trip_is_lossless_and_avoids_shuffle(spark):
    texts = [*EDGE_CASE_TEXTS, *make_fuzz_texts(300)]
    path = tokenizer_file(BYTES)
    decoded_df = decode_ids(encode_texts(documents(spark, texts), path), path)
    assert collect_ordered(decoded_df, "text") == [text or "" for text in texts]
    assert "Exchange" not in plan(decoded_df)


@pytest.mark.parametrize("name", [WORDS, BYTES])
@pytest.mark.parametrize("skip_special", [False, True])
def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, name, skip_special):
    rng = random.Random(2)
    reference = Tokenizer.from_file(tokenizer_file(name))
    id_lists = [
        rng.choices([*range(300), *[49_407, 50_256, 70_000] * 20], k=length % 9)
        for length in range(300)
    ]
    encoded_df = frame(
        spark,
        "doc_id long, ids array<int>",
        list(enumerate([*id_lists, None, [None, -1, 72, None]])),
    )
    expected = [
        reference.decode(ids, skip_special_tokens=skip_special)
        for ids in [*id_lists, [], [72]]
    ]
    assert (
        collect_ordered(
            decode_ids(encoded_df, tokenizer_file(name), skip_special=skip_special),
            "text",
        )
        == expected
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = frame(
        spark, "doc_id long, text string", [(1, "a"), (1, "a"), (None, None)]
    )
    assert collect_ordered(
        encode_texts(docs_df, tokenizer_file(WORDS)), "doc_id", "ids"
    ) == [(None, []), (1, [320]), (1, [320])]
    assert (
        encode_texts(docs_df.limit(0), tokenizer_file(WORDS), decode=True).count() == 0
    )


@pytest.mark.parametrize(
    "option", [{"dropout": 0.1}, {"ignore_merges": True}, {"type": "WordPiece"}]
)
def test_rejects_unsupported_tokenizer_config(spark, tmp_path, option):
    config = json.loads(Path(tokenizer_file(BYTES)).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"model": config["model"] | option})
    )
    with pytest.raises(ValueError, match="supported kind"):
        encode_texts(documents(spark, []), str(tmp_path / "other.json"))


def test_query_digests_match_reference_tokenizer(spark, samples):
    def compute_expected_row(text):
        ids = reference.encode(text, add_special_tokens=False).ids
        hash_inputs = (
            " ".join(map(str, ids)),
            reference.decode(ids, skip_special_tokens=False),
        )
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    reference = Tokenizer.from_file(tokenizer_file(WORDS))
    actual = collect_ordered(
        byte_pair_round_trip(spark, str(samples / "sf0.01")),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == [compute_expected_row(row["text"]) for row in sample_rows(samples)]
