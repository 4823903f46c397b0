"""Test BPE encoding and decoding against the tokenizers library."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Regex, Tokenizer, normalizers

from tabscout.llm import bpe
from tabscout.llm.bpe import (
    TOKEN_IDS,
    ByteBPE,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, collect_and_check

TEXT_FRAGMENTS = [
    *"'''sdtml   \n\t\x1c\x85 aA1²!é日😀",
    "ll",
    "re",
    "ve",
    "the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def own():
    return ByteBPE.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def test_token_ids_match_library(own, library):
    rng = random.Random(0)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=i % 14)) for i in range(5000)]
    texts += [
        "a" * 100_001,
        " " * 999,
        "=" * 4097,
        "".join(rng.choices("abcdefghij", k=5000)),
    ]
    encoded = own.encode(pa.array(["skipped", *texts])[1:])
    assert encoded.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert own.decode(encoded).to_pylist() == texts


@pytest.mark.parametrize(
    ("kind", "others"),
    [(bpe._LETTER, r"\P{L}+"), (bpe._NUMBER, r"\P{N}+"), (bpe._SPACE, r"\S+")],
)
def test_character_classes_match_library(kind, others):
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    classes = bpe._character_classes().tolist()
    expected = normalizers.Replace(Regex(others), "").normalize_str(
        "".join(map(chr, code_points))
    )
    assert {
        code_point for code_point in code_points if classes[code_point] == kind
    } == set(map(ord, expected))


def test_decoding_arbitrary_ids_matches_library(own, library):
    rng = random.Random(0)
    ids = [*range(256), *rng.sample(range(50_256), 200), *range(50_256, 50_270)]
    sequences = [rng.choices(ids, k=i % 9) for i in range(3000)]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert own.decode(
        pa.array([*sequences, None, [None, -1]], TOKEN_IDS)
    ).to_pylist() == [*expected, "", ""]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteBPE.load("word_bpe_49k.json")


def test_edge_case_rows_round_trip(spark, own, library):
    docs = documents(spark, EDGE_CASE_ROWS, "token_ids", "decoded_text")
    two_pass_df = decode_tokens(encode_texts(docs, own), own)
    single_pass_df = encode_and_decode(docs, own)
    for row in collect_and_check(two_pass_df, EDGE_CASE_ROWS) + collect_and_check(
        single_pass_df, EDGE_CASE_ROWS
    ):
        text = row["text"] or ""
        assert (row["token_ids"], row["decoded_text"]) == (
            library.encode(text).ids,
            text,
        )
