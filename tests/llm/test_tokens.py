"""Token ids and counts agree with the libraries that define them."""

import base64
import gc
import os
import random
import sys

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from sparselearn.llm import byte_bpe as bpe
from sparselearn.llm import queries
from sparselearn.llm.pieces import Memory, PieceEncoder
from sparselearn.llm.token_counts import TokenCounter, count_tokens
from tests.llm.rows import documents

PARTS = ["a", "b.", " ", "  ", "\n", " \n ", "é", "日本", "\x1c", "\u3000", "\xa0", "'s", "don't", "12", "!!",
         "the", "😀", "\t", "▁", " the", "e\u0301", "\x85", "<|endoftext|>", "</s>", "\u200b", "\0"]


def texts():
    r = random.Random(5)
    return ["", *("".join(r.choice(PARTS) for _ in range(r.randint(1, 20))) for _ in range(4000))]


@pytest.fixture(scope="module")
def codec():
    return bpe.tokenizer_from_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))


def test_ids_equal_those_of_the_rank_library_and_decode_to_the_text(codec):
    with open(queries.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    own = bpe.ByteBpe(codec)
    for text in texts():
        ids = np.frombuffer(own.encode(text), "<u4")
        assert ids.tolist() == library.encode_ordinary(text)
        assert own.decode(ids) == text


def test_special_tokens_are_found_as_the_tokenizer_file_says():
    own = bpe.ByteBpe(bpe.tokenizer_from_json(queries.tokenizer_file("byte_bpe_50k.json")))
    for text in texts():
        expected = own.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == expected


def test_texts_of_a_rank_file_are_encoded_whole(codec):
    own = bpe.ByteBpe(codec)
    assert own.decode(np.frombuffer(own.encode("some words and größer ones"), "<u4")) == "some words and größer ones"
    assert not own._by_piece._spaced and not own._by_piece._chunks


def test_a_word_is_remembered_once_beside_special_tokens():
    own = bpe.ByteBpe(bpe.tokenizer_from_json(queries.tokenizer_file("byte_bpe_50k.json")))
    own.encode("some words and größer ones")
    assert own._by_piece._spaced and not own._parts


def test_endless_spaces_are_encoded(codec):
    own = bpe.ByteBpe(codec)
    text = "a" + " " * 2_000_000 + "b"
    assert own.decode(np.frombuffer(own.encode(text), "<u4")) == text


def test_a_word_is_remembered_once(codec):
    own = bpe.ByteBpe(codec)
    own.encode("some words and größer ones")
    assert not own._parts


@pytest.mark.parametrize("ids", [[], [0, 7, 50000], [1 << 17, 3], [1 << 30, 5]])
def test_ids_are_written_in_decimal(ids):
    assert bpe.decimal_ids(np.array(ids, np.int32)) == " ".join(map(str, ids)).encode()


def test_offsets_point_at_characters(codec):
    own = bpe.ByteBpe(codec)
    ids = np.frombuffer(own.encode("a 😀b"), "<u4")
    starts = own.offsets(ids).tolist()
    assert starts[0] == 0 and starts[-1] == 3 and set(starts) <= {0, 1, 2, 3} and starts == sorted(starts)


def test_counts_equal_those_of_the_piece_library():
    with open(queries.tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        counter = TokenCounter(f.read())
    for text in texts():
        assert counter.count(text) == len(counter.library.encode(text)), text


def test_columns_take_odd_rows(spark, codec):
    with open(queries.tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    docs = documents(spark)
    ids = docs.select("text", bpe.encode_text(F.col("text"), codec).alias("ids"), count_tokens(F.col("text"), model).alias("n"))
    rows = ids.select("text", "n", bpe.decode_ids(F.col("ids"), codec).cast("string").alias("back"), F.size("ids").alias("size"))
    for row in rows.collect():
        assert row.back == (row.text or "") and (row.n == 0) == (row.size == 0) == (not row.text)
    assert rows.where("false").count() == 0
    assert "TOKENIZER_DIR" in os.environ


def test_remembered_pieces_stay_below_a_number_of_bytes():
    memory = Memory(1_000_000)
    encoder = PieceEncoder(str.encode, memory)
    lone = PieceEncoder(str.encode, memory)
    # Texts without spaces, as in Chinese or Japanese, are one piece each.
    for i in range(20_000):
        text = "日本語" * 100 + str(i)
        assert encoder(text) == text.encode() and lone(str(i)) == str(i).encode()
        assert memory.used <= 1_000_000
    held = [c for e in (encoder, lone) for c in (e._chunks, e._spaced)]
    assert sum(sys.getsizeof(k) + sys.getsizeof(v) for c in held for k, v in c.items()) <= memory.used
    assert encoder("日" * 1_000_000) == ("日" * 1_000_000).encode() and memory.used <= 1_000_000
    del encoder, lone, held
    gc.collect()
    assert memory.used == 0
