"""Byte-level BPE: texts to token ids, and ids back to bytes and text.

The ``tokenizers`` library does the encoding, or ``tiktoken`` where a definition says no
more than a rank file does.  The former's vocabulary writes each byte as a printable
character, so the rank file's byte strings are mapped to such characters first, and
decoding maps them back.  The vocabulary file is read
once on the driver and travels to the executors with the function, so only
the driver needs to reach it.

A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import threading
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from sparselearn.llm.pieces import PieceEncoder, Remembered

#: Splits a text into the parts that are encoded separately.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SPLIT = regex.compile(SPLIT_PATTERN)
#: Texts of characters that every Unicode version classes alike, so that any
#: regular expression library splits them in the same places.
SETTLED = regex.compile(r"[\n -~\u00c0-\u024f]*")


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def rank_merges(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """Every pair of tokens that makes up another, in the order they are merged."""
    merges = []
    for token in sorted(ranks, key=ranks.get):
        cuts = ((token[:i], token[i:]) for i in range(1, len(token)))
        known = [c for c in cuts if c[0] in ranks and c[1] in ranks]
        known.sort(key=lambda cut: (ranks[cut[0]], ranks[cut[1]]))
        merges += known
    return merges


def tokenizer_from_ranks(path: str) -> str:
    """The ``tokenizers`` JSON of a rank file (base64 token, rank per line)."""
    with open(path, "rb") as lines:
        rows = [line.split() for line in lines if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
    characters = byte_characters()
    spell = {t: "".join(characters[b] for b in t) for t in ranks}
    merges = [(spell[a], spell[b]) for a, b in rank_merges(ranks)]
    model = models.BPE({spell[t]: r for t, r in ranks.items()}, merges, ignore_merges=True)
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


def tokenizer_from_json(path: str) -> str:
    """The text of a ``tokenizers`` JSON file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def splits_by_pattern(definition: dict) -> bool:
    """Whether a ``tokenizers`` definition only splits texts by ``SPLIT_PATTERN``."""
    split = definition["pre_tokenizer"] or {}
    first, *others = split.get("pretokenizers", [split])
    bytewise = [first, *others][-1]
    if definition["normalizer"] or bytewise.get("type") != "ByteLevel" or bytewise["add_prefix_space"]:
        return False
    if not others:
        return bytewise["use_regex"]
    pattern = first.get("pattern") == {"Regex": SPLIT_PATTERN} and first["behavior"] == "Isolated"
    return pattern and len(others) == 1 and not bytewise["use_regex"]


def rank_encoding(definition: dict) -> tiktoken.Encoding | None:
    """The encoding of a ``tokenizers`` definition that ranks alone can state, else None."""
    model = definition["model"]
    if definition["added_tokens"] or not model.get("ignore_merges") or not splits_by_pattern(definition):
        return None
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items()}
    merges = [tuple(bytes(byte_of[c] for c in token) for token in pair) for pair in model["merges"]]
    if merges != rank_merges(ranks):
        return None
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class ByteBpe:
    """Encoder and decoder of one byte-level vocabulary."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self._model = self.tokenizer.model
        self._spelling = dict(enumerate(byte_characters()))
        self._splits = splits_by_pattern(json.loads(definition))
        self._ranked = rank_encoding(json.loads(definition))
        self._parts = Remembered(self._merge)
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        specials = {t["id"]: t["content"] for t in json.loads(definition)["added_tokens"]}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        tokens = np.full(max(vocabulary.values(), default=-1) + 1, b"", dtype=object)
        for token, i in vocabulary.items():
            tokens[i] = (
                specials[i].encode() if i in specials else bytes(byte_of[c] for c in token)
            )
        self.token_bytes = tokens
        self.token_lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self._special_texts = tuple(specials.values())
        self._by_piece = PieceEncoder(self._encode_piece)

    def _merge(self, part: str) -> bytes:
        """The ids of one match of the split pattern."""
        if part.isascii() and part.isprintable():
            spelled = part.replace(" ", self._spelling[0x20])
        else:
            spelled = part.encode().decode("latin-1").translate(self._spelling)
        ids = [token.id for token in self._model.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_piece(self, text: str) -> bytes:
        """As :meth:`_encode`, for texts without special tokens.

        A piece that is one part is remembered as a piece, so not as a part too.
        """
        if self._splits:
            word = text.removeprefix(" ")
            if word.isascii() and word.isalpha():
                return self._merge(text)
            if SETTLED.fullmatch(text):
                found = SPLIT.findall(text)
                return self._merge(text) if len(found) == 1 else b"".join(map(self._parts.__getitem__, found))
        return self._encode(text)

    def _encode(self, text: str) -> bytes:
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self._ranked:
            try:
                return self._ranked.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
            except ValueError:
                pass  # Millions of spaces in a row are too many for its pattern.
        if any(special in text for special in self._special_texts):
            return self._encode(text)
        return self._by_piece(text)

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(self.token_bytes[ids].tolist())

    def decode(self, ids: np.ndarray) -> str:
        """The text of the tokens; a cut-off character becomes U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", "replace")

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """For each token, the position in the text of its first character.

        A token that starts inside a character gets that character's position.
        """
        if not len(ids):
            return np.zeros(0, np.int64)
        data = np.frombuffer(self.decode_bytes(ids), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        ends = np.cumsum(self.token_lengths[ids])
        return character[ends - self.token_lengths[ids]]


_loading = threading.Lock()


@lru_cache(maxsize=4)
def _loaded(definition: str) -> ByteBpe:
    return ByteBpe(definition)


def byte_bpe(definition: str) -> ByteBpe:
    """The codec of a definition, made once per Python process."""
    with _loading:
        return _loaded(definition)


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    values = np.concatenate(parts) if parts else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))


def encode_text(text: Column, definition: str) -> Column:
    """Token ids of a text column, ``array<int>``."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = byte_bpe(definition)
        ids = [np.frombuffer(codec.encode(t or ""), "<u4") for t in texts.to_pylist()]
        return _lists(ids, pa.int32())

    return encode(text)


def _id_rows(ids: pa.Array) -> list[np.ndarray]:
    """One array per row; a null row is empty."""
    values = ids.values.to_numpy(zero_copy_only=False)
    ends = ids.offsets.to_numpy()
    missing = ids.is_null().to_numpy(zero_copy_only=False)
    return [values[a:b] if not n else values[:0] for a, b, n in zip(ends, ends[1:], missing)]


def token_offsets(ids: Column, definition: str) -> Column:
    """Character position of each token in its text, ``array<int>``."""

    @F.arrow_udf("array<int>")
    def offsets(rows: pa.Array) -> pa.Array:
        codec = byte_bpe(definition)
        return _lists([codec.offsets(r) for r in _id_rows(rows)], pa.int32())

    return offsets(ids)


def decode_ids(ids: Column, definition: str) -> Column:
    """The bytes that token ids stand for, ``binary``.

    Tokens may split a character; the bytes of the whole list are whole
    characters again.  Cast to string for text.
    """

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        codec = byte_bpe(definition)
        return pa.array([codec.decode_bytes(r) for r in _id_rows(rows)], pa.binary())

    return decode(ids)


@lru_cache(maxsize=1)
def _decimals(size: int) -> np.ndarray:
    """The numbers below ``size`` in decimal, each with a space behind it."""
    found = np.empty(size, dtype=object)
    found[:] = [b"%d " % i for i in range(size)]
    return found


def decimal_ids(ids: np.ndarray) -> bytes:
    """Decimal ids joined by one space."""
    if not len(ids):
        return b""
    # Sizes are powers of two, so that texts share the numbers written before.
    size = max(1 << 16, 1 << int(ids.max()).bit_length())
    if size > 1 << 20 or ids.min() < 0:
        return " ".join(map(str, ids.tolist())).encode()
    return b"".join(_decimals(size)[ids].tolist())[:-1]


def ids_sha256(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by one space, in lower-case hex."""

    @F.arrow_udf("string")
    def digest(rows: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(decimal_ids(r)).hexdigest() for r in _id_rows(rows)], pa.string())

    return digest(ids)
