"""Byte-level BPE encoding and decoding of text columns.

The vocabulary comes as a rank file (one base64 token and its rank per line).
Every byte is mapped to one printable character, so the ``tokenizers`` BPE
model can work on it; decoding reverses that table.  A text is cut by the
split pattern and each match is encoded separately.

Texts are encoded where they lie: there is no shuffle, and a task holds one
Arrow batch and a bounded table of the matches it has already encoded.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from pedalflow.llm.batches import add_columns

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Matches whose ids a task remembers, and their most characters; a full table starts afresh.
REMEMBERED_MATCHES = 200_000
REMEMBERED_LENGTH = 32


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_characters() -> dict[int, str]:
    """A printable character for each byte: itself where it is printable,
    else the next free character from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def bpe_model(ranks: dict[bytes, int]):
    """A BPE model that joins any two neighbours whose join is in ``ranks``,
    the lowest rank first."""
    from tokenizers import models

    chars = byte_characters()

    def name(token: bytes) -> str:
        return "".join(chars[b] for b in token)

    merges = []
    for token, _ in sorted(ranks.items(), key=lambda item: item[1]):
        cuts = [(token[:i], token[i:]) for i in range(1, len(token))]
        known = [(a, b) for a, b in cuts if a in ranks and b in ranks]
        merges += [(name(a), name(b)) for a, b in sorted(known, key=lambda ab: (ranks[ab[0]], ranks[ab[1]]))]
    return models.BPE(vocab={name(t): r for t, r in ranks.items()}, merges=merges, ignore_merges=True)


def text_encoder(ranks: dict[bytes, int]) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian unsigned 32-bit integers."""
    import regex

    split = regex.compile(SPLIT_PATTERN).findall
    model = bpe_model(ranks)
    characters = byte_characters()

    class Known(dict):
        def __missing__(self, match: str) -> bytes:
            tokens = model.tokenize(match.encode().decode("latin-1").translate(characters))
            ids = np.array([t.id for t in tokens], dtype="<u4").tobytes()
            if len(match) <= REMEMBERED_LENGTH:
                if len(self) >= REMEMBERED_MATCHES:
                    self.clear()
                self[match] = ids
            return ids

    known = Known()
    return lambda text: b"".join(map(known.__getitem__, split(text)))


def id_decoder(ranks: dict[bytes, int]) -> Callable[[bytes | None], bytes]:
    """A function from ids, as ``text_encoder`` gives them, to the bytes they stand for."""
    characters = byte_characters()
    byte_of = {ord(c): b for b, c in characters.items()}
    names = {rank: token.decode("latin-1").translate(characters) for token, rank in ranks.items()}

    def text_bytes(ids: bytes | None) -> bytes:
        joined = "".join(map(names.__getitem__, np.frombuffer(ids or b"", dtype="<u4").tolist()))
        return joined.translate(byte_of).encode("latin-1")

    return text_bytes


def character_starts(text: str, ids: bytes, token_bytes: np.ndarray) -> np.ndarray:
    """For each token the character its first byte belongs to.

    A character that is split between tokens is the start of each of them."""
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    char_of_byte = np.cumsum((raw & 0xC0) != 0x80) - 1
    lengths = token_bytes[np.frombuffer(ids, dtype="<u4")]
    return char_of_byte[np.cumsum(lengths) - lengths].astype(np.int32)


def encode(docs: DataFrame, rank_file: str | None = None, text_col: str = "text", offsets: bool = False, decoded: bool = False) -> DataFrame:
    """Add ``token_ids`` (binary, little-endian unsigned 32-bit integers) and
    ``n_tokens``, and with ``offsets`` also ``char_starts``, the character at
    which each token starts.  With ``decoded`` the ids are decoded again in
    the same step, as by ``decode``.

    A null text counts as an empty one, which has no tokens.  Rows are taken
    one by one, so repeated rows and nulls elsewhere make no difference.  No
    token is treated as special.
    """
    ranks = read_ranks(rank_file or default_rank_file())

    def prepare():
        encode_text = text_encoder(ranks)
        text_bytes = id_decoder(ranks) if decoded else None
        token_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            token_bytes[rank] = len(token)

        def convert(values):
            texts = [t or "" for t in values]
            ids = [encode_text(t) for t in texts]
            made = [ids, [len(i) // 4 for i in ids]]
            if offsets:
                made.append([character_starts(t, i, token_bytes) for t, i in zip(texts, ids)])
            if decoded:
                made.append([text_bytes(i) for i in ids])
            return made

        return convert

    schema = "token_ids binary, n_tokens bigint" + (", char_starts array<int>" if offsets else "") + (", decoded binary" if decoded else "")
    return add_columns(docs, text_col, schema, prepare, __name__)


def decode(encoded: DataFrame, rank_file: str | None = None, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded`` (binary), the bytes that the token ids stand for.

    Tokens may split a character, so bytes are joined before anything reads
    them as text: ``decoded.cast("string")`` of a whole text is the text
    again.  Null ids give empty bytes.
    """
    ranks = read_ranks(rank_file or default_rank_file())

    def prepare():
        text_bytes = id_decoder(ranks)
        return lambda values: [[text_bytes(v) for v in values]]

    return add_columns(encoded, ids_col, "decoded binary", prepare, __name__)
