from __future__ import annotations

import os

import numpy as np
import tiktoken

from pedalflow.llm import byte_bpe
from tests.llm.helpers import ODD_TEXTS, documents

TEXTS = [*ODD_TEXTS, "It's 12 o'clock,  isn't it?\n\n  Ja, schön: 漢字 и слова <|endoftext|>", "  x\r\n y"]


def reference():
    ranks = byte_bpe.read_ranks(byte_bpe.default_rank_file())
    return tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_match_and_decode_to_the_text(spark):
    rows = byte_bpe.decode(byte_bpe.encode(documents(spark, TEXTS))).collect()
    encoding = reference()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == encoding.encode_ordinary(text)
        assert row["n_tokens"] == len(row["token_ids"]) // 4
        assert bytes(row["decoded"]) == text.encode()


def test_decoding_in_the_same_step(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_LENGTH", 3)
    monkeypatch.setattr(byte_bpe, "REMEMBERED_MATCHES", 2)
    rows = byte_bpe.encode(documents(spark, TEXTS), decoded=True).collect()
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in rows} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_offsets_name_the_character_of_each_token(spark):
    text = "né 漢字😀!"
    row = byte_bpe.encode(documents(spark, [text]), offsets=True).first()
    encoding, at = reference(), 0
    for token, start in zip(np.frombuffer(row["token_ids"], "<u4").tolist(), row["char_starts"], strict=True):
        assert start == len(text.encode()[: at + 1].decode(errors="replace")) - 1
        at += len(encoding.decode_single_token_bytes(token))


def test_empty_table(spark):
    assert byte_bpe.decode(byte_bpe.encode(documents(spark, ["a"]).limit(0))).count() == 0


def test_rank_file_is_not_part_of_the_package():
    assert os.path.dirname(byte_bpe.default_rank_file()) == os.environ["TOKENIZER_DIR"].rstrip("/")
