"""Vocabularies of byte-level BPE and of word-piece models, read from their files.

Both are read once where a job starts and sent to the tasks as plain values,
so the machines that encode need no files.
"""

from __future__ import annotations

import functools
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken

#: How byte-level BPE splits a text into pieces that are encoded separately.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible characters of Latin-1 stand for themselves; the other bytes, in
    ascending order, are written as the characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def joined_tokens(tokens: pa.BinaryArray, ids: bytes) -> bytes:
    """The bytes that packed ids stand for; tokens: those of every id, null where there is none."""
    found = tokens.take(pa.array(np.frombuffer(ids, "<u4")))
    if found.null_count:
        raise KeyError("an id without a token")
    return found.buffers()[2].to_pybytes() if ids else b""


class ByteVocabulary:
    """Byte-level BPE from a ``tokenizer.json``.

    Files with other steps than splitting, byte-level BPE and plain added
    tokens are refused, because their ids would come out wrong.
    """

    def __init__(self, settings: str):
        file = json.loads(settings)
        model, split = file["model"], file["pre_tokenizer"] or {}
        added = file["added_tokens"]
        plain = (
            model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split["add_prefix_space"] and not file["normalizer"] and not file["post_processor"]
            and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback"))
            and not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized"))
        )
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        order = [model["vocab"][left + right] for left, right in merges]
        if not plain or order != sorted(order):
            raise ValueError("not a plain byte-level BPE file whose ids follow the order of its merges")
        byte = _alphabet()
        self.special: dict[str, int] = {t["content"]: t["id"] for t in added}
        self.ranks = {bytes(map(byte.__getitem__, t)): i for t, i in model["vocab"].items() if t not in self.special}

    @classmethod
    def from_folder(cls, folder: str | None = None) -> ByteVocabulary:
        """The vocabulary in ``folder``, or in $TOKENIZER_DIR if not given."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8"))

    @functools.cached_property
    def tokens(self) -> list[bytes]:
        """What each id stands for."""
        known = {i: t for t, i in self.ranks.items()} | {i: t.encode() for t, i in self.special.items()}
        return [known.get(i, b"") for i in range(max(known) + 1)]

    @functools.cached_property
    def encoder(self) -> tiktoken.Encoding:
        """Encodes text without special tokens: ``encoder.encode_ordinary(text)``."""
        return tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks=self.ranks, special_tokens={})

    def __getstate__(self) -> dict:
        return {"special": self.special, "ranks": self.ranks}


class PieceVocabulary:
    """A sentencepiece model, which marks spaces with U+2581 and may fall back to bytes."""

    def __init__(self, model: bytes):
        self.model = model

    @classmethod
    def from_folder(cls, folder: str | None = None) -> PieceVocabulary:
        """The model in ``folder``, or in $TOKENIZER_DIR if not given."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes())

    @functools.cached_property
    def encoder(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @functools.cached_property
    def tokens(self) -> list[bytes]:
        """What each id stands for; a byte token is that byte."""
        pieces = [self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size())]
        return [
            bytes([int(p[3:-1], 16)]) if self.encoder.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]

    def __getstate__(self) -> dict:
        return {"model": self.model}
