"""Token alignment against a plain version that compares all token pairs."""

import collections
import hashlib
import os
import re

import pytest

from tidepool.llm import copies, token_alignment
from tests_tables import write_documents

#: Made-up texts with copies, odd characters, a special string, and marks that a model rewrites.
TEXTS = [
    "The quick brown fox", "The quick brown fox", "The quick brown fox jumps", None, "", " ", "  two  spaces\n\n",
    "Grüße, 日本語 ½ 😀", "<|endoftext|> and <s>", "a▁b", "tab\tand\x00", "zzz " * 900, "x", "x", "x",
]


def tokens_of(text):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - visible))}
    assert decoders.ByteLevel().decode(["Ġa"]) == " a"
    whole = first.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(byte[c] for c in t)) for i, t in zip(whole.ids, whole.tokens, strict=True)]
    b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        raw = re.fullmatch("<0x(..)>", piece)
        b.append((i, bytes.fromhex(raw[1]) if raw else piece.replace("▁", " ").encode()))
    same = b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode()
    return (a, b) if same else ([], [])


def spans(tokens):
    out, at = [], 0
    for i, t in tokens:
        out.append((i, at, at + len(t)))
        at += len(t)
    return out


def expected(texts):
    found, counts = [], collections.Counter()
    for text in texts:
        a, b = map(spans, tokens_of(text)) if text else ([], [])
        links, first = [], 0
        for i, lo, hi in a:
            while first < len(b) and b[first][2] <= lo:
                first += 1
            links += [(i, j) for j, lo2, hi2 in b[first : first + hi - lo] if lo2 < hi and lo < hi2]
        groups, done = [], 0
        for end in sorted({t[2] for t in a} & {t[2] for t in b}):
            sides = [",".join(str(i) for i, lo, hi in side if done <= lo and hi <= end) for side in (a, b)]
            groups.append("|".join(sides))
            done = end
        counts.update(links)
        found.append((a, b, groups, links))
    best = collections.Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return sorted(
        (n, len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for n, (a, b, groups, links) in enumerate(found)
    )


@pytest.mark.parametrize("at_once", [token_alignment.PAIRS_AT_ONCE, 20])
def test_alignment_equals_plain_version(spark, scratch, monkeypatch, at_once):
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", at_once)
    monkeypatch.setattr(copies, "COMMON", 4)
    rows = [(i, "s", None, 1, t) for i, t in enumerate(TEXTS)]
    got = token_alignment.document_alignments(spark, write_documents(spark, scratch, rows))
    assert sorted(map(tuple, got.collect())) == expected(TEXTS)


def test_repeated_ids_and_an_empty_table(spark, scratch):
    rows = [(None, "s", None, 1, "same"), (None, "s", None, 1, "same"), (1, None, None, None, "same"), (1, None, None, None, None)]
    got = token_alignment.document_alignments(spark, write_documents(spark, scratch, rows)).collect()
    assert sorted((r.doc_id or 0, r.n_a > 0) for r in got) == [(0, True), (0, True), (1, False), (1, True)]
    assert token_alignment.document_alignments(spark, write_documents(spark, scratch + "/none", [])).collect() == []
