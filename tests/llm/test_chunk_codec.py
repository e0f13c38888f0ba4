"""Encoding with shared chunks against the tokenizers library."""

import functools
import hashlib
import os
import random

import pytest

from tidepool.llm import chunk_codec, copies
from tests_tables import write_documents


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that share passages, with odd characters, long words and special strings."""
    rng = random.Random(3)
    letters = ["aeinrst", "äöüßé'", "日本語、。", "0123.,-!'s", "  \t\n "]

    def passage(size, kinds=letters):
        return "".join("".join(rng.choice(rng.choice(kinds)) for _ in range(rng.randint(1, 9))) + rng.choice([" ", "", " "]) for _ in range(size))

    shared = [passage(n) for n in (300, 900, 2000)] + [passage(600, ["aeinrst"]).replace(" ", ""), passage(400, ["日本語"]).replace(" ", "")]
    out = [None, "", "x", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>"]
    for n in range(60):
        out.append("".join(rng.choice([passage(40), rng.choice(shared), "<|endoftext|>" if n % 9 == 0 else "'re"]) for _ in range(rng.randint(1, 6))))
    return out + [shared[2]] * 5 + [passage(40_000)]


def expected(texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    out = []
    for n, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        out.append((n, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    return out


@pytest.mark.parametrize(("least", "bits", "filter_bits"), [(256, 9, 1 << 26), (32, 4, 1 << 26), (64, 6, 1 << 15)])
def test_ids_and_text_match_the_library(spark, scratch, texts, monkeypatch, least, bits, filter_bits):
    """Also with very short chunks, which need many repairs, and with a filter that is nearly full."""
    monkeypatch.setattr(copies, "COMMON", 50)
    small = functools.partial(chunk_codec.encode_texts, least=least, cut_bits=bits, filter_bits=filter_bits)
    monkeypatch.setattr(chunk_codec, "encode_texts", small)
    root = write_documents(spark, scratch, [(n, "s", None, 1, t) for n, t in enumerate(texts)])
    assert sorted(map(tuple, chunk_codec.document_tokens(spark, root).collect())) == expected(texts)


def test_a_shared_passage_is_cut_alike_everywhere(texts):
    passage, chunker = texts[-1], chunk_codec.Chunker()
    cuts = [{at for _, at, _ in chunker.cuts([start + passage])[0]} for start in ("", "x" * 700)]
    moved = {at - 700 for at in cuts[1]}
    assert len(cuts[0] & moved) > 0.95 * len(cuts[0]) > 20


def test_repeated_ids_and_an_empty_table(spark, scratch, texts):
    rows = [(None, "s", None, 1, texts[-2])] * 2 + [(1, None, None, None, None)] * 2
    got = chunk_codec.document_tokens(spark, write_documents(spark, scratch, rows)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens > 0) for r in got) == [(0, True), (0, True), (1, False), (1, False)]
    assert chunk_codec.document_tokens(spark, write_documents(spark, scratch + "/none", [])).collect() == []
