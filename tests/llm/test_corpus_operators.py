"""Corpus operators on small tables that the tests build: against plain
brute-force versions, exact round trips and texts left out of training.
All texts, vectors and pages here are made up for the tests."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidepool.llm import chunk_codec, contamination, languages, licences, page_text, repeated_text, shingle_links
from tidepool.llm import text_quality, token_codec, token_lengths, vector_links
from tidepool.llm.vocabularies import ByteVocabulary

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component_id string"
SYLLABLES = {"xx": ["ba", "ko", "mi", "tu"], "yy": ["schr", "ein", "ach", "ung"]}


def sentence(rng, lang="xx", words=60):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Texts in two invented languages with copies, near copies, nulls, empties, one word and a long text."""
    rng = random.Random(4)
    texts = [(sentence(rng, lang), lang) for lang in SYLLABLES for _ in range(30)]
    base = texts[0][0].split()
    texts += [(texts[1][0], "xx")] * 3 + [(" ".join(base[:-1] + [w]), "xx") for w in "abc"]
    texts += [(sentence(rng) + "\n" + " ".join(base[10:45]), "xx"), (None, "xx"), ("", None), ("  \t", None), ("Zebra", "xx"), ("12 !?", None)]
    texts += [(sentence(rng, words=20_000), "xx"), ("Ünï cödé 日本 <|endoftext|> ½ 's", None)]
    return [(i, t, lang, "s", len(t or ""), "clash") for i, (t, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("codec", ["prefixes", "chunks"])
def test_python_gets_texts_in_small_batches(spark, docs, codec):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, 10_000)
    try:
        many = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text")).coalesce(1)
        if codec == "prefixes":
            encoded = token_codec.encode_texts(many, token_codec.default_ranks())
        else:
            encoded = chunk_codec.encode_texts(many, ByteVocabulary.from_folder())
        found = [r.n for r in encoded.mapInArrow(sizes, "n long").collect()]
    finally:
        spark.conf.set(key, before)
    assert sum(found) == 4000
    assert max(found) <= 500


def test_token_ids_round_trip_and_match_the_definition(docs, rows):
    ranks = token_codec.default_ranks()
    got = {r.doc_id: r for r in token_codec.decode_ids(token_codec.encode_texts(docs, ranks), ranks).collect()}
    assert {i: bytes(r.decoded).decode() for i, r in got.items()} == {r[0]: r[1] or "" for r in rows}
    import tiktoken

    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    assert all(np.frombuffer(got[r[0]].token_ids, "<u4").tolist() == library.encode_ordinary(r[1] or "") for r in rows)


def test_an_edit_gives_the_encoding_of_the_new_text():
    encoder, rng = token_codec.PrefixEncoder(token_codec.default_ranks()), random.Random(2)
    for _ in range(50):
        piece = "".join(rng.choice("theraing") for _ in range(300)).encode()
        last = encoder.extend([], piece)
        at = rng.randint(0, 290)
        new, edited = encoder.edit(last, piece, at, rng.randint(0, 5), b"xyz"[: rng.randint(0, 3)])
        assert edited == encoder.extend([], new)


def test_token_counts_match_the_library(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        got = {r.doc_id: r.n_tokens for r in token_lengths.count_tokens(docs, file.read()).collect()}
    assert got == {r[0]: len(library.encode(r[1] or "", add_special_tokens=False).ids) for r in rows}


def test_languages_of_texts_left_out_of_training(docs, rows):
    model = languages.fit_languages(docs.where("doc_id % 3 > 0"))
    got = {r.doc_id: r.lang_pred for r in languages.detect_languages(docs, model).collect()}
    assert all(got[r[0]] == r[2] for r in rows if r[0] < 60)
    assert [got[r[0]] for r in rows if r[1] in (None, "", "  \t", "12 !?")] == ["und"] * 4


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_shingle_groups_equal_brute_force(docs, rows, size, percent):
    sets = {}
    for i, text, *_ in rows:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words_of(text)]
        sets[i] = {tuple(w[a : a + size]) for a in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = {r[0]: (r[1], r[2]) for r in shingle_links.link_documents(docs, words=size, percent=percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_similar_sets_share_a_segment():
    rng = np.random.default_rng(1)
    for percent in (80, 90):
        for _ in range(4000):
            n = int(rng.integers(1, 400))
            pool = rng.integers(0, 2**63, 2 * n).astype(np.uint64)
            a = np.unique(pool[:n])
            b = np.unique(np.concatenate([a[int(rng.integers(0, n // 4 + 1)) :], pool[n : n + int(rng.integers(0, n // 5 + 1))]]))
            if len(b) and 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)):
                assert len(np.intersect1d(shingle_links.segment_keys(a, percent), shingle_links.segment_keys(b, percent)))


def test_outlines_rule_out_no_similar_sets(spark):
    rng, rows = np.random.default_rng(3), []
    for percent in (80, 90):
        for n in (400, 520, 1000, 1030, 4100):
            pool = rng.integers(0, 2**63, 2 * n).astype(np.uint64)
            for kept in (1.0, percent / 100, percent / 100 - 0.3):
                a, b = np.unique(pool[:n]), np.unique(pool[: int(n * kept) + 1])
                if rng.random() < 0.5:
                    a, b = b, a
                similar = 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))
                lists = [None if (o := shingle_links.outlines(x)) is None else o.tolist() for x in (a, b)]
                rows.append((percent, len(a), len(b), *lists, similar))
    table = spark.createDataFrame(rows, "percent int, size_a long, size_b long, outlines_a array<long>, outlines_b array<long>, similar boolean")
    for percent in (80, 90):
        found = table.where(f"percent = {percent}").select("similar", "size_a", shingle_links._may_be_similar(percent).alias("may")).collect()
        assert all(r.may for r in found if r.similar) and not all(r.may for r in found)


def rare_pairs(spark, sets, percent):
    """Pairs that are compared of sets by node, each its own component."""
    holders = {}
    for node, shingles in sets.items():
        for x in shingles:
            holders.setdefault(int(x), []).append(node)
    rows = [(n, n, len(sets[n]), x, len(held), min(held)) for x, held in holders.items() if len(held) > 1 for n in held]
    table = spark.createDataFrame(rows, "node long, root long, size long, shingle long, seen long, main long")
    return {tuple(sorted(r)) for r in shingle_links.share_rare(shingle_links.rarest_shared(table, percent), percent).collect()}


def test_texts_that_only_share_a_passage_are_not_compared(spark):
    passage = set(range(80))
    sets = {n: passage | set(range(1000 * n, 1000 * n + 20)) for n in range(1, 61)}
    sets[61] = sets[7] - {7000} | {99_000}
    assert rare_pairs(spark, sets, 80) == {(7, 61)}


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_rare_shingle(spark, percent):
    rng, sets = np.random.default_rng(percent), {}
    for family in range(30):
        size = int(rng.integers(1, 60))
        base = rng.choice(200, size, replace=False) + 150 * family
        for _ in range(6):
            kept = base[rng.random(size) < rng.choice([0.8, 0.95, 1.0])]
            sets[len(sets)] = set(kept.tolist()) | set(rng.integers(0, 6000, int(rng.integers(0, 1 + size // 8))).tolist()) or {0}
    similar = {
        (a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }
    assert similar and similar <= rare_pairs(spark, sets, percent)


def test_repeats_equal_brute_force(docs, rows):
    seen, want = set(), {}
    for i, text, *_ in rows:
        w = words_of(text)
        covered = [False] * len(w)
        for a in range(len(w) - 19):
            run = tuple(w[a : a + 20])
            if run in seen:
                covered[a : a + 20] = [True] * 20
            seen.add(run)
        want[i] = (len(w), sum(covered), " ".join(x for x, c in zip(w, covered, strict=True) if not c))
    assert {r[0]: tuple(r)[1:] for r in repeated_text.remove_repeats(docs).collect()} == want


def test_items_are_found_and_clean_texts_left_alone(spark, docs, rows):
    rng = random.Random(9)
    items = [(i, sentence(rng, "yy", 30)) for i in range(5)] + [(9, None)]
    leaks = [(100 + i, f"{sentence(rng)} {t} {sentence(rng)}") for i, t in items[:5]]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(leaks, "doc_id long, text string"))
    found = contamination.find_items(texts, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.kind) for r in found) == [(100 + i, i, "copy") for i in range(5)]


def test_altered_items_are_found_as_without_a_search_for_places(spark):
    """Items with words left out or replaced, against a comparison at every word."""
    rng = random.Random(12)
    items = [(i, sentence(rng, "yy", 10 + 5 * i)) for i in range(9)]
    texts = []
    for share in (1, 0.8, 0.7, 0.6, 0.5):
        for _, item in items:
            words = item.split()
            answer = len(words) - max(1, len(words) // 4)
            changed = set(rng.sample(range(answer), min(answer, round((1 - share) * len(words)))))
            kept = [w if i not in changed else sentence(rng, "xx", 1) for i, w in enumerate(words) if i not in changed or rng.random() < 0.7]
            texts.append((len(texts), " ".join([sentence(rng, "yy", rng.randint(1, 40)), *kept, sentence(rng, "yy", 30)])))
    want = set()
    for i, text in texts:
        words = text.split()
        for j, item in items:
            asked = item.split()
            n, answer = len(asked), asked[-max(1, len(asked) // 4) :]
            known, last = contamination._positions(asked), contamination._positions(answer)
            for at in range(len(words)):
                share = contamination.common_subsequence(known, n, words[at : at + n + n // 4]) / n
                around = words[max(0, at - n - 24) : at + 2 * n + 24]
                if share >= 0.75 or share >= 0.55 and contamination.common_subsequence(last, len(answer), around) >= 0.8 * len(answer):
                    want.add((i, j))
    found = contamination.find_items(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want
    assert want >= {(9 * k + j, j) for k in range(4) for j in range(9)}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    x = np.concatenate([centres, centres[:20] + rng.normal(0, 0.05, (20, 16)), np.repeat(centres[:1], 5, 0)])
    rows = [(i, [float(v) for v in r], i % 20 % 2) for i, r in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [None] * 16, 1), (905, [], 0)]
    got = {r[0]: tuple(r)[1:] for r in vector_links.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    group = np.arange(len(x))
    for _ in range(10):
        group = np.where(linked, group[None, :], 10**6).min(1)
    want = {i: (int(linked[i].sum()) - 1, int(group[i]), bool(group[i] == i)) for i in range(len(x))}
    assert got == want | {r[0]: (0, r[0], True) for r in odd}


def test_pairs_are_linked_beside_a_large_group(spark):
    """Many pairs just over the threshold, in one label with a group of near copies."""
    rng = np.random.default_rng(8)
    one, aside = rng.standard_normal((2, 3000, 64))
    one /= np.linalg.norm(one, axis=1)[:, None]
    aside -= (aside * one).sum(1)[:, None] * one
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    two = 0.935 * one + np.sqrt(1 - 0.935**2) * aside
    x = np.concatenate([one, two, one[:1] + rng.normal(0, 0.01, (1500, 64))])
    table = spark.createDataFrame([(i, r.tolist(), 1) for i, r in enumerate(x)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.component_id for r in vector_links.link_vectors(table).collect()}
    assert [got[3000 + i] for i in range(3000)] == list(range(3000))
    assert {got[i] for i in range(6000, 7500)} == {0}


def test_licence_families(spark, docs):
    texts = spark.createDataFrame([(1, "Some text.\nReleased under the MIT License.\nMore."), (2, "plain words"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r.families for r in licences.find_notices(texts, licences.fit_notices(docs)).collect()}
    assert got == {1: ["MIT"], 2: [], 3: []}


def test_notices_are_found_where_many_texts_start_with_them(spark, rows):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal"
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"
    texts = [(i, f"{(mit, bsd)[i % 2]}\n{rows[i][1]}" if i < 40 else rows[i][1]) for i in range(60)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r.doc_id: r.families for r in licences.find_notices(table, licences.fit_notices(table)).collect()}
    assert got == {i: [("MIT", "BSD")[i % 2]] if i < 40 else [] for i in range(60)}


def test_main_text_of_pages(spark):
    page = (
        '<html><head><title>T</title><script>"</p>"</script></head><body><nav><a href="/">Home</a></nav><div class="post7"><h1>A &amp; B</h1>'
        '<p>First  <b>part</b>\n of it, long enough.<p>Second.</div><div class="comments"><p>Nice!</p></div><footer>&copy;</footer>'
    )
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "http://a.example/2", ""), (4, "nonsense", "just text")]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & B\n\nFirst part of it, long enough.\n\nSecond.", 2: "", 3: "", 4: "just text"}


def test_every_layout_of_a_host_keeps_its_own_container(spark):
    """Two common layouts on one host, and more layouts on another than a host's list holds."""
    def page(name, i):
        return f'<html><body><div class="box"><p>Weather {i}.</p></div><div class="{name}"><p>{"Long text of the article. " * 9}{i}</p><p>End.</p></div></body></html>'

    names = "abcdefghijklmnopqrstuvwxyz"
    rows = [(i, "http://two.example/", page("xy"[i % 2], i)) for i in range(20)]
    rows += [(i, "http://many.example/", page(f"l{names[i % 26]}", i)) for i in range(20, 98)]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"{'Long text of the article. ' * 9}{i}\n\nEnd." for i in range(98)}


def test_quality_of_texts_left_out_of_training(spark):
    rng = random.Random(6)
    rows = [(i, sentence(rng) if i % 2 else sentence(rng).upper().replace(" ", "!! "), i % 2) for i in range(200)]
    table = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, quality int")
    model = text_quality.fit_quality(table, table.where("doc_id < 150"))
    got = {r.doc_id: r.score for r in text_quality.score_quality(table, model).collect()}
    assert all((got[i] >= 0.5) == bool(q) for i, _, q in rows) and 0 <= got[900] <= 1


def test_pipeline_keeps_clean_documents(spark, docs, rows, tmp_path):
    spark.createDataFrame([(1, rows[5][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert kept >= set(range(60)) - {5} and 5 not in kept and not kept & {60, 61, 62, 63, 64, 65}


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert shingle_links.link_documents(none).count() == 0
    assert repeated_text.remove_repeats(none).count() == 0
    assert languages.detect_languages(none, languages.fit_languages(none)).count() == 0
    assert contamination.find_items(none, none.select("doc_id", "text"), item_id_col="doc_id").count() == 0
