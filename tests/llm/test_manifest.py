"""The dataset manifest against a plain version that folds lists in memory."""

import hashlib
import zlib

import pytest

from tidepool.llm import manifest
from tests_tables import write_documents


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """Root of a list of digests, and for each the (left, right) digests on its way up."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = nodes[at // 16 * 16 : at // 16 * 16 + 16]
            paths[i].append(("".join(run[: at % 16]), "".join(run[at % 16 + 1 :])))
            places[i] = at // 16
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0] if nodes else None, paths


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    found, roots = {}, []
    for name in names:
        members = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        root, paths = tree([leaf_of(r) for r in members])
        roots.append(root)
        found[name] = list(zip(members, paths, strict=True))
    root, tops = tree(roots)
    out = []
    for name, subroot, top in zip(names, roots, tops, strict=True):
        for row, path in found[name]:
            path = path + top
            received = list(row)
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4]:
                received[4] = "".join(c.lower() if c.isascii() else c for c in row[4])
            node = leaf_of(received)
            for left, right in path:
                node = digest(left + node + right)
            proof = digest("".join(left + right for left, right in path))
            out.append((row[0], leaf_of(row), subroot, root, proof, node, node == root))
    return sorted(out, key=repr)


def rows_with(sizes):
    """Made-up documents: as many per source as asked for."""
    number, rows = 0, []
    for source, size in sizes:
        for _ in range(size):
            number += 1
            text = [f"Text {number} ÄÖ", None, "", "no capitals"][number % 4 if number % 3 == 0 else 0]
            rows.append((number, source, None if number % 7 == 0 else "de", number % 50, text))
    return rows


@pytest.mark.parametrize("sizes", [
    [("a", 1)],
    [(None, 17), ("", 16), ("b", 1), ("é", 257), ("Z", 2)],
    [("large", 4100), ("b", 33)],
    [(f"s{i}", 1 + i % 3) for i in range(40)],
])
def test_manifest_equals_plain_version(spark, scratch, sizes):
    rows = rows_with(sizes)
    got = manifest.document_manifest(spark, write_documents(spark, scratch, rows[::-1]))
    assert sorted(map(tuple, got.collect()), key=repr) == expected(rows)


def test_repeated_rows_null_ids_and_an_empty_table(spark, scratch):
    rows = rows_with([("a", 20)]) + [(None, "a", None, None, "x"), (None, None, None, None, None)]
    rows += rows[:3]
    got = manifest.document_manifest(spark, write_documents(spark, scratch, rows))
    assert sorted(map(tuple, got.collect()), key=repr) == expected(rows)
    assert manifest.document_manifest(spark, write_documents(spark, scratch + "/none", [])).collect() == []


def test_a_block_of_blocks(spark, monkeypatch):
    """With blocks of 16 leaves, 300 leaves take three rounds."""
    monkeypatch.setattr(manifest, "DIGITS", ("d0",))
    monkeypatch.setattr(manifest, "BLOCK", 16)
    rows = rows_with([("a", 300), ("b", 5)])
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    got = manifest.dataset_manifest(docs, docs.columns).collect()
    want = {r[0]: r for r in expected(rows)}
    assert len(got) == 305
    assert all((r.leaf, r.subroot, r.root) == want[r.doc_id][1:4] and r.folded_root == r.root for r in got)
