"""The manifest against a tree that is built and climbed row by row. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from eventide.llm.merkle_manifest import manifest_digests

DOCS = "doc_id long, source string, lang string, n_chars long, text string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The last node, and for each first node the (left, right) digests beside its ancestors."""
    proofs, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            run, inside = nodes[at // 16 * 16 : at // 16 * 16 + 16], at % 16
            proofs[i].append(("".join(run[:inside]), "".join(run[inside + 1 :])))
            place[i] = at // 16
        nodes = [sha(*nodes[b : b + 16]) for b in range(0, len(nodes), 16)]
    return nodes[0], proofs


def plain_manifest(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row["source"], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        listed = sorted(by_source[source], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["text"])))
        trees.append((listed, *plain_tree([leaf(r, r["text"]) for r in listed])))
    root, tops = plain_tree([subroot for _, subroot, _ in trees])
    out = []
    for (listed, subroot, proofs), top in zip(trees, tops, strict=True):
        for row, proof in zip(listed, proofs, strict=True):
            text, siblings = row["text"], proof + top
            if row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0 and text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf(row, text)
            for left, right in siblings:
                folded = sha(left, folded, right)
            out.append((row["doc_id"], leaf(row, row["text"]), subroot, root, sha(*(a + b for a, b in siblings)), folded, folded == root))
    return out


def check(docs):
    def order(row):
        return str(tuple(row))

    rows = [r.asDict() for r in docs.collect()]
    assert sorted(map(tuple, manifest_digests(docs).collect()), key=order) == sorted(plain_manifest(rows), key=order)


def test_manifest_of_odd_rows(odd_docs):
    check(odd_docs)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16}, {"a": 17, None: 1}, {"web": 4200, "books": 300, "é": 2, "": 1, None: 33}])
def test_manifest_of_trees_of_all_heights(spark, sizes):
    rows = [(1000 * k + i * 7, source, "en", i, f"Text {i} of {source}") for k, (source, n) in enumerate(sizes.items()) for i in range(n)]
    check(spark.createDataFrame(rows, DOCS))


def test_manifest_of_many_sources(spark):
    check(spark.createDataFrame([(i, f"site {i % 290}", None, i, "T" * (i % 5)) for i in range(900)], DOCS))


def test_no_rows(no_docs):
    assert manifest_digests(no_docs).collect() == []
