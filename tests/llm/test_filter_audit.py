"""The filter audit against filters that are really applied one after another. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import re

from eventide.llm.filter_audit import audit_filters, failure_counts, potentials

LABELS = "doc_id long, quality int, toxic int"


def plain_failures(doc, docs):
    text = doc["text"] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    earlier = doc["doc_id"] is not None and any(
        d["doc_id"] is not None and d["doc_id"] < doc["doc_id"] and (d["text"] or "") == text for d in docs
    )
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": earlier,
    }


def plain_audit(docs, labels):
    good = {r["doc_id"] for r in labels if r["quality"] == 1 and r["doc_id"]}
    toxic = {r["doc_id"] for r in labels if r["toxic"] == 1 and r["doc_id"]}
    fails = [(d, plain_failures(d, docs)) for d in docs]
    rows, orders = {}, ["".join(p) for p in itertools.permutations("ABCDE")]
    for part in {d["lang"] or "" for d in docs}:
        share = dict.fromkeys("ABCDE", 0)
        for order in orders:
            left = [(d, f) for d, f in fails if (d["lang"] or "") == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone = [d for d, f in left if f[name]]
                failing = sum(f[name] for _, f in everyone)
                alone = sum(f[name] and sum(f.values()) == 1 for _, f in everyone)
                left = [(d, f) for d, f in left if not f[name]]
                share[name] += len(gone)
                rows[part, order, step] = [
                    len(left), len(gone), failing - len(gone), alone, sum(d["doc_id"] in good for d in gone), sum(d["doc_id"] in toxic for d in gone),
                ]
        for order in orders:
            for step, name in enumerate(order, 1):
                rows[part, order, step].append(share[name])
    return rows


def audited(docs, labels):
    rows = audit_filters(failure_counts(docs, labels)).collect()
    found = {(r.part, r.filter_order, r.step): [*r[3:]] for r in rows}
    assert len(found) == len(rows)
    return found


def test_audit_equals_filters_applied_in_turn(spark, odd_docs):
    long_text = " ".join(f"w{i}" for i in range(250))
    made = [(100 + i, long_text + end, lang, "web", 1) for i, (end, lang) in enumerate(
        [("", "en"), ("", "en"), ("", "fr"), (" #", "fr"), (" #", "en"), (" X" * 60, None), (" again" * 400, "en"), (" | A" * 300, "fr")])]
    extra = spark.createDataFrame([*made, made[1], (None, long_text, "fr", None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    docs = odd_docs.unionByName(extra, allowMissingColumns=True)
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (2, 0, 1), (101, 1, 0), (102, 1, 1), (104, None, 1), (None, 1, 1), (999, 1, 1)], LABELS)
    assert audited(docs, labels) == plain_audit([r.asDict() for r in docs.collect()], [r.asDict() for r in labels.collect()])


def test_no_documents_have_no_parts(spark, no_docs):
    assert audited(no_docs, spark.createDataFrame([], LABELS)) == {}


def test_potential_of_two_filters():
    assert potentials([0, 6, 4, 8]) == [0, 12, 8, 18]  # alone 6 and 4, together 8: shares of 5 and 3, times two orders
