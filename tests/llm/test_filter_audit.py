"""The filter audit against applying the filters one after another to the rows themselves."""

from __future__ import annotations

import random
import re
from itertools import permutations
from math import factorial

import pytest

from subscriber_lake.llm import filter_audit

FIELDS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(docs) -> list[set[str]]:
    """Filters that each (id, text, part) fails, stated directly."""
    result = []
    for n, (doc_id, text, _) in enumerate(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = any((other or "") == text and (i is not None and (doc_id is None or i < doc_id) or i == doc_id and m < n)
                      for m, (i, other, _) in enumerate(docs))
        checks = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": earlier}
        result.append({k for k, failed in checks.items() if failed})
    return result


def expected(docs, labels) -> dict:
    fails, rows = failures(docs), {}
    for part in {p or "" for *_, p in docs}:
        own = [(f, labels.get(i, (0, 0))) for (i, _, p), f in zip(docs, fails, strict=True) if (p or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                out = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                shapley[name] += len(out)
                rows[part, "".join(order), step] = [
                    len(left), len(out), sum(name in f for f, _ in own) - len(out), sum(f == {name} for f, _ in own),
                    sum(y[0] == 1 for _, y in out), sum(y[1] == 1 for _, y in out), name]
        for key, row in rows.items():
            if key[0] == part:
                row[-1] = shapley[row[-1]]
    return rows


@pytest.fixture(scope="module")
def docs():
    """Made-up texts around every limit, with copies across parts, empty and missing values."""
    draw = random.Random(5)
    texts = [None, "", " \x1c ", "a b c"]
    for _ in range(60):
        words = [draw.choice("the of and rain falls on old quiet roads near town é".split()) + str(draw.randrange(60))
                 for _ in range(draw.choice([5, 49, 50, 51, 90, 2000]))]
        text = " ".join(words)
        text = text.upper() if draw.random() < 0.2 else text
        texts.append(text + draw.choice(["", "", "#", " | ", "\x0b%"]))
    texts += draw.choices(texts, k=60)
    return [(n, t, draw.choice(["web", "web", "books", None, ""])) for n, t in enumerate(texts)]


def test_equals_filtering_in_every_order(spark, docs):
    labels = {n: (n % 3 % 2, n % 5 // 4) for n in range(0, len(docs), 2)}
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, source string, mask string, good int")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_filters(table, marks).collect()
    got = {(r.part, r.filter_order, r.step): [r[f] for f in FIELDS] for r in rows}
    assert len(rows) == len(got) == 3 * factorial(5) * 5
    assert got == expected(docs, labels)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = [(3, "same", "a"), (3, "same", "a"), (None, "same", "a"), (None, "other", "a"), (None, "other", "a")]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = filter_audit.audit_filters(table, none).where("filter_order = 'EABCD' AND step = 1").first()
    assert (first.kept, first.removed, first.good_lost) == (2, 3, 0)
    assert filter_audit.audit_filters(table.limit(0), none).count() == 0


def test_swaps_visit_every_order_once():
    for n in range(6):
        order, seen = list(range(n)), {tuple(range(n))}
        for place in filter_audit.adjacent_swaps(n):
            order[place:place + 2] = order[place + 1], order[place]
            assert tuple(order) not in seen
            seen.add(tuple(order))
        assert len(seen) == factorial(n)
