"""Divergences of sources against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from boxoffice.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def plain_audit(rows, min_documents, top):
    texts = [(lang or "", source or "", TERM.findall((text or "").translate(UPPER))) for text, lang, source in rows]
    documents, uses = defaultdict(Counter), defaultdict(Counter)
    for lang, source, terms in texts:
        documents[lang].update(set(terms))
        uses[lang, source].update(terms)
    out = []
    for lang in {lang for lang, _ in uses}:
        kept = {t for t, n in documents[lang].items() if n >= min_documents}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        of = {s: shares(c) for (l, s), c in uses.items() if l == lang}
        whole = shares(sum((c for (l, _), c in uses.items() if l == lang), Counter()))
        for source, p in of.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode()) for other, q in of.items() if other != source]
            marks = [(whole[t] - p[t], t.encode()) for t in kept if uses[lang, source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return out


def made_up_documents():
    random.seed(5)
    words = [w + e for w in "Haus tür Straße été naïve cat dog λόγος x".split() for e in ("", "s", "EN", "-é")]
    rows = [(" ".join(random.choices(words[i % 7 :], k=random.randrange(1, 40))), random.choice(["de", "fr", None]), f"s{i % 9}")
            for i in range(300)]
    return rows + [(None, "de", "empty"), ("", "xx", None), ("12 3! \n", "xx", "b"), ("rare words only", "yy", "a"),
                   ("rare", "yy", "b"), ("cat " * 50_000, "de", "s1"), rows[0], rows[0], ("cat", "de", "é"), ("cat", "de", "z")]


@pytest.mark.parametrize("groups, terms", [(64, 4_096), (3, 5)])
def test_equals_plain_counting(spark, monkeypatch, groups, terms):
    monkeypatch.setattr(source_divergence, "GROUPS", groups)
    monkeypatch.setattr(source_divergence, "TERMS", terms)
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, "t", 1, 0) for r in rows], "text string, lang string, source string, term string, rank int, value int")
    found = source_divergence.audit(docs, min_documents=10, top_terms=5).collect()
    assert sorted(map(tuple, found)) == sorted(plain_audit(rows, 10, 5))


def test_counts_passed_on_early_add_up(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "COUNTED_AT_ONCE", 20)
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert sorted(map(tuple, source_divergence.audit(docs, 10, 5).collect())) == sorted(plain_audit(rows, 10, 5))


def test_no_documents(spark):
    assert source_divergence.audit(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
