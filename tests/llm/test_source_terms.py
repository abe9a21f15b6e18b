import random
import re
from collections import Counter, defaultdict
from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from tablelens.llm.source_terms import source_divergence, source_pairs, telling_terms, terms

SCHEMA = "doc_id long, text string, lang string, source string, term string, digest string"


def brute_force(rows, least=3, most=200):
    """The same report from plain loops over (text, lang, source)."""
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ([x or "" for x in row] for row in rows):
        found = [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(found)
        in_docs[lang].update(set(found))
    out = set()
    for lang, source in counts:
        kept = [t for t, n in in_docs[lang].items() if n >= least]
        others = [s for own, s in counts if own == lang]
        total = {s: sum(counts[lang, s][t] for t in kept) for s in others}
        share = lambda count, n: 1 + 10**9 * (count + 1) // (n + len(kept))
        p = {t: share(counts[lang, source][t], total[source]) for t in kept}
        f = lambda p, q: (p - q) ** 2 // q
        pairs = [(-sum(f(p[t], share(counts[lang, s][t], total[s])) for t in kept), s.encode(), s) for s in others if s != source]
        q = {t: share(sum(counts[lang, s][t] for s in others), sum(total.values())) for t in kept}
        told = [(-f(p[t], q[t]), t.encode(), t) for t in kept if counts[lang, source][t] and p[t] > q[t]]
        for part, found, limit in (("pair", pairs, None), ("term", told, most)):
            out |= {(lang, source, part, item, -value, i) for i, (value, _, item) in enumerate(sorted(found)[:limit], 1)}
    return out


@pytest.mark.parametrize("digest", [F.xxhash64, lambda term: F.length(term).cast("long")], ids=["digests", "shared digests"])
def test_report_is_that_of_brute_force(spark, digest):
    draw = random.Random(3)
    vocabulary = ["the", "The", "ähre", "Ähre", "x", "of", "naïve", "日本", "it's", "42", "a-b"] + ["".join(draw.choices("abcde", k=draw.randint(1, 6))) for _ in range(80)]
    rows = []
    for _ in range(300):
        lang, source = draw.choice(["en", "de", None]), draw.choice(["news", "web", "web", "books", None])
        rows.append((" ".join(draw.choices(vocabulary[: draw.randint(5, 91)], k=draw.randint(0, 30))), lang, source))
    rows += [(None, "en", "empty"), ("", "fr", "a"), ("alone", "fr", "b"), rows[0], rows[0], ("  " + "long " * 50_000, "en", "web"), ("?" * 100_000, "en", "web")]
    docs = spark.createDataFrame([(i, *row, "x", None) for i, row in enumerate(rows)], SCHEMA)
    found = source_divergence(docs, most=12, digest=digest)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, most=12)
    assert found.count() == len(brute_force(rows, most=12))


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_terms():
    assert terms("Straße ÄB ab_CD,x1".encode()) == [t.encode() for t in ("straße", "Äb", "ab", "cd", "x")]
    assert terms(None) == terms(b"") == []


def test_only_sources_are_broadcast(spark):
    found = spark.createDataFrame([("en", 7, 3, [("a", 1), ("b", 2)], None)], "lang string, digest long, total long, by_source array<struct<source string, count long>>, term string")
    groups = spark.createDataFrame([("en", "a", 1, 3, 1, 5), ("en", "b", 2, 3, 1, 4)], "lang string, source string, n long, lang_n long, kept long, absent long")
    texts = spark.createDataFrame([(7, "x")], "digest long, text string")
    for report in (source_pairs(found, groups), telling_terms(found, texts, groups)):
        lines = report._jdf.queryExecution().executedPlan().toString().splitlines()
        depth = lambda line: len(re.match(r"[\s:+-]*", line)[0])
        for i, line in enumerate(lines):
            if "BroadcastExchange" in line:
                sent = list(takewhile(lambda x: depth(x) > depth(line), lines[i + 1 :]))
                assert not any("FileScan" in x or "Generate" in x for x in sent)  # tables of terms are written before
