import math
from collections import Counter

import numpy as np
import pytest

from tablelens.llm.common import words
from tablelens.llm.language_model import Normalised, learn_counts, score_texts, start_model, train_model

SCHEMA = "doc_id long, text string, score string"


def test_probabilities_add_up_and_context_helps(spark):
    docs = spark.createDataFrame([(i, "ping pong " * 40 + f"rare{i % 7}", "") for i in range(400)], SCHEMA)
    counts = learn_counts(docs)
    model = train_model(docs, counts)
    table = Normalised(model)
    size = len(model.bias)
    ids = np.arange(size)
    for before, earlier in ((1, 1), (2, 3), (0, 2)):
        assert np.exp(table(ids, np.full(size, before), np.full(size, earlier))).sum() == pytest.approx(1, abs=1e-4)
    scored = score_texts(docs, counts, model).collect()
    assert sum(r.score for r in scored) > 0.5 * sum(r.base_score for r in scored)


def test_base_score_and_odd_rows(spark):
    rows = [(1, "A b a", "x"), (2, None, None), (3, "", "y"), (3, "", "y"), (None, "b unseen", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    training = docs.where("doc_id is not null")
    counts = learn_counts(training)
    known = Counter(w for r in rows[:4] for w in [*words(r[1]), b""])
    total, distinct = sum(known.values()), len(known)
    found = score_texts(docs, counts, start_model(counts)).collect()
    assert len(found) == 5 and (counts.tokens, counts.distinct) == (total, distinct)
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        tokens = [*words(texts[r.doc_id]), b""]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(known[w] > 0 for w in tokens))
        assert r.base_score == pytest.approx(sum(math.log10((known[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens))
        assert r.score < 0
    nothing = learn_counts(docs.where("false"))
    assert score_texts(docs.where("false"), nothing, train_model(docs.where("false"), nothing)).count() == 0
    assert score_texts(docs, nothing, start_model(nothing)).count() == 5
