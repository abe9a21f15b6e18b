"""Columns of any name survive the operators, also those that sound like helpers."""

import pytest
from pyspark.sql import functions as F

from tablelens.llm import benchmark_leaks, language, language_model, mixing, near_copies, page_text, surrogates, toxicity

NAMES = "_id _hash _row _text _host _html _template _usual _source _whole _written _tail _log _known id before mentions at written row host".split()
TEXT = "Anna Smith wrote from 70.123.182.155 on a mild day in the old town"  # made up for the test


def language_scores(docs):
    return language.identify(docs, language.profiles(docs))


def log_probabilities(docs):
    counts = language_model.learn_counts(docs)
    return language_model.score_texts(docs, counts, language_model.train_model(docs, counts))


def marked(docs):
    return benchmark_leaks.mark_leaks(docs, docs.select(F.col("doc_id").alias("item_id"), "text"))


@pytest.mark.parametrize(
    "operator",
    [
        language_scores,
        log_probabilities,
        marked,
        lambda docs: mixing.mix(docs, entropy=0.5),
        near_copies.keep_one_of_each,
        lambda docs: surrogates.replace_entities(docs, "k"),
        lambda docs: toxicity.score_toxicity(docs, toxicity.Model(-1.0, {})),
        lambda docs: page_text.extract_text(docs.withColumns({"url": F.lit("http://a.example/"), "page": F.col("text")}), html_col="page"),
    ],
)
def test_columns_survive(spark, operator):
    docs = spark.createDataFrame([(1, TEXT, "en", "web")], "doc_id long, text string, lang string, source string")
    docs = docs.select("*", *(F.lit(f"kept {name}").alias(name) for name in NAMES))
    (row,) = operator(docs).collect()
    assert {name: row[name] for name in NAMES} == {name: f"kept {name}" for name in NAMES}
