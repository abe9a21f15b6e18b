"""Prepares the documents for training a language model, in five stages.

Documents in no known language go, one of each group of near copies stays, those that hold
benchmark items go, personal data gets surrogates, and the sources are mixed for training.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm import benchmark_leaks, language, mixing, near_copies, surrogates
from tablelens.llm.common import read
from tablelens.output import write_result


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in one of the languages that the corpus names; all, if it names none."""
    known = language.profiles(docs)
    if not known:
        return docs
    least = language.least_score(F.col("text"), language.least_scores(docs, known))
    return language.identify(docs, known).where(language.recognised(least=least)).select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    return near_copies.keep_one_of_each(docs, width=3, max_distance=3)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no item of the benchmark."""
    return benchmark_leaks.without_leaks(docs, read(spark, sf_dir, "benchmark"))


def no_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with surrogates for personal data and secrets, and their length in characters as it is then."""
    replaced = surrogates.replace_entities(docs, surrogates.session_key(spark)).withColumn("n_chars", F.length("text").cast("long"))
    return replaced.select(docs.columns)


def training_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mixture of sources takes them, with their pass and place in training."""
    return mixing.mix(docs, entropy=mixing.ENTROPY, repeats=mixing.REPEATS)


STAGES = [
    ("known languages", known_languages),
    ("one of near copies", one_of_near_copies),
    ("no benchmark items", no_benchmark_items),
    ("no personal data", no_personal_data),
    ("training mixture", training_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, each over what the one before it has written."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_result(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
