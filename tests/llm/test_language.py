from pyspark.sql import functions as F

from tablelens.llm.language import Places, identify, least_score, least_scores, profiles, recognised

ENGLISH = "the quick brown fox jumps over the lazy dog and then the other fox thinks that this is the thing"
GERMAN = "der schnelle braune Fuchs springt über den faulen Hund und dann denkt der andere Fuchs nicht daran"


def test_profiles_tell_languages_apart(spark):
    rows = [(1, ENGLISH, "en"), (2, GERMAN, "de"), (3, None, "de"), (4, ENGLISH, None), (5, "", "en"), (5, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = profiles(docs)
    assert sorted(known) == ["de", "en"]
    asked = [(1, "then the thing is that", "x", 0.5), (2, "dann springt der Hund", "y", None), (3, None, None, None), (4, "12 3!", None, None), (5, "ЖЖЖ ЩЩЩ", None, None), (6, "the " * 50_000, None, None)]
    found = identify(spark.createDataFrame(asked, "doc_id long, text string, lang_pred string, other double"), known)
    assert found.columns == ["doc_id", "text", "other", "lang_pred", "lang_score"]
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == ["en", "de", "und", "und", "de", "en"]
    assert [r.doc_id for r in found.where(recognised()).orderBy("doc_id").collect()] == [1, 2, 6]
    assert profiles(docs.where("false")) == {}
    assert Places({}).nearest(ENGLISH) == ("und", 0.0)


def test_distance_is_out_of_place(spark):
    docs = spark.createDataFrame([("aab", "one")], "text string, lang string")
    places = Places(profiles(docs))
    assert places.nearest("aab") == ("one", 1.0)  # its own profile: nothing out of place


def test_held_out_documents(spark, data_dir):
    from tablelens.llm.language import document_languages

    found = document_languages(spark, f"{data_dir}/sf0.01").join(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"), "doc_id")
    held_out = found.where("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in held_out) > 0.95 * len(held_out)


def test_texts_in_unknown_languages_go_and_short_ones_stay(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    known = profiles(docs)
    limits = least_scores(docs, known)
    polish = "Prezydent powiedział wczoraj, że nie będzie można znaleźć rozwiązania przed końcem roku, ponieważ wiele spraw pozostaje otwartych"
    finnish = "Presidentti sanoi eilen, että ratkaisua ei voida löytää ennen vuoden loppua, koska monet kysymykset ovat vielä avoinna"
    foreign = spark.createDataFrame([(polish,), (finnish,), ("xq zvkj wpfgh qqzx jkvw bzzk pqxv wkjh zxcv qwpf",)], "text string")
    kept = lambda texts: identify(texts, known).where(recognised(least=least_score(F.col("text"), limits))).count()
    assert kept(foreign) == 0
    for length in (25, 50, 10_000):
        short = docs.where("lang is not null and length(text) > 50").select(F.left("text", F.lit(length)).alias("text"))
        assert kept(short) > 0.99 * short.count()


def test_limits_come_from_all_labelled_texts(spark):
    # Made up: one text in a hundred is long, and all long ones are alike.
    text = F.when(F.col("id") % 100 == 0, F.lit(ENGLISH)).otherwise("the fox")
    docs = spark.range(6_000).select(text.alias("text"), F.lit("en").alias("lang"))
    known = profiles(docs)
    limits = least_scores(docs, known)
    letters = sum(map(str.isalpha, ENGLISH)).bit_length()
    assert len(limits) == letters + 1
    assert limits[letters] == round(Places(known).nearest(ENGLISH)[1], 3)  # 60 texts are enough for a limit of their own
