import random

from tablelens.llm.toxicity import fit, score_toxicity, sentences, train


def invented(number, seed):
    """Invented texts of harmless made-up words; every third has one made-up insult in one of its sentences."""
    draw, texts, toxic = random.Random(seed), [], []
    for i in range(number):
        sentences = [" ".join(draw.choices("mulo sira tenk obal ferin dusk palo".split(), k=6)) for _ in range(8)]
        if i % 3 == 0:
            sentences[draw.randrange(8)] += " " + draw.choice(["grobnik", "grobnika", "zlumpf"])
        texts.append(". ".join(sentences))
        toxic.append(int(i % 3 == 0))
    return texts, toxic


def test_sentences_are_learnt_from_document_labels():
    model = train(*invented(300, 1))
    texts, toxic = invented(90, 2)
    for text, label in zip(texts, toxic, strict=True):
        score, start, length, _ = model.score(text)
        assert (score >= 0.5) == bool(label)
        if label:
            assert "grobnik" in text[start : start + length] or "zlumpf" in text[start : start + length]


def test_sentences_hold_letters():
    assert [m[0] for m in sentences("One, 2. 3, 4! Five?\n--\nsix")] == ["One, 2", " Five", "six"]
    assert not list(sentences("1 2 - " * 200_000)) and not list(sentences(None))


def test_odd_rows(spark):
    texts, toxic = invented(120, 1)
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(500, None, None), (501, "", "x"), (502, "...", None), (None, texts[0], None), (503, "mulo sira. " * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([*enumerate(toxic), (0, 1), (None, 1), (3, None), (500, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(docs, fit(docs, labels)).collect()}
    assert found[500].score == found[501].score == found[502].score == 0 and found[500].sentence_start is None
    assert found[0].score > 0.5 > found[1].score and found[503].score < 0.5
    nothing = fit(docs, labels.where("false"))
    assert score_toxicity(docs.where("false"), nothing).count() == 0
