import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from tablelens.llm import piece_tokens
from tablelens.llm.piece_tokens import decode, document_tokens, encode, model_bytes, piece_model

PARTS = [" ", "  ", "a", "b", "ing", "the", "▁", "\n", "0", "=", "-", "--", "é", "中", "😀", "ﬁ", "\t", "A", "tion", "\x00", "s", "'", "parent", "Non", "aa", "</s>", "<0x0A>"]


@pytest.fixture(scope="module")
def model():
    return model_bytes()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


def ids_of(pieces, text):
    return [int.from_bytes(found[i : i + 4], "little") for found in pieces.encode([text], {}) for i in range(0, len(found), 4)]


def test_ids_and_texts_are_those_of_the_library(model, library):
    draw, pieces = random.Random(1), piece_model(model)
    for _ in range(3000):
        text = "".join(draw.choice(PARTS[: draw.randint(2, len(PARTS))]) for _ in range(draw.randint(0, 60)))
        ids = library.encode(text, add_eos=True)
        assert ids_of(pieces, text) == ids, text
        assert pieces.decode(ids) == library.decode(ids)


@pytest.mark.parametrize("text", [" " * 30_000 + "a", "a" * 100_001, "-=" * 50_000 + " " * 5000 + "=", "x\n" * 100_000, "q0" * 100_000, "中文" * 50_000, "!" * 1_000_000])
def test_long_texts_without_words(model, library, text):
    assert ids_of(piece_model(model), text) == library.encode(text, add_eos=True)


def test_random_ids_decode_as_in_the_library(model, library):
    draw, pieces = random.Random(2), piece_model(model)
    for _ in range(3000):
        ids = [draw.choice([draw.randrange(library.get_piece_size()), draw.randint(3, 258), 28705, 0]) for _ in range(draw.randint(0, 8))]
        assert pieces.decode(ids) == library.decode(ids), ids


def test_odd_rows(spark, model, monkeypatch):
    monkeypatch.setattr(piece_tokens, "BATCH_CHARS", 10)
    rows = [(1, None, "x", 1), (2, "", "y", 2), (None, "a text of some words", None, 3), (4, "a text of some words", "z", None), (4, "a text of some words", "z", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded int").coalesce(1)
    found = decode(encode(docs, model), model)
    assert found.columns == ["doc_id", "text", "ids", "decoded"]
    assert [(r.doc_id, len(r.ids), r.decoded) for r in found.collect()] == [(1, 1, ""), (2, 1, ""), *[(i, 6, "a text of some words") for i in (None, 4, 4)]]
    assert decode(encode(docs.where("false"), model), model).count() == 0
    lists = spark.createDataFrame([(None,), ([],), ([264, None],)], "ids array<int>")
    assert [r.decoded for r in decode(lists, model).collect()] == ["", "", "a"]


def test_digests_of_documents(spark, data_dir, library):
    folder = f"{data_dir}/sf0.001"
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {}
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        ids = library.encode(r.text or "", add_eos=True)
        expected[r.doc_id] = (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))
    assert {r[0]: tuple(r[1:]) for r in document_tokens(spark, folder).collect()} == expected
