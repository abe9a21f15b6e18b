from tablelens.llm.quoted_threads import link_quotes, quote_levels

SCHEMA = "id string, at long, text string, subject string"


def test_quote_levels():
    text = "Hello.\n\nOn Monday, Ann wrote:\n> Yes,\n> indeed.\n>> Really?\n> > Or not?\nI see.\n> Last"
    assert quote_levels(text) == [(0, "Hello."), (1, "Yes,\nindeed."), (2, "Really?\nOr not?"), (0, "I see."), (1, "Last")]
    assert quote_levels(None) == quote_levels("") == []


def test_conversations_are_rebuilt(spark):
    # Invented mail.
    rows = [
        ("a", 1, "Shall we meet on Friday? I could bring the maps.", "trip"),
        ("b", 2, "> Shall we meet\n> on Friday?\nFriday suits me.", "trip"),
        ("c", 3, ">> I could bring the maps.\n> Friday suits me.\nPlease do bring them.", "trip"),
        ("d", 4, "> i could bring the MAPS\nI have some too.", "trip"),
        ("e", 5, "> Nobody ever wrote this.\nWho said so?", "trip"),
        ("f", 6, "> Shall we meet on Friday?\nIn another thread.", "other"),
        ("g", None, None, None),
        ("g", None, None, None),
        (None, 7, "> Friday suits me.", "trip"),
        ("h", 8, "", "trip"),
    ]
    found = {r.id: r for r in link_quotes(spark.createDataFrame(rows, SCHEMA), "id", "at", thread_col="subject").collect()}
    assert {i: (r.root, r.parent, r.depth) for i, r in found.items()} == {
        "a": ("a", None, 0), "b": ("a", "a", 1), "c": ("a", "b", 2), "d": ("a", "a", 1), "e": ("e", None, 0), "f": ("f", None, 0), "g": ("g", None, 0), "h": ("h", None, 0),
    }
    assert found["c"].text == "Please do bring them." and found["g"].text == ""
    assert link_quotes(spark.createDataFrame([], SCHEMA), "id", "at").count() == 0


def test_long_chain(spark):
    rows = [(str(i), i, f"> Answer number {i - 1}.\nAnswer number {i}.", "") for i in range(1, 40)]
    found = {r.id: (r.root, r.depth) for r in link_quotes(spark.createDataFrame(rows, SCHEMA), "id", "at").collect()}
    assert found == {str(i): ("1", i - 1) for i in range(1, 40)}


def test_conversations_that_share_a_sentence_stay_apart(spark):
    # Invented mail: five conversations open alike, and two answers in each are the same everywhere.
    rows = []
    for i in range(5):
        first, second, third, fourth = "Hello, can you help me?", f"What is wrong with number {i}?", "It is broken.", "Then send it back."
        rows += [
            (f"{i}a", 1, first, ""),
            (f"{i}b", 2, f"> {first}\n{second}", ""),
            (f"{i}c", 3, f">> {first}\n> {second}\n{third}", ""),
            (f"{i}d", 4, f">> {second}\n> {third}\n{fourth}", ""),
        ]
    found = {r.id: (r.root, r.parent) for r in link_quotes(spark.createDataFrame(rows, SCHEMA), "id", "at").collect()}
    for i in range(5):
        # Nothing tells whose greeting the second message answers.
        assert found[f"{i}a"] == (f"{i}a", None) and found[f"{i}b"] == (f"{i}b", None)
        assert found[f"{i}c"] == (f"{i}b", f"{i}b") and found[f"{i}d"] == (f"{i}b", f"{i}c")
