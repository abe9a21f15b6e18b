import random

from tablelens.llm.benchmark_leaks import mark_leaks, nearest_occurrence, without_leaks

ITEM = "which of the seven rivers named below flows into the northern sea, and where does it rise?"


def brute_force(item, text):
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        before, row = row, [0]
        for i, d in enumerate(item, 1):
            row.append(min(before[i] + 1, row[-1] + 1, before[i - 1] + (c != d)))
        best = min(best, row[-1])
    return best


def test_bit_parallel_distance_matches_dynamic_programming():
    draw = random.Random(3)
    for _ in range(300):
        item = "".join(draw.choices("abc", k=draw.randint(1, 90)))
        text = "".join(draw.choices("abc", k=draw.randint(0, 120)))
        assert nearest_occurrence(item, text)[0] == brute_force(item, text)


def test_leaks_with_few_edits_are_found(spark):
    edited = ITEM.replace("seven", "six").replace("rise", "rize").upper().replace(" ", "\n ")
    rows = [(1, f"Before. {ITEM} After."), (2, edited), (3, ITEM[:50]), (4, None), (5, ""), (6, "x " * 100_000 + ITEM), (7, ITEM), (7, ITEM)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, leaks string")
    items = spark.createDataFrame([(10, ITEM), (11, None), (12, "too short"), (13, ""), (None, ITEM[::-1])], "item_id long, text string")
    for block_chars in (1_000_000, 50):
        found = {r.doc_id: [(x.item_id, x.edits) for x in r.leaks] for r in mark_leaks(docs, items, block_chars=block_chars).collect()}
        assert {d: x for d, x in found.items() if x} == {1: [(10, 0)], 2: [(10, 5)], 6: [(10, 0)], 7: [(10, 0)]}
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5]
    assert kept.first().leaks == "clash"
    assert mark_leaks(docs.where("false"), items).count() == 0
    assert without_leaks(docs, items.where("false")).count() == len(rows)


def test_short_items_count_as_whole_words(spark):
    texts = ["He asked: what is 17  times 23? Nobody knew.", "What is 17 times 234?", "what is 17 times 23", "Red apples", "red apple", "我们今天去北京吧"]
    texts += ["The red apple fell."] * 11
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is 17 times 23?"), (2, "red apple"), (3, "北京"), (None, "fell.")], "item_id long, text string")
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in mark_leaks(docs, items).collect()}
    assert [sorted(found[i], key=str) for i in range(7)] == [[1], [], [], [], [2], [3], [2, None]]
    # In twelve documents, the apple is an ordinary phrase, as is what has no id in eleven.
    assert sorted(r.doc_id for r in without_leaks(docs, items).collect()) == [1, 2, 3, 4, *range(6, 17)]


def test_each_task_holds_one_block_of_items(spark):
    docs = spark.createDataFrame([(1, f"{ITEM} {ITEM[::-1]}")], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"{ITEM} {i}") for i in range(20)] + [(20, ITEM), (21, ITEM[::-1])], "item_id long, text string")
    marked = mark_leaks(docs, items, block_chars=400)
    assert marked._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert {20, 21} <= {x.item_id for x in marked.first().leaks}
