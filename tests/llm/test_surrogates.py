import re

from pyspark.sql import functions as F

from tablelens.llm.surrogates import GIVEN_NAMES, KEY_SETTING, assign_surrogates, replace_entities, session_key

# All entities here are made up for the test.
TEXTS = [
    "Call +1 (988) 555-2485 or 988-555-2485, write to Tester.42@mail8.example.com or TESTER.42@MAIL8.EXAMPLE.COM.",
    "Card 4041894974608795 or 4041-8949-7460-8795, number 4041894974608796, host 70.123.182.155, version 4.0.",
    'token = "1beb58b8af68854f0e01b4ad40cdbb6ae7f578ae" and password=e3b3ed3cc8548923d6',
    "Mrs. Maria Lopez met Mr. Lopez. Анна Иванова did not.",
]


def luhn(digits):
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in replace_entities(docs, key).orderBy("doc_id").collect()]


def test_surrogates_keep_kind_form_and_identity(spark):
    phones, cards, secrets, names = replaced(spark, TEXTS)
    long, short = re.fullmatch(r"Call \+1 \((\d{3}\) \d{3}-\d{4}) or (\d{3}-\d{3}-\d{4}), write .*", phones).groups()
    assert re.sub(r"\D", "", long) == short.replace("-", "") != "9885552485"
    lower, upper = re.findall(r"[\w.]+@[\w.]+\w", phones)
    assert lower.upper() == upper and lower != "tester.42@mail8.example.com"
    card, grouped, number = re.match(r"Card (\d{16}) or ([\d-]{19}), number (\d{16})", cards).groups()
    assert card == grouped.replace("-", "") != "4041894974608795" and luhn(card) and card[0] == "4"
    assert number == "4041894974608796" and "70.123.182.155" not in cards and cards.endswith("version 4.0.")
    assert re.fullmatch(r'token = "[0-9a-f]{40}" and password=[0-9a-f]{18}', secrets) and "1beb58" not in secrets
    woman, surname, same, russian = re.fullmatch(r"Mrs\. (\w+) (\w+) met Mr\. (\w+)\. (\w+) \w+ова did not\.", names).groups()
    assert woman in GIVEN_NAMES[0].split() and woman != "Maria" and surname == same != "Lopez" and russian in GIVEN_NAMES[2].split()
    assert replaced(spark, TEXTS) == [phones, cards, secrets, names] != replaced(spark, TEXTS, "another key")


def test_surrogates_are_distinct_and_new(spark):
    # Nearly all addresses of one-digit parts: first draws must collide.
    addresses = spark.range(6000).select(F.lit("address").alias("kind"), F.concat_ws(".", *((1 + F.floor(F.col("id") / 9**i) % 9).cast("string") for i in range(4))).alias("entity")).distinct()
    found = assign_surrogates(addresses, "k").collect()
    surrogates, entities = {r.surrogate for r in found}, {r.entity for r in found}
    assert len(found) == len(surrogates) == len(entities) == addresses.count() and not surrogates & entities


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", None), (3, "nothing to see", "y"), (None, "at 70.123.182.155", "z"), (4, "at 70.123.182.155", "z"), (4, "at 70.123.182.155", "z"), (5, "a " * 100_000 + "70.123.182.155", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_replaced string")
    found = replace_entities(docs, "k").collect()
    assert len(found) == len(rows) and len({r.text for r in found if r.text and r.text.startswith("at")}) == 1
    assert sorted(r.n_replaced for r in found) == [0, 0, 0, 1, 1, 1, 1]
    assert replace_entities(docs.where("false"), "k").count() == 0


def test_card_numbers_beside_other_digits(spark):
    # Made up for the test, as are all entities here.
    card = "4111 1111 1111 1111"
    beside = ["{} 12/27", "{} 123", "{}-1 2 7", "12 {}", "{} 70.123.182.155", "{} 988-555-2485", "{} 12 and {}"]
    for form, text in zip(beside, replaced(spark, [f.format(card, card) for f in beside]), strict=True):
        found = re.findall(r"4\d{3} \d{4} \d{4} \d{4}", text)
        assert len(found) == form.count("{}") and card not in text and all(luhn(f.replace(" ", "")) for f in found)
        assert "70.123.182.155" not in text and "988-555-2485" not in text
        if "." not in form and "555" not in form:
            assert text == form.format(*found)
    number, both = "4111 1111 1111 1112", ("70.123.182.155", "988-555-2485")
    assert all(text.startswith(number) and entity not in text for text, entity in zip(replaced(spark, [f"{number} {x}" for x in both]), both, strict=True))
    assert replaced(spark, ["4111 1111 1111 1112 12/27"]) == ["4111 1111 1111 1112 12/27"]


def test_kinds_of_numbers_and_names(spark):
    # Made up for the test or published as examples.
    forms = {
        "+49 30 1234567": r"\+49 \d\d \d{7}",
        "020 7946 0958": r"0\d\d \d{4} \d{4}",
        "9885552485": r"[2-9]\d{9}",
        "219-09-9999": r"\d{3}-\d\d-\d{4}",
        "GB82 WEST 1234 5698 7654 32": r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d",
        "DE89370400440532013000": r"DE\d{20}",
        "2001:db8::8a2e:370:7334": r"2001:[0-9a-f]{3}::[0-9a-f]{4}:\d{3}:\d{4}",
        "2001:0db8:0000:0000:0000:8a2e:0370:7334": r"2001(:[0-9a-f]{4}){7}",
        "Olga Smith": r"\w+ \w+",
        "Priya Patel": r"\w+ \w+",
        "Kenji Sato": r"\w+ \w+",
    }
    for (entity, form), text in zip(forms.items(), replaced(spark, [f"It was {e}, they said." for e in forms]), strict=True):
        found = re.fullmatch(rf"It was ({form}), they said\.", text)
        assert found and not set(entity.split(" ") if entity[0] in "OPK" else [entity]) & set(found[1].split(" ") if entity[0] in "OPK" else [found[1]]), text
        if form[:2] in ("GB", "DE"):
            digits = found[1].replace(" ", "")
            assert int("".join(str(int(c, 36)) for c in digits[4:] + digits[:4])) % 97 == 1
    abroad, home = replaced(spark, ["+44 20 7946 0958", "020 7946 0958"])
    assert abroad.replace("+44 ", "0") == home


def test_other_numbers_stay(spark):
    texts = ["On 2024-01-02 at 12:30:45, 1700000000 s", "GB82 WEST 1234 5698 7654 33", "ISBN 978-3-16-148410-0", "a ratio of 2001:12", "order 000-12-3456", "01-02-2024 12:30"]
    assert replaced(spark, texts) == texts


def test_key_is_secret(spark):
    before = spark.conf.get(KEY_SETTING, None)
    spark.conf.unset(KEY_SETTING)
    drawn = session_key(spark)
    assert len(drawn) == 64 and session_key(spark) == drawn
    spark.conf.unset(KEY_SETTING)
    assert session_key(spark) != drawn
    spark.conf.set(KEY_SETTING, before) if before else spark.conf.unset(KEY_SETTING)
