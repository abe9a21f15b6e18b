"""Personal data and secrets in texts, replaced by surrogates of the same kind and form.

A surrogate follows from a secret key and the entity, so the same entity gets the same one
everywhere, however it is written: phone numbers keep their punctuation, e-mail addresses stay
addresses, card and bank account numbers keep valid check digits, names keep their gender and
script.  Over the whole corpus, no two entities share a surrogate, and no surrogate is an entity
of the corpus, but for given names, which change places among themselves.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.common import free_name, read
from tablelens.output import write_result

# Given names whose bearers' gender readers will assume, by gender and script.
GIVEN_NAMES = (
    "Aisha Alice Amanda Amélie Ananya Anja Anna Ashley Barbara Camille Carla Carmen Caroline Charlotte Chiara Claudia Deepika Elena Elisabeth Emily Emma Fatima Francesca Giulia Hannah Helen "
    "Ingrid Irina Isabel Isabelle Jennifer Jessica Julia Karen Katarzyna Katharina Laura Leila Linda Lisa Lucia Margaret Maria Marie Mary Monika Nancy Natalia Nathalie Nicole Olga Olivia "
    "Patricia Petra Priya Rebecca Sabine Sakura Sandra Sarah Sofia Sophie Susan Svetlana Tatiana Yasmin Yuki",
    "Ahmed Alexander Amit Andreas Andrew Anthony Antonio Arjun Boris Brian Carlos Charles Christopher Daniel David Diego Dmitri Edward Erik Fernando Francisco François George Giovanni "
    "Giuseppe Hans Hassan Henry Hiroshi Igor Jacques James Javier Jean John Jorge Joseph José Jürgen Kenji Kevin Klaus Lars Laurent Louis Luca Luis Manuel Markus Matteo Matthew Michael Miguel "
    "Mohammed Nicolas Oliver Omar Pablo Paul Peter Philippe Pierre Piotr Rahul Raj Richard Robert Sergei Sergio Stefan Steven Sven Takashi Thomas Tomasz Vladimir William Wolfgang",
    "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
)
TITLES = "Mr|Mrs|Ms|Dr|Herr|Frau|Monsieur|Madame|Señor|Señora|Mr\\.|Mrs\\.|Ms\\.|Dr\\."
# Syllables of surrogate surnames in either script.
LATIN_SYLLABLES = "bar bel bor dal dan dor fal fen gar gol hal hol kal kem lan lor mar mel nor pal per ral ros sal ster tal tor val ver wal win".split()
CYRILLIC_SYLLABLES = "бар бел бор вал вер гор дан дол зар кал кор лан лом мар мел мир нор пал пер рад ром сал сел тар тор".split()

_EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_ADDRESS = rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"
# A card number as cards have it, and the same beside other digits that _CARD would take for a part of it.
_PRINTED = r"(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{13,19})"
_CROWDED = rf"(?<![\d+]){_PRINTED}[ -]\d|\d[ -]{_PRINTED}(?!\d)"
#: Set around card numbers that stand beside other digits; no character, so no text has it.
_EDGE = "\ufdd0"
# Country codes of phone numbers have one or two digits as listed here, else three.
_COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_PHONE_FORMS = (
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    r"\+[1-9](?:[ ./()-]{0,3}\d){7,14}",  # international
    r"0[1-9]\d{1,3}(?:[ /-]\d{3,4}[ -]\d{3,4}|[ /]\d{5,8})",  # with the zero of calls within a country
    r"0[1-9](?:[ .]\d\d){4}",
    r"[2-9]\d\d[2-9]\d{6}(?![.,]\d)",  # undivided, as in North America
)
_PHONE = rf"(?<![\p{{L}}\d])(?:{'|'.join(_PHONE_FORMS)})(?![\p{{L}}\d])"
_SOCIAL = r"(?<![\p{L}\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\p{L}\d-])"
_ACCOUNT = r"(?<![\p{L}\d])[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![\p{L}\d])"
# Addresses of version 6 in use begin with these digits, so times and ratios are none.
_LONG_ADDRESS = r"(?<![\p{L}\d:.])(?=(?i:[23][0-9a-f]{3}|f[cde][0-9a-f]{2}):)(?i:(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}|(?:[0-9a-f]{1,4}:){1,6}(?::[0-9a-f]{1,4}){1,6})(?![\p{L}\d:])"
# What follows a long number may be an address or a phone number of its own.
_CARD = rf"(?<![\d+])\d(?:\d|[ -](?!{_ADDRESS}|{_PHONE})\d){{12,18}}(?!\d)"
_ASSIGNED = r"(?:password|passwd|pwd|secret|token|api[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?"
_SECRET = rf"(?i:(?<!\p{{L}}){_ASSIGNED})[\w+/.-]{{8,}}"
_ACCESS_KEY = r"(?<![\p{L}\d])AKIA[A-Z0-9]{16}(?![\p{L}\d])"
_LISTED = " ".join(GIVEN_NAMES).split()
# Sorted by their first letters, names are told from other words after few comparisons.
_NAMES = "|".join(f"{first}(?:{'|'.join(n[1:] for n in _LISTED if n[0] == first)})" for first in sorted({n[0] for n in _LISTED}))
_GIVEN = rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{_NAMES})(?= \p{{Lu}}\p{{Ll}})"
_SURNAME = rf"\p{{Lu}}(?<=(?<!\p{{L}})(?:{_NAMES}|{TITLES}) \p{{Lu}})\p{{Ll}}++"
# Cheap signs of an entity, one of which every text with one has: most texts are done with these.
_SIGN = "[0-9@=:]|AKIA"
_NAME_SIGN = rf"(?=[A-ZА-Я])(?<!\p{{L}})(?:{_NAMES}|{TITLES}) \p{{Lu}}\p{{Ll}}"
ENTITY = "|".join((_EMAIL, _SECRET, _ACCESS_KEY, _ACCOUNT, _LONG_ADDRESS, _ADDRESS, _SOCIAL, _PHONE, _CARD, _GIVEN, _SURNAME))
#: After so many collisions a surrogate need no longer keep the length of its parts.
PATIENCE = 6
KEY_SETTING = "spark.tablelens.surrogate.key"


def _kind(m: Column) -> Column:
    """What a mention found by ``ENTITY`` is."""
    digits = F.length(F.regexp_replace(m, r"\D", ""))
    return (
        F.when(m.rlike(rf"^{_EMAIL}$"), "email")
        .when(m.rlike(rf"^{_SECRET}$"), "secret")
        .when(m.rlike(r"^AKIA[A-Z0-9]{16}$"), "access key")
        .when(m.rlike(r"^\d+(\.\d+){3}$"), "address")
        .when(m.rlike(r"^[A-Z]{2}\d\d[A-Z0-9 ]+$"), "account")
        .when(m.rlike("^[0-9a-fA-F]{4}:[0-9a-fA-F:]+$"), "long address")
        .when(m.rlike(r"^\d{3}-\d\d-\d{4}$"), "social security number")
        .when(m.rlike(r"^[\d +()./-]+$"), F.when(digits < 13, "phone").when(m.startswith("+"), "phone").otherwise("card"))
        .when(m.isin(*_LISTED), "given name")
        .otherwise("surname")
    )


def _identity(kind: Column, m: Column) -> Column:
    """The same for all ways to write one entity."""
    digits = F.regexp_replace(m, r"\D", "")
    return (
        F.when(kind == "email", F.lower(m))
        .when(kind == "secret", F.regexp_replace(m, rf"^(?i:{_ASSIGNED})", ""))
        .when(kind == "phone", F.regexp_replace(F.regexp_replace(m, f"^{_COUNTRY}", ""), r"\D|^\D*0+", ""))
        .when(kind == "account", F.replace(m, F.lit(" "), F.lit("")))
        .when(kind == "long address", F.lower(m))
        .when(kind == "card", digits)
        .otherwise(m)
    )


def _luhn(digits: Column) -> Column:
    """The Luhn sum of a row of digits whose last one is the check digit."""
    turned = F.split(F.reverse(digits), "")
    worth = F.transform(turned, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(worth, F.lit(0), lambda a, b: a + b)


def _account_rest(account: Column) -> Column:
    """An account number's remainder by 97, its first four characters read last and letters as 10 to 35: 1 if valid."""
    turned = F.split(F.concat(F.substring(account, 5, 40), F.left(account, F.lit(4))), "")
    worth = lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)
    return F.aggregate(turned, F.lit(0), lambda rest, c: (rest * F.when(c.rlike("[0-9]"), 10).otherwise(100) + worth(c)) % 97)


def _valid(kind: Column, entity: Column) -> Column:
    """False for long numbers whose check digits show that they are something else."""
    return F.when(kind == "card", _luhn(entity) % 10 == 0).when(kind == "account", _account_rest(entity) == 1).otherwise(True)


def _cards_apart(text: Column) -> Column:
    """The text with an ``_EDGE`` on either side of valid card numbers that stand beside other digits, such as a date."""
    longer = F.regexp_extract_all(text, F.lit(rf"(?<![\d+])(?=({_PRINTED}(?:[ -]\d{{1,3}})?)(?!\d))"), F.lit(1))
    printed = F.regexp_extract_all(text, F.lit(rf"(?<![\d+])(?=({_PRINTED})(?!\d))"), F.lit(1))
    valid = lambda m: (F.length(F.regexp_replace(m, r"\D", "")) <= 19) & (_luhn(F.regexp_replace(m, r"\D", "")) % 10 == 0)
    cards = F.array_distinct(F.zip_with(longer, printed, lambda a, b: F.when(valid(a), a).when(valid(b), b)))
    apart = lambda t, card: F.regexp_replace(t, F.concat(F.lit(r"(?<![\d+])"), card, F.lit(r"(?!\d)")), F.concat(F.lit(_EDGE), card, F.lit(_EDGE)))
    return F.when(text.rlike(_CROWDED) & ~text.contains(_EDGE), F.aggregate(F.filter(cards, lambda c: c.isNotNull()), text, apart)).otherwise(text)


def _drawn(seed: Column, i: Column | int, among: int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(i) if isinstance(i, int) else i), F.lit(among)).cast("int")


def _masked(text: Column, seed: Column, hexadecimal: Column) -> Column:
    """Each digit and letter replaced by one of its script and case; hexadecimal digits stay such."""

    def letter(c: Column, i: Column, first: str, among: int | Column) -> Column:
        return F.char(F.lit(ord(first)) + F.pmod(F.xxhash64(seed, i), among if isinstance(among, Column) else F.lit(among)))

    # Letters outside ASCII are cut from their alphabet, as char() makes ASCII only.
    def other(i: Column, alphabet: str) -> Column:
        return F.substring(F.lit(alphabet), _drawn(seed, i, len(alphabet)) + 1, F.lit(1))

    few = F.when(hexadecimal, 6).otherwise(26)
    mask = lambda c, i: (
        F.when(c.rlike("[0-9]"), letter(c, i, "0", 10))
        .when(c.rlike("[A-Z]"), letter(c, i, "A", few))
        .when(c.rlike(r"\p{IsCyrillic}"), other(i, "абвгдежзиклмнопрстуфхцчшэюя"))
        .when(c.rlike(r"\p{IsGreek}"), other(i, "αβγδεζηθικλμνξοπρστυφχψω"))
        .when(c.rlike(r"\p{L}"), letter(c, i, "a", few))
        .otherwise(c)
    )
    return F.array_join(F.transform(F.split(text, ""), mask), "")


def _surname(m: Column, seed: Column, turn: Column) -> Column:
    """Syllables of the name's script, with the ending that tells a woman's name from a man's."""

    def built(syllables: list[str]) -> Column:
        listed = F.array(*map(F.lit, syllables))
        return F.array_join(F.transform(F.sequence(F.lit(1), turn.cast("int") + 3), lambda i: F.get(listed, _drawn(seed, i, len(syllables)))), "")

    ending = F.regexp_extract(m, "(ová|ova|eva|ska|ski|ова|ева|ская|ский|ов|ев)$", 1)
    return F.concat(F.initcap(F.when(m.rlike(r"\p{IsCyrillic}"), built(CYRILLIC_SYLLABLES)).otherwise(built(LATIN_SYLLABLES))), ending)


def _surrogate(kind: Column, entity: Column, turn: Column, key: str) -> Column:
    """The ``turn``-th surrogate that an entity may have."""
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, entity, turn.cast("string")), 256)
    masked = _masked(entity, seed, entity.rlike("^[0-9a-fA-F]+$"))
    top = F.regexp_extract(entity, r"\.(com|net|org)$", 1)
    label = F.split_part(F.split_part(masked, F.lit("@"), F.lit(2)), F.lit("."), F.lit(1))
    host = F.concat(label, F.left(F.translate(seed, "0123456789", "ghijklmnop"), F.lit(2) * turn))  # longer if taken
    email = F.concat(F.split_part(masked, F.lit("@"), F.lit(1)), F.lit("@"), host, F.lit(".example."), F.when(top == "", "com").otherwise(top))
    octet = lambda o, i: (
        F.when(turn >= PATIENCE, 1 + _drawn(seed, i, 254))
        .when(F.length(o) == 1, 1 + _drawn(seed, i, 9))
        .when(F.length(o) == 2, 10 + _drawn(seed, i, 90))
        .otherwise(100 + _drawn(seed, i, 155))
    ).cast("string")
    phone = F.concat((2 + _drawn(seed, -1, 8)).cast("string"), F.substring(masked, 2, 2), (2 + _drawn(seed, -2, 8)).cast("string"), F.substring(masked, 5, 20))
    body = F.concat(F.left(entity, F.lit(1)), F.substring(masked, F.lit(2), F.length(entity) - 2))
    card = F.concat(body, F.pmod(-_luhn(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))
    country, number = F.left(entity, F.lit(2)), F.substring(masked, 5, 40)
    account = F.concat(country, F.lpad((98 - _account_rest(F.concat(country, F.lit("00"), number))).cast("string"), 2, "0"), number)
    groups = F.concat(F.left(entity, F.lit(4)), F.regexp_replace(F.left(seed, F.lit(28)), "(.{4})", ":$1"))
    social = F.concat_ws("-", (100 + _drawn(seed, -1, 500)).cast("string"), (10 + _drawn(seed, -2, 90)).cast("string"), (1000 + _drawn(seed, -3, 9000)).cast("string"))
    given = F.create_map(*(F.lit(x) for pair in _given_surrogates(key).items() for x in pair))
    return (
        F.when(kind == "email", email)
        .when(kind == "address", F.array_join(F.transform(F.split(entity, r"\."), octet), "."))
        .when(kind == "phone", phone)
        .when(kind == "card", card)
        .when(kind == "account", account)
        .when(kind == "long address", F.when(turn >= PATIENCE, groups).otherwise(F.concat(F.left(entity, F.lit(4)), F.substring(_masked(entity, seed, F.lit(True)), 5, 40))))
        .when(kind == "social security number", social)
        .when(kind == "access key", F.concat(F.lit("AKIA"), F.substring(masked, 5, 16)))
        .when(kind == "given name", given[entity])
        .when(kind == "surname", _surname(entity, seed, turn))
        .otherwise(masked)
    )


def _given_surrogates(key: str) -> dict[str, str]:
    """Each given name's successor in a keyed order of the names of its gender and script."""
    found = {}
    for names in GIVEN_NAMES:
        order = sorted(names.split(), key=lambda n: hashlib.sha256(f"{key}\x1f{n}".encode()).digest())
        found |= dict(zip(order, order[1:] + order[:1], strict=True))
    return found


def _written(kind: Column, mention: Column, surrogate: Column) -> Column:
    """A surrogate written as the mention of its entity is."""
    digits = F.regexp_replace(mention, r"\D", "")
    all_digits = F.concat(F.left(digits, F.length(digits) - F.length(surrogate)), surrogate)
    numbered = F.array_join(F.zip_with(F.split(mention, r"\d"), F.split(all_digits, ""), lambda gap, d: F.concat(gap, F.coalesce(d, F.lit("")))), "")
    return (
        F.when(kind.isin("phone", "card"), numbered)
        .when(kind == "secret", F.concat(F.regexp_extract(mention, rf"^(?i:{_ASSIGNED})", 0), surrogate))
        .when((kind == "account") & mention.contains(" "), F.trim(F.regexp_replace(surrogate, "(.{4})", "$1 ")))
        .when((kind == "email") & (mention == F.upper(mention)), F.upper(surrogate))
        .otherwise(surrogate)
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``entity`` and ``surrogate`` of distinct entities, all surrogates of a kind distinct and new.

    Entities whose surrogate is taken, or is itself an entity, draw again until none is left.
    """
    spark = entities.sparkSession
    entities = write_result(spark, entities, "entities")
    open_, settled, turn = entities, None, 0
    while True:
        drawn = write_result(spark, open_.withColumn("surrogate", _surrogate(F.col("kind"), F.col("entity"), F.lit(turn), key)), "surrogates")
        fresh = drawn.join(entities.select("kind", F.col("entity").alias("surrogate")), ["kind", "surrogate"], "left_anti")
        if settled is not None:
            fresh = fresh.join(settled, ["kind", "surrogate"], "left_anti")
        given = drawn.where("kind = 'given name'")  # a permutation of known names
        won = fresh.where("kind <> 'given name'").groupBy("kind", "surrogate").agg(F.min("entity").alias("entity"))
        won = won.unionByName(given)
        settled = write_result(spark, won if settled is None else settled.unionByName(won), "surrogates")
        open_ = write_result(spark, drawn.drop("surrogate").join(settled, ["kind", "entity"], "left_anti"), "entities")
        if open_.isEmpty():
            return settled
        turn += 1


def replace_entities(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_col`` and their number in ``n_replaced``, which replaces any of that name.

    Texts that are null, empty or without entities stay as they are, with 0 replacements; so do
    long numbers that fail the check digits of cards and accounts.  Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() != "n_replaced"))
    text = F.col(f"`{text_col}`")
    searched = _cards_apart(text)
    mentions = F.regexp_extract_all(searched, F.lit(ENTITY), F.lit(0))
    has_one = F.coalesce((text.rlike(_SIGN) | text.rlike(_NAME_SIGN)) & text.rlike(ENTITY), F.lit(False))
    listed, written_ = free_name(docs, "mentions"), free_name(docs, "written")
    # The search costs more than all else, so texts are written with what it found in them.
    found = write_result(spark, docs.withColumn(listed, F.when(has_one, mentions)), "searched-texts")
    has_mentions = F.coalesce(F.size(listed) > 0, F.lit(False))
    lists = write_result(spark, found.where(has_mentions).select(F.col(listed).alias("mentions")).distinct(), "mentions")
    each = lists.select("mentions", F.posexplode("mentions").alias("at", "mention"))
    forms = each.select("mention").distinct().withColumn("kind", _kind(F.col("mention")))
    forms = forms.withColumn("entity", _identity(F.col("kind"), F.col("mention"))).where(_valid(F.col("kind"), F.col("entity")))
    forms = write_result(spark, forms, "mention-forms")
    known = assign_surrogates(forms.select("kind", "entity").distinct(), key)
    written = forms.join(known, ["kind", "entity"]).select("mention", _written(F.col("kind"), F.col("mention"), F.col("surrogate")).alias("written"))
    replaced = each.join(written, "mention", "left").groupBy("mentions").agg(
        F.array_sort(F.collect_list(F.struct("at", F.coalesce("written", "mention").alias("written")))).alias(written_),
        F.count("written").cast("int").alias("n_replaced"),
    ).withColumnRenamed("mentions", listed)
    gaps = F.split(searched, ENTITY)
    gaps = F.when(text.contains(_EDGE), gaps).otherwise(F.transform(gaps, lambda gap: F.replace(gap, F.lit(_EDGE), F.lit(""))))
    whole = F.array_join(F.zip_with(gaps, F.col(f"{written_}.written"), lambda gap, w: F.concat(gap, F.coalesce(w, F.lit("")))), "")
    changed = found.where(has_mentions).join(replaced, listed)
    changed = changed.withColumn(text_col, whole).select(*(F.col(f"`{c}`") for c in docs.columns), "n_replaced")
    return found.where(~has_mentions).drop(listed).withColumn("n_replaced", F.lit(0)).unionByName(changed)


def session_key(spark: SparkSession) -> str:
    """The secret that surrogates follow from, ``spark.tablelens.surrogate.key``: whoever knows it can link them to entities.

    Where it is not set, the session draws one of its own.  Surrogates then agree within the
    session, but nobody can link them to entities or repeat them later.
    """
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def documents_with_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text with surrogates for personal data and secrets, and how many there are."""
    return replace_entities(read(spark, sf_dir, "documents").select("doc_id", "text"), session_key(spark))
