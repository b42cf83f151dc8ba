"""Replace personal data by made-up data of the same kind.

E-mail and IP addresses, card and phone numbers and names of people are found by pattern and replaced by
surrogates that depend on a secret key: letters become letters of the same case and script, digits become
digits, separators stay, card numbers keep a valid check digit, and given names are exchanged for names of
the same gender and script.  One entity has one surrogate in the whole corpus, so texts still tell who is
who, and two entities never share one: surrogates that meet each other or a real entity are drawn again.
People are found by a known given name, a title or words that introduce a name; where their text mentions
them by given name or surname alone, that part of the surrogate stands in.

Everything runs as DataFrame expressions.  A surrogate is a function of key, entity and number of draws,
so only the few entities that were drawn again are ever joined to documents.
"""

from __future__ import annotations

import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tandem.llm.secrets import split_at
from tandem.llm.words import bounded, keyed_texts, once, unused_name
from tandem.session import materialize

#: Common given names by script and gender.
GIVEN_NAMES = {
    "Latin, female": (
        "Anna Barbara Carmen Claire Elena Emily Emma Julia Laura Linda Maria Marie Mary Olivia Sarah Sofia Susan Sophie "
        "Alice Amanda Amelia Andrea Angela Birgit Camille Carla Caroline Catherine Charlotte Chloe Christine Claudia Deborah Diana Elisabeth Elizabeth Eva Fatima Franziska Gabriele Grace Hannah Heike Helen Ingrid Isabel Isabella Jane Jennifer Jessica Juliette Karen Katharina Laetitia Lena Lisa Lucia Margaret Martina Michelle Monika Nancy Nicole Patricia Petra Rachel Rebecca Rosa Sabine Sandra Stephanie Susanne Teresa Ursula Valentina Victoria Yasmin Aisha Amina Mei Priya Yuki Xin Leila"
    ).split(),
    "Latin, male": (
        "Antonio Carlos David Hans James John Jean Karl Louis Luis Michael Paul Peter Pierre Robert Thomas Walter William "
        "Adam Ahmed Alejandro Alexander Andreas Andrew Anthony Benjamin Bernd Brian Charles Christian Christopher Claude Daniel Diego Donald Edward Eric Felix Fernando Francisco Frank George Georg Henri Henry Ivan Jacques Javier Jorge Jose Joseph Joshua Juan Kevin Klaus Lukas Manuel Marc Mark Martin Matthew Maximilian Miguel Mohammed Nicolas Oliver Pablo Patrick Pedro Philippe Rafael Richard Samuel Stefan Stephen Steven Timothy Tobias Wolfgang Ali Arjun Chen Hiroshi Kenji Ming Omar Raj Wei Yusuf"
    ).split(),
    "Cyrillic, female": "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    "Cyrillic, male": "Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей".split(),
}

EMAIL = r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[\p{L}0-9-]+(?:\.[\p{L}0-9-]+)+"
ADDRESS = r"(?<![0-9A-Za-z.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9]|[A-Za-z])"
#: Addresses of version 6, in full or with one gap; they hold a digit, unlike words between colons.
LONG_ADDRESS = (
    r"(?<![0-9A-Za-z:.])(?=[A-Fa-f:]*[0-9])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![0-9A-Za-z:])"
)
CARD = r"(?<![0-9A-Za-z])(?:[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,4}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})(?![0-9A-Za-z])"
SOCIAL_SECURITY = r"(?<![0-9A-Za-z-])[0-8][0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])"
#: Words that tell that a plain number is one to call.
CALLED = r"(?<=(?<!\p{L})(?i:call|phone|telephone|tel|mobile|cell|fax|ring|telefon|téléphone|teléfono|телефон)[.:]{0,2} {0,2})"
#: International numbers in any grouping; national ones by an area code in brackets, by hyphens, by a last group of four, by a leading
#: zero, or after a word such as "call".  Groups of three alone are ordinary numbers, such as 12.345.678.
PHONE = (
    r"(?:(?<![0-9A-Za-z])(?:\+[0-9](?:[ ./()-]{0,3}[0-9]){6,14}"
    r"|\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-][0-9]{3,4}|[0-9]{2,4}-[0-9]{3,4}-[0-9]{3,4}|[0-9]{3}[ .]?[0-9]{3,4}[ .][0-9]{4}"
    r"|0[1-9](?:[ .-][0-9]{2}){4}|0[1-9][0-9]{0,2}(?:[ .][0-9]{3,4}){2}|\(?0[1-9][0-9]{1,3}\)?[ /-]{1,3}[0-9]{4,9}|0[1-9][0-9]{7,9})"
    rf"|{CALLED}[0-9]{{3,4}}(?:[ .-]?[0-9]{{3,4}}){{1,2}})(?![0-9A-Za-z])"
)
#: Country code of an international number.
COUNTRY = r"^\+(?:[0-9]{1,3}(?=[ .(-])|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"

NAME = r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
TITLE = r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Professor|Herr|Herrn|Frau|Monsieur|Madame|Mme|Mlle|Señor|Señora|Sr|Sra|Don|Doña|Господин|Госпожа|господин|госпожа)\.? "
INTRODUCED = r"(?:[Mm]y name is|I am|I'm|[Nn]ame:|[Aa]uthor:|[Cc]ontact:?|[Dd]ear|[Ss]igned,?|[Rr]egards,|[Ss]incerely,|[Ii]ch heiße|[Jj]e m'appelle|[Mm]e llamo|[Мм]еня зовут)[ \n]"
#: A known given name and a surname, what follows a title, or two names that are introduced as such.
PERSON = (
    r"(?<!\p{L})(?=\p{Lu})(?:(?:" + "|".join(n for names in GIVEN_NAMES.values() for n in names) + rf") {NAME}"
    rf"|(?<=(?<!\p{{L}}){TITLE})(?!{TITLE}){NAME}(?: {NAME})?|(?<=(?<!\p{{L}}){INTRODUCED})(?!{TITLE}){NAME} {NAME})(?!\p{{L}})"
)

ENTITY = f"{EMAIL}|{ADDRESS}|{LONG_ADDRESS}|{CARD}|{SOCIAL_SECURITY}|{PHONE}|{PERSON}"
#: What every text with an entity holds; quick to look for.
HINT = r"[0-9@]|" + PERSON

#: Letters that stand in for each other, by script: vowels, then consonants.  Capitals follow from them.
LETTERS = [
    "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåæèéêëìíîïòóôõöøœùúûüýÿ", "çñšžřčćłńśźż",
    "αεηιουωάέήίόύώϊϋΐΰ", "βγδζθκλμνξπρσςτφχψ", "аеёиоуыэюяіїє", "бвгджзйклмнпрстфхцчшщъьґ",
]
ALPHABETS = ["0123456789", *LETTERS, *("".join(dict.fromkeys(c.upper() for c in letters if len(c.upper()) == 1)) for letters in LETTERS)]


def _number(key: str, *parts: Column) -> Column:
    """A number from 0 to 2^60 that only the key's owner can work out from ``parts``."""
    inner = F.sha2(F.concat_ws("\x1f", F.lit(key), *parts), 256)
    return F.conv(F.substring(F.sha2(F.concat(F.lit(key), inner), 256), 1, 15), 16, 10).cast("long")


def _disguised(string: Column, key: str, seed: Column) -> Column:
    """``string`` with every letter and digit exchanged for one of its alphabet; letters of other scripts become Latin ones."""

    def exchanged(char: Column, place: Column) -> Column:
        number, out = _number(key, seed, place.cast("string")), char
        for alphabet in ALPHABETS:
            other = F.substring(F.lit(alphabet), (number % len(alphabet) + 1).cast("int"), F.lit(1))
            out = F.when(F.lit(alphabet).contains(char), other).otherwise(out)
        rest = F.substring(F.lit(LETTERS[1]), (number % len(LETTERS[1]) + 1).cast("int"), F.lit(1))
        return F.when(~F.lit("".join(ALPHABETS)).contains(char) & char.rlike(r"\p{L}"), rest).otherwise(out)

    return F.array_join(F.transform(F.split(string, ""), exchanged), "")


def _with_check_digit(card: Column) -> Column:
    """``card`` with its last digit chosen so that the Luhn sum is a multiple of ten."""
    digits = F.reverse(F.split(F.regexp_replace(F.substring(card, F.lit(1), F.char_length(card) - 1), "[^0-9]", ""), ""))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda a, b: a + b)
    return F.concat(F.substring(card, F.lit(1), F.char_length(card) - 1), F.pmod(-total, F.lit(10)).cast("string"))


def _given_name(name: Column, key: str) -> Column:
    """Another name of the same list, where different names stay different; a name on no list is disguised.

    The key puts each list in an order of its own, and each name becomes the next one.  So a name that became known tells
    nothing about the others.
    """
    out = _disguised(name, key, name)
    for names in GIVEN_NAMES.values():
        order = sorted(names, key=lambda n: hmac.digest(key.encode(), n.encode(), "sha256"))
        place = F.array_position(F.array(*map(F.lit, order)), name)
        following = F.array(*map(F.lit, order[1:] + order[:1]))
        out = F.when(place > 0, F.element_at(following, F.greatest(place, F.lit(1)).cast("int"))).otherwise(out)
    return out


def surrogate(entity: Column, key: str, draw: Column) -> Column:
    """What stands in for ``entity`` at the given draw, counted from 0."""
    seed = F.sha2(F.concat_ws("\x1f", entity, draw.cast("string")), 256)
    return once(seed, lambda seed: _surrogate(entity, key, draw, seed))


def _surrogate(entity: Column, key: str, draw: Column, seed: Column) -> Column:
    octets = F.transform(F.split(entity, r"\."), lambda _, i: (_number(key, seed, i.cast("string")) % 254 + 1).cast("string"))
    surname = F.substring_index(entity, " ", -1)
    mailbox, domain = F.substring_index(entity, "@", 1), F.substring_index(entity, "@", -1)
    country = F.regexp_extract(entity, COUNTRY, 0)
    rest = F.substring(entity, F.char_length(country) + 1, F.char_length(entity))
    # Short names have few surrogates of their length: later draws are longer.
    longer = F.concat(surname, F.repeat(F.substring(surname, 2, 2), (draw / 5).cast("int")))
    new_surname = _disguised(longer, key, F.concat_ws("\x1f", surname, draw.cast("string")))
    groups = F.transform(F.split(entity, ":"), lambda g, i: F.substring(F.sha2(F.concat_ws("\x1f", F.lit(key), seed, i.cast("string")), 256), F.lit(1), F.char_length(g)))
    return (
        F.when(entity.contains("@"), F.concat(_disguised(mailbox, key, seed), F.lit("@"), _disguised(F.regexp_replace(domain, r"\.[^.]*$", ""), key, domain), F.lit("."), F.substring_index(domain, ".", -1)))
        .when(entity.rlike(f"^(?:{ADDRESS})$"), F.array_join(octets, "."))
        .when(entity.contains(":"), F.array_join(groups, ":"))
        .when(entity.rlike(f"^(?:{CARD})$"), _with_check_digit(_disguised(entity, key, seed)))
        .when(entity.rlike("[0-9]"), F.concat(country, _disguised(rest, key, seed)))
        .when(entity.contains(" "), F.concat(_given_name(F.substring_index(entity, " ", 1), key), F.lit(" "), new_surname))
        .otherwise(new_surname)
    )


def _mentions(text: Column) -> Column:
    """The entities in ``text``, repeats included."""
    return F.when(text.rlike(HINT), F.filter(split_at(text, ENTITY), lambda _, i: i % 2 == 1)).otherwise(F.array().cast("array<string>"))


def _people(text: Column, stand_in) -> Column:
    """``name, other`` for the people in ``text``: full names, then their parts, then names that stand alone."""
    people = F.array_distinct(F.filter(_mentions(text), lambda m: ~m.rlike("[0-9@]")))
    pairs = F.transform(people, lambda p: F.struct(p.alias("name"), stand_in(p).alias("other")))

    def part(which: int):
        return lambda p: F.struct(F.substring_index(p["name"], " ", which).alias("name"), F.substring_index(p["other"], " ", which).alias("other"))

    def with_parts(pairs: Column) -> Column:
        full = F.filter(pairs, lambda p: p["name"].contains(" "))
        alone = F.filter(pairs, lambda p: ~p["name"].contains(" "))
        return F.concat(full, F.transform(full, part(-1)), F.transform(full, part(1)), alone)

    return once(pairs, with_parts)


def redrawn(entities: DataFrame, key: str, most: int = 50) -> DataFrame:
    """``entity, draw`` for the entities (distinct, in column ``entity``) whose first surrogate was taken.

    A surrogate is taken if it is itself an entity, or if an entity that was drawn fewer times, or that
    sorts first, has it.  Fails if draws are still needed after ``most`` turns.
    """
    drawn = materialize(entities.select("entity", F.lit(0).alias("draw"), surrogate(F.col("entity"), key, F.lit(0)).alias("other")), "surrogates")
    for _ in range(most):
        real = drawn.join(entities.select(F.col("entity").alias("other")), "other", "left_semi").select("entity")
        shared = drawn.groupBy("other").agg(F.min(F.struct("draw", "entity")).alias("first"), F.count("*").alias("n")).where("n > 1")
        later = drawn.join(shared, "other").where("entity != first.entity").select("entity")
        again = materialize(real.unionByName(later).distinct(), "surrogate-collisions")
        if again.isEmpty():
            return drawn.where("draw > 0").select("entity", "draw")
        hit = drawn.join(again.withColumn("hit", F.lit(1)), "entity", "left").withColumn("draw", F.col("draw") + F.coalesce("hit", F.lit(0)))
        new = F.when(F.col("hit") == 1, surrogate(F.col("entity"), key, F.col("draw"))).otherwise(F.col("other"))
        drawn = materialize(hit.select("entity", "draw", new.alias("other")), "surrogates")
    raise RuntimeError(f"surrogates still collide after {most} draws")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` (``doc_id, text`` and more), all rows and columns, with surrogates in ``text``.

    Texts without personal data, null ones included, stay exactly as they are; in the others the control
    character U+0001 becomes U+0002.  Repeated rows stay equal.  Reruns with the same key and rows agree.
    """
    found = keyed_texts(docs).select("doc_id", "text_key", F.explode(_mentions(F.col("text"))).alias("entity"))
    entities = materialize(found.select("entity").distinct(), "entities")
    exceptions = materialize(redrawn(entities, key), "redrawn-entities")
    text = F.col("text")
    draws = unused_name(docs, "draws")
    if exceptions.isEmpty():
        known = docs.withColumn(draws, F.lit(None).cast("map<string,int>"))
    else:
        listed = found.join(bounded(exceptions), "entity").groupBy("doc_id", "text_key").agg(
            F.map_from_entries(F.collect_set(F.struct("entity", "draw"))).alias(draws)
        )
        text_key = F.xxhash64(docs["text"])
        listed = bounded(listed.withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"}))
        known = docs.join(listed, docs["doc_id"].eqNullSafe(listed["_doc_id"]) & (text_key == listed["_text_key"]), "left")
        known = known.select(*(docs[c] for c in docs.columns), draws)

    def stand_in(entity: Column) -> Column:
        return surrogate(entity, key, F.coalesce(F.element_at(F.col(draws), entity), F.lit(0)))

    def replaced(people: Column) -> Column:
        names = F.array_join(F.transform(people, lambda p: p["name"]), "|")
        again = F.when(F.size(people) > 0, F.concat(F.lit(r"|(?<!\p{L})(?:"), names, F.lit(r")(?!\p{L})"))).otherwise("")
        other = lambda part: F.coalesce(F.get(F.filter(people, lambda p: p["name"] == part), F.lit(0))["other"], stand_in(part))
        parts = split_at(text, F.concat(F.lit(ENTITY), again))
        return F.array_join(F.transform(parts, lambda part, i: F.when(i % 2 == 1, other(part)).otherwise(part)), "")

    new = F.when(text.rlike(HINT) & text.rlike(ENTITY), once(_people(text, stand_in), replaced))
    return known.withColumn("text", F.coalesce(new, text)).drop(draws)
