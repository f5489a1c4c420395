"""Replacing personal data and secrets by consistent stand-ins.

Emails, phone, card and social-security numbers, IPv4 addresses, secrets and
names behind a form of address are found by one regular expression; a name found
once in a text is replaced wherever the text repeats a part of it.  Numbers that
fail the card checksum are no cards and stay.  Each entity gets a surrogate of its own kind: digits stay digits in the same layout, card numbers
keep a valid check digit, names keep their gender and script.  Surrogates come
from a keyed digest of the entity, so one entity has the same surrogate in every
text, whatever its layout, and nobody without the key can recompute it.

Surrogates are checked against each other and against every entity found.  On a
collision all but one of the entities draw again, until different entities have
different surrogates and none is an entity of the texts.  Short values have few
surrogates of their own length, so after some draws each further one is longer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.columns import let
from tablecheck.llm.tables import broadcast_below, read, settle

# Forms of address by the gender they tell.
MASCULINE = ("Mr", "Sir", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Don", "Signor", "г-н", "господин", "κύριος")
FEMININE = ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Mademoiselle", "Señora", "Sra", "Señorita", "Doña", "Signora", "г-жа", "госпожа", "κυρία")
NEUTRAL = ("Dr.", "Prof.", "Professor", "Professorin", "Rev.", "д-р")

# Patterns begin with a cheap test of what they need, since nearly every word of a text fails it.
_ADDRESS = rf"(?=[{''.join(sorted({form[0] for form in MASCULINE + FEMININE + NEUTRAL}))}])(?:(?:{'|'.join(MASCULINE + FEMININE)})\.?[ ]|(?:{'|'.join(NEUTRAL).replace('.', chr(92) + '.')})[ ]){{1,3}}"
_NAME = r"\p{Lu}[\p{L}'’-]+"
# A label's key word ends where a word does, also in camel case: "token", "tokenValue", but not "tokenizer".
_LABEL = r"(?=[\p{L}\p{N}])(?=[\w-]++[\"']?[ ]?[=:])[\w-]{0,40}(?i:passw(?:or)?d|passwort|pwd|secret|token|api[_-]?key|access[_-]?key)(?:(?!\p{L})|(?=\p{Lu}\p{Ll}))[\w-]{0,20}[\"']?[ ]?[=:][ ]?[\"']?"
_EMAIL = r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
_IPV4 = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
_SSN = r"\d{3}-\d{2}-\d{4}(?![\w-])"
_CARD = r"(?:\d{13,19}|(?:\d{4}[ -]){3}\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w])"
_PHONE = r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}|(?<!\d\.)(?:1[ .-])?(?:\(\d{3}\)[ ]?|\d{3}[.-])\d{3}[ .-]\d{4})(?![\w])"
_KEY_ID = r"(?:AKIA|ASIA)[0-9A-Z]{16}(?![\w])"
_SECRET = r"(?=[^\s\"',;]*[\p{L}\p{N}])[^\s\"',;]{6,}"  # signs alone, such as asterisks, hide a secret already

# All entities begin where a word does, which most positions of a text fail at once.
# An email begins with all that can belong to it, and no number is the end of a decimal or dotted one.
ENTITY = (
    r"(?<![\p{L}\p{N}])(?:"
    + "|".join((
        r"(?<![_.%+-])" + _EMAIL, rf"(?=[\d+(])(?:(?<!\d\.)(?:{_IPV4}|{_SSN}|{_CARD})|{_PHONE})", _KEY_ID, _LABEL + _SECRET,
        _ADDRESS + _NAME + rf"(?:[ ]{_NAME})?",
    ))
    + ")"
)

# A word that may repeat a name; a possessive ending is no part of it.
_MENTION = r"(?<![\p{L}\p{N}])\p{Lu}[\p{L}'’-]+?(?=['’]s(?!\p{L})|[^\p{L}'’-]|\z)"

# Lists of entities with a changed surrogate are broadcast up to this number.
BROADCAST_ROWS = 100_000

# So many draws keep the length of a number or secret.
DRAWS_IN_LENGTH = 3

# Consonants and vowels of invented names, by script.
_SOUNDS = {"Latin": ("bdfgklmnprstvz", "aeiou"), "Cyrillic": ("бвгдзклмнпрст", "аеиоу"), "Greek": ("βγδκλμνπρστ", "αειου")}
# Of masculine and feminine names, those of unknown gender, and family names.
_ENDINGS = {"Latin": ("o", "a", "i", "en"), "Cyrillic": ("ий", "ия", "и", "енко"), "Greek": ("ος", "α", "ι", "ίδης")}


def _draw(digest: Column, place: Column, n: int) -> Column:
    """A number below ``n`` for a place in a surrogate."""
    return F.pmod(F.xxhash64(digest, place), F.lit(n)).cast("int")


def _one_of(letters: str, digest: Column, place: Column) -> Column:
    return F.substring(F.lit(letters), _draw(digest, place, len(letters)) + 1, F.lit(1))


def _parse(entity: Column) -> Column:
    """Struct of ``kind``, ``before`` (kept text), ``core`` and ``parts``: the values, free of layout, that get surrogates."""
    whole = lambda pattern: entity.rlike(rf"\A(?:{pattern})\z")
    kind = (
        F.when(whole(_EMAIL), "email").when(whole(_IPV4), "ip").when(whole(_SSN), "ssn")
        .when(whole(_CARD), F.when(F.call_function("luhn_check", F.regexp_replace(entity, r"\D", "")), "card").otherwise("number"))
        .when(whole(_PHONE), "phone").when(whole(_KEY_ID), "secret").when(entity.rlike(r"\A" + _ADDRESS + _NAME), "person").otherwise("secret")
    )

    def described(kind: Column) -> Column:
        label = F.when(kind == "person", F.regexp_extract(entity, r"\A" + _ADDRESS, 0)).when(
            kind == "secret", F.regexp_extract(entity, r"\A" + _LABEL, 0)
        ).otherwise("")
        title = lambda forms: label.rlike(rf"(?:^|[ ])(?:{'|'.join(forms)})\b")

        def split(before: Column) -> Column:
            core = F.substring(entity, F.length(before) + 1, F.length(entity))
            words = F.split(core, " ")
            given = F.when(title(FEMININE), "given feminine").when(title(MASCULINE), "given masculine").otherwise("given neutral")
            named = F.transform(
                words, lambda w, i: F.struct(F.when(i == F.size(words) - 1, "family").otherwise(given).alias("kind"), w.alias("value"))
            )
            value = F.when(kind == "email", F.lower(core)).when(kind.isin("phone", "card", "ssn"), F.regexp_replace(core, r"\D", "")).otherwise(core)
            parts = F.when(kind == "person", named).when(kind != "number", F.array(F.struct(kind.alias("kind"), value.alias("value")))).otherwise(F.array().cast("array<struct<kind:string,value:string>>"))
            return F.struct(kind.alias("kind"), before.alias("before"), core.alias("core"), parts.alias("parts"))

        return let(label, split)

    return let(kind, described)


def _name(kind: Column, value: Column, digest: Column, attempt: Column) -> Column:
    """An invented name in the script of ``value``; each new attempt makes it a syllable longer."""

    def in_script(script: str) -> Column:
        consonants, vowels = _SOUNDS[script]
        masculine, feminine, neutral, family = _ENDINGS[script]
        syllables = F.transform(
            F.sequence(F.lit(1), attempt + 3),
            lambda i: F.concat(_one_of(consonants, digest, 2 * i), F.when(i < attempt + 3, _one_of(vowels, digest, 2 * i + 1)).otherwise("")),
        )
        ending = F.when(kind == "family", family).when(kind == "given feminine", feminine).when(kind == "given masculine", masculine).otherwise(neutral)
        return F.initcap(F.concat(F.array_join(syllables, ""), ending))

    return F.when(value.rlike(r"\p{IsCyrillic}"), in_script("Cyrillic")).when(value.rlike(r"\p{IsGreek}"), in_script("Greek")).otherwise(in_script("Latin"))


def _with_check_digit(number: Column) -> Column:
    """``number`` with its last digit replaced by the one that makes the card checksum right."""
    n = F.length(number)

    def weighed(i: Column) -> Column:
        digit = F.substring(number, n - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit))

    total = F.aggregate(F.transform(F.sequence(F.lit(1), n - 1), weighed), F.lit(0), lambda a, b: a + b)
    return F.concat(F.substring(number, F.lit(1), n - 1), F.pmod(-total, F.lit(10)).cast("string"))


def surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The surrogate of an entity's value, free of layout, at the given attempt."""

    def made(digest: Column) -> Column:
        def same_class(text: Column) -> Column:
            return F.array_join(
                F.transform(
                    F.split(text, ""),
                    lambda c, i: F.when(c.rlike(r"\p{N}"), _one_of("0123456789", digest, i))
                    .when(c.rlike("[a-f]"), _one_of("abcdef", digest, i))
                    .when(c.rlike("[g-z]"), _one_of("ghijklmnopqrstuvwxyz", digest, i))
                    .when(c.rlike("[A-Z]"), _one_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ", digest, i))
                    .when(c.rlike(r"\p{IsCyrillic}"), _one_of("абвгдежзиклмнопрстуфхцчшэюя", digest, i))
                    .when(c.rlike(r"\p{IsGreek}"), _one_of("αβγδεζηθικλμνξοπρστυφχψω", digest, i))
                    .when(c.rlike(r"\p{L}"), _one_of("abcdefghijklmnopqrstuvwxyz", digest, i))
                    .otherwise(c),
                ),
                "",
            )

        added = F.repeat(F.lit("0"), F.greatest(attempt - (DRAWS_IN_LENGTH - 1), F.lit(0)))
        longer = F.concat(value, added)
        drawn_after_first = same_class(F.substring(longer, F.lit(2), F.length(longer)))
        rest = F.concat(F.substring(value, 1, 1), drawn_after_first)
        octet = lambda i: _draw(digest, F.lit(i), 256).cast("string")
        never_assigned = (_draw(digest, F.lit(0), 15) + 240).cast("string")
        domain = F.substring(F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit("domain"), F.substring_index(value, "@", -1)), 256), 1, 10)
        more = F.when(attempt > 0, attempt.cast("string")).otherwise("")
        return (
            F.when(kind == "email", F.concat(same_class(F.substring_index(value, "@", 1)), more, F.lit("@"), domain, F.lit(".example.com")))
            .when(kind == "ip", F.concat_ws(".", never_assigned, octet(1), octet(2), octet(3), F.when(added != "", same_class(added))))
            .when(kind == "ssn", F.concat(F.lit("9"), drawn_after_first))  # never issued
            .when(kind == "card", let(rest, _with_check_digit))
            .when(kind == "phone", rest)
            .when(kind == "secret", same_class(longer))
            .otherwise(_name(kind, value, digest, attempt))
        )

    return let(F.sha2(F.concat_ws("\x1f", F.lit(key), kind, value, attempt.cast("string")), 256), made)


def _in_layout(core: Column, digits: Column) -> Column:
    """``core`` with its digits replaced, in order, by ``digits``; those left over follow at the end."""

    def at(c: Column, i: Column) -> Column:
        place = F.length(F.regexp_replace(F.substring(core, F.lit(1), i + 1), r"\D", ""))
        return F.when(c.rlike("[0-9]"), F.substring(digits, place, F.lit(1))).otherwise(c)

    own = F.length(F.regexp_replace(core, r"\D", ""))
    return F.concat(F.array_join(F.transform(F.split(core, ""), at), ""), F.substring(digits, own + 1, F.length(digits)))


def resolve(entities: DataFrame, key: str) -> DataFrame:
    """``entities(kind, value)``, distinct, each with the ``attempt`` whose surrogate is its alone."""
    kept = None
    waiting = settle(entities.withColumn("attempt", F.lit(0)))
    while True:
        drawn = settle(waiting.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), F.col("attempt"), key)))
        first = drawn.groupBy("surrogate").agg(F.min(F.struct("kind", "value", "attempt")).alias("first"))
        free = first.join(entities.select(F.col("value").alias("surrogate")).distinct(), "surrogate", "left_anti")
        if kept is not None:
            free = free.join(kept.select("surrogate"), "surrogate", "left_anti")
        free = settle(free.select("first.*", "surrogate"))
        kept = free if kept is None else settle(kept.unionByName(free))
        waiting = settle(drawn.drop("surrogate").join(free, ["kind", "value"], "left_anti").withColumn("attempt", F.col("attempt") + 1))
        if waiting.isEmpty():
            return kept.select("kind", "value", "attempt")


def _replaced(text: Column, found: Column, attempt: Callable[[Column], Column], key: str) -> Column:
    """``text`` with its entities ``found`` replaced; ``attempt`` gives the attempt of a part of an entity."""

    def stand_in(e: Column) -> Column:
        made = F.transform(e["parts"], lambda p: surrogate(p["kind"], p["value"], attempt(p), key))
        written = F.when(e["kind"].isin("phone", "card", "ssn"), _in_layout(e["core"], F.get(made, F.lit(0)))).otherwise(F.array_join(made, " "))
        return F.when(e["kind"] == "number", e["core"]).otherwise(F.concat(e["before"], written))

    def joined(entities: Column) -> Column:
        people = F.flatten(F.transform(F.filter(entities, lambda e: e["kind"] == "person"), lambda e: e["parts"]))

        def with_names(names: Column) -> Column:
            """The text, with the parts of ``names`` replaced between the entities too."""

            def mentioned(word: Column) -> Column:
                known = F.filter(names, lambda p: p["value"] == word)
                return F.when(F.size(known) > 0, let(F.get(known, F.lit(0)), lambda p: surrogate(p["kind"], p["value"], attempt(p), key))).otherwise(word)

            def renamed(between: Column) -> Column:
                words = F.transform(F.regexp_extract_all(between, F.lit(_MENTION), F.lit(0)), mentioned)
                return F.array_join(F.zip_with(F.split(between, _MENTION, -1), words, lambda b, w: F.concat(b, F.coalesce(w, F.lit("")))), "")

            between = F.split(text, ENTITY, -1)
            between = F.when(F.size(names) > 0, F.transform(between, renamed)).otherwise(between)
            return F.array_join(F.zip_with(between, F.transform(entities, stand_in), lambda b, after: F.concat(b, F.coalesce(after, F.lit("")))), "")

        return let(people, with_names)

    return F.when(F.size(found) > 0, let(F.transform(found, _parse), joined)).otherwise(text)


def _entities(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))


def replace_entities(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with every entity in ``text_col`` replaced by its surrogate; all other columns and texts as they are.

    Null and empty texts stay so.  Repeated rows get equal texts.  The same key
    gives the same surrogates for the same set of texts.
    """
    lists = settle(docs.select(_entities(F.col(text_col)).alias("entities")).where(F.size("entities") > 0).distinct())
    parts = lambda entities: entities.select("entities", F.inline(_parse(F.col("e"))["parts"]))
    exploded = parts(lists.select("entities", F.explode("entities").alias("e")))
    again = settle(resolve(settle(exploded.select("kind", "value").distinct()), key).where("attempt > 0"))

    names = [f"c{i}" for i in range(len(docs.columns))]
    text = F.col(names[docs.columns.index(text_col)])
    rows = docs.toDF(*names).withColumn("found", _entities(text))
    attempt = lambda part: F.lit(0)
    if not again.isEmpty():
        # Texts with an entity that drew again find its attempt by their list of entities.
        redrawn = exploded.join(again, ["kind", "value"]).groupBy("entities").agg(
            F.map_from_entries(F.collect_set(F.struct(F.concat_ws(":", "kind", "value"), "attempt"))).alias("attempts")
        )
        rows = rows.join(broadcast_below(settle(redrawn), BROADCAST_ROWS), F.col("found") == F.col("entities"), "left")
        attempt = lambda part: F.coalesce(F.try_element_at("attempts", F.concat_ws(":", part["kind"], part["value"])), F.lit(0))
    return rows.select(*(_replaced(text, F.col("found"), attempt, key) if c == text_col else F.col(n) for c, n in zip(docs.columns, names))).toDF(*docs.columns)


def documents_with_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, their personal data and secrets replaced by surrogates."""
    return replace_entities(read(spark, sf_dir, "documents"), key="documents")
