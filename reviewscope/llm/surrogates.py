"""Replaces private data in texts by invented data of the same kind and form.

The same value gets the same surrogate in every text, different values get different ones, and
none gets a value that occurs in the texts. Surrogates follow from a secret key.
"""

from __future__ import annotations

import hmac
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.session import materialize

# Common given names by gender and script. A name is replaced by another of its own list.
GIVEN = {
    "latin_f": (
        "Abigail Agnes Alexandra Alexis Alice Alicia Allison Amanda Amber Amelia Amy Ana Andrea Angela Anita Ann Anna Anne Annette Antonia Astrid Audrey Ava "
        "Barbara Beatriz Beth Betty Beverly Birgit Brenda Brigitte Brittany Camille Carla Carmen Carol Caroline Carolyn Catherine Charlotte Cheryl Chloe "
        "Christina Christine Cindy Clara Claudia Cristina Cynthia Danielle Deborah Debra Denise Diana Diane Donna Doris Dorothy Edith Eleanor Elena Elisabeth "
        "Elizabeth Ella Ellen Emily Emma Erika Esther Eva Evelyn Fatima Florence Frances Francesca Gabriela Giulia Gloria Greta Hannah Heather Heidi Helen "
        "Helena Ingrid Irene Isabel Isabella Jacqueline Jane Janet Janice Jennifer Jessica Joan Joanna Johanna Josephine Joyce Juana Judith Judy Julia Juliette "
        "Karen Karin Katharina Katherine Kathleen Kathryn Katie Kelly Kimberly Kristen Laura Lauren Lena Leonie Linda Lisa Lori Louise Lucia Lucy Manon "
        "Margaret Margarita Maria Marie Marilyn Marta Martha Martina Mary Megan Melanie Melissa Mia Michelle Monica Monika Nancy Natalie Nathalie Nicole Nina "
        "Nora Olivia Pamela Patricia Paula Petra Pilar Rachel Rebecca Renate Rosa Rosemary Ruth Sabine Samantha Sandra Sara Sarah Sharon Shirley Silvia Simone "
        "Sofia Sophia Sophie Stephanie Susan Susanne Sylvie Teresa Theresa Ursula Valentina Valerie Vanessa Veronica Victoria Wendy Yvonne Zoe"
    ),
    "latin_m": (
        "Aaron Adam Alain Alan Albert Alberto Alejandro Alex Alexander Alfred Andreas Andrew Anthony Antonio Arthur Austin Benjamin Bernard Bernd Bernhard "
        "Brandon Brian Bruce Bruno Bryan Carl Carlos Charles Christian Christoph Christopher Craig Daniel David Dennis Diego Dieter Dirk Donald Douglas Dylan "
        "Eduardo Edward Enrique Eric Erik Ernst Ethan Eugene Felix Fernando Florian Francisco Frank Franz Fritz Gabriel Gary Georg George Gerald Gerhard "
        "Giovanni Giuseppe Gregory Guillaume Hans Harold Harry Heinrich Helmut Henri Henry Howard Hugo Ian Jack Jacob Jacques James Jan Jason Javier Jean "
        "Jeffrey Jeremy Jerry Jesse Joe Joel Johannes John Jonas Jonathan Jorge Jose Joseph Joshua Juan Juergen Julien Justin Karl Keith Kenneth Kevin Klaus "
        "Kyle Larry Laurent Lawrence Leon Liam Logan Louis Luca Luis Lukas Manuel Marcel Marco Mario Markus Martin Matthew Matthias Max Maximilian Michael "
        "Miguel Mohamed Mohammed Muhammad Nathan Nicholas Nicolas Noah Oliver Oscar Otto Pablo Patrick Paul Pedro Peter Philip Philippe Pierre Rafael Ralph "
        "Raymond Ricardo Richard Robert Roger Roland Ronald Roy Russell Ryan Samuel Scott Sean Sebastian Sergio Simon Stefan Stephen Steven Sven Terry Theodore "
        "Thomas Timothy Tobias Tom Tyler Uwe Vincent Walter Wayne Werner William Wolfgang Zachary"
    ),
    "cyrillic_f": (
        "Александра Алина Алла Алёна Анастасия Ангелина Анна Антонина Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Евгения Екатерина Елена "
        "Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кристина Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана "
        "Ольга Полина Раиса Римма Светлана София Софья Тамара Татьяна Ульяна Юлия Яна"
    ),
    "cyrillic_m": (
        "Александр Алексей Анатолий Андрей Антон Аркадий Артур Артём Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Вячеслав "
        "Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим Матвей Михаил Никита Николай Олег Павел "
        "Пётр Роман Руслан Семён Сергей Станислав Степан Тимофей Фёдор Эдуард Юрий Ярослав"
    ),
}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora г-н г-жа"
SYLLABLES = {
    "latin": "bar ben cor dal den fer gar hol jen kar lan mar nor pel ros sel tor van wil zan",
    "cyrillic": "бар бел вол гор дан жар зор кар лен мар нов пол ров сел тор фед хар цев чер шар",
}
# Kinds in the order in which a place is tried for them; patterns are for Java expressions. Each
# can only begin where a word does, so that long texts are read once.
PATTERNS = {
    "email": r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++@[\p{L}\d-]+(?:\.[\p{L}\d-]+)*\.\p{L}{2,}",
    "password": r"(?<!\p{L})(?i:password|passwd|pwd|secret|api_key|token)[\"']?\s?[=:]\s?(?![\p{L}_][\w.]*+\()(?:\"[^\"\n]{6,}\"|'[^'\n]{6,}'|[\"']?[^\s\"',;]{6,})",
    "access_key": r"\bAKIA[0-9A-Z]{16}\b",
    "hex_key": r"\b(?:(?=[a-f]*\d)[0-9a-f]{32,64}|(?=[A-F]*\d)[0-9A-F]{32,64})\b",
    "ip": r"(?<![\d.])(?<!\b(?i:version|release|build|firmware|ver\.?|v\.?)\s)(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}\b|\(\d{3}\) ?\d{3}-\d{4}\b|\b\d{3}-\d{3}-\d{4}\b",
    "card": r"\b\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ssn": r"\b\d{3}-\d{2}-\d{4}\b",
    "name": r"(?=[A-ZÀ-ÞА-Яг])(?<!\p{L})(?:{names}) \p{Lu}\p{Ll}+\b".replace(
        "{names}", "|".join([*" ".join(GIVEN.values()).split(), *(t + r"\.?" for t in TITLES.split())])
    ),
}
ANY = "|".join(PATTERNS.values())
# What every match holds: cheap to look for in texts that have no private data.
HINT = rf"[0-9@=:]|AKIA|{PATTERNS['name']}"
# What stands before a password, and how many letters or digits one needs to keep its form.
LEAD = r"^[^=:]*[=:]\s?[\"']?"
FEWEST_FREE = 6
ALPHANUMERIC = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789"
# Draws in a value's own form before longer ones are made.
SAME_LENGTH_ROUNDS = 8


def _draw(key: str, most: int | Column, *parts: Column) -> Column:
    """A number from 0 to below ``most`` that follows from the key and the parts."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.pmod(F.conv(F.substring(digest, 1, 13), 16, 10).cast("long"), F.lit(most) if isinstance(most, int) else most)


def _kind(value: Column) -> Column:
    return F.coalesce(*[F.when(value.rlike(f"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items()])


def _same_form(value: Column, key: str, attempt: Column, keep: Column) -> Column:
    """The value with every letter and digit after the first ``keep`` characters redrawn in its class."""
    letters = {r"^[0-9]$": "0123456789", r"^[a-f]$": "abcdef", r"^[g-z]$": "ghijkmnpqrstuvwxyz", r"^[A-Z]$": "ABCDEFGHJKLMNPQRSTUVWXYZ"}

    def redrawn(c: Column, i: Column) -> Column:
        picked = F.when(i < keep, c)
        for form, chars in letters.items():
            picked = picked.when(c.rlike(form), F.substring(F.lit(chars), _draw(key, len(chars), value, attempt, i).cast("int") + 1, F.lit(1)))
        return picked.otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), redrawn), "")


def _drawn_text(value: Column, key: str, attempt: Column, length: Column, chars: str) -> Column:
    """So many of the characters, none for lengths under 1."""
    places = F.when(length > 0, F.sequence(F.lit(1), F.greatest(length, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    return F.array_join(F.transform(places, lambda i: F.substring(
        F.lit(chars), _draw(key, len(chars), value, attempt, F.lit("more"), i).cast("int") + 1, F.lit(1))), "")


def _password(value: Column, key: str, attempt: Column) -> Column:
    """In the password's own form, or letters and digits if it has too few of them, as masked ones and other scripts do."""
    lead, quote = F.regexp_extract(value, LEAD, 0), F.regexp_extract(value, "[\"']$", 0)
    length = F.length(value) - F.length(lead) - F.length(quote)
    free = F.length(F.regexp_replace(F.substring(value, F.length(lead) + 1, length), "[^A-Za-z0-9]", ""))
    other = F.regexp_replace(F.substring(value, F.length(lead) + 1, length), r"[^\p{L}\p{N}]|[A-Za-z0-9]", "")
    text = _drawn_text(value, key, attempt, length + attempt, ALPHANUMERIC)
    more = _drawn_text(value, key, attempt, attempt - SAME_LENGTH_ROUNDS, ALPHANUMERIC)
    same = F.substring(_same_form(value, key, attempt, F.length(lead)), F.length(lead) + 1, length)
    return F.concat(lead, F.when((free < FEWEST_FREE) | (other != ""), text).otherwise(F.concat(same, more)), quote)


def _luhn(digits: Column) -> Column:
    """Sum of the check-digit rule over a card number's digits, from the right."""
    numbers = F.transform(F.reverse(F.split(F.regexp_replace(digits, r"\D", ""), "")), lambda c, i: F.when(
        i % 2 == 1, 2 * c.cast("int") - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")))
    return F.aggregate(numbers, F.lit(0), lambda a, x: a + x)


def _surname(value: Column, key: str, attempt: Column) -> Column:
    """A surname in the value's script; later attempts draw longer ones, so some is always free."""
    made = None
    for script, text in SYLLABLES.items():
        parts = text.split()
        drawn = F.transform(F.sequence(F.lit(0), attempt + 2), lambda i: F.element_at(
            F.array(*map(F.lit, parts)), _draw(key, len(parts), value, attempt, i).cast("int") + 1))
        name = F.initcap(F.array_join(drawn, ""))
        made = name if made is None else F.when(value.rlike(r"^\p{IsCyrillic}"), name).otherwise(made)
    return made


def _surrogate(kind: Column, value: Column, key: str, attempt: Column) -> Column:
    free = lambda keep: _same_form(value, key, attempt, keep)
    user, domain = F.split_part(value, F.lit("@"), F.lit(1)), F.split_part(value, F.lit("@"), F.lit(2))
    # Later attempts add digits, so that some surrogate is always free.
    more = _drawn_text(value, key, attempt, attempt - SAME_LENGTH_ROUNDS, "0123456789")
    own = F.when(user.rlike("^[^a-z0-9]*$|[^\\x00-\\x7F]"), _drawn_text(value, key, attempt, F.length(user), "abcdefghijkmnpqrstuvwxyz"))
    mail = F.concat(F.coalesce(own, _same_form(user, key, F.concat_ws("/", attempt, domain), F.lit(0))), more, F.lit("@m"), _draw(key, 10**6, domain), F.lit(".example.net"))
    octets = F.array_join(F.transform(F.split(value, r"\."), lambda c, i: (_draw(key, 254, value, attempt, i) + 1).cast("string")), ".")
    number = free(F.lit(1))
    # The last digit moves so that a valid card number stays valid.
    last = F.pmod(F.substring(number, -1, 1).cast("int") - _luhn(number) + _luhn(value), F.lit(10))
    card = F.concat(F.substring(number, F.lit(1), F.length(number) - 1), last.cast("string"))
    return (
        F.when(kind == "email", mail)
        .when(kind == "password", _password(value, key, attempt))
        .when(kind == "surname", _surname(value, key, attempt))
        .otherwise(F.concat(
            F.when(kind == "access_key", free(F.lit(4)))
            .when(kind == "ip", octets)
            .when(kind == "phone", free(F.length(F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0))))
            .when(kind == "card", card)
            .when(kind == "iban", free(F.lit(2)))
            .when((kind == "hex_key") & value.rlike("[A-F]"), F.upper(_same_form(F.lower(value), key, attempt, F.lit(0))))
            .otherwise(free(F.lit(0))),
            more,
        ))
    )


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct (kind, value), settled in rounds.

    A draw stands unless it occurs among the values or other values hold it; of those that draw
    the same surrogate at once, the smallest keeps it. The others draw again.
    """
    values = materialize(values.distinct())
    originals = values.select(F.col("value").alias("surrogate")).distinct()
    open_, done = values, None
    for attempt in count():
        drawn = materialize(open_.select("kind", "value", _surrogate(F.col("kind"), F.col("value"), key, F.lit(attempt)).alias("surrogate")))
        taken = originals if done is None else originals.unionAll(done.select("surrogate"))
        fresh = drawn.join(taken, "surrogate", "left_anti")
        first = fresh.groupBy("surrogate").agg(F.min(F.struct("kind", "value")).alias("v")).select("v.kind", "v.value", "surrogate")
        done = materialize(first if done is None else done.unionAll(first))
        open_ = materialize(open_.join(done, ["kind", "value"], "left_anti"))
        if open_.isEmpty():
            return done


def _given(word: Column, key: str) -> Column:
    """Another given name of the same gender and script; different names never get the same one.

    The names of a list stand in a circle in the order of their keyed hashes, and each becomes the next.
    """
    out = None
    for names in GIVEN.values():
        circle = sorted(names.split(), key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"))
        listed = F.array(*map(F.lit, circle))
        at = F.array_position(listed, word)
        moved = F.element_at(listed, (F.pmod(at, F.lit(len(circle))) + 1).cast("int"))
        out = F.when(at > 0, moved) if out is None else out.when(at > 0, moved)
    return out.otherwise(word)


def _with_names(gap: Column, given: Column, surnames: Column) -> Column:
    """The text with every word replaced that is a key of one of the maps."""
    words = F.regexp_extract_all(gap, F.lit(r"(\p{L}+|\P{L}+)"), F.lit(1))
    put = F.transform(words, lambda w: F.coalesce(F.element_at(surnames, w), F.element_at(given, w), w))
    return F.when(F.size(surnames) > 0, F.array_join(put, "")).otherwise(gap)


def replace_private_data(docs: DataFrame, key: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows and columns, with ``text`` rewritten, and ``n_replaced``: its private values.

    Case of e-mail addresses does not count. Names are found in full, after a common given name or
    a title; both parts are then replaced wherever they stand alone in the same text too. A surname
    has one surrogate in all texts. A column ``n_replaced`` of the table itself is left out. Texts without private data, empty and
    null ones included, come back as they are. ``id_col`` may repeat or be null.
    """
    docs = docs.drop("n_replaced")
    found = F.regexp_extract_all(F.col(text), F.lit(f"({ANY})"), F.lit(1))
    marked = docs.withColumn("__row", F.when(F.col(text).rlike(HINT) & F.col(text).rlike(ANY), F.sha2(F.concat_ws("\x1f", F.col(id_col).cast("string"), text), 256)))
    clean = marked.where("__row is null").drop("__row").withColumn("n_replaced", F.lit(0))
    held = materialize(marked.where("__row is not null"))
    mentions = held.select("__row", F.posexplode(found).alias("place", "found")).distinct().withColumn("kind", _kind(F.col("found")))
    surname = F.substring_index("found", " ", -1)
    mentions = materialize(mentions.select(
        "__row", "place", "found", F.when(F.col("kind") == "name", "surname").otherwise(F.col("kind")).alias("kind"),
        F.when(F.col("kind") == "name", surname).when(F.col("kind") == "email", F.lower("found")).otherwise(F.col("found")).alias("value"),
    ))
    named = mentions.join(surrogate_table(mentions.select("kind", "value"), key), ["kind", "value"])
    lead = F.substring_index("found", " ", 1)
    put = F.when(F.col("kind") == "surname", F.concat_ws(" ", _given(lead, key), "surrogate")).otherwise(F.col("surrogate"))
    known = lambda word, new: F.map_from_entries(F.collect_set(F.when(F.col("kind") == "surname", F.struct(word, new))))
    by_row = named.groupBy("__row").agg(
        F.sort_array(F.collect_list(F.struct("place", put.alias("put")))).alias("__put"),
        known(lead.alias("word"), _given(lead, key).alias("new")).alias("__given"), known("value", "surrogate").alias("__surnames"),
    )
    gaps = F.transform(F.split(F.col(text), ANY, -1), lambda gap: _with_names(gap, F.col("__given"), F.col("__surnames")))
    woven = F.zip_with(gaps, F.col("__put.put"), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    changed = held.join(by_row, "__row").select(
        *[F.array_join(woven, "").alias(c) if c == text else F.col(c) for c in docs.columns], F.size("__put").alias("n_replaced")
    )
    return clean.unionAll(changed)
