"""Personal data replaced by keyed surrogates of the same kind.

E-mail addresses, phone numbers, IP addresses, card numbers and names after a
title are found by one expression, and so are all other mentions of these names in
the same text.  Given and family names are entities of their own, so a person is
the same one with and without a title or given name.  Every distinct entity of the corpus gets one
surrogate, derived from a secret key, so all its mentions stay recognisable as the
same one.  Surrogates that would coincide with each other or with a real entity
are derived again until all differ.  A number keeps its length, separators and
first digit; a name keeps its script, and a given name the gender of its title.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.session import checkpoint_root

#: Titles by the gender and the script of the names that follow them.
TITLES = {
    ("f", "latin"): ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Señora", "Sra"),
    ("m", "latin"): ("Mr", "Herr", "Monsieur", "Señor", "Sr"),
    ("f", "cyrillic"): ("госпожа", "Госпожа"),
    ("m", "cyrillic"): ("господин", "Господин"),
}
#: What surrogates of given names start with; the key decides which, and syllables that tell them apart follow.
GIVEN_NAMES = {
    ("f", "latin"): ("Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Sofia"),
    ("m", "latin"): ("Adam", "Daniel", "David", "Leon", "Lucas", "Martin", "Paul", "Simon"),
    ("f", "cyrillic"): ("Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "София"),
    ("m", "cyrillic"): ("Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Роман"),
}
#: Syllables of surrogate names, one for each hexadecimal digit of a digest.
SYLLABLES = {
    "latin": "ba be bo da de do ka ke ko la le lo ma me mo na",
    "cyrillic": "ба бе бо да де до ка ке ко ла ле ло ма ме мо на",
}

#: Attempts after which surrogates get longer, and after which none is expected any more.
USUAL_ATTEMPTS, MOST_ATTEMPTS = 8, 50

_EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_IP = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
_PHONE = r"(?<![\w+])\+\d{1,3}[ -]?(?:\(\d{1,5}\)[ -]?)?\d{2,5}(?:[ -]?\d{2,5}){1,4}(?!\d)"
#: Without a country code: an area code in parentheses, three groups as in North America, or a leading zero.
_NATIONAL = (
    r"(?<![\w+])\(\d{2,5}\)[ -]?\d{3,4}[ -]?\d{3,5}(?![\w])"
    r"|(?<![\w.+-])(?:1[ .-])?[2-9]\d{2}[ .-][2-9]\d{2}[ .-]\d{4}(?![\w]|[.-]\d)"
    r"|(?<![\w.+/-])0\d{2,4}[ /-]\d{3,8}(?:[ -]\d{2,5}){0,3}(?![\w]|[./-]\d)"
    r"|(?<![\w.+/-])0\d(?:[ .]\d{2}){4}(?![\w]|[./-]\d)"
)
_CARD = r"(?<![\w.-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w])"
_ALL_TITLES = "|".join(title for titles in TITLES.values() for title in titles)
_NAME = rf"(?<!\w)(?:{_ALL_TITLES})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?"
_INITIALS = "".join(sorted({title[0] for titles in TITLES.values() for title in titles}))
# Most places of a text are passed over by their first character, before any look behind them.
_NUMBER = rf"(?=[\d+(])(?:{'|'.join((_IP, _PHONE, _CARD, _NATIONAL))})"
ENTITY = "(?U)" + "|".join((_EMAIL, _NUMBER, rf"(?=[{_INITIALS}]){_NAME}")).replace(r"\d", "[0-9]")


def _kind(mention: Column) -> Column:
    whole = lambda pattern: mention.rlike(f"(?U)^(?:{pattern})$".replace(r"\d", "[0-9]"))
    kinds = F.when(mention.contains("@"), "email").when(whole(_IP), "ip")
    kinds = kinds.when(whole(_CARD), "card").when(mention.rlike("^[+(0-9]"), "phone")
    for (gender, script), titles in TITLES.items():
        kinds = kinds.when(mention.rlike(rf"^(?:{'|'.join(titles)})\.? "), f"name {gender} {script}")
    return kinds


def _entities(kind: Column, mention: Column) -> Column:
    """Structs (part, kind, entity): the mention, or each name in it, with what all mentions of the entity have in common."""
    digits = F.regexp_replace(mention, "[^0-9]", "")
    entity = F.when(kind == "email", F.lower(mention)).when(kind.isin("phone", "card"), digits).otherwise(mention)
    names = F.slice(F.split(mention, " "), 2, 2)
    of_name = F.transform(
        names,
        lambda name, i: F.struct(
            name.alias("part"),
            F.when(i == F.size(names) - 1, F.regexp_replace(kind, "^name .", "family"))
            .otherwise(F.regexp_replace(kind, "^name", "given"))
            .alias("kind"),
            name.alias("entity"),
        ),
    )
    whole = F.array(F.struct(mention.alias("part"), kind.alias("kind"), entity.alias("entity")))
    return F.when(kind.startswith("name"), of_name).otherwise(whole)


def _is_name(kind: Column) -> Column:
    return kind.rlike("^(?:given|family) ")


def _surrogate(kind: Column, entity: Column, key: str, attempt: int) -> Column:
    """A replacement for an entity; each attempt gives another one."""
    digest = F.sha2(F.concat_ws("\n", F.lit(key), kind, entity, F.lit(str(attempt))), 256)
    # After many attempts the free values of a kind are scarce, so digits, syllables or networks are added.
    more = max(0, attempt - USUAL_ATTEMPTS)
    longer = F.length(entity) + more
    number = F.concat(F.substring(entity, 1, 1), F.substring(F.translate(digest, "abcdef", "012345"), F.lit(2), longer - 1))
    byte = lambda i: F.conv(F.substring(digest, i, 2), 16, 10)
    network = (F.lit(240) + F.conv(F.substring(digest, 7, 1), 16, 10).cast("int")).cast("string") if more else F.lit("10")
    result = F.when(kind == "email", F.concat(F.lit("user."), F.substring(digest, 1, 16), F.lit("@example.org")))
    result = result.when(kind == "ip", F.concat_ws(".", network, byte(1), byte(3), byte(5)))
    pick = lambda i: F.conv(F.substring(digest, i, 1), 16, 10).cast("int")
    spoken = lambda script, first, last: F.concat(
        *(F.get(F.lit(SYLLABLES[script].split()), pick(i)) for i in range(first, last))
    )
    for script in SYLLABLES:
        result = result.when(kind == f"family {script}", F.initcap(spoken(script, 2, 8 + more)))
    for (gender, script), names in GIVEN_NAMES.items():
        given = F.get(F.lit(list(names)), pick(1) % len(names))
        result = result.when(kind == f"given {gender} {script}", F.concat(given, spoken(script, 2, 6 + more)))
    return result.otherwise(number)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, entity, surrogate) for distinct (kind, entity) rows, all surrogates of a kind being different.

    Where several entities claim one surrogate the smallest keeps it, and the
    others try again; no surrogate is a real entity.  Addresses of networks are
    the only kind that can run out, and then this fails.
    """
    entities = entities.select("kind", "entity").distinct().checkpoint()
    real = entities.withColumnRenamed("entity", "surrogate")
    waiting, settled, attempt = entities, [], 0
    while True:
        claims = waiting.withColumn("surrogate", _surrogate(F.col("kind"), F.col("entity"), key, attempt))
        free = claims
        for taken in (real, *(done.select("kind", "surrogate") for done in settled)):
            free = free.join(taken, ["kind", "surrogate"], "left_anti")
        won = free.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")).checkpoint()
        settled.append(won.select("kind", "entity", "surrogate"))
        waiting = waiting.join(won, ["kind", "entity"], "left_anti").checkpoint()
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        attempt += 1
        if attempt == MOST_ATTEMPTS:
            kinds = ", ".join(row.kind for row in waiting.select("kind").distinct().collect())
            raise ValueError(f"too many distinct entities: no surrogates are left for {kinds}")


def _interleave(pieces: Column, between: Column) -> Column:
    """The pieces with one of the other strings after each but the last."""
    return F.array_join(F.zip_with(pieces, between, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def _written_like(mention: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate with the separators of a number as the mention has them."""
    digits = F.length(F.regexp_replace(mention, "[^0-9]", ""))
    fitted = F.concat(
        F.split(F.substring(surrogate, F.lit(1), digits - 1), "(?!^)"), F.array(F.substring(surrogate, digits, F.length(surrogate)))
    )
    return (
        F.when(kind.isin("phone", "card"), _interleave(F.split(mention, "[0-9]", -1), fitted))
        .otherwise(surrogate)
    )


def _with_names(names: Column) -> Column:
    """The expression for entities and for these names, alone or up to four in a row, but not within an address."""
    name = F.concat(F.lit(r"(?:"), F.array_join(names, "|"), F.lit(r")(?!\w|[\w.%+-]*+@)"))
    known = F.concat(F.lit(ENTITY + r"|(?<!\w)(?=\p{Lu})"), name, F.lit("(?: "), name, F.lit("){0,3}"))
    return F.when(F.size(names) > 0, known).otherwise(ENTITY)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and a column n_entities, the number of replaced mentions.

    A name that follows a title anywhere in a text is replaced throughout that
    text.  Texts without personal data, null and empty ones stay as they are.
    Rows with equal texts get equal results.  All other columns pass through; one
    named n_entities is replaced.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("n_entities")
    has_any = F.coalesce(F.col("text").rlike(ENTITY), F.lit(False))
    found = docs.where(has_any).withColumn("digest_", F.sha2("text", 256))
    parts = (
        found.select("digest_", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))).alias("mention"))
        .distinct()
        .select("digest_", F.inline(_entities(_kind(F.col("mention")), F.col("mention"))))
        .withColumn("group", F.when(_is_name(F.col("kind")), "name").otherwise(F.col("kind")))
        .checkpoint()
    )
    # A name may be a given name here and, used alone, a family name there.  It has one surrogate all the same,
    # that of a given name, which keeps the gender.
    entities = parts.groupBy("group", "entity").agg(F.max("kind").alias("kind"))
    surrogates = assign_surrogates(entities, key).withColumn(
        "group", F.when(_is_name(F.col("kind")), "name").otherwise(F.col("kind"))
    )
    written = _written_like(F.col("part"), F.col("group"), F.col("surrogate"))
    # A text's mentions are as many as fit into it, so they can meet in one row.
    known = (
        parts.drop("kind")
        .join(surrogates, ["group", "entity"])
        .groupBy("digest_")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("part", written.alias("written")))).alias("known_"),
            F.collect_set(F.when(F.col("group") == "name", F.col("part"))).alias("names_"),
        )
        .withColumn("pattern_", _with_names(F.col("names_")))
    )
    new = lambda part: F.element_at(F.col("known_"), part)
    by_name = lambda mention: F.array_join(F.transform(F.split(mention, " "), lambda word: F.coalesce(new(word), word)), " ")
    replaced = (
        found.join(known, "digest_")
        .withColumn("mentions_", F.regexp_extract_all("text", F.col("pattern_"), F.lit(0)))
        .withColumn("n_entities", F.size("mentions_").cast("bigint"))
        .withColumn(
            "text",
            _interleave(
                F.split("text", F.col("pattern_"), -1),
                F.transform("mentions_", lambda mention: F.coalesce(new(mention), by_name(mention))),
            ),
        )
    )
    untouched = docs.where(~has_any).withColumn("n_entities", F.lit(0).cast("bigint"))
    return untouched.unionByName(replaced.select(*docs.columns, "n_entities"))


def run_surrogates(spark: SparkSession, data_dir: str, key: str = "rotate this key for every release") -> DataFrame:
    """Every document with its personal data replaced."""
    return replace_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"), key)
