"""Replace personal data and secrets in texts with surrogates of the same kind."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclebill.llm.sieve import sieve, sifted
from cyclebill.llm.storage import stored

#: Forms of address before a name, by grammatical gender.
ADDRESSES = {"m": ["Mr", "Sir", "Herr", "Herrn", "Monsieur", "Señor", "Don", "господин"],
             "f": ["Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mademoiselle", "Señora", "Doña", "госпожа"]}
#: Titles that say nothing about gender.
TITLES = ["Dr", "Doctor", "Doktor", "Docteur", "Prof", "Professor"]
ADDRESSED = r"(?:" + "|".join(ADDRESSES["m"] + ADDRESSES["f"] + TITLES) + r")\.? "
#: Frequent given names; with a family name they are a name without a form of address.
GIVEN = {"m": ["Alexander", "Andrew", "Antonio", "Carlos", "Daniel", "David", "Edward", "François", "Hans", "Henry", "James", "Jean", "John",
               "Jorge", "Jürgen", "Klaus", "Luis", "Matthew", "Michael", "Miguel", "Nicolas", "Pablo", "Paul", "Pedro", "Peter", "Philippe",
               "Pierre", "Richard", "Robert", "Stefan", "Thomas", "William", "Wolfgang"],
         "f": ["Alice", "Anna", "Anne", "Barbara", "Carmen", "Catherine", "Claudia", "Elena", "Elizabeth", "Emma", "Hannah", "Isabelle", "Jane",
               "Jennifer", "Julia", "Karen", "Laura", "Linda", "Lucía", "Margaret", "María", "Mary", "Monika", "Nathalie", "Nicole", "Patricia",
               "Petra", "Sabine", "Sarah", "Sophie", "Susan", "Ursula"]}
#: What introduces a secret; it stays in the text.
SECRET_NAMED = (r"(?=[aApPsStT])(?i:(?:password|passwd|secret|token|api_?key)[\"']? ?[=:] ?|(?:password|passwd) is (?=\S*\d))[\"']?")
#: Beginnings of access keys and bearer tokens, which stay, and what follows them.
KEY_BEGINS = r"(?:A[KS]IA(?=[A-Z0-9]{16}(?![A-Za-z0-9]))|gh[opsu]_(?=\w{30})|sk-(?=[\w-]{20})|xox[abps]-(?=[\w-]{20})|[Bb]earer (?=[\w.~+/-]{0,99}\d)(?=[\w.~+/-]{16}))"
KEY_VALUE = r"[\w.~+/-]*[\w~+/-]=*"
#: A secret runs to its closing quote, or else to the next blank, without the punctuation before it.
SECRET_VALUE = (r"""(?:(?<=")[^"\r\n]{8,}+(?=")|(?<=')[^'\r\n]{8,}+(?=')"""
                r"""|(?!["'])(?!(?<=")[^"\r\n]*+"|(?<=')[^'\r\n]*+')\S{7,}[^\s"'.,;:!?)\]}>])""")
NETWORK_ADDRESS = r"(?<!\d\.)(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
#: Eight groups of hexadecimal digits, or fewer around a double colon.
LONG_ADDRESS = (r"(?=[0-9A-Fa-f:]{0,39}\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
                r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\p{L}\p{N}:])")
#: International bank account numbers: country, check digits and groups of four, 15 letters and digits or more.
ACCOUNT = r"(?=[A-Z]{2}\d\d(?: ?[A-Z0-9]){11})[A-Z]{2}\d\d(?=(?:[ A-Z]{0,6}\d){8})(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])"
#: Numbers of books, versions and orders identify nobody.
THING = r"(?=[iIoOvV])(?i:isbn(?:-1[03])?|version|order(?: number| no\.?)?)(?:: ?| #?)\d(?:[ .-]?\d)*+"
#: Between the digit groups of a number: blanks, also unbreakable ones, dots and hyphens.
BLANK, GAP = r"[ \u00a0\u202f]", r"[ \u00a0\u202f.-]"
#: A group of nine or more digits is a number of its own; shorter ones are joined to a run.
GROUP = r"\d{1,8}+(?![\p{L}\d@])"
#: What counts as an entity; the first pattern that matches at a place wins.  Of the numbers, only those that identify someone do.
PATTERNS = {
    "thing": THING,
    "address": r"(?=\d)" + NETWORK_ADDRESS,
    "long address": LONG_ADDRESS,
    "account": ACCOUNT,
    "secret": SECRET_NAMED + SECRET_VALUE + "|" + KEY_BEGINS + KEY_VALUE + r"|(?=[a-f]*+\d)[0-9a-f]{32,}+(?![\p{L}\p{N}])",
    "number": r"(?=[+(\d])(?=[+(]{0,2}\d(?:[ \u00a0\u202f./()-]{0,3}\d){6})(?![\p{L}\p{N}._%+-]{1,64}+@)"
              rf"(?:\(?\+\d{{1,3}}\)?{GAP}?)?(?:\(\d{{1,5}}\){GAP}?|0\d{{1,5}} ?/ ?)?"
              rf"(?:(?:\d{{1,8}}+\.)?\d{{9,}}+(?![\p{{L}}@])|{GROUP}(?:{GAP}(?!{NETWORK_ADDRESS}){GROUP})*+)",
    "name": r"(?=\p{Lu}|[гд])(?:" + ADDRESSED + r"\p{Lu}[\p{L}'-]{1,40}(?: \p{Lu}[\p{L}'-]{1,40}){0,2}"
            r"|(?:" + "|".join(GIVEN["m"] + GIVEN["f"]) + r")(?: \p{Lu}[\p{L}'-]{1,40}){1,2})",
    "email": r"[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
}
DAY, MONTH, YEAR = r"(?:0?[1-9]|[12]\d|3[01])", r"(?:0?[1-9]|1[0-2])", r"(?:1\d|20)\d\d"
#: Dates with or without an hour, years, amounts grouped by thousands, and small numbers.
COUNTED = (rf"(?:(?:{YEAR}{GAP}{MONTH}{GAP}{DAY}|{DAY}{GAP}{MONTH}{GAP}{YEAR}|{MONTH}{GAP}{DAY}{GAP}{YEAR})(?:{BLANK}[0-2]\d)?"
           rf"|{YEAR}|[1-9]\d{{0,2}}(?:(?:{BLANK}\d{{3}})+|(?:\.\d{{3}})+)|[1-9]\d?|0)")
DECIMAL = r"(?:0|[1-9]\d*)\.\d+"
#: Telephone, card and identity numbers: nine digits or more, or seven after a
#: plus sign, bracket or leading zero or as 555-0199.  Three blocks of three
#: from 6 on are a telephone number, not an amount.
IDENTIFYING = (rf"^(?!97[89](?:[ -]?\d){{10}}$)(?:[6-9]\d\d(?:{BLANK}\d{{3}}){{2}}$|(?!{COUNTED}(?:{GAP}{COUNTED})*+$|{DECIMAL}(?:{BLANK}{DECIMAL})*+$)"
               r"(?:(?:\D*\d){9}|(?=(?:\D*\d){7})(?:[+(]|0\d+\D|\d{3}-\d{4}$)))")
#: Entities start where no letter or digit stands before them.
ENTITY = r"(?<![\p{L}\p{N}])(?:" + "|".join(PATTERNS.values()) + ")"
LATIN, CYRILLIC = "abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщъыьэюя"
SYLLABLES = {LATIN: "ba de ki lo mu na re si to va be do ga li mo ra", CYRILLIC: "ба де ки ло му на ре си то ва бе до га ли мо ра"}
#: Last letters of made-up given names, feminine and masculine.
ENDINGS = {LATIN: ("a", "n"), CYRILLIC: ("а", "н")}


def entities(text: Column) -> Column:
    """All entities of a text, in order, and the numbers that only count something."""
    return F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))


def is_secret(entity: Column) -> Column:
    return entity.rlike(f"^(?:{SECRET_NAMED}|{KEY_BEGINS}|[0-9a-f]{{32,}}$)")


def is_address(entity: Column) -> Column:
    return entity.rlike(f"^{PATTERNS['address']}$")


def is_long_address(entity: Column) -> Column:
    return entity.rlike(f"^{LONG_ADDRESS}$")


def is_account(entity: Column) -> Column:
    return entity.rlike(f"^{ACCOUNT}$")


def is_number(entity: Column) -> Column:
    return entity.rlike(r"^[+\d() \u00a0\u202f./-]+$") & ~is_address(entity) & ~is_secret(entity)


def is_private(entity: Column) -> Column:
    """False for a date, a year, an amount or another number that identifies nobody."""
    return ~entity.rlike(f"^{THING}$") & (~is_number(entity) | entity.rlike(IDENTIFYING))


def canonical(entity: Column) -> Column:
    """The form shared by all spellings of an entity: case and separators do not matter, except in secrets."""
    return (F.when(is_secret(entity), F.concat(F.lit("secret="), F.regexp_replace(entity, f"^(?:{SECRET_NAMED}|{KEY_BEGINS})", "")))
            .when(entity.contains("@"), F.lower(entity))
            .when(is_long_address(entity), F.lower(entity))
            .when(is_account(entity), F.replace(entity, F.lit(" "), F.lit("")))
            .when(is_address(entity), F.array_join(F.transform(F.split(entity, r"\."), lambda part: part.cast("int").cast("string")), "."))
            .when(is_number(entity), F.regexp_replace(entity, r"[^+\d]", ""))
            .otherwise(F.initcap(F.replace(entity, F.lit("."), F.lit("")))))


def drawn(digest: Column, place: Column | int, n: int) -> Column:
    """A number below ``n``, decided by the digest's byte at ``place``."""
    start = F.pmod(F.lit(place) if isinstance(place, int) else place, F.lit(64)) * 2 + 1
    return F.pmod(F.conv(F.substring(digest, start, 2), 16, 10).cast("int"), F.lit(n))


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def permuted(digits: Column, key: str, kind: Column, base: int = 10) -> Column:
    """Another digit string of the same length, by a keyed one-to-one function that leaves no string as it is.

    A Feistel network leads to a string whose digits are moved on by one, and
    the same network leads back.
    """
    def added(to: Column, by: Column, step: Column, sign: int) -> Column:
        def digit(digest: Column) -> Column:
            return F.array_join(F.transform(F.split(to, ""), lambda c, i: F.conv(
                F.pmod(F.conv(c, base, 10).cast("int") + sign * drawn(digest, i, base), F.lit(base)).cast("string"), 10, base)), "")
        return with_value(F.sha2(F.concat_ws("|", F.lit(key), kind, step.cast("string"), by), 512), digit)

    def moved_on(part: Column) -> Column:
        letters = "0123456789ABCDEF"[:base]
        return F.translate(part, letters, letters[1:] + letters[0])

    def pair(left: Column, right: Column) -> Column:
        return F.struct(left.alias("left"), right.alias("right"))

    half = F.floor(F.length(digits) / 2).cast("int")
    there = F.aggregate(F.array(*map(F.lit, range(4))), pair(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, F.length(digits))),
                        lambda s, k: pair(s.right, added(s.left, s.right, k, 1)), lambda s: pair(moved_on(s.right), moved_on(s.left)))
    return F.aggregate(F.array(*map(F.lit, reversed(range(4)))), there,
                       lambda s, k: pair(s.right, added(s.left, s.right, k, -1)), lambda s: F.concat(s.right, s.left))


def surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """The replacement of an entity: same kind, script, letter case and separators, decided by ``key``.

    Numbers keep their first digit; network addresses stay valid; mail
    addresses keep their last domain label; names keep the form of address, get
    a given name of the same gender, and share the family name with other
    mentions of it; bank accounts keep their letters.  Numbers, accounts and
    network addresses are mapped one to one; all
    others get longer with each attempt, so that free ones never run out.
    """
    def digest(of: Column) -> Column:
        return F.sha2(F.concat_ws("|", F.lit(key), of, attempt), 512)

    def letter_of(letters: str, place: Column) -> Column:
        return F.substring(F.lit(letters), place + 1, F.lit(1))

    def redrawn(part: Column, of: Column, hexadecimal: bool = False) -> Column:
        """``part`` with every letter and digit drawn anew by its place, after one more digit per attempt."""
        def all_drawn(digest: Column) -> Column:
            def one(c: Column, i: Column) -> Column:
                lower = F.when(c.rlike(r"\p{IsCyrillic}"), letter_of(CYRILLIC, drawn(digest, i, len(CYRILLIC))))
                if hexadecimal:
                    lower = lower.when(c.rlike("[a-fA-F]"), letter_of(LATIN, drawn(digest, i, 6)))
                lower = lower.otherwise(letter_of(LATIN, drawn(digest, i, len(LATIN))))
                return (F.when(c.rlike(r"\p{N}"), drawn(digest, i, 10).cast("string"))
                        .when(c.rlike(r"\p{Lu}"), F.upper(lower)).when(c.rlike(r"\p{L}"), lower).otherwise(c))
            more = F.transform(F.array_repeat(F.lit(0), attempt), lambda _, i: drawn(digest, 63 - i, 10).cast("string"))
            return F.array_join(F.concat(more, F.transform(F.split(part, ""), one)), "")
        return with_value(digest(of), all_drawn)

    def number(of: Column) -> Column:
        kept = F.regexp_extract(of, r"^\+?\d", 0)
        digits = F.substring(of, F.length(kept) + 1, F.length(of))
        made = F.concat(F.replace(kept, F.lit("+"), F.lit("")), permuted(digits, key, F.concat(kept, F.length(of).cast("string"))))
        gaps = F.split(entity, r"\d", -1)
        return with_value(made, lambda made: F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, F.substring(made, i + 1, F.lit(1)))), ""))

    def address() -> Column:
        parts = F.transform(F.split(entity, r"\."), lambda part: F.lpad(F.conv(part, 10, 16), 2, "0"))
        made = permuted(F.array_join(parts, ""), key, F.lit("address"), 16)
        return F.array_join(F.transform(F.regexp_extract_all(made, F.lit(".."), F.lit(0)), lambda part: F.conv(part, 16, 10)), ".")

    def remapped(digit: str, base: int) -> Column:
        """The entity with other digits; what stands between them stays."""
        made = permuted(F.upper(F.regexp_replace(of, f"[^{digit}]", "")), key, F.regexp_replace(of, f"[{digit}]", "#"), base)
        gaps = F.split(entity, f"[{digit}]", -1)
        return with_value(made, lambda made: F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, F.substring(made, i + 1, F.lit(1)))), ""))

    def name() -> Column:
        form = F.regexp_extract(entity, f"^{ADDRESSED}", 0)
        words = F.split(F.substring(entity, F.length(form) + 1, F.length(entity)), " ")
        feminine = F.regexp_replace(form, r"[. ]", "").isin(*ADDRESSES["f"]) | words[0].isin(*GIVEN["f"])

        def one(word: Column, i: Column) -> Column:
            def spelled(letters: str) -> Column:
                syllables = F.split(F.lit(SYLLABLES[letters]), " ")

                def joined(n: int) -> Column:
                    return with_value(digest(F.initcap(word)), lambda digest: F.array_join(F.transform(
                        F.array_repeat(F.lit(0), attempt + n), lambda _, k: F.get(syllables, drawn(digest, k, 16))), ""))
                given = F.concat(joined(3), F.when(feminine, ENDINGS[letters][0]).otherwise(ENDINGS[letters][1]))
                return F.when((i == 0) & (F.size(words) > 1), given).otherwise(joined(4))
            made = F.when(word.rlike(r"\p{IsCyrillic}"), spelled(CYRILLIC)).otherwise(spelled(LATIN))
            return with_value(made, lambda made: F.when(F.upper(word) == word, F.upper(made)).otherwise(F.initcap(made)))
        return F.concat(form, F.array_join(F.transform(words, one), " "))

    of = canonical(entity)
    last_label = F.regexp_extract(entity, r"\.\p{L}+$", 0)
    named = F.regexp_extract(entity, f"^(?:{SECRET_NAMED}|{KEY_BEGINS})", 0)
    return (F.when(is_secret(entity), F.concat(named, redrawn(F.substring(entity, F.length(named) + 1, F.length(entity)), of, hexadecimal=True)))
            .when(entity.contains("@"), F.concat(
                redrawn(F.substring(entity, F.lit(1), F.length(entity) - F.length(last_label)), of), last_label))
            .when(is_address(entity), address())
            .when(is_long_address(entity), F.lower(remapped("0-9A-Fa-f", 16)))
            .when(is_account(entity), remapped("0-9", 10))
            .when(is_number(entity), with_value(of, number))
            .otherwise(name()))


def settle_collisions(found: DataFrame, key: str) -> DataFrame:
    """(entity, attempt) for the canonical entities whose first surrogate was taken.

    A surrogate is taken if another entity has it already or if it occurs in
    the corpus itself.  Such entities draw again until all surrogates differ.
    Numbers, accounts and network addresses always differ and are not drawn again.
    """
    found = found.filter(~reduce(or_, (kind(F.col("entity")) for kind in (is_address, is_long_address, is_account, is_number))))
    current = found.withColumn("attempt", F.lit(0))
    own = found.withColumnRenamed("entity", "made").withColumn("exists", F.lit(True))
    while True:
        made = current.withColumn("made", with_value(surrogate(F.col("entity"), key, F.col("attempt")), canonical))
        order = Window.partitionBy("made").orderBy("attempt", "entity")
        judged = stored(made.withColumn("place", F.row_number().over(order)).join(own, "made", "left")
                        .select("entity", "attempt", (F.col("exists").isNotNull() | (F.col("place") > 1)).alias("taken")), "surrogates")
        if judged.filter("taken").isEmpty():
            return judged.filter("attempt > 0").select("entity", "attempt")
        current = judged.select("entity", (F.col("attempt") + F.col("taken").cast("int")).alias("attempt"))


def replace_private_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` (doc_id, text and any others) with surrogates in ``text`` and the number of them in n_entities.

    Entities are mail addresses, secrets, access keys, network addresses, telephone,
    card and bank account numbers, and names after a form of address, a title or with a frequent given name.  The same entity gets the same
    surrogate in all documents, different entities get different ones, and
    without ``key`` they cannot be traced back.  All other text stays as it is,
    also dates, years, amounts grouped by thousands, and numbers of books, versions and orders;
    a null text stays null and has no entities.  A column n_entities of ``documents`` is replaced.
    """
    columns = [c for c in documents.columns if c.lower() != "n_entities"]
    marked = documents.select(*columns).withColumn("_text", F.xxhash64("doc_id", "text"))
    found = stored(marked.select("_text", entities(F.col("text")).alias("found")).filter(F.size("found") > 0), "entities")
    single = (found.select("_text", F.explode("found").alias("found")).filter(is_private(F.col("found")))
              .withColumn("entity", canonical(F.col("found"))))
    again = settle_collisions(single.select("entity").distinct(), key)
    redrawn = stored(single.join(again, "entity").select("_text", "entity", "attempt").distinct(), "redrawn")

    # A first surrogate follows from the entity alone.  Only texts that may hold an entity which drew again are moved.
    split = sifted(marked, "_text", sieve(redrawn, "_text"))
    attempts = redrawn.groupBy("_text").agg(F.map_from_entries(F.collect_list(F.struct("entity", "attempt"))).alias("_attempts"))
    moved = split.filter("_likely").join(attempts.hint("merge"), "_text", "left")

    def replaced(rows: DataFrame, attempt: Callable[[Column], Column]) -> DataFrame:
        made = F.transform(entities(F.col("text")), lambda e: F.when(is_private(e), surrogate(e, key, attempt(e))).otherwise(e))
        text = F.array_join(F.zip_with(F.split("text", ENTITY, -1), "_made",
                                       lambda part, made: F.concat(part, F.coalesce(made, F.lit("")))), "")
        private = F.size(F.filter(entities(F.col("text")), is_private))
        return (rows.withColumn("_made", made).withColumn("n_entities", F.when(F.col("text").isNull(), 0).otherwise(private))
                .withColumn("text", F.when(F.size("_made") > 0, text).otherwise(F.col("text"))).select(*columns, "n_entities"))

    first = replaced(split.filter("not _likely"), lambda e: F.lit(0))
    return first.unionByName(replaced(moved, lambda e: F.coalesce(F.try_element_at("_attempts", canonical(e)), F.lit(0))))


def private_documents(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """Every document with its personal data and secrets replaced."""
    documents = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    return replace_private_data(documents, key)
