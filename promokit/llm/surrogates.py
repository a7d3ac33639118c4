"""Replace personal data in texts by made-up values of the same kind.

Email addresses, phone numbers, card numbers, IP addresses, secrets and names
after a title are found by one pattern. The parts of such a name are then also
found where they stand without a title in the same text, as whole words with a
capital letter. Every different value gets one
surrogate, drawn from a keyed hash, so a value is replaced alike in all texts
and cannot be found again without the key. Surrogates keep the kind, the layout
of digits and separators, the case, and for names gender and script.

Surrogates are checked against each other and against all values found. A value
whose surrogate is taken draws again, each time from a larger range, until all
are different.

Everything runs as DataFrame functions. Texts without personal data are never
shuffled; of the others, only the values found are.

Defined results: a null text stays null; a text without findings is unchanged;
values that differ only in case, or in the separators of a number, are the same
value; rows may repeat. The extra column replaces one of the same name.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promokit.llm.tables import durable, read_corpus

# Titles that tell a person's gender, and titles that do not.
FEMALE_TITLES = "Mrs Ms Miss Frau Señora Sra Madame Mme Signora Госпожа Κυρία".split()
MALE_TITLES = "Mr Herr Señor Monsieur Signor Господин Κύριος".split()
NEUTRAL_TITLES = "Dr Prof Professor Доктор".split()

# Given names and syllables of surnames that surrogates are put together from, sixteen of each.
FEMALE_NAMES = "Alma Berta Clara Dora Edith Frida Greta Hanna Irma Julia Klara Lena Marta Nora Olga Paula".split()
MALE_NAMES = "Albert Bruno Carl Darius Emil Felix Georg Hugo Ivan Jonas Konrad Leo Martin Nils Oskar Paul".split()
NEUTRAL_NAMES = "Alex Andrea Bo Charlie Dana Eden Florin Gael Jona Kim Luca Mika Noa Robin Sascha Toni".split()
SURNAME_STARTS = "Bar Cor Dal Fen Gar Hol Kel Lan Mar Nor Pel Ros Sal Tor Val Wen".split()
SURNAME_MIDDLES = "a ala ana e ela ena i ila ina o ola ona u ula una ira".split()
SURNAME_ENDS = "berg bin den dorf ford gard lak len man mont ner rel son stad ton vel".split()

# Letters of the same sound, in the order of the first line.
_LATIN = "abcdefghiklmnoprstuvw"
_CYRILLIC = "абкдефгхиклмнопрстувв"
_GREEK = "αβκδεφγχικλμνοπρστυβω"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
# A word with a capital letter, without the ending of a possessive.
_NAME = r"\p{Lu}(?:(?!['’][sS](?!\p{L}))['’-]?\p{L})+"
_TITLE = "|".join(form for title in FEMALE_TITLES + MALE_TITLES + NEUTRAL_TITLES for form in (title, title.upper()))
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?<![\p{L}\p{N}])[0-9A-Fa-f]{32,128}(?![\p{L}\p{N}])",
    "ip": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\d]|\.\d)",
    "phone": r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
             r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}-\d{3}-\d{4})(?!\d)",
    "card": r"(?<![\p{L}\p{N}.])\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])",
    "person": rf"(?<!\p{{L}})(?:{_TITLE})\.? {_NAME}(?: {_NAME}){{0,2}}",
}
ANY = "|".join(PATTERNS.values())
NUMBERS = ("phone", "card")


def _one_of(values: list[str], digest: Column, place: int) -> Column:
    """One of sixteen values, by a hexadecimal digit of the digest."""
    return F.element_at(F.array(*map(F.lit, values)), F.conv(F.substring(digest, place, 1), 16, 10).cast("int") + 1)


def _like(value: Column, digits: Column, letters: Column) -> Column:
    """``value`` with every digit and letter exchanged for the one at its place in ``digits`` or ``letters``."""
    def exchange(char: Column, i: Column) -> Column:
        at = F.pmod(i, F.lit(64)) + 1
        return (F.when(char.rlike(r"\d"), F.substring(digits, at, F.lit(1)))
                .when(char.rlike(r"\p{L}"), F.substring(letters, at, F.lit(1))).otherwise(char))

    return F.array_join(F.transform(F.split(value, ""), exchange), "")


def surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """The keyed surrogate of a normalised value; later attempts draw from larger ranges."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, value, F.lit(str(attempt))), 256)
    digits = F.translate(digest, "abcdef", "274839")
    letters = F.translate(digest, "0123456789abcdef", "bcdfghjklmnprstv")
    more = F.substring(digits, 50, attempt)
    octet = [F.conv(F.substring(digest, 2 * i + 1, 2), 16, 10) for i in range(4)]
    # Addresses from 240 on are reserved and belong to nobody.
    first = F.conv(F.concat(F.lit("f"), F.substring(digest, 1, 1)), 16, 10) if attempt < 4 else octet[0]
    script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").when(value.rlike(r"\p{IsGreek}"), "greek")
    given = {kind_name: F.concat_ws("-", *(_one_of(names, digest, i + 1) for i in range(attempt + 1)))
             for kind_name, names in (("female", FEMALE_NAMES), ("male", MALE_NAMES), ("neutral", NEUTRAL_NAMES))}
    surname = F.concat(_one_of(SURNAME_STARTS, digest, 1), *(_one_of(SURNAME_MIDDLES, digest, i + 2)
                       for i in range(attempt + 1)), _one_of(SURNAME_ENDS, digest, 40))
    name = F.coalesce(*(F.when(kind == k, v) for k, v in given.items()), surname)
    written = (F.when(script == "cyrillic", F.initcap(F.translate(F.lower(name), _LATIN, _CYRILLIC)))
               .when(script == "greek", F.initcap(F.translate(F.lower(name), _LATIN, _GREEK))).otherwise(name))
    local = _like(F.substring_index(value, "@", 1), digits, letters)
    return (F.when(kind == "email", F.concat(local, more, F.lit("@"), F.substring(letters, 30, 6), F.lit(".example")))
            .when(kind == "secret", _like(value, digits, F.translate(digest, "0123456789", "abcdefabcd")))
            .when(kind == "ip", F.concat_ws(".", first, *octet[1:]))
            .when(kind.isin(*NUMBERS), F.concat(_like(value, digits, letters), more if attempt > 8 else F.lit("")))
            .otherwise(written))


def _normal(kind: Column, value: Column) -> Column:
    return F.when(kind.isin(*NUMBERS), F.regexp_replace(value, r"\D", "")).otherwise(F.lower(value))


def assign(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for every different ``(kind, value)``, no two alike and none equal to a value found."""
    values = durable(values.select("kind", "value").distinct())
    originals = values.select("kind", F.col("value").alias("taken"))
    waiting, assigned = values, None
    for attempt in count():
        drawn = waiting.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), key, attempt))
        drawn = drawn.withColumn("taken", _normal(F.col("kind"), F.col("surrogate")))
        drawn = drawn.join(originals, ["kind", "taken"], "left_anti")
        if assigned is not None:
            drawn = drawn.join(assigned.select("kind", "taken"), ["kind", "taken"], "left_anti")
        first = drawn.groupBy("kind", "taken").agg(F.min("value").alias("value"))
        won = drawn.join(first, ["kind", "taken", "value"], "left_semi").select("kind", "value", "surrogate", "taken")
        assigned = durable(won if assigned is None else assigned.unionByName(won))
        waiting = durable(waiting.join(assigned, ["kind", "value"], "left_anti"))
        if waiting.isEmpty():
            return assigned.select("kind", "value", "surrogate")


def _name_parts(match: Column) -> Column:
    """The words of a name with their kinds, from its title on."""
    words = F.split(match, " ")
    title = F.regexp_replace(words[0], r"\.$", "")
    gender = (F.when(F.upper(title).isin(*(t.upper() for t in FEMALE_TITLES)), "female")
              .when(F.upper(title).isin(*(t.upper() for t in MALE_TITLES)), "male").otherwise("neutral"))
    return F.transform(words, lambda word, i: F.struct(
        F.when(i == 0, "title").when(i == F.size(words) - 1, "surname").otherwise(gender).alias("kind"),
        word.alias("written")))


def _names(text: Column) -> Column:
    """The parts of all names that follow a title in a text, longest first."""
    titled = F.regexp_extract_all(text, F.lit(PATTERNS["person"]), F.lit(0))
    parts = F.flatten(F.transform(titled, lambda match: F.slice(_name_parts(match), 2, 3)))
    return F.array_sort(F.array_distinct(parts), lambda a, b: F.length(b.written) - F.length(a.written))


def _any_with(names: Column) -> Column:
    """The pattern of all personal data in a text with these names."""
    words = F.array_join(F.transform(names, lambda name: name.written), "|")
    return F.when(F.size(names) == 0, ANY).otherwise(F.concat(
        F.lit(ANY + r"|(?<![\p{L}\p{N}])(?=\p{Lu})(?iu:"), words, F.lit(r")(?![\p{L}\p{N}])")))


def _pieces(match: Column, names: Column) -> Column:
    """The parts of a finding with their kinds; a name's parts are replaced one by one, its title stays."""
    known = F.filter(names, lambda name: F.lower(name.written) == F.lower(match))
    kind = F.coalesce(*(F.when(match.rlike(f"^(?:{pattern})$"), name) for name, pattern in PATTERNS.items()),
                      F.get(known, F.lit(0)).kind)
    return F.when(kind == "person", _name_parts(match)).otherwise(F.array(F.struct(kind.alias("kind"), match.alias("written"))))


def _rendered(kind: Column, written: Column, new: Column) -> Column:
    """A surrogate in the layout and case of the value that it replaces."""
    number = F.array_join(F.transform(F.split(written, ""), lambda char, i: F.when(
        char.rlike(r"\d"), F.substring(new, F.length(F.regexp_replace(F.substring(written, F.lit(1), i + 1), r"\D", "")),
                                       F.lit(1))).otherwise(char)), "")
    rest = F.expr("substring(surrogate, length(regexp_replace(written, '[^0-9]', '')) + 1)")
    shouted = (F.upper(written) == written) & (F.lower(written) != written) & (F.length(written) > 1)
    return (F.when(new.isNull(), written).when(kind.isin(*NUMBERS), F.concat(number, rest))
            .when(shouted, F.upper(new)).otherwise(new))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text", kinds_col: str = "replaced") -> DataFrame:
    """``docs`` with surrogates in the whole text and the kinds of the values replaced, in order."""
    text = docs[text_col]
    packed = docs.select(F.struct(*(docs[c] for c in docs.columns if c != kinds_col)).alias("row"),
                         text.alias("text"), F.coalesce(text.rlike(ANY), F.lit(False)).alias("private"))
    none = F.array().cast("array<string>")
    clean = packed.filter("not private").select("row.*", none.alias(kinds_col))

    private = packed.filter("private").withColumn("names", _names(F.col("text"))).select(
        "row", F.monotonically_increasing_id().alias("id"), "names",
        F.split("text", _any_with(F.col("names")), -1).alias("between"),
        F.regexp_extract_all("text", _any_with(F.col("names")), F.lit(0)).alias("found"))
    private = durable(private)
    pieces = (private.select("id", "names", F.posexplode("found").alias("i", "match"))
              .select("id", "i", F.posexplode(_pieces(F.col("match"), F.col("names"))).alias("j", "piece"))
              .select("id", "i", "j", "piece.kind", "piece.written"))
    pieces = pieces.withColumn("value", _normal(F.col("kind"), F.col("written")))
    mapping = assign(pieces.filter("kind != 'title'"), key)
    new = (pieces.join(mapping, ["kind", "value"], "left")
           .select("id", F.struct("i", "j", "kind", _rendered(F.col("kind"), F.col("written"), F.col("surrogate"))
                                  .alias("text")).alias("piece"))
           .groupBy("id").agg(F.array_sort(F.collect_list("piece")).alias("pieces")))
    whole = F.concat(
        F.array_join(F.transform("pieces", lambda p: F.concat(
            F.when(p.j == 0, F.element_at("between", p.i + 1)).otherwise(" "), p.text)), ""),
        F.element_at("between", -1))
    kinds = F.transform(F.filter("pieces", lambda p: p.kind != "title"), lambda p: p.kind)
    changed = private.join(new, "id").select(F.col("row").withField(f"`{text_col}`", whole).alias("row"),
                                             kinds.alias(kinds_col))
    return clean.unionByName(changed.select("row.*", kinds_col))


def private_documents(spark: SparkSession, base_dir: str, key: str = "set a key of your own") -> DataFrame:
    """Every document with its personal data replaced by surrogates, and how many values were replaced."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key).withColumn("n_replaced", F.size("replaced").cast("long"))
