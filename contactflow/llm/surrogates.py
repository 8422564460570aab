"""Personal data replaced by made-up values of the same kind.

E-mail addresses, phone numbers, card numbers, IP addresses and full names
give way to surrogates made from a secret key. One value has one surrogate in
the whole corpus, so mentions of a person still belong together. Two values
never share one, and no surrogate is a value that occurs; clashes are found by
grouping and the losers drawn again. Letters stay letters of their script and
case, digits stay digits, card numbers pass their check digit, and given names
keep gender and script. A value too short for a free surrogate of its size gets a
longer one. All work is done in Spark expressions.

A person is a known given name with the capitalised words after it. Where the
same text has only the first or last word of that name, it gets that word of
the surrogate. People with other given names stay.

Odd input: null, empty and very long texts, repeated rows and empty tables are
processed as they are; a column n_replaced gives way to the result's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contactflow.llm.given_names import NAMES
from contactflow.llm.scratch import saved
from contactflow.llm.spans import matches, placed, replaced

# Every repeated group has an upper limit: Java's expressions call themselves for each repetition.
WORD = r"[\p{Lu}\p{Lo}][\p{L}\p{M}]*+(?:['’-][\p{L}\p{M}]++){0,3}+"
PARTICLE = r"(?:d[aeiou]s?|del|della|von|van|der|den|ter|la|le|el|al|bin|ibn)"
# From each capitalised word, that word and up to five after it, with particles and initials between them.
TITLED = rf"(?<![\p{{L}}\p{{M}}'’-])(?=({WORD}(?:\x20(?:{PARTICLE}\x20){{0,2}}(?:\p{{Lu}}\.\x20){{0,3}}{WORD}){{1,5}})){WORD}"
COUNTRY = r"^(?:\+|00)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,}",
    "ip": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9])[3-6][0-9]{3}(?:[ -]?[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9A-Za-z])(?:(?:\+|00(?=[1-9]))[0-9](?:[ .()-]{0,2}[0-9]){7,14}"
             r"|(?:\([0-9]{2,4}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3,5}[ .-][0-9]{4})(?![0-9])",
}
ANY = "|".join(f"(?:{p})" for p in KINDS.values())
MAILS = ("example.com", "example.net", "example.org")
# Letters to draw from, by the letters they stand in for.
LETTERS = {
    r"\p{IsLatin}": "abcdefghijklmnopqrstuvwxyz", r"[\p{IsLatin}&&\p{Lu}]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "[0-9]": "0123456789",
    r"\p{IsCyrillic}": "абвгдежзийклмнопрстуфхцчшщыэюя", r"[\p{IsCyrillic}&&\p{Lu}]": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω", r"[\p{IsGreek}&&\p{Lu}]": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    r"[\p{IsArabic}&&\p{L}]": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي", r"[\p{IsHebrew}&&\p{L}]": "אבגדהוזחטיכלמנסעפצקרשת",
    r"[\p{IsDevanagari}&&\p{L}]": "कखगघचछजझटठडढतथदधनपफबभमयरलवशषसह", r"\p{IsHan}": "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそたちつてとなにぬねの", r"\p{IsKatakana}": "アイウエオカキクケコサシスセソタチツテトナニヌネノ",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하고노도로모보소오조초코토포호",
}
SAME_SIZE = 4  # draws before a surrogate grows, for values so short that all surrogates of their size may be taken


def _given(word: Column) -> Column:
    """The form in which a word would be in the table of given names."""
    return F.initcap(F.substring_index(word, "-", 1))


def people(text: Column) -> Column:
    """The distinct full names in a text: a known given name and what follows, unless that ends the name before it."""
    known = sorted({n for names in NAMES.values() for n in names})
    titled = F.coalesce(F.regexp_extract_all(text, F.lit(TITLED), F.lit(1)), F.array().cast("array<string>"))
    named = F.filter(titled, lambda t: _given(F.substring_index(t, " ", 1)).isin(known))
    return F.array_distinct(F.filter(named, lambda t, i: ~F.coalesce(F.get(named, i - 1).endswith(F.concat(F.lit(" "), t)), F.lit(False))))


def _pattern(names: Column) -> Column:
    """ANY, and the names, whole or by their first or last word."""
    ends = F.flatten(F.transform(names, lambda p: F.array(F.substring_index(p, " ", 1), F.substring_index(p, " ", -1))))
    longest_first = F.reverse(F.array_sort(F.transform(F.array_union(names, ends), lambda p: F.struct(F.char_length(p).alias("n"), p.alias("p")))))
    either = F.array_join(F.transform(longest_first["p"], lambda p: F.replace(p, F.lit("."), F.lit("[.]"))), "|")
    return F.when(F.size(names) > 0, F.concat(F.lit(ANY + r"|(?<![\p{L}\p{M}])(?:"), either, F.lit(r")(?![\p{L}\p{M}])"))).otherwise(ANY)


def _whole(value: Column, names: Column) -> Column:
    """The full name that a value is, or is the first or last word of; other values stay."""
    part = F.filter(names, lambda p: p.startswith(F.concat(value, F.lit(" "))) | p.endswith(F.concat(F.lit(" "), value)))
    return F.when(F.array_contains(names, value), value).otherwise(F.coalesce(F.get(part, F.lit(0)), value))


def _kind(value: Column) -> Column:
    kind = F.lit("name")
    for name in ("phone", "card", "ip", "email"):
        kind = F.when(value.rlike(f"^(?:{KINDS[name]})$"), name).otherwise(kind)
    return kind


def _number(digest: Column, at: Column | int) -> Column:
    """A number below 65536 from place `at` of a digest of 128 hexadecimal digits."""
    return F.conv(F.substring(digest, F.pmod(F.lit(at) * 4, F.lit(124)) + 1, F.lit(4)), 16, 10).cast("int")


def _reshaped(value: Column, digest: Column) -> Column:
    """Each letter and digit drawn anew from its own alphabet; other characters stay."""

    def draw(c: Column, i: Column) -> Column:
        out = c
        for cls, alphabet in LETTERS.items():
            out = F.when(c.rlike(cls), F.substring(F.lit(alphabet), _number(digest, i) % len(alphabet) + 1, F.lit(1))).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(value, ""), draw), "")


def _checked(card: Column) -> Column:
    """A card number whose last digit makes the check sum right."""
    digits = F.regexp_replace(card, "[^0-9]", "")
    body = F.transform(F.split(F.substring(digits, F.lit(1), F.char_length(digits) - 1), ""), lambda d: d.cast("int"))
    doubled = F.transform(F.reverse(body), lambda d, i: F.when(i % 2 == 0, (d * 2) % 10 + F.floor(d * 2 / 10)).otherwise(d).cast("int"))
    check = F.pmod(-F.aggregate(doubled, F.lit(0), lambda a, d: a + d), F.lit(10))
    return F.concat(F.substring(card, F.lit(1), F.char_length(card) - 1), check.cast("string"))


def surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The surrogate of a value; another attempt gives another one, after SAME_SIZE attempts a longer one.

    Cards and IP addresses have a fixed size, and far more values than any corpus holds.
    """
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, attempt.cast("string"), value), 512)
    more = F.greatest(attempt - SAME_SIZE, F.lit(0))
    value = (F.when(kind == "email", F.concat(F.repeat(F.substring(value, 1, 1), more), value))
             .when(kind.isin("phone", "name"), F.concat(value, F.repeat(F.lower(F.right(value, F.lit(1))), more))).otherwise(value))
    shaped = _reshaped(value, digest)
    mail = F.concat(F.substring_index(shaped, "@", 1), F.lit("@"),
                    F.element_at(F.array(*map(F.lit, MAILS)), _number(digest, 30) % len(MAILS) + 1))
    ip = F.concat_ws(".", *[(_number(digest, i) % 254 + 1).cast("string") for i in range(4)])
    card = _checked(F.concat(F.substring(value, 1, 1), F.substring(shaped, F.lit(2), F.char_length(shaped))))
    country = F.regexp_extract(value, COUNTRY, 0)
    phone = F.concat(country, F.substring(shaped, F.char_length(country) + 1, F.char_length(shaped)))
    first = F.substring_index(value, " ", 1)
    given = F.lit(None).cast("string")
    for names in NAMES.values():
        given = F.when(_given(first).isin(names),
                       F.element_at(F.array(*map(F.lit, names)), _number(digest, 29) % len(names) + 1)).otherwise(given)
    given = F.when(F.upper(first) == first, F.upper(given)).otherwise(given)
    rest = F.transform(F.split(value, " "), lambda w, i: F.when(w.rlike(r"^\p{Ll}"), w).otherwise(F.get(F.split(shaped, " "), i)))
    name = F.concat_ws(" ", given, F.array_join(F.slice(rest, 2, F.size(rest)), " "))
    return F.when(kind == "email", mail).when(kind == "ip", ip).when(kind == "card", card).when(kind == "phone", phone).otherwise(name)


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """(kind, value, by) for distinct (kind, value): no two values share a surrogate, none is a value itself."""
    real = values.select("kind", F.col("value").alias("by"))
    done = None
    left = values.withColumn("attempt", F.lit(0))
    while True:
        drawn = left.withColumn("by", surrogate(F.col("kind"), F.col("value"), F.col("attempt"), key))
        first = F.row_number().over(Window.partitionBy("kind", "by").orderBy("value")) == 1
        taken = real if done is None else real.unionByName(done.select("kind", "by"))
        tried = saved(drawn.withColumn("first", first).join(taken.distinct().withColumn("taken", F.lit(True)), ["kind", "by"], "left")
                      .select("kind", "value", "by", "attempt", (F.col("first") & F.col("taken").isNull()).alias("free")), "surrogates")
        new = tried.filter("free").select("kind", "value", "by")
        done = new if done is None else done.unionByName(new)
        left = tried.filter("NOT free").select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        if left.isEmpty():
            return done


def pseudonymised(documents: DataFrame, key: str) -> DataFrame:
    """documents with personal data in text replaced, plus n_replaced. A null text stays null."""
    text_key = F.xxhash64("doc_id", "text")
    named = documents.select(text_key.alias("text_key"), "text", people(F.col("text")).alias("people")).withColumn("pattern", _pattern(F.col("people")))
    found = named.withColumn("found", matches(F.col("text"), F.col("pattern"))).filter(F.size("found") > 0)
    spans = saved(found.select("text_key", "people", F.explode(placed(F.col("text"), F.col("found"), F.col("pattern"))).alias("span")).distinct()
                  .select("text_key", "span.start", "span.end", F.col("span.value").alias("part"), _kind(F.col("span.value")).alias("kind"),
                          _whole(F.col("span.value"), F.col("people")).alias("value")), "personal-spans")
    by = surrogates(spans.select("kind", "value").distinct(), key)
    word = F.when(F.col("part") == F.col("value"), F.col("by")).when(
        F.col("value").startswith(F.concat("part", F.lit(" "))), F.substring_index("by", " ", 1)).otherwise(F.substring_index("by", " ", -1))
    cuts = (spans.join(by, ["kind", "value"]).groupBy("text_key")
            .agg(F.array_sort(F.collect_list(F.struct("start", "end", word.alias("by")))).alias("cuts")))
    others = [c for c in documents.columns if c != "n_replaced"]
    rows = documents.select(F.struct(*others).alias("row"), text_key.alias("text_key"))
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(replaced(F.col("row.text"), F.col("cuts")))
    return rows.join(cuts, "text_key", "left").select(
        *[(text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in others],
        F.coalesce(F.size("cuts"), F.lit(0)).alias("n_replaced"))


def pseudonymised_documents(spark, tables_dir: str, key: str = "contactflow") -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pseudonymised(documents.select("doc_id", "text"), key)
