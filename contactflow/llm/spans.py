"""Find regular-expression matches with their places in a text, and replace them, in Spark expressions.

Places are counted in code points from 0, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: Column, pattern: str | Column) -> Column:
    """The leftmost non-overlapping matches as array<string>; empty for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.array().cast("array<string>"))


RUN = 128


def _running(sizes: Column) -> Column:
    """0 and the sums of the first 1, 2, ... sizes."""
    return F.aggregate(sizes, F.array(F.lit(0)), lambda acc, n: F.concat(acc, F.array(F.element_at(acc, -1) + n)))


def running_sums(sizes: Column) -> Column:
    """For each size the sum of those before it. Sums run within short stretches, as a growing array is copied at each step."""
    stretches = F.transform(F.sequence(F.lit(0), F.floor((F.greatest(F.size(sizes), F.lit(1)) - 1) / RUN).cast("int")),
                            lambda k: F.slice(sizes, k * RUN + 1, F.lit(RUN)))
    begins = _running(F.transform(stretches, lambda part: F.aggregate(part, F.lit(0), lambda acc, n: acc + n)))
    return F.flatten(F.transform(F.arrays_zip(stretches.alias("part"), F.slice(begins, 1, F.size(stretches)).alias("begin")), lambda z: F.transform(
        F.slice(_running(z["part"]), F.lit(1), F.size(z["part"])), lambda n: n + z["begin"])))


def placed(text: Column, found: Column, pattern: str | Column) -> Column:
    """array<struct<start int, end int, value string>> for the matches found with the same pattern.

    The pieces between the matches give their places. Texts without a match are not searched again.
    """
    gaps = F.slice(F.transform(F.split(text, pattern, -1), F.char_length), F.lit(1), F.size(found))
    both = F.arrays_zip(gaps.alias("gap"), found.alias("value"))
    sizes = F.transform(both, lambda m: m["gap"] + F.char_length(m["value"]))
    spans = F.transform(F.arrays_zip(both.alias("m"), running_sums(sizes).alias("at")), lambda z: F.struct(
        (z["at"] + z["m"]["gap"]).alias("start"), (z["at"] + z["m"]["gap"] + F.char_length(z["m"]["value"])).alias("end"),
        z["m"]["value"].alias("value")))
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def apart(spans: Column) -> Column:
    """Spans (start, end, by) in order, those that overlap made one with the first one's replacement."""
    kind = "array<struct<start:int,end:int,by:string>>"
    last = lambda acc: F.element_at(acc, -1)

    def add(acc: Column, s: Column) -> Column:
        joins = (F.size(acc) > 0) & (s["start"] < F.coalesce(F.try_element_at(acc, F.lit(-1))["end"], F.lit(0)))
        wider = F.struct(last(acc)["start"].alias("start"), F.greatest(last(acc)["end"], s["end"]).alias("end"), last(acc)["by"].alias("by"))
        return F.when(joins, F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(wider))).otherwise(F.concat(acc, F.array(s)))

    return F.aggregate(F.array_sort(spans).cast(kind), F.array().cast(kind), add)


def replaced(text: Column, spans: Column) -> Column:
    """text with each of its ordered, non-overlapping spans (start, end, by) replaced.

    A piece of text is found by counting from its start, so each stretch of spans gets its own short text first.
    """
    end_of = lambda i: F.when(i > 0, F.element_at(spans, F.greatest(i, F.lit(1)))["end"]).otherwise(0)

    def stretch(k: Column) -> Column:
        part, begin = F.slice(spans, k * RUN + 1, F.lit(RUN)), end_of(k * RUN)
        return F.struct(part.alias("part"), begin.alias("begin"), F.substring(text, begin + 1, F.element_at(part, -1)["end"] - begin).alias("text"))

    def pieces(z: Column) -> Column:
        before = lambda i: F.when(i > 0, F.element_at(z["part"], F.greatest(i, F.lit(1)))["end"]).otherwise(z["begin"])
        return F.array_join(F.transform(z["part"], lambda s, i: F.concat(
            F.substring(z["text"], before(i) - z["begin"] + 1, s["start"] - before(i)), s["by"])), "")

    stretches = F.transform(F.sequence(F.lit(0), F.floor((F.size(spans) - 1) / RUN).cast("int")), stretch)
    tail = F.substring(text, F.element_at(spans, -1)["end"] + 1, F.char_length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(F.transform(stretches, pieces), ""), tail)).otherwise(text)
