"""Find personal data in texts with SQL functions alone.

Regular expressions propose spans, checksums confirm card and account numbers,
and words right before a span raise its score.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements summed at a time by ``running_totals``.
BLOCK = 256
#: Characters before a span in which context words count.
CONTEXT_CHARS = 48
#: Kinds that rest on their form and context alone need this score.
LEAST_SCORE = 0.7


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running_totals(numbers: Column) -> Column:
    """For each number, the sum of those before it."""
    total = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda a, x: a + x)

    def of(numbers: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / BLOCK).cast("int"))
        blocks = F.transform(starts, lambda b: total(F.slice(numbers, b * BLOCK + 1, F.lit(BLOCK))))

        def before(blocks: Column) -> Column:
            def at(_: Column, i: Column) -> Column:
                full = F.floor(i / BLOCK).cast("int")
                return total(F.slice(blocks, F.lit(1), full)) + total(F.slice(numbers, full * BLOCK + 1, i % BLOCK))

            return F.transform(numbers, at)

        return let(blocks, before)

    return F.when(F.size(numbers) > 0, let(numbers, of)).otherwise(F.array().cast("array<bigint>"))


def digits_of(value: Column) -> Column:
    """The ASCII digits alone."""
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits' Luhn sum is a multiple of ten."""

    def check(d: Column) -> Column:
        def term(i: Column) -> Column:
            x = F.substring(d, -i, F.lit(1)).cast("int")
            return F.when(i % 2 == 1, x).otherwise(2 * x - F.when(x > 4, 9).otherwise(0))

        return F.aggregate(F.sequence(F.lit(1), F.length(d)), F.lit(0), lambda total, i: total + term(i)) % 10 == 0

    return let(digits_of(value), check)


def passes_mod_97(value: Column) -> Column:
    """Whether an account number in international form leaves 1 by 97."""

    def check(v: Column) -> Column:
        moved = F.concat(F.substring(v, 5, 64), F.substring(v, 1, 4))
        number = F.transform(F.split(moved, "(?<=.)(?=.)"), lambda c: F.conv(c, 36, 10).cast("int"))
        return F.aggregate(number, F.lit(0), lambda rest, n: (rest * F.when(n > 9, 100).otherwise(10) + n) % 97) == 1

    return let(F.regexp_replace(value, " ", ""), check)


class Kind(NamedTuple):
    """What proposes a span, what confirms it, and what its score is made of.

    ``hint`` is in every text with a match, and quick to look for.
    """

    name: str
    hint: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str


def _small_parts(value: Column) -> Column:
    # Parts of over nine digits are too large whatever they are.
    part = lambda p: F.regexp_replace(p, "^0+(?=.)", "")
    return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) <= 3) & (F.substring(part(p), 1, 3).cast("int") <= 255))


def _digit_count(low: int, high: int) -> Callable[[Column], Column]:
    return lambda value: F.length(digits_of(value)).between(low, high)


#: Possessive quantifiers and the limits in front match what plain ones would,
#: without trying a long run of characters again from each of them.
_LOCAL = "[A-Za-z0-9._%+-]"
KINDS = (
    Kind("email", "@", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True), 0.8, "mail|contact|write"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _small_parts, 0.5, "ip|address|host|server|login"),
    Kind("card", r"[0-9][\x20-]?[0-9]", r"[0-9](?:[\x20-]?[0-9]){11,}+", lambda v: _digit_count(12, 19)(v) & passes_luhn(v), 0.7, "card|credit|debit|visa|master|pay"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _digit_count(9, 15), 0.6, "phone|tel|call|mobile|fax"),
)
MORE_KINDS = (
    Kind("iban", "[A-Z]{2}[0-9]{2}", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", passes_mod_97, 0.9, "iban|account|konto|bank"),
    Kind("social", "[0-9]-[0-9]{2}-[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda v: F.lit(True), 0.5, "ssn|social|security"),
)
SPAN = "struct<start:bigint,place:int,kind:string,end:bigint,score:double>"


def _spans(text: Column, kind: Kind, place: int) -> Column:
    """The kind's confirmed spans: leftmost matches that don't overlap."""

    def of(matches: Column) -> Column:  # each with the text since the one before
        def span(match: Column, before: Column) -> Column:
            near = F.lower(F.right(match["gap"], F.lit(CONTEXT_CHARS)))
            score = F.lit(kind.score) + F.when(near.rlike(kind.context), 0.2).otherwise(0.0)
            start = before + F.length(match["gap"])
            return F.struct(
                start.alias("start"),
                F.lit(place).alias("place"),
                F.lit(kind.name).alias("kind"),
                (start + F.length(match["value"])).alias("end"),
                F.when(kind.confirmed(match["value"]), score).alias("score"),
            )

        lengths = F.transform(matches, lambda m: F.length(m["gap"]) + F.length(m["value"]))
        return F.filter(F.zip_with(matches, running_totals(lengths), span), lambda s: s["score"].isNotNull())

    values, gaps = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern, -1)
    matches = F.zip_with(values, F.slice(gaps, F.lit(1), F.size(gaps) - 1), lambda v, g: F.struct(g.alias("gap"), v.alias("value")))
    return F.when(text.rlike(kind.hint), let(matches, of)).otherwise(F.array().cast(f"array<{SPAN}>"))


def _ordered_spans() -> Column:
    """All kinds' spans in the column ``text``, by start and then by kind."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    base = [_spans(text, kind, place) for place, kind in enumerate(KINDS)]
    more = [F.filter(_spans(text, kind, len(KINDS) + place), lambda s: s["score"] >= LEAST_SCORE) for place, kind in enumerate(MORE_KINDS)]
    ordered = F.array_sort(F.concat(*base, *more))
    return F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score")))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Adds ``spans`` to the documents: kind, start, end and score of each.

    ``documents`` needs ``text``.  Offsets count characters, with the end
    excluded; spans are in order of start, then of kind, and those of different
    kinds may overlap.  NULL counts as an empty text, which has no spans.  A
    column that is called ``spans`` already is replaced.  Repeated rows each get
    their spans.
    """
    return documents.withColumn("spans", _ordered_spans())


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with each span in ``text`` replaced by its kind, as ``<email>``.

    The columns stay as they are.  Of overlapping spans, the one that starts
    first is masked whole and the others from its end on.
    """
    name = "spans"
    while name in map(str.lower, documents.columns):
        name = f"_{name}"
    spans = F.filter(name, lambda s: s["end"] > s["start"])

    def masked(spans: Column) -> Column:
        def piece(s: Column, i: Column) -> Column:
            # Text from the furthest end before this span up to its start.
            done = F.greatest(F.lit(0).cast("long"), F.array_max(F.slice(spans, F.lit(1), i)["end"]))
            gap = F.substring(F.col("text"), (done + 1).cast("int"), F.greatest(F.lit(0), s["start"] - done).cast("int"))
            return F.when(s["end"] > done, F.concat(gap, F.lit("<"), s["kind"], F.lit(">"))).otherwise("")

        rest = F.substring(F.col("text"), (F.array_max(spans["end"]) + 1).cast("int"), F.length("text"))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    found = documents.withColumn(name, _ordered_spans())
    text = F.when(F.size(spans) > 0, let(spans, masked)).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*(F.col(f"`{c}`") for c in documents.columns))
