"""Personal data in texts: patterns propose spans, checksums confirm them, and
nearby words adjust the score.

Everything is a column expression on the row itself, so there is no shuffle.
Positions come from splitting a text at its matches: a match starts where the
gaps and matches before it end.

The patterns start a match only where a run of their characters starts (or
where the match before ended) and never give characters back, so the time
grows with the text's length also for runs of any length.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEPT_FROM = 0.5
NEAR_CHARS = 40
TOTALS_AT_ONCE = 300


class Kind(NamedTuple):
    """What is looked for in texts that have ``sign``, how sure its pattern and
    checks make us, and the words before it that add ``NEAR_SCORE``."""

    sign: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    near: str


NEAR_SCORE = 0.3


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_address(value: Column) -> Column:
    return value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(\.|$)){4}$")


def is_card(value: Column) -> Column:
    return F.length(digits(value)).between(14, 19) & F.call_function("luhn_check", digits(value))


def is_phone(value: Column) -> Column:
    return F.length(digits(value)).between(10, 15)


def is_local_phone(value: Column) -> Column:
    in_groups = value.rlike(r"^\(?[0-9]{2,5}\)?[\x20/-]?[0-9]{3,4}([\x20-]?[0-9]{2,4}){1,2}$")
    return in_groups & F.length(digits(value)).between(7, 12)


def is_iban(value: Column) -> Column:
    """The country and its check digits go last, letters count from 10, and
    the number leaves 1 when divided by 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


# In the order in which spans with the same start are listed.
KINDS = {
    "email": Kind(
        "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda value: F.lit(True), 0.7, "mail|contact|write"
    ),
    "ip": Kind(r"[0-9]\.[0-9]", r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_address, 0.5, r"\bip\b|address|host|server|login"),
    "card": Kind("[0-9]", r"[0-9](?:[\x20-]?[0-9])++", is_card, 0.7, "card|visa|credit|carte|karte|tarjeta"),
    "phone": Kind(r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", is_phone, 0.6, "phone|tel|call|mobile|fax"),
    "iban": Kind(
        "[A-Z][0-9]", r"(?=[A-Z])(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}(?:\x20?[A-Z0-9]{3}[0-9]){1,6}+(?:\x20?[0-9]{1,3})?(?![A-Za-z0-9])", is_iban, 0.7, "iban|account|konto|compte|cuenta"
    ),
    # Without a country code only the words before it tell it from other numbers.
    "local_phone": Kind("[0-9]", r"(?=[+(0-9])(?<![A-Za-z0-9._%+-])[+(]?[0-9][\x20()./0-9-]*[0-9]", is_local_phone, 0.3, r"phone|\btel|call|mobile|fax"),
}


def running_totals(sizes: Column) -> Column:
    """Sums of an array's first 1, 2, ... numbers: within parts first, so that
    a long array isn't copied once for each of its numbers."""
    parts = F.ceil(F.size(sizes) / TOTALS_AT_ONCE).cast("int")
    cut = F.transform(F.slice(F.sequence(F.lit(0), parts), 1, parts), lambda i: F.slice(sizes, i * TOTALS_AT_ONCE + 1, TOTALS_AT_ONCE))

    def summed(values: Column, value_of: Callable[[Column], Column]) -> Column:
        """With a 0 before the first sum."""
        start = F.array(F.lit(0))
        return F.aggregate(values, start, lambda sums, v: F.concat(sums, F.array(F.element_at(sums, -1) + value_of(v))))

    before = F.slice(summed(cut, lambda part: F.aggregate(part, F.lit(0), lambda total, v: total + v)), 1, parts)
    within = F.transform(cut, lambda part: F.slice(summed(part, lambda v: v), 2, TOTALS_AT_ONCE))
    return F.flatten(F.zip_with(within, before, lambda sums, b: F.transform(sums, lambda s: s + b)))


def matches(text: Column, kind: Kind) -> Column:
    """Each match with its length, that of the gap before it included, and the
    end of that gap."""
    gaps, values = F.split(text, kind.pattern), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pairs = F.zip_with(
        gaps,
        values,
        lambda gap, value: F.struct(
            value.alias("value"), (F.char_length(gap) + F.char_length(value)).alias("size"), F.lower(F.substring(gap, -NEAR_CHARS, NEAR_CHARS)).alias("before")
        ),
    )
    # What follows the last match is a gap without a match.
    return F.when(text.rlike(kind.sign), F.filter(pairs, lambda p: p["value"].isNotNull())).otherwise(F.array())


def confirm(name: str) -> Callable[[Column, Column], Column]:
    """From a match and its end to its span, or null."""
    kind = KINDS[name]

    def span(match: Column, end: Column) -> Column:
        score = F.when(match["before"].rlike(kind.near), kind.score + NEAR_SCORE).otherwise(kind.score)
        place = [(end - F.char_length(match["value"])).alias("start"), F.lit(list(KINDS).index(name)).alias("rank"), end.alias("end")]
        return F.when(kind.confirmed(match["value"]) & (score >= KEPT_FROM), F.struct(*place, F.lit(name).alias("kind"), score.alias("score")))

    return span


def find_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``personal_data``, an array of (``start``, ``end``, ``kind``, ``score``).

    Positions count code points from 0 and ``end`` is excluded.  Spans are in
    order of their start, then of their kind in ``KINDS``.  Matches of one
    kind never overlap, those of different kinds may.  A null text counts as
    empty and has none.  Rows are taken one by one, so repeated rows and nulls
    elsewhere make no difference, and a column named ``personal_data`` is
    replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # One step after another: an expression inside a lambda runs for each element.
    found = docs.withColumn("__found", F.array(*[matches(text, kind) for kind in KINDS.values()]))
    found = found.withColumn("__sizes", F.transform("__found", lambda pairs: pairs["size"]))
    found = found.withColumn("__ends", F.transform("__sizes", running_totals))
    spans = [F.zip_with(F.col("__found")[i], F.col("__ends")[i], confirm(name)) for i, name in enumerate(KINDS)]
    spans = F.array_sort(F.filter(F.concat(*spans), lambda s: s.isNotNull()))
    found = found.withColumn("personal_data", F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"], s["score"])))
    return found.drop("__found", "__sizes", "__ends")
