"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is a DataFrame expression. Patterns never try again from within a run of characters that has
failed them, so their time grows with the text's length alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT = 40
SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"
LOCAL = "A-Za-z0-9._%+-"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether a number passes the check of payment cards: every second digit from the right counts double."""
    number = F.reverse(digits(value))
    each = F.transform(F.split(number, ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod97(value: Column) -> Column:
    """Whether an account number's check digits fit: with its start moved to the end and letters as numbers from
    10 on, it leaves 1 when divided by 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")
    code = lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)
    return F.aggregate(moved, F.lit(0), lambda rest, c: (rest * F.when(c.rlike("[0-9]"), 10).otherwise(100) + code(c)) % 97) == 1


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    hint: str  # no text without this can match
    confirmed: Callable[[Column], Column]
    score: float  # without context
    context: str  # words that make the kind likelier


#: In the order in which spans are listed. Spans that score below ACCEPTED are dropped.
ACCEPTED = 0.5
KINDS = (
    Kind("email", rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda v: F.lit(True), 0.9, "mail|contact|write to"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".",
         lambda v: v.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})){3}$"), 0.6, r"\bip\b|address|server|host|login"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", "",
         lambda v: F.length(digits(v)).between(16, 19) & luhn(v), 0.7, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+",
         lambda v: F.length(digits(v)).between(8, 15), 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])", "",
         mod97, 0.8, "iban|account|bank"),
    Kind("secret", r"(?<![A-Za-z0-9])[A-Fa-f0-9]{32,128}(?![A-Za-z0-9])", "",
         lambda v: v.rlike("[0-9]") & v.rlike("[A-Fa-f]"), 0.3, "token|secret|key|password"),
)


def spans_of(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind in the non-null ``text``."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))

    def located(found: Column) -> Column:
        # What lies between the matches tells where they start.
        gaps = F.split(text, kind.pattern, -1)
        sizes = F.transform(found, lambda value, i: F.struct(value.alias("value"), F.length(F.get(gaps, i)).alias("gap")))
        start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<value: string, start: int, end: int>>").alias("all"))

        def add(state: Column, match: Column) -> Column:
            at = state["end"] + match["gap"]
            end = at + F.length(match["value"])
            row = F.struct(match["value"].alias("value"), at.alias("start"), end.alias("end"))
            return F.struct(end.alias("end"), F.when(kind.confirmed(match["value"]), F.concat(state["all"], F.array(row))).otherwise(state["all"]).alias("all"))

        return F.aggregate(sizes, start, add, lambda state: state["all"])

    def scored(span: Column) -> Column:
        near = F.substr(text, F.greatest(span["start"] - CONTEXT + 1, F.lit(1)), span["end"] - span["start"] + 2 * CONTEXT)
        score = F.when(F.lower(near).rlike(kind.context), F.lit(min(1.0, kind.score + 0.3))).otherwise(F.lit(kind.score))
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), score.alias("score"))

    some = F.exists(matches, kind.confirmed)
    if kind.hint:
        some = F.contains(text, F.lit(kind.hint)) & some
    spans = F.filter(F.transform(located(matches), scored), lambda s: s["score"] >= ACCEPTED)
    return F.when(some, spans).otherwise(F.array().cast(SPANS))


def find_spans(text: Column) -> Column:
    """All personal data in a text: an array of (kind, start, end, score), by kind in the order of KINDS, then by start.

    Positions count code points, the end is exclusive. Spans of one kind do not overlap, those of several may.
    A null text has none.
    """
    whole = F.coalesce(text, F.lit(""))
    return F.concat(*[spans_of(whole, kind) for kind in KINDS])


def listed(spans: Column) -> Column:
    """The spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, as in <EMAIL>; overlapping spans hide all that they cover.

    Null stays null.
    """
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def before(i: Column) -> Column:  # how far the earlier spans reach
        return F.coalesce(F.array_max(F.transform(F.slice(order, F.lit(1), i), lambda s: s["end"])), F.lit(0))

    def part(span: Column, i: Column) -> Column:
        plain = F.substr(text, before(i) + 1, F.greatest(span["start"] - before(i), F.lit(0)))
        return F.concat(plain, F.lit("<"), F.upper(span["kind"]), F.lit(">"))

    rest = F.substr(text, before(F.size(order)) + 1)
    return F.when(F.size(spans) > 0, F.concat(F.array_join(F.transform(order, part), ""), rest)).otherwise(text)
