"""Quality rules whose thresholds adapt to each language and source.

Every document is measured. Mergeable quantile sketches of the measures, one for each language and
source, give each group its own limits; the smaller a group, the more its language and all documents
count for them. Joined to the documents, the limits decide which ones are kept. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.session import cut_lineage

BLANKS = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
REPEAT_PERCENT = 50
WINDOW = 3

#: The measures with adaptive limits: name, whether low values fail as well, and the least spread that
#: counts as normal, so that a group of equal values does not reject a first small difference.
MEASURES = (
    ("symbols_per_word", False, 0.05),
    ("word_length", True, 0.5),
    ("repeated_lines", False, 0.1),
    ("repeated_words", False, 0.1),
)
#: Measures whose normal values differ by language, so that limits of other languages say nothing.
BY_LANGUAGE = {"word_length"}


def measured(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds counts of the whole text: n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    A null text has none. Windows of three words are told apart by a 64-bit hash.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words, windows, at = (F.col(f"__{name}") for name in ("words", "windows", "at"))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    window = F.transform(words, lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))
    twice = F.filter(windows, lambda w, i: (F.get(windows, i - 1)["hash"] == w["hash"]) | (F.get(windows, i + 1)["hash"] == w["hash"]))
    # Windows in text order: each adds the words that the one before does not reach.
    new_words = F.aggregate(F.transform(at, lambda start, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - start, F.lit(WINDOW)))), F.lit(0), lambda n, more: n + more)
    df = documents.withColumns({"__words": F.array_remove(F.split(whole, BLANKS), ""), "__lines": lines})
    df = df.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long"),
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__windows": F.sort_array(F.slice(window, F.lit(1), F.greatest(F.size(words) - WINDOW + 1, F.lit(0)))),
    }).drop("__words", "__lines")
    df = df.withColumn("__at", F.sort_array(F.transform(twice, lambda w: w["at"]))).drop("__windows")
    return df.withColumn("n_repeat_words", new_words.cast("long")).drop("__at")


def rates() -> dict[str, Column]:
    """The measures of MEASURES from a document's counts; null without words."""
    words = F.when(F.col("n_words") > 0, F.col("n_words"))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "word_length": F.col("word_chars") / words,
        "repeated_lines": F.when(words > 0, F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
        "repeated_words": F.col("n_repeat_words") / words,
    }


def limits(measures: DataFrame, group: list[str], min_rows: int, reach: float) -> DataFrame:
    """Lowest and highest accepted value of each measure for each group.

    They lie ``reach`` times the distance of the quartiles beyond these. A group of n documents, fewer than
    ``min_rows``, has a share of n / min_rows in its quartiles; the rest is that of its language, the first column
    of ``group``, and if that is small too, of all documents. So limits change gradually as a group grows. For the
    measures of BY_LANGUAGE other languages do not count; there, the limits of a small language are wider instead.
    """
    names = [name for name, _, _ in MEASURES]
    sketches = measures.groupBy(*group).agg(*[F.kll_sketch_agg_double(name).alias(name) for name in names])
    sketches = cut_lineage(sketches)
    merged = sketches.agg(*[F.kll_merge_agg_double(name).alias(f"all_{name}") for name in names])
    related = sketches.groupBy(F.col(group[0]).alias("related")).agg(*[F.kll_merge_agg_double(name).alias(f"related_{name}") for name in names])
    joined = sketches.join(related, F.col(group[0]).eqNullSafe(F.col("related"))).join(F.broadcast(merged))  # merged is one row

    def averaged(name: str, quantile: float) -> Column:
        value = F.lit(None).cast("double")
        for sketch in ([] if name in BY_LANGUAGE else [f"all_{name}"]) + [f"related_{name}", name]:
            n = F.kll_sketch_get_n_double(sketch)
            own = F.when(n > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(quantile)))
            share = F.least(n / min_rows, F.lit(1.0))
            value = F.coalesce(share * own + (1 - share) * value, own, value)
        return value

    quartiles = joined.select(*group, *[averaged(name, q).alias(f"{side}_{name}") for name in names for side, q in (("low", 0.25), ("high", 0.75))],
                              *[F.kll_sketch_get_n_double(f"related_{name}").alias(f"n_{name}") for name in names])
    out = []
    for name, low_fails, spread in MEASURES:
        low, high = F.col(f"low_{name}"), F.col(f"high_{name}")
        room = reach * F.greatest(high - low, F.lit(spread))
        if name in BY_LANGUAGE:
            room *= F.greatest(min_rows / F.greatest(f"n_{name}", F.lit(1)), F.lit(1.0))
        out += [(low - room if low_fails else F.lit(None).cast("double")).alias(f"least_{name}"), (high + room).alias(f"most_{name}")]
    return quartiles.select(*group, *out)


def judge(documents: DataFrame, min_rows: int = 200, reach: float = 3.0) -> DataFrame:
    """Measures and verdict of every document.

    Needs columns doc_id, text, lang and source; others are ignored. Returns doc_id, the counts of
    ``measured``, ``base_failed`` (under MIN_WORDS words, or over REPEAT_PERCENT percent of them in repeated
    windows) and ``kept``: false if that failed or a measure lies outside its group's limits. A null
    language or source is a group like any other, and rows with equal ids are judged one by one.
    """
    counts = measured(documents.select("doc_id", "text", "lang", "source")).drop("text")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    counts = cut_lineage(counts.withColumns(rates() | {"base_failed": failed}))
    bounds = limits(counts, ["lang", "source"], min_rows, reach).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    joined = counts.join(bounds, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    inside = F.lit(True)
    for name, _, _ in MEASURES:
        inside &= F.coalesce(F.col(name) >= F.col(f"least_{name}"), F.lit(True)) & F.coalesce(F.col(name) <= F.col(f"most_{name}"), F.lit(True))
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & inside).alias("kept"), "n_lines")
