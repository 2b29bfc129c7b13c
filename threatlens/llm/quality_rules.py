"""Quality rules whose limits adapt to each language and source.

A fixed base rule rejects very short and highly repetitive texts.  For the
others, each ratio of MEASURES is compared with what is usual among documents
of the same language and source.  "Usual" is read from KLL quantile sketches:
one pass builds a sketch for each pair of language and source, and these merge
into sketches of a language and of everything.  What is usual in a group is a mean
of its own value and its language's, which counts like PRIOR documents, and so is a
language's with that of everything: small groups lean on larger ones.  A ratio fails if it lies further from the median
than SPREADS times the distance between the median and the 10th percentile, and
further than the measure's slack: both bounds look at the ordinary half of a
group, so that a source full of junk does not make junk usual.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.llm.statistics import text_statistics
from threatlens.sources.storage import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
PRIOR = 200
SPREADS = 10.0
SKETCH_SIZE = 200

#: measure -> (its ratio of two statistics, distance from the median that is always allowed, whether low values fail too)
MEASURES = {
    "symbols_per_word": ("n_symbols", "n_words", 0.2, False),
    "upper_share": ("n_upper", "word_chars", 0.15, False),
    "dup_line_share": ("n_dup_lines", "n_lines", 0.5, False),
    "repeat_share": ("n_repeat_words", "n_words", 0.4, False),
    "word_length": ("word_chars", "n_words", 2.0, True),
}
_GROUP = ["lang", "source"]


def _ratio(measure: str) -> Column:
    above, below = MEASURES[measure][:2]
    return F.col(f"s.{above}") / F.greatest(F.col(f"s.{below}"), F.lit(1))


def base_failed() -> Column:
    """Fewer than 50 words, or over half of the words inside repeated three-word windows."""
    return (F.col("s.n_words") < MIN_WORDS) | (100 * F.col("s.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("s.n_words"))


def quality_limits(stats: DataFrame) -> DataFrame:
    """One row for each language and source: ``low`` and ``high`` structs with the limits of each measure.

    ``stats`` has lang, source and the statistics struct ``s``.
    """
    def merged(sketches: DataFrame, keys: list[str], name: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(F.sum("n").alias(f"n_{name}"), F.struct(
            *[F.kll_merge_agg_double(f"sketch.{m}").alias(m) for m in MEASURES]).alias(name))

    groups = stats.groupBy(*_GROUP).agg(F.count("*").alias("n"), F.struct(
        *[F.kll_sketch_agg_double(_ratio(m), F.lit(SKETCH_SIZE)).alias(m) for m in MEASURES]).alias("sketch"))
    groups = materialize(groups, stats.sparkSession, "quality-rules")
    langs = merged(groups, ["lang"], "by_lang").withColumnRenamed("lang", "of_lang")
    whole = merged(groups, [], "overall")
    chosen = (groups.join(langs, F.col("lang").eqNullSafe(F.col("of_lang")))
              .join(F.broadcast(whole), F.lit(True)))  # one row

    def usual(measure: str, share: float) -> Column:
        own, of_lang, of_all = (F.kll_sketch_get_quantile_double(f"{s}.{measure}", F.lit(share)) for s in ("sketch", "by_lang", "overall"))
        n, n_lang = F.col("n"), F.col("n_by_lang")
        return (n * own + PRIOR * (n_lang * of_lang + PRIOR * of_all) / (n_lang + PRIOR)) / (n + PRIOR)

    def limit(measure: str, side: int) -> Column:
        slack, both = MEASURES[measure][2:]
        if side < 0 and not both:
            return F.lit(float("-inf"))
        median, tenth = usual(measure, 0.5), usual(measure, 0.1)
        return median + side * F.greatest(SPREADS * (median - tenth), F.lit(slack))

    return chosen.select(*_GROUP, *[F.struct(*[limit(m, side).alias(m) for m in MEASURES]).alias(name)
                                    for name, side in (("low", -1), ("high", 1))])


def judge(docs: DataFrame, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with the struct ``s`` (statistics) and the booleans ``base_failed`` and ``kept``.

    Without ``keep_text`` the text column is left out and texts are measured once; with it they are measured twice,
    for the limits and for the result, rather than written on the way.
    ``docs`` has lang and source, either of which may be null: null is a language or source of its own.
    A null or empty text has no words and fails the base rule.  Columns of ``docs`` with the names of the three new
    ones are replaced; all others stay, whatever their names.
    """
    carried = [c for c in docs.columns if keep_text or c != text_col]
    measured = (docs.select(F.struct(*carried).alias("row"), "lang", "source", text_statistics(text_col).alias("s"))
                .withColumn("base_failed", base_failed()))
    if not keep_text:
        measured = materialize(measured, docs.sparkSession, "quality-rules")
    limits = materialize(quality_limits(measured.select("lang", "source", "s", "base_failed").where(~F.col("base_failed"))),
                         docs.sparkSession, "quality-rules")
    within = reduce(Column.__and__, [_ratio(m).between(F.col(f"low.{m}"), F.col(f"high.{m}")) for m in MEASURES])
    return (measured.join(limits.withColumnsRenamed({"lang": "of_lang", "source": "of_source"}),
                          F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True)))
            .select(*[F.col("row").getField(c).alias(c) for c in carried if c not in ("s", "base_failed", "kept")],
                    "s", "base_failed", "kept"))
