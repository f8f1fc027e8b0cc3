"""Quality rules whose thresholds adapt to each language and source.

A fixed cutoff that suits English prose rejects German for its long words and source code for its
symbols. Here each measure is sketched per language and source, and a document fails when it lies
far outside what is usual there. The limits are fences beyond the quantiles rather than the
quantiles themselves, so a clean source loses nothing. Only built-in expressions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm import quantiles
from tallyhouse.llm.arrays import WORD, let, total
from tallyhouse.llm.blocks import text_or_empty
from tallyhouse.operators.joins import join_enrich
from tallyhouse.storage.scratch import checkpoint_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRule:
    """A measure, as SQL over the text counts, that must not be unusually high.

    ``least_spread`` stands in where a group's values hardly vary. Without it, a source that never
    uses a symbol would lose every document that has one. ``over_words`` marks a measure that is a
    mean over the words or their characters, and so steadies as a text grows.
    """

    name: str
    measure: str
    least_spread: float
    has_lower_limit: bool = False
    over_words: bool = False


RULES = (
    QualityRule(
        "word_length",
        "word_chars / n_words",
        0.25,
        has_lower_limit=True,
        over_words=True,
    ),
    QualityRule("symbols", "n_symbols / n_words", 0.02, over_words=True),
    QualityRule("capitals", "n_capitals / word_chars", 0.005, over_words=True),
    QualityRule("duplicate_lines", "n_dup_lines / n_lines", 0.125),
)


@dataclass(frozen=True)
class ThresholdPolicy:
    """How limits follow from the sketches.

    The usual range of a measure runs from its ``tail`` quantile to the opposite one. The limits lie
    ``reach`` times the width of that range beyond its ends. A source with fewer than
    ``min_documents`` takes the limits of its language, and such a language those of the corpus.

    A mean over fewer words varies more. For a text shorter than the median, the width therefore
    grows with the square root of how many times shorter it is.
    """

    rules: Sequence[QualityRule] = RULES
    tail: float = 0.15
    reach: float = 3.0
    min_documents: int = 100


def evaluate_quality(
    docs: DataFrame, policy: ThresholdPolicy = ThresholdPolicy()
) -> DataFrame:
    """Per row: ``doc_id``, its text counts, ``base_failed``, ``kept`` and ``failed_rules``.

    Texts that are too short or too repetitive fail outright and do not shape the limits. Null and
    empty texts have no words, so they are among these. Long texts are counted whole. A null
    ``lang`` or ``source`` is a group of its own, and a value exactly on a limit passes. Null ids
    and repeated rows are judged like any other, further columns are ignored, and no rows give none.
    """
    return _evaluate_rules(docs, col("doc_id"), policy).withColumnRenamed(
        "carried", "doc_id"
    )


def filter_quality(
    docs: DataFrame, policy: ThresholdPolicy = ThresholdPolicy()
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns, whatever those are named."""
    return _evaluate_rules(docs, struct("*"), policy).filter("kept").select("carried.*")


def text_counts(text: Column) -> Column:
    """A struct of the counts that the rules are stated in."""

    def counts(words: Column, lines: Column) -> Column:
        named = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in named.items())
        )

    words = regexp_extract_all(text, lit(WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(array(words, lines), lambda parts: counts(parts[0], parts[1]))


def compute_baseline_ranges(
    counted: DataFrame, policy: ThresholdPolicy = ThresholdPolicy()
) -> DataFrame:
    """Per ``lang`` and ``source`` of rows with text counts, what is ``usual`` there.

    That is the ``low``, ``median`` and ``high`` quantile of each rule by name, and of ``n_words``.
    The rows are sketched once. The sketches of languages and of the corpus are merged from those.
    """
    measures = [
        expr(rule.measure).cast("double").alias(rule.name) for rule in policy.rules
    ]
    values = counted.select("lang", "source", *measures, "n_words").unpivot(
        ["lang", "source"], None, "rule", "value"
    )
    scopes = array(_scope_key("lang", "source"), _scope_key("lang"), lit("corpus"))
    sketches = checkpoint_table(
        quantiles.build_sketches(values, ["lang", "source", "rule"], "value")
    )
    scoped = sketches.select("*", posexplode(scopes).alias("breadth", "scope"))
    usual = quantiles.estimate_quantiles(
        quantiles.merge(scoped, ["scope", "rule"]),
        ["scope", "rule"],
        {"low": policy.tail, "median": 0.5, "high": 1 - policy.tail},
    )
    entry = struct("rule", struct("low", "median", "high"))
    ranges = (
        usual.filter(
            (col("n_values") >= policy.min_documents) | (col("scope") == "corpus")
        )
        .groupBy("scope")
        .agg(map_from_entries(collect_list(entry)).alias("usual"))
    )
    choices = scoped.select("lang", "source", "breadth", "scope").distinct()
    return (
        join_enrich(choices, checkpoint_table(ranges), on="scope")
        .filter(isnotnull("usual"))
        .groupBy("lang", "source")
        .agg(min_by("usual", "breadth").alias("usual"))
    )


def _evaluate_rules(
    docs: DataFrame, carried: Column, policy: ThresholdPolicy
) -> DataFrame:
    """Count once into a stored table, which feeds the sketches and then meets their limits."""
    counts = inline(array(text_counts(text_or_empty())))
    counted = checkpoint_table(
        docs.select(carried.alias("carried"), "lang", "source", counts)
    )
    counted = counted.withColumn(
        "base_failed",
        (col("n_words") < MIN_WORDS)
        | (100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")),
    )
    scope = _scope_key("lang", "source").alias("scope")
    ranges = compute_baseline_ranges(
        counted.filter(~col("base_failed")), policy
    ).select(scope, "usual")
    joined = join_enrich(
        counted.select("*", scope), checkpoint_table(ranges), on="scope"
    )
    broken = (
        when(_violates_rule(rule, policy.reach), rule.name) for rule in policy.rules
    )
    failed = array_compact(array(*broken))
    return joined.withColumns(
        {"kept": ~col("base_failed") & (size(failed) == 0), "failed_rules": failed}
    ).drop("scope", "lang", "source", "usual")


def _scope_key(*columns: str) -> Column:
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def _violates_rule(rule: QualityRule, reach: float) -> Column:
    value = when(col("n_words") > 0, expr(rule.measure))
    usual = col("usual")
    low = usual[rule.name]["low"]
    high = usual[rule.name]["high"]
    margin = reach * greatest(high - low, lit(rule.least_spread))
    if rule.over_words:
        shortness = try_divide(usual["n_words"]["median"], "n_words")
        margin = margin * sqrt(greatest(shortness, lit(1.0)))
    return (value > high + margin) | (
        lit(rule.has_lower_limit) & (value < low - margin)
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs more than once.

    If all windows hash differently, none repeats. Otherwise sorting brings equal ones together.
    """
    firsts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def window(first: Column) -> list[Column]:
        return [words[first + step] for step in range(REPEAT_WINDOW)]

    def spelt(first: Column) -> Column:
        return struct(
            concat_ws(" ", *window(first)).alias("text"), first.alias("first")
        )

    def repeated(windows: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return entry["text"].isin(
                *(get(windows, at + step)["text"] for step in (-1, 1))
            )

        return sort_array(F.filter(windows, has_twin)["first"])

    def covered(starts: Column) -> Column:
        def newly(start: Column, at: Column) -> Column:
            return least(lit(REPEAT_WINDOW), start - get(starts, at - 1))

        return total(transform(starts, newly))

    hashes = array_distinct(transform(firsts, lambda first: xxhash64(*window(first))))
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(hashes) == size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(let(let(sort_array(transform(firsts, spelt)), repeated), covered))
    )
