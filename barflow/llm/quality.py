"""Quality rules whose cutoffs are certified to reject few good documents in every stratum.

This follows Angelopoulos et al., "Learn then Test" (2021), in built-in functions only:

1. One fold of the good documents gives each stratum's usual value and spread of every rule. A
   document's ``severity`` says how far beyond them its worst rule lies, on a grid of levels.
2. On the other labelled documents, the holdout, each level is tested as a cutoff: an exact binomial
   test of "it rejects more than ``risk`` of the stratum's good documents". Within a stratum the
   tests form a fixed sequence from loose to strict; across strata they share the error by
   Bonferroni's correction.
3. Of the certified cutoffs, that with the fewest mistakes on the holdout is used.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    exp,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    log,
    log2,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    std,
    struct,
    transform,
    when,
    xxhash64,
)

from barflow.llm.documents import get_consistent_labels, assign_fold, text
from barflow.operators.frames import evaluate_once, make_struct
from barflow.operators.skew import salted_join
from barflow.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule is a ratio of two counts, which is the worse the higher it is, and the least spread that
# is assumed for it. That keeps one symbol from looking extreme where good documents had none.
RULES = {
    "symbols": ("n_symbols", "word_chars", 0.005),
    "capitals": ("n_capitals", "word_chars", 0.01),
    "non_letters": ("n_non_letters", "word_chars", 0.01),
    "duplicate_lines": ("n_dup_lines", "n_lines", 0.05),
    "repeated_words": ("n_repeat_words", "n_words", 0.02),
    "long_words": ("word_chars", "n_words", 0.2),
    "short_words": ("n_words", "word_chars", 0.01),
}
# Severity s means 2 ** (s / LEVELS_PER_DOUBLING) spreads above the usual, or a little less.
LEVELS_PER_DOUBLING = 4
TOP_LEVEL = 40
SCALE_FOLD = 0
# The cutoffs of up to this many strata, some 200 bytes each, are broadcast.
BROADCAST_STRATA = 10_000

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_non_letters",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_WORD = r"[^\x20\x09-\x0D]+"
_POSITION_BITS = 31


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    r"""Add the ``COUNTS`` of each whole text, and ``base_failed`` if it is short or repetitive.

    Words lie between ASCII white space. Lines end at ``\n`` and count if they have a word; one is a
    duplicate if it equals an earlier one. A word is repeated if it is in a window of three words
    that the text has twice. A null or empty text has counts of 0 and fails. Every row is measured
    on its own, however long or often repeated, and nothing is shuffled.
    """
    content = col("content")
    words = col("words")
    lines = col("lines")
    own = {f"own_{n}": name for n, name in enumerate(docs.drop(*COUNTS).columns)}
    set_apart = [docs[f"`{name}`"].alias(alias) for alias, name in own.items()]
    rows = docs.select(*set_apart, text().alias("content"))
    rows = evaluate_once(
        rows,
        words=regexp_extract_all(content, lit(_WORD), 0),
        lines=F.filter(split(content, "\n"), lambda line: line.rlike(_WORD)),
        # Most of a text is small letters and white space. The other counts need only the rest.
        rest=regexp_replace(content, r"[a-z\x20\x09-\x0D]+", ""),
    )
    rows = _with_repeat_count(rows)

    def count(characters: str) -> Column:
        return length(regexp_replace("rest", f"[^{characters}]+", ""))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count("#*$%&|<>"),
        "n_capitals": count(r"\p{Lu}"),
        "n_non_letters": count(r"\P{L}"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": col("n_repeat_words"),
    }
    counted = evaluate_once(
        rows, counts=make_struct(**{name: counts[name].cast("long") for name in COUNTS})
    )
    kept = [col(alias).alias(name) for alias, name in own.items()]
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return counted.select(*kept, "counts.*").withColumn(
        "base_failed", (n_words < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Choose a cutoff for each value of ``stratum``, from ``labels`` that are 1 for good documents.

    With probability ``confidence``, in all strata at once, the cutoffs reject at most ``risk`` of
    the good documents that pass the base rules, if the labelled ones are a random sample.
    A stratum with too few labels for that, about a hundred by default, gets no row.

    A row has the ``stratum``, the ``scales`` of the rules, the ``cutoff`` and its evidence. Null is
    a stratum like any other. Null and contradictory labels are ignored, repeated rows count once,
    and of equally good cutoffs the loosest is taken.
    """
    eligible = measured.where(~col("base_failed")).select(
        "doc_id", _null_safe_key(stratum), *COUNTS
    )
    labelled = materialize(
        eligible.distinct().join(get_consistent_labels(labels), "doc_id")
    )
    is_good = col("label") == 1
    sets_scale = assign_fold() == SCALE_FOLD

    usual = {
        name: make_struct(
            mean=avg(_rule_metric(name)),
            spread=greatest(std(_rule_metric(name)), lit(least)),
        )
        for name, (_, _, least) in RULES.items()
    }
    good = labelled.where(is_good & sets_scale)
    scales = materialize(
        good.groupBy("stratum").agg(make_struct(**usual).alias("scales"))
    )

    holdout = _join_by_stratum(
        labelled.where(~sets_scale), scales, spread_by=col("doc_id")
    )
    histogram = holdout.groupBy("stratum", _severity().alias("severity")).agg(
        count_if(is_good).alias("good"), count_if(~is_good).alias("bad")
    )
    levels = explode(sequence(lit(0), lit(TOP_LEVEL)))
    is_rejected = (col("severity") > col("cutoff")).cast("long")
    tests = (
        histogram.withColumn("cutoff", levels)
        .groupBy("stratum", "cutoff")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(col("good") * is_rejected).alias("n_good_rejected"),
            F.sum("bad").alias("n_bad"),
            F.sum(col("bad") * is_rejected).alias("n_bad_rejected"),
        )
    )
    # A stricter cutoff never has a smaller p-value, so this filter is the fixed sequence.
    p_value = binomial_tail(col("n_good_rejected"), col("n_good"), risk)
    certified = tests.withColumn("p_value", p_value).where(
        col("p_value") <= (1 - confidence) / max(scales.count(), 1)
    )
    mistakes = col("n_good_rejected") + col("n_bad") - col("n_bad_rejected")
    place = row_number().over(
        Window.partitionBy("stratum").orderBy(mistakes, desc("cutoff"))
    )
    best = certified.withColumn("place", place).where("place = 1").drop("place")
    return materialize(best.join(scales, "stratum"))


def apply_cutoffs(
    measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add each row's ``severity``, its stratum's ``cutoff``, and whether it is ``kept``.

    A row is kept unless it fails the base rules or exceeds the cutoff. Where a stratum has no
    cutoff, both numbers are null and the base rules decide alone.
    """
    own = measured.drop("severity", "cutoff", "kept")
    rows = own.select(struct("*").alias("row"), _null_safe_key(stratum), *COUNTS)
    facts = cutoffs.select("stratum", "scales", "cutoff")
    joined = _join_by_stratum(
        rows, facts, spread_by=struct("row.doc_id", *COUNTS), how="left"
    )
    severity = when(col("cutoff").isNotNull(), _severity())
    is_within = coalesce(col("severity") <= col("cutoff"), lit(True))
    return joined.select("row.*", severity.alias("severity"), "cutoff").withColumn(
        "kept", ~col("base_failed") & is_within
    )


def binomial_tail(k: Column, n: Column, chance: float) -> Column:
    """The exact probability of at most ``k`` hits in ``n`` trials, if ``k`` is below the mean.

    Otherwise 1, which is as good a p-value. The last term is kept as a logarithm and the sum as a
    multiple of it, so that nothing underflows on the way.
    """
    if not 0 < chance < 1:
        raise ValueError(f"A chance must lie between 0 and 1, not {chance}.")

    def add_term(so_far: Column, i: Column) -> Column:
        growth = (n - i + 1) / i * (chance / (1 - chance))
        return make_struct(
            log=so_far["log"] + log(growth), multiple=1 + so_far["multiple"] / growth
        )

    no_hits = make_struct(log=n * math.log1p(-chance), multiple=1.0)
    hits = array_remove(sequence(lit(0), k), 0)
    tail = aggregate(
        hits, no_hits, add_term, lambda last: exp(last["log"]) * last["multiple"]
    )
    return when(k < n * chance, tail).otherwise(1.0)


def _with_repeat_count(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` for the array ``words``.

    Sorting brings equal windows together. They are first sorted as plain integers, a hash with the
    position in its low bits, and only those with a twin there are sorted again by their words.
    """
    words = col("words")

    def window(i: Column) -> list[Column]:
        return [words[i], words[i + 1], words[i + 2]]

    def position(coded: Column) -> Column:
        return coded.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")

    def spelled_out(coded: Column) -> Column:
        return make_struct(
            words=concat_ws(" ", *window(position(coded))), start=position(coded)
        )

    starts = when(size(words) > 2, sequence(lit(0), size(words) - 3)).otherwise(array())
    coded = transform(
        starts, lambda i: shiftleft(xxhash64(*window(i)), _POSITION_BITS) + i
    )
    rows = evaluate_once(rows, by_hash=sort_array(coded))
    suspects = _filter_adjacent_duplicates(
        col("by_hash"), lambda item: shiftright(item, _POSITION_BITS)
    )
    rows = evaluate_once(rows, by_words=sort_array(transform(suspects, spelled_out)))
    repeated = _filter_adjacent_duplicates(col("by_words"), lambda item: item["words"])[
        "start"
    ]
    covered = flatten(transform(repeated, lambda i: array(i, i + 1, i + 2)))
    return rows.withColumn("n_repeat_words", size(array_distinct(covered)))


def _filter_adjacent_duplicates(
    ordered: Column, key: Callable[[Column], Column]
) -> Column:
    """The items of an array that have the same ``key`` as a neighbour."""

    def has_twin(item: Column, i: Column) -> Column:
        return (key(item) == key(get(ordered, i - 1))) | (
            key(item) == key(get(ordered, i + 1))
        )

    return F.filter(ordered, has_twin)


def _null_safe_key(stratum: str) -> Column:
    """The stratum inside a struct, so that joins match its nulls."""
    return make_struct(value=col(stratum)).alias("stratum")


def _rule_metric(rule: str) -> Column:
    count, total, _ = RULES[rule]
    return col(count) / greatest(total, lit(1))


def _severity() -> Column:
    scales = col("scales")
    excesses = [
        (_rule_metric(name) - scales[name]["mean"]) / scales[name]["spread"]
        for name in RULES
    ]
    level = ceil(LEVELS_PER_DOUBLING * log2(greatest(lit(1.0), *excesses)))
    return F.least(level, lit(TOP_LEVEL)).cast("int")


def _join_by_stratum(
    rows: DataFrame, facts: DataFrame, spread_by: Column, how: str = "inner"
) -> DataFrame:
    if facts.count() <= BROADCAST_STRATA:
        return rows.join(broadcast(facts), "stratum", how)
    return salted_join(rows, facts, "stratum", spread_by, how)
