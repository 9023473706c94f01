"""Quality rules: text statistics and a learned decision list over them.

The list is learned by sequential covering.  Each rule is a conjunction of
thresholds, grown condition by condition on one part of the labelled rows for
the best information gain and pruned on the other part.  The rules become one
ordered ``CASE WHEN`` expression, so applying them is a plain projection.

Statistics, learning and verdicts all run as Spark aggregations and column
expressions; the Python here only picks the best entry of small count tables.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepipe.session import work_dir

WORD_BREAK = r"[\x20\x09-\x0D]+"
WORD_CHAR = r"[^\x20\x09-\x0D]"
NOT_SYMBOLS = r"[^#*$%&|<>]+"

FEATURES = ("n_words", "mean_word_chars", "symbols_per_word", "dup_line_share",
            "repeat_word_share", "capital_share", "closed_line_share")


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    Where any window repeats, they are sorted by hash, so equal ones become
    neighbours; the positions of repeated windows then cover three words each,
    overlaps once.
    """
    def repeated_positions(hashes):
        return _let(F.sort_array(F.transform(
            hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), neighbours)

    def neighbours(windows):
        same = F.filter(windows, lambda w, i: (
            F.coalesce(F.get(windows, i - 1)["h"] == w["h"], F.lit(False))
            | F.coalesce(F.get(windows, i + 1)["h"] == w["h"], F.lit(False))))
        return F.sort_array(F.transform(same, lambda w: w["i"]))

    def covered(positions):
        steps = F.transform(positions, lambda p, i: F.least(
            F.lit(3), F.coalesce(F.get(positions, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    none = F.lit(0).cast("long")
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, none).otherwise(_let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), none).otherwise(
            _let(repeated_positions(hashes), covered))))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts and ratios of every whole text, beside its ``doc_id``.

    A NULL text counts as empty: all counts are 0 and so are the ratios.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split("text", "\n"),
                     lambda line: line.rlike(WORD_CHAR))
    counted = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        _let(F.array_remove(F.split("text", WORD_BREAK), ""), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).alias("n_repeat_words"))).alias("w"),
        F.length(F.regexp_replace("text", NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
        _let(lines, lambda all_lines: F.struct(
            F.size(all_lines).cast("long").alias("n"),
            (F.size(all_lines) - F.size(F.array_distinct(all_lines))).cast("long").alias("dup"),
            F.size(F.filter(all_lines, lambda line: F.substring(F.rtrim(line), -1, 1)
                            .isin(".", "!", "?"))).alias("closed"),
        )).alias("lines"),
        F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).alias("capitals"))
    counted = counted.select("*", "w.*").drop("w")
    words = F.greatest("n_words", F.lit(1))
    n_lines = F.greatest(F.col("lines.n"), F.lit(1))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", F.col("lines.dup").alias("n_dup_lines"),
        "n_repeat_words",
        (F.col("word_chars") / words).alias("mean_word_chars"),
        (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("lines.dup") / n_lines).alias("dup_line_share"),
        (F.col("n_repeat_words") / words).alias("repeat_word_share"),
        (F.col("capitals") / F.greatest("word_chars", F.lit(1))).alias("capital_share"),
        (F.col("lines.closed") / n_lines).alias("closed_line_share"))


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` (above) or ``feature <= threshold``."""
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


def _all_of(conditions) -> Column:
    out = F.lit(True)
    for condition in conditions:
        out = out & condition.column()
    return out


def _any_of(rules) -> Column:
    out = F.lit(False)
    for rule in rules:
        out = out | _all_of(rule)
    return out


def _best_condition(rows: DataFrame, edges: dict[str, list[float]]) -> Condition | None:
    """The threshold with the largest information gain, from counts per value range."""
    def range_of(name):
        return F.size(F.filter(F.lit(edges[name]), lambda edge: edge < F.col(name)))

    ranges = F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), range_of(name).alias("range"))
        for name in edges]))
    counts = (rows.select(ranges.alias("r"), "bad").groupBy("r.feature", "r.range")
              .agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect())
    table: dict[str, dict[int, tuple[int, int]]] = {}
    for row in counts:
        table.setdefault(row["feature"], {})[row["range"]] = (row["bad"], row["n"])
    best, best_gain = None, 0.0
    for name in sorted(table):
        all_bad = sum(b for b, _ in table[name].values())
        all_n = sum(n for _, n in table[name].values())
        if not all_bad or all_bad == all_n:
            return None
        low_bad = low_n = 0
        for i, cut in enumerate(edges[name]):
            b, n = table[name].get(i, (0, 0))
            low_bad, low_n = low_bad + b, low_n + n
            for above, bad, total in ((False, low_bad, low_n), (True, all_bad - low_bad, all_n - low_n)):
                if bad and total < all_n:
                    gain = bad * (math.log2(bad / total) - math.log2(all_bad / all_n))
                    if gain > best_gain + 1e-9:
                        best, best_gain = Condition(name, above, cut), gain
    return best


def _pruned(rows: DataFrame, rule: list[Condition]) -> tuple[list[Condition], float, int]:
    """The start of ``rule`` that does best on ``rows``, its precision and its hits."""
    sums = []
    for i in range(1, len(rule) + 1):
        hit = _all_of(rule[:i]).cast("int")
        sums += [F.sum(hit * F.col("bad")).alias(f"b{i}"), F.sum(hit).alias(f"n{i}")]
    got = rows.agg(*sums).first()
    scored = []
    for i in range(1, len(rule) + 1):
        bad, n = got[f"b{i}"] or 0, got[f"n{i}"] or 0
        scored.append(((2 * bad - n) / n if n else -1.0, -i, bad / n if n else 0.0, bad))
    _, length, precision, bad = max(scored)
    return rule[:-length], precision, bad


def learn_rules(labelled: DataFrame, features=FEATURES, *, max_rules: int = 8,
                max_conditions: int = 3, ranges: int = 32, min_precision: float = 0.7,
                min_hits: int = 5) -> list[list[Condition]]:
    """Rules for bad texts, in order, from rows with ``features`` and ``bad`` (0 or 1).

    All labelled rows take part: two thirds grow the rules and one third prunes
    them.  Learning ends when a rule's precision on the second part falls under
    ``min_precision``.  Without labelled rows there are no rules.
    """
    spark = labelled.sparkSession
    path = work_dir(spark, "labelled-statistics")
    (labelled.where(F.col("bad").isNotNull())
     .withColumn("pruning", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0)
     .write.parquet(path))
    rows = spark.read.parquet(path)
    steps = [i / ranges for i in range(1, ranges)]
    cuts = rows.agg(*[F.percentile_approx(F.col(f).cast("double"), steps, 10000).alias(f)
                      for f in features]).first()
    edges = {f: sorted(set(cuts[f])) for f in features if cuts[f]}
    if not edges:
        return []
    growing, pruning = rows.where("not pruning"), rows.where("pruning")
    rules: list[list[Condition]] = []
    while len(rules) < max_rules:
        left = ~_any_of(rules)
        rule: list[Condition] = []
        while len(rule) < max_conditions:
            condition = _best_condition(growing.where(left & _all_of(rule)), edges)
            if condition is None:
                break
            rule.append(condition)
        if not rule:
            break
        rule, precision, hits = _pruned(pruning.where(left), rule)
        if precision < min_precision or hits < min_hits:
            break
        rules.append(rule)
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The decision list as one ordered conditional: true where a text is kept."""
    out = F
    for rule in rules:
        out = out.when(_all_of(rule), F.lit(False))
    return out.otherwise(F.lit(True)) if rules else F.lit(True)


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    ``labels`` has ``doc_id, quality`` (1 good, 0 bad, NULL unknown); each label
    counts once for each row with its id.  ``base_failed`` holds for texts under
    50 words or with more than half their words in repeated windows; these are
    never kept, whatever the learned rules say.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "text-statistics")
    text_statistics(docs).write.parquet(path)
    stats = spark.read.parquet(path)
    known = labels.select("doc_id", (1 - F.col("quality")).alias("bad"))
    rules = learn_rules(stats.join(known, "doc_id"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"))
