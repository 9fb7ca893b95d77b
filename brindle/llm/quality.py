"""Quality rules: text statistics and a learned decision list.

Statistics, rules and verdicts are Spark expressions.  The rules come from
labelled rows: sequential covering grows a conjunction of thresholds on two
thirds of the sample, prunes it on the rest, takes out what it covers and
starts again.  The result is an ordered list a person can read, and one
``CASE WHEN`` expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brindle.llm.text import let, words

# Marks that prose rarely holds.
SYMBOLS = "#*$%&|<>"
WINDOW = 5

RATES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "shouts_per_word": "n_shouts / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "n_words": "double(n_words)",
}


def count_of(text: Column, marks: str) -> Column:
    """How many characters of ``text`` are among ``marks``."""
    return (F.char_length(text) - F.char_length(F.translate(text, marks, ""))).cast("long")


def repeated_words(hashes: Column) -> Column:
    """Words that lie in a five-word window found twice or more in the text.

    ``hashes`` holds one hash per word.  Windows are hashed, and only texts
    with an equal pair are sorted to find where the repeated ones start."""
    def window_hashes(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    def repeated_starts(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

        def start_if_repeated(rows: Column, k: Column) -> Column:
            here, before, after = F.get(rows, k), F.get(rows, k - 1), F.get(rows, k + 1)
            again = F.coalesce(before["w"] == here["w"], F.lit(False)) | F.coalesce(after["w"] == here["w"], F.lit(False))
            return F.when(again, here["i"])

        return let(ordered, lambda rows: F.sort_array(F.array_compact(F.transform(
            F.sequence(F.lit(0), F.size(rows) - 1), lambda k: start_if_repeated(rows, k)))))

    def covered(starts: Column) -> Column:
        # Each window adds the words up to the next one's start, five at most.
        following = F.slice(starts, F.lit(2), F.size(starts))
        added = F.zip_with(starts, following, lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(added, F.lit(0), lambda total, n: total + n)

    counted = let(hashes, lambda h: F.when(F.size(h) <= WINDOW, F.lit(0)).otherwise(let(
        window_hashes(h),
        lambda windows: F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0))
        .otherwise(let(repeated_starts(windows), covered)))))
    return counted.cast("long")


def with_statistics(df: DataFrame, text: str) -> DataFrame:
    """Add the text statistics as columns; a NULL text counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    one), ``n_repeat_words`` (see :func:`repeated_words`), ``n_capitals`` and
    ``n_shouts`` (exclamation marks).  Input columns of these names are
    replaced."""
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lines = F.filter(F.split(content, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(words(content), lambda w: F.struct(
        F.size(w).cast("long").alias("n"), repeated_words(F.transform(w, lambda x: F.xxhash64(x))).alias("repeated")))
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")))
    spaces = "\x20\t\n\x0b\x0c\r"
    return df.withColumns({"__words": of_words, "__lines": of_lines}).withColumns({
        "n_words": F.col("__words.n"),
        "word_chars": F.char_length(F.translate(content, spaces, "")).cast("long"),
        "n_symbols": count_of(content, SYMBOLS),
        "n_lines": F.col("__lines.n"),
        "n_dup_lines": F.col("__lines.dup"),
        "n_repeat_words": F.col("__words.repeated"),
        "n_capitals": F.regexp_count(content, F.lit(r"\p{Lu}")).cast("long"),
        "n_shouts": count_of(content, "!"),
    }).drop("__words", "__lines")


@dataclass(frozen=True)
class Condition:
    """One threshold on one rate."""

    rate: str
    above: bool
    threshold: float

    def holds(self, row: dict[str, float]) -> bool:
        return row[self.rate] >= self.threshold if self.above else row[self.rate] < self.threshold

    def sql(self) -> str:
        return f"{RATES[self.rate]} {'>=' if self.above else '<'} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def covers(rule: Rule, row: dict[str, float]) -> bool:
    return all(c.holds(row) for c in rule)


def _counts(rule: Rule, rows: list[dict]) -> tuple[int, int]:
    """Bad and good rows that the rule covers."""
    hit = [row["bad"] for row in rows if covers(rule, row)]
    return sum(hit), len(hit) - sum(hit)


def _candidates(rows: list[dict], steps: int = 24) -> list[Condition]:
    """Thresholds halfway between neighbouring quantiles of each rate."""
    found = []
    for rate in RATES:
        values = sorted({row[rate] for row in rows})
        picks = sorted({round(k * (len(values) - 1) / steps) for k in range(1, steps + 1)}) if len(values) > 1 else []
        for k in picks:
            middle = (values[k - 1] + values[k]) / 2 if k else values[0]
            found += [Condition(rate, True, middle), Condition(rate, False, middle)]
    return found


def _grow(rows: list[dict], max_conditions: int) -> Rule:
    """Add the condition of highest information gain until no good row is covered."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        inside = [row for row in rows if covers(rule, row)]
        bad = sum(row["bad"] for row in inside)
        if not bad or bad == len(inside):
            break
        base, best, gain = math.log2(bad / len(inside)), None, 0.0
        for condition in _candidates(inside):
            p, n = _counts((condition,), inside)
            if p and p * (math.log2(p / (p + n)) - base) > gain:
                best, gain = condition, p * (math.log2(p / (p + n)) - base)
        if best is None:
            break
        rule += (best,)
    return rule


def _prune(rule: Rule, rows: list[dict]) -> Rule:
    """Drop last conditions as long as the held-back rows judge the rule no worse."""
    def worth(r: Rule) -> float:
        p, n = _counts(r, rows)
        return (p - n) / (p + n) if p + n else -1.0

    while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
        rule = rule[:-1]
    return rule


def learn_rules(rows: list[dict], *, precision: float = 0.95, max_rules: int = 12, max_conditions: int = 4) -> list[Rule]:
    """Rules for bad rows, most reliable cover first.

    ``rows`` hold the rates and ``bad`` (0 or 1).  A rule stays only if at
    least ``precision`` of the rows it covers are bad, so that clean texts
    aren't lost.  Without bad rows, or with nothing to tell them by, the list
    is empty."""
    left, rules = list(rows), []
    while len(rules) < max_rules:
        growing, held = [r for k, r in enumerate(left) if k % 3], left[::3]
        rule = _prune(_grow(growing, max_conditions), held)
        p, n = _counts(rule, left)
        if not rule or p < 3 or p < precision * (p + n):
            break
        rules.append(rule)
        left = [row for row in left if not covers(rule, row)]
    return rules


def rule_sql(rule: Rule) -> str:
    return " AND ".join(c.sql() for c in rule)


def rejecting_rule(rules: list[Rule]) -> Column:
    """Number of the first rule that rejects the row, from 1; NULL if none does."""
    if not rules:
        return F.lit(None).cast("int")
    first, *rest = [(F.expr(rule_sql(rule)), k) for k, rule in enumerate(rules, 1)]
    return reduce(lambda case, x: case.when(*x), rest, F.when(*first))


def fit_rules(documents: DataFrame, labels: DataFrame, *, key: str, text: str, quality: str,
              max_labelled: int = 4000, **options) -> list[Rule]:
    """Learn rules from documents labelled 0 (bad) or 1 (good).

    At most ``max_labelled`` labelled documents are used, picked by a hash of
    the key; rows without a label don't count."""
    picked = (labels.where(F.col(quality).isNotNull()).select(key, quality).dropDuplicates([key])
              .orderBy(F.xxhash64(key), key).limit(max_labelled))
    labelled = documents.select(key, text).join(F.broadcast(picked), key)
    measured = with_statistics(labelled, text).select(
        key, (F.lit(1) - F.col(quality)).alias("bad"), *[F.expr(sql).alias(name) for name, sql in RATES.items()])
    rows = sorted((row.asDict() for row in measured.collect()), key=lambda row: row[key])
    return learn_rules(rows, **options)


def judged(df: DataFrame, text: str, rules: list[Rule]) -> DataFrame:
    """Add the statistics, ``base_failed``, ``rule`` and ``kept``.

    ``base_failed`` is true for texts under ten words and for those with over a
    fifth of their words in repeated windows.  ``rule`` is the number of the
    first learned rule that rejects the text.  ``kept`` is true if neither
    does.  NULL and empty texts fail."""
    return with_statistics(df, text).withColumn(
        "base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words"),
    ).withColumn("rule", rejecting_rule(rules)).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
