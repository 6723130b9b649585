"""Quality rules: text statistics, fixed limits, and a decision list learned from labels.

The list is learned by sequential covering.  A rule grows by the threshold that best separates
bad from good labelled documents, is pruned on labelled documents held back from growing, and
is kept if it is precise there; the documents it covers are set aside and the next rule is
grown.  The result is an ordered list of conditions, which Spark evaluates as one expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphshard.llm.batches import named, text_key
from graphshard.plans.workspace import materialize

_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_WINDOW = 8


class Condition(NamedTuple):
    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.feature) >= self.threshold if self.at_least else F.col(self.feature) < self.threshold


Rule = tuple[Condition, ...]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """The words in windows that occur twice or more in the array."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _let(placed, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))),
            lambda x: x["i"])))
        return _let(starts, lambda s: F.aggregate(
            F.transform(s, lambda p, i: F.least(F.lit(_WINDOW), F.coalesce(F.get(s, i + 1) - p, F.lit(_WINDOW)))), F.lit(0), lambda a, n: a + n))

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (_WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, _WINDOW)))
    some = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > _WINDOW, some).otherwise(0)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct ``stats`` of counts over the whole text (all 0 for a missing one).

    ``n_words`` and ``word_chars``: words between white space, and their characters;
    ``n_symbols``: characters such as ``#`` or ``|``; ``n_upper``: upper-case letters;
    ``n_lines`` and ``n_dup_lines``: lines with a word, and those equal to an earlier one;
    ``n_repeat_words``: words in 8-word windows that occur twice or more.
    """
    text = F.coalesce(F.col(text), F.lit(""))
    without = lambda chars: F.length(F.translate(text, chars, ""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, _SPACE, "") != "")
    in_words = _let(words, lambda w: F.struct(F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    in_lines = _let(lines, lambda a: F.struct(F.size(a).alias("n_lines"), (F.size(a) - F.size(F.array_distinct(a))).alias("n_dup_lines")))
    return docs.withColumn("stats", _let(F.struct(in_words.alias("w"), in_lines.alias("l")), lambda s: F.struct(
        s["w"]["n_words"].cast("long").alias("n_words"),
        without(_SPACE).cast("long").alias("word_chars"),
        (F.length(text) - without(_SYMBOLS)).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_upper"),
        s["l"]["n_lines"].cast("long").alias("n_lines"),
        s["l"]["n_dup_lines"].cast("long").alias("n_dup_lines"),
        s["w"]["n_repeat_words"].cast("long").alias("n_repeat_words"))))


def base_failed() -> Column:
    """Too short, or mostly repetition."""
    return (F.col("stats.n_words") < 20) | (100 * F.col("stats.n_repeat_words") > 30 * F.col("stats.n_words"))


def features() -> dict[str, Column]:
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(f"stats.{part}"), F.col(f"stats.{whole}")), F.lit(0.0)).cast("double")
    return {
        "word_length": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "upper_share": share("n_upper", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "line_words": share("n_words", "n_lines"),
    }


def _cuts(rows: DataFrame, names: list[str], steps: int) -> dict[str, list[float]]:
    """Thresholds between which the bad documents are spread evenly, for each feature."""
    at = [i / steps for i in range(steps + 1)]
    found = rows.where("bad = 1").agg(*[F.percentile_approx(n, at).alias(n) for n in names]).first()
    return {n: sorted(set(found[n] or [])) for n in names}


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition | None, int, int]:
    """The condition of the highest information gain, with the bad and good rows it leaves."""
    def step(name: str) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, cuts[name])), lambda t: F.col(name) >= t))

    values = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), step(n).alias("step")) for n, c in cuts.items() if c]))
    counts: dict[str, dict[int, tuple[int, int]]] = {}
    for r in rows.select("bad", values.alias("v")).groupBy("v").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect():
        counts.setdefault(r["v"]["feature"], {})[r["v"]["step"]] = (r["bad"], r["n"] - r["bad"])
    best, gain, left = None, 0.0, (0, 0)
    for name, steps in sorted(counts.items()):
        bad, good = (sum(x[i] for x in steps.values()) for i in (0, 1))
        for k, threshold in enumerate(cuts[name], 1):
            above = tuple(sum(x[i] for step, x in steps.items() if step >= k) for i in (0, 1))
            for at_least, (p, n) in ((True, above), (False, (bad - above[0], good - above[1]))):
                if p and (g := p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good)))) > gain + 1e-9:
                    best, gain, left = Condition(name, at_least, threshold), g, (p, n)
    return best, *left


def _covers(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, steps: int = 16,
                precision: float = 0.95, least: int = 5) -> list[Rule]:
    """Learn rules that single out bad documents.

    ``labelled`` has the columns of ``features()``, ``bad`` (1 or 0) and ``pruning`` (true for
    the rows held back).  A rule is kept if at least ``precision`` of the held-back rows that it
    covers are bad, and at least ``least``.  Without such rules the list is empty.
    """
    names, rules = list(features()), []
    rows = labelled
    for _ in range(max_rules):
        growing = rows.where("NOT pruning")
        rule: Rule = ()
        cuts = _cuts(growing, names, steps)
        while len(rule) < max_conditions:
            condition, _, good = _best_condition(growing.where(_covers(rule)), cuts)
            if condition is None:
                break
            rule += (condition,)
            if not good:
                break
        if not rule:
            break
        shorter = [rule[:n] for n in range(1, len(rule) + 1)]
        held = rows.where("pruning").agg(*[F.sum(F.when(_covers(r), F.col("bad"))).alias(f"bad_{i}") for i, r in enumerate(shorter)],
                                         *[F.count(F.when(_covers(r), 1)).alias(f"all_{i}") for i, r in enumerate(shorter)]).first()
        score = [((held[f"bad_{i}"] or 0) / max(held[f"all_{i}"], 1), held[f"bad_{i}"] or 0) for i in range(len(shorter))]
        worth = [(bad, -i) for i, (exact, bad) in enumerate(score) if exact >= precision and bad >= least]
        if not worth:
            break
        rules.append(shorter[-max(worth)[1]])
        rows = rows.where(~_covers(rules[-1]))
    return rules


def rejecting_rule(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that covers a document, else null."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(_covers(rule), number).otherwise(out)
    return out


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``version`` (a hash of its text), its statistics, ``base_failed``, ``rule`` and ``kept``.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality`` (0 bad, 1
    good; null is ignored).  A document is kept if it passes the base limits and no learned rule
    covers it.  A missing or empty text fails the base limits.  With no labels, or only labels of
    one kind, the base limits decide alone.  Repeated rows are judged alike.
    """
    judged = materialize(text_statistics(docs.select("doc_id", "text", text_key().alias("version"))).drop("text"))
    judged = judged.withColumns(features())
    labels = labels.where("quality IS NOT NULL").select("doc_id", (F.col("quality") == 0).cast("int").alias("bad"))
    labelled = materialize(judged.where(~base_failed()).join(labels, "doc_id")
                .select(*features(), "bad", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("pruning")))
    rules = learn_rules(labelled)
    return judged.select("doc_id", "version", "stats.*", base_failed().alias("base_failed"), rejecting_rule(rules).alias("rule")).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull())


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with their own columns."""
    rejected = judge_quality(docs, labels).where("NOT kept").select(F.col("doc_id").alias("bad_id"), F.col("version").alias("bad_version"))
    rows = docs.select(F.struct(*named(docs.columns)).alias("row"), "doc_id", text_key().alias("version"))
    return rows.join(rejected, F.col("doc_id").eqNullSafe(F.col("bad_id")) & (F.col("version") == F.col("bad_version")), "left_anti").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are good enough to train on, and the counts behind it."""
    return judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet")).drop("version")
