"""Quality rules learned as a decision list over text statistics.

Sequential covering: a rule is a conjunction of thresholds, grown one condition at a time
on two thirds of the labelled documents and pruned on the rest; documents it covers are set
aside before the next rule is grown.  The list becomes one ordered Spark conditional
expression, so scoring is a scan.  All statistics are column expressions, and learning
reads counts that Spark aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

SPACE = " \t\n\x0b\x0c\r"
LABELLED_ROWS = 20_000
CUTS = 24
MAX_RULES, MAX_CONDITIONS = 8, 3
MIN_PRECISION = 0.95
MIN_COVERED = 5

RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "duplicate_lines_per_word": ("n_dup_lines", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "words": ("n_words", None),
}


def _let(value: Column, result) -> Column:
    """``result(value)`` with the value worked out once, wherever Spark moves the expression."""
    return F.transform(F.array(value), result)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in runs of three that occur twice or more."""
    def sorted_runs(words):  # sorting brings equal runs together
        run = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(run(i).alias("run"), i.cast("long").alias("place"))))

    def places(runs):
        run = lambda i: F.get(runs, i)["run"]
        twice = F.filter(runs, lambda x, i: (x["run"] == run(i + 1)) | ((i > 0) & (x["run"] == run(i - 1))))
        return F.sort_array(F.transform(twice, lambda x: x["place"]))

    def covered(places):
        three = F.lit(3).cast("long")
        steps = F.transform(places, lambda x, i: F.least(three, F.coalesce(F.get(places, i + 1) - x, three)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    none = F.array().cast("array<struct<run: bigint, place: bigint>>")
    return _let(words, lambda w: _let(F.when(F.size(w) >= 3, sorted_runs(w)).otherwise(none), lambda runs: _let(places(runs), covered)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (null text: none).

    Repeated words lie in a run of three words found twice or more in the text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bare = F.btrim(text, F.lit(SPACE))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[\\x20\\x09-\\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return docs.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _repeated_words(words),
    })


def _measures() -> dict[str, Column]:
    return {name: F.col(top) / F.greatest(F.col(below), F.lit(1)) if below else F.col(top).cast("double")
            for name, (top, below) in RATIOS.items()}


def base_failed() -> Column:
    """Under 50 words, or over half of them repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


Condition = tuple[str, bool, float]  # measure, above the threshold or not, threshold


def as_expression(rules: list[list[Condition]]) -> Column:
    """False for a document that a rule rejects, in order of the rules; else true."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        test = F.lit(True)
        for name, above, cut in rule:
            measure = _measures()[name]
            test = test & ((measure > cut) if above else (measure <= cut))
        verdict = F.when(test, F.lit(False)).otherwise(verdict)
    return verdict


def _counts(rows: DataFrame, grow: bool) -> dict[tuple[str, int], tuple[int, int]]:
    """(bad, good) documents for each measure and step between its cuts."""
    steps = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), F.col(name).alias("step")) for name in RATIOS))).alias("at")
    found = (rows.where(F.col("grow") == grow).select(steps, "bad", "n").groupBy("at.name", "at.step")
             .agg(F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)), F.sum(F.when(F.col("bad"), 0).otherwise(F.col("n")))).collect())
    return {(r[0], r[1]): (r[2], r[3]) for r in found}


def _best(counts: dict, prior: float) -> tuple[tuple[str, bool, int] | None, int, int]:
    """The condition that most raises the share of bad documents, weighed by how many it keeps."""
    best, bad, good, gain = None, 0, 0, 0.0
    for name in RATIOS:
        steps = sorted(step for key, step in counts if key == name)
        for cut in steps[:-1]:
            for above in (True, False):
                kept = [counts[name, s] for s in steps if (s > cut) == above]
                p, n = sum(x[0] for x in kept), sum(x[1] for x in kept)
                worth = p * ((p + 1) / (p + n + 2) - prior)
                if p >= MIN_COVERED and worth > gain:
                    best, bad, good, gain = (name, above, cut), p, n, worth
    return best, bad, good


def _where(rows: DataFrame, rule: list[tuple[str, bool, int]]) -> DataFrame:
    for name, above, cut in rule:
        rows = rows.where((F.col(name) > cut) if above else (F.col(name) <= cut))
    return rows


def _between(values: list[float]) -> list[float]:
    """Cuts half-way between neighbouring quantiles, clear of the documents on either side."""
    return [(a + b) / 2 for a, b in zip(values, values[1:])]


def learn_rules(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> list[list[Condition]]:
    """Learn the decision list from at most ``labelled_rows`` labelled documents, picked by hash.

    ``labels`` has doc_id and quality (0 is bad; null rows are left out).  Without labels
    the list is empty and rejects nothing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", (F.col("quality") == 0).alias("bad"))
              .orderBy(F.xxhash64("doc_id"), "bad").limit(labelled_rows))
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by labelled_rows
    rows = text_statistics(known).select("doc_id", "bad", base_failed().alias("failed"),
                                         *(m.alias(name) for name, m in _measures().items())).checkpoint().where("NOT failed")
    shares = F.array(*(F.lit(i / CUTS) for i in range(CUTS + 1)))
    # Quantiles of each class by itself, so that a few bad documents have cuts of their own.
    found = rows.groupBy("bad").agg(*(F.percentile_approx(name, shares, 10_000).alias(name) for name in RATIOS)).collect()
    cuts = {name: _between(sorted({value for row in found for value in row[name]})) for name in RATIOS}
    step = lambda name: sum(((F.col(name) > cut).cast("int") for cut in cuts[name]), F.lit(0))
    rows = (rows.select("bad", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grow"), *(step(name).alias(name) for name in RATIOS))
            .groupBy("bad", "grow", *RATIOS).agg(F.count("*").alias("n")).coalesce(1).checkpoint())

    rules = []
    while len(rules) < MAX_RULES:
        rule, left = [], rows
        while len(rule) < MAX_CONDITIONS:
            counts = _counts(left, grow=True)
            some = [v for (name, _), v in counts.items() if name == "words"]
            bad, good = sum(v[0] for v in some), sum(v[1] for v in some)
            if not bad or not good:
                break
            condition = _best(counts, (bad + 1) / (bad + good + 2))[0]
            if condition is None:
                break
            rule.append(condition)
            left = _where(left, [condition])
        # Prune: the shortest beginning of the rule that does best on documents it was not grown on.
        scored = []
        for size in range(1, len(rule) + 1):
            seen = _where(rows, rule[:size]).where("NOT grow").groupBy("bad").agg(F.sum("n")).collect()
            bad, good = (sum(r[1] for r in seen if r[0] is kind) for kind in (True, False))
            if bad >= MIN_COVERED and bad / (bad + good) >= MIN_PRECISION:
                scored.append((bad - 2 * good, -size))
        if not scored:
            break
        rule = rule[:-max(scored)[1]]
        rules.append([(name, above, float(cuts[name][cut])) for name, above, cut in rule])
        covered = F.lit(True)
        for name, above, cut in rule:
            covered = covered & ((F.col(name) > cut) if above else (F.col(name) <= cut))
        rows = rows.where(~covered)
    return rules


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the statistics, base_failed and kept (false if a base or learned rule rejects).

    ``docs`` has doc_id and text and none of the added columns; null and empty texts have
    no words and fail the base rule.
    """
    rules = learn_rules(docs, labels)
    return (text_statistics(docs).withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & as_expression(rules)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge(docs, spark.read.parquet(f"{data_dir}/labels.parquet")).drop("text")
