"""Quality rules whose cutoffs are certified to spare good documents.

Each rule rejects texts whose value exceeds a cutoff.  Labelled documents say
how many good ones a cutoff would cost.  An exact binomial test keeps only
cutoffs that, in each stratum, reject at most a given share of good documents.
All rules of a stratum are tested as one, so the share is the loss to any of
them; the error probability is divided among the strata, so the promise holds
for all of them together.  A stratum with too few labelled documents to certify
anything gets no cutoff.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tapline.llm.expressions import SPACES, count_characters, let, words_of
from tapline.llm.scratch import Scratch

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words of the windows that repeats are looked for in: two to the power of DOUBLINGS.
DOUBLINGS = 3
WINDOW = 1 << DOUBLINGS
#: Values are compared in steps of one in so many.
STEPS = 1000


def _doubled(size: int):
    """From the hashes of all windows of ``size`` words, those of all windows twice as long."""

    def pairs(hashes: Column) -> Column:
        left = F.size(hashes) - size
        return F.zip_with(F.slice(hashes, 1, left), F.slice(hashes, size + 1, left), lambda a, b: F.xxhash64(a, b))

    return pairs


def _repeat_words(words: Column) -> Column:
    """How many words lie in windows of ``WINDOW`` words that the text holds twice or more."""
    windows = F.transform(words, lambda word: F.xxhash64(word))
    for doubling in range(DOUBLINGS):
        windows = let(windows, _doubled(1 << doubling))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda name, at: F.struct(name.alias("name"), at.alias("at"))))
        twin = lambda rows, row, i: F.coalesce(F.get(rows, i - 1)["name"] == row["name"], F.lit(False)) | F.coalesce(F.get(rows, i + 1)["name"] == row["name"], F.lit(False))
        places = let(placed, lambda rows: F.sort_array(F.transform(F.filter(rows, lambda row, i: twin(rows, row, i)), lambda row: row["at"])))
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        step = lambda done, at: F.struct((done["words"] + at + WINDOW - F.greatest(at, done["end"])).alias("words"), (at + WINDOW).alias("end"))
        return F.aggregate(places, start, step, lambda done: done["words"])

    counted = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(words) > WINDOW, counted).otherwise(0)


def text_counts(text: Column) -> dict[str, Column]:
    """What the rules count in a text; a null text has nothing to count."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    # Repeated lines and words are both counted from one array each.
    repeats = let(words_of(text), lambda words: F.struct(F.size(words).alias("n_words"), _repeat_words(words).alias("n_repeat_words")))
    doubles = let(lines, lambda full: F.struct(F.size(full).alias("n_lines"), (F.size(full) - F.size(F.array_distinct(full))).alias("n_dup_lines")))
    return {
        "_words": repeats,
        "_lines": doubles,
        "word_chars": F.length(text) - count_characters(text, SPACES),
        "n_symbols": count_characters(text, SYMBOLS),
        "n_capitals": count_characters(text, CAPITALS),
    }


def count_texts(docs: DataFrame, text_column: str, keep: list[Column]) -> DataFrame:
    """``keep`` and the counts of each text, as long columns."""
    counted = docs.select(*keep, *(column.alias(name) for name, column in text_counts(F.col(text_column)).items()))
    names = ["_words.n_words", "word_chars", "n_symbols", "_lines.n_dup_lines", "_words.n_repeat_words", "_lines.n_lines", "n_capitals"]
    kept = [c for c in counted.columns if c not in ("_words", "_lines", "word_chars", "n_symbols", "n_capitals")]
    return counted.select(*kept, *(F.col(name).cast("long").alias(name.rpartition(".")[2]) for name in names))


def base_failed(least_words: int = 20, most_repeats: int = 30) -> Column:
    """Too short to judge, or mostly repetition: fails whatever the labels say."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeats * F.col("n_words"))


def rule_values() -> dict[str, Column]:
    """What each rule looks at, between 0 and about 1; higher is worse."""
    per = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {
        "symbols": per("n_symbols", "word_chars"),
        "capitals": per("n_capitals", "word_chars"),
        "repeated_lines": per("n_dup_lines", "n_lines"),
        "repeated_words": per("n_repeat_words", "n_words"),
        "long_words": per("word_chars", "n_words") / 40,
        "short_words": 1 / (1 + per("word_chars", "n_words")),
    }


def most_errors(n: Column, share: float, risk: Column) -> Column:
    """The most errors among ``n`` that still show, at error probability ``risk``, a rate of at most ``share``.

    The largest k with P(Binomial(n, share) <= k) <= risk; -1 if even no error shows nothing.
    """
    start = F.struct((n * F.log1p(F.lit(-share))).alias("term"), (n * F.log1p(F.lit(-share))).alias("sum"), F.lit(-1).cast("long").alias("most"))

    def step(done: Column, k: Column) -> Column:
        # done holds the logarithms of P(k - 1) and P(<= k - 1), and the most errors below that.
        most = F.when(done["sum"] <= F.log(risk), k - 1).otherwise(done["most"])
        term = done["term"] + F.log((n - k + 1) * F.lit(share / (1 - share)) / k)
        high, low = F.greatest(done["sum"], term), F.least(done["sum"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"), most.alias("most"))

    return F.aggregate(F.sequence(F.lit(1).cast("long"), F.ceil(n * F.lit(share)) + 1), start, step, lambda done: done["most"])


def _steps() -> Column:
    """Each rule's name and the step that its value has reached."""
    return F.array(*(F.struct(F.lit(rule).alias("rule"), F.floor(F.least(F.col(rule), F.lit(1.0)) * STEPS).cast("int").alias("step")) for rule in rule_values()))


def ranked_tails(judged: DataFrame, labelled: DataFrame, least_seen: int = 20) -> DataFrame:
    """``stratum``, ``rule``, ``step`` and how ``telling`` it is that a text reaches the step.

    That is the share of known bad texts among all texts that reach it, where
    fewer than ``least_seen`` texts count as that many; a step tells no less than
    the ones below it.  Good labels play no part, so they can test the ranking.
    """
    reached = judged.select("stratum", F.inline(_steps())).groupBy("stratum", "rule", "step").agg(F.count("*").alias("seen"))
    bad = labelled.filter("not good").select("stratum", F.inline(_steps())).groupBy("stratum", "rule", "step").agg(F.count("*").alias("bad"))
    by_rule = Window.partitionBy("stratum", "rule")
    down, up = by_rule.orderBy(F.desc("step")), by_rule.orderBy("step")
    share = F.sum(F.coalesce("bad", F.lit(0))).over(down) / F.greatest(F.sum("seen").over(down), F.lit(least_seen))
    tails = reached.join(bad, ["stratum", "rule", "step"], "left").withColumn("share", share)
    return tails.select("stratum", "rule", "step", F.max("share").over(up).alias("telling"))


def certified_cutoffs(judged: DataFrame, labelled: DataFrame, most_lost: float, risk: float, spare: int) -> DataFrame:
    """For each stratum the cutoffs of its rules: ``stratum`` and a map from rule to cutoff.

    ``judged`` holds all texts and ``labelled`` those with a label, ``good``;
    both have ``stratum`` and the columns of ``rule_values``.  All rules of a
    stratum tighten together, along the one order of ``ranked_tails``.  From the
    most telling steps on, a level stands as long as the good texts that the
    rules reject there, all taken together, pass the test; testing in an order
    that the good texts did not make needs no correction for the number of
    levels or rules.  Of the levels that stand, the one that rejects most bad
    texts wins, where a good one weighs as much as ``spare`` bad ones.
    """
    ranked = ranked_tails(judged, labelled)
    # Texts that reach the same steps count together, so repeated ones cost one row.
    alike = labelled.groupBy("stratum", "good", _steps().alias("steps")).agg(F.count("*").alias("n"))
    levels = (
        alike.select("*", F.inline("steps"))
        .join(ranked, ["stratum", "rule", "step"])
        .groupBy("stratum", "good", "steps", "n")
        .agg(F.max("telling").alias("telling"))
        .groupBy("stratum", "telling")
        .agg(F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"), F.sum(F.when(F.col("good"), 0).otherwise(F.col("n"))).alias("bad"))
    )
    strata = levels.groupBy("stratum").agg(F.sum("good").alias("all_good"))
    # One row: the number of tests is known before any is made.
    tests = strata.agg(F.count("*").alias("tests"))
    allowed = strata.join(F.broadcast(tests)).select("stratum", most_errors(F.col("all_good"), most_lost, F.lit(risk) / F.col("tests")).alias("allowed"))
    tighter = Window.partitionBy("stratum").orderBy(F.desc("telling"))
    gain = F.col("lost_bad") - spare * F.col("lost_good")
    chosen = (
        levels.withColumns({"lost_good": F.sum("good").over(tighter), "lost_bad": F.sum("bad").over(tighter)})
        .join(allowed, "stratum")
        .filter((F.col("lost_good") <= F.col("allowed")) & (gain > 0))
        .groupBy("stratum")
        .agg(F.max_by("telling", F.struct(gain, "telling")).alias("level"))
    )
    return (
        ranked.join(chosen, "stratum")
        .filter(F.col("telling") >= F.col("level"))
        .groupBy("stratum", "rule")
        .agg(F.min("step").alias("step"))
        .groupBy("stratum")
        .agg(F.map_from_entries(F.collect_list(F.struct("rule", F.col("step") / STEPS))).alias("cutoffs"))
    )


def judge_texts(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    stratum_column: str = "lang",
    most_lost: float = 0.02,
    risk: float = 0.05,
    spare: int = 20,
) -> DataFrame:
    """One row per document: its id, its counts, ``base_failed``, ``failed_rules`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows without
    either don't count.  With a probability of 1 - ``risk``, every stratum loses
    at most the share ``most_lost`` of its good documents to the rules; documents
    that fail the base rules are out before and count on neither side.  All
    labelled documents take part.  Null strata are one stratum; a stratum
    without certified cutoffs, or an empty ``labels``, leaves the base rules
    alone.  A null or empty text fails the base rules.  Rows that repeat an id
    are judged each by its own text.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    stratum = F.coalesce(F.col(stratum_column).cast("string"), F.lit("")).alias("stratum")
    counts = scratch.keep(count_texts(docs, text_column, [F.col(id_column).alias("id"), stratum]), "counts")
    judged = counts.withColumns(rule_values()).withColumn("base_failed", base_failed())
    known = labels.filter("doc_id is not null and quality is not null").select(F.col("doc_id").alias("id"), (F.col("quality") > 0).alias("good")).dropDuplicates(["id"])
    passed = judged.filter("not base_failed")
    labelled = scratch.keep(passed.join(known, "id"), "labelled")
    cutoffs = scratch.keep(certified_cutoffs(passed, labelled, most_lost, risk, spare), "cutoffs")
    steps = {rule: F.floor(F.least(F.col(rule), F.lit(1.0)) * STEPS) / STEPS for rule in rule_values()}
    failed = F.array_compact(F.array(*(F.when(step >= F.try_element_at("cutoffs", F.lit(rule)), F.lit(rule)) for rule, step in steps.items())))
    return (
        judged.join(cutoffs, "stratum", "left")
        .withColumn("failed_rules", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .select(F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")
    )
