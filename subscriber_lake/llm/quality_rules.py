"""Rule-based quality filter whose cutoffs carry a statistical guarantee against rejecting good documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_lake.llm.text_batches import documents
from subscriber_lake.session import shared_dir

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CUTOFFS = [0.01, 0.02, 0.03, 0.05, 0.08, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
# Lengths, in words, at which the next stratum begins.
STRATA = [200, 1000]
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Shares between 0 and 1 that grow as a text gets worse.
RULES = {
    "symbols": "n_symbols / word_chars",
    "marks": "n_marks / word_chars",
    "capitals": "n_capitals / word_chars",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
}


def _without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def text_measures(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules use; every count of a NULL text is 0.

    Words are runs of characters other than ASCII white space.
    ``n_repeat_words`` counts the words that lie in a three-word window found
    at least twice in the text: the windows' hashes are sorted with their
    places, so equal windows are neighbours.
    """
    text = F.coalesce(text_col, F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    counted = df.select(
        "*",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+")).alias("__w"),
        _without(text, BLANKS).cast("long").alias("word_chars"),
        (F.char_length(text) - _without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        F.char_length(F.regexp_replace(text, "[\\p{L}\\p{N}\\s.,;:]+", "")).cast("long").alias("n_marks"),
        F.char_length(F.regexp_replace(text, "[^\\p{Lu}]+", "")).cast("long").alias("n_capitals"),
        lines.alias("__l"),
    )
    # A window's key holds 38 bits of its hash above its place.
    window = F.transform("__w", lambda word, i: F.xxhash64(word, F.get("__w", i + 1), F.get("__w", i + 2)))
    hashed = counted.select("*", F.slice(window, F.lit(1), F.greatest(F.size("__w") - 2, F.lit(0))).alias("__h"))
    key = F.transform("__h", lambda h, i: F.shiftleft(F.shiftright(h, 26), 26) + i)
    ordered = hashed.select("*", F.sort_array(key).alias("__k"))

    def same(key: Column, other: Column) -> Column:
        place = F.lit((1 << 26) - 1)
        equal = F.get("__h", key.bitwiseAND(place).cast("int")) == F.get("__h", other.bitwiseAND(place).cast("int"))
        return F.when(F.shiftright(key, 26) == F.shiftright(other, 26), equal).otherwise(False)

    repeated = F.filter("__k", lambda k, i: same(k, F.get("__k", i - 1)) | same(k, F.get("__k", i + 1)))
    places = F.transform(repeated, lambda k: k.bitwiseAND(F.lit((1 << 26) - 1)))
    covered = F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(p, p + 1, p + 2))))
    return ordered.select(
        *df.columns,
        F.size("__w").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_marks", "n_capitals",
        F.size("__l").cast("long").alias("n_lines"),
        (F.size("__l") - F.size(F.array_distinct("__l"))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"),
    )


def log_binomial_tail(n: Column, k: Column, rate: float) -> Column:
    """Logarithm of the exact chance of ``k`` or fewer events in ``n`` trials that each have chance ``rate``."""
    none = n * F.log(F.lit(1 - rate))

    def step(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i * F.lit(rate / (1 - rate)))
        high, low = F.greatest(state["total"], term), F.least(state["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    events = F.filter(F.sequence(F.lit(0).cast("long"), k), lambda i: i > 0)
    return F.aggregate(events, F.struct(none.alias("term"), none.alias("total")), step, lambda state: state["total"])


def safe_cutoffs(measured: DataFrame, max_false: float, error: float) -> DataFrame:
    """One row per stratum with the cutoff of each rule, learned from rows with a ``quality`` of 1 or 0.

    For every stratum, rule and cutoff the good rows above the cutoff are
    counted.  A cutoff is safe when the exact binomial chance of so few, if
    the true rate were above ``max_false`` divided by the number of rules, is
    at most ``error`` divided by the number of strata and rules.  Cutoffs of a
    rule are tested from loose to tight, which needs no further correction,
    as a tighter one never rejects fewer.  So with confidence 1 - ``error``
    no stratum loses more than ``max_false`` of its good documents.  Of the
    safe cutoffs the one that best divides bad rows from good ones is taken;
    a rule without one is not used.
    """
    values = F.explode(F.create_map(*[x for name in RULES for x in (F.lit(name), F.col(name))])).alias("rule", "value")
    cutoffs = F.explode(F.array(*map(F.lit, CUTOFFS))).alias("cutoff")
    over = F.col("value") > F.col("cutoff")
    tests = measured.select("stratum", "quality", values).select("*", cutoffs).groupBy("stratum", "rule", "cutoff").agg(
        F.count_if(F.col("quality") == 1).alias("good"),
        F.count_if((F.col("quality") == 1) & over).alias("good_lost"),
        F.count_if((F.col("quality") == 0) & over).alias("bad_found"))
    rate = max_false / len(RULES)
    level = error / (len(RULES) * (len(STRATA) + 1))
    possible = tests.where(F.col("good_lost") < F.col("good") * rate)  # else the chance is about a half or more
    safe = possible.where(log_binomial_tail(F.col("good"), F.col("good_lost"), rate) <= F.log(F.lit(level)))
    gain = F.struct(F.col("bad_found") / 10 - F.col("good_lost"), F.col("cutoff"))
    best = safe.groupBy("stratum").pivot("rule", list(RULES)).agg(F.max_by("cutoff", gain))
    return best.select("stratum", *[F.col(name).alias(f"max_{name}") for name in RULES])


def filter_by_rules(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    max_false: float = 0.05, error: float = 0.05) -> DataFrame:
    """Measures of each document, ``base_failed`` and the verdict ``kept``.

    A text with fewer than 50 words, or with more than half of them repeated,
    fails the base rules.  The others are kept unless a share in ``RULES`` is
    above its cutoff for texts of that length (see ``safe_cutoffs``).
    ``labels`` has the id and ``quality``, 1 or 0; other values and ids
    without a document are ignored, and without labels only the base rules
    hold.  Every row of ``df`` gives one row; a NULL text has no words.
    """
    shared_dir(df.sparkSession)
    shares = [F.coalesce(F.try_divide(*(F.col(c.strip()) for c in share.split("/"))), F.lit(0.0)).alias(name)
              for name, share in RULES.items()]
    length = sum((F.col("n_words") >= limit).cast("int") for limit in STRATA)
    measured = text_measures(df.select(id_col, text_col), text_col).drop(text_col)
    measured = measured.select("*", *shares, length.alias("stratum")).checkpoint()
    known = labels.where("quality IN (0, 1)").select(id_col, "quality").distinct()
    # At most one row for each stratum.
    cutoffs = F.broadcast(safe_cutoffs(measured.join(known, id_col), max_false, error))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    above = [F.coalesce(F.col(name) > F.col(f"max_{name}"), F.lit(False)) for name in RULES]
    rejected = above[0]
    for rule in above[1:]:
        rejected = rejected | rule
    return measured.join(cutoffs, "stratum", "left").select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & ~rejected).alias("kept"), *RULES)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules over all documents, with cutoffs learned from the labels table."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return filter_by_rules(documents(spark, folder), labels)
