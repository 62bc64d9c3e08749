"""Quality rules: heuristic text rules, then a hashed n-gram log-likelihood ratio against trusted text.

An n-gram is a word with the one before it, of which only one of CLASSES hash classes is kept: that tells word order from word
salad, while n-grams stay frequent enough to be counted. Two multinomials over hashed n-grams are compared: all documents (raw)
and trusted documents (target). A document scores the mean of log(target / raw) over its n-grams, so length does not matter,
and is kept if the score reaches a fixed threshold. Everything is built-in DataFrame functions.

All n-grams of all documents are counted. Those that are frequent enough to judge have a ratio of their own, the others share
one. How often that is follows the corpus: n-grams with a ratio of their own grow in number with its fourth root, so that the
model gets finer with every document and still fits into memory: there are at most OWN ** 0.75 * n ** 0.25 among n words, or 25
million in 100 TB of text, and far fewer in practice. So texts are neither shuffled nor joined with anything large.

The target is counted over at most TRUSTED documents, drawn by a hash of their ids. PRIOR occurrences at the raw rate are added
to both counts, so that n-grams too rare for this sample count for little.

Null or blank text has no words, fails the base rules and is not kept. A document without a row among the trusted ids
is still scored. Repeated rows are scored alike, rows that share a doc_id each by their own text. With no trusted text the ratio
is 0 for every n-gram, so that only the base rules decide. Texts are read whole, however long. An empty table gives an empty
result. Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.text import WHITESPACE, let, stored, word_hashes, words

CLASSES = 8
OWN = 250_000
MIN_COUNT = 5
WORD_CHARS = 6
TRUSTED = 20_000
PRIOR = 1
THRESHOLD = -0.3
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def _repeated_words(hashes: Column) -> Column:
    """Words covered by 5-word windows that occur at least twice in a text, first occurrences included."""
    def windows(h: Column) -> Column:
        starts = F.slice(h, 1, F.greatest(F.size(h) - WINDOW + 1, F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)]))

    def covered(w: Column) -> Column:
        # Equal windows are neighbours once (hash, position) pairs are sorted.
        pairs = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(let(pairs, positions), length)

    def positions(s: Column) -> Column:
        same = lambda x, j: F.coalesce(x["h"] == F.get(s, j)["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"]))

    def length(p: Column) -> Column:
        steps = F.transform(p, lambda x, j: F.least(F.coalesce(F.get(p, j + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    return let(let(hashes, windows), lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def own_count(docs: DataFrame) -> float:
    """Occurrences from which on an n-gram has a ratio of its own, for about one word in WORD_CHARS characters of all texts."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    return max(MIN_COUNT, (chars / WORD_CHARS / OWN) ** 0.75)


def _ngrams(hashes: Column) -> Column:
    """Hashes of each word and the class of the word before it."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.pmod(F.get(hashes, i - 1), F.lit(CLASSES))))


def ratio_table(docs: DataFrame, trusted_ids: DataFrame) -> tuple[DataFrame, float]:
    """gram and ratio, log(target / raw), of each n-gram with a ratio of its own, and the ratio that all others share.

    `docs` needs doc_id and text; `trusted_ids` needs doc_id. All documents are counted.
    """
    trusted = trusted_ids.select(F.col("doc_id").alias("trusted_id")).where("trusted_id is not null").distinct()
    chosen = F.broadcast(trusted.orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(TRUSTED))
    # Whether a document is trusted is looked up before its words are spread out.
    marked = docs.join(chosen, F.col("doc_id") == F.col("trusted_id"), "left").select(
        F.col("trusted_id").isNotNull().cast("int").alias("t"), word_hashes(F.col("text")).alias("h"))
    grams = marked.select("t", F.explode(let(F.col("h"), _ngrams)).alias("gram"))
    counts = grams.groupBy("gram").agg(F.count("*").alias("raw"), F.sum("t").alias("target"))
    own = F.when(F.col("raw") >= own_count(docs), F.col("gram")).alias("gram")
    table = stored(counts.groupBy(own).agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")))
    total = table.agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).first()
    expected = F.col("raw") * ((total.target or 0) / (total.raw or 1))
    ratios = table.select("gram", F.log((F.col("target") + PRIOR) / (expected + PRIOR)).alias("ratio"))
    shared = ratios.where("gram is null").first()
    return ratios.where("gram is not null"), shared.ratio if shared else 0.0


def base_rules(docs: DataFrame) -> DataFrame:
    """doc_id, a hash of the text as `mark`, the counts of the base rules, and the word hashes `h`, for every row."""
    text = F.coalesce("text", F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE)) != "")
    parsed = docs.select("doc_id", "text", words(F.col("text")).alias("w"))
    counted = parsed.select(
        "doc_id", F.xxhash64("text").alias("mark"), F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.transform("w", lambda x: F.xxhash64(x)).alias("h"))
    return counted.withColumn("n_repeat_words", _repeated_words(F.col("h")).cast("long"))


def score_quality(docs: DataFrame, trusted_ids: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Judge every document: base counts, base_failed, the ratio score and kept.

    `mark` is a hash of the text, which tells rows that share a doc_id apart.
    """
    counts = ["mark", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    ratios, shared = ratio_table(docs, trusted_ids)
    grams = base_rules(docs).select(F.monotonically_increasing_id().alias("row"), "doc_id", *counts, let(F.col("h"), _ngrams).alias("g"))
    # Without words, a row has one null n-gram and no mean.
    known = F.when(F.col("gram").isNotNull(), F.coalesce("ratio", F.lit(shared)))
    scored = (grams.select("row", "doc_id", *counts, F.explode_outer("g").alias("gram")).join(F.broadcast(ratios), "gram", "left")
              .groupBy("row", "doc_id", *counts).agg(F.avg(known).alias("mean")))
    scored = scored.withColumn("score", F.coalesce("mean", F.lit(0.0)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return scored.select("doc_id", *counts, failed.alias("base_failed"), (~failed & (F.col("score") >= threshold)).alias("kept"), "score")
