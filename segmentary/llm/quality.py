"""Quality rules: repetition counts and divergence from the document's language.

A document fails the base rules when it is very short or mostly repeats
itself. The remaining ones are compared with their language: the shares of
character classes and of the language's most common words form two histograms,
and a document is rejected when the Jensen-Shannon distance of either from the
language's own histogram exceeds a threshold. A document without a language is compared
with the frequent languages, and the nearest one counts.

The references come from all given documents: a mergeable frequency sketch
finds each language's common words and their shares, quantile sketches the
usual shares of the character classes. Both reduce to a few rows per task and
language before they shuffle. Every language gets a reference; they are broadcast
unless there are very many.

Everything runs inside Spark's own expressions; no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentary.llm.text import SPACE, ascii_count, let, pack, words
from segmentary.runtime import broadcast_if_small, cut_lineage

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
COMMON_WORDS = 20
SKETCH_ITEMS = 10_000
# A reference takes about a kilobyte.
MAX_BROADCAST_LANGUAGES = 10_000
# Documents without a language are compared with so many languages.
FREQUENT_LANGUAGES = 100

# Shorter documents vary too much by chance for their histograms to say anything.
MIN_CHARS_FOR_CLASSES = 100
MIN_WORDS_FOR_COMMON = 100
MAX_CLASS_DISTANCE = 0.175
MAX_COMMON_DISTANCE = 0.3

# Character classes beside white space and symbols; all other characters form the last class.
SYMBOLS = "[#*$%&|<>]"
CLASSES = (r"[A-Z]", r"""[.,;:?!'"()-]""")

WINDOW = 5


def repeated_words(tokens: Column) -> Column:
    """Words inside five-word windows that occur more than once, the first occurrence included.

    Windows are compared by 64-bit hashes. Sorting by hash puts equal windows
    side by side; only documents that have some are sorted.
    """
    def windows(x: Column) -> Column:
        return F.when(F.size(x) < WINDOW, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(0), F.size(x) - WINDOW), lambda i: F.xxhash64(*[x[i + k] for k in range(WINDOW)])))

    def starts(s: Column) -> Column:
        end = F.size(s) - 1
        return F.array_sort(F.transform(
            F.filter(F.sequence(F.lit(0), end), lambda k: (
                ((k > 0) & (s[F.greatest(k - 1, F.lit(0))]["h"] == s[k]["h"]))
                | ((k < end) & (s[F.least(k + 1, end)]["h"] == s[k]["h"])))),
            lambda k: s[k]["at"]))

    def covered(at: Column) -> Column:
        return F.aggregate(
            at, F.struct(F.lit(0).alias("done"), F.lit(0).alias("n")),
            lambda a, x: F.struct((x + WINDOW).alias("done"),
                                  (a["n"] + x + WINDOW - F.greatest(a["done"], x)).alias("n")),
            lambda a: a["n"])

    def count(h: Column) -> Column:
        placed = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
            let(placed, lambda s: let(starts(s), covered)))

    return let(let(F.transform(tokens, lambda w: F.xxhash64(w)), windows), count)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(F.transform(lines, lambda x: F.xxhash64(x)), lambda h: F.size(h) - F.size(F.array_distinct(h)))


def _class_counts(text: Column, n_spaces: Column, n_symbols: Column) -> Column:
    return F.array(n_spaces, n_symbols, *[ascii_count(text, c) for c in CLASSES])


def _common_counts(tokens: Column, common: Column) -> Column:
    """Occurrences of each common word; a language with fewer words has zeros at the end."""
    places = F.array_remove(F.transform(tokens, lambda w: F.array_position(common, w)), 0)
    return let(places, lambda found: F.transform(
        F.sequence(F.lit(1), F.lit(COMMON_WORDS)),
        lambda k: F.size(found) - F.size(F.array_remove(found, k))))


def _shares(counts: Column, total: Column) -> Column:
    """Shares of the bins and, last, of all the rest."""
    def with_rest(n: Column) -> Column:
        rest = total - F.aggregate(n, F.lit(0).cast("bigint"), lambda a, x: a + x)
        return F.transform(F.concat(n, F.array(rest)), lambda x: x / F.greatest(total, F.lit(1)))

    return let(counts.cast("array<bigint>"), with_rest)


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, 0 to 1."""
    def half(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: half(x, y) + half(y, x))
    total = F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per language (ref_lang, refs); ``refs`` holds what its documents are compared with.

    That is the language's common words, their shares and its usual class shares.
    The shares of character classes are medians over the documents, so that a
    share of junk among them doesn't bend the reference. The row with language
    NULL holds the references of the most frequent languages, or one over all
    documents if none has a language. Languages without a text that is long
    enough to compare have no row.
    """
    known = docs.select(F.col(lang).alias("ref_lang"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    top = F.slice(F.filter("top", lambda x: x["item"].rlike(r"^\p{L}+$")), 1, COMMON_WORDS)
    common = (
        known.select("ref_lang", F.explode(words(F.col("t"))).alias("word"))
        .groupBy("ref_lang")
        .agg(F.count("*").alias("n"),
             F.expr(f"approx_top_k(word, {3 * COMMON_WORDS}, {SKETCH_ITEMS})").alias("top"))
        .select("ref_lang", "n", top.alias("top"))
        .select("ref_lang", "n", F.col("top.item").alias("common"),
                _shares(F.transform("top", lambda x: x["count"]), F.col("n")).alias("ref_commons"))
    )
    t = F.col("t")
    shares = known.withColumn("chars", F.length("t")).filter(F.col("chars") >= MIN_CHARS_FOR_CLASSES).select(
        "ref_lang", _shares(_class_counts(t, ascii_count(t, SPACE), F.regexp_count(t, F.lit(SYMBOLS))), F.col("chars")).alias("c"))
    classes = shares.groupBy("ref_lang").agg(
        F.array(*[F.percentile_approx(F.col("c")[k], 0.5, 1000) for k in range(len(CLASSES) + 3)])
        .alias("ref_classes"))
    found = cut_lineage(
        classes.alias("c").join(common.alias("w"), F.col("c.ref_lang").eqNullSafe(F.col("w.ref_lang")))
        .select("c.ref_lang", "n", F.struct("common", "ref_commons", "ref_classes").alias("ref")))
    named = found.filter(F.col("ref_lang").isNotNull())
    frequent = found.orderBy(F.col("ref_lang").isNull(), F.desc("n"), "ref_lang").limit(FREQUENT_LANGUAGES + 1)
    refs = F.collect_list(F.when(F.col("ref_lang").isNotNull(), F.col("ref")))
    unnamed = frequent.agg(
        F.lit(None).cast(docs.schema[lang].dataType).alias("ref_lang"),
        F.when(F.size(refs) > 0, F.slice(refs, 1, FREQUENT_LANGUAGES)).otherwise(F.collect_list("ref")).alias("refs"))
    return named.select("ref_lang", F.array("ref").alias("refs")).unionByName(unnamed.filter(F.size("refs") > 0))


def quality_verdicts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Judge every row of ``docs``.

    Returns the input columns in a struct ``row`` with the counts, ``base_failed``,
    both distances and ``kept``. NULL and empty texts have no words and fail the
    base rules. A distance is NULL, and passes, where the document is too short.
    Equal rows get equal verdicts.
    """
    references = broadcast_if_small(cut_lineage(language_references(docs, text, lang)), MAX_BROADCAST_LANGUAGES)
    rows = pack(docs).withColumn("t", F.coalesce(F.col(f"row.`{text}`"), F.lit(""))).join(
        references, F.col(f"row.`{lang}`").eqNullSafe(F.col("ref_lang")), "left")

    def counts(t: Column, w: Column) -> Column:
        return let(
            F.struct((F.octet_length(t) - F.octet_length(F.array_join(w, ""))).alias("n_spaces"),
                     F.regexp_count(t, F.lit(SYMBOLS)).alias("n_symbols")),
            lambda c: F.struct(
                F.size(w).alias("n_words"), c["n_spaces"].alias("n_spaces"), c["n_symbols"].alias("n_symbols"),
                repeated_lines(t).alias("n_dup_lines"), repeated_words(w).alias("n_repeat_words"),
                _class_counts(t, c["n_spaces"], c["n_symbols"]).alias("classes"),
                F.when(F.size(w) >= MIN_WORDS_FOR_COMMON, F.transform(
                    "refs", lambda ref: _common_counts(w, ref["common"]))).alias("commons")))

    def distances(ref: Column, k: Column) -> Column:
        by_class = F.when(F.col("chars") >= MIN_CHARS_FOR_CLASSES,
                          _distance(_shares(F.col("n.classes"), F.col("chars")), ref["ref_classes"]))
        by_common = _distance(_shares(F.col("n.commons")[k], F.col("n.n_words")), ref["ref_commons"])
        return let(F.struct(by_class.alias("class"), by_common.alias("common")), lambda d: F.struct(
            F.greatest(F.lit(0.0), d["class"] / MAX_CLASS_DISTANCE, d["common"] / MAX_COMMON_DISTANCE).alias("worst"),
            d["class"].alias("class"), d["common"].alias("common")))

    # One expression per text: its long arrays of words and hashes never enter a row.
    counted = rows.select(
        "row", "refs", F.length("t").alias("chars"),
        let(F.col("t"), lambda t: let(words(t), lambda w: counts(t, w))).alias("n"))
    n_words = F.col("n.n_words")
    failed = (n_words < MIN_WORDS) | (100 * F.col("n.n_repeat_words") > MAX_REPEATED_PERCENT * n_words)
    judged = counted.select(
        "row",
        n_words.cast("bigint").alias("n_words"),
        (F.col("chars") - F.col("n.n_spaces")).cast("bigint").alias("word_chars"),
        F.col("n.n_symbols").cast("bigint").alias("n_symbols"),
        F.col("n.n_dup_lines").cast("bigint").alias("n_dup_lines"),
        F.col("n.n_repeat_words").cast("bigint").alias("n_repeat_words"),
        failed.alias("base_failed"),
        F.array_min(F.transform("refs", distances)).alias("nearest"),
    ).withColumns({"class_distance": F.col("nearest.class"), "common_distance": F.col("nearest.common")}).drop("nearest")
    near = (F.coalesce(F.col("class_distance") <= MAX_CLASS_DISTANCE, F.lit(True))
            & F.coalesce(F.col("common_distance") <= MAX_COMMON_DISTANCE, F.lit(True)))
    return judged.withColumn("kept", ~F.col("base_failed") & near)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with their own columns.

    The verdict filters through a generator: the optimizer would copy a plain
    filter's whole expression below the columns that it is made of.
    """
    kept = F.when(F.col("kept"), F.array(F.lit(1))).otherwise(F.array().cast("array<int>"))
    return quality_verdicts(docs).select("row", F.explode(kept).alias("once")).select("row.*")
