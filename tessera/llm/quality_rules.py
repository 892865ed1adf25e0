"""Quality rules on repetition and on how far a text's make-up lies from its language.

Counts of words, symbols, repeated lines and repeated eight-word windows give
the base rules. Then two histograms of each document, of character classes and
of common words, are held against those of every language, taken over the
whole corpus. Text that no language resembles, by Jensen-Shannon distance, is
dropped: shouting, symbol soup, tables of numbers, word lists. Short texts have
unsteady histograms, so each comparison has a least length.

Everything is a built-in expression; no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import written

SPACE = r"\x20\x09-\x0D"
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW_WORDS = 8

#: Frequent function words of English, French, German and Spanish.
COMMON_WORDS = ("the", "of", "and", "to", "in", "that", "is", "le", "la", "et", "les", "des", "que",
                "der", "die", "und", "den", "das", "mit", "el", "en", "los", "del", "de")
CHARACTER_CLASSES = {"small": r"\p{Ll}+", "capital": r"\p{Lu}+", "digit": r"\p{N}+", "space": r"\s+", "stop": r"[.,;:'\"!?()\-]+"}
MOST_LANGUAGES = 64

CHARACTERS_FROM = 100
WORDS_FROM = 100
CHARACTER_DISTANCE = 0.22
WORD_DISTANCE = 0.32


def repeated_words(words: Column) -> Column:
    """Words that lie in an eight-word window found more than once in the text.

    Window hashes are sorted with their positions, so that equal windows are
    neighbours; the union of the windows so found is then added up.
    """
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    window = lambda i: F.struct(F.xxhash64(*[words[i + k] for k in range(WINDOW_WORDS)]).alias("hash"), i.alias("at"))
    return F.when(F.size(words) > WINDOW_WORDS, F.transform(starts, window))


def _neighbours(values: Column, f) -> Column:
    """``f`` of each element and the one after it, which is null for the last."""
    return F.zip_with(values, F.slice(values, F.lit(2), F.greatest(F.size(values) - 1, F.lit(0))), f)


def measure(docs: DataFrame) -> DataFrame:
    """Add the base counts and the histograms ``characters`` and ``common`` to documents with a text."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumn("_words", F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != ""))
    docs = docs.withColumn("_windows", repeated_words(F.col("_words")))
    distinct = F.size(F.array_distinct(F.transform("_windows", lambda w: w["hash"])))
    docs = docs.withColumn("_windows", F.when(distinct < F.size("_windows"), F.array_sort("_windows")))
    docs = docs.withColumn("_equal", _neighbours(F.col("_windows"), lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"]))))
    docs = docs.withColumn("_starts", F.array_sort(F.array_distinct(F.flatten(F.filter("_equal", lambda e: e.isNotNull())))))
    docs = docs.withColumn("_gaps", _neighbours(F.col("_starts"), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))))
    docs = docs.withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]")))
    codes = F.transform(F.filter("_words", lambda w: F.lower(w).isin(*COMMON_WORDS)),
                        lambda w: F.chr(F.array_position(F.array(*map(F.lit, COMMON_WORDS)), F.lower(w)) + 64))
    docs = docs.withColumn("_codes", F.array_join(codes, "")).withColumn("_rest", text)
    characters = []
    for name, pattern in CHARACTER_CLASSES.items():
        docs = docs.withColumn(f"_{name}", F.char_length("_rest")).withColumn("_rest", F.regexp_replace("_rest", pattern, ""))
        docs = docs.withColumn(f"_{name}", F.col(f"_{name}") - F.char_length("_rest"))
        characters.append(F.col(f"_{name}"))
    characters.append(F.char_length("_rest"))
    n_common = F.char_length("_codes")
    common = [n_common - F.char_length(F.replace(F.col("_codes"), F.lit(chr(65 + i)), F.lit(""))) for i in range(len(COMMON_WORDS))]
    total = F.aggregate("_gaps", F.lit(0), lambda a, b: a + b)
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.char_length(F.regexp_replace(text, f"[{SPACE}]+", "")),
        "n_symbols": F.char_length("_rest") - F.char_length(F.regexp_replace("_rest", r"[#*$%&|<>]+", "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(total, F.lit(0)),
    }
    measured = docs.select("*", *[c.cast("long").alias(n) for n, c in counts.items()],
                           F.array(*characters).cast("array<double>").alias("characters"),
                           F.array(*common, F.size("_words") - n_common).cast("array<double>").alias("common"))
    return measured.drop(*[c for c in docs.columns if c.startswith("_")])


def failed_base(docs: DataFrame) -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def language_references(measured: DataFrame) -> list[tuple[list[float], list[float]]]:
    """The mean histograms of each language's documents that pass the base rules, a few dozen numbers a language."""
    share = lambda column, i: F.avg(F.try_divide(F.col(column)[i], F.aggregate(column, F.lit(0.0), lambda a, b: a + b)))
    sizes = {"characters": len(CHARACTER_CLASSES) + 1, "common": len(COMMON_WORDS) + 1}
    rows = (measured.where(~failed_base(measured) & F.col("lang").isNotNull()).groupBy("lang")
            .agg(F.count("*").alias("n"), *[F.array(*[share(c, i) for i in range(n)]).alias(c) for c, n in sizes.items()])
            .orderBy(F.desc("n"), "lang").limit(MOST_LANGUAGES).collect())
    return [(row["characters"], row["common"]) for row in rows]


def js_distance(counts: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of a histogram to shares that add up to 1."""
    total = F.greatest(F.aggregate(counts, F.lit(0.0), lambda a, b: a + b), F.lit(1.0))

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(F.transform(counts, lambda c: c / total), F.array(*map(F.lit, reference)), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def judge(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` but the text, with the counts, both distances to the nearest language, ``base_failed`` and ``kept``.

    ``docs`` has text and lang; lang serves for the references alone. A null
    text has no words and fails. With no reference, only the base rules decide.
    """
    measured = written(measure(docs).drop("text"), "measures")
    references = language_references(measured)
    nearest = lambda column, k: reduce(F.least, [js_distance(F.col(column), r[k]) for r in references], F.lit(1.0)) if references else F.lit(0.0)
    judged = measured.withColumns({"character_distance": nearest("characters", 0), "word_distance": nearest("common", 1),
                                   "base_failed": failed_base(measured)})
    strange = (((F.col("word_chars") >= CHARACTERS_FROM) & (F.col("character_distance") > CHARACTER_DISTANCE))
               | ((F.col("n_words") >= WORDS_FROM) & (F.col("word_distance") > WORD_DISTANCE)))
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(strange, F.lit(False))).drop("characters", "common")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The counts, distances and verdict of every document."""
    docs = judge(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang"))
    return docs.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "kept", "character_distance", "word_distance")
