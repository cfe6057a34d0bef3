"""Rule-based text quality, in SQL functions only.

Simple counts reject texts that are too short or repeat themselves. The rest are judged by how far their mix of
character classes and of common words is from that of their language, as a Jensen-Shannon distance. A language's
reference is the pooled mix of its own texts that pass the counts; a language with little text is compared with the
texts of all languages instead, since a text must not be its own reference. Common words are a small part of any text,
so their distance is judged against that of a text without any, which is as far as ordinary texts can get. Short texts
have no reliable mix and aren't judged by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm.neardup import written
from lakeops.session import new_work_dir

LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20
#: The mix is judged from this many words on. A text is rejected beyond this distance (0 to 1) of its characters, or
#: beyond this share of the distance that a text without common words has.
MIX_WORDS, MOST_CHARACTER_DISTANCE, MOST_WORD_SHARE = 50, 0.28, 0.85

#: A language has a reference of its own from so many words of text on.
REFERENCE_WORDS = 5000

#: The most frequent words of each language in ordinary prose.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "with"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "ist", "nicht"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "est", "que", "qui", "pour"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "por", "no"],
}
_SPACES = r"[ \t-\r]+"


def repeated_words(docs: DataFrame) -> DataFrame:
    """Add n_repeat_words: how many of ``words`` are in a window of five that occurs twice or more in the text.

    Windows are compared by hash. Only texts that repeat one sort them, so that equal ones meet.
    """
    docs = docs.withColumn("windows", F.expr(
        "CASE WHEN size(words) > 5 THEN transform(sequence(0, size(words) - 5), i -> xxhash64(words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])) ELSE array() END"
    ))
    docs = docs.withColumn("ordered", F.expr(
        "CASE WHEN size(array_distinct(windows)) < size(windows) THEN array_sort(transform(windows, (h, i) -> struct(h AS h, i AS i))) ELSE array() END"
    ))
    docs = docs.withColumn("places", F.expr(
        "array_sort(transform(filter(ordered, (w, i) -> w.h <=> get(ordered, i - 1).h OR w.h <=> get(ordered, i + 1).h), w -> w.i))"
    ))
    covered = "aggregate(transform(places, (p, i) -> least(5, coalesce(get(places, i + 1) - p, 5))), 0L, (total, n) -> total + n)"
    return docs.withColumn("n_repeat_words", F.expr(covered)).drop("windows", "ordered", "places")


def text_counts(docs: DataFrame) -> DataFrame:
    """The counts of each text and its two mixes (arrays of counts that cover all its characters and words)."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), text.alias("text"), F.array_remove(F.split(text, _SPACES), "").alias("words"))
    docs = repeated_words(docs)
    every = sorted({word for words in COMMON_WORDS.values() for word in words})
    docs = docs.select(
        "doc_id", "lang", "n_repeat_words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length("text").cast("long").alias("n_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.regexp_count("text", F.lit(r"[0-9]")).cast("long").alias("n_digits"),
        F.regexp_count("text", F.lit(r"[.,;:!?'\"()-]")).cast("long").alias("n_marks"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "").alias("lines"),
        F.filter("words", lambda word: word.isin(every)).alias("common"),
    )
    listed = F.lit(None).cast("array<string>")
    for lang, words in COMMON_WORDS.items():
        listed = F.when(F.col("lang") == lang, F.array(*map(F.lit, words))).otherwise(listed)
    counts = F.transform(F.coalesce(listed, F.array().cast("array<string>")), lambda word: (F.size("common") - F.size(F.array_remove("common", word))).cast("long"))
    docs = docs.withColumn("counts", counts)
    classes = ["n_symbols", "n_upper", "n_digits", "n_marks"]
    return docs.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        F.array(*classes, F.col("n_chars") - F.col("word_chars"), F.col("word_chars") - sum(map(F.col, classes))).alias("characters"),
        F.array_append("counts", F.col("n_words") - F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)).alias("common"),
    )


def shares(counts: str) -> Column:
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    return F.transform(counts, lambda n: n / F.greatest(total, F.lit(1)))


def distance(left: str, right: str) -> Column:
    """Jensen-Shannon distance of two mixes of equal length: 0 if equal, 1 if they share nothing."""
    side = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    parts = F.zip_with(left, right, lambda a, b: side(a, b) + side(b, a))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def references(counted: DataFrame) -> DataFrame:
    """The reference of each language: lang, and the pooled characters and common words of its texts that pass, as counts.

    Languages of fewer than REFERENCE_WORDS words take the pooled counts of all languages. Common words are pooled by
    their rank in the lists, and only over languages that have one; a language without a list isn't judged by them.
    """
    longest = max(map(len, COMMON_WORDS.values())) + 1
    entries = lambda column, n: [F.get(column, F.lit(i)) for i in range(n)]
    sums = lambda *columns: F.array(*map(F.sum, columns))
    own = counted.where(~F.col("base_failed")).groupBy("lang").agg(
        sums(*entries("characters", 6)).alias("characters"), sums(*entries("common", longest)).alias("common"), F.sum("n_words").alias("words")
    )
    listed = F.col("common")[1].isNotNull()
    every = own.agg(sums(*entries("characters", 6)).alias("characters"), sums(*(F.when(listed, n) for n in entries("common", longest))).alias("common")).first()
    counts = lambda numbers: F.array(*(F.lit(n).cast("long") for n in numbers))
    enough = F.col("words") >= REFERENCE_WORDS
    common = F.when(enough | ~listed, F.col("common")).otherwise(counts(every.common))
    return own.select(
        "lang", F.when(enough, F.col("characters")).otherwise(counts(every.characters)).alias("all_characters"),
        F.filter(common, lambda n: n.isNotNull()).alias("all_common"),
    )


def judge_texts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document row: doc_id, counts, base_failed, kept, character_distance, word_distance.

    Null texts have no words and fail. Texts without a language share a reference of their own.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counted = written(spark, text_counts(docs).withColumn("base_failed", failed), f"{new_work_dir(spark, 'rules')}/counts")
    judged = counted.join(references(counted), "lang", "left")
    judged = judged.withColumns({"c": shares("characters"), "w": shares("common"), "all_c": shares("all_characters"), "all_w": shares("all_common")})
    judged = judged.withColumns({"character_distance": distance("c", "all_c"), "word_distance": distance("w", "all_w")})
    without = F.transform("all_w", lambda _, i: (i == F.size("all_w") - 1).cast("double"))  # all words are other words
    judged = judged.withColumn("without", without).withColumn("farthest", distance("without", "all_w"))
    near = (F.col("character_distance") <= MOST_CHARACTER_DISTANCE) & (F.col("word_distance") <= MOST_WORD_SHARE * F.col("farthest"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ((F.col("n_words") < MIX_WORDS) | near)).alias("kept"), "character_distance", "word_distance",
    )


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based verdict on every document of the corpus."""
    return judge_texts(spark, spark.read.parquet(f"{root}/documents.parquet"))
