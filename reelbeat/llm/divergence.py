"""Which sources use the words of a language differently, and by which words.

Every language gets its own vocabulary and exact word counts per document, as sparse vectors. They
are added up per source, and the smoothed word shares of two sources are compared by
``(p - q)^2 / (p + q)``, in whole billionths, so results do not depend on the order of sums.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbeat.llm.common import stored
from reelbeat.llm.spelling import LOWER, UPPER
from reelbeat.session import work_dir
from reelbeat.tables import load

# Words end at ASCII characters that are no letters; all other characters belong to them.
BETWEEN_WORDS = "".join(c for c in map(chr, range(128)) if not c.isalpha())
MAX_VOCABULARY = 2**31 - 1
TOP_WORDS = 10


def share(count: Column, total: Column, words: Column) -> Column:
    """``1 + floor(10^9 * (count + 2) / (total + 2 * words))`` in whole numbers, by long division."""
    whole, rest, by = F.lit(0).cast("long"), count + 2, total + 2 * words
    for _ in range(3):  # three digits a step keep every product within 64 bits
        whole, rest = whole * 1000 + F.call_function("div", rest * 1000, by), (rest * 1000) % by
    return whole + 1


def difference(p: Column, q: Column) -> Column:
    """``floor((p - q)^2 / (p + q))``; both are at most about 10^9."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def spaced_words(text: Column) -> Column:
    """The words of ``text`` in order, A-Z lower-cased, with one or more spaces between them."""
    return F.translate(text, BETWEEN_WORDS + UPPER, " " * len(BETWEEN_WORDS) + LOWER)


def _language_counts(documents: DataFrame, lang: str, min_docs: int) -> DataFrame:
    """``lang, source, item, n`` of the documents of one language: uses of each vocabulary word by source."""
    spark = documents.sparkSession
    texts = documents.select("source", F.split("words", " ").alias("words"))
    model = CountVectorizer(inputCol="words", outputCol="counts", minDF=min_docs, vocabSize=MAX_VOCABULARY).fit(texts)
    path = work_dir(spark, "vocabulary")
    model.save(path)
    vocabulary = spark.read.parquet(f"{path}/data").select(F.posexplode("vocabulary").alias("at", "item")).where("item != ''")
    vectors = model.transform(texts).select("source", F.unwrap_udt("counts").alias("counts"))
    uses = vectors.select("source", F.inline(F.arrays_zip(F.col("counts.indices").alias("at"), F.col("counts.values").alias("n"))))
    sums = uses.groupBy("source", "at").agg(F.sum("n").cast("long").alias("n"))
    return sums.join(vocabulary, "at").select(F.lit(lang).alias("lang"), "source", "item", "n")


def word_counts(documents: DataFrame, min_docs: int) -> DataFrame:
    """``lang, source, item, n`` of words in at least ``min_docs`` documents of their language.

    The words are first written into one folder per language, so that each is read only for its own.
    """
    spark, path = documents.sparkSession, work_dir(documents.sparkSession, "languages")
    langs = [r["lang"] for r in documents.select("lang").distinct().collect()]
    documents.select("source", spaced_words(F.col("text")).alias("words"), F.hex(F.concat(F.lit("="), "lang")).alias("folder")).write.partitionBy("folder").parquet(path)
    found = spark.createDataFrame([], "lang string, source string, item string, n long")
    for lang in sorted(langs):
        texts = spark.read.schema("source string, words string").parquet(f"{path}/folder={f'={lang}'.encode().hex().upper()}")
        found = found.unionByName(_language_counts(texts, lang, min_docs))
    return found


def _pair_values(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang, source, item, value`` of every two sources of a language: their difference over all words.

    Most words are missing from one source or both. ``value`` starts as if all words were missing
    from both, is corrected for the words of either source, which depend on their count alone, and
    last for the words of both.
    """

    def other(df: DataFrame) -> DataFrame:
        return df.select("lang", *(F.col(c).alias(f"other_{c}") for c in df.columns if c != "lang"))

    none = difference(F.col("p0"), F.col("other_p0"))
    pairs = groups.join(other(groups), "lang").where("source != other_source")
    pair = ["lang", "source", "other_source"]
    alike = counts.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("times"))
    one = alike.join(pairs, ["lang", "source"]).select(*pair, (F.col("times") * (difference(F.col("p"), F.col("other_p0")) - none)).alias("value"))
    p, q = F.col("p"), F.col("other_p")
    shared = counts.join(other(counts).withColumnRenamed("other_item", "item"), ["lang", "item"]).where("source < other_source")
    both = shared.select(*pair, (difference(p, q) - difference(p, F.col("other_p0")) - difference(F.col("p0"), q) + none).alias("value"))
    base = pairs.where("source < other_source").select(*pair, F.when(F.col("words") > 0, F.col("words") * none).otherwise(0).alias("value"))
    ordered = one.select("lang", F.least("source", "other_source").alias("source"), F.greatest("source", "other_source").alias("other_source"), "value")
    sums = base.unionByName(ordered).unionByName(both).groupBy(pair).agg(F.sum("value").alias("value"))
    return sums.selectExpr("lang", "source", "other_source as item", "value").unionByName(sums.selectExpr("lang", "other_source as source", "source as item", "value"))


def compare_sources(documents: DataFrame, min_docs: int = 10, top_words: int = TOP_WORDS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Rows of part ``pair`` compare it with each other source (``item``) of the language, the most
    different first. Rows of part ``term`` list the ``top_words`` words that it uses more than the
    language does. ``documents`` needs ``text``, ``lang`` and ``source``, whose NULLs are read as
    empty strings. Words in fewer than ``min_docs`` documents of a language are left out; a language
    without words has pairs of value 0. The vocabulary of one language at a time passes through
    Spark's driver and has to fit there.
    """
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = stored(word_counts(texts, min_docs), "source_words")
    in_language = counts.groupBy("lang", "item").agg(F.sum("n").alias("lang_n"))
    languages = in_language.groupBy("lang").agg(F.count(F.lit(1)).alias("words"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = stored(groups.fillna(0, ["total", "words", "lang_total"]), "source_groups")
    no_use = F.when(F.col("words") > 0, share(F.lit(0), F.col("total"), F.col("words"))).otherwise(1)
    groups = groups.withColumn("p0", no_use)
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("words")))
    pairs = _pair_values(groups.select("lang", "source", "words", "p0"), shares.select("lang", "source", "item", "p", "p0"))
    q = share(F.col("lang_n"), F.col("lang_total"), F.col("words"))
    terms = shares.join(in_language, ["lang", "item"]).withColumn("q", q).where("p > q")
    terms = terms.select("lang", "source", "item", difference(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    ranked = [df.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank) for part, df in (("pair", pairs), ("term", terms))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_words))


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the sources of all stored documents."""
    return compare_sources(load(spark, data_dir, "documents"))
