"""What terms of the ``sentences`` say about each other and about time: trends, phrases, abbreviations."""

from __future__ import annotations

import math
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corpusframe.functions.text_rules import strip_ascii_punctuation
from corpusframe.operators import text as T
from corpusframe.plans.text import sentence_docs
from corpusframe.session import scratch_dir


def rising_terms(spark: SparkSession, tables_dir: str, per_month: int = 10) -> DataFrame:
    """Per UTC month, the terms whose share of the newly arrived sentences rose most against the month before.

    All rises of a month have the same denominator, so they are compared by their
    whole numerators, and rounding decides no tie.  Months that follow one without
    sentences are left out.
    """
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("added_at").cast("timestamp_ntz"))
    docs = sentence_docs(spark, tables_dir, ["text", "added_at"]).withColumn("month", F.trunc(utc.cast("date"), "month"))
    sizes = docs.groupBy("month").agg(F.count(F.lit(1)).alias("size"))
    before = sizes.select(F.add_months("month", 1).alias("month"), F.col("size").alias("size_before"))
    months = sizes.join(before, "month")

    out = scratch_dir(spark, "monthly_terms")
    terms = T.with_term_array(docs.select("month", "text")).select("month", F.explode(F.array_distinct("terms")).alias("term"))
    terms.groupBy("month", "term").agg(F.count(F.lit(1)).alias("docs")).write.parquet(out)
    counts = spark.read.parquet(out)
    last = counts.select(F.add_months("month", 1).alias("month"), "term", F.col("docs").alias("docs_before"))
    joined = counts.join(F.broadcast(months), "month").join(last, ["month", "term"], "left")  # one row per month
    whole = "decimal(19,0)"
    rise = (F.col("docs").cast(whole) * F.col("size_before").cast(whole)
            - F.coalesce("docs_before", F.lit(0)).cast(whole) * F.col("size").cast(whole))
    best = Window.partitionBy("month").orderBy(F.desc("parts"), "term")
    ranked = joined.withColumn("parts", rise).filter("parts > 0").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= per_month)
    return ranked.select("month", "rank", "term", "docs", (F.col("docs") / F.col("size")).alias("share"),
                         (F.col("parts").cast("double") / F.col("size") / F.col("size_before")).alias("rise"))


def find_phrases(spark: SparkSession, tables_dir: str, min_count: int = 5, threshold: float = 0.5) -> DataFrame:
    """Pairs of terms that stand side by side far more often than chance.

    With ``n`` the pair's occurrences, ``a`` and ``b`` those of its terms and ``N``
    those of all terms, ``score`` is ``ln(n N / (a b)) / ln(N / n)``: 0 for chance,
    near 1 if the terms occur only together.  Removed words and punctuation part
    their neighbours.  The text is prepared once, for single terms and pairs alike.
    """
    stems = T.with_stem_array(sentence_docs(spark, tables_dir, ["text"]), "stems").select("stems")
    following = F.concat(F.slice("stems", F.lit(2), F.size("stems")), F.array(F.lit("")))
    pairs = F.zip_with("stems", following, lambda a, b: F.struct(a.alias("first_term"), b.alias("second_term")))
    alone = F.transform("stems", lambda a: F.struct(a.alias("first_term"), F.lit(None).cast("string").alias("second_term")))
    all_units = stems.select(F.explode(F.concat(alone, pairs)).alias("unit")).select("unit.*")
    known = T.is_term(F.col("first_term")) & (F.col("second_term").isNull() | T.is_term(F.col("second_term")))
    out = scratch_dir(spark, "phrases")
    all_units.filter(known & (F.col("first_term") != "") & ~F.col("second_term").eqNullSafe("")).groupBy(
        "first_term", "second_term").agg(F.count(F.lit(1)).alias("n")).write.parquet(out)
    counts = spark.read.parquet(out)
    terms = counts.filter("second_term is null").select("first_term", F.col("n").alias("a"))
    total = terms.agg(F.sum("a")).first()[0] or 0
    frequent = counts.filter(F.col("second_term").isNotNull() & (F.col("n") >= min_count))
    rated = frequent.join(terms, "first_term").join(terms.toDF("second_term", "b"), "second_term")
    n = F.col("n").cast("double")
    score = F.log(n * total / F.col("a") / F.col("b")) / F.log(total / n)
    return rated.select("first_term", "second_term", F.col("n").alias("occurrences"), score.alias("score")).filter(F.col("score") >= threshold)


def learn_abbreviations(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Words whose period belongs to them, such as ``mr`` or ``u.s``, by a log-likelihood test.

    A word is compared with the habit of all words: abbreviations have a period
    almost always, are short, and often hold further periods.
    """
    pieces = sentence_docs(spark, tables_dir, ["text"]).select(F.explode(F.split("text", r"[\x09-\x0D\x20]+")).alias("piece"))
    word = strip_ascii_punctuation(F.col("piece"))
    rest = F.ltrim(F.col("piece"), F.lit(string.punctuation))
    followed = F.substr(rest, F.char_length(word) + 1, F.lit(1)) == "."
    lowered = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    words = pieces.select(lowered.alias("word"), followed.alias("dot")).filter(F.col("word").rlike(r"\p{L}"))
    out = scratch_dir(spark, "word_periods")
    words.groupBy("word").agg(F.count_if("dot").alias("a"), F.count_if(~F.col("dot")).alias("b")).write.parquet(out)
    counts = spark.read.parquet(out)
    with_dot, without = counts.agg(F.sum("a"), F.sum("b")).first()
    share = (with_dot or 0) / max((with_dot or 0) + (without or 0), 1)
    if not share:
        return counts.limit(0).select(F.col("word").alias("abbreviation"), F.col("a").alias("with_period"), F.col("b").alias("without_period"), F.lit(0.0).alias("score"))
    against = math.log(0.01 / (1 - share)) if share < 1 else 0.0
    inner = F.char_length("word") - F.char_length(F.replace("word", F.lit(".")))
    fit = 2 * (F.col("a") * math.log(0.99 / share) + F.col("b") * against)
    rated = counts.withColumn("score", fit * (1 + inner) / F.exp(F.char_length("word") - inner))
    return rated.filter((F.col("a") > 0) & (F.col("score") >= threshold)).select(
        F.col("word").alias("abbreviation"), F.col("a").alias("with_period"), F.col("b").alias("without_period"), "score")
