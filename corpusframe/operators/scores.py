"""Score-record operators.

A score record is a ``MAP<STRING, BIGINT>`` from field name to points.  Keys
are compared as exact strings; a null map is an empty record and a null value
is an absent key.  The total is stored under a total key (``合計`` unless the
exam prescribes another one): an existing value under that key is part of the
sum and is then replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corpusframe.functions.rounding import round_half_even_exact

# Name of the derived row total in the score job's output.
DEFAULT_TOTAL_KEY = "合計"

def _empty_scores() -> Column:
    return F.create_map().cast("map<string,bigint>")


def present_scores(scores: Column) -> Column:
    """The record's map without null values; a null map becomes empty."""
    return F.map_filter(F.coalesce(scores, _empty_scores()), lambda k, v: v.isNotNull())


def record_total(scores: Column) -> Column:
    """Sum of the present values of a record, 0 for an empty one."""
    return F.aggregate(
        F.map_values(present_scores(scores)), F.lit(0).cast("bigint"), lambda acc, v: acc + v
    )


def with_total(scores: Column, total_key: Column) -> Column:
    """The present values plus ``total_key`` holding their sum."""
    present = present_scores(scores)
    total = F.aggregate(F.map_values(present), F.lit(0).cast("bigint"), lambda acc, v: acc + v)
    others = F.map_filter(present, lambda k, v: k != total_key)
    return F.map_concat(others, F.create_map(total_key, total))


def add_row_total(
    records: DataFrame,
    scores_col: str = "scores",
    total_key: Column | str = DEFAULT_TOTAL_KEY,
    total_col: str = "total",
) -> DataFrame:
    """Replace ``scores_col`` by the record with its total added; also expose the total."""
    key = F.lit(total_key) if isinstance(total_key, str) else total_key
    scored = records.withColumn(scores_col, with_total(F.col(scores_col), key))
    return scored.withColumn(total_col, F.element_at(F.col(scores_col), key))


def unpivot_scores(records: DataFrame, id_cols: list[str], scores_col: str = "scores") -> DataFrame:
    """One ``(id..., key, value)`` row per present field of each record."""
    exploded = records.select(*id_cols, F.explode(present_scores(F.col(scores_col))).alias("key", "value"))
    return exploded


def group_values(pairs: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Every value of each key, repeats included, sorted ascending.

    Values are first counted per ``(key, value)`` with partial aggregation,
    so the shuffle and the aggregation state grow with the number of distinct
    values, not with the number of records; the sorted list is rebuilt from
    the counts.
    """
    keys = (group_cols or []) + ["key"]
    counted = pairs.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy(*keys).agg(
        F.sum("_n").alias("n"),
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct("value", "_n"))),
                lambda s: F.array_repeat(s["value"], s["_n"].cast("int")),
            )
        ).alias("values"),
    )


def rounded_means(pairs: DataFrame, group_cols: list[str] | None = None, decimals: int = 2) -> DataFrame:
    """Per key: sum of values over the number of values, rounded like Python."""
    keys = (group_cols or []) + ["key"]
    agg = pairs.groupBy(*keys).agg(F.sum("value").alias("_sum"), F.count("value").alias("_cnt"))
    return agg.select(
        *keys,
        round_half_even_exact(F.col("_sum").cast("double") / F.col("_cnt").cast("double"), decimals).alias("mean"),
    )


def score_summary(
    records: DataFrame,
    scores_col: str = "scores",
    total_key: Column | str = DEFAULT_TOTAL_KEY,
    group_cols: list[str] | None = None,
) -> DataFrame:
    """Mean of every field and of the row total, rounded to two places.

    One projection adds the total, one generator unpivots, and the means are a
    partial-then-final hash aggregation with a single shuffle on the key.
    """
    groups = group_cols or []
    key = F.lit(total_key) if isinstance(total_key, str) else total_key
    totals = records.select(*groups, with_total(F.col(scores_col), key).alias("_scores"))
    pairs = totals.select(*groups, F.explode("_scores").alias("key", "value"))
    return rounded_means(pairs, groups)


def current_records(records: DataFrame) -> DataFrame:
    """The latest record per ``(exam_id, student_id)``; ties go to the larger ``sheet_id``.

    Rows without a student are left out.  ``max_by`` over the ordering struct
    is a plain aggregate with partial aggregation, so exact repeats and hot
    exams cost no more than other rows.
    """
    latest = (
        records.where(F.col("student_id").isNotNull())
        .groupBy("exam_id", "student_id")
        .agg(
            F.max_by(
                F.struct("sheet_id", "submitted_at", "scores"),
                F.struct("submitted_at", "sheet_id"),
            ).alias("_cur")
        )
    )
    return latest.select(
        "exam_id",
        "student_id",
        F.col("_cur.sheet_id").alias("sheet_id"),
        F.col("_cur.submitted_at").alias("submitted_at"),
        F.col("_cur.scores").alias("scores"),
    )


def top_by_total(records: DataFrame, group_col: str, id_col: str, k: int = 10) -> DataFrame:
    """The ``k`` records with the highest total per group; ties by ascending id.

    The ``row_number() <= k`` filter is planned as a window group limit, which
    keeps only the top ``k`` rows of every group before the shuffle.
    """
    totals = records.select(group_col, id_col, record_total(F.col("scores")).alias("total"))
    w = Window.partitionBy(group_col).orderBy(F.col("total").desc(), F.col(id_col).asc())
    ranked = totals.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        group_col, F.col("rank").cast("int").alias("rank"), id_col, "total"
    )


def normalize_class_code(code: Column) -> Column:
    """Trim surrounding white space and upper-case ASCII letters only."""
    from corpusframe.functions.text_rules import WHITESPACE_CLASS

    trimmed = F.regexp_replace(code, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")
    return F.translate(trimmed, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def validate_records(records: DataFrame, exams: DataFrame, students: DataFrame) -> DataFrame:
    """Add ``valid`` and ``reason``: the first failing check of each record.

    Checks, in order: null map, empty map, unknown student, a key that is
    neither a subject of the exam nor its total key, a null value, a value
    outside 0 to the exam's maximum.
    """
    known = students.select(F.col("student_id").alias("_sid")).distinct().withColumn("_known", F.lit(True))
    exam_info = exams.select(
        F.col("exam_id").alias("_eid"), F.col("subjects").alias("_subjects"),
        F.col("total_key").alias("_total_key"), F.col("max_score").alias("_max"),
    )
    joined = (
        records.join(F.broadcast(exam_info), records["exam_id"] == exam_info["_eid"], "left")
        .join(known, F.col("student_id") == F.col("_sid"), "left")
    )
    subjects = F.coalesce(F.col("_subjects"), F.array().cast("array<string>"))
    unknown_key = F.exists(
        F.map_keys("scores"),
        lambda k: ~(F.array_contains(subjects, k) | (F.coalesce(k == F.col("_total_key"), F.lit(False)))),
    )
    null_value = F.exists(F.map_values("scores"), lambda v: v.isNull())
    out_of_range = F.exists(
        F.map_values("scores"), lambda v: (v < 0) | (v > F.coalesce(F.col("_max").cast("bigint"), F.lit(-1)))
    )
    reason = (
        F.when(F.col("scores").isNull(), F.lit("null_scores"))
        .when(F.size("scores") == 0, F.lit("empty_scores"))
        .when(F.col("student_id").isNull() | F.col("_known").isNull(), F.lit("unknown_student"))
        .when(unknown_key, F.lit("unknown_key"))
        .when(null_value, F.lit("null_value"))
        .when(out_of_range, F.lit("out_of_range"))
    )
    out = joined.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    return out.drop("_eid", "_subjects", "_total_key", "_max", "_sid", "_known")
