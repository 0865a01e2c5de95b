"""Score-summary jobs over ``score_sheets`` (plus ``exams``, ``students``, ``lineitem``).

Records are one per ``sheet_id``: redelivered rows are exact copies, so the
jobs drop repeats by id (one shuffle on the id) before anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corpusframe.functions.rounding import round_half_even_exact
from corpusframe.operators import scores as S
from corpusframe.session import scratch_dir
from corpusframe.sources.tables import read_table, score_records


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    sheets = read_table(spark, tables_dir, "score_sheets")
    return score_records(sheets.select("sheet_id", "exam_id", "student_id", "scores", "submitted_at"))


def _exams(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The exam table is a fixed lookup of a few dozen rows.
    return F.broadcast(read_table(spark, tables_dir, "exams"))


def add_row_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with ``合計`` added: ``sheet_id, scores, total``."""
    recs = _records(spark, tables_dir).select("sheet_id", "scores")
    return S.add_row_total(recs).select("sheet_id", "scores", "total")


def unpivot_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``sheet_id, key, value`` row per field of every record, total included."""
    totals = add_row_total(spark, tables_dir)
    return S.unpivot_scores(totals, ["sheet_id"]).select("sheet_id", "key", "value")


def group_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value of each field, repeats included, sorted: ``key, n, values``."""
    return S.group_values(unpivot_scores(spark, tables_dir)).select("key", "n", "values")


def score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score job: mean of every field and of ``合計``, rounded to two places."""
    recs = _records(spark, tables_dir).select("scores")
    return S.score_summary(recs).select("key", "mean")


def score_summary_lineitem(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score job on order lines: quantity and line number as two fields.

    Every line is a record (repeats included); quantity is truncated toward
    zero to an integer, and the total is named ``total``.
    """
    lines = read_table(spark, tables_dir, "lineitem").select("l_quantity", "l_linenumber")
    fields = F.map_from_arrays(
        F.array(F.lit("l_quantity"), F.lit("l_linenumber")),
        F.array(F.col("l_quantity").cast("bigint"), F.col("l_linenumber").cast("bigint")),
    )
    recs = lines.select(fields.alias("scores"))
    return S.score_summary(recs, total_key="total").select("key", "mean")


def score_summary_by_exam(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means per exam, the total named by the exam's ``total_key``."""
    recs = _records(spark, tables_dir).select("exam_id", "scores")
    exams = _exams(spark, tables_dir).select("exam_id", "total_key")
    joined = recs.join(exams, "exam_id")
    return S.score_summary(joined, total_key=F.col("total_key"), group_cols=["exam_id"]).select(
        "exam_id", "key", "mean"
    )


def score_summary_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means per school class (normalized class code) and field.

    Records join students on ``student_id``; adaptive execution broadcasts
    the student table when its measured size is small and shuffles otherwise.
    """
    recs = _records(spark, tables_dir).select("student_id", "scores").where(F.col("student_id").isNotNull())
    students = read_table(spark, tables_dir, "students").select(
        "student_id", S.normalize_class_code(F.col("class_code")).alias("class")
    )
    joined = recs.join(students, "student_id")
    return S.score_summary(joined, group_cols=["class"]).select("class", "key", "mean")


def upsert_records(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of records into a current-state table keyed by exam and student.

    The merge is the same latest-wins rule applied to the union, so it gives
    the same table for any order or split of the batches and is idempotent.
    """
    cols = ["exam_id", "student_id", "sheet_id", "submitted_at", "scores"]
    rows = batch.select(*cols) if current is None else current.select(*cols).unionByName(batch.select(*cols))
    return S.current_records(rows)


def upsert_score_sheets(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Current record per ``(exam_id, student_id)``, merged into a state table.

    The state table is written as parquet to ``table_dir``; merging the same
    rows again is run once more and leaves it unchanged.
    """
    out = table_dir or scratch_dir(spark, "current_score_sheets")
    sheets = read_table(spark, tables_dir, "score_sheets")
    first = upsert_records(None, sheets)
    first.write.mode("overwrite").parquet(out + "/v1")
    again = upsert_records(spark.read.parquet(out + "/v1"), sheets)
    again.write.mode("overwrite").parquet(out + "/v2")
    return spark.read.parquet(out + "/v2").select("exam_id", "student_id", "sheet_id", "submitted_at", "scores")


def score_summary_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score summary over the current record of every student and exam."""
    sheets = read_table(spark, tables_dir, "score_sheets")
    current = S.current_records(sheets.select("sheet_id", "exam_id", "student_id", "scores", "submitted_at"))
    return S.score_summary(current.select("scores")).select("key", "mean")


def top_students_by_total(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per exam, the ``k`` students with the highest total of their current record."""
    sheets = read_table(spark, tables_dir, "score_sheets")
    current = S.current_records(sheets.select("sheet_id", "exam_id", "student_id", "scores", "submitted_at"))
    return S.top_by_total(current, "exam_id", "student_id", k).select("exam_id", "rank", "student_id", "total")


def subject_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exam and subject: records of the exam, and how many carry that exact subject."""
    recs = _records(spark, tables_dir).select("exam_id", "scores")
    per_exam = recs.groupBy("exam_id").agg(F.count(F.lit(1)).alias("sheets"))
    present = (
        recs.select("exam_id", F.explode(S.present_scores(F.col("scores"))).alias("subject", "value"))
        .groupBy("exam_id", "subject")
        .agg(F.count(F.lit(1)).alias("present"))
    )
    subjects = _exams(spark, tables_dir).select("exam_id", F.explode(F.array_distinct("subjects")).alias("subject"))
    out = (
        subjects.join(F.broadcast(per_exam), "exam_id", "left")
        .join(present, ["exam_id", "subject"], "left")
        .select(
            "exam_id",
            "subject",
            F.coalesce("sheets", F.lit(0)).cast("bigint").alias("sheets"),
            F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
        )
    )
    return out.withColumn("missing", F.col("sheets") - F.col("present"))


def clean_score_sheets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every record; write the valid ones and a quarantine table with reasons."""
    out = out_dir or scratch_dir(spark, "clean_score_sheets")
    sheets = score_records(read_table(spark, tables_dir, "score_sheets"))
    exams = read_table(spark, tables_dir, "exams")
    students = read_table(spark, tables_dir, "students").select("student_id")
    checked = S.validate_records(sheets, exams, students)
    checked.write.mode("overwrite").parquet(out + "/checked")
    stored = spark.read.parquet(out + "/checked")
    stored.where("valid").drop("reason", "valid").write.mode("overwrite").parquet(out + "/valid")
    stored.where("not valid").drop("valid").write.mode("overwrite").parquet(out + "/quarantine")
    return stored.select("sheet_id", "valid", "reason")


def exam_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total, exam mean, rank and deviation score of every student's current valid record, as a written table.

    Invalid records go to a quarantine table with their reason and replace
    nothing.  A deviation score is 50 at the exam's mean and moves by 10 with each
    standard deviation of the totals.  Ranks, means and deviations come from how
    often each total occurs, so no exam is sorted or gathered in one task.
    """
    out = out_dir or scratch_dir(spark, "exam_results")
    students = read_table(spark, tables_dir, "students").select("student_id")
    S.validate_records(_records(spark, tables_dir), read_table(spark, tables_dir, "exams"), students).write.mode("overwrite").parquet(out + "/checked")
    checked = spark.read.parquet(out + "/checked")
    checked.where("not valid").drop("valid").write.mode("overwrite").parquet(out + "/quarantine")
    current = S.current_records(checked.where("valid")).select("exam_id", "student_id", S.record_total(F.col("scores")).alias("total"))

    exact = "decimal(38,0)"
    times = current.groupBy("exam_id", "total").agg(F.count(F.lit(1)).alias("n"))
    exam = Window.partitionBy("exam_id")
    higher = exam.orderBy(F.desc("total")).rowsBetween(Window.unboundedPreceding, -1)
    students_n, total_sum, square_sum = (
        F.sum(F.col("n").cast("decimal(19,0)") * part).over(exam).cast(exact) for part in (F.lit(1), F.col("total"), F.col("total") * F.col("total")))
    standing = times.select(
        "exam_id", "total", (1 + F.coalesce(F.sum("n").over(higher), F.lit(0))).alias("rank"),
        students_n.alias("n"), total_sum.alias("sum"), square_sum.alias("squares"))
    spread = F.sqrt((F.col("n") * F.col("squares") - F.col("sum") * F.col("sum")).cast("double"))  # times n
    above = (F.col("total") * F.col("n") - F.col("sum")).cast("double")  # times n
    standing = standing.select(
        "exam_id", "total", "rank", round_half_even_exact(F.col("sum").cast("double") / F.col("n").cast("double")).alias("exam_mean"),
        F.when(spread == 0, 50.0).otherwise(50 + 10 * above / spread).alias("deviation_score"))
    results = current.join(standing, ["exam_id", "total"])
    results.select("exam_id", "student_id", "total", "exam_mean", "rank", "deviation_score").write.mode("overwrite").parquet(out + "/results")
    return spark.read.parquet(out + "/results")


def student_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's deviation score by exam date, and how far it moved since the exam before."""
    held = _exams(spark, tables_dir).select("exam_id", "held_on")
    results = exam_results(spark, tables_dir).select("student_id", "exam_id", "deviation_score").join(held, "exam_id")
    in_order = Window.partitionBy("student_id").orderBy("held_on", "exam_id")
    change = F.col("deviation_score") - F.lag("deviation_score").over(in_order)
    return results.select(
        "student_id", "exam_id", "held_on", "deviation_score", F.lag("exam_id").over(in_order).alias("previous_exam_id"),
        F.when(F.abs(change) <= 1e-9, 0.0).otherwise(change).alias("change"))


def approx_score_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per field with a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per key and merges partial
    summaries across tasks; with ``accuracy`` 10000 the rank error is at
    most 1/10000 of the count.
    """
    pairs = S.unpivot_scores(_records(spark, tables_dir).select("sheet_id", "scores"), ["sheet_id"])
    agg = pairs.groupBy("key").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select(
        "key", "n",
        F.col("_q")[0].cast("bigint").alias("q25"),
        F.col("_q")[1].cast("bigint").alias("q50"),
        F.col("_q")[2].cast("bigint").alias("q75"),
    )


# --- reference SQL (DuckDB) over the raw tables, for checking the jobs above ----------

_PRESENT_ENTRIES = (
    "list_filter(map_entries(coalesce(scores, MAP{}::MAP(VARCHAR, BIGINT))), lambda e: e.value IS NOT NULL)"
)
_RECORDS_WITH_TOTAL = f"""
records AS (SELECT DISTINCT ON (sheet_id) * FROM score_sheets),
entries AS (SELECT sheet_id, exam_id, student_id, submitted_at, {_PRESENT_ENTRIES} AS es FROM records),
totals AS (SELECT *, coalesce(list_sum(list_transform(es, lambda e: e.value)), 0)::BIGINT AS total FROM entries)
"""

ADD_ROW_TOTAL_SQL = f"""
WITH {_RECORDS_WITH_TOTAL}
SELECT sheet_id,
       map_from_entries(list_concat(list_filter(es, lambda e: e.key <> '合計'),
                                    [{{'key': '合計', 'value': total}}])) AS scores,
       total
FROM totals
"""

UNPIVOT_SCORES_SQL = f"""
WITH {_RECORDS_WITH_TOTAL}
SELECT sheet_id, e.key AS key, e.value AS value
FROM (SELECT sheet_id, unnest(es) AS e FROM totals) WHERE e.key <> '合計'
UNION ALL SELECT sheet_id, '合計', total FROM totals
"""

GROUP_VALUES_SQL = f"""
WITH pairs AS ({UNPIVOT_SCORES_SQL})
SELECT key, count(*)::BIGINT AS n, list_sort(list(value)) AS "values" FROM pairs GROUP BY key
"""

SCORE_SUMMARY_SQL = f"""
WITH pairs AS ({UNPIVOT_SCORES_SQL})
SELECT key, printf('%.2f', sum(value)::DOUBLE / count(*))::DOUBLE AS mean FROM pairs GROUP BY key
"""

SCORE_SUMMARY_LINEITEM_SQL = """
WITH pairs AS (
  SELECT 'l_quantity' AS key, trunc(l_quantity)::BIGINT AS value FROM lineitem WHERE l_quantity IS NOT NULL
  UNION ALL SELECT 'l_linenumber', l_linenumber::BIGINT FROM lineitem WHERE l_linenumber IS NOT NULL
  UNION ALL SELECT 'total', coalesce(trunc(l_quantity)::BIGINT, 0) + coalesce(l_linenumber::BIGINT, 0) FROM lineitem)
SELECT key, printf('%.2f', sum(value)::DOUBLE / count(*))::DOUBLE AS mean FROM pairs GROUP BY key
"""

SCORE_SUMMARY_BY_EXAM_SQL = f"""
WITH {_RECORDS_WITH_TOTAL},
pairs AS (
  SELECT t.exam_id, x.e.key AS key, x.e.value AS value
  FROM totals t JOIN exams USING (exam_id), (SELECT unnest(t.es) AS e) x WHERE x.e.key <> exams.total_key
  UNION ALL SELECT exam_id, exams.total_key, total FROM totals JOIN exams USING (exam_id))
SELECT exam_id, key, printf('%.2f', sum(value)::DOUBLE / count(*))::DOUBLE AS mean FROM pairs GROUP BY exam_id, key
"""

SCORE_SUMMARY_BY_CLASS_SQL = f"""
WITH {_RECORDS_WITH_TOTAL},
classes AS (SELECT student_id, upper(regexp_replace(class_code, '^\\s+|\\s+$', '', 'g')) AS class FROM students),
pairs AS (
  SELECT c.class, x.e.key AS key, x.e.value AS value
  FROM totals t JOIN classes c USING (student_id), (SELECT unnest(t.es) AS e) x WHERE x.e.key <> '合計'
  UNION ALL SELECT c.class, '合計', total FROM totals JOIN classes c USING (student_id))
SELECT class, key, printf('%.2f', sum(value)::DOUBLE / count(*))::DOUBLE AS mean FROM pairs GROUP BY class, key
"""

UPSERT_SCORE_SHEETS_SQL = """
SELECT exam_id, student_id, sheet_id, submitted_at, scores FROM (
  SELECT *, row_number() OVER (PARTITION BY exam_id, student_id ORDER BY submitted_at DESC, sheet_id DESC) AS rn
  FROM score_sheets WHERE student_id IS NOT NULL) WHERE rn = 1
"""

SCORE_SUMMARY_CURRENT_SQL = f"""
WITH cur AS ({UPSERT_SCORE_SHEETS_SQL}),
es AS (SELECT sheet_id, {_PRESENT_ENTRIES} AS es FROM cur),
t AS (SELECT *, coalesce(list_sum(list_transform(es, lambda e: e.value)), 0)::BIGINT AS total FROM es),
pairs AS (SELECT x.e.key AS key, x.e.value AS value FROM t, (SELECT unnest(t.es) AS e) x WHERE x.e.key <> '合計'
          UNION ALL SELECT '合計', total FROM t)
SELECT key, printf('%.2f', sum(value)::DOUBLE / count(*))::DOUBLE AS mean FROM pairs GROUP BY key
"""

TOP_STUDENTS_BY_TOTAL_SQL = f"""
WITH cur AS ({UPSERT_SCORE_SHEETS_SQL}),
t AS (SELECT exam_id, student_id,
             coalesce(list_sum(list_transform({_PRESENT_ENTRIES}, lambda e: e.value)), 0)::BIGINT AS total FROM cur)
SELECT exam_id, rank::INTEGER AS rank, student_id, total FROM (
  SELECT *, row_number() OVER (PARTITION BY exam_id ORDER BY total DESC, student_id) AS rank FROM t) WHERE rank <= 10
"""

SUBJECT_COVERAGE_SQL = """
WITH records AS (SELECT DISTINCT ON (sheet_id) * FROM score_sheets),
subjects AS (SELECT DISTINCT exam_id, unnest(subjects) AS subject FROM exams),
sheets AS (SELECT exam_id, count(*) AS sheets FROM records GROUP BY exam_id),
present AS (SELECT s.exam_id, s.subject, count(r.sheet_id) AS present
            FROM subjects s JOIN records r ON r.exam_id = s.exam_id AND r.scores[s.subject] IS NOT NULL
            GROUP BY s.exam_id, s.subject)
SELECT s.exam_id, s.subject, coalesce(sh.sheets, 0)::BIGINT AS sheets, coalesce(p.present, 0)::BIGINT AS present,
       (coalesce(sh.sheets, 0) - coalesce(p.present, 0))::BIGINT AS missing
FROM subjects s LEFT JOIN sheets sh USING (exam_id) LEFT JOIN present p USING (exam_id, subject)
"""

CLEAN_SCORE_SHEETS_SQL = """
WITH records AS (SELECT DISTINCT ON (sheet_id) * FROM score_sheets),
checked AS (
  SELECT r.sheet_id,
    CASE
      WHEN r.scores IS NULL THEN 'null_scores'
      WHEN cardinality(r.scores) = 0 THEN 'empty_scores'
      WHEN r.student_id IS NULL OR s.student_id IS NULL THEN 'unknown_student'
      WHEN len(list_filter(map_keys(r.scores), lambda k: NOT (list_contains(e.subjects, k) OR k = e.total_key))) > 0
        THEN 'unknown_key'
      WHEN len(list_filter(map_values(r.scores), lambda v: v IS NULL)) > 0 THEN 'null_value'
      WHEN len(list_filter(map_values(r.scores), lambda v: v < 0 OR v > e.max_score)) > 0 THEN 'out_of_range'
    END AS reason
  FROM records r LEFT JOIN exams e USING (exam_id) LEFT JOIN students s ON s.student_id = r.student_id)
SELECT sheet_id, reason IS NULL AS valid, reason FROM checked
"""

EXAM_RESULTS_SQL = f"""
WITH good AS (SELECT sheet_id FROM ({CLEAN_SCORE_SHEETS_SQL}) WHERE valid),
cur AS (SELECT exam_id, student_id, list_sum(map_values(scores))::BIGINT AS total FROM (
  SELECT *, row_number() OVER (PARTITION BY exam_id, student_id ORDER BY submitted_at DESC, sheet_id DESC) AS rn
  FROM score_sheets WHERE sheet_id IN (FROM good)) WHERE rn = 1)
SELECT exam_id, student_id, total, printf('%.2f', avg(total) OVER e)::DOUBLE AS exam_mean,
       rank() OVER (PARTITION BY exam_id ORDER BY total DESC) AS rank,
       CASE WHEN min(total) OVER e = max(total) OVER e THEN 50
            ELSE 50 + 10 * (total - avg(total) OVER e) / stddev_pop(total) OVER e END::DOUBLE AS deviation_score
FROM cur WINDOW e AS (PARTITION BY exam_id)
"""

STUDENT_PROGRESS_SQL = f"""
WITH moves AS (
  SELECT student_id, exam_id, held_on, deviation_score, lag(exam_id) OVER s AS previous_exam_id,
         deviation_score - lag(deviation_score) OVER s AS change
  FROM ({EXAM_RESULTS_SQL}) JOIN exams USING (exam_id) WINDOW s AS (PARTITION BY student_id ORDER BY held_on, exam_id))
SELECT * REPLACE (CASE WHEN abs(change) <= 1e-9 THEN 0 ELSE change END AS change) FROM moves
"""
