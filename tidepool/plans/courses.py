"""Course analytics over ``assessments``, ``assessment_scores``, ``student_info``
(the registration table) and ``vle_sites``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import courses as ops
from tidepool.session import read_table, table_path
from tidepool.sources.files import read_csv_inferred, write_table

log = logging.getLogger(__name__)


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def valid_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Presentations with both an exam and a non-exam assessment."""
    return ops.valid_courses(_t(spark, folder, "assessments"))


def course_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted coursework score and best exam score per valid course and student."""
    return ops.course_scores(_t(spark, folder, "assessments"), _t(spark, folder, "assessment_scores"))


def course_score_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid presentation: mean coursework and exam scores and their correlation."""
    return ops.course_correlation(spark, _t(spark, folder, "assessments"),
                                  _t(spark, folder, "assessment_scores"))


def course_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Every scored submission with its course presentation and assessment details."""
    return ops.course_submissions(_t(spark, folder, "assessments"), _t(spark, folder, "assessment_scores"))


def students_per_course(spark: SparkSession, folder: str) -> DataFrame:
    return ops.count_by(_t(spark, folder, "student_info"), ops.COURSE, "id_student", "num_students")


def students_per_module(spark: SparkSession, folder: str) -> DataFrame:
    return ops.count_by(_t(spark, folder, "student_info"), ["code_module"], "id_student", "num_students")


def students_per_presentation(spark: SparkSession, folder: str) -> DataFrame:
    return ops.count_by(_t(spark, folder, "student_info"), ["code_presentation"], "id_student",
                        "total_students")


def students_per_gender(spark: SparkSession, folder: str) -> DataFrame:
    return ops.count_by(_t(spark, folder, "student_info"), ["gender"], "id_student", "count")


def mean_score_per_student(spark: SparkSession, folder: str) -> DataFrame:
    return ops.mean_by(_t(spark, folder, "assessment_scores"), ["id_student"], "score", "average_score")


def mean_score_per_assessment(spark: SparkSession, folder: str) -> DataFrame:
    return ops.mean_by(_t(spark, folder, "assessment_scores"), ["id_assessment"], "score", "avg_score")


def above_module_average(spark: SparkSession, folder: str) -> DataFrame:
    """Score rows strictly above the mean score of the student's registered module."""
    return ops.above_group_average(_t(spark, folder, "assessment_scores"), _t(spark, folder, "student_info"))


def above_module_average_subquery(spark: SparkSession, folder: str) -> DataFrame:
    """The same question as a correlated scalar subquery."""
    return ops.above_average_subquery(spark, _t(spark, folder, "assessment_scores"),
                                      _t(spark, folder, "student_info"))


def course_average_score(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score per module and presentation, each score counted per registration."""
    return ops.mean_over_registrations(_t(spark, folder, "assessment_scores"),
                                       _t(spark, folder, "student_info"), ops.COURSE)


def students_with_previous_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return (_t(spark, folder, "student_info").where(F.col("num_of_prev_attempts") > 0)
            .select("id_student", "num_of_prev_attempts"))


def failed_students(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "student_info").where(F.col("final_result") == F.lit("Fail"))


def female_students(spark: SparkSession, folder: str) -> DataFrame:
    return (_t(spark, folder, "student_info").where(F.col("gender") == F.lit("F"))
            .select("id_student", "gender", "highest_education"))


def student_scores_with_gender(spark: SparkSession, folder: str) -> DataFrame:
    info = _t(spark, folder, "student_info").select("id_student", "gender")
    scores = _t(spark, folder, "assessment_scores").select("id_student", "score")
    return info.join(scores, "id_student", "inner").select("id_student", "gender", "score")


def most_common_activity(spark: SparkSession, folder: str) -> DataFrame:
    return ops.most_common_group(_t(spark, folder, "vle_sites"), ["code_module", "activity_type"],
                                 "activity_count")


EXPORTED = ["assessment_scores", "student_info", "vle_sites"]


def course_report_job(spark: SparkSession, exports: str, tables: str) -> DataFrame:
    """Load the CSV exports ``<exports>/<table>.csv`` and stack eight reports on them.

    Types are inferred and logged; the tables are stored under ``tables`` and available to
    SQL by name.  A missing file fails the job.
    """
    for name in EXPORTED:
        table = read_csv_inferred(spark, f"{exports}/{name}.csv")
        log.info("%s: %s", name, table.schema.simpleString())
        write_table(table, table_path(tables, name))
        read_table(spark, tables, name).createOrReplaceTempView(name)
    reports = [(mean_score_per_student, "average_score"), (students_per_course, "num_students"),
               (students_per_module, "num_students"), (above_module_average, "score"),
               (students_with_previous_attempts, "num_of_prev_attempts"), (course_average_score, "avg_score"),
               (most_common_activity, "activity_count"), (failed_students, None)]
    labels = {"code_module": "string", "code_presentation": "string", "id_student": "long", "activity_type": "string"}
    stacked = None
    for report, value in reports:
        rows = report(spark, tables)
        rows = rows.select(F.lit(report.__name__).alias("report"),
                           *[(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in labels.items()],
                           (F.col(value) if value else F.lit(None)).cast("double").alias("value"))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked


# DuckDB statements over views named after the input tables.
_EXAM = "lower(rtrim(assessment_type, ' ')) = 'exam'"
_CW = f"(assessment_type IS NOT NULL AND NOT coalesce({_EXAM}, false))"

VALID_COURSES_SQL = f"""
SELECT code_module, code_presentation FROM assessments
GROUP BY 1, 2 HAVING bool_or(coalesce({_EXAM}, false)) AND bool_or({_CW})
"""

COURSE_SCORES_SQL = f"""
WITH v AS ({VALID_COURSES_SQL}),
a AS (SELECT a.id_assessment, a.code_module, a.code_presentation,
             coalesce({_EXAM}, false) AS ex, {_CW} AS cw, coalesce(weight, 1.0) AS w
      FROM assessments a SEMI JOIN v USING (code_module, code_presentation)),
g AS (SELECT a.code_module, a.code_presentation, s.id_student,
             sum(CASE WHEN cw THEN s.score * w END) AS sw, sum(CASE WHEN cw THEN w END) AS sumw,
             max(CASE WHEN ex THEN s.score END) AS exam_score
      FROM assessment_scores s JOIN a USING (id_assessment)
      WHERE s.score IS NOT NULL GROUP BY 1, 2, 3)
SELECT code_module, code_presentation, id_student, sw / sumw AS weighted_score, exam_score
FROM g WHERE sumw IS NOT NULL AND sumw <> 0 AND exam_score IS NOT NULL
"""

COURSE_SCORE_CORRELATION_SQL = f"""
SELECT code_module, code_presentation,
       round(avg(weighted_score), 2) AS avg_assessment_score,
       round(avg(exam_score), 2) AS avg_exam_score,
       round(covar_pop(exam_score, weighted_score)
             / nullif(stddev_pop(exam_score) * stddev_pop(weighted_score), 0), 3) AS correlation
FROM ({COURSE_SCORES_SQL}) GROUP BY 1, 2 ORDER BY 1, 2
"""

COURSE_SUBMISSIONS_SQL = """
SELECT a.code_module, a.code_presentation, s.id_assessment, a.assessment_type, a.weight,
       s.id_student, s.score
FROM assessment_scores s JOIN assessments a USING (id_assessment) WHERE s.score IS NOT NULL
"""

STUDENTS_PER_COURSE_SQL = """
SELECT code_module, code_presentation, count(id_student) AS num_students FROM student_info GROUP BY 1, 2
"""
STUDENTS_PER_MODULE_SQL = "SELECT code_module, count(id_student) FROM student_info GROUP BY 1"
STUDENTS_PER_PRESENTATION_SQL = "SELECT code_presentation, count(id_student) FROM student_info GROUP BY 1"
STUDENTS_PER_GENDER_SQL = "SELECT gender, count(id_student) FROM student_info GROUP BY 1"
MEAN_SCORE_PER_STUDENT_SQL = "SELECT id_student, avg(score) FROM assessment_scores GROUP BY 1"
MEAN_SCORE_PER_ASSESSMENT_SQL = "SELECT id_assessment, avg(score) FROM assessment_scores GROUP BY 1"

_JOINED = """(SELECT s.id_student, i.code_module, i.code_presentation, s.score
              FROM assessment_scores s JOIN student_info i USING (id_student))"""

ABOVE_MODULE_AVERAGE_SQL = f"""
WITH j AS {_JOINED}, m AS (SELECT code_module, avg(score) AS avg_score FROM j GROUP BY 1)
SELECT j.id_student, j.code_module, j.score, m.avg_score FROM j JOIN m USING (code_module)
WHERE j.score > m.avg_score
"""

ABOVE_MODULE_AVERAGE_SUBQUERY_SQL = f"""
WITH j AS {_JOINED}, m AS (SELECT code_module, avg(score) AS avg_score FROM j GROUP BY 1)
SELECT j.id_student, j.score FROM j JOIN m USING (code_module) WHERE j.score > m.avg_score
"""

COURSE_AVERAGE_SCORE_SQL = f"""
SELECT code_module, code_presentation, avg(score) AS avg_score FROM {_JOINED} GROUP BY 1, 2
"""

STUDENTS_WITH_PREVIOUS_ATTEMPTS_SQL = """
SELECT id_student, num_of_prev_attempts FROM student_info WHERE num_of_prev_attempts > 0
"""
FAILED_STUDENTS_SQL = "SELECT * FROM student_info WHERE final_result = 'Fail'"
FEMALE_STUDENTS_SQL = "SELECT id_student, gender, highest_education FROM student_info WHERE gender = 'F'"
STUDENT_SCORES_WITH_GENDER_SQL = """
SELECT i.id_student, i.gender, s.score FROM student_info i JOIN assessment_scores s USING (id_student)
"""
MOST_COMMON_ACTIVITY_SQL = """
SELECT code_module, activity_type, count(*) AS activity_count FROM vle_sites
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 1
"""


def course_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per module and presentation: registrations, passes (Pass or Distinction),
    fails and withdrawals, and the pass rate in percent of registrations.

    Results compare exactly as stored; rows with another or no result count only
    as registrations.
    """
    info = _t(spark, folder, "student_info")
    r = F.col("final_result")
    agg = info.groupBy(*ops.COURSE).agg(
        F.count(F.lit(1)).alias("registrations"),
        F.count_if(r.isin("Pass", "Distinction")).alias("passed"),
        F.count_if(r == "Fail").alias("failed"),
        F.count_if(r == "Withdrawn").alias("withdrawn"))
    return agg.withColumn("pass_rate", F.round(F.col("passed") * F.lit(100.0) / F.col("registrations"), 2))


COURSE_OUTCOMES_SQL = """
SELECT code_module, code_presentation, count(*) AS registrations,
       count(*) FILTER (WHERE final_result IN ('Pass', 'Distinction')) AS passed,
       count(*) FILTER (WHERE final_result = 'Fail') AS failed,
       count(*) FILTER (WHERE final_result = 'Withdrawn') AS withdrawn,
       round(count(*) FILTER (WHERE final_result IN ('Pass', 'Distinction')) * 100.0 / count(*), 2) AS pass_rate
FROM student_info GROUP BY 1, 2
"""
