import pytest
from tidepool.plans import courses as plan
from tests.oracle import assert_matches

CASES = [
    (plan.valid_courses, plan.VALID_COURSES_SQL),
    (plan.course_scores, plan.COURSE_SCORES_SQL),
    (plan.course_score_correlation, plan.COURSE_SCORE_CORRELATION_SQL),
    (plan.course_submissions, plan.COURSE_SUBMISSIONS_SQL),
    (plan.students_per_course, plan.STUDENTS_PER_COURSE_SQL),
    (plan.students_per_module, plan.STUDENTS_PER_MODULE_SQL),
    (plan.students_per_presentation, plan.STUDENTS_PER_PRESENTATION_SQL),
    (plan.students_per_gender, plan.STUDENTS_PER_GENDER_SQL),
    (plan.mean_score_per_student, plan.MEAN_SCORE_PER_STUDENT_SQL),
    (plan.mean_score_per_assessment, plan.MEAN_SCORE_PER_ASSESSMENT_SQL),
    (plan.above_module_average, plan.ABOVE_MODULE_AVERAGE_SQL),
    (plan.above_module_average_subquery, plan.ABOVE_MODULE_AVERAGE_SUBQUERY_SQL),
    (plan.course_average_score, plan.COURSE_AVERAGE_SCORE_SQL),
    (plan.students_with_previous_attempts, plan.STUDENTS_WITH_PREVIOUS_ATTEMPTS_SQL),
    (plan.failed_students, plan.FAILED_STUDENTS_SQL),
    (plan.female_students, plan.FEMALE_STUDENTS_SQL),
    (plan.student_scores_with_gender, plan.STUDENT_SCORES_WITH_GENDER_SQL),
    (plan.most_common_activity, plan.MOST_COMMON_ACTIVITY_SQL),
    (plan.course_outcomes, plan.COURSE_OUTCOMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), folder, sql)


def _assessments(spark, rows):
    return spark.createDataFrame(rows, "id_assessment long, code_module string, code_presentation string, "
                                       "assessment_type string, weight double")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_subquery_form_equals_join_form(spark, request, which):
    folder = request.getfixturevalue(which)
    joined = sorted(tuple(r) for r in plan.above_module_average(spark, folder).select("id_student", "score").collect())
    sub = sorted(tuple(r) for r in plan.above_module_average_subquery(spark, folder).collect())
    assert joined == sub
