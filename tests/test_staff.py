"""Staff and department jobs against their reference SQL."""

from __future__ import annotations

import pytest
from conftest import assert_same_bag, duck_for, duck_rows, spark_rows

from rillet.plans import staff

CASES = [
    (staff.mean_salary, staff.MEAN_SALARY_SQL),
    (staff.top_paid_staff, staff.TOP_PAID_STAFF_SQL),
    (staff.lowest_paid_staff, staff.LOWEST_PAID_STAFF_SQL),
    (staff.staff_sorted_by_salary, staff.STAFF_SORTED_BY_SALARY_SQL),
    (staff.department_ids_as_text, staff.DEPARTMENT_IDS_AS_TEXT_SQL),
    (staff.salary_total_by_department, staff.SALARY_TOTAL_BY_DEPARTMENT_SQL),
    (staff.salary_stats_by_department, staff.SALARY_STATS_BY_DEPARTMENT_SQL),
    (staff.mean_salary_by_department, staff.MEAN_SALARY_BY_DEPARTMENT_SQL),
    (staff.salary_frequencies, staff.SALARY_FREQUENCIES_SQL),
    (staff.salary_by_age_band, staff.SALARY_BY_AGE_BAND_SQL),
    (staff.top_salary_by_name, staff.TOP_SALARY_BY_NAME_SQL),
    (staff.lookup_department_salaries, staff.LOOKUP_DEPARTMENT_SALARIES_SQL),
    (staff.user_fold_by_key, staff.USER_FOLD_BY_KEY_SQL),
    (staff.department_average, staff.DEPARTMENT_AVERAGE_SQL),
    (staff.staff_with_department, staff.STAFF_WITH_DEPARTMENT_SQL),
    (staff.staff_department_pairs, staff.STAFF_DEPARTMENT_PAIRS_SQL),
    (staff.staff_delivered_twice, staff.STAFF_DELIVERED_TWICE_SQL),
    (staff.department_batch_totals, staff.DEPARTMENT_BATCH_TOTALS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_bag(spark_rows(job(spark, tables_dir)), duck_rows(duck_for(tables_dir), sql))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_highest_paid_has_the_maximum_salary(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = spark_rows(staff.highest_paid_staff(spark, tables_dir))
    want = duck_rows(duck_for(tables_dir), staff.HIGHEST_PAID_STAFF_SQL)
    assert len(got) == 1 and got[0][3] == want[0][3]
