"""Jobs over staff records and departments.

Input tables ``staff(name, age, department_id, salary, batch)`` and
``departments(id, name)``. Staff is the large table and is skewed: one
department may hold a third of all rows. Every keyed job therefore relies on
partial aggregation: each map task reduces its rows per key before the
shuffle, and no result row grows with a department.

Joins with departments aggregate staff first where the result allows it, so
the join sees one row per department instead of one per staff row. Where
every staff row must be kept, the join is left to Catalyst, which broadcasts
departments only after checking its size against
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both sides,
with adaptive execution splitting the hot department's partition.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views
``staff`` and ``departments``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.aggregates import keyed_stats, max_row
from rillet.operators.extend import fold_by_key
from rillet.operators.joins import join_with
from rillet.operators.ordering import sorted_with_positions, top_rows
from rillet.session import fresh_dir, read_table

STAFF_COLUMNS = ["name", "age", "department_id", "salary", "batch"]


def _staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staff").select(*STAFF_COLUMNS)


def _row_tiebreak():
    """A full-row order used after salary, so ties resolve the same way everywhere."""
    return [F.col(c).asc_nulls_first() for c in ["name", "age", "department_id", "batch"]]


# ---------------------------------------------------------------- global


def mean_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of all non-null salaries."""
    return _staff(spark, tables_dir).agg(F.avg("salary").alias("mean_salary"))


MEAN_SALARY_SQL = "SELECT avg(salary) AS mean_salary FROM staff"


def highest_paid_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One staff row holding the largest salary, comparing salary only."""
    return max_row(_staff(spark, tables_dir), "salary")


HIGHEST_PAID_STAFF_SQL = """
SELECT name, age, department_id, salary, batch FROM staff
WHERE salary = (SELECT max(salary) FROM staff)
LIMIT 1
"""


def top_paid_staff(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` highest salaries with their rows, rank 1 the largest."""
    staff = _staff(spark, tables_dir).where(F.col("salary").isNotNull())
    return top_rows(staff, [F.col("salary").desc(), *_row_tiebreak()], k).select(
        F.col("rank").cast("int"), *STAFF_COLUMNS
    )


TOP_PAID_STAFF_SQL = """
SELECT (row_number() OVER (ORDER BY salary DESC, name ASC NULLS FIRST, age ASC NULLS FIRST,
        department_id ASC NULLS FIRST, batch ASC NULLS FIRST))::INTEGER AS rank,
       name, age, department_id, salary, batch
FROM staff WHERE salary IS NOT NULL
ORDER BY rank LIMIT 3
"""


def lowest_paid_staff(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` lowest salaries with their rows, rank 1 the smallest."""
    staff = _staff(spark, tables_dir).where(F.col("salary").isNotNull())
    return top_rows(staff, [F.col("salary").asc(), *_row_tiebreak()], k).select(
        F.col("rank").cast("int"), *STAFF_COLUMNS
    )


LOWEST_PAID_STAFF_SQL = """
SELECT (row_number() OVER (ORDER BY salary ASC, name ASC NULLS FIRST, age ASC NULLS FIRST,
        department_id ASC NULLS FIRST, batch ASC NULLS FIRST))::INTEGER AS rank,
       name, age, department_id, salary, batch
FROM staff WHERE salary IS NOT NULL
ORDER BY rank LIMIT 3
"""


def staff_sorted_by_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staff row with its position in ascending salary order, NULLs last."""
    staff = _staff(spark, tables_dir)
    order = [F.col("salary").asc_nulls_last(), *_row_tiebreak()]
    return sorted_with_positions(staff, order, fresh_dir(spark, "staff_sorted_by_salary"))


STAFF_SORTED_BY_SALARY_SQL = """
SELECT row_number() OVER (ORDER BY salary ASC NULLS LAST, name ASC NULLS FIRST, age ASC NULLS FIRST,
       department_id ASC NULLS FIRST, batch ASC NULLS FIRST)::BIGINT AS pos,
       name, age, department_id, salary, batch
FROM staff
"""


def department_ids_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct department ids ordered by their decimal text, with positions."""
    ids = _staff(spark, tables_dir).where(F.col("department_id").isNotNull()).select("department_id").distinct()
    order = [F.col("department_id").cast("string").asc()]
    return sorted_with_positions(ids, order, fresh_dir(spark, "department_ids_as_text"))


DEPARTMENT_IDS_AS_TEXT_SQL = """
SELECT row_number() OVER (ORDER BY department_id::VARCHAR)::BIGINT AS pos, department_id
FROM (SELECT DISTINCT department_id FROM staff WHERE department_id IS NOT NULL)
"""


# ---------------------------------------------------------------- keyed


def salary_total_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of non-null salaries per department id (NULL id is one group)."""
    return _staff(spark, tables_dir).groupBy("department_id").agg(F.sum("salary").alias("total_salary"))


SALARY_TOTAL_BY_DEPARTMENT_SQL = """
SELECT department_id, sum(salary) AS total_salary FROM staff GROUP BY department_id
"""


def salary_stats_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, salaries, sum, min and max per department id, in one pass."""
    stats = keyed_stats(_staff(spark, tables_dir), ["department_id"], "salary")
    return stats.select(
        "department_id",
        "n_rows",
        F.col("n_values").alias("n_salaries"),
        "total",
        F.col("min_value").alias("min_salary"),
        F.col("max_value").alias("max_salary"),
    )


SALARY_STATS_BY_DEPARTMENT_SQL = """
SELECT department_id, count(*)::BIGINT AS n_rows, count(salary)::BIGINT AS n_salaries,
       sum(salary) AS total, min(salary) AS min_salary, max(salary) AS max_salary
FROM staff GROUP BY department_id
"""


def mean_salary_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of non-null salaries per department id."""
    return _staff(spark, tables_dir).groupBy("department_id").agg(F.avg("salary").alias("mean_salary"))


MEAN_SALARY_BY_DEPARTMENT_SQL = """
SELECT department_id, avg(salary) AS mean_salary FROM staff GROUP BY department_id
"""


def salary_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many staff rows of each department id have each salary."""
    return _staff(spark, tables_dir).groupBy("department_id", "salary").agg(F.count(F.lit(1)).alias("n"))


SALARY_FREQUENCIES_SQL = """
SELECT department_id, salary, count(*)::BIGINT AS n FROM staff GROUP BY department_id, salary
"""


def salary_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows with mean, lowest and highest salary for ages over 25, up to 25 and unknown."""
    return (
        _staff(spark, tables_dir)
        .groupBy((F.col("age") > 25).alias("over_25"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("salary").alias("mean_salary"),
            F.min("salary").alias("min_salary"),
            F.max("salary").alias("max_salary"),
        )
    )


SALARY_BY_AGE_BAND_SQL = """
SELECT age > 25 AS over_25, count(*)::BIGINT AS n, avg(salary) AS mean_salary,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM staff GROUP BY age > 25
"""


def top_salary_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest salary of every name within each department id; rows lacking any of the three are left out."""
    staff = _staff(spark, tables_dir).dropna(subset=["department_id", "name", "salary"])
    return staff.groupBy("department_id", "name").agg(F.max("salary").alias("salary"))


TOP_SALARY_BY_NAME_SQL = """
SELECT department_id, name, max(salary) AS salary FROM staff
WHERE department_id IS NOT NULL AND name IS NOT NULL AND salary IS NOT NULL
GROUP BY department_id, name
"""


def lookup_department_salaries(spark: SparkSession, tables_dir: str, department_id: int = 7) -> DataFrame:
    """Every salary recorded for one department id (a pushed-down filter)."""
    staff = _staff(spark, tables_dir)
    return staff.where(F.col("department_id") == F.lit(department_id)).select("salary")


LOOKUP_DEPARTMENT_SALARIES_SQL = "SELECT salary FROM staff WHERE department_id = 7"


def user_fold_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salaries folded per department id with user zero, step and merge functions.

    The state is (number of salaries, their sum, their maximum); NULL salaries
    leave it unchanged. The functions are defined here rather than at module
    level so that they travel to the Python workers by value and the package
    need not be installed there.
    """

    def zero() -> tuple:
        return (0, 0.0, None)

    def step(state: tuple, salaries) -> tuple:
        known = salaries.dropna().astype(float)
        if known.empty:
            return state
        return merge(state, (len(known), known.sum(), known.max()))

    def merge(a: tuple, b: tuple) -> tuple:
        tops = [t for t in (a[2], b[2]) if t is not None]
        return (a[0] + b[0], a[1] + b[1], max(tops) if tops else None)

    return fold_by_key(
        _staff(spark, tables_dir),
        "department_id",
        "salary",
        zero,
        step,
        merge,
        "n_salaries bigint, total double, max_salary double",
    )


USER_FOLD_BY_KEY_SQL = """
SELECT department_id, count(salary)::BIGINT AS n_salaries, coalesce(sum(salary), 0.0) AS total,
       max(salary) AS max_salary
FROM staff GROUP BY department_id
"""


# ---------------------------------------------------------------- with departments


def department_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average salary of staff older than 25 per department, with its name.

    Staff are reduced to one (sum, count) per department before the join, so
    only one row per department meets the departments table.
    """
    staff = _staff(spark, tables_dir).where((F.col("age") > 25) & F.col("department_id").isNotNull())
    per_dept = staff.groupBy("department_id").agg(F.avg("salary").alias("avg_salary"))
    depts = read_table(spark, tables_dir, "departments").select(
        F.col("id").alias("department_id"), F.col("name").alias("department_name")
    )
    return per_dept.join(depts, "department_id").select("department_id", "department_name", "avg_salary")


DEPARTMENT_AVERAGE_SQL = """
SELECT s.department_id, d.name AS department_name, avg(s.salary) AS avg_salary
FROM staff AS s JOIN departments AS d ON s.department_id = d.id
WHERE s.age > 25
GROUP BY s.department_id, d.name
"""


def staff_with_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staff row with its department name, NULL when there is none."""
    depts = read_table(spark, tables_dir, "departments").select(
        F.col("id").alias("_id"), F.col("name").alias("department_name")
    )
    staff = _staff(spark, tables_dir)
    joined = staff.join(depts, staff["department_id"] == depts["_id"], "left")
    return joined.select(*STAFF_COLUMNS, "department_name")


STAFF_WITH_DEPARTMENT_SQL = """
SELECT s.name, s.age, s.department_id, s.salary, s.batch, d.name AS department_name
FROM staff AS s LEFT JOIN departments AS d ON s.department_id = d.id
"""


def staff_department_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staff row that has a department, with both records kept whole."""
    departments = read_table(spark, tables_dir, "departments").select("id", "name")
    return join_with(_staff(spark, tables_dir), departments, ("department_id", "id"), names=("employee", "department"))


STAFF_DEPARTMENT_PAIRS_SQL = """
SELECT {'name': s.name, 'age': s.age, 'department_id': s.department_id, 'salary': s.salary, 'batch': s.batch}
           AS employee,
       {'id': d.id, 'name': d.name} AS department
FROM staff AS s JOIN departments AS d ON s.department_id = d.id
"""


def department_batch_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and salary totals of both staff batches side by side, for every known department id.

    Staff are reduced to one row per department before they meet the departments
    table; ids found in only one of the two inputs are kept.
    """
    totals = _staff(spark, tables_dir).groupBy("department_id").agg(
        *[
            column
            for batch in (1, 2)
            for column in (
                F.count_if(F.col("batch") == batch).alias(f"batch{batch}_rows"),
                F.sum(F.when(F.col("batch") == batch, F.col("salary"))).alias(f"batch{batch}_total"),
            )
        ]
    )
    departments = read_table(spark, tables_dir, "departments").select("id", F.col("name").alias("department_name"))
    joined = totals.join(departments, totals["department_id"] == departments["id"], "full")
    return joined.select(
        F.coalesce("department_id", "id").alias("department_id"),
        "department_name",
        F.coalesce("batch1_rows", F.lit(0)).alias("batch1_rows"),
        "batch1_total",
        F.coalesce("batch2_rows", F.lit(0)).alias("batch2_rows"),
        "batch2_total",
    )


DEPARTMENT_BATCH_TOTALS_SQL = """
WITH t AS (
    SELECT department_id,
           count(*) FILTER (WHERE batch = 1)::BIGINT AS n1, sum(salary) FILTER (WHERE batch = 1) AS t1,
           count(*) FILTER (WHERE batch = 2)::BIGINT AS n2, sum(salary) FILTER (WHERE batch = 2) AS t2
    FROM staff GROUP BY department_id)
SELECT coalesce(t.department_id, d.id) AS department_id, d.name AS department_name,
       coalesce(n1, 0) AS batch1_rows, t1 AS batch1_total, coalesce(n2, 0) AS batch2_rows, t2 AS batch2_total
FROM t FULL JOIN departments AS d ON t.department_id = d.id
"""


def staff_delivered_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff records that came in both batches, with how often each batch has them.

    Grouping matches nulls with nulls and NaN with NaN, which a join on equal keys
    would not, and every task counts its own copies of a record first.
    """
    record = ["name", "age", "department_id", "salary"]
    batches = [F.count_if(F.col("batch") == n).alias(f"n_batch{n}") for n in (1, 2)]
    return _staff(spark, tables_dir).groupBy(*record).agg(*batches).where("n_batch1 > 0 and n_batch2 > 0")


STAFF_DELIVERED_TWICE_SQL = """
SELECT name, age, department_id, salary,
       count(*) FILTER (batch = 1) AS n_batch1, count(*) FILTER (batch = 2) AS n_batch2
FROM staff
GROUP BY name, age, department_id, salary
HAVING n_batch1 > 0 AND n_batch2 > 0
"""
