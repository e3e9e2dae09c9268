"""Jobs over hand-kept staff records and the department list.

Staff fields arrive as text and stay text: numeric-looking values such as
"07" or " 80000 " are kept as delivered, and a parsed salary is added
beside them.  Department ids match as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.functions.columns import parse_decimal_text
from tabstat.operators import frame, stats
from tabstat.sources.snapshots import work_location, write_version
from tabstat.sources.tables import load_table

JOINED_COLUMNS = ["department_id", "id", "name", "salary", "department_name", "cost_center"]


def staff(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "staff")


def departments(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "departments")


def parse_salaries(df: DataFrame) -> DataFrame:
    """Add ``salary_amount`` (plain decimal text, else NULL) and ``salary_valid``."""
    amount = parse_decimal_text("salary")
    return df.withColumn("salary_amount", amount).withColumn("salary_valid", amount.isNotNull())


def run_salary_parse(spark: SparkSession, input_root: str, quarantine_location: str) -> DataFrame:
    """Parsed staff records; rows with an unparseable salary are also
    written to ``quarantine_location``."""
    parsed = parse_salaries(staff(spark, input_root))
    write_version(parsed.where(~F.col("salary_valid")), quarantine_location)
    return parsed


def staff_salary_parse(spark: SparkSession, root: str) -> DataFrame:
    return run_salary_parse(spark, root, work_location(spark, "staff-salary-quarantine"))


STAFF_SALARY_PARSE_SQL = r"""
SELECT id, name, salary, department_id,
  CASE WHEN regexp_full_match(salary, '\s*[0-9]+(\.[0-9]+)?\s*') THEN CAST(trim(salary, ' 	
') AS DOUBLE) END AS salary_amount,
  coalesce(regexp_full_match(salary, '\s*[0-9]+(\.[0-9]+)?\s*'), false) AS salary_valid
FROM staff
"""


def staff_department_right_join(spark: SparkSession, root: str) -> DataFrame:
    """Every department with its staff; departments without staff once."""
    joined = frame.right_join(staff(spark, root), departments(spark, root), "department_id")
    return frame.sort_rows(joined.select(*JOINED_COLUMNS), ["department_id"], ascending=False)


STAFF_DEPARTMENT_RIGHT_JOIN_SQL = """
SELECT d.department_id, s.id, s.name, s.salary, d.department_name, d.cost_center
FROM staff s RIGHT JOIN departments d ON s.department_id = d.department_id
ORDER BY d.department_id DESC
"""


def staff_department_full_join(spark: SparkSession, root: str) -> DataFrame:
    """Staff and departments, unmatched rows of both kept."""
    joined = frame.full_join(staff(spark, root), departments(spark, root), "department_id")
    return frame.sort_rows(joined.select(*JOINED_COLUMNS), ["department_id"], ascending=True)


STAFF_DEPARTMENT_FULL_JOIN_SQL = """
SELECT coalesce(s.department_id, d.department_id) AS department_id, s.id, s.name, s.salary, d.department_name, d.cost_center
FROM staff s FULL JOIN departments d ON s.department_id = d.department_id
ORDER BY 1 NULLS FIRST
"""


def department_salary_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per department: staff count and statistics of parsed salaries.

    The median uses the grouped exact rank search, so a department holding
    most of the staff is still resolved without collecting its salaries in
    one task.
    """
    parsed = parse_salaries(staff(spark, root)).join(
        departments(spark, root).select("department_id"), on="department_id", how="left_semi"
    )
    base = parsed.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("n_staff"),
        F.count("salary_amount").alias("n_valid"),
        F.avg("salary_amount").alias("mean_salary"),
        F.min("salary_amount").alias("min_salary"),
        F.max("salary_amount").alias("max_salary"),
    )
    med = stats.exact_percentiles(parsed, ["salary_amount"], [0.5], group_cols=["department_id"]).select(
        "department_id", F.col("value").alias("median_salary")
    )
    depts = departments(spark, root).select("department_id", "department_name")
    return (
        depts.join(base, on="department_id", how="left")
        .join(med, on="department_id", how="left")
        .select(
            "department_id",
            "department_name",
            F.coalesce("n_staff", F.lit(0)).cast("long").alias("n_staff"),
            F.coalesce("n_valid", F.lit(0)).cast("long").alias("n_valid"),
            "mean_salary",
            "min_salary",
            "max_salary",
            "median_salary",
        )
    )


DEPARTMENT_SALARY_PROFILE_SQL = r"""
WITH p AS (SELECT department_id,
  CASE WHEN regexp_full_match(salary, '\s*[0-9]+(\.[0-9]+)?\s*') THEN CAST(trim(salary, ' 	
') AS DOUBLE) END AS amt FROM staff),
g AS (SELECT department_id, count(*) AS n_staff, count(amt) AS n_valid, avg(amt) AS mean_salary,
  min(amt) AS min_salary, max(amt) AS max_salary, quantile_cont(amt, 0.5) AS median_salary FROM p GROUP BY 1)
SELECT d.department_id, d.department_name, CAST(coalesce(g.n_staff, 0) AS BIGINT) AS n_staff,
  CAST(coalesce(g.n_valid, 0) AS BIGINT) AS n_valid, g.mean_salary, g.min_salary, g.max_salary, g.median_salary
FROM departments d LEFT JOIN g USING (department_id)
"""
