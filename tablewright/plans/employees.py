"""Jobs over the employee register and its nested profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import nested
from tablewright.operators import columns, joins
from tablewright.sources import tables

CLEAN_COLUMNS = ["id", "employee_name", "salary", "department"]


def clean(employees: DataFrame) -> DataFrame:
    """Rename ``name`` to ``employee_name``, set a missing salary to 0.0 and drop nameless
    rows. Names are kept as written (blank names stay; no trimming or re-casing)."""
    renamed = columns.rename(employees, {"name": "employee_name"})
    filled = columns.fill_nulls(renamed, {"salary": 0.0})
    return columns.drop_null_rows(filled, ["employee_name"]).select(*CLEAN_COLUMNS)


CLEAN_EMPLOYEES_SQL = """
SELECT id, name AS employee_name, COALESCE(salary, 0.0) AS salary, department
FROM employees WHERE name IS NOT NULL
"""


def clean_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    """The employee register cleaned for reporting."""
    return clean(tables.employees(spark, base_dir))


def addresses(profiles: DataFrame) -> DataFrame:
    """``id``, ``city`` and ``pin`` lifted out of each profile's address (pins stay text)."""
    return nested.flatten(profiles, "id", "address.city", "address.pin")


EMPLOYEE_ADDRESSES_SQL = """
SELECT id, address.city AS city, address.pin AS pin FROM employee_profiles
"""


def employee_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each profile's nested address as flat city and pin columns."""
    return addresses(tables.employee_profiles(spark, base_dir))


def skills(profiles: DataFrame) -> DataFrame:
    """One row per listed skill of each profile; repeats kept, empty lists give none."""
    return nested.explode_array(profiles, "skills", "skill", keep=("id",))


EMPLOYEE_SKILLS_SQL = "SELECT id, UNNEST(skills) AS skill FROM employee_profiles"


def employee_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee's skills, one per row."""
    return skills(tables.employee_profiles(spark, base_dir))


def _payroll(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("employees"),
        F.sum("salary").alias("total_salary"))


DEPARTMENT_PAYROLL_SQL = """
SELECT department, COUNT(*) AS employees, SUM(COALESCE(salary, 0.0)) AS total_salary
FROM employees WHERE name IS NOT NULL GROUP BY department
"""


def department_payroll(spark: SparkSession, base_dir: str) -> DataFrame:
    """Head count and salary total of the cleaned register per department."""
    return _payroll(clean(tables.employees(spark, base_dir)), "department")


CITY_PAYROLL_SQL = """
SELECT p.address.city AS city, COUNT(*) AS employees, SUM(COALESCE(e.salary, 0.0)) AS total_salary
FROM employees e JOIN employee_profiles p ON e.id = p.id
WHERE e.name IS NOT NULL GROUP BY 1
"""


def city_payroll(spark: SparkSession, base_dir: str) -> DataFrame:
    """Head count and salary total of the cleaned register per address city; employees
    without a profile are left out."""
    staff = clean(tables.employees(spark, base_dir))
    where = addresses(tables.employee_profiles(spark, base_dir)).select("id", "city")
    return _payroll(joins.inner_join(staff, where, "id"), "city")


SKILL_DIRECTORY_SQL = """
SELECT s.skill, e.department, COUNT(DISTINCT e.id) AS employees
FROM (SELECT id, UNNEST(skills) AS skill FROM employee_profiles) s
JOIN employees e ON e.id = s.id
GROUP BY s.skill, e.department
"""


def skill_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of employees holding each skill, per department.

    A skill listed twice by one employee counts once; skills are de-duplicated per
    employee before the join, which shrinks the joined rows.
    """
    held = skills(tables.employee_profiles(spark, base_dir)).distinct()
    staff = tables.employees(spark, base_dir).select("id", "department")
    return (joins.inner_join(held, staff, "id")
            .groupBy("skill", "department")
            .agg(F.count(F.lit(1)).alias("employees")))
