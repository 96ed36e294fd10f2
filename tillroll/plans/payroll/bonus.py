"""Bonus calculation. Codes are strings: '101', '0101' and '00101' are three distinct codes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.literals import code_as_number
from tillroll.functions.money import sum_or_zero
from tillroll.sources.files import read_csv
from tillroll.sources.layouts import EMPLOYEES

# The bonus eligibility code, and the bonus as a fraction of salary.
BONUS_CODE = "101"
BONUS_RATE = Decimal("0.5")


def _bonus(rate: Decimal | float) -> Column:
    # A float rate would promote the decimal salary to a double.
    return F.col("salary") * Decimal(str(rate))


def with_bonus(
    employees: DataFrame,
    code: str | int = BONUS_CODE,
    rate: Decimal | float = BONUS_RATE,
) -> DataFrame:
    """Add ``bonus_amount``: salary times rate where the code matches, otherwise 0.

    A ``str`` code must match exactly. An ``int`` code casts ``bonus_code`` to a number first,
    as type inference would, so '0101' matches 101.
    """
    if isinstance(code, int):
        employees = employees.withColumn("bonus_code", code_as_number("bonus_code"))
    amount = F.when(F.col("bonus_code") == code, _bonus(rate)).otherwise(0)
    return employees.withColumn("bonus_amount", amount)


def bonus_report(
    spark: SparkSession,
    path: str,
    code: str | int = BONUS_CODE,
    rate: Decimal | float = BONUS_RATE,
) -> DataFrame:
    """Read the payroll CSV files at ``path`` and return every employee with their bonus."""
    return with_bonus(read_csv(spark, path, EMPLOYEES), code, rate)


def overpayment_by_role(
    employees: DataFrame, code: str = BONUS_CODE, rate: Decimal | float = BONUS_RATE
) -> DataFrame:
    """Return the bonus due per role and the overpayment if codes were read as numbers."""
    is_eligible = F.col("bonus_code") == code
    is_false_match = ~is_eligible & (
        code_as_number("bonus_code") == code_as_number(F.lit(code))
    )
    return employees.groupBy("role").agg(
        F.count("*").alias("employee_rows"),
        sum_or_zero("salary").alias("salary_total"),
        F.count_if(is_eligible).alias("entitled_rows"),
        F.count_if(is_false_match).alias("wrong_rows"),
        sum_or_zero(F.when(is_eligible, _bonus(rate))).alias("bonus_due"),
        sum_or_zero(F.when(is_false_match, _bonus(rate))).alias("bonus_overpaid"),
    )
