"""Named payroll queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.catalog import query
from tillroll.plans.payroll import bonus
from tillroll.sources import tables
from tillroll.sources.layouts import EMPLOYEES
from tillroll.sources.records import parse_table
from tillroll.sources.sinks import export_to_scratch


def _load_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_table(tables.employee_lines(spark, data_dir), EMPLOYEES)


def _export_payroll_files(spark: SparkSession, data_dir: str) -> str:
    return export_to_scratch(
        _load_employees(spark, data_dir), EMPLOYEES, compression="none"
    )


@query
def report_bonus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate each employee's bonus, comparing codes as strings to preserve leading zeros."""
    return bonus.with_bonus(_load_employees(spark, data_dir))


@query
def report_bonus_numeric_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate each employee's bonus, comparing codes as numbers."""
    return bonus.with_bonus(_load_employees(spark, data_dir), int(bonus.BONUS_CODE))


@query
def bonus_text_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bonus report on payroll files as the CLI does, using a string code."""
    return bonus.bonus_report(spark, _export_payroll_files(spark, data_dir))


@query
def bonus_numeric_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bonus report on payroll files as the CLI does, using a numeric code."""
    return bonus.bonus_report(
        spark, _export_payroll_files(spark, data_dir), int(bonus.BONUS_CODE)
    )


@query
def audit_bonus_mispayment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bonus due per role and the overpayment if codes were read as numbers."""
    return bonus.overpayment_by_role(_load_employees(spark, data_dir))
