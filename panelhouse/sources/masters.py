"""The four master sheets, with their join keys repaired."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.errors import fail_if_any
from panelhouse.functions.values import key_is_numeric, normalize_area_code, normalize_year
from panelhouse.sources.tables import read_table


class Masters(NamedTuple):
    area: DataFrame
    income: DataFrame
    year: DataFrame
    indicator: DataFrame


def repair_area_master(area_master: DataFrame, check: bool = True) -> DataFrame:
    """Adds ``area_code`` (canonical code). Fails if an id is null, not a number, or has no code."""
    if check:
        fail_if_any(area_master.where(~key_is_numeric("id") | normalize_area_code("id").isNull()).select("row_no", "id"), "area_id_not_numeric")
    return area_master.withColumn("area_code", normalize_area_code("id"))


def repair_year_master(year_master: DataFrame, check: bool = True) -> DataFrame:
    """Keeps the sheet text as ``year_raw`` and puts the canonical year in ``year``."""
    if check:
        fail_if_any(year_master.where(~key_is_numeric("year")).select("row_no", "year"), "year_not_numeric")
    return year_master.withColumnRenamed("year", "year_raw").withColumn("year", normalize_year("year_raw"))


def load_masters(spark: SparkSession, root: str, check: tuple[str, ...] = ("area", "year")) -> Masters:
    """Read the area, income, year and indicator masters under ``root`` with keys repaired.

    ``check`` names the masters whose keys the caller uses: their null or text keys fail
    the job. A job that never reads area codes (or years) is not stopped by a bad one.
    """
    return Masters(
        area=repair_area_master(read_table(spark, root, "area_master"), "area" in check),
        income=read_table(spark, root, "income_master"),
        year=repair_year_master(read_table(spark, root, "year_master"), "year" in check),
        indicator=read_table(spark, root, "indicator_master"),
    )


def master_keys(masters: Masters) -> DataFrame:
    """All four masters as (master, row_no, business_key, label) rows, for lookups and audits."""
    return (
        masters.area.select(F.lit("area").alias("master"), "row_no",
                            F.col("area_code").alias("business_key"), F.col("area_name").alias("label"))
        .unionByName(masters.income.select(F.lit("income").alias("master"), "row_no",
                                           F.col("provinsi").alias("business_key"),
                                           F.col("tingkat_pendapatan").alias("label")))
        .unionByName(masters.year.select(F.lit("year").alias("master"), "row_no",
                                         F.col("year").alias("business_key"), F.col("notes").alias("label")))
        .unionByName(masters.indicator.select(F.lit("indicator").alias("master"), "row_no",
                                              F.col("indicator_code").alias("business_key"),
                                              F.col("indicator_name").alias("label")))
    )
