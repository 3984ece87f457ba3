"""Masters as plain CSV files, in which only a row's place says which of two came last.

The files of a master are read whole, one after another by name, so a record's place is the
number of records in the files before it plus its own number. Each task counts its records as
it reads them; only one count per file is gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelhouse.sources.masters import Masters, repair_area_master, repair_year_master
from panelhouse.sources.sheet_files import SHEET_OPTIONS
from panelhouse.sources.store import materialize
from panelhouse.sources.tables import SCHEMAS


def with_places(records: DataFrame, place: str) -> DataFrame:
    """``records``, as scanned from files that aren't split, with their place from 1 on over all
    files in the order of their names."""
    # Ids grow without gaps within a file, since one task reads it from its first record on.
    numbered = materialize(records.withColumns({"_file": F.col("_metadata.file_path"), "_id": F.monotonically_increasing_id()}))
    files = numbered.groupBy("_file").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_records"))
    before = F.sum("_records").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    files = files.withColumn("_before", F.coalesce(before, F.lit(0)) - F.col("_first") + 1)
    return (numbered.join(files.select("_file", "_before"), "_file")
            .withColumn(place, (F.col("_id") + F.col("_before")).cast("long")).drop("_file", "_id", "_before"))


def read_master(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The master ``name`` from the CSV files in ``folder/name``, each with a header line, in the
    column order of the table. Empty cells are null; a cell that isn't a number where one is due fails."""
    schema = T.StructType([f for f in SCHEMAS[name].fields if f.name != "row_no"])
    # A line break inside a cell starts no record, so files can't be split.
    records = spark.read.schema(schema).options(**SHEET_OPTIONS, header=True, mode="FAILFAST").csv(f"{folder}/{name}")
    numbered = with_places(records, "row_no")
    texts = {f.name: F.nullif(F.col(f.name), F.lit("")) for f in schema if f.dataType == T.StringType()}
    return numbered.withColumns(texts).select(*SCHEMAS[name].names)


def masters_from_files(spark: SparkSession, folder: str) -> Masters:
    """All four masters under ``folder`` with their keys repaired and checked."""
    return Masters(
        area=repair_area_master(read_master(spark, folder, "area_master")),
        income=read_master(spark, folder, "income_master"),
        year=repair_year_master(read_master(spark, folder, "year_master")),
        indicator=read_master(spark, folder, "indicator_master"),
    )
