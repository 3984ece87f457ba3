"""Sheets whose year columns mix number cells and text cells, as spreadsheets deliver them.

A cell is a VARIANT that keeps its own type up to the unit rules: the number 1.234 under
'Count' is one and a bit, while the text '1.234' is over a thousand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelhouse.errors import fail_if_any
from panelhouse.functions.values import COUNT_UNIT, KNOWN_UNITS, UNKNOWN_UNIT, cell_fault, parse_value
from panelhouse.operators.quality import unit_of_last_row
from panelhouse.operators.reshape import unpivot_years
from panelhouse.sources.files import selected_wide_rows
from panelhouse.sources.store import TableStore

TYPED_COLUMNS = ("file_id", "area_name", "indicator_code", "year", "unit", "is_number", "value")


def is_number(cell: Column) -> Column:
    """Whether a VARIANT holds a number of any kind. Null and text cells hold none."""
    kind = F.schema_of_variant(cell)
    return F.coalesce(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.lit(False))


def number_under(number: Column, unit: Column) -> Column:
    """A number cell's value: counts lose their fraction, toward zero."""
    return F.when(unit == COUNT_UNIT, number - number % 1).when(unit.isin(*KNOWN_UNITS), number)


def load_typed_sheets(source_files: DataFrame, typed_rows: DataFrame, indicator_master: DataFrame, store: TableStore) -> DataFrame:
    """Write the typed long table of the selected sheets and publish it.

    ``typed_rows`` are sheet rows with VARIANT year cells. Text cells follow the same rules as
    in sheets that hold only text. A cell that its unit's rule can't read, or whose unit has
    no rule, fails the load before anything is written.
    """
    units = F.broadcast(unit_of_last_row(indicator_master).where(F.col("indicator_code").isNotNull()))
    cells = unpivot_years(selected_wide_rows(source_files, typed_rows)).join(units, "indicator_code")
    cells = cells.withColumns({"is_number": is_number(F.col("raw")), "text": F.try_variant_get("raw", "$", "string")})
    number = F.try_variant_get(F.col("raw"), "$", "double")
    known = F.coalesce(F.col("unit").isin(*KNOWN_UNITS), F.lit(False))
    fault = F.when(~F.col("is_number"), cell_fault("text", "unit")).when(~known, F.lit(UNKNOWN_UNIT))
    fail_if_any(cells.withColumn("fault", fault).where("fault is not null").select("file_id", "area_name", "indicator_code", "year", "text", "fault"),
                "unreadable_cell")
    value = F.when(F.col("is_number"), number_under(number, F.col("unit"))).otherwise(parse_value("text", "unit"))
    run = store.new_run()
    run.write("typed_observations", cells.withColumn("value", value).select(*TYPED_COLUMNS))
    run.publish()
    return run.read("typed_observations")
