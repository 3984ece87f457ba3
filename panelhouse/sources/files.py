"""The sources folder: which listed files a load takes, and their header checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelhouse.errors import LoadCheckError, fail_if_any
from panelhouse.sources.tables import YEAR_COLUMNS

# Folder, file type and name suffix of the sheets a load reads.
SOURCE_FOLDER_ID = "fld-cleaned-001"
SHEET_MIME_TYPE = "application/vnd.google-apps.spreadsheet"
SOURCE_NAME_SUFFIX = "cleaned"
# Columns the wide layout needs, in their sheet spelling.
REQUIRED_COLUMNS = ("Province", "Indicator ID", "2018", "2019", "2020", "2021", "2022", "2023")
# Columns of the consolidated wide table.
WIDE_COLUMNS = ("file_id", "province", "indicator_id", *YEAR_COLUMNS)


def is_selected(
    folder_id: str = SOURCE_FOLDER_ID,
    mime_type: str = SHEET_MIME_TYPE,
    suffix: str = SOURCE_NAME_SUFFIX,
) -> Column:
    """Listing rows a load takes: the sources folder, sheet type, name ending in the suffix
    (exact case, no trimming)."""
    return F.coalesce(
        (F.col("folder_id") == folder_id)
        & (F.col("mime_type") == mime_type)
        & F.col("file_name").endswith(suffix),
        F.lit(False),
    )


def select_source_files(source_files: DataFrame, require_any: bool = True) -> DataFrame:
    """Selected files with their id, name and modification time; fails when none is selected."""
    selected = source_files.where(is_selected()).select("file_id", "file_name", "modified_at")
    if require_any and selected.isEmpty():
        raise LoadCheckError("no_source_file_selected")
    return selected


def missing_required_columns(source_files: DataFrame) -> DataFrame:
    """One row per listed file and required column absent from its header (exact text)."""
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    return source_files.select(
        "file_id",
        "file_name",
        F.explode(F.array_except(required, header)).alias("missing_column"),
    )


def selected_wide_rows(source_files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Sheet rows of the selected files, after checking that a file is selected and that
    every selected file's header carries the required columns."""
    selected = select_source_files(source_files)
    fail_if_any(
        missing_required_columns(source_files.where(is_selected())),
        "selected_file_missing_required_column",
    )
    # The listing is small next to the sheets; adaptive execution broadcasts it.
    return sheet_rows.join(selected.select("file_id"), "file_id", "left_semi").select(*WIDE_COLUMNS)
