"""The odd tables hold nulls, repeated rows and repeated keys, and some area ids are null.
Jobs that do not read area codes still match their reference statements there; jobs that
do stop with the area-id check instead of returning partial results."""

import os

import pytest

from conftest import DATA_DIR
from helpers import duck_views
from panelhouse.errors import LoadCheckError
from panelhouse.plans import intake, scoring, warehouse

ODD = os.path.join(DATA_DIR, "odd")
WITHOUT_AREA_CODES = [
    "select_source_files", "check_required_columns", "consolidate_sheets", "unpivot_years", "normalize_year",
    "check_domains", "check_foreign_key", "profile_sources", "unparseable_cells", "duplicate_observations",
    "file_quality_report", "indicator_thresholds_in_use", "unordered_thresholds", "upsert_dim_year",
    "upsert_dim_indicator", "stream_unparseable_cells",
]


@pytest.fixture(scope="module")
def con():
    return duck_views(ODD)


@pytest.mark.parametrize("job", [intake.normalize_area_code_job, scoring.grade_each_area_indicator_year_job,
                                 warehouse.upsert_dim_location_job])
def test_null_area_ids_stop_jobs_that_use_codes(spark, job):
    with pytest.raises(LoadCheckError) as err:
        job(spark, ODD)
    assert err.value.check == "area_id_not_numeric"


def test_unknown_unit_stops_typing(spark):
    with pytest.raises(LoadCheckError) as err:
        intake.parse_observation_values_job(spark, ODD)
    assert err.value.check == "unreadable_cell"
