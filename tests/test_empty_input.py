"""On empty input, queries without a SQL equivalent return no rows or report what is missing."""

import pytest

from catalogflow.errors import NoSourceError, TrainingError
from catalogflow.queries import all_queries
from catalogflow.schemas import CLEAN_COLUMNS

EXPECTED_ERRORS = {
    **dict.fromkeys(
        ["extract_landing_files", "daily_etl_run", "landing_to_star_schema"],
        NoSourceError,
    ),
    **dict.fromkeys(
        ["category_prediction", "price_prediction", "rating_imputation"], TrainingError
    ),
}


@pytest.mark.parametrize("name", EXPECTED_ERRORS)
def test_job_raises_when_required_input_is_empty(spark, empty_dir, name):
    with pytest.raises(EXPECTED_ERRORS[name]):
        all_queries()[name](spark, empty_dir)


def test_table_without_sources_has_only_clean_columns(spark, empty_dir):
    actual = all_queries()["evolve_catalog_schema"](spark, empty_dir).collect()
    assert sorted(actual) == [
        (name, False, 0, None, 0, 0) for name in sorted(CLEAN_COLUMNS)
    ]
