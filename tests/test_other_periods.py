"""Check for hard-coded dates: shifting events and period together must only shift output dates."""

import inspect
from datetime import date

import pytest

from policylake.catalog import jobs, load_sql_statements
from policylake.events import EVENT_TYPES
from policylake.periods import Period
from tests.support.compare import assert_same_rows, collect_sorted_rows, query_sql_rows
from tests.support.tables import read_rows, write_tables

# Shift by whole leap-year cycles so that every date range keeps its length in days.
SHIFT_YEARS = 8


def shift_by_years(value, years: int = SHIFT_YEARS):
    if isinstance(value, Period):
        return Period(shift_by_years(value.start), shift_by_years(value.end))
    if isinstance(value, date) and 1950 < value.year < 2080:
        return value.replace(year=value.year + years)
    return value


def get_default_parameters(job_name: str) -> dict:
    parameters = list(inspect.signature(jobs()[job_name]).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in parameters}


@pytest.fixture(scope="module")
def later_dir(awkward_dir, tmp_path_factory) -> str:
    tables = {
        table: [
            {k: shift_by_years(v) for k, v in row.items()}
            for row in read_rows(awkward_dir, table)
        ]
        for table in ("dim_product", *(event_type.table for event_type in EVENT_TYPES))
    }
    return write_tables(tmp_path_factory.mktemp("later"), **tables)


@pytest.mark.parametrize(
    "name", [name for name in load_sql_statements() if get_default_parameters(name)]
)
def test_job_has_no_hard_coded_dates(spark, awkward_dir, later_dir, name):
    options = {
        option: shift_by_years(default)
        for option, default in get_default_parameters(name).items()
    }
    shifted_rows = collect_sorted_rows(jobs()[name](spark, later_dir, **options))
    restored_rows = [
        tuple(shift_by_years(value, -SHIFT_YEARS) for value in row)
        for row in shifted_rows
    ]
    assert_same_rows(restored_rows, query_sql_rows(name, awkward_dir))
