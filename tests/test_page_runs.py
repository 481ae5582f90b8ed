"""Publishing from stored pages: a bad run changes nothing, good runs change all outputs together."""

from __future__ import annotations

import datetime as dt

import pytest

from rollbook.plans import page_runs
from rollbook.sinks.publication import Publication
from rollbook.sinks.storage import fresh_folder
from rollbook.sources.tables import SCHEMAS
from tests.conftest import rows


def table(headers, body) -> str:
    """A made-up console page with one result table."""
    def cells(values):
        return "".join(f"<th>{v}</th>" for v in values)
    return (f'<table class="table table-bordered"><thead><tr>{cells(headers)}</tr></thead><tbody>'
            + "".join(f"<tr>{cells(r)}</tr>" for r in body) + "</tbody></table>")


def group(group_id, students="4"):
    return [group_id, "A &amp; B", "vip1", "N5", "40", "1", "", "2024-01-01", "2024-06-01", students]


@pytest.fixture
def publication(spark):
    return Publication(spark, fresh_folder(spark, "test-publication"))


def publish(spark, publication, *runs):
    df = spark.createDataFrame([page for r in runs for page in r], SCHEMAS["console_pages"])
    return sorted(tuple(r) for r in page_runs.publish_page_runs(df, publication).collect())


def published(publication):
    return [rows(publication.read(name, schema)) for name, schema in (
        (page_runs.CARE_REPORT, page_runs.CARE_SCHEMA), (page_runs.ABSENCE_REPORT, page_runs.ABSENCE_SCHEMA),
        (page_runs.HISTORY, page_runs.HISTORY_SCHEMA))]


def test_no_pages_publish_nothing(spark, publication):
    assert publish(spark, publication) == [] and publication.outputs() == {}
