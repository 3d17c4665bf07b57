import contextlib
import io
import os
import re
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from geocover.session import build_session

PROJECT_TABLES = ("street_catalog", "house_catalog", "geocode_responses", "partner_coverage", "map_points",
                  "catalog_pages", "node_geocodes", "provider_pages", "coverage_snapshots")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="geocover-tests",
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="geocover-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="geocover-test-")


@pytest.fixture()
def outdir():
    """A fresh output folder path (not created) for one test."""
    return os.path.join(tempfile.mkdtemp(prefix="geocover-out-"), "run")


@pytest.fixture()
def scans(monkeypatch):
    """Names of the files and folders that written and counted tables are read from, one for each scan in their plans."""
    found = []

    def watch(cls, action, frame):
        run = getattr(cls, action)

        def watched(self, *args, **options):
            with contextlib.redirect_stdout(io.StringIO()) as plan:
                frame(self).explain()
            found.extend(re.findall(r"Location: [^\n]*?/([\w.-]+)\]", plan.getvalue()))
            return run(self, *args, **options)

        monkeypatch.setattr(cls, action, watched)

    for kind in ("parquet", "json", "csv"):
        watch(DataFrameWriter, kind, lambda writer: writer._df)
    watch(DataFrame, "count", lambda df: df)
    return found
