import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession
from sample_tables import HOUSES_A, HOUSES_B, write_files

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
# Python workers find the library there too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, (REPO, os.environ.get("PYTHONPATH"))))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tablelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tablelens-tests-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tmp_folder():
    return tempfile.mkdtemp(prefix="tablelens-case-", dir="/tmp")


@pytest.fixture()
def houses_folder(tmp_folder):
    """The ten-row, two-file folder of invented house sales."""
    return write_files(os.path.join(tmp_folder, "houses"), {"a.csv": HOUSES_A, "b.csv": HOUSES_B})


@pytest.fixture()
def houses(spark, houses_folder):
    from tablelens.sources.csv_folder import load_csv_folder

    return load_csv_folder(spark, houses_folder)
