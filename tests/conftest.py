import os

import pytest

from claimsflow.definitions import definition
from claimsflow.lakehouse import Lakehouse
from claimsflow.session import build_session
from claimsflow.sources.folder import SourceFolder
from tests.awkward_data import generate_edge_case_tables
from tests.builders import DRUG_ROWS, PRESCRIBER_ROWS, write_sources
from tests.comparison import collect_records, run_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def fills(data_dir):
    """Return the gold fact rows for ``data_dir`` as dictionaries, computed without Spark."""
    return collect_records(run_sql(definition("build_fact"), data_dir))


@pytest.fixture(scope="session")
def lookups(spark, tmp_path_factory):
    """Return the small drug and prescriber lookup tables referenced by ``builders.claim``."""
    folder = tmp_path_factory.mktemp("lookups")
    source_dir = write_sources(folder, drugs=DRUG_ROWS, prescribers=PRESCRIBER_ROWS)
    source = SourceFolder(spark, source_dir)
    return source.table("drugs"), source.table("prescribers")


@pytest.fixture(scope="session")
def drugs(lookups):
    return lookups[0].read()


@pytest.fixture(scope="session")
def prescribers(lookups):
    return lookups[1].read()


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture
def mergeable_lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "mergeable"), mergeable=True)
