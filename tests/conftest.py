import os
import uuid
from pathlib import Path

import pytest

from aerolag import Workspace, build_session
from aerolag.models.classifier import DelayClassifier, TrainingSet
from aerolag.models.inputs import filter_valid_training_rows
from aerolag.models.store import get_classifier_store
from aerolag.session import MAX_BROADCAST_BYTES_KEY, MAX_GROUP_ROWS_KEY
from aerolag.sources.inputs import read_input
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so the tests use one with a large UTC offset.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("aerolag-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(small_dir, output_dir)
    return str(output_dir)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(
        spark, str(tmp_path / "workspace"), namespace=f"test_{uuid.uuid4().hex}"
    )


@pytest.fixture(scope="session")
def classifier(spark, data_dir):
    return DelayClassifier.fit(
        TrainingSet.encode(
            filter_valid_training_rows(read_input(spark, data_dir, "training_features"))
        )
    )


@pytest.fixture
def trained_workspace(workspace, classifier):
    get_classifier_store(workspace).publish(classifier)
    return workspace


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    overridden_keys = []

    def set_conf(settings):
        for key, value in settings.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_huge(configure):
    """Lower the size thresholds so small tables exercise the code paths for oversized groups and lookup tables."""
    configure(
        {
            MAX_BROADCAST_BYTES_KEY: 2_000,
            MAX_GROUP_ROWS_KEY: 20,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
