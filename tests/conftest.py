import uuid

import pytest

from repotide.session import build_session
from repotide.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_rows, write_tables
from tests.support import get_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session in a non-UTC time zone to catch results that depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=1)
    )


@pytest.fixture
def folder(request, awkward_folder):
    """Return a dataset path: the smallest sample, unless parametrized with another or `awkward` (edge cases)."""
    dataset = getattr(request, "param", "sf0.001")
    return awkward_folder if dataset == "awkward" else get_data_folder(dataset)


@pytest.fixture
def new_warehouse(spark, tmp_path):
    def create_warehouse() -> Warehouse:
        name = f"test_{uuid.uuid4().hex[:8]}"
        return Warehouse(
            spark, str(tmp_path / "with space" / name), f"{name}_raw", f"{name}_marts"
        )

    return create_warehouse


@pytest.fixture
def warehouse(new_warehouse):
    return new_warehouse()


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        spark.conf.set(key, value)
