import pytest

from tests.helpers import get_data_dir
from tests.llm import made_up
from tillwise.llm.tables import read_table
from tillwise.runtime import sql_settings


@pytest.fixture(scope="session")
def corpora(tmp_path_factory) -> dict[str, str]:
    """Data directories by corpus name: the provided dataset ("given"), synthetic edge cases ("odd") and "empty"."""
    edge_case_dir = tmp_path_factory.mktemp("odd_corpus")
    empty_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, rows in made_up.make_tables().items():
        made_up.write_table(edge_case_dir, name, rows)
        made_up.write_table(empty_dir, name, [])
    return {
        "given": get_data_dir("sf0.01"),
        "odd": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture(params=["given", "odd", "empty"])
def corpus(request, corpora) -> str:
    return corpora[request.param]


@pytest.fixture
def plain_shuffles(spark):
    """Disable auto-broadcast and AQE partition coalescing and splitting, so joins run as they would on large tables."""
    with sql_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture
def odd_docs(spark, corpora):
    return read_table(spark, corpora["odd"], "documents")
