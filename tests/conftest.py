"""Shared fixtures for the Spark session, input tables and loaders."""

import os

import pytest

from ingot import Loader, Resources, Storage, build_session, cli
from tests.odd_tables import write_edge_case_tables
from tests.support import TOKEN_KEY


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Results must not depend on the session time zone, so test in one that observes DST.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", **settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_loader(spark, tmp_path):
    """Return a factory for loaders that share a data lake and ledger, as separate processes would."""
    storages = {"lake": Storage("local", base_path=str(tmp_path / "lake"))}

    def create_loader(sources=None, **overrides):
        resources = Resources(**{"token_key": TOKEN_KEY} | overrides)
        return Loader(spark, storages, str(tmp_path / "ledger"), sources, resources)

    return create_loader


@pytest.fixture
def loader(make_loader):
    return make_loader()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test session and returns the exit code and stdout lines."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args):
        return cli.main(list(map(str, args))), capsys.readouterr().out.splitlines()

    return run_cli
