import pytest


@pytest.fixture(autouse=True)
def joins_as_on_large_tables(request):
    """Disable auto-broadcast joins, which would hide shuffle join behaviour on small tables."""
    if "spark" in request.fixturenames:
        request.getfixturevalue("configure")(
            {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        )
