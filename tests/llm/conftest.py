import pytest

from courtside.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="courtside-llm-tests", cores="4", partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session
