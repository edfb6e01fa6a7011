import os

import pytest


@pytest.fixture(scope="session", autouse=True)
def importable_by_workers():
    """Spark's Python workers find the library wherever the tests are started."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    os.environ["PYTHONPATH"] = os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])
