import os
import tempfile

import pytest

from wattline.session import build_session


@pytest.fixture(scope="session")
def spark():
    extra = {}
    if not os.environ.get("SPARK_CHECKPOINT_SET"):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="wattline-test-ckpt-")
    session = build_session("local[8]", "wattline-tests", 8, extra)
    yield session
    session.stop()
