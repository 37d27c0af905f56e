import pytest

from tests.llm.support import AT_SCALE_SETTINGS
from tests.support import settings


@pytest.fixture
def at_scale(spark):
    with settings(spark, AT_SCALE_SETTINGS):
        yield
