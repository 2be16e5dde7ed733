import pytest

from spotwatt.llm.staging import BROADCAST_BYTES
from spotwatt.settings import TASK_ROWS
from tests.support import settings_of


@pytest.fixture
def as_if_large(spark):
    """Force the large-corpus code paths by disabling broadcasts and lowering the hot-key threshold."""
    with settings_of(spark, {BROADCAST_BYTES: -1, TASK_ROWS: 16}):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run the test on both the small-corpus and large-corpus code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
