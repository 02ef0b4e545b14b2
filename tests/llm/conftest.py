import pytest

from tests.llm.support import SMALL_LIMITS_CONF
from tripmart.session import override_conf


@pytest.fixture(params=["small routes", "crowded routes"])
def any_route(request, spark):
    with override_conf(
        spark, SMALL_LIMITS_CONF if request.param == "crowded routes" else {}
    ):
        yield
