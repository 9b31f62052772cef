"""Fixtures that exercise large-corpus code paths on small inputs."""

import pytest

from chartloom.llm.exchange import DIRECT_BLOCKS_CONFIG_KEY
from chartloom.session import settings_applied


@pytest.fixture(params=["direct", "relayed"])
def either_route(request, spark):
    """Run a test once with messages sent directly to their shards and once through relays."""
    settings = {DIRECT_BLOCKS_CONFIG_KEY: "1"} if request.param == "relayed" else {}
    with settings_applied(spark, settings):
        yield request.param
