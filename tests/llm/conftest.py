"""Fail any corpus test whose query plan contains a Cartesian product or a row-at-a-time Python UDF."""

from collections.abc import Iterator

import pytest

from tests.plans import checked_plans


@pytest.fixture(autouse=True)
def _scalable_plans() -> Iterator[None]:
    with checked_plans():
        yield
