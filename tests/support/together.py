"""Run parametrized test cases concurrently, since each one uses only a single core."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable
) -> dict[str, Future]:
    """Call ``check`` with the parameters of every selected test that uses the requesting fixture.

    Return futures keyed by test name, so each test can re-raise the error from its own case.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(7) as pool:
        return {test.name: pool.submit(check, **test.callspec.params) for test in tests}
