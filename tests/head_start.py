"""Pytest plugin that runs tests concurrently in the shared Spark session.

Jobs on tiny tables are dominated by query planning, so four take little longer than one. Test functions are submitted
to a thread pool, and pytest then collects each result in order. Tests that change session config or capture stdout are
marked ``alone``; they run last, serially. Pass ``--one-by-one`` to run all tests serially for debugging.
"""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_FUTURE_KEY = pytest.StashKey[Future]()


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--one-by-one", action="store_true", help="do not run tests side by side"
    )


def pytest_configure(config: pytest.Config) -> None:
    config.addinivalue_line("markers", "alone: must not run beside other tests")


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=_runs_serially)


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    if _FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_FUTURE_KEY].result()
    return True


@pytest.fixture(scope="session", autouse=True)
def head_start(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[None]:
    """Submit concurrent tests to a thread pool. They may use parameters, ``tmp_path`` and ``conftest.py`` fixtures."""

    def resolve_argument(test: pytest.Function, name: str) -> object:
        if hasattr(test, "callspec") and name in test.callspec.params:
            return test.callspec.params[name]
        return (
            tmp_path_factory.mktemp("test")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    kwargs_by_test = {
        test: {
            name: resolve_argument(test, name)
            for name in inspect.signature(test.function).parameters
        }
        for test in request.session.items
        if not _runs_serially(test)
    }
    pool = ThreadPoolExecutor(max_workers=4)
    for test, kwargs in kwargs_by_test.items():
        test.stash[_FUTURE_KEY] = pool.submit(test.function, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


def _runs_serially(test: pytest.Item) -> bool:
    return (
        test.config.getoption("one_by_one")
        or test.get_closest_marker("alone") is not None
    )
