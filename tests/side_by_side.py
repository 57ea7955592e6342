"""Run independent Spark tests concurrently, since jobs on a few rows leave most cores idle.

A test is eligible if it requests no fixtures other than ``spark``, ``tmp_path`` and ``limits``, and is not marked
``alone``. Each test gets its own session and scratch directory, so it can safely change settings.
"""

from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from coterie.scratch import scratch_scope
from tests.support import LIMIT_PROFILES, overridden


def _get_test_params(test: pytest.Function) -> dict:
    return test.callspec.params if hasattr(test, "callspec") else {}


def takes_part(test: pytest.Function) -> bool:
    fixtures = signature(test.obj).parameters.keys() - _get_test_params(test).keys()
    is_candidate = test.path.is_relative_to(
        Path(__file__).parent
    ) and not test.get_closest_marker("alone")
    return is_candidate and {"spark"} <= fixtures <= {"spark", "tmp_path"}


def run_tests_concurrently(
    tests: list, spark: SparkSession, tmp_factory: pytest.TempPathFactory
) -> dict[pytest.Item, Future]:
    """Run the eligible ``tests`` in a thread pool and return a completed future for each."""

    def run_test(test: pytest.Function, session: SparkSession, tmp_path: Path) -> None:
        arguments = _get_test_params(test) | {"spark": session, "tmp_path": tmp_path}
        with scratch_scope(session), overridden(
            session, LIMIT_PROFILES.get(arguments.get("limits"), {})
        ):
            test.obj(
                **{name: arguments[name] for name in signature(test.obj).parameters}
            )

    with ThreadPoolExecutor(6) as pool:
        eligible = filter(takes_part, tests)
        return {
            test: pool.submit(
                run_test, test, spark.newSession(), tmp_factory.mktemp("test")
            )
            for test in eligible
        }
