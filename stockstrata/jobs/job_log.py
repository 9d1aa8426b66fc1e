"""Text logging for job runs, in the format that ``plans.text_logs`` parses."""

import logging
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any

from stockstrata.concurrency import run_concurrently
from stockstrata.functions.times import utc_now
from stockstrata.sources.lakehouse import Lakehouse


class JobLog:
    """Buffers the log entries of one run and forwards them to Python's ``logging``."""

    def __init__(self, lake: Lakehouse, layer: str):
        self._lake = lake
        self._layer = layer
        self._name = f"{layer}Job"
        self._logger = logging.getLogger(f"stockstrata.{self._name}")
        self._lines: list[str] = []

    def write(self, message: str, level: int = logging.INFO) -> None:
        timestamp = utc_now().isoformat(" ", "milliseconds").replace(".", ",")
        self._lines.append(
            f"{timestamp} | {self._name} | {logging.getLevelName(level)} | {message}\n"
        )
        self._logger.log(level, message)

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Log the start of a step, then its duration or failure."""
        self.write(f"Started  : {name}")
        start_time = time.monotonic()
        try:
            yield
        except Exception as error:
            self.write(f"Failed   : {name} → {error}", logging.ERROR)
            raise
        self.write(f"Completed: {name} in {time.monotonic() - start_time:.2f}s")

    def steps_together(self, **steps: Callable[[], Any]) -> list[Any]:
        """Run and log independent steps concurrently, and return their results in order."""

        def run_step(name: str) -> Any:
            with self.step(name):
                return steps[name]()

        return run_concurrently(
            self._lake.spark, *[partial(run_step, name) for name in steps]
        )

    def save(self) -> None:
        """Write the entries atomically to a new file. A write error is logged and doesn't fail the run."""
        folder = f"{self._lake.log_folder}/{self._layer.lower()}"
        file_name = (
            f"{self._name}_{utc_now():%Y_%m_%d_%H_%M_%S}_{uuid.uuid4().hex[:8]}.log"
        )
        try:
            self._lake.storage.write_text(
                f"{folder}/_{file_name}", "".join(self._lines)
            )
            self._lake.storage.rename(f"{folder}/_{file_name}", f"{folder}/{file_name}")
        except Exception:
            self._logger.exception("The log of this run could not be stored")


@contextmanager
def job_log(lake: Lakehouse, layer: str) -> Iterator[JobLog]:
    """Log a run's start and completion, log and re-raise any failure, and always save the log."""
    log = JobLog(lake, layer)
    log.write(f"===== {layer} Job Started =====")
    try:
        yield log
        log.write(f"===== {layer} Job Completed =====")
    except Exception as error:
        log.write(f"{layer} job gave up: {error}", logging.ERROR)
        raise
    finally:
        log.save()
