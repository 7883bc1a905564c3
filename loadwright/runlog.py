"""Job logging in the line format parsed by `loadwright.operators.logs`."""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from loadwright.storage import write_small_text

# Log record format and the messages that mark the start and end of a run.
LINE_FORMAT = "%(asctime)s [%(levelname)s] : <%(module)s.%(funcName)s> : %(message)s"
TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
START_MESSAGE = "Start of the job"
END_MESSAGE = "End of the job"


class RunLog(logging.Handler):
    """Logging handler that buffers the library's log records for a single job run."""

    def __init__(self, job_name: str):
        super().__init__(logging.INFO)
        formatter = logging.Formatter(LINE_FORMAT, TIME_FORMAT)
        formatter.converter = time.gmtime
        self.setFormatter(formatter)
        started_at = dt.datetime.now(dt.timezone.utc)
        self.file_name = (
            f"{job_name}_{started_at:%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:6]}.log"
        )
        self.records: list[str] = []
        self.problems: list[str] = []

    def emit(self, record: logging.LogRecord) -> None:
        """Buffer the formatted record, also adding it to `problems` at WARNING level or above."""
        message = self.format(record)
        self.records.append(message)
        if record.levelno >= logging.WARNING:
            self.problems.append(message)

    def save(self, log_folder: str) -> None:
        """Write the run's log file to `log_folder`."""
        text = "".join(f"{record}\n" for record in self.records)
        write_small_text(f"{log_folder}/{self.file_name}", text)


@contextmanager
def job_run(job_name: str, log_folder: str | None = None) -> Iterator[RunLog]:
    """Capture a job run's logs. On failure, log the exception instead of the end message."""
    logger = logging.getLogger("loadwright")
    run_log = RunLog(job_name)
    previous_level = logger.level
    logger.addHandler(run_log)
    logger.setLevel(min(logger.getEffectiveLevel(), logging.INFO))
    try:
        logger.info("%s <%s>", START_MESSAGE, job_name)
        yield run_log
        logger.info("%s <%s>", END_MESSAGE, job_name)
    except Exception:
        logger.exception("%s failed", job_name)
        raise
    finally:
        logger.removeHandler(run_log)
        logger.setLevel(previous_level)
        if log_folder is not None:
            run_log.save(log_folder)
