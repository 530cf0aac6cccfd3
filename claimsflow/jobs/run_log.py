"""Run log: record one typed row for every job run, whether it succeeds or fails."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from claimsflow.schemas import RUN_LOG
from claimsflow.session import create_small_df
from claimsflow.sources.table import Table


@dataclass
class RunRecord:
    """The log entry for one run. The job is responsible for setting ``rows_processed``."""

    job_name: str
    entity_name: str
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    run_timestamp: datetime = field(default_factory=lambda: datetime.now(UTC))
    status: str = "unknown"
    rows_processed: int = 0
    error_message: str = ""


@contextmanager
def logged(log: Table, run: RunRecord) -> Iterator[RunRecord]:
    """Append ``run`` to the log when the block exits. Exceptions are recorded and re-raised."""
    try:
        yield run
    except BaseException as error:
        run.status, run.rows_processed, run.error_message = "failed", 0, str(error)
        raise
    else:
        run.status = "success"
    finally:
        log.append(create_small_df(log.spark, [asdict(run)], RUN_LOG))
