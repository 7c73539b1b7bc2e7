"""Job results and status logging."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

log = logging.getLogger("venuemill")


@dataclass(frozen=True)
class JobResult:
    """A job's main output (read back from the published data), its counts, and the reason if it could not run."""

    rows: DataFrame
    counts: dict[str, int] = field(default_factory=dict)
    stop_message: str | None = None

    @property
    def succeeded(self) -> bool:
        return self.stop_message is None


def finish_job(job_name: str, rows: DataFrame, **counts: int) -> JobResult:
    log.info(
        "%s succeeded%s",
        job_name,
        "".join(f", {name}={count}" for name, count in counts.items()),
    )
    return JobResult(rows, counts)


def stop_job(job_name: str, rows: DataFrame, message: str) -> JobResult:
    log.error("%s stopped: %s", job_name, message)
    return JobResult(rows, stop_message=message)
