"""Fault injection to simulate a cluster failure partway through a job."""

from contextlib import contextmanager

import pytest

from venuemill.sources.dataset import Dataset


@contextmanager
def stop_at(table: str, kind: str, *, published: bool):
    """Fail the block's first ``kind`` write to ``table``: just after publishing if ``published``, else just before."""
    original_publish = Dataset._publish

    def publish_with_failure(dataset, batch):
        should_fail = dataset.location.endswith(f"/{table}") and batch.kind == kind
        if published or not should_fail:
            original_publish(dataset, batch)
        if should_fail:
            raise RuntimeError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(Dataset, "_publish", publish_with_failure)
        yield
