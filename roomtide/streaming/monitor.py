"""Progress logging and shutdown handling for streaming queries."""

import logging
import signal
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from roomtide.sources.topics import EXPIRED_UNREAD

log = logging.getLogger(__name__)


def monitor_queries(*queries: StreamingQuery, poll_s: float = 0.2) -> None:
    """Log every batch until all queries terminate, and raise the exception if one failed.

    A query failure, SIGINT (Ctrl+C) or SIGTERM stops all queries.
    """
    last_logged_ids = [-1] * len(queries)
    with _capture_stop_signals() as stop_event:
        running = True
        while running:
            if stop_event.wait(poll_s) or any(query.exception() for query in queries):
                for query in queries:
                    query.stop()
            running = any(query.isActive for query in queries)
            last_logged_ids = list(map(_log_batches_after, queries, last_logged_ids))
        if not stop_event.is_set():
            for query in queries:
                query.awaitTermination()


@contextmanager
def _capture_stop_signals() -> Iterator[threading.Event]:
    """Yield an event set on SIGINT or SIGTERM. PySpark's handler would cancel the running batch."""
    stop_event = threading.Event()
    is_main_thread = threading.current_thread() is threading.main_thread()
    signals = (signal.SIGINT, signal.SIGTERM) if is_main_thread else ()
    old_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    }
    try:
        yield stop_event
    finally:
        for signum, handler in old_handlers.items():
            signal.signal(signum, handler)


def _log_batches_after(query: StreamingQuery, logged: int) -> int:
    last_progress = query.lastProgress
    if (
        last_progress is not None
        and _get_last_completed_batch_id(last_progress) > logged
    ):
        for progress in query.recentProgress:
            if _get_last_completed_batch_id(progress) == progress.batchId > logged:
                _log_batch(progress)
                logged = progress.batchId
    return logged


def _get_last_completed_batch_id(progress: StreamingQueryProgress) -> int:
    """Return the last completed batch ID. An idle query reports progress under the next ID."""
    return (
        progress.batchId if "addBatch" in progress.durationMs else progress.batchId - 1
    )


def _log_batch(progress: StreamingQueryProgress) -> None:
    batch_id = progress.batchId
    duration_s = progress.batchDuration / 1000
    log.info(
        "batch %d read %d rows in %.1f s", batch_id, progress.numInputRows, duration_s
    )
    expired = progress.observedMetrics.get(EXPIRED_UNREAD)
    if expired and expired["messages"]:
        log.warning(
            "batch %d passed over %d messages that had expired unread, in partitions %s",
            batch_id,
            expired["messages"],
            expired["partitions"],
        )
