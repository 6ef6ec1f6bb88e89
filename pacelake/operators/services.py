"""Send text to an external service, such as a translation API or a hosted model."""

import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame

from pacelake.operators.joins import lookup
from pacelake.storage import read_if_present

RESPONSES_SCHEMA = "text string, answer string, error string"


@dataclass(frozen=True)
class TextService:
    """Connection, rate limit and retry settings for a service that takes one text per request.

    ``connect`` runs once per task and returns the request function, which raises on failure.
    ``calls_per_second`` is the cluster-wide rate limit, split evenly across ``connections`` tasks.
    """

    connect: Callable[[], Callable[[str], str]]
    calls_per_second: float = 2.0
    connections: int = 8
    attempts: int = 2


def call_service_with_cache(
    texts_df: DataFrame, service: TextService, answers_folder: str
) -> DataFrame:
    """Call the service for uncached ``text`` values and return all cached ``text`` and ``answer`` pairs.

    Calls are slow and cost money, so texts are deduplicated and responses are persisted before any
    downstream read. Failures are stored with their error and retried on the next run.
    """

    def read_cached_answers() -> DataFrame:
        return (
            read_if_present(texts_df.sparkSession, answers_folder, RESPONSES_SCHEMA)
            .dropna(subset=["answer"])
            .drop("error")
        )

    uncached_df = lookup(
        texts_df.select("text").dropna().distinct(),
        read_cached_answers(),
        ["text"],
        "left_anti",
    )
    responses_df = uncached_df.repartition(service.connections, "text").mapInPandas(
        _make_rate_limited_caller(service), RESPONSES_SCHEMA
    )
    responses_df.write.mode("append").parquet(answers_folder)
    return read_cached_answers()


def _make_rate_limited_caller(
    service: TextService,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    # The closure captures only plain values, so executors don't need this package installed.
    connect, max_attempts = service.connect, service.attempts
    interval_seconds = service.connections / service.calls_per_second
    logger_name = __name__

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send_request = connect()
        next_call_time = time.monotonic()

        def call_with_retries(text: str) -> tuple[str, str | None, str | None]:
            nonlocal next_call_time
            error = None
            for _ in range(max_attempts):
                if (wait_seconds := next_call_time - time.monotonic()) > 0:
                    time.sleep(wait_seconds)
                next_call_time = time.monotonic() + interval_seconds
                try:
                    return text, send_request(text), None
                except Exception as exc:
                    error = repr(exc)
                    logging.getLogger(logger_name).debug("Call failed: %s", error)
            return text, None, error

        for batch in batches:
            yield pd.DataFrame(
                map(call_with_retries, batch["text"]),
                columns=["text", "answer", "error"],
            )

    return process_partition
