"""The paged listing API as a Spark data source, a partition for a few requests.

A transport is given once, as a function; after that the API is read like any
other source::

    spark.dataSource.register(paged_api(fetch))
    spark.read.format("paged_api").options(run_dates="20240301", pages=250).load()

Rows follow :data:`marquee.sources.api.RESPONSE_SCHEMA`.  Spark asks again only
for the requests of a task that was lost.  Reading the rows twice fetches twice,
so :func:`land_answers` writes them out before anything uses them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from marquee.sources.api import GENRE_ENDPOINT, MOVIE_ENDPOINT, RESPONSE_SCHEMA
from marquee.sources.tables import write_parquet_snapshot

FORMAT = "paged_api"

#: Starting a task costs more than many an answer, so long lists are cut into about this many.
MAX_TASKS = 200

#: ``fetch(endpoint, run_date, page)`` gives the status and body of every answer
#: it gets: failures before a retry, then the page, and any later version of it.
Fetch = Callable[[str, str, int | None], Iterable[tuple[int, str]]]


@dataclass
class Requests(InputPartition):
    """``(run_date, endpoint, page)`` of the requests that one task makes in turn."""

    requests: list[tuple[str, str, int | None]]


class PagedApiReader(DataSourceReader):
    def __init__(self, fetch: Fetch, run_dates: Sequence[str], pages: int, concurrency: int | None):
        self.fetch, self.run_dates, self.pages, self.concurrency = fetch, run_dates, pages, concurrency

    def partitions(self) -> Sequence[Requests]:
        """Every page of every run and its genre list; at most ``concurrency`` at a time.

        Neighbouring pages are asked for by the same task.
        """
        asked = [
            (run_date, endpoint, page)
            for run_date in self.run_dates
            for endpoint, page in [(GENRE_ENDPOINT, None), *((MOVIE_ENDPOINT, p) for p in range(1, self.pages + 1))]
        ]
        parts = min(len(asked), self.concurrency or MAX_TASKS)
        borders = [n * len(asked) // parts for n in range(parts + 1)]
        return [Requests(asked[start:stop]) for start, stop in zip(borders, borders[1:])]

    def read(self, partition: Requests) -> Iterator[tuple]:
        last = dt.datetime.min.replace(tzinfo=dt.timezone.utc)
        for run_date, endpoint, page in partition.requests:
            for status, body in self._answers(endpoint, run_date, page):
                # Later answers count as newer even within one tick of the clock.
                last = max(dt.datetime.now(dt.timezone.utc), last + dt.timedelta(microseconds=1))
                yield run_date, endpoint, page, last, status, body

    def _answers(self, endpoint: str, run_date: str, page: int | None) -> Iterator[tuple[int | None, str]]:
        """A request that cannot be made is an answer without status, not the end of the run."""
        try:
            yield from self.fetch(endpoint, run_date, page)
        except OSError as error:
            yield None, f"{type(error).__name__}: {error}"


def paged_api(fetch: Fetch) -> type[DataSource]:
    """The data source that asks through ``fetch``.

    Options: ``run_dates`` (``yyyyMMdd``, separated by commas), ``pages`` (movie
    pages per run, 250 unless given) and ``concurrency`` (requests made at a
    time; unless given, one for every free core).
    """

    class PagedApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self):
            return RESPONSE_SCHEMA

        def reader(self, schema) -> PagedApiReader:
            concurrency = self.options.get("concurrency")
            return PagedApiReader(
                fetch,
                [d.strip() for d in self.options["run_dates"].split(",")],
                int(self.options.get("pages", 250)),
                int(concurrency) if concurrency else None,
            )

    return PagedApi


def land_answers(spark: SparkSession, fetch: Fetch, root: str, run_dates: Sequence[str], **options) -> DataFrame:
    """Fetch all pages and genre lists of ``run_dates`` and return them as stored.

    They are kept as ``responses/api_pages_<newest run date>.parquet``; another
    run for the same date replaces them.
    """
    spark.dataSource.register(paged_api(fetch))
    answers = spark.read.format(FORMAT).options(run_dates=",".join(run_dates), **options).load()
    return spark.read.parquet(write_parquet_snapshot(answers, root, "responses", "api_pages", max(run_dates)))
