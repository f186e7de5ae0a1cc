"""How much waiting one more berth would save, by serving the recorded arrivals again."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapreplace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import share_package

SERVED = ("CDTUP string, n_berths long, n_calls long, recorded_wait double, served_wait double, "
          "extra_berth_wait double")


class Queue:
    """A terminal whose berths serve vessels in order of arrival."""

    def __init__(self, berths: int):
        self.free_at = [-(1 << 62)] * berths  # a heap: the berth that is free earliest is first
        self.waited = 0

    def serve(self, arrival: int, stay: int) -> None:
        start = max(arrival, self.free_at[0])
        heapreplace(self.free_at, start + stay)
        self.waited += start - arrival


def serve_arrivals(parsed: DataFrame, berths: DataFrame) -> DataFrame:
    """Mean waits per terminal: recorded, served first come first served, and with a berth more.

    Takes parsed current berthings and the ``berths`` of each ``CDTUP``. Calls with valid times of
    arrival, berthing and unberthing (not before berthing) count, at terminals with berths. A call
    takes the berth that is free earliest, for as long as it was recorded at berth; calls of one
    second are served in order of ``IDAtracacao``. Returns one row per ``CDTUP`` with calls.

    Every start depends on those before it, so a terminal's calls pass through one task in order.
    The task keeps one number per berth, not the calls.
    """
    share_package(parsed.sparkSession)

    def second(column: str):
        return F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(column))

    counts = berths.groupBy("CDTUP").agg(F.count("*").alias("n_berths"))
    calls = (parsed.where("Data_Chegada IS NOT NULL AND Data_Desatracacao >= Data_Atracacao")
             .select("CDTUP", "IDAtracacao", second("Data_Chegada").alias("arrival"),
                     (second("Data_Desatracacao") - second("Data_Atracacao")).alias("stay"),
                     F.col("TEsperaAtracacao_s").alias("recorded")).join(counts, "CDTUP"))

    def serve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terminal, done = None, []

        def finish() -> None:
            if terminal is not None:
                done.append((terminal, len(now.free_at), n_calls, recorded / n_calls, now.waited / n_calls,
                             more.waited / n_calls))

        for batch in batches:
            for name, n_berths, arrival, stay, wait in zip(*(column.to_pylist() for column in batch.columns)):
                if name != terminal:
                    finish()
                    terminal, n_calls, recorded = name, 0, 0
                    now, more = Queue(n_berths), Queue(n_berths + 1)
                now.serve(arrival, stay)
                more.serve(arrival, stay)
                n_calls, recorded = n_calls + 1, recorded + wait
        finish()
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in done], kind) for i, kind in enumerate(kinds)],
            [field.split()[0] for field in SERVED.split(", ")])

    return (calls.repartition("CDTUP").sortWithinPartitions("CDTUP", "arrival", "IDAtracacao")
            .select("CDTUP", "n_berths", "arrival", "stay", "recorded").mapInArrow(serve, SERVED))
