"""Wall-clock timers, one for every reading that sets one."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor

TIMER_ROWS = "seq bigint, kind string, id string, length int, timer_ms bigint"


def _rows(seq: list, kind: str, sensor: str, length: int | None, timer: int | None) -> pd.DataFrame:
    n = len(seq)
    return pd.DataFrame({"seq": pd.Series(seq, dtype="int64"), "kind": [kind] * n, "id": [sensor] * n,
                         "length": pd.Series([length] * n, dtype="Int32"), "timer_ms": pd.Series([timer] * n, dtype="Int64")})


class ReadingTimers(StatefulProcessor):
    """Pending timers of a sensor are a map from their time to the first reading that set them."""

    def __init__(self, delay_ms: int):
        self.delay_ms = delay_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.pending = handle.getMapState("pending", "timer_ms bigint", "seq bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        timer = (timerValues.getCurrentProcessingTimeInMs() + self.delay_ms,)
        for batch in rows:
            first = int(batch["seq"].min())
            if self.pending.containsKey(timer):
                first = min(first, self.pending.getValue(timer)[0])
            else:
                self.handle.registerTimer(timer[0])
            self.pending.updateValue(timer, (first,))
            yield _rows(batch["seq"].tolist(), "element", key[0], len(key[0]), None)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        timer = expiredTimerInfo.getExpiryTimeInMs()
        first = self.pending.getValue((timer,))[0]
        self.pending.removeKey((timer,))
        yield _rows([first], "timer", key[0], None, timer)

    def close(self) -> None:
        pass


def processing_timer_rows(readings_stream: DataFrame, delay_seconds: int = 5) -> DataFrame:
    """Per reading its id length, and a row for each timer that fires ``delay_seconds`` after a reading was processed.

    Later readings neither move nor cancel a timer; readings of a sensor that are
    processed at the same millisecond share one. The session needs the RocksDB state
    store, and the query a trigger that goes on after the input has ended.
    """
    return (readings_stream.where("id is not null").select("seq", "id").dropDuplicates(["seq"]).groupBy("id")
            .transformWithStateInPandas(statefulProcessor=ReadingTimers(delay_seconds * 1000), outputStructType=TIMER_ROWS,
                                        outputMode="Append", timeMode="ProcessingTime"))
