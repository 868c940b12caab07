"""Stream forms of the jobs that read each key's rows in order.

Every function starts a resumable query and returns it. Results are read with
:func:`kelvin.streaming.ordered.read_results`, and so are rows that came too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelvin.functions.strings import split_keep_leading
from kelvin.operators import rolling as R
from kelvin.operators.alerts import jump_alerts
from kelvin.operators.settings import EVENT_ORDER, hot_readings, merged_events, threshold_changes
from kelvin.operators.windows import recent_means
from kelvin.sources.tables import clean_readings
from kelvin.streaming.ordered import POSITION, last_rows, start_ordered


def _readings(stream: DataFrame) -> DataFrame:
    return clean_readings(stream).select("seq", "id", "ts", "temp")


def start_running_count(readings_stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Number each sensor's readings 1, 2, 3 in arrival order."""
    return start_ordered(_readings(readings_stream), lambda rows: rows.select("seq", "id", POSITION), path, checkpoint, trigger=trigger)


def start_partition_count(lines_stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Number the messages of each topic partition."""
    return start_ordered(lines_stream.select("topic_part", "offset"), lambda rows: rows, path, checkpoint,
                         ["topic_part"], ["offset"], trigger=trigger)


def start_word_count(lines_stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """After every token of a stream of text lines, how often its word has occurred."""
    tokens = lines_stream.select("line_id", F.posexplode(split_keep_leading("value", " ")).alias("pos", "word"))
    return start_ordered(tokens, lambda rows: rows, path, checkpoint, ["word"], ["line_id", "pos"], trigger=trigger)


def start_jump_alerts(readings_stream: DataFrame, path: str, checkpoint: str, threshold: float = 10.0,
                      trigger: dict | None = None) -> StreamingQuery:
    """Readings that differ from the sensor's previous one by at least ``threshold``."""
    job = lambda rows: jump_alerts(rows, threshold).select("seq", "id", F.col("ts").alias("timestamp"), "last_temp", "temp")
    return start_ordered(_readings(readings_stream), job, path, checkpoint, trigger=trigger)


def start_rolling(readings_stream: DataFrame, path: str, checkpoint: str, job=R.rolling_max, trigger: dict | None = None) -> StreamingQuery:
    """``rolling_max``, ``rolling_max_by`` or ``rolling_reduce`` after every reading."""
    return start_ordered(_readings(readings_stream), job, path, checkpoint, remember=last_rows(["id"], best="temp"), trigger=trigger)


def start_count_window(readings_stream: DataFrame, path: str, checkpoint: str, size: int = 10, slide: int = 2,
                       trigger: dict | None = None) -> StreamingQuery:
    """At every ``slide``-th reading of a sensor, the mean of its last ``size`` ones."""
    def job(rows: DataFrame) -> DataFrame:
        return recent_means(rows, ["seq"], size).where(F.col(POSITION) % slide == 0).select("seq", "id", POSITION, "avg_temp")

    return start_ordered(_readings(readings_stream), job, path, checkpoint, remember=last_rows(["id"], size - 1), trigger=trigger)


def start_row_frames(readings_stream: DataFrame, path: str, checkpoint: str, rows: int = 3, delay: int = 7200,
                     trigger: dict | None = None) -> StreamingQuery:
    """Count and mean over each reading and those before it, in event time.

    Readings wait until the newest event time is ``delay`` seconds ahead of them.
    """
    job = lambda df: recent_means(df, ["ts", "seq"], rows).select("id", "ts", "seq", "cnt", "avg_temp")
    return start_ordered(_readings(readings_stream), job, path, checkpoint, order=["ts", "seq"],
                         remember=last_rows(["id"], rows - 1), delay=delay, trigger=trigger)


def start_hot_readings(readings_stream: DataFrame, commands_stream: DataFrame, path: str, checkpoint: str, default: float = 30.0,
                       gap: int = 60, delay: int = 7200, trigger: dict | None = None) -> StreamingQuery:
    """Readings above the threshold that held for their sensor; ``starts`` marks the first of each episode.

    The last threshold and the last reading of a sensor are remembered. Episodes
    so far are ``kelvin.operators.settings.episodes(read_results(spark, path))``.
    """
    events = merged_events(_readings(readings_stream), threshold_changes(commands_stream, default))
    return start_ordered(events, lambda rows: hot_readings(rows, default, gap), path, checkpoint, order=EVENT_ORDER,
                         remember=last_rows(["id", "kind"]), delay=delay, trigger=trigger)
