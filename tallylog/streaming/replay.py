"""Replay recorded traffic through a streaming job, with optional restarts."""

from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallylog.functions.times import time_literal
from tallylog.scratch import scratch_path
from tallylog.sources.topics import FolderTopic
from tallylog.streaming.runner import AVAILABLE_NOW


class Replay:
    """A topic fed from recorded messages, plus a scratch folder for job tables and a checkpoint."""

    def __init__(self, recording: DataFrame):
        self._recording = recording
        self._folder = scratch_path(recording.sparkSession, "replay")
        self._topic = FolderTopic(recording.sparkSession, self.path("topics"))

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def arrive(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> None:
        """Publish the recorded messages whose arrival time is in ``[start, end)``."""
        messages = self._recording
        if start:
            messages = messages.filter(F.col("arrived_at") >= time_literal(start))
        if end:
            messages = messages.filter(F.col("arrived_at") < time_literal(end))
        self._topic.deliver(messages)

    def subscribe(self, starting: str) -> DataFrame:
        """Return the job's message stream. The first call sets the starting offsets."""
        return self._topic.subscribe(self.path("checkpoint"), starting)

    def catch_up(
        self, job: Callable[..., StreamingQuery], starting: str = "earliest"
    ) -> None:
        """Run ``job(messages, checkpoint=, trigger=)`` until all available data is processed."""
        messages = self.subscribe(starting)
        job(
            messages, checkpoint=self.path("checkpoint"), trigger=AVAILABLE_NOW
        ).awaitTermination()

    def run(
        self, job: Callable[..., StreamingQuery], restarts: Sequence[datetime] = ()
    ) -> None:
        """Replay all messages through ``job``, stopping and restarting it at the given times."""
        for start, end in pairwise([None, *restarts, None]):
            self.arrive(start, end)
            self.catch_up(job)
