"""A growing table kept by UTC day of its event time.

Each batch adds files to the days that its rows fall on, under
``part=<token>/event_date=<day>``.  A pointer file names the folders of every day and the last
batch; swapping it publishes a batch whole.  A batch that is stored again after a failure is
skipped, as its number is not above the last one's.  Batches must come in rising order from one
writer at a time.

Small batches leave many small files.  ``merge`` rewrites the days that have several folders
and publishes them by the same swap, so readers see a day before or after it, never between.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.sources.versioned import list_days, read_pointer, swap_pointer

DAY = "event_date"
LAST_BATCH = "last batch"


class DayTable:
    """Rows by event day: append them in batches, read some days, merge small files."""

    def __init__(self, spark: SparkSession, path: str, time_column: str = "event_time"):
        self.spark, self.path, self.time_column = spark, path.rstrip("/"), time_column

    def _state(self) -> tuple[int, dict[dt.date, list[str]]]:
        """The last batch's number, -1 before the first, and each day's folders."""
        last, days = -1, {}
        for name, value in (line.split("\t") for line in read_pointer(self.spark, self.path) if line):
            if name == LAST_BATCH:
                last = int(value)
            else:
                days.setdefault(dt.date.fromisoformat(name), []).append(value)
        return last, days

    def _publish(self, last: int, days: dict[dt.date, list[str]]) -> None:
        lines = [f"{day}\t{folder}" for day, folders in sorted(days.items()) for folder in folders]
        swap_pointer(self.spark, self.path, [f"{LAST_BATCH}\t{last}", *lines])

    def _write(self, rows: DataFrame) -> dict[dt.date, str]:
        """Write rows to new folders by day.  Large days are split over tasks, small ones share them."""
        part = f"part={uuid.uuid4().hex}"
        rows.hint("rebalance", DAY).write.partitionBy(DAY).parquet(f"{self.path}/{part}")
        return {day: f"{part}/{name}" for day, name in list_days(self.spark, f"{self.path}/{part}", DAY).items()}

    @property
    def last_batch(self) -> int:
        return self._state()[0]

    def folders(self) -> dict[dt.date, list[str]]:
        return self._state()[1]

    def append(self, rows: DataFrame, batch: int) -> bool:
        """Add a batch, unless it is stored already."""
        last, days = self._state()
        if batch <= last:
            return False
        for day, folder in self._write(rows.withColumn(DAY, F.to_date(self.time_column))).items():
            days.setdefault(day, []).append(folder)
        self._publish(batch, days)
        return True

    def read(self, days: set[dt.date] | None = None) -> DataFrame | None:
        """The rows of all days or of some, with their ``event_date``; None if there are none.

        A filter on ``event_date`` reaches the scan, which then reads those days' files only.
        """
        found = [f"{self.path}/{folder}" for day, folders in sorted(self.folders().items())
                 if days is None or day in days for folder in folders]
        if not found:
            return None
        return self.spark.read.option("basePath", self.path).parquet(*found).drop("part")

    def merge(self, above: int = 1) -> set[dt.date]:
        """Rewrite the days that have more than ``above`` folders, and return those."""
        last, days = self._state()
        many = {day for day, folders in days.items() if len(folders) > above}
        if many:
            written = self._write(self.read(many))
            self._publish(last, days | {day: [written[day]] for day in many})
        return many
