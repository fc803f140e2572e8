"""The time range covered by a table, used for time-based splits."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros


@dataclass(frozen=True)
class TimeRange:
    """The minimum and maximum of a timestamp column in epoch microseconds; both 0 if it has no non-null values."""

    first: int
    last: int

    @classmethod
    def of(cls, df: DataFrame, timestamp_col: str) -> "TimeRange":
        """Compute the range eagerly, so that filters built from it use literals and can be pushed down to the file scan."""
        first, last = df.agg(
            unix_micros(F.min(timestamp_col)), unix_micros(F.max(timestamp_col))
        ).first()
        return cls(first or 0, last or 0)

    def micros_at(self, fraction: float) -> int:
        """Return the time at the given ``fraction`` of the range, in epoch microseconds."""
        return self.first + int((self.last - self.first) * fraction)

    def instant_at(self, fraction: float) -> Column:
        return timestamp_micros(lit(self.micros_at(fraction)))

    def end(self) -> Column:
        return timestamp_micros(lit(self.last))
