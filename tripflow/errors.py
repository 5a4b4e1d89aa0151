"""Exceptions that abort a job before it commits any output."""

from __future__ import annotations

from pyspark.sql import Row


class TripflowError(Exception):
    """Base class for all tripflow errors."""


class BadRowsError(TripflowError):
    """Rows failed validation. Holds the failure count and a few example rows."""

    def __init__(self, description: str, count: int, examples: list[Row]) -> None:
        super().__init__(
            f"{count} {description}, for example {[row.asDict() for row in examples]}"
        )
        self.count = count
        self.examples = examples


class TableExistsError(TripflowError):
    """A job tried to create a table that already exists."""


class ConcurrentWriteError(TripflowError):
    """Another job committed first, so this job's validation is stale. Retry the job."""


class DeliveryError(TripflowError):
    """An input file cannot be uniquely identified, or cannot be ingested by this job."""


class ArrivalOrderError(TripflowError):
    """Inserts arrived out of order, after later inserts had already been processed."""


class InsertsRejectedError(TripflowError):
    """An entire insert statement was rejected. Reports violation counts and the first bad row."""

    def __init__(
        self, n_invalid: int, n_overlapping: int, first_arrival: int, reason: str
    ) -> None:
        super().__init__(
            f"{n_invalid + n_overlapping} rows offend ({n_invalid} invalid, {n_overlapping} "
            f"overlapping), so nothing was stored; the first is arrival {first_arrival}: {reason}"
        )
        self.n_invalid = n_invalid
        self.n_overlapping = n_overlapping
        self.first_arrival = first_arrival
