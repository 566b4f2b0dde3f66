"""Interface and configuration for the consumer's output sinks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

# Takes a batch's DataFrame and its batch number. It is called again if the batch is retried.
Output = Callable[[DataFrame, int], object]

NEVER = "false"


class OutputUnavailable(Exception):
    """Raised when an output is unavailable.

    The consumer rolls back dependent work, audits the failure and continues. Any other exception
    fails the batch.
    """


class Outage(NamedTuple):
    """An arrival time window in which an output rejects all messages, or those above a size."""

    output_name: str
    down_from: datetime
    down_until: datetime | None = None
    over_bytes: int | None = None

    @property
    def condition(self) -> str:
        """A SQL predicate on `received_at` and `value_bytes` that matches affected messages."""
        predicates = [f"received_at >= TIMESTAMP_NTZ '{self.down_from}'"]
        if self.down_until is not None:
            predicates.append(f"received_at < TIMESTAMP_NTZ '{self.down_until}'")
        if self.over_bytes is not None:
            predicates.append(f"value_bytes > {self.over_bytes}")
        return " AND ".join(predicates)


@dataclass(frozen=True)
class Outputs:
    """Outputs for notifications, suspended events and error documents; warehouse tables by default.

    Records whose key and value exceed `max_bytes` are not sent to explicitly configured outputs,
    and no output receives records affected by its known `outages`. `tables` maps any target, or
    the audit trail, to a Spark catalog table to which every committed batch is delivered.
    """

    published: Output | None = None
    suspense: Output | None = None
    exception: Output | None = None
    max_bytes: int | None = None
    outages: Sequence[Outage] = ()
    tables: Mapping[str, str] = field(default_factory=dict)

    def refusal(self, name: str, record_bytes: str) -> str:
        """Return a SQL predicate for whether output `name` rejects a record of `record_bytes`."""
        predicates = [
            outage.condition for outage in self.outages if outage.output_name == name
        ]
        if self.max_bytes is not None and getattr(self, name) is not None:
            predicates.append(
                f"octet_length(event_id) + {record_bytes} > {self.max_bytes}"
            )
        return f"(({' OR '.join(predicates)}) IS TRUE)" if predicates else NEVER
