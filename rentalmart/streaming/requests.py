"""Process an out-of-order stream of desk requests in seq order.

Each outcome depends on all earlier requests and is irreversible. Incoming requests are therefore buffered in a table
and processed in seq order once no earlier request is expected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentalmart.operators.changes import filter_new_rows
from rentalmart.operators.frames import create_empty_df
from rentalmart.plans.desk.ledger import Ledger, Submit
from rentalmart.plans.desk.rentals import DESK_OUTCOMES, submit_desk_log
from rentalmart.plans.desk.signups import SIGNUP_OUTCOMES, submit_signups
from rentalmart.sources.schemas import SCHEMAS
from rentalmart.streaming.runner import start


class LateRequestError(RuntimeError):
    """Raised when a request arrives after a later one was processed. The matching batch job handles it out of order."""


@dataclass(frozen=True)
class RequestQueue:
    """A ledger-backed buffer of pending requests of the given `kinds`."""

    ledger: Ledger
    name: str
    kinds: Sequence[str]
    outcomes: str
    submit: Submit

    @classmethod
    def of_desk(cls, ledger: Ledger) -> RequestQueue:
        """Create a queue for rent and return requests."""
        return cls(ledger, "desk", ["rent", "return"], DESK_OUTCOMES, submit_desk_log)

    @classmethod
    def of_signups(cls, ledger: Ledger) -> RequestQueue:
        """Create a queue for sign-up requests."""
        return cls(ledger, "signups", ["onboard"], SIGNUP_OUTCOMES, submit_signups)

    def follow(
        self,
        requests_df: DataFrame,
        allowed_lateness: timedelta | None,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that processes each request once the latest event time is `allowed_lateness` past its own.

        If `allowed_lateness` is None, all requests stay buffered until `decide` is called.
        """

        def process_batch(batch_df: DataFrame) -> None:
            with self.ledger.transaction():
                self._admit(batch_df)
                if allowed_lateness is not None:
                    self.decide(self._due(allowed_lateness))

        return start(
            self.name, requests_df, self.ledger.store, process_batch, trigger_interval
        )

    def decide(self, condition: Column | None = None) -> None:
        """Submit the pending requests that match `condition`, or all of them by default."""
        condition = F.lit(True) if condition is None else condition
        with self.ledger.transaction() as draft:
            pending_df = self._waiting()
            self.submit(
                self.ledger,
                pending_df.filter(condition & F.col("kind").isin(*self.kinds)),
            )
            draft.replace(self._table, pending_df.filter(~condition).hint("rebalance"))

    @property
    def _table(self) -> str:
        return f"{self.name}_waiting"

    def _waiting(self) -> DataFrame:
        draft = self.ledger.draft
        return (
            draft.read(self._table)
            if self._table in draft
            else create_empty_df(draft.spark, SCHEMAS["desk_request"])
        )

    def _admit(self, batch_df: DataFrame) -> None:
        """Buffer this queue's unprocessed requests, plus the latest request of any other kind to advance event time."""
        draft = self.ledger.draft
        matches_kind = F.col("kind").isin(*self.kinds)
        new_df = batch_df.filter(matches_kind)
        if self.outcomes in draft:
            processed_df = draft.read(self.outcomes)
            new_df = filter_new_rows(new_df, processed_df, "seq")
            min_seq = new_df.agg(F.min("seq")).first()[0]
            if not processed_df.filter(F.col("seq") > F.lit(min_seq)).isEmpty():
                raise LateRequestError(
                    f"Request {min_seq} arrived after later ones were decided; allow more lateness"
                )
        draft.append(
            self._table,
            new_df.unionByName(
                batch_df.filter(~matches_kind).orderBy(F.desc("ts")).limit(1)
            ),
        )

    def _due(self, allowed_lateness: timedelta) -> Column:
        pending_df = self._waiting()
        lateness_elapsed = F.col("ts") <= pending_df.agg(F.max("ts")).scalar() - F.lit(
            allowed_lateness
        )
        cutoff_seq = pending_df.filter(lateness_elapsed).agg(F.max("seq")).first()[0]
        return F.lit(False) if cutoff_seq is None else F.col("seq") <= cutoff_seq
