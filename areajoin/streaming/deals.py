"""Streaming backfill of incoming deals."""

from functools import cached_property

from pyspark.sql import DataFrame

from areajoin.jobs.projects import backfilled_projects, is_incomplete, ledger_areas
from areajoin.operators.backfill import Backfill
from areajoin.streaming.runner import TableStream


class BackfilledDeals(TableStream):
    """Appends every deal, enriched with the same plate and district that the batch backfill would assign."""

    input_table = "deal_info"

    @cached_property
    def _areas(self) -> Backfill:
        return ledger_areas(backfilled_projects(self.data))

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(self._areas.apply(batch, is_incomplete()), batch=batch_id)
