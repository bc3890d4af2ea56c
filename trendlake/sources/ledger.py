"""Track which landed objects a job has already processed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.operators.joins import INPUT_FILE, filter_by_keys
from trendlake.operators.key_filter import split_by_keys
from trendlake.sources.lake import Lake
from trendlake.sources.table import LOAD_ID, Table


def format_load_id(number: int) -> str:
    """Format a load number as a `load_id`, zero-padded so that ids sort in numeric order."""
    return f"{number:08d}"


def next_load_id(table: Table) -> str:
    """Return the id that follows the table's latest non-empty numbered load."""
    table.stored()
    return format_load_id(max(map(int, table.load_ids()), default=0) + 1)


class Ledger:
    """A table of the keys of processed objects or other inputs, partitioned by the `by` columns and load id.

    A job writes its outputs under a load id and records the load here as its last step. An interrupted
    load is missing from the ledger, so it is rerun and overwrites the output of the failed attempt.
    The `bookmarks` table lists the fully processed input files; see `unread_input`.
    """

    def __init__(
        self, lake: Lake, name: str, key: str = "object_key", by: Sequence[str] = ()
    ) -> None:
        self._table = lake.table(name, [*by, LOAD_ID])
        self._key = key
        self._by = by
        self.bookmarks = self._table.beside("bookmarks", [LOAD_ID])

    def has_load(self, load_id: str) -> bool:
        """Return whether any object is recorded under this load."""
        return self._table.stored() is not None and load_id in self._table.load_ids()

    def next_load_id(self) -> str:
        """Return the id that follows the last recorded load."""
        return next_load_id(self._table)

    def unseen_keys(self, objects_df: DataFrame, load_id: str) -> DataFrame:
        """Return the keys no other load has processed. The ledger is prefiltered to limit the shuffle."""
        keys_df = objects_df.select(self._key)
        ledger_df = self._table.stored()
        if ledger_df is None:
            return keys_df
        processed_df, _ = split_by_keys(
            ledger_df.filter(F.col(LOAD_ID) != load_id), keys_df
        )
        return keys_df.join(processed_df, self._key, "anti")

    def unseen(self, objects_df: DataFrame, load_id: str) -> DataFrame:
        """Return the objects no other load has processed. Only their keys are joined with the ledger."""
        if self._table.stored() is None:
            return objects_df.drop(INPUT_FILE)
        return filter_by_keys(objects_df, self.unseen_keys(objects_df, load_id))

    def record(self, objects_df: DataFrame, load_id: str) -> None:
        """Record the objects as processed, marking the load as complete."""
        self._table.add(objects_df.select(self._key, *self._by), load_id)
