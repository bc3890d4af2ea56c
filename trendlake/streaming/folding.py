"""Merge-on-read tables that apply streaming updates without a rewrite for every micro-batch.

Each micro-batch is aggregated by key and appended to `<name>_deltas`, which is periodically compacted into
the base table `<name>_folded`. Readers query the view `<name>`, which merges both, so each micro-batch is
visible immediately.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.sources import catalog
from trendlake.sources.storage import Storage
from trendlake.sources.table import LOAD_ID, Table

# Compact the deltas when their count or the age of the oldest reaches these limits, to keep the view cheap.
FOLD_EVERY = 24
FOLD_AFTER_SECONDS = 24 * 3600


def max_row_aggregates(
    columns: Sequence[str], keys: Sequence[str], order_by: Sequence[str]
) -> dict[str, str]:
    """Build SQL aggregates that select each key's greatest row by `order_by`, with other columns as tiebreakers."""
    value_cols = [
        *order_by,
        *(name for name in columns if name not in (*keys, *order_by)),
    ]
    return {name: f"max(struct({', '.join(value_cols)})).{name}" for name in value_cols}


@dataclass(frozen=True)
class FoldedTable:
    """A base table plus the aggregated micro-batches (deltas) that have not been merged into it yet.

    `aggregates` maps each non-key column to the SQL expression that aggregates it per key. Duplicate
    rows must not affect the result, so that every step can be retried after a failure.
    """

    table: Table
    deltas: Table
    keys: Sequence[str]
    aggregates: Mapping[str, str]

    @classmethod
    def of(
        cls, table: Table, keys: Sequence[str], aggregates: Mapping[str, str]
    ) -> "FoldedTable":
        """Register the base and deltas tables and a view named after `table`, which must have a declared schema."""
        deltas = replace(
            table.beside("deltas", [LOAD_ID]), declared_schema=table.declared_schema
        )
        folded_table = cls(
            replace(table, name=f"{table.name}_folded"), deltas, keys, aggregates
        )
        for backing_table in (folded_table.table, deltas):
            if backing_table.stored() is None:
                backing_table.register()
        catalog.create_view_from_sql(
            table.spark, table.name, folded_table._current_rows_sql()
        )
        return folded_table

    def _current_rows_sql(self) -> str:
        """Build the view's query, which re-aggregates only the base rows whose keys appear in the deltas."""
        keys_sql = ", ".join(self.keys)
        columns = [*self.keys, *self.aggregates]
        select_exprs = (
            f"coalesce({c}, '') AS {c}" if c in self.table.partition_by else c
            for c in columns
        )
        aggregates_sql = ", ".join(
            f"{sql} AS {name}" for name, sql in self.aggregates.items()
        )
        return f"""
            WITH stored AS (SELECT {", ".join(select_exprs)} FROM {self.table.name}),
                 pending AS (SELECT {", ".join(columns)} FROM {self.deltas.name})
            SELECT * FROM stored ANTI JOIN pending USING ({keys_sql})
            UNION ALL
            SELECT {keys_sql}, {aggregates_sql}
            FROM (SELECT * FROM stored SEMI JOIN pending USING ({keys_sql}) UNION ALL SELECT * FROM pending)
            GROUP BY {keys_sql}"""

    def _combine(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        agg_exprs = (F.expr(sql).alias(name) for name, sql in self.aggregates.items())
        return existing_df.unionByName(incoming_df).groupBy(*self.keys).agg(*agg_exprs)

    def add(self, batch: DataFrame, load_id: str) -> None:
        """Write a micro-batch. The cost depends only on its size unless it triggers a compaction."""
        if not self.table.has_files():
            self.table.merge(batch, self.keys, self._combine)
            return
        self.deltas.add(self._combine(batch.limit(0), batch), load_id)
        load_ids = self.deltas.load_ids()
        storage = Storage(self.deltas.spark, self.deltas.path)
        if len(load_ids) >= FOLD_EVERY or (
            load_ids and storage.age(f"{LOAD_ID}={load_ids[0]}") >= FOLD_AFTER_SECONDS
        ):
            self.fold()

    def fold(self) -> DataFrame:
        """Compact all deltas into the base table and return its rows."""
        deltas_df = self.deltas.stored()
        if self.deltas.has_files():
            self.table.merge(deltas_df.drop(LOAD_ID), self.keys, self._combine)
            self.deltas.write(deltas_df.limit(0), "overwrite")
        return self.table.read()
