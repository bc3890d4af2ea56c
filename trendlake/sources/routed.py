"""Write a table and its quarantine table in a single pass over the input.

Two separate writes would compute the rows twice. Instead, one write routes them to two partitions of a
shared folder, each registered as a catalog table with its own schema. Both are updated in the same swap.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.sources.table import Table

# The first partition column of the shared table.
ROUTE_COLUMN = "route"


class Route(NamedTuple):
    """A destination table's name within the lake and its non-partition columns."""

    table: str
    columns: Sequence[str]


def routed_table(shared_table: Table, name: str) -> Table:
    """Return the table stored in the named route partition of a shared table."""
    database = shared_table.name.rpartition(".")[0]
    path = f"{shared_table.path}/{ROUTE_COLUMN}={name}"
    return Table(
        shared_table.spark, f"{database}.{name}", path, shared_table.partition_by[1:]
    )


def write_routed(
    df: DataFrame,
    is_valid: Column,
    valid_route: Route,
    invalid_route: Route,
    shared_table: Table,
    load_id: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write each row to one of two tables without a shuffle, and return both tables as read back.

    Overwrites both tables entirely, or only the given load if `load_id` is set.
    """
    if shared_table.partition_by[:1] != (ROUTE_COLUMN,):
        raise ValueError(
            f"{shared_table.name} is not partitioned by {ROUTE_COLUMN} first"
        )
    is_valid = F.coalesce(is_valid, F.lit(False))
    exprs = {name: F.when(is_valid, F.col(name)) for name in valid_route.columns}
    exprs |= {
        name: F.col(name) if name in exprs else F.when(~is_valid, F.col(name))
        for name in invalid_route.columns
    }
    exprs |= {
        name: F.col(name) for name in shared_table.partition_by if name in df.columns
    }
    exprs[ROUTE_COLUMN] = F.when(is_valid, valid_route.table).otherwise(
        invalid_route.table
    )
    routed_df = df.select(*(expr.alias(name) for name, expr in exprs.items()))
    if load_id is None:
        stored_df = shared_table.write(routed_df, "overwrite", rebalance=False)
    else:
        stored_df = shared_table.add(routed_df, load_id, rebalance=False)

    def register_and_read(route: Route) -> DataFrame:
        table = routed_table(shared_table, route.table)
        table.register(
            stored_df.select(
                *dict.fromkeys([*route.columns, *table.partition_by])
            ).schema
        )
        return table.read()

    return register_and_read(valid_route), register_and_read(invalid_route)
