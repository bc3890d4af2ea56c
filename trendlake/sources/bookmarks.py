"""File-level bookmarks that let incremental jobs read only new input files.

The ledger determines which objects a load ingests, but checking it requires reading the object keys from
every input file. A bookmark marks a file as fully processed by the job. It is written after the load
finishes and is only an optimization: a file without a bookmark is simply scanned again.

Jobs that may need to revisit old rows maintain a file index instead, which records where those rows are.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.operators.joins import INPUT_FILE, filter_by_files
from trendlake.session import ensure_parallelism
from trendlake.sources.inputs import list_input, read_input, with_input_file
from trendlake.sources.ledger import Ledger, next_load_id
from trendlake.sources.table import LOAD_ID, Table


@contextmanager
def unread_input(
    ledger: Ledger, data_dir: str, name: str, load_id: str, scope: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield the rows of input files that have no bookmark, and bookmark the files if the block succeeds.

    The block must process every row that the job will ever need from these files. If it filters them, pass
    the filter values, such as a list of regions, as `scope`. Bookmarks from other scopes are ignored. A file
    is read again if its size or modification time has changed.

    A load that is already in the ledger is a rerun. It ignores bookmarks and reads every file, because it
    must see all the rows it originally ingested, even if another load has since bookmarked those files.
    """
    spark = ledger.bookmarks.spark
    bookmarks_df = ledger.bookmarks.stored()
    # List files before planning the scan, so a file arriving in between is not bookmarked without being read.
    files_df = list_input(spark, data_dir, name).withColumn(
        "scope", F.lit(",".join(sorted(scope)))
    )
    input_df = with_input_file(read_input(spark, data_dir, name))
    if bookmarks_df is not None and not ledger.has_load(load_id):
        files_df = files_df.join(
            bookmarks_df.filter(F.col(LOAD_ID) != load_id), files_df.columns, "anti"
        )
        input_df = filter_by_files(input_df, files_df)
    yield ensure_parallelism(input_df)
    ledger.bookmarks.add(files_df, load_id)


def index_input(
    index_table: Table,
    data_dir: str,
    name: str,
    keys: Sequence[str],
    *aggregations: Column
) -> DataFrame:
    """Update the file index and return `n_rows` and `aggregations`, grouped by `input_file` and `keys`.

    Only new or modified files are scanned. Results for the rest come from `index_table`, which is
    partitioned by load. Deleted files are excluded.
    """
    files_df = list_input(index_table.spark, data_dir, name)
    index_df = index_table.stored()
    new_files_df = files_df
    input_df = with_input_file(read_input(index_table.spark, data_dir, name))
    if index_df is not None:
        new_files_df = files_df.join(index_df, files_df.columns, "anti")
        input_df = filter_by_files(input_df, new_files_df)
    if index_df is None or not new_files_df.isEmpty():
        file_stats_df = input_df.groupBy(INPUT_FILE, *keys).agg(
            F.count("*").alias("n_rows"), *aggregations
        )
        index_df = index_table.add(
            new_files_df.join(file_stats_df, INPUT_FILE, "left"),
            next_load_id(index_table),
        )
    return index_df.join(files_df, files_df.columns, "semi").filter(F.col("n_rows") > 0)
