"""Star schema for the warehouse: a narrow snapshot fact table and a deduplicated video profile dimension.

A video's descriptive attributes make up most of a snapshot and rarely change. Each distinct combination
is a profile, with an immutable sequence number within its video. Both tables are bucketed by video, so
joining them to each other or to a new load does not shuffle the stored data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.joins import join_lookup
from trendlake.operators.segments import with_row_number
from trendlake.plans.cleansing import to_history_schema, filter_regions
from trendlake.schemas import CLEANSED_REGIONS
from trendlake.session import Steps, run_concurrently
from trendlake.sources.bucketed import resolve_bucketed_table
from trendlake.sources.formats import BucketSpec
from trendlake.sources.inputs import read_input
from trendlake.sources.lake import Lake
from trendlake.sources.ledger import format_load_id, next_load_id
from trendlake.sources.table import LOAD_ID, Table

PROFILE_KEY = ("video_id", "profile_no")
PROFILE_COLUMNS = (
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "tags",
    "thumbnail_link",
    "description",
)

# A bucketed join runs one task per bucket. By default, the first load creates one bucket per this many rows.
ROWS_PER_BUCKET = 10_000_000
_MIN_BUCKETS, _MAX_BUCKETS = 8, 1 << 16

# Skew threshold: the maximum number of fact-profile pairs per video that its bucket's task may process.
MAX_PAIRS_PER_VIDEO = 100_000_000


def _profile_hash() -> Column:
    return F.unhex(
        F.sha2(F.to_json(F.struct("video_id", *PROFILE_COLUMNS)), 256)
    ).alias("profile_hash")


def compute_bucket_count(n_rows: int) -> int:
    """Return a power-of-two bucket count, so that Spark can also join tables whose bucket counts differ."""
    return min(
        max(1 << (n_rows // ROWS_PER_BUCKET).bit_length(), _MIN_BUCKETS), _MAX_BUCKETS
    )


@dataclass(frozen=True)
class Star:
    """The fact and dimension tables, plus a table for rows without a video id. All are append-only."""

    facts: Table
    profiles: Table
    unkeyed: Table

    @classmethod
    def of(cls, lake: Lake, n_buckets: int) -> "Star":
        """Return the lake's star schema. Existing tables keep their bucket count."""
        requested_spec = BucketSpec("video_id", n_buckets, PROFILE_KEY)
        profiles = resolve_bucketed_table(
            lake.table("video_profiles", [LOAD_ID]), requested_spec
        )
        facts = resolve_bucketed_table(
            lake.table("snapshot_facts", [LOAD_ID]), profiles.buckets
        )
        return cls(facts, profiles, lake.table("snapshots_without_video", [LOAD_ID]))

    def known_profiles(self, rows: DataFrame) -> DataFrame | None:
        """Return the stored profile keys and hashes for the videos in `rows`. Only `rows` is shuffled."""
        stored = self.profiles.stored()
        if stored is None:
            return None
        video_ids = rows.select("video_id").distinct()
        return stored.join(video_ids, "video_id", "semi").select(
            *PROFILE_KEY, "profile_hash"
        )

    def _add_profiles(self, rows: DataFrame, load_no: int, steps: Steps) -> DataFrame:
        """Append new profiles, and return a lookup from profile hash to profile number for this load."""
        deduplicated = rows.groupBy("video_id", *PROFILE_COLUMNS).agg(
            F.min("loaded_at").alias("first_loaded_at")
        )
        incoming = deduplicated.select("*", _profile_hash())
        existing = self.known_profiles(rows)
        if existing is None:
            existing = incoming.select(
                "video_id", F.lit(0).alias("profile_no"), "profile_hash"
            ).limit(0)
        else:
            existing = steps.store(existing)
        max_profile_no = existing.groupBy("video_id").agg(
            F.max("profile_no").alias("n_taken")
        )
        incoming = join_lookup(
            incoming.join(existing, "profile_hash", "anti"),
            max_profile_no,
            ["video_id"],
            "left",
        )
        ranked = with_row_number(
            steps.store(incoming),
            "video_id",
            ["first_loaded_at", *PROFILE_COLUMNS],
            "place",
        )
        new_profiles = ranked.select(
            "video_id",
            (F.coalesce("n_taken", F.lit(0)) + F.col("place"))
            .cast("int")
            .alias("profile_no"),
            *PROFILE_COLUMNS,
            "profile_hash",
            F.lit(load_no).alias("first_load_no"),
            "first_loaded_at",
        )
        # Never overwrite profiles, even on a rerun: facts from another load may already reference them.
        profile_load_id = next_load_id(self.profiles)
        inserted = self.profiles.add(
            new_profiles, profile_load_id, rebalance=False
        ).filter(F.col(LOAD_ID) == profile_load_id)
        return existing.unionByName(inserted.select(*existing.columns)).drop("video_id")

    def load(self, statistics: DataFrame, load_no: int) -> None:
        """Append cleansed rows as one load, unless that load already exists. Facts are written last."""
        load_id = format_load_id(load_no)
        has_video_id = F.coalesce(F.col("video_id") != "", F.lit(False))
        stored = self.facts.stored()
        if (
            stored is not None
            and not stored.filter(F.col("load_no") == load_no).isEmpty()
        ):
            return
        keyed_rows = statistics.filter(has_video_id)
        with Steps() as steps:
            profile_lookup, _ = run_concurrently(
                self.facts.spark,
                lambda: self._add_profiles(keyed_rows, load_no, steps),
                lambda: self.unkeyed.add(statistics.filter(~has_video_id), load_id),
            )
            fact_rows = keyed_rows.select(
                "*", _profile_hash(), F.lit(load_no).alias("load_no")
            ).drop(*PROFILE_COLUMNS)
            facts = fact_rows.join(profile_lookup, "profile_hash").drop("profile_hash")
            self.facts.add(facts, load_id, rebalance=False)

    def snapshots(self, max_pairs: int = MAX_PAIRS_PER_VIDEO) -> DataFrame:
        """Join each fact to its profile using a bucketed join.

        If any video exceeds `max_pairs`, fall back to a shuffle join to spread the skewed key across tasks.
        """
        facts, profiles = (
            table.read().drop(LOAD_ID) for table in (self.facts, self.profiles)
        )
        pair_counts = facts.groupBy("video_id").agg(
            (F.count("*") * F.max("profile_no")).alias("n_pairs")
        )
        if not pair_counts.filter(F.col("n_pairs") > max_pairs).isEmpty():
            return join_lookup(facts, profiles, PROFILE_KEY)
        # A second equi-join key would make Spark shuffle on both keys. A range predicate keeps the bucketed join.
        candidates = facts.join(
            profiles.withColumnRenamed("profile_no", "candidate"), "video_id"
        )
        return candidates.filter(
            F.expr("profile_no BETWEEN candidate AND candidate")
        ).drop("candidate")


def load_star_warehouse(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    regions: Sequence[str] = CLEANSED_REGIONS,
    load_no: int = 2,
    n_buckets: int | None = None,
) -> DataFrame:
    """Load the snapshot facts and the video profile dimension, both bucketed by video, and join them.

    The cleansed history is load 1, and the landed rows of the selected regions are load `load_no`.
    """
    history = read_input(spark, data_dir, "video_statistics")
    star = Star.of(
        lake or Lake.scratch(spark), n_buckets or compute_bucket_count(history.count())
    )
    star.load(history, 1)
    star.load(
        to_history_schema(
            filter_regions(read_input(spark, data_dir, "raw_statistics"), regions)
        ),
        load_no,
    )
    return star.snapshots().select(
        "load_no",
        "region",
        "trending_date",
        *PROFILE_KEY,
        *PROFILE_COLUMNS,
        "views",
        "loaded_at",
    )
