"""Ratings bucketed by normalized key, so that joining minutes to them doesn't shuffle the ratings.

Adaptive query execution only handles skew when both sides of a join are shuffled, and the bucketed
side is not. Hot keys are therefore detected from a sample of the minutes. Their few ratings are
broadcast, and their minutes go through the bucketed join with salted keys that match nothing.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.operators.joins import join_by_key
from airtime.operators.ranking import first_row_per_key
from airtime.operators.ratings import RATING_KEY, RATING_VALUES, keyed_ratings
from airtime.scratch import materialize
from airtime.sources.schemas import SOURCE_SCHEMAS
from airtime.sources.store import COMPRESSION, create_empty_df

# A key is hot once it has this fraction of an average bucket's rows. This bounds the hot key count.
_HOT_BUCKET_SHARE = 0.5
_SAMPLE, _LEAST_SIGHTINGS = 0.01, 10


@dataclass(frozen=True)
class BucketedRatings:
    """Ratings deduplicated to one row per join key, stored in sorted Parquet buckets at ``path``.

    Ratings for ``outdated_days`` are stale and must be read from another source.
    """

    spark: SparkSession
    path: str
    buckets: int
    outdated_days: tuple[str, ...] = ()

    def write(self, audience: DataFrame) -> BucketedRatings:
        """Write ratings to a new folder, one file per bucket. Rows with a null key are dropped."""
        ratings = keyed_ratings(audience).dropna(subset=RATING_KEY)
        deduped = first_row_per_key(
            ratings, RATING_KEY, list(map(F.asc_nulls_last, sorted(RATING_VALUES)))
        )
        writer = deduped.repartition(self.buckets, *RATING_KEY).write
        writer = writer.bucketBy(self.buckets, *RATING_KEY).sortBy(*RATING_KEY)
        writer.saveAsTable(
            self._name, "parquet", path=self.path, compression=COMPRESSION
        )
        return self

    def rows(self) -> DataFrame:
        """Read the ratings, registering them in the session catalog so Spark uses the bucketing."""
        schema = keyed_ratings(
            create_empty_df(self.spark, SOURCE_SCHEMAS["audience_minutes"])
        ).schema
        key = ", ".join(RATING_KEY)
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        return self.spark.table(self._name)

    def attach_to(self, minutes: DataFrame) -> DataFrame:
        """Left join ratings on ``RATING_KEY``, adding ``RATING_VALUES`` and ``is_rated``."""
        ratings = self.rows().select(
            *RATING_KEY, F.struct(*RATING_VALUES).alias("rating")
        )
        hot_keys, rating = self._hot_keys(minutes), F.col("rating")
        if not hot_keys.isEmpty():
            hot_ratings = ratings.join(F.broadcast(hot_keys), RATING_KEY, "left_semi")
            hot_keys = materialize(
                hot_keys.join(hot_ratings, RATING_KEY, "left"), "hot-ratings"
            )
            lookup_cols = [F.struct(rating).alias("hot")]
            minutes = join_by_key(
                minutes, F.broadcast(hot_keys), RATING_KEY, "left", lookup_cols
            )
            # The partition ID spreads out duplicates of a hit and is stable across task retries.
            salt = F.concat_ws("/", F.spark_partition_id(), "hit_id")
            is_cold = F.isnull("hot")
            salted_keys = {
                "rated_territory": F.when(is_cold, F.col("rated_territory")),
                "rated_channel": F.when(is_cold, F.col("rated_channel")).otherwise(
                    salt
                ),
            }
            minutes, rating = minutes.withColumns(salted_keys), F.coalesce(
                rating, "hot.rating"
            )
        values = {name: rating[name] for name in RATING_VALUES} | {
            "is_rated": rating.isNotNull()
        }
        return minutes.join(ratings, RATING_KEY, "left").withColumns(values)

    def claimed_by(self, minutes: DataFrame) -> DataFrame:
        """Return ratings matching ``minutes`` as audience rows. Only distinct keys are shuffled."""
        keys = minutes.select(*RATING_KEY).dropna().distinct()
        column_mapping = {"rated_territory": "territory", "rated_channel": "channel"}
        return (
            self.rows()
            .join(keys, RATING_KEY, "left_semi")
            .withColumnsRenamed(column_mapping)
        )

    @property
    def _name(self) -> str:
        return f"bucketed_ratings_{hashlib.sha256(self.path.encode()).hexdigest()[:16]}"

    def _hot_keys(self, minutes: DataFrame) -> DataFrame:
        counts = (
            minutes.select(*RATING_KEY)
            .sample(_SAMPLE, seed=0)
            .groupBy(*RATING_KEY)
            .count()
        )
        counts = materialize(counts, "rating-keys")
        avg_bucket_size = (counts.agg(F.sum("count")).first()[0] or 0) / self.buckets
        is_hot = F.col("count") >= max(
            _HOT_BUCKET_SHARE * avg_bucket_size, _LEAST_SIGHTINGS
        )
        return counts.filter(is_hot).select(*RATING_KEY)
