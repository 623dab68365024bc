"""A merge-on-read Parquet table with idempotent upserts."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod

from evenlend.operators.ordering import get_top_k_per_group
from evenlend.runtime import collect_bounded, create_small_df
from evenlend.sources import files
from evenlend.sources.tables import to_ddl

# Maps each bucket's directory name to its snapshot directory followed by its delta directories.
Parts = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class KeyedTable:
    """A table with unique, non-null keys, hash-bucketed by key. Each bucket is stored as a snapshot plus deltas.

    An upsert writes only the incoming rows to a new directory, then commits that directory to the manifest. A failure
    between the two steps leaves the table unchanged. Each upsert has a batch ID, and IDs that were already applied
    are skipped, so a restarted job can safely replay its input. A bucket is compacted into a new snapshot once it has
    ``max_changes`` deltas. ``n_buckets`` is fixed at the first write and defaults to Spark's default parallelism.
    Files are never deleted here; directories that the manifest no longer references can be expired. Concurrent
    writers are not supported.
    """

    spark: SparkSession
    folder: str
    columns: Mapping[str, str]
    keys: Sequence[str]
    max_changes: int = 8
    n_buckets: int | None = None

    def applied(self) -> list[str]:
        """Return the IDs of the batches applied so far, in commit order."""
        return self._manifest()["applied"]

    def upsert(self, df: DataFrame, batch_id: str, *extra_batch_ids: str) -> bool:
        """Replace rows with matching keys and insert the rest.

        The batch IDs identify the inputs that produced ``df``. If all were already applied, do nothing and return False.
        """
        manifest = self._manifest()
        applied_ids = list(
            dict.fromkeys([*manifest["applied"], batch_id, *extra_batch_ids])
        )
        if applied_ids == manifest["applied"]:
            return False
        manifest = self._commit(
            df.select(*self.columns), manifest | {"applied": applied_ids}
        )
        if to_compact := {
            bucket: parts
            for bucket, parts in manifest["parts"].items()
            if len(parts) > self.max_changes
        }:
            retained_parts = {
                bucket: parts
                for bucket, parts in manifest["parts"].items()
                if bucket not in to_compact
            }
            self._commit(
                self._current(to_compact), manifest | {"parts": retained_parts}
            )
        return True

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If ``matching`` is given, filter to its keys and scan only their buckets."""
        manifest = self._manifest()
        if matching is None:
            return self._current(manifest["parts"])
        buckets = matching.select(self._bucket(manifest["n_buckets"])).distinct()
        bucket_dirs = [
            f"bucket={bucket_id}"
            for (bucket_id,) in collect_bounded(
                buckets, manifest["n_buckets"], "buckets"
            )
        ]
        versions = self._scan(
            {bucket: manifest["parts"].get(bucket, []) for bucket in bucket_dirs}
        )
        return self._newest(versions.join(matching.distinct(), list(self.keys), "semi"))

    def _current(self, parts: Parts) -> DataFrame:
        snapshots = self._scan(
            {bucket: part_dirs[:1] for bucket, part_dirs in parts.items()}
        ).select(*self.columns)
        deltas = self._scan(
            {bucket: part_dirs[1:] for bucket, part_dirs in parts.items()}
        )
        return self._newest(deltas).unionByName(
            snapshots.join(deltas, list(self.keys), "anti")
        )

    def _scan(self, parts: Parts) -> DataFrame:
        schema = f"{to_ddl(self.columns)}, version int, attempt string, bucket int"
        paths = [
            f"{self.folder}/{part}/{bucket}"
            for bucket, part_dirs in parts.items()
            for part in part_dirs
        ]
        if not paths:
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        return get_top_k_per_group(
            versions, self.keys, [desc("version")], 1, "_age"
        ).select(*self.columns)

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(
            F.hash(*(col(key).cast(self.columns[key]) for key in self.keys)),
            lit(n_buckets),
        )

    def _commit(self, df: DataFrame, manifest: dict[str, Any]) -> dict[str, Any]:
        """Write ``df`` as a new part, then write and return the updated manifest."""
        part = f"version={len(manifest['applied'])}/attempt={uuid.uuid4().hex}"
        n_buckets = manifest["n_buckets"]
        bucketed = df.withColumn("bucket", self._bucket(n_buckets)).repartitionById(
            n_buckets, "bucket"
        )
        bucketed.write.partitionBy("bucket").parquet(f"{self.folder}/{part}")
        bucket_dirs = (
            name
            for name in files.children(self.spark, f"{self.folder}/{part}")
            if name.startswith("bucket=")
        )
        parts = manifest["parts"] | {
            bucket: [*manifest["parts"].get(bucket, []), part] for bucket in bucket_dirs
        }
        files.write_document(
            self.spark, self._manifest_path, manifest | {"parts": parts}
        )
        return manifest | {"parts": parts}

    @property
    def _manifest_path(self) -> str:
        return f"{self.folder}/_manifest.json"

    def _manifest(self) -> dict[str, Any]:
        if files.exists(self.spark, self._manifest_path):
            return files.read_document(self.spark, self._manifest_path)
        return {
            "applied": [],
            "n_buckets": self.n_buckets or self.spark.sparkContext.defaultParallelism,
            "parts": {},
        }
