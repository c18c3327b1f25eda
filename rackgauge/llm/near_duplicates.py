"""Cluster near-duplicate documents using SuperMinHash, LSH banding, verification and union-find.

Documents that match in a band share a *bucket*. Every pair in a bucket is either compared or
already known to be connected, but candidate pairs are never materialised. Comparisons run in
*tiles* of bounded size, and each task returns only the edges that its union-find needed:

1. Buckets with the same minimum id, their *pivot*, share tiles. This fully resolves those that fit
   into one tile, and connects most of a large cluster through its pivot.
2. In the remaining buckets, only members outside the largest component must still be compared with
   all the others. The cost of a large duplicate cluster is therefore its size times the number of
   these external members, rather than quadratic in its size.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackgauge.llm.arrays import DisjointSets, Ragged, run_start_mask
from rackgauge.llm.runtime import (
    make_arrow_udf,
    bloom_prefilter,
    shard_count,
    hash_shard,
    store,
    summary,
    utf8,
)
from rackgauge.llm.superminhash import band_keys, compute_signatures
from rackgauge.llm.words import shingle_sets
from rackgauge.operators.components import connected_components

_SKETCH_SCHEMA = "n_shingles long, digest binary, buckets array<long>"
# Bounds on the target number of documents per tile, regardless of document length.
_FEWEST_PER_TILE, _MOST_PER_TILE = 2, 1024


@dataclass(frozen=True)
class NearDuplicates:
    """Links documents whose word shingle sets have a Jaccard index of at least ``min_similarity``.

    Every edge is verified on the full sets. A pair with index ``s`` shares no band, and so can be
    missed, with probability at most ``(1 - s ** band_size) ** n_bands``: by default 3 in a million
    at the threshold, and far less above it. A task compares ``tile_bytes`` of text at a time.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    n_bands: int = 32
    band_size: int = 5
    tile_bytes: int = 2 * 2**20

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

        ``component_id`` is the minimum id in the connected component, and that document is kept.
        Texts without words and rows with a null id are never matched and are kept. Rows with the
        same id are treated as one document that has the edges of all their texts.
        """
        texts = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
        sketches = store(self._sketches(texts), "sketches")
        valid_sketches = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        min_aggs = (F.min(name).alias(name) for name in ("doc_id", "weight", "buckets"))
        distinct_sets = summary(valid_sketches.groupBy("digest").agg(*min_aggs), "sets")
        canonical_ids = distinct_sets.select("digest", F.col("doc_id").alias("root"))
        exact_match_edges = valid_sketches.join(canonical_ids, "digest").select(
            "doc_id", "root"
        )

        members = _bucket_members(distinct_sets)
        pivot_groups = members.select("pivot", "doc_id", "weight").distinct()
        sizes = summary(
            pivot_groups.groupBy("pivot").agg(self._n_tiles().alias("n_tiles")), "tiles"
        )
        edges = self._verify(
            _assign_pivot_tiles(pivot_groups.join(sizes, "pivot")), texts
        )
        components = connected_components(edges.union(exact_match_edges))

        split_pivots = sizes.filter(F.col("n_tiles") > 1)
        if not split_pivots.isEmpty():
            unresolved = _with_component(
                members.join(split_pivots, "pivot", "semi"), components
            )
            edges = self._verify(
                self._tiles_for_outsiders(summary(unresolved, "unsettled")), texts
            )
            components = connected_components(components.union(edges))

        clustered = _with_component(sketches.select("doc_id", "n_shingles"), components)
        return clustered.withColumn(
            "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
        )

    def keep_one_of_each(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, then deduplicate by id and text. Columns are unchanged."""
        duplicate_ids = self.groups(docs).filter(~F.col("kept")).select("doc_id")
        canonical_docs = docs.join(
            duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "anti"
        )
        return canonical_docs.dropDuplicates(["doc_id", "text"])

    def _sketches(self, texts: DataFrame) -> DataFrame:
        def sketch_batch(batch: pa.Array) -> pa.Array:
            sets = shingle_sets(batch, self.shingle_words)
            keys = band_keys(
                compute_signatures(sets, self.n_bands * self.band_size), self.n_bands
            )
            buckets = Ragged(
                keys.ravel(), np.arange(len(sets) + 1) * self.n_bands
            ).to_lists()
            digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
            field_names = ["n_shingles", "digest", "buckets"]
            return pa.StructArray.from_arrays(
                [sets.lengths, digests, buckets], field_names
            )

        weight = F.greatest(F.length("text"), F.lit(self.tile_bytes // _MOST_PER_TILE))
        return texts.select(
            "doc_id",
            F.least(weight, F.lit(self.tile_bytes // _FEWEST_PER_TILE)).alias("weight"),
            make_arrow_udf(texts.sparkSession, sketch_batch, _SKETCH_SCHEMA)(
                "text"
            ).alias("sketch"),
        ).select("doc_id", "weight", "sketch.*")

    def _n_tiles(self, condition: Column | bool = True) -> Column:
        return F.ceil(
            F.sum(F.when(F.lit(condition), F.col("weight"))) / self.tile_bytes
        )

    def _tiles_for_outsiders(self, members: DataFrame) -> DataFrame:
        """Build tiles that compare each external member of a bucket with all other members.

        A member is external if it is outside the bucket's largest component, the ``host``. Each
        host's external and internal members are partitioned separately. A tile pairs two
        partitions, at least one of which is external.
        """
        largest = F.max_by("component_id", F.struct("count", "component_id")).alias(
            "host"
        )
        counts = members.groupBy("bucket", "component_id").count().groupBy("bucket")
        hosts = counts.agg(largest, F.count("*").alias("n_components")).filter(
            "n_components > 1"
        )
        candidates = members.join(summary(hosts, "hosts"), "bucket")
        candidates = candidates.select(
            "host", "doc_id", "component_id", "weight"
        ).distinct()

        is_external = F.col("component_id") != F.col("host")
        sizes = candidates.groupBy("host").agg(
            self._n_tiles(is_external), self._n_tiles(~is_external)
        )
        sizes = summary(sizes.toDF("host", "outer", "inner"), "tiles")
        n_external = F.col("outer")
        n_internal = F.col("inner")
        internal_part = n_external + hash_shard(n_internal, "doc_id")
        part = F.when(is_external, hash_shard(n_external, "doc_id")).otherwise(
            internal_part
        )
        n_parts_to_compare = F.when(is_external, n_external + n_internal).otherwise(
            n_external
        )
        return (
            candidates.join(sizes, "host")
            .withColumn(
                "other", F.explode(F.sequence(F.lit(0), n_parts_to_compare - 1))
            )
            .filter(part != F.col("other"))
            .withColumn(
                "tile",
                F.xxhash64("host", F.least(part, "other"), F.greatest(part, "other")),
            )
        )

    def _verify(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Return verified edges between the ``component_id``s of the documents in each ``tile``."""
        tiles = summary(
            tiles.select("tile", "doc_id", "component_id", "weight"), "tile-members"
        )
        n_shards = shard_count(tiles, F.col("weight"), self.tile_bytes)
        candidates = bloom_prefilter(texts, tiles, "doc_id")
        tile_texts = tiles.drop("weight").join(candidates, "doc_id").distinct()
        shards = tile_texts.withColumn("shard", hash_shard(n_shards, "tile")).groupBy(
            "shard"
        )
        edges = shards.applyInArrow(
            lambda shard: self._link_tiles(shard), "node long, root long"
        )
        return summary(edges, "links")

    def _link_tiles(self, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("tile", "ascending"), ("doc_id", "ascending")])
        sets = shingle_sets(shard["text"], self.shingle_words)
        rows = np.flatnonzero(sets.lengths)
        tiles, labels = (
            shard[name].to_numpy()[rows] for name in ("tile", "component_id")
        )
        roots = labels.copy()
        for start, end in pairwise([*np.flatnonzero(run_start_mask(tiles)), len(rows)]):
            roots[start:end] = self._unite_similar(
                sets.take(rows[start:end]), labels[start:end]
            )
        return pa.table(
            {"node": labels[roots != labels], "root": roots[roots != labels]}
        )

    def _unite_similar(self, sets: Ragged, labels: np.ndarray) -> np.ndarray:
        """Return the minimum label in each set's component, skipping already connected pairs."""
        numer, denom = (
            Fraction(self.min_similarity).limit_denominator(10_000).as_integer_ratio()
        )
        unique_labels, nodes = np.unique(labels, return_inverse=True)
        shingles, codes = np.unique(sets.values, return_inverse=True)
        sets, sizes = Ragged(codes, sets.offsets), sets.lengths
        components = DisjointSets(len(unique_labels))
        in_row = np.zeros(len(shingles), bool)
        for row, size in enumerate(sizes[:-1]):
            roots = components.roots[nodes]
            could_match = (
                np.minimum(sizes, size) * denom >= np.maximum(sizes, size) * numer
            )
            candidates = row + np.flatnonzero(
                (could_match & (roots != roots[row]))[row:]
            )
            if len(candidates):
                other_sets = sets.take(candidates)
                in_row[sets[row]] = True
                overlap = np.add.reduceat(
                    in_row[other_sets.values], other_sets.offsets[:-1], dtype=np.int64
                )
                in_row[sets[row]] = False
                is_similar = (
                    overlap * denom >= (size + sizes[candidates] - overlap) * numer
                )
                components.unite(nodes[row], nodes[candidates[is_similar]])
        return unique_labels[components.roots[nodes]]


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members and ``pivot`` of each ``bucket`` that has more than one document."""
    entries = sketches.select("doc_id", "weight", F.explode("buckets").alias("bucket"))
    id_bounds = F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    collisions = (
        entries.groupBy("bucket").agg(*id_bounds).filter(F.col("pivot") < F.col("last"))
    )
    return summary(
        entries.join(summary(collisions.drop("last"), "buckets"), "bucket"), "members"
    )


def _assign_pivot_tiles(pivot_groups: DataFrame) -> DataFrame:
    """Hash-partition each pivot's documents into ``n_tiles``, replicating the pivot to each."""
    n_tiles = F.col("n_tiles")
    pivot_parts = F.when(
        F.col("doc_id") == F.col("pivot"), F.sequence(F.lit(0), n_tiles - 1)
    )
    parts = pivot_parts.otherwise(F.array(hash_shard(n_tiles, "doc_id")))
    tiled = pivot_groups.withColumn("part", F.explode(parts))
    return tiled.withColumns(
        {"tile": F.xxhash64("pivot", "part"), "component_id": F.col("doc_id")}
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("root", "doc_id")).drop("root")
