"""Find all fingerprints within a Hamming radius of each other using permuted block tables.

The method follows Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling". Each
fingerprint is split into ``radius + key_blocks`` blocks. Two that differ in at most ``radius`` bits
match in at least ``key_blocks`` whole blocks, so there is one table per combination of that many
key blocks, and only fingerprints that share a bucket in some table are compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackgauge.llm.arrays import DisjointSets, run_start_mask
from rackgauge.llm.runtime import (
    bloom_prefilter,
    prepare_workers,
    shard_count,
    hash_shard,
    store,
    summary,
)
from rackgauge.llm.simhash import N_BITS
from rackgauge.operators.components import connected_components

_SHARD_ROWS = 20_000
_ROWS_PER_COMPARISON = 64
# One node per distinct fingerprint. Its minimum doc_id comes first so that nodes sort by id.
_NODE_SCHEMA = "struct<doc_id: long, fingerprint: string>"
_MATCH_SCHEMA = f"node {_NODE_SCHEMA}, root {_NODE_SCHEMA}, n_matches long"


@dataclass(frozen=True)
class HammingSearch:
    """Exact Hamming radius search over hexadecimal fingerprints of ``n_bits`` bits.

    More ``key_blocks`` give smaller buckets but more tables. Fingerprints are deduplicated first.
    A bucket larger than ``part_size`` is partitioned, and each pair of partitions is compared in
    its own tile, so no task holds a large bucket and fingerprint pairs are never written out.

    The default radius recalls over 99% of the text pairs whose 5-word shingles have a Jaccard index
    of 0.8 or more. Its buckets cover about a tenth of all pairs, each of which is compared.
    """

    radius: int = 16
    key_blocks: int = 1
    n_bits: int = N_BITS
    part_size: int = 4096

    def __post_init__(self) -> None:
        if self.radius < 0 or not 0 < self.key_blocks <= self.n_bits // 4 - self.radius:
            raise ValueError(
                "radius + key_blocks blocks of at least four bits must fit in n_bits"
            )

    def with_neighbours(self, df: DataFrame) -> DataFrame:
        """Add ``n_near`` (the number of other rows within the radius) and ``component_id``.

        ``component_id`` is the minimum ``doc_id`` in the row's connected component. Duplicate rows
        count as neighbours. A row with a null id or fingerprint has no neighbours and forms its own
        component.
        """
        prepare_workers(df.sparkSession)
        join_key = F.when(F.col("doc_id").isNotNull(), F.col("fingerprint")).alias(
            "fingerprint"
        )
        keyed = store(df.select(join_key, F.struct("*").alias("row")), "fingerprints")
        aggs = F.min("row.doc_id").cast("long").alias("doc_id"), F.count("*").alias(
            "n_copies"
        )
        distinct = keyed.dropna(subset="fingerprint").groupBy("fingerprint").agg(*aggs)
        distinct = summary(distinct, "fingerprints")

        tiles = summary(self._tiles(distinct), "tiles")
        shard_id = hash_shard(shard_count(tiles, F.lit(1), _SHARD_ROWS), "tile")
        shards = tiles.withColumn("shard", shard_id).groupBy("shard")
        matches = summary(
            shards.applyInArrow(lambda shard: self._match(shard), _MATCH_SCHEMA),
            "matches",
        )
        match_counts = matches.groupBy("node").agg(
            F.sum("n_matches").alias("n_matches")
        )
        components = connected_components(matches.select("node", "root"))
        nodes = distinct.withColumn("node", F.struct("doc_id", "fingerprint"))
        neighbour_stats = (
            nodes.join(match_counts, "node", "left")
            .join(components, "node", "left")
            .select(
                "fingerprint",
                (F.zeroifnull("n_matches") + F.col("n_copies") - 1).alias("n_near"),
                F.coalesce("root.doc_id", "doc_id").alias("component_id"),
            )
        )

        n_near = F.zeroifnull("n_near")
        component_id = F.coalesce("component_id", "row.doc_id")
        row = (
            F.col("row")
            .withField("n_near", n_near)
            .withField("component_id", component_id)
        )
        joined = keyed.join(
            summary(neighbour_stats, "neighbours"), "fingerprint", "left"
        )
        return joined.select(row.alias("row")).select("row.*")

    def _tables(self) -> list[str]:
        """Return one hexadecimal bitmask per table, selecting that table's key blocks."""
        blocks = np.array_split(np.arange(self.n_bits), self.radius + self.key_blocks)
        masks = [sum(1 << bit for bit in block.tolist()) for block in blocks]
        return [
            f"{sum(key):0{self.n_bits // 4}x}"
            for key in combinations(masks, self.key_blocks)
        ]

    def _tiles(self, fingerprints: DataFrame) -> DataFrame:
        def build_bucket_key(table_index: int, mask: str) -> Column:
            digits = (
                F.expr(
                    f"int(conv(substring(fingerprint, {pos}, 1), 16, 10)) & {int(digit, 16)}"
                )
                for pos, digit in enumerate(mask, 1)
                if digit != "0"
            )
            return F.xxhash64(F.lit(table_index), *digits)

        keys = (build_bucket_key(*table) for table in enumerate(self._tables()))
        entries = fingerprints.select(
            "*", F.posexplode(F.array(*keys)).alias("table", "bucket")
        )
        collisions = summary(
            entries.groupBy("bucket").count().filter(F.col("count") > 1), "buckets"
        )
        n_parts = F.ceil(F.col("count") / self.part_size)
        part = hash_shard(n_parts, "fingerprint")
        other_part = F.col("other")
        tile_id = F.xxhash64(
            "bucket", F.least(part, other_part), F.greatest(part, other_part)
        )
        return (
            bloom_prefilter(entries, collisions, "bucket")
            .join(collisions, "bucket")
            .withColumn("other", F.explode(F.sequence(F.lit(0), n_parts - 1)))
            .withColumns(
                {"tile": tile_id, "side": F.signum(part - other_part).cast("byte")}
            )
            .select("tile", "side", "table", *fingerprints.columns)
        )

    def _match(self, shard: pa.Table) -> pa.Table:
        """Compare each tile's rows, counting a pair only in the first table where it collides."""
        shard = shard.sort_by([("tile", "ascending"), ("side", "ascending")])
        columns = ("tile", "side", "table", "doc_id", "n_copies")
        tiles, sides, tables, doc_ids, n_copies = (
            shard[name].to_numpy() for name in columns
        )
        bits = _as_integers(shard["fingerprint"].to_pylist())
        masks = _as_integers(self._tables())
        id_order = np.lexsort([*bits.T, doc_ids])
        is_first = run_start_mask(*bits[id_order].T)
        node_ids = np.empty_like(id_order)
        node_ids[id_order] = np.cumsum(is_first) - 1
        components = DisjointSets(len(node_ids))
        n_matches = np.zeros(len(node_ids), np.int64)

        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(tiles)), len(tiles)]
        ):
            earlier_masks = masks[: tables[start]]
            for pairs in self._near_pairs(
                bits[start:end], sides[start:end], earlier_masks
            ):
                left, right = pairs + start
                np.add.at(n_matches, left, n_copies[right])
                np.add.at(n_matches, right, n_copies[left])
                components.unite(node_ids[left], node_ids[right])
        nodes = shard.select(["doc_id", "fingerprint"]).to_struct_array()
        roots = nodes.take(id_order[is_first][components.roots[node_ids]])
        return pa.table({"node": nodes, "root": roots, "n_matches": n_matches}).filter(
            n_matches > 0
        )

    def _near_pairs(
        self, bits: np.ndarray, sides: np.ndarray, earlier_masks: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of a tile's row pairs within the radius that no earlier table contains."""
        words = bits.T.copy()
        n_left = np.count_nonzero(sides <= 0)
        first_right = np.count_nonzero(sides < 0)
        for lo in range(0, n_left, _ROWS_PER_COMPARISON):
            hi = min(lo + _ROWS_PER_COMPARISON, n_left)
            col_start = max(lo + 1, first_right)
            distances = np.zeros(
                (hi - lo, len(bits) - col_start), np.min_scalar_type(self.n_bits)
            )
            for word in words:
                distances += np.bitwise_count(word[lo:hi, None] ^ word[col_start:])
            match_indices = np.flatnonzero(distances <= self.radius)
            if not len(match_indices):
                continue
            pairs = np.array(np.divmod(match_indices, distances.shape[1])) + [
                [lo],
                [col_start],
            ]
            pairs = pairs.compress(pairs[0] < pairs[1], axis=1)
            for mask in earlier_masks:
                diff_bits = words.take(pairs[0], axis=1) ^ words.take(pairs[1], axis=1)
                pairs = pairs.compress((diff_bits & mask[:, None]).any(axis=0), axis=1)
                if not pairs.size:
                    break
            yield pairs


def _as_integers(fingerprints: list[str]) -> np.ndarray:
    packed = np.frombuffer(bytes.fromhex("".join(fingerprints)), np.uint64)
    return packed.reshape(len(fingerprints), -1)
