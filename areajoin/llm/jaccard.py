"""An exact Jaccard self-join on word n-grams, implemented as a blocked sparse matrix product.

Given the document-shingle incidence matrix ``A``, ``A @ A.T`` holds every pairwise intersection size. Identical sets
are deduplicated to one row. Rows are grouped into blocks of bounded size, and bounds derived from the set sizes
prune the tiles of the product, and the rows within them, that cannot contain a link. Each pair of documents belongs
to exactly one tile, so links can be counted exactly without materializing the pairs.

A cluster of near-duplicates spanning many blocks produces a quadratic number of tiles. To find connected components,
the cluster is first linked within blocks, and tiles between documents that are already connected are then skipped.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from areajoin.llm.batches import lengths_to_offsets, apply_and_release_memory
from areajoin.llm.frames import (
    pack_input_columns,
    deduplicate_by_id,
    unpack_input_columns,
    text_or_empty,
)
from areajoin.llm.overlaps import link_tile
from areajoin.llm.prefixes import find_shared_prefixes
from areajoin.llm.shingles import over_sets
from areajoin.operators.graph import connected_components
from areajoin.plans.expressions import column
from areajoin.plans.joins import Measured, measure, size_aware_join
from areajoin.plans.lineage import materialize
from areajoin.plans.partitions import target_partition_count, ensure_parallelism
from areajoin.plans.workers import pickle_module_by_value

pickle_module_by_value(__name__)

# Number of differently seeded block assignments used to connect a large cluster.
_BLOCKING_ROUNDS = 2


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``n``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A-Z are lowercased. Text with fewer than ``n`` words forms one shingle.
    Null or blank text has no shingles and never matches. Shingles are compared by their 64-bit hashes.
    ``block_rows`` and ``entries_per_task`` limit the data held per task and do not affect the result.
    """

    n: int = 5
    threshold: float = 0.8
    id_column: str = "doc_id"
    text: str = "text"
    block_rows: int = 1024
    entries_per_task: int = 2_000_000

    def __post_init__(self):
        if (
            min(self.n, self.block_rows, self.entries_per_task) < 1
            or not 0 < self._ratio <= 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and the sizes must be at least 1"
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def components(self, docs_df: DataFrame, count_links: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and, with ``count_links``, ``n_links``.

        ``component_id`` is the lowest id in the document's connected component. The threshold is inclusive.
        ``n_links`` counts the other documents it links to, including exact duplicates, and requires computing
        every tile of a cluster.

        Ids must be integers. Rows are deduplicated by id, keeping the greatest text in sort order, and rows with a
        null id are dropped. Other columns are ignored, and empty input returns an empty result.
        """
        texts_df = self._named(docs_df).drop("row").filter("doc_id IS NOT NULL")
        return self._components(
            deduplicate_by_id(texts_df, "doc_id", col("text")), count_links
        )

    def drop_duplicates(self, docs_df: DataFrame) -> DataFrame:
        """Keep one row per component, the one with the lowest id, with all columns. Rows with a null id are kept."""
        packed_df = deduplicate_by_id(
            self._named(docs_df), "doc_id", struct("text", to_json("row"))
        )
        components_df = self._components(
            packed_df.drop("row").filter("doc_id IS NOT NULL"), count_links=False
        )
        duplicate_ids_df = components_df.filter("doc_id != component_id").select(
            "doc_id"
        )
        return unpack_input_columns(
            size_aware_join(
                packed_df.drop("text"), duplicate_ids_df, ["doc_id"], "left_anti"
            )
        )

    def _named(self, docs_df: DataFrame) -> DataFrame:
        return pack_input_columns(
            docs_df,
            doc_id=column(self.id_column).cast("bigint"),
            text=text_or_empty(self.text),
        )

    def _components(self, texts_df: DataFrame, count_links: bool) -> DataFrame:
        """Compute connected components. Both sides of skew-prone joins are materialized so AQE can split hot keys."""
        partitioned_df = ensure_parallelism(texts_df, "doc_id")
        digests_df = partitioned_df.mapInArrow(
            over_sets(_describe_sets, self.n),
            "doc_id bigint, size bigint, digest binary",
        )
        sets = measure(digests_df, entries=F.sum("size"))
        num_partitions = target_partition_count(texts_df.sparkSession, sets.count)
        distinct_df = sets.rows.filter("size > 0").groupBy("digest")
        distinct_df = distinct_df.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
        distinct_df = materialize(distinct_df.coalesce(num_partitions))

        def compute_links(members_df: DataFrame) -> DataFrame:
            weighted_df = materialize(
                members_df.join(distinct_df.drop("digest"), "doc_id").coalesce(
                    num_partitions
                )
            )
            return materialize(self._multiply(weighted_df, texts_df))

        prefixes_df = find_shared_prefixes(
            partitioned_df,
            self.n,
            self._ratio,
            sets.stats.entries or 0,
            self.entries_per_task,
        )
        prefixes_df = materialize(prefixes_df.join(distinct_df, "doc_id", "left_semi"))
        clusters = self._crowds(prefixes_df.withColumn("leader", col("doc_id")))
        if count_links or (clusters.stats.blocks or 1) <= _BLOCKING_ROUNDS:
            links_df = compute_links(
                _tile_members(
                    prefixes_df, clusters.rows.withColumn("settled", lit(False))
                )
            )
        else:
            # A second label propagation pass merges cluster fragments whose prefixes don't overlap the leader's.
            clusters = self._crowds(
                prefixes_df.join(clusters.rows.select("doc_id", "leader"), "doc_id")
            )
            initial_links_df = compute_links(
                _diagonal_tile_members(
                    clusters.rows.filter(col("blocks") > _BLOCKING_ROUNDS)
                )
            )
            links_df = initial_links_df.union(
                compute_links(
                    _tile_members(
                        prefixes_df,
                        self._regroup(
                            clusters.rows, _connect(initial_links_df, num_partitions)
                        ),
                    )
                )
            )

        per_set_df = distinct_df.join(
            _connect(links_df, num_partitions), "doc_id", "left"
        ).filter("copies > 1 OR component IS NOT NULL")
        result_columns = {"component_id": coalesce("component", "first", "doc_id")}
        if count_links:
            per_set_df = per_set_df.join(
                links_df.groupBy("doc_id").agg(F.sum("n_links").alias("n_links")),
                "doc_id",
                "left",
            )
            result_columns["n_links"] = expr(
                "coalesce(n_links, 0) + coalesce(copies, 1) - 1"
            )
        per_set_df = materialize(
            per_set_df.withColumnRenamed("doc_id", "first").coalesce(num_partitions)
        )
        result_df = sets.rows.join(per_set_df, "digest", "left").withColumns(
            result_columns
        )
        return result_df.select(
            "doc_id", col("size").alias("n_shingles"), *result_columns
        )

    def _crowds(self, prefixes_df: DataFrame) -> Measured:
        """Cluster documents with overlapping prefixes, labeling each with the lowest ``leader`` among its overlaps.

        Any block assignment yields the same links. Co-locating near-duplicates reduces the number of tiles.
        """
        column_stats_df = prefixes_df.groupBy("column").agg(
            F.min("leader").alias("leader"), count("*").alias("holders")
        )
        overlaps_df = prefixes_df.drop("leader").join(
            materialize(column_stats_df.filter("holders > 1")), "column"
        )
        clusters_df = overlaps_df.groupBy("doc_id", "size").agg(
            F.min("leader").alias("leader")
        )
        return measure(self._with_block_counts(clusters_df), blocks=F.max("blocks"))

    def _with_block_counts(self, clusters_df: DataFrame) -> DataFrame:
        """Add the number of ``blocks`` that each cluster (the documents sharing a ``leader``) is split into."""
        clusters_df = materialize(clusters_df)
        block_fraction = greatest(
            lit(1 / self.block_rows), col("size") * 2 / self.entries_per_task
        )
        large_clusters_df = (
            clusters_df.groupBy("leader")
            .agg(ceil(F.sum(block_fraction)).alias("blocks"))
            .filter("blocks > 1")
        )
        return size_aware_join(
            clusters_df, large_clusters_df, ["leader"], "left"
        ).fillna({"blocks": 1})

    def _regroup(self, clusters_df: DataFrame, components_df: DataFrame) -> DataFrame:
        """Move each known component that spans multiple blocks into its own cluster, flagged as ``settled``."""
        by_component_df = clusters_df.join(components_df, "doc_id").selectExpr(
            "doc_id", "size", "component AS leader"
        )
        connected_df = self._with_block_counts(by_component_df).filter("blocks > 1")
        remaining_df = self._with_block_counts(
            clusters_df.drop("blocks").join(connected_df, "doc_id", "left_anti")
        )
        return connected_df.withColumn("settled", lit(True)).unionByName(
            remaining_df.withColumn("settled", lit(False))
        )

    def _multiply(self, members_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        candidates_df = ensure_parallelism(
            size_aware_join(
                texts_df, members_df.select("doc_id"), ["doc_id"], "left_semi"
            ),
            "doc_id",
        )
        shingles_df = candidates_df.mapInArrow(
            over_sets(_to_shingle_table, self.n),
            "doc_id bigint, shingles array<bigint>",
        )
        shingles_df = shingles_df.join(members_df, "doc_id").withColumn(
            "partner", explode("partners")
        )
        tile_keys = (
            "least(block, partner) AS left",
            "greatest(block, partner) AS right",
        )
        tiles_df = shingles_df.selectExpr(
            *tile_keys, "block", "doc_id", "copies", "shingles"
        )
        threshold = self._ratio
        return tiles_df.groupBy("left", "right").applyInArrow(
            lambda tile: apply_and_release_memory(link_tile, tile, threshold),
            "doc_id bigint, root bigint, n_links bigint",
        )


def _block(seed: Column) -> Column:
    """Hash a document to a block within its cluster. Each seed partitions the cluster differently."""
    return xxhash64(seed, "leader", pmod(xxhash64(seed, "doc_id"), "blocks"))


def _diagonal_tile_members(clusters_df: DataFrame) -> DataFrame:
    """Assign each document to one diagonal tile per blocking round. Blocks are connected by overlap across rounds."""
    blocks = explode(array(*(_block(lit(seed)) for seed in range(_BLOCKING_ROUNDS))))
    return clusters_df.select("doc_id", blocks.alias("block")).withColumn(
        "partners", array("block")
    )


def _tile_members(prefixes_df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Return each candidate ``doc_id`` with its ``block`` and the blocks that may contain a match (``partners``)."""
    known_component = expr("struct(settled, IF(settled, leader, 0) AS id) AS component")
    assigned_df = materialize(
        prefixes_df.join(
            clusters_df.select(
                "doc_id", _block(col("settled")).alias("block"), known_component
            ),
            "doc_id",
        )
    )
    postings_df = assigned_df.groupBy("column", "block", "component").agg(
        F.min("size").alias("smallest"),
        F.max("reach").alias("widest"),
        count("*").alias("docs"),
    )
    posting = struct("block", "component", "smallest", "widest", "docs")
    postings_df = postings_df.groupBy("column").agg(
        sort_array(collect_list(posting)).alias("holders")
    )
    # Each matrix column gets a posting list per settled component, excluding its own blocks, and one for the rest.
    posting_lists_df = postings_df.withColumn(
        "component", explode(array_distinct("holders.component"))
    )
    unconnected_postings = F.filter(
        "holders",
        lambda other: ~other.component.settled | (other.component != col("component")),
    )
    posting_lists_df = materialize(
        posting_lists_df.withColumn("holders", unconnected_postings)
    )

    def is_candidate_block(other: Column) -> Column:
        within_size_bounds = (other.smallest <= col("reach")) & (
            col("size") <= other.widest
        )
        return within_size_bounds & ((other.block != col("block")) | (other.docs > 1))

    candidate_blocks = F.filter("holders", is_candidate_block).block.alias("partners")
    candidates_df = (
        assigned_df.join(posting_lists_df, ["column", "component"])
        .select("doc_id", "block", candidate_blocks)
        .distinct()
    )
    candidates_df = candidates_df.select(
        "doc_id", "block", explode("partners").alias("partner")
    )
    return candidates_df.groupBy("doc_id", "block").agg(
        collect_set("partner").alias("partners")
    )


def _connect(links_df: DataFrame, num_partitions: int) -> DataFrame:
    """Return the connected ``component`` of each ``doc_id`` linked in the tile results."""
    edges_df = (
        links_df.filter("doc_id != root")
        .selectExpr("doc_id AS src", "root AS dst")
        .coalesce(num_partitions)
    )
    return connected_components(edges_df).withColumnRenamed("node", "doc_id")


def _describe_sets(ids: np.ndarray, sets: list[np.ndarray]) -> pa.Table:
    digests = [xxhash.xxh3_128_digest(shingle_set.tobytes()) for shingle_set in sets]
    return pa.table(
        {
            "doc_id": ids,
            "size": [len(shingle_set) for shingle_set in sets],
            "digest": digests,
        }
    )


def _to_shingle_table(ids: np.ndarray, sets: list[np.ndarray]) -> pa.Table:
    offsets = lengths_to_offsets([len(shingle_set) for shingle_set in sets]).astype(
        np.int32
    )
    shingles = pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))
    return pa.table({"doc_id": ids, "shingles": shingles})
