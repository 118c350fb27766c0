"""Exact Jaccard similarity join on word shingles, returning either near-duplicate groups or all similar pairs.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Assign each set to tiles (blocking keys) by size band and rarest shingles. Drop tiles with a single set.
3. Within a tile, use popcounts of hashed bitmaps as an upper bound on the overlap. Only candidate pairs
   that pass this filter are fetched and verified by exact intersection.
4. Run a quick pass over the larger tiles, generating at most two candidates per set and cell. This connects
   each dense cluster of near duplicates with a linear number of edges, even if it is a third of the corpus.
5. Run a full pass over the remaining pairs, which share a tile but aren't connected yet. Skewed tiles are
   partitioned into a grid of cells, which bounds each unit of work without skipping any pair.

Grouping needs only enough edges to connect each component. The quick pass is skipped when all pairs are needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from netweir.graph.components import find_component_leaders
from netweir.llm.batches import (
    SLICE_BYTES,
    compute_columns,
    map_batches,
    batches_to_rows,
    slice_by_bytes,
)
from netweir.llm.corpus import (
    select_representatives,
    filter_kept_documents,
    read_table,
    row_key,
    sanitize_text,
)
from netweir.llm.shingles import (
    ShingleFrequencies,
    JaccardSimilarity,
    fold_bitmaps,
    overlap_upper_bound,
)
from netweir.plans.stored import LargeLookup, Lookup, ScratchScope, MaterializedFrame
from netweir.session import scoped_settings

CELL_SIDE = 256
_MAX_COMMON_SHINGLES = 500_000
_SMALL_TILE_SIZE = 48
_MIN_CLUSTER_SIZE = 4
_COMPARISON_BATCH_WORDS = 1 << 20
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 4 * SLICE_BYTES}
_SIGNATURE_SCHEMA = "n_shingles BIGINT, set_key BINARY, bitmap BINARY, prefix_length INT, tiles ARRAY<BIGINT>"


def _find_frequent_shingles(
    texts: DataFrame, similarity: JaccardSimilarity, scratch: ScratchScope
) -> ShingleFrequencies:
    """Build a size-limited table of the most frequent shingles. It keeps tiles small without affecting the result."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for column in (batch["text"] for batch in batches):
            distinct_sets = {
                shingles.tobytes()
                for chunk in slice_by_bytes(column)
                for shingles in similarity.sets(column[chunk])
            }
            shingles, counts = np.unique(
                np.frombuffer(b"".join(distinct_sets), np.int64), return_counts=True
            )
            yield pa.record_batch(
                {"shingle": shingles[counts > 2], "texts": counts[counts > 2]}
            )

    by_shingle = map_batches(
        texts.select("text"), count_shingles, "shingle BIGINT, texts BIGINT"
    ).groupBy("shingle")
    levels = scratch.store(
        by_shingle.agg(floor(4 * log2(F.sum("texts"))).alias("level"))
    )
    cutoff_level = 0
    remaining_capacity = _MAX_COMMON_SHINGLES
    for level, count in sorted(levels.groupBy("level").count().collect(), reverse=True):
        if (remaining_capacity := remaining_capacity - count) < 0:
            cutoff_level = level
            break
    frequent = levels.filter(col("level") > cutoff_level).toArrow()
    shingles = frequent["shingle"].to_numpy().view(np.uint64)
    order = shingles.argsort()
    return ShingleFrequencies(
        shingles[order], frequent["level"].to_numpy().astype(np.uint8)[order]
    )


def _compute_signatures(
    texts: DataFrame, similarity: JaccardSimilarity, frequencies: ShingleFrequencies
) -> DataFrame:
    def build_signatures(values: pa.Array) -> dict[str, list]:
        sets = list(similarity.sets(values))
        tiles = [similarity.tiles(shingles, frequencies) for shingles in sets]
        return {
            "n_shingles": [shingles.size for shingles in sets],
            "set_key": [
                xxh3_128_digest(shingles.tobytes()) if shingles.size else None
                for shingles in sets
            ],
            "bitmap": [similarity.bitmap(shingles) for shingles in sets],
            "prefix_length": [bands.shape[1] for bands in tiles],
            "tiles": [bands.ravel() for bands in tiles],
        }

    signatures = texts.withColumns(
        compute_columns(build_signatures, _SIGNATURE_SCHEMA, col("text"))
    ).drop("text")
    return signatures.withColumn("serial", monotonically_increasing_id())


def _assign_set_ids(
    texts: DataFrame, similarity: JaccardSimilarity, scratch: ScratchScope
) -> DataFrame:
    """Return each text's signature with a `node` id: the smallest `serial` among texts with the same shingle set."""
    signatures = scratch.store(
        _compute_signatures(
            texts, similarity, _find_frequent_shingles(texts, similarity, scratch)
        )
    )
    by_set_key = signatures.filter("n_shingles > 0").groupBy("set_key")
    duplicate_sets = by_set_key.agg(
        F.min("serial").alias("first"), F.count("*").alias("copies")
    ).filter("copies > 1")
    joined = scratch.lookup(duplicate_sets).join_spread(signatures, "set_key", "left")
    return joined.withColumn("node", coalesce("first", "serial"))


def _generate_candidate_pairs(
    similarity: JaccardSimilarity, quick: bool, cell: list[tuple]
) -> Iterator[tuple[int, int]]:
    """Yield the probe-target pairs in a cell that aren't connected yet and pass the bitmap filter."""
    _, *columns, bitmaps = zip(*cell)
    node_ids, labels, sizes, is_probe, is_target, is_dominant = map(np.array, columns)
    bitmaps = fold_bitmaps(bitmaps)
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(is_target)
    batch_size = _COMPARISON_BATCH_WORDS // bitmaps.size + 1
    for start in range(0, probes.size, batch_size):
        probe_batch = probes[start : start + batch_size]
        overlap = overlap_upper_bound(bitmaps, sizes, probe_batch, targets)
        size_sums = sizes[probe_batch, None] + sizes[targets]
        is_candidate = similarity.is_enough(overlap, size_sums) & (
            labels[probe_batch, None] != labels[targets]
        )
        if not is_candidate.any():
            continue
        has_lower_id = node_ids[targets] < node_ids[probe_batch, None]
        if quick:
            # The best match finds the cluster's centre, and the best match with a lower id connects its subclusters.
            scores = is_candidate * overlap / size_sums
            is_selected = np.zeros_like(is_candidate)
            for eligible_scores in (scores, scores * has_lower_id):
                is_selected[
                    np.arange(probe_batch.size), eligible_scores.argmax(axis=1)
                ] = True
        else:
            is_selected = has_lower_id | is_dominant[targets]
        left, right = np.nonzero(is_candidate & is_selected)
        endpoints = np.sort(
            [node_ids[probe_batch[left]], node_ids[targets[right]]], axis=0
        )
        yield from zip(*endpoints.tolist())


def _compare_cells(
    similarity: JaccardSimilarity, quick: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cells = (list(rows) for _, rows in groupby(batches_to_rows(batches), itemgetter(0)))
    pairs = (
        pair
        for cell in cells
        if len(cell) > 1
        for pair in _generate_candidate_pairs(similarity, quick, cell)
    )
    for pair_batch in batched(pairs, 100_000):
        yield pa.record_batch(
            [list(endpoints) for endpoints in zip(*pair_batch)], ["src", "dst"]
        )


class _TiledJoin:
    """Similarity self-join over the distinct shingle sets in `sets`, verified against their source `texts`."""

    def __init__(
        self,
        texts: DataFrame,
        sets: DataFrame,
        similarity: JaccardSimilarity,
        cell_side: int,
        scratch: ScratchScope,
    ):
        self._texts = texts
        self._sets = sets
        self._similarity = similarity
        self._cell_side = cell_side
        self._scratch = scratch

    def components(self) -> Lookup:
        """Return the connected component `leader` for each set with an edge, keyed by `node` (the set's `serial`)."""
        members = self._shared_tiles()
        edges = self._links(members.withColumn("label", col("node")), quick=True)
        leaders = self._scratch.adopt(find_component_leaders(edges))
        labelled = leaders.join_spread(members, "node", "left").withColumn(
            "label", coalesce("leader", "node")
        )
        remaining_edges = self._links(labelled, quick=False)
        return (
            leaders
            if remaining_edges.isEmpty()
            else self._scratch.adopt(
                find_component_leaders(edges.union(remaining_edges))
            )
        )

    def all_links(self) -> DataFrame:
        """Return one row per pair of similar sets, with node ids `src` and `dst` and their `jaccard` similarity."""
        return self._links(
            self._shared_tiles().withColumn("label", col("node")), quick=False
        )

    def _shared_tiles(self) -> DataFrame:
        """Return the members of tiles that contain more than one set.

        `reach` is the size of the largest set that a member can match if this is the first tile they share.
        """
        percent = self._similarity.percent
        entries = self._sets.select(
            "*", posexplode("tiles").alias("place", "tile")
        ).selectExpr(
            "tile",
            "serial AS node",
            "n_shingles",
            f"(n_shingles - place % prefix_length) * {100 + percent} DIV {percent} - n_shingles AS reach",
        )
        with ScratchScope() as scratch:
            shared_tiles = scratch.adopt(
                LargeLookup(
                    entries.groupBy("tile").count().filter("count > 1").drop("count")
                )
            )
            return self._scratch.store(
                shared_tiles.join_spread(entries, "tile", "left_semi")
            )

    def _links(self, members: DataFrame, quick: bool) -> DataFrame:
        with ScratchScope() as scratch:
            cells = self._cells(
                self._open_tiles(members, quick, scratch), quick, scratch
            )
            candidates = map_batches(
                cells,
                partial(_compare_cells, self._similarity, quick),
                "src BIGINT, dst BIGINT",
            )
            verified = self._verified(scratch.store(candidates.distinct()), scratch)
            # Filter after the write, or Spark would compute the intersection twice for each matching pair.
            return self._scratch.store(verified).filter("jaccard IS NOT NULL")

    @staticmethod
    def _open_tiles(
        members: DataFrame, quick: bool, scratch: ScratchScope
    ) -> DataFrame:
        """Return the members of tiles with more than one `label`. `ruler` is the tile's dominant (most frequent) label.

        Near duplicates share most of their tiles. To avoid repeated comparisons, tiles that are small or have
        a majority label are merged by `ruler`, and their members are deduplicated.
        """
        label_stats = members.groupBy("tile", "label").agg(
            F.count("*").alias("sets"),
            F.min("n_shingles").alias("smallest"),
            F.max("reach").alias("widest"),
        )
        tile_stats = label_stats.groupBy("tile").agg(
            F.sum("sets").alias("sets"),
            F.max(struct("sets", "label")).alias("top"),
            F.min("smallest").alias("smallest"),
            F.max("widest").alias("widest"),
        )
        merge_condition = (
            f"{quick} OR sets <= {_SMALL_TILE_SIZE} OR 2 * top.sets > sets"
        )
        mixed_tiles = tile_stats.filter(
            f"sets > top.sets AND sets >= {_MIN_CLUSTER_SIZE * quick}"
        ).selectExpr(
            "tile",
            "top.label AS ruler",
            f"IF({merge_condition}, 0, tile) AS part",
            "smallest",
            "widest",
        )
        joined = scratch.adopt(LargeLookup(mixed_tiles)).join_spread(members, "tile")
        eligible_members = joined.filter("reach >= smallest AND n_shingles <= widest")
        return scratch.store(
            eligible_members.select("ruler", "part", "node", "label").distinct()
        )

    def _cells(
        self, members: DataFrame, quick: bool, scratch: ScratchScope
    ) -> DataFrame:
        """Join members to their bitmaps, then partition and sort them into cells of bounded size."""
        is_dominant = col("label") == col("ruler")

        def count_buckets(set_count: Column) -> Column:
            return ceil(set_count * (4 if quick else 1) / self._cell_side)

        grids = members.groupBy("ruler", "part").agg(
            count_buckets(count_if(~is_dominant)).alias("rows"),
            count_buckets(F.count("*")).alias("columns"),
            F.count("*").alias("sets"),
        )
        members_with_grid = scratch.lookup(
            grids.filter("rows > 0 AND sets > 1")
        ).join_spread(members, ["ruler", "part"])
        members_with_bitmap = members_with_grid.join(
            self._sets.select(col("serial").alias("node"), "n_shingles", "bitmap"),
            "node",
        )

        n_rows = col("rows")
        n_columns = col("columns")
        cell = col("cell")
        salted_hash = xxhash64("node", "ruler")
        column_index = pmod(xxhash64("node"), n_columns)
        if quick:
            # Hash each set to two cells so that components can connect across cells.
            assigned_cells = array_distinct(
                array(column_index, pmod(salted_hash, n_columns))
            )
            is_probe = is_target = lit(True)
        else:
            # Replicate each set down one grid column as a target. Sets without the dominant label are also
            # replicated across one grid row as probes.
            row_start = pmod(salted_hash, n_rows) * n_columns
            column_cells = sequence(column_index, n_rows * n_columns - 1, n_columns)
            row_cells = sequence(row_start, row_start + n_columns - 1)
            assigned_cells = when(is_dominant, column_cells).otherwise(
                array_union(column_cells, row_cells)
            )
            is_probe = ~is_dominant & (cell - cell % n_columns == row_start)
            is_target = cell % n_columns == column_index
        exploded = members_with_bitmap.withColumn(
            "cell", explode(assigned_cells)
        ).select(
            xxhash64("ruler", "part", "cell").alias("cell"),
            "node",
            "label",
            "n_shingles",
            is_probe.alias("is_probe"),
            is_target.alias("is_target"),
            is_dominant.alias("is_ruling"),
            "bitmap",
        )
        return exploded.repartition("cell").sortWithinPartitions("cell", "node")

    def _verified(self, pairs: DataFrame, scratch: ScratchScope) -> DataFrame:
        """Add each pair's exact `jaccard` similarity, or null if it is below the threshold.

        The join carries texts rather than shingle sets because the texts are half the size.
        """
        if pairs.isEmpty():
            return pairs.withColumn("jaccard", lit(None).cast("double"))
        similarity = self._similarity

        def compute_jaccard(
            left: pa.Array, right: pa.Array
        ) -> dict[str, list[float | None]]:
            return {
                "jaccard": list(
                    map(
                        similarity.jaccard,
                        similarity.sets(left),
                        similarity.sets(right),
                    )
                )
            }

        endpoints = pairs.select(
            explode(array("src", "dst")).alias("serial")
        ).distinct()
        candidate_keys = scratch.lookup(
            self._sets.select("serial", "row_key").join(endpoints, "serial")
        )
        texts = scratch.adopt(
            LargeLookup(
                candidate_keys.join(self._texts, "row_key")
                .select("serial", "text")
                .distinct()
            )
        )
        pairs_with_src_text = texts.join_spread(
            pairs.withColumn("serial", col("src")), "serial"
        ).withColumnRenamed("text", "other")
        pairs_with_texts = texts.join_spread(
            pairs_with_src_text.withColumn("serial", col("dst")), "serial"
        )
        scored_pairs = pairs_with_texts.withColumns(
            compute_columns(
                compute_jaccard, "jaccard DOUBLE", col("text"), col("other")
            )
        )
        return scored_pairs.select("src", "dst", "jaccard")


def find_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    cell_side: int = CELL_SIDE,
) -> DataFrame:
    """Group near-duplicate documents into connected components of the similarity graph.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id`, `component_size`, `kept` and `row_key`.

    The similarity threshold is inclusive. `component_id` is the smallest document id in the component (null
    only if all its ids are null), and that document is kept. Texts are never truncated. A null or blank text
    has no shingles and forms its own component. Duplicate rows are grouped like any other exact duplicates,
    and only one is kept. Other columns are ignored.
    """
    texts = docs.select(row_key().alias("row_key"), sanitize_text().alias("text"))
    with ScratchScope() as scratch, scoped_settings(
        docs.sparkSession, _ARROW_BATCH_CONF
    ):
        signatures = _assign_set_ids(texts, similarity, scratch)
        leaders = _TiledJoin(
            texts, signatures.filter("node = serial"), similarity, cell_side, scratch
        ).components()
        docs_with_leader = leaders.join_spread(
            signatures.select("row_key", "serial", "n_shingles", "node"), "node", "left"
        )
        grouped = MaterializedFrame(
            docs_with_leader.withColumn("group", coalesce("leader", "node")).drop(
                "leader", "node"
            )
        ).rows
    return select_representatives(grouped).selectExpr(
        "doc_id",
        "n_shingles",
        "keep_id AS component_id",
        "group_size AS component_size",
        "kept",
        "row_key",
    )


class SimilarityJoinResult(NamedTuple):
    """Result of the similarity join.

    Documents with identical shingle sets form an equivalence class, identified by its smallest document id.

    `members` has one row per document: `doc_id`, `n_shingles`, `class_id`, and `n_links`, the number of other
    documents that it is similar to. `pairs` has one row per pair of similar classes: `left_id`, `right_id`
    (the larger id), and their `jaccard` similarity.
    """

    members: DataFrame
    pairs: DataFrame


def find_similarity_links(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    cell_side: int = CELL_SIDE,
) -> SimilarityJoinResult:
    """Find all similar document pairs, for auditing groups or weighting a text by its near-duplicate count.

    Exact duplicates are counted rather than expanded into pairs. A cluster of distinct but similar texts still
    produces a quadratic number of pairs, so `find_near_duplicates` is much cheaper if only groups are needed.

    The similarity threshold is inclusive, and texts are never truncated. A null or blank text forms its own
    class with no matches. Duplicate rows count like any other exact duplicates, and null ids sort last.
    Empty input returns two empty DataFrames. Other columns are ignored.
    """
    texts = docs.select(row_key().alias("row_key"), sanitize_text().alias("text"))
    with ScratchScope() as scratch, scoped_settings(
        docs.sparkSession, _ARROW_BATCH_CONF
    ):
        signatures = _assign_set_ids(texts, similarity, scratch)
        edges = _TiledJoin(
            texts, signatures.filter("node = serial"), similarity, cell_side, scratch
        ).all_links()
        members = scratch.store(
            select_representatives(
                signatures.select(
                    "row_key", "serial", "n_shingles", col("node").alias("group")
                )
            )
        )
        classes = scratch.lookup(
            members.filter("kept").select("group", "doc_id", "group_size")
        )
        for endpoint in ("src", "dst"):
            edges = classes.join_spread(
                edges.withColumn("group", col(endpoint)), "group"
            )
            edges = edges.withColumnsRenamed(
                {"doc_id": f"{endpoint}_id", "group_size": f"{endpoint}_size"}
            )
        edges = MaterializedFrame(edges.drop("group")).rows

        neighbour_sizes = edges.selectExpr(
            "stack(2, src, dst_size, dst, src_size)"
        ).toDF("group", "partners")
        degrees = scratch.lookup(
            neighbour_sizes.groupBy("group").agg(F.sum("partners").alias("partners"))
        )
        members_with_counts = degrees.join_spread(members, "group", "left").selectExpr(
            "doc_id",
            "n_shingles",
            "keep_id AS class_id",
            "group_size - 1 + coalesce(partners, 0) AS n_links",
        )
        right_id_expr = (
            "IF(src_id IS NULL OR dst_id < src_id, src_id, dst_id) AS right_id"
        )
        return SimilarityJoinResult(
            MaterializedFrame(members_with_counts).rows,
            edges.selectExpr(
                "least(src_id, dst_id) AS left_id", right_id_expr, "jaccard"
            ),
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return the documents kept by `find_near_duplicates`, with all columns unchanged."""
    return filter_kept_documents(docs, find_near_duplicates(docs, similarity))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a 90% Jaccard similarity threshold."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, JaccardSimilarity(words=3, percent=90)).drop(
        "row_key"
    )
