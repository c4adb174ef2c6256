"""An exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

Pairwise overlaps are the product of the document-by-shingle incidence matrix with its transpose.
Four steps reduce the matrix without losing any link, and then multiply it:

1. Shuffle by shingle and drop the columns that occur in only one document. Columns with the same
   set of documents are merged into one, weighted by the number of merged columns.
2. Shuffle back by document and deduplicate rows that are now identical. This handles exact
   duplicates, and near duplicates that differ only in shingles unique to them.
3. Apply a prefix filter. A document with n shingles needs an overlap of at least threshold x n.
   With columns sorted rarest first, every match therefore shares a column whose suffix weight is
   at least that large. Most documents have no such prefix column and are pruned.
4. For each prefix column, assign the row to the block of the column's leader (its minimum doc_id).
   Each block is split into tiles of bounded size. A tile computes exact overlaps, discards pairs
   below the bound implied by their set sizes, and emits link counts and a spanning forest rather
   than individual pairs.

Set sizes also give a lower bound on the overlap. The core of a large block is the set of columns
present in most of its rows, and two rows share at least the core columns that both contain. Rows
for which this bound meets the threshold form a clique, whose links are counted without
multiplication. Mutually similar near duplicates therefore take linear time, and only rows outside
the clique are compared with all others.

When only the clusters are needed, rows already known to be connected need not be compared. Each
stripe of a block is first multiplied with itself and the block's most central row, and only rows
that remain unconnected are compared with all others. A large cluster of near duplicates therefore
takes linear time.

Shingles are compared by their 64-bit hashes.
"""

import itertools
import math
import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plylake.llm.arrays import (
    to_binary_array,
    to_list_array,
    borders,
    splitmix64,
    get_bytes_and_offsets,
    runs,
)
from plylake.llm.components import connected_components, local_components
from plylake.llm.frames import (
    ShuffleCodec,
    wrap_rows_in_struct,
    join_salted,
    materialize_decisions,
)
from plylake.llm.texts import (
    TextBuffer,
    find_duplicate_pairs,
    iter_slices,
    hash_word_ngrams,
)
from plylake.relational import first_per_key
from plylake.runtime import (
    Batches,
    compute_bound_partitions,
    map_batches,
    estimate_partitions,
)
from plylake.scratch import ScratchDir

_SLICE_BYTES = 2 << 20
_MIN_SLICE_FREQUENCY = 4
_PANEL_COLUMNS = 1024
_NARROW_ROWS = 128

_SHINGLE_CODEC = ShuffleCodec(shingle=np.uint64, doc_id=np.int64)
_DOCUMENT_CODEC = ShuffleCodec(
    doc_id=np.int64, frequency=np.int64, column=np.uint64, leader=np.int64
)


@dataclass(frozen=True)
class Blocking:
    """Partitioning and skew settings. None of them affects the result.

    A task holds `block_entries` matrix entries, or two stripes of `stripe_rows` rows, at a time.
    Shingles that occur in at least `hot_documents` documents are salted. Only the `max_hot_shingles`
    most frequent are broadcast for salting, at 24 bytes each; the rest are shuffled unsalted.
    """

    block_entries: int = 1 << 20
    stripe_rows: int = 1024
    hot_documents: int = 1000
    max_hot_shingles: int = 1 << 19

    def narrowed(self) -> "Blocking":
        """Return a copy with the stripe size capped, for stripes that are not paired with others.

        In that case, using more stripes does not replicate rows.
        """
        return replace(self, stripe_rows=min(self.stripe_rows, _NARROW_ROWS))


@dataclass(frozen=True)
class _HotShingles:
    shingles: np.ndarray
    frequencies: np.ndarray
    leaders: np.ndarray

    def find(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hot shingles in `shingles` and in this lookup table."""
        positions = np.searchsorted(self.shingles, shingles)
        in_bounds = np.flatnonzero(positions < len(self.shingles))
        matches = in_bounds[self.shingles[positions[in_bounds]] == shingles[in_bounds]]
        return matches, positions[matches]


def _iter_incidence_entries(
    batches: Batches, shingle_words: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each slice, yield the document ids and the row index and shingle of each matrix entry."""
    for batch in batches:
        for batch_slice in iter_slices(batch["text"], _SLICE_BYTES):
            texts = TextBuffer(pc.ascii_lower(batch["text"][batch_slice]))
            row, _, shingle = hash_word_ngrams(
                texts.word_hashes, texts.words.counts, shingle_words
            )
            _, duplicates = find_duplicate_pairs(row, shingle)
            yield batch["doc_id"][batch_slice].to_numpy(), np.delete(
                row, duplicates
            ), np.delete(shingle, duplicates)


def _compute_marginal_counts(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count the entries per row (shingle is null) and per column that is frequent within a slice."""

    def count_entries(batches: Batches) -> Batches:
        for ids, row, shingle in _iter_incidence_entries(batches, shingle_words):
            order = np.argsort(shingle)
            starts, sizes = runs(shingle[order])
            is_frequent = sizes >= _MIN_SLICE_FREQUENCY
            names = ["shingle", "doc_id", "entries"]
            row_sizes = np.bincount(row, minlength=len(ids))
            yield pa.record_batch(
                [pa.nulls(len(ids), pa.int64()), ids, row_sizes], names
            )
            leaders = np.minimum.reduceat(ids[row[order]], starts)
            columns = shingle[order[starts]].view(np.int64), leaders, sizes
            yield pa.record_batch([values[is_frequent] for values in columns], names)

    return map_batches(
        texts, count_entries, "shingle bigint, doc_id bigint, entries bigint"
    )


def _collect_hot_shingles(
    marginal_counts: DataFrame, blocking: Blocking
) -> _HotShingles:
    top_shingles = (
        marginal_counts.where("shingle IS NOT NULL")
        .groupBy("shingle")
        .agg(F.sum("entries").alias("frequency"), F.min("doc_id").alias("leader"))
        .where(F.col("frequency") >= blocking.hot_documents)
        .orderBy(F.desc("frequency"), "shingle")
        .limit(blocking.max_hot_shingles)
    )
    shingles, frequencies, leaders = (
        column.to_numpy() for column in top_shingles.toArrow().columns
    )
    order = np.argsort(shingles.view(np.uint64))
    return _HotShingles(
        shingles.view(np.uint64)[order], frequencies[order], leaders[order]
    )


def _find_shared_entries(
    cells: pa.Table, hot_shingles: _HotShingles
) -> list[np.ndarray]:
    """Return (doc_id, frequency, column, leader) for entries whose shingle is in several documents.

    Duplicate entries, which come from rows with the same id, are also returned, with frequency 0.
    """
    shingle, doc_id = _SHINGLE_CODEC.unpack(cells)
    order = np.argsort(shingle)
    starts, sizes = runs(shingle[order])
    is_candidate = sizes > 1
    is_candidate[hot_shingles.find(shingle[order[starts]])[0]] = True
    order = order[np.repeat(is_candidate, sizes)]
    order = order[np.lexsort((doc_id[order], shingle[order]))]
    distinct, _ = runs(shingle[order], doc_id[order])
    duplicate_ids = doc_id[np.delete(order, distinct)]
    shingle = shingle[order[distinct]]
    doc_id = doc_id[order[distinct]]

    starts, sizes = runs(shingle)
    frequency = sizes.copy()
    column = np.add.reduceat(splitmix64(doc_id), starts)
    leader = doc_id[starts]
    salted, hot_indices = hot_shingles.find(shingle[starts])
    frequency[salted] = hot_shingles.frequencies[hot_indices]
    column[salted] = hot_shingles.shingles[hot_indices]
    leader[salted] = hot_shingles.leaders[hot_indices]

    is_shared = np.repeat(frequency > 1, sizes)
    fields = [
        np.repeat(values, sizes)[is_shared] for values in (frequency, column, leader)
    ]
    return [
        np.append(doc_id[is_shared], duplicate_ids),
        *(np.pad(x, (0, len(duplicate_ids))) for x in fields),
    ]


def _assemble_document_rows(cells: pa.Table) -> pa.Table:
    """Build one row per document with its columns (rarest first), the suffix weight at each
    column, and the sum of its overlaps with all documents."""
    doc_id, frequency, column, leader = _DOCUMENT_CODEC.unpack(cells)
    order = np.lexsort((column, frequency, doc_id))
    starts, counts = runs(doc_id[order], column[order])
    merged = order[starts]
    weights = counts * (frequency[merged] > 0)
    doc_starts, sizes = runs(doc_id[merged])
    prefix_sums = borders(weights)
    return pa.table(
        {
            "doc_id": doc_id[merged[doc_starts]],
            "repeats": np.add.reduceat(counts - weights, doc_starts),
            "overlaps": np.add.reduceat(weights * frequency[merged], doc_starts),
            "columns": to_binary_array(column[merged], sizes),
            "weights": to_binary_array(weights, sizes),
            "leaders": to_list_array(leader[merged], sizes),
            "remaining": to_list_array(
                np.repeat(prefix_sums[doc_starts + sizes], sizes) - prefix_sums[:-1],
                sizes,
            ),
        }
    )


def _build_reduced_rows(
    texts: DataFrame,
    shingle_words: int,
    percent: int,
    blocking: Blocking,
    scratch: ScratchDir,
) -> DataFrame:
    """Build the reduced matrix, with one row per document.

    Rows that pass the prefix filter include their columns, the leaders of their blocks, and `form`,
    a hash of the reduced row. Their `centrality` grows like the sum of their cosine similarities
    with all rows, so an original document ranks above its copies and excerpts.
    """
    spark = texts.sparkSession
    marginal_counts, metrics = scratch.keep_measured(
        _compute_marginal_counts(texts, shingle_words),
        total="coalesce(sum(if(shingle IS NULL, entries, 0)), 0)",
    )
    num_blocks = max(
        compute_bound_partitions(spark),
        math.ceil(metrics["total"] / blocking.block_entries),
    )
    hot_shingles = spark.sparkContext.broadcast(
        _collect_hot_shingles(marginal_counts, blocking)
    )

    def partition_by_shingle(batches: Batches) -> Batches:
        for ids, row, shingle in _iter_incidence_entries(batches, shingle_words):
            block = shingle % num_blocks
            salted, _ = hot_shingles.value.find(shingle)
            block[salted] = splitmix64(ids[row[salted]]) % num_blocks
            yield _SHINGLE_CODEC.pack(block, shingle, ids[row])

    def partition_by_document(cells: pa.Table) -> pa.Table:
        doc_id, *fields = _find_shared_entries(cells, hot_shingles.value)
        return pa.table(
            _DOCUMENT_CODEC.pack(splitmix64(doc_id) % num_blocks, doc_id, *fields)
        )

    rows = (
        map_batches(texts, partition_by_shingle, _SHINGLE_CODEC.schema)
        .groupBy("block")
        .applyInArrow(partition_by_document, _DOCUMENT_CODEC.schema)
        .groupBy("block")
        .applyInArrow(
            _assemble_document_rows,
            "doc_id bigint, repeats bigint, overlaps bigint, columns binary, weights binary, "
            "leaders array<bigint>, remaining array<bigint>",
        )
    )
    doc_sizes = (
        marginal_counts.where("shingle IS NULL")
        .groupBy("doc_id")
        .agg(F.expr("sum(entries) AS size"))
    )
    prefix_leaders = (
        f"filter(leaders, (leader, i) -> 100 * remaining[i] >= {percent} * n_shingles)"
    )
    row_hash = "unhex(sha2(concat(columns, weights, unhex(lpad(hex(n_shingles), 16, '0'))), 256))"
    is_candidate = f"100 * remaining[0] >= {percent} * n_shingles"
    return (
        doc_sizes.join(rows, "doc_id", "left")
        .withColumn("n_shingles", F.expr("size - coalesce(repeats, 0)"))
        .selectExpr(
            "doc_id",
            "n_shingles",
            "remaining[0] AS shared",
            f"if({is_candidate}, overlaps / sqrt(n_shingles), NULL) AS centrality",
            f"if({is_candidate}, {row_hash}, NULL) AS form",
            f"if({is_candidate}, columns, NULL) AS columns",
            f"if({is_candidate}, weights, NULL) AS weights",
            f"array_distinct({prefix_leaders}) AS leaders",
        )
    )


def _compute_overlaps(
    columns: list[np.ndarray], weights: np.ndarray | None, left: slice, right: slice
) -> np.ndarray:
    """Return the total weight of the columns that each `left` row shares with each `right` row."""
    row = np.repeat(np.arange(len(columns)), [len(ids) for ids in columns])
    _, column, counts = np.unique(
        np.concatenate(columns), return_inverse=True, return_counts=True
    )
    num_shared = np.count_nonzero(counts > 1)
    column = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[column]
    product = np.zeros((len(columns[left]), len(columns[right])))
    for start in range(0, num_shared, _PANEL_COLUMNS):
        in_panel = (column >= start) & (column < start + _PANEL_COLUMNS)
        panel = np.zeros((len(columns), min(_PANEL_COLUMNS, num_shared - start)))
        panel[row[in_panel], column[in_panel] - start] = (
            1 if weights is None else weights[in_panel]
        )
        product += panel[left] @ np.sign(panel[right]).T
    return product


def _find_tile_links(rows: list[dict], percent: int) -> list[np.ndarray]:
    """Return (doc_id, anchor, links) for a tile's linked rows. Rows sharing an anchor are connected."""
    ids, sizes, copies, cliques = (
        np.array([row[name] for row in rows])
        for name in ("doc_id", "n_shingles", "copies", "clique")
    )
    tile = rows[0]
    split_index = sum(row["stripe"] == tile["low_stripe"] for row in rows)
    is_diagonal = tile["low_stripe"] == tile["high_stripe"]
    left = slice(0, split_index)
    right = slice(0 if is_diagonal else split_index, len(rows))

    columns = [np.frombuffer(row["columns"], np.uint64) for row in rows]
    weights = np.frombuffer(b"".join(row["weights"] for row in rows), np.int64)
    overlap = _compute_overlaps(columns, weights, left, right)
    adjacency = (100 + percent) * overlap >= percent * np.add.outer(
        sizes[left], sizes[right]
    )
    adjacency &= np.not_equal.outer(cliques[left], cliques[right])
    # Count a pair that shares several blocks only in the block with the smallest leader.
    smaller_leaders = [
        np.array([x for x in row["leaders"] if x < tile["leader"]], int) for row in rows
    ]
    adjacency &= _compute_overlaps(smaller_leaders, None, left, right) == 0
    if is_diagonal:
        adjacency = np.triu(adjacency, 1)

    link_counts = np.zeros(len(rows), np.int64)
    link_counts[left] += adjacency @ copies[right]
    link_counts[right] += copies[left] @ adjacency
    src, dst = np.nonzero(adjacency)
    anchors = ids[local_components(len(rows), src, dst + right.start)]
    return [values[link_counts > 0] for values in (ids, anchors, link_counts)]


def _multiply(striped: DataFrame, percent: int) -> DataFrame:
    """Multiply the tiles and return (doc_id, anchor, links) for each tile in which a row has links.

    A row's tile is keyed by its `leader` and its (`stripe`, `facing`) pair. The anchor is the most
    central row of each connected component in the tile. Links within a `clique` are excluded.
    """
    tile_keys = ["leader", "low_stripe", "high_stripe"]
    tiles = (
        striped.selectExpr(
            *(
                "doc_id",
                "n_shingles",
                "copies",
                "centrality",
                "columns",
                "weights",
                "leaders",
            ),
            *("clique", "leader", "stripe"),
            "least(stripe, facing) AS low_stripe",
            "greatest(stripe, facing) AS high_stripe",
        )
        .repartition(estimate_partitions(striped), *tile_keys)
        .sortWithinPartitions(*tile_keys, "stripe", F.desc("centrality"), "doc_id")
    )

    def multiply_tiles(batches: Batches) -> Batches:
        rows = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        grouped = itertools.groupby(rows, operator.itemgetter(*tile_keys))
        results = (_find_tile_links(list(group), percent) for _, group in grouped)
        while chunk := list(itertools.islice(results, 256)):
            yield pa.record_batch(list(np.hstack(chunk)), ["doc_id", "anchor", "links"])

    return map_batches(
        tiles, multiply_tiles, "doc_id bigint, anchor bigint, links bigint"
    )


def _explode_to_blocks(forms: DataFrame) -> DataFrame:
    """Explode each deduplicated row into one row per block and add its entry count. Each row
    starts as a singleton clique."""
    return forms.selectExpr(
        "*",
        "length(columns) / 4 AS entries",
        "doc_id AS clique",
        "explode(leaders) AS leader",
    )


def _count_stripes(condition: Column, blocking: Blocking) -> Column:
    """Return an aggregate counting the bounded-size stripes needed for rows matching `condition`."""
    num_rows = F.count_if(condition)
    num_entries = F.sum(F.when(condition, F.col("entries")).otherwise(0))
    stripes_by_entries = F.least(num_rows, F.ceil(num_entries / blocking.block_entries))
    return F.greatest(F.ceil(num_rows / blocking.stripe_rows), stripes_by_entries)


def _assign_all_pairs_stripes(members: DataFrame, blocking: Blocking) -> DataFrame:
    """Assign stripes so that any two rows of a block share one tile, unless both are `settled`."""
    is_settled = F.col("settled")
    blocks = members.groupBy("leader").agg(
        F.count("*").alias("size"),
        _count_stripes(~is_settled, blocking).alias("open"),
        _count_stripes(is_settled, blocking).alias("closed"),
    )
    stripe_expr = (
        "if(settled, open, 0) + pmod(xxhash64(doc_id), if(settled, closed, open))"
    )
    paired_stripe_expr = "explode(sequence(0, open - 1 + if(settled, 0, closed)))"
    rows = join_salted(
        members, blocks.where("size > 1 AND open > 0"), "leader", "doc_id", "inner"
    )
    return rows.selectExpr(
        "*", f"{stripe_expr} AS stripe", f"{paired_stripe_expr} AS facing"
    )


def _find_core_columns(stripe: pa.Table) -> pa.Table:
    """Return the columns present in a majority of a stripe's rows, and their total weight."""
    arrays = (stripe[name].combine_chunks() for name in ("columns", "weights"))
    columns, weights = (
        get_bytes_and_offsets(values)[0].view(np.int64) for values in arrays
    )
    distinct, first_indices, counts = np.unique(
        columns, return_index=True, return_counts=True
    )
    is_core = 2 * counts > len(stripe)
    block_fields = {name: stripe[name][:1] for name in ("leader", "members")}
    return pa.table(
        block_fields
        | {
            "core": [distinct[is_core].tobytes()],
            "core_weight": [weights[first_indices[is_core]].sum()],
        }
    )


def _compute_core_overlaps(
    columns: pa.Array, weights: pa.Array, cores: pa.Array
) -> pa.Array:
    def compute_overlap(*buffers: bytes) -> int:
        row_columns, row_weights, core = (
            np.frombuffer(buffer, np.int64) for buffer in buffers
        )
        return row_weights[np.isin(row_columns, core, kind="sort")].sum()

    buffer_lists = (values.to_pylist() for values in (columns, weights, cores))
    return pa.array(list(map(compute_overlap, *buffer_lists)), pa.int64())


def _find_cliques(
    members: DataFrame, percent: int, blocking: Blocking, scratch: ScratchDir
) -> DataFrame:
    """Return a forest, in the schema of `_multiply`, in which rows sharing an anchor form a clique.

    Two rows that overlap a core of weight c by a and b share at least a + b - c. If each row
    satisfies its half of the link condition, every pair satisfies the full condition. This holds
    for any core, so the stripe sampled to derive it only affects how much work is saved.
    """
    large_blocks = scratch.keep(
        members.groupBy("leader")
        .agg(
            F.count("*").alias("members"),
            _count_stripes(F.lit(True), blocking).alias("stripes"),
        )
        .where("stripes > 1")
    )
    cores = scratch.keep(
        join_salted(members, large_blocks, "leader", "doc_id", "inner")
        .where("pmod(xxhash64(doc_id), stripes) = 0")
        .select("leader", "members", "columns", "weights")
        .groupBy("leader")
        .applyInArrow(
            _find_core_columns,
            "leader bigint, members bigint, core binary, core_weight bigint",
        )
    )
    core_overlap = F.arrow_udf(_compute_core_overlaps, "bigint").asNondeterministic()(
        "columns", "weights", "core"
    )
    clique_members = scratch.keep(
        join_salted(members, cores, "leader", "doc_id", "inner")
        .withColumn("held", core_overlap)
        .where(
            f"{100 + percent} * (2 * held - core_weight) >= {2 * percent} * n_shingles"
        )
        .groupBy("doc_id", "copies")
        .agg(F.expr("min_by(leader, struct(-members, leader)) AS leader"))
    )
    clique_totals = clique_members.groupBy("leader").agg(
        F.expr("min(doc_id) AS anchor"), F.expr("sum(copies) AS total")
    )
    with_totals = join_salted(
        clique_members, clique_totals, "leader", "doc_id", "inner"
    )
    return scratch.keep(
        with_totals.selectExpr("doc_id", "anchor", "total - copies AS links")
    )


def _find_all_links(
    forms: DataFrame, percent: int, blocking: Blocking, scratch: ScratchDir
) -> DataFrame:
    """Return a forest, in the schema of `_multiply`, that counts every link exactly once."""
    cliques = _find_cliques(
        _explode_to_blocks(forms), percent, blocking.narrowed(), scratch
    )
    members = _explode_to_blocks(forms.join(cliques.drop("links"), "doc_id", "left"))
    clique_sizes = (
        members.where("anchor IS NOT NULL").groupBy("leader", "anchor").count()
    )
    largest_cliques = clique_sizes.groupBy("leader").agg(
        F.expr("max(struct(count, anchor)).anchor AS largest")
    )
    flagged_members = scratch.keep(
        join_salted(members, largest_cliques, "leader", "doc_id")
        .withColumn("clique", F.coalesce("anchor", "clique"))
        .withColumn("settled", F.expr("clique <=> largest"))
    )
    return cliques.union(
        scratch.keep(
            _multiply(_assign_all_pairs_stripes(flagged_members, blocking), percent)
        )
    )


def _find_spanning_links(
    forms: DataFrame, percent: int, blocking: Blocking, scratch: ScratchDir
) -> DataFrame:
    """Return a forest with the same components as `_find_all_links`. Link counts are not meaningful."""
    members = _explode_to_blocks(forms)
    blocks = scratch.keep(
        members.groupBy("leader")
        .agg(
            F.count("*").alias("members"),
            _count_stripes(F.lit(True), blocking.narrowed()).alias("stripes"),
            F.expr("min_by(doc_id, struct(-centrality, doc_id)) AS centre"),
        )
        .where("members > 1")
    )
    stripes_expr = "if(doc_id = centre, sequence(0, stripes - 1), array(pmod(xxhash64(doc_id), stripes)))"
    with_center = (
        join_salted(members, blocks, "leader", "doc_id", "inner").withColumn(
            "stripe", F.explode(F.expr(stripes_expr))
        )
        # Each block needs its own links to its center, so do not defer pairs to a smaller leader.
        .withColumns({"facing": F.col("stripe"), "leaders": F.array("leader")})
    )
    first_pass = scratch.keep(_multiply(with_center, percent))
    connected = first_pass.selectExpr(
        "doc_id", "anchor AS centre", "true AS settled"
    ).distinct()
    flagged_members = scratch.keep(
        join_salted(members, blocks.where("stripes > 1"), "leader", "doc_id", "inner")
        .join(connected, ["doc_id", "centre"], "left")
        .fillna({"settled": False})
    )
    return first_pass.union(
        scratch.keep(
            _multiply(_assign_all_pairs_stripes(flagged_members, blocking), percent)
        )
    )


def _assign_components(
    forms: DataFrame, forest: DataFrame, percent: int, scratch: ScratchDir
) -> DataFrame:
    """Return (form, component_id, n_links) for the deduplicated rows whose documents have links."""
    edges = forest.selectExpr(
        "greatest(doc_id, anchor) AS high", "least(doc_id, anchor) AS low"
    )
    components = connected_components(edges.where("high > low"), scratch)
    copies_are_linked = f"{100 + percent} * shared >= {2 * percent} * n_shingles"
    return (
        forms.join(
            forest.groupBy("doc_id").agg(F.expr("sum(links) AS links")),
            "doc_id",
            "left",
        )
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .selectExpr(
            "form",
            "coalesce(component, doc_id) AS component_id",
            f"coalesce(links, 0) + if({copies_are_linked}, copies - 1, 0) AS n_links",
        )
        .where("n_links > 0")
    )


def _cluster_documents(
    docs: DataFrame,
    shingle_words: int,
    percent: int,
    blocking: Blocking,
    find_links: Callable[[DataFrame, int, Blocking, ScratchDir], DataFrame],
) -> DataFrame:
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingle_words must be positive and percent between 1 and 100."
        )
    spark = docs.sparkSession
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").where(
        "doc_id IS NOT NULL"
    )
    with ScratchDir(spark, "jaccard") as scratch:
        rows = scratch.keep(
            _build_reduced_rows(texts, shingle_words, percent, blocking, scratch)
        )
        first_values = [
            F.first(name).alias(name) for name in rows.drop("form", "doc_id").columns
        ]
        forms = scratch.keep(
            rows.where("form IS NOT NULL")
            .groupBy("form")
            .agg(
                F.expr("min(doc_id) AS doc_id"),
                F.expr("count(*) AS copies"),
                *first_values,
            )
        )
        forest = find_links(forms, percent, blocking, scratch)
        components = _assign_components(forms, forest, percent, scratch)
        clusters = join_salted(rows, components, "form", spread_by="doc_id").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
        )
        return ScratchDir(spark, "similarity-classes").keep(clusters)


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    blocking: Blocking = Blocking(),
) -> DataFrame:
    """Cluster documents by Jaccard similarity and return (doc_id, n_shingles, component_id, n_links).

    A document's shingle set is its distinct n-grams of `shingle_words` words, with ASCII letters
    lowercased. Two documents are linked if the intersection of their sets is at least `percent`
    percent of the union. component_id is the minimum doc_id in the connected component, and n_links
    is the number of directly linked documents.

    A text with fewer words forms a single shingle. A null or blank text has no shingles and no
    links. Rows with the same doc_id are treated as one document with the union of their shingles.
    Rows with a null doc_id cannot be identified and are omitted. Texts are never truncated, other
    columns are ignored, and empty input returns no rows.
    """
    return _cluster_documents(docs, shingle_words, percent, blocking, _find_all_links)


def find_duplicate_clusters(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    blocking: Blocking = Blocking(),
) -> DataFrame:
    """Return `similarity_classes` without n_links, avoiding all-pairs comparison in large clusters."""
    return _cluster_documents(
        docs, shingle_words, percent, blocking, _find_spanning_links
    ).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest doc_id in each cluster from `find_duplicate_clusters`.

    If several rows have that id, keep the one whose text sorts first. Rows with a null id are all kept.
    """
    clusters = find_duplicate_clusters(docs, shingle_words, percent)
    rows = wrap_rows_in_struct(docs).withColumn("doc_id", F.col("row.doc_id"))
    rows_with_id = rows.where("doc_id IS NOT NULL")
    # Join the texts only to the few ids that are dropped or have multiple rows.
    affected_ids, _ = materialize_decisions(
        clusters.join(rows_with_id.groupBy("doc_id").count(), "doc_id")
        .where("doc_id != component_id OR count > 1")
        .selectExpr("doc_id", "doc_id = component_id AS stays"),
        row_bytes=16,
    )
    duplicate_id_rows = rows_with_id.join(
        affected_ids.where("stays"), "doc_id", "left_semi"
    )
    return (
        rows_with_id.join(affected_ids, "doc_id", "left_anti")
        .unionByName(first_per_key(duplicate_id_rows, ["doc_id"], ["row.text"]))
        .unionByName(rows.where("doc_id IS NULL"))
        .select("row.*")
    )
