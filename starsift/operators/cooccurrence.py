"""Find item pairs that share a minimum number of baskets, using an exact sparse matrix product.

Per-basket pairs are never shuffled. Items are hashed into blocks, and blocks are grouped into a few
bands. Each task receives two bands as compressed payloads, then decompresses and multiplies one
tile (a pair of blocks) at a time. Each input row is therefore shuffled, as a few bytes, once per
band present in its basket, regardless of basket size or tile count. Each pair is fully aggregated
within its tile, so a task emits only pairs that meet the minimum count or are in an item's top k.
Skew is handled in two ways:

* Items too popular for one tile go into a dedicated block. Its tiles are salted by basket, and
  their partial sums are merged afterwards.
* Candidate generation skips a basket that is much larger than an item's other baskets. A partner
  sharing `min_common` baskets is still found when `min_common - 1` are deferred, and only those
  candidates are then looked up in the deferred baskets. An account that rated everything thus
  costs linear work and is still counted in full.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.vectors import packed, get_run_indices, spans, unpack_array
from starsift.operators.lookup import lookup
from starsift.operators.ranking import top_per_group
from starsift.sources.workspace import materialize

TILE_ROWS = 1_000_000

# Also used as a band id, since the popular block has a dedicated band.
_POPULAR_BLOCK = -1
# Approximate maximum rows in a task's payloads, as a multiple of the tile size.
_PACKED_TILES = 16
_PAYLOAD_DDL = "band int, other int, block int, lot int, steps binary, slots binary, weights binary"
_PRODUCTS_PER_BATCH = 250_000
_SCORE_DECIMALS = 9

Values = TypeVar("Values", np.ndarray, Column)


class PairStats(NamedTuple):
    """Item pair statistics, held as NumPy arrays inside a task and as Spark columns outside."""

    item: Values
    partner: Values
    n_common: Values
    product_sum: Values
    item_scale: Values
    partner_scale: Values


ScoreFunction = Callable[[PairStats], Values]


def compute_co_occurrences(
    df: DataFrame, min_common: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Compute `(item, partner, n_common, product_sum)` from distinct `(basket, item, weight)` rows.

    Returns both orderings of each item pair that shares at least `min_common` baskets.
    `product_sum` is the dot product of their weights. Each tile has about `tile_rows` rows.
    """
    pairs = _compute_pair_stats(
        df, min_common, F.lit(1.0), lambda stats: stats, tile_rows
    )
    return pairs.drop("item_scale", "partner_scale")


def top_k_co_occurrences(
    df: DataFrame,
    k: int,
    min_common: int,
    score_fn: ScoreFunction,
    scale: Column | float = 1.0,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each item's top `k` co-occurrences: the `PairStats` fields, `score` and `rank_no`.

    `scale` is an aggregate over an item's rows, such as its norm. `score_fn` must use only plain
    arithmetic, as it is applied to both arrays and columns. Ties are broken by ascending partner.
    """

    def select_top_k(stats: PairStats) -> PairStats:
        order = np.lexsort(
            (stats.partner, -score_fn(stats).round(_SCORE_DECIMALS), stats.item)
        )
        ranks = np.arange(len(order)) - np.searchsorted(stats.item, stats.item)
        return PairStats(*(values[order[ranks < k]] for values in stats))

    pairs = _compute_pair_stats(df, min_common, F.lit(scale), select_top_k, tile_rows)
    scored = pairs.withColumn(
        "score", score_fn(PairStats(*map(F.col, PairStats._fields)))
    )
    return top_per_group(
        scored, ["item"], [F.round("score", _SCORE_DECIMALS).desc(), "partner"], k
    )


def top_k_by_cosine(df: DataFrame, k: int, min_common: int) -> DataFrame:
    """Return `(item, rank_no, partner, n_common, cosine)` for each item's top `k` by cosine."""
    norm = F.nullif(F.sqrt(F.sum(F.pow("weight", 2))), F.lit(0.0))

    def cosine_similarity(pairs: PairStats) -> Values:
        return pairs.product_sum / pairs.item_scale / pairs.partner_scale

    nearest = top_k_co_occurrences(df, k, min_common, cosine_similarity, norm)
    return nearest.select(
        "item", "rank_no", "partner", "n_common", F.col("score").alias("cosine")
    )


def _compute_pair_stats(
    df: DataFrame,
    min_common: int,
    scale: Column,
    prune_fn: Callable[[PairStats], PairStats],
    tile_rows: int,
) -> DataFrame:
    """Compute `PairStats` for pairs meeting `min_common`. `prune_fn` filters unsalted tiles."""
    items = df.groupBy("item").agg(
        F.count("*").alias("n"), scale.cast("double").alias("scale")
    )
    items = items.where((F.col("n") >= min_common) & F.col("item").isNotNull())
    items = materialize(items.withColumn("is_popular", F.col("n") > tile_rows / 2))
    layout = _plan_tile_layout(df, items, tile_rows)

    def multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for low, high, tile in _iter_tiles(batches, tile_rows):
            is_complete = low != _POPULAR_BLOCK
            for block_pair in {(low, high), (high, low)}:
                for stats in tile.products(
                    *block_pair, min_common if is_complete else 1
                ):
                    yield tile.named(prune_fn(stats) if is_complete else stats)

    item_type = df.schema["item"].dataType.simpleString()
    types = [item_type, item_type, "bigint", "double", "double", "double"]
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in zip(PairStats._fields, types, strict=True)
    )
    pairs = _partition_by_band_pair(df, items, layout).mapInArrow(
        multiply_tiles, schema
    )
    if not layout.n_salts:
        return pairs
    return (
        pairs.groupBy("item", "partner", "item_scale", "partner_scale")
        .agg(
            F.sum("n_common").alias("n_common"),
            F.sum("product_sum").alias("product_sum"),
        )
        .where(F.col("n_common") >= min_common)
    )


class _TileLayout(NamedTuple):
    """Partitioning plan. A lot is a partition of baskets; `n_salts` is 0 if no item is popular."""

    n_blocks: int
    n_bands: int
    n_lots: int
    n_salts: int


def _plan_tile_layout(df: DataFrame, items: DataFrame, tile_rows: int) -> _TileLayout:
    popular_count = F.when(F.col("is_popular"), F.col("n"))
    n_rows, n_popular_rows = (
        items.agg(F.sum("n"), F.sum(popular_count)).fillna(0).first()
    )
    n_pairs = df.groupBy("basket").count().agg(F.sum(F.pow("count", 2))).first()[0] or 0
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    task_rows = _PACKED_TILES * tile_rows

    def estimate_splits(max_rows: int) -> float:
        """Estimate the number of splits needed for any two to fit in `max_rows`.

        The size of two splits is bounded by both their row count and their pair count.
        """
        return min(2 * n_rows / max_rows, math.sqrt(2 * n_pairs / max_rows))

    n_bands = math.ceil(max(estimate_splits(task_rows), math.sqrt(2 * parallelism)))
    n_blocks = n_bands * math.ceil(max(1, estimate_splits(tile_rows) / n_bands))
    n_lots = math.ceil(
        max(1, n_rows / tile_rows, min(parallelism, _PACKED_TILES * n_rows / tile_rows))
    )
    n_salts = (
        1 + (n_rows // n_bands + n_popular_rows) // task_rows if n_popular_rows else 0
    )
    return _TileLayout(n_blocks, n_bands, n_lots, n_salts)


def _partition_by_band_pair(
    df: DataFrame, items: DataFrame, layout: _TileLayout
) -> DataFrame:
    """Build each block's payloads and item list, and partition them by band pair."""
    n_blocks, n_bands, n_lots, n_salts = layout
    hash_block = F.pmod(F.xxhash64("item"), F.lit(n_blocks)).cast("int")
    item_index = materialize(
        items.withColumn(
            "block", F.when(F.col("is_popular"), _POPULAR_BLOCK).otherwise(hash_block)
        )
        .withColumn(
            "slot", F.row_number().over(Window.partitionBy("block").orderBy("item")) - 1
        )
        .select("item", "scale", "block", "slot")
    )
    payloads = (
        lookup(df.where(F.col("basket").isNotNull()), item_index.drop("scale"), "item")
        .select("basket", "block", "slot", "weight")
        .repartition(n_lots, "basket")
        .withColumn("lot", F.spark_partition_id())
        .mapInArrow(lambda batches: _pack_payloads(batches, n_bands), _PAYLOAD_DDL)
    )
    is_popular = F.col("block") == _POPULAR_BLOCK
    low = F.least("band", "other")
    high = F.greatest("band", "other")
    bands = F.sequence(F.lit(_POPULAR_BLOCK if n_salts else 0), F.lit(n_bands - 1))
    salts = F.sequence(
        F.lit(0), F.when(low == _POPULAR_BLOCK, n_salts - 1).otherwise(0)
    )
    item_lists = (
        item_index.groupBy("block")
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", "item", "scale"))).alias(
                "listed"
            )
        )
        .select(
            "block",
            F.col("listed.item").alias("items"),
            F.col("listed.scale").alias("scales"),
        )
        .withColumn(
            "band",
            F.when(is_popular, _POPULAR_BLOCK).otherwise(F.col("block") % n_bands),
        )
        .withColumn("other", F.explode(bands))
        .withColumn("lot", F.explode(salts))
    )
    n_salted = (n_bands + 1) * n_salts
    partition_id = F.when(
        low == _POPULAR_BLOCK, (high + 1) * n_salts + F.col("lot") % max(1, n_salts)
    )
    partition_id = partition_id.otherwise(
        n_salted + (high * (high + 1) / 2).cast("int") + low
    )
    combined = payloads.unionByName(item_lists, allowMissingColumns=True)
    return combined.repartitionById(
        n_salted + n_bands * (n_bands + 1) // 2, partition_id
    )


def _pack_payloads(
    batches: Iterator[pa.RecordBatch], n_bands: int
) -> Iterator[pa.RecordBatch]:
    """Pack one basket partition: per block and band, the rows with a partner in that band."""
    if not (buffered := list(batches)):
        return
    table = pa.Table.from_batches(buffered)
    baskets = pc.index_in(table["basket"], table["basket"].unique()).to_numpy()
    blocks, slots, weights = (
        table[name].to_numpy() for name in ("block", "slot", "weight")
    )
    order = np.argsort(blocks.astype(np.int64) * len(baskets) + baskets)
    baskets, blocks, slots, weights = (
        baskets[order],
        blocks[order],
        slots[order],
        weights[order],
    )
    bands = np.where(blocks == _POPULAR_BLOCK, _POPULAR_BLOCK, blocks % n_bands)
    lot = table["lot"][0].as_py()
    rows_by_block = get_run_indices(blocks)
    for other_band in np.unique(bands):
        in_other_band = bands == other_band
        has_partner = np.bincount(baskets, in_other_band)[baskets] > in_other_band
        payloads = [
            (
                *np.array([bands[rows[0]], other_band, blocks[rows[0]], lot], np.int32),
                *map(
                    packed,
                    (np.diff(baskets[rows], prepend=0), slots[rows], weights[rows]),
                ),
            )
            for block_rows in rows_by_block
            if len(rows := block_rows[has_partner[block_rows]])
        ]
        if payloads:
            names = [column.split()[0] for column in _PAYLOAD_DDL.split(",")]
            yield pa.record_batch(
                list(map(pa.array, zip(*payloads, strict=True))), names=names
            )


class _BlockRows(NamedTuple):
    """Rows of one block. `slots` holds indices into the block's item list."""

    block: int
    baskets: np.ndarray
    slots: np.ndarray
    weights: np.ndarray


def _iter_tiles(
    batches: Iterator[pa.RecordBatch], tile_rows: int
) -> Iterator[tuple[int, int, "_Tile"]]:
    """Decompress a task's tiles lazily, splitting popular tiles at basket boundaries."""
    payloads = defaultdict(dict)
    item_lists = {}
    bands = {}
    for batch in batches:
        keys = zip(*(column.to_pylist() for column in batch.columns[:4]), strict=True)
        for key, *blobs, items, scales in zip(keys, *batch.columns[4:], strict=True):
            band, other_band, block, lot = key
            if items.is_valid:
                item_lists[block] = items.values, scales.values.to_numpy(
                    zero_copy_only=False
                )
            else:
                bands[block], payloads[block][lot] = (band, other_band), [
                    b.as_buffer() for b in blobs
                ]

    for low, high in combinations_with_replacement(sorted(payloads), 2):
        if bands[low] != bands[high][::-1]:
            continue
        chunks, n_baskets, n_rows = [], 0, 0
        lots = sorted(payloads[low].keys() & payloads[high].keys())
        for lot in lots:
            matched = _filter_co_occurring_rows(
                {block: payloads[block][lot] for block in (low, high)}, n_baskets
            )
            if len(matched[0].baskets):
                chunks += matched
                n_baskets = matched[0].baskets[-1] + 1
                n_rows += sum(len(chunk.baskets) for chunk in matched)
            if chunks and (
                lot == lots[-1] or (low == _POPULAR_BLOCK and n_rows >= tile_rows)
            ):
                tile = _Tile(
                    chunks, {block: item_lists[block] for block in (low, high)}
                )
                chunks, n_baskets, n_rows = [], 0, 0
                yield low, high, tile


def _filter_co_occurring_rows(
    payloads: dict[int, list[pa.Buffer]], basket_offset: int
) -> list[_BlockRows]:
    """Return a lot's rows with a partner in the tile, renumbering baskets from `basket_offset`."""
    baskets = {
        block: unpack_array(deltas).cumsum()
        for block, (deltas, _, _) in payloads.items()
    }
    n_baskets = 1 + max(ids[-1] for ids in baskets.values())
    sizes = [np.bincount(ids, minlength=n_baskets) for ids in baskets.values()]
    is_shared = sizes[0] > 1 if len(sizes) == 1 else np.logical_and(*sizes)
    chunks = []
    for block, (_, slots, weights) in payloads.items():
        rows = np.flatnonzero(is_shared[baskets[block]])
        basket_ids = (np.diff(baskets[block][rows], prepend=-1) > 0).cumsum() + (
            basket_offset - 1
        )
        chunks.append(
            _BlockRows(
                block,
                basket_ids,
                unpack_array(slots)[rows],
                unpack_array(weights)[rows],
            )
        )
    return chunks


class _Tile:
    """The rows of two blocks, integer-encoded and sorted by basket and item."""

    def __init__(
        self,
        chunks: list[_BlockRows],
        item_lists: dict[int, tuple[pa.Array, np.ndarray]],
    ):
        item_ids, scales = zip(*item_lists.values(), strict=True)
        item_order = pc.sort_indices(pa.concat_arrays(item_ids)).to_numpy()
        self._names = pa.concat_arrays(item_ids).take(item_order)
        self._scales = np.concatenate(scales)[item_order]
        codes = dict(
            zip(
                item_lists,
                np.split(np.argsort(item_order), [len(item_ids[0])]),
                strict=False,
            )
        )
        cells = np.concatenate(
            [
                chunk.baskets * len(item_order) + codes[chunk.block][chunk.slots]
                for chunk in chunks
            ]
        )
        order = np.argsort(cells)
        self._cells = cells[order]
        self._baskets, self._items = np.divmod(self._cells, len(item_order))
        self._blocks = np.repeat(list(item_lists), list(map(len, item_ids)))[
            item_order
        ][self._items]
        self._weights = np.concatenate([chunk.weights for chunk in chunks])[order]

    def named(self, pairs: PairStats) -> pa.RecordBatch:
        """Convert pairs to a record batch, restoring the original item ids."""
        item_ids = {
            field: self._names.take(getattr(pairs, field))
            for field in ("item", "partner")
        }
        scales = {
            field: getattr(pairs, field) for field in ("item_scale", "partner_scale")
        }
        nullable_scales = {
            field: pa.array(values, from_pandas=True)
            for field, values in scales.items()
        }
        return pa.record_batch(pairs._asdict() | item_ids | nullable_scales)

    def products(
        self, block: int, partner_block: int, min_common: int
    ) -> Iterator[PairStats]:
        """Yield frequent pairs in item order, in bounded batches that never split an item."""
        partner_rows = np.flatnonzero(self._blocks == partner_block)
        offsets = np.searchsorted(
            self._baskets[partner_rows], np.arange(self._baskets[-1] + 2)
        )
        starts = offsets[self._baskets]
        ends = offsets[self._baskets + 1]
        rows = np.flatnonzero(self._blocks == block)
        rows = rows[np.lexsort((starts[rows] - ends[rows], self._items[rows]))]

        items = self._items[rows]
        costs = ends[rows] - starts[rows]
        item_starts = np.searchsorted(items, items)
        is_largest = np.arange(len(rows)) - item_starts < min_common - 1
        other_costs = np.bincount(items, costs * ~is_largest)[items]
        is_deferred = is_largest & (costs > other_costs)
        batch_ids = (
            np.where(is_deferred, other_costs, costs).cumsum()[item_starts]
            // _PRODUCTS_PER_BATCH
        )
        for batch in get_run_indices(batch_ids):
            active_rows = rows[batch[~is_deferred[batch]]]
            deferred_rows = rows[batch[is_deferred[batch]]]
            if len(active_rows):
                item_rows, positions = spans(
                    active_rows, starts[active_rows], ends[active_rows]
                )
                yield self._add_up(
                    item_rows, partner_rows[positions], deferred_rows, min_common
                )

    def _add_up(
        self,
        item_rows: np.ndarray,
        partner_rows: np.ndarray,
        deferred_rows: np.ndarray,
        min_common: int,
    ) -> PairStats:
        n_items = len(self._names)
        items = self._items
        weights = self._weights
        pairs = pa.array(
            items[item_rows] * n_items + items[partner_rows]
        ).dictionary_encode()
        item, partner = np.divmod(pairs.dictionary.to_numpy(), n_items)

        bounds = (
            np.searchsorted(item, items[deferred_rows], side)
            for side in ("left", "right")
        )
        probe_rows, candidates = spans(deferred_rows, *bounds)
        probe_keys = self._baskets[probe_rows] * n_items + partner[candidates]
        positions = np.searchsorted(self._cells, probe_keys)
        is_match = self._cells.take(positions, mode="clip") == probe_keys

        pair_ids = np.concatenate([pairs.indices.to_numpy(), candidates[is_match]])
        item_rows = np.concatenate([item_rows, probe_rows[is_match]])
        partner_rows = np.concatenate([partner_rows, positions[is_match]])
        counts = np.bincount(pair_ids)
        sums = np.bincount(pair_ids, weights[item_rows] * weights[partner_rows])
        stats = PairStats(
            item, partner, counts, sums, self._scales[item], self._scales[partner]
        )
        is_valid = (counts >= min_common) & (item != partner)
        return PairStats(*(values[is_valid] for values in stats))
