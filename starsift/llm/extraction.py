"""Extract the main text of web pages using a wrapper inferred from all pages of each host.

Only page expressions are shuffled, never raw pages. Tasks first merge pages with the same shape.
A host's shapes are then aligned within buckets and finally across buckets, streaming in a fixed
order at each stage. This tolerates any host skew and makes the result independent of partitioning.

If a host's shapes exceed the size limit for one wrapper, they are split across multiple wrappers
by similarity, and each page is extracted with the wrapper that covers its shape.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.article import find_article_blocks
from starsift.llm.markup import tokenize
from starsift.llm.urls import url_host
from starsift.llm.wrappers import (
    Term,
    hash_text,
    from_bytes,
    generalise,
    build_page_expression,
    to_bytes,
)
from starsift.operators.lookup import lookup
from starsift.operators.ranking import number_rows, top_per_group
from starsift.operators.sizes import repartition_by_keys
from starsift.sources.workspace import materialize

_N_BUCKETS = 64
_WRAPPERS_PER_BATCH = 1000
_SHAPES_SCHEMA = pa.schema(
    [("host", pa.string()), ("shape", pa.int64()), ("wrapper", pa.binary())]
)
_SHAPES_DDL = "host string, shape bigint, wrapper binary"
# Number of a host's shapes that one task splits into wrappers.
_SHAPES_PER_RUN = 500
# Each wrapper also learns from this many adjacent shapes on either side, so that wherever a layout
# is split, each part still sees the six pages needed to detect static text.
_N_NEIGHBOURS = 5
_FALLBACK_SHAPE = -1


def _to_record_batches(
    rows: Iterable[tuple[str, int, Term | None]],
) -> Iterator[pa.RecordBatch]:
    serialized = (
        (host, shape, wrapper and to_bytes(wrapper)) for host, shape, wrapper in rows
    )
    while chunk := list(islice(serialized, _WRAPPERS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=_SHAPES_SCHEMA)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def _merge_equal_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers: dict[tuple[str, int], Term] = {}
    for host, page in _rows(batches):
        expression, _ = build_page_expression(tokenize(page))
        key = host, hash_text(str(expression))
        wrappers[key] = (
            generalise(wrappers[key], expression) if key in wrappers else expression
        )
        if (
            len(wrappers) == _WRAPPERS_PER_BATCH
            or wrappers[key].usage.n_pages == _WRAPPERS_PER_BATCH
        ):
            yield from _to_record_batches(
                (*key, wrapper) for key, wrapper in wrappers.items()
            )
            wrappers.clear()
    yield from _to_record_batches((*key, wrapper) for key, wrapper in wrappers.items())


def _is_within_term_limit(wrapper: Term, max_terms: int) -> bool:
    return next(islice(wrapper.walk(), max_terms, None), None) is None


def _align_shapes_by_bucket(
    shapes: DataFrame, n_buckets: int, max_terms: int
) -> DataFrame:
    """Merge shapes into one wrapper per host and bucket, using the bucket as the output `shape`.

    The wrapper is null if the merged shapes exceed `max_terms` or any input wrapper is null.
    """

    def merge_bucket(rows: Iterator[list]) -> Term | None:
        wrapper = None
        for _, shape_rows in groupby(rows, itemgetter(2)):
            serialized = map(itemgetter(3), shape_rows)
            if (first := next(serialized)) is None:
                return None
            shape_wrapper = reduce(
                generalise, map(from_bytes, serialized), from_bytes(first)
            )
            if wrapper is None:
                wrapper = shape_wrapper
            elif not _is_within_term_limit(
                wrapper := generalise(wrapper, shape_wrapper), max_terms
            ):
                return None
        return wrapper

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = groupby(_rows(batches), itemgetter(0, 1))
        return _to_record_batches((*key, merge_bucket(rows)) for key, rows in buckets)

    bucketed = shapes.select(
        "host", (F.col("shape") % n_buckets).alias("bucket"), "shape", "wrapper"
    )
    ordered = bucketed.repartition("host", "bucket").sortWithinPartitions(
        "host", "bucket", "shape"
    )
    return ordered.mapInArrow(align_partition, _SHAPES_DDL)


def _hash_label_paths(term: Term, parent_hash: int = 0) -> set[int]:
    """Return the hash of every label path from this term to itself or a descendant."""
    path_hash = hash_text(f"{parent_hash} {term.label}")
    return {path_hash}.union(
        *(_hash_label_paths(child, path_hash) for child in term.body)
    )


def _rank_shapes_by_similarity(shapes: DataFrame) -> DataFrame:
    """Deduplicate shapes and add `place`, a per-host rank that keeps similar layouts adjacent.

    Shapes are sorted by their label paths, starting with the host's most frequent, so names that
    vary from page to page have the least influence on the order.
    """

    def merge_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (*key, reduce(generalise, (from_bytes(row[2]) for row in shape_rows)))
            for key, shape_rows in groupby(_rows(batches), itemgetter(0, 1))
        )

    @F.arrow_udf("array<bigint>")
    def hash_paths(serialized: pa.Array) -> pa.Array:
        path_hashes = [
            list(_hash_label_paths(from_bytes(value.as_py()))) for value in serialized
        ]
        return pa.array(path_hashes, pa.list_(pa.int64()))

    keys = ["host", "shape"]
    ordered = repartition_by_keys(shapes, *keys).sortWithinPartitions(*keys)
    merged = materialize(ordered.mapInArrow(merge_duplicates, _SHAPES_DDL))
    paths = materialize(
        merged.select(*keys, F.explode(hash_paths("wrapper")).alias("path"))
    )
    path_counts = lookup(
        paths, materialize(paths.groupBy("host", "path").count()), "host", "path"
    )
    layout = F.sort_array(F.collect_list(F.struct("count", "path")), asc=False).alias(
        "layout"
    )
    numbered = number_rows(
        path_counts.groupBy(*keys).agg(layout), ["host", "layout", "shape"], "n"
    )
    host_offsets = materialize(numbered.groupBy("host").agg(F.min("n").alias("start")))
    rank = (F.col("n") - F.col("start")).alias("place")
    return merged.join(lookup(numbered, host_offsets, "host").select(*keys, rank), keys)


def _split_wrappers(shapes: DataFrame, max_terms: int) -> DataFrame:
    """Split each host's shapes across wrappers, returning `(host, shapes, wrapper)`.

    Each shape appears in exactly one row, and each host gets a fallback row for unseen shapes.
    """

    def split_run(run: pa.Table) -> pa.Table:
        rows, parts = run.sort_by("place").to_pylist(), []
        terms = [from_bytes(row["wrapper"]) for row in rows]
        owned_indices = [i for i, row in enumerate(rows) if row["home"] == row["run"]]
        start, end = (
            (owned_indices[0], owned_indices[-1] + 1) if owned_indices else (0, 0)
        )
        while start < end:
            wrapper, stop = terms[start], start + 1
            while stop < end and _is_within_term_limit(
                merged := generalise(wrapper, terms[stop]), max_terms
            ):
                wrapper, stop = merged, stop + 1
            neighbours = terms[:start][-_N_NEIGHBOURS:] + terms[stop:][:_N_NEIGHBOURS]
            wrapper = reduce(generalise, neighbours, wrapper)
            parts.append(([row["shape"] for row in rows[start:stop]], wrapper))
            start = stop
        return pa.table(
            {
                "host": run["host"][: len(parts)],
                "shapes": pa.array(
                    [shape_ids for shape_ids, _ in parts], pa.list_(pa.int64())
                ),
                "wrapper": pa.array([to_bytes(term) for _, term in parts], pa.binary()),
                "n_pages": pa.array(
                    [term.usage.n_pages for _, term in parts], pa.int64()
                ),
            }
        )

    def get_run_id(offset: int) -> Column:
        return F.floor(F.greatest(F.col("place") + offset, F.lit(0)) / _SHAPES_PER_RUN)

    runs = F.explode(
        F.sequence(get_run_id(-_N_NEIGHBOURS), get_run_id(_N_NEIGHBOURS))
    ).alias("run")
    ranked = _rank_shapes_by_similarity(shapes).select(
        "*", get_run_id(0).alias("home"), runs
    )
    grouped = repartition_by_keys(ranked, "host", "run").groupBy("host", "run")
    schema = "host string, shapes array<bigint>, wrapper binary, n_pages bigint"
    wrappers = materialize(grouped.applyInArrow(split_run, schema))
    largest = top_per_group(wrappers, ["host"], [F.desc("n_pages"), "shapes"], 1)
    fallbacks = largest.select("host", F.lit([_FALLBACK_SHAPE]), "wrapper")
    return wrappers.drop("n_pages").union(fallbacks)


def infer_wrappers(pages: DataFrame, max_terms: int = 4000) -> DataFrame:
    """Infer `(host, shapes, wrapper)` from `(url, html)`. The result can be saved for later crawls.

    Pages without a host are grouped under the empty host, and null or empty pages are ignored. If a
    host's merged shapes exceed `max_terms`, they are split across wrappers of that size, each of
    which then also learns from the nearest other shapes. `shapes` lists the shapes a wrapper
    covers; the host's row with `[-1]` is the fallback for any shape not listed elsewhere.
    """
    valid_pages = pages.filter(F.col("html") != "").select(
        url_host().alias("host"), "html"
    )
    shapes = valid_pages.mapInArrow(_merge_equal_shapes, _SHAPES_DDL)
    hosts = materialize(
        _align_shapes_by_bucket(
            _align_shapes_by_bucket(shapes, _N_BUCKETS, max_terms), 1, max_terms
        )
    )
    fallback = F.lit([_FALLBACK_SHAPE]).cast("array<bigint>").alias("shapes")
    host_wrappers = hosts.filter(F.col("wrapper").isNotNull()).select(
        "host", fallback, "wrapper"
    )
    oversized_hosts = hosts.filter(F.col("wrapper").isNull()).select("host")
    if oversized_hosts.isEmpty():
        return host_wrappers
    remaining_pages = lookup(
        valid_pages, materialize(oversized_hosts), "host", how="left_semi"
    ).select("host", "html")
    remaining_shapes = remaining_pages.mapInArrow(_merge_equal_shapes, _SHAPES_DDL)
    return host_wrappers.unionByName(_split_wrappers(remaining_shapes, max_terms))


def _join_wrappers(packed: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Join each `(page, host)` row to the `wrapper` for its shape, or null for an unknown host."""

    @F.arrow_udf("bigint")
    def hash_shapes(pages: pa.Array) -> pa.Array:
        shapes = (
            (
                hash_text(str(build_page_expression(tokenize(page))[0]))
                if page
                else _FALLBACK_SHAPE
            )
            for page in (value.as_py() for value in pages)
        )
        return pa.array(shapes, pa.int64())

    if "shapes" not in wrappers.columns:
        wrappers = wrappers.withColumn("shapes", F.lit([_FALLBACK_SHAPE]))
    parts = wrappers.withColumn("part", F.get("shapes", 0))
    split_parts = parts.filter(F.col("part") != _FALLBACK_SHAPE)
    if split_parts.isEmpty():
        return lookup(packed, wrappers.select("host", "wrapper"), "host", how="left")
    routes = materialize(
        split_parts.select("host", F.explode("shapes").alias("shape"), "part")
    )
    split_hosts = materialize(
        routes.select("host", F.lit(True).alias("is_split")).distinct()
    )
    flagged = lookup(packed, split_hosts, "host", how="left")
    shape = hash_shapes(F.when(F.col("is_split"), F.col("page.html"))).alias("shape")
    routed = lookup(
        flagged.select("page", "host", shape), routes, "host", "shape", how="left"
    )
    routed = materialize(routed.fillna({"part": _FALLBACK_SHAPE}))
    return lookup(
        routed, parts.select("host", "part", "wrapper"), "host", "part", how="left"
    )


def extract_main_text(page: str, wrapper: Term | None = None) -> str:
    """Align a page with its host's wrapper and concatenate the blocks in the article's slots."""
    expression, texts = build_page_expression(tokenize(page))
    aligned = (
        generalise(wrapper, expression, same_pages=True) if wrapper else expression
    )
    return " ".join(texts[block] for block in find_article_blocks(aligned, texts))


def extract_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add the article `text` to rows with `(url, html)`, replacing any existing `text` column.

    Article blocks are decoded, trimmed and joined in page order, with whitespace collapsed to
    single spaces. Menus, headers, footers, sidebars, notices, adverts, forms and comments are
    removed, based on their markup or on the content of their slots across the host's pages. By
    default, `wrappers` are inferred from `pages`. Pages from unknown hosts are extracted without a
    wrapper, and null or empty pages yield an empty string. Each input row is returned exactly once.
    Ties between equally weighted page regions go to the first.
    """

    @F.arrow_udf("string")
    def extract_articles(pages: pa.Array, serialized: pa.Array) -> pa.Array:
        texts = [""] * len(pages)
        dict_encoded = serialized.fill_null(b"").dictionary_encode()
        wrapper_ids = dict_encoded.indices.to_pylist()
        sorted_indices = sorted(range(len(pages)), key=wrapper_ids.__getitem__)
        for wrapper_id, row_indices in groupby(sorted_indices, wrapper_ids.__getitem__):
            wrapper_bytes = dict_encoded.dictionary[wrapper_id].as_py()
            wrapper = from_bytes(wrapper_bytes) if wrapper_bytes else None
            for i in row_indices:
                texts[i] = extract_main_text(pages[i].as_py() or "", wrapper)
        return pa.array(texts, pa.string())

    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    packed = pages.select(F.struct("*").alias("page"), "url", url_host().alias("host"))
    joined = _join_wrappers(packed, wrappers)
    extracted = joined.select(
        "page", extract_articles("page.html", "wrapper").alias("text")
    )
    other_columns = (name for name in pages.columns if name.lower() != "text")
    return extracted.select(
        *(F.col("page")[name].alias(name) for name in other_columns), "text"
    )
