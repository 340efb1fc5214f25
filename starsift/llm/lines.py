"""Dropping lines whose template recurs across documents, with built-in functions only.

Lines are parsed by a tree of fixed depth (He et al., 2017): first by their number of tokens, then
by their leading tokens. Tokens with a digit are variable from the start. Within a leaf, a token is
variable if it is much rarer at its position than the line's constant part, and a line joins the
cluster of a more frequent one that has enough of its constant tokens. These rules replace the usual
one-by-one merging, so the templates do not depend on the order of the lines, and a leaf of any size
is handled by aggregation rather than in one task.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import evaluate_once
from starsift.functions.numbers import uniform_hash
from starsift.llm.tables import document_key, unique_column_name
from starsift.operators.lookup import lookup
from starsift.sources.workspace import materialize

WILDCARD = "<*>"

# Busy leaves are broadcast as hash slots, of which there are this many at most.
_N_LEAF_SLOTS = 2**22
# A constant token is at least this common, relative to the line's constant part as a whole.
_CONSTANT_TOKEN_THRESHOLD = 0.5
# So many tokens at either end of a line tell that it was copied, even if it was edited then.
_END_TOKENS = 8


@dataclass(frozen=True)
class TemplateRule:
    """How lines are parsed, and when a template recurs.

    - `min_documents`: a template recurs if this many documents have it. Rows with the same id and
      text are one document.
    - `leading_tokens`: how many tokens, after the token count, lead to a leaf.
    - `similarity`: the least share of a line's tokens that its leaf may not make variable.
    - `passage_tokens`: a line with more tokens than this does not repeat by chance, so it is a
      template by itself from its second document on.
    - `spare_copies`: documents that consist mostly of repeated lines keep their passages. Set it
      ahead of a search for near duplicates, which needs the copies whole, and follow that search
      with `drop_repeated_passages`.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    similarity: float = 0.7
    passage_tokens: int | None = None
    spare_copies: bool = False

    def __post_init__(self) -> None:
        if (
            self.min_documents < 2
            or self.leading_tokens < 0
            or not 0.5 < self.similarity <= 1
        ):
            raise ValueError(
                "need min_documents >= 2, leading_tokens >= 0, 0.5 < similarity <= 1"
            )
        if self.passage_tokens is not None and self.passage_tokens < 0:
            raise ValueError("passage_tokens must not be negative")


def _normalize_whitespace(line: Column) -> Column:
    """The tokens with single spaces between."""
    is_plain = ~line.contains("  ") & ~line.rlike(r"[\t-\r]")
    return F.trim(F.when(is_plain, line).otherwise(F.regexp_replace(line, r"\s+", " ")))


def _mask_numeric_tokens(tokens: Column) -> Column:
    """Tokens of the `line` column, those with a digit masked unless all in the line have one."""
    has_word = F.col("line").rlike(r"(?<!\S)[^\s\d]++(?!\S)")
    masked = F.regexp_replace(tokens, r"(?<!\S)[^\s\d]*+\d\S*+", WILDCARD)
    return F.when(tokens.rlike(r"\d") & has_word, masked).otherwise(tokens)


def _parse_lines(documents: DataFrame, rule: TemplateRule) -> DataFrame:
    """`(key, line_no, line, n_tokens, leaf)` for every line that is not blank."""
    keyed = documents.select(
        document_key().alias("key"), F.split("text", "\n").alias("lines")
    )
    n_spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    leading = _mask_numeric_tokens(F.substring_index("line", " ", rule.leading_tokens))
    return (
        keyed.select("key", F.posexplode("lines").alias("line_no", "raw"))
        .select(
            "key",
            "line_no",
            evaluate_once(_normalize_whitespace(F.col("raw"))).alias("line"),
        )
        .filter(F.col("line") != "")
        .withColumn("n_tokens", evaluate_once(n_spaces + 1))
        .withColumn("leaf", evaluate_once(F.xxhash64("n_tokens", leading)))
    )


def _build_line_index(lines: DataFrame, rule: TemplateRule) -> DataFrame:
    """Each line's `leaf`. Where passages count, the same pass stores their places and ids."""
    if rule.passage_tokens is None:
        return lines.select("leaf")
    passage = F.when(F.col("n_tokens") > rule.passage_tokens, _hash_text("line")).alias(
        "passage"
    )
    columns = ["key", "line_no", "leaf", passage]
    if rule.spare_copies:
        ends = (
            F.lower(F.substring_index("line", " ", n))
            for n in (_END_TOKENS, -_END_TOKENS)
        )
        columns += ["n_tokens", F.array(*map(F.xxhash64, ends)).alias("ends")]
    return materialize(lines.select(*columns))


def _filter_frequent_leaves(
    lines: DataFrame, outline: DataFrame, rule: TemplateRule
) -> DataFrame:
    """The patterns in all leaves that are large enough for a recurring template, and a few more."""
    slot = F.pmod("leaf", F.lit(_N_LEAF_SLOTS))
    busy = outline.groupBy("leaf").count().filter(F.col("count") >= rule.min_documents)
    slots = busy.select(slot.alias("slot")).distinct()
    chosen = lines.join(F.broadcast(slots), slot == F.col("slot"), "left_semi")
    pattern = _mask_numeric_tokens(F.col("line")).alias("pattern")
    return materialize(chosen.select("key", "line_no", "leaf", pattern))


def _find_constant_positions(patterns: DataFrame, rule: TemplateRule) -> DataFrame:
    """`(number, constants, leader)` for the patterns with enough tokens common in their leaf.

    A token travels only as the hash of its cell, that is, of its leaf, position and text. A cell is
    led by its most frequent pattern, and a pattern by the one that leads enough of its constants.
    """
    split = patterns.withColumn("tokens", F.split("pattern", " "))
    needed = (
        F.ceil(F.round(F.size("tokens") * rule.similarity, 9))
        .cast("int")
        .alias("needed")
    )
    priority = (F.col("n_lines") + uniform_hash(F.col("pattern"))).alias("priority")
    tokens = split.select("*", needed, priority).select(
        "*", F.posexplode("tokens").alias("position", "token")
    )
    cell = F.xxhash64("leaf", "position", "token").alias("cell")
    counts = tokens.groupBy(cell).agg(
        F.sum("n_lines").alias("n"), F.max_by("number", "priority").alias("leader")
    )
    common = materialize(counts.filter(F.col("n") >= rule.min_documents))

    support = F.get(F.sort_array("fields.n", asc=False), F.col("needed") - 1)
    constants = F.filter(
        "fields",
        lambda field: field["n"] >= _CONSTANT_TOKEN_THRESHOLD * F.col("support"),
    )
    enough = F.filter(
        "leaders", lambda one, at: one == F.get("leaders", at + F.col("needed") - 1)
    )
    leader = F.coalesce(F.get(enough, 0), "number").alias("leader")
    return (
        lookup(tokens.select(cell, "number", "needed", "position"), common, "cell")
        .groupBy("number", "needed")
        .agg(F.collect_list(F.struct("position", "n", "leader")).alias("fields"))
        .filter(F.size("fields") >= F.col("needed"))
        .withColumn("support", evaluate_once(support))
        .withColumn("leaders", evaluate_once(F.sort_array(constants["leader"])))
        .select("number", constants["position"].alias("constants"), leader)
    )


def _extract_templates(lines: DataFrame, rule: TemplateRule) -> DataFrame:
    """`(pattern_id, template, cluster)` for the patterns that have much in common with others."""
    patterns = lines.groupBy("leaf", "pattern").agg(F.count("*").alias("n_lines"))
    patterns = materialize(
        patterns.withColumn("number", F.monotonically_increasing_id())
    )
    general = patterns.join(
        materialize(_find_constant_positions(patterns, rule)), "number"
    )

    def placed(positions: Column, token: Callable[[Column], Column]) -> Column:
        return F.transform(
            positions, lambda at: F.struct(at.alias("at"), token(at).alias("token"))
        )

    variables = F.array_except(F.sequence(F.lit(0), F.size("tokens") - 1), "constants")
    fields = F.concat(
        placed(F.col("constants"), lambda at: F.get("tokens", at)),
        placed(variables, lambda _: F.lit(WILDCARD)),
    )
    template = F.array_join(F.sort_array(fields)["token"], " ").alias("template")
    split = general.withColumn("tokens", F.split("pattern", " "))
    own = materialize(
        split.select(
            "number", "leader", _hash_text("pattern").alias("pattern_id"), template
        )
    )
    clusters = own.select(
        F.col("number").alias("leader"), _hash_text("template").alias("cluster")
    )
    return lookup(own, clusters, "leader").select("pattern_id", "template", "cluster")


def _hash_text(text: str) -> Column:
    """128 bits, as the lines of a large corpus would collide in 64."""
    return F.unhex(F.md5(text))


def _cluster_lines(lines: DataFrame, rule: TemplateRule) -> tuple[DataFrame, DataFrame]:
    """`(key, line_no, cluster)` for the lines that have a template, and the `_templates`."""
    places = lines.select("key", "line_no", _hash_text("pattern").alias("pattern_id"))
    templates = _extract_templates(lines, rule)
    clusters = materialize(templates.drop("template"))
    return (
        materialize(lookup(places, clusters, "pattern_id").drop("pattern_id")),
        templates,
    )


def _aggregate_recurring_clusters(uses: DataFrame, rule: TemplateRule) -> DataFrame:
    per_document = uses.groupBy("cluster", "key").count()
    figures = per_document.groupBy("cluster").agg(
        F.count("*").alias("n_documents"),
        F.sum("count").alias("n_lines"),
        F.min("key").alias("first"),
    )
    return materialize(figures.filter(F.col("n_documents") >= rule.min_documents))


def _find_repeated_passages(outline: DataFrame) -> DataFrame:
    """`(key, line_no)` for the long lines that an earlier document has too, spacing aside."""
    uses = outline.filter(F.col("passage").isNotNull()).drop("leaf")
    counted = uses.groupBy("passage").agg(
        F.min("key").alias("first"), F.count("*").alias("n")
    )
    repeated = lookup(
        uses, materialize(counted.filter(F.col("n") > 1).drop("n")), "passage"
    )
    return repeated.filter(F.col("key") != F.col("first")).select("key", "line_no")


def _exclude_near_duplicate_documents(
    passages: DataFrame, outline: DataFrame, dropped: DataFrame
) -> DataFrame:
    """The `passages` of documents that share at most half of the tokens which `dropped` leaves.

    Each end of a line stands for half of its tokens, and is shared if another document has it.
    """
    place = ["key", "line_no"]
    end = F.explode("ends").alias("end")
    document = F.xxhash64("key")
    is_shared = (F.min(document) != F.max(document)).alias("is_shared")
    shared = (
        outline.select("key", end).groupBy("end").agg(is_shared).filter("is_shared")
    )

    passages = materialize(passages.join(dropped, place, "left_anti"))
    left = outline.join(passages, "key", "left_semi").join(dropped, place, "left_anti")
    ends = materialize(left.select("key", "n_tokens", end))
    n_shared = F.sum(F.when(F.col("is_shared"), F.col("n_tokens")))
    copies = (
        lookup(ends, materialize(shared), "end", how="left")
        .groupBy("key")
        .agg((2 * n_shared > F.sum("n_tokens")).alias("is_copy"))
        .filter("is_copy")
    )
    return passages.join(materialize(copies), "key", "left_anti")


def _drop_lines(
    documents: DataFrame, dropped: DataFrame, count_as: str | None
) -> DataFrame:
    """Every row, its `text` without the lines that `dropped` names by `(key, line_no)`."""
    key, numbers, lines = (
        unique_column_name(documents, name) for name in ("key", "numbers", "lines")
    )
    per_document = dropped.groupBy(F.col("key").alias(key)).agg(
        F.collect_set("line_no").alias(numbers)
    )

    # The dropped lines grow with the corpus, so they are never broadcast. Stored, they let
    # adaptive execution split the partition of a much repeated row.
    marked = documents.withColumn(key, document_key()).join(
        materialize(per_document).hint("shuffle_hash"), key, "left"
    )
    marked = marked.withColumn(
        lines, F.when(F.col(numbers).isNotNull(), F.split("text", "\n"))
    )
    kept = F.array_except(F.sequence(F.lit(0), F.array_size(lines) - 1), numbers)
    rest = F.array_join(F.transform(kept, lambda number: F.get(lines, number)), "\n")
    changes = {"text": F.coalesce(rest, "text")}
    if count_as:
        changes[count_as] = F.coalesce(F.array_size(numbers), F.lit(0))
    return marked.withColumns(changes).drop(*{key, numbers, lines} - changes.keys())


def find_recurring_templates(
    documents: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """`(template, n_documents, n_lines, first_doc_id)` for the templates that `min_documents` have.

    A template has the `WILDCARD` wherever the lines of its cluster do not all have one constant.
    """
    parsed = _parse_lines(documents, rule)
    uses, templates = _cluster_lines(
        _filter_frequent_leaves(parsed, parsed.select("leaf"), rule), rule
    )
    tokens = F.posexplode(F.split("template", " ")).alias("at", "token")
    shared = F.when(F.min("token") == F.max("token"), F.min("token")).otherwise(
        WILDCARD
    )
    in_order = F.sort_array(F.collect_list(F.struct("at", "token")))
    return (
        templates.select("cluster", tokens)
        .groupBy("cluster", "at")
        .agg(shared.alias("token"))
        .groupBy("cluster")
        .agg(F.array_join(in_order["token"], " ").alias("template"))
        .join(_aggregate_recurring_clusters(uses, rule), "cluster")
        .select(
            "template",
            "n_documents",
            "n_lines",
            F.col("first.doc_id").alias("first_doc_id"),
        )
    )


def drop_recurring_lines(
    documents: DataFrame,
    rule: TemplateRule = TemplateRule(),
    keep_first: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Every row once with all its columns, its `text` without the lines of recurring templates.

    With `keep_first`, the document with the smallest id keeps its lines of each template, so a much
    copied text is not lost altogether. A passage that fewer than `min_documents` have always stays
    in the first. `count_as` names a column for the number of dropped lines, replacing such a one.

    Lines end at line feeds. Blank lines stay, the other kept lines are unchanged, and a text that
    loses all its lines is empty. A null text stays null, and a null id counts as the largest. Lines
    that repeat only within a document, or in repeated rows, stay.
    """
    parsed = _parse_lines(documents, rule)
    outline = _build_line_index(parsed, rule)
    uses, _ = _cluster_lines(_filter_frequent_leaves(parsed, outline, rule), rule)
    dropped = lookup(uses, _aggregate_recurring_clusters(uses, rule), "cluster")
    if keep_first:
        dropped = dropped.filter(F.col("key") != F.col("first"))
    dropped = dropped.select("key", "line_no")
    if rule.passage_tokens is not None:
        passages = _find_repeated_passages(outline)
        if rule.spare_copies:
            passages = _exclude_near_duplicate_documents(passages, outline, dropped)
        dropped = dropped.union(passages)
    return _drop_lines(documents, dropped, count_as)


def drop_repeated_passages(documents: DataFrame, passage_tokens: int) -> DataFrame:
    """Leave each line of over `passage_tokens` tokens only in the document with the smallest id.

    No templates are sought. Rows, lines and nulls are treated as in `drop_recurring_lines`.
    """
    rule = TemplateRule(passage_tokens=passage_tokens)
    outline = _build_line_index(_parse_lines(documents, rule), rule)
    return _drop_lines(documents, _find_repeated_passages(outline), count_as=None)
