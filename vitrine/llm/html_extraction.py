"""Extracts the main text of web pages by inferring each host's templates.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages", 2003. Tokens
generated by the same part of a template occur equally often on every page, so tokens with the same
occurrence vector form an equivalence class. Frequent classes that contain markup and have a
consistent token order are valid and are nested to build the template. Their text is boilerplate;
the article is the remaining slot with the most content.

Each layout of a host, identified by its top-level containers, gets its own template regardless of
its share of the host's pages. A host with multiple layouts also gets a host-wide template, which
covers shared text and serves as a fallback for layouts that yield no template.

Occurrence vectors are aggregated into hashes, so a host's pages are never collected in one place:
a task holds only the tokens of the template it builds. Elements marked as menus, ads or comments
are always excluded from the article. Pages that match no template fall back to their own structure.

Null or empty html produces empty text. Pages whose url is null or has no host get no template.
Pages are never truncated. Every row is treated as a page, including duplicates and rows with null
ids. Other columns are not read. Empty input produces no rows.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from vitrine.llm.documents import select_columns, materialize_texts
from vitrine.llm.html_templates import (
    EquivalenceClassMember,
    nest_classes,
    top_level_container_paths,
    own_slot,
)
from vitrine.llm.html_tokens import read_tokens
from vitrine.llm.texts import map_texts
from vitrine.operators.joins import LookupJoin, join_lookup
from vitrine.storage.scratch import materialize

MIN_PAGES = 5

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#\s]*)"
_TOKEN_SCHEMA = (
    "struct<path string, text string, nth int, prose int, is_furniture boolean>"
)
_PAGE_SCHEMA = (
    f"struct<tokens array<{_TOKEN_SCHEMA}>, own_slot string, skeleton array<string>>"
)
_TEMPLATE_SCHEMA = "struct<slots array<string>, fixed array<bigint>>"


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Return `page_id`, `url` and the extracted article `text` for each row.

    The article's blocks are joined with spaces in document order. An equivalence class is frequent
    if it appears on at least `min_pages` pages, regardless of the size of its host.
    """
    parsed = materialize_texts(parse_pages(pages))
    scoped_pages = _explode_scopes(parsed.where("host != ''"))
    templates = materialize(infer_templates(scoped_pages, min_pages))
    slot_prefix = "coalesce(template_slot, own_slot) || '/'"
    is_article = (
        "startswith(b.path || '/', slot) AND array_contains(fixed, b.key) IS NOT TRUE"
    )
    text_expr = f"transform(array({slot_prefix}), slot -> filter(blocks, b -> {is_article}).text)[0]"
    joined = join_lookup(
        parsed.drop("tokens"),
        _match_templates(scoped_pages, templates),
        ["row"],
        "left",
    )
    return joined.selectExpr("page_id", "url", f"array_join({text_expr}, ' ') AS text")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into `host`, `layout`, `tokens` (without text) and candidate article `blocks`."""
    page_type = to_arrow_type(DataType.fromDDL(_PAGE_SCHEMA))

    def parse_batch(html_batch: pa.StringArray) -> pa.StructArray:
        token_lists = map(read_tokens, html_batch.to_pylist())
        rows = [
            (tokens, own_slot(tokens), top_level_container_paths(tokens))
            for tokens in token_lists
        ]
        return pa.array(rows, page_type)

    key_fields = "xxhash64(t.path, t.text) AS key, t.path AS path"
    stat_fields = "t.text IS NOT NULL AS is_text, t.nth AS nth, t.prose AS prose"
    text_tokens = "filter(page.tokens, t -> t.text IS NOT NULL AND NOT t.is_furniture)"
    pages = select_columns(pages, "page_id", "url", "html")
    parsed = pages.withColumn("page", map_texts(parse_batch, _PAGE_SCHEMA, "html"))
    return parsed.select(
        F.monotonically_increasing_id().alias("row"),
        "page_id",
        "url",
        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1)).alias(
            "host"
        ),
        F.xxhash64("page.skeleton").alias("layout"),
        "page.own_slot",
        F.expr(
            f"aggregate({text_tokens}, 0, (total, t) -> total + t.prose) AS page_prose"
        ),
        F.expr(
            f"transform(page.tokens, t -> struct({key_fields}, {stat_fields})) AS tokens"
        ),
        F.expr(
            f"transform({text_tokens}, t -> struct({key_fields}, t.text AS text)) AS blocks"
        ),
    )


def _explode_scopes(pages: DataFrame) -> DataFrame:
    """Emit each page with its layout `scope`, and again host-wide for multi-layout hosts."""
    hosts = pages.groupBy("host").agg(F.expr("min(layout) != max(layout) AS is_mixed"))
    mixed_host_pages = join_lookup(
        pages, hosts.where("is_mixed"), ["host"], "left_semi"
    )
    by_layout = pages.selectExpr(
        "*", "xxhash64(host, layout) AS scope", "false AS is_host_wide"
    )
    by_host = mixed_host_pages.selectExpr(
        "*", "xxhash64(host) AS scope", "true AS is_host_wide"
    )
    return by_layout.unionByName(by_host)


def _match_templates(scoped_pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the best matching `template_slot` and the `fixed` text keys for each `row`.

    The join is done per token, so the cost per page does not grow with template size.
    """
    slots = templates.selectExpr("scope", "posexplode(slots) AS (place, slot)")
    template_keys = slots.withColumn("key", F.xxhash64("slot")).unionByName(
        templates.selectExpr("scope", "explode(fixed) AS key"), allowMissingColumns=True
    )
    path_keys = "transform(tokens, t -> struct(xxhash64(t.path) AS key, t.prose = 0 AS is_empty))"
    text_keys = "transform(blocks.key, key -> struct(key AS key, false AS is_empty))"
    keys_expr = f"inline(concat({path_keys}, {text_keys}))"
    tokens = scoped_pages.selectExpr("row", "scope", "is_host_wide", keys_expr)
    priority = "struct(is_host_wide, is_empty, place)"
    best_slot = f"min_by(slot, {priority}) FILTER (WHERE slot IS NOT NULL)"
    return (
        join_lookup(tokens, template_keys, ["scope", "key"])
        .groupBy("row")
        .agg(
            F.expr(f"{best_slot} AS template_slot"),
            F.expr("collect_set(key) FILTER (WHERE slot IS NULL) AS fixed"),
        )
    )


def infer_templates(pages: DataFrame, min_pages: int) -> DataFrame:
    """Infer the article `slots` and the `fixed` text keys for each `scope`.

    `pages` is the materialized output of `parse_pages` with a `scope` column added.
    """
    tokens = pages.selectExpr(
        "scope", "row", "page_prose", "posexplode(tokens) AS (place, token)"
    )
    tokens = tokens.select("*", "token.*")

    # Two tokens share an occurrence vector if and only if they have the same (page, nth) pairs.
    vectors = tokens.groupBy("scope", "key", "path", "is_text").agg(
        F.expr("bit_xor(xxhash64(row, nth)) AS vector"),
        F.expr("count_if(nth = 1) AS support"),
        F.expr("count(*) AS occurrences"),
        F.expr("sum(prose) AS prose"),
        F.expr("sum(page_prose) FILTER (WHERE nth = 1) AS page_prose"),
        F.expr("count_if(nth = 1 AND prose = 0) AS nb_empty"),
    )
    frequent_tokens = materialize(vectors.where(F.col("support") >= min_pages))

    valid_classes = _find_valid_classes(tokens, frequent_tokens)
    members = join_lookup(
        frequent_tokens, valid_classes, ["scope", "vector"], "left_semi"
    )
    page_counts = pages.groupBy("scope").agg(F.count("*").alias("nb_pages"))
    by_scope = (
        join_lookup(members, page_counts, ["scope"])
        .groupBy("scope", "nb_pages")
        .agg(F.collect_list(F.struct(*EquivalenceClassMember._fields)).alias("members"))
    )
    template_type = to_arrow_type(DataType.fromDDL(_TEMPLATE_SCHEMA))

    @F.arrow_udf(_TEMPLATE_SCHEMA)
    def build_templates(members: pa.Array, nb_pages: pa.Array) -> pa.Array:
        member_lists = (
            [EquivalenceClassMember(**fields) for fields in group.as_py()]
            for group in members
        )
        return pa.array(
            list(map(nest_classes, member_lists, nb_pages.to_pylist())), template_type
        )

    templates = by_scope.select(
        "scope", build_templates("members", "nb_pages").alias("template")
    )
    return templates.select("scope", "template.*")


def _find_valid_classes(tokens: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Return the classes that contain markup and repeat the same token sequence on every page."""
    classes = frequent_tokens.select("scope", "key", "vector")
    sequences = (
        LookupJoin(tokens, ["scope", "key"], classes)
        .join(classes)
        .groupBy("scope", "vector", "row")
        .agg(
            F.expr("sort_array(collect_list(struct(place, key))).key AS run"),
            F.expr("bool_or(NOT is_text) AS has_markup"),
        )
        .withColumn("cycle", F.array_distinct("run"))
    )
    repeats_cycle = "run = flatten(array_repeat(cycle, int(size(run) / size(cycle))))"
    has_one_cycle = "min(xxhash64(cycle)) = max(xxhash64(cycle))"
    is_valid = F.expr(
        f"every(has_markup AND {repeats_cycle}) AND {has_one_cycle} AS is_valid"
    )
    return (
        sequences.groupBy("scope", "vector")
        .agg(is_valid)
        .where("is_valid")
        .drop("is_valid")
    )
