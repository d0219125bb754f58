"""Classify URLs using explicit rules and per-host path templates learned from labelled pages.

Low-quality pages tend to share URL patterns: tag lists, calendars, profiles. Each host's paths are grouped into a
template tree, level by level. Numbers and ids are replaced with wildcards up front. A branch keeps its segment only
if its labels differ significantly from its siblings'; the others are merged into ``*`` along with their subtrees.
A template is blocked if nearly all of its pages are bad. Only built-in Spark functions are used.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    get,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from catalogflow.llm.columns import null_to_empty, temp_column_name
from catalogflow.operators.joins import join_groups, with_group_aggregates
from catalogflow.storage.scratch import pin, scratch_scope

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_WILDCARDS = {"[0-9A-Fa-f][0-9A-Fa-f-]{15,}": "{id}", "[0-9]+": "{n}"}

# After this many single-level steps, paths skip to their next fork. This saves Spark jobs without changing templates.
_LEVELS_PER_PASS = 3


class UrlRule(NamedTuple):
    """An allow or block rule for paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str


class TreeConfig(NamedTuple):
    """Settings for building and scoring the template tree.

    Tree depth follows path depth. A branch stays unmerged if it has at least ``min_labels`` labels and a
    chi-square of at least ``significance`` (10.83 is p = 0.001). A template's purity is its fraction of bad
    labels after adding ``smoothing`` good ones. Templates with a purity of at least ``min_purity`` are blocked.
    """

    levels: int = 6
    min_labels: int = 5
    significance: float = 10.83
    smoothing: float = 2.0
    min_purity: float = 0.8


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    is_bad: Column,
    tree: TreeConfig = TreeConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` to rows with a ``url``.

    ``is_bad`` labels the pages and is null for unlabelled ones. The longest matching rule sets the verdict,
    with ties going to the first listed. If no rule matches, a URL is blocked when its template is blocked.

    URLs that are null or lack ``://`` get an empty host and path, and share one template.
    URLs are never truncated. Every row is kept and counted, including duplicates, and empty input returns no rows.
    Existing columns with the same names as the new ones are overwritten; others pass through.
    """
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    shape = struct(host.alias("host"), _split_path(path).alias("segments"))
    with scratch_scope(pages_df.sparkSession) as persist_result:
        labels_df = pages_df.select(shape.alias("shape"), is_bad.alias("is_bad"))
        count_aggs = (
            count("*").alias("urls"),
            count("is_bad").alias("labelled"),
            count_if("is_bad").alias("bad"),
        )
        shapes = persist_result(
            _with_purity(
                _with_templates(labels_df.groupBy("shape").agg(*count_aggs), tree),
                tree.smoothing,
            )
        )

    join_key = temp_column_name()
    size_col = temp_column_name()
    template_col = temp_column_name()
    shapes = shapes.select("shape", "urls", struct("template", "purity")).toDF(
        join_key, size_col, template_col
    )
    joined_df = join_groups(
        pages_df.withColumns({join_key: shape, "host": host, "path": path}),
        shapes,
        join_key,
        size_col,
    )
    rule = _longest_matching_rule(rules)
    purity = col(template_col)["purity"]
    verdict = coalesce(
        rule["verdict"], when(purity >= tree.min_purity, BLOCK).otherwise(ALLOW)
    )
    output_cols = {
        "rule": rule["name"],
        "verdict": verdict,
        "template": col(template_col)["template"],
        "purity": purity,
    }
    return joined_df.withColumns(output_cols).drop(join_key, template_col)


def is_thin_content(html: Column, min_words: int = 50) -> Column:
    """Label pages with fewer than ``min_words`` visible words, without manual annotation. Null HTML returns null."""
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"
    return (
        regexp_count(regexp_replace(html, markup_pattern, " "), lit(r"\S+")) < min_words
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<name:string,verdict:string>"),
    )


def _split_path(path: Column) -> Column:
    for pattern, wildcard in _WILDCARDS.items():
        path = regexp_replace(path, pattern, wildcard)
    return array_remove(split(btrim(path, lit("/")), "/+"), "")


def _with_templates(shapes: DataFrame, tree: TreeConfig) -> DataFrame:
    """Traverse all hosts' trees top-down together, accumulating each shape's template segments in ``steps``."""
    shapes = pin(shapes.withColumn("steps", array().cast("array<string>")))
    has_more_segments = size("steps") < size("shape.segments")
    completed_dfs = [shapes.filter(~has_more_segments)]
    while not (pending_df := shapes.filter(has_more_segments)).isEmpty():
        add_step = (
            _with_next_step
            if len(completed_dfs) % (_LEVELS_PER_PASS + 1)
            else _with_multi_level_step
        )
        shapes = pin(
            add_step(pending_df, tree)
            .withColumn("steps", concat("steps", "step"))
            .select(*shapes.columns)
        )
        completed_dfs.append(shapes.filter(~has_more_segments))
    return reduce(DataFrame.unionByName, completed_dfs)


def _with_next_step(shapes: DataFrame, tree: TreeConfig) -> DataFrame:
    """Add a ``step`` column with each shape's template segment for the next tree level."""
    parent = struct("shape.host", "steps")
    segment = get("shape.segments", size("steps"))
    keyed_df = shapes.withColumn(
        "branch", struct(parent.alias("parent"), segment.alias("segment"))
    )
    return join_groups(
        keyed_df, pin(_merge_branches(keyed_df, tree)), "branch", "shapes"
    )


def _with_multi_level_step(shapes: DataFrame, tree: TreeConfig) -> DataFrame:
    """Add a ``step`` column covering all the levels that need no significance test.

    Segments before the next fork are kept down to ``reach``, the deepest level with enough labels. Below that
    level every branch is merged, so the remaining segments become wildcards.
    """
    remaining_segments = F.slice(
        "shape.segments", size("steps") + 1, size("shape.segments")
    )
    keyed_df = shapes.withColumns(
        {"node": struct("shape.host", "steps"), "rest": remaining_segments}
    )
    mismatches = zip_with("rest", "greatest", lambda left, right: left != right)
    fork_depth = nullif(array_position(mismatches, True), lit(0)).cast("int")
    with_max_df = with_group_aggregates(
        keyed_df, "node", F.max("rest").alias("greatest")
    )
    depth_aggs = (
        count("*").alias("shapes"),
        F.sum("labelled").alias("labelled"),
        F.min(fork_depth).alias("fork"),
    )
    depths_df = with_max_df.groupBy("node", size("rest").alias("depth")).agg(
        *depth_aggs
    )
    cum_labels = F.sum("labelled").over(
        Window.partitionBy("node").orderBy(desc("depth"))
    )
    depths_df = depths_df.withColumn(
        "reach", when(cum_labels >= tree.min_labels, col("depth")).otherwise(0)
    )
    node_aggs = (
        F.sum("shapes").alias("shapes"),
        F.min("fork").alias("fork"),
        F.max("reach").alias("reach"),
    )
    keyed_df = join_groups(
        keyed_df, pin(depths_df.groupBy("node").agg(*node_aggs)), "node", "shapes"
    )

    step_to_fork = F.slice("rest", 1, col("fork") - 1)
    step_to_leaf = transform(
        "rest",
        lambda segment, level: when(level < col("reach"), segment).otherwise("*"),
    )
    return keyed_df.withColumn(
        "step", when(col("fork") <= col("reach"), step_to_fork).otherwise(step_to_leaf)
    )


def _merge_branches(keyed_df: DataFrame, tree: TreeConfig) -> DataFrame:
    """Return the next ``step`` for each ``branch``: its literal segment, or the wildcard if it is merged."""
    branch_aggs = (
        count("*").alias("shapes"),
        F.sum("labelled").alias("labelled"),
        F.sum("bad").alias("bad"),
    )
    branches_df = (
        keyed_df.groupBy("branch")
        .agg(*branch_aggs)
        .withColumn("parent", col("branch.parent"))
    )
    parent_aggs = (
        count("*").alias("children"),
        F.sum("labelled").alias("all_labelled"),
        F.sum("bad").alias("all_bad"),
    )
    branches_df = with_group_aggregates(branches_df, "parent", *parent_aggs)

    labelled = col("labelled")
    bad_rate = try_divide("all_bad", "all_labelled")
    label_fraction = try_divide(labelled, "all_labelled")
    chi_square = try_divide(
        (col("bad") - labelled * bad_rate) ** 2,
        labelled * bad_rate * (1 - bad_rate) * (1 - label_fraction),
    )
    keep_segment = (labelled >= tree.min_labels) & (
        (col("children") == 1) | (chi_square >= tree.significance)
    )
    step = array(when(keep_segment, col("branch.segment")).otherwise("*"))
    return branches_df.select("branch", "shapes", step.alias("step"))


def _with_purity(shapes: DataFrame, smoothing: float) -> DataFrame:
    purity = zeroifnull(try_divide(F.sum("bad"), F.sum("labelled") + smoothing)).alias(
        "purity"
    )
    scored_df = with_group_aggregates(
        shapes.withColumn("leaf", struct("shape.host", "steps")), "leaf", purity
    )
    return scored_df.select(
        "shape",
        "urls",
        concat(lit("/"), array_join("steps", "/")).alias("template"),
        "purity",
    )
