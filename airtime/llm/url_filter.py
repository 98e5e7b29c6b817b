"""URL classification using hand-written rules and a tree of path templates learned per host.

The tree is built one path level at a time. Numbers and ids within a segment are replaced by ``*``,
as are rare segments. Branches whose bad-page rate is not significantly different from their
largest sibling's are merged with it into ``*``; the rest are bucketed and merged by rate. Merging
combines their subtrees. A template's rate is smoothed towards its parent's, so a template with few
labels mostly inherits the parent's rate.

There is no depth limit. A prefix shared by all paths under a node is consumed in one step, as is
the entire remaining path once the labels can no longer support a split.

URLs are pre-aggregated by host and path shape, so a very large host does not become a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.operators.joins import union_by_name
from airtime.operators.sizing import prepare_lookup
from airtime.scratch import materialize

_URL_PATTERN = "://([^/?#]*)([^?#]*)"

# Matches hex strings long enough to be ids, and plain numbers.
_ID_PATTERN = "[0-9a-fA-F][0-9a-fA-F-]{15,}|[0-9]+"

_COUNT_COLUMNS = ("urls", "labelled", "bad")
_DEFAULT_BRANCH_GROUP = -1
_RULE_SCHEMA = "struct<name: string, verdict: string>"


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and classifying templates.

    Splitting off a branch requires ``least_urls`` URLs and a bad-page rate at least ``least_z``
    standard errors from its largest sibling's. The parent's rate is a prior weighted as
    ``prior_labels`` labels. A template is blocked if its smoothed rate reaches ``least_bad_share``.
    """

    least_urls: int = 5
    least_z: float = 2.5
    prior_labels: float = 2.0
    least_bad_share: float = 0.5


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule; ties go to the first."""
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)).cast(
                _RULE_SCHEMA
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*rule_matches, F.lit(None).cast(_RULE_SCHEMA))


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each page's URL as ``allow`` or ``block``.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``bad_share``.

    ``is_bad`` is the label, null for unlabelled pages. A matching rule takes precedence over the
    template. A null URL, or one without ``://``, has an empty host and path. Every row is
    classified and counted, including duplicates and rows with a null id. If there are no labels,
    only rules can block. Other columns are ignored.
    """
    url = F.col("url")
    url_columns = url_host(url).alias("host"), url_path(url).alias("path")
    urls_df = materialize(
        pages.select("page_id", *url_columns, is_bad.cast("int").alias("label")), "urls"
    )
    urls_df = urls_df.withColumn("shape", F.regexp_replace("path", _ID_PATTERN, "*"))
    rule = longest_matching_rule(F.col("host"), F.col("path"), rules)
    template_verdict = F.when(
        F.col("bad_share") >= settings.least_bad_share, "block"
    ).otherwise("allow")
    return urls_df.join(
        prepare_lookup(_build_templates(urls_df, settings), "templates"),
        ["host", "shape"],
    ).select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], template_verdict).alias("verdict"),
        "template",
        "bad_share",
    )


def _build_templates(urls_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the ``template`` and its smoothed ``bad_share`` for each host and path shape."""
    shapes_df = materialize(
        urls_df.groupBy("host", "shape")
        .agg(F.count("*"), F.count("label"), F.count_if(F.col("label") > 0))
        .toDF("host", "shape", *_COUNT_COLUMNS)
        .withColumn("rest", _segments_after(F.split("shape", "/"), 1)),
        "shapes",
    )
    n_labelled, n_bad = shapes_df.agg(F.sum("labelled"), F.sum("bad")).first()
    base_rate = F.lit(n_bad / n_labelled if n_labelled else 0.0)
    hosts_df = _totals(shapes_df, "host").select(
        "host", _smoothed_bad_share(base_rate, settings)
    )
    frontier_df = shapes_df.join(prepare_lookup(hosts_df, "hosts"), "host").withColumn(
        "template", F.lit("")
    )
    completed_dfs = []
    has_more_segments = F.size("rest") > 0
    while True:
        completed_dfs.append(
            frontier_df.filter(~has_more_segments).select(
                "host", "shape", "template", "bad_share"
            )
        )
        if (frontier_df := frontier_df.filter(has_more_segments)).isEmpty():
            return union_by_name(completed_dfs)
        frontier_df = materialize(
            _descend_one_level(_with_next_segment(frontier_df, settings), settings),
            "templates",
        )


def _segments_after(segments: Column, offset: Column | int) -> Column:
    return F.slice(segments, F.lit(offset) + 1, F.size(segments))


def _with_next_segment(frontier_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Split each shape's next ``segment`` off its remaining path, ``rest``."""
    n_labelled = F.sum("labelled")
    n_bad = F.sum("bad")
    # The squared z-score between two branches is bounded by their total label count.
    can_split = n_bad.between(1, n_labelled - 1) & (n_labelled >= settings.least_z**2)
    can_split &= F.sum("urls") > settings.least_urls
    segments_equal = F.zip_with(
        F.min("rest"), F.max("rest"), lambda left, right: left.eqNullSafe(right)
    )
    first_mismatch = F.when(
        can_split, F.nullifzero(F.array_position(segments_equal, False))
    ).alias("fork")
    nodes_df = prepare_lookup(
        frontier_df.groupBy("host", "template").agg(first_mismatch), "nodes"
    )
    split_position = F.col("fork").cast("int")
    n_consumed = F.when(split_position.isNull(), F.size("rest")).otherwise(
        F.greatest(split_position - 1, F.lit(1))
    )
    new_columns = {"segment": F.array_join(F.slice("rest", 1, n_consumed), "/")}
    new_columns["rest"] = _segments_after(F.col("rest"), n_consumed)
    segments_df = frontier_df.join(nodes_df, ["host", "template"]).withColumns(
        new_columns
    )
    return materialize(segments_df.drop("fork"), "segments")


def _totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _smoothed_bad_share(prior: Column, settings: TreeSettings) -> Column:
    weight = settings.prior_labels
    return ((F.col("bad") + weight * prior) / (F.col("labelled") + weight)).alias(
        "bad_share"
    )


def _branch_group(settings: TreeSettings) -> Column:
    """Return the key for merging siblings. Split-off branches are bucketed by rate in 0.2 steps."""
    n_branch = F.col("labelled")
    n_largest = F.col("largest.labelled")
    bad_rate = F.try_divide("bad", n_branch)
    pooled_rate = F.try_divide(
        F.col("bad") + F.col("largest.bad"), n_branch + n_largest
    )
    standard_error = F.sqrt(
        F.try_divide(
            pooled_rate * (1 - pooled_rate) * (n_branch + n_largest),
            n_branch.cast("double") * n_largest,
        )
    )
    z_score = F.try_divide(
        F.abs(bad_rate - F.try_divide("largest.bad", n_largest)), standard_error
    )
    is_distinct = (F.col("siblings") == 1) | (z_score >= settings.least_z)
    should_split = (
        is_distinct & (F.col("urls") >= settings.least_urls) & (F.col("segment") != "*")
    )
    return F.when(should_split, F.round(5 * F.zeroifnull(bad_rate))).otherwise(
        _DEFAULT_BRANCH_GROUP
    )


def _descend_one_level(frontier_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Advance each shape to the child node for its ``segment`` in the host's tree."""
    parent_keys = ["host", "template"]
    branches_df = _totals(frontier_df, *parent_keys, "bad_share", "segment")
    largest_sibling = F.max(F.struct("labelled", "urls", "segment", "bad")).alias(
        "largest"
    )
    sibling_stats_df = branches_df.groupBy(*parent_keys).agg(
        largest_sibling, F.count("*").alias("siblings")
    )
    branch_stats_df = branches_df.join(
        prepare_lookup(sibling_stats_df, "families"), parent_keys
    )
    classified_df = materialize(
        branch_stats_df.withColumn("kind", _branch_group(settings)), "branches"
    )
    min_segment = F.min("segment")
    max_segment = F.max("segment")
    group_name = (
        F.when(F.col("kind") == _DEFAULT_BRANCH_GROUP, "*")
        .when(min_segment == max_segment, min_segment)
        .otherwise(F.format_string("{%s..%s}", min_segment, max_segment))
    )
    merged_df = classified_df.groupBy(*parent_keys, "kind").agg(
        F.concat_ws("/", "template", group_name).alias("child")
    )
    named_branches_df = classified_df.join(
        prepare_lookup(merged_df, "merged"), [*parent_keys, "kind"]
    )
    children_df = _totals(named_branches_df, "host", "child", "bad_share").select(
        "host",
        "child",
        _smoothed_bad_share(F.col("bad_share"), settings).alias("child_share"),
    )
    edges_df = named_branches_df.join(
        prepare_lookup(children_df, "children"), ["host", "child"]
    )
    edges_df = prepare_lookup(
        edges_df.select(*parent_keys, "segment", "child", "child_share"), "steps"
    )
    next_frontier_df = frontier_df.join(edges_df, [*parent_keys, "segment"]).drop(
        "template", "bad_share", "segment"
    )
    return next_frontier_df.withColumnsRenamed(
        {"child": "template", "child_share": "bad_share"}
    )
