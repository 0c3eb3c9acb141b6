"""Classify URLs with explicit rules, falling back to path templates learned from labelled data.

The paths of each host form a prefix tree, with numbers and identifiers replaced by wildcards. From
the root down, a branch keeps its path segment only if it has no siblings or its bad-label rate
differs significantly from theirs. All other branches merge into `*`, pooling their label counts
and subtrees. A template is blocked if its smoothed bad-label rate reaches a threshold. Only
built-in Spark SQL functions are used.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.corpus import text_or_empty
from quotemill.operators.skew import salted_join
from quotemill.sources.scratch import materialize, materialized

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}"
_COUNT_COLUMNS = ("count", "labelled", "bad")


class Rule(NamedTuple):
    """An allow or block rule for paths starting with `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for splitting branches and blocking templates.

    A branch is significant if it has at least `min_labels` labels and its bad-label rate differs
    from its siblings' by at least `min_gap` and at least `min_z` standard errors. A template's
    rate is smoothed towards the global rate with `prior_weight` pseudo-counts, and the template
    is blocked if the result is at least `block_purity`.
    """

    min_labels: int = 5
    min_gap: float = 0.2
    min_z: float = 3.0
    prior_weight: float = 4.0
    block_purity: float = 0.7


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
    id_col: str = "page_id",
    url_col: str = "url",
    bad_col: str = "bad",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `template` and `purity` (smoothed bad-label rate).

    `bad_col` is a boolean label, null on unlabelled rows. The longest matching rule applies; ties
    prefer the longer host, then block over allow. All rows are returned, and duplicates are
    counted separately. A URL that is null or lacks `://` gets an empty host and path. Without
    labels, only rules can block. `id_col` is only used for salting and may hold any values.
    """
    if not {rule.verdict for rule in rules} <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    host, path = (
        F.regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    urls = pages.select(
        F.struct("*").alias("page"),
        F.xxhash64(id_col, url_col).alias("spread"),
        F.col(bad_col).cast("boolean").alias("bad"),
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    ).withColumn("shape", _normalize_path(F.col("path")))

    shapes = _learn_templates(urls, settings)
    scored_urls = salted_join(urls, shapes, ["host", "shape"], ["spread"], loads=shapes)
    matched_rule = _match_longest_rule(rules)
    template_verdict = F.when(F.col("blocked"), BLOCK).otherwise(ALLOW)
    added_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": matched_rule["rule"],
        "verdict": F.coalesce(matched_rule["verdict"], template_verdict),
        "template": F.col("template"),
        "purity": F.col("purity"),
    }
    return scored_urls.select(
        *(F.col("page")[name].alias(name) for name in pages.drop(*added_cols).columns),
        *(column.alias(name) for name, column in added_cols.items()),
    )


def _normalize_path(path: Column) -> Column:
    """Replace identifiers and numbers with wildcards and remove empty path segments."""
    masked_path = F.regexp_replace(
        F.regexp_replace(path, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return F.btrim(F.regexp_replace(masked_path, "//+", "/"), F.lit("/"))


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
        fields = F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias(
            "verdict"
        )
        return F.when(
            host_matches & F.col("path").startswith(rule.path), F.struct(*fields)
        )

    def get_priority(rule: Rule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(
        *map(match_rule, sorted(rules, key=get_priority, reverse=True)), no_match
    )


@materialized
def _learn_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the URL `count`, `template`, `purity` and `blocked` per host and normalized path."""
    shape_counts = urls.groupBy("host", "shape").agg(
        F.count("*").alias("count"),
        F.count("bad").alias("labelled"),
        F.count_if("bad").alias("bad"),
    )
    initial_cols = {"segments": F.split("shape", "/"), "template": F.lit("")}
    shapes = materialize(shape_counts.withColumns(initial_cols))
    finished = []
    (prior,) = shapes.select(F.try_divide(F.sum("bad"), F.sum("labelled"))).first()
    while not finished or not shapes.isEmpty():
        shapes = _refine_templates(shapes, settings)
        finished.append(shapes.filter(F.size("segments") == 0))
        shapes = shapes.filter(F.size("segments") > 0)
    shapes = reduce(DataFrame.unionByName, finished)

    label_count = F.sum("labelled")
    prior_weight = settings.prior_weight
    purity = F.try_divide(
        F.sum("bad") + prior_weight * (prior or 0.0), label_count + prior_weight
    )
    is_blocked = ((label_count > 0) & (purity >= settings.block_purity)).alias(
        "blocked"
    )
    templates = shapes.groupBy("host", "template").agg(
        purity.alias("purity"), is_blocked
    )
    assignments = shapes.select("host", "shape", "template", "count")
    return salted_join(assignments, templates, ["host", "template"], ["shape"])


@materialized
def _refine_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each template by consuming `segments` through the next significant branch's level.

    Paths sharing a template do not split before that level, so all levels up to it are evaluated
    in one pass. The number of passes depends on how deeply significant branches are nested, not
    on path length.
    """
    node_id = F.unhex(F.sha2(F.concat("host", "template"), 256))
    keyed_shapes = shapes.withColumn("node", node_id)
    parent_keys = ["node", "level"]
    segments = keyed_shapes.select(
        "node", *_COUNT_COLUMNS, F.posexplode("segments").alias("level", "segment")
    )
    branch_aggs = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    branches = materialize(segments.groupBy(*parent_keys, "segment").agg(*branch_aggs))
    parent_aggs = (F.sum(name).alias(f"all_{name}") for name in _COUNT_COLUMNS)
    default_segment = F.when(F.count("*") == 1, F.min("segment")).otherwise("*")
    parents = branches.groupBy(*parent_keys).agg(
        *parent_aggs, default_segment.alias("name")
    )
    significant_branches = materialize(
        salted_join(branches, parents, parent_keys, ["segment"])
        .filter(_is_significant_branch(settings))
        .select(*parent_keys, "segment", F.col("segment").alias("name"))
    )

    split_levels = significant_branches.groupBy("node").agg(
        F.min("level").alias("split")
    )
    prefixes = (
        parents.join(split_levels, "node", "left")
        .filter("split IS NULL OR level <= split")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("level", "name")))["name"].alias(
                "trunk"
            )
        )
    )
    level = F.least(F.size("segments"), F.size("trunk")) - 1
    updated_cols = {
        "level": level,
        "segment": F.get("segments", level),
        "merged": F.get("trunk", level),
        "template": F.concat_ws("/", "template", F.slice("trunk", 1, level)),
        "segments": F.slice("segments", level + 2, F.size("segments")),
    }
    extended = (
        salted_join(keyed_shapes, prefixes, ["node"], ["shape"])
        .withColumns(updated_cols)
        .drop("trunk")
    )
    joined = salted_join(
        extended, significant_branches, [*parent_keys, "segment"], ["shape"], "left"
    )
    template = F.concat_ws("/", "template", F.coalesce("name", "merged"))
    return joined.withColumn("template", template).select(*shapes.columns)


def _is_significant_branch(settings: TreeSettings) -> Column:
    """Compare a branch's bad-label rate with its siblings' using a two-proportion z-test."""
    n_branch = F.col("labelled")
    n_siblings = F.col("all_labelled") - F.col("labelled")
    pooled_rate = F.try_divide("all_bad", "all_labelled")
    rate_diff = F.abs(
        F.try_divide("bad", n_branch)
        - F.try_divide(F.col("all_bad") - F.col("bad"), n_siblings)
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * F.try_divide("all_labelled", n_branch.cast("double") * n_siblings)
    )
    threshold = F.greatest(F.lit(settings.min_gap), settings.min_z * F.sqrt(variance))
    return (n_branch >= settings.min_labels) & (rate_diff >= threshold)
