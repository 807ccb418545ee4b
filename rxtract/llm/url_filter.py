"""Classify URLs using static rules and a tree of path templates learned from labelled pages.

Each site's paths form a tree that is built one level at a time. Numbers and ids in a segment are
masked first. A segment gets a literal branch only if it is frequent and its bad-label rate differs
significantly from that of its siblings. All other branches merge into the wildcard ``*``, and their
subtrees are pooled before the next level is evaluated. A URL is blocked if its template's bad-label
rate, smoothed towards the site and corpus rates, reaches a threshold.

The implementation uses only DataFrame aggregations and joins. Identical URL patterns are aggregated
before any shuffle, and joins either broadcast a side based on its measured size or salt their hot
keys. This handles skew even when one site accounts for most of the pages.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from rxtract.functions.text import null_to_empty
from rxtract.relational.joins import (
    join_lookup,
    deterministic_salt,
    with_group_aggregates,
)
from rxtract.sources.storage import Scratch, materialize

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HOST_AFFIX_PATTERN = r"^(?:[^@]*@)?(?:(?:www\d*|m|mobile)\.)?|:\d*$"
_PATH_VARIABLE_PATTERN = r"(?i)\b(?=[a-f-]{0,35}\d)[0-9a-f-]{12,}\b|\d+"
_PIECES = 256


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTree:
    """The literal ``branch`` names at each level, and the smoothed bad-label rates."""

    branches: Sequence[DataFrame]
    templates: DataFrame
    sites: DataFrame
    corpus_share: float


def url_host(url: Column | str) -> Column:
    """Extract the host, with A-Z lower-cased, or an empty string if there is none.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``.
    """
    return translate(
        regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1),
        _UPPER,
        _UPPER.lower(),
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def fit_template_tree(
    pages: DataFrame,
    *,
    max_depth: int = 6,
    min_pages: int = 10,
    min_z: float = 3.0,
    smoothing: float = 2.0,
) -> TemplateTree:
    """Fit a template tree on all of ``pages(url, bad)``; a null ``bad`` marks an unlabelled page.

    A literal branch requires ``min_pages`` pages and a difference of ``min_z`` standard errors.
    Segments beyond ``max_depth`` merge into ``**``. ``smoothing`` is the pseudo-count given to the
    prior (the site rate for a template, the corpus rate for a site). Rows are not deduplicated, and
    other columns are ignored. Without labels (e.g. for empty input), every rate is 0 and the tree
    blocks nothing.
    """
    count_exprs = {
        "pages": count("*"),
        "labelled": count("bad"),
        "bad": count_if("bad"),
    }
    sum_exprs = [F.sum(name).alias(name) for name in count_exprs]
    patterns = pages.select(*_parse_url_structure("url"), col("bad").cast("boolean"))
    patterns = patterns.groupBy("site", "segments", "template").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    branches = []
    with Scratch(pages.sparkSession) as scratch:
        patterns = scratch.save(patterns)
        corpus_stats = patterns.agg(
            F.max(size("segments")).alias("depth"), *sum_exprs
        ).first()
        for level in range(min(corpus_stats.depth or 0, max_depth)):
            children = patterns.groupBy(
                "template", _child_template(level).alias("branch")
            ).agg(*sum_exprs)
            branches.append(
                materialize(
                    _find_significant_branches(children.dropna(), min_pages, min_z)
                )
            )
            patterns = scratch.save(
                _extend_templates(patterns, level, branches[-1], "segments")
            )

        corpus_rate = (corpus_stats.bad or 0) / (
            (corpus_stats.labelled or 0) + smoothing
        )

        def smooth_rate(prior: Column | float) -> Column:
            return (col("bad") + smoothing * prior) / (col("labelled") + smoothing)

        sites = patterns.groupBy("site").agg(*sum_exprs)
        sites = materialize(
            sites.select("site", smooth_rate(corpus_rate).alias("site_share"))
        )
        leaves = patterns.groupBy(
            "site", _leaf_template(len(branches)).alias("template")
        ).agg(*sum_exprs)
        template_rate = smooth_rate(col("site_share")).alias("template_share")
        templates = join_lookup(leaves, sites, "site", "template").select(
            "template", template_rate
        )
        return TemplateTree(branches, materialize(templates), sites, corpus_rate)


def classify_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Sequence[UrlRule] = (),
    min_purity: float = 0.6,
) -> DataFrame:
    """Classify each row of ``pages(page_id, url)`` as allow or block; other columns are ignored.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``bad_share``.
    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a URL
    is blocked when ``bad_share`` is at least ``min_purity``. Unseen templates fall back to the site
    rate, and unseen sites to the corpus rate. Null URLs and those without ``://`` have an empty
    host and path, and are treated as one site. Duplicate rows and null ids are preserved.
    """
    df = pages.select("page_id", "url", *_parse_url_structure("url"))
    row_id = struct("page_id", "url")
    for level, branches in enumerate(tree.branches):
        df = _extend_templates(df, level, branches, row_id)
    df = df.withColumn("template", _leaf_template(len(tree.branches)))
    df = join_lookup(df, tree.templates, "template", row_id, "left")
    df = join_lookup(df, tree.sites, "site", row_id, "left")

    bad_rate = coalesce("template_share", "site_share", lit(tree.corpus_share))
    model_verdict = when(bad_rate >= min_purity, BLOCK).otherwise(ALLOW)
    rule = _match_longest_rule(rules, col("host"), col("path"))
    return df.withColumns({"host": url_host("url"), "path": url_path("url")}).select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], model_verdict).alias("verdict"),
        "template",
        bad_rate.alias("bad_share"),
    )


def _parse_url_structure(url: str) -> list[Column]:
    """Return columns for the ``site``, the masked path ``segments`` and the root ``template``."""
    site = regexp_replace(url_host(url), _HOST_AFFIX_PATTERN, "")
    masked = regexp_replace(
        replace(url_path(url), lit("*"), lit("%2A")), _PATH_VARIABLE_PATTERN, "#"
    )
    segments = array_remove(split(masked, "/"), "")
    return [site.alias("site"), segments.alias("segments"), site.alias("template")]


def _child_template(level: int) -> Column:
    """Append this level's literal segment to the template; null if the path has no such segment."""
    return concat("template", lit("/"), get("segments", level))


def _leaf_template(depth: int) -> Column:
    return concat("template", when(size("segments") > depth, "/**").otherwise(""))


def _find_significant_branches(
    children: DataFrame, min_pages: int, min_z: float
) -> DataFrame:
    """Return the branches that differ from their siblings under a two-proportion z-test."""
    with_parent_totals = with_group_aggregates(
        children,
        ["template"],
        deterministic_salt("branch", _PIECES),
        all_labelled=(F.sum, "labelled"),
        all_bad=(F.sum, "bad"),
    )
    labelled = col("labelled")
    pooled_rate = try_divide("all_bad", "all_labelled")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * labelled
        * (1 - try_divide(labelled, "all_labelled"))
    )
    is_significant = (variance > 0) & (
        (col("bad") - pooled_rate * labelled) ** 2 >= min_z**2 * variance
    )
    return with_parent_totals.filter(
        (col("pages") >= min_pages) & is_significant
    ).select("branch")


def _extend_templates(
    df: DataFrame, level: int, branches: DataFrame, row_id: Column | str
) -> DataFrame:
    """Append this level's segment to each template if it is a literal branch, else a wildcard."""
    lookup = branches.withColumn("literal", lit(True))
    joined = join_lookup(
        df.withColumn("branch", _child_template(level)),
        lookup,
        "branch",
        row_id,
        "left",
    )
    template = (
        when(col("literal"), col("branch"))
        .when(col("branch").isNotNull(), concat("template", lit("/*")))
        .otherwise(col("template"))
    )
    return joined.withColumn("template", template).drop("branch", "literal")


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    matched_rule = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK)
    ):
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        matched_rule = matched_rule.when(
            is_match, struct(name.alias("name"), verdict.alias("verdict"))
        )
    return matched_rule
