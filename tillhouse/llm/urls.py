"""URL filtering with hand-written rules, falling back to a learned tree of path templates.

The tree is built per host, one path segment at a time. Numbers and long hexadecimal ids are
normalized to ``#``. A branch keeps its literal segment only if it has enough labelled URLs and its
bad-URL rate differs significantly from its siblings'. All other branches, along with their
subtrees, are merged into the wildcard ``*``. A template is blocked if its smoothed bad-URL rate is
high. Everything runs as built-in SQL on aggregated counts, so skew is not a problem, even if one
host has a third of all URLs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.texts import ascii_lower
from tillhouse.operators.joins import lookup
from tillhouse.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches hashes and UUIDs, then plain numbers. Paths never contain "#", so it is a safe placeholder.
_VARIABLE_SEGMENT_PATTERN = r"[0-9a-fA-F][0-9a-fA-F-]{15,}|[0-9]+"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for the path prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class TreeSettings:
    """Parameters for fitting and applying a template tree.

    Attributes:
        depth: Number of tree levels. The last level treats the rest of the path as one segment.
        min_support: Minimum number of labelled URLs for a branch to keep its literal segment.
        min_z: Minimum z-score of the difference between a branch's bad-URL rate and its siblings'.
        smoothing: Weight of the prior, as a pseudo-count of URLs. Template rates are smoothed
            towards the host rate, and host rates towards the global rate.
        max_purity: Smoothed bad-URL rate at or above which a template is blocked.
    """

    depth: int = 6
    min_support: int = 5
    min_z: float = 3.0
    smoothing: float = 2.0
    max_purity: float = 0.8


@dataclass(frozen=True)
class TemplateTree:
    """A fitted template tree, stored as materialized DataFrames.

    Attributes:
        branches: Per level, each ``branch`` (host and template prefix) that kept its literal segment.
        templates: The ``purity`` of each ``template``, with its ``urls`` and ``bad`` counts.
        hosts: The ``host_purity`` of each ``host``.
    """

    settings: TreeSettings
    branches: list[DataFrame]
    templates: DataFrame
    hosts: DataFrame

    def judge(self, pages: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
        """Return each row's id, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

        The longest matching rule takes precedence, and block rules win ties. If no rule matches, the
        verdict is based on the template's purity, or the host's for an unseen template. Unseen hosts
        are allowed. A URL that is null or lacks ``://`` has an empty host and path. Duplicate rows
        and null ids are preserved; other columns are ignored.
        """
        urls = _parse_urls(pages, self.settings.depth, "page_id")
        shapes = materialize(
            _init_templates(urls.select("shape", "host", "segments").distinct())
        )
        for level in range(self.settings.depth):
            significant_branches = (
                self.branches[level] if level < len(self.branches) else None
            )
            shapes = _extend_templates(shapes, level, significant_branches)
        shapes = lookup(shapes, self.templates, "template", "left", spread_by="shape")
        shapes = lookup(shapes, self.hosts, "host", "left", spread_by="shape")
        purity = F.coalesce("purity", "host_purity").alias("purity")
        scored_shapes = materialize(shapes.select("shape", "template", purity))

        rule = _longest_matching_rule(rules)
        tree_verdict = F.when(
            F.col("purity") >= self.settings.max_purity, BLOCK
        ).otherwise(ALLOW)
        return lookup(
            urls.drop("segments"), scored_shapes, "shape", "left", spread_by="page_id"
        ).select(
            "page_id",
            "host",
            "path",
            rule["name"].alias("rule"),
            F.coalesce(rule["verdict"], tree_verdict).alias("verdict"),
            "template",
            "purity",
        )


def fit(labelled: DataFrame, settings: TreeSettings = TreeSettings()) -> TemplateTree:
    """Fit a template tree to rows with a ``url`` and a ``bad`` label.

    Rows without a label or a host are ignored. Duplicate rows are each counted.
    """
    shapes = materialize(
        _parse_urls(labelled, settings.depth, F.col("bad").cast("boolean"))
        .filter(F.col("bad").isNotNull() & (F.col("host") != ""))
        .groupBy("shape", "host", "segments")
        .agg(F.count("*").alias("urls"), F.count_if("bad").alias("bad"))
        .transform(_init_templates)
    )
    total_urls, total_bad, depth = shapes.agg(
        *_sum_url_counts(), F.max(F.size("segments"))
    ).first()

    branches = []
    for level in range(depth or 0):
        branches.append(
            materialize(_find_significant_branches(shapes, level, settings))
        )
        shapes = _extend_templates(shapes, level, branches[-1])

    def smoothed_bad_rate(prior: Column) -> Column:
        return (F.col("bad") + settings.smoothing * prior) / (
            F.col("urls") + settings.smoothing
        )

    hosts = materialize(
        shapes.groupBy("host")
        .agg(*_sum_url_counts())
        .select(
            "host",
            smoothed_bad_rate(
                F.lit(total_bad / total_urls if total_urls else 0.0)
            ).alias("host_purity"),
        )
    )
    leaves = shapes.groupBy("host", "template").agg(*_sum_url_counts())
    templates = lookup(leaves, hosts, "host", spread_by="template").select(
        "template",
        "urls",
        "bad",
        smoothed_bad_rate(F.col("host_purity")).alias("purity"),
    )
    return TemplateTree(settings, branches, materialize(templates), hosts)


def label_by_terms(pages: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Weakly label an unlabelled crawl: a page is ``bad`` if a term is a word in its URL or title.

    These labels are noisy, but the tree only blocks a template if nearly all its pages are bad.
    """
    title = F.regexp_extract("html", "(?i)<title[^<>]*>([^<]*)", 1)
    words = F.split(F.lower(F.concat_ws(" ", "url", title)), r"\P{L}+")
    bad_terms = F.lit(list(terms)).cast("array<string>")
    return pages.select("url", F.arrays_overlap(words, bad_terms).alias("bad"))


def _parse_urls(df: DataFrame, depth: int, passthrough_col: Column | str) -> DataFrame:
    """Extract host, path, segments and ``shape``: the host and path with ids replaced by ``#``."""
    url = F.coalesce("url", F.lit(""))
    normalized_path = F.regexp_replace("path", _VARIABLE_SEGMENT_PATTERN, "#")
    return df.select(
        passthrough_col,
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).select(
        "*",
        F.concat("host", F.lit("/"), F.substr(normalized_path, F.lit(2))).alias(
            "shape"
        ),
        F.split(F.substr(normalized_path, F.lit(2)), "/", depth).alias("segments"),
    )


def _init_templates(shapes: DataFrame) -> DataFrame:
    return shapes.withColumn("template", F.col("host"))


def _branch_at_level(level: int) -> Column:
    """Return a shape's candidate branch at ``level``, or null if its path has no segment there."""
    return F.concat("template", F.lit("/"), F.get("segments", level))


def _extend_templates(
    shapes: DataFrame, level: int, significant_branches: DataFrame | None
) -> DataFrame:
    """Append one level to each template: its segment if the branch is significant, otherwise *."""
    path_ended = F.size("segments") <= level
    fallback = F.when(path_ended, F.col("template")).otherwise(
        F.concat("template", F.lit("/*"))
    )
    if significant_branches is None:
        return shapes.withColumn("template", fallback)
    branch_lookup = significant_branches.select(
        "branch", F.col("branch").alias("named")
    )
    joined = lookup(
        shapes.withColumn("branch", _branch_at_level(level)),
        branch_lookup,
        "branch",
        "left",
        "shape",
    )
    return materialize(
        joined.withColumn("template", F.coalesce("named", fallback))[shapes.columns]
    )


def _find_significant_branches(
    shapes: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Return the branches whose bad-URL rate differs from their siblings' (two-proportion z-test)."""
    active_shapes = shapes.filter(F.size("segments") > level)
    parents = active_shapes.groupBy("template").agg(*_sum_url_counts("all_"))
    branches = (
        active_shapes.groupBy("template", _branch_at_level(level).alias("branch"))
        .agg(*_sum_url_counts())
        .filter(F.col("urls") >= settings.min_support)
    )
    urls, bad, all_urls, all_bad = map(F.col, ("urls", "bad", "all_urls", "all_bad"))
    pooled_rate = all_bad / all_urls
    variance = urls * pooled_rate * (1 - pooled_rate) * (1 - urls / all_urls)
    z_score = F.try_divide(F.abs(bad - urls * pooled_rate), F.sqrt(variance))
    with_parent_counts = lookup(branches, parents, "template", spread_by="branch")
    return with_parent_counts.filter(z_score >= settings.min_z).select("branch")


def _sum_url_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in ("urls", "bad")]


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
