"""URL filtering with static rules and a per-host tree of path templates, using only SQL functions.

The trees are built one path segment at a time, for all hosts at once:

- Numbers and ids in a segment become `{n}` and `{id}`.
- A branch is treated as a variable if it has few URLs, or if its bad URL rate does not differ significantly
  from its siblings'. These branches merge into the wildcard `*`.
- The remaining branches are significant. Those with similar rates merge into one, such as `{de,...}`.

The children of merged branches are pooled in the next iteration. A template is blocked if the smoothed
bad rate of its labelled URLs is too high, which also blocks its unlabelled URLs.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
)

from netweir.llm.corpus import read_table, sanitize_text
from netweir.plans.stored import Lookup, ScratchScope

ALLOW, BLOCK = "allow", "block"
_COUNT_COLUMNS = ("urls", "labelled", "bad")
_NUM_BANDS = 5


class Rule(NamedTuple):
    """A verdict for the paths that start with `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str


SITE_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# URL keywords that suggest gambling, pornography, pharma spam, link farms or tracking.
SPAM_WORDS = "ads adult bets betting casino escort pills poker porn spam viagra warez xxx".split()


def url_host(url: Column) -> Column:
    """Extract the host: the text after the first `://` up to `/`, `?` or `#`, ASCII-lowercased. Empty if no `://`."""
    return translate(
        regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def find_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null. Ties go to the first rule listed."""
    candidates = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *candidates, lit(None).cast("STRUCT<name: STRING, verdict: STRING>")
    )


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]


@dataclass(frozen=True)
class TemplateTree:
    """Learns and scores URL path templates.

    To avoid becoming a wildcard, a branch needs at least `least_urls` URLs and an absolute z-score of at
    least `significance` against its siblings. The first `depth` levels take one iteration each, and deeper
    levels take one per fork, with the same result. A template's bad rate is smoothed with `smoothing`
    pseudo-counts towards a prior, the rate of the host's other URLs, and it is blocked at or above
    `threshold`. The prior is likewise smoothed towards `base_rate`, which is also imputed for its unlabelled URLs.
    """

    least_urls: int = 5
    significance: float = 2.5
    depth: int = 6
    smoothing: float = 2.0
    base_rate: float = 0.1
    threshold: float = 0.6

    def route(self, path: Column) -> Column:
        """Split a path into segments, replacing numbers and ids with placeholders."""
        masked_path = regexp_replace(
            path, r"(?i)(?<![0-9a-z-])(?=[a-f-]*+[0-9])[0-9a-f-]{16,}+(?![a-z])", "{id}"
        )
        return array_remove(
            split(regexp_replace(masked_path, "[0-9]+", "{n}"), "/+"), ""
        )

    def learn(self, urls: DataFrame) -> Lookup:
        """Learn the `template` and `bad_share` per `host` and `route` from URLs with a nullable `bad` label."""
        route_counts = urls.groupBy("host", "route").agg(
            count("*").alias("urls"),
            count("bad").alias("labelled"),
            count_if("bad").alias("bad"),
        )
        with ScratchScope() as scratch:
            routes = scratch.store(route_counts.withColumn("template", lit("")))
            max_depth = routes.agg(F.max(size("route"))).first()[0] or 0
            for level in range(min(max_depth, self.depth)):
                routes = scratch.store(
                    self._grow(
                        routes.withColumn("segment", get("route", level)), scratch
                    )
                )
            if max_depth > self.depth:
                routes = self._grow_tails(routes, scratch)
            templates = scratch.lookup(
                self._smoothed(
                    routes.groupBy("host", "template").agg(*_sum_counts()), scratch
                )
            )
            return Lookup(
                templates.join_spread(
                    routes.select("host", "route", "template"), ["host", "template"]
                )
            )

    def _smoothed(self, templates: DataFrame, scratch: ScratchScope) -> DataFrame:
        host_totals = scratch.lookup(
            templates.groupBy("host").agg(*_sum_counts("all_"))
        )
        urls, labelled, bad = (
            col(f"all_{name}") - col(name) for name in _COUNT_COLUMNS
        )
        prior = (bad + (urls - labelled + self.smoothing) * self.base_rate) / (
            urls + self.smoothing
        )
        bad_rate = (col("bad") + self.smoothing * prior) / (
            col("labelled") + self.smoothing
        )
        return host_totals.join_spread(templates, "host").select(
            "host", "template", bad_rate.alias("bad_share")
        )

    def _grow(self, routes: DataFrame, scratch: ScratchScope) -> DataFrame:
        """Append the branch name of each route's `segment` to its template."""
        with_steps = self._with_steps(routes, ["host", "template"], scratch)
        return with_steps.withColumn(
            "template", concat_ws("/", "template", "step")
        ).drop("segment", "step")

    def _grow_tails(self, routes: DataFrame, scratch: ScratchScope) -> DataFrame:
        """Complete the templates of the routes that are longer than `depth`."""
        routes = routes.withColumns(
            {"key": sha2(array_join("route", "/"), 256), "done": lit(self.depth)}
        )
        is_complete = col("done") >= size("route")
        complete = routes.filter(is_complete)
        while not (pending := routes.filter(~is_complete)).isEmpty():
            routes = scratch.store(self._grow_to_fork(pending, scratch))
            complete = complete.unionByName(routes.filter(is_complete))
        return complete.drop("key", "done")

    def _grow_to_fork(self, routes: DataFrame, scratch: ScratchScope) -> DataFrame:
        """Extend each node's templates in one pass, through the first level where its routes' branch names diverge."""
        node_keys = ["host", "node"]
        route_keys = ["host", "key"]
        remaining = F.slice("route", col("done") + 1, size("route"))
        hashed = routes.withColumn("node", sha2("template", 256))
        segments = hashed.select(
            *node_keys,
            "key",
            *_COUNT_COLUMNS,
            posexplode(remaining).alias("level", "segment"),
        )
        steps = scratch.store(
            self._with_steps(segments, [*node_keys, "level"], scratch)
        )
        levels = steps.groupBy(*node_keys, "level").agg(
            (F.min("step") != F.max("step")).alias("forks")
        )
        forks = scratch.lookup(
            levels.filter("forks").groupBy(*node_keys).agg(F.min("level").alias("fork"))
        )
        resolved = forks.join_spread(steps, node_keys, "left").filter(
            "fork IS NULL OR level <= fork"
        )
        names = sort_array(collect_list(struct("level", "step")))["step"]
        updates = {
            "template": concat_ws("/", "template", "names"),
            "done": col("done") + size("names"),
        }
        return (
            routes.join(
                resolved.groupBy(*route_keys).agg(names.alias("names")), route_keys
            )
            .withColumns(updates)
            .drop("names")
        )

    def _with_steps(
        self, routes: DataFrame, node_keys: list[str], scratch: ScratchScope
    ) -> DataFrame:
        """Add `step`, the branch name of each `segment` within the node identified by `node_keys`."""
        branch_keys = [*node_keys, "segment"]
        branches = (
            routes.filter("segment IS NOT NULL")
            .groupBy(*branch_keys)
            .agg(*_sum_counts())
        )
        band = coalesce(
            F.round(try_divide("bad", "labelled") * (_NUM_BANDS - 1)).cast("int"),
            lit(0),
        )
        branches = scratch.store(
            branches.withColumn("band", when(col("urls") >= self.least_urls, band))
        )

        def get_band_name(band: int) -> Column:
            member = when(col("band") == band, col("segment"))
            return when(
                count(member) > 1, format_string("{%s,...}", F.min(member))
            ).otherwise(F.min(member))

        nodes = branches.groupBy(*node_keys).agg(
            *_sum_counts("all_"),
            array(*map(get_band_name, range(_NUM_BANDS))).alias("names"),
        )
        candidates = scratch.lookup(nodes).join_spread(
            branches.filter("band IS NOT NULL"), node_keys
        )
        significant = candidates.filter(
            (col("urls") == col("all_urls")) | (F.abs(_z_score()) >= self.significance)
        )
        branch_names = scratch.lookup(
            significant.select(*branch_keys, get("names", "band").alias("name"))
        )
        step = when(col("segment").isNotNull(), coalesce("name", lit("*")))
        return (
            branch_names.join_spread(routes, branch_keys, "left")
            .withColumn("step", step)
            .drop("name")
        )


def _z_score() -> Column:
    """Return the two-proportion z-score of a branch against its siblings, or null if it is undefined."""
    n_branch = col("labelled")
    n_siblings = col("all_labelled") - col("labelled")
    pooled = try_divide("all_bad", "all_labelled")
    rate_diff = try_divide("bad", n_branch) - try_divide(
        col("all_bad") - col("bad"), n_siblings
    )
    return try_divide(
        rate_diff,
        sqrt(
            pooled
            * (1 - pooled)
            * try_divide(n_branch + n_siblings, 1.0 * n_branch * n_siblings)
        ),
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Add or replace `host`, `path`, `rule`, `verdict`, `template` and `bad_share` for each page's `url`.

    A matching rule determines both the verdict and the label. Otherwise the label is `is_bad` (null if
    unknown) and the template determines the verdict. A `bad_share` equal to the threshold is blocked.

    A null URL, or one without `://`, has an empty host and path. URLs are never truncated. Every row is
    counted and returned, including duplicates and rows with a null id.
    """
    url = sanitize_text("url")
    parsed = pages.select(
        struct("*").alias("page"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        is_bad.alias("bad"),
    )
    with_rules = parsed.withColumns(
        {
            "rule": find_matching_rule(col("host"), col("path"), rules),
            "route": tree.route(col("path")),
        }
    )
    routes = tree.learn(
        with_rules.withColumn("bad", coalesce(col("rule.verdict") == BLOCK, "bad"))
    )
    template_verdict = when(col("bad_share") >= tree.threshold, BLOCK).otherwise(ALLOW)
    added_cols = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("rule.name"),
        "verdict": coalesce("rule.verdict", template_verdict),
        "template": col("template"),
        "bad_share": col("bad_share"),
    }
    passthrough_cols = [
        col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added_cols
    ]
    scored = routes.join_spread(with_rules.drop("bad"), ["host", "route"], "left")
    return scored.select(
        *passthrough_cols, *[value.alias(name) for name, value in added_cols.items()]
    )


def mentions_spam(url: Column) -> Column:
    """Flag URLs with any of `SPAM_WORDS` in the host or path. A weak label: a single match won't block a template."""
    words = split(lower(concat(url_host(url), url_path(url))), "[^a-z]+")
    return arrays_overlap(words, lit(SPAM_WORDS))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked from its URL alone, without reading its content."""
    urls = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(urls, mentions_spam(sanitize_text("url")), SITE_RULES).drop(
        "url"
    )
