"""Allow or block URLs using explicit rules, falling back to host reputation when no rule matches.

Reputation is an empirical Bayes estimate of a host's bad page rate. The rate from its own labeled pages is shrunk
toward the other hosts in its registered domain, then toward the other domains under its suffix, and finally toward
the global rate. Each level uses a beta prior whose strength is estimated from the variance between siblings, so a
few bad pages do not block a host, while a new host in a consistently bad domain is blocked before it is crawled.
The implementation uses only built-in DataFrame functions.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    greatest,
    lit,
    try_divide,
    when,
)

from riskloom.llm.beta import beta_quantile
from riskloom.llm.frames import attach, typed_lit
from riskloom.llm.urls import (
    COMPOUND_SUFFIXES,
    host_name,
    public_suffix,
    registered_domain,
    url_host,
    url_path,
)
from riskloom.session import checkpoint_to_parquet

ALLOW, BLOCK = "allow", "block"

_HIERARCHY_LEVELS = ("suffix", "domain", "name")
# Prior strengths in pages: the minimum, the maximum, and the default when there are no siblings to compare.
_WEAKEST = 2.0
_STRONGEST = 1000.0
_UNINFORMED = 10.0
# Lower bound for the posterior's alpha and beta, so both stay positive even when its mean rounds to 0 or 1.
_MIN_PAGES = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _with_domain_hierarchy(
    hosts_df: DataFrame, compound_suffixes: Sequence[str]
) -> DataFrame:
    with_name_df = hosts_df.withColumn("name", host_name(col("host")))
    with_suffix_df = with_name_df.withColumn(
        "suffix", public_suffix(col("name"), compound_suffixes)
    )
    return with_suffix_df.withColumn(
        "domain", registered_domain(col("name"), col("suffix"))
    )


def _totals(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return counts_df.groupBy(*group_cols).agg(
        F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
    )


def _estimate_prior_strength(
    child_counts_df: DataFrame, parent_cols: Sequence[str]
) -> float:
    """Estimate beta prior strength in pages by the method of moments, using within- and between-child variance."""
    pages, bad_pages = col("pages"), col("bad")
    parent_stats_df = child_counts_df.groupBy(*parent_cols).agg(
        count("*").alias("children"),
        F.sum(pages).alias("pages"),
        F.sum(bad_pages).alias("bad"),
        F.sum(bad_pages * bad_pages / pages).alias("explained"),
        F.sum(pages * pages).alias("squares"),
    )
    degrees_of_freedom = F.sum(col("children") - 1)
    explained = col("explained")
    ms_between, ms_within, effective_size = parent_stats_df.agg(
        try_divide(
            F.sum(explained - bad_pages * bad_pages / pages), degrees_of_freedom
        ),
        try_divide(F.sum(bad_pages - explained), F.sum(pages - col("children"))),
        try_divide(F.sum(pages - col("squares") / pages), degrees_of_freedom),
    ).first()
    if ms_between is None or ms_within is None:
        return _UNINFORMED
    return (
        min(
            max(effective_size * ms_within / (ms_between - ms_within), _WEAKEST),
            _STRONGEST,
        )
        if ms_between > ms_within
        else _STRONGEST
    )


@dataclass(frozen=True)
class HostReputation:
    """A fitted reputation model: per-host page counts, the global bad page rate and the prior strength per level."""

    counts: DataFrame
    overall_rate: float
    strengths: dict[str, float]
    compound_suffixes: Sequence[str]

    @classmethod
    def fit(
        cls,
        outcomes_df: DataFrame,
        compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
    ) -> "HostReputation":
        """Fit on ``outcomes_df(url, bad)``, with one row per page. Rows without a host or a label are ignored."""
        labeled_df = outcomes_df.select(
            url_host(col("url")).alias("host"), col("bad").cast("boolean").alias("bad")
        )
        host_counts_df = labeled_df.groupBy("host").agg(
            count("bad").cast("double").alias("pages"),
            count_if("bad").cast("double").alias("bad"),
        )
        valid_hosts_df = _with_domain_hierarchy(
            host_counts_df.where((col("host") != "") & (col("pages") > 0)),
            compound_suffixes,
        )
        counts_df = checkpoint_to_parquet(
            _totals(valid_hosts_df, _HIERARCHY_LEVELS), "hosts"
        )
        pages, bad_pages = _totals(counts_df, []).fillna(0).first()
        strengths = {
            level: _estimate_prior_strength(
                _totals(counts_df, _HIERARCHY_LEVELS[: depth + 1]),
                _HIERARCHY_LEVELS[:depth],
            )
            for depth, level in enumerate(_HIERARCHY_LEVELS)
        }
        return cls(
            counts_df, (bad_pages + 1) / (pages + 2), strengths, compound_suffixes
        )

    def rate(self, hosts_df: DataFrame, confidence: float = 0.95) -> DataFrame:
        """Return each distinct ``host`` with its beta posterior mean, ``bad_rate``, and ``bad_rate_bound``.

        The bound is a lower credible bound: the true rate exceeds it with probability ``confidence``.
        Each level excludes the pages counted at the level below it, so no page is double-counted.
        """
        enriched_df = _with_domain_hierarchy(
            hosts_df.select("host").distinct(), self.compound_suffixes
        )
        for level in _HIERARCHY_LEVELS:
            level_counts_df = _totals(self.counts, [level]).toDF(
                "key", f"{level}_pages", f"{level}_bad"
            )
            enriched_df = attach(enriched_df, col(level), level_counts_df, "key")

        mean = lit(self.overall_rate)
        for level, child_level in zip(
            _HIERARCHY_LEVELS, [*_HIERARCHY_LEVELS[1:], None]
        ):
            pages, bad_pages = (
                col(f"{level}_{metric}")
                - (col(f"{child_level}_{metric}") if child_level else 0)
                for metric in ("pages", "bad")
            )
            concentration = self.strengths[level] + pages
            mean = (self.strengths[level] * mean + bad_pages) / concentration
        alpha, beta = (
            greatest(fraction * concentration, lit(_MIN_PAGES))
            for fraction in (mean, 1 - mean)
        )
        posteriors_df = enriched_df.fillna(0).select(
            "host", mean.alias("bad_rate"), alpha.alias("alpha"), beta.alias("beta")
        )
        lower_bound = beta_quantile(col("alpha"), col("beta"), 1 - confidence)
        return posteriors_df.select(
            "host", "bad_rate", lower_bound.alias("bad_rate_bound")
        )


def classify_urls(
    df: DataFrame,
    reputation: HostReputation,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound``.

    The longest matching rule determines the verdict, with block rules winning ties. If no rule matches, ``rule`` is
    null and the URL is blocked when its host's rate exceeds ``max_bad_rate`` at the given ``confidence``. Null URLs and
    URLs without ``://`` get an empty host and path and, like any unknown host, are scored from the priors. A model fit
    on no outcomes scores every URL from the priors, which allows it. URLs are never truncated, duplicate rows are kept,
    empty input gives empty output, and existing columns with the same names as the output columns are overwritten.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    host, path = col("host"), col("path")
    matching_rules = F.filter(
        typed_lit(
            [asdict(rule) for rule in sorted_rules],
            "array<struct<verdict: string, host: string, path: string>>",
        ),
        lambda rule: concat(lit("."), host).endswith(concat(lit("."), rule.host))
        & path.startswith(rule.path),
    )
    best_rule = get(matching_rules, 0)
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )

    parsed_df = df.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    scored_df = attach(
        parsed_df,
        host,
        checkpoint_to_parquet(reputation.rate(parsed_df, confidence), "rates"),
        "host",
    )
    return scored_df.withColumns(
        {
            "rule": concat(best_rule.host, best_rule.path),
            "verdict": coalesce(best_rule.verdict, reputation_verdict),
        }
    )
