"""Tests for URL rules and host reputation, using synthetic page labels."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from riskloom.llm.beta import beta_quantile
from riskloom.llm.page_audit import audit_pages
from riskloom.llm.queries import URL_RULES, url_verdicts
from riskloom.llm.url_filter import ALLOW, BLOCK, HostReputation, UrlRule, classify_urls
from riskloom.llm.urls import host_name, public_suffix, registered_domain
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    prose,
)
from tests.support import get_executed_plan, create_df, collect_by_key, values


def build_host_reputation(
    spark, counts: dict[str, tuple[int, int]], *extra_rows: tuple
) -> HostReputation:
    """Fit a reputation model from per-host (bad pages, total pages) counts and any extra rows."""
    rows = [
        (f"https://{host}/{n}", n < bad_count)
        for host, (bad_count, page_count) in counts.items()
        for n in range(page_count)
    ]
    return HostReputation.fit(
        create_df(spark, "url string, bad boolean", [*rows, *extra_rows])
    )


def estimate_beta_cdf(value: float, alpha: float, beta: float) -> float:
    return float(np.mean(np.random.default_rng(0).beta(alpha, beta, 1_000_000) < value))


def test_url_rules_handle_edge_cases(spark):
    expected = {
        None: ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "http://Example.COM/en/A?x=/#y": (
            "example.com",
            "/en/A",
            "example.com/en/",
            BLOCK,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?u=http://a.net/es/": ("example.com", "", None, ALLOW),
        "x://É.net/fr/\n"
        + "y" * 100_000: ("É.net", "/fr/\n" + "y" * 100_000, "net/fr/", BLOCK),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, ALLOW),
        "http://tie.org/": ("tie.org", "/", "tie.org/", BLOCK),
    }
    urls_df = with_conflicting_columns(
        create_df(spark, "url string", [(url,) for url in [*expected] * 2]),
        "Host",
        "rule",
        "bad_rate",
    )
    reputation = build_host_reputation(spark, {})
    classified_df = classify_urls(
        urls_df,
        reputation,
        [*URL_RULES, UrlRule(ALLOW, "tie.org"), UrlRule(BLOCK, "tie.org")],
    )
    assert_conflicting_columns_preserved(classified_df)
    actual = values(classified_df, "url", "host", "path", "rule", "verdict")
    assert {row[0]: row[1:] for row in actual} == expected and len(actual) == 2 * len(
        expected
    )
    assert values(classify_urls(urls_df.limit(0), reputation)) == []


def test_extracts_registered_domain_and_public_suffix(spark):
    expected = {
        "a.b.shop.co.uk": ("shop.co.uk", "co.uk"),
        "me:pw@www.shop.com.:8080": ("shop.com", "com"),
        "localhost": ("localhost", "localhost"),
        "10.0.0.1:80": ("10.0.0.1", ""),
        "[::1]:80": ("[::1]", ""),
    }
    hostname_col = host_name(col("host"))
    hosts_df = create_df(spark, "host string", [(host,) for host in expected])
    parsed_df = hosts_df.select(
        "host",
        registered_domain(hostname_col, public_suffix(hostname_col)),
        public_suffix(hostname_col),
    )
    assert {row[0]: row[1:] for row in values(parsed_df)} == expected


def test_host_bad_rate_shrinks_toward_domain_and_suffix_priors(spark):
    counts = {
        f"h{host}.good{domain}.org": (host % 3, 20)
        for domain in range(6)
        for host in range(5)
    }
    counts |= {f"h{host}.farm.org": (19, 20) for host in range(5)}
    counts |= {f"www.d{domain}.biz": (18 + domain % 3, 20) for domain in range(6)}
    counts |= {"unlucky.good0.org": (2, 2), "hijacked.good1.org": (190, 200)}
    reputation = build_host_reputation(
        spark,
        counts,
        (None, True),
        ("no scheme", True),
        ("https://new.good2.org/", None),
    )
    blocked = ["hijacked.good1.org", "h0.farm.org", "new.farm.org", "new.biz"]
    allowed = [
        "unlucky.good0.org",
        "h1.good1.org",
        "new.good2.org",
        "new.org",
        "unknown.zz",
    ]
    urls_df = create_df(
        spark, "url string", [(f"http://{host}/",) for host in blocked + allowed]
    )
    by_host = collect_by_key(classify_urls(urls_df, reputation), "host")
    assert [by_host[host]["verdict"] for host in blocked + allowed] == [BLOCK] * 4 + [
        ALLOW
    ] * 5

    mean = reputation.overall_rate
    for level, include, exclude in zip(
        reputation.strengths, [".org", "good0", "unlucky"], ["good0", "unlucky", "-"]
    ):
        bad_count, page_count = np.sum(
            [
                n
                for host, n in counts.items()
                if include in host and exclude not in host
            ],
            axis=0,
        )
        alpha = reputation.strengths[level] * mean + bad_count
        beta = reputation.strengths[level] * (1 - mean) + page_count - bad_count
        mean = alpha / (alpha + beta)
    assert by_host["unlucky.good0.org"]["bad_rate"] == pytest.approx(mean)
    assert estimate_beta_cdf(
        by_host["unlucky.good0.org"]["bad_rate_bound"], alpha, beta
    ) == pytest.approx(0.05, abs=0.001)


@pytest.mark.parametrize("level", [0.01, 0.05, 0.5, 0.95])
def test_beta_quantiles_match_closed_forms(spark, level):
    shape_values = [0.02, 0.1, 0.5, 1.0, 3.0, 40.0, 1e4, 1e12]
    shape_pairs = [
        (0.5, 0.5),
        *((shape, 1.0) for shape in shape_values),
        *((1.0, shape) for shape in shape_values[1:]),
    ]
    df = create_df(spark, "alpha double, beta double", shape_pairs)
    for alpha, beta, quantile in values(
        df.withColumn("quantile", beta_quantile(df.alpha, df.beta, level))
    ):
        if alpha == beta == 0.5:
            cdf = 2 / np.pi * np.arcsin(np.sqrt(quantile))
        else:
            cdf = (
                quantile**alpha if beta == 1 else -np.expm1(beta * np.log1p(-quantile))
            )
        assert cdf == pytest.approx(level, abs=0.001), (alpha, beta)


def test_beta_quantiles_match_monte_carlo_and_handle_extreme_parameters(spark):
    extremes = {
        (1e-4, 1e15): 0.0,
        (1e15, 1e-4): 1.0,
        (1e-4, 2.0): 0.0,
        (2.0, 1e-4): 1.0,
        (1e12, 1e12): 0.5,
    }
    df = create_df(
        spark,
        "alpha double, beta double",
        [*product([0.3, 2.5, 70.0, 1e6], repeat=2), *extremes],
    )
    for alpha, beta, quantile in values(
        df.withColumn("quantile", beta_quantile(df.alpha, df.beta, 0.05))
    ):
        if (alpha, beta) in extremes:
            assert quantile == pytest.approx(extremes[alpha, beta], abs=1e-6)
        else:
            assert estimate_beta_cdf(quantile, alpha, beta) == pytest.approx(
                0.05, abs=0.001
            ), (alpha, beta)


def test_fit_recovers_prior_strength(spark):
    rng = np.random.default_rng(0)
    page_counts = rng.integers(10, 60, 1000)
    bad_counts = rng.binomial(page_counts, rng.beta(0.3 * 12, 0.7 * 12, 1000))
    reputation = build_host_reputation(
        spark,
        {
            f"h{n}.d{n % 5}.org": (int(bad_counts[n]), int(page_counts[n]))
            for n in range(1000)
        },
    )
    assert (
        reputation.strengths["name"] == pytest.approx(12, rel=0.2)
        and reputation.strengths["domain"] > 200
    )


def test_audit_flags_bad_pages(spark):
    expected = {
        None: None,
        "": True,
        "<script>many hidden words</script><p>": True,
        "<p>Best CASINO in town": True,
        "<p>" + "buy now " * 100: True,
        "<a href=/casino>Alphabets</a>": False,
        f"<p>{prose(20_000, 1)}": False,
        f"<p>{prose(5, 1)} We never send spam.": False,
        f"<p>{prose(9, 1)} Poker, pills and a casino.": True,
        "".join(f"<li><a href=/{n}>{prose(1, n)}</a>" for n in range(9)): True,
    }
    audited_df = audit_pages(
        create_df(spark, "url int, html string", [*enumerate(expected)])
    )
    assert [is_bad for _, is_bad in values(audited_df, "url", "bad")] == [
        *expected.values()
    ]
    assert (
        values(
            audit_pages(
                with_conflicting_columns(
                    create_df(spark, "url string, html string", [])
                )
            )
        )
        == []
    )


def test_query_matches_reference_and_ignores_host_boilerplate(spark, tmp_path):
    menu = "".join(f"<li><a href=/{n}>{prose(1, n)}</a>" for n in range(100, 130))
    sites = {
        "blog.diary.org": ("<p>{}<footer>We never send spam.</footer>", 0, 12),
        "www.library.org": (
            menu + "<li>Adult education, poker night, pills advice<p>{}",
            0,
            12,
        ),
        "a.farm.org": ("<p>{}", 11, 12),
        "b.farm.org": ("<p>{}", 3, 3),
        "a.mixed.biz": ("<p>{}", 2, 9),
        "b.mixed.biz": ("<p>{}", 7, 8),
    }
    rows = [
        (
            f"https://{host}/{n}",
            template.format(prose(1, n) + " casino jackpot viagra" * (n < bad_count)),
        )
        for host, (template, bad_count, page_count) in sites.items()
        for n in range(page_count)
    ]
    pages_df = create_df(
        spark,
        "page_id bigint, url string, html string",
        [(n, *row) for n, row in enumerate(rows)],
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    by_host = collect_by_key(
        url_verdicts(spark, str(tmp_path)).drop("page_id", "path").distinct(), "host"
    )
    strengths = build_host_reputation(
        spark, {host: site[1:] for host, site in sites.items()}
    ).strengths.values()

    for host in sites:
        mean, dns_labels = (sum(site[1] for site in sites.values()) + 1) / (
            len(rows) + 2
        ), host.split(".")
        for depth, strength in enumerate(strengths, 1):
            related_hosts = [
                other
                for other in sites
                if other.split(".")[-depth:] == dns_labels[-depth:]
            ]
            related_hosts = [
                other
                for other in related_hosts
                if depth == 3 or other.split(".")[-depth - 1] != dns_labels[-depth - 1]
            ]
            bad_count, page_count = (
                sum(sites[other][column] for other in related_hosts)
                for column in (1, 2)
            )
            alpha = strength * mean + bad_count
            beta = strength * (1 - mean) + page_count - bad_count
            mean = alpha / (alpha + beta)
        assert by_host[host]["bad_rate"] == pytest.approx(mean)
        assert by_host[host]["verdict"] == (
            BLOCK if estimate_beta_cdf(0.5, alpha, beta) < 0.05 else ALLOW
        )
    assert [by_host[host]["verdict"] for host in sites][:3] == [ALLOW, ALLOW, BLOCK]


def test_query_blocks_spam_hosts_without_matching_rule(spark, medium):
    verdicts_df = url_verdicts(spark, medium)
    assert "Python" not in get_executed_plan(verdicts_df)
    assert len(collect_by_key(verdicts_df, "page_id")) == 2500
    for host, verdict in values(
        verdicts_df.where("rule IS NULL").select("host", "verdict").distinct()
    ):
        assert (verdict == BLOCK) == any(
            word in host for word in ("adult", "bets", "casino", "pills", "spam")
        )
