from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from airtime.llm import queries
from airtime.llm.queries import URL_RULES
from airtime.llm.url_filter import classify_urls
from tests.llm.texts import with_conflicting_columns, words


def collect_url_verdicts(spark, labelled_urls: list[tuple], **options) -> list:
    rows = [(page_id, *row) for page_id, row in enumerate(labelled_urls)]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, spam boolean")
    return (
        classify_urls(pages_df, F.col("spam"), **options).orderBy("page_id").collect()
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://M.Example.ORG/es/a?x=/b": (
            "m.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=/es/": ("example.org", "", None, "allow"),
        "http://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "x://É.net/go/http://b.org/": ("É.net", "/go/http://b.org/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = collect_url_verdicts(
        spark, [(url, None) for url in expected], rules=URL_RULES
    )
    assert [row[1:5] for row in rows] == list(expected.values())


def test_merges_similar_branches_and_blocks_unlabelled_urls_in_spam_branch(spark):
    site = "http://site.example.net"
    labelled_urls = [
        (f"{site}/{segment}/{n}", False)
        for segment in ("news", "blog")
        for n in range(20)
    ]
    labelled_urls += [
        (f"{site}/promo/{slug}x{chr(97 + n)}", True)
        for n, slug in enumerate(words(8, 1))
    ]
    labelled_urls += [
        (f"http://other.example.net/promo/{n}.html", False) for n in range(12)
    ]
    unlabelled_urls = [f"{site}/news/999", f"{site}/promo/fresh", f"{site}/rare/7"]
    unlabelled_urls += ["http://other.example.net/promo/77.html"]
    rows = collect_url_verdicts(
        spark, [*labelled_urls, *((url, None) for url in unlabelled_urls)]
    )[len(labelled_urls) :]
    assert [(row.template, row.verdict) for row in rows] == [
        ("/*/*", "allow"),
        ("/promo/*", "block"),
        ("/*/*", "allow"),
        ("/promo/*.html", "allow"),
    ]
    host_spam_rate = (8 + 2 * 8 / 60) / (48 + 2)
    branch_spam_rate = (8 + 2 * host_spam_rate) / (8 + 2)
    assert rows[1].bad_share == pytest.approx((8 + 2 * branch_spam_rate) / (8 + 2))


def test_merges_spam_siblings_but_keeps_mixed_branch_separate(spark):
    spam_counts = {"news": 0, "ads": 20, "promo": 19, "forum": 8}
    labelled_urls = [
        (f"http://a.example.net/{segment}/{n}", n < n_spam)
        for segment, n_spam in spam_counts.items()
        for n in range(40 if segment == "news" else 20)
    ]
    assert {
        (row.template, row.verdict)
        for row in collect_url_verdicts(spark, labelled_urls)
    } == {
        ("/*/*", "allow"),
        ("/{ads..promo}/*", "block"),
        ("/forum/*", "allow"),
    }


def test_single_spam_label_does_not_block_and_rule_overrides_spam_template(spark):
    labelled_urls = [(f"http://good.example.net/{n}", False) for n in range(200)]
    labelled_urls += [
        (f"http://spam.example.com/{segment}/{n}", True)
        for n in range(9)
        for segment in "ab"
    ]
    labelled_urls += [
        ("http://lone.example.net", True),
        ("http://spam.example.com/fr/1", True),
    ]
    *_, spam_row, single_label_row, allowlisted_row = collect_url_verdicts(
        spark, labelled_urls, rules=URL_RULES
    )
    assert (spam_row.verdict, single_label_row.verdict, allowlisted_row.verdict) == (
        "block",
        "allow",
        "allow",
    )
    assert allowlisted_row.bad_share > 0.9


@pytest.mark.parametrize("above", ["/a", "/a/b/c/d/e", "/segment" * 3000], ids=len)
def test_spam_branch_is_blocked_at_any_depth(spark, above):
    labelled_urls = [
        (f"http://a.example.net{above}/promo/{n}", True) for n in range(40)
    ]
    labelled_urls += [
        (f"http://a.example.net{above}/news/{n}", False) for n in range(100)
    ]
    assert [row.verdict for row in collect_url_verdicts(spark, labelled_urls)] == [
        "block"
    ] * 40 + ["allow"] * 100


def shares_by_recursion(pages: list[tuple], prior: float) -> dict[int, float]:
    """Return the smoothed spam rate of each (page_id, segments, label) page under a node."""
    spam_rates, pages = {page[0]: prior for page in pages}, [
        page for page in pages if page[1]
    ]

    def count_labels(subset: list[tuple]) -> tuple[int, int]:
        return sum(page[2] is True for page in subset), sum(
            page[2] is not None for page in subset
        )

    (n_spam, n_labelled), branches, buckets = (
        count_labels(pages),
        defaultdict(list),
        defaultdict(list),
    )
    can_split = 0 < n_spam < n_labelled and n_labelled >= 2.5**2
    prefix_len = (
        max(len(os.path.commonprefix([page[1] for page in pages])), 1)
        if can_split
        else 999
    )
    for page_id, segments, label in pages:
        branches["/".join(segments[:prefix_len])].append(
            (page_id, segments[prefix_len:], label)
        )
    sizes = {
        name: (count_labels(subset)[1], len(subset), name)
        for name, subset in branches.items()
    }
    for branch in branches.values():
        (n_spam, n_branch), (n_baseline_spam, n_baseline) = count_labels(
            branch
        ), count_labels(branches[max(sizes.values())[2]])
        pooled_rate = (n_spam + n_baseline_spam) / max(n_branch + n_baseline, 1)
        std_error = n_branch and math.sqrt(
            pooled_rate * (1 - pooled_rate) * (1 / n_branch + 1 / n_baseline)
        )
        is_distinct = (
            len(branches) == 1
            or std_error
            and abs(n_spam / n_branch - n_baseline_spam / n_baseline) >= 2.5 * std_error
        )
        buckets[
            (
                int(5 * n_spam / max(n_branch, 1) + 0.5)
                if is_distinct and len(branch) >= 5
                else None
            )
        ] += branch
    for merged_pages in buckets.values():
        n_spam, n_labelled = count_labels(merged_pages)
        spam_rates |= shares_by_recursion(
            merged_pages, (n_spam + 2 * prior) / (n_labelled + 2)
        )
    return spam_rates


def test_random_path_tree_matches_recursive_reference(spark):
    rng, pages = random.Random(4), []
    for page_id in range(900):
        segments = rng.choices(
            "pqrs", [6, 3, 2, 0.2], k=rng.choice([0, 1, 2, 4, 7, 7, 7])
        )
        spam_prob = 0.9 if segments[6:] == ["q"] or segments[:2] == ["r", "p"] else 0.1
        pages.append(
            (page_id, segments, rng.choice([None, *[rng.random() < spam_prob] * 5]))
        )
    urls = [
        ("/".join(["http://a.example.net", *segments]), label)
        for _, segments, label in pages
    ]
    labels = [label for _, label in urls if label is not None]
    expected = shares_by_recursion(pages, sum(labels) / len(labels))
    rows = collect_url_verdicts(spark, urls)
    assert {row.page_id: row.bad_share for row in rows} == pytest.approx(expected)
    assert any(row.verdict == "block" and row.template.endswith("/*/q") for row in rows)


def test_classifies_all_edge_case_rows(spark):
    deep_url = "http://a.example.net" + "/segment" * 20_000
    rows = [
        (None, deep_url),
        (1, "http://a.example.net//"),
        (1, "http://a.example.net//"),
        (2, None),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )
    result = classify_urls(pages_df, F.lit(False)).collect()
    assert Counter((row.page_id, row.verdict, row.template) for row in result) == {
        (None, "allow", "/*"): 1,
        (1, "allow", "/*"): 2,
        (2, "allow", ""): 1,
    }


def test_empty_input_returns_no_verdicts(spark):
    assert collect_url_verdicts(spark, []) == []


def test_query_blocks_sample_spam_hosts_when_no_rule_matches(spark, data_dir):
    rows = (
        queries.url_verdicts(spark, str(data_dir / "sf0.1"))
        .filter("rule IS NULL")
        .collect()
    )
    is_spam = [any(word in row.host for word in queries.SPAM_WORDS) for row in rows]
    assert any(is_spam) and [row.verdict == "block" for row in rows] == is_spam
