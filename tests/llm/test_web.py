"""Test URL rule matching against a linear scan, and web archive write/read round trips."""

import gzip
import random
from collections import Counter
from datetime import UTC, datetime

import pytest

from shoplore.llm import queries, urls
from shoplore.llm.capture_index import find_overlapping_ranges
from shoplore.llm.definitions import ARCHIVED_PAGES_SQL, URL_VERDICTS_SQL
from shoplore.llm.urls import ALLOW, BLOCK, Rule
from shoplore.llm.web_archive import WebArchive
from tests.llm.corpus import (
    assert_matches_sql,
    row_multiset,
    generate_text,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def test_url_verdicts_match_reference_sql(spark, any_corpus):
    assert_matches_sql(
        queries.url_verdicts(spark, any_corpus), URL_VERDICTS_SQL, any_corpus
    )


def test_trie_lookup_matches_linear_scan():
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "b"], k=rng.randint(1, 3)))
        return host, "".join(rng.choices("//xy", k=rng.randrange(6)))

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), *generate_host_and_path()) for _ in range(300)
    ]
    trie = urls.build_trie(rules)
    for host, path in (generate_host_and_path() for _ in range(3000)):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
            default=None,
        )
        assert urls.longest_match(trie, host, path) == (
            best_rule and (best_rule.host + best_rule.path, best_rule.verdict)
        )


@pytest.mark.parametrize("rule", [Rule("maybe", "example.org"), Rule(BLOCK, "")])
def test_rule_requires_host_and_valid_verdict(rule):
    with pytest.raises(ValueError, match="A rule needs"):
        urls.build_trie([rule])


def test_rules_split_across_tries_give_same_verdicts(spark, odd_corpus):
    pages = queries.read_table(spark, odd_corpus, "pages").select("page_id", "url")
    for rules in (queries.URL_RULES, queries.URL_RULES[::-1]):
        assert_matches_sql(
            urls.apply_url_rules(pages, rules, max_rule_bytes=15).drop("url"),
            URL_VERDICTS_SQL,
            odd_corpus,
        )


def test_allow_list_blocks_unmatched_urls_and_preserves_columns(spark):
    pages = with_conflicting_columns(
        spark.createDataFrame(
            [(1, "http://a.example.org/x", None), (2, None, None)], PAGES_SCHEMA
        )
    )
    verdicts_df = urls.apply_url_rules(
        pages, [Rule(ALLOW, "Example.org")], default=BLOCK
    )
    assert sorted(
        row_multiset(verdicts_df.select("page_id", "rule", "verdict", "result"))
    ) == [
        (1, "example.org", ALLOW, "mine"),
        (2, None, BLOCK, "mine"),
    ]


def test_archived_pages_match_reference_sql(spark, any_corpus):
    assert_matches_sql(
        queries.archived_pages(spark, any_corpus), ARCHIVED_PAGES_SQL, any_corpus
    )


@pytest.fixture(scope="module")
def crawl(cluster_like_spark, tmp_path_factory):
    """Build an archive of synthetic pages, where a third share a URL and another third share a payload."""
    hosts = ["example.org", "www.example.org", "example.organic.test", "example.net"]
    page_urls = [
        f"https://{hosts[i % 4]}/{i}" if i % 3 else "http://example.com/"
        for i in range(150)
    ]
    pages = [
        (i, url, generate_text(i if i % 3 != 1 else "copy", 200))
        for i, url in enumerate(page_urls)
    ]
    archive_dir = tmp_path_factory.mktemp("crawl") / "with space"
    pages_df = with_conflicting_columns(
        cluster_like_spark.createDataFrame(pages, PAGES_SCHEMA)
    )
    archive = WebArchive.write(
        pages_df,
        str(archive_dir),
        captured_at=datetime(2020, 1, 2, tzinfo=UTC),
        block_lines=4,
    )
    return pages, archive_dir, archive


def collect_fetched_pages(df):
    return row_multiset(df.selectExpr("page_id", "url", "string(payload)"))


def test_pages_are_fetched_by_url_and_by_domain(crawl):
    pages, _, archive = crawl
    requested_urls = [
        ("HTTPS://Example.com#top",),
        (pages[1][1],),
        (pages[1][1],),
        ("https://example.org/14",),
        (None,),
    ]
    fetched_df = archive.fetch(
        archive.spark.createDataFrame(requested_urls, "url string")
    )
    assert collect_fetched_pages(fetched_df) == Counter([pages[1], *pages[::3]])
    fetched_df = archive.fetch_domains(
        archive.spark.createDataFrame([("Example.org",), (None,)], "domain string")
    )
    assert collect_fetched_pages(fetched_df) == Counter(
        page for page in pages if "example.org/" in page[1]
    )


def test_archive_writes_standard_warc_with_deduplicated_payloads(crawl):
    pages, archive_dir, archive = crawl
    content = b"".join(
        gzip.decompress(path.read_bytes())
        for path in archive_dir.glob("warc/*.warc.gz")
    )
    assert (
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        and content.count(pages[1][2].encode()) == 1
    )
    assert [
        content.count(b"WARC-Type: " + record_type)
        for record_type in (b"response", b"revisit")
    ] == [101, 49]
    assert content.count(b"WARC-Refers-To-Date: 2020-01-02T00:00:00Z\r\n") == 49
    with pytest.raises(FileExistsError):
        WebArchive.write(
            archive.spark.createDataFrame(pages, PAGES_SCHEMA), str(archive_dir)
        )


def test_fetch_reads_only_requested_records_and_detects_corruption(spark, tmp_path):
    pages = [(i, f"http://example.org/{i}", generate_text(i, 300)) for i in range(5)]
    archive = WebArchive.write(
        spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(1), str(tmp_path)
    )
    [path] = tmp_path.glob("warc/*")
    # Corrupt the last record and add an orphan file to simulate partial output from a failed task.
    path.write_bytes(path.read_bytes()[:-50] + bytes(50))
    path.with_name("leftover.warc.gz").write_bytes(b"half")
    assert collect_fetched_pages(
        archive.fetch(spark.createDataFrame(pages[:4], PAGES_SCHEMA))
    ) == Counter(pages[:4])
    with pytest.raises(Exception, match="decompressing"):
        archive.fetch(spark.createDataFrame(pages[4:], PAGES_SCHEMA)).collect()


def test_prefix_search_returns_only_overlapping_blocks():
    blocks = [("a", "b1"), ("b2", "b3"), ("b3", "d"), ("f", "g")]
    blocks_by_prefix = {
        prefix: find_overlapping_ranges(blocks, prefix)
        for prefix in ("", "0", "b", "b3", "c", "e", "h")
    }
    assert blocks_by_prefix == {
        "": blocks,
        "0": [],
        "b": blocks[:3],
        "b3": blocks[1:3],
        "c": blocks[2:3],
        "e": [],
        "h": [],
    }
