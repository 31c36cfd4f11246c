"""URL allowlist and blocklist filtering by longest match, using a trie of host labels and path segments."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_extract

from shoplore.llm.frames import ascii_lower, with_struct_fields
from shoplore.runtime import materialize

ALLOW, BLOCK = "allow", "block"

# A matched rule as (host + path, verdict).
Match = tuple[str, str]

# A trie built from this much rule text (about 500,000 domains) uses roughly 200 MB per worker.
MAX_RULE_BYTES = 10_000_000

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# A trie node maps host labels or path segments to child nodes. Its other entries use these integer keys, which cannot
# collide with string keys.
_PATHS, _ENDINGS, _LENGTHS = 0, 1, 2


class Rule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, between the first `://` and the next `/`, `?` or `#`.

    Returns an empty string if the URL is null or has no `://`.
    """
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def extract_query(url: Column | str) -> Column:
    """Extract the query string, including the leading `?` and excluding any fragment."""
    return _extract_url_part(url, 3)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[Rule],
    *,
    default: str = ALLOW,
    max_rule_bytes: int = MAX_RULE_BYTES,
) -> DataFrame:
    """Match each page's `url` against `rules`, adding `host`, `path`, `rule` and `verdict` without a shuffle.

    The matching rule with the longest combined host and path wins; ties go to the longer host, then to `block`.
    Each broadcast trie holds up to `max_rule_bytes` of rules; larger rule sets need one pass over the pages per trie.

    If no rule matches, `rule` is null and `verdict` is `default`. This includes null URLs and URLs without `://`, whose
    host and path are empty. Ports and user names remain part of the host. Rows are evaluated independently with no
    length limit, empty input gives empty output, and existing columns with these names are overwritten.
    """
    null_str = lit(None).cast("string")
    result = pages.withColumns(
        {
            "host": extract_host("url"),
            "path": extract_path("url"),
            "rule": null_str,
            "verdict": null_str,
        }
    )
    for batch_idx, batch in enumerate(_batch_rules(rules, max_rule_bytes)):
        result = _apply_rule_batch(materialize(result) if batch_idx else result, batch)
    return result.withColumn("verdict", coalesce("verdict", lit(default)))


def _batch_rules(rules: Iterable[Rule], max_bytes: int) -> Iterator[list[Rule]]:
    batch, batch_bytes = [], 0
    for rule in rules:
        rule_bytes = len(f"{rule.host}{rule.path}".encode())
        if batch and batch_bytes + rule_bytes > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(rule)
        batch_bytes += rule_bytes
    yield batch


def _apply_rule_batch(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @arrow_udf("rule string, verdict string")
    def match_rules(
        hosts: pa.Array, paths: pa.Array, prev_rules: pa.Array, verdicts: pa.Array
    ) -> pa.Array:
        matches = [
            _resolve_matches(
                longest_match(trie.value, host, path),
                prev_rule and (prev_rule, verdict),
            )
            or (None, None)
            for host, path, prev_rule, verdict in zip(
                *(column.to_pylist() for column in (hosts, paths, prev_rules, verdicts))
            )
        ]
        return pa.array(
            matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    return with_struct_fields(pages, match_rules("host", "path", "rule", "verdict"))


def build_trie(rules: Iterable[Rule]) -> dict:
    """Build a trie of rules keyed by reversed host labels, then by path segments.

    The text after a rule's last slash is matched as a segment prefix, so it is stored in the parent node's `_ENDINGS`.
    """
    root = {}
    for verdict, host, path in rules:
        host = host.encode().lower().decode()
        if verdict not in (ALLOW, BLOCK) or not host:
            raise ValueError(
                f"A rule needs a host and the verdict {ALLOW} or {BLOCK}: {verdict} {host}{path}"
            )
        *segments, segment_prefix = path.split("/")
        node = root
        for key in (*reversed(host.split(".")), _PATHS, *segments):
            node = node.setdefault(key, {})
        rules_by_prefix = node.setdefault(_ENDINGS, {})
        if verdict == BLOCK or segment_prefix not in rules_by_prefix:
            rules_by_prefix[segment_prefix] = (host + path, verdict)
        node[_LENGTHS] = tuple(sorted({*node.get(_LENGTHS, ()), len(segment_prefix)}))
    return root


def longest_match(trie: dict, host: str, path: str) -> Match | None:
    """Return the longest matching rule, or None. Lookup time does not grow with the number of rules."""
    best = None
    host_node = trie
    segments = path.split("/")
    for label in reversed(host.split(".")):
        if (host_node := host_node.get(label)) is None:
            break
        node = host_node.get(_PATHS)
        for segment in segments:
            if node is None:
                break
            for length in node.get(_LENGTHS, ()):
                candidate = node[_ENDINGS].get(segment[:length])
                if candidate and (best is None or len(candidate[0]) >= len(best[0])):
                    best = candidate
            node = node.get(segment)
    return best


def _resolve_matches(*matches: Match | None) -> Match | None:
    """Return the highest-precedence match for a URL across multiple tries."""

    def precedence(match: Match) -> tuple[int, int, bool]:
        rule_text, verdict = match
        return len(rule_text), len(rule_text.partition("/")[0]), verdict == BLOCK

    return max(filter(None, matches), key=precedence, default=None)
