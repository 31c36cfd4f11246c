"""A directory of WARC files with a capture index, for fetching pages by URL or domain without a full scan."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    lit,
    nullif,
    regexp_replace,
    reverse,
    split,
    struct,
    to_json,
)

from shoplore.llm import warc
from shoplore.llm.capture_index import search_index, write_index
from shoplore.llm.frames import (
    ascii_lower,
    checkpoint_result,
    scratch_tables,
    to_arrow_uri,
)
from shoplore.llm.urls import extract_host, extract_path, extract_query
from shoplore.runtime import task_count
from shoplore.sources import files

_CAPTURE_SCHEMA = (
    "struct<id string, filename string, offset long, length long, original string>"
)

# Records in the same WARC file region of this size are read by one task, in offset order.
_NEARBY_BYTES = 1 << 16


@dataclass(frozen=True)
class WebArchive:
    """A web archive with WARC files in `<folder>/warc` and their index in `<folder>/index`.

    The index uses CDXJ format: each line holds the URL key, the capture timestamp, and the record id and location as
    JSON. Fetched pages have `page_id`, `url`, `record_type`, `refers_to` (for revisits, the original response's page
    id), and the full `payload`.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        *,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 1000,
        block_lines: int = 128,
    ) -> "WebArchive":
        """Archive and index `pages` (`page_id`, `url`, `html`) in a new directory, writing one record per row.

        Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a response
        and the others as revisits. All rows with that id are responses, and null ids sort first. The payload is the
        full HTML in UTF-8, or empty if null. Spaces and control characters in URLs are percent-encoded, and null or
        empty URLs are read back as null. Empty input gives an empty archive, and other columns are ignored.
        """
        spark, captured_at = pages.sparkSession, captured_at or datetime.now(UTC)
        if files.list_dir(spark, folder):
            raise FileExistsError(f"{folder} is not empty")

        def build_line_prefix(url_col: str) -> Column:
            return concat(
                url_key(url_col), lit(f" {captured_at.astimezone(UTC):%Y%m%d%H%M%S} ")
            )

        # A revisit's index line stores a prefix of its original's line, because the index is searched by prefix.
        original_prefix = concat(
            build_line_prefix("original_url"), lit('{"id":"'), "original_record_id"
        ).alias("original")
        capture_json = to_json(
            struct(
                col("record_id").alias("id"),
                "filename",
                "offset",
                "length",
                original_prefix,
            )
        )
        with scratch_tables(spark) as store:
            records = warc.with_originals(pages, min_revisit_bytes, store)
            locations = store(
                warc.write_records(
                    records, to_arrow_uri(spark, f"{folder}/warc"), captured_at
                ),
                shuffled=False,
            )
            lines = locations.select(
                concat(build_line_prefix("url"), capture_json).alias("line")
            )
            write_index(lines, f"{folder}/index", block_lines)
        return cls(spark, folder)

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Fetch captures matching the `url` column by URL key. Each is returned once, and unknown URLs are skipped."""
        return self._fetch(
            urls.select(concat(url_key("url"), lit(" ")).alias("prefix"))
        )

    def fetch_domains(self, domains: DataFrame) -> DataFrame:
        """Fetch all captures for each distinct `domain`, including its subdomains."""
        with_delimiters = domains.select(
            "domain", explode(lit([")", ","])).alias("ending")
        ).dropna()
        return self._fetch(
            with_delimiters.select(
                concat(_reverse_host(ascii_lower(col("domain"))), "ending").alias(
                    "prefix"
                )
            )
        )

    def _fetch(self, prefixes: DataFrame) -> DataFrame:
        captures = checkpoint_result(self._captures(prefixes).drop("prefix"))
        originals = self._captures(captures.selectExpr("original AS prefix").dropna())
        originals = checkpoint_result(
            originals.groupBy("prefix").agg(F.min("place").alias("original"))
        )
        locations = captures.withColumnRenamed("original", "prefix")
        revisits = locations.dropna().join(originals, "prefix", "left")
        locations = revisits.unionByName(
            locations.filter("prefix IS NULL"), allowMissingColumns=True
        ).drop("prefix")
        offset_bucket = expr(f"place.offset div {_NEARBY_BYTES}")
        partitioned = locations.repartition(
            task_count(self.spark), "place.filename", offset_bucket
        )
        return warc.read_records(
            partitioned.sortWithinPartitions("place"),
            to_arrow_uri(self.spark, f"{self.folder}/warc"),
        )

    def _captures(self, prefixes: DataFrame) -> DataFrame:
        lines = search_index(prefixes, f"{self.folder}/index")
        parsed = lines.select(
            "prefix",
            from_json(split("line", " ", 3)[2], _CAPTURE_SCHEMA).alias("capture"),
        )
        location = struct("capture.filename", "capture.offset", "capture.length")
        return parsed.select("prefix", location.alias("place"), "capture.original")


def url_key(url: Column | str) -> Column:
    """Build a SURT-style key (`com,example,www)/path?query`, no scheme or fragment) so URLs sort by domain."""
    path = coalesce(nullif(extract_path(url), lit("")), lit("/"))
    key = concat(_reverse_host(extract_host(url)), lit(")"), path, extract_query(url))
    return regexp_replace(key, r"[\x00-\x20\x7F]", "%20")


def _reverse_host(host: Column) -> Column:
    return array_join(reverse(split(host, r"\.")), ",")
