"""Small test corpora. All texts and URLs are synthetic."""

import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import assert_rows_equal

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = """key size start count result ticket target doc term position word label number rank payload digest original
    prefix data copies anchor sketch node root Shard slot score kept host rule n_words a.b""".split()

SYLLABLES = {
    "north": "sk ol ev tr und ij aa vr",
    "south": "ma ni lo ca ré pa ñu zi",
    "east": "жа ко ли ту ве ры мо да",
}


def generate_text(seed: object, num_words: int, language: str = "north") -> str:
    """Generate seeded random text in a synthetic language, with 12 words per line."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language].split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )
    return "".join(
        word + (".\n" if i % 12 == 11 else " ") for i, word in enumerate(words)
    ).rstrip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, empty, very long and near-duplicate texts, and duplicate texts, rows and IDs."""
    footer = generate_text("footer", 80)
    question = generate_text("question", 25)
    article = generate_text("article", 400, "south")
    texts = [
        None,
        "",
        " \t\n\r",
        "12 34 !?",
        "one",
        "One  TWO",
        "one two",
        "ÉTÉ été İ K",
        "a\x00b \xa0 c\u2028d 😀 <#>",
    ]
    texts += [
        "z" * 5000,
        "ab " * 700,
        "same line\n\nsame line\n \n \nsame line\r\nsame line",
        generate_text("long", 60_000),
    ]
    texts += [
        article,
        article,
        article.upper(),
        f"{article} more",
        f"start {article[:-40]}",
        article[:1500],
    ]
    texts += [f"{generate_text(seed, 90)}\n{footer}" for seed in range(12)]
    texts += [
        f"{generate_text('before', 70)} {question.upper()}, {question}",
        " - ".join(split_words(question)[3:13]),
    ]
    texts += [
        " ".join(split_words(question)[3:12]),
        *(generate_text(seed, 120, "east") for seed in range(6)),
    ]
    languages = ["north", "north", None, "south"]
    sources = ["web", "web", "Web", None, "ünë", "web", "books"]
    docs = [
        (i, text, languages[i % 4], sources[i % 7], text and len(text) or None)
        for i, text in enumerate(texts)
    ]
    duplicate_row = (100, generate_text("twice", 150), "north", "web", 1)
    docs += [
        duplicate_row,
        duplicate_row,
        (101, generate_text("first", 99), None, "books", 1),
        (101, generate_text("second", 99), "north", "books", 1),
    ]
    docs += [
        (None, generate_text("nameless", 99), "north", "web", 1),
        (None, question, None, None, None),
        (None,) * 5,
    ]
    docs += [
        (-5, None, "north", "wordless", 0),
        (2**62, generate_text("far", 60), "north", "web", 1),
    ]

    labels = [(i, i % 5 and 1, int(i % 6 == 0)) for i in range(len(texts))]
    labels += [(None, 1, 1), (100, None, None), (101, 0, 0), (101, 1, 1), (999, 0, 1)]
    items = [
        (10, question),
        (9, question),
        (9, question),
        (2, "ONE, two!"),
        (3, "été"),
        (4, ""),
        (5, None),
        (6, "?!"),
    ]
    items += [
        (None, " ".join(split_words(footer)[:11])),
        (7, "ab " * 12),
        (8, "never seen anywhere"),
    ]

    page = f"<html>{generate_text('page', 300, 'south')}</html>"
    urls = [
        "http://a.NET/",
        "http://a.net",
        "https://Example.net/en/x?y#z",
        "https://www.example.net/EN/",
        None,
        "",
    ]
    urls += [
        "ftp://notexample.net/en/",
        "http://example.com/de/",
        "http://example.com/de",
        "http://example.com?/de/",
    ]
    urls += [
        "x://org/fr/a://b",
        "example.net/en/",
        "http://example.net:80/en/",
        "http://É.org/fr/ a\r\nb",
        "://net/",
    ]
    urls += [
        "http://a.net./",
        "http://a.net/" + "long/" * 5000,
        "http://a.NET/",
        "http://a.net/#top",
        "http://😀.org/",
    ]
    bodies = [page, None, "", "x" * 999, "é" * 500, "\r\n\r\nWARC/1.1\r\n\r\n", page]
    pages = [(i, url, bodies[i % 7]) for i, url in enumerate(urls)]
    pages += [
        (50, None, page),
        (50, None, page),
        (None, "http://b.org/", page),
        (None,) * 3,
    ]
    pages += [(60, "http://b.org/", page * 999)]
    return {"documents": docs, "labels": labels, "benchmark": items, "pages": pages}


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet. Tables not provided are written empty."""
    for name, fields in SCHEMAS.items():
        rows = [dict(zip(fields, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns or SCHEMAS[name])
    )
    return list(zip(*table.to_pydict().values()))


def documents(
    spark: SparkSession, texts: list[str | None], **columns: list
) -> DataFrame:
    """Create a DataFrame of `texts` with sequential IDs starting at 0, spread over three partitions."""
    table = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        **columns,
    }
    return (
        spark.createDataFrame(pa.table(table))
        .repartition(3, "doc_id")
        .sortWithinPartitions("doc_id")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def row_multiset(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(query)
        assert df.columns == expected.columns
        assert_rows_equal(df, expected.fetchall())
