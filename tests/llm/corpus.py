"""Small test corpora. All texts, including the junk samples, are synthetic."""

import random
import zlib

import duckdb
import pyarrow as pa

from eventfold.llm.documents import DOCUMENT_COLUMNS

SCHEMA = pa.schema(
    zip(DOCUMENT_COLUMNS, [pa.int64(), *[pa.string()] * 3, pa.int64()], strict=True)
)
_SYLLABLES = (
    "an ble en er he in ing ka lo mi nd on ou qu re sh st th tion ve é ñ ü".split()
)


def random_words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(seed, n_words=80):
    """Generate a single line of random ten-word sentences."""
    words = random_words(seed, n_words)
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE",
    "one two three",
    " One\ttwo\r\nthree ",
    "İstanbul ΣΟΦΟΣ J\u030c. e\u0301, ÉTÉ été\u00a0no\u2003break \x1c\x00\x85 \u00a0 😀! 漢字。",
    "it's they'RE a.'s b,,c x1.y <|endoftext|> end<|startoftext|>. <|ENDOFTEXT|> (ok). 12,5%",
    "Élan is a line\n  élan is a line\r\nÉLAN IS A LINE\nshort\nshort\n123456789\n😀😀😀😀😀😀😀😀😀😀",
    "ÉLAN is a line\t\nshort\n123456789\n😀😀😀😀😀😀😀😀😀😀\n\u00a0élan is a line\n",
    "CC-BY cc cc by by; GNU\nGeneral Public License, mit licenses, émit license, apache license",
    "a a a a a a b c d e b c d " * 8,
    "x" * 20_000,
    "\n".join(random_text(seed, 400) for seed in range(100, 200)),
    random_text(1),
    random_text(1),
    random_text(1) + " More",
    random_text(2),
]
EDGE_CASE_ROWS = [(7 * i - 14, text) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
    (2**40, random_text(2))
]


def arrow_documents(rows):
    """Build an Arrow table from (doc_id, text) rows with optional trailing `lang` and `source`."""
    records = [
        dict(zip(SCHEMA.names, row), n_chars=row[1] and len(row[1]) or None)
        for row in rows
    ]
    return pa.Table.from_pylist(records, SCHEMA)


def documents(spark, rows):
    return spark.createDataFrame(arrow_documents(rows))


def collect_sorted(df, *columns):
    """Collect the rows as a sorted list of tuples, with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        return connection.sql(sql).to_arrow_table()
