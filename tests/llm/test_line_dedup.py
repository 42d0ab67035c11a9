from eventfold.llm.line_dedup import drop_repeated_lines
from eventfold.operators import salts
from tests.llm.corpus import documents, collect_sorted

FOOTER = "a footer on every page"
PAIR = "only two have this"
ROWS = [
    (3, f"{FOOTER}\nits very own line\n  {FOOTER.upper()}\n{PAIR}"),
    (1, f"{FOOTER}\n{FOOTER}\nshort"),
    (2, f"short\n{PAIR}\n{FOOTER}"),
]


def kept(docs, **options):
    return collect_sorted(
        drop_repeated_lines(docs, **options), "doc_id", "n_dropped", "kept_text"
    )


def test_lowest_doc_id_keeps_all_its_copies_of_a_line(spark):
    assert kept(documents(spark, ROWS)) == [
        (1, 0, ROWS[1][1]),
        (2, 1, f"short\n{PAIR}"),
        (3, 3, "its very own line"),
    ]


def test_threshold_counts_documents_not_lines(spark):
    assert kept(documents(spark, ROWS), max_documents=2, keep_first=False) == [
        (1, 2, "short"),
        (2, 1, f"short\n{PAIR}"),
        (3, 2, f"its very own line\n{PAIR}"),
    ]
    assert not any(row[1] for row in kept(documents(spark, ROWS), max_documents=3))


def test_duplicate_ids_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [(4, FOOTER), (4, FOOTER), (4, None), (5, FOOTER)]
    rows += [(None, f"{FOOTER}\n{PAIR}"), (None, PAIR)]
    assert kept(documents(spark, rows)) == [
        (4, 0, ""),
        (4, 0, FOOTER),
        (4, 0, FOOTER),
        (5, 1, ""),
        (None, 0, PAIR),
        (None, 1, PAIR),
    ]


def test_line_in_every_document_is_deduplicated_with_salting(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(salts, "MIN_PIECE_ROWS", 50)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [(i, f"{FOOTER}\nline number {i}") for i in range(300)]
    expected = [
        (0, 0, rows[0][1]),
        *[(i, 1, f"line number {i}") for i in range(1, 300)],
    ]
    assert kept(documents(spark, rows)) == expected
