from pyspark.sql.functions import avg, col

from eventfold.llm.documents import read_documents
from eventfold.llm.quality import QualityRules, assess_quality
from tests.helpers import executed_plan
from tests.llm.corpus import documents, random_text, collect_sorted

# Synthetic web boilerplate and noise, mapped to the rule each line fails (None if it passes).
LINES = {
    "Home | News | Sport | Weather.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "  « Next page  ": "navigation",
    "This site uses cookies.": "boilerplate",
    "A heading without a stop": "punctuation",
    "One stop. and then words words and more words without any end": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "some### junk$$$ here.%%%": "punctuation",
    "Wow!": None,
    'She said: "come in"': None,
    "All rights reserved.": None,
    " \t": None,
    random_text(7) + " stray": None,
    random_text(8)
    + " The privacy policy was long, and either / or | both / neither.": None,
}


def test_rules_remove_failing_lines_and_preserve_prose(spark):
    body = random_text(1, 200)
    docs_df = documents(spark, [(i, f"{line}\n{body}") for i, line in enumerate(LINES)])
    expected = [
        (i, [rule] if rule else [], body if rule else f"{line}\n{body}", True)
        for i, (line, rule) in enumerate(LINES.items())
    ]
    assert (
        collect_sorted(
            assess_quality(docs_df), "doc_id", "failed_rules", "clean_text", "kept"
        )
        == expected
    )


def test_rejects_document_when_removed_fraction_exceeds_threshold(spark):
    rules = QualityRules(
        {"marked": lambda line: line.startswith("x")}, 0.25, min_words=1
    )
    rows = [
        (1, "xx\nabcdef"),
        (2, "xx\nabcde"),
        (2, "xx\nabcde"),
        (3, ""),
        (None, None),
    ]
    assessed_df = assess_quality(documents(spark, rows), rules)
    assert collect_sorted(
        assessed_df, "doc_id", "lost_share", "base_failed", "kept", "clean_text"
    ) == [
        (1, 0.25, False, True, "abcdef"),
        (2, 2 / 7, False, False, "abcde"),
        (2, 2 / 7, False, False, "abcde"),
        (3, 0.0, True, False, ""),
        (None, 0.0, True, False, ""),
    ]


def test_quality_verdicts_match_labels(spark, folders):
    labels_df = spark.read.parquet(f"{folders['sf0.1']}/labels.parquet")
    assessed_df = assess_quality(
        read_documents(spark, folders["sf0.1"]).join(labels_df, "doc_id")
    )
    by_label = assessed_df.filter("n_words >= 50").groupBy("quality")
    pass_rates = dict(by_label.agg(avg(col("kept").cast("int"))).collect())
    assert pass_rates[1] > 0.998 and pass_rates[0] < 0.01


def test_filtered_plan_has_no_shuffle_and_evaluates_udf_once(spark, corpus):
    plan = executed_plan(
        assess_quality(read_documents(spark, corpus.folder)).filter("kept")
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
