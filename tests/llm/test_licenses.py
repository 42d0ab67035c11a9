import pytest

from eventfold.llm.documents import read_documents
from eventfold.llm.license_templates import TEMPLATES, Template
from eventfold.llm.licenses import scan_licenses
from tests.helpers import executed_plan
from tests.llm.corpus import documents, random_text, collect_sorted


def test_each_template_matches_its_own_text_at_expected_position(spark):
    rows = [
        (i, f"{random_text(i, 30)}\n{template.text}\n{random_text(0)}")
        for i, template in enumerate(TEMPLATES)
    ]
    scanned = collect_sorted(scan_licenses(documents(spark, rows)), "doc_id", "matches")
    for (_, matches), template in zip(scanned, TEMPLATES, strict=True):
        position = 30 + template.n_leading_words
        assert (position, template.name, template.label, template.confidence) in matches


def test_key_phrases_are_required_and_other_words_only_affect_score(spark):
    template_text = "this {work is given away} to anyone {free of charge} today"
    template = Template("gift", "gift", template_text)
    texts = [
        "This work is given away to anyone, FREE OF CHARGE, today.",
        "work is given away to just about anyone free of charge",
        "this work is given away to anyone at a charge of free will today",
        "this work is away given to anyone free of charge today",
        f"this work is given away to anyone {random_text(1)} free of charge today",
        None,
    ]
    scanned = scan_licenses(documents(spark, list(enumerate(texts))), [template])
    exact_score, reworded_score, *other_scores = (
        score for _, score in collect_sorted(scanned, "doc_id", "score")
    )
    assert (
        exact_score == 1 and 0.7 < reworded_score < 1 and other_scores == [0, 0, 0, 0]
    )


def test_variants_include_family_label_and_rows_are_scanned_independently(spark):
    variant = "Licensed under CC BY-NC 4.0."
    rows = [(1, variant), (1, variant), (2, "cc by " * 20_000), (None, "by cc, by cc")]
    scanned = scan_licenses(documents(spark, rows)).selectExpr(
        "doc_id", "size(matches)", "labels"
    )
    assert collect_sorted(scanned) == [
        (1, 2, ["cc-by", "cc-by-nc"]),
        (1, 2, ["cc-by", "cc-by-nc"]),
        (2, 20_000, ["cc-by"]),
        (None, 1, ["cc-by"]),
    ]


def test_template_requires_key_phrase():
    with pytest.raises(ValueError, match="key phrase"):
        Template("loose", "loose", "no braces here")


def test_scan_plan_has_no_shuffle_or_python_udf(spark, corpus):
    plan = executed_plan(
        scan_licenses(read_documents(spark, corpus.folder)).select("labels")
    )
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
