"""Tests for language identification from text, with source metadata resolving ambiguous cases."""

from itertools import product

import pytest
from pyspark.sql.functions import expr

from tests.compare import rows
from tests.llm.samples import EDGE_CASE_TEXTS, random_text
from threadlens.llm import queries
from threadlens.llm.corpus import read_table
from threadlens.llm.language_id import (
    document_evidence,
    identify_languages,
    page_evidence,
    train_text_model,
)
from threadlens.runtime import create_small_dataframe

EVIDENCE_SCHEMA = "doc_id STRING, text STRING, declared STRING, host STRING"
LANGUAGES = ("de", "en", "fr")

# A synthetic word that is equally frequent in every training language.
SHARED_WORD = "qoxo"


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (None, f"{random_text(seed, 200, lang)} {SHARED_WORD}", lang, None)
        for lang in LANGUAGES
        for seed in range(60)
    ]
    return train_text_model(
        create_small_dataframe(spark, training_rows, EVIDENCE_SCHEMA)
    )


def test_each_evidence_type_resolves_ambiguous_text(spark, model):
    host_languages = {
        "a.example.org": "en",
        "b.example.org": "fr",
        "a.example.net": "de",
    }
    host_languages |= {"b.test.net": "en", "example.de": "de", "example.uk": "en"}
    background_rows = [
        (None, random_text(seed, 30, lang), lang, host)
        for host, lang in host_languages.items()
        for seed in range(40)
    ]
    cases = {
        "host": (SHARED_WORD, None, "B.example.org:80", "fr"),
        "other host": (SHARED_WORD, None, "a.example.org", "en"),
        "domain": (SHARED_WORD, None, "new.example.net", "de"),
        "unseen suffix": (SHARED_WORD, None, "example.fr", "fr"),
        "declaration": (SHARED_WORD, " FR-ca", None, "fr"),
        "clear text": (random_text(1, 30, "fr"), "de", "example.de", "fr"),
        "foreign script": (
            "Это совсем другой язык и другое письмо",
            "en",
            "example.uk",
            "und",
        ),
        "no letters": ("12 + 34", "en", "example.uk", "und"),
    }
    case_rows = [(doc_id, *case[:3]) for doc_id, case in cases.items()]
    evidence = create_small_dataframe(
        spark, background_rows + case_rows, EVIDENCE_SCHEMA
    )
    predictions = identify_languages(evidence, model, wanted={"fr", "de"}).filter(
        "doc_id IS NOT NULL"
    )
    assert rows(predictions.select("doc_id", "language", "kept")) == sorted(
        (doc_id, case[3], case[3] in ("fr", "de")) for doc_id, case in cases.items()
    )


def test_ambiguous_text_without_metadata_is_below_min_confidence(spark, model):
    evidence = create_small_dataframe(
        spark, [("alone", SHARED_WORD, None, None)], EVIDENCE_SCHEMA
    )
    (result,) = identify_languages(evidence, model, min_confidence=0.8).collect()
    assert (
        result.language in LANGUAGES
        and 0.3 < result.confidence < 0.8
        and not result.kept
    )


def test_page_evidence_extracts_text_declared_language_and_host(spark):
    # Synthetic pages.
    page_rows = [
        (
            1,
            "http://A.example/x",
            "<HTML class=x LANG='de-AT'><style>p{}</style><p>Grüß&nbsp;dich",
        ),
        (
            2,
            None,
            '<meta http-equiv="Content-Language" content="fr"><nav>Home</nav>Salut',
        ),
        (3, "nonsense", None),
    ]
    actual = rows(
        page_evidence(
            create_small_dataframe(
                spark, page_rows, "page_id INT, url STRING, html STRING"
            )
        )
    )
    assert [(text.split(), declared, host) for _, text, declared, host in actual] == [
        (["Grüß", "dich"], "de-AT", "a.example"),
        (["Salut"], "fr", ""),
        ([], None, ""),
    ]


def test_page_evidence_extracts_all_articles(spark):
    # Synthetic pages.
    cases = {
        "<article>1</article>advert<ARTICLE id=b>two</ARTICLE>advert": "1 two",
        "<article>a<article>b</article>c<article>d</article>e</article>advert": "a b c d e",
        "menu<main>a<article>b</article>c<article>d</main>advert": "a b c d",
        "</article>menu<article>a<footer>unclosed</article><article>b": "a b",
        "<p>no article": "no article",
    }
    page_rows = [(page_id, None, html) for page_id, html in enumerate(cases)]
    actual = rows(
        page_evidence(
            create_small_dataframe(
                spark, page_rows, "page_id INT, url STRING, html STRING"
            )
        )
    )
    assert [" ".join(text.split()) for _, text, _, _ in actual] == list(cases.values())


def test_identifies_all_150_declared_languages(spark):
    # Synthetic languages with one word each.
    codes = list(map("".join, product("abcde", "fghij", "klmnop")))
    evidence = create_small_dataframe(
        spark, [(code, f"{code} " * 30, code, None) for code in codes], EVIDENCE_SCHEMA
    )
    predictions = identify_languages(evidence, train_text_model(evidence))
    assert rows(predictions.select("doc_id", "language", "kept")) == [
        (c, c, True) for c in codes
    ]


def test_handles_edge_case_documents(odd_docs, model):
    predictions = identify_languages(document_evidence(odd_docs), model)
    actual = rows(predictions.select("doc_id", "language"))
    assert [doc_id for doc_id, _ in actual] == sorted(EDGE_CASE_TEXTS)
    expected = dict.fromkeys([-7, 0, 1, 7, 8], "und") | {
        3: "en",
        6: "en",
        9: "de",
        10: "fr",
    }
    assert expected.items() <= set(actual)


@pytest.mark.parametrize("texts", [[], [random_text(1)]])
def test_language_is_undetermined_without_training_labels(corpus, texts):
    evidence = document_evidence(corpus(texts))
    predictions = identify_languages(evidence, train_text_model(evidence))
    assert rows(predictions.select("language", "kept")) == [("und", False)] * len(texts)


def test_identifies_held_out_documents_without_labels(spark, medium_site):
    docs = read_table(spark, medium_site, "documents")
    trained_model = train_text_model(document_evidence(docs.filter("doc_id % 2 = 0")))
    held_out = docs.filter("doc_id % 2 = 1")
    predictions = identify_languages(
        document_evidence(held_out.drop("lang")), trained_model
    )
    accuracy = expr("avg(int(language = lang AND kept))")
    assert predictions.join(held_out, "doc_id").agg(accuracy).first()[0] > 0.98


def test_identified_languages_query_covers_all_documents_and_pages(spark, small_site):
    predictions = queries.identified_languages(spark, small_site)
    row_counts = [
        read_table(spark, small_site, name).count() for name in ("documents", "pages")
    ]
    agg_exprs = "count(doc_id)", "count(page_id)", "avg(int(language = declared))"
    metrics = predictions.selectExpr(*agg_exprs).first()
    assert list(metrics[:2]) == row_counts and metrics[2] > 0.97
