"""Tests that XML is parsed in the JVM when safe and that results always match a DOM parser."""

import random
import re

import pytest
from pyspark.sql import functions as F

from sluice.functions import xml
from sluice.operators.entities import (
    TaggerVocabulary,
    extract_article_body,
    parse_rdf_companies,
)
from sluice.sources.tables import read_table
from tests.brute_force.news import read_answer, read_body
from tests.helpers import assert_rows, make_df

ORDINARY_ARTICLES = [
    "<Document><Title>t</Title><Body> a &amp; b&#233;\r\nc </Body></Document>",
    '<?xml version="1.0" encoding="UTF-8"?>\n<d id="1"><Body b=\'\'>a</Body><Body/></d>\n',
    "<d><Body>a<!-- c -->b<![CDATA[ & ]]>c</Body></d>",
    "<d><Body>a &lt; b<!-- c --> d<i>e</i>f</Body></d>",
    "<d><Body><i>e</i>f</Body></d>",
    "<d><Body> \n</Body></d>",
    "<d><Body/><Body>b</Body></d>",
    "<d>x<p><Body>nested</Body></p></d>",
]
COMPANY_NODE = (
    f'<rdf:Description rdf:about="x"><rdf:type rdf:resource="{TaggerVocabulary.company_type}"/>'
    "<c:name> A &amp; B</c:name><c:permid>1</c:permid><c:ispublic>TRUE</c:ispublic>"
    "<c:ticker>T</c:ticker><c:name>second</c:name></rdf:Description>"
)
RDF_RESPONSE = (
    f'<rdf:RDF xmlns:rdf="{TaggerVocabulary.rdf}" xmlns:c="{TaggerVocabulary.predicates}">\n'
    f"{COMPANY_NODE}<rdf:Description/>{COMPANY_NODE.replace('<c:ticker>T</c:ticker>', '')}</rdf:RDF>"
)
# Fragments inserted into well-formed documents to corrupt them for fuzz testing.
FUZZ_FRAGMENTS = [
    *"<>&\"'/: \n\r\t\x00\x0b\x85\x7f\u2028\ufeff\ufffe😀",
    *"""&#0; &#13; &#xD800; &#x1F600; &#xFFFF; &nbsp; &lt; ]]> <![CDATA[ <![CDATA[<]]> <![CDATA[]]>
    <!-- --> <!----> <!--a--b--> <?pi?> <b/> <b> </b> <b></b> <x:b/> <é/> <c:name/> <Body/> </d><d>
    <Body>z</Body> <rdf:type/> <rdf:type>t</rdf:type> <c:permid>2</c:permid> <BODY>u</BODY>
    &#xD83D;&#xDE00; &#x110000; &#X41; &#1; &#65534; &#0000065; &#; &#4294967361; <!---> --->
    <sluice-seal>1</sluice-seal> <rdf:Description>t</rdf:Description>""".split(),
    *(
        ' xmlns="u"',
        ' xmlns:c="u"',
        ' a="1" a="2"',
        ' x:a="1"',
        ' a=">"',
        ' a="&"',
        ' a="1"',
    ),
    *(
        '<!DOCTYPE d [<!ENTITY e "x">]>',
        ' rdf:resource="r"',
        ' xml:lang="en"',
        "<!--\x01-->",
    ),
]


def mutate_documents(documents, count):
    rng = random.Random(1)
    for _ in range(count):
        text = rng.choice(documents)
        for _ in range(rng.choice([1, 1, 2, 3])):
            tag_ends = [
                pos + shift
                for pos, c in enumerate(text)
                if c == ">"
                for shift in (0, 1, 1)
            ]
            pos = rng.choice(tag_ends if rng.random() < 0.7 else range(len(text) + 1))
            text = (
                text[:pos]
                + rng.choice(FUZZ_FRAGMENTS)
                + text[pos + (rng.random() < 0.1) :]
            )
        # Skip namespaces containing whitespace, which the DOM parser incorrectly rejects.
        if not re.search(r'xmlns:\w+="[^"]*\s', text):
            yield text


def assert_bodies(spark, documents):
    result = extract_article_body(make_df(spark, zip(documents), "xml string"))
    result = result.selectExpr("xml", "if(reason IS NULL, body, NULL)", "reason")
    assert_rows(
        result, [(d, *map(read_body(d).get, ("body", "reason"))) for d in documents]
    )


def assert_companies(spark, documents):
    responses = make_df(
        spark, [(text, 200) for text in documents], "rdf string, status_code int"
    )
    for row in parse_rdf_companies(responses).collect():
        expected = read_answer(row.rdf)
        companies = [(org, *rest) for org, _, *rest in row.companies or []]
        assert (row.reason, companies) == (
            expected.get("reason"),
            expected["companies"],
        ), row.rdf


@pytest.fixture
def without_python(monkeypatch):
    monkeypatch.setattr(
        xml, "_second_opinion", lambda text, dtype, parse: F.lit(None).cast(dtype)
    )


def test_typical_documents_parse_without_python_fallback(spark, without_python):
    assert_bodies(
        spark, [*ORDINARY_ARTICLES, f"<d><Body>{'a&amp;<!---->' * 50_000}</Body></d>"]
    )
    assert_companies(
        spark, [RDF_RESPONSE, RDF_RESPONSE.replace(COMPANY_NODE, COMPANY_NODE * 2_000)]
    )


def test_most_samples_parse_without_python_fallback(spark, sample_dir, without_python):
    articles = extract_article_body(
        read_table(spark, sample_dir, "news_articles")
    ).collect()
    responses = parse_rdf_companies(
        read_table(spark, sample_dir, "tagger_responses")
    ).collect()
    for rows, parse, column in (articles, read_body, "xml"), (
        responses,
        read_answer,
        "rdf",
    ):
        match_count = sum(
            row.reason == parse(row[column]).get("reason") for row in rows
        )
        assert match_count > 0.9 * len(rows)


def test_malformed_and_edge_case_articles_match_dom_parser(spark):
    edge_cases = [
        None,
        "",
        "<d/>",
        "<d></d>x",
        "<d></d><d></d>",
        "<d></d><!-- </d> -->",
    ]
    edge_cases.append("<d><body>lower</body></d>")
    deeply_nested = f"<d><Body>a{'<b>' * 5_000}{'</b>' * 5_000}</Body></d>"
    long_name = f"<d><Body>a<{'b' * 2_000}/></Body></d>"
    assert_bodies(
        spark,
        [
            *edge_cases,
            deeply_nested,
            long_name,
            *mutate_documents(ORDINARY_ARTICLES, 8_000),
        ],
    )


def test_malformed_and_edge_case_responses_match_dom_parser(spark):
    renamed_prefix = RDF_RESPONSE.replace("c:", "k:").replace(":c=", ":k=")
    undeclared_prefix = RDF_RESPONSE.replace("xmlns:c", "other")
    assert_companies(
        spark,
        [
            None,
            renamed_prefix,
            undeclared_prefix,
            *mutate_documents([RDF_RESPONSE], 8_000),
        ],
    )
