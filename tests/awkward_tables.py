"""Edge-case input tables.

All data is synthetic, including the people, addresses and companies, and the deliberately
corrupted archives, JSON and XML.
"""

import json
import zipfile
from datetime import date, datetime, time, timedelta
from itertools import count

from sluice.operators.entities import TaggerVocabulary
from tests.helpers import at, business_days, make_zip

HEADER = "id,date,source,measure_one,measure_two\n"
RECORD = "1,2024-03-04,B,0.5,10\n"
NAN, INFINITY = float("nan"), float("inf")


def build() -> dict[str, list[tuple]]:
    return {
        "feed_archives": feed_archives(),
        "loan_records": loan_records(),
        "feed_schedules": [
            (9001, "B", "Odd", date(2024, 4, 12), None, 1500),
            (9002, "B", "odd", date(2024, 4, 18), date(2024, 12, 31), 0),
            (9003, "C", "later", date(2024, 5, 1), None, 60),
            (9004, "C", "ended", date(2024, 4, 2), date(2024, 4, 1), 60),
        ],
        "securities": [
            (-900, "unheard of", "UO", date(2020, 1, 1), None),
            (900001, "501", "AAA", date(2023, 11, 6), date(2023, 11, 20)),
            (900002, "501", None, None, None),
            (900003, None, None, None, date(2023, 11, 1)),
        ],
        "paper_archives": paper_archives(),
        "parsed_papers": parsed_papers(),
        "countries": [
            (
                "YAA",
                "Guinea",
                ["", "--", None, "GUINEA", "The Twins"],
                ["GN.test", "", None],
            ),
            ("YAB", "Papua New Guinea", ["New Guinea"], ["papua.gn.test", "both.test"]),
            ("YAC", "Guinea-Bissau", ["The Twins"], ["both.test"]),
            ("YAD", "Côte d'Ivoire", None, None),
        ],
        "news_articles": news_articles(),
        "tagger_responses": tagger_responses(),
        "company_lookups": company_lookups(),
        "entity_aliases": entity_aliases(),
    }


def record(
    stock, day, source, measure_one, measure_two, ordinal=1, file="f.zip", ingested=None
) -> tuple:
    """Build a parsed record. The ingestion time defaults to the evening of its trading day."""
    ingested = ingested or at(datetime.combine(day, time(23, 30)).isoformat())
    return (
        stock,
        day,
        source,
        measure_one,
        measure_two,
        ordinal,
        f"sha-{file}",
        file,
        ingested,
    )


def loan_records() -> list[tuple]:
    days = business_days("2023-11-01", 80)
    ordinals = count(1)
    rows = []

    def add_row(stock, day, source, measure_one, measure_two, **lineage):
        rows.append(
            record(
                stock, day, source, measure_one, measure_two, next(ordinals), **lineage
            )
        )

    for n, day in enumerate(days):
        baseline = 0.5 + 0.01 * (n % 3)
        # A large spike that masks a smaller one, and an integer beyond double precision.
        add_row(
            900001,
            day,
            "B",
            {40: 1e7, 60: 9.0}.get(n, baseline),
            2**60 + 1 if n == 30 else 100 + n,
        )
        # A constant series whose mean has floating-point error, followed by a step change.
        add_row(900001, day, "C", 0.1 if n < 70 else 0.2, 7)
        # A null that suppresses one measure's outliers, and a spike that Python formats in
        # scientific notation.
        add_row(
            900001,
            day,
            "D",
            {5: None, 50: 80.0}.get(n, baseline),
            10**6 if n == 50 else n % 4,
        )
        add_row(900002, day, "B", 0.00001 if n == 33 else 50 + baseline, n)
    for source in (
        "",
        " B",
        "b",
        'quo"te',
        "com,ma",
        "line\r\nbreak",
        "Ünï",
        "ALL",
        "(none)",
    ):
        add_row(900003, days[0], source, 1.0, None)
    # A sentinel before a real quote, and nulls that must not be treated as sentinels.
    for day, measure_one in zip(
        [days[0], *days], [1.0, 0.7, None, NAN, INFINITY, -INFINITY, -0.0, 1.0]
    ):
        add_row(900004, day, "A", measure_one, 5)
    # Weekend endpoints, a year boundary, and a gap of over nine weeks spanning the Unix epoch.
    for iso_date in ("2023-12-23", "2024-01-07"):
        add_row(900005, date.fromisoformat(iso_date), "B", None, None)
    for day in (date(1969, 10, 1), date(1970, 3, 3)):
        add_row(900006, day, "B", 0.3, -(2**63), ingested=at("2023-12-01T00:00"))
    add_row(
        900006,
        date(1970, 3, 4),
        "B",
        0.3,
        2**63 - 1,
        ingested=at("2023-11-30T23:59:59.999999"),
    )
    # A key duplicated across files with the same ingestion time and restated weeks later, and a
    # day that arrives weeks late.
    noon = at("2023-11-10T12:00")
    for file, measure_one in (
        ("b.zip", 0.2),
        ("B.zip", 0.1),
        ("é.zip", 0.3),
        ("é.zip", 0.4),
    ):
        add_row(900007, days[0], "B", measure_one, 1, file=file, ingested=noon)
    add_row(900007, days[0], "B", None, 2, ingested=at("2024-02-20T00:00"))
    add_row(900007, days[4], "B", 0.5, 1)
    add_row(900007, days[2], "B", 0.5, 1, ingested=at("2024-02-21T00:00"))
    add_row(900007, date(2024, 6, 3), "B", 0.5, 1, ingested=noon)
    # A null that arrives in time for the last batch and retracts an outlier.
    add_row(900002, date(2023, 11, 4), "B", 50.5, None, ingested=at("2024-02-25T00:00"))
    for key in (
        (None, days[0], "A"),
        (1, None, "A"),
        (1, days[0], None),
        (None, None, None),
    ):
        add_row(*key, 1.0, 1, ingested=noon)
        add_row(*key, 0.5, 1, file="all-dropped.zip", ingested=noon)
    return rows + rows[::7]


def _zip_with_bad_checksum(name: str, text: str) -> bytes:
    valid_zip = make_zip({name: text}, zipfile.ZIP_STORED)
    return valid_zip.replace(
        text.encode(), text[:-2].encode() + b"~" + text[-1:].encode()
    )


def feed_archives() -> list[tuple]:
    def zip_csv(text):
        return make_zip({"data.csv": text})

    contents = {
        "ODD_20240418.ZIP": make_zip(
            {"d/": "", "d/notes.txt": "x", "d/A.CSV": HEADER + RECORD}
        ),
        "odd_20240419.zip": zip_csv(HEADER + RECORD),
        "again/odd_20240419.zip": zip_csv(HEADER + RECORD),
        "renamed.zip": zip_csv(HEADER + RECORD),
        "odd_20240419.old.zip": zip_csv(
            HEADER + "1,2024-03-04,A,1.0,1\n1,2024-03-04,A,0.2,2\n"
        ),
        "odd_2024041.zip": zip_csv(
            f"\n{HEADER}{RECORD}".replace("\n", "\r\n").encode("utf-8-sig")
        ),
        "order.zip": zip_csv(
            "measure_two,x,id,id,source,date,measure_one,x\n7,,2,no,B,2024-3-5,1e-3"
        ),
        "quoted.zip": zip_csv(
            HEADER + '"3","2024-3-4","a,""b""\r\n\nc",".5","+7"\n\n\n4,,x"y,5.,-7\n'
        ),
        "tokens.zip": zip_csv(
            HEADER + '5,NA,"null",nan,1\n 6 ,#N/A, B , -1.5E+2 , 007 \n'
        ),
        "short.zip": zip_csv(
            "id,measure_two,date,source,measure_one\n7,1\n8,2,2024-03-04\n"
        ),
        "limits.zip": zip_csv(HEADER + f"{2**63 - 1},2024-02-29,B,0,{-(2**63)}\n"),
        "long_field.zip": zip_csv(
            HEADER.strip() + ",note\n" + RECORD.strip() + "," + "x" * 200_000
        ),
        "chunks.zip": zip_csv(
            HEADER + "".join(f"{n % 9},2024-3-6,Z,0.5,{n}\n" for n in range(10_050))
        ),
        "late_fault.zip": zip_csv(HEADER + RECORD * 10_020 + "x,2024-03-04,B,0.5,1\n"),
        "late_damage.zip": zip_csv(
            HEADER + "x,2024-03-04,B,0.5,1\n" + RECORD * 10_020 + '"open'
        ),
        "values.zip": zip_csv(
            HEADER
            + f",2024-02-30,B,inf,12.5\n{2**63},24-03-04,B,1e999,NA\n1.0, 2024-03-04,B,1.5d,0x1\n"
            + '1_0,2024-03-04T00:00,B,"1\n",١\n ,0000-01-01,B,.,--1\n""\n1,2024-003-04,B,\t1,1e3\n'
        ),
        "extra.zip": zip_csv(HEADER + "x,2024-03-04,B,0.5,1\n1,2024-03-04,B,0.5,1,\n"),
        "header_only.zip": zip_csv(HEADER + "\n"),
        "no_header.zip": zip_csv(""),
        "padded_header.zip": zip_csv("id, date,source,measure_one,measure_two,\n"),
        "open_quote.zip": zip_csv('id,date\n1,"2024\n'),
        "checksum.zip": _zip_with_bad_checksum("data.csv", HEADER + RECORD),
        "two.zip": make_zip({"a.csv": HEADER + RECORD, "old/b.CSV": HEADER + RECORD}),
        "nothing.zip": make_zip({}),
        "cut.zip": zip_csv(HEADER + RECORD)[:40],
        "empty.zip": b"",
        "empty_too.txt": b"",
        "odd_20240417.CSV": (HEADER + RECORD).encode(),
        "odd_20240416": zip_csv(HEADER + RECORD),
        "tabs.zip": make_zip({"a.TSV": (HEADER + RECORD).replace(",", "\t")}),
        "two_tabs.zip": make_zip({"a.tsv": "id", "b.tsv": "id"}),
        "latin.zip": zip_csv(
            (HEADER + "9,4/3/2024,Bé,0.5,1\n9,2024-3-5,B,0.5,1\n").encode("latin-1")
        ),
        "renamed_columns.zip": zip_csv(
            "ID,Date,Source,RATE,measure_one,measure_two\n1,,B,0.25,x,3\n"
        ),
        "still_bad.zip": zip_csv(
            "ID,date,source,rate,measure_two\n1,31/2/2024,B,0.5,1\n"
        ),
    }
    return [
        (f"odd/{name}", at("2024-04-19T01:00"), content)
        for name, content in contents.items()
    ]


def author(name: str, email: str | None = None) -> dict:
    first, _, last = name.partition(" ")
    return {
        "first": first,
        "middle": ["M"],
        "last": last,
        "suffix": "Jr",
        "email": email,
    }


def make_paper(
    paper_id,
    title="A study",
    authors=(author("Ann Lee"),),
    texts=("Some text.",),
    **subtrees,
) -> dict:
    return {
        "paper_id": paper_id,
        "metadata": {"title": title, "authors": list(authors)},
        "body_text": [{"text": text, "cite_spans": []} for text in texts],
        "ref_entries": {},
        "back_matter": [],
        "bib_entries": {},
    } | subtrees


def parsed(
    document: dict, ingested: str = "2023-06-01T00:00", file: str = "r.zip", **raw_json
) -> tuple:
    """Build a parsed paper row. ``raw_json`` overrides the JSON text of individual subtrees."""
    paper_id = document["paper_id"]
    keys = list(document)[1:]
    subtrees = [
        raw_json[key] if key in raw_json else json.dumps(document[key]) for key in keys
    ]
    return (paper_id, *subtrees, f"sha-{file}", f"{file}:{paper_id}.json", at(ingested))


def paper_archives() -> list[tuple]:
    def make_json(paper_id, **fields):
        return json.dumps(make_paper(paper_id, **fields), indent=1)

    guinea_authors = [
        author("Ann Lee", "ann@lab.gn.test"),
        author("Bo Ng", "bo@gn.test"),
    ]
    mistyped_fields = {
        "ref_entries": None,
        "back_matter": [1.5, "é", {"x": None}],
        "bib_entries": "t",
    }
    march = at("2024-03-02T00:00")
    april = at("2024-04-18T00:00")
    archives = {
        "first.ZIP": {
            "docs/": "",
            "docs/v1.0/Q1.xml.JSON": make_json(
                "Q1", title="In Guinea", authors=guinea_authors, extra=1
            ),
            "readme.txt": b"\xff",
            "q2.json": make_json("Q2"),
            "7.json": make_json(7),
            "Q3.json": make_json("Q3", authors=[]),
            "Q4.json": make_json("Q4", title="The Twins", **mistyped_fields),
            "again/Q4.json": make_json("Q4", title="Guinea-Bissau"),
            "Q5.json": make_json("Q5").replace("{", '{"paper_id": "shadowed",', 1),
        },
        "junk.zip": {
            "Q6.json": make_json("Q6"),
            "a.json": make_json("a") + "]",
            "b.json": "{",
        },
        "twice.zip": {"Q6.json": make_json("Q6") + "," + make_json("Q6")},
        "array.zip": {
            "Q6.json": f"[{make_json('Q6')}]",
            "null.json": "null",
            "empty.json": "",
        },
        "latin.zip": {
            "Q6.json": make_json("Q6").replace("study", "é").encode("latin-1")
        },
        "keys.zip": {
            "x.json": '{"Paper_id": "x", "metadata": null, "back_matter": []}'
        },
        "misnamed.zip": {"other.json": make_json("Q6")},
        "no_json.zip": {"readme.txt": "x"},
        "nothing.zip": {},
        "wrong.tar": {"Q6.json": make_json("Q6")},
    }
    revisions = {"Q1.json": make_json("Q1"), "Q4.json": make_json("Q4", texts=[None])}
    return [
        *(
            (f"odd/{name}", march, make_zip(members))
            for name, members in archives.items()
        ),
        ("odd/revised.zip", april, make_zip(revisions)),
        ("odd/checksum.zip", april, _zip_with_bad_checksum("Q6.json", make_json("Q6"))),
        ("odd/empty.zip", april, b""),
    ]


def parsed_papers() -> list[tuple]:
    emails = ["a@GN.test", " b@x.Papua.gn.test.. ", "c@mailgn.test", "d@e@both.test"]
    emails += ["f", "g@.", ""]
    malformed_authors = [
        {},
        {"first": None, "last": " Solo"},
        {"first": 1, "last": "", "email": 2},
    ]
    citing_sections = [
        {
            "text": "x",
            "cite_spans": [{"ref_id": "B0"}, {"ref_id": "b0"}, {"ref_id": None}, 1, {}],
        },
        {"text": "y", "cite_spans": None},
        {
            "text": "z",
            "cite_spans": [{"ref_id": "B0"}, {"ref_id": 1}, {"ref_id": "gone"}],
        },
    ]
    bibliography = {
        "B0": {
            "title": " T ",
            "year": 1999,
            "venue": "",
            "other_ids": {"DOI": ["10.1/AB", "x"]},
        },
        "1": {"year": "2001", "other_ids": {"DOI": []}},
        "B2": {"title": None, "year": 1999.0, "other_ids": {"doi": ["x"]}},
        "B3": {"year": " 1999", "other_ids": None},
        "B4": {},
        "gone": None,
        "text": "not an object",
    }

    def make_coauthored_row(paper_id, *names):
        return parsed(
            make_paper(paper_id, authors=[author(*name.split("|")) for name in names])
        )

    rows = [
        parsed(
            make_paper(
                "P1",
                "PAPUA  new-Guinea, Guinea-Bissau",
                [author("A B", e) for e in emails],
            )
        ),
        parsed(
            make_paper(
                "P2",
                None,
                malformed_authors,
                ["New", "Guinea Bissau; guinea2, The Twins."],
            )
        ),
        parsed(
            make_paper(
                "P3",
                "Cote d'Ivoire",
                texts=["côte d’ivoire " * 2, 'a\\"b\r\nc\n', " NA "],
            )
        ),
        parsed(make_paper("P4", "", texts=[])),
        parsed(
            make_paper("P5", "NA", body_text=citing_sections, bib_entries=bibliography)
        ),
        parsed(
            make_paper("P6", texts=["filler " * 30_000 + "Guinea"]),
            bib_entries='{"B0": {}} junk',
        ),
        parsed(make_paper("P7"), bib_entries="[{}]"),
        # Revisions: the first and last are invalid, and two share an ingestion time.
        parsed(make_paper("R1", authors=[]), "2023-03-31T23:59:59"),
        parsed(
            make_paper("R1", "Guinea", [author("Old One"), author("Old Two")]),
            "2023-05-01T00:00",
        ),
        parsed(make_paper("R1", "New Guinea"), "2024-01-15T00:00", "b.zip"),
        parsed(make_paper("R1", "The Twins"), "2024-01-15T00:00", "B.zip"),
        parsed(make_paper("R1", texts=[None]), "2024-02-20T00:00"),
        # Author resolution: transitive matches through names and emails, distinct authors with
        # the same name, and an overlap of only one name.
        make_coauthored_row(
            "T1", "Ivy Ash", "Jon Bay", "Jon Bay", "Kim Cox", "Kim Cox"
        ),
        make_coauthored_row("T2", "IVY ASH |ivy@one.test", "Jon Bay"),
        make_coauthored_row(
            "T3", "I. Ash| IVY@one.test", "Lea Dow", "Kim Cox|no-at-sign"
        ),
        make_coauthored_row(
            "T4", "I. Ash|ivy@two.test", "Lea Dow", "Max Elm|no-at-sign", " "
        ),
        make_coauthored_row("T5", "Ívy Ash", "Jon Bay", " "),
    ]
    valid_metadata = json.dumps(make_paper("x")["metadata"])
    invalid_metadata = [
        None,
        "",
        "null",
        "[]",
        valid_metadata[:-1],
        valid_metadata + " x",
    ]
    invalid_metadata += [valid_metadata.replace("title", "Title")]
    invalid_metadata += [
        valid_metadata.replace('"A study"', "5"),
        '{"title": "t", "authors": {"a": {}}}',
    ]
    invalid_metadata += [
        '{"title": "t", "authors": [{}, null]}',
        '{"title": "t", "authors": ["a"]}',
    ]
    invalid_bodies = [None, "{}", '{"text": "t"}', "[],[]"]
    invalid_bodies += ['[{"text": 5}]', '[{"Text": "t"}]', '["t"]']
    rows += [
        parsed(make_paper(f"M{n}"), metadata=text)
        for n, text in enumerate(invalid_metadata)
    ]
    rows += [
        parsed(make_paper(f"B{n}"), body_text=text)
        for n, text in enumerate(invalid_bodies)
    ]
    return rows + rows[::4]


def article(body: str) -> str:
    return f"<Document><Title>Acme</Title><Body>{body}</Body></Document>"


def company(
    org_id: str, name: str = "ACME", ticker: str | None = "AC", public: str = "true"
) -> str:
    ticker = "" if ticker is None else f"<c:ticker>{ticker}</c:ticker>"
    return (
        f'<rdf:Description><rdf:type rdf:resource="{TaggerVocabulary.company_type}"/>'
        f"<c:name>{name}</c:name><c:permid>{org_id}</c:permid>{ticker}"
        f"<c:ispublic>{public}</c:ispublic></rdf:Description>"
    )


def make_rdf_response(*nodes: str) -> str:
    namespaces = (
        f'xmlns:rdf="{TaggerVocabulary.rdf}" xmlns:c="{TaggerVocabulary.predicates}"'
    )
    return f"<rdf:RDF {namespaces}>{''.join(nodes)}</rdf:RDF>"


RECEIVED_AT = at("2023-11-06T23:30")


def news_articles() -> list[tuple]:
    documents = [
        article("&#160; ACME steel works, acme-Steel &amp; Acme. AcmeCo; Bell Jar. "),
        article(
            "Acme <!-- note --><![CDATA[Steel <b>]]><?pi x?>\r\nÉcole ecole<b>Bell</b> Bell"
        ),
        article(" \n\t"),
        article("filler " * 30_000 + "Bell"),
        '<?xml version="1.0" encoding="ISO-8859-1"?><D><Body>école</Body><Body>Acme</Body></D>',
        '<!DOCTYPE D [<!ENTITY co "Acme">]><D><Body>&co; one</Body></D>',
        *(article("Nameless Steel") for _ in range(8)),
        article(""),
        article("<p>Acme</p>"),
        '<D xmlns="urn:x"><Body>Acme</Body></D>',
        "<D><S><Body>Acme</Body></S><body>Acme</body></D>",
        "<Body>Acme</Body>",
        article("Acme") + "junk",
        article("a &nbsp; b"),
        "",
        None,
    ]
    rows = [(900_000 + n, RECEIVED_AT, xml) for n, xml in enumerate(documents)]
    return rows + rows[::5]


def tagger_responses() -> list[tuple]:
    hour = timedelta(hours=1)
    second = timedelta(seconds=1)
    acme = company("501")
    other_type = '<rdf:type rdf:resource="urn:other"/><rdf:type'
    company_variants = [
        company("59", "O'Neil, Inc.", "", "TRUE"),
        company("510", " padded ", None, " true"),
        acme,
        company("501", "ACME TWO"),
        acme.replace("<c:name>", "<c:name>FIRST</c:name><c:name>"),
        acme.replace("<rdf:type", other_type),
        f"<rdf:Description><c:related>{company('999')}</c:related></rdf:Description>",
        *(company(str(org_id)) for org_id in range(502, 510)),
    ]
    responses = [
        (0, 0 * hour, 200, make_rdf_response(*company_variants)),
        (1, -second, 200, make_rdf_response(company("501", "ACME OLD"))),
        (1, hour, 200, make_rdf_response(company("502"))),
        (
            1,
            hour,
            200,
            make_rdf_response(acme)
            .replace("c:", "tag:")
            .replace("xmlns:c", "xmlns:tag"),
        ),
        (1, 2 * hour, 500, make_rdf_response(company("503"))),
        (
            2,
            hour + second,
            200,
            make_rdf_response(*(company(f"6{n}") for n in range(150)), acme),
        ),
        (3, 2400 * hour, 200, make_rdf_response(acme, company("502", ticker=None))),
        (3, 7 * hour, 200, make_rdf_response(acme)),
        (3, hour, 200, make_rdf_response(acme)),
        (4, hour, 200, make_rdf_response()),
        (5, hour, 200, make_rdf_response(acme).replace("/pred/", "/pred/v2/")),
        (6, second, 200, make_rdf_response(acme)),
        (6, hour, 200, make_rdf_response(acme)[:-3]),
        (7, hour, 200, None),
        (8, hour, None, make_rdf_response(acme)),
        (
            9,
            hour,
            200,
            make_rdf_response(acme, company("", public=""), company("5", name="")),
        ),
        (14, hour, 200, make_rdf_response(company("", ""))),
        (15, hour, 200, make_rdf_response(acme)),
        (999, hour, 200, make_rdf_response(acme)),
    ]
    rows = [
        (900_000 + n, 900_000 + article_index, RECEIVED_AT + delay, status, rdf)
        for n, (article_index, delay, status, rdf) in enumerate(responses)
    ]
    return rows + rows[::3]


def company_lookups() -> list[tuple]:
    ipo_dates = [
        "1999-05-03T23:00:00-05:00",
        "2001-02-03 04:05",
        "2001-02-30T00:00Z",
        "",
        None,
        1999,
    ]
    ipo_dates += [
        "2001-02-03T24:00",
        "2001-02-03T04:05:06.789Z",
        "2001-2-3",
        "2001-02-03\n",
        "in May",
    ]
    payloads = [json.dumps({"hasIPODate": ipo_date}) for ipo_date in ipo_dates]
    payloads += [
        None,
        payloads[0][:-1],
        payloads[0] + "}",
        f"[{payloads[0]}]",
        payloads[0].lower(),
    ]
    payloads += [f'{{"inner": {payloads[0]}}}']
    rows = [
        (str(501 + n), RECEIVED_AT, 200, payload) for n, payload in enumerate(payloads)
    ]
    next_day = RECEIVED_AT + timedelta(days=1)
    rows += [("501", next_day, 500, payloads[1]), ("502", RECEIVED_AT, 200, "{}")]
    rows += [("59", next_day, None, None)]
    return [(900_000 + n, *row) for n, row in enumerate(rows)]


def entity_aliases() -> list[tuple]:
    return [
        ("Acme", "company", "501", "ACME", "AC", True),
        (" ACME! ", "company", "501", "ACME", None, False),
        (None, "company", "501", "ACME", "AB", None),
        ("Acme Steel", "company", "502", "ACME STEEL, INC.", "", True),
        ("Steel Works", "company", "503", "O'STEEL", "SW", True),
        ("Steel", "topic", "503", "AAA", None, None),
        ("Steel", "Company", "504", "STEEL", None, True),
        ("Bell", "company", "59", "BELL A", "BA", True),
        ("Bell", "company", "510", "BELL B", "BB", False),
        ("Bell Jar", "person", "59", None, None, None),
        ("École", "company", "508", "ÉCOLE", "EC", True),
        ("Nameless", "company", "509", None, None, None),
        ("Nameless Steel", "company", None, "NO ID", None, True),
        ("--", "company", "505", "WORDLESS", None, True),
    ]
