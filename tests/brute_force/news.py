"""Reference readers for articles, tagger responses and aliases, using a DOM parser and loops."""

import re
from collections import defaultdict
from datetime import timedelta
from functools import cached_property
from itertools import combinations, product, takewhile
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from sluice.operators.entities import TaggerVocabulary
from sluice.plans.news.duckdb_sql import IPO_DATES
from tests.helpers import collect_rows, run_sql, table_rows

RDF = TaggerVocabulary.rdf
PREDICATES = TaggerVocabulary.predicates
HOUR = timedelta(hours=1)


def _root(xml):
    try:
        return minidom.parseString(xml or "").documentElement
    except ExpatError:
        return None


def _children(node, namespace, name):
    return [
        c for c in node.childNodes if (c.namespaceURI, c.localName) == (namespace, name)
    ]


def _text(node, namespace, name) -> str:
    for child in _children(node, namespace, name):
        leading_nodes = takewhile(
            lambda part: part.nodeType != part.ELEMENT_NODE, child.childNodes
        )
        return "".join(
            part.data for part in leading_nodes if isinstance(part, minidom.Text)
        )
    return ""


def read_body(xml) -> dict:
    if (root := _root(xml)) is None:
        return {"reason": "bad_xml"}
    text = _text(root, None, "Body")
    return {"body": text.strip()} if text else {"reason": "no_body"}


def read_answer(rdf) -> dict:
    if (root := _root(rdf)) is None:
        return {"reason": "bad_response", "companies": []}
    companies = []
    for node in _children(root, RDF, "Description"):
        types = [
            type_node.getAttributeNS(RDF, "resource")
            for type_node in _children(node, RDF, "type")
        ]
        if types[:1] != [TaggerVocabulary.company_type]:
            continue
        org_id, name, ticker, public_flag = (
            _text(node, PREDICATES, tag)
            for tag in ("permid", "name", "ticker", "ispublic")
        )
        required = {"Name": name, "PermID": org_id, "IsPublic": public_flag}
        if missing := ", ".join(label for label, text in required.items() if not text):
            detail = f"Missing required elements: {missing}"
            return {"reason": "missing_elements", "detail": detail, "companies": []}
        companies.append((org_id, name, ticker or None, public_flag.lower() == "true"))
    return {"companies": companies}


def words(text) -> tuple[str, ...]:
    return tuple(word.lower() for word in re.findall(r"[^\W_]+", text or ""))


class NewsReference:
    def __init__(self, data_dir: str):
        self.aliases = table_rows(data_dir, "entity_aliases")
        self.lookups = table_rows(data_dir, "company_lookups")
        self.ipo_dates = {
            org_id: ipo_date
            for org_id, _, ipo_date in collect_rows(run_sql(data_dir, IPO_DATES))
        }
        self.articles = {
            row["article_id"]: row | read_body(row["xml"])
            for row in table_rows(data_dir, "news_articles")
        }
        self.bodies = {
            article_id: row["body"]
            for article_id, row in self.articles.items()
            if "body" in row
        }
        responses = {
            (row["fetched_at"], row["response_id"]): row | read_answer(row["rdf"])
            for row in table_rows(data_dir, "tagger_responses")
            if row["status_code"] == 200
        }
        self.answers = [responses[key] for key in sorted(responses)]
        self.latest = {response["article_id"]: response for response in self.answers}

    @cached_property
    def rejects(self) -> dict[int, tuple]:
        rejections = {}
        for article_id, article in self.articles.items():
            response = self.latest.get(article_id, {"reason": "no_response"})
            if "reason" in article:
                rejections[article_id] = ("body", article["reason"], None)
            elif "reason" in response:
                rejections[article_id] = (
                    "entities",
                    response["reason"],
                    response.get("detail"),
                )
        return rejections

    @cached_property
    def stories(self) -> dict[int, set[str]]:
        valid_ids = [
            article_id for article_id in self.articles if article_id not in self.rejects
        ]
        return {
            article_id: {company[0] for company in self.latest[article_id]["companies"]}
            for article_id in valid_ids
        }

    @cached_property
    def pairs(self) -> dict[tuple[str, str], list[int]]:
        articles_by_pair = defaultdict(list)
        for article_id, org_ids in self.stories.items():
            for pair in combinations(sorted(org_ids), 2):
                articles_by_pair[pair].append(article_id)
        return articles_by_pair

    @cached_property
    def tags(self) -> dict[tuple, set[int]]:
        """Token positions of alias matches, keyed by article, entity type and entity ID.

        Matches contained in a longer match of the same entity type are excluded.
        """
        entities_by_alias = defaultdict(set)
        positions = defaultdict(set)
        for row in self.aliases:
            if row["org_perm_id"] is not None and words(row["alias"]):
                entities_by_alias[words(row["alias"])].add(
                    (row["entity_type"], row["org_perm_id"])
                )
        max_alias_tokens = max(map(len, entities_by_alias))
        for article_id, body in self.bodies.items():
            tokens = words(body)
            matches = [
                (start, stop, *entity)
                for start in range(len(tokens))
                for stop in range(
                    start + 1, min(start + max_alias_tokens, len(tokens)) + 1
                )
                for entity in entities_by_alias.get(tokens[start:stop], ())
            ]
            for start, stop, entity_type, org_id in matches:
                enclosing_spans = {
                    (lo, hi)
                    for lo, hi, other_type, _ in matches
                    if other_type == entity_type and lo <= start < stop <= hi
                }
                if enclosing_spans == {(start, stop)}:
                    positions[article_id, entity_type, org_id].add(start + 1)
        return positions

    def lines(self, companies: list[tuple]) -> list[tuple]:
        rows = []
        for line_number, company in enumerate(
            sorted(companies, key=lambda company: company[0]), 1
        ):
            org_id, name, ticker, is_public = company
            ipo_date = self.ipo_dates.get(org_id) if is_public else None
            line = f"{org_id},'{name or ''}',{ticker or 'NULL'},{ipo_date or 'NULL'}"
            rows.append((line_number, *company, ipo_date, line))
        return rows

    def history(self) -> list[tuple]:
        versions_by_org = defaultdict(list)
        for response in self.answers:
            for org_id, *attributes in response["companies"]:
                versions = versions_by_org[org_id]
                if not versions or versions[-1][2:5] != attributes:
                    if versions:
                        versions[-1][6] = response["fetched_at"]
                    versions.append(
                        [
                            org_id,
                            len(versions) + 1,
                            *attributes,
                            response["fetched_at"],
                            None,
                            0,
                        ]
                    )
                versions[-1][7] += 1
        return [
            tuple(version)
            for versions in versions_by_org.values()
            for version in versions
        ]

    def timely_lines(self) -> list[tuple]:
        return [
            (article_id, response["response_id"], *line)
            for response in self.answers
            if (article_id := response["article_id"]) in self.bodies
            and 0
            <= (response["fetched_at"] - self.articles[article_id]["received_at"])
            / HOUR
            <= 1
            for line in self.lines(response["companies"])
        ]

    def mention_windows(self) -> list[tuple]:
        windows = defaultdict(set)
        for response in self.answers:
            fetched_at = response["fetched_at"]
            latest_start = fetched_at.replace(
                hour=fetched_at.hour // 6 * 6, minute=0, second=0, microsecond=0
            )
            for offset, (org_id, *_) in product(range(4), response["companies"]):
                windows[latest_start - 6 * offset * HOUR, org_id].add(
                    response["article_id"]
                )
        return [
            (start, start + 24 * HOUR, org_id, len(article_ids))
            for (start, org_id), article_ids in windows.items()
        ]
