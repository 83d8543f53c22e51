import html
import random
import re

import pytest

from sluice.llm.jobs import page_main_texts
from sluice.llm.page_outline import parse_outline
from sluice.llm.page_story import remove_boilerplate
from sluice.llm.site_templates import (
    RecurrenceThreshold,
    TemplateThresholds,
    extract_main_text,
)
from tests.helpers import assert_rows, make_df, table_rows
from tests.llm.corpora import with_conflicting_columns, write_corpus

SINGLE_PAGE_CASES = {
    "<p>a &amp; b&#33;\n\t <b>c</b>d&nbsp;e<p>f<br>g": "a & b! cd e\nf\ng",
    "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->plain": "plain",
    "<nav>n</nav><header>h</header><p>text</p><aside>s</aside><form>f</form><footer>f": "text",
    "<div id=cookieNotice>c</div><p>a</p><div class=user-comments><article>c</article></div>": "a",
    "<p>out</p><article><header><h1>T</h1></header><p>a<div class=ad>x</div><p>b": "T\na\nb",
    "<form><div class=has-sidebar><h1>T</h1><p>long text</p><aside>s</aside></div>": "T\nlong text",
    "<ul><li><a href=/>Home</a><li>item with <a href=/>link</a></ul>": "item with link",
    "<table><tr><td>a<td>b<tr><td class=menu>c<td>d</table>": "a\nb\nd",
    "<p><b>a<br><p>b</b></i>c</p><p hidden>x</p><span style='display: none'>y</span>z": "a\nbc\nz",
    "<p>a<![if x]>b<![bogus c]>d<noscript><p>n</p></noscript>e</p>": "abde",
    "<a name=top><p>a <i class=comment>b</i></p><span class=ad>c</span>": "a b",
    "<div>" * 5_000 + "deep": "deep",
    "a&#" + "1" * 5_000 + ";b": "a\ufffdb",
    "": "",
}


@pytest.mark.parametrize("page", SINGLE_PAGE_CASES, ids=range(len(SINGLE_PAGE_CASES)))
def test_extracts_text_blocks_from_single_page(page):
    assert remove_boilerplate(*parse_outline(page)).text == SINGLE_PAGE_CASES[page]


@pytest.mark.parametrize("title", ["h1", "h2"])
@pytest.mark.parametrize("comment_words", [1, 5_000])
@pytest.mark.parametrize(
    "layout",
    [
        '<main><article class="post category-social">{}</article></main>',
        '<article class="post has-comments">{}</article>',
        '<article class="comments">{}</article>',
        '<div class="content-sidebar-wrap"><article>{}</article><div class=sidebar>s</div></div>',
        '<div class="content-sidebar-wrap">{}</div>',
        '<span class="sidebar">{}</span>',
        '<div>{}</div><article><a href="/next">Next story</a></article>',
    ],
)
def test_keeps_main_content_despite_boilerplate_class_names(
    layout, comment_words, title
):
    article = f"<{title}>Title</{title}><p>The story.<section id=related-work><p>More.</section>"
    page = (
        layout.format(article)
        + f"<div id=comments><p>{'Well said. ' * comment_words}</div>"
    )
    assert remove_boilerplate(*parse_outline(page)).text == "Title\nThe story.\nMore."


def test_teaser_does_not_replace_unlabelled_main_content():
    page = "<div><h1>Title</h1><p>Story.</div><article>A teaser, and a longer one</article>"
    assert remove_boilerplate(*parse_outline(page)).text.startswith("Title\nStory.")


def unlabelled(page_id, body):
    return f"""<div id=x{page_id}><div>Our site</div>
        <div><a href="/?from={page_id}">All</a> topics here</div></div>
        <div><h2>Story {body}</h2><p>Text {body}</p></div><div>Made in a shed</div>"""


@pytest.mark.parametrize("use_labels", [True, False])
def test_removes_host_templates_but_keeps_duplicate_articles(spark, use_labels):
    def make_labelled_case(n):
        paragraphs = [f"Piece {n}", "A line that a few quote"][: 2 if n < 2 else 1]
        return (
            f"<article><p>{'<p>'.join(paragraphs)}<p>Tell a friend</article>",
            "\n".join(paragraphs),
        )

    format_full_text = (
        "Our site\nAll topics here\nStory {0}\nText {0}\nMade in a shed".format
    )
    long_article = [f"Paragraph {n}" for n in range(20_000)]
    cases = [
        *(
            (n, f"http://A.test/{n}", unlabelled(n, n), f"Story {n}\nText {n}")
            for n in range(6)
        ),
        *(
            (n, "http://a.test/copy", unlabelled(n, "x"), "Story x\nText x")
            for n in range(6, 20)
        ),
        (20, "http://a.test/bare", "<div>Made in a shed</div>", ""),
        *[(21, "http://alone.test/", unlabelled(0, 1), format_full_text(1))] * 4,
        *((None, None, unlabelled(n, n), format_full_text(n)) for n in range(4)),
        *((30, f"http://b.test/{n}", *make_labelled_case(n)) for n in range(10)),
        *(
            (35, "http://c.test/a", f"<p>Story<p>Seen {n}", f"Story\nSeen {n}")
            for n in range(9)
        ),
        (40, "http://b.test/", None, ""),
        (41, "no url", "<p>".join(long_article), "\n".join(long_article)),
    ]
    pages = make_df(
        spark, [case[:3] for case in cases], "page_id long, url string, html string"
    )
    result = extract_main_text(
        with_conflicting_columns(pages.coalesce(2)), use_labels=use_labels
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_rows(result.select("page_id", "url", "text", "n_chars"), expected)


def test_recurrence_alone_removes_rotating_ads_but_keeps_shared_paragraphs(spark):
    def make_article(n):
        return [
            f"Title {n}",
            f"The longest block of the page, number {n}",
            f"Quote {n % 20}",
        ]

    def make_page(n):
        title, *paragraphs = make_article(n)
        body = f"<h1>{title}</h1>" + "".join(
            f"<div>{text}</div>" for text in paragraphs
        )
        return f"<div>Buy brand {n % 25}</div><div>{body}</div><div>See also {n % 11}</div>"

    rows = [(n, f"http://a.test/{n}", make_page(n)) for n in range(100)]
    pages = make_df(spark, rows, "page_id long, url string, html string").coalesce(2)
    result = extract_main_text(pages, use_labels=False).select(
        "text", "n_template_blocks"
    )
    assert_rows(result, [("\n".join(make_article(n)), 2) for n in range(100)])


def test_template_detection_matches_brute_force_count_per_host(spark, uncoalesced):
    rng = random.Random(0)
    shared_lines = [f"Line {n}" for n in range(25)]
    page_lines = [[f"Own {n}", *rng.sample(shared_lines, 5)] for n in range(120)]
    hosts = rng.choices("abcde", [40, 10, 5, 3, 1], k=len(page_lines))
    rows, expected = [], []
    for n, (host, lines) in enumerate(zip(hosts, page_lines)):
        host_pages = [
            page for page_host, page in zip(hosts, page_lines) if page_host == host
        ]
        rare_lines = [
            line
            for line in lines
            if sum(line in p for p in host_pages) < max(3, len(host_pages) / 4)
        ]
        rows.append((n, f"http://{host}.test/{n}", "<p>" + "<p>".join(lines)))
        expected.append((n, "\n".join(rare_lines), len(lines) - len(rare_lines)))
    pages = make_df(spark, rows, "page_id long, url string, html string").coalesce(2)
    result = extract_main_text(
        pages, TemplateThresholds(*[RecurrenceThreshold(3, 0.25)] * 3)
    )
    assert_rows(result.select("page_id", "text", "n_template_blocks"), expected)


def test_job_uses_recurrence_for_pages_without_semantic_markup(spark, tmp_path):
    pages = [(n, f"http://a.test/{n}", unlabelled(n, n)) for n in range(6)]
    result = page_main_texts(spark, write_corpus(tmp_path, pages=pages))
    expected = [(f"Story {n}\nText {n}", 3, 0) for n in range(6)]
    assert_rows(result.select("text", "n_template_blocks", "n_markup_blocks"), expected)
    assert remove_boilerplate(*parse_outline(pages[0][2])).text != expected[0][0]


def test_job_extracts_articles_from_sample_data(spark, data_root):
    data_dir, expected = str(data_root / "sf0.1"), []
    for page in table_rows(data_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    result = page_main_texts(spark, data_dir)
    assert_rows(result.select("page_id", "url", "text", "n_chars"), expected)
