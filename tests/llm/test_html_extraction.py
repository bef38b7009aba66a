import html
import itertools
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spokecast.llm.html_extraction import ContentModel, max_sum_region, label_by_markup
from spokecast.llm.queries import extract_main_texts
from spokecast.sources.tables import read_table, create_small_dataframe
from tests.llm.corpora import collect_by_key, prose
from tests.support import values

FIRST = prose(1, 60)
SECOND = prose(2, 40)
NOISE = prose(3, 25)
LINKS = "<ul>" + "<li><a href='/a>b'>Some menu entry</a>" * 8 + "</ul>"
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
REPLIES = f"<div><b>Reader</b><p>{NOISE}</p></div>" * 5

LAYOUTS = {
    "semantic": f"<header>{NOISE}</header><main><article>{BODY}</article><aside>{NOISE}</aside>",
    "named": f"<div id=topNav>{LINKS}</div><div>{BODY}</div><div class=user-comments>{REPLIES * 9}",
    "anonymous": f"<div>{LINKS}</div><div><p>{NOISE}</div><div>{BODY}</div><div>{REPLIES}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>{NOISE}</table><div>{NOISE}</div>",
    "wrapped": f"<form><div class='with-sidebar'><div>{BODY}</div><nav>{LINKS}</nav></div></form>",
    "flat": f"<body>{LINKS}<div>{NOISE}</div>{BODY}<div><p>{NOISE}</div>{LINKS}</body>",
    "flagged": f"<div class='post has-comments'>{BODY}</div><div id=comments>{REPLIES * 9}</div>",
    "interrupted": (
        f"<article><header><h1>Title</h1></header><section>{FIRST}</section><!-- <p>{NOISE} -->"
        f"<div class=ad>{NOISE}</div><section><p>{SECOND}<script>a = '</p>x'</script></section>"
        f"<aside>{LINKS * 5}</aside><form>{NOISE}</form><p hidden>{NOISE}</p>End.</article>"
    ),
    "unnamed advert": (
        f"<div><h1>Title</h1><p>{FIRST}</p><div class=x7><a href=/buy>{NOISE}</a></div>"
        f"<p>{SECOND}</p>{LINKS}<p>End.</p></div>"
    ),
    "links in the article": f"<article>{LINKS}{BODY}<div><h3>More</h3>{LINKS}</div></article>",
    "replies in main": f"<main>{BODY}<div>{REPLIES}</div></main>",
    "own header": (
        f"<div class=site-header>{NOISE}</div><div><div class=entry-header><h1>Title</h1></div>"
        f"<p>{FIRST}</p><p>{SECOND}</p><p>End.</p></div>"
    ),
    "tagged": f"<div class='post tag-social'>{BODY}</div><div id=comments>{REPLIES * 9}</div>",
    "joined names": (
        f"<article><div id=cookiebar>{NOISE}</div>{BODY}<ol class=commentlist>{REPLIES}</ol>"
    ),
    "commentary": f"<div class=commentary>{BODY}</div><div id=discussion>{REPLIES * 9}</div>",
    "open anchor": f"<a name=top><div>{NOISE}</div><div>{BODY}</div>",
    "replies as a list": (
        f"<div>{BODY}</div><div><ol>{f'<li><cite>Reader</cite><p>{NOISE}</p></li>' * 12}</ol></div>"
    ),
    "many replies": f"<div>{BODY}</div><div>{REPLIES * 9}</div>",
    "one block each": (
        f"<div>{LINKS}</div><div><h1>Title</h1><div>{FIRST}</div><div>{SECOND}</div><div>End.</div>"
        f"</div><div>{NOISE}</div>"
    ),
    "replies as articles": f"<article>{BODY}</article>"
    + f"<article><p>{NOISE}</p></article>" * 3,
    "unclosed": f"<title>{NOISE}</title><H1>Title</H1><P>{FIRST}<P><b>{SECOND}<br>End.<a href='",
}


@pytest.fixture(scope="module")
def model(spark, plain):
    return ContentModel.fit(label_by_markup(read_table(spark, plain.path, "pages")))


@given(st.lists(st.integers(-9, 9), max_size=20))
def test_max_sum_region_matches_brute_force(scores):
    ranges = itertools.combinations_with_replacement(range(len(scores) + 1), 2)
    assert sum(scores[max_sum_region(scores)]) == max(
        sum(scores[start:end]) for start, end in ranges
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(model, layout):
    assert model.main_text(LAYOUTS[layout]) == f"Title {FIRST} {SECOND} End."


@pytest.mark.parametrize("around", ["main", "div", "body"])
@pytest.mark.parametrize("part", ["section", "div"])
def test_extracts_both_sections_of_split_article(model, around, part):
    long_text = prose(6, 300)
    short_text = prose(7, 150)
    sections = f"<{part}><h1>T</h1><p>{long_text}</p></{part}><{part}><h2>U</h2><p>{short_text}</p></{part}>"
    page = f"<{around}>{sections}</{around}><div>{NOISE}</div>"
    assert model.main_text(page) == f"T {long_text} U {short_text}"


@pytest.mark.parametrize("around", ["main", "div", "body"])
@pytest.mark.parametrize("title", ["", "Title"])
@pytest.mark.parametrize("depth", [2, 5])
def test_extracts_all_paragraphs_from_nested_divs(model, around, title, depth):
    texts = [prose(seed, n_words) for seed, n_words in enumerate([5, 80, 12, 60, 3])]
    inner_html = "".join(
        f"{'<div>' * depth}<p>{text}</p>{'</div>' * depth}" for text in texts
    )
    page = f"{LINKS}<{around}><h1>{title}</h1>{inner_html}</{around}><div>{NOISE}</div>"
    assert model.main_text(page) == " ".join([title, *texts]).strip()


def test_entities_are_decoded_once_and_only_block_tags_separate_words(model):
    page = "<p> un<b>bro</b>ken\n\t&amp;lt; &#233;&#x1F600; 1 < 2&nbsp;&lt;p&gt;</p><p>a<br>b</p>"
    assert model.main_text(page) == "unbroken &lt; é😀 1 < 2 <p> a b"


def test_preserves_links_lists_and_tables_in_main_content(model):
    inner_html = "<p><a href=/a>a source</a></p><ul><li>one <a href=/b>two</a></ul><table><td>x</table>"
    for container_tag in ("article", "main", "div"):
        page = f"<{container_tag}><p>{FIRST}</p>{inner_html}<p>{SECOND}</p></{container_tag}>"
        assert model.main_text(page) == f"{FIRST} a source one two x {SECOND}"


def test_sections_and_steps_are_not_classified_as_replies(model):
    steps = f"<ol>{f'<li><b>Step</b><p>{NOISE}</p></li>' * 2}</ol>"
    sections = f"<section><h2>Part</h2><p>{SECOND}</p></section>" * 2
    actual = model.main_text(f"<article><p>{FIRST}</p>{steps}{sections}</article>")
    assert actual == FIRST + f" Step {NOISE}" * 2 + f" Part {SECOND}" * 2
    assert model.main_text(REPLIES) == " ".join([f"Reader {NOISE}"] * 5)


@pytest.mark.xfail(
    strict=True, reason="without names or bylines, replies look like a list"
)
def test_excludes_long_reply_list_without_bylines(model):
    page = f"<div>{BODY}</div><div><ol>{f'<li><p>{NOISE}</p></li>' * 12}</ol></div>"
    assert model.main_text(page) == f"Title {FIRST} {SECOND} End."


def test_labels_only_pages_with_one_article(spark):
    expected = [("😀<ARTICLE id=a>b</article >c", 1, 17), ("<article>open", 0, 14)]
    unlabelled_pages = [
        None,
        "",
        "<articles>",
        "</article>",
        "<article>" * 2,
        "<article></article>" * 2,
    ]
    pages = [page for page, *_ in expected] + unlabelled_pages
    labelled_df = label_by_markup(
        create_small_dataframe(spark, [(page,) for page in pages], "html string")
    )
    assert sorted(values(labelled_df)) == sorted(expected)


def test_training_labels_change_extracted_region(spark):
    page = (
        f"<div><p>{FIRST}</p></div><div><blockquote>{prose(4, 10)}</blockquote></div>"
    )
    schema = "html string, content_start int, content_end int"
    rows = [(page, 0, len(page))] * 500 + [
        (None, 0, 1),
        (page, None, 1),
        (page, 0, None),
    ]
    trained_model = ContentModel.fit(create_small_dataframe(spark, rows, schema))
    assert ContentModel().main_text(page) == FIRST
    assert trained_model.main_text(page) == f"{FIRST} {prose(4, 10)}"


def test_handles_edge_case_pages_and_empty_input(spark):
    long_text = prose(5, 100_000)
    expected = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        "bare": "bare",
        "<div>" * 20_000 + long_text: long_text,
    }
    rows = [(None, None, page, "other") for page in expected] * 2
    pages_df = create_small_dataframe(
        spark, rows, "page_id long, url string, html string, text string"
    )
    untrained_model = ContentModel.fit(label_by_markup(pages_df))
    assert sorted(values(untrained_model.extract(pages_df))) == sorted(
        (None, None, expected[row[2]]) for row in rows
    )
    assert untrained_model.extract(pages_df.limit(0)).count() == 0


def test_report_extracts_article_text_for_each_page(spark, plain):
    actual = collect_by_key(extract_main_texts(spark, plain.path), "page_id")
    for page_id, url, markup in plain["pages"].values:
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual[page_id] == {
            "page_id": page_id,
            "url": url,
            "text": text,
            "n_chars": len(text),
        }
