"""Tests for main-text extraction on the corpus layout and on layouts unseen in training."""

import re
from html import unescape

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from genoloom.llm import queries
from genoloom.llm.html_blocks import parse_blocks
from genoloom.llm.html_extraction import (
    extract_main_text,
    fit_block_labeller,
    infer_markup_labels,
)
from genoloom.llm.lstm import UNLABELLED, SequenceLabeller, fit_labeller
from genoloom.runtime import create_local_df
from tests.llm.made_up import TextGenerator, collect_rows

# Synthetic page layouts. {title} and {body} form the article; {x} is boilerplate text.
MENU = "<a href=/>Home</a> <a href=/a>World</a> <a href=/b>Sport</a>"
LAYOUTS = [
    "<header><h1><a href=/>Site</a></h1><nav>{menu}</nav></header><main><article><header>"
    "<h1>{title}</h1></header>{body}<aside>{x}</aside><footer>{x}</footer></article>"
    "<section id=comments><article><p>{x}<p>{x}</article></section></main><footer>{x}</footer>",
    "<body class='has-sidebar'><form id=page><div id=cookieNotice>{x}</div><div id=topbar>{menu}"
    "</div><div class=content-sidebar-wrap><div class='post tag-ads'><h1>{title}</h1>{body}"
    "<div class=ad-slot><p>{x}</div></div><div class=sidebar><p>{x}</div></div></form>",
    "<div class=k1>{menu}</div><div class=k2><div class=k3><h1>{title}</h1>{body}</div>"
    "<div class=k4><h3>More</h3><ul><li>{menu}<li>{menu}</ul></div></div><div>&copy; {x}</div>",
    "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td><small>&copy; {x}</small></table>",
    "<h1>{title}</h1>{body}",
    "<div role=banner>{menu}</div><div role=dialog><p>{x}</div><div role=main><h1>{title}</h1>"
    "{body}</div><div role=complementary><p>{x}</div><div role=contentinfo>{x}</div>",
    "<nav>{menu}</nav><aside><h2>Trending</h2><p>{x}</aside><article><h2>{title}</h2>{body}"
    "<form><label>{x}</label></form><div class=comments><h3>Replies</h3><p>{x}</div></article>",
    "<div id=wrap><div id=hdr>{menu}</div><div id=story><h1>{title}</h1><div class=promo>{x}</div>"
    "<section>{body}</section></div><ol class=commentlist><li><p>{x}<li><p>{x}</ol></div>",
]
LAYOUT_NAMES = "tags names no-cues table bare roles inner-comments inner-advert".split()


def make_pages_df(spark, documents):
    return create_local_df(
        spark, enumerate(documents), "page_id long, html string"
    ).repartition(3)


def extract_texts(spark, labeller, documents):
    rows = collect_rows(
        extract_main_text(make_pages_df(spark, documents), labeller).orderBy("page_id")
    )
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
    return [row["text"] for row in rows]


def parse_expected_article(html):
    """Return the expected text of a corpus page: one article with a heading and paragraphs."""
    article_match = re.search("<article>(.*)</article>", html or "", re.DOTALL)
    fragments = re.split("</?(?:p|h1)>", article_match[1]) if article_match else []
    blocks = (
        " ".join(unescape(re.sub("<[^>]*>", " ", fragment)).split())
        for fragment in fragments
    )
    return "\n".join(filter(None, blocks))


@pytest.fixture(scope="module")
def labeller(spark, smallest_dir):
    return fit_block_labeller(queries.load(spark, smallest_dir, "pages"))


def test_query_extracts_all_articles_including_held_out_pages(spark, largest_dir):
    pages = pq.read_table(f"{largest_dir}/pages.parquet").to_pylist()
    actual = collect_rows(queries.main_texts(spark, largest_dir))
    assert {row["page_id"]: (row["url"], row["text"]) for row in actual} == {
        page["page_id"]: (page["url"], parse_expected_article(page["html"]))
        for page in pages
    }


@pytest.mark.parametrize("layout", LAYOUTS, ids=LAYOUT_NAMES)
def test_extracts_articles_from_unseen_layouts(spark, labeller, layout):
    generator = TextGenerator(5)
    articles = [
        [
            generator.line(5),
            *(generator.line(generator.randint(20, 80)) for _ in range(2 + n % 7)),
        ]
        for n in range(40)
    ]
    documents = [
        layout.format(
            title=title, body="<p>".join(["", *body]), menu=MENU, x=generator.line()
        )
        for title, *body in articles
    ]
    actual = extract_texts(spark, labeller, documents)
    assert (
        np.mean([text == "\n".join(lines) for text, lines in zip(actual, articles)])
        >= 0.95
    )


def test_handles_empty_malformed_and_long_pages(spark, labeller):
    lines = TextGenerator(6).lines(5000)
    long_page = f"<nav>{MENU}</nav><article><p>{'<p>'.join(lines)}</article><footer>End</footer>"
    edge_cases = [
        None,
        "",
        " \n",
        "<script>only()</script>",
        "<div>" * 50_000,
        '<a x="' * 50_000,
    ]
    assert (
        extract_texts(spark, labeller, [*edge_cases, long_page, long_page])
        == [""] * 6 + ["\n".join(lines)] * 2
    )


def test_handles_empty_input_null_ids_and_column_name_collisions(spark, labeller):
    assert (
        extract_main_text(
            make_pages_df(spark, []), fit_block_labeller(make_pages_df(spark, []))
        ).count()
        == 0
    )
    colliding_cols = {
        "page_id": F.lit(None),
        "text": F.lit("replaced"),
        "key": F.lit("mine"),
    }
    pages_df = make_pages_df(
        spark, ["<article><p>A short note.</article>"]
    ).withColumns(colliding_cols)
    (row,) = collect_rows(extract_main_text(pages_df, labeller))
    assert (row["page_id"], row["text"], row["key"]) == (None, "A short note.", "mine")


def test_known_text_overrides_markup_labels(spark):
    notes = TextGenerator(7).lines(60)
    documents = [
        f"<article><p>{note[::-1]}</article><aside>{note}</aside>" for note in notes
    ]
    train_df = create_local_df(
        spark, zip(documents[:40], notes), "html string, wanted string"
    )
    trained_labeller = fit_block_labeller(train_df, known_text="wanted", layouts=0)
    assert extract_texts(spark, trained_labeller, documents[40:]) == notes[40:]


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a <b>b</b>c\n\t&amp;&nbsp;&#x41;&lt;p&gt;<P>1 < 2",
            ["a bc & A<p>", "1 < 2"],
        ),
        (
            "<title>t</title><script>'</p><p>x'</SCRIPT ><!-- <p>y --><style>p{}</style>z",
            ["z"],
        ),
        ("a<br>b<br/> <br>c<hr>d", ["a b", "c", "d"]),
        (
            "<p title='a>b'>c</span></div>d<p hidden>e<p style='display: none'>f<p>g",
            ["cd", "g"],
        ),
        ("<p>a<select><option>b</select><button>c</button><svg/>d<!-- cut", ["ad"]),
        ("<b><p>a</b> b</p><p>c<a href='cut", ["a b", "c"]),
        (f"&#{'9' * 5000};", ["\ufffd"]),
    ],
    ids=[
        "references",
        "raw",
        "breaks",
        "attributes",
        "controls",
        "misnested",
        "huge-number",
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [block.text for block in parse_blocks(html)] == blocks


def test_markup_inference_leaves_ambiguous_blocks_unlabelled():
    html = "<p>a<article><header><h1>b</h1></header><p>c<div class=ad>d</div></article><article>e"
    assert infer_markup_labels(parse_blocks(html)) == [0, 1, 1, 0, UNLABELLED]
    assert infer_markup_labels(parse_blocks("<nav>a</nav><p>b")) == [0, UNLABELLED]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1])
    network = SequenceLabeller(
        *(param.astype(float) for param in SequenceLabeller.initial(4, 3, rng))
    )
    features = rng.normal(size=(9, 4))
    labels = np.array([1, 0, UNLABELLED, 1, 1, 0, 0, 1, 0])

    def compute_loss():
        probs = network.probabilities(features, lengths)
        return -np.log(np.where(labels == 1, probs, 1 - probs))[
            labels != UNLABELLED
        ].mean()

    for param, gradient in zip(network, network.gradients(features, lengths, labels)):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-5
            )
            param[index] -= 1e-6


def test_labeller_uses_bidirectional_context():
    def make_sequence(first, last):
        rows = np.tile([1.0, 0, 0, first and last], (12, 1))
        rows[0, 1], rows[-1, 2] = first, last
        return rows

    examples = [make_sequence(first, last) for first in (0, 1) for last in (0, 1)]
    rows = np.concatenate(examples)
    network = fit_labeller(examples, 3, units=8, steps=200)
    probs = network.probabilities(rows[:, :3], np.full(4, 12))
    assert ((probs > 0.5) == rows[:, 3]).all()
