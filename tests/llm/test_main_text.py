"""Tests for maximum subarray search and main text extraction on sample and synthetic pages."""

import html
import random
import re

import pytest

from fieldmark.frames import create_local_df
from fieldmark.llm.main_text import TokenWeights, find_max_subarray, label_by_markup
from fieldmark.llm.queries import page_texts
from tests.llm.corpus import generate_text, read_rows, write_table

FIRST = generate_text(1, 40)
SECOND = generate_text(2, 30)
NOISE = generate_text(3, 80)
COMMENT_TEXT = generate_text(4, 20)
COMMENT_HTML = f"<div><b>A reader</b><p>{COMMENT_TEXT}</p></div>"
LINK_LIST_HTML = "<ul>" + '<li><a href="/x">Some link</a></li>' * 6 + "</ul>"
ARTICLE_HTML = f"<p>{FIRST}</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"{FIRST}\n{SECOND}"

EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    f"<nav>{NOISE}</nav><script>{NOISE}": "",
    f"&#{'0' * 5000}65; &#{'9' * 5000};": "A \ufffd",
    "No markup, and 1 < 2.": "No markup, and 1 < 2.",
    f"<div><div>{LINK_LIST_HTML}</div><div>{ARTICLE_HTML}</div><div>{LINK_LIST_HTML}<span>Imprint</span></div></div>": ARTICLE_TEXT,
    f"<div>{COMMENT_TEXT}</div><div>{ARTICLE_HTML}</div><div>{COMMENT_HTML * 3}</div><div>{COMMENT_TEXT}</div>": ARTICLE_TEXT,
    f"<table><tr><td>{LINK_LIST_HTML}{COMMENT_TEXT}<td>{ARTICLE_HTML}<td>{COMMENT_TEXT}</table>{COMMENT_TEXT}": ARTICLE_TEXT,
    f"<div><div>{FIRST}</div><div>{SECOND}</div></div><div>{COMMENT_TEXT}</div>": ARTICLE_TEXT,
    f"<div>{NOISE}</div><article>{ARTICLE_HTML}<div class=ad>x</div><ul><li>End</article>{NOISE}": (
        f"{ARTICLE_TEXT}\nEnd"
    ),
    f"<form><div class=sidebar-wrap><main class=tag-social>{ARTICLE_HTML}</main>{NOISE}": ARTICLE_TEXT,
    f"<header>{NOISE}</header>{ARTICLE_HTML}<div id='comments'><div>{NOISE}</div>{NOISE}</div>": ARTICLE_TEXT,
    f"<p>{FIRST}<aside><p>{NOISE}</aside><div class='top ad'>{NOISE}</div><p>{SECOND}": ARTICLE_TEXT,
    f"<body class='has-sidebar'><p hidden>{NOISE}{ARTICLE_HTML}<form>{NOISE}</form>": ARTICLE_TEXT,
    f'<SCRIPT>x="</p>"</Script><!-- <p>{NOISE} --><P title="a>b">{FIRST}</i><p>{SECOND}<p': ARTICLE_TEXT,
    f"<p><a href=x>See</a> {FIRST}\n\t un<b>der</b>&nbsp;&amp;lt; &#233; <a>this</a>.</p>": (
        f"See {FIRST} under &lt; é this."
    ),
    f"<article><h1>Title</h1>{ARTICLE_HTML * 3000}</article>": "\n".join(
        ["Title", *[ARTICLE_TEXT] * 3000]
    ),
    "<div>" * 20_000 + ARTICLE_HTML + "<a " * 20_000: ARTICLE_TEXT,
}


def extract_article_text(page):
    blocks = re.split(
        "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    texts = (
        " ".join(html.unescape(block.replace("<b>", "")).split()) for block in blocks
    )
    return "\n".join(filter(None, texts))


def test_max_subarray_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        scores = [rng.randint(-4, 3) for _ in range(rng.randint(0, 15))]
        sums = (sum(scores[start:end]) for end in range(16) for start in range(end + 1))
        assert sum(scores[i] for i in find_max_subarray(scores)) == max(sums)
    assert find_max_subarray([2, -5, 2]) == range(1)


def test_extracts_text_from_sample_and_synthetic_pages(spark, medium_tables, tmp_path):
    expected = {
        row["html"]: extract_article_text(row["html"])
        for row in read_rows(medium_tables, "pages")
    }
    expected |= EXPECTED_TEXT_BY_HTML
    rows = [(n, None, page) for n, page in enumerate(expected)]
    tables_dir = write_table(
        tmp_path, "pages", [*rows, rows[0], (None, "u", rows[0][2])], ("text",)
    )
    result = page_texts(spark, tables_dir).collect()
    assert len(result) == len(rows) + 2
    for row in result:
        assert (row.text, row.n_chars) == (
            text := expected[rows[row.page_id or 0][2]],
            len(text),
        )


def test_default_weights_extract_text_without_article_tags(spark):
    expected = {
        page: text
        for page, text in EXPECTED_TEXT_BY_HTML.items()
        if "<article" not in (page or "")
    }
    pages = create_local_df(spark, zip(expected), "html string")
    assert dict(TokenWeights().extract(pages).collect()) == expected


def test_preserves_main_text_inside_boilerplate_like_wrappers(spark):
    article = f"<article>{ARTICLE_HTML}</article>"
    post_tag = "<article class='post comments-open'>"
    boilerplate = f"<nav>{LINK_LIST_HTML}</nav><div class=sidebar>{NOISE}</div>"
    html_pages = [
        f"<form>{boilerplate}{article}<footer>{COMMENT_TEXT}</footer></form>",
        f"<form>{boilerplate}<div>{ARTICLE_HTML}</div></form><div>Imprint</div>",
        f"<div class='content-sidebar-wrap'>{article}{boilerplate}</div>",
        f"<div class='content-sidebar-wrap'>{ARTICLE_HTML}{boilerplate}</div>",
        f"<div class='wrap sidebar'>{ARTICLE_HTML}</div>",
        f"{post_tag}{ARTICLE_HTML}</article><div id=comments><article class=comment>{NOISE}</article></div>",
        f"<main>{post_tag}<p>{FIRST}</article>{post_tag}<p>{SECOND}</article></main>",
        f"<header>{article}",
        f"<form>{article}</form><form hidden><article>{NOISE * 9}</article></form>",
        f"<div>{ARTICLE_HTML}</div><aside>{f'<article>{NOISE}</article>' * 9}</aside>",
    ]
    pages = create_local_df(spark, zip(html_pages), "html string")
    for weights in (TokenWeights(), TokenWeights.fit(label_by_markup(pages))):
        assert dict(weights.extract(pages).collect()) == dict.fromkeys(
            html_pages, ARTICLE_TEXT
        )


def test_learns_text_boundaries_from_labeled_pages(spark):
    """The labels for this synthetic site exclude the trailing blockquote from the article."""
    pages = [
        (
            f"<p>{generate_text(n)}</p><blockquote>{generate_text(-n, 20)}</blockquote>",
            generate_text(n),
        )
        for n in range(1, 99)
    ]
    pages += [(None, "x"), ("x", None)]
    train_df = create_local_df(spark, pages[1:], "html string, text string")
    test_df = create_local_df(spark, [pages[0][:1]], "html string")
    model = TokenWeights.fit(train_df)
    assert model.extract(test_df).first().text == pages[0][1]
    assert TokenWeights().extract(test_df).first().text.count("\n") == 1


def test_markup_labels_generalize_to_pages_without_article_tags(spark):
    def make_page(page_id, tag):
        return f"<{tag}>{ARTICLE_HTML}</{tag}><div class='rail-{page_id}'><p>{NOISE}</p></div>"

    html_pages = [
        make_page(page_id, "article" if page_id else "div") for page_id in range(40)
    ]
    pages = create_local_df(spark, zip(html_pages), "html string")
    extracted_df = TokenWeights.fit(label_by_markup(pages)).extract(pages)
    assert {row.text for row in extracted_df.collect()} == {ARTICLE_TEXT}


def test_duplicates_and_unlabeled_pages_do_not_reduce_training_sample(spark):
    articles = [f"<ARTICLE><p>{generate_text(n, 9)}</ARTICLE>" for n in range(200)]
    unlabeled = [f"<p>Page {n}" + "<main></main>" * (n % 4 == 0) for n in range(4_000)]
    pages = create_local_df(
        spark, zip(articles + unlabeled + articles[:1] * 4_000), "html string"
    )
    assert sorted(row.html for row in label_by_markup(pages).collect()) == sorted(
        articles
    )
    sample = [row.html for row in label_by_markup(pages, max_pages=50).collect()]
    assert set(sample) <= set(articles) and 45 <= len(sample) <= 100


@pytest.mark.parametrize("counts", [(0, 0), (0, 10**9), (10**9, 10**9)])
def test_word_weights_are_positive_and_tag_weights_are_negative(counts):
    weights = TokenWeights({"word p": counts, "prose p": counts})
    assert (
        weights.weight(("word", "p", "", ""))
        > 0
        > weights.weight(("prose", "p", "", ""))
    )
