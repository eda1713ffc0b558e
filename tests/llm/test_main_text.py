"""Tests for main text extraction on synthetic pages with layouts the decision tree was not trained on."""

import html
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.texts import extra_columns_unchanged, random_text, table
from wellpanel.llm import jobs
from wellpanel.llm.html_blocks import page_blocks
from wellpanel.llm.labelled_pages import generate_labelled_pages
from wellpanel.llm.main_text import extract_main_text, train_block_tree

TITLE = random_text(1, 5)
FIRST = random_text(2, 60)
SHORT = "Yes."
LAST = random_text(3, 35)
OTHER = random_text(4, 45)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}<p>{SHORT}</p><p>{LAST}</p>"
MENU_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{random_text(n, 2)}</a>" for n in range(6))
    + "</ul>"
)
LAYOUTS = [
    f"<body class='has-sidebar'><header>{MENU_HTML}</header><main>{ARTICLE_HTML}</main><aside><p>{OTHER}</p></aside>",
    f"<div class='cookieBanner'>{OTHER}</div><article>{ARTICLE_HTML}<div id='comments'><p>{OTHER}</p></div></article>",
    f"<form><div class='nav'>{MENU_HTML}</div><div class='post'>{ARTICLE_HTML}</div><div class='footer'>{OTHER}</div></form>",
    f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>&copy; 2020 Nobody</div>",
    f"<div class='x1'><p>{OTHER}</p></div><article>{ARTICLE_HTML}{MENU_HTML}</article><div class='x2'><p>{OTHER}</p></div>",
    f"<div><p>{OTHER}</div><div>{ARTICLE_HTML}</div><div>{f'<div><i>Reader</i><p>{OTHER} {OTHER} {OTHER}</div>' * 4}</div>",
    f"<div id='topnav'>{OTHER}</div><div><h1>{TITLE}</h1><div><p>{FIRST}<p>{SHORT}</div><div><p>{LAST}</div></div>",
    f"<article class='comments-open'>{ARTICLE_HTML}</article><ol class='commentlist'>{f'<li>{OTHER}' * 5}</ol>",
    f"<div id='content'><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><h4>{SHORT}!</h4><p>{OTHER}</p></div></div>",
    f"<div><h1>Site</h1></div><div>{ARTICLE_HTML}</div><div>{f'<article><h3>{SHORT}!</h3><p>{OTHER}</article>' * 3}</div>",
    f"<article><div><h1>{TITLE}</h1><p>{FIRST}</div><div><p>{SHORT}<p>{LAST}</div></article><article>{OTHER}</article>",
    f"<div><header><h1>Site</h1></header><div>{OTHER}</div><article>{ARTICLE_HTML}</article><div>{OTHER}</div></div>{MENU_HTML}",
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td><a href='/'>Imprint</a></table>",
    f"<article>{ARTICLE_HTML}<p hidden>{OTHER}</p><script>a='</p>'</script><form><label>{OTHER}</label></form></article>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_labelled_pages(spark))


def extract_texts(spark, tree, pages: list[str | None]) -> list[str]:
    rows = extract_main_text(
        table(spark, list(enumerate(pages)), "page_id long, html string"), tree
    ).collect()
    assert extra_columns_unchanged(rows)
    return [row.text for row in sorted(rows, key=lambda row: row.page_id)]


def test_extracts_article_from_unseen_layouts(spark, tree):
    assert extract_texts(spark, tree, LAYOUTS) == [
        "\n\n".join([TITLE, FIRST, SHORT, LAST])
    ] * len(LAYOUTS)


def test_exact_match_rate_on_held_out_pages(spark, tree):
    held_out_df = generate_labelled_pages(spark, seed=1).withColumnRenamed(
        "text", "wanted"
    )
    assert (
        extract_main_text(held_out_df, tree).filter("text = wanted").count()
        >= 0.97 * held_out_df.count()
    )


def test_edge_case_pages(spark, tree):
    long_article = [random_text(seed, 40) for seed in range(3_000)]
    expected = {
        None: "",
        "": "",
        "<!-- unfinished": "",
        f"<nav>{MENU_HTML}</nav><footer>{OTHER}</footer>": "",
        "<article><p> a&amp;lt;b \n &#x1F600;<br>c<b>d</b>&nbsp;e<![odd]> 1 < 2</article>": "a&lt;b 😀 cd e 1 < 2",
        f"<article>&#{'9' * 5_000};": "\N{REPLACEMENT CHARACTER}",
        "<div>" * 5_000 + FIRST: FIRST,
        "<article><p>" + "<p>".join(long_article): "\n\n".join(long_article),
    }
    assert (
        extract_texts(spark, tree, [*expected, *expected]) == [*expected.values()] * 2
    )
    assert extract_texts(spark, tree, []) == []


def test_blocks_include_word_count_and_link_density():
    blocks = page_blocks("<p>one <a href='/'>two</a></p>loose<li><a href='/'>a b c</a>")
    assert [block[:3] for block in blocks] == [
        ("one two", 2, 0.5),
        ("loose", 1, 0.0),
        ("a b c", 3, 1.0),
    ]


def test_tree_learns_from_adjacent_block_features(spark):
    def make_page(seed: int) -> tuple[str, str]:
        blocks = [random_text((seed, index), 8) for index in range(5)]
        main_block = blocks[1 + seed % 3]
        link = f"<p><a href='/'>{random_text(seed, 8)}</a>"
        return (
            "".join(
                f"{link if block == main_block else ''}<p>{block}" for block in blocks
            ),
            main_block,
        )

    after_link_tree = train_block_tree(
        table(spark, list(map(make_page, range(12))), "html string, text string")
    )
    assert extract_texts(spark, after_link_tree, [make_page(100)[0]]) == [
        make_page(100)[1]
    ]
    with pytest.raises(ValueError, match="no text"):
        train_block_tree(table(spark, [(None, None)], "html string, text string"))


def test_job_extracts_articles_from_sample_data(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(map(tuple, jobs.page_texts(spark, sample_dir).collect())) == sorted(
        expected
    )
