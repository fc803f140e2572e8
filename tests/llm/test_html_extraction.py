import html
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from eventlens.llm.chain_crf import ChainCrf
from eventlens.llm.html_blocks import leaf_blocks
from eventlens.llm.html_extraction import (
    PRIOR_MODEL,
    extract_main_text,
    train_extractor,
)
from eventlens.llm.tables import read_corpus_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_sentence, make_df, with_clashing_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"

# Synthetic page templates. Each {} is filled with boilerplate; the article is {title} plus the paragraph placeholders.
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a></ul>"
LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1><nav>{MENU}</nav></header><div id=cookieBanner><p>{{}}</p></div><main><article>"
    "<header><h1>{title}</h1><p>By someone</p></header>{paragraphs}<div class='ad-slot'>{}</div>"
    "<section id=comments><article><p>{}</p></article></section></article></main>"
    "<aside><p>{}</p></aside><form><label>{}</label><button>Send</button></form><footer><p>{}</p></footer>",
    "class names": f"<div class='page has-sidebar'><div class=menu>{MENU}</div><div class=post-content>"
    "<h1>{title}</h1>{paragraphs}</div><div class=comment><p>{}</p></div><div class=sidebar><p>{}</p></div></div>",
    "unlucky wrapper": f"<div class=sidebar-left><nav>{MENU}</nav><article><h1>{{title}}</h1>{{paragraphs}}</article>"
    "<footer>{}</footer></div>",
    "bare divs": f"<div>{MENU}</div><div>{{}}</div><div><div><h1>{{title}}</h1>{{paragraphs}}</div>"
    "<div><div><b>reader</b><p>{}</p></div><div><b>reader</b><p>{}</p></div></div></div><div>&copy; {}</div>",
    "table cells": f"<table><tr><td colspan=2>{{}}<tr><td>{MENU}<p>{{}}</p><td><h1>{{title}}</h1>{{paragraphs}}"
    "<tr><td colspan=2>{}</table>",
    "page in a form": f"<form><div class=menu>{MENU}</div><div><h1>{{title}}</h1>{{paragraphs}}<div class=ad>{{}}</div>"
    "</div><div class=footer>{}</div></form><div>{}</div>",
    "wrapper named after both": "<div>{}</div><div class=content-sidebar-wrap><div class=post><h1>{title}</h1>"
    "{paragraphs}<p class=promo>{}</p></div><div class=sidebar><p>{}</p></div></div>",
    "names run together": "<main><div class=topnav>{}</div><article><h1>{title}</h1>{paragraphs}<div class=adbox>{}"
    "</div><ol class=commentlist><li>{}<li>{}</ol></article><div id=cookiebar>{}</div></main>",
    "long thread": f"<div>{MENU}</div><div><h1>{{title}}</h1>{{paragraphs}}</div><div><h3>Replies</h3>{{thread}}</div>",
    "site name as heading": f"<div><h1>Site</h1>{MENU}</div><div><h2>{{title}}</h2>{{paragraphs}}</div><div>{{}}</div>",
    "all inside content": "<div id=content><div><p>{}</p></div><div><h1>{title}</h1>{paragraphs}</div>"
    "<div><div><b>reader</b><p>{}</p></div><div><b>reader</b><p>{}</p></div></div></div>",
    "teasers": "<article><h1>{title}</h1>{paragraphs}</article><div><article><h3><a href=/c>Next</a></h3><p>{}"
    "</article><article><h3><a href=/d>Other</a></h3><p>{}</article></div>",
    "wrapped paragraphs": f"<div>{MENU}</div><div><div><h1>{{title}}</h1></div>{{wrapped}}</div><div><p>{{}}</p></div>",
    "split by an advert": "<div><h1>{title}</h1><div class=x1>{opening}</div><div class=x2><p>{}</p><a href=/e>Buy</a>"
    "</div><div class=x1>{ending}</div></div><div class=x3>{}</div>",
    "nested sections": "<article><h1>{title}</h1><div class=lead>{opening}</div><div class=text><div>{ending}</div>"
    "</div></article><div>{}</div>",
    "introduction apart": "<div class=post><div><h1>{title}</h1>{opening}</div><div>{ending}</div></div><div>{}</div>",
    "site name only": f"<div><h1>Site</h1>{MENU}</div><div><p>{{title}}{{paragraphs}}</div><div>{{}}</div>",
    "site name above an article": "<div><h1>Site</h1></div><article><h2>{title}</h2>{paragraphs}</article>",
    "columns of one class": f"<div class=x1>{MENU}<p>{{}}</div><div class=x1><h1>{{title}}</h1>{{paragraphs}}</div>"
    "<div class=x1><p>{}</div>",
    "replies of one class": "<div><p>{title}{paragraphs}</div><div>"
    + "<div class=x1><b>reader</b><p>{}</div>" * 9,
}


def make_synthetic_page(layout: str, seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    title, *paragraphs = (
        make_sentence(f"{seed}/{n}", rng.randint(2, 60))
        for n in range(rng.randint(4, 9))
    )
    boilerplate = (
        make_sentence(f"{seed}/other {n}", rng.randint(5, 25)) for n in range(9)
    )
    html_paragraphs = [f"<p>{text}" for text in paragraphs]
    body = layout.format(
        *boilerplate,
        title=title,
        paragraphs="".join(html_paragraphs),
        opening="".join(html_paragraphs[:2]),
        ending="".join(html_paragraphs[2:]),
        wrapped="".join(f"<div>{paragraph}</div>" for paragraph in html_paragraphs),
        thread="".join(
            f"<p>{make_sentence(f'{seed}/reply {n}', 30)}" for n in range(8)
        ),
    )
    return (
        f"<html><title>{title} | Site</title><body>{body}</body></html>",
        "\n\n".join([title, *paragraphs]),
    )


def extract_texts(spark, pages: list[str], model: ChainCrf) -> list[str]:
    pages_df = make_df(
        spark,
        [(page_id, None, page) for page_id, page in enumerate(pages)],
        PAGES_SCHEMA,
    )
    return [row.text for row in sorted(extract_main_text(pages_df, model).collect())]


@pytest.fixture(scope="module")
def model(spark, tables):
    return train_extractor(read_corpus_table(spark, tables, "pages"))


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>a &amp;amp;\n <b>b</b>c&#233;<p>d", ["a &amp; bcé", "d"]),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- c -->x<p hidden>h</p>",
            ["x"],
        ),
        (
            "<div>a<br>b<br> <br>c<div>d</div>e</div></span></div>f &lt",
            ["a b", "c", "d", "e", "f <"],
        ),
        (
            "<![odd]>a<span style='display: none'>b</span><p>c < d<a href='cut",
            ["a", "c < d"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table>" + "<div>" * 20_000 + "deep",
            ["a", "b", "c", "deep"],
        ),
    ],
    ids=["references", "unseen", "breaks", "broken", "nested"],
)
def test_leaf_blocks(page, expected):
    assert [block.text for block in leaf_blocks(page)] == expected


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(1)
    for _ in range(30):
        emissions, transitions, edges = (
            rng.normal(size=6),
            rng.normal(size=(2, 2, 2)),
            rng.integers(0, 2, 6),
        )
        best_labels = max(
            map(np.array, itertools.product([0, 1], repeat=6)),
            key=lambda labels: emissions @ labels
            + transitions[edges[1:], labels[:-1], labels[1:]].sum(),
        )
        crf = ChainCrf(dict(zip("abcdef", emissions.tolist())), transitions.tolist())
        assert crf.decode(list("abcdef"), edges) == best_labels.tolist()


def test_crf_learns_transition_weights():
    labels_by_feature = {
        "on": [True, False, True, False],
        "off": [False, True, False, True],
    }
    rows = [
        {"features": [[feature], [], [], []], "edges": [0] * 4, "labels": labels}
        for feature, labels in labels_by_feature.items()
    ]
    crf = ChainCrf({}, np.zeros((1, 2, 2))).fit(
        pa.Table.from_pylist(rows), stiffness=0.01
    )
    assert crf.decode([["on"], [], [], [], []], [0] * 5) == [
        True,
        False,
        True,
        False,
        True,
    ]


def test_extracts_articles_from_sample_pages(spark, tables, model):
    pages = read_corpus_table(spark, tables, "pages")
    expected = []
    for page_id, url, page in pages.collect():
        fragments = re.split(
            "</?(?:p|h1|b|br)>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1],
        )
        text = "\n\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(extract_main_text(pages, model).collect(), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(spark, model, layout):
    pages, articles = zip(
        *(make_synthetic_page(LAYOUTS[layout], seed) for seed in range(40))
    )
    assert (
        np.mean(np.array(extract_texts(spark, pages, model)) == np.array(articles))
        >= 0.95
    )


def test_single_paragraph_article_excludes_adjacent_boilerplate(spark, model):
    article = make_sentence("alone", 80)
    page = f"<body><div>{MENU}</div><div><p>{article}</div><div>{make_sentence('small print', 6)}</div>"
    assert extract_texts(spark, [page], model) == [article]


def test_malformed_html_yields_subset_of_leaf_blocks(spark, model):
    # Fuzz the extractor with synthetic, deliberately malformed markup.
    rng = random.Random(1)
    tags = "div form h1 h2 p td tr table title article main section a br body svg header".split()
    fragments = [
        *(f"<{slash}{tag}>" for tag in tags for slash in ("", "/")),
        "<div class=sidebar>",
        *["x y.", "z"] * 9,
    ]
    pages = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(2_000)
    ]
    for page, text in zip(pages, extract_texts(spark, pages, model), strict=True):
        assert set(text.split("\n\n")) <= {
            "",
            *(block.text for block in leaf_blocks(page)),
        }


def test_training_on_labelled_pages_overrides_prior(spark):
    layout = "<div><p>{}<p>{}<p>{}<p>{}</div><blockquote><h2>{title}</h2>{paragraphs}</blockquote><div><p>{}</div>"
    pages, articles = zip(*(make_synthetic_page(layout, seed) for seed in range(100)))
    train_df = make_df(
        spark, list(zip(pages, articles))[:60], "html STRING, article STRING"
    )
    assert extract_texts(
        spark, pages[60:], train_extractor(train_df, main_text="article")
    ) == list(articles[60:])
    assert extract_texts(spark, pages[60:], PRIOR_MODEL) != list(articles[60:])


def test_handles_edge_case_rows(spark, model):
    paragraphs = [make_sentence(seed) for seed in range(20_000)]
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<nav>menu</nav>"),
        (2, "u", "<nav>menu</nav>"),
    ]
    rows.append((3, "u", "<article><p>" + "<p>".join(paragraphs)))
    actual = extract_main_text(
        with_clashing_columns(make_df(spark, rows, PAGES_SCHEMA)), model
    ).collect()
    text = "\n\n".join(paragraphs)
    assert_same_rows(
        actual, [(*row[:2], "", 0) for row in rows[:-1]] + [(3, "u", text, len(text))]
    )


def test_falls_back_to_prior_without_training_data(spark):
    assert (
        train_extractor(
            make_df(
                spark, [(1, "u", None), (2, "u", "<article></article>")], PAGES_SCHEMA
            )
        )
        == PRIOR_MODEL
    )
    assert (
        extract_main_text(
            make_df(spark, [], PAGES_SCHEMA),
            train_extractor(make_df(spark, [], PAGES_SCHEMA)),
        ).collect()
        == []
    )
