import html
import random
import re

import pytest

from tests.llm.corpus import sort_by_id
from tests.support import create_df
from tillhouse.llm import alignment, queries
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.html_lines import FURNITURE, parse_page
from tillhouse.llm.tables import PAGES


def extract_texts(spark, pages):
    pages_df = create_df(
        spark,
        [(page_id, *page) for page_id, page in enumerate(pages)],
        "page_id long, url string, html string",
    )
    return [
        row["text"]
        for row in sort_by_id(extract_main_text(pages_df.repartition(3)), "page_id")
    ]


def blocks(*lines, tag="div"):
    return "".join(f"<{tag}>{line}</{tag}>" for line in lines)


def test_alignment_is_a_longest_common_subsequence(monkeypatch):
    monkeypatch.setattr(alignment, "STRIP", 7)
    rng = random.Random(11)
    for _ in range(300):
        left, right = (
            rng.choices(range(rng.randint(1, 9)), k=rng.randrange(30)) for _ in range(2)
        )
        lengths = [0] * (len(right) + 1)
        for item in left:
            prev_lengths, lengths = lengths, [0]
            for column, candidate in enumerate(right):
                lengths.append(
                    max(
                        lengths[-1],
                        prev_lengths[column + 1],
                        prev_lengths[column] + (item == candidate),
                    )
                )
        indices, right_iter = alignment.longest_common_subsequence(left, right), iter(
            right
        )
        assert len(indices) == lengths[-1] and indices == sorted(set(indices))
        assert all(left[index] in right_iter for index in indices)


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            "<p>a &amp;\n\t<b>b</b>c&nbsp;&#233;&lt;i&gt;<p><b>d<br>e",
            ["a & bc é<i>", "d", "e"],
        ),
        (
            "<title>t</title><style>p{}</style><SCRIPT>x='</p>'</SCRIPT><!-- <p>c -->a < b",
            ["a < b"],
        ),
        (
            '<p title="a>b">one<img alt=it\'s>two</p></i></div>three<p',
            ["onetwo", "three"],
        ),
        (
            "<nav>n</nav><header>h</header><p>a</p><aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            '<p class="ad">x<p class="shadow">a <span id=promo-1>y</span> b<div hidden>z</div>',
            ["a b"],
        ),
        (
            '<div><a href="/">Home</a> | <a href="/x">About</a></div><p>See <a href=y>it</a> here',
            ["See it here"],
        ),
        (
            "<div>out</div><article><header><h1>T</h1></header><p>a<div id=comments><p>c</div></article>",
            ["T", "a"],
        ),
        (
            '<body class="sidebar"><form><main><div class="has-sidebar">a<button>b</button></div></main>',
            ["a"],
        ),
        (
            "<ul><li class=ad>x<li>a<ul><li>b</ul></ul><svg/>c<svg><text>d</text></svg>",
            ["a", "b", "c"],
        ),
        (
            "<div>" * 20_000 + "deep&#" + "9" * 5000 + ";" + "</span>" * 20_000,
            ["deep�"],
        ),
    ],
    ids=range(10),
)
def test_parse_page_identifies_content_from_markup(page, lines):
    assert [
        text for text, kind in parse_page(page.encode()).lines if kind != FURNITURE
    ] == lines


def test_removes_unmarked_boilerplate_per_section_of_skewed_host(spark, as_if_large):
    def make_page(section, number):
        body = blocks(
            f"{section} menu",
            f"title {section} {number}",
            "Share this",
            f"story {number}",
            f"{section} end",
        )
        return f"https://www.hot.example/{section}/{number}#top", body

    page_keys = [
        (section, number) for number in range(90) for section in ("blog", "shop")
    ]
    assert extract_texts(spark, [make_page(*key) for key in page_keys]) == [
        f"title {s} {n}\nstory {n}" for s, n in page_keys
    ]


def test_removes_unmarked_ads_and_comments_outside_headline_container(spark):
    def make_page(number):
        story = f"<div><h1>Title {number}</h1></div>" + blocks(
            f"A long story, the {number}th of its kind.", tag="p"
        )
        return f"http://a.example/{number}", blocks(
            "<h1>Site</h1>", f"Buy {number}", story, f"Reader {number}: wow"
        )

    assert (
        extract_texts(spark, map(make_page, range(4, 7)))[0]
        == "Title 4\nA long story, the 4th of its kind."
    )


def test_headline_container_does_not_truncate_marked_article(spark):
    body = f"<div><h1>T</h1><p>{'a' * 600}</p></div><div><p>{'b' * 500}</p>end</div>"
    pages = [
        (f"http://{tag}.example/", f"<{tag}>{body}</{tag}>")
        for tag in ("article", "main")
    ]
    assert extract_texts(spark, pages) == [f"T\n{'a' * 600}\n{'b' * 500}\nend"] * 2


def test_preserves_content_shared_with_duplicates_recrawls_and_other_hosts(spark):
    pages = [
        ("http://a.example/1", blocks("menu", "story")),
        ("http://a.example/2", blocks("menu", "story")),
        ("http://a.example/3", blocks("menu", "another")),
        ("http://b.example/1", blocks("story", "first")),
        ("http://b.example/1", blocks("story", "updated")),
        (None, blocks("menu", "homeless")),
        (None, blocks("menu", "too")),
        ("http://c.example/", None),
    ]
    expected = [
        "story",
        "story",
        "another",
        "story\nfirst",
        "story\nupdated",
        "menu\nhomeless",
        "menu\ntoo",
        "",
    ]
    assert extract_texts(spark, pages) == expected


def test_neighbour_selection_skips_recrawls_and_duplicates(spark, as_if_large):
    def make_article(number):
        return f"<article>{blocks(f'first {number}', f'second {number}', 'Subscribe today!', tag='p')}</article>"

    cases = [
        (f"http://{host}.example/99", blocks("menu", "another"), "another")
        for host in "abc"
    ]
    cases += [
        ("http://a.example/1", blocks("menu", "story", f"at {n}"), f"story\nat {n}")
        for n in range(20)
    ]
    cases += [
        (f"http://b.example/{n}", f"<nav>{n}</nav>" + blocks("menu", "story"), "story")
        for n in range(20)
    ]
    cases += [("http://c.example/0", blocks("menu", "story"), "story")]
    cases += [
        (f"http://c.example/{n}", blocks("menu", "story", f"reply {n}"), f"reply {n}")
        for n in range(1, 20)
    ]
    articles = [
        (f"http://d.example/{n}", make_article(n))
        for n in [0, 1, 2, 4, 5, 6] + [3] * 20
    ]
    results = extract_texts(spark, [case[:2] for case in cases] + articles)
    assert results[: len(cases)] == [text for _, _, text in cases]
    assert results[-20:] == ["first 3\nsecond 3"] * 20


def test_removes_article_paragraph_only_if_shared_by_all_neighbours(spark):
    def make_page(number):
        lines = [
            f"first {number}",
            f"second {number}",
            *["A quotation."] * (number > 0),
            "Subscribe today!",
        ]
        return (
            f"http://a.example/{number}",
            f"<article>{blocks(*lines, tag='p')}</article>",
        )

    assert (
        extract_texts(spark, map(make_page, range(7)))[3]
        == "first 3\nsecond 3\nA quotation."
    )


def test_query_extracts_articles_from_sample_pages(spark, sample_data):
    results = sort_by_id(queries.html_extraction(spark, sample_data), "page_id")
    for row, page in zip(
        results, sort_by_id(PAGES.read(spark, sample_data), "page_id"), strict=True
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            text,
            len(text),
        )
