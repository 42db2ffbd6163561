"""Tests for main text extraction on pages with known article text. All sites are synthetic."""

import html
import random
import re
import time
from collections import Counter, defaultdict

import pytest

from contigrade.llm import html_text
from contigrade.llm.html_pages import (
    SlotStats,
    extract_article_text,
    hash_path,
    tokenise,
)
from contigrade.metering import metered
from tests.helpers import read_table_rows
from tests.llm.corpus import PAGES_SCHEMA, prose, make_dataframe, split_words


def make_sentence(seed: int, num_words: int) -> str:
    return " ".join(split_words(prose(seed, num_words)))


def test_extracts_article_element_from_sample_pages(spark, given_dir):
    actual = {
        row.page_id: row for row in html_text.page_texts(spark, given_dir).collect()
    }
    for page in read_table_rows(given_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        assert actual[page["page_id"]][1:4] == (page["url"], text, len(text))
    assert sum(row.templated for row in actual.values()) > len(actual) / 2


@pytest.mark.usefixtures("tiny_sizes")
class TestTemplates:
    def test_removes_boilerplate_without_semantic_markup(self, spark):
        """The long legal text and inline share prompt can only be identified as boilerplate by comparing pages."""
        rows, articles = [], {}
        for n in range(14):
            paragraphs = [make_sentence(10 * n + i, 30) for i in range(1 + n % 4)]
            paragraphs += ["A quotation that many stories share."] * (n % 3 > 0)
            articles[n] = "\n".join([f"Story {make_sentence(n, 3)}", *paragraphs])
            page = (
                f"<div class=a><a href=/>Home</a> Welcome to the site</div><div class=b>{make_sentence(999, 300)}</div>"
                + f"<div class=c>Weather: {make_sentence(500 + n, 3)}</div>" * (n % 2)
                + f"<div id=s{n}><h2>Story {make_sentence(n, 3)}</h2><p>{'<p>'.join(paragraphs)}"
                + "<p>Please tell your friends.</div>"
                + f"<div class=d><a href=/{n}>{make_sentence(700 + n, 90)}</a></div>"
            )
            rows.append(
                (
                    n,
                    f"{'HTTP://user@Site' if n % 2 else 'https://site'}.example.org:80/{n}",
                    page,
                )
            )
        duplicate_article = "<article><h1>Same</h1><p>On every page.</p></article>"
        rows += [
            (20 + n, "http://mirror.example.org/", f"<!-- {n} -->{duplicate_article}")
            for n in range(5)
        ]
        rows += [
            rows[0],
            (30, "http://site.example.org/odd", "<pre>Off the template</pre>"),
        ]

        actual = html_text.extract_main_text(
            make_dataframe(spark, rows, PAGES_SCHEMA)
        ).collect()

        assert len(actual) == len(rows)
        expected = (
            articles
            | dict.fromkeys(range(20, 25), "Same\nOn every page.")
            | {30: "Off the template"}
        )
        assert {row.page_id: row.text for row in actual} == expected
        assert all(row.templated for row in actual if row.page_id in articles)

    def test_removes_boilerplate_specific_to_small_section_of_large_host(self, spark):
        articles = [make_sentence(n, 30) for n in range(200)]
        pages = [
            f"<div class=recipe><p>{article}<p>Ovens vary, so check early.</div>"
            for article in articles[:5]
        ]
        pages += [
            f"<div class=news><p>{article}<p>Please tell your friends.</div>"
            for article in articles[5:]
        ]
        rows = [
            (n, f"http://site.example.org/{n}", page) for n, page in enumerate(pages)
        ]

        actual = html_text.extract_main_text(
            make_dataframe(spark, rows, PAGES_SCHEMA)
        ).collect()

        assert {row.page_id: row.text for row in actual} == dict(enumerate(articles))


SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    f"&#{'9' * 5000};": "\ufffd",
    "just  text &amp; &#233;&nbsp;1 < 2": "just text & é 1 < 2",
    "<title>T</title><script>'<p>no'</script><style>p{}</style><!-- <p>no --><p>a<b>b</b> <i>c<br>d": "ab c\nd",
    "<P title=\"a > b\" data-x='<p>'>one<UL><LI>two<LI>three</UL></span></div>four<p": "one\ntwo\nthree\nfour",
    "<nav>Menu</nav><footer>Foot</footer><div class='cookie-notice'>Accept</div>": "",
    (
        "<body class=has-sidebar><header><h1>Site</h1></header><main><article class='post tag-social'>"
        "<header><h1>Head</h1></header><div><p>The body of it all, <a href=x>linked</a>.<span class=ad>Buy</span>"
        "<aside>Also</aside><p hidden>Hidden<p>Again<p>Again<table><tr><td>1<td>2</table></div>"
        "<form><label>Name</label></form><section id=comments><article><p>First!</p></article></section></article>"
        f"</main><div>{make_sentence(1, 200)}</div>"
    ): "Head\nThe body of it all, linked.\nAgain\nAgain\n1\n2",
    "<form><label>Search</label><main><p>Story<form>Rate it</form></main></form>": "Story",
    "<div class=sidebar-left><div role=main><p>Story</div><div>Other stories of the day</div></div>": "Story",
    f"<h1>Head</h1><div>By line</div><div><p>{make_sentence(2, 50)}</div>": f"Head\nBy line\n{make_sentence(2, 50)}",
    '<div class="content-sidebar-wrap"><article><p>Story</article></div><div>A longer line elsewhere</div>': "Story",
    "<form><div><h1>Head</h1><p>Story</div></form><div class=comments><p>A much longer comment</div>": "Head\nStory",
    "<main><article><h1>One</h1></article><article><h1>Two</h1><p>More</article></main>": "One\nTwo\nMore",
    "<article><p>Lead<article><p>A longer inner part</article><p>End</article>": "Lead\nA longer inner part\nEnd",
    "<header><h1>Site</h1></header><div><header><h1>Head</h1></header><p>Story</div>": "Head\nStory",
    "<div>" * 5000 + f"<p>{make_sentence(3, 30_000)}": make_sentence(3, 30_000),
}


def test_handles_standalone_and_malformed_pages(spark):
    rows = [
        (n, [None, "no url", f"//{n}.example.org"][n % 3], page)
        for n, page in enumerate(SINGLE_PAGE_CASES)
    ]
    actual = html_text.extract_main_text(
        make_dataframe(spark, [*rows, (None, None, "x")], PAGES_SCHEMA)
    ).collect()
    assert {row.page_id: row.text for row in actual} == dict(
        enumerate(SINGLE_PAGE_CASES.values())
    ) | {None: "x"}
    assert (
        html_text.extract_main_text(make_dataframe(spark, [], PAGES_SCHEMA)).collect()
        == []
    )


ARTICLE_TEMPLATE = "<h1>{head}</h1><p>{short}</p><div>{long}</div><p>{end}</p>"
# Layouts whose markup could cause all or part of the article to be misclassified as boilerplate.
TRICKY_LAYOUTS = [
    f'<div class="content-sidebar-wrap"><article>{ARTICLE_TEMPLATE}</article><div class=sidebar><p>{{other}}</div></div>',
    f'<main class="site-main sidebar-right">{ARTICLE_TEMPLATE}</main><div>{{other}}</div>',
    f'<article class="post comments-open">{ARTICLE_TEMPLATE}</article><div id=comments><article><p>{{other}}</article></div>',
    f'<form id="aspnetForm"><div><article>{ARTICLE_TEMPLATE}</article></div></form><p>{{other}}',
    f"<form><nav>{{other}}</nav><div>{ARTICLE_TEMPLATE}</div></form><div>Elsewhere</div>",
    f"<div class=masthead><h1>{{other}}</h1></div><div class=has-sidebar>{ARTICLE_TEMPLATE}</div>",
    f"<form><div class=sidebar><p>{{other}}</div><div>{ARTICLE_TEMPLATE}<div class=comments><p>{{other}}</div></div></form>",
    f"<div id=content>{ARTICLE_TEMPLATE}</div><div>{{other}}</div>",
    f"{ARTICLE_TEMPLATE}<ul><li><a href=x>{{other}}</a></ul><div class=ad-slot>{{other}}</div>",
    '<article><h1>{head}</h1><section id="related-work"><p>{short}</section><p>{long}<h2 id="market-share">{end}</h2>',
    '<article><h1>{head}</h1><p id="3ad7">{short}<p>{long}<h2 id=comments>{end}</h2><div class=inline-ad><p>{other}',
    "<div role=main><h1>{head}</h1><div>{short}</div><div>{long}</div>{end}</div><div>Elsewhere</div>",
    "<h1>{head}</h1><section>{short}</section><section><div>{long}</div></section><section>{end}</section>",
    "<h1>{head}</h1><div>{other}</div><article><p>{short}<p>{long}<p>{end}</article>",
]


def render_layout(layout: str, seed: int) -> tuple[str, str]:
    """Fill a layout with generated text and return the page HTML and its expected article text."""
    word_counts = {"head": 4, "short": 12, "long": 200, "end": 3, "other": 20}
    texts = {
        name: make_sentence(10 * seed + i, num_words)
        for i, (name, num_words) in enumerate(word_counts.items())
    }
    return layout.format(**texts), "{head}\n{short}\n{long}\n{end}".format(**texts)


@pytest.mark.parametrize("layout", TRICKY_LAYOUTS)
def test_single_page_extraction_handles_misleading_markup(layout):
    page, article = render_layout(layout, 1)
    assert extract_article_text(tokenise(page), {}) == (article, False)


def test_template_extraction_handles_misleading_markup_without_shuffling_text(spark):
    cases = [
        (host, *render_layout(layout, seed))
        for host, layout in enumerate(TRICKY_LAYOUTS)
        for seed in range(30)
    ]
    cases += [
        (99, f"<p>{make_sentence(seed, 50_000)}", make_sentence(seed, 50_000))
        for seed in range(8)
    ]
    rows = [
        (page_id, f"//{host}.example.org/", page)
        for page_id, (host, page, _) in enumerate(cases)
    ]
    with metered(spark) as usage:
        actual = sorted(
            html_text.extract_main_text(
                make_dataframe(spark, rows, PAGES_SCHEMA)
            ).collect()
        )
    assert [row[2:] for row in actual] == [(article, True) for _, _, article in cases]
    assert usage.shuffled_bytes < sum(len(row.text) for row in actual) / 10


def test_atypical_page_keeps_text_outside_template_container():
    short_text = make_sentence(1, 10)
    long_text = make_sentence(2, 90)
    page = tokenise(
        f"<div><div class=story>{short_text}</div><div class=feature>{long_text}</div></div><div>Elsewhere</div>"
    )
    assert extract_article_text(page, {page.tokens[2]: SlotStats(novel=9000)}) == (
        f"{short_text}\n{long_text}",
        True,
    )


def test_host_statistics_are_required_to_separate_article_from_rotating_content(spark):
    def make_page(page_id: int) -> str:
        article = make_sentence(page_id, 5 if page_id == 0 else 80)
        teaser = make_sentence(100 + page_id, 20)
        return f"<div class=a>{article}<div class=b><p>{make_sentence(200 + page_id % 3, 9)}</div></div><div>{teaser}</div>"

    result_df = html_text.extract_main_text(
        make_dataframe(
            spark, [(n, "//example.org", make_page(n)) for n in range(15)], PAGES_SCHEMA
        )
    )
    assert [row.text for row in sorted(result_df.collect())] == [
        make_sentence(n, 5 if n == 0 else 80) for n in range(15)
    ]
    assert all(
        extract_article_text(tokenise(make_page(n)), {})[0].count("\n")
        for n in range(15)
    )


def test_equivalence_classes_match_exact_occurrence_vectors(spark):
    rng = random.Random(9)
    pages_by_host = defaultdict(set)
    for n in range(90):
        items = "".join(
            f"<li>Price<p>{make_sentence(rng.randrange(999), 3)}</li>"
            for _ in range(rng.randrange(4))
        )
        optional = "<table><td>Offer</table>" * (
            rng.random() < 0.3
        ) + "<p>A shared quotation" * (rng.random() < 0.3)
        # These headings always co-occur but their order varies, so their equivalence class is invalid.
        unordered = "".join(["<h2>One</h2>", "<h3>Two</h3>"][:: (-1) ** (n // 6)]) * (
            n % 2
        )
        pages_by_host[f"h{n % 3}"].add(
            f"<div>Top</div><ul>{items}</ul>{unordered}<p>{make_sentence(n, 9)}{optional}"
        )

    expected = []
    for host, pages in pages_by_host.items():
        tokenised, tokens_by_vector = [
            tokenise(page, hash_path(0, host)) for page in pages
        ], defaultdict(set)
        text_tokens = {
            page.tokens[position] for page in tokenised for position in page.places
        }
        for token in {token for page in tokenised for token in page.tokens}:
            tokens_by_vector[tuple(page.tokens.count(token) for page in tokenised)].add(
                token
            )
        for vector, members in tokens_by_vector.items():
            order_counts = Counter(
                tuple(dict.fromkeys(t for t in page.tokens if t in members))
                for page in tokenised
            )
            page_count = len(vector) - order_counts.pop((), 0)
            if (
                page_count >= 4
                and not members <= text_tokens
                and max(order_counts.values()) >= 0.9 * page_count
            ):
                expected.append((sorted(members), page_count))

    rows = [
        (0, f"//{host}/", page)
        for host, pages in pages_by_host.items()
        for page in pages
    ]
    occurrences_df, classes_df = html_text.infer_templates(
        html_text.StagedPages(make_dataframe(spark, rows, PAGES_SCHEMA).repartition(3))
    )
    actual = classes_df.join(
        occurrences_df.groupBy("class_id").count(), "class_id"
    ).collect()
    assert sorted(
        (sorted(member[0] for member in row.members), row["count"]) for row in actual
    ) == sorted(expected)
    assert len(expected) == 12


def test_equivalence_classes_must_be_ordered_and_nested():
    classes = {
        token: (token // 10, page_count)
        for page_count, pair in ((9, (10, 11)), (5, (20, 21)))
        for token in pair
    }

    def get_valid_classes(*tokens: int) -> set[int]:
        return {
            key
            for key, order in html_text._hash_class_orders(
                list(tokens), classes
            ).items()
            if order is not None
        }

    assert get_valid_classes(10, 20, 99, 21, 20, 21, 11) == {1, 2}
    assert (
        get_valid_classes(10, 20, 11, 21)
        == get_valid_classes(20, 10, 21, 11)
        == get_valid_classes(10, 20, 20, 21, 21, 11)
        == {1}
    )


def test_malformed_html_yields_balanced_tokens_in_linear_time():
    rng = random.Random(8)
    fragments = [
        f"<{slash}{tag}>"
        for tag in ("p", "div", "b", "a", "li", "td", "tr", "nav")
        for slash in ("", "/")
    ]
    fragments += [
        *'xxxx<>"=',
        "<article>",
        "<main>",
        "<h1>",
        "<form>",
        "<i class=ad>",
        "<div class=ad-x>",
        "</article>",
    ]
    for _ in range(3000):
        page = tokenise("".join(rng.choices(fragments, k=20)))
        tag_tokens = [
            token
            for position, token in enumerate(page.tokens)
            if position not in page.places
        ]
        assert sorted(tag_tokens) == sorted(~token for token in tag_tokens)
        for template_tokens in ([], rng.choices(page.tokens, k=5)):
            extract_article_text(
                page,
                {
                    token: SlotStats(rng.randrange(3), rng.randrange(9))
                    for token in template_tokens
                },
            )
    start_time = time.process_time()
    for fragment in (
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        "<b>",
        "</b>",
        "<",
        "<div>x",
        "<p>x",
    ):
        extract_article_text(tokenise(fragment * 50_000), {})
    assert time.process_time() - start_time < 20
