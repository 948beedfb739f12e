"""Tests for main text extraction. All pages are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.extraction import extract_main_text
from quayside.llm.extraction.blocks import UNMARKED, extract_text_blocks
from quayside.llm.extraction.streams import count_pages_per_ngram
from tests.llm.corpus import generate_prose

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = (
    "< > </ <p <nav> </nav> <article> <script> <!-- --> = ' \" & &# x ; 0 9 é".split()
)


def article(seed: int, n_words: int = 60) -> str:
    return " ".join(generate_prose(seed, n_words).split())


@pytest.fixture
def extract(cluttered):
    def run_extraction(pages: list[tuple], **options) -> list[str]:
        rows = ((page_id, *page) for page_id, page in enumerate(pages))
        result_df = extract_main_text(cluttered(PAGE_SCHEMA, *rows), **options)
        return [row.text for row in result_df.orderBy("page_id").collect()]

    return run_extraction


@settings(max_examples=200)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 7))
def test_ngram_page_counts_match_brute_force(tokens, ngram_size):
    page_ids = np.arange(len(tokens)) // 10
    ngrams = [tokens[i : i + ngram_size] for i in range(len(tokens))]
    expected = [
        len({page_id for page_id, other in zip(page_ids, ngrams) if other == ngram})
        for ngram in ngrams
    ]
    assert (
        count_pages_per_ngram(np.array(tokens, int), page_ids, ngram_size).tolist()
        == expected
    )


@settings(max_examples=500)
@given(
    st.lists(st.sampled_from([*HTML_FRAGMENTS, " ", "\n"]), max_size=40).map("".join)
)
def test_malformed_html_yields_whitespace_normalized_blocks(html):
    assert all(
        text and text == " ".join(text.split()) for _, text in extract_text_blocks(html)
    )


def test_decodes_numeric_character_references_of_any_length():
    html = (
        f"&#{'0' * 5000}65;&#{'1' * 5000};&#{'0' * 5000};&#x{'0' * 5000}42;&#000128512;"
    )
    assert extract_text_blocks(html) == [(UNMARKED, "A\ufffd\ufffdB😀")]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 10_000])
def test_removes_boilerplate_without_semantic_markup(extract, shard_bytes):
    menu = "<div>Home</div><div>News</div><div>About us</div><div>Shop</div>"
    notice = article(999)
    texts = [f"The {article(i)}" for i in range(80)]
    pages = [("http://a.net/", f"{menu}<p>{text} {notice}") for text in texts]
    other_host_page = ("http://b.net/", f"<p>{notice}")
    assert extract([*pages, other_host_page], shard_bytes=shard_bytes) == [
        *texts,
        notice,
    ]


@pytest.mark.parametrize("shard_bytes", [1 << 30, 1000])
def test_output_is_unaffected_by_heavy_duplication_or_sharding(extract, shard_bytes):
    notice = article(999)
    story = article(998)
    texts = [article(i) for i in range(80)]
    cases = [
        ("a", f"<p>{text}<p>{notice}", text) for text in [*texts, *[texts[0]] * 10_000]
    ]
    cases += [
        ("b", f"<p>{story} {i % 2}<nav>{i}</nav>", f"{story} {i % 2}")
        for i in range(400)
    ]
    actual = extract(
        [(f"http://{host}.net/", html) for host, html, _ in cases],
        shard_bytes=shard_bytes,
    )
    assert sum(text != case[2] for text, case in zip(actual, cases, strict=True)) == 0


def test_ngram_counts_include_shards_where_ngram_is_rare(extract, frame):
    notice = article(999)
    candidate_pages = [
        (i, f"<p>{article(i)}" + f"<p>{notice}" * (i % 2)) for i in range(300)
    ]
    sharded_pages = (
        frame("i long, html string", *candidate_pages)
        .selectExpr("*", "pmod(xxhash64(html), 2)")
        .collect()
    )
    # Exactly half of the pages contain the notice, but only one of those is in the second shard.
    sample_sizes = {(0, 1): 31, (0, 0): 1, (1, 1): 1, (1, 0): 31}
    pages = []
    for stratum, count in sample_sizes.items():
        pages += [
            (i, html) for i, html, shard in sharded_pages if (shard, i % 2) == stratum
        ][:count]
    actual = extract([("http://a.net/", html) for _, html in pages], shard_bytes=1000)
    assert actual == [article(i) for i, _ in pages]


def test_detects_templates_per_site_section(extract):
    cases, story, footer = [], article(800), article(801, 12)
    for n, section in enumerate(["", "de/", "fr/"]):
        notice = article(900 + n)
        for i in range(10 * n, 10 * n + 10):
            cases.append(
                (f"{section}{i}?from=/{i}/", f"<p>{notice}<p>{article(i)}", article(i))
            )
        text_with_quote = f"{article(700 + n, 200)} {notice}"
        cases.append(
            (
                f"{section}quote",
                f"<article>{text_with_quote}</article>",
                text_with_quote,
            )
        )
    cases += [
        (f"mirror/{path}", html, text) for path, html, text in cases if "de/" in path
    ]
    cases += [(f"story/{i}", f"<p>{story} {i}", f"{story} {i}") for i in range(3)]
    pages = [(f"http://a.net/{path}", f"{html}<p>{footer}") for path, html, _ in cases]
    assert (
        sum(text != case[2] for text, case in zip(extract(pages), cases, strict=True))
        == 0
    )


def test_removes_article_boilerplate_but_preserves_duplicates_and_quotes(extract):
    boilerplate = "Please share this story with all of your friends"
    passage = article(500)
    texts = [f"{article(i)} {passage}" if i % 3 else article(i) for i in range(12)]
    pages = [
        ("http://a.net/", f"<article><p>{text}<p>{boilerplate}</article>")
        for text in texts
    ]
    duplicates = [("http://b.net/", f"<p>{passage}")] * 8
    near_duplicates = [
        ("http://c.net/", f"<article>{passage} {i}</article>") for i in range(8)
    ]
    expected = [*texts, *[passage] * 8, *(f"{passage} {i}" for i in range(8))]
    assert extract([*pages, *duplicates, *near_duplicates]) == expected


def test_handles_markup_and_edge_case_pages(extract):
    long_text = article(1, 200_000)
    cases = {
        "<title>t</title><script>a='</p><p>'</script><nav>n</nav><p>p": "p",
        "<p>a &amp;\n b<br>c<b>d</b>": "a & b cd",
        "out<article><header><h1>T</h1></header><p class=ad>x<p>y<form>z</form></article>": "T y",
        "<div class='has-sidebar'><main>m<div id=comments><article>c</article></div></main>": "m",
        "<!-- <p>x --><a title='a > b'>1 < 2</a></div> &lt;b&gt;": "1 < 2 <b>",
        "<aside>s</aside><p hidden>h<footer>only furniture": "",
        "cut <a href='" + "<" * 50_000: "cut",
        f"<p>{long_text}": long_text,
        "": "",
        None: "",
    }
    assert extract([(None, html) for html in cases]) == list(cases.values())


def test_duplicate_rows_and_empty_input(frame):
    assert (
        extract_main_text(
            frame(PAGE_SCHEMA, *[(None, "http://a.net", None)] * 2)
        ).count()
        == 2
    )
    assert extract_main_text(frame(PAGE_SCHEMA)).collect() == []
