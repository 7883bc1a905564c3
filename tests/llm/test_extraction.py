"""Tests for main text extraction. All pages are synthetic."""

import re

import pytest

from loadwright.frames import create_small_dataframe
from loadwright.llm.extraction import extract_main_text, main_text
from tests.support import assert_same_rows, get_physical_plan

FIRST_PARAGRAPH = (
    "The ferry left at dawn, heavy with crates, and reached the island before noon. "
    * 3
)
SECOND_PARAGRAPH = (
    "Nobody met it; the harbour, for once, lay quiet under the rain. " * 3
)
ASIDE = "Readers also liked this, and that, and a third story about boats."
BODY = f"<h1>A crossing</h1><p>{FIRST_PARAGRAPH}</p><h2>Later</h2><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
ARTICLE = "\n".join(
    ["A crossing", FIRST_PARAGRAPH.strip(), "Later", SECOND_PARAGRAPH.strip(), "End."]
)
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(30)) + "</ul>"
)

LAYOUTS = {
    "semantic tags": (
        f"<head><title>T</title><style>p{{}}</style><script>s='</p>'</script></head><body>"
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}"
        f"<footer>{ASIDE}</footer></article><aside><article><p>{ASIDE}</article></aside></main>"
        f"<form><label>{ASIDE}</label><button>Go</button></form><footer>{ASIDE}</footer>"
    ),
    "named boxes": (
        f'<div class="has-sidebar"><div id="cookieNotice"><p>{ASIDE}</p></div>'
        f'<div class="post">{BODY}<div class="ad-slot">{ASIDE}</div></div>'
        f'<div class="comments">{f"<div><p>{FIRST_PARAGRAPH * 3}</p></div>" * 9}</div></div>'
    ),
    "nameless boxes": (
        f'<div class="a"><div class="b">{LINKS}</div><div class="c"><p>{ASIDE}</p></div>'
        f'<div class="d">{BODY}{LINKS}</div>'
        f'<div class="e">{f"<div><b>Kim</b><p>{ASIDE}</p></div>" * 6}</div></div><div>{ASIDE}</div>'
    ),
    "long nameless comments": (
        f'<div class="a"><div class="b">{BODY.replace("</h1>", "</h1><div>")}</div></div>'
        f'<div class="c">{f"<div><b>Kim</b><p>{FIRST_PARAGRAPH}</p></div>" * 40}</div></div>'
    ),
    "boxed paragraphs": (
        f'<div>{LINKS}</div><div class="a">{re.sub("(<p>.*?</p>)", r"<div>\1</div>", BODY)}</div>'
        f'<div class="b"><p>{ASIDE}</p></div>'
    ),
    "table": f'<table><tr><td class="l">{LINKS}<td class="m">{BODY}<td class="r">{ASIDE}</table>',
    "page-wide form": f"<form><div>{LINKS}</div><div class='x'>{BODY}</div></form>",
    "misnamed wrapper": f'<div class="content-sidebar"><main>{BODY}</main><aside>{ASIDE}</div>',
    "hidden parts": f'{BODY}<p hidden>{FIRST_PARAGRAPH}</p><div style="display: none">{FIRST_PARAGRAPH}</div><!--x-->',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


def test_preserves_text_in_lists_tables_and_inline_markup():
    html = (
        f"<div><p>{FIRST_PARAGRAPH}<p>Fish &amp; chips&#33;\n  <b>bo<i>ld</i></b> <a href=x>link</a><br>next"
        "<ul><li>one<li>two</ul><table><tr><td>3<td>4</table><blockquote>Said.</blockquote></div>"
    )
    expected_blocks = [
        FIRST_PARAGRAPH.strip(),
        "Fish & chips! bold link",
        "next",
        "one",
        "two",
        "3",
        "4",
        "Said.",
    ]
    assert main_text(html).split("\n") == expected_blocks


@pytest.mark.parametrize(
    "html, text",
    [
        ("Bare text.", "Bare text."),
        (f"<nav>{LINKS}</nav><article></article><footer>{ASIDE}</footer>", ""),
        ("</div></p><![odd]><p><b>Open.<br><p>Next.</i></p><a href='", "Open.\nNext."),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\N{REPLACEMENT CHARACTER}"),
        ("<div>" * 20_000 + "Deep.", "Deep."),
        ("<div class=a>Tie.</div><div class=b>Too.</div>", "Tie.\nToo."),
    ],
    ids=["no markup", "no article", "broken", "long references", "deep", "tied paths"],
)
def test_handles_html_edge_cases(html, text):
    assert main_text(html) == text


def test_extracts_full_text_for_every_row_without_shuffle(spark):
    text_by_html = {
        None: "",
        "": "",
        BODY: ARTICLE,
        BODY * 6000: "\n".join([ARTICLE] * 6000),
    }
    df = create_small_dataframe(
        spark, [(html, 0) for html in [*text_by_html, BODY]], "html string, text int"
    )
    extracted_df = extract_main_text(df)
    assert_same_rows(extracted_df, [*text_by_html.items(), (BODY, ARTICLE)])
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert extract_main_text(df.limit(0)).collect() == []
