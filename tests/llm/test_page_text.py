"""How pages with forgotten, stray and very many tags are read."""

import time

import pytest

from tidemark.llm import page_text


def blocks(html):
    return [p for x in page_text.parsed(html) for p in x.parts if isinstance(p, str)]


@pytest.mark.parametrize("html, expected", [
    ("<div><p>One.</p><button>Buy</div><p>Two.</p>", ["Two.", "One."]),
    ("<p>One <button><div>Buy</div></button> two.</p>", ["One two."]),
    ("<div><select><option>a<option>b</select>One.</div>", ["One."]),
    ("<button>a<button>b</button>One.", ["One."]),
    ("<svg><title>x</title><path></svg>One.", ["One."]),
    ("<p>One.</p><head><p>Two.</p>", ["One.", "Two."]),
    ("<ul><li>One.<li>Two.<ul><li>Three.</ul></ul>", ["One.", "Two.", "Three."]),
])
def test_forgotten_and_stray_tags_hide_nothing(html, expected):
    assert blocks(html) == expected


@pytest.mark.parametrize("html", ["<div>" * 100_000, "<head>" * 100_000, "<li><ul>" + "<div>" * 50_000 + "<li></li>" * 50_000])
def test_very_deep_pages_take_seconds(html):
    start = time.monotonic()
    elements = page_text.parsed(html + "One.")
    assert len(page_text.features(elements)) == len(elements)
    assert blocks(html + "One.") == ["One."] and time.monotonic() - start < 60
