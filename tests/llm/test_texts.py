import json

import pytest

from driftline.llm.licenses import SENTENCES, find_licenses, known_sentences
from driftline.llm.pages import best_path, main_text, read_blocks, text_under
from driftline.llm.tool_calls import link_tool_calls


def test_licenses(spark):
    rows = [
        (1, "Some code.\nLicensed under the Apache License, Version 2.0 (the \"License\"); you may not use\nthis file except in compliance with the License.\nYou may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", "x"),
        (2, "Released under the MIT License.\nAll rights reserved.", "x"),
        (3, "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", "x"),
        (4, None, "x"),
        (5, "", None),
        (6, "A permission slip, and nothing licensed.", "x"),
    ]
    found = {r["doc_id"]: (r["licenses"], r["unmatched"]) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string, licenses string")).collect()}
    assert found == {1: (["Apache-2.0"], []), 2: (["All-rights-reserved", "MIT"], []), 3: ([], ["apache-copy"]), 4: ([], []), 5: ([], []), 6: ([], [])}


def test_each_notice_of_a_text_is_read_as_it_is_wrapped(spark):
    gpl = (
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
        "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."
    )
    texts = [f"Released under the MIT License\nAll rights reserved\n\n{gpl}", f"Released under the MIT License\nAll rights reserved\n{gpl}\nSome code"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["sentences"] for r in find_licenses(docs).orderBy("doc_id").collect()] == [["mit-name", "reserved", "gpl-3-later"]] * 2


def test_common_licenses():
    bsd = (
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n"
        "1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the following disclaimer.\n\n"
        "2. Redistributions in binary form must reproduce the above copyright notice,\n   this list of conditions and the following disclaimer in the documentation\n"
        "   and/or other materials provided with the distribution.\n\n"
    )
    names = "3. Neither the name of {} nor the names of its\n   contributors may be used to endorse or promote products derived from\n   this software without specific prior written permission."
    gnu = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."
    three = ["bsd-grant", "bsd-source", "bsd-binary"]
    assert known_sentences(bsd) == three
    # Made-up holders, one of them cut by a line end.
    assert known_sentences(bsd + names.format("the copyright holder")) == [*three, "bsd-names"]
    assert known_sentences(bsd + names.format("Example\n   Works Inc.")) == [*three, "bsd-names"]
    assert known_sentences(gnu.format("Lesser")) == ["lgpl-3-later"]
    assert known_sentences(gnu.format("Affero")) == ["agpl-3-later"]
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/."
    assert known_sentences(mpl) == ["mpl-2-grant", "mpl-copy"]
    isc = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."
    assert known_sentences(f"ISC License\n\n{isc}") == ["isc-name", "isc-grant"]
    assert known_sentences("To the extent possible under law, A. Writer has waived all copyright\nand related or neighboring rights to this work.") == ["cc0-1"]


def test_three_clauses_are_not_reported_as_two(spark):
    text = "\n".join(SENTENCES[name][0].replace("…", "the copyright holder") + "." for name in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"))
    assert find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["licenses"] == ["BSD-3-Clause"]


@pytest.mark.parametrize("most_broadcast", [10, 0])
def test_main_text(spark, most_broadcast):
    story = "<div class='post-{n}'><h1>Title &amp; more</h1><p>First   line\nof {n}, which goes on for a while.</p><p>Second<br>line with <a href='#'>a link</a>.</p></div>"
    frame = "<html><head><title>no</title><style>p {{}}</style></head><body><nav><a>Home</a></nav>{}<div class='comments'><p>{}</p></div><script>if (a < b) x('<p>')</script><footer>Imprint</footer></body></html>"
    rows = [(n, f"http://Host.example/{n}", frame.format(story.format(n=n), "A reader says much more than the story does. " * 20), "x") for n in range(1, 5)]
    rows += [(5, "http://host.example/5", None, "x"), (6, None, "", "x"), (7, None, "just text", "x"), (8, "http://host.example/8", "<div><p>open", "x")]
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), most_broadcast).collect()}
    texts = {n: f"Title & more\nFirst line of {n}, which goes on for a while.\nSecond line with a link." for n in range(1, 5)}
    texts |= {5: "", 6: "", 7: "just text", 8: "open"}
    assert found == {n: (t, len(t)) for n, t in texts.items()}


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'>{}</div>",
    "<form id='aspnetForm'><div>{}</div></form>",
    "<div class='social'>{}</div>",
])
def test_wrappers_of_the_article_stay(page):
    story = "<h1>Title</h1><p>First part.</p><section id='related-work'><h2 id='social-history'>History</h2><p>Second part.</p></section>"
    blocks = read_blocks(f"<body>{page.format(story)}<div class='site-footer'><p>Imprint</p></div><form><p>Search</p></form></body>")
    assert [b.text for b in blocks] == ["Title", "First part.", "History", "Second part."]


@pytest.mark.parametrize("attributes", [
    'style="overflow: hidden"', 'aria-hidden="false"', 'title="A hidden gem"', 'data-id="sidebar"', 'data-role="banner"', "class=it's",
    "data-text='class=\"menu\"'", 'data-hidden', 'alt="a > b"', 'class="post comment-free"', "title = 'role=menu'",
])
def test_only_the_attributes_themselves_count(attributes):
    page = f"<body><div><p {attributes}>One, that's it.</p><p>Two isn't.</p></div><div {attributes}><p>Three</p></div></body>"
    assert [b.text for b in read_blocks(page)] == ["One, that's it.", "Two isn't.", "Three"]


@pytest.mark.parametrize("attributes", [
    "class='reader-comments'", 'class="box user-comments"', "id=article-comments", "class=privacy-notice", "hidden", 'hidden=""', "role=banner", "ROLE = 'Menu'", "class=sideBar",
])
def test_boxes_beside_the_article_go(attributes):
    page = f"<body><div><h1>Title</h1><p>One.</p></div><div {attributes}><p>Other</p></div></body>"
    assert [b.text for b in read_blocks(page)] == ["Title", "One."]


def test_lead_and_sections_without_a_headline():
    body = "<p>A long paragraph of the story.</p>" * 5
    page = f"<body><div class='story'><p class='lead'>Lead.</p><div class='body'>{body}</div><div class='end'><p>End.</p></div></div><div class='other'><p>Other</p></div></body>"
    blocks = read_blocks(page)
    assert text_under(blocks, best_path(blocks)).split("\n") == ["Lead.", *["A long paragraph of the story."] * 5, "End."]


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_headline_lead_and_all_sections_are_kept(tag):
    body = "<p>A long paragraph of the story.</p>" * 5
    page = f"<body><{tag}><h1>Title</h1><p class='lead'>Lead.</p><div class='body'>{body}</div><div class='end'><p>End.</p></div></{tag}><div><p>Other</p></div></body>"
    blocks = read_blocks(page.replace("<div><p>Other", "<div class='other'><p>Other"))
    assert text_under(blocks, best_path(blocks)).split("\n") == ["Title", "Lead.", *["A long paragraph of the story."] * 5, "End."]


@pytest.mark.parametrize("most_calls", [500_000, 3])
def test_tool_calls(spark, most_calls):
    schemas = {"add": {"properties": {"a": {"type": "integer"}}, "required": ["a"]}}
    # Made-up calls: a chain, a circle, a repeated id, and arguments with every kind of fault.
    calls = [
        ("c", "2", "add", '{"a": 2}', ["1"]), ("c", "1", "add", '{"a":1}', ["unknown"]), ("c", "3", "add", "{}", ["2", "1"]),
        ("c", "4", "add", '{"a": 1}', ["5"]), ("c", "5", "add", '{"a": 1}', ["4"]), ("c", "6", "sub", '{"a": 1}', None),
        ("c", "7", "add", "[1", []), ("c", "8", "add", '{"a": true}', []), ("c", "9", "add", '{"a": 1}', []), ("c", "9", "add", '{"a": 1}', []),
        ("c", None, "add", '{"a": 1}', []),
    ]
    results = [("c", str(i), f"é{i}") for i in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)]
    frames = spark.createDataFrame(calls, "conv_id string, call_id string, tool string, arguments string, after array<string>"), spark.createDataFrame(results, "conv_id string, call_id string, content string")
    rows = link_tool_calls(*frames, schemas, most_calls).collect()
    found = {r["call_id"]: (r["level"], r["problem"]) for r in rows}
    assert len(rows) == 12
    assert found == {
        "1": (0, None), "2": (1, None), "3": (2, "missing a"), "4": (None, "circular calls"), "5": (None, "circular calls"), "6": (0, "unknown tool"),
        "7": (0, "arguments are no object"), "8": (0, "a is no integer"), "9": (0, "repeated call id"), None: (None, "no result"), "10": (None, "no call"),
    }
    first = next(r["message"] for r in rows if r["call_id"] == "1")
    assert first == '{"arguments":{"a":1},"id":"1","result":"é1","tool":"add"}' and json.loads(first)
    assert link_tool_calls(frames[0].limit(0), frames[1].limit(0), schemas).isEmpty()


def test_long_chains_are_ordered_at_once(spark):
    # Made-up calls: each builds on the one before.
    calls = spark.range(10_000).selectExpr("'c' conv_id", "string(id) call_id", "'t' tool", "'{}' arguments", "array(string(id - 1)) after")
    results = calls.selectExpr("conv_id", "call_id", "'' content")
    rows = link_tool_calls(calls, results, {"t": {}}).collect()
    assert sorted((r["level"], r["call_id"]) for r in rows) == [(k, str(k)) for k in range(10_000)]
