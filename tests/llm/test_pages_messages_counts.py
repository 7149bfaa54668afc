"""Page texts, conversations and token totals on small made-up inputs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import tiktoken
from pyspark.sql import functions as F

from rowform.llm import token_counts
from rowform.llm.html_text import PARSED, extract_main_text, parse_page, site_templates
from rowform.llm.quotations import link_conversations
from rowform.llm.token_counts import PIECES, commit_batch, count_tokens, token_totals
from rowform.sources.workspace import run_folder


def main_blocks(page: str) -> list[str]:
    return parse_page(page)["text"].splitlines()


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title></head><body><nav><a>menu</a></nav><div class="cookie-notice">ok?</div>
      <article><h1>A &amp; B</h1><p>one\n <b>two<br>three<p>four<script>x("</p>")</script><ul><li>a<li>b</ul>
      <section id=comments><p>first!</p></section></article><footer>f</footer>"""
    assert main_blocks(page) == ["A & B", "one two three", "four", "a", "b"]
    assert main_blocks("<p>no article <td>cell") == ["no article", "cell"]


def test_elements_around_the_whole_page_are_kept():
    inner = """<nav>menu</nav><input value=x><select><option>a</select>{}<div class=sidebar><article>teaser</article></div>
      <div id=comments><article>a comment that is longer than the text</article></div><footer>f</footer>"""
    article = inner.format("<article><h1>Title</h1><p>The text.</p><form>Subscribe</form></article>")
    for page in (
        f"<body><form id=all>{article}</form>", f"<body><a>Skip</a><div class='page header-fixed'><form>{article}</form></div>",
        f"<body><div id=nav-open>{article.replace('article', 'main', 2)}</div>", f"<head><title>T</title><body>{article}",
        f"<div class=comments-on><main>{article}</main></div>", "<body><nav>menu</nav><form><h1>Title</h1><p>The text.</p><div class=sidebar>s</div></form>",
    ):
        assert main_blocks(page) == ["Title", "The text."], page
    assert main_blocks(f"<body><p>Text.</p>{inner.format('')}") == ["Text."]
    assert main_blocks("<body><nav>menu</nav><footer>f</footer>") == []


def test_subtrees_on_many_pages_of_a_host_are_deleted(spark):
    page = lambda i: f"<body><div><p>Our site</p><p>since 1999</p></div><div><p>story {i}</p></div></body>"
    rows = [(i, f"http://a.example/{i}", page(i), "t") for i in range(8)] + [(8, "http://b.example/", page(8), "t"), (9, None, None, "t")]
    texts = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert texts == {i: f"story {i}" for i in range(8)} | {8: "Our site\nsince 1999\nstory 8", 9: ""}


def test_removed_parts_match_a_plain_count_per_host(spark):
    rng = random.Random(6)
    parts = [f"part {i}" for i in range(12)]  # made-up page parts, some on many pages of a host
    rows = []
    for i in range(150):
        held = [p for k, p in enumerate(parts) if rng.random() < 0.9 / (k + 1)]
        rows.append((i, f"https://h{i % 3}.example/{i}", held, f"own text {i}"))
    counts = Counter((url.split("/")[2], p) for _, url, held, _ in rows for p in held)
    expected = {i: "\n".join([*(p for p in held if counts[url.split("/")[2], p] < 5), own]) for i, url, held, own in rows}
    html = [(i, url, "".join(f"<div>{p}</div>" for p in held) + f"<p>{own}") for i, url, held, own in rows]
    pages = spark.createDataFrame([*html, html[0]], "page_id long, url string, html string").withColumns({c: F.lit("x") for c in ("row", "gone", "host", "blocks")})
    found = extract_main_text(pages).collect()
    assert len(found) == 151 and {r["page_id"]: r["text"] for r in found} == expected


def test_menus_and_footers_are_counted_as_templates(spark):
    # Made-up pages: four menus and three footers shared over two hosts, with some stories repeated.
    rng = random.Random(3)
    pages = []
    for i in range(120):
        menu, foot, story = rng.randrange(4), rng.randrange(3), rng.randrange(60)
        html = f"<body><nav><ul><li>menu {menu}<li>home</ul></nav><article><h1>story</h1><p>story {story}</article><footer>site {foot}</footer>"
        pages.append((f"h{i % 2}", story, parse_page(html)))
    holders = defaultdict(set)
    for host, story, page in pages:
        for subtree in page["subtrees"]:
            holders[host, subtree["hash"]].add(story)
    expected = {key for key, stories in holders.items() if len(stories) >= 12}
    parsed = spark.createDataFrame([(host, page["text"], page["subtrees"]) for host, _, page in pages], f"host string, {PARSED}")
    found = {tuple(r) for r in site_templates(parsed, 12, 0.01, 500).collect()}
    assert found == expected and 0 < len(found) < len(holders)


def test_a_subtree_on_many_pages_is_template_on_hosts_of_any_size(spark):
    notice = F.when(F.col("id") < 600, F.lit("<div>a notice</div>")).otherwise("")
    html = F.concat(notice, F.lit("<div><p>story "), "id", F.lit("</p></div>"))
    pages = spark.range(1000).select(F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"), html.alias("html"))
    # A share of one stands for a host so large that its share is never reached.
    assert extract_main_text(pages, share=1.0).where("text LIKE '%notice%'").count() == 0


def test_replies_are_linked_to_the_latest_message_they_quote(spark):
    # Invented mail for this test.
    mail = [
        (7, 10, "Shall we meet\non Monday?"), (3, 20, "Shall we meet\non Monday?"),
        (5, 30, "Yes.\n\nOn Monday, Ann wrote:\n> shall we meet on\n> Monday?"),
        (9, 40, "Good!\n\n> Yes.\n>\n>> Shall we meet on Monday?"), (1, 50, "> nobody wrote this\nHello"), (2, None, None), (None, 60, "> Yes."),
        (20, 70, "It rains. The train was late again! We wait."), (21, 80, "> The train was\n> late again!\nAs ever."),
    ]
    messages = spark.createDataFrame(mail, "message_id long, s long, text string").withColumn("sent", F.timestamp_seconds("s"))
    # Columns with names that the job uses itself.
    messages = messages.select("*", *[F.lit(1).alias(c) for c in ("own", "passages", "message", "parsed", "root", "conversation", "conversation_id")])
    found = {r["message_id"]: (r["conversation_id"], r["parent_id"], r["text"]) for r in link_conversations(messages).collect()}
    assert found == {
        7: (7, None, "Shall we meet\non Monday?"), 3: (3, None, "Shall we meet\non Monday?"), 5: (3, 3, "Yes."), 9: (3, 5, "Good!"),
        1: (1, None, "Hello"), 2: (2, None, ""), None: (None, None, ""),
        20: (20, None, "It rains. The train was late again! We wait."), 21: (20, 20, "As ever."),
    }
    assert link_conversations(messages.limit(0)).count() == 0


def test_very_long_white_space_is_counted(monkeypatch):
    ranks = {bytes([i]): i for i in range(256)} | {b" " * 2: 256, b" " * 4: 257, b" a": 258}
    encoding = tiktoken.Encoding("spaces", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    assert count_tokens(encoding, "a" + " " * 1_000_001 + "a") == 1 + 250_000 + 1
    texts = ["  ", "a   a", "a \n\t a", "   !", "a    ", " \u3000\u3000 é", "\x1c\x1c\x1c a", ""]
    expected = [len(encoding.encode_ordinary(t)) for t in texts]
    monkeypatch.setattr(token_counts, "LONG_SPACE", re.compile(token_counts.LONG_SPACE.pattern.replace("10000", "2")))
    assert [count_tokens(encoding, t) for t in texts] == expected


def test_totals_follow_inserts_revisions_and_deletions_once(spark):
    ledger = run_folder(spark, "ledger-test")
    count = lambda text: F.coalesce(F.length(text), F.lit(0)).cast("long")
    batch = lambda *rows: spark.createDataFrame(rows, "doc_id long, source string, lang string, text string, deleted boolean")
    first = batch((1, "a", "en", "xxx", False), (2, "a", "en", "xx", None), (3, None, None, None, False), (None, "a", "en", "x", False))
    second = batch((1, "b", "en", "xxxx", False), (2, "a", "en", None, True), (8, "a", "en", None, True))
    totals = lambda: {(r["source"], r["tokenizer"]): (r["documents"], r["tokens"]) for r in token_totals(spark, ledger).collect()}
    assert totals() == {}
    commit_batch(ledger, 1, first, count, "v1")
    assert totals() == {("a", "v1"): (2, 5), (None, "v1"): (1, 0)}
    for _ in range(2):
        commit_batch(ledger, 2, second, count, "v1")
        assert totals() == {("b", "v1"): (1, 4), (None, "v1"): (1, 0)}
    commit_batch(ledger, 3, batch((1, "b", "en", "xxxx", False)), lambda text: 2 * count(text), "v2")
    assert totals()[("b", "v2")] == (1, 8) and totals()[("b", "v1")] == (1, 4)
