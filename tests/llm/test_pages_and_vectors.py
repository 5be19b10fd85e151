"""Web pages, archives and embeddings on small made-up rows."""

import hashlib
import math

import numpy as np
import pytest

from tradewatch.llm import html_content, vector_duplicates, web_archive

PAGE = """<html><head><title>T</title><script>if (a<b) "</p>"</script></head><body><div id=menu><a>Home</a> <a>News</a></div>
<div class="text"><h1>A&nbsp;title</h1><p>First   paragraph, with some text &amp; more, as usual.<p>Short.<p>Last paragraph, with <b>bold</b> text, again, at length.</div>
<div class="comments"><p>A reader's comment, long, with commas, and quite a few words.</p></div><footer>Foot</footer>"""


def test_main_text_leaves_out_everything_around_it():
    assert html_content.main_text(PAGE).split("\n") == [
        "A title", "First paragraph, with some text & more, as usual.", "Short.", "Last paragraph, with bold text, again, at length."
    ]
    assert [html_content.main_text(t) for t in (None, "", "<p> </p>", "plain")] == ["", "", "", "plain"]


STORY = "<h1>Title</h1><p>A first long paragraph, with commas, and more.</p><p>A second long paragraph, with commas, again.</p>"
STORY_TEXT = ["Title", "A first long paragraph, with commas, and more.", "A second long paragraph, with commas, again."]


@pytest.mark.parametrize("page", [
    f"<div class='content-sidebar-wrap'><article>{STORY}</article><div class='sidebar'>Beside</div></div>",
    f"<div class='has-sidebar'><div>{STORY}</div><div class='comments'><p>A comment, at length.</p></div></div>",
    f"<form><nav>Menu</nav><div>{STORY}</div></form>",
    f"<main><article>{STORY}</article><div id='comments'><article class='comment-body'>{'A long comment, with commas. ' * 20}</article></div></main>",
])
def test_asides_around_the_main_text_do_not_hide_it(page):
    assert html_content.main_text(page).split("\n") == STORY_TEXT


def test_link_targets_inside_an_article_are_no_asides():
    more = "<h2 id='side-effects'>Effects</h2><p>Few.</p><section id='related-work'><h2>Work</h2><p>Some.</p></section><div class='related-posts'>Other</div>"
    assert html_content.main_text(f"<article>{STORY}{more}</article>").split("\n") == [*STORY_TEXT, "Effects", "Few.", "Work", "Some."]


@pytest.mark.parametrize("around", ["{}", "<div>{}</div>", "<div class='page'><div>{}</div></div>", "<table><tr><td>{}</td></tr></table>"])
@pytest.mark.parametrize("end", ["<ul><li>One<li>Two</ul>", "<table><tr><td>One</td><td>Two</td></tr></table>", "<pre>One</pre><blockquote>Two</blockquote>"])
def test_short_parts_at_both_ends_stay_without_an_article_element(around, end):
    long = "<p>A long paragraph, with commas, and quite a few words, as usual.</p>"
    page = "<body><div class='menu'><a>Home</a></div>" + around.format(f"<h1>Title</h1>{end}{long * 5}{end}") + "<footer>Foot</footer>"
    assert html_content.main_text(page).split("\n") == ["Title", "One", "Two", *["A long paragraph, with commas, and quite a few words, as usual."] * 5, "One", "Two"]


def test_one_long_paragraph_does_not_stand_for_the_whole_text():
    page = f"<div><h1>Title</h1><p>{'Many words, with commas. ' * 40}</p><ul><li>One</ul></div><div><a>Home</a> <a>News</a></div>"
    assert [line[:10] for line in html_content.main_text(page).split("\n")] == ["Title", "Many words", "One"]


def test_a_short_opening_part_of_its_own_stays():
    opening = "<div><p>An opening paragraph, with commas, and quite a few words.</p></div>"
    page = f"<div class='menu'>Menu</div><div>{opening}<div>{'<p>A paragraph, with commas, and quite a few words, as usual.</p>' * 20}</div></div>"
    assert len(html_content.main_text(page).split("\n")) == 21


@pytest.mark.parametrize("wrap", ["<div class='story'>{}</div>", "{}"])
def test_a_note_on_the_author_does_not_replace_many_short_paragraphs(wrap):
    lines = [f"Short line {i}, told well." for i in range(12)]
    note = "<section><h3>About the author</h3><p>" + "Jo Writer lives by the sea, with two cats. " * 5 + "</p></section>"
    body = wrap.format("".join(f"<p>{line}</p>" for line in lines))
    assert html_content.main_text(f"<html><body>{body}{note}</body></html>") == "\n".join(lines)


def test_unlisted_asides_inside_an_article_go_by_their_ratio():
    lines = [f"Section {i}: the committee met again, and it discussed the budget at length, with care." for i in range(6)]
    asides = ("<div class='adbox'>Buy now! Cheap boots.</div><section id='discussion'><div><b>Ann</b><p>Nice read!</p></div><div><b>Bob</b><p>I disagree.</p></div></section>"
              "<div class='mailing-list'>Get our letters.</div>")
    table = "<div class='numbers'><table><tr><td>1</td><td>2</td></tr></table></div>"
    page = f"<article><div class='lead'>In short</div>{''.join(f'<p>{line}</p>' for line in lines)}{table}{asides}</article>"
    assert html_content.main_text(page).split("\n") == ["In short", *lines, "1", "2"]


def test_the_dictionary_sample_does_not_grow_with_the_tasks(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(web_archive, "train_dictionary", lambda payloads: seen.append(len(payloads)) or b"")
    pages = spark.range(6_000).selectExpr("id as page_id", "'u' as url", "concat('page ', id) as html").unionAll(
        spark.createDataFrame([(None, "u", "no id")], "page_id long, url string, html string"))
    for tasks in (1, 40):
        folder = web_archive.archive_folder(spark)
        archives = web_archive.write_archives(pages.repartition(tasks), folder, max_samples=100)
        assert web_archive.read_archives(spark, archives, folder).count() == 6_000
    assert all(50 < n < 160 for n in seen)


def test_archives_round_trip_with_revisits(spark):
    long = "<p>é" + "x" * 1000
    rows = [(1, "http://a.example/", long), (2, None, long), (3, "http://b.example/ c", None), (4, "u", "short"), (5, "u", "short"), (6, "", long + "y")]
    folder = web_archive.archive_folder(spark)
    archives = web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = {r["page_id"]: r for r in web_archive.read_archives(spark, archives, folder).collect()}
    assert {i: r["refers_to"] for i, r in found.items()} == {1: 2, 2: None, 3: None, 4: None, 5: None, 6: None}
    for page, _, html in rows:
        data = (html or "").encode()
        assert (found[page]["payload_bytes"], found[page]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert found[page]["payload"] == (None if page == 1 else data)


def test_broken_records_are_refused():
    record = web_archive.write_record(1, "u", b"payload")
    assert web_archive.parse_record(record)["payload"] == b"payload"
    for broken in (record[:-5], record.replace(b"payload", b"Payload"), record.replace(b"WARC/1.1", b"HTTP/1.1"), b""):
        with pytest.raises(web_archive.ArchiveError):
            web_archive.parse_record(broken)
    with pytest.raises(web_archive.ArchiveError):
        list(web_archive.read_archive(b"no dictionary"))


def test_vector_groups_match_brute_force(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(40, 16))
    table = np.concatenate([centres + random.normal(size=centres.shape) * s for s in (0.0, 0.1, 0.3, 0.5)] + [centres[:1]] * 70)
    odd = [None, [], [0.0] * 16, [math.nan] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    vectors = [*map(list, table.tolist()), *odd]
    found = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    label = np.arange(len(table))
    for _ in table:
        label = np.array([label[row].min() for row in close])
    found = sorted(found)
    assert [r["n_links"] for r in found] == [*(close.sum(axis=1) - 1), *[0] * len(odd)]
    assert [r["component_id"] for r in found] == [*label, *range(len(table), len(vectors))]
