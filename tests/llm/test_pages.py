"""Main texts and archives of web pages. All pages are made up for the tests."""

import hashlib
import json
import zipfile

import pyarrow as pa

from tidewater.llm import html, warc

PAGE = """<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice"><p>We use cookies on this site to serve you better every single day.</p></div>
<article><header><h1>High &amp; low</h1></header><p>The river  rose<br>again.<p>It fell on Monday.</article>
<div id="comments"><p>I think that this is a really good article, thank you for it.</p></div>
<form><p>Sign up</p></form><footer>Imprint</footer></body>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in html.extracted(pages).collect()}
    text = "High & low\n\nThe river rose again.\n\nIt fell on Monday."
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


def test_wrappers_do_not_mark_the_page(spark):
    text = "The river rose by two metres in the night and the bridge at the mill was closed to all traffic."
    parts = f"<nav><a href=/>Home</a></nav><h1>Flood</h1><p>{text}</p><p>{text}</p><div class=comments><p>Well written, thank you.</p></div>"
    want = f"Flood\n\n{text}\n\n{text}"
    bodies = [
        (f"<form id=aspnetForm>{parts}</form>", want), (f"<div class='layout has-sidebar'>{parts}</div>", want),
        (f"<div class='page sidebar'>{parts}</div>", want),
        (f"<form><article><p>{text}</p></article><footer>Imprint</footer></form>", text),
        (f"<div id=modal-root><main><p>{text}</p></main></div>", text),
        (f"<article><p>{text}</p></article><div id=comments><article class=comment><p>{text}</p></article></div>", text),
        (f"<div class=widget><p>{text * 10}</p></div>", text * 10)]
    pages = spark.createDataFrame([(i, "u", f"<html><body>{b}</body></html>") for i, (b, _) in enumerate(bodies)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html.extracted(pages).collect()} == {i: t for i, (_, t) in enumerate(bodies)}


def test_archives_round_trip(spark):
    long = "ä" * 80
    rows = [(5, "u", long), (3, "v w", long), (9, None, long), (1, "x", "short"), (2, "x", "short"), (4, "y", None)]
    got = warc.archived(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    want = {(i, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
             "revisit" if i in (5, 9) else "response", 3 if i in (5, 9) else None, True) for i, _, h in rows}
    assert {tuple(r) for r in got} == want and len(got) == len(rows)


def test_damaged_payloads_show_in_the_result(tmp_path):
    """The record is damaged on purpose: its payload isn't the one that its digest was taken of."""
    data = warc.record(1, "u", b"damaged", hashlib.sha256(b"original").hexdigest(), None, "1970-01-01T00:00:00Z")
    path = tmp_path / "a.wacz"
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr(warc.RECORDS, data)
        archive.writestr(warc.INDEX, json.dumps({"page_id": 1, "offset": 0, "length": len(data), "refers_to": None}) + "\n")
    (got,) = next(warc._read([pa.RecordBatch.from_pydict({"path": [path.as_uri()], "start": [0]})])).to_pylist()
    assert (got["payload_bytes"], got["payload_digest"], got["intact"]) == (7, hashlib.sha256(b"damaged").hexdigest(), False)


def test_directory_with_zip64_fields(tmp_path):
    path = str(tmp_path / "a.zip")
    with zipfile.ZipFile(path, "w") as archive:
        with archive.open("one", "w", force_zip64=True) as member:
            member.write(b"first")
        archive.writestr("two", b"second")
    members = warc.StoredZip(path)
    assert [members.read(*members.member(n)) for n in ("one", "two")] == [b"first", b"second"]
    assert warc.StoredZip._zip64(b"\x01\x00\x08\x00" + (2**33).to_bytes(8, "little"), 5, 6, 0xFFFFFFFF) == [5, 6, 2**33]


def test_broken_markup():
    text = "The river rose by two metres in the night and the bridge at the mill was closed to all traffic."
    pages = {
        f"<p>{text}<![foo bar]><p>{text}": [(text, False), (text, False)],
        f"<title>T</title><p>{text}": [(text, False)],
        f"<head><title>T</title><meta charset=utf-8><h1>Flood</h1><p>{text}": [("Flood", False), (text, False)],
        f"<p class=advert>Buy now<p>{text}": [("Buy now", True), (text, False)],
        f"<ul><li class=advert>Buy now<ul><li>More</ul><li>{text}</ul>": [("Buy now", True), ("More", True), (text, False)],
        f"<table><tr><td class=advert>Buy now<td>{text}<tr><td>{text}</table>": [("Buy now", True), (text, False), (text, False)],
        f"<p class=advert>Buy <b>now<div>{text}</div></b>": [("Buy now", True), (text, False)],
    }
    assert {page: [(b[0], b[3]) for b in html.Blocks(page).blocks] for page in pages} == pages


def test_unclosed_tags_take_time_in_proportion():
    import time

    def seconds(n):
        start = time.process_time()
        assert len(html.Blocks("<table><tr>" + "<td>cell" * n + "<div><b>x" * n).blocks) == 2 * n
        return time.process_time() - start

    seconds(100)
    assert seconds(20_000) < 30 * max(0.05, seconds(2_000))


def test_page_texts_of_repeated_rows_and_other_columns(spark):
    rows = [(1, "u", "<p>Only a few words here", "x", 5)] * 2
    got = html.extracted(spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int"))
    assert [tuple(r) for r in got.collect()] == [(1, "u", "Only a few words here", 21)] * 2
    assert html.extracted(got.select("page_id", "url", got.text.alias("html")).limit(0)).count() == 0
