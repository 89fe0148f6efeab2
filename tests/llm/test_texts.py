"""Fingerprints, personal data, classifiers, pages and archives on small rows. All texts and addresses are made up."""

from __future__ import annotations

import hashlib
import io
import math
import os
import random
import re
import time
import zipfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyflow.llm import benchmark_overlap, main_text, multiset_hash, near_duplicates, personal_data, quality, toxicity, web_archives
from tallyflow.llm.labelled import held_out


def test_fingerprints_ignore_order_and_take_insertions_and_deletions(spark):
    row = ("a. b c.\nd e.\nf", "f\nd e.\na. b c.", "d e.", "a. b c.\nf", None, "")
    hashes = spark.createDataFrame([row], "a string, b string, c string, d string, e string, f string")
    hashes = hashes.select(*[multiset_hash.fingerprint(F.col(c)).alias(c) for c in "abcdef"])
    a, b, c, d, e, f = map(F.col, "abcdef")
    same = [a == b, a != d, multiset_hash.deleted(a, c) == d, multiset_hash.inserted(d, c) == a, e == f]
    assert all(hashes.select(*[x.alias(str(i)) for i, x in enumerate(same)]).first())
    near = hashes.select(multiset_hash.likeness(a, b), multiset_hash.likeness(e, f), multiset_hash.likeness(a, e)).first()
    assert tuple(near) == (1.0, 1.0, 0.0)


def _plain(text: str) -> list:
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(x) for x in m[0] if x.isdigit()][::-1]
        total = sum(x if i % 2 == 0 else x * 2 - 9 * (x > 4) for i, x in enumerate(digits))
        found += [(2, *m.span())] if 13 <= len(digits) <= 19 and total % 10 == 0 else []
    found += [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def test_plain_identifiers_equal_the_patterns():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choices("ab1290..@@+- (_", k=rng.randint(5, 45)))
        assert personal_data.identifiers(text) == _plain(text)


def test_disguised_identifiers_map_back_to_the_text(spark):
    cases = {
        "to john (at) example (dot) com now": ["john (at) example (dot) com"], "jоhn@exаmple.com": ["jоhn@exаmple.com"],
        "plus four nine one five one two three four five": ["plus four nine one five one two three four five"],
        "we met at home. one two three": [], "a@b.com": ["a@b.com"], "": [], None: [], "ａ＠ｂ．org" + " x" * 50_000: ["ａ＠ｂ．org"],
    }
    docs = spark.createDataFrame([(text, "x") for text in cases], "text string, spans string")
    for row in personal_data.find_personal_data(docs).collect():
        assert [row["text"][s["start"] : s["end"]] for s in row["personal_data"]] == cases[row["text"]]
    masked = {r["text"] for r in personal_data.masked(docs).collect()}
    assert "to <email> now" in masked and None in masked and "<phone>" in masked


def test_marginals_equal_all_state_paths():
    rng = np.random.default_rng(1)
    evidence, moves = rng.normal(0, 2, 9), np.exp(rng.normal(0, 1, (2, 2)))
    paths = np.array(np.meshgrid(*[[0, 1]] * 9, indexing="ij")).reshape(9, -1).T
    before = np.concatenate([np.zeros((len(paths), 1), int), paths[:, :-1]], axis=1)
    weight = np.exp(paths @ evidence) * moves[before, paths].prod(axis=1)
    toxic, expected = toxicity.marginals(np.tile(evidence, 2), np.array([0, 9, 9, 18]), moves)
    assert np.allclose(toxic, np.tile((weight @ paths) / weight.sum(), 2))
    assert np.isclose(expected.sum(), 18)


def test_classifiers_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    for run, label, least in ((toxicity.document_toxicity, "toxic", 0.93), (quality.document_quality, "quality", 0.98)):
        labels = spark.read.parquet(f"{folder}/labels.parquet")
        scored = run(spark, folder).where("held_out").join(labels, "doc_id")
        right = F.avg((F.col("predicted") == F.col(label)).cast("int"))
        accuracy, recall = scored.agg(right, F.avg(F.when(F.col(label) == 1, F.col("predicted")))).first()
        assert accuracy >= least and recall >= 0.8


def test_classifiers_without_labels_and_texts(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "a b", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for scored in (quality.score(docs, quality.quality_model(docs, labels)), toxicity.score(docs, toxicity.toxicity_model(docs, labels))):
        assert all(0 <= r["score"] <= 1 for r in scored.collect())
    assert docs.where(held_out("doc_id", 1, 0)).count() == 2


PAGE = """<body class="has-sidebar"><header><h1>Site</h1></header><div class="cookie-notice">We use</div><main>
<article class="post"><h1>A &amp; B %d</h1><p>One<b>two</b> three<br>four %d<p>five <a href="x>y">six</a><aside>no</aside><form>no</form>
<div class="k7">The same on every page</div><script>if(a<b)"</p>"</script></article><section id="comments">bad</section></main>"""


def test_main_text_of_pages(spark):
    rows = [(i, f"http://one.example/{i}", PAGE % (i, i)) for i in range(40)] + [(90, None, None), (91, "x", "<p>x <div>y</div> &nbsp; w")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert got == {i: f"A & B {i} Onetwo three four {i} five six" for i in range(40)} | {90: "", 91: "x y w"}
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_articles_inside_elements_named_for_the_layout_are_kept():
    article = "<article><h2 id='related-work'>Work</h2><p>Some text.</p><div class='share'>Share</div></article>"
    related = "<div class='related'><article>Another</article></div>"
    wrappers = ("<div class='site right-sidebar'>%s</div>", "<div class='container nav-open'>%s</div>",
                "<body class='single comments-open'>%s</body>", "<a>Skip</a><div id='search'><div class='social'>%s</div></div>")
    for wrapper in wrappers:
        assert main_text.main_text(wrapper % (article + related)) == "Work Some text."
    for wrapper in wrappers[:3]:
        assert main_text.main_text(wrapper % "<div>Unmarked text.</div><div class='menu'>Menu</div>") == "Unmarked text."
    assert main_text.main_text(f"<div>Text without a mark.</div>{related}<div class='comments'><article>{'bad ' * 9}</article></div>") == "Text without a mark."
    assert main_text.main_text("<main>Text<article class='comment'>bad</article></main>") == "Text"


def test_article_elements_with_few_texts_stay_on_sites_of_any_size(spark):
    page = "<article><p>Text %d</p><div class='rating'>%d stars</div><div class='note'>Note</div></article>"
    rows = [(i, f"http://one.example/{i}", page % (i, 5 if i % 20 else 4)) for i in range(2000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert got == {i: f"Text {i} {5 if i % 20 else 4} stars" for i in range(2000)}


def test_archives_give_back_every_page(spark, scratch):
    long = "é" * 200
    rows = [(3, "u", long), (1, None, long), (2, "a b", "short"), (4, "u", "short"), (5, "u", None), (1, None, long), (None, "u", long)]
    folder = os.path.join(scratch, "packages")
    web_archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, package_bytes=300)
    got = web_archives.read_archives(spark, folder)
    found = sorted((r["record_id"], r["record_type"], r["refers_to"] or "", r["payload_bytes"], r["payload_digest"][7:]) for r in got.collect())
    want = [(page, "revisit" if page not in (1, 2, 4, 5) else "response", text or "") for page, _, text in rows]
    assert found == sorted(
        (f"urn:page:{page or ''}", kind, "urn:page:1" if kind == "revisit" else "", len(text.encode()), hashlib.sha256(text.encode()).hexdigest())
        for page, kind, text in want
    )


def test_zip64_directories_are_read():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        with package.open("archive/a.warc", "w", force_zip64=True) as member:
            member.write(b"first")
        package.writestr("other", b"second")
    data = out.getvalue()
    # A ZIP64 end record and its locator put in front of the plain end record, whose own fields then say "see there".
    at = data.rindex(b"PK\5\6")
    size, start = (int.from_bytes(data[at + i : at + i + 4], "little") for i in (12, 16))
    end64 = b"PK\6\6" + (44).to_bytes(8, "little") + bytes(28) + size.to_bytes(8, "little") + start.to_bytes(8, "little")
    locator = b"PK\6\7" + bytes(4) + at.to_bytes(8, "little") + (1).to_bytes(4, "little")
    wide = data[:at] + end64 + locator + data[at : at + 12] + b"\xff" * 8 + data[at + 20 :]
    for whole in (data, wide):
        members = web_archives.stored_members(io.BytesIO(whole))
        assert {name: whole[a : a + n] for name, (a, n) in members.items()} == {"archive/a.warc": b"first", "other": b"second"}


def _brute_likeness(a: str, b: str) -> float:
    """Cosine of two texts' counts of runs of words."""
    first, second = (Counter(x for x in re.split(multiset_hash.RUN_ENDS, text) if x) for text in (a, b))
    size = (sum(n * n for n in first.values()) * sum(n * n for n in second.values())) ** 0.5
    return sum(n * second[x] for x, n in first.items()) / size


def test_likeness_of_texts_without_sentence_marks(spark):
    rng = random.Random(12)

    def words(n: int, letters: str = "aeioubcdlmnrst") -> list[str]:
        return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n)]

    chinese = "".join(rng.choices([*map(chr, range(0x4E00, 0x4F00)), *"的了是，。" * 9], k=1200))
    texts = [" ".join(words(600)), ", ".join(words(300)), "\n".join(words(300)), chinese]
    others = [" ".join(words(600)), ", ".join(words(300)), "\n".join(words(300)), chinese[::-1]]
    rows = [(a, a[: len(a) // 2] + b[: len(b) // 2], b) for a, b in zip(texts, others)]
    found = spark.createDataFrame(rows, "own string, edited string, other string")
    for row in found.select("*", *[
        multiset_hash.likeness(multiset_hash.fingerprint(F.col("own")), multiset_hash.fingerprint(F.col(x))).alias(f"near_{x}") for x in ("edited", "other")
    ]).collect():
        assert 0.25 < row["near_edited"] < 0.8
        for other in ("edited", "other"):
            assert abs(row[f"near_{other}"] - _brute_likeness(row["own"], row[other])) < 0.3


def test_addresses_disguised_in_part_are_masked_whole(spark):
    # The first "o" is a Cyrillic letter.
    assert personal_data.mask("to jоhn@example.com now") == "to <email> now"
    plain = "mail a.b@example.com or +1 (555) 010-9999, 10.0.0.1"
    assert personal_data.mask(plain) == "mail <email> or <phone>, <ip>"
    docs = spark.createDataFrame([("a@b.com", "x", "y"), (None, "x", None)], "text string, _spans string, _id string")
    assert {tuple(r) for r in personal_data.masked(docs).collect()} == {("<email>", "x", "y"), (None, "x", None)}


def test_masking_takes_time_in_proportion_to_the_text():
    def seconds(addresses: int) -> float:
        text = "write to someone@example.com today " * addresses
        start = time.perf_counter()
        assert personal_data.mask(text).count("<email>") == addresses
        return time.perf_counter() - start

    seconds(1000)
    assert min(seconds(64_000) for _ in range(3)) < 6 * min(seconds(16_000) for _ in range(3)) + 0.1


def test_columns_named_like_helpers_are_kept(spark):
    row = ("the same words again and again for a text that is long enough", 1, "a", "b", "c", "d")
    docs = spark.createDataFrame([row], "text string, doc_id long, _id string, _hash string, _score string, id string")
    benchmark = spark.createDataFrame([(1, "nothing of that stands in this other item at all")], "item_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    stages = (near_duplicates.one_of_each(docs), benchmark_overlap.without_benchmark(docs, benchmark), quality.accepted(docs, quality.quality_model(docs, labels)))
    for kept in stages:
        assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [row]


def test_packages_are_read_by_several_tasks_and_compressed_ones_reported(spark, scratch):
    folder = os.path.join(scratch, "many-packages")
    rng = random.Random(3)
    pages = spark.createDataFrame([(i, "u", "".join(rng.choices("abcdefgh", k=3000))) for i in range(400)], "page_id long, url string, html string")
    web_archives.write_archives(pages, folder, package_bytes=20_000)
    read = web_archives.read_archives(spark, folder)
    assert read.count() == 400 and read.select(F.spark_partition_id()).distinct().count() > 1
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("archive/data.warc", "x" * 1000)
    with pytest.raises(ValueError, match="data.warc is compressed"):
        web_archives.stored_members(out)


@pytest.mark.parametrize("size", [6, 60, 600])
def test_menus_and_footers_without_telling_names_go_on_sites_of_any_size(spark, size):
    page = ("<body><div class='a1'><div>Home</div><div>Products</div></div><div class='b2'><h1>Title %d</h1><p>Body text %d</p></div>"
            "<div class='c3'><p>Made by somebody</p></div></body>")
    rows = [(i, f"http://plain.example/{i}", page % (i, i), "x") for i in range(size)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, site string")
    got = main_text.extract_main_text(pages)
    assert got.columns == ["page_id", "url", "html", "site", "text"]
    assert {r["page_id"]: r["text"] for r in got.collect()} == {i: f"Title {i} Body text {i}" for i in range(size)}


def test_importance_is_the_entropy_of_texts_and_layouts(spark):
    rng = random.Random(2)
    texts = [rng.choice("aaab") for _ in range(50)]
    layouts = [rng.choice(["<p>%s</p>", "<ul><li>%s</ul>"]) for _ in range(50)]
    pages = spark.createDataFrame([("s", "<div>" + layout % text + "</div>") for text, layout in zip(texts, layouts)], "site string, html string")

    def bits(values: list) -> float:
        return -sum(n / len(values) * math.log2(n / len(values)) for n in Counter(values).values())

    tree = {round(r["importance"], 9) for r in main_text.style_tree(pages).where("pages = 50").collect()}
    assert tree == {round(bits([*texts, "another"]) + bits(layouts), 9)}


def test_large_sites_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(main_text, "PART_PAGES", 10)
    rows = [(i, f"http://one.example/{i}", PAGE % (i, i)) for i in range(95)] + [(200, "http://two.example", "<p>x</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert got == {i: f"A & B {i} Onetwo three four {i} five six" for i in range(95)} | {200: "x"}
