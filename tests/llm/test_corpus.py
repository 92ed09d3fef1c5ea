"""Page text, mixing, near duplicates, decontamination, token files, fingerprints and archives.

Pages, questions and records written here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelbeat import tables
from reelbeat.llm import archive, decontamination, encoding, idcoder, mixing, setjoin, syncmers, webpage

PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header><h1>Site</h1></header>
<nav><a href="/">Home</a></nav><div id="wrap"><div class="content"><h2>Title</h2><p>One, two,
  three &amp; four &#233;.<p>Second <b>bold</b> para<br>line<ul><li>a<li>b</ul></div>
<div class="comments"><p>I, for one, disagree, really, with all of this.</p></div><aside>side</aside>
<div class="cookie-notice">We use cookies, yes, many.</div></div><form><p>Mail?</form><footer>end</footer>"""


def test_main_text(spark):
    assert webpage.main_text(PAGE) == "Title\nOne, two, three & four é.\nSecond bold para\nline\na\nb"
    pages = spark.createDataFrame([(1, "u", None, "x"), (2, None, "", "x"), (3, "u", "no markup", "x"), (4, "u", "<p>cut &amp", "x")], "page_id long, url string, html string, text string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in webpage.extract_text(pages).collect()}
    assert found == {1: ("", 0), 2: ("", 0), 3: ("no markup", 9), 4: ("cut &", 5)}


@pytest.mark.parametrize("wrapper", ['class="post comments-open"', 'id="content" class="has-sidebar"', 'class="layout sponsored"'])
def test_article_in_an_element_named_like_clutter(wrapper):
    article = ["One, two, three, and so on, up to a whole paragraph of prose. " * 4] * 6
    page = f"<body><h1>Site</h1><div {wrapper}><p>{'</p><p>'.join(article)}</p><div class='comments'><p>No, never.</p></div></div><div class='sidebar'><p>More, elsewhere.</p></div>"
    assert webpage.main_text(page) == "\n".join(p.strip() for p in article)


def targets_by_hand(sizes: list[int], weights: list[int]) -> list[float]:
    """Share by weight, cap at three times the size, and share again what was cut off."""
    targets, left, free = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while free:
        share = {i: left * weights[i] / sum(weights[j] for j in free) for i in free}
        full = {i for i in free if share[i] > 3 * sizes[i]}
        for i in full or free:
            targets[i] = 3.0 * sizes[i] if full else share[i]
        left -= sum(targets[i] for i in full)
        free = free - full if full else set()
    return targets


@pytest.mark.parametrize("sizes", [[100, 2000, 30, 4000], [10, 10], [7], [1, 1, 1, 997], [0, 5]])
def test_source_targets(spark, sizes):
    rows = [(i, f"s{i}", n) for i, n in enumerate(sizes[:-1])] + [(99, None, sizes[-1])]
    found = mixing.source_targets(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    targets = {r["source"]: r["target"] for r in found}
    order = [*[f"s{i}" for i in range(len(sizes) - 1)], None]
    expected = targets_by_hand(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))])
    assert [targets[s] for s in order] == pytest.approx(expected)


def test_mix_comes_near_its_targets(spark, data_root):
    queue = mixing.mix_sources(spark, f"{data_root}/sf0.1").toPandas()
    assert (queue.taken <= 3 * queue["size"]).all()
    for (_, target), rows in queue.groupby(["source_size", "target"]):
        assert abs(rows.taken.sum() - target) < 0.05 * target


def test_mixed_rows_keep_all_columns(spark):
    rows = [(i, "a b c", None if i % 2 else "s", i, i) for i in range(40)] + [(100, None, "s", 0, 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, size long, finish long")
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns and 30 < mixed.count() <= 41
    assert mixing.mix_documents(documents.limit(0)).count() == 0


def test_documents_without_words_stay_once_in_the_mix(spark):
    rows = [(i, "a b c", f"s{i % 3}") for i in range(300)] + [(1000 + i, None if i % 2 else " ", f"s{i % 3}") for i in range(60)]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(r["doc_id"] for r in mixed.where("doc_id >= 1000").collect()) == list(range(1000, 1060))


def brute_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked id of every document, by comparing all pairs that share a shingle."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    holders, root = defaultdict(list), {i: i for i in texts}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in sorted(sets):
        for j in {j for s in sets[i] for j in holders[s]}:
            both = len(sets[i] & sets[j])
            if 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
        for s in sets[i]:
            holders[s].append(i)
    return {i: (len(sets[i]), find(i)) for i in texts}


def test_near_duplicates_match_brute_force(spark, data_root):
    draw = random.Random(2)
    passage, original = ([f"w{draw.randrange(10**6)}" for _ in range(n)] for n in (60, 100))
    texts: dict[int, str | None] = {1: None, 2: "", 3: "one two", 4: "ONE  two", 5: "É two", 6: "é two"}
    for i in range(150):
        copy = [w if draw.random() > 0.001 * i / 4 else f"x{draw.randrange(10**6)}" for w in original]
        texts[100 + i] = " ".join(copy)
        texts[300 + i] = " ".join(passage + [f"y{draw.randrange(10**6)}" for _ in range(30)])
    texts |= {r["doc_id"] + 1000: r["text"] for r in tables.load(spark, f"{data_root}/sf0.01", "documents").collect()}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in setjoin.near_duplicate_groups(documents).collect()}
    assert found == brute_groups(texts)


def test_near_duplicates_of_an_empty_table(spark):
    assert setjoin.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string, set_id long")).count() == 0


QUESTION = "Anna has 5 apples and gives 2 apples to Bob. How many km did Anna walk if she left 5 apples at home?"


@pytest.mark.parametrize(
    ("text", "found"),
    [
        (f"before. {QUESTION} after", True),
        (QUESTION.upper(), True),
        ("So Mia has 7 apples and gives 3 apples to Tom. How many miles did Mia walk if she left 7 apples at home?", True),
        ("So Mia has 7 apples and gives 3 apples to Tom. How many km did Mia walk if she left 9 apples at home?", False),
        ("Anna has 5 apples and nothing else of this question is here at all", False),
        ("", False),
        (None, False),
    ],
)
def test_questions_with_other_values(spark, text, found):
    documents = spark.createDataFrame([(1, text, 3)], "doc_id long, text string, window int")
    questions = spark.createDataFrame([(7, QUESTION), (8, None), (9, "")], "item_id long, text string")
    matched = decontamination.match_questions(documents, questions).collect()
    assert [(r["doc_id"], r["item_id"]) for r in matched] == [(1, 7)] * found


def test_questions_made_of_numbers_and_units(spark):
    adding = "Add up all of the numbers in this list: {} and tell me what you get"
    questions = {1: "Convert 5 km to miles", 2: "Sort 9, 4, 7, 1, 8, 3, 2 in order", 3: adding.format("3 9 4 7 1 8 5 2 6 12 15 18 20 24 29 31 37 40 41 43 47 50")}
    texts = {
        1: "Now convert 5 km to miles, please.",
        2: "Task 3. Sort 9, 4, 7, 1, 8, 3, 2 in order. Done.",
        3: adding.format(" ".join(str(n) for n in range(101, 123))),
        4: "Convert 7 km to miles",
        5: "Sort 9, 4, 7, 2, 8, 3, 1 in order",
    }
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    matched = decontamination.match_questions(documents, spark.createDataFrame(list(questions.items()), "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["share"]) for r in matched) == [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0)]


def test_no_questions(spark):
    documents = spark.createDataFrame([(1, "a b c d e")], "doc_id long, text string")
    assert decontamination.match_questions(documents, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_id_blocks_round_trip():
    draw = np.random.default_rng(1)
    for ids in ([], [5], [0] * 1000, draw.integers(0, 50_000, 30_000), np.tile(draw.integers(0, 300, 70), 90)):
        ids = np.array(ids, np.uint32)
        block = idcoder.encode_ids(ids)
        assert (idcoder.decode_ids(block) == ids).all()
    assert len(block) < len(ids)  # repetition is predicted
    with pytest.raises(ValueError):
        idcoder.decode_ids(block[:-1])
    with pytest.raises(ValueError):
        idcoder.decode_ids(block[:-9] + bytes([block[-9] ^ 255]) + block[-8:])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path, data_root):
    texts = [None, "", "a", "  two  spaces   three ", "tab\t x \n\n  y  z", "nul\0 byte", "it's <|endoftext|> ok", "é ß 漢字 😀 " * 50]
    texts += [r["text"] for r in tables.load(spark, f"{data_root}/sf0.01", "documents").limit(300).collect()]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    encoding.write_tokens(documents, str(tmp_path / "t"), encoding.tokenizer_text(), block_ids=20_000)
    rows = encoding.read_tokens(spark, str(tmp_path / "t")).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_str(encoding.tokenizer_text()), 0
    for text, row in zip(texts, rows, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, encoding.END_ID]
        assert (row["start"], row["n_tokens"], row["ids"]) == (start, len(ids), ids)
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_fingerprints():
    draw = random.Random(3)
    one, other = ("".join(draw.choices("abcdefgh ", k=6000)) for _ in range(2))
    mark = syncmers.fingerprint
    assert mark("") == "" and syncmers.likeness("", mark(one)) == 0.0 and syncmers.likeness("", "") == 1.0
    assert mark(one) == mark(str(one)) and syncmers.likeness(mark(one), mark(other)) < 0.05
    assert syncmers.likeness(mark(one), mark("new start " + one)) > 0.9
    assert 0.2 < syncmers.likeness(mark(one), mark(one[:3000] + other[3000:])) < 0.5
    swapped = syncmers.likeness(mark(one), mark(one[3000:] + one[:3000]))
    assert swapped < 0.7  # the same anchors, half of them out of order


def test_fingerprints_of_long_texts():
    draw = random.Random(5)
    one, other = ("".join(draw.choices("abcdefgh ", k=120_000)) for _ in range(2))
    mark, passage = syncmers.fingerprint, "".join(draw.choices("abcdefgh ", k=3000))
    for at in range(0, 120_000, 12_000):
        assert 0.97 < syncmers.likeness(mark(one), mark(one[:at] + passage[:800] + one[at + 800 :])) < 1.0
    assert syncmers.likeness(mark(one + passage), mark(other + passage)) > syncmers.likeness(mark(one), mark(other))
    gap = "x" * (4 * 16**5 - 3000)  # after it, positions need more than five digits
    assert syncmers.likeness(mark(one[:3000] + passage), mark(one[:3000] + gap + passage)) > 0.9


def test_anchors_do_not_depend_on_their_surroundings():
    draw = random.Random(4)
    text = "".join(draw.choices("abcdefgh ", k=500))
    alone, inside = set(syncmers.anchors(text)[0].tolist()), set(syncmers.anchors("xyz" + text + "zyx")[0].tolist())
    assert alone <= inside and len(alone) > 50


def test_archive_round_trip(spark, tmp_path):
    payloads = ["<p>a</p>", "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc", "<p>a</p>", None, "", "<p>a</p>"]
    captures = spark.createDataFrame([(i, f"http://x/{i}", p) for i, p in enumerate(payloads)], "capture_id long, url string, payload string")
    marked = archive.mark_revisits(captures)
    number, none = F.col("capture_id").cast("string"), F.lit(None).cast("string")
    block = archive.http_block(F.col("payload"), F.col("payload_bytes"), F.col("record_type") == "response")
    stored = archive.record_text(F.col("record_type"), F.concat(F.lit("s:"), number), F.col("url"), block, none, F.concat(F.lit("s:"), F.col("refers_to").cast("string")), F.col("payload_digest"))
    request = archive.record_text(F.lit("request"), F.concat(F.lit("r:"), number), F.col("url"), F.lit("GET /"), F.concat(F.lit("s:"), number), none, none)
    about = archive.record_text(F.lit("metadata"), F.concat(F.lit("m:"), number), F.col("url"), F.lit("x: y"), F.concat(F.lit("r:"), number), none, none)
    archive.write_archive(marked.select(F.explode(F.array(stored, request, about)).alias("record")), str(tmp_path / "w"))
    rows = {r["capture"]: r for r in archive.assemble_captures(archive.read_archive(spark, str(tmp_path / "w"))).collect()}
    assert len(rows) == len(payloads)
    for i, payload in enumerate(payloads):
        row, latest = rows[f"s:{i}"], max(j for j, p in enumerate(payloads) if (p or "") == (payload or ""))
        assert row["request"]["record_id"] == f"r:{i}" and row["metadata"]["record_id"] == f"m:{i}"
        assert row["response"]["payload_bytes"] == len((payload or "").encode())
        assert row["response"]["refers_to"] == (None if latest == i else f"s:{latest}")
        assert latest != i or row["response"]["payload"] == (payload or "")


def test_records_with_several_or_mutual_pointers_are_one_capture(spark, tmp_path):
    links = {
        ("response", "a1"): [], ("request", "a2"): ["a1"], ("metadata", "a3"): ["other", "a2"], ("metadata", "other"): ["a4"], ("conversion", "a4"): ["a1"],
        ("response", "b1"): ["b2", "b3"], ("request", "b2"): ["b1", "b3"], ("metadata", "b3"): ["b1", "b2"],
        ("response", "c1"): [],
    }
    heads = ["".join([f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\n", *[f"WARC-Concurrent-To: <{to}>\r\n" for to in others]]) for (kind, name), others in links.items()]
    (tmp_path / "x.warc").write_bytes("".join(f"{head}Content-Length: 0\r\n\r\n\r\n\r\n" for head in heads).encode())
    rows = archive.assemble_captures(archive.read_archive(spark, str(tmp_path))).collect()
    found = sorted((r["capture"], *[r[k] and r[k]["record_id"] for k in ("response", "request", "metadata")]) for r in rows)
    assert found == [("a1", "a1", "a2", "a3"), ("b1", "b1", "b2", "b3"), ("c1", "c1", None, None)]


@pytest.mark.parametrize("comments", [5, 40, 500])
@pytest.mark.parametrize("tag", ["div", "article"])
def test_comments_never_replace_the_article(tag, comments):
    prose = "One, two, three, and so on, up to a whole paragraph of prose."
    told = f"<div class='comments'>{f'<div><p>No, never, {prose}</p></div>' * comments}</div>"
    assert webpage.main_text(f"<body><{tag}><h1>Title</h1><p>{prose}</p><p>{prose}</p></{tag}>{told}</body>") == f"Title\n{prose}\n{prose}"


def test_page_inside_one_form_and_deep_nesting():
    assert webpage.main_text("<body><form><div><p>One, two.</p><p>Three.</p></div><input><select><option>x</select></form>") == "One, two.\nThree."
    assert len(webpage.main_text("<div>x</i>" * 50_000)) >= 1


def test_archive_records_have_all_required_headers(spark):
    captures = spark.createDataFrame([(1, "same", 0, 0), (2, "same", 0, 0), (3, None, 0, 0)], "capture_id long, payload string, stored int, again int")
    marked = archive.mark_revisits(captures)
    none = F.lit(None).cast("string")
    record = archive.record_text(F.col("record_type"), F.lit("urn:x"), F.lit("u"), F.lit("block"), none, none, none, F.timestamp_seconds(F.lit(86_399)))
    found = {r["capture_id"]: r["record"] for r in marked.select("capture_id", record.alias("record")).collect()}
    assert all("\r\nWARC-Date: 1970-01-01T23:59:59Z\r\n" in r for r in found.values())
    assert [i for i, r in found.items() if f"WARC-Profile: {archive.SAME_PAYLOAD}\r\n" in r] == [1]
