"""Checks of the per-text functions against plain versions and round trips."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece as spm

from creditlens.llm.chat_format import escape, render, unescape
from creditlens.llm.html_text import extract_main_text, main_text, parse_blocks
from creditlens.llm.merge_dropout import Merges, decode_ids, encode_texts
from creditlens.llm.run_index import repeated_spans
from creditlens.llm.token_counts import count_tokens, load_model

ODD_TEXTS = ["", " ", "x" * 900, "a b " * 200, "漢字 かな" * 90, "a\x00b\n\n  \t é😀 ▁", "</s> <s> <unk>", "word\r\n" * 40]


@pytest.fixture(scope="module")
def model():
    return load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_spliced_counts_equal_whole_encoding(model):
    sp = spm.SentencePieceProcessor(model_proto=model)
    for text in ODD_TEXTS:
        for chunk, overlap in ((300, 20), (64, 8), (1000, 100)):
            assert count_tokens(sp, text, chunk, overlap) == len(sp.encode(text))


def encode(merges, dropout, seed=0, long_word=48):
    ids, counts = encode_texts(merges, ODD_TEXTS, np.arange(len(ODD_TEXTS)), dropout, seed, long_word)
    ends = np.r_[0, np.cumsum(counts)]
    return [ids[a:b].tolist() for a, b in zip(ends, ends[1:])]


def test_merge_dropout(model):
    merges, sp = Merges(model), spm.SentencePieceProcessor(model_proto=model)
    plain = [t for t in ODD_TEXTS if "▁" not in t]  # the library can't tell this character from a space
    assert [x for x, t in zip(encode(merges, 0.0), ODD_TEXTS) if t in plain] == sp.encode(plain)
    dropped = encode(merges, 0.3)
    assert dropped == encode(merges, 0.3, long_word=1), "side by side and one by one give the same"
    assert dropped != encode(merges, 0.3, seed=5) and dropped != encode(merges, 0.0)
    assert [decode_ids(merges, x) for x in dropped] == ODD_TEXTS


def test_every_occurrence_is_drawn_on_its_own(model):
    merges = Merges(model)
    ids, _ = encode_texts(merges, ["government " * 3000], np.arange(1), 0.1)
    words = "|".join(merges.texts[i].decode() for i in ids).split("| ")
    assert len(words) == 3001 and len(set(words)) > 30


def test_repeated_spans_match_counting():
    draw = random.Random(5)
    for _ in range(400):
        letters, window = draw.choice([1, 2, 200]), draw.randrange(1, 20)
        base = bytes(draw.randrange(letters) for _ in range(80))
        pieces = [base[(a := draw.randrange(60)):a + draw.randrange(60)] + bytes(draw.randrange(letters) for _ in range(5))
                  for _ in range(draw.randrange(1, 6))]
        count = Counter(p[i:i + window] for p in pieces for i in range(len(p) - window + 1))
        for piece, (starts, ends) in zip(pieces, repeated_spans(pieces, window)):
            expected = {j for i in range(len(piece) - window + 1) if count[piece[i:i + window]] > 1
                        for j in range(i, i + window)}
            assert expected == {j for a, b in zip(starts, ends) for j in range(a, b)}


def test_escaped_text_can_be_read_back():
    # Made up for the test: texts that look like marks of the template.
    for text in (r"\### Assistant: </turn> ok", "####</</turn>\n\\", "\\\\#\\</", ""):
        assert unescape(escape(text)) == text and "</turn>" not in escape(text)
        segment, start, end = render("assistant", text)
        assert unescape(segment[start:end]) == text


def test_main_text():
    page = ("<title>t</title><nav><li>menu</nav><div class='ad'>buy</div><article><h1>A &amp;  b</h1><p><b>one<br>two"
            "<p>three<script>x('</p>')</script><section class=comments>no</section></article><footer>end</footer>")
    assert main_text(page) == "A & b\none two\nthree"
    assert main_text("") == "" and main_text("<p>a<div>b") == "a\nb" and main_text("<!-- open <p>x") == ""
    site = "<div>Site name</div><p>Own text {}</p>"
    shared = {e.hash for e in parse_blocks(site.format(1))[1]} & {e.hash for e in parse_blocks(site.format(2))[1]}
    assert main_text(site.format(3), frozenset(shared)) == "Own text 3"


@pytest.mark.parametrize("markup,text", [
    ("<p data-x=Bob's>Hello there</p><p>It's fine</p>", "Hello there\nIt's fine"),
    ('<p title="x"">one</p><p class="y">two</p>', "one\ntwo"),
    ('<p title="a > b" lang=en>one</p><p data-a=x="y>two</p>', "one\ntwo"),
    ("<p>before <svg class=i/> after</p><p>next</p>", "before after\nnext"),
    ("<p>before <svg><path d=m/></svg> after</p><p>next <svg><g></p><p>last</p>", "before after\nnext\nlast"),
    ("<p class='share-price'>ACME rose</p>", "ACME rose"),
    ("<div class='entry-header'><h1>Title</h1></div>", "Title"),
    ("<p>text</p><div class='box comments'><p>First!</p></div><div role=navigation>Home</div>", "text"),
])
def test_markup_inside_an_article(markup, text):
    # Made up for the test: attributes and graphics that are easily misread.
    assert main_text(f"<body><article>{markup}</article></body>") == text


def test_counts_alone_remove_a_template(spark):
    # Made up for the test: a site whose boxes have names that say nothing, and no marked main element.
    page = ("<div class=k1><b>Site</b><ul><li>Home<li>News</ul></div><div class=k2><p>Text {0}</p><p>More {0}</p></div>"
            "<div class=k3><p>Agree to everything</p></div>")
    rows = [(i, "https://a.b/x", page.format(i)) for i in range(12)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {i: f"Text {i}\nMore {i}" for i in range(12)}


def test_anchor_rows_leave_few_changing_bytes_to_the_shuffle():
    from creditlens.llm.repeated_passages import ANCHOR_BITS, _anchor_hashes, _anchor_rows
    words = np.random.default_rng(3).integers(0, 1 << 62, 5000).astype(np.uint64)
    hashes = _anchor_hashes(np.concatenate([words, words]))
    assert (hashes[:4994] == hashes[5000:]).all() and len(np.unique(hashes[:4994])) == 4994
    assert ANCHOR_BITS == 40 and (hashes % (1 << 24) == 0).all()
    text = " ".join(map(str, range(30)))
    rows = next(_anchor_rows(iter([pa.record_batch([pa.array([7]), pa.array([text])], names=["doc_id", "text"])])))
    assert rows.schema.names == ["spread", "key", "doc_id"]


def test_words_are_hashed_together():
    """New words cost no Python call each; words are equal where all their bytes are."""
    import sys
    from creditlens.llm.repeated_passages import _anchor_rows, _words

    # Made up for the test: zero bytes, and words that differ in one byte around the lengths that are read at once.
    words = [b"a" * n + end for n in [0, 6, 7, 8, 15, 16, 62, 63, 64, 200] for end in (b"a", b"b", b"a\0", b"\0a", "\u00e9".encode())]
    found = _words([b" \t".join(words), b"", b"\n".join(reversed(words)) + b"\x0b"])
    assert found.first.tolist() == [0, len(words), len(words), 2 * len(words)]
    assert (found.hashes[:len(words)] == found.hashes[:len(words) - 1:-1]).all()
    assert len(set(found.hashes.tolist())) == len(set(words))

    batch = pa.record_batch([pa.array([1]), pa.array([" ".join(map(str, range(20000)))])], names=["doc_id", "text"])
    calls = []
    sys.setprofile(lambda frame, event, arg: calls.append(event))
    try:
        rows = sum(b.num_rows for b in _anchor_rows(iter([batch])))
    finally:
        sys.setprofile(None)
    assert rows > 8000 and len(calls) < 5000
