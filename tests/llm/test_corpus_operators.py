"""Small tables with odd rows, compared with brute-force versions of each operator."""

import math
import os
import random

import pytest

from creditlens.llm import similar_lines
from creditlens.llm.chat_format import format_conversations, read_back
from creditlens.llm.decontamination import benchmark_leaks
from creditlens.llm.html_text import extract_main_text
from creditlens.llm.merge_dropout import encode_with_dropout
from creditlens.llm.quality_rules import judge_documents, safe_cutoffs, text_features
from creditlens.llm.repeated_bytes import remove_repeated_bytes
from creditlens.llm.repeated_passages import remove_repeated_passages
from creditlens.llm.runs import stage
from creditlens.llm.similar_lines import remove_similar_lines
from creditlens.llm.simhash_groups import fingerprint, fingerprint_links, simhash_groups
from creditlens.llm.token_counts import load_model, token_counts

SCHEMA = "doc_id long, text string, lang string, keys string, hash int"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)

    def word():
        return "".join(draw.choice("abcdefgh") for _ in range(draw.randrange(1, 5)))

    passage = " ".join(word() for _ in range(120))
    out = [None, "", "one", " \n\t ", passage, passage]
    for _ in range(25):
        a = draw.randrange(300)
        out.append(" ".join(word() for _ in range(draw.randrange(40))) + "\n" + passage[a:a + draw.randrange(420)])
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Two columns have names that the operators use inside.
    return spark.createDataFrame([(i, t, "en", "x", 1) for i, t in enumerate(texts)], SCHEMA)


def test_repeated_passages(docs, texts):
    words = [(t or "").split() for t in texts]
    windows = [[tuple(w[i:i + 13]) for i in range(len(w) - 12)] for w in words]
    got = {r.doc_id: (r.n_removed, r.kept_text) for r in remove_repeated_passages(docs).collect()}
    for d, w in enumerate(words):
        earlier = {x for own in windows[:d] for x in own}
        out = {j for i, x in enumerate(windows[d]) if x in earlier for j in range(i, i + 13)}
        assert got[d] == (len(out), " ".join(x for j, x in enumerate(w) if j not in out))


def test_repeated_bytes(docs, texts):
    data = [(t or "").encode() for t in texts]
    places = [x[i:i + 400] for x in data for i in range(len(x) - 399)]
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in remove_repeated_bytes(docs).collect()}
    for d, x in enumerate(data):
        out = {j for i in range(len(x) - 399) if places.count(x[i:i + 400]) > 1 for j in range(i, i + 400)}
        assert got[d] == (len(out), bytes(b for j, b in enumerate(x) if j not in out))


def test_similar_lines(docs, texts):
    seen, expected = [], []
    for t in texts:
        kept = []
        for line in (t or "").split("\n"):
            w = set(line.split())
            if not w or not any(5 * len(w & s) >= 4 * len(w | s) for s in seen):
                kept.append(line)
            if w:
                seen.append(w)
        expected.append(None if t is None else "\n".join(kept))
    rows = remove_similar_lines(docs).orderBy("doc_id").collect()
    assert [r.text for r in rows] == expected and rows[0]["keys"] == "x"


def test_similar_lines_in_a_drifting_group(spark):
    """Every line differs a little from the one before, so early lines settle only some of them."""
    draw = random.Random(5)
    line, lines = [f"w{i}" for i in range(20)], []
    for i in range(300):
        lines.append(" ".join(line))
        for _ in range(draw.randrange(4)):
            line[draw.randrange(20)] = f"w{draw.randrange(60)}"
    sets = [set(x.split()) for x in lines]
    gone = [any(5 * len(a & b) >= 4 * len(a | b) for b in sets[:i]) for i, a in enumerate(sets)]
    assert 0 < sum(gone) < len(gone)
    docs = spark.createDataFrame([(i or None, x) for i, x in enumerate(lines)], "doc_id long, text string")
    got = {r.doc_id or 0: r.n_lines_removed == 1 for r in remove_similar_lines(docs.repartition(5)).collect()}
    assert [got[i] for i in range(300)] == gone


def line_table(spark, lines):
    texts = spark.createDataFrame([(i, i, x) for i, x in enumerate(lines)], "_row long, id long, text string")
    return similar_lines._line_table(texts)


def short_keys(lines):
    return {r.content: r.key & (1 << 48) - 1 for r in lines.collect()}


def test_unrelated_lines_with_frequent_words_hardly_meet(spark):
    draw = random.Random(8)
    lines = [" ".join(f"w{draw.randrange(400)}" for _ in range(40)) for _ in range(3000)]
    table = line_table(spark, [*lines, lines[0] + " more"])
    meetings = similar_lines._meetings(similar_lines._shared_parts(table), stage(similar_lines._classes(table)))
    pairs = meetings.where("other is not null").select("number", "other")
    assert 0 < pairs.union(similar_lines._other_pairs(meetings, pairs.select("number").where("false"))).count() < len(lines) / 10


def test_shared_parts_carry_few_changing_bytes(spark):
    words = [f"w{i}" for i in range(30)]
    lines = line_table(spark, [" ".join(words[i:]) for i in range(3)])
    rows = similar_lines._shared_parts(lines).collect()
    assert {r.short for r in rows} == set(short_keys(lines).values())
    assert all(r.part % (1 << 24) == 0 for r in rows)


@pytest.mark.parametrize("n_lines", [1, 10**9])
def test_lines_that_match_have_a_part_in_common(spark, n_lines):
    """Whether the words that only one line has are longer than the common ones, or shorter."""
    draw, lines = random.Random(9), []
    for size in [*range(1, 40), 100, 300]:
        line = [f"w{n_lines}{n_lines}.{size}.{i}" for i in range(size)]
        for _ in range(6):
            lines.append(" ".join(line[draw.randrange(size // 9 + 1):] + [f"x{draw.random()}" for _ in range(draw.randrange(size // 9 + 1))]))
    table = line_table(spark, lines)
    keys, parts = short_keys(table), {}
    for r in similar_lines._parts(table).collect():
        parts.setdefault(r.short, set()).add(r.part)
    parts = [parts[keys[x]] for x in lines]
    sets = [set(line.split()) for line in lines]
    pairs = [(i, j) for j in range(len(sets)) for i in range(j) if sets[i] != sets[j] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])]
    assert len(pairs) > 100 and all(parts[i] & parts[j] for i, j in pairs)


def test_similar_lines_need_no_python_workers(docs, monkeypatch, capsys):
    def explained(df):
        df.explain()
        return stage(df)

    monkeypatch.setattr(similar_lines, "stage", explained)
    remove_similar_lines(docs).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 5 and "InArrow" not in plans and "Python" not in plans


def test_columns_with_names_that_operators_use(spark):
    names = ["_gone", "_row", "own", "key", "first", "cutoffs", "stratum", "_stratum", "_id", "n_lines_removed"]
    docs = spark.createDataFrame([(i, "some words in a line", "en", *range(10)) for i in (1, 2)],
                                 "doc_id long, text string, lang string, " + ", ".join(f"{n} int" for n in names))
    rows = remove_similar_lines(docs).orderBy("doc_id").collect()
    assert [r.n_lines_removed for r in rows] == [0, 1] and all(tuple(r)[3:12] == tuple(range(9)) for r in rows)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert all(tuple(r)[3:13] == tuple(range(10)) for r in judge_documents(docs, labels).collect())


def test_simhash_groups_link_all_within_three_bits(spark, docs, texts):
    draw = random.Random(1)
    base = [draw.getrandbits(64) for _ in range(30)]
    fps = sorted({(b ^ sum(1 << i for i in draw.sample(range(64), k))) - (1 << 63) for b in base for k in range(5)})
    root = {f: f for f in fps}

    def find(f):
        while root[f] != f:
            f = root[f]
        return f

    def join(pairs):
        for a, b in pairs:
            root[max(find(a), find(b))] = min(find(a), find(b))
        return {f: find(f) for f in fps}

    near = [(a, b) for a in fps for b in fps if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    expected = join(near)
    root = {f: f for f in fps}
    links = fingerprint_links(spark.createDataFrame([(f,) for f in fps], "fp long")).collect()
    assert {(min(x), max(x)) for x in links} <= set(near) and join(links) == expected
    groups = {r.doc_id: r.component_id for r in simhash_groups(docs).collect()}
    assert groups[1] == groups[3] == 0 and groups[5] == 4 and fingerprint(None, 3) == 0


def test_quality_rules_keep_their_promise(spark):
    # Made up for the test: 3,000 clean texts without a language, a few with one symbol, and texts full of symbols.
    draw = random.Random(2)
    clean = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(40)) + ("|" if i % 500 == 0 else "") for i in range(3000)]
    bad = [" | ".join(t.split()) for t in clean[:20]]
    rows = [(i, t, None) for i, t in enumerate([*clean, *bad, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(3000)] + [(0, 1), (99999, 1), (5, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in judge_documents(docs, labels).collect()}
    assert sum(not kept[i] for i in range(3000)) <= math.ceil(0.02 * 3000)
    assert not any(kept[i] for i in range(3000, 3021)) and len(kept) == 3021
    unlabelled = judge_documents(docs, labels.where("false")).where("not kept").count()
    assert unlabelled == 1


def test_quality_rules_with_few_labels(spark):
    # Made up for the test: 1,200 clean texts, all labelled good, and texts full of symbols.
    clean = [" ".join(f"w{i * 40 + j:05}" for j in range(40)) for i in range(1200)]
    rows = [(i, t, "en") for i, t in enumerate([*clean, *(" | ".join(t.split()) for t in clean[:20])])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(1200)], "doc_id long, quality int")
    assert {r.doc_id for r in judge_documents(docs, labels).where("kept").collect()} == set(range(1200))


def test_quality_rules_promise_what_labels_can_prove(spark):
    # Made up for the test: three languages with many, few and very few good labels, and texts full of symbols.
    draw = random.Random(4)
    sizes, rows = {"en": 1400, "de": 500, "fr": 40}, []
    for lang, n in sizes.items():
        clean = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(20)) for _ in range(n)]
        rows += [(t, lang, 1) for t in clean] + [(" | ".join(t.split()), lang, 0) for t in clean[:5]]
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang, _) in enumerate(rows)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, q) for i, (*_, q) in enumerate(rows)], "doc_id long, quality int")
    good = text_features(docs.join(labels.where("quality = 1"), "doc_id").withColumnRenamed("lang", "stratum"))
    assert {r.stratum: r.rate for r in safe_cutoffs(good).collect()} == {"en": 0.005, "de": 0.02}
    lost = judge_documents(docs, labels).where("not kept").groupBy("lang").count().collect()
    assert {r.lang: r["count"] for r in lost} == {"en": 5, "de": 5}


def test_benchmark_leaks(spark):
    item = " ".join(f"q{i}" for i in range(40))
    edited = item.replace("q39", "other")
    rows = [(1, "some words before " + item.upper() + " and after"), (2, edited), (3, " ".join(item.split()[:20])),
            (4, None), (5, ""), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    got = {r.doc_id: r for r in benchmark_leaks(docs, items).collect()}
    assert set(got) == {1, 2} and (got[1].start, got[1].n_words, got[1].similarity) == (3, 40, 1.0)


def test_event_log_is_folded(spark):
    # Made up for the test: a short exchange with streamed, edited and regenerated messages.
    log = [(1, 0, "message", None, "user", "helo"), (1, 1, "edit", 0, None, "hello"), (1, 2, "message", None, "assistant", "a"),
           (1, 3, "delta", 2, None, "b"), (1, 4, "regenerate", 2, None, None), (1, 5, "delta", 2, None, "c"),
           (1, 6, "delta", 2, None, "d"), (None, 0, "message", None, None, None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, kind string, target long, role string, text string")
    segments = format_conversations(events).where("conv_id = 1").orderBy("position").collect()
    assert [s.segment for s in segments] == ["### user: hello</turn>\n", "### assistant: cd</turn>\n"]
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in read_back(format_conversations(events)).collect()} == {
        1: (2, 2), None: (1, 0)}


def test_encoding_with_dropout_is_lossless(docs, texts):
    model = load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = encode_with_dropout(docs, model, dropout=0.2, seed=3).collect()
    assert len(rows) == len(texts) and all(r.lossless and r.n_tokens == len(r.token_ids) for r in rows)
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(docs, model).collect()}
    assert counts[0] == counts[1] == (0, 0) and all(counts[r.doc_id][1] <= r.n_tokens for r in rows)
    unnamed = docs.sparkSession.createDataFrame([(None, f"government {i}") for i in range(200)], "doc_id long, text string")
    assert len({tuple(r.token_ids[:2]) for r in encode_with_dropout(unnamed, model, dropout=0.2).collect()}) > 5


def test_repeated_boxes_inside_articles(spark):
    # Made up for the test: a site with one box in all its articles, and one article under many addresses.
    page = "<body><nav>menu</nav><article><p>Text {0}</p><div class=x7><p>Get our app</p></div><p>Licence</p></article>"
    copied = "<body><div>Ad {0}</div><article><p>Prices</p><table><tr><td>One<td>2</table></article>"
    rows = [(i, "http://a.b/", page.format(i)) for i in range(20)]
    rows += [(i, "http://a.b/", copied.format(i)) for i in range(20, 40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert got == {i: f"Text {i}\nLicence" if i < 20 else "Prices\nOne\n2" for i in range(40)}


def test_empty_tables(spark, docs):
    none = docs.where("false")
    for operator in (remove_repeated_passages, remove_repeated_bytes, remove_similar_lines, simhash_groups):
        assert operator(none).count() == 0
    pages = spark.createDataFrame([(1, None, None), (1, "http://a.b/c", "<p>x")], "page_id long, url string, html string")
    assert sorted(r.text for r in extract_main_text(pages).collect()) == ["", "x"]
