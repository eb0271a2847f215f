"""Token alignment compared with a plain loop over the encodings of whole texts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece as spm
import tokenizers

from creditlens.llm import token_alignment as alignment
from creditlens.llm.token_counts import load_model

SCHEMA = "doc_id long, text string, pairs string, row int"


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return load_model(os.path.join(folder, "byte_bpe_50k.json")).decode(), load_model(os.path.join(folder, "piece_bpe_32k.model"))


def brute_force(texts, files):
    """The result columns of every text, from groups collected token by token."""
    a, b = tokenizers.Tokenizer.from_str(files[0]), spm.SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    letters, documents = alignment._byte_letters(), []
    for text in texts:
        groups, whole = [], (" " + text).encode() if text else b""
        sides = [[(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
                 [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                  for i in b.encode(text)]] if text else [[], []]
        if whole and all(b"".join(x for _, x in side) == whole for side in sides):
            ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in sides]
            low = 0
            for end in sorted(set(ends[0]) & set(ends[1])):
                groups.append([[i for (i, _), e in zip(side, own) if low < e <= end] for side, own in zip(sides, ends)])
                low = end
        documents.append(groups)
    links = [Counter((x, y) for xs, ys in groups for x in xs for y in ys) for groups in documents]
    counts = Counter(pair for own in links for pair in own)
    most = {}
    for (x, _), n in counts.items():
        most[x] = max(n, most.get(x, 0))
    for groups, own in zip(documents, links):
        text = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        yield (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), sum(own.values()),
               sum(n for p, n in own.items() if counts[p] == most[p[0]]), sum(n * counts[p] for p, n in own.items()),
               hashlib.sha256(text.encode()).hexdigest() if groups else "")


@pytest.fixture(scope="module")
def texts():
    # Made up for the test: odd spacing, other scripts, strings that look like special tokens, and long words.
    draw = random.Random(7)
    words = ["the", "Straße,", "naïve.", "don't!", "\n", "  ", "\t", "名前は", "😀", "<|endoftext|>", "<s>", "x" * 40, "1234567", "a.b,c", "…", " "]
    out = [None, "", " ", "the", "the", "▁", "a ▁b", "end ", "\n\n", "xyz" * 70]
    return out + ["".join(draw.choice(words) + draw.choice(["", " ", " "]) for _ in range(n)) for n in (5, 30, 200, 200, 900)]


@pytest.mark.parametrize("size,fan,at_once", [(1 << 15, 16, 1 << 22), (50, 3, 40), (7, 2, 1 << 22)])
def test_documents_in_chunks_of_any_size(spark, monkeypatch, files, texts, size, fan, at_once):
    monkeypatch.setattr(alignment, "CHUNK", size)
    monkeypatch.setattr(alignment, "FAN", fan)
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", at_once)
    if at_once < 100:
        texts = texts[:12]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    got = [tuple(r)[1:] for r in alignment.align_tokens(docs, *files).orderBy("doc_id").collect()]
    assert got == list(brute_force(texts, files))


def test_joining_fragments_is_associative():
    draw = random.Random(1)

    def tokens():
        ends = np.array(sorted(draw.sample(range(1, 120), 30)), np.int64)
        return ends << alignment._ID | np.arange(30) % 7

    a, b = tokens(), tokens()
    parts = [alignment.align(*(x[(x >> alignment._ID > low + s) & (x >> alignment._ID <= low + 10 + s)] for x, s in ((a, 0), (b, 3))))
             for low in range(-10, 130, 10)]
    while len(parts) > 1:
        i = draw.randrange(len(parts) - 1)
        parts[i:i + 2] = [alignment.join(*parts[i:i + 2])]
    whole = alignment.align(a, b)
    for x, y in zip((*whole.head, *whole.tail, whole.groups.pairs, whole.groups.times),
                    (*parts[0].head, *parts[0].tail, parts[0].groups.pairs, parts[0].groups.times)):
        assert x.tolist() == y.tolist()
    assert whole.groups.text == parts[0].groups.text and whole.groups.n_links == parts[0].groups.n_links


def test_repeated_rows_and_empty_tables(spark, files):
    docs = spark.createDataFrame([(None, "two words", "", 0)] * 2, SCHEMA)
    rows = alignment.align_tokens(docs, *files).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].count_sum == 2 * rows[0].n_links
    assert alignment.align_tokens(docs.where("false"), *files).count() == 0
