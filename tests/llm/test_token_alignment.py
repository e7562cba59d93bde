"""Token alignment against plain versions over small rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from shelfstat.llm import token_alignment as ta

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
ODD = ["a  b\n c\t", "  ", " ", "a ", "<s>x</s> <|endoftext|> y", "ﬁ…① x", "é  x  　 y", "don't  stop\x1c z\x85 q", "日本語 のテキスト", "\r\n\r\n x", "a\x00 b", "x" * 3000]
# The character U+2581 stands for a space in the second vocabulary, so these texts don't come back.
LOST = [None, "", "▁ a", "a▁b c"]


def test_groups_equal_those_between_common_ends():
    rng = random.Random(1)
    for _ in range(3000):
        size = rng.randrange(1, 40)
        a, b = (sorted({*rng.sample(range(1, size + 1), rng.randrange(size)), size}) for _ in range(2))
        i = j = 0
        groups, links = [([], [])], []
        for end in ta.alignment(a, b):
            links.append((a[i], b[j]))
            if end & ta.FIRST:
                groups[-1][0].append(a[i])
                i += 1
            if end & ta.SECOND:
                groups[-1][1].append(b[j])
                j += 1
            if end == ta.BOTH:
                groups.append(([], []))
        common = [0, *sorted(set(a) & set(b))]
        assert groups[:-1] == [([x for x in a if low < x <= high], [x for x in b if low < x <= high]) for low, high in zip(common, common[1:])]
        starts_a, starts_b = dict(zip(a, [0, *a])), dict(zip(b, [0, *b]))
        assert links == [(x, y) for x in a for y in b if starts_a[x] < y and starts_b[y] < x]


def test_quick_encoder_gives_the_ids_of_the_tokenizer_file():
    from tokenizers import Tokenizer

    plain, quick = Tokenizer.from_file(BYTES), ta.ByteTokenizer(BYTES)
    plain.encode_special_tokens = True
    rng = random.Random(4)
    texts = ["".join(rng.choice("ab Z'st 1é\n\t.,  日　\x85") for _ in range(rng.randrange(60))) for _ in range(2000)]
    for text in [*texts, *ODD, " " * 30_000 + "x", "ab" * 20_000]:
        assert quick.encode(text) == plain.encode(text, add_special_tokens=False).ids


def _plain(text: str | None, a: ta.ByteTokenizer, b: ta.PieceTokenizer) -> tuple | None:
    """Tokens, groups and links of a whole text, by comparing all tokens."""
    data = (" " + (text or "")).encode()
    sides = []
    for side, ids in ((side, side.encode(data.decode())) for side in (a, b)):
        ends = np.cumsum([len(side.bytes_of[i]) for i in ids]).tolist()
        sides.append(list(zip(ids, [0, *ends], ends)))
        if not text or b"".join(side.bytes_of[i] for i in ids) != data:
            return None
    cuts = [0, *sorted({x[2] for x in sides[0]} & {x[2] for x in sides[1]})]
    groups = ["|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in sides) for low, high in zip(cuts, cuts[1:])]
    links = [(i, j) for i, start, end in sides[0] for j, begin, stop in sides[1] if start < stop and begin < end]
    return len(sides[0]), len(sides[1]), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()


def test_documents_equal_a_plain_version(spark):
    rng = random.Random(2)
    words = ["tokenizer", "unbelievable", "Straße", "the", "x=1;", "don't", "1234567"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(40))) for _ in range(30)] + ODD + LOST + ODD[:2]
    docs = spark.createDataFrame([(n, t, "q") for n, t in enumerate(texts)], "doc_id long, text string, pair string")
    found = {r["id"]: tuple(r)[1:] for r in ta.aligned_documents(docs, BYTES, PIECES).collect()}
    a, b = ta.ByteTokenizer(BYTES), ta.PieceTokenizer(PIECES)
    plain = [_plain(t, a, b) for t in texts]
    docs_with = Counter(link for p in plain if p for link in set(p[3]))
    most = {}
    for (i, _), count in docs_with.items():
        most[i] = max(most.get(i, 0), count)
    for n, p in enumerate(plain):
        if p is None:
            assert texts[n] in LOST and found[n] == (0, 0, 0, 0, 0, 0, "")
            continue
        best = sum(docs_with[link] == most[link[0]] for link in p[3])
        assert found[n] == (*p[:3], len(p[3]), best, sum(docs_with[link] for link in p[3]), p[4])
    assert ta.aligned_documents(docs.limit(0), BYTES, PIECES).count() == 0


@pytest.mark.parametrize("piece", [1, 7, 50])
def test_long_texts_are_aligned_in_pieces(monkeypatch, piece):
    text = "Some words, and  more\n of them: " * 20
    whole = ta.Aligner(BYTES, PIECES).describe(text)
    monkeypatch.setattr(ta, "PIECE", piece)
    found = ta.Aligner(BYTES, PIECES).describe(text)
    assert found[:4] == whole[:4] and found[4].tolist() == whole[4].tolist()


def test_known_words_are_not_tokenized_again(monkeypatch):
    rng = random.Random(6)
    parts = ["a", "b ", " ", "  ", "Z", "'s", "1", "é", "\n", "\t", ".", "　", "日", "\x85", "\x1c", "the", " Wo", "\u0301"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(2000)] + ODD
    tokens = ta.Aligner(BYTES, PIECES)
    for text in texts:
        *sizes, links = tokens.describe(text)
        plain = _plain(text, tokens.a, tokens.b)
        width = len(tokens.b.bytes_of)
        assert (*sizes, sorted(links.tolist())) == (*plain[:3], plain[4], sorted(i * width + j for i, j in plain[3])), text

    read = []
    monkeypatch.setattr(tokens.a, "encode", lambda text, encode=tokens.a.encode: read.append(text) or encode(text))
    tokens.describe("one two, three")
    tokens.describe("three one five two, one")
    assert read == [" one two, three", " five"]


def test_pairs_are_found_with_few_files_in_memory(tmp_path, monkeypatch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    monkeypatch.setattr(ta, "KEPT_PAIRS", 10)
    files = []
    for n in range(5):
        pairs = np.arange(n * 20, n * 20 + 8) * 2
        pq.write_table(pa.table({"pair": pairs, "docs": pairs + 1, "best": pairs % 4 == 0}), tmp_path / f"{n}.parquet")
        files.append((f"file://{tmp_path}/{n}.parquet", int(pairs[0]), int(pairs[-1])))
    table = ta.PairTable(files)
    for wanted in (np.array([0, 4, 44, 86, 160]), np.array([2, 172])):
        docs, best = table.find(wanted)
        assert docs.tolist() == (wanted + 1).tolist() and best.tolist() == (wanted % 4 == 0).tolist()
    assert len(table.loaded) == 1
