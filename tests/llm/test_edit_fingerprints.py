"""Fingerprints that follow edits. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from shelfstat.llm import edit_fingerprints as ef


def _text(seed: int, size: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice("aaeeiioutnsrldmcb    ü") for _ in range(size))


def _edited(text: str, edits: int, seed: int) -> str:
    rng, letters = random.Random(seed), list(text)
    for _ in range(edits):
        place = rng.randrange(len(letters))
        letters[place : place + rng.randrange(2)] = rng.choice(["", "x", "yz"])
    return "".join(letters)


def _slow_walk(text: str) -> list[str]:
    """What a walk sees at each step, moving one step at a time."""
    moves = (ef._random(ef.PERIOD * 256, 1) >> np.uint64(63)).reshape(ef.PERIOD, 256).astype(bool)
    seen, place, classes = [], 0, ef.characters(text)
    while place < len(text):
        phase = len(seen) % ef.PERIOD
        seen.append(classes[place])
        place += bool(moves[phase][classes[place]]) or phase == ef.PERIOD - 1
    return seen


def test_walk_equals_one_step_at_a_time(monkeypatch):
    text = _text(1, 700)
    for piece in (1 << 20, 64):
        monkeypatch.setattr(ef, "PIECE", piece)
        seen, before = [], 0
        for letters, left in ef.walk(text):
            seen += np.repeat(letters, np.diff(left, prepend=before)).tolist()
            before = left[-1]
        assert seen == _slow_walk(text)
        table = ef._samples()[0]
        assert list(ef.fingerprint(text)) == [seen[row[row < len(seen)][-1]] for row in table]


def test_likeness_falls_with_edits():
    share = lambda a, b: np.mean([x == y for x, y in zip(ef.fingerprint(a), ef.fingerprint(b))])
    means = []
    for edits in (0, 2, 20, 200):
        means.append(np.mean([share(_text(n, 3000), _edited(_text(n, 3000), edits, n)) for n in range(20)]))
    assert means[0] == 1 and means[1] > 0.9 and means[1] > means[2] > means[3] > 0.15
    assert np.mean([share(_text(n, 3000), _text(n + 100, 3000)) for n in range(20)]) < 0.15
    # The fingerprint samples what whole walks compare.
    one, two = _text(5, 4000), _text(5, 2000) + _text(6, 2000)
    assert abs(share(one, two) - ef.walk_likeness(one, two)) < 0.15


def test_edited_copies_share_a_group(spark):
    long = _text(9, 30_000)
    texts = [_text(n, 2000) for n in range(5)] + [_text(0, 2000), _text(1, 2000)[:-3], "x" + _text(2, 2000)]
    texts += [None, "", None, "", "a", "a", "b", long, long + " end", long[:15_000]]
    docs = spark.createDataFrame([(n, t, b"z") for n, t in enumerate(texts)] + [(None, texts[0], b"")], "doc_id long, text string, fingerprint binary")
    found = {r["id"]: r["component"] for r in ef.copy_groups(docs).collect()}
    expected = {n: n for n in range(len(texts))} | {5: 0, 6: 1, 13: 12, 16: 15, None: None}
    assert {n: c for n, c in found.items() if n != 7} == {n: c for n, c in expected.items() if n != 7}
    assert found[7] == (2 if ef.walk_likeness(texts[2], texts[7]) >= ef.LIKENESS else 7)
    assert ef.copy_groups(docs.limit(0)).count() == 0


def test_extra_columns_and_odd_texts_stay(spark):
    rows = spark.createDataFrame([(1, None, "b", 2.5), (2, "", "", None), (3, "a", "a", 1.0)], "id int, text string, other string, `odd name` double")
    found = ef.with_fingerprints(rows, {"text": "f", "other": "g"}).orderBy("id").collect()
    assert [tuple(r)[:4] for r in found] == [(1, None, "b", 2.5), (2, "", "", None), (3, "a", "a", 1.0)]
    assert found[0]["f"] == found[1]["f"] == found[1]["g"] == bytes(ef.SLOTS) and found[2]["f"] == found[2]["g"] == b"a" * ef.SLOTS
