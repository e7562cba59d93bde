"""Resampling towards a target against a plain version over small rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from shelfstat.llm import importance

WORDS = ["Red", "blue", "Größe", "x1", "42", "tea", "ünder", "ALSO"]
BETWEEN = ["  ", " ", ", ", "\n", "-", "\x00", "'"]


def _text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + rng.choice(BETWEEN) for _ in range(words))


def _features(text: str | None, longest: int) -> tuple[int, list[int]]:
    lowered = re.sub("[A-Z]+", lambda found: found.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 50 for run in runs]


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_a_plain_version(spark, longest):
    texts = [_text(n, n % 40) for n in range(60)] + [None, "", " ,. ", "tea", _text(7, 3000), _text(1, 30), _text(1, 30)]
    target = ["tea tea red", None, "ünder 42"]
    docs = spark.createDataFrame([(n, t, "a", 0.5) for n, t in enumerate(texts)], "doc_id long, text string, rank string, score double")
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.resampled(docs, benchmark, longest=longest, buckets=50, percent=30, seed=5).collect()

    features = [_features(t, longest) for t in texts]
    corpus, aim = Counter(b for _, f in features for b in f), Counter(b for t in target for b in _features(t, longest)[1])
    size, aimed = sum(corpus.values()) + 50, sum(aim.values()) + 50
    gain = {b: math.floor(1000 * math.log((aim[b] + 1) * size / ((corpus[b] + 1) * aimed))) for b in range(50)}
    expected = {}
    for n, (words, f) in enumerate(features):
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        drawn = int(hashlib.sha256(f"5:{n}".encode()).hexdigest()[:8], 16)
        expected[n] = [n, words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))), None]
    able = sorted((n for n in expected if features[n][0] >= 20), key=lambda n: (-expected[n][4], n))
    for rank, n in enumerate(able[: 30 * len(able) // 100]):
        expected[n][5] = rank + 1
    assert {r["id"]: list(r) for r in found} == expected


def test_slices_hold_every_text_once(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(importance, "SLICE_BYTES", 10)
    texts = ["a" * 4, None, "b" * 7, "c" * 30, "", "d", "e" * 9]
    parts = [part.to_pylist() for part in importance.slices(pa.array(texts))]
    assert sum(parts, []) == texts and ["c" * 30, ""] not in parts and len(parts) > 3


def test_equal_scores_go_to_smaller_ids_and_copies_count_alone(spark):
    docs = spark.createDataFrame([(7, _text(1, 30))] * 10, "doc_id long, text string")
    found = importance.resampled(docs, docs.limit(0), percent=50).collect()
    assert sorted(r["rank"] or 0 for r in found) == [0] * 5 + [1, 2, 3, 4, 5]
    assert importance.resampled(docs.limit(0), docs).count() == 0
