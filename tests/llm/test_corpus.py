"""Each corpus operator against a brute-force version over small rows, most of them odd. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from shelfstat.llm import (
    decontamination,
    embedding_dedup,
    html_extraction,
    language_id,
    ngram_join,
    repeated_bytes,
    repeated_lines,
    source_mixing,
    token_files,
    toxicity,
)
from shelfstat.llm.suffix_array import suffix_array
from shelfstat.session import discard

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, key string"
WORDS = [a + b for a in ("ba", "ko", "li", "mu", "se", "ta") for b in ("n", "r", "st", "ve", "x")]


def _text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    long, passage = _text(1, 400), _text(2, 60)
    texts = [long, long, long + " end", long.replace("kost", "kor", 2), None, "", "  \n ", "one", "One", passage, f"{_text(3, 30)}\n{passage}\n{_text(4, 30)}"]
    texts += [f"{passage}\n{passage}", "é" * 250, "é" * 250 + "x", _text(5, 9000), _text(6, 4), _text(6, 4).upper()]
    return [(n, t, None if n % 5 == 0 else "en", None if n % 3 == 0 else f"s{n % 2}", n, 0.5, "k") for n, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def _groups(links: list[tuple], ids: list) -> dict:
    lowest = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(0)
    for _ in range(500):
        letters = [rng.randrange(3) for _ in range(rng.randrange(20))]
        assert suffix_array(letters) == sorted(range(len(letters)), key=lambda i: letters[i:])


def test_similar_groups_match_all_pairs(docs, rows):
    def shingles(text):
        words = (text or "").lower().replace("É", "é").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {r[0]: shingles(r[1]) for r in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = _groups(links, list(sets))
    found = {r["id"]: (r["n_shingles"], r["component"]) for r in ngram_join.similar_groups(docs).collect()}
    assert found == {i: (len(s), expected[i]) for i, s in sets.items()}
    kept = ngram_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in sets if expected[i] == i}


def test_texts_that_miss_the_similarity_by_little_are_not_paired(spark, monkeypatch):
    """Thirty texts with 400 words in common and 60 of their own share about 75 % of their shingles."""
    same = " ".join(f"w{n}" for n in range(400))
    texts = [(n, same + "".join(f" own{n}x{k}" for k in range(60))) for n in range(30)]
    pairs, stage = {}, ngram_join.stage
    monkeypatch.setattr(ngram_join, "stage", lambda df, name: pairs.update({name: df.count()} if name == "remaining-pairs" else {}) or stage(df, name))
    found = ngram_join.similar_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert all(r["component"] == r["id"] for r in found)
    assert pairs == {"remaining-pairs": 0}


def test_tables_between_the_steps_are_removed(docs, monkeypatch):
    files = []
    monkeypatch.setattr(ngram_join, "discard", lambda table: files.extend(table.inputFiles()) or discard(table))
    assert ngram_join.similar_groups(docs).count() == docs.count()
    assert files and not any(os.path.exists(file.removeprefix("file://")) for file in files)


def test_repeated_bytes_match_all_windows(docs, rows):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    for row in repeated_bytes.without_repeats(docs).collect():
        text = texts[row["id"]]
        covered = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                covered[i : i + 200] = b"\1" * 200
        assert bytes(row["kept"]) == bytes(b for b, gone in zip(text, covered) if not gone)
        assert sum(end - start for start, end in row["removed"]) == sum(covered)


def test_repeated_line_runs_keep_their_first_copy(spark):
    a, b, c = _text(7, 30), _text(8, 30), _text(9, 10)
    rows = [(1, f"{a}\n{b}\nx"), (2, f"q\n{a}\n{b}\n{c}"), (3, f"{a}\n{c}"), (4, None), (5, ""), (6, f"{c}\n{a}\n{b}\n{c}")]
    found = {r["id"]: r for r in repeated_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r["text"] for i, r in found.items()} == {1: rows[0][1], 2: f"q\n{c}", 3: rows[2][1], 4: None, 5: "", 6: c}
    assert found[6]["n_removed"] == 3 and found[4]["n_lines"] == 0 and found[5]["n_lines"] == 1


def test_vectors_link_as_all_pairs_do(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 16))
    rows = [(n, (base[n % 40] + 0.05 * rng.normal(size=16)).tolist(), n % 2) for n in range(120)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 0), (204, rows[0][1], None), (205, [None] * 16, 0), (206, [1.0], 0)]
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i <= 200}
    labels = {i: label for i, _, label in rows}
    links = [(a, b) for a in usable for b in usable if a < b and labels[a] == labels[b] and usable[a] @ usable[b] >= 0.93]
    degree = Counter(i for link in links for i in link)
    group = _groups(links, [r[0] for r in rows])
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {(r["id"], r["n_links"], r["component"]) for r in found.collect()} == {(i, degree[i], group[i]) for i in group}


@pytest.mark.parametrize("alike", [0.0, 0.7])
def test_close_vectors_meet_in_large_labels(spark, alike):
    """A window of 64 among 6,000 vectors is as narrow as the default one among 48,000; ``alike`` is the mean cosine."""
    rng = np.random.default_rng(2)
    common, one, other = rng.normal(size=64), *rng.normal(size=(2, 3000, 64))
    one, other = (np.sqrt(alike) * common + np.sqrt(1 - alike) * side for side in (one, other))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    vectors = np.concatenate([one, 0.9301 * one + np.sqrt(1 - 0.9301**2) * other])
    degree = (vectors @ vectors.T >= 0.93).sum(1) - 1
    rows = [(n, v.tolist(), 0) for n, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = embedding_dedup.near_duplicate_vectors(table, window=64, block=256, recall=0.99)
    linked = {r["id"]: r["n_links"] for r in found.collect()}
    assert degree.sum() >= 6000 and all(linked[n] <= degree[n] for n in linked)
    assert sum(linked.values()) >= 0.98 * degree.sum()


def test_large_groups_of_vectors_are_counted_in_pieces(spark, monkeypatch):
    """A chain of vectors, each close to those beside it only, is one group whose links are counted piece by piece."""
    monkeypatch.setattr(embedding_dedup, "PIECES", 2)
    turn = np.linspace(0, np.pi, 150)
    vectors = np.stack([np.cos(turn), np.sin(turn)], axis=1).astype(np.float32)
    exact = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    degree = (exact @ exact.T >= 0.93).sum(1) - 1
    table = spark.createDataFrame([(n, v.tolist(), "x") for n, v in enumerate(vectors)], "vec_id long, embedding array<float>, label string")
    found = embedding_dedup.near_duplicate_vectors(table, window=16, block=16).collect()
    assert {(r["id"], r["n_links"], r["component"]) for r in found} == {(n, d, 0) for n, d in enumerate(degree)}


def test_tokens_come_back_from_their_files(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, expected = 0, set()
    for row in rows:
        ids = tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [2]
        expected.add((row[0], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert {tuple(r) for r in token_files.tokenized_documents(docs).collect()} == expected


def test_words_are_put_together_from_known_parts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, words = Tokenizer.from_file(path), token_files.WordTokenizer(path)
    words.encode([b"Tree tree, (TREE) tree's"])
    assert set(words.known.parts) == {"tree", ",", "(", ")", "'s"}

    rng = random.Random(8)
    letters = [x for x in map(chr, range(0x3000)) if token_files.PLAIN.fullmatch(x)]
    # Made up for the test: every such character between others, and words of any characters.
    made = [word for x in letters for word in (x, f"a{x}b", f".{x}!", f"{x}'s", f"1{x}я")]
    others = ["'", "s", "T", "re", ".", "7", "\u0301", "H\u0331", "Σ", "İ", "日", "\u00a0", "ﬁ", "<|endoftext|>", "<|ENDOFTEXT|>"]
    made += ["".join(rng.choice(others + rng.sample(letters, 9)) for _ in range(rng.randrange(1, 12))) for _ in range(5000)]
    for word, ids in zip(made, words.encode([word.encode() for word in made])):
        assert ids.tolist() == plain.encode(word, add_special_tokens=False).ids, word


def test_benchmark_passages_are_found(spark, docs, rows):
    passage = rows[9][1].split()
    items = [(1, " ".join(passage[5:20])), (2, "One"), (3, None), (4, " ".join(passage[:9]) + " other"), (None, "")]
    found = {r["doc_id"]: r for r in decontamination.contamination_report(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert {i for i, r in found.items() if r["contaminated"]} == {7, 8, 9, 10, 11}
    assert (found[9]["n_hit"], found[11]["n_hit"], found[8]["n_hit"], found[9]["n_items"]) == (15, 30, 1, 1)
    clean = decontamination.without_benchmark(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert clean.columns == docs.columns and clean.count() == len(rows) - 5
    assert not any(r["contaminated"] for r in decontamination.contamination_report(docs, spark.createDataFrame([], "item_id long, text string")).collect())


def test_mix_reaches_each_sources_target(docs, rows):
    found = source_mixing.mix_sources(docs).collect()
    assert {r["doc_id"]: r["size"] for r in found} == {r[0]: len((r[1] or "").split()) for r in rows}
    assert all(r["taken"] <= 2 * r["size"] for r in found)
    taken, target = Counter(), {}
    for r in found:
        taken[r["source_size"]] += r["taken"]
        target[r["source_size"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= source_mixing.BLOCK_WORDS for s in target)
    mixed = source_mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == sum(taken.values())


def test_language_needs_clear_words(spark):
    rng = random.Random(3)
    words = {"en": ["the", "and", "with", "this", "house", "over"], "de": ["der", "und", "nicht", "haus", "über", "eine"]}
    rows = [(n, " ".join(rng.choice(words[lang]) for _ in range(20)), lang) for n in range(40) for lang in words]
    model = language_id.language_words(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    given = [(0, "this house and the other", "x"), (1, "das haus und nicht der", "x"), (2, None, "x"), (3, "123 !", "x")]
    found = language_id.predict_language(spark.createDataFrame(given, "doc_id int, text string, score string"), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["en", "de", "und", "und"]
    assert [r["rejected"] for r in found] == [False, False, True, True]


def test_copies_of_a_text_count_once_among_the_words_of_a_language(spark):
    texts = [f"common word{'abcdefghij'[n]}" for n in range(10)]
    for copied in texts:
        rows = [(t, "en") for t in texts] + [(copied, "en")] * 500
        words = language_id.language_words(spark.createDataFrame(rows, "text string, lang string"), sample_docs=10)
        assert words == {"en": ["common", *sorted(t.split()[1] for t in texts)]}


def test_toxic_pairs_of_words_are_learned(spark):
    rng = random.Random(5)
    rows = []
    for n in range(600):
        words = [rng.choice(WORDS) for _ in range(20)]
        insult, group = n % 2, n // 2 % 2
        rows.append((n, " ".join(words + ["fool"] * insult + ["northerners"] * group), insult & group))
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.train_on(docs.select("doc_id", "text"), docs.select("doc_id", "toxic").where("doc_id < 400"))
    scores = {r["id"]: r["score"] for r in toxicity.toxicity_scores(docs, model).collect()}
    held_out = [(scores[i] >= 0.7) == bool(toxic) for i, _, toxic in rows if i >= 400]
    assert sum(held_out) / len(held_out) > 0.97
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id int, text string")
    assert all(0 <= r["score"] <= 1 for r in toxicity.toxicity_scores(odd, toxicity.train_on(odd, docs.select("doc_id", "toxic").limit(0))).collect())


def test_article_is_cut_out_of_the_page(spark):
    page = (
        "<html><head><title>T</title></head><body><div class='site-header'>Shop <a href=/>home</a></div><div id=text><h1>Big story</h1>"
        "<p>First &amp; best<br>text, <a href=x>with a link</a> in it.<div class=ad>Buy now</div><p>Second   part of the text.</p></div>"
        "<div class='comments'><p>I liked reading this very much indeed</p></div><script>if (a < b) '</p>'</script></body>"
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p"), (5, "<nav>menu</nav>")], "page_id int, html string")
    found = {r["page_id"]: r["text"] for r in html_extraction.extracted(pages, html_extraction.learn_scores(pages)).collect()}
    assert found[1] == "Big story\n\nFirst & best text, with a link in it.\n\nSecond part of the text."
    assert (found[2], found[3], found[5]) == ("", "", "")


def test_names_of_parts_do_not_hide_the_article():
    def text(page):
        return html_extraction.main_text(page, html_extraction.RegionScores())

    story = "<h2 id='related'>Related work</h2><p>The first part of the story.</p><div class='elementor-widget'><p>The second part of the story.</p></div>"
    expected = "Related work\n\nThe first part of the story.\n\nThe second part of the story."
    teaser = "<div class='widget'><article>Another story</article></div>"
    assert text(f"<div class='site has-sidebar'><article class='post category-social'>{story}</article></div>") == expected
    assert text(f"<form class='widget'><article class='social'>{story}</article></form>{teaser}") == expected
    assert text(f"<div class='site has-sidebar'>{story}<div class='big ad'>Buy now</div></div>") == expected


def test_only_whole_names_and_blocks_are_set_aside():
    def text(page):
        return html_extraction.main_text(page, html_extraction.RegionScores())

    assert text("<title-card>The first part of it.</title-card> <style-box>And the rest of it.</style-box>") == "The first part of it.\n\nAnd the rest of it."
    assert text("<p>Body <span class='related'>related words</span> end.</p>") == "Body related words end."
    assert text("<p class='social'>Social clubs are old.</p><p class='ad'>Buy now</p>") == "Social clubs are old."


def test_broken_pages_take_no_more_than_seconds():
    """The pages are made up for the test: a megabyte of tags that never end, or of elements that never close."""
    import time

    start = time.time()
    for page in ("<a " * 350_000, '<a "' * 250_000, "<div>" * 200_000, "<div>x" * 170_000, "<p></q>" * 140_000):
        html_extraction.main_text(f"<p>Text.</p>{page}", html_extraction.RegionScores())
    assert time.time() - start < 120


def test_learned_scores_find_the_article_without_telling_names(spark):
    story = "".join(f"<p>{_text(n, 40)}</p>" for n in range(3))
    links = "<table>" + "<tr><td><b>Shop now and save</b></td></tr>" * 8 + "</table>"
    labelled = [(n, f"<body>{links}<article>{story}</article>{links}</body>") for n in range(20)]
    scores = html_extraction.learn_scores(spark.createDataFrame(labelled, "page_id int, html string"))
    expected = "\n\n".join(_text(n, 40) for n in range(3))
    page = f"<body><div>{links}</div><div>{story}</div><div>{links}</div></body>"
    assert html_extraction.main_text(page, scores) == expected
    assert html_extraction.main_text(page, html_extraction.RegionScores(tags={}, other=0.0)) != expected


def test_end_tags_may_be_left_out():
    def text(page):
        return html_extraction.main_text(page, html_extraction.RegionScores())

    assert text("<html><head><title>T</title><meta charset=utf-8><body><p>All of the text.</html>") == "All of the text."
    assert text("<head><link href=x><p>All of the text.") == "All of the text."
    assert text("<head><title>T</title>All of the text.") == "All of the text."
    first, second = "The first part of the whole text.", "The second part of the whole text."
    assert text(f"<div><p class=ad>Buy now<p>{first}<ul><li class=share>Send<li>{second}</ul></div>") == f"{first}\n\n{second}"
    assert text(f"<dl><dt class=ad>Buy<dd>{first}</dl><table><tr class=ad><td>Buy<tr><td class=ad>Buy<td>{second}</table>") == f"{first}\n\n{second}"


def test_short_first_and_last_blocks_stay():
    scores = html_extraction.scores_from({"": (1000, 100), "div": (10, 100), "/div": (10, 100), "p": (50, 5), "/p": (50, 5), "h1": (10, 1), "/h1": (10, 1)})
    body, end = _text(20, 120), _text(21, 25)
    story = f"<h1>Big story</h1><div>By A. Writer</div><p>{body}</p><div>A picture</div><p>{end}</p>"
    expected = f"Big story\n\nBy A. Writer\n\n{body}\n\nA picture\n\n{end}"
    other = "<div>Shop</div>"
    for page in (f"<article>{story}</article>", f"<div>{story}</div>", story, f"<div><h1>Big story</h1><div>{story[18:]}</div></div>"):
        assert html_extraction.main_text(f"<body>{other}{page}{other}</body>", scores) == expected


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    for result in (
        ngram_join.similar_groups(none),
        repeated_bytes.without_repeats(none),
        repeated_lines.without_repeated_lines(none),
        source_mixing.mixed_documents(none),
        token_files.tokenized_documents(none),
        language_id.in_known_language(none),
        embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")),
    ):
        assert result.count() == 0


def test_pipeline_keeps_the_columns_of_documents(spark, test_data_dir):
    import corpus_pipeline

    folder = f"{test_data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, function in corpus_pipeline.STAGES[:-1]:
        result = function(spark, docs, folder)
        assert result.columns == docs.columns
    assert corpus_pipeline.run(spark, folder).count() > 0
