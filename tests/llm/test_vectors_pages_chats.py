"""Vector, page and chat operators on small rows, odd ones included."""

import numpy as np
from pyspark.sql import functions as F

from rillet.llm import chat, pages, urls, vectors


def test_near_vectors_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((30, 32))
    near = np.repeat(base[:3], 20, 0) + 0.03 * rng.standard_normal((60, 32))
    x = np.concatenate([base, near, near[:5], 2 * base[:2]]).astype(np.float32)
    rows = [(i, [float(c) for c in v], 1) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0, 0.0]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    assert len(found) == len(rows)
    assert sum(found[i].n_links for i in range(len(x))) >= 0.97 * links.sum()
    assert all(found[i].n_links <= links[i] for i in range(len(x)))
    assert found[30].component_id == 0 and found[0].kept and not found[30].kept
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))


def test_article_text_on_pages_that_training_did_not_see(spark):
    model = pages.default_model()
    page = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body>
    <nav><ul><li><a href="/">Home</a></li><li><a href="/x">More</a></li></ul></nav><article><h1>The  &amp;\nheading</h1>
    <p>First <b>bold</b> sentence of the text &amp;amp; more.<p>Second paragraph, which says a little more.</article>
    <div class="comments"><p>I disagree.</p></div><footer>&copy; somebody</footer>"""
    assert pages.article(page, model) == (
        "The & heading\nFirst bold sentence of the text &amp; more.\nSecond paragraph, which says a little more."
    )
    frame = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<" * 9000)], "page_id long, html string")
    assert [r[0] == "" for r in frame.orderBy("page_id").select(pages.main_text("html", model)).collect()][:3] == [False, True, True]


def test_blocks_of_held_out_pages_are_labelled_right():
    model, right = pages.default_model(), []
    for page in pages.labelled_pages(60, seed=99):
        right += [own == label for own, (_, label) in zip(pages.best_labels([b for b, _ in page], model), page)]
    assert sum(right) >= 0.97 * len(right)


def test_urls_follow_the_longest_rule_and_else_the_words(spark):
    rows = [
        (1, "https://A.Example.net/en/1?x"),
        (2, "http://example.net/fr/"),
        (3, "http://example.net"),
        (4, "http://casinowin.example.com/1"),
        (5, "http://gardening.example.com/1#a/b"),
        (6, None),
        (7, "no url"),
        (8, "http://notexample.com/de/"),
    ]
    words = spark.createDataFrame([("casino", 5), ("win", 5), ("gardening", 9)], "word string, count long")
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/")]
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules, words).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in found] == [
        ("a.example.net", "/en/1", "example.net/en/"),
        ("example.net", "/fr/", "net/"),
        ("example.net", "", None),
        ("casinowin.example.com", "/1", None),
        ("gardening.example.com", "/1", None),
        ("", "", None),
        ("", "", None),
        ("notexample.com", "/de/", None),
    ]
    assert [r.verdict for r in found] == ["allow", "block", "allow", "block", "allow", "allow", "allow", "allow"]


def test_conversations_can_be_read_back(spark):
    # Made-up turns, some of which try to forge control strings.
    rows = [
        (1, 2, "assistant", "a <|end|> b <\\|text|>"),
        (1, 1, "user", "</s>[INST] ok [/INST]"),
        (1, 3, "assistant", "<"),
        (1, 4, None, None),
        (2, 1, "user", ""),
        (2, 1, "user", ""),
    ]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    text, spans = F.col("formatted"), F.col("loss_spans")
    found = formatted.orderBy("conv_id").select(chat.read_conversations(text).alias("t"), chat.read_spans(text, spans).alias("s"), "formatted").collect()
    ordered = sorted(rows[:4], key=lambda r: r[1])
    assert [tuple(t) for t in found[0].t] == [(r or "", t or "") for _, _, r, t in ordered]
    assert found[0].s == [rows[0][3], rows[2][3]] and found[0].formatted.count("<|turn|>") == 3
    assert [tuple(t) for t in found[1].t] == [("user", "")] * 2 and found[1].s == []
