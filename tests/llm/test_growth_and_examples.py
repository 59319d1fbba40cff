"""Very long and deeply nested inputs, empty tables, and what the models learn from."""

import random
import time

from pyspark.sql import functions as F

from rillet.llm import chat, language, pages, urls

CHATS = "conv_id long, turn long, role string, text string"


def test_a_chat_of_many_turns_is_read_back(spark):
    # Made-up turns; some texts look like control strings, some are longer than a block of characters.
    rows = [(1, i, "assistant" if i % 3 else "user", f"é😀<|end|>{i}" + "x" * (i % 700)) for i in range(6000)]
    rows += [(2, 1, "assistant", ""), (3, 1, "user", None), (4, 1, "assistant", "a" * 512), (4, 2, "assistant", "b" * 1024)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, CHATS))
    text, spans = F.col("formatted"), F.col("loss_spans")
    found = formatted.select("conv_id", chat.read_conversations(text).alias("t"), chat.read_spans(text, spans).alias("s")).collect()
    for conv in found:
        own = [(r, t or "") for c, _, r, t in rows if c == conv.conv_id]
        assert [tuple(t) for t in conv.t] == own
        assert conv.s == [t for r, t in own if r == "assistant"]


def test_deeply_nested_pages_take_time_in_proportion():
    def seconds(page: str) -> float:
        begin = time.process_time()
        assert pages.blocks(page)
        return time.process_time() - begin

    for shape in (lambda n: "<div class='a'>x" * n, lambda n: "<div>" * n + "</section>x" * n):
        assert seconds(shape(40_000)) < 6 * seconds(shape(10_000)) + 0.5


def test_empty_tables(spark):
    assert chat.format_conversations(spark.createDataFrame([], CHATS)).count() == 0
    no_pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert no_pages.select(pages.main_text("html", pages.default_model())).count() == 0
    no_words = spark.createDataFrame([], "word string, count long")
    assert urls.judge_urls(no_pages, [("block", "net/")], no_words).count() == 0


def test_a_text_of_many_copies_leaves_room_for_others(spark):
    # Made-up sentences of common words.
    draw = random.Random(1)
    common = {"en": "the and of with house that from they garden water under", "es": "los una con casa que desde ellos agua sobre perro el"}
    texts = [(" ".join(draw.choices(own.split(), k=12)), lang) for lang, own in common.items() for _ in range(300)]
    copies = [("el perro come en la casa de los abuelos", "es")] * 10_000
    table = spark.createDataFrame(texts + copies, "text string, lang string")
    model = language.train(table, per_language=150)
    found = table.distinct().select("lang", language.language("text", model)["lang"].alias("p")).collect()
    assert sum(r.p == r.lang for r in found) > 0.95 * len(found)


def judged(spark, addresses, words, **options) -> dict:
    table = spark.createDataFrame([(i, u) for i, u in enumerate(addresses)], "page_id long, url string")
    counts = spark.createDataFrame([(w, 5) for w in words], "word string, count long")
    return {addresses[r.page_id]: r.verdict for r in urls.judge_urls(table, [], counts, **options).collect()}


def test_labelled_urls_teach_words_that_no_list_has(spark):
    examples = [("http://cheapwatches.example/a", True), ("http://cheapbags.example/b", True), ("http://x.example", None), (None, True)]
    examples += [("http://gardenclub.example/a", False), ("http://chessclub.example/b", False)]
    labelled = spark.createDataFrame(examples, "url string, blocked boolean")
    words = "cheap watches bags garden chess club shoes tea".split()
    addresses = ["http://cheapshoes.example/1", "http://teaclub.example/1", "http://" + "cheap" * 20 + ".example/", "http://casino.example/"]
    verdicts = list(judged(spark, addresses, words, labelled=labelled).values())
    assert judged(spark, addresses, words, labelled=labelled)[addresses[0]] == "block"
    assert judged(spark, addresses, words, labelled=labelled)[addresses[1]] == "allow" and len(verdicts) == 4


def test_words_beside_unwanted_ones_count_too(spark):
    topics = ["casino", "poker", "slots", "jackpot", "betting"]
    addresses = [f"http://lucky{t}.example/" for t in topics] + [f"http://garden{w}.example/" for w in ("club", "tools", "tea", "house", "path", "seeds")]
    verdicts = judged(spark, [*addresses, "http://luckylucky.example/"], ["lucky", "garden", "club", "tools", "tea", "house", "path", "seeds"])
    assert verdicts["http://luckylucky.example/"] == "block" and verdicts["http://gardentea.example/"] == "allow"
