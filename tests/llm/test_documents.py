"""Document operators against brute-force versions on small rows, odd ones included."""

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import decontamination, groups, language, line_dedup, ngram_join, packing, personal_data

SEPARATORS = "[\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def sentence(seed: int, n: int = 40) -> list[str]:
    """Made-up words that depend on the seed only."""
    return ["w" + hashlib.md5(f"{seed} {i}".encode()).hexdigest()[:5] for i in range(n)]


def changed(words: list[str], *places: int) -> list[str]:
    return [w if i not in places else f"new{i}" for i, w in enumerate(words)]


@pytest.fixture(scope="module")
def docs(spark):
    long = sentence(1, 60)
    rows = [
        (1, " ".join(long)),
        (2, " ".join(long).upper()),
        (3, " ".join(changed(long, 59))),
        (4, " ".join(changed(long, 0, 59))),
        (5, " ".join(changed(long, 10, 30, 50))),
        (6, "Hello there"),
        (7, "hello, there!"),
        (8, None),
        (9, ""),
        (10, "... --- ..."),
        (11, " ".join(sentence(2, 5000))),
        (12, " ".join(sentence(3))),
    ]
    return spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id long, text string, id string, n_links int")


def shingle_sets(rows):
    sets = {}
    for row in rows:
        words = [w for w in re.split(SEPARATORS, (row.text or "").lower()) if w]
        sets[row.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    return sets


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs):
    sets = shingle_sets(docs.collect())
    found = {r.doc_id: r for r in ngram_join.near_duplicates(docs).collect()}
    assert found.keys() == sets.keys()
    for i, own in sets.items():
        near = [j for j, s in sets.items() if j != i and own and len(own & s) >= 0.8 * len(own | s)]
        assert found[i].n_links == len(near), i
        assert found[i].group_id <= min([i, *near])
    assert [r.doc_id for r in ngram_join.keep_one_of_each_group(docs).orderBy("doc_id").collect()] == [1, 5, 6, 8, 9, 10, 11, 12]


def test_pruning_keeps_pairs_that_may_still_reach_the_threshold():
    assert ngram_join.least_matches(0.8, 1e-3, 20) < 12
    assert ngram_join.least_matches(0.8, 1e-3, 100) > 60


def test_lines_keep_their_first_occurrence(spark):
    line, other = " ".join(sentence(4, 20)), " ".join(sentence(5, 20))
    near = " ".join(changed(sentence(4, 20), 19))
    rows = [(2, f"{line}\n{other}"), (1, f"intro\n{line}\nintro"), (3, near + "\n" + near), (4, None), (5, ""), (6, "\n\n")]
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == f"intro\n{line}\nintro" and found[2].text == other
    assert found[3].text == "" and found[3].n_dropped == 2
    assert found[4].text is None and found[5].text == "" and found[6].text == "\n\n"


def lines_left(spark, lines: list[str]) -> list[int]:
    """The places of the lines that stay if each is a document of its own."""
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    return sorted(r.doc_id for r in line_dedup.drop_repeated_lines(docs).where("n_dropped = 0").collect())


def test_every_line_with_one_or_two_changed_words_is_dropped(spark):
    lines = [sentence(100 + i, 20) for i in range(150)]
    near = [changed(line, i % 20, *[(i + 7) % 20] * (i % 2)) for i, line in enumerate(lines)]
    assert lines_left(spark, [" ".join(line) for line in lines + near]) == list(range(150))


def test_every_line_at_the_limit_of_similarity_is_dropped(spark):
    lines = [sentence(300 + i, 20) for i in range(50)]
    near = [changed(line, i % 6, 8, 12 + i % 8) for i, line in enumerate(lines)]
    far = [changed(line, 1, 5, 10, 15) for line in ([sentence(400, 20)])]
    assert lines_left(spark, [" ".join(line) for line in [*lines, sentence(400, 20), *near, *far]]) == [*range(51), 101]


def test_a_reordered_line_does_not_hide_a_similar_one(spark):
    lines = [sentence(500 + i, 20) for i in range(30)]
    found = lines_left(spark, [" ".join(line) for line in [*[line[::-1] for line in lines], *[changed(line, 4) for line in lines], *lines]])
    assert found == list(range(60))


def test_similar_lines_are_found_at_the_limit_whatever_the_table_size(spark):
    """At least nine in ten of the copies with as many random edits as allowed, among few and among many other lines."""
    pick = random.Random(7)
    vocabulary = ["w" + str(i) for i in range(3000)]
    for others in (0, 20_000):
        lines = [pick.choices(vocabulary, k=pick.randint(7, 80)) for _ in range(600)]
        near = []
        for line in lines:
            copy = list(line)
            edits = int(line_dedup.allowed_edits(np.array(len(line)), 0.85))
            for at in sorted(pick.sample(range(len(line)), edits), reverse=True):
                # Longer lines also lose words and gain new ones.
                copy[at : at + 1] = pick.choice([[], [copy[at], "y"], [f"x{at}"]][2 * (len(line) < 30) :])
            near.append(copy)
        rest = [pick.choices(vocabulary, k=30) for _ in range(others)]
        left = lines_left(spark, [" ".join(line) for line in [*lines, *near, *rest]])
        assert set(range(600)) | set(range(1200, 1200 + others)) <= set(left)
        assert len(left) - 600 - others <= 60


def shuffled_files(spark) -> dict[str, int]:
    """Bytes of every file that the session has shuffled."""
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    found = [files.apply(i) for i in range(files.size())]
    return {f.getName(): f.length() for f in found if f.getName().startswith("shuffle_")}


def test_texts_without_repeated_lines_are_not_shuffled(spark):
    pick = random.Random(3)
    lines = [" ".join(f"{pick.getrandbits(48):x}" for _ in range(300)) for _ in range(400)]
    docs = spark.createDataFrame([*enumerate(lines), (400, lines[0])], "doc_id long, text string")
    before = shuffled_files(spark)
    left = line_dedup.drop_repeated_lines(docs).where("text != ''").count()
    written = sum(size for name, size in shuffled_files(spark).items() if name not in before)
    assert left == 400
    assert written < sum(map(len, lines)) / 4


def test_filters_know_all_their_values_and_few_others(spark):
    values = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 20_000)
    bits = groups.bits_of(spark.createDataFrame([(int(v),) for v in values[:5000]], "value long"), 5000)
    known = groups.may_be_in(bits, values)
    assert known[:5000].all() and known[5000:].mean() < 0.02


def test_lines_that_differ_in_too_many_words_stay(spark):
    # Eight words allow one edit; the second line has two.
    lines = [sentence(600 + i, 8) for i in range(300)]
    far = [changed(line, i % 4, 4 + i % 4) for i, line in enumerate(lines)]
    assert lines_left(spark, [" ".join(line) for line in [*lines, *far]]) == list(range(600))


def test_lines_of_scripts_without_spaces(spark):
    # Made-up strings of characters, not sentences.
    line = "".join(chr(0x4E00 + 37 * i) for i in range(30))
    rows = [(1, line), (2, line[:-1] + "々"), (3, line[:4]), (4, line[:4]), (5, line[::-1])]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, lines int, doc int")
    found = {r.doc_id: (r.text, r.lines, r.doc) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {i: ("" if i == 2 else t, 1, 2) for i, t in rows}


def test_contamination_equals_a_scan_of_every_window(spark):
    item, short = sentence(6, 14), sentence(7, 4)
    rows = [
        (1, " ".join(sentence(8) + item + sentence(9))),
        (2, "--".join(short).upper()),
        (3, " ".join(item[:9])),
        (4, " ".join(item[2:12] + item[2:12])),
        (5, None),
        (6, "É " + " ".join(short[:3])),
    ]
    items = [(10, " ".join(item)), (11, " ".join(item).upper()), (12, " ".join(short)), (13, None), (14, "?"), (10, " ".join(item))]
    found = decontamination.contamination(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in found.collect()} == {
        1: (94, 14, [10, 11]), 2: (4, 4, [12]), 3: (9, 0, []), 4: (20, 20, [10, 11]), 5: (0, 0, []), 6: (4, 0, [])
    }


def test_contamination_without_items(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(docs, none).where("n_hit > 0 or size(items) > 0").count() == 0


def test_packing_fills_sequences_with_whole_documents(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = packing.tokenizer_file()
    pieces = packing.token_pieces(docs, path, capacity=64)
    places = packing.pack(pieces.drop("ids"), capacity=64)
    library = tokenizers.Tokenizer.from_file(path)
    rebuilt = {}
    for row in packing.sequences(pieces, places).join(places, "sequence_id").collect():
        own = bytes(row.ids)[4 * row.offset : 4 * (row.offset + row.length)]
        rebuilt.setdefault(row.doc_id, {})[row.start] = own
        assert len(row.ids) <= 256
    for row in docs.collect():
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 0]
        joined = b"".join(v for _, v in sorted(rebuilt[row.doc_id].items()))
        assert joined == b"".join(i.to_bytes(4, "little") for i in ids)


def test_best_fit_packs_tightly():
    counts = packing.np.zeros(101, packing.np.int64)
    counts[[60, 40, 30, 10, 100]] = 5, 3, 4, 7, 2
    plan = packing.best_fit(counts)
    assert plan["sequence"].max() + 1 <= 9


@pytest.mark.parametrize("text", ["<|endoftext|> it's", "É é ß İ ΑΣ 12ab", "a\tb\x1cc\xa0d", "日本語 😀, x!?", "''''s 'LL"])
def test_words_are_encoded_as_the_library_does(text):
    tokenizers = pytest.importorskip("tokenizers")
    with open(packing.tokenizer_file(), encoding="utf-8") as f:
        definition = f.read()
    ids = tokenizers.Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert packing._encoder(definition)(text) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_tokenizer_does_not_hold_on_to_words_that_came_once():
    with open(packing.tokenizer_file(), encoding="utf-8") as f:
        encode = packing._encoder(f.read())
    letters = str.maketrans("0123456789", "abcdefghij")
    encode("the word before")
    tracemalloc.start()
    try:
        for at in range(0, 100_000, 1000):
            # Words made up for the test, each of them different.
            encode(" ".join(f"rare{i:06}".translate(letters) for i in range(at, at + 1000)))
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held < 4_000_000


def test_tokenizer_gives_the_same_ids_after_it_forgot_words(monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    monkeypatch.setattr(packing, "REMEMBERED", 3)
    with open(packing.tokenizer_file(), encoding="utf-8") as f:
        definition = f.read()
    encode, tokenizer = packing._encoder(definition), tokenizers.Tokenizer.from_str(definition)
    for text in ["One two, three. Über STRASSE", "two four five; six\nseven", "one Two three! über", "", "a  b ... x1"] * 4:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_languages_are_told_apart(spark):
    # Two made-up languages with their own syllables.
    def text(lang: str, i: int, n: int) -> str:
        syllables = {"aa": "ka lo mi tu", "bb": "sch ung ber ein"}[lang].split()
        digits = hashlib.md5(f"{lang}{i}".encode()).hexdigest() * 9
        return " ".join(syllables[int(digits[k], 16) % 4] + syllables[int(digits[k + 1], 16) % 4] for k in range(n))

    rows = [(text(lang, i, 30), lang) for lang in ("aa", "bb") for i in range(60)] + [(None, "aa"), ("x", None)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    odd = [(text("aa", 99, 200), "aa"), (text("bb", 99, 5), "bb"), (None, "und"), ("", "und"), ("12 ?! ²", "und")]
    found = spark.createDataFrame(odd, "text string, lang string").select("lang", language.language("text", model).alias("p"))
    for row in found.collect():
        assert row.p.lang == row.lang and row.p.accepted == (row.lang != "und") and 0 <= row.p.score <= 1


def test_personal_data_patterns_and_contexts(spark):
    # All addresses and numbers are made up for the test.
    rows = [(i, f"please write to customer{i}@mail.example and {i}") for i in range(40)]
    rows += [(100, "please write to AB-77123, room 55512"), (101, None), (102, ""), (103, "7" * 30_000 + " a@b.c_d@e.f")]
    rows += [(104, "ip 1.2.3.4.5.6.7.8 999.1.1.1 +1 (555) 123-4567, 4111 1111-1111 1111")]
    found = {r.doc_id: r for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in found[100].learned] == [("id", 16, 24)] and not found[100].spans
    assert not found[101].spans and not found[102].learned
    assert [tuple(s) for s in found[103].spans] == [("email", 30001, 30006), ("email", 30006, 30012)]
    assert [s.kind for s in found[104].spans] == ["ip", "ip", "phone", "card"]


def test_operators_accept_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert ngram_join.near_duplicates(empty).count() == 0
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    assert personal_data.personal_data(empty).count() == 0
    assert packing.pack(packing.token_pieces(empty, packing.tokenizer_file(), with_ids=False)).count() == 0
    assert empty.select(language.language("text", language.train(empty))).count() == 0
