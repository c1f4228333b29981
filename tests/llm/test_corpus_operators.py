"""Corpus operators against plain single-machine versions, on small tables with odd rows.

All texts, identifiers and pages here are made up for the tests.
"""

import hashlib
import json
import os
import random
import re
import struct
import zlib
from array import array
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lookupforge.llm import (bpe, contamination, license_scan, main_text, near_duplicates, personal_data, quality,
                             token_counts, token_files, url_filter)
from lookupforge.llm.lexicon import Lexicon, compile_lexicon
from lookupforge.llm.pieces import PieceCache, splitter

LONG = " ".join(f"word{i % 977} and more" for i in range(20_000))
EDITED = " ".join(f"token{i}" for i in range(200))
TEXTS = [None, "", "   \n\t ", "one", "one", "Hello there, world", LONG, LONG, EDITED,
         EDITED.replace("token50 ", "other "), EDITED.replace("token5 ", "this "), "no email here\n\nno email here",
         "plain ada@host.example 10.0.0.1 card 4111 1111 1111 1111 +1 (555) 010-9999", "a  b\n c <|endoftext|> d é 👍"]
COLUMNS = "doc_id long, text string, ids string, kept int, component_id string, host string"


@pytest.fixture(scope="module")
def documents(spark):
    """Repeated ids and texts, NULLs in both, and columns named like those of results."""
    rows = [(None if i == 3 else i // 2 * 2, text, "x", 1, "y", "z") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def expected_ids(tokenizer_file, text):
    return Tokenizer.from_file(tokenizer_file).encode(text or "", add_special_tokens=False).ids


def test_every_operator_takes_an_empty_table(spark, documents, tokenizer_file):
    none = documents.limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    labels = spark.createDataFrame([], "page_id long, bad int")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (personal_data.find_personal_data(none), near_duplicates.find_near_duplicates(none),
                   near_duplicates.keep_one_of_each(none), quality.judge(none), quality.keep_good(none),
                   url_filter.judge_urls(pages, labels), contamination.find_contamination(documents, items),
                   contamination.drop_contaminated(none, items), token_counts.count_tokens(none, tokenizer_file),
                   bpe.decode_ids(bpe.encode_texts(none, tokenizer_file), tokenizer_file),
                   main_text.extract_main_text(pages), license_scan.scan_licenses(none),
                   token_files.read_token_files(token_files.write_token_files(none, tokenizer_file, 2))):
        assert result.collect() == []


def test_tokens_equal_the_tokenizers(documents, tokenizer_file):
    counted = token_counts.count_tokens(documents, tokenizer_file).collect()
    expected = [expected_ids(tokenizer_file, text) for text in TEXTS]
    assert [(row.n_tokens, row.n_bytes) for row in counted] == [
        (len(ids), len((text or "").encode())) for ids, text in zip(expected, TEXTS)]
    encoded = bpe.encode_texts(documents, tokenizer_file)
    assert [row.ids for row in encoded.collect()] == expected
    assert [row.text for row in bpe.decode_ids(encoded, tokenizer_file).collect()] == [text or "" for text in TEXTS]


def test_pieces_give_the_tokens_of_the_whole_text(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        split = splitter(file.read())
    for text in ("a  b", " \n x", "a \n b", "it's  <|endoftext|> b ", "\u00a0 x\x1c y", "x" * 3 + " " * 9):
        pieces = [i for piece in split(text) for i in expected_ids(tokenizer_file, piece)]
        assert pieces == expected_ids(tokenizer_file, text)
    assert split("a b") == ["a", " b"]
    assert splitter(json.dumps({"normalizer": {"type": "Lowercase"}}))("a b") == ["a b"]


def test_pieces_put_together_from_parts_equal_whole_ones(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    whole = Tokenizer.from_str(definition)
    tokens, split = PieceCache(definition, lambda ids: array("i", ids).tobytes()), splitter(definition)
    parts = ["a", "Été", "ß", "ª", "×", "'s", "n't", " ", "  ", "\n", "\n\n", "\r\n", "\u00a0", "1", "½", ".", "$$", "[",
             "日本", "и", "\u0301", "😀", "<|endoftext|>", "<|", " the"]
    for text in map("".join, product(parts, repeat=3)):
        assert b"".join(map(tokens.__getitem__, split(text))) == array(
            "i", whole.encode(text, add_special_tokens=False).ids).tobytes()


def test_lexicon_finds_its_words_and_no_others(tmp_path):
    words = {"stop": [1], "stops": [2, 3], "top": [4], "tops": [], "été": [5, 6, 7]}
    (tmp_path / "lexicon").write_bytes(compile_lexicon(words))
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    assert {word: lexicon.get(word) for word in words} == words
    assert [lexicon.get(word) for word in ("", "sto", "stopsx", "é")] == [None] * 4


def test_token_files_give_back_each_document(documents, tokenizer_file):
    files = token_files.write_token_files(documents, tokenizer_file, end_id=2)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda row: row.start)
    ids = [row.doc_id for row in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    assert [row.start for row in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    expected = [[*expected_ids(tokenizer_file, text), 2] for text in TEXTS]
    assert sorted((row.n_tokens, row.ids_crc32) for row in rows) == sorted(
        (len(t), zlib.crc32(struct.pack(f"<{len(t)}I", *t))) for t in expected)


def test_damage_in_a_token_file_is_noticed(tmp_path):
    with open(tmp_path / "tokens", "wb") as out:
        writer = token_files.TokenFileWriter(out, 2)
        writer.add(None, b"\1\0\2\0")
        writer.add(7, b"\3\0")
        writer.finish()
    data = bytearray((tmp_path / "tokens").read_bytes())
    with open(tmp_path / "tokens", "rb") as file:
        stored = token_files.TokenFile(file, len(data))
        assert stored.doc_ids == [None, 7] and stored[0].tolist() == [1, 2] and stored[1].tolist() == [3]
    data[data.index(b"\1\0\2\0")] = 9
    (tmp_path / "tokens").write_bytes(data)
    with open(tmp_path / "tokens", "rb") as file, pytest.raises(ValueError):
        token_files.TokenFile(file, len(data))[0]


def brute_force_groups(rows):
    """The smallest id of each row's group, from all pairs of shingle sets."""
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return set(zip(words, words[1:])) or ({tuple(words)} if words else set())

    sets, group = [shingles(text) for _, text in rows], list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    smallest = [min((i for (i, _), g in zip(rows, group) if g == own and i is not None), default=None)
                for own in group]
    return [(i, len(s), least) for (i, _), s, least in zip(rows, sets, smallest)]


def test_near_duplicates_equal_brute_force(spark, documents):
    chain = [" ".join([f"w{k}" for k in range(i * 4, 100 + i * 4)]) for i in range(12)]
    rows = [(row.doc_id, row.text) for row in documents.collect()] + [(100 + i, text) for i, text in enumerate(chain)]
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    order = lambda row: tuple((value is not None, value) for value in row)
    assert (sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=order)
            == sorted(brute_force_groups(rows), key=order))
    assert {r.component_id for r in found if (r.doc_id or 0) >= 100} == {100}


def test_longer_shingles_link_fewer_edited_copies(spark):
    words = [f"w{i}" for i in range(100)]
    edited = [f"new{i}" if i % 20 == 10 else word for i, word in enumerate(words)]
    texts = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert near_duplicates.keep_one_of_each(texts).count() == 1
    assert near_duplicates.keep_one_of_each(texts, size=5).count() == 2


def test_one_document_of_each_group_stays(documents):
    kept = near_duplicates.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    texts = [row.text for row in kept.collect()]
    assert texts.count(LONG) == 1 and sum((text or "").startswith("token0") for text in texts) == 1


def test_quality_measures_and_verdicts(documents):
    measured = quality.Measured("a b c a b c\n\na b c a b c\n#x")
    assert (measured.n_words, measured.n_repeat_words, measured.n_dup_lines, measured.n_symbols,
            measured.word_chars) == (13, 12, 1, 1, 14)
    verdicts = quality.judge(documents).collect()
    assert [row.kept for row in verdicts] == [text == EDITED or (text or "").startswith("token0") for text in TEXTS]
    assert quality.keep_good(documents).count() == sum(row.kept for row in verdicts)


def brute_force_measures(text):
    """Words, characters in them, symbols, repeated lines and repeated words by their definitions."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [words[i:i + 3] for i in range(len(words) - 2)]
    repeated = {k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(i, i + 3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_quality_measures_equal_brute_force():
    rnd = random.Random(5)
    for _ in range(300):
        text = "".join(rnd.choice(["a", "b", "é", " ", " ", "\n", "\t", "\r", "\x0b", "\x0c", "#", "\u00a0", "\x1c", "$"])
                       for _ in range(rnd.randrange(60)))
        m = quality.Measured(text)
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == brute_force_measures(text)


def test_costly_rules_only_see_what_others_let_pass(documents):
    def costly(m):
        if m.n_words < 50:
            raise AssertionError("a text that was already rejected")
        return False

    rules = (quality.Rule("few_words", lambda m: m.n_words < 50), quality.Rule("costly", costly))
    assert documents.where(quality.passes(F.col("text"), rules)).count() == sum(len((t or "").split()) >= 50 for t in TEXTS)
    by_name = {rule.name: rule for rule in quality.RULES}
    numbered = " ".join(f"{i}-{i * i}" for i in range(200))
    loop = "".join(f"The same long sentence with hardly a change in it, number {i % 3}.\n" for i in range(400))
    assert by_name["few_letters"].rejects(quality.Measured(numbered)) and by_name["repeats_itself"].rejects(quality.Measured(loop))
    assert not any(by_name[name].rejects(quality.Measured(EDITED)) for name in ("few_letters", "repeats_itself"))


def test_quality_verdicts_agree_with_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null")
    judged = quality.judge(spark.read.parquet(f"{sf001}/documents.parquet")).join(labels, "doc_id")
    long_enough = judged.where("n_words >= 50")
    assert long_enough.where("kept = (quality = 1)").count() == long_enough.count() > 200


@pytest.mark.parametrize("text, hidden", [
    ("mail ada (at) host dot example now", "ada (at) host dot example"),
    ("mail ada at host dot org now", "ada at host dot org"),
    ("call plus one five five five zero one zero nine nine nine nine", "plus one five five five zero one zero nine nine nine nine"),
    ("from 192 dot 168 dot 0 dot 12", "192 dot 168 dot 0 dot 12"),
    ("аdа@host.example", "аdа@host.example"),
])
def test_disguised_identifiers_map_back_to_the_source(text, hidden):
    found = [text[a:b] for spans in personal_data.disguised(text, []).values() for a, b in spans]
    assert found == [hidden]


@pytest.mark.parametrize("text, masked", [
    ("call +4930 one 2345 six now", "call [PHONE] now"),
    ("card 5500 0000 0000 000 four.", "card [CARD]."),
    ("card 4111 1111 1111 111 o\u200bne", "card [CARD]"),
    ("mail ada @ host.example now", "mail [EMAIL] now"),
    ("lunch @ 12.30, or look at host.example", "lunch @ 12.30, or look at host.example"),
    ("mail a dot b dot c dot d dot e (at) host dot org now", "mail [EMAIL] now"),
    ("mail ada at a dot b dot c dot d dot e dot f dot g dot org now", "mail [EMAIL] now"),
])
def test_single_spelled_digits_and_spaced_signs(text, masked):
    assert personal_data.masked(text) == masked


def test_personal_data_leaves_clean_text_alone(documents):
    clean = "Look at the dot on the line at noon. One two three, go."
    assert personal_data.masked(clean) == clean
    found = personal_data.find_personal_data(documents).collect()[12]
    assert (found.n_email, found.n_ip, found.n_card, found.n_phone, found.n_disguised) == (1, 1, 1, 1, 0)
    assert found.base_sha256 == hashlib.sha256(found.spans.encode()).hexdigest()
    masked = personal_data.mask_personal_data(documents).collect()
    assert masked[12].text == "plain [EMAIL] [IP] card [CARD] [PHONE]" and masked[0].text is None


def test_benchmark_items_are_found_when_edited(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards brew dark coffee at dawn"
    edited = item.replace("brown", "red").replace("seven", "eight")
    rows = [(1, f"before {item} after"), (2, f"{LONG} {edited.upper()}!"), (3, "the quick dog"), (4, None), (4, item), (5, "It was too short.")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = contamination.find_contamination(texts, items).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(1, 7), (2, 7), (4, 7), (5, 9)]
    assert {row.doc_id: row.score == 1 for row in found} == {1: True, 2: False, 4: True, 5: True}
    assert sorted(row.doc_id for row in contamination.drop_contaminated(texts, items).collect()) == [3, 4]


def test_benchmark_items_are_found_where_only_an_edited_copy_exists(spark):
    words = [f"word{i}" for i in range(40)]
    edited = [f"new{i}" if i % 5 == 4 else word for i, word in enumerate(words)]
    texts = spark.createDataFrame([(1, " ".join(edited))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = contamination.find_contamination(texts, items).collect()
    assert [(row.doc_id, row.item_id, row.score, row.end_word) for row in found] == [(1, 7, (2 * 32 - 7) / 80, 39)]


def test_every_edited_copy_that_scores_enough_is_found():
    """Against an alignment of each item with the whole text, over copies with words replaced, left out and put in."""
    rnd = random.Random(3)
    items = [(i, [f"w{rnd.randrange(400)}".encode() for _ in range(rnd.randrange(12, 40))]) for i in range(60)]
    index, found, expected = contamination.ItemIndex(items), 0, 0
    for share in (0.1, 0.2, 0.3, 0.35):
        for item_id, words in items:
            edits = ([], [b"new"], [b"w7", b"new"])
            text = [b"before", *(w for word in words for w in (rnd.choice(edits) if rnd.random() < share else [word])), b"after"]
            numbers = np.array([index.numbers.get(word, 0) for word in text])
            if contamination.aligned(index.items[item_id][1], numbers)[0] >= 0.5:
                expected += 1
                found += item_id in {match[0] for match in index.matches(b" ".join(text).decode(), 0.5)}
    assert expected > 150 and found >= 0.98 * expected


def test_every_third_word_replaced_leaves_no_three_in_a_row_but_is_found():
    words = [f"word{i}".encode() for i in range(31)]
    text = " ".join("new" if i % 3 == 2 else f"word{i}" for i in range(31))
    assert [match[0] for match in contamination.ItemIndex([(7, words)]).matches(text, 0.5)] == [7]


def test_short_items_and_a_phrase_that_many_items_share():
    phrase = "which of the following is true about"
    items = [(i, f"{phrase} {' '.join(f'u{i}x{k}' for k in range(9))}".encode().split()) for i in range(300)]
    index = contamination.ItemIndex([*items, (900, [b"forty", b"two"]), (901, [b"xyzzy"])])
    assert list(index.matches(f"so {phrase} cats", 0.5)) == []
    text = f"{phrase} {' '.join(f'u5x{k}' for k in range(9))} is forty two, not two forty. xyzzy"
    assert {match[:2] for match in index.matches(text, 0.5)} == {(5, 1.0), (900, 1.0), (901, 1.0)}


def test_url_rules_and_reputation(spark):
    urls = {1: "https://Shop.example.com/en/1?x", 2: "http://www.example.com/en/", 3: "http://a.net/es/#t", 4: None,
            5: "no scheme", 6: "http://spam.org/a", 7: "http://good.org/b://c", 8: "http://x.com"}
    pages = [(i, url) for i, url in urls.items()] + [(100 + i, "http://spam.org/p") for i in range(200)]
    pages += [(400 + i, "http://good.org/p") for i in range(200)]
    labels = [(100 + i, 1) for i in range(200)] + [(400 + i, 0) for i in range(200)] + [(None, 1), (6, None)]
    judged = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string"),
                                   spark.createDataFrame(labels, "page_id long, bad int"))
    found = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in judged.collect()}
    assert [found[i] for i in urls] == [
        ("shop.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("a.net", "/es/", "net/es/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("spam.org", "/a", None, "block"), ("good.org", "/b://c", None, "allow"), ("x.com", "", None, "allow")]


def test_main_text_without_an_article_element():
    page = ("<body class='no-sidebar'><header>Site</header><div class=menu><a>x</a></div><div id=content><h2>Title</h2>"
            "<p>Some long text here, and\n more of it.<p>Ti.</p><div class='ad-slot'>buy</div><p>End &amp; out</div>"
            "<div class='comments'><p>Nice post, I agree with all of it</p></div><footer>f</footer>")
    assert main_text.main_text(page) == "Title\nSome long text here, and more of it.\nTi.\nEnd & out"
    assert main_text.main_text(None) == main_text.main_text("<script>var t='</p>'</script>") == ""


def test_an_article_element_alone_does_not_decide():
    text = "\n".join(f"Paragraph {i} of the story, long enough to be one." for i in range(6))
    story = "".join(f"<p>{line}</p>" for line in text.split("\n"))
    gap = "<div class=ad>a</div><div class=ad>b</div><div class=ad>c</div>"
    assert main_text.main_text(f"<div>{story}</div>{gap}<article>Next</article>") == text
    comments = "<section class=comments><article><p>I liked this story a lot, thank you</p></article></section>"
    assert main_text.main_text(f"<p>By Ada</p><article>{story}{comments}{gap}<p>End</p></article>") == f"{text}\nEnd"
    assert main_text.main_text(f"<form><p>Menu</p><article>{story}</article></form>") == text


@pytest.mark.parametrize("frame", [
    '<div class="layout-right-sidebar">{}</div>', '<div class="page comments-open">{}</div>',
    '<article class="post share-enabled">{}</article>', '<div class="sidebar-right"><article>{}</article></div>',
    '<div id="social">{}</div>'])
def test_class_names_do_not_remove_the_article(frame):
    story = [f"Paragraph {i} of the story, long enough to be one." for i in range(6)]
    html = "".join(f"<p>{line}</p>" for line in story) + "<div class=sidebar><p>More from this author</p></div>"
    comments = "<div class=comments>" + "<p>I liked this story a lot, thank you for it</p>" * 9 + "</div>"
    assert main_text.main_text(f"<nav>Home</nav>{frame.format(html)}{comments}") == "\n".join(story)


def test_tags_that_never_end_take_time_in_proportion():
    assert main_text.main_text("<p>One line of text</p>" + "<a " * 200_000) == "One line of text"


def test_license_templates_are_found_exactly(documents, spark):
    index = license_scan.TemplateIndex(license_scan.TEMPLATES, {}, 0.8)
    for label, notice in license_scan.TEMPLATES.items():
        words = license_scan.lower_plain_words(f"{'filler text ' * 300}{notice}{' more' * 100}")
        found = index.matches(words)
        assert found[label] == 1.0 and label in index.labels(found)
    row = license_scan.scan_licenses(spark.createDataFrame(
        [(1, "Under the MIT License. MIT license, CC-BY 4.0")], "doc_id long, text string")).first()
    assert (row.n_words, row.n_base, row.first_word, row.last_word, row.labels) == (10, 3, 2, 6, "cc-by,mit")
    assert {row.labels for row in license_scan.scan_licenses(documents).collect()} == {""}


def test_long_odd_texts_take_time_in_proportion(spark, tokenizer_file):
    """Texts made up to be slow: zeros before an address, a phrase many times, no blank at all."""
    assert personal_data.find_ips("0" * 5000 + "1.2.3.4") == [(0, 5007)] and not personal_data.find_ips("1.2.3.0256")
    words = b"mit license x".split() * 20_000
    places = license_scan.phrase_places(words, {b"mit license": "mit"})
    assert places == [(3 * i, "mit") for i in range(20_000)]
    text = "ab-cd.\n" * 60_000
    row, = bpe.encode_texts(spark.createDataFrame([(text,)], "text string"), tokenizer_file, "decoded").collect()
    assert row.decoded == text
    rows = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [row.text for row in bpe.decode_ids(rows, tokenizer_file).collect()] == [None, ""]
