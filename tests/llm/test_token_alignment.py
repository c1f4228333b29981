"""Token alignment against a plain comparison of every pair of tokens."""

import os
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from lookupforge.llm import token_alignment
from lookupforge.llm.byte_encoder import decoder, encoder, token_bytes
from lookupforge.llm.pieces import read_tokenizer

# Made-up texts: accents, ligatures, byte tokens, special tokens' strings, runs of blanks, repeats.
TEXTS = ["The cat sat on the mat.", "The cat sat on the mat.", "Één wörd  and\ttwo\n\nlines", "", None, " ",
         "a<|endoftext|>b</s>", "中文字符 🙂 ﬁ", "x" * 300 + "  " * 20 + "y", "▁ real underline", "1234567890 (a,b;c|d)",
         "\n" * 50]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def brute_force(texts, files):
    """Per text: counts, groups and links, found by comparing each A token with each B token."""
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    of_a = token_bytes(read_tokenizer(files[0]))

    def of_b(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    def spans(ids, parts):
        end, found = 0, []
        for i, part in zip(ids, parts):
            found.append((end, end + len(part), i))
            end += len(part)
        return found

    rows = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        parts_a, parts_b = [of_a[i] for i in a], [of_b(i) for i in b]
        if not text or not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
            rows.append((0, 0, "", []))
            continue
        a, b = spans(a, parts_a), spans(b, parts_b)
        cuts = sorted({end for _, end, _ in a} & {end for _, end, _ in b})
        groups = [(",".join(str(i) for s, e, i in a if low <= s and e <= high)
                   + "|" + ",".join(str(i) for s, e, i in b if low <= s and e <= high))
                  for low, high in zip([0, *cuts], cuts)]
        links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
        rows.append((len(a), len(b), ";".join(groups), links))
    counts = Counter(link for *_, links in rows for link in links)
    best = {}
    for (_, j), count in counts.items():
        best[j] = max(best.get(j, 0), count)
    return [(n_a, n_b, len(groups.split(";")) if groups else 0, groups, len(links),
             sum(counts[link] == best[link[1]] for link in links), sum(map(counts.get, links)))
            for n_a, n_b, groups, links in rows]


def test_equals_a_comparison_of_all_tokens(spark, files):
    ids = [*range(len(TEXTS) - 1), None]
    # A column of the input that is named like a result must not get in the way.
    documents = spark.createDataFrame([(i, text, "x") for i, text in zip(ids, TEXTS)],
                                      "doc_id long, text string, n_a string")
    result = token_alignment.score_alignments(token_alignment.align_tokens(documents, *files), files[1])
    found = {row.doc_id: (row.n_a, row.n_b, row.n_groups, row.groups, row.n_links, row.n_best, row.count_sum)
             for row in result.collect()}
    assert found == dict(zip(ids, brute_force(TEXTS, files)))


def test_small_slices_and_a_shuffled_join_change_nothing(spark, files, monkeypatch):
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")

    def rows():
        aligned = token_alignment.align_tokens(documents.coalesce(1), *files)
        return sorted(token_alignment.score_alignments(aligned, files[1]).collect())

    expected = rows()
    monkeypatch.setattr(token_alignment, "MOST_BROADCAST_PAIRS", 0)
    assert rows() == expected
    one_by_one = [token_alignment._align([text], read_tokenizer(files[0]), open(files[1], "rb").read())
                  for text in TEXTS]
    assert [part["groups"][0].as_py() for part in one_by_one] == [row.groups for row in expected]


def test_no_documents(spark, files):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert not token_alignment.score_alignments(token_alignment.align_tokens(documents, *files), files[1]).collect()


def test_fast_encoder_gives_the_tokenizers_ids(files):
    definition = read_tokenizer(files[0])
    exact = Tokenizer.from_str(definition)
    characters = [chr(c) for c in range(1, 0x3100)]
    texts = [*map("a{0}b {0} 1{0}2 {0}{0}a".format, characters), " " * 2_000_000 + "x", "a <|endoftext|> b", ""]
    ids = [*range(256), 50256, 300, 50256, 99_999, *range(40_000, 41_000)]  # bytes that are no text, an unknown id
    assert decoder(definition)(ids) == exact.decode(ids, skip_special_tokens=False)
    for special in (True, False):
        exact.encode_special_tokens = not special
        encode = encoder(definition, special)
        assert all(encode(text) == exact.encode(text, add_special_tokens=False).ids for text in texts)


def digest(groups):
    return sha256(groups.encode()).hexdigest() if groups else ""


def test_query_digests_the_groups(spark, files, tmp_path):
    from lookupforge.llm.queries import aligned_tokens
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = {row.doc_id: row.groups_sha256 for row in aligned_tokens(spark, str(tmp_path)).collect()}
    assert found == {i: digest(row[3]) for i, row in enumerate(brute_force(TEXTS, files))}
