"""Byte-level BPE against the tokenizer library, with made-up texts."""

import os
import random
from itertools import accumulate

import pytest
import tiktoken

from drivescope.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), byte_bpe.RANK_FILE)
BITS = ["'", "s", "re", "ll", "t", " ", "  ", "\n", "\t", "a", "é", "1", "٣", "!", "-", "中", "\xa0", "😀", "'S", " '", "\x00"]

pytestmark = pytest.mark.skipif(not os.path.exists(RANKS), reason="needs the vocabulary files in TOKENIZER_DIR")


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as f:
        ranks = byte_bpe._read_ranks(f.read())
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_bytes_of_whole_texts(spark, library):
    draw = random.Random(5)
    texts = ["".join(draw.choices(BITS, k=draw.randrange(14))) for _ in range(3000)]
    texts += [None, "", " ", "'", "it's they'll 'twas", "a" * 30000, "=" * 9000 + "\n\n x", " " * 5000, "it's " * 9000, "it's", "it's"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as ids", "2 as starts")
    tokens = byte_bpe.vocabulary(spark, RANKS)
    found = byte_bpe.decode(byte_bpe.encode(docs, tokens), tokens).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
        widths = [len(library.decode_single_token_bytes(i)) for i in row["ids"]]
        assert row["starts"] == [0, *accumulate(widths)][:-1]


def test_long_pieces_merge_like_short_ones(library):
    ranks = library._mergeable_ranks
    draw = random.Random(6)
    for _ in range(300):
        piece = "".join(draw.choices("aeinrst", k=draw.randrange(2, 60))).encode()
        if piece not in ranks:
            assert byte_bpe._merge_long(piece, ranks) == byte_bpe.merge(piece, ranks)


def test_a_stretch_of_tokens_decodes_to_its_bytes(spark):
    tokens = byte_bpe.vocabulary(spark, RANKS)
    docs = spark.createDataFrame([(1, "one two three four")], "doc_id long, text string")
    cut = byte_bpe.encode(docs, tokens).selectExpr("doc_id", "slice(ids, 2, 2) as ids", "slice(starts, 2, 2) as starts")
    assert bytes(byte_bpe.decode(cut, tokens).first()["decoded"]) == b" two three"


def test_no_documents(spark):
    tokens = byte_bpe.vocabulary(spark, RANKS)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.decode(byte_bpe.encode(none, tokens), tokens).count() == 0
