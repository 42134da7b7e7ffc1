"""Token ids against the public libraries, on texts made up to be awkward."""

import os
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from mandi.llm.bpe import decode, encode, read_ranks
from mandi.llm.token_shards import compress, expand, read_shards, write_shards

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [None, "", " ", "  two  spaces \n\n end ", "it's we'll 'tis don't''s", "aaaaaaaaaaaaaaaa" * 9, "naïve Ünïcödé 漢字かな 🎉👩‍👩‍👧  　x", "<|endoftext|> a1b22 ½ ٣",
         "\x00\x01\x85  tabs\t\tand\r\nlines", "Straße " * 400, "....!!!???---", "é combining"]


def folder():
    return os.environ["TOKENIZER_DIR"]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    for name in ("byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"):
        ranks = read_ranks(os.path.join(folder(), name))
        library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
        rows = decode(encode(docs, ranks), ranks).orderBy("doc_id").collect()
        for row, text in zip(rows, TEXTS, strict=True):
            assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text or "")
            assert bytes(row.decoded) == (text or "").encode() and row.n_tokens == len(row.ids) // 4


def test_shards_hold_all_ids_in_order(spark, scratch):
    path = os.path.join(folder(), "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    docs = spark.createDataFrame(list(enumerate(TEXTS * 5)), "doc_id long, text string")
    with open(path, encoding="utf-8") as file:
        write_shards(docs.repartition(3), file.read(), f"{scratch}/shards")
    rows, start = read_shards(spark, f"{scratch}/shards").orderBy("key").collect(), 0
    assert len(rows) == len(TEXTS) * 5
    for row, text in zip(rows, TEXTS * 5, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_grammar_decodes_any_range():
    rng = np.random.default_rng(2)
    for ids in (np.zeros(0, np.uint32), np.array([7], np.uint32), np.zeros(999, np.uint32), rng.integers(0, 9, 5000).astype(np.uint32)):
        grammar = compress(ids, 4)
        assert expand(*grammar).tolist() == ids.tolist()
        for start, stop in ((0, len(ids) // 2), (len(ids) // 3, len(ids))):
            assert expand(*grammar, start, stop).tolist() == ids[start:stop].tolist()
