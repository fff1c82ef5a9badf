"""Token counts and packed ids against the tokenizer run on whole texts."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tilewise.llm.packing import ID_BYTES, Encoder, pack, packed_documents, piece_lengths
from tilewise.llm.token_counts import TokenCounter, document_token_counts, with_token_counts
from tilewise.llm.tokenizer import LETTER, tokenizer_file


def texts():
    rng = random.Random(1)
    letters = [chr(c) for c in range(32, 0x250)]
    pieces = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "word", " Word", "don't", "'s", "'S", "...", "é", "É", "é", "\xa0", "　", "\x1c", "\x85",
              "漢字", "🙂", "١٢", "12", "²", "ª", "İ", "ß", "ǅ", "Σ", "ΟΔΟΣ", "<|endoftext|>", "<|startoftext|>", "\0", "_", "#$%", "́", "​"]
    made = ["".join(rng.choices(pieces, k=rng.randrange(1, 14))) for _ in range(3000)]
    made += ["".join(rng.choices(letters, k=rng.randrange(1, 20))) for _ in range(3000)]
    return ["", *letters, *made, "a" * 3000, "long text, " * 3000]


@pytest.mark.parametrize(("memo", "name"), [(TokenCounter, "byte_bpe_50k.json"), (Encoder, "word_bpe_49k.json")])
def test_units_encode_as_whole_texts(memo, name):
    tokenizer = Tokenizer.from_str(tokenizer_file(name))
    own = memo(tokenizer_file(name))
    for text, whole in zip(texts(), tokenizer.encode_batch(texts(), add_special_tokens=False)):
        if memo is TokenCounter:
            assert own.count(text) == len(whole.ids), ascii(text)
        else:
            assert np.frombuffer(own.ids(text), "<u4").tolist() == whole.ids, ascii(text)


def test_letters_are_letters():
    import re
    assert all(chr(c).isalpha() for c in range(0x250) if re.fullmatch(f"[{LETTER}]", chr(c)))


def test_counts_of_null_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "two words"), (None, "two words")], "n_bytes long, text string")
    rows = with_token_counts(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    assert sorted(r.n_tokens for r in rows) == [0, 0, 2, 2]
    with pytest.raises(ValueError):
        with_token_counts(docs, tokenizer_file("byte_bpe_50k.json"), column="N_bytes")


def test_counts_of_the_documents_table(spark, small_dir):
    tokenizer = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json"))
    known = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in document_token_counts(spark, small_dir).collect():
        text = known.pop(r.doc_id)
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 512)
    assert not known


@pytest.mark.parametrize("capacity", [64, 2048])
def test_piece_lengths_add_up(capacity):
    for n in range(3 * capacity):
        assert sum(piece_lengths(n, capacity)) == n


def padding(lengths, capacity):
    return sum(capacity - n for n in lengths if n & (n - 1))


def test_packing_round_trip(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["the", "Of", "zug,", "été"], k=rng.choice([0, 1, 7, 63, 64, 300, 700])))) for i in range(300)]
    rows += [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in pack(docs, tokenizer_file("word_bpe_49k.json"), capacity=256).collect():
        by_doc[r.doc_id].append((r.start, bytes(r.ids), r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, len(r.ids) // ID_BYTES))
    for key, text in rows:
        ids = b"".join(p[1] for p in sorted(by_doc[key]))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        at = 0
        for start, part, total in sorted(by_doc[key]):
            assert start == at and total == len(ids) // ID_BYTES
            at += len(part) // ID_BYTES
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    lengths = [sum(n for _, n in pieces) for pieces in by_sequence.values()]
    assert padding(lengths, 256) <= 0.02 * sum(lengths)
    assert pack(docs.limit(0), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_pieces_of_the_documents_table(spark, small_dir):
    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json"))
    texts_by_id = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    seen = defaultdict(int)
    for r in packed_documents(spark, small_dir).collect():
        ids = [*tokenizer.encode(texts_by_id[r.doc_id], add_special_tokens=False).ids, 1][r.start:r.start + r.length]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
        seen[r.doc_id] += r.length
        assert seen[r.doc_id] <= r.doc_tokens
    assert seen.keys() == texts_by_id.keys()
