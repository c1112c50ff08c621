"""Token ids, counts, files and packing against the tokenizer libraries on whole texts."""

import hashlib
import zlib
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm.packing import pack
from footfall.llm.pieces import BYTE_LEVEL_PATTERN, PieceEncoder, encoder, tokenizer_path, tokenizer_spec
from footfall.llm.sentencepiece_bpe import RankCodec, encode_documents
from footfall.llm.token_counts import TokenCounter, count_tokens
from footfall.llm.token_file import Sequences, file_system, read_documents, write_tokens
from footfall.session import fresh_dir

BYTES, WORDS, RANKS = map(tokenizer_path, ("byte_bpe_50k.json", "word_bpe_49k.json", "byte_bpe_50k.tiktoken"))
texts = st.lists(st.sampled_from(["the", " thing", " ", "  ", "\n", "\t", "'ll", "'", "Σ", "É", "é", "12", "½", "...", "\x1c",
                                  " ", "日本", "🙂", "<|endoftext|>", "ing", "a"]) 
                 | st.text(st.characters(codec="utf-8", exclude_categories=["Cn", "Cs"]), max_size=4), max_size=12).map("".join)


@pytest.fixture(scope="module")
def libraries():
    codec = RankCodec(tokenizer_spec(RANKS))
    ranks = tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_PATTERN, special_tokens={},
                              mergeable_ranks={token: i for i, token in enumerate(codec.tokens)})
    return {"codec": codec, "ranks": ranks, "count": TokenCounter(tokenizer_spec(BYTES), chunk=5),
            **{f: (PieceEncoder(tokenizer_spec(f)), Tokenizer.from_file(f)) for f in (BYTES, WORDS)}}


@settings(max_examples=400, deadline=None)
@given(texts)
def test_pieces_give_the_ids_of_whole_texts(libraries, text):
    for file in (BYTES, WORDS):
        own, library = libraries[file]
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), np.uint32).tolist() == ids
        if file == BYTES:
            assert libraries["count"].count(text) == len(ids)
    ids = libraries["codec"].encode(text)
    assert list(ids) == libraries["ranks"].encode_ordinary(text)
    assert libraries["codec"].decode(ids) == text.encode()


def test_every_character_is_encoded_as_by_the_library(libraries):
    own, library = libraries[WORDS]
    texts = [f"a{chr(c)}b {chr(c)}1" for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    found = library.encode_batch(texts, add_special_tokens=False)
    assert [t for t, f in zip(texts, found) if np.frombuffer(own.encode(t), np.uint32).tolist() != f.ids] == []


def test_remembered_pieces_are_bounded_by_their_bytes():
    # Made-up text without spaces, and many long pieces that never repeat.
    own = PieceEncoder(tokenizer_spec(BYTES), capacity=200_000)
    library = Tokenizer.from_file(BYTES)
    for text in ("日本語" * 30_000, " ".join("日" * 90 + str(i) for i in range(900)), "x" * 3000, " ".join(map(str, range(3000)))):
        assert np.frombuffer(own.encode(text), np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids
        own.encode("")
        for memo in (own.words, own.pieces):
            assert memo.bytes <= 200_000 and sum(len(k) + len(v) for k, v in memo.items()) <= memo.bytes


def test_packing_can_free_the_memory_of_its_workers(spark):
    spec = tokenizer_spec(BYTES)
    docs = spark.createDataFrame([(i, f"some words of text {i}") for i in range(50)], "doc_id BIGINT, text STRING").coalesce(1)

    def remembered(batches, capacity):
        for _ in batches:
            own = encoder(spec, capacity)
            yield pa.RecordBatch.from_arrays([pa.array([len(own.words) + len(own.pieces)])], names=["n"])

    left = []
    for capacity, forget in ((1 << 20, False), (1 << 21, True)):  # each capacity has an encoder of its own
        assert pack(docs, BYTES, capacity=capacity, forget=forget).count() >= 50
        found = spark.range(64, numPartitions=64).mapInArrow(partial(remembered, capacity=capacity), "n long")
        left.append(max(r.n for r in found.collect()))
    assert left[0] > 0 and left[1] == 0


def test_folders_are_named_as_spark_names_them(tmp_path):
    assert file_system(str(tmp_path))[1] == str(tmp_path)
    store, path = file_system("s3a://bucket/tokens?region=us-east-1")
    assert (store.type_name, path) == ("s3", "bucket/tokens")


def test_counts_and_round_trip_of_documents(odd_docs, odd_rows, libraries, no_docs):
    library = libraries[BYTES][1]
    want = Counter((r[0], len((r[1] or "").encode()), n, n > 512) for r in odd_rows
                   for n in [len(library.encode(r[1] or "", add_special_tokens=False).ids)])
    assert Counter(map(tuple, count_tokens(odd_docs, BYTES).collect())) == want
    want = Counter((r[0], len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                    hashlib.sha256((r[1] or "").encode()).hexdigest()) for r in odd_rows
                   for ids in [libraries["ranks"].encode_ordinary(r[1] or "")])
    assert Counter(map(tuple, encode_documents(odd_docs, RANKS).drop("ids").collect())) == want
    assert count_tokens(no_docs, BYTES).count() == encode_documents(no_docs, RANKS).count() == 0


def test_token_files_hold_every_document_in_order(spark, odd_docs, odd_rows, libraries, no_docs):
    files = write_tokens(odd_docs, fresh_dir(spark, "token-test"), WORDS, length=16)
    got = sorted(read_documents(files).collect(), key=lambda r: r.start)
    rows = sorted(odd_rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    start = 0
    stream = []
    for row, found in zip(rows, got, strict=True):
        ids = [*libraries[WORDS][1].encode(row[1] or "", add_special_tokens=False).ids, 1]
        assert tuple(found) == (row[0], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        stream += ids
    at = 0
    for file in files.orderBy("start").collect():
        source = Sequences(file.file)
        own = np.concatenate([source[i][source.mask(i)] for i in range(len(source))])
        assert own.tolist() == stream[at:at + file.tokens]
        at += file.tokens
    assert read_documents(write_tokens(no_docs, fresh_dir(spark, "token-test"), WORDS)).count() == 0


@pytest.mark.parametrize(("size", "open_sequences"), [(64, 2), (1024, 32)])
def test_packing_places_every_token_once(odd_docs, odd_rows, libraries, size, open_sequences, no_docs):
    pieces = pack(odd_docs, BYTES, size=size, open_sequences=open_sequences).collect()
    sequences, tokens = defaultdict(list), Counter()
    for p in pieces:
        ids = np.frombuffer(p.ids, np.uint16)
        assert len(ids) == p.length and zlib.crc32(ids.astype("<u4")) == p.ids_crc32
        sequences[p.sequence_id].append((p.offset, p.length))
        tokens.update((p.doc_id, p.start + i, int(t)) for i, t in enumerate(ids))
    for placed in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(placed))]
        assert [offset for offset, _ in sorted(placed)] == ends[:-1] and ends[-1] <= size
    assert tokens == Counter((r[0], i, t) for r in odd_rows for i, t in enumerate(
        [*libraries[BYTES][1].encode(r[1] or "", add_special_tokens=False).ids, 0]))
    assert len(sequences) <= sum(tokens.values()) / size * 1.15 + 2
    assert pack(no_docs, BYTES).count() == 0
