"""Operators on single texts: languages, personal data, tokens and their files."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from churnscope.llm import byte_bpe, id_files, language, mixing, personal_data, sharding
from churnscope.llm.documents import text_slices

ODD_TEXTS = ["", " ", "  a  b \n\n c", "\x1c\x1d!a\x85b\xa0c", "a" * 3000, "日本語 漢字 " * 40, "it's we'll 'S", "\n \n x", "a　 b", "😀 👩‍👩‍👧", "<|endoftext|>", "tab\tand\0nul"]


def _tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_languages_of_held_out_documents(spark, medium_dir):
    found = language.document_languages(spark, medium_dir)
    truth = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang")
    held = found.where("held_out").join(truth, "doc_id").where("lang is not null").toPandas()
    assert len(held) > 200 and (held.lang == held.lang_pred).mean() > 0.98


def test_scoring_languages_takes_little_memory():
    texts = pa.RecordBatch.from_pydict({"text": ["ab cd " * 10_000] * 16})
    model = np.zeros((language.BUCKETS + 1, 12), np.float32)
    tracemalloc.start()
    found = [language._posterior(part.column("text").to_pylist(), model) for part in text_slices([texts], "text", language.SLICE_BYTES)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(np.concatenate(found), np.full((16, 12), 1 / 12))
    assert peak < 40 << 20


def test_texts_without_letters_have_no_language(odd_documents):
    kept = language.drop_unknown_language(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 8, 8, 9, 10, 11]
    assert language.drop_unknown_language(odd_documents.limit(0)).count() == 0


@pytest.mark.parametrize("lang", [None, "und"])
def test_documents_stay_when_no_language_is_known(documents, lang):
    docs = documents([(1, "some words"), (2, "12 34 !"), (3, None), (4, "日本")], lang=lang)
    assert sorted(r.doc_id for r in language.drop_unknown_language(docs).collect()) == [1, 4]


def test_documents_without_a_language_get_the_predicted_one(documents):
    known = [documents([(i, t * 3)], lang=lang) for i, (lang, t) in enumerate([("en", "the house and the garden "), ("de", "das Haus und der Garten ")] * 6)]
    docs = known[0]
    for more in [*known[1:], documents([(50, "der Garten und das Haus"), (51, "the garden")], lang=None)]:
        docs = docs.union(more)
    found = {r.doc_id: r.lang for r in language.drop_unknown_language(docs).collect()}
    assert found == {**{i: "de" if i % 2 else "en" for i in range(12)}, 50: "de", 51: "en"}


def _patterns(text):
    """The four patterns as plain expressions."""
    digits = lambda t: re.sub("[^0-9]", "", t)
    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) < 256 for p in t.split("."))),
        (r"[0-9]([ -]?[0-9])+", lambda t: 12 <= len(digits(t)) <= 19 and personal_data.passes_luhn(digits(t))),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
    ]
    return sorted((m.start(), kind, m.end()) for kind, (p, ok) in enumerate(checks) for m in re.finditer(p, text) if ok(m[0]))


def test_pattern_spans_equal_the_plain_expressions():
    draw = random.Random(3)
    for i in range(20_000):
        letters = "a1@..-+ (5)4é" if i % 2 else "0123456789  -..+"
        text = "".join(draw.choice(letters) for _ in range(draw.randint(1, 50)))
        assert personal_data.pattern_spans(text) == _patterns(text), text


def test_random_field_finds_forms_the_patterns_miss():
    # Made-up numbers from ranges reserved for examples.
    text = "call 555-014-4567 now, or (555) 013 4567. See 2020-01-01, no 77123, version 3.0 of 10 20 30 40"
    spans = personal_data.field_spans([text, ""], personal_data.trained_field())
    assert [[text[a:b] for a, _, b in s] for s in spans] == [["555-014-4567", "(555) 013 4567"], []]


@pytest.mark.parametrize("gap", ["\n", " ", "\r\n"])
def test_neighbouring_items_stay_apart(documents, gap):
    # Made-up numbers from ranges reserved for examples and tests.
    lists = [
        ["555-014-4567", "555-013-4568", "555-012-4569"],
        ["(555) 013 4567", "(555) 013 4568"],
        ["555 014 4567", "555 013 4568", "555 012 4569"],
        ["4111.1111.1111.1111", "5500.0000.0000.0004"],
        ["ann@mail.example.org", "555-014-4567", "555-013-4568"],
        ["4111 1111 1111 1111", "555-014-4567"],
    ]
    texts = [gap.join(items) for items in lists]
    rows = personal_data.find_personal_data(documents(list(enumerate(texts)))).collect()
    found = {r.doc_id: [texts[r.doc_id][int(a) : int(b)] for _, a, b in (s.split(":") for s in r.spans.split(",") if s)] for r in rows}
    assert found == dict(enumerate(lists))


def test_personal_data_of_odd_rows(documents, odd_documents):
    # Made-up address with characters of several bytes before it.
    row = personal_data.find_personal_data(documents([(1, "éé ann@mail.example.org 😀")])).first()
    assert (row.n_email, row.spans) == (1, "email:3:23")
    assert [r.spans for r in personal_data.find_personal_data(odd_documents).collect()] == [""] * 10


def test_byte_bpe_gives_the_ids_of_tiktoken(documents, odd_documents):
    path = _tokenizer("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        codec = byte_bpe.ByteBpe(f.read())
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    draw = random.Random(5)
    texts = ODD_TEXTS + ["".join(chr(draw.choice([32, 10, draw.randint(33, 0x2FFF)])) for _ in range(500)) for _ in range(30)]
    ids, counts = codec.encode(texts)
    for text, found in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert found.tolist() == known.encode_ordinary(text)
        assert codec.decode(found) == text.encode()
    rows = byte_bpe.encode_documents(odd_documents, path).collect()
    assert [r.token_ids for r in rows[:2]] == [[], []] and len(rows) == 10


def test_chunk_memory_may_be_forgotten(monkeypatch):
    path = _tokenizer("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        encoder = id_files._encoder(f.read())
    monkeypatch.setattr(encoder, "_limit", 20)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    for text in [*ODD_TEXTS, *(f"some words {i} and more {i * 7}\nlines" for i in range(30)), *ODD_TEXTS]:
        assert encoder([text])[0].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packed_ids_round_trip():
    draw = np.random.default_rng(1)
    for n in (0, 1, 255, 256, 257, 3000):
        for bits in (1, 4, 16, 40, 63):
            ids = draw.integers(0, 1 << bits, n, np.uint64)
            ids[::50] = (1 << 64) - 1  # needs the escape
            assert (id_files.unpack(*id_files.pack(ids), n) == ids).all()


def test_id_files_hold_all_documents_in_order(spark, odd_documents, tmp_path):
    path = f"{tmp_path}/ids"
    id_files.write_ids(odd_documents, _tokenizer("byte_bpe_50k.json"), path)
    rows = id_files.read_ids(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 5, 6, 7, 8, 8, 9, 10, 11, 12]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    assert rows[1].n_tokens == 1


def test_ids_in_files_are_those_of_the_library(spark, odd_documents, tmp_path):
    odd_documents.where("doc_id is not null").distinct().write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(_tokenizer("byte_bpe_50k.json"))
    start = 0
    rows = {r.doc_id: r for r in id_files.written_ids(spark, str(tmp_path)).collect()}
    texts = {r.doc_id: r.text for r in odd_documents.where("doc_id is not null").collect()}
    assert set(rows) == set(texts)
    for doc_id in sorted(texts):
        ids = np.array([*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        row = rows[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_shards_hold_every_row_once(odd_documents, documents, tmp_path):
    many = odd_documents.union(documents([(100 + i, f"text {i}") for i in range(90)]))
    sharding.write_shuffled(many, f"{tmp_path}/a", shards=7)
    rows = sharding.read_shards(many, f"{tmp_path}/a").collect()
    by_shard = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(slots == list(range(len(slots))) and len(slots) in (14, 15) for slots in by_shard.values())
    assert sorted(map(str, (r.record for r in rows))) == sorted(map(str, many.collect()))
    sharding.write_shuffled(many, f"{tmp_path}/b", shards=7)
    assert sorted(map(str, sharding.read_shards(many, f"{tmp_path}/b").collect())) == sorted(map(str, rows))
    sharding.write_shuffled(many.limit(0), f"{tmp_path}/c")
    assert sharding.read_shards(many, f"{tmp_path}/c").count() == 0


def test_mix_keeps_weights_and_repetition_limit(documents):
    large = documents([(i, "word " * 9) for i in range(800)], source="large")
    small = documents([(1000 + i, "word " * 9) for i in range(100)], source="small")
    rows = mixing.mix_sequence(large.union(small), max_repeats=3.0).collect()
    assert [sum(r.source == s for r in rows) for s in ("large", "small")] == [800, 300]
    even = mixing.mix_sequence(large.union(small), entropy=float(np.log(2))).collect()
    assert [sum(r.source == s for r in even) for s in ("large", "small")] == [800, 800]


def test_tokens_of_scripts_without_blanks(documents):
    texts = {"日本語の文": 6, "สวัสดี": 7, "ab日本 c": 5, "𠀀𠀁": 3, "안녕 세상": 3, "two  words\n": 3, " ": 1, None: 1}
    rows = documents(list(enumerate(texts))).select("text", mixing.token_count().alias("n")).collect()
    assert {r.text: r.n for r in rows} == texts


def test_mix_of_odd_rows(odd_documents):
    mixed = mixing.mix_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    assert sorted(r.doc_id or 0 for r in mixed.collect()) == [0, 5, 6, 7, 8, 8, 9, 10, 11, 12]
    assert mixing.mix_documents(odd_documents.limit(0)).count() == 0
