"""Token ids, token files and packing, against the tokenizer library and brute force."""

from __future__ import annotations

import os
import zlib
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import packing, token_files
from tessera.llm.tokens import TextEncoder, tokenizer_definition

TEXTS = [None, "", "a", " b  c\n\n d", "I'll say 12 things, don't\t\tyou?  ", "naïve Straße 東京 <|endoftext|> \x0c x", "word " * 3000, "a", "a"]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected(tokenizer):
    library = Tokenizer.from_file(tokenizer)
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return TextEncoder(tokenizer_definition(tokenizer))


PARTS = [*" \n\t'.,aBé1²漢\x1c\x85\xa0", "'s", "don't", "<|endoftext|>", "<|endof"]


@settings(max_examples=600, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.lists(st.one_of(st.sampled_from(PARTS), st.characters(max_codepoint=0xFF), st.characters(max_codepoint=0x2FFF, exclude_categories=["Cs", "Cn"])), max_size=40))
def test_pieces_give_the_ids_of_the_whole_text(encoder, expected, parts):
    text = "".join(parts)
    assert np.frombuffer(encoder([text])[0], "<u4").tolist() == expected(text)


def test_full_memory_changes_no_ids(tokenizer, encoder):
    texts = [t or "" for t in TEXTS]
    small = TextEncoder(tokenizer_definition(tokenizer), memo_bytes=400)
    assert small(texts) == small(texts) == encoder(texts) == encoder(texts)
    assert 0 < len(small.ids) < 4
    small(["x" * 100_000])
    assert 0 <= small.ids.room < 400


def test_other_tokenizers_encode_whole_texts():
    encoder = TextEncoder(tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    assert not encoder.by_piece
    assert np.frombuffer(encoder(["Some Words"])[0], "<u4").tolist() == encoder.tokenizer.encode("Some Words", add_special_tokens=False).ids


def documents(spark, texts):
    rows = [(None if i == 4 else i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string")


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_round_trip(spark, tokenizer, expected, tmp_path, encoding):
    docs = documents(spark, TEXTS)
    docs = docs.union(docs.filter("doc_id = 5"))
    token_files.write_token_files(docs, str(tmp_path / "t"), tokenizer, end_id=7, encoding=encoding)
    rows = token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("start").collect()
    ids = [r["doc_id"] for r in rows]
    assert ids == [None, 0, 1, 2, 3, 5, 5, 6, 7, 8]
    at = 0
    for row in rows:
        assert row["token_ids"] == [*expected(TEXTS[4 if row["doc_id"] is None else row["doc_id"]]), 7]
        assert (row["start"], row["n_tokens"]) == (at, len(row["token_ids"]))
        at += row["n_tokens"]
    sums = token_files.with_checksum(token_files.read_token_files(spark, str(tmp_path / "t"))).collect()
    by_start = {r["start"]: r["ids_crc32"] for r in sums}
    assert all(by_start[r["start"]] == zlib.crc32(np.array(r["token_ids"], "<u4").tobytes()) for r in rows)


@pytest.mark.parametrize("encoding, name", [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")])
def test_files_have_the_chosen_layout(spark, tokenizer, tmp_path, encoding, name):
    """Many documents of a few hundred tokens, in one file with small row groups and pages."""
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(["cat", "dog", "bird", "fish"], 300)), "x") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    token_files.write_token_files(docs, str(tmp_path / "t"), tokenizer, encoding=encoding, row_group_bytes=256 << 10, page_bytes=16 << 10)
    files = [pq.ParquetFile(p).metadata for p in (tmp_path / "t").glob("*.parquet")]
    groups = [f.row_group(i) for f in files for i in range(f.num_row_groups)]
    assert len(groups) > len(files)
    for group in groups:
        columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
        assert all(c.has_offset_index and c.has_column_index for c in columns.values())
        assert name in columns[token_files.IDS].encodings
        assert columns["doc_id"].statistics.has_min_max


def test_counts_are_read_without_ids(spark, tokenizer, tmp_path):
    token_files.write_token_files(documents(spark, TEXTS), str(tmp_path / "t"), tokenizer)
    plan = token_files.read_token_files(spark, str(tmp_path / "t")).select("doc_id", "start")._jdf.queryExecution().executedPlan().toString()
    assert "token_ids" not in plan


def test_no_documents_give_empty_outputs(spark, tokenizer, tmp_path):
    none = documents(spark, TEXTS).limit(0)
    token_files.write_token_files(none, str(tmp_path / "t"), tokenizer)
    assert token_files.read_token_files(spark, str(tmp_path / "t")).count() == 0
    assert packing.pack(packing.cut_documents(none, tokenizer, 16, 2), 16).count() == 0


def test_packed_sequences_hold_every_token_once(spark, tokenizer, expected):
    texts = [*TEXTS, *["some words here " * n for n in range(1, 40)]]
    packed = packing.pack(packing.cut_documents(documents(spark, texts), tokenizer, 64, 2), 64).collect()
    by_document, by_sequence = {}, {}
    for row in packed:
        assert len(row["token_ids"]) == row["length"] <= 64
        assert row["length"] == 64 or row["piece"] == 0
        assert row["ids_crc32"] == zlib.crc32(np.array(row["token_ids"], "<u4").tobytes())
        by_document.setdefault(row["doc_id"], []).append((row["piece"], row["start"], row["token_ids"]))
        by_sequence.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for i, text in enumerate(texts):
        pieces = sorted(by_document[None if i == 4 else i])
        assert sum((p[2] for p in pieces), []) == [*expected(text), 2]
        assert [p[1] for p in pieces] == np.cumsum([0, *[len(p[2]) for p in pieces]])[:-1].tolist()
    for places in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(by_sequence) <= -(-sum(r["length"] for r in packed) // 64) + 1


def fewest_sequences(lengths: list[int], capacity: int) -> int:
    """The smallest number of sequences, by trying all ways to fill the one with the longest piece."""
    if not lengths:
        return 0
    first, *rest = sorted(lengths, reverse=True)
    best = len(lengths)
    for n in range(len(rest) + 1):
        for beside in combinations(range(len(rest)), n):
            if first + sum(rest[i] for i in beside) <= capacity:
                best = min(best, 1 + fewest_sequences([x for i, x in enumerate(rest) if i not in beside], capacity))
    return best


def test_sets_of_three_are_fixed():
    assert packing.fix_dominating_sets(packing.Counter([7, 7, 3, 3, 2, 2]), 12) == [((7, 3, 2), 2)]


@settings(max_examples=400, deadline=None)
@given(lengths=st.lists(st.integers(1, 12), min_size=1, max_size=7))
def test_fixed_sets_never_cost_a_sequence(lengths):
    left = packing.Counter(lengths)
    fixed = packing.fix_dominating_sets(left, 12)
    rest = list(left.elements())
    assert sorted([x for group, n in fixed for x in group * n] + rest) == sorted(lengths)
    assert sum(n for _, n in fixed) + fewest_sequences(rest, 12) == fewest_sequences(lengths, 12)


@settings(max_examples=200, deadline=None)
@given(lengths=st.lists(st.integers(1, 30), max_size=60))
def test_plan_holds_each_piece(lengths):
    plan = packing.plan_sequences(packing.Counter(lengths), 30)
    assert sorted(x for group, n in plan for x in group * n) == sorted(lengths)
    assert all(sum(group) <= 30 for group, _ in plan)
