"""Tests for tokenization and sequence packing, using round trips and a naive first-fit reference."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskweir.llm.packing import (
    assemble_sequences,
    first_fit,
    pack_documents,
    pack_pieces,
)
from riskweir.llm.queries import packing_plan, tokenizer_file
from riskweir.llm.tokenization import Encoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    with_extra_columns,
    make_df,
    generate_text,
    table,
    write_corpus,
)


def reference_token_ids(texts, path=None):
    tokenizer = Tokenizer.from_file(path or tokenizer_file())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def expected_chunks(rows, chunk_size):
    for (doc_id, _), token_ids in zip(
        rows, reference_token_ids(text for _, text in rows)
    ):
        token_ids = np.array([*token_ids, 1], "<u4")
        for start in range(0, len(token_ids), chunk_size):
            yield doc_id, start, len(token_ids), token_ids[
                start : start + chunk_size
            ].tobytes()


def contiguous_sequence_lengths(chunks):
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return lengths


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_whole_text_tokenization(name):
    rng = random.Random(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    fragments = [
        *"   \n\n\t\r\x00\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000aé1.ß。語😀",
        "'s",
        " the",
    ]
    fragments.append("<|endoftext|>")
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2_000)]
    encoded = Encoder(path)([text.encode() for text in texts])
    assert [token_ids.tolist() for token_ids in encoded] == reference_token_ids(
        texts, path
    )


def test_first_fit_tournament_tree_matches_linear_scan():
    sizes = random.Random(0).choices(range(1, 101), k=500)
    bin_loads = [0] * 500
    for size, placement in zip(sizes, first_fit(sizes, 100), strict=True):
        expected_bin = next(i for i, load in enumerate(bin_loads) if load + size <= 100)
        assert placement == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += size


def test_sequences_contain_each_token_exactly_once(spark):
    rows = [*((i, generate_text(i, 3 * i)) for i in range(60)), *EDGE_CASE_ROWS]
    docs_df = with_extra_columns(
        make_df(spark, rows), "start", "length", "ids", "offset"
    )
    packed_df = pack_documents(docs_df, tokenizer_file(), 1, length=256)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 7, 256).collect()
    }
    chunks = packed_df.collect()
    assert contiguous_sequence_lengths(chunks) == {
        seq_id: row.n_tokens for seq_id, row in sequences.items()
    }
    chunk_bytes = [
        sequences[x.sequence_id].ids[4 * x.offset :][: 4 * x.length] for x in chunks
    ]
    unpacked = [
        (x.doc_id, x.start, x.doc_tokens, ids) for x, ids in zip(chunks, chunk_bytes)
    ]
    assert Counter(unpacked) == Counter(expected_chunks(rows, 256))
    for row in sequences.values():
        pad_length = 0 if row.n_tokens.bit_count() == 1 else 256 - row.n_tokens
        assert (
            np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * pad_length
        )


def test_packing_plan_reports_token_id_checksums(spark, tmp_path):
    plan = packing_plan(
        spark, write_corpus(tmp_path, documents=table(EDGE_CASE_ROWS))
    ).collect()
    expected = [
        (*chunk, zlib.crc32(ids))
        for *chunk, ids in expected_chunks(EDGE_CASE_ROWS, 2048)
    ]
    actual = [(x.doc_id, x.start, x.doc_tokens, x.ids_crc32) for x in plan]
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize("has_hot_id", [False, True])
def test_packing_bounds_group_size_and_keeps_utilization_high(spark, has_hot_id):
    sizes = random.Random(1).choices(range(1, 900), k=6_000)
    rows = [
        (None if has_hot_id and i % 2 else i, 0, size) for i, size in enumerate(sizes)
    ]
    chunks_df = make_df(spark, rows, doc_id="int64", start="int64", length="int64")
    packed = pack_pieces(chunks_df, group_pieces=500).collect()
    lengths = contiguous_sequence_lengths(packed)
    assert max(lengths.values()) <= 2048 and sum(sizes) / (2048 * len(lengths)) > 0.98
    assert max(Counter(chunk.sequence_id >> 24 for chunk in packed).values()) < 600
    if not has_hot_id:
        assert set(
            pack_pieces(chunks_df.repartition(5), group_pieces=500).collect()
        ) == set(packed)


def test_handles_empty_input(spark):
    assert pack_documents(make_df(spark, []), tokenizer_file(), 1).collect() == []
