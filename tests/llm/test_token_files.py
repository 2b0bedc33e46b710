"""Tests for token files, using per-document tokenization as the reference."""

from __future__ import annotations

import os
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riskloom.llm import tokenizing
from riskloom.llm.token_files import (
    SequenceLayout,
    TokenDataset,
    TokenFile,
    read_documents,
    read_manifest,
    write_token_files,
)
from riskloom.llm.tokenizing import Encoder, Vocabulary
from tests.llm.corpus import documents, sort_rows, generate_text, with_edge_case_rows

FRAGMENTS = [
    "a",
    "Z",
    "é",
    "×",
    "7",
    "it",
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\u0085",
    "à",
    ",",
    ".",
    "!",
    "😀",
    "中",
    "<|endoftext|>",
    "|",
    "<",
    "***",
    "-",
    "'ll",
    "\r",
    "\x1c",
]
RNG = random.Random(0)
ROWS = with_edge_case_rows(
    [
        *(generate_text(RNG, RNG.randrange(60), "south") for _ in range(80)),
        "!",
        "a!b!",
        generate_text(RNG, 20_000),
    ]
)
LAYOUT = SequenceLayout(sequence_length=16, batch_sequences=4, file_tokens=500)


def get_tokenizer_path(filename: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.mark.parametrize(
    "name, as_text",
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_piecewise_encoding_matches_full_text_encoding(monkeypatch, name, as_text):
    monkeypatch.setattr(tokenizing, "_KNOWN_PIECES", 3000)
    encoder = Encoder(Vocabulary.load(get_tokenizer_path(name), as_text))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = as_text
    for num_texts in (0, 500, 500, 500, 500):
        texts = [
            "".join(RNG.choices(FRAGMENTS, k=RNG.randrange(50)))
            for _ in range(num_texts)
        ] + [""]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.fixture
def folder(spark, many_partitions, tmp_path) -> str:
    write_token_files(
        documents(spark, ROWS[::-1]),
        f"{tmp_path}/a set",
        Vocabulary.load(get_tokenizer_path()),
        LAYOUT,
    )
    return f"{tmp_path}/a set"


def test_documents_round_trip_in_order_ignoring_failed_task_output(spark, folder):
    Path(folder, "sequences", "tokens-unfinished.arrow").write_bytes(b"ARROW1")
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    actual = read_documents(spark, folder).orderBy("start").collect()
    expected = (
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in ROWS
    )
    assert sort_rows(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == sort_rows(expected)
    assert [row.doc_id for row in actual] == [
        *sorted(i for i, _ in ROWS if i is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, ROWS), folder, Vocabulary.load(get_tokenizer_path())
        )


def test_sequences_are_fixed_length_and_zero_copy(spark, folder):
    all_tokens = np.frombuffer(
        b"".join(
            row.ids for row in read_documents(spark, folder).orderBy("start").collect()
        ),
        "<u4",
    )
    manifest = read_manifest(spark, folder).orderBy("start").collect()
    assert len(manifest) > 2
    assert [entry.first_sequence for entry in manifest] == list(
        accumulate((e.n_sequences for e in manifest[:-1]), initial=0)
    )
    for entry in manifest:
        token_file = TokenFile(entry.location)
        allocated_bytes = pa.total_allocated_bytes()
        expected_tokens = all_tokens[entry.start : entry.start + entry.n_tokens]
        assert len(token_file) == entry.n_sequences
        for index in (len(token_file) - 1, 0, len(token_file) // 2):
            ids, mask = token_file[index]
            assert (
                pa.total_allocated_bytes() <= allocated_bytes and not ids.flags.owndata
            )
            assert (ids.dtype, len(ids), len(mask)) == (np.uint16, 16, 16)
            assert (
                ids[mask.to_pylist()].tolist()
                == expected_tokens[16 * index : 16 * index + 16].tolist()
            )


def test_dataset_indexes_sequences_across_files(spark, folder):
    all_tokens = np.frombuffer(
        b"".join(
            row.ids for row in read_documents(spark, folder).orderBy("start").collect()
        ),
        "<u4",
    )
    dataset = TokenDataset(folder)
    assert (
        np.concatenate([ids[mask.to_pylist()] for ids, mask in dataset]).tolist()
        == all_tokens.tolist()
    )
    assert np.shares_memory(dataset[-1][0], dataset[len(dataset) - 1][0])
    with pytest.raises(IndexError):
        dataset[len(dataset)]


def test_handles_empty_table_and_token_ids_over_16_bits(spark, tmp_path):
    vocabulary = Vocabulary.load(get_tokenizer_path())
    assert (
        write_token_files(
            documents(spark, []), f"{tmp_path}/empty", vocabulary
        ).collect()
        == []
    )
    assert read_documents(spark, f"{tmp_path}/empty").collect() == []
    assert len(TokenDataset(f"{tmp_path}/empty")) == 0
    write_token_files(
        documents(spark, [(1, None)]),
        f"{tmp_path}/wide",
        vocabulary,
        SequenceLayout(1, end_id=70_000),
    )
    assert np.frombuffer(
        read_documents(spark, f"{tmp_path}/wide").first().ids, "<u4"
    ).tolist() == [70_000]
