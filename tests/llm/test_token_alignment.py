"""Token alignment against a plain version that compares every pair of tokens. All texts are made up for the test."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from huddle.llm import token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    None, "", " ", "a", "The river is green.", "The river is green.", "Überraschung im Café — 12½ naïve 水 😀!", "two  blanks\n\n\tand  tabs ", "<|endoftext|> and </s> <0x41>",
    "a ▁ mark that one side reads as a blank", "tokenisation " * 300, "x" * 3000, "zero \x00 byte", " leading",
]


def plain_rows(texts: list[str | None]) -> list[tuple]:
    """Each text's expected result, from the byte ranges of all tokens."""
    tokenizer, model = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    tokenizer.encode_special_tokens = True
    letters = token_alignment.byte_letters()
    links, rows = [], []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(letters[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()) for i in model.encode(text)] if text else []
        if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
            rows.append((0, 0, 0, ""))
            links.append(Counter())
            continue
        ranges = []
        for side in (a, b):
            ends = np.cumsum([len(t) for _, t in side]).tolist()
            ranges.append([(i, end - len(t), end) for (i, t), end in zip(side, ends)])
        common = sorted({r[2] for r in ranges[0]} & {r[2] for r in ranges[1]})
        groups = [[",".join(str(i) for i, _, end in side if low < end <= high) for side in ranges] for low, high in zip([0, *common], common)]
        links.append(Counter((i, j) for i, s, e in ranges[0] for j, t, f in ranges[1] if s < f and t < e))
        rows.append((len(a), len(b), len(common), hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest()))
    held = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    return [
        (n_a, n_b, n_groups, found.total(), sum(n for p, n in found.items() if held[p] == most[p[0]]), sum(n * held[p] for p, n in found.items()), digest)
        for (n_a, n_b, n_groups, digest), found in zip(rows, links)
    ]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, block string, pairs int")


@pytest.mark.parametrize("block_bytes", [token_alignment.BLOCK_BYTES, 50])
def test_alignment(documents, monkeypatch, block_bytes):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block_bytes)
    found = token_alignment.align_documents(documents, *FILES).orderBy("id").collect()
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    for text, row, want in zip(TEXTS, found, plain_rows(TEXTS), strict=True):
        assert tuple(row[c] for c in names) == want, text


def test_no_tokens_at_all(documents):
    assert token_alignment.align_documents(documents.limit(0), *FILES).count() == 0
    nothing = documents.select(F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"))
    assert {tuple(r) for r in token_alignment.align_documents(nothing, *FILES).collect()} == {(None, 0, 0, 0, 0, 0, 0, "")}


def test_every_document_of_a_folder(spark, odd_dir):
    found = token_alignment.document_alignments(spark, odd_dir)
    assert found.columns[0] == "doc_id"
    assert found.where("n_links != n_a + n_b - n_groups OR n_best > n_links OR count_sum < n_links").count() == 0
    assert found.count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
