"""The word-by-word encoder gives the same ids as the tokenizer gives for the whole text."""

import os
import random
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from coinledger.llm.token_files import _strings, encoder, open_token_file, sequence, write_token_files

PARTS = [" ", "  ", "\n", "\r\n", "\t", "a", "Bc", "é", "1", "23", ".", "'s", "'ll", "!!", " ", "　"]
PARTS += ["<|endoftext|>", "<|", "漢字", "😀", "\x1c", "\x00", "word", "_", "́", "Ġ"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizers")
def test_ids_equal_those_of_the_whole_text():
    definition = (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text(encoding="utf-8")
    tokenizer, encode, dice = Tokenizer.from_str(definition), encoder(definition, np.uint16), random.Random(3)
    texts = ["".join(dice.choices(PARTS, k=dice.randint(0, 9))) for _ in range(20_000)]
    for block in [*([t] for t in texts[:200]), *np.array_split(np.array(texts, object), 40)]:
        ids, lengths = encode(pa.array(block, pa.string()))
        for text, own in zip(block, np.split(ids, np.cumsum(lengths)), strict=False):
            assert own.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_words_leave_arrow_quickly():
    words = pa.array([*PARTS, *map(str, range(200_000))])
    start = time.process_time()
    found = _strings(words)
    middle = time.process_time()
    assert found == words.to_pylist()
    assert middle - start < (time.process_time() - middle) / 2


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizers")
def test_sequences_of_a_mapped_file(spark, tmp_path):
    path = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    texts = [(3, "One  two three four."), (1, None), (2, "five " * 40), (4, "")]
    write_token_files(spark.createDataFrame(texts, "doc_id long, text string"), str(tmp_path / "files"), str(path), length=16)
    tokenizer, expected = Tokenizer.from_file(str(path)), []
    for _, text in sorted(texts):
        expected += [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    found = []
    for name in sorted((tmp_path / "files").glob("part-*"), key=lambda p: p.name):
        if name.stat().st_size:
            file = open_token_file(str(name))
            for i in range(file.num_rows):
                ids, mask = sequence(file, i)
                assert len(ids) == len(mask) == 16 and mask[: mask.sum()].all()
                found += ids[mask].tolist()
    assert found == expected
