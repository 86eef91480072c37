"""Token ids from reused chunks equal those of the tokenizer, whatever the text."""

import os
import random

import numpy as np
import pytest

from simrec.llm import tokens


@pytest.fixture(scope="module")
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return tokens.encoder(f.read(), 0)


def expect_equal(encoder, texts):
    ids, offsets = encoder.encode([t.encode() for t in texts])
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    for i, e in enumerate(expected):
        assert ids[offsets[i]:offsets[i + 1]].tolist() == e.ids, texts[i][:80]


def test_chunks_that_share_a_hash(encoder):
    # Words of this kind have equal polynomial hashes modulo a power of two whatever the base.
    bits = [bin(i).count("1") & 1 for i in range(1024)]
    first, second = ("".join("ab"[b ^ turn] for b in bits) for turn in (0, 1))
    expect_equal(encoder, [f"so {first} and", f"so {second} and", f"{second} {first}"])
    expect_equal(encoder, ["-", ",\0", ",", "a\0", "a", "\0a", "\0\0", ", \0 - ,\0"])


def test_random_texts(encoder):
    rng = random.Random(1)
    signs = ["a", "B", "the ", " and", "1", "'s", ".", ",", "-", "\0", "\n", "\t", " ", "é", "ß", "中", "🙂", "‍", "́", "_", "#", "<", "s>", "\x1f"]
    for _ in range(20):
        expect_equal(encoder, ["".join(rng.choice(signs) for _ in range(rng.randint(0, 12))) for _ in range(1000)])
    assert np.array_equal(encoder.encode([b""])[1], [0, 0])
