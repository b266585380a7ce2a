"""Trie encoding against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from questlake.llm.byte_pairs import Encoder, encode_digests, encode_documents, read_tokenizer

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

#: Texts made up for the test: white space of all kinds, contractions, odd characters.
TEXTS = ["", " ", "  ", "a", " a", "a ", "a  ", "a   b", "a \n b", "a\n b", "a\n  b", "\n\n", "\xa0 \xa0 x", "it's I'LL they'd 'sup",
         "one<|endoftext|> two <|endoftext|>", "<|endoftext|>", "½ ²x 12ab ٣", "日本語のテキスト 漢字", "🙂🙂 👩‍👩‍👧", "x" * 3000, "ab" * 900,
         "\x00\x1c \x1f", "é ́", "　 　a", "  <|endoftext|>  a", "Straße naïve ","\t \t", "́ ̈", "a" + " " * 50 + "b"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def test_same_ids_and_text_as_the_library(library):
    rng = random.Random(8)
    parts = TEXTS + ["the", "The", "er", "tion", "ing", "schaft", " ", "\n", ".", ",", "'s", "1", "99"]
    texts = TEXTS + ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(1500)]
    texts += ["".join(rng.choice("etaoinshrdlu ") for _ in range(200)) for _ in range(200)]
    own = Encoder(read_tokenizer(FILE))
    for text, ids in zip(texts, own.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert own.decode(ids) == library.decode(want, skip_special_tokens=False) == text
    broken = np.array([library.encode("🙂").ids[0], 64], "<u4")
    assert own.decode(broken.tobytes()) == library.decode(broken.tolist(), skip_special_tokens=False)


def test_digests_and_ids_of_a_table(spark, library):
    rows = list(enumerate(TEXTS)) + [(0, None), (None, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    key = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, encode_digests(docs, FILE).collect()), key=key) == sorted(want, key=key)
    encoded = encode_documents(docs.withColumnRenamed("doc_id", "row"), FILE).collect()
    assert sorted(len(r.token_ids) for r in encoded) == sorted(w[1] for w in want)
    assert encode_documents(docs.limit(0), FILE).columns == ["doc_id", "text", "token_ids"]
