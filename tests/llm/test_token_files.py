"""Token files: exact round trip, order, and access to single documents."""

import glob
import os
import random

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from questlake.llm import token_files
from questlake.llm.token_files import TokenFile, read_token_files, write_token_files
from questlake.llm.zstd_files import SEPARATOR

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def rows_made_up():
    rng = random.Random(9)
    rows = [(rng.randrange(4000), " ".join(f"word{rng.randrange(300)}," for _ in range(rng.randrange(200)))) for _ in range(900)]
    return rows + [(77, "the same id")] * 300 + [(None, "no id"), (5, None), (6, ""), (7, "a  b \n c<|endoftext|>")]


def test_round_trip_in_order_of_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 50_000)
    rows = rows_made_up()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    write_token_files(docs, str(tmp_path / "out"), FILE, end_id=2)
    library = Tokenizer.from_file(FILE)
    want = sorted((i is not None, i, (*library.encode(t or "", add_special_tokens=False).ids, 2)) for i, t in rows if i is not None)
    want = [(None, (*library.encode("no id").ids, 2))] + [w[1:] for w in want]
    got = sorted(read_token_files(spark, str(tmp_path / "out")).collect(), key=lambda r: r.start)
    ids = [tuple(np.frombuffer(r.ids, "<u4").tolist()) for r in got]
    assert [r.start for r in got] == np.cumsum([0] + [len(i) for i in ids])[:-1].tolist()
    assert [r.doc_id for r in got] == [w[0] for w in want]
    assert sorted(map(repr, zip((r.doc_id for r in got), ids))) == sorted(map(repr, want))

    files = [open(f, "rb").read() for f in glob.glob(str(tmp_path / "out/tokens/part-*"))]
    dictionary = open(glob.glob(str(tmp_path / "out/dictionary/part-*"))[0], "rb").read()[:-len(SEPARATOR)]
    assert len(files) > 5
    assert sum(len(TokenFile(f, dictionary).find(77)) for f in files) >= 300
    assert any(f.tolist() == [2] for x in files for f in TokenFile(x, dictionary).find(6))
    with pytest.raises(ValueError):
        TokenFile(files[0], dictionary + b"!")
    reader = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary)).stream_reader(files[0], read_across_frames=True)
    assert len(reader.read()) == 2 * int(TokenFile(files[0], dictionary).index["n_tokens"].sum())  # a valid Zstandard file


def test_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "out"), FILE, end_id=2)
    assert read_token_files(spark, str(tmp_path / "out")).count() == 0


def test_library_model_sees_each_word_once(monkeypatch):
    # Texts made up for the test, with white space and marks in odd places.
    rng = random.Random(3)
    signs = [" ", " ", " ", "\n", "\t", "a", "b", "Zé", "1", "½", "'s", "'", ".", "!!", "漢字", "\u3000", "\x85", "\x00", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs[:-1], k=rng.randrange(30))) for _ in range(3000)] + ["x" * 5000 + " y", "", " ", "  "]
    library = Tokenizer.from_file(FILE)
    own = token_files.LibraryEncoder(open(FILE, encoding="utf-8").read())
    for part in (texts[:1000], texts[1000:3000], texts[3000:], ["".join(signs), "a b"], texts[:3000]):
        assert [np.frombuffer(e, "<u4").tolist() for e in own.encode(part)] == [e.ids for e in library.encode_batch(part, add_special_tokens=False)]
        own.remembered = 100
    encoded, tokenized = [], own._tokenized
    monkeypatch.setattr(own, "_tokenized", lambda words: encoded.extend(words) or tokenized(words))
    own.encode(["Hello, hello. Hello; hello", "Hello! (hello) Hello"])
    assert len(encoded) == len(set(encoded)) and encoded.count(b" hello") == 1


def test_what_is_remembered_of_many_different_words_stays_small():
    own = token_files.LibraryEncoder(open(FILE, encoding="utf-8").read())
    # Words made up for the test, each of them different.
    letters = str.maketrans("0123456789", "ghijklmnop")
    for part in range(0, 500_000, 50_000):
        own.encode([" ".join(f"{i:x}".translate(letters) for i in range(part, part + 50_000))])
    arrays = [a for a in (*vars(own.memory).values(), own.first, own.count, own.of_pieces) if isinstance(a, np.ndarray)]
    assert sum(a.nbytes for a in arrays) < 20e6
