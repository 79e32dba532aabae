import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from districtflow.llm.bpe import Decoder, MergeTransducer, pieces, tokenize

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def transducer():
    with open(FILE, encoding="utf-8") as file:
        return MergeTransducer(file.read())


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(FILE)


def random_texts(count):
    # Made-up text with characters that are easy to get wrong: marks, odd spaces, case rules, special tokens.
    draw = random.Random(5)
    alphabet = [*"aaabcdefgh  '.,!<|>\n\t", "é", "ß", "Σ", "İ", "ς", "é", "ͅ", "½", "٣", "\x1c", "\x85", "​", "한", "🙂", "<|endoftext|>"]
    return ["".join(draw.choices(alphabet, k=draw.randint(0, 150))) for _ in range(count)]


def test_ids_and_decoding_equal_the_library(transducer, reference):
    decoder = Decoder(transducer)
    for text in ["", "I'LL say it's <|endoftext|>fine<|startoftext|>", "a" * 3000, "ïß" * 2000, "!" * 700, *random_texts(1500)]:
        expected = reference.encode(text, add_special_tokens=False).ids
        ids = np.frombuffer(b"".join(transducer.encode(text)), "<u4")
        assert ids.tolist() == expected
        assert decoder.decode(ids) == reference.decode(expected, skip_special_tokens=False)


def test_search_and_stream_agree_with_the_merge_order(transducer):
    draw = random.Random(6)
    for _ in range(500):
        word = "".join(draw.choices("abcdeilnorst", k=draw.randint(1, 300)))
        assert list(transducer._stream(word)) == transducer._search(word) == transducer.merge(transducer._symbols(word + transducer.end))


def test_stream_emits_before_the_word_ends(transducer):
    class Watched(str):
        furthest = 0

        def __getitem__(self, key):
            Watched.furthest = max(Watched.furthest, key.stop or 0)
            return str.__getitem__(self, key)

    next(transducer._stream(Watched("thing" * 10_000)))
    assert Watched.furthest < 10 * transducer.lookahead


def test_words_are_restored_when_a_character_is_split_over_tokens(transducer):
    ids = np.frombuffer(b"".join(transducer.encode("Grüße 🙂 한국")), "<u4").tolist()
    decoder = Decoder(transducer, words=True)
    assert "".join([*(decoder.feed([i]) for i in ids), decoder.finish()]) == "grüße 🙂 한국 "


def test_pieces_join_to_the_text():
    text = "ab cd\n" * 50 + "x" * 100 + " end"
    assert "".join(pieces(text, 20)) == text and max(map(len, pieces(text, 20))) <= 101


def test_tokenize_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "Hello", "a"), (2, None, None), (2, "", "b"), (None, "x y", "c")], "doc_id long, text string, n_tokens string")
    rows = tokenize(docs, FILE).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"], len(r["token_ids"])) for r in rows) == [(0, 2, 8), (1, 1, 4), (2, 0, 0), (2, 0, 0)]
    assert tokenize(docs.limit(0), FILE).count() == 0
