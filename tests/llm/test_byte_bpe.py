import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stayscore.llm import jobs
from stayscore.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, Codec, read_ranks
from stayscore.llm.runtime import tokenizer_file
from stayscore.llm.transducer import StreamingDecoder, Transducer
from stayscore.session import create_small_df
from tests.llm.awkward import EDGE_CASE_TEXTS, collect_multiset

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
fast_settings = settings(max_examples=200, deadline=None, database=None)


def reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus):
    data_dir, rows = corpus
    encode = reference_encoder(read_ranks(tokenizer_file(jobs.BYTE_RANKS)))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(encode(text or ""), "<u4")
        expected[
            doc_id,
            len(ids),
            sha256(ids.tobytes()).hexdigest(),
            sha256((text or "").encode()).hexdigest(),
        ] += 1
    assert collect_multiset(jobs.byte_bpe_digests(spark, data_dir), "*") == expected


def test_multilingual_codec_matches_tiktoken_and_round_trips():
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    codec = Codec(ranks)
    encode = reference_encoder(ranks)

    def assert_matches_reference(text):
        ids, decoded = codec.round_trip(text)
        assert (unpack_token_ids(ids), decoded) == (encode(text), text)

    assert_matches_reference("".join(EDGE_CASE_TEXTS[1:-1]))
    fast_settings(given(st.text())(assert_matches_reference))()


@pytest.mark.parametrize("seed", range(20))
def test_transducer_matches_tiktoken_with_random_ranks_and_frequent_resets(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(60)
    )
    ranks = SINGLE_BYTES | {token: rank for rank, token in enumerate(tokens, 256)}
    transducer = Transducer(ranks, max_moves=50)
    encode = reference_encoder(ranks)
    for _ in range(40):
        text = "".join(rng.choices("aabc", k=rng.randint(0, 40)))
        assert unpack_token_ids(transducer.encode(text.encode())) == encode(text)


def test_lookahead_is_bounded_on_long_inputs():
    transducer = Transducer(read_ranks(tokenizer_file(jobs.BYTE_RANKS)))
    for pattern in (b"a", b"-", b"ab", b"0", b"the"):
        transducer.encode(pattern * 20_000)
    assert transducer.longest_lookahead() < 256


# The bytes are synthetic, and most sequences are deliberately invalid UTF-8.
@fast_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"
            ),
            max_size=4,
        )
    )
)
def test_streaming_decode_matches_one_shot_decode(chunks):
    decoder = StreamingDecoder({rank: token for token, rank in SINGLE_BYTES.items()})
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == bytes(
        sum(chunks, [])
    ).decode(errors="replace")


def test_decoder_emits_complete_characters_immediately():
    decoder = StreamingDecoder({rank: token for token, rank in SINGLE_BYTES.items()})
    assert [decoder.feed([byte]) for byte in "a😀é".encode()] == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
        "é",
    ]
    with pytest.raises(ValueError, match="no id 256"):
        decoder.feed([256])


def test_encodes_and_decodes_columns_independently(spark):
    codec = ByteBpe(spark, SINGLE_BYTES | {b"ab": 256})
    df = create_small_df(
        spark, [("abc", b"\xc3\0\0\0"), (None, None)], "text string, ids binary"
    ).coalesce(1)
    actual = df.select(codec.encode(col("text")), codec.decode(col("ids"))).collect()
    assert [(unpack_token_ids(ids), text) for ids, text in actual] == [
        ([256, 99], "\ufffd"),
        ([], ""),
    ]
