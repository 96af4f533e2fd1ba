from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from editatlas.llm.encoding import Encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, encode, get_tokenizer_path

FRAGMENTS = [" ", "\n", "\x85", "'s", "'", "A", "ab", "7", ".", "́", "<|endoftext|>"]
FRAGMENTS += [" Éß", "àíÿ", "?!", ", "]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer_when_cache_overflows(name):
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text(), cache_bytes=500)

    @settings(deadline=None, max_examples=200, database=None)
    @given(st.lists(TEXTS, min_size=1, max_size=5))
    @example(EDGE_CASE_TEXTS[1:])
    @example([f"{chr(code)} a{chr(code)}b; c{chr(code)}." for code in range(300)])
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
            encode(t, name) for t in texts
        ]

    assert_matches_reference()
