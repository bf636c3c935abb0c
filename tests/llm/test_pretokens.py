import weakref

import numpy as np
import pyarrow as pa

from stayscore.llm import jobs
from stayscore.llm.pretokens import PieceTokenizer
from stayscore.llm.runtime import tokenizer_file


def test_used_tokenizer_is_freed_when_last_reference_is_deleted(word_ids):
    tokenizer = PieceTokenizer(tokenizer_file(jobs.WORD_TOKENIZER))
    text = "Two words<|endoftext|>" + "x" * 100
    (ids,) = tokenizer.encode(pa.array([text])).to_pylist()
    assert np.frombuffer(ids, "<u4").tolist() == word_ids(text)
    tokenizer_ref = weakref.ref(tokenizer)
    del tokenizer
    assert tokenizer_ref() is None
