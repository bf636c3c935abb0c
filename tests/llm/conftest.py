import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from stayscore.llm import jobs
from stayscore.llm.runtime import tokenizer_file
from tests.llm.awkward import COLLIDING_COLUMNS, EDGE_CASE_ROWS


@pytest.fixture(params=[EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def corpus(request, tmp_path):
    """Write an edge-case or empty documents table and return its data directory and (doc_id, text) rows."""
    rows = request.param
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            **dict.fromkeys(("text", *COLLIDING_COLUMNS), pa.string()),
        }
    )
    records = [dict(zip(schema.names, (*row, *COLLIDING_COLUMNS))) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), tmp_path / "documents.parquet"
    )
    return str(tmp_path), rows


@pytest.fixture(scope="session")
def word_ids():
    """Return a reference encoder that maps text to token IDs using the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokenizer_file(jobs.WORD_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
