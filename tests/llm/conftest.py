import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from pingrid.llm.bpe import resolve_vocabulary_path
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_arrow_table


@pytest.fixture(scope="session")
def tokenizer():
    """Load the reference tokenizer whose token ids the encoder must reproduce."""
    return Tokenizer.from_file(str(resolve_vocabulary_path()))


@pytest.fixture
def blank_sample_dir(sample_dir, tmp_path):
    """Return a directory with the sample document ids and texts, plus a null and an empty text."""
    sample_docs = pq.read_table(
        f"{sample_dir}/documents.parquet", schema=DOCUMENTS_SCHEMA
    )
    blank_docs = make_arrow_table(DOCUMENTS_SCHEMA, [(-1, None), (-2, "")])
    pq.write_table(
        pa.concat_tables([sample_docs, blank_docs]), tmp_path / "documents.parquet"
    )
    return str(tmp_path)
