from __future__ import annotations

import os
import uuid

import pytest

DOCUMENTS = "doc_id long, text string, lang string, kept string, score double"


@pytest.fixture(scope="session")
def documents(spark):
    """Documents from (doc_id, text) pairs, with columns whose names some operators also use."""
    return lambda rows: spark.createDataFrame([(i, t, "en", "x", 0.5) for i, t in rows], DOCUMENTS)


@pytest.fixture
def new_folder(tmp_path) -> str:
    return str(tmp_path / uuid.uuid4().hex)


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
