import os

import pytest
from tokenizers import Tokenizer

from haulhouse.llm.queries import END_ID, VOCABULARY_FILE, load_default_encoder
from haulhouse.session import create_child_session


@pytest.fixture(scope="session")
def session(spark):
    """Return a session with auto-broadcast disabled, so joins are planned as they would be on a large corpus."""
    return create_child_session(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )


@pytest.fixture(scope="session")
def encoder(session):
    return load_default_encoder(session)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that tokenizes the whole text in one library call and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
