from __future__ import annotations

import os

import pytest

from classiflora.llm.queries import default_vocabulary


@pytest.fixture
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR must name the folder of tokenizer files.")
    return default_vocabulary()
