"""Operators that prepare text corpora for the training of language models."""

import os


def tokenizer_folder() -> str:
    """The folder of tokenizer files that the environment variable ``TOKENIZER_DIR`` names."""
    return os.environ["TOKENIZER_DIR"]
