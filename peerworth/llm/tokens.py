"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import json
import os
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from peerworth.llm.blocks import Batches
from peerworth.llm.tables import prepare_texts
from peerworth.llm.words import iter_slabs

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

# Pre-tokenization pattern that a byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# A whitespace run this long could overflow the stack in tiktoken's regex engine.
_LONG_WHITESPACE_PATTERN = re.compile(r"(?<!\s)\s{200000}")


def tokenize_into_pieces(
    documents: DataFrame,
    max_length: int = 2048,
    eos_id: int = 1,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split the ids into pieces of at most ``max_length``.

    Returns one row per piece with ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian uint32). A null or empty text yields one piece containing only
    ``eos_id``. ``tokenizer_file`` uses the ``tokenizers`` library format and is read on the driver; it
    defaults to the byte-level BPE in the directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer = Tokenizer.from_file(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    sc = documents.sparkSession.sparkContext
    tokenizer_bc = sc.broadcast(tokenizer)
    tiktoken_bc = sc.broadcast(_to_tiktoken_encoding(tokenizer))

    def encode(text: str) -> np.ndarray | list[int]:
        if tiktoken_bc.value is None or _LONG_WHITESPACE_PATTERN.search(text):
            return tokenizer_bc.value.encode(text, add_special_tokens=False).ids
        return tiktoken_bc.value.encode_to_numpy(text, allowed_special="all")

    def tokenize_batches(batches: Batches) -> Batches:
        for slab in iter_slabs(batches):
            pieces = []
            for doc_id, (text_start, text_end) in zip(
                slab.ids.tolist(), pairwise(slab.bounds)
            ):
                ids = np.append(
                    encode(
                        slab.data[text_start : text_end - 1].decode(errors="replace")
                    ),
                    eos_id,
                ).astype(TOKEN_ID_DTYPE)
                for start in range(0, len(ids), max_length):
                    piece = ids[start : start + max_length]
                    pieces.append(
                        (doc_id, start, len(piece), len(ids), piece.tobytes())
                    )
            yield pa.record_batch(
                list(zip(*pieces)),
                names=["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    return prepare_texts(documents).mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _to_tiktoken_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE to an equivalent tiktoken encoding (10x faster), or return None if unsupported."""
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_plain_bpe or any(
        a >= b
        for a, b in pairwise(model["vocab"]["".join(pair)] for pair in model["merges"])
    ):
        return None
    # The vocabulary maps visible Latin-1 bytes to themselves and all other bytes to code points from U+0100.
    remapped_bytes = [
        byte
        for byte in range(256)
        if chr(byte).isspace() or not chr(byte).isprintable()
    ]
    codepoint_to_byte = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    regular_tokens = (
        (text, rank)
        for text, rank in model["vocab"].items()
        if text not in special_tokens
    )
    ranks = {
        text.translate(codepoint_to_byte).encode("latin-1"): rank
        for text, rank in regular_tokens
    }
    return tiktoken.Encoding(
        "byte_level",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
