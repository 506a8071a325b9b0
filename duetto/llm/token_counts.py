"""Token counts by greedy longest match, in one pass over the bytes of a text.

The vocabulary is a trie. Where a word leaves the trie, the failure link says where to go on
after cutting off the longest tokens, and how many tokens were cut is known beforehand. So
every byte moves one state and adds one number, and no token is ever built.

Words are runs without white space, each read with a space before it, as byte-level
vocabularies spell them. Every single byte is a token, so any text can be counted.
"""

from __future__ import annotations

import base64
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from duetto.llm.arrays import text_slices, word_bounds

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
_STATE_BITS = 24


class Matcher(NamedTuple):
    """step[state * 256 + byte] packs the next state and, above it, the tokens cut on the way.

    flush[state] is the number of tokens that the bytes still held in a state make.
    """

    step: np.ndarray
    flush: np.ndarray


def read_vocabulary(path: str) -> list[bytes]:
    """The tokens of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def build_matcher(tokens: list[bytes]) -> Matcher:
    """The matching automaton of a vocabulary that holds every single byte."""
    children: list[dict[int, int]] = [{}]
    is_token = [False]
    for token in tokens:
        state = 0
        for byte in token:
            if byte not in children[state]:
                children[state][byte] = len(children)
                children.append({})
                is_token.append(False)
            state = children[state][byte]
        is_token[state] = bool(token)
    missing = [b for b in range(256) if b not in children[0] or not is_token[children[0][b]]]
    if missing:
        raise ValueError(f"the vocabulary lacks {len(missing)} single bytes, {missing[0]} first")

    step = np.zeros((len(children), 256), dtype=np.int32)
    flush = np.zeros(len(children), dtype=np.int32)
    for byte, child in children[0].items():
        step[0, byte] = child
    queue = [(0, byte, child) for byte, child in children[0].items()]
    failure = np.zeros(len(children), dtype=np.int64)
    cut = np.zeros(len(children), dtype=np.int64)
    for parent, byte, state in queue:
        if is_token[state]:
            failure[state], cut[state] = 0, 1
        else:
            packed = int(step[failure[parent], byte])
            failure[state] = packed & ((1 << _STATE_BITS) - 1)
            cut[state] = cut[parent] + (packed >> _STATE_BITS)
        flush[state] = cut[state] + flush[failure[state]]
        step[state] = step[failure[state]] + (cut[state] << _STATE_BITS)
        for after, child in children[state].items():
            step[state, after] = child
            queue.append((state, after, child))
    return Matcher(step.ravel(), flush)


def count_tokens(matcher: Matcher, texts: pa.Array) -> np.ndarray:
    """Tokens of every text; all words of a slice advance together, one byte at a time."""
    totals = [np.zeros(0, dtype=np.int64)]
    low = np.int32((1 << _STATE_BITS) - 1)
    for part in text_slices(texts):
        starts, ends, first = word_bounds(part.data, part.offsets)
        lengths = ends - starts
        order = np.argsort(-lengths, kind="stable")
        at = starts[order]
        going = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
        state = np.full(len(starts), matcher.step[ord(" ")], dtype=np.int32)
        tokens = np.zeros(len(starts), dtype=np.int64)
        for i, n in enumerate(going):
            packed = matcher.step[state[:n] * 256 + part.data[at[:n] + i]]
            state[:n] = packed & low
            tokens[:n] += packed >> _STATE_BITS
        tokens += matcher.flush[state]
        per_word = np.zeros(len(starts) + 1, dtype=np.int64)
        per_word[order + 1] = tokens
        sums = np.cumsum(per_word)
        totals.append(sums[first[1:]] - sums[first[:-1]])
    return np.concatenate(totals)


#: The automaton a worker built last, by the path of its vocabulary.
_MATCHERS: dict[str, Matcher] = {}


def token_count_column(spark: SparkSession, text_column: str = "text", vocabulary: str | None = None) -> Column:
    """Number of tokens of a text column; null and empty texts have none.

    vocabulary is the path of a rank file on the machine that plans the job, by default the
    50k byte-level one in the folder that TOKENIZER_DIR names. Its tokens are broadcast (under
    a megabyte), and each worker builds the automaton once.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    tokens = spark.sparkContext.broadcast(read_vocabulary(path))

    def count(texts: pa.Array) -> pa.Array:
        if path not in _MATCHERS:
            _MATCHERS.clear()
            _MATCHERS[path] = build_matcher(tokens.value)
        return pa.array(count_tokens(_MATCHERS[path], texts), pa.int64())

    return arrow_udf(count, LongType())(F.col(text_column))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The token count of every document: (doc_id, n_tokens)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", token_count_column(spark).alias("n_tokens"))
