"""Token counts of documents under a unigram vocabulary.

The best split of a word into tokens is found from its start: the score of a
prefix is the best sum of a shorter prefix and one more token. Words that
begin alike share those prefixes, so the distinct words of some documents are
put into a trie, each node's score is computed once, and the node at which a
word ends keeps its token count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Put before each word, as the vocabulary writes a word's start.
WORD_START = "▁"

#: Characters of text whose new words go into one trie, and words whose counts a worker remembers; both bound memory.
TRIE_CHARS = 2**21
REMEMBERED_WORDS = 500_000

#: Characters of a word that goes into a trie; longer words are counted on their own, so that one cannot fill a trie.
LONGEST_WORD = 2**16

_NO_END = object()

#: Bits that hold any character's code point.
CHAR_BITS = 21


def zipf_scores(model: bytes) -> dict[str, float]:
    """Log probabilities for the tokens of a SentencePiece ``model``: a token's frequency falls with its rank.

    Bytes that stand in for unknown characters are left out; see :func:`count_words`.
    """
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = pieces.get_piece_size()
    total = math.log(sum(1 / rank for rank in range(1, size + 1)))
    usable = (i for i in range(size) if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i)))
    return {pieces.id_to_piece(i): -math.log(rank) - total for rank, i in enumerate(usable, 1)}


def suffix_scores(scores: dict[str, float]) -> dict[str, float | None]:
    """``scores`` and, with None, every other end of a token: a text that is not in it ends no token."""
    ends = {token[at:]: None for token in scores for at in range(1, len(token))}
    return ends | scores


def _unknown_score(ends: dict[str, float | None]) -> float:
    """The score of a byte of a character that no token covers."""
    return min((score for score in ends.values() if score is not None), default=0.0) - 10


def count_long_word(word: str, ends: dict[str, float | None]) -> int:
    """What :func:`count_words` gives for ``word``, keeping only the scores that the longest token reaches back to."""
    unknown = _unknown_score(ends)
    size = max(map(len, ends), default=0) + 1
    best_score, best_tokens = [0.0] * size, [0] * size  # of the prefix of length n at n % size
    for end, char in enumerate(word, 1):
        n_bytes = len(char.encode())
        before = (end - 1) % size
        best, tokens = best_score[before] + n_bytes * unknown, best_tokens[before] + n_bytes
        for start in range(end - 1, -1, -1):
            score = ends.get(word[start:end], _NO_END)
            if score is _NO_END:
                break
            if score is not None:
                before = start % size
                score += best_score[before]
                if score > best or (score == best and best_tokens[before] + 1 < tokens):
                    best, tokens = score, best_tokens[before] + 1
        best_score[end % size], best_tokens[end % size] = best, tokens
    return best_tokens[len(word) % size]


def count_words(words: Iterable[str], ends: dict[str, float | None]) -> dict[str, int]:
    """The tokens in the best split of each of the distinct ``words``, by the :func:`suffix_scores` of a vocabulary.

    Of equally good splits the one with fewer tokens counts. A character that
    no token covers is written as one token for each of its UTF-8 bytes, and
    each of those scores worse than any token of the vocabulary.
    """
    unknown = _unknown_score(ends)
    # Node 0 is the empty prefix; a child is found by its parent's number and its character.
    children: dict[int, int] = {}
    best_score, best_tokens = [0.0], [0]
    counts = {}
    for word in words:
        node, path = 0, [0]
        for end, char in enumerate(word, 1):
            key = node << CHAR_BITS | ord(char)
            child = children.get(key)
            if child is None:
                n_bytes = len(char.encode())
                best, tokens = best_score[node] + n_bytes * unknown, best_tokens[node] + n_bytes
                for start in range(end - 1, -1, -1):
                    score = ends.get(word[start:end], _NO_END)
                    if score is _NO_END:
                        break
                    if score is not None:
                        before = path[start]
                        score += best_score[before]
                        if score > best or (score == best and best_tokens[before] + 1 < tokens):
                            best, tokens = score, best_tokens[before] + 1
                child = children[key] = len(best_score)
                best_score.append(best)
                best_tokens.append(tokens)
            node = child
            path.append(node)
        counts[word] = best_tokens[node]
    return counts


def _count_batches(batches: Iterator[pa.RecordBatch], scores: dict[str, float]) -> Iterator[pa.RecordBatch]:
    known: dict[str, int] = {}
    ends = suffix_scores(scores)
    for batch in batches:
        ids, texts = batch.columns
        start, waiting, chars = 0, [], 0
        for end, text in enumerate(texts, 1):
            waiting.append((text.as_py() or "").split())
            chars += sum(map(len, waiting[-1]))
            if chars < TRIE_CHARS and end < len(texts):
                continue
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            new = set().union(*waiting).difference(known)
            long = {word for word in new if len(word) > LONGEST_WORD}
            for word, tokens in count_words((WORD_START + word for word in new - long), ends).items():
                known[word[len(WORD_START) :]] = tokens
            known.update((word, count_long_word(WORD_START + word, ends)) for word in long)
            counts = [(len(words), sum(map(known.__getitem__, words))) for words in waiting]
            for word in long:
                del known[word]
            columns = [ids.slice(start, end - start), *(pa.array(column, pa.int64()) for column in zip(*counts))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])
            start, waiting, chars = end, [], 0


def token_counts(
    docs: DataFrame, scores: dict[str, float], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row of ``docs``, under the token ``scores`` of a vocabulary.

    Words are separated by white space of any kind. NULL and empty texts have
    0 words and 0 tokens. Repeated rows are counted each; other columns are
    ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(partial(_count_batches, scores=scores), "doc_id long, n_words long, n_tokens long")
