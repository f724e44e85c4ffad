"""Synthetic text generators and reference implementations of the text operators."""

import random
import re
from fractions import Fraction
from itertools import combinations

from pyspark.sql.types import StructType

from lensgraft.session import create_small_df

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = "id string, _id string, _facts string, _copy string, size string, start string, address string"


def create_df(spark, rows, schema):
    """Create a DataFrame from rows, filling missing trailing columns with null."""
    columns = StructType.fromDDL(schema).names
    return create_small_df(
        spark, (dict(zip(columns, row)) for row in rows), schema
    ).coalesce(3)


def create_documents_df(spark, rows):
    return create_df(
        spark, rows, f"doc_id long, text string, source string, {CONFLICTING_COLUMNS}"
    )


def random_text(n_words, seed, alphabet="abcdefghijklmnopqrstuvwxyzé"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def find_duplicate_spans(texts, length):
    """Return, per document id, the maximal (start, end) spans covered by previously seen ``length``-byte windows."""
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
    return spans


def remaining_segments(text, spans):
    data = (text or "").encode()
    bounds = [0, *(bound for span in spans for bound in span), len(data)]
    return [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def jaccard_groups(texts, n_words, threshold):
    """Return (id, shingle count, minimum id in connected component, degree) by brute-force pairwise comparison."""
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + n_words])
            for i in range(max(len(words) - n_words + 1, bool(words)))
        }

    components, degrees = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in combinations(shingles, 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= Fraction(
            str(threshold)
        ) * len(shingles[a] | shingles[b]):
            degrees[a] += 1
            degrees[b] += 1
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingles
    ]
