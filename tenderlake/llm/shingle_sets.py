"""Build each document's set of word shingles, sorted by global frequency with the rarest first.

Shingles are represented as 64-bit hashes. There are about as many shingles as words, far too many
to shuffle as individual rows. Instead, documents are hash-partitioned into batches by key, and each
batch emits its distinct shingles for counting as packed lists of 32-bit keys. Totals are returned
only for shingles shared by at least two documents. Shingles that collide on bucket and key are
counted together, which can change their sort order but never makes a shared shingle look unique.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, octet_length, pmod, xxhash64, zeroifnull

from tenderlake.llm.documents import KEY_TYPE, document_key
from tenderlake.llm.word_arrays import ASCII_LOWER, Words, is_run_start

# Approximate amount of text that one task shingles at a time.
BATCH_BYTES = 8 * 1024 * 1024

_PACKED_COUNTS_SCHEMA = (
    "batch bigint, bucket bigint, keys array<int>, counts array<int>"
)

# The odd multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated, and the size of each set."""
    words = Words.of(texts, ASCII_LOWER)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
    )
    # Zero-pad each text so that one shorter than `width` still yields a single shingle.
    padded = np.insert(word_hashes[words.ids], np.repeat(words.offsets[1:], width), 0)
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset - width]
        for multiplier in _HASH_MULTIPLIERS:
            hashes *= multiplier
            hashes ^= hashes >> 31

    word_counts = np.diff(words.offsets)
    starts = words.offsets[:-1] + width * np.arange(len(word_counts))
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_hashes = (
        np.sort(hashes[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    )
    sets = [text_hashes[is_run_start(text_hashes)] for text_hashes in sorted_hashes]
    return np.concatenate(sets), np.fromiter(map(len, sets), np.int64)


def _counting_keys(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Build keys with the bucket id in the high 32 bits, keeping the shingle's low 32 bits."""
    return ((shingles >> 32) * buckets >> 32 << 32 | shingles & 0xFFFFFFFF).view(
        np.int64
    )


def _pack_counts(batches: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Pack keys and counts into lists, one row per consecutive run of equal batch and bucket."""
    starts = np.flatnonzero(is_run_start(batches) | is_run_start(keys >> 32))
    offsets = np.append(starts, len(keys))
    lists = {
        name: pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for name, values in {
            "keys": keys,
            "counts": np.minimum(counts, 2**31 - 1),
        }.items()
    }
    return pa.table({"batch": batches[starts], "bucket": keys[starts] >> 32} | lists)


def _unpack_counts(lists: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = pc.list_value_length(lists["keys"]).to_numpy()
    batches, buckets = (
        np.repeat(lists[name].to_numpy(), lengths) for name in ("batch", "bucket")
    )
    low_bits, counts = (
        pc.list_flatten(lists[name]).to_numpy() for name in ("keys", "counts")
    )
    return batches, buckets << 32 | low_bits.view(np.uint32), counts.astype(np.int64)


def _merge_duplicates(docs: pa.Table) -> pa.Table:
    """Deduplicate by `doc`, summing `rows`."""
    keys = (
        docs.select(["doc", "rows"])
        .flatten()
        .append_column("at", [np.arange(len(docs))])
    )
    merged = keys.group_by(keys.column_names[:2], use_threads=False).aggregate(
        [("at", "min"), ("rows", "sum")]
    )
    if len(merged) == len(docs):
        return docs
    deduplicated = docs.drop_columns("rows").take(merged["at_min"])
    return deduplicated.append_column("rows", merged["rows_sum"])


def _merge_duplicates_map_side(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply `_merge_duplicates` before the shuffle so heavily duplicated rows do not skew a batch."""
    for batch in batches:
        yield from _merge_duplicates(pa.table(batch)).to_batches()


def _count_shingles(docs: pa.Table, width: int, buckets: int) -> pa.Table:
    """Compute the document frequency of each shingle within one batch."""
    shingles, _ = _shingle_sets(docs["text"], width)
    keys, counts = np.unique(_counting_keys(shingles, buckets), return_counts=True)
    return _pack_counts(np.full(len(keys), docs["batch"][0].as_py()), keys, counts)


def _aggregate_bucket_counts(lists: pa.Table) -> pa.Table:
    """Sum the counts in one bucket and return the totals for each batch's shared shingles."""
    batches, keys, counts = _unpack_counts(lists)
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_indices, counts)[key_indices]
    return _pack_counts(batches[totals > 1], keys[totals > 1], totals[totals > 1])


def _sort_shared_shingles(
    docs: pa.Table, answers: pa.Table, width: int, buckets: int, percent: int
) -> pa.Table:
    """Return the shared shingles of each document in a batch, sorted by frequency and then hash."""
    shingles, sizes = _shingle_sets(docs["text"], width)
    _, keys, totals = _unpack_counts(answers)
    key_indices = pc.index_in(_counting_keys(shingles, buckets), pa.array(keys))
    frequencies = pa.array(totals).take(key_indices).fill_null(0).to_numpy()

    def get_shared_shingles(start: int, end: int) -> np.ndarray | None:
        doc_frequencies = frequencies[start:end]
        num_shared = np.count_nonzero(doc_frequencies)
        if not num_shared or 100 * num_shared < percent * len(doc_frequencies):
            return None
        return shingles[start:end][
            np.argsort(doc_frequencies, kind="stable")[-num_shared:]
        ].view(np.int64)

    shared_shingles = [
        get_shared_shingles(*bounds)
        for bounds in pairwise([0, *np.cumsum(sizes).tolist()])
    ]
    shingle_columns = {
        "size": sizes,
        "shared": pa.array(shared_shingles, pa.list_(pa.int64())),
    }
    return pa.table(
        {name: docs[name] for name in ("doc", "doc_id", "rows")} | shingle_columns
    )


def ordered_shingles(
    docs: DataFrame, width: int, percent: int, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return each `doc` with its `doc_id`, its number of `rows` and the `size` of its shingle set.

    `shared` lists the shingles that may also occur in other documents, rarest first. It is null if
    they make up less than `percent` of the set, since no other set can then reach that similarity.
    """
    text_bytes, num_rows = docs.agg(
        zeroifnull(F.sum(octet_length("text"))), count("*")
    ).first()
    num_batches = (text_bytes + 64 * num_rows) // batch_bytes + 1
    batches = (
        docs.select(
            document_key(), *map(expr, ("bigint(doc_id)", "binary(text)", "1L"))
        )
        .toDF("doc", "doc_id", "text", "rows")
        .mapInArrow(
            _merge_duplicates_map_side,
            f"doc {KEY_TYPE}, doc_id bigint, text binary, rows bigint",
        )
        .withColumn("batch", pmod(xxhash64("doc"), num_batches))
        .groupBy("batch")
    )
    count_shingles = partial(_count_shingles, width=width, buckets=num_batches)
    sort_shingles = partial(
        _sort_shared_shingles, width=width, buckets=num_batches, percent=percent
    )
    partial_counts = batches.applyInArrow(
        lambda batch: count_shingles(_merge_duplicates(batch)), _PACKED_COUNTS_SCHEMA
    )
    shared_counts = partial_counts.groupBy("bucket").applyInArrow(
        _aggregate_bucket_counts, _PACKED_COUNTS_SCHEMA
    )
    return batches.cogroup(shared_counts.groupBy("batch")).applyInArrow(
        lambda batch, counts: sort_shingles(_merge_duplicates(batch), counts),
        f"doc {KEY_TYPE}, doc_id bigint, rows bigint, size bigint, shared array<bigint>",
    )
