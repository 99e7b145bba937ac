"""Score documents by perplexity under a Kneser-Ney model trained on trusted text.

The model's counts live in a sharded table that grows with the training text and is never collected.
N-grams are sharded by their last context word. Rare words share a shard. A word too frequent for
one shard is split across several by the preceding word, and those shards share only its bigrams.

Scoring joins each n-gram in the corpus with the shard that holds its counts, then aggregates the
responses by document. Requests and responses are shuffled as compressed arrays, at a few bytes per
entry. A shard with a hot context is replicated across several tasks, which split its requests.

A corpus's n-grams are larger than its compressed text, so a large corpus is scored in a few passes
over disjoint subsets of the documents. Only the scores are retained after each pass.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    ln,
    percentile,
    sequence,
    xxhash64,
)

from threadlens.errors import SettingsError
from threadlens.llm import kneser_ney, parcels
from threadlens.llm.batches import (
    Batches,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from threadlens.llm.corpus import optional_column_sql, texts
from threadlens.llm.kneser_ney import MAX_ORDER, NgramCounts
from threadlens.llm.lexicon import EncodedTexts, Lexicon, build_lexicon, map_encoded
from threadlens.operators.joins import lookup_join
from threadlens.runtime import (
    cut_lineage,
    get_shuffle_partitions,
    materialise_and_clean_shuffles,
)

_KEYS_SCHEMA = f"keys ARRAY<{parcels.SQL_TYPE}>"
_COUNTS_SCHEMA = f"{_KEYS_SCHEMA}, counts {parcels.SQL_TYPE}"
_REQUEST_SCHEMA = (
    f"{_KEYS_SCHEMA}, rare_counts {parcels.SQL_TYPE}, doc_ids {parcels.SQL_TYPE}"
)
_RESPONSE_SCHEMA = (
    f"doc_ids {parcels.SQL_TYPE}, n {parcels.SQL_TYPE}, surprisal {parcels.SQL_TYPE}"
)

# A model row covers ``span`` shards starting at ``shard``. It holds n-grams of order ``longest``,
# from which the counts down to order ``shortest`` are derived.
_MODEL_SCHEMA = (
    f"shard INT, span INT, longest INT, shortest INT, uses BIGINT, {_COUNTS_SCHEMA}"
)

# Sum surprisal in integer thousandths of a nat so the result is independent of summation order.
_UNITS_PER_NAT = 1000

# Each pass scans the corpus and shuffles the counts, so cap the passes and use one for small input.
_MAX_PASSES = 4
_PASS_BYTES = 64 << 20


class ShardLayout(NamedTuple):
    """The shard assignment for n-grams of a given ``order``.

    Contexts ending in id ``i`` map to the ``spans[i]`` shards starting at ``first_shards[i]``. Ids
    beyond these arrays are rare words, assigned round-robin to the last ``rare_shards`` shards.
    """

    order: int
    first_shards: np.ndarray
    spans: np.ndarray
    rare_shards: int

    @property
    def common_shards(self) -> int:
        """The number of shards preceding the rare-word shards."""
        return int(self.first_shards[-1] + self.spans[-1])

    @property
    def shards(self) -> int:
        """The total number of shards."""
        return self.common_shards + self.rare_shards

    def is_split(self, shard: int) -> bool:
        """Return whether the shard belongs to a word that is split across multiple shards."""
        if shard >= self.common_shards:
            return False
        return self.spans[self.first_shards.searchsorted(shard, "right") - 1] > 1


class SmoothingParams(NamedTuple):
    """Parameters shared by all shards. ``spelling`` is the surprisal of a word given its id.

    ``unigrams`` is indexed by id, excluding rare words, and ``rare_unigrams`` by continuation count.
    """

    discounts: np.ndarray
    unigrams: np.ndarray
    rare_unigrams: np.ndarray
    spelling: np.ndarray


class LanguageModel(NamedTuple):
    """A trained model. ``counts`` is a materialised table with rows for shards and split words.

    The rare-word table in ``lexicon`` holds continuation counts.
    """

    lexicon: Lexicon
    encoding: ShardLayout
    smoothing: SmoothingParams
    counts: DataFrame


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, limit: int | None = None
) -> DataFrame:
    """Select documents labelled good and not toxic, optionally sampling ``limit`` by hash."""
    ids = labels.filter("quality = 1 AND NOT toxic <=> 1").selectExpr(
        "bigint(doc_id) AS doc_id"
    )
    ids = ids.distinct()
    if limit is not None:
        ids = ids.orderBy(xxhash64("doc_id")).limit(limit)
    return lookup_join(texts(docs), cut_lineage(ids), ["doc_id"], "left_semi")


def train_language_model(
    trusted_docs: DataFrame,
    order: int = 3,
    shards: int = 32,
    shard_ngrams: int = 4_000_000,
    common_words: int = 2_000_000,
) -> LanguageModel:
    """Train a Kneser-Ney model on the n-grams of ``trusted_docs``.

    N-grams are partitioned into about ``shards`` shards, or more if those would exceed
    ``shard_ngrams``. Text is split on ASCII whitespace, preserving case and punctuation. Words that
    occur at least twice get their own ids, and the others share one id per length. Up to
    ``common_words`` words are broadcast and the rest are joined, with the same result. With no
    training text, all ids are equally likely.
    """
    if not 2 <= order <= MAX_ORDER or min(shards, shard_ngrams, common_words) < 1:
        raise SettingsError(
            f"order must be from 2 to {MAX_ORDER}, and the sizes positive"
        )
    rows = texts(trusted_docs)
    lexicon, usage = build_lexicon(rows, common_words)
    capacity = max(
        1, min(shard_ngrams, math.ceil((usage.common.sum() + usage.rare) / shards))
    )
    rare_shards = math.ceil(usage.rare / capacity)
    encoding = ShardLayout(
        order, *_assign_words_to_shards(usage.common, capacity, order), rare_shards
    )
    counts = _build_shard_counts(rows, lexicon, encoding)
    sums = materialise_and_clean_shuffles(
        counts.mapInArrow(_shard_statistics, "length INT, key BIGINT, n BIGINT")
        .groupBy("length", "key")
        .agg(expr("sum(n) AS n"))
    )
    if lexicon.rare is not None:
        continuations = sums.filter("length = 1").selectExpr("key AS id", "n AS count")
        rare_df = materialise_and_clean_shuffles(
            lexicon.rare.drop("count").join(continuations, "id")
        )
        lexicon = lexicon._replace(rare=rare_df)
    return LanguageModel(
        lexicon, encoding, _fit_smoothing(sums, lexicon, order, usage.spelling), counts
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each document's ``perplexity`` over its ``n_words`` words and the end marker.

    The scores are computed eagerly and materialised in the shared folder.
    """
    return _score_in_passes(texts(docs), model)


def filter_by_perplexity(
    docs: DataFrame, model: LanguageModel, quantile: float = 0.9
) -> DataFrame:
    """Return each document's ``lang``, ``n_words``, ``perplexity``, ``threshold`` and ``kept``.

    The threshold is the per-language ``quantile`` of the perplexities, each rounded up to a 0.1%
    bucket. Documents at or below it are kept, so ties get the same result.
    The trusted documents themselves score very low, since the model has seen their n-grams.

    Documents without a language form their own group. A text without words, including a null or
    empty one, has a null perplexity, is not kept and does not affect the threshold. See ``corpus``
    for null and duplicate ids, extra columns and empty tables.
    """
    if not 0 < quantile <= 1:
        raise SettingsError(
            f"the quantile must be above 0 and at most 1, got {quantile}"
        )
    rows = texts(docs, f"{optional_column_sql(docs, 'lang')} AS lang")
    # Wrap the language in an array to get a null-safe grouping and join key.
    scored = cut_lineage(
        _score_in_passes(rows, model)
        .join(rows.drop("text"), "doc_id")
        .withColumn("perplexity", expr("if(n_words > 0, perplexity, NULL)"))
        .withColumn("cohort", array("lang"))
        .withColumn("step", ceil(ln("perplexity") * _UNITS_PER_NAT))
    )
    # Each language has at most tens of thousands of buckets, regardless of its document count.
    thresholds = (
        scored.groupBy("cohort", "step")
        .count()
        .groupBy("cohort")
        .agg(percentile("step", quantile, col("count")).alias("last_step"))
    )
    return lookup_join(scored, cut_lineage(thresholds), ["cohort"], "left").selectExpr(
        "doc_id",
        "lang",
        "n_words",
        "perplexity",
        f"exp(last_step / {_UNITS_PER_NAT}) AS threshold",
        "coalesce(step <= last_step, false) AS kept",
    )


def _fit_smoothing(
    sums: DataFrame, lexicon: Lexicon, order: int, spelling: np.ndarray
) -> SmoothingParams:
    """Fit the smoothing parameters. For rare words, only counts of counts are collected."""
    is_rare = expr(f"length = 1 AND key >= {lexicon.first_rare_id}")
    lengths, keys, totals = (
        column.to_numpy() for column in sums.filter(~is_rare).toArrow().columns
    )
    stats = np.zeros((order + 1, lexicon.first_rare_id), np.int64)
    stats[lengths, keys] = totals
    discounts = np.array([kneser_ney.estimate_discounts(row) for row in stats])

    rare_histogram = dict(sums.filter(is_rare).groupBy("n").count().collect())
    counts_of_counts, total = kneser_ney.count_histogram(stats[1]), stats[1].sum()
    for count, num_words in rare_histogram.items():
        counts_of_counts[min(count, 5)] += num_words
        total += count * num_words
    unigrams = (
        kneser_ney.unigram_probabilities(counts, counts_of_counts, total)
        for counts in (stats[1], np.arange(max(rare_histogram, default=0) + 1))
    )
    return SmoothingParams(discounts, *unigrams, spelling)


def _build_shard_counts(
    rows: DataFrame, lexicon: Lexicon, encoding: ShardLayout
) -> DataFrame:
    """Materialise the model's count table, summing each split word's bigrams across its shards."""
    all_shards = rows.sparkSession.range(encoding.shards).selectExpr(
        "int(id)", "NULL", "NULL"
    )
    count_ngrams = partial(_count_ngrams, encoding)
    with map_encoded(
        rows, lexicon, count_ngrams, f"shard INT, {_COUNTS_SCHEMA}"
    ) as partial_counts:
        counts = materialise_and_clean_shuffles(
            partial_counts.union(all_shards)
            .groupBy("shard")
            .applyInArrow(
                lambda shard_rows: _merge_counts(shard_rows, encoding), _MODEL_SCHEMA
            )
        )
    if encoding.spans.max() == 1:
        return counts
    bigrams = materialise_and_clean_shuffles(
        counts.filter("shortest > 1")
        .mapInArrow(_bigram_counts, "word BIGINT, follower BIGINT, n BIGINT")
        .groupBy("word", "follower")
        .agg(expr("sum(n) AS n"))
        .sortWithinPartitions("word", "follower")
        .mapInArrow(partial(_pack_bigrams, encoding), _MODEL_SCHEMA)
    )
    return counts.union(bigrams)


def _score_in_passes(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Score documents in disjoint passes, dividing the session's task budget among the passes.

    Input with fewer bytes than the model has n-grams takes one pass, as the counts dominate cost.
    """
    spark = rows.sparkSession
    shard_loads = [
        n for _, n in sorted(model.counts.groupBy("shard").sum("uses").collect())
    ]
    text_bytes = rows.selectExpr("sum(octet_length(text))").first()[0] or 1
    num_passes = min(
        _MAX_PASSES, math.ceil(text_bytes / max(_PASS_BYTES, sum(shard_loads)))
    )
    num_partitions = get_shuffle_partitions(spark)
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(num_partitions / num_passes, min(num_partitions, num_cores))
    replica_counts = [
        max(1, round(num_tasks * n / max(sum(shard_loads), 1))) for n in shard_loads
    ]
    subsets = (
        rows.filter(f"pmod(xxhash64(doc_id), {num_passes}) = {n}")
        for n in range(num_passes)
    )
    smoothing = spark.sparkContext.broadcast(model.smoothing)
    scores = [
        _score_pass(subset, model, smoothing, replica_counts) for subset in subsets
    ]
    return reduce(DataFrame.union, scores)


def _score_pass(
    rows: DataFrame,
    model: LanguageModel,
    smoothing: Broadcast[SmoothingParams],
    copies: list[int],
) -> DataFrame:
    """Score documents by co-partitioning their n-grams with the counts, sorting counts first."""
    task_offsets = expr(f"array({', '.join(map(str, lengths_to_offsets(copies)))})")
    task_ids = sequence(
        task_offsets[col("shard")], task_offsets[expr("shard + span")] - 1
    )

    counts = model.counts.withColumn("task", explode(task_ids)).drop(
        "shard", "span", "uses"
    )
    build_requests = partial(_request_ngrams, model.encoding, copies)
    serve_requests = partial(_serve_ngram_requests, smoothing, model.lexicon.size)
    with map_encoded(
        rows,
        model.lexicon,
        build_requests,
        f"task INT, origin BIGINT, {_REQUEST_SCHEMA}",
    ) as requests:
        return materialise_and_clean_shuffles(
            counts.unionByName(requests, allowMissingColumns=True)
            .repartitionById(sum(copies), "task")
            .sortWithinPartitions(col("counts").isNull())
            .mapInArrow(serve_requests, f"origin BIGINT, {_RESPONSE_SCHEMA}")
            .groupBy("origin")
            .applyInArrow(
                _aggregate_responses, "doc_id BIGINT, n BIGINT, surprisal BIGINT"
            )
            # A retried task may batch its texts differently, giving a document two origin keys.
            .groupBy("doc_id")
            .agg(
                expr("sum(n) - 1 AS n_words"),
                expr(f"exp(sum(surprisal) / sum(n) / {_UNITS_PER_NAT}) AS perplexity"),
            )
        )


def _assign_words_to_shards(
    uses: np.ndarray, capacity: int, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each id's first shard and shard count, filling shards in id order up to ``capacity``.

    Bigram models never split a word, since the vocabulary size bounds its distinct successors.
    """
    spans = np.clip(-(-uses // capacity), 1, len(uses) if order > 2 else 1)
    first_shards, num_shards, remaining = [], 0, -1
    for frequency, span in zip(uses.tolist(), spans.tolist()):
        if frequency > remaining:
            num_shards = num_shards + span
            remaining = capacity
        first_shards.append(num_shards - span)
        remaining -= frequency
    dtype = np.min_scalar_type(num_shards)
    return np.array(first_shards, dtype), spans.astype(dtype)


def _extract_ngrams(
    encoding: ShardLayout, encoded: EncodedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram ending at each word and end marker, with its shard and row index."""
    ids = _downcast(encoded.ids)
    lengths = encoded.lengths

    # Pad between texts with enough boundary markers to fill a context.
    padding = encoding.order - 1
    starts = lengths_to_offsets(lengths + padding) + padding
    padded_ids = np.zeros(starts[-1], ids.dtype)
    padded_ids[concat_ranges(starts[:-1], lengths)] = ids
    ends = concat_ranges(starts[:-1], lengths + 1)
    keys = np.stack([padded_ids[ends - lag] for lag in range(padding, -1, -1)], axis=1)
    last_ids, preceding_ids = (
        padded_ids[ends - lag].astype(np.int64) for lag in (1, min(2, padding))
    )
    shards = encoding.first_shards.take(last_ids, mode="clip")
    shards = shards + preceding_ids % encoding.spans.take(last_ids, mode="clip")
    is_rare = last_ids >= len(encoding.spans)
    shards[is_rare] = encoding.common_shards + last_ids[is_rare] % encoding.rare_shards
    return keys, _downcast(shards), np.repeat(np.arange(len(lengths)), lengths + 1)


def _downcast(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def _group_by_shard(shards: np.ndarray) -> Iterator[tuple[np.int32, np.ndarray]]:
    """Yield each distinct shard with the indices of its n-grams, in input order."""
    sort_indices = np.argsort(shards, kind="stable")
    for start, stop in pairwise(run_offsets(shards[sort_indices])):
        yield np.int32(shards[sort_indices[start]]), sort_indices[start:stop]


def _pack_counts(keys: np.ndarray, counts: np.ndarray) -> dict[str, list]:
    columns = [np.diff(keys[:, 0].astype(np.int64), prepend=0), *keys.T[1:]]
    return {
        "keys": list(map(parcels.pack_small, columns)),
        "counts": parcels.pack_small(counts),
    }


def _unpack_counts(row: dict) -> tuple[np.ndarray, np.ndarray]:
    columns = map(parcels.unpack_small, row["keys"])
    keys = np.stack(
        [_downcast(next(columns).cumsum()), *map(_downcast, columns)], axis=1
    )
    return keys, parcels.unpack_small(row["counts"])


def _count_ngrams(encoding: ShardLayout, encoded: EncodedTexts) -> pa.RecordBatch:
    keys, shards, _ = _extract_ngrams(encoding, encoded)
    return pa.RecordBatch.from_pylist(
        [
            {
                "shard": shard,
                **_pack_counts(*kneser_ney.aggregate_ngrams(keys[indices])),
            }
            for shard, indices in _group_by_shard(shards)
        ]
    )


def _model_row(
    keys: np.ndarray, counts: np.ndarray, uses: int, **place: int
) -> pa.Table:
    fields = {name: np.int32(value) for name, value in place.items()}
    return pa.Table.from_pylist(
        [{**fields, "uses": uses, **_pack_counts(keys, counts)}]
    )


def _merge_counts(shard_rows: pa.Table, encoding: ShardLayout) -> pa.Table:
    partial_counts = [_unpack_counts(row) for row in shard_rows.drop_null().to_pylist()]
    empty_counts = np.empty((0, encoding.order), np.uint8), np.empty(0, np.int64)
    keys, counts = kneser_ney.aggregate_ngrams(
        *map(np.concatenate, zip(empty_counts, *partial_counts))
    )
    shard = shard_rows["shard"][0].as_py()
    shortest = 3 if encoding.is_split(shard) else 1
    return _model_row(
        keys,
        counts,
        counts.sum(),
        shard=shard,
        span=1,
        longest=encoding.order,
        shortest=shortest,
    )


def _levels(row: dict, shortest: int) -> Iterator[NgramCounts]:
    """Iterate over a model row's n-gram counts from its highest order down to ``shortest``."""
    levels = kneser_ney.counts_by_order(
        NgramCounts(row["longest"], *_unpack_counts(row))
    )
    return islice(levels, row["longest"] - shortest + 1)


def _bigram_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
    for row in parcels.iter_rows(batches):
        *_, bigrams = _levels(row, shortest=2)
        words, next_words = bigrams.keys.astype(np.int64).T
        yield pa.record_batch(
            {"word": words, "follower": next_words, "n": bigrams.counts}
        )


def _pack_bigrams(encoding: ShardLayout, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Pack each run of sorted bigrams with the same first word into a row covering its shards."""
    for batch in batches:
        words, next_words, counts = (column.to_numpy() for column in batch.columns)
        keys = np.stack([words, next_words], axis=1)
        for start, stop in pairwise(run_offsets(words)):
            word, run = words[start], slice(start, stop)
            shard_range = {
                "shard": encoding.first_shards[word],
                "span": encoding.spans[word],
            }
            row = _model_row(
                keys[run], counts[run], uses=0, **shard_range, longest=2, shortest=1
            )
            yield from row.to_batches()


def _shard_statistics(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield continuation counts for unigrams and counts of counts for higher-order n-grams."""
    for row in parcels.iter_rows(batches):
        for length, keys, counts in _levels(row, row["shortest"]):
            keys = keys[:, -1]
            if length > 1:
                counts = kneser_ney.count_histogram(counts)
                keys = np.arange(len(counts))
            lengths = np.full(len(keys), length, np.int32)
            yield pa.record_batch(
                {"length": lengths, "key": keys.astype(np.int64), "n": counts}
            )


def _request_ngrams(
    encoding: ShardLayout, copies: list[int], encoded: EncodedTexts
) -> pa.RecordBatch:
    """Route each n-gram to one replica of its shard, chosen round-robin by input partition.

    The batch's first document id is the ``origin`` key used to group its responses.
    Requests include the continuation count of each rare word that ends an n-gram.
    """
    task_ids = lengths_to_offsets(copies)[
        :-1
    ] + TaskContext.get().partitionId() % np.array(copies)
    keys, shards, row_indices = _extract_ngrams(encoding, encoded)
    is_rare = keys[:, -1] >= len(encoding.spans)
    rare_counts = np.zeros(len(keys), np.int64)
    rare_counts[is_rare] = encoded.rare_counts
    return pa.RecordBatch.from_pylist(
        [
            {
                "task": np.int32(task_ids[shard]),
                "origin": encoded.doc_ids[0],
                "keys": list(map(parcels.pack_small, keys[indices].T)),
                "rare_counts": parcels.pack_small(
                    rare_counts[indices[is_rare[indices]]]
                ),
                "doc_ids": parcels.pack(
                    np.diff(encoded.doc_ids[row_indices[indices]], prepend=0)
                ),
            }
            for shard, indices in _group_by_shard(shards)
        ]
    )


def _serve_ngram_requests(
    smoothing: Broadcast[SmoothingParams], ids: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Load the shard from the partition's leading count rows, then score the requests after them."""
    for is_request, rows in groupby(
        parcels.iter_rows(batches), lambda row: row["counts"] is None
    ):
        if not is_request:
            levels = (level for row in rows for level in _levels(row, row["shortest"]))
            shard = kneser_ney.NgramShard(levels, smoothing.value.discounts, ids)
        else:
            yield from (_answer(request, shard, smoothing.value) for request in rows)


def _answer(
    parcel: dict, shard: kneser_ney.NgramShard, smoothing: SmoothingParams
) -> pa.RecordBatch:
    keys = np.stack(list(map(parcels.unpack_small, parcel["keys"]))).T
    words = keys[:, -1]
    rare_counts = parcels.unpack_small(parcel["rare_counts"])
    unigrams = smoothing.unigrams.take(words, mode="clip")
    unigrams[words >= len(smoothing.unigrams)] = smoothing.rare_unigrams[rare_counts]
    spelling = smoothing.spelling.take(words, mode="clip")
    surprisal = spelling - np.log(shard.probabilities(keys, unigrams))
    doc_ids = parcels.unpack(parcel["doc_ids"], np.int64).cumsum()
    doc_offsets = run_offsets(doc_ids)
    scaled_surprisal = np.rint(surprisal * _UNITS_PER_NAT).astype(np.int64)
    return pa.record_batch(
        {
            "origin": [parcel["origin"]],
            "doc_ids": [parcels.pack(np.diff(doc_ids[doc_offsets[:-1]], prepend=0))],
            "n": [parcels.pack(np.diff(doc_offsets))],
            "surprisal": [
                parcels.pack(np.add.reduceat(scaled_surprisal, doc_offsets[:-1]))
            ],
        }
    )


def _aggregate_responses(answers: pa.Table) -> pa.Table:
    """Sum the shard responses for one batch of texts by document."""

    def unpack_column(name: str) -> list[np.ndarray]:
        return [
            parcels.unpack(packed, np.int64) for packed in answers[name].to_pylist()
        ]

    all_doc_ids = np.concatenate(
        [deltas.cumsum() for deltas in unpack_column("doc_ids")]
    )
    doc_ids, doc_indices = np.unique(all_doc_ids, return_inverse=True)
    n, surprisal = (
        np.bincount(doc_indices, np.concatenate(unpack_column(name))).astype(np.int64)
        for name in ("n", "surprisal")
    )
    return pa.table({"doc_id": doc_ids, "n": n, "surprisal": surprisal})
