"""Identify languages by combining a text's likelihood with its source metadata.

The posterior of a language is the product of four factors:

- the likelihood of the text's byte trigrams under that language;
- the likelihood of the language declared in the markup;
- the likelihood of the language associated with the domain suffix;
- a prior from the host's other texts, smoothed toward its domain, its suffix and the corpus.

The trigram likelihood dominates for long texts; the other factors resolve short or ambiguous ones.
The reliability of declarations and suffixes is estimated from how often they agree with the
text-only prediction.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    expr,
    lit,
    lower,
    nullif,
    regexp_substr,
    struct,
    substring_index,
    trim,
)

from threadlens.llm.addresses import extract_host, normalise_host, count_site_outcomes
from threadlens.llm.batches import (
    Batches,
    RaggedArray,
    make_byte_matcher,
    lower_case_bytes,
    slice_batches,
)
from threadlens.llm.corpus import optional_column_sql, text_or_empty, texts
from threadlens.llm.markup import extract_declared_language, extract_main_text
from threadlens.operators.joins import skew_join
from threadlens.runtime import cut_lineage

UNDETERMINED = "und"

# Country-code TLDs whose sites mostly use one language.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "tw": "zh",
    "ua": "uk",
    "uk": "en",
    "us": "en",
}

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_PSEUDO_COUNT = 0.05
_MAX_BUFFERED_LANGUAGES = 128
_is_letter = make_byte_matcher([*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)])

# Each byte appears in three trigrams, so summing their log-odds counts it three times.
_TRIGRAM_OVERLAP = 3

# Cap hint reliability so that strong evidence from the text can always override a hint.
_MAX_RELIABILITY = 0.99

_HINT_COLUMNS = ("declared", "suffix_language")


class LogOdds(NamedTuple):
    """Sparse ``weights`` for a language's observed trigram ``buckets``; others get ``unseen``."""

    buckets: np.ndarray
    weights: np.ndarray
    unseen: float

    def by_bucket(self) -> np.ndarray:
        """Return the weights as a dense array indexed by bucket."""
        weights = np.full(_BUCKETS, self.unseen, np.float32)
        weights[self.buckets] = self.weights
        return weights


class TextModel(NamedTuple):
    """Trigram model in which ``log_odds[i]`` scores ``languages[i]`` against a uniform baseline."""

    languages: tuple[str, ...]
    log_odds: tuple[LogOdds, ...]


def document_evidence(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text``, ``declared`` (from ``lang``) and ``host`` (from ``source``).

    See ``corpus`` for the handling of null and duplicate ids and extra columns.
    """
    declared_sql = optional_column_sql(docs, "lang")
    host_sql = optional_column_sql(docs, "source")
    return texts(docs, f"{declared_sql} AS declared", f"{host_sql} AS host")


def page_evidence(pages: DataFrame) -> DataFrame:
    """Return ``page_id`` with ``text``, ``declared`` and ``host`` from ``html`` and ``url``."""
    return pages.select(
        "page_id",
        extract_main_text("html").alias("text"),
        extract_declared_language("html").alias("declared"),
        extract_host("url").alias("host"),
    )


def train_text_model(evidence: DataFrame) -> TextModel:
    """Train a trigram model for every language in ``declared``, using that column as the label."""
    labelled_df = evidence.select("text", _language_code("declared").alias("code"))
    languages_df = labelled_df.filter("code IS NOT NULL").select("code").distinct()
    languages = tuple(sorted(row.code for row in languages_df.collect()))
    cells, counts = (
        labelled_df.mapInArrow(
            partial(_count_trigrams, languages), "cell BIGINT, n BIGINT"
        )
        .groupBy("cell")
        .sum("n")
        .toArrow()
        .sort_by("cell")
        .columns
    )
    cells, counts = cells.to_numpy(), counts.to_numpy()
    bounds = pairwise(cells.searchsorted(np.arange(len(languages) + 1) * _BUCKETS))
    return TextModel(
        languages,
        tuple(_compute_log_odds(cells[a:b] % _BUCKETS, counts[a:b]) for a, b in bounds),
    )


def identify_languages(
    evidence: DataFrame,
    model: TextModel,
    keys: Sequence[str] = ("doc_id",),
    wanted: Collection[str] | None = None,
    min_confidence: float = 0.5,
    smoothing: float = 10.0,
) -> DataFrame:
    """Return each row's ``keys`` with its predicted ``language``, ``confidence`` and ``kept`` flag.

    ``text_language`` is the text-only prediction and ``declared`` is the markup language. Each
    level of the host prior is smoothed toward its parent with a pseudo-count of ``smoothing``
    texts. A row is kept if its language is determined, is in ``wanted`` (any language by default)
    and has a probability of at least ``min_confidence``.

    A text is undetermined if it has no letters (including null and empty texts) or fits the uniform
    baseline better than any language. Null declarations have no effect, and rows without a host
    share one prior. Ties are broken alphabetically. Each input row gets its own prediction, extra
    columns are ignored, and empty input gives an empty result.
    """
    codes = (*model.languages, UNDETERMINED)
    input_df = evidence.select(
        struct(*keys).alias("keys"),
        _language_code("declared").alias("declared"),
        coalesce(lower(normalise_host("host")), lit("")).alias("site"),
        text_or_empty("text").alias("text"),
    )
    schema = (
        input_df.drop("text").schema.toDDL() + ", likelihood ARRAY<DOUBLE>, outcome INT"
    )
    suffix_map = create_map(
        *(lit(code) for pair in SUFFIX_LANGUAGES.items() for code in pair)
    )
    scored_df = (
        cut_lineage(input_df.mapInArrow(partial(_score_texts, model), schema))
        .withColumn("suffix_language", suffix_map[substring_index("site", ".", -1)])
        .withColumn("codes", lit(list(codes)))
    )
    corpus_prior, reliabilities = _corpus_statistics(scored_df, len(codes))

    def smooth_prior(level: str, child_count_sql: str, child_total_sql: str) -> Column:
        """Smooth a level's language distribution, excluding the child to avoid double counting."""
        count_sql = f"{level}_tally[i] - {child_count_sql} + {smoothing}D * share"
        total_sql = f"{level}_total - {child_total_sql} + {smoothing}D"
        return expr(f"transform(prior, (share, i) -> ({count_sql}) / ({total_sql}))")

    sites_df = (
        count_site_outcomes(scored_df, len(codes))
        .withColumn("prior", lit(corpus_prior))
        .withColumn("prior", smooth_prior("suffix", "domain_tally[i]", "domain_total"))
        .withColumn("prior", smooth_prior("domain", "site_tally[i]", "site_total"))
        .select("site", "site_tally", "site_total", "prior")
    )
    hints_sql = "".join(
        f" * if({hint} <=> codes[i], {reliability}D, {(1 - reliability) / max(len(codes) - 1, 1)}D)"
        for hint, reliability in zip(_HINT_COLUMNS, reliabilities)
    )
    is_wanted = col("language").isin(
        [c for c in model.languages if wanted is None or c in wanted]
    )
    return (
        skew_join(scored_df, sites_df, ["site"])
        .withColumn(
            "prior",
            smooth_prior("site", "int(outcome <=> i)", "int(outcome IS NOT NULL)"),
        )
        .selectExpr(
            "*",
            f"transform(prior, (share, i) -> share * likelihood[i]{hints_sql}) AS joint",
        )
        .selectExpr(
            "keys.*",
            "codes[array_position(joint, array_max(joint)) - 1] AS language",
            "array_max(joint) / aggregate(joint, 0D, (total, part) -> total + part) AS confidence",
            f"coalesce(get(codes, outcome), '{UNDETERMINED}') AS text_language",
            "declared",
        )
        .withColumn("kept", is_wanted & (col("confidence") >= min_confidence))
    )


def _compute_log_odds(buckets: np.ndarray, counts: np.ndarray) -> LogOdds:
    mean = counts.sum() / _BUCKETS + _PSEUDO_COUNT
    weights = np.log((counts + _PSEUDO_COUNT) / mean).astype(np.float32)
    return LogOdds(buckets.astype(np.uint16), weights, math.log(_PSEUDO_COUNT / mean))


def _corpus_statistics(
    scored_df: DataFrame, num_classes: int
) -> tuple[list[float], list[float]]:
    """Return the corpus language distribution and each hint's rate of agreement with the text."""
    stats_df = scored_df.filter("outcome IS NOT NULL").selectExpr(
        *(
            f"(count_if(outcome = {i}) + 1) / (count(*) + {num_classes})"
            for i in range(num_classes)
        ),
        *(
            f"(count_if({hint} = get(codes, outcome)) + 1) / (count({hint}) + 2)"
            for hint in _HINT_COLUMNS
        ),
    )
    stats = list(stats_df.first())
    return stats[:num_classes], [
        min(rate, _MAX_RELIABILITY) for rate in stats[num_classes:]
    ]


def _language_code(tag_col: str) -> Column:
    """Extract the language code from a tag such as ``en-GB``; null if missing or undetermined."""
    code = regexp_substr(lower(trim(tag_col)), lit("^[a-z]{2,3}(?![a-z])"))
    return nullif(code, lit(UNDETERMINED))


def _hash_trigrams(column: pa.Array) -> RaggedArray:
    """Return, for each text, the hash bucket of every byte trigram centred on a letter byte."""
    content, offsets = lower_case_bytes(column)
    is_letter = _is_letter(content)
    letters = (content * is_letter).astype(np.uint32)
    trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    centres = np.flatnonzero(is_letter[1:-1])
    buckets = trigrams[centres] * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
    return RaggedArray(buckets.astype(np.intp), np.searchsorted(centres, offsets))


def _count_trigrams(
    languages: Sequence[str], batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield partial trigram counts, flushing whenever the buffer reaches its language limit."""
    counts: dict[int, np.ndarray] = {}

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counts:
            lang_idx, bucket_counts = counts.popitem()
            buckets = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {"cell": lang_idx * _BUCKETS + buckets, "n": bucket_counts[buckets]}
            )

    for batch in slice_batches(batches):
        for code in set(batch["code"].to_pylist()).intersection(languages):
            buckets = _hash_trigrams(
                batch["text"].filter(pc.equal(batch["code"], code))
            ).values
            lang_idx = languages.index(code)
            counts[lang_idx] = counts.get(lang_idx, 0) + np.bincount(
                buckets, minlength=_BUCKETS
            )
            if len(counts) == _MAX_BUFFERED_LANGUAGES:
                yield from flush_counts()
    yield from flush_counts()


def _score_texts(model: TextModel, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Replace each text with its language likelihoods, scaled by the maximum, and their argmax."""
    for batch in slice_batches(batches):
        trigrams = _hash_trigrams(batch["text"])
        has_letters = trigrams.lengths > 0
        scores = np.full((batch.num_rows, len(model.languages) + 1), -math.inf)
        scores[:, -1] = 0
        for lang_idx, log_odds in enumerate(model.log_odds):
            weights = log_odds.by_bucket()
            sums = np.add.reduceat(
                weights.take(trigrams.values), trigrams.offsets[:-1][has_letters]
            )
            scores[has_letters, lang_idx] = sums / _TRIGRAM_OVERLAP
        likelihoods = np.exp(scores - scores.max(axis=1, keepdims=True))
        yield (
            batch.drop_columns("text")
            .append_column("likelihood", pa.array(likelihoods.tolist()))
            .append_column(
                "outcome",
                pa.array(scores.argmax(axis=1), pa.int32(), mask=~has_letters),
            )
        )
